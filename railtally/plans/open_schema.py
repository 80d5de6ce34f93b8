"""Reading every field of the feed, so that what it adds tomorrow is kept before anyone asks.

A field's plain values become a column, its objects' fields further columns, and its lists a column
of flat elements, which the merge turns into a child table. One field can have all three.
"""

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from railtally import schemas
from railtally.functions import json_text
from railtally.functions.naming import NESTING_SEPARATOR
from railtally.operators.nesting import LINK_COLUMNS, column_name
from railtally.plans.feed_profile import compute_field_statistics
from railtally.sources import feed
from railtally.sources.scratch import Scratch

# The field names from a record down to a value, with None for each step into a list.
Path = tuple[str | int | None, ...]

# A last step that tells the plain values in a list from the list itself.
_ELEMENT_STEP = 0

# The narrowest types for the kinds of value that they hold. Text holds every mixture.
_KINDS_BY_TYPE = {
    TimestampType(): {"instant"},
    BooleanType(): {"boolean"},
    LongType(): {"integer", "long_integer"},
    DoubleType(): {"integer", "decimal"},
}

_RESERVED_COLUMNS = {*LINK_COLUMNS, *schemas.PROVENANCE_COLUMNS, schemas.DAY}

# A value that doesn't fit its column's type goes to a sibling with such an ending.
_TYPE_SUFFIX_PATTERN = re.compile(
    f"{NESTING_SEPARATOR}(string|long|double|boolean|timestamp)$"
)

# A child table's name must stay short enough for a folder.
_MAX_NAME_LENGTH = 100


@dataclass
class Shape:
    """All that was found at one path: kinds of plain values, objects' fields, lists' elements."""

    kinds: set[str] = field(default_factory=set)
    parts: dict[str | None, "Shape"] = field(default_factory=dict)
    declared: DataType | None = None

    @classmethod
    def of(cls, declared: DataType) -> "Shape":
        if isinstance(declared, StructType):
            return cls(parts={one.name: cls.of(one.dataType) for one in declared})
        if isinstance(declared, ArrayType):
            return cls(parts={None: cls.of(declared.elementType)})
        return cls(declared=declared)

    def add(self, path: Path, kind: str) -> None:
        shape = self
        for step in path:
            shape = shape.parts.setdefault(step, Shape())
        shape.kinds.add(kind)

    def declared_paths(self, path: Path = ()) -> Iterator[Path]:
        if self.declared:
            yield path
        for step, part in self.parts.items():
            yield from part.declared_paths((*path, step))


class ColumnNameRegistry:
    """The column of every path seen so far. A path that ends with None is that of a list.

    A column is normally named for its fields in snake_case. If that name is the loader's own or
    already given, it gets a suffix made from the path as the feed spells it. Names never change,
    provided that each load starts from the ``to_json`` of the one before.
    """

    def __init__(self, saved: str = "[]") -> None:
        self._names: dict[Path, str] = {}
        self._taken: set[tuple[str, str] | str] = set()
        for path, name in json.loads(saved):
            self._claim(tuple(path), name)
        for path in _declared_shape().declared_paths():
            self.of(path)

    def of(self, path: Path) -> str:
        if path not in self._names:
            own = path[len(_parent_list_path(path)) :]
            steps = [column_name(step) for step in own if isinstance(step, str)]
            plain = NESTING_SEPARATOR.join(steps) or "value"
            spelling = json.dumps(path).encode()
            room = max(_MAX_NAME_LENGTH - len(self._table(_parent_list_path(path))), 1)
            is_allowed = not (
                plain in _RESERVED_COLUMNS
                or _TYPE_SUFFIX_PATTERN.search(plain)
                or len(plain) > room
            )
            suffixed = (
                f"{plain[:room]}_{zlib.crc32(spelling, n):08x}" for n in count()
            )
            options = chain([plain] if is_allowed else [], suffixed)
            free = (
                name
                for name in options
                if self._taken.isdisjoint(self._claims(path, name))
            )
            self._claim(path, next(free))
        return self._names[path]

    def to_json(self) -> str:
        return json.dumps(list(self._names.items()))

    def _claim(self, path: Path, name: str) -> None:
        self._taken.update(self._claims(path, name))
        self._names[path] = name

    def _claims(self, path: Path, name: str) -> list[tuple[str, str] | str]:
        """A column's name must be free in its table, and a list's also among the tables."""
        table = self._table(_parent_list_path(path))
        return [(table, name), table + name] if path[-1] is None else [(table, name)]

    def _table(self, path: Path) -> str:
        return (
            self._table(_parent_list_path(path)) + self.of(path) + NESTING_SEPARATOR
            if path
            else ""
        )


def with_all_fields(
    records: DataFrame, names: ColumnNameRegistry, fields_of: DataFrame | None = None
) -> DataFrame:
    """Each ``record``'s provenance with a column for every field that any of the records holds.

    One pass finds the fields and a second reads them, so the records should be a written table. If
    they were chosen from one, give it as ``fields_of``: all its records then decide the columns.
    Declared fields keep their types, and a value that doesn't fit goes to a sibling such as
    ``canceled__string``. Any other field gets the narrowest type that holds all its values.
    """
    with Scratch(records.sparkSession) as scratch:
        statistics = compute_field_statistics(
            records if fields_of is None else fields_of, scratch
        )
        findings = statistics.select("path", "kind").collect()
    shape = _declared_shape()
    for path, kind in sorted(
        findings, key=lambda finding: str(finding.path).swapcase()
    ):
        shape.add(tuple(path), kind)

    opened = feed.evaluate_once(_parse_fields(F.col("record"), shape))
    columns = _field_columns(F.col("record"), shape, (), names)
    return records.withColumn("record", opened).select(
        *schemas.PROVENANCE_COLUMNS, *columns
    )


def _declared_shape() -> Shape:
    return Shape.of(DataType.fromDDL(schemas.ANNOUNCEMENT_RECORD))


def _open(node: Column, shape: Shape) -> Column:
    """A plain node as it is; any other as a struct of ``node``, ``elements`` and ``fields``."""
    if not shape.parts:
        return node
    parts = [node.alias("node")] if shape.kinds or shape.declared else []
    if None in shape.parts:
        elements = F.transform(
            json_text.parse_array(node), lambda one: _open(one, shape.parts[None])
        )
        parts.append(elements.alias("elements"))
    if _field_names(shape):
        parts.append(_parse_fields(node, shape).alias("fields"))
    return F.struct(*parts)


def _parse_fields(node: Column, shape: Shape) -> Column:
    """An object's fields, each opened in turn, as ``_0``, ``_1`` and so on."""
    names = _field_names(shape)
    parsed = json_text.fields(node, names)
    if not any(shape.parts[name].parts for name in names):
        return parsed

    def open_each(found: Column) -> Column:
        parts = {f"_{number}": shape.parts[name] for number, name in enumerate(names)}
        return F.struct(
            *(_open(found[key], part).alias(key) for key, part in parts.items())
        )

    # Bound to a variable, the object is parsed once instead of at every mention of a field.
    return F.transform(F.array(parsed), open_each)[0]


def _node_columns(
    opened: Column, shape: Shape, path: Path, names: ColumnNameRegistry
) -> Iterator[Column]:
    """The columns for what the shape says that an opened node may hold."""
    if None in shape.parts:
        inner = (*path, None)
        name = names.of(inner)
        yield F.transform(
            opened["elements"],
            lambda element: F.struct(
                *_node_columns(element, shape.parts[None], inner, names)
            ),
        ).alias(name)
    if shape.kinds or shape.declared:
        node = opened["node"] if shape.parts else opened
        fitting = [
            own for own, kinds in _KINDS_BY_TYPE.items() if shape.kinds <= kinds
        ] + [StringType()]
        value = json_text.read(node, shape.declared or fitting[0])
        name = names.of((*path, _ELEMENT_STEP) if path[-1] is None else path)
        yield value.alias(name)
        if shape.declared and shape.declared not in fitting:
            misfit = F.when(value.isNull(), json_text.read(node, StringType()))
            yield misfit.alias(f"{name}{NESTING_SEPARATOR}string")
    if _field_names(shape):
        yield from _field_columns(opened["fields"], shape, path, names)


def _field_columns(
    opened: Column, shape: Shape, path: Path, names: ColumnNameRegistry
) -> Iterator[Column]:
    for number, name in enumerate(_field_names(shape)):
        yield from _node_columns(
            opened[f"_{number}"], shape.parts[name], (*path, name), names
        )


def _field_names(shape: Shape) -> list[str]:
    return [name for name in shape.parts if name is not None]


def _parent_list_path(path: Path) -> Path:
    """The path of the list whose table holds a path's column; empty for the records' own table."""
    steps_into_lists = [end for end, step in enumerate(path[:-1], 1) if step is None]
    return path[: max(steps_into_lists, default=0)]
