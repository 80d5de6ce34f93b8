"""Strict JSON parsing for documents of any size.

Spark's VARIANT type has a size limit and, in most sessions, rejects duplicate keys. With a full
schema, ``from_json`` lets one mismatched value corrupt neighbouring fields. This module therefore
only splits JSON into string fragments. Because strings lose their quotes when extracted, ``"[1]"``
would be indistinguishable from ``[1]``, so every string is first prefixed with a marker.

A *node* is one such fragment: an object or array as marked JSON, a number or boolean literal, a
string's content prefixed with the marker, or null.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from railtally.functions.times import parse_instant

_STRING_MARKER = "_"
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_INTEGER_PATTERN = r"\A(-?(?:0|[1-9]\d*))(?:\.0+)?\z"


def documents(text: Column) -> Column:
    """Parse text into an array holding its root node; null unless it is exactly one document."""
    # Spark's parser ignores trailing content after the first value. To detect it, wrap the text in
    # an array with its hash as a sentinel, and check that the sentinel is the second element.
    sentinel = F.xxhash64(text).cast("string")
    marked = F.regexp_replace(text, f'"{_STRING_TAIL_PATTERN}', f'"{_STRING_MARKER}$1')
    wrapped = F.concat(F.lit("["), marked, F.lit(","), sentinel, F.lit("]"))
    return F.transform(
        F.array(F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)),
        lambda elements: F.when(
            F.get(elements, 1) == sentinel, F.slice(elements, 1, 1)
        ),
    )[0]


def is_object(node: Column) -> Column:
    return node.startswith("{")


def is_list(node: Column) -> Column:
    return node.startswith("[")


def is_string(node: Column) -> Column:
    return node.startswith(_STRING_MARKER)


def parse_array(node: Column) -> Column:
    """Parse an array node into its element nodes; null for non-arrays."""
    return F.from_json(F.when(is_list(node), node), "array<string>")


def fields(node: Column, names: Sequence[str]) -> Column:
    """Extract the named fields as a struct of nodes ``_0``, ``_1``, etc.; null for non-objects.

    For duplicate keys, the last value is used.
    """
    schema = StructType(
        [StructField(_STRING_MARKER + name, StringType()) for name in names]
    )
    positional = StructType(
        [StructField(f"_{i}", StringType()) for i in range(len(names))]
    )
    return F.from_json(F.when(is_object(node), node), schema).cast(positional)


def field(node: Column, name: str) -> Column:
    """Extract a single field of an object as a node."""
    return fields(node, [name])["_0"]


def entries(node: Column) -> Column:
    """Return each ``key`` and ``value`` node of an object or array; keys are null for arrays."""

    def to_entry(key: Column, value: Column) -> Column:
        return F.struct(key.alias("key"), value.alias("value"))

    pairs = F.map_entries(
        F.from_json(F.when(is_object(node), node), "map<string, string>")
    )
    return F.coalesce(
        F.transform(
            pairs, lambda pair: to_entry(_strip_marker(pair["key"]), pair["value"])
        ),
        F.transform(
            parse_array(node), lambda value: to_entry(F.lit(None).cast("string"), value)
        ),
    )


def split(node: Column, schema: StructType) -> Column:
    """Parse an object into the schema's structs and arrays, leaving the leaf values as nodes.

    Objects that match the schema's structure are parsed in a single pass. Others fall back to
    level-by-level parsing.
    """
    single_pass = F.from_json(
        F.when(is_object(node), node),
        _to_node_schema(schema, _STRING_MARKER).add("misfit", "string"),
        {"columnNameOfCorruptRecord": "misfit"},
    )

    def apply_fallback(parsed: Column) -> Column:
        conformed = parsed.dropFields("misfit").cast(_to_node_schema(schema))
        return F.when(parsed["misfit"].isNull(), conformed).otherwise(
            _parse_by_level(node, schema)
        )

    return F.transform(F.array(single_pass), apply_fallback)[0]


def read(value: Column, data_type: DataType) -> Column:
    """Cast a node or a ``split`` result to ``data_type``. Invalid or lossy casts return null.

    For example, 412 casts to the string ``412`` and ``"2"`` to the number 2, but 1.9 as an integer,
    7 as a boolean and an object as a string are all null. Timestamps require an offset or Z.
    """
    if isinstance(data_type, StructType):
        return F.when(value.isNotNull(), F.struct(*read_fields(value, data_type)))
    if isinstance(data_type, ArrayType):
        return F.transform(value, lambda element: read(element, data_type.elementType))

    if isinstance(data_type, TimestampType):
        return parse_instant(_strip_marker(value))
    is_scalar = ~is_object(value) & ~is_list(value)
    text = F.when(is_string(value), _strip_marker(value)).when(is_scalar, value)
    if isinstance(data_type, BooleanType):
        return F.when(text == "true", True).when(text == "false", False)
    if isinstance(data_type, IntegralType):
        return F.regexp_extract(text, _INTEGER_PATTERN, 1).try_cast(data_type)
    return text.try_cast(data_type)


def read_fields(value: Column, schema: StructType) -> list[Column]:
    """Apply ``read`` to each field of a struct, preserving the field names."""
    return [read(value[f.name], f.dataType).alias(f.name) for f in schema]


def node_to_json(node: Column) -> Column:
    """Serialize a node back to standard JSON, without string markers."""
    quoted = F.btrim(F.to_json(F.array(node)), F.lit("[]"))
    marked = F.when(node.isNull() | is_string(node), quoted).otherwise(node)
    return F.regexp_replace(marked, f'"{_STRING_MARKER}{_STRING_TAIL_PATTERN}', '"$1')


def _to_node_schema(data_type: DataType, prefix: str = "") -> DataType:
    """Replace every leaf type with a string to hold its node, and prefix the field names."""
    if isinstance(data_type, StructType):
        children = (
            StructField(prefix + f.name, _to_node_schema(f.dataType, prefix))
            for f in data_type
        )
        return StructType(list(children))
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_node_schema(data_type.elementType, prefix))
    return StringType()


def _parse_by_level(node: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        parsed = fields(node, data_type.names)
        children = (
            _parse_by_level(parsed[f"_{i}"], f.dataType)
            for i, f in enumerate(data_type)
        )
        return F.when(
            is_object(node), F.struct(*children).cast(_to_node_schema(data_type))
        )
    if isinstance(data_type, ArrayType):
        return F.transform(
            parse_array(node), lambda x: _parse_by_level(x, data_type.elementType)
        )
    return node


def _strip_marker(string: Column) -> Column:
    return F.substr(string, F.lit(len(_STRING_MARKER) + 1))
