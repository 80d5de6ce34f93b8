"""Normalize nested records into flat tables: column names, parent ids and child tables."""

import re
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StructField,
    StructType,
    TimestampType,
)

from railtally.functions.naming import NESTING_SEPARATOR, snake_case
from railtally.schemas import FEED_RENAMES, ROOT_ID

# Columns that link parent and child tables.
LINK_COLUMNS = ("row_id", "parent_id", ROOT_ID, "list_idx")


def column_name(field: str) -> str:
    """Return the column name for a feed field. It is also safe to use as a directory name."""
    return FEED_RENAMES.get(field) or re.sub(r"\W|^$", "_", snake_case(field))


def normalize_columns(df: DataFrame) -> DataFrame:
    """Flatten structs and convert names to snake_case: ``Geometry.WGS84`` -> ``geometry__wgs84``.

    Arrays are not exploded, but their element fields are renamed. Raises ``ValueError`` if two
    fields map to the same column name.
    """
    positional_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    columns: dict[str, Column] = {}
    for source, field in zip(positional_df.columns, df.schema):
        for name, value in _flatten_fields(
            F.col(source), column_name(field.name), field.dataType
        ):
            if name in columns:
                raise ValueError(f"more than one field would be stored as {name}")
            columns[name] = value.alias(name)
    return positional_df.select(*columns.values())


def _flatten_fields(
    value: Column, name: str, data_type: DataType
) -> Iterator[tuple[str, Column]]:
    if isinstance(data_type, StructType):
        for field in data_type:
            path = name + NESTING_SEPARATOR + column_name(field.name)
            yield from _flatten_fields(value[field.name], path, field.dataType)
    elif isinstance(data_type, ArrayType):
        yield name, value.cast(_normalize_field_names(data_type))
    else:
        yield name, value


def _normalize_field_names(data_type: DataType) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_normalize_field_names(data_type.elementType))
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(column_name(f.name), _normalize_field_names(f.dataType))
                for f in data_type
            ]
        )
    return data_type


def with_row_id(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add the surrogate key ``row_id``, a 128-bit hash of ``key`` that is stable across loads.

    The key is serialized as a JSON array so that ("1", "23") and ("12", "3") do not collide.
    Timestamps are encoded as epoch microseconds to be independent of the session time zone.
    """
    key_parts = [
        (
            F.unix_micros(name)
            if df.schema[name].dataType == TimestampType()
            else F.col(name)
        )
        for name in key
    ]
    key_json = F.to_json(F.array(*(part.cast("string") for part in key_parts)))
    return df.withColumn("row_id", F.substring(F.sha2(key_json, 256), 1, 32))


def build_child_table(
    parents: DataFrame, list_name: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Explode a list into rows of ``parent_id``, zero-based ``list_idx`` and the element's fields.

    Null and empty lists produce no rows, a null element keeps its row, and non-struct elements go
    in the ``value`` column. ``carry`` lists parent columns to copy to the child rows, such as the
    partition column.
    """
    exploded = parents.select(
        "row_id", *carry, F.posexplode(list_name).alias("list_idx", "value")
    )
    fields = (
        "value.*"
        if isinstance(exploded.schema["value"].dataType, StructType)
        else "value"
    )
    return normalize_columns(
        exploded.select(
            F.col("row_id").alias("parent_id"),
            F.col("list_idx").cast("long"),
            fields,
            *carry,
        )
    )


def split_lists(
    records: DataFrame, carry: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Split records with a ``row_id`` into a parent table without lists and a child table per list.

    A nested list produces the table ``outer__inner``, whose ``parent_id`` references the enclosing
    element's ``row_id`` and whose ``root_id`` references the top-level record's.
    """
    array_cols = _array_column_names(records)
    children = {}
    for name in array_cols:
        children[name] = child_df = build_child_table(records, name, carry)
        if _array_column_names(child_df):
            root_col = {} if ROOT_ID in carry else {ROOT_ID: F.col("parent_id")}
            elements = with_row_id(child_df, ["parent_id", "list_idx"]).withColumns(
                root_col
            )
            flat_df, nested = split_lists(elements, [*carry, *root_col])
            children[name] = flat_df.drop(*root_col)
            children |= {
                name + NESTING_SEPARATOR + suffix: df for suffix, df in nested.items()
            }
    return records.drop(*array_cols), children


def flatten_singleton_lists(records: DataFrame) -> DataFrame:
    """Flatten lists that contain exactly one struct into columns to reduce shuffle size.

    Other lists are kept intact, and ``restore_singleton_lists`` restores the records exactly.
    """
    fields_by_list = _element_fields(records.schema)
    cols = {}
    for name, fields in fields_by_list.items():
        first = F.get(name, 0)
        is_single = (F.size(name) == 1) & first.isNotNull()
        cols |= {
            f"_{name}_{field}": F.when(is_single, first[field]) for field in fields
        }
        cols |= {
            f"_single_{name}": is_single,
            f"_whole_{name}": F.when(~is_single, F.col(name)),
        }
    return records.withColumns(cols).drop(*fields_by_list)


def restore_singleton_lists(flattened: DataFrame, schema: StructType) -> DataFrame:
    """Reverse ``flatten_singleton_lists``, restoring the records to their original ``schema``."""
    array_cols = {}
    for name, fields in _element_fields(schema).items():
        element = F.struct(
            *(F.col(f"_{name}_{field}").alias(field) for field in fields)
        )
        singleton = F.when(F.col(f"_single_{name}"), F.array(element))
        array_cols[name] = singleton.otherwise(F.col(f"_whole_{name}"))
    return flattened.withColumns(array_cols).select(*schema.names)


def _element_fields(schema: StructType) -> dict[str, list[str]]:
    element_types = {
        f.name: f.dataType.elementType
        for f in schema
        if isinstance(f.dataType, ArrayType)
    }
    return {
        name: dtype.names
        for name, dtype in element_types.items()
        if isinstance(dtype, StructType)
    }


def _array_column_names(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, ArrayType)]
