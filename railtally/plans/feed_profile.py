"""Profile the feed without loading it: preview its earliest records and list its fields."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from railtally.functions import json_text
from railtally.functions.naming import NESTING_SEPARATOR, snake_case_column
from railtally.operators.summaries import summarize
from railtally.schemas import MERGE_KEY, VERSION_COLUMNS
from railtally.sources.scratch import Scratch

# Maps each inferred value kind to its JSON type.
JSON_TYPES = {
    "text": "string",
    "instant": "string",
    "integer": "number",
    "long_integer": "number",
    "huge_integer": "number",
    "decimal": "number",
    "boolean": "boolean",
}

# The feed's deepest known nesting: field, array element, field.
_TYPICAL_DEPTH = 3
_UNEXPANDED = "unopened"

# Per-field statistics and the aggregate function that merges each one.
_AGGREGATIONS = {"n_values": F.sum, "first_load_seq": F.min, "last_load_seq": F.max}

# Integers with more digits may lose precision as a double.
_DOUBLE_DIGITS = 15


def preview(records: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` earliest announcements, ranked by ``place``, with the total record count."""
    sort_columns = ["advertised_time_at_location", *VERSION_COLUMNS]
    distinct = records.select(*VERSION_COLUMNS, *MERGE_KEY).distinct()
    earliest = distinct.orderBy(*sort_columns).limit(n)
    sorted_records = F.sort_array(
        F.collect_list(F.struct(*sort_columns, *MERGE_KEY[:-1]))
    )
    ranked = earliest.agg(sorted_records.alias("records")).select(
        F.posexplode("records")
    )
    return ranked.select(
        (F.col("pos") + 1).alias("place"),
        *(F.col("col")[name].alias(name) for name in (*VERSION_COLUMNS, *MERGE_KEY)),
        distinct.agg(F.count("*")).scalar().alias("n_records"),
    )


def compute_field_statistics(records: DataFrame, scratch: Scratch) -> DataFrame:
    """Count the records' values by path and kind, at any nesting depth.

    A ``path`` lists the field names from the record root, with a null for each array level.
    The records are scanned once. Field values mostly repeat, so they are grouped and counted before
    being parsed and classified. Each pass expands a fixed number of levels; if any value remains
    unexpanded, the pass is repeated at twice the depth.
    """
    values = scratch.keep(_field_values(records))
    depth = _TYPICAL_DEPTH
    while True:
        statistics = scratch.keep(
            _aggregate_statistics(_extract_leaves(values, depth), ["path", "kind"])
        )
        if statistics.filter(F.col("kind") == _UNEXPANDED).isEmpty():
            return statistics.dropna(subset="kind")
        depth *= 2


def build_field_inventory(statistics: DataFrame) -> DataFrame:
    """Aggregate ``compute_field_statistics`` by column name and JSON type to show schema drift."""
    json_type_map = F.create_map(
        *(F.lit(text) for pair in JSON_TYPES.items() for text in pair)
    )
    return _aggregate_statistics(
        statistics,
        [
            snake_case_column(F.array_join("path", NESTING_SEPARATOR)).alias(
                "field_path"
            ),
            json_type_map[F.col("kind")].alias("json_type"),
        ],
    )


def _aggregate_statistics(
    statistics: DataFrame, keys: Sequence[Column | str]
) -> DataFrame:
    return summarize(
        statistics,
        keys,
        **{name: agg_func(name) for name, agg_func in _AGGREGATIONS.items()},
    )


def _field_values(records: DataFrame) -> DataFrame:
    """Return each distinct top-level ``key`` and ``value`` pair with its statistics."""
    record = F.col("record")
    fields = records.filter(json_text.is_object(record)).select(
        F.inline(json_text.entries(record)),
        F.lit(1).alias("n_values"),
        F.col("load_seq").alias("first_load_seq"),
        F.col("load_seq").alias("last_load_seq"),
    )
    return _aggregate_statistics(fields, ["key", "value"])


def _extract_leaves(values: DataFrame, depth: int) -> DataFrame:
    node, entry = F.col("node"), F.col("entry")
    nodes = values.select(
        *_AGGREGATIONS, F.array("key").alias("path"), F.col("value").alias("node")
    )
    child_path = F.concat("path", F.array(entry["key"]))
    child_columns = [
        F.when(entry.isNotNull(), child_path).otherwise(F.col("path")).alias("path"),
        F.when(entry.isNotNull(), entry["value"]).otherwise(node).alias("node"),
    ]
    for _ in range(depth - 1):
        exploded = nodes.withColumn("entry", F.explode_outer(json_text.entries(node)))
        nodes = exploded.select(*_AGGREGATIONS, *child_columns)
    return nodes.withColumn("kind", _infer_kind(node))


def _infer_kind(node: Column) -> Column:
    """Infer a JSON value's kind. Return null for a JSON null, an empty object or an empty array."""
    return (
        F.when(json_text.read(node, TimestampType()).isNotNull(), "instant")
        .when(json_text.is_string(node), "text")
        .when(node.isNull() | node.isin("{}", "[]"), F.lit(None))
        .when(json_text.is_object(node) | json_text.is_list(node), _UNEXPANDED)
        .when(node.isin("true", "false"), "boolean")
        .when(node.rlike("[.eE]"), "decimal")
        .when(F.length(node) <= _DOUBLE_DIGITS, "integer")
        .when(node.try_cast("long").isNotNull(), "long_integer")
        .otherwise("huge_integer")
    )
