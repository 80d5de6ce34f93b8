import math
import random
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railtally.operators import filters, joins, merge, nesting, summaries
from tests.making import parse_instant, make_df, collect_row_set, rows

VERSIONED_SCHEMA = "k string, load_seq long, record_seq long, v string"


def test_upsert_replaces_entire_row_with_latest_version(spark):
    existing = make_df(
        spark,
        [("a", None, None, "old"), ("b", 9, 0, "newest"), ("c", 1, 0, "kept")],
        VERSIONED_SCHEMA,
    )
    batch = make_df(
        spark,
        [("a", 2, 0, "first"), ("a", 2, 1, None), ("b", 2, 2, "late")],
        VERSIONED_SCHEMA,
    )
    merged = merge.upsert(existing, batch, ["k"])
    assert collect_row_set(merged, "k", "v") == {
        ("a", None),
        ("b", "newest"),
        ("c", "kept"),
    }
    assert collect_row_set(merge.upsert(merged, batch, ["k"])) == collect_row_set(
        merged
    )


def test_upsert_deletes_children_of_replaced_parent_even_without_new_children(spark):
    schema = "parent_id string, list_idx long"
    existing = make_df(
        spark, [("a", 0), ("a", 1), ("b", 0), ("b", 1), ("c", 3)], schema
    )
    replaced_parents = make_df(spark, [("a",), ("b",)], "parent_id string")
    merged = merge.upsert_children(
        existing, make_df(spark, [("b", 0)], schema), replaced_parents
    )
    assert collect_row_set(merged) == {("b", 0), ("c", 3)}


def test_incompatible_values_move_to_type_suffixed_columns(spark):
    batch = make_df(
        spark,
        [("7", 2.0, 5, "2026-07-14T06:00:00Z"), ("07", 2.5, None, "soon")],
        "zone string, cars double, code long, seen string",
    )
    target_schema = StructType.fromDDL(
        "zone long, cars long, code string, seen timestamp"
    )
    conformed = merge.conform_to_schema(batch, target_schema)
    assert rows(conformed, *batch.columns) == [
        (7, 2, "5", parse_instant("14 08:00")),
        (None,) * 4,
    ]
    incompatible_values = rows(
        conformed, "zone__string", "cars__double", "seen__string"
    )
    assert incompatible_values == [(None,) * 3, ("07", 2.5, "soon")]


def test_names_become_snake_case_and_structs_are_flattened(spark):
    nested = make_df(
        spark,
        [({"WGS84": "p"}, [{"LocationName": "Y", "Order": 1}], 3)],
        """Geometry struct<WGS84 string>, To array<struct<LocationName string, Order int>>,
        `../A.b` int""",
    )
    flat = nesting.normalize_columns(nested)
    assert flat.columns == ["geometry__wgs84", "to", "___a_b"]
    assert rows(flat) == [("p", [{"location_name": "Y", "order_no": 1}], 3)]
    with pytest.raises(ValueError, match="foo_bar"):
        nesting.normalize_columns(make_df(spark, [], "FooBar int, foo_bar int"))


def test_child_rows_keep_positions_and_null_elements(spark):
    nested = make_df(
        spark,
        [("a", [None, {"v": 1}, {"v": 1}], ["x"]), ("b", [], None)],
        "row_id string, items array<struct<v int>>, tags array<string>",
    )
    parent, children = nesting.split_lists(nested)
    assert parent.columns == ["row_id"]
    assert collect_row_set(children["items"]) == {
        ("a", 0, None),
        ("a", 1, 1),
        ("a", 2, 1),
    }
    assert rows(children["tags"], "parent_id", "list_idx", "value") == [("a", 0, "x")]


def test_row_ids_are_unique_per_key_and_independent_of_session_time_zone(
    spark, set_conf
):
    keys = [
        ("1", "23", parse_instant("14 08:00")),
        ("12", "3", parse_instant("14 08:00")),
        ("1", "23", parse_instant("14 08:00:00.000001")),
    ]

    def compute_row_ids():
        df = make_df(spark, keys, "a string, b string, t timestamp")
        return collect_row_set(nesting.with_row_id(df, df.columns), "row_id")

    ids_before = compute_row_ids()
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    assert compute_row_ids() == ids_before


def test_date_filters_use_half_open_local_day_ranges(spark):
    timestamps = ["12 23:59:59", "13 00:00", "14 00:00", "15 23:59:59", "16 00:00"]
    df = make_df(
        spark,
        [(ts, parse_instant(ts)) for ts in timestamps],
        "m string, advertised_time_at_location timestamp",
    )

    def collect_timestamps(filtered_df):
        return [ts for (ts,) in rows(filtered_df, "m")]

    today = date(2026, 7, 14)
    assert (
        collect_timestamps(filters.filter_by_lookback_days(df, today))
        == timestamps[1:4]
    )
    assert (
        collect_timestamps(filters.filter_by_lookback_days(df, today, 0))
        == timestamps[2:4]
    )
    assert (
        collect_timestamps(
            filters.filter_by_date_range(df, date(2026, 7, 12), date(2026, 7, 13))
        )
        == timestamps[:2]
    )
    assert (
        collect_timestamps(filters.filter_by_date_range(df, today, date(2026, 7, 13)))
        == []
    )


@pytest.mark.parametrize(
    ("pattern", "n"),
    [
        ("%", 3),
        ("2026-07-%", 2),
        ("2026-0_-14", 2),
        ("2026-07-14", 1),
        ("2026-07-99", 0),
    ],
)
def test_filter_by_day_pattern(spark, pattern, n):
    days = [(date(2026, 7, 14),), (date(2026, 7, 15),), (date(2026, 8, 14),)]
    assert (
        filters.filter_by_day_pattern(
            make_df(spark, days, "operating_day date"), pattern
        ).count()
        == n
    )


def test_finds_orphan_rows_when_dimension_has_null_key(spark):
    fact = make_df(spark, [("a",), ("b",), (None,)], "k string")
    dimension = make_df(spark, [("a",), (None,)], "k string")
    assert rows(joins.find_orphan_rows(fact, dimension, "k")) == [("b",)]


def test_exact_percentiles_match_nearest_rank(spark):
    rng = random.Random(3)
    groups = {
        size: [rng.randint(-5, 20) for _ in range(size)]
        for size in (1, 2, 10, 100, 101)
    }
    data = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    actual = summaries.exact_percentiles(
        make_df(spark, [*data, (0, None)], "g int, v long"),
        ["g"],
        "v",
        percentiles,
        n=F.count("v"),
    )
    expected = {
        (
            size,
            size,
            *(
                sorted(values)[math.ceil(size * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for size, values in groups.items()
    }
    assert collect_row_set(actual) == expected | {(0, 0, None, None, None)}
