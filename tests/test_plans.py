"""Check the physical plan properties that the jobs need to scale on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from railtally.analysis import movements
from railtally.analysis import queries as analysis
from railtally.operators.joins import join_aggregate
from railtally.plans import queries, reports
from railtally.sources import feed
from railtally.sources.archive import Archive
from railtally.sources.lake import PASSAGES
from railtally.sources.scratch import Scratch
from tests.comparing import assert_same_rows


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_versions_are_partially_deduplicated_before_single_shuffle(
    spark, sample_archive
):
    operators = re.findall(
        r"Exchange|WindowGroupLimit.*Partial",
        get_physical_plan(queries.current_announcements(spark, sample_archive)),
    )
    assert [operator.split()[0] for operator in operators] == [
        "Exchange",
        "WindowGroupLimit",
    ]


def test_station_report_scans_log_once_with_pruning_and_pushdown(
    spark, sample_archive, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(queries.punctuality_per_day(spark, sample_archive))
    (read_schema,) = re.findall(r"announcement_log.parquet.*ReadSchema: (.*)", plan)
    assert (
        "product_information" not in read_schema
        and "track_at_location" not in read_schema
    )
    assert re.search(r"PushedFilters: .*\(location_signature, ?\[?Srp", plan)


def test_latest_day_board_pushes_station_and_day_filters_into_single_scan(
    spark, sample_archive, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    plan = get_physical_plan(queries.latest_day_board(spark, sample_archive))
    (filters,) = re.findall(
        r"announcement_log.parquet.*PushedFilters: (.*)ReadSchema", plan
    )
    assert "Srp" in filters
    assert (
        "GreaterThanOrEqual(advertised_time" in filters
        and "LessThan(advertised_time" in filters
    )


@pytest.mark.parametrize(
    "query",
    [queries.train_counts, queries.check_not_null, analysis.route_delay_summary],
)
def test_log_is_deduplicated_once(spark, sample_archive, monkeypatch, query):
    plans, original_keep = [], Scratch.keep
    monkeypatch.setattr(
        Scratch,
        "keep",
        lambda self, df: plans.append(get_physical_plan(df)) or original_keep(self, df),
    )
    plans.append(get_physical_plan(query(spark, sample_archive)))
    assert len(re.findall("WindowGroupLimit.*Final", "".join(plans))) == 1


def test_passing_times_filter_trains_before_deduplication(spark, sample_archive):
    operators = re.findall(
        r"LeftSemi|WindowGroupLimit(?=.*Partial)",
        get_physical_plan(analysis.spot_passing_times(spark, sample_archive)),
    )
    assert operators and operators == ["WindowGroupLimit", "LeftSemi"] * (
        len(operators) // 2
    )


def test_train_dimension_is_skipped_when_train_type_is_unused(spark, sample_archive):
    assert (
        get_physical_plan(analysis.segment_delay_gain(spark, sample_archive)).count(
            "FileScan"
        )
        == 1
    )


def test_joins_auto_broadcast_and_match_with_broadcast_disabled(
    spark, awkward_archive, set_conf
):
    broadcast_df = queries.fct_train_passages(spark, awkward_archive)
    assert get_physical_plan(broadcast_df).count("BroadcastHashJoin") >= 3
    expected = broadcast_df.toArrow()
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    shuffled_df = queries.fct_train_passages(spark, awkward_archive)
    assert "Broadcast" not in get_physical_plan(shuffled_df)
    assert_same_rows(shuffled_df, expected)


def test_join_aggregate_splits_skewed_partition(spark, set_conf):
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumns(
        {"k": join_key, "v": F.xxhash64("id")}
    )
    joined_df = join_aggregate(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_build_legs_distributes_single_train_across_partitions(spark, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    time = F.timestamp_seconds(F.col("id") * 60)
    single_train_df = spark.range(20_000).select(
        F.lit("1").alias("train_ident"),
        (F.col("id") % 2).cast("string").alias("location_signature"),
        F.lit("Avgang").alias("activity_type"),
        time.alias("advertised_time"),
        time.alias("actual_time"),
        F.to_date(time).alias("operating_day"),
        F.lit("Lokal").alias("train_type"),
        F.lit(False).alias("canceled"),
    )
    partition_sizes = [
        n
        for _, n in movements.build_legs(single_train_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 19_999
    assert max(partition_sizes) < 4_000


def test_departure_board_prunes_partitions_by_day(spark, lake, awkward_archive):
    lake.mart(PASSAGES).replace(queries.fct_train_passages(spark, awkward_archive))
    board_df = reports.departure_board(
        lake.mart(PASSAGES).read(), "Skurup", "2026-10-25"
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*operating_day#\d+ = 2026-10-25",
        get_physical_plan(board_df),
    )


def test_filter_does_not_duplicate_body_parsing(spark, sample_archive):
    records_df = feed.announcements_in(
        Archive(spark, sample_archive).announcement_responses()
    )
    plan = get_physical_plan(records_df.filter("location_signature = 'Srp'"))
    assert plan.count("regexp_replace(body") == 1
    parse_operators = [
        line.split()[1] for line in plan.splitlines() if "from_json" in line
    ]
    assert parse_operators == ["Generate", "Generate"]
