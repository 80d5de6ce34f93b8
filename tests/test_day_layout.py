"""Test that marts are joined, merged and partitioned by day without redundant shuffles."""

import re

import pytest
from pyspark.sql import functions as F

from railtally import schemas
from railtally.jobs import building
from railtally.operators import partitioning
from railtally.operators.day_layout import DayLayout
from railtally.plans import queries, staging
from railtally.sources.archive import Archive
from railtally.sources.lake import PASSAGES
from tests.comparing import assert_same_rows
from tests.making import list_data_files, make_df, make_log_df, make_log_record, rows
from tests.watching import get_physical_plan, written_plans


@pytest.fixture
def archive(spark, tmp_path, monkeypatch, set_conf):
    """Write an archive of 40 trains over three days; lower rows per task to force several tasks."""
    records = [
        make_log_record(
            str(train), station, "Avgang", f"{day} 08:00", load, operator=operator
        )
        for train in range(40)
        for day in (13, 14, 15)
        for station, load, operator in (
            ("Srp", 1, "Old"),
            ("Srp", 2, "New"),
            ("Lmm", 1, None),
        )
    ]
    make_log_df(spark, records).write.parquet(
        str(tmp_path / "announcement_log.parquet")
    )
    stations = make_df(
        spark, [("Srp", "Skurup", None, True, False)], schemas.RAW_STATIONS
    )
    stations.coalesce(1).write.parquet(str(tmp_path / "train_stations.parquet"))
    monkeypatch.setattr(partitioning, "USUAL_TASK_ROWS", 50)
    # Only the stations table is small enough to be broadcast.
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    return str(tmp_path)


def test_skewed_day_is_split_and_small_days_share_a_partition(spark, monkeypatch):
    monkeypatch.setattr(partitioning, "USUAL_TASK_ROWS", 1000)
    day = F.date_from_unix_date(
        F.when(F.col("id") > 0, F.least("id", F.lit(500))).cast("int")
    )
    df = spark.range(10_000).select(
        F.col("id").alias("train_ident"), day.alias(schemas.DAY)
    )
    sizes = [
        n
        for _, n in rows(
            DayLayout.of(df).deal(df).groupBy(F.spark_partition_id()).count()
        )
    ]
    assert len(sizes) == 10 and sum(sizes) == 10_000 and max(sizes) < 1200


def test_build_deduplicates_log_once_and_shuffles_fact_once(spark, lake, archive):
    stations = queries.stg_train_stations(spark, archive)
    staged = staging.stage_log(Archive(spark, archive).log())
    with written_plans() as plans:
        marts = building.write_marts(lake, staged, stations)

    assert len(re.findall("WindowGroupLimit.*Final", "".join(plans))) == 1
    (fact_plan,) = (plan for plan in plans if "SortMergeJoin" in plan)
    assert (
        len(re.findall(" Exchange ", fact_plan)) == 2 and "REBALANCE" not in fact_plan
    )
    assert len(list_data_files(lake.mart(PASSAGES).folder.path)) <= 7
    assert_same_rows(marts[PASSAGES], queries.fct_train_passages(spark, archive))


def test_null_check_join_is_partitioned_by_row_count(spark, archive):
    counts = queries.check_not_null(spark, archive)
    assert "hashpartitioning(_digest" not in get_physical_plan(counts)
    assert re.search(
        r"Exchange .*_task.*, 5\), REPARTITION_BY_NUM", get_physical_plan(counts)
    )
    assert set(rows(counts.filter(F.col("model") == PASSAGES), "n_rows", "n_null")) == {
        (240, 0)
    }


def test_refresh_merges_and_partitions_in_one_shuffle(spark, lake, archive):
    log = Archive(spark, archive).log()
    stations = queries.stg_train_stations(spark, archive)
    for load in (2, 1):
        with written_plans() as plans:
            building.refresh_marts(
                lake, log.filter(F.col("load_seq") == load), stations
            )
        *merge_plans, _trains_plan, _fact_plan, _summary_plan = plans
        assert "".join(merge_plans).count(" Exchange ") == 1
    assert_same_rows(
        lake.mart(PASSAGES).read(), queries.fct_train_passages(spark, archive)
    )
