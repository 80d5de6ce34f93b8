"""Test that build, refresh and publish jobs are idempotent, restartable and incremental."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from railtally import schemas
from railtally.jobs import building, daily, log_upkeep, raw_tables, serving
from railtally.operators.merge import union_evolving
from railtally.plans import staging, versions
from railtally.sources.archive import Archive
from railtally.sources.lake import (
    DAILY_SUMMARY,
    MARTS,
    PASSAGES,
    STAGED_STATIONS,
    TRAINS,
)
from railtally.statements import statement
from tests.comparing import assert_same_rows, open_archive
from tests.making import (
    get_current_snapshot,
    list_data_files,
    make_df,
    make_log_df,
    make_log_record,
    response,
    make_responses_df,
    collect_row_set,
    rows,
    sent,
)
from tests.stopping import SimulatedCrash, fail_midway, stop_after

MONDAY = date(2026, 7, 13)
TUESDAY = date(2026, 7, 14)
TWO_DAY_LOG = [
    make_log_record("1", "Srp", "Avgang", "13 08:00", 2, product="Natt", to="Y"),
    make_log_record(
        "1", "Srp", "Avgang", "14 08:00", 2, product="Natt", to="Y", actual="14 08:07"
    ),
]


@pytest.fixture
def stations(spark):
    raw = make_df(spark, [("Srp", "Skurup", None, True, False)], schemas.RAW_STATIONS)
    return staging.stage_stations(raw)


def test_daily_refresh_recovers_from_crash_in_each_stage(
    spark, lake, awkward_archive, tmp_path
):
    archive = Archive(spark, awkward_archive)
    serving_dir = str(tmp_path / "serving")
    raw_tables.import_announcements(lake, archive.announcements(), archive.children())
    raw_tables.import_stations(lake, archive.stations())

    def run_refresh():
        return daily.daily_refresh(
            lake,
            archive.announcement_responses(),
            archive.station_responses(),
            serving_dir,
        )

    for crash_point in (
        "raw/train_announcements__",
        "raw/train_stations",
        f"mart/{PASSAGES}",
        "/serving/",
    ):
        with stop_after(crash_point), pytest.raises(SimulatedCrash):
            run_refresh()
    report = run_refresh()

    expected = (
        open_archive(awkward_archive).sql(statement("daily_refresh")).to_arrow_table()
    )
    assert_same_rows(
        serving.served_table(spark, serving_dir, DAILY_SUMMARY).read(), expected
    )
    assert report.checks.count() == 10
    assert dict(rows(report.published))[PASSAGES] == lake.announcements.read().count()
    assert (
        spark.table("stg_train_announcements").count()
        == lake.announcements.read().count()
    )


def test_incremental_daily_refresh_preserves_other_partitions(spark, lake, tmp_path):
    serving_dir = str(tmp_path / "serving")

    def run_refresh(api_response):
        feeds = make_responses_df(spark, api_response), make_responses_df(spark)
        return daily.daily_refresh(lake, *feeds, serving_dir, loaded_days_only=True)

    run_refresh(
        response(
            1,
            [sent("1", advertised=f"{day} 08:00", Operator="Alfa") for day in (13, 14)],
        )
    )
    monday_files = {name for name in list_data_files(tmp_path) if str(MONDAY) in name}
    revision = response(2, [sent("1"), sent("2")])
    with stop_after(f"mart/{PASSAGES}"), pytest.raises(SimulatedCrash):
        run_refresh(revision)
    published_counts = dict(rows(run_refresh(revision).published))

    assert published_counts == {
        TRAINS: 1,
        PASSAGES: 3,
        DAILY_SUMMARY: 2,
        STAGED_STATIONS: 0,
    }
    assert len(monday_files) == 7 and monday_files <= list_data_files(tmp_path)
    summary = serving.served_table(spark, serving_dir, DAILY_SUMMARY).read()
    actual = collect_row_set(summary, "operating_day", "train_type", "n_trains")
    assert actual == {(MONDAY, "Övrigt", 1), (TUESDAY, None, 2)}


def test_refresh_rewrites_only_affected_partitions(spark, lake, stations):
    assert building.refresh_marts(lake, make_log_df(spark, TWO_DAY_LOG), stations) == [
        MONDAY,
        TUESDAY,
    ]
    monday_files = {name for name in list_data_files(lake.root) if str(MONDAY) in name}
    revision = make_log_df(
        spark,
        [
            make_log_record("1", "Srp", "Avgang", "14 08:00", 3),
            make_log_record("1", "Srp", "Avgang", "14 08:00", 1, product="Stale"),
        ],
    )
    with stop_after(f"mart/{TRAINS}"), pytest.raises(SimulatedCrash):
        building.refresh_marts(lake, revision, stations)
    assert building.refresh_marts(lake, revision, stations) == [TUESDAY]

    assert len(monday_files) == 4 and monday_files <= list_data_files(lake.root)
    assert rows(lake.mart(TRAINS).read(), "operating_day") == [(MONDAY,)]
    summary = collect_row_set(
        lake.mart(DAILY_SUMMARY).read(), "operating_day", "train_type", "avg_delay_min"
    )
    assert summary == {(MONDAY, "Natt", None), (TUESDAY, None, None)}


def test_published_snapshots_are_self_contained_and_replace_older_ones(
    spark, lake, stations, tmp_path
):
    serving_dir = str(tmp_path / "serving")
    reports_dir = str(tmp_path / "reports")

    def build_marts(records):
        building.write_marts(
            lake, staging.stage_log(make_log_df(spark, records)), stations
        )

    for records in (TWO_DAY_LOG, TWO_DAY_LOG[1:]):
        build_marts(records)
        counts = dict(rows(serving.publish(lake, stations, serving_dir)))
        assert counts == dict.fromkeys(MARTS, len(records)) | {STAGED_STATIONS: 1}
    for name in MARTS:
        mart = lake.mart(name).read()
        snapshot = spark.read.parquet(get_current_snapshot(f"{serving_dir}/{name}"))
        assert_same_rows(snapshot.select(*mart.columns), mart)

    with pytest.raises(ValueError):
        serving.publish(lake, stations, f"file://{lake.root}/mart/")

    build_marts([])
    for day_pattern, n_departures in (("%", 1), (str(MONDAY), 0)):
        counts = dict(
            rows(
                serving.refresh_dashboard(
                    spark, serving_dir, reports_dir, "Skurup", day_pattern
                )
            )
        )
        assert len(counts) == 9 and counts["departure_board"] == n_departures
    punctuality = spark.read.parquet(
        get_current_snapshot(f"{reports_dir}/punctuality_overall")
    )
    assert rows(punctuality) == [(7.0, 0.0, 7)]


def test_readers_see_previous_snapshot_after_partial_write_failure(
    spark, lake, stations, tmp_path
):
    serving_dir = str(tmp_path / "serving")
    reports_dir = str(tmp_path / "reports")

    def build_marts(records):
        building.write_marts(
            lake, staging.stage_log(make_log_df(spark, records)), stations
        )

    def refresh_and_read_published():
        serving.refresh_dashboard(spark, serving_dir, reports_dir, "Skurup")
        board = serving.served_table(spark, reports_dir, "departure_board").read()
        row_counts = {
            serving.served_table(spark, serving_dir, name).read().count()
            for name in MARTS
        }
        return row_counts, rows(board, "delay_minutes")

    build_marts(TWO_DAY_LOG[:1])
    serving.publish(lake, stations, serving_dir)
    with fail_midway(f"mart/{PASSAGES}"), pytest.raises(
        PySparkException, match="failed midway"
    ):
        build_marts(TWO_DAY_LOG)
    assert rows(lake.mart(PASSAGES).read(), "operating_day") == [(MONDAY,)]

    build_marts(TWO_DAY_LOG)
    for name in (PASSAGES, DAILY_SUMMARY):
        with fail_midway(f"serving/{name}"), pytest.raises(
            PySparkException, match="failed midway"
        ):
            serving.publish(lake, stations, serving_dir)
    assert refresh_and_read_published() == ({1}, [(None,)])

    previous_snapshot = serving.served_table(spark, serving_dir, PASSAGES).read()
    serving.publish(lake, stations, serving_dir)
    assert refresh_and_read_published() == ({2}, [(7,)])
    assert previous_snapshot.count() == 1


def test_refresh_preserves_out_of_range_dates(spark, lake, stations):
    sentinel_timestamps = ["0001-01-01 00:00+00:00", "9999-12-31 23:59:59+00:00"]
    for load_seq in (1, 2):
        records = [
            make_log_record(str(load_seq), "Srp", "Avgang", ts, load_seq)
            for ts in sentinel_timestamps
        ]
        days = building.refresh_marts(lake, make_log_df(spark, records), stations)
    assert days == [date.min, "+10000-01-01"]
    summary = (
        lake.mart(DAILY_SUMMARY).read().selectExpr("string(operating_day)", "n_trains")
    )
    assert collect_row_set(summary) == {("0001-01-01", 2), ("+10000-01-01", 2)}


def test_log_compaction_preserves_merge_result_and_is_idempotent(
    spark, lake, awkward_archive
):
    log = Archive(spark, awkward_archive).log()
    log_upkeep.compact_log(lake, log)
    compacted = log_upkeep.compacted_log_table(lake).read().select(*log.columns)
    assert compacted.exceptAll(log).isEmpty()
    assert (
        versions.changed_versions(compacted).count() == compacted.count() < log.count()
    )
    assert_same_rows(staging.stage_log(compacted), staging.stage_log(log))

    n_compacted = compacted.count()
    with_duplicates = union_evolving(log_upkeep.compacted_log_table(lake).read(), log)
    recompaction_totals = log_upkeep.compact_log(lake, with_duplicates).groupBy().sum()
    assert rows(recompaction_totals)[0][:2] == (n_compacted + log.count(), n_compacted)
