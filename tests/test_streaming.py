"""Check that streams match batch results despite out-of-order data, duplicates and restarts."""

import json
import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from railtally.plans import marts, staging
from railtally.plans.queries import stg_train_stations
from railtally.schemas import DAY
from railtally.sources import landing
from railtally.sources.archive import Archive
from railtally.statements import statement
from railtally.streaming import ingest, journal, monitoring, traffic
from tests.archives import write_archive
from tests.comparing import assert_same_rows, open_archive
from tests.making import (
    parse_instant,
    list_data_files,
    make_df,
    make_log_df,
    make_log_record,
    response,
    collect_row_set,
    rows,
    sent,
)
from tests.stopping import fail_midway, stop_after
from tests.watching import written_scans


def make_out_of_order_batches(df):
    """Return batches with interleaved polls, newest first; the last contains only duplicates."""
    in_first_batch = (F.col("load_seq") > 60) | (F.col("load_seq") % 7 == 0)
    return [
        df.filter(in_first_batch),
        df.filter(~in_first_batch),
        df.filter(F.col("load_seq") % 2 == 0),
    ]


def build_all_views(lake, stations_df):
    return [
        traffic.DailySummary(lake, stations_df),
        traffic.DepartureBoards(lake, stations_df),
        traffic.DelayAlerts(lake),
        traffic.TrainPositions(lake, stations_df),
        traffic.SlidingPunctuality(lake),
        monitoring.FeedVolume(lake),
        monitoring.StationSilences(lake),
    ]


def assert_views_match_sql(views, archive):
    database = open_archive(archive)
    for view in views:
        assert_same_rows(
            view.read(), database.sql(statement(f"stream_{view.name}")).to_arrow_table()
        )


@pytest.fixture
def no_stations(spark):
    return make_df(spark, [], "location_signature string, station_name string")


def test_shared_stream_views_handle_out_of_order_data_duplicates_and_restarts(
    spark, lake, awkward_archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(journal, "BATCHES_PER_COMPACTION", 3)
    landing_dir = str(tmp_path / "landing")
    views = build_all_views(lake, stg_train_stations(spark, awkward_archive))
    # The third batch also triggers compaction and is interrupted during it.
    failure_points_by_batch = [
        ["live/latest_poll"],
        ["live/current_announcements", "live/station_contacts"],
        ["staging/daily_summary"],
    ]
    for batch_df, failure_points in zip(
        make_out_of_order_batches(Archive(spark, awkward_archive).log()),
        failure_points_by_batch,
    ):
        landing.land_polls(batch_df, landing_dir)
        for failure_point in failure_points:
            with stop_after(failure_point), pytest.raises(
                StreamingQueryException, match="stopped"
            ):
                ingest.follow_polls(lake, landing_dir, views).awaitTermination()
        ingest.follow_polls(lake, landing_dir, views).awaitTermination()
    assert_views_match_sql(views, awkward_archive)


def test_small_poll_does_not_rewrite_entire_day(spark, lake, no_stations, tmp_path):
    def generate_train_records(train, load_seq, delay_minutes):
        start = parse_instant("14 05:00") + timedelta(minutes=train)
        for stop_index, code in enumerate(["Hb", "Sea", "Lmm", "Srp", "Y"]):
            time = start + timedelta(minutes=7 * stop_index)
            delayed_time = time + timedelta(minutes=delay_minutes)
            time_fields = (
                {"actual": delayed_time} if train < 500 else {"estimated": delayed_time}
            )
            yield make_log_record(
                str(train),
                code,
                "Avgang",
                time,
                load_seq,
                operator="Alfa",
                **time_fields,
            )

    # Add two sentinel timestamps whose operating days fall at or beyond the date range limits.
    sentinel_times = ["0001-01-01 00:00+00:00", "9999-12-31 23:59:59+00:00"]
    day_records = [
        row
        for train in range(1000)
        for row in generate_train_records(train, 1, train % 9)
    ]
    day_records += [
        make_log_record("1", "Srp", "Avgang", time, 1, estimated=time)
        for time in sentinel_times
    ]
    poll_records = [
        *generate_train_records(7, 2, 0),
        *generate_train_records(600, 2, 30),
    ]
    poll_records += [
        make_log_record("2", "Srp", "Avgang", time, 2, actual="14 08:00")
        for time in sentinel_times
    ]
    log = [
        {"record_seq": record_seq, **row}
        for record_seq, row in enumerate(day_records + poll_records)
    ]

    views = build_all_views(lake, no_stations)
    landing_dir = str(tmp_path / "landing")
    for records in (log[: len(day_records)], log[len(day_records) :]):
        existing_files = list_data_files(lake.root)
        ingest.replay_polls(
            lake, make_log_df(spark, records), landing_dir, views, runs=1
        )
    new_file_metadata = (
        pq.read_metadata(f"{lake.root}/{name}")
        for name in list_data_files(lake.root) - existing_files
    )
    assert (
        sum(metadata.num_rows for metadata in new_file_metadata) < len(day_records) / 20
    )
    assert_views_match_sql(views, write_archive(tmp_path, {"announcement_log": log}))


def test_summary_merges_once_before_and_once_after_batch(
    spark, lake, no_stations, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    views = [traffic.DailySummary(lake, no_stations)]
    poll = [
        make_log_record(train, "Srp", "Avgang", "14 08:00", operator="Alfa")
        for train in "123"
    ]
    landing.land_polls(make_log_df(spark, poll), landing_dir)
    with written_scans() as scans:
        query = ingest.follow_polls(lake, landing_dir, views)
        query.awaitTermination()
    assert sum(
        progress["numInputRows"] for progress in query.recentProgress
    ) == 2 * len(poll)
    assert sum("live/current_announcements" in scan.path for scan in scans) == 2
    assert rows(views[0].read(), "n_trains") == [(3,)]


def test_summary_handles_nulls_duplicates_and_empty_batch(spark, lake, no_stations):
    first_poll = [
        make_log_record(
            "1", "Srp", "Ankomst", "14 07:58", actual="14 08:05", canceled=True
        ),
        make_log_record("1", "Srp", "Avgang", "14 08:00", to="Y"),
        make_log_record("1", None, None, "14 08:30"),
        make_log_record("2", "Srp", "Avgang", "14 09:00", product="Natt"),
        make_log_record("2", "Sea", "Avgang", "14 09:10", traffic="Gods"),
    ]
    # Train 1 gets its type from another station, and an update clears train 2's type.
    second_poll = [
        make_log_record("1", "Sea", "Avgang", "14 08:10", 2, product="Pågatåg"),
        make_log_record("2", "Srp", "Avgang", "14 09:00", 2),
    ]
    null_train_record = make_log_record(
        None, "Srp", "Avgang", "14 10:00", operator="Alfa"
    )
    summary = traffic.DailySummary(lake, no_stations)
    for poll in (
        [*first_poll, null_train_record],
        [],
        second_poll + second_poll + first_poll,
    ):
        ingest.replay_polls(
            lake, make_log_df(spark, poll), f"{lake.root}/landing", [summary], runs=1
        )

    staged_df = staging.stage_log(make_log_df(spark, first_poll + second_poll))
    fact_df = marts.build_passages(
        staged_df, no_stations, marts.build_train_dimension(staged_df)
    )
    assert_same_rows(summary.read(), marts.build_daily_summary(fact_df))


def test_failed_overwrite_preserves_previous_board(spark, lake, no_stations):
    boards = traffic.DepartureBoards(lake, no_stations)

    def ingest_departure(train):
        poll_df = make_log_df(
            spark, [make_log_record(train, "Srp", "Avgang", "14 08:00", int(train))]
        )
        ingest.replay_polls(lake, poll_df, f"{lake.root}/landing", [boards], runs=1)

    ingest_departure("1")
    with fail_midway("live/departure_boards"), pytest.raises(StreamingQueryException):
        ingest_departure("2")
    assert rows(boards.read(), "train_ident") == [("1",)]
    ingest_departure("3")
    assert collect_row_set(boards.read(), "place", "train_ident") == {
        (1, "1"),
        (2, "2"),
        (3, "3"),
    }


def test_compaction_shrinks_journal_but_excludes_current_batch(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(journal, "BATCHES_PER_COMPACTION", 4)
    counts = journal.Journal(lake, "counts", ["key"], None)
    for batch_id in range(4):
        counts.append(make_df(spark, [("a", batch_id)], "key string, n int"), batch_id)
    assert counts.table.read().count() == 2
    assert rows(counts.read()) == [("a", 3)] and rows(counts.read(before=3)) == [
        ("a", 2)
    ]


def test_response_stream_handles_malformed_files_and_restart(
    spark, lake, awkward_archive, tmp_path
):
    landing_dir = tmp_path / "landing"
    first_batch_df, *remaining_batches = make_out_of_order_batches(
        Archive(spark, awkward_archive).announcement_responses()
    )
    landing.land_responses(first_batch_df, str(landing_dir))
    with stop_after("live/announcements"), pytest.raises(
        StreamingQueryException, match="stopped after"
    ):
        ingest.follow_responses(lake, str(landing_dir)).awaitTermination()

    # Add a synthetic non-JSON file.
    (landing_dir / "junk.json").write_text("<html>\n")
    for batch_df in remaining_batches:
        landing.land_responses(batch_df, str(landing_dir))
    query = ingest.follow_responses(
        lake, str(landing_dir), ingest.Pace(1, "10 milliseconds")
    )
    query.processAllAvailable()
    query.stop()

    assert query.lastProgress["batchId"] >= 3
    expected = open_archive(awkward_archive).sql(
        statement("stream_ingest_announcements")
    )
    assert_same_rows(
        ingest.announcement_journal(lake).read().drop(DAY), expected.to_arrow_table()
    )


def test_ingests_old_files_and_sentinel_timestamps(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    times = [
        "2026-07-14T08:00:00Z",
        "0001-01-01T00:00:00+02:00",
        "9999-12-31T23:59:59Z",
    ]
    for load_seq, time in enumerate(times):
        file = landing_dir / f"{load_seq}.json"
        raw_response = response(load_seq, [sent(AdvertisedTimeAtLocation=time)])
        file.write_text(json.dumps(raw_response, default=datetime.isoformat))
        os.utime(file, (file.stat().st_mtime - load_seq * 30 * 86_400,) * 2)
        ingest.follow_responses(lake, str(landing_dir)).awaitTermination()
    assert collect_row_set(ingest.announcement_journal(lake).read(), "load_seq") == {
        (0,),
        (1,),
        (2,),
    }


def test_revision_retracts_previous_results(spark, lake):
    stations_df = make_df(spark, [], "location_signature string, station_name string")
    alerts = traffic.DelayAlerts(lake)
    positions = traffic.TrainPositions(lake, stations_df)
    windows = traffic.SlidingPunctuality(lake)
    silences = monitoring.StationSilences(lake)

    def ingest_records(*records, views=(alerts, positions, windows, silences)):
        ingest.replay_polls(
            lake, make_log_df(spark, records), f"{lake.root}/landing", views, runs=1
        )

    ingest_records(
        make_log_record(
            "1", "Sea", "Avgang", "12 08:00", 1, actual="12 08:00", fetched="12 09:00"
        ),
        make_log_record("1", "Srp", "Avgang", "14 00:05", 2, fetched="14 05:00"),
        make_log_record(
            "1", "Srp", "Avgang", "14 00:05", 3, actual="14 00:25", fetched="14 07:00"
        ),
    )
    assert rows(alerts.read(), "kind", "delay_minutes", "still_active") == [
        ("late", 20, True)
    ]
    assert rows(positions.read(), "location_signature") == [("Srp",)]
    assert ("Srp", parse_instant("13 23:15"), 1, 0, 20) in collect_row_set(
        windows.read()
    )
    assert rows(silences.read(), "silent_minutes") == [(120,)]

    ingest_records(
        make_log_record("1", "Srp", "Avgang", "14 00:05", 4, fetched="14 06:00")
    )
    assert rows(alerts.read(), "kind", "delay_minutes", "still_active") == [
        ("late", 20, False)
    ]
    assert rows(positions.read(), "location_signature") == [("Sea",)]
    assert set(rows(windows.read(), "location_signature")) == {("Sea",)}
    assert rows(silences.read()) == []

    with pytest.raises(ValueError, match="views"):
        ingest_records(views=[alerts, monitoring.FeedVolume(lake)])
