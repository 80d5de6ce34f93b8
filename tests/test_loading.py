"""Test the loader's filtering, upserts and crash recovery on synthetic responses."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from railtally import DEFAULT, schemas
from railtally.jobs import queries, raw_tables
from railtally.jobs.audit import audit_responses
from railtally.jobs.loading import (
    LoadWindow,
    load_announcements,
    load_stations,
    execute_load_runs,
)
from railtally.plans.load_runs import resolve_windows
from railtally.plans.queries import check_child_tables
from tests.making import (
    parse_instant,
    list_data_files,
    make_df,
    response,
    make_responses_df,
    collect_row_set,
    rows,
    sent,
)
from tests.stopping import SimulatedCrash, stop_after
from tests.watching import written_scans


def to(*codes):
    return [{"LocationName": code} for code in codes]


def load(lake, *responses, **options):
    return load_announcements(
        lake, make_responses_df(lake.spark, *responses), **options
    ).written


def read_stored_rows(lake, *columns):
    return collect_row_set(
        lake.announcements.read(), "advertised_train_ident", *columns
    )


def children(lake, name="to_location", field="location_name"):
    parents = lake.announcements.read().withColumnRenamed("row_id", "parent_id")
    joined = lake.child(name).read().join(parents, "parent_id", "left")
    return collect_row_set(joined, "advertised_train_ident", "list_idx", field)


FIRST_RESPONSE = response(
    1,
    [
        sent("1", TrackAtLocation="1", ToLocation=to("Y", "Si")),
        sent("2", TrackAtLocation="2", ToLocation=to("Hb")),
        sent("3", advertised="13 08:00", ToLocation=to("Kg")),
    ],
)
SECOND_RESPONSE = response(2, [sent("1", ToLocation=[]), sent("4", ToLocation=to("Y"))])
EXPECTED_MERGED_ROWS = {("1", None), ("2", "2"), ("3", None), ("4", None)}
EXPECTED_MERGED_CHILD_ROWS = {("2", 0, "Hb"), ("3", 0, "Kg"), ("4", 0, "Y")}


def test_upsert_replaces_row_and_children_and_preserves_other_partitions(lake):
    load(lake, FIRST_RESPONSE)
    other_day_files = {
        name for name in list_data_files(lake.root) if "2026-07-13" in name
    }
    outcomes = load(lake, SECOND_RESPONSE)
    assert collect_row_set(outcomes, "outcome") == {("replaced",), ("inserted",)}
    assert read_stored_rows(lake, "track_at_location") == EXPECTED_MERGED_ROWS
    assert children(lake) == EXPECTED_MERGED_CHILD_ROWS
    assert other_day_files and other_day_files <= list_data_files(lake.root)


def test_loads_are_order_independent_and_idempotent(lake):
    for responses in (
        [SECOND_RESPONSE],
        [FIRST_RESPONSE],
        [FIRST_RESPONSE, SECOND_RESPONSE, SECOND_RESPONSE],
    ):
        load(lake, *responses)
    assert read_stored_rows(lake, "track_at_location") == EXPECTED_MERGED_ROWS
    assert children(lake) == EXPECTED_MERGED_CHILD_ROWS


def test_reload_is_noop_unless_it_reads_more_fields(lake):
    api_response = response(1, [sent("1", Zone="A")])
    load(lake, api_response)
    load(lake, api_response, all_fields=True)
    files_before = list_data_files(lake.root)
    assert load(lake, api_response).isEmpty()
    assert list_data_files(lake.root) == files_before
    assert read_stored_rows(lake, "zone") == {("1", "A")}


def test_upsert_can_delete_last_child_row_in_partition(lake):
    load(lake, response(1, [sent("1", ToLocation=to("Y"))]))
    load(lake, response(2, [sent("1"), sent("1", advertised="14 08:10")]))
    assert children(lake) == set()
    assert read_stored_rows(lake, "advertised_time_at_location") == {
        ("1", parse_instant("14 08:00")),
        ("1", parse_instant("14 08:10")),
    }


@pytest.mark.parametrize(
    ("window", "days"),
    [
        (LoadWindow(), {13, 14, 15}),
        (LoadWindow(days_back=0), {14, 15}),
        (LoadWindow(days_back=2), {12, 13, 14, 15}),
        (LoadWindow(date(2026, 7, 11), date(2026, 7, 12)), {11, 12}),
    ],
)
def test_load_filters_by_window_and_configured_stations(lake, window, days):
    lake = replace(lake, config=replace(DEFAULT, stations=("Y",)))
    records = [
        sent(str(day), code, f"{day} 00:00")
        for day in range(10, 18)
        for code in ("Y", "Srp")
    ]
    load(
        lake,
        response(1, records),
        response(2, [sent("failed", "Y")], status=503),
        window=window,
    )
    assert read_stored_rows(lake) == {(str(day),) for day in days}


@pytest.mark.parametrize(
    "arguments",
    [
        (date(2026, 7, 1), None, None),
        (None, date(2026, 7, 1), None),
        (date(2026, 7, 1), date(2026, 7, 2), 0),
    ],
)
def test_rejects_incomplete_and_conflicting_windows(arguments):
    with pytest.raises(ValueError):
        LoadWindow(*arguments)


def test_run_arguments_resolve_to_whole_local_days(spark):
    cases = [
        ({}, "ok", 73),
        ({"days_back": 0}, "ok", 49),
        ({"days_back": -3, "from_date": "", "to_date": ""}, "ok", -24),
        ({"from_date": "2026-03-29", "to_date": "2026-03-29"}, "ok", 23),
        ({"feeds": "All", "to_date": "x"}, "bad_feeds", None),
        ({"to_date": "x", "days_back": 1}, "half_range", None),
        ({"from_date": "x", "to_date": "x", "days_back": 1}, "conflict", None),
        ({"from_date": "2026-10-5", "to_date": "2026-10-06"}, "bad_date", None),
        ({"from_date": "2026-10-05", "to_date": "2026-10-06\n"}, "bad_date", None),
        ({"from_date": "0001-01-01", "to_date": "0001-01-01"}, "ok", 24),
        ({"from_date": "0000-12-31", "to_date": "2026-10-06"}, "bad_date", None),
        ({"from_date": "2026-10-05", "to_date": "9999-12-31"}, "bad_date", None),
        ({"days_back": -(2**31)}, "bad_date", None),
    ]
    started_at = parse_instant("2026-10-25 00:30+02:00")
    runs = [
        {"load_seq": 1, "started_at": started_at, **arguments}
        for arguments, *_ in cases
    ]
    windows = resolve_windows(make_df(spark, runs, schemas.LOAD_RUNS))
    assert rows(windows, "status", "window_hours") == [case[1:] for case in cases]


def test_load_rejects_time_zone_mismatch(lake):
    load(lake, FIRST_RESPONSE)
    with pytest.raises(ValueError, match="Europe/Stockholm"):
        load(replace(lake, config=replace(DEFAULT, time_zone="UTC")), SECOND_RESPONSE)


def test_crash_during_staging_leaves_raw_tables_unchanged(lake):
    load(lake, FIRST_RESPONSE)
    files_before = list_data_files(f"{lake.root}/raw")
    with stop_after("/staging/", 3), pytest.raises(SimulatedCrash):
        load(lake, SECOND_RESPONSE)
    raw_tables.recover_interrupted_merge(lake)
    assert list_data_files(f"{lake.root}/raw") == files_before


def test_crash_during_commit_loses_no_data(lake):
    load(lake, FIRST_RESPONSE)
    with stop_after("/raw/", 2), pytest.raises(SimulatedCrash):
        load(lake, SECOND_RESPONSE)
    # Simulate the worst case: the partition's old files are deleted and the new ones are missing.
    lake.announcements.replace(lake.announcements.read().limit(0), [date(2026, 7, 14)])
    load(lake)
    assert read_stored_rows(lake, "track_at_location") == EXPECTED_MERGED_ROWS
    assert children(lake) == EXPECTED_MERGED_CHILD_ROWS


def test_reimport_does_not_overwrite_loaded_rows(spark, lake):
    key = dict(
        zip(schemas.MERGE_KEY, ("1", "Srp", "Avgang", parse_instant("14 08:00")))
    )
    parents = make_df(spark, [{"row_id": "x", **key}], schemas.RAW_ANNOUNCEMENTS)
    locations = make_df(
        spark,
        [("x", 1, "Old"), ("orphan", 0, "Lost")],
        schemas.RAW_CHILDREN["to_location"],
    )
    raw_tables.import_announcements(lake, parents, {"to_location": locations})
    assert children(lake) == {("1", 1, "Old"), (None, 0, "Lost")}
    load(lake, response(1, [sent("1", ToLocation=to("New"))]))
    raw_tables.import_announcements(lake, parents, {"to_location": locations})
    assert children(lake) == {("1", 0, "New"), (None, 0, "Lost")}


def make_station_response(load_seq, **names):
    records = [
        {"LocationSignature": code, "AdvertisedLocationName": name}
        for code, name in names.items()
    ]
    return response(load_seq, records, kind="TrainStation")


def test_stations_are_upserted_but_never_deleted(spark, lake):
    for api_response in (
        make_station_response(2, Srp="Skurup", Y="Ystad"),
        make_station_response(3, Y=None),
        make_station_response(1, Srp="Old", Si="S"),
    ):
        load_stations(lake, make_responses_df(spark, api_response))
    actual = collect_row_set(
        lake.stations.read(), "location_signature", "advertised_location_name"
    )
    assert actual == {("Srp", "Skurup"), ("Y", None), ("Si", "S")}


def test_rejected_and_failed_runs_write_nothing(spark, lake):
    started_at = parse_instant("14 12:00")
    runs = [
        (1, started_at, "all"),
        (2, started_at, "all"),
        (3, started_at, None, "2026-07-14"),
        (4, started_at, "stations"),
    ]
    announcements = make_responses_df(
        spark, *(response(n, [sent(str(n))] * 2) for n in range(1, 6))
    )
    stations = make_responses_df(
        spark, *(make_station_response(n, **{f"S{n}": "Name"}) for n in (1, 3, 4, 5))
    )

    def execute_runs(selected_runs):
        return collect_row_set(
            execute_load_runs(
                lake,
                make_df(spark, selected_runs, schemas.LOAD_RUNS),
                announcements,
                stations,
            )
        )

    assert execute_runs(runs) == {
        (1, "loaded", 1, 1),
        (2, "failed", 0, 0),
        (3, "rejected", 0, 0),
        (4, "loaded", 0, 1),
    }
    assert read_stored_rows(lake) == {("1",)}
    assert collect_row_set(lake.stations.read(), "location_signature") == {
        ("S1",),
        ("S4",),
    }
    files_before = list_data_files(lake.root)
    execute_runs(runs[1:3])
    assert list_data_files(lake.root) == files_before


@pytest.mark.parametrize("stored_load, n_comparisons", [(0, 0), (2, 1)])
def test_stale_records_are_filtered_once_for_all_tables(
    lake, stored_load, n_comparisons
):
    load(lake, response(stored_load, [sent("1", TrackAtLocation="9")]))
    with written_scans() as scans:
        load(lake, FIRST_RESPONSE)
    assert sum(scan.columns == ["row_id", "wins"] for scan in scans) == n_comparisons
    expected_track = "9" if stored_load > FIRST_RESPONSE["load_seq"] else "1"
    assert read_stored_rows(lake, "track_at_location") == {
        ("1", expected_track),
        ("2", "2"),
        ("3", None),
    }


def test_runs_read_each_response_once_including_empty_and_duplicate_ones(spark, lake):
    # Synthetic responses: a duplicated one with invalid records, and several with nothing to load.
    valid_response = response(1, [sent("1", ToLocation=to("Y")), sent(None), None])
    responses = [
        valid_response,
        valid_response,
        response(2, []),
        response(3, None),
        response(4, ""),
    ]
    responses.append(response(None, [sent("2")]))
    n_read = spark.sparkContext.accumulator(0)
    counting_rdd = make_responses_df(spark, *responses).rdd.map(
        lambda row: n_read.add(1) or row
    )
    runs = make_df(
        spark,
        [(n, parse_instant("14 12:00")) for n in (1, 2, 3, 4, None)],
        schemas.LOAD_RUNS,
    )

    report = execute_load_runs(
        lake, runs, counting_rdd.toDF(schemas.RESPONSES), make_responses_df(spark)
    )
    failed_runs = {(n, "failed", 0, 0) for n in (3, 4, None)}
    assert collect_row_set(report) == {
        (1, "loaded", 1, 0),
        (2, "loaded", 0, 0),
        *failed_runs,
    }
    assert read_stored_rows(lake) == {("1",)} and children(lake) == {("1", 0, "Y")}
    assert n_read.value == len(responses)
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_invalid_responses_and_records_are_quarantined(spark, lake):
    valid_response = response(1, [sent(), sent(None), sent(), None])
    responses = make_responses_df(
        spark,
        valid_response,
        valid_response,
        response(2, "<html>"),
        response(3, [sent()], status=500),
    )
    assert collect_row_set(audit_responses(lake, responses)) == {
        (1, "ok", 2, 4, 2, 1),
        (2, "malformed", 1, 0, 0, 0),
        (3, "http_error", 1, 0, 0, 0),
    }
    quarantined_responses = lake.table("quarantine", "responses").read()
    assert collect_row_set(quarantined_responses, "load_seq", "status") == {
        (2, "malformed"),
        (3, "http_error"),
    }
    assert ("<html>",) in rows(quarantined_responses, "body")
    quarantined_records = sorted(rows(lake.table("quarantine", "records").read()))
    assert [
        (n, position, json.loads(text)) for n, position, text in quarantined_records
    ] == [
        (1, 1, sent(None)),
        (1, 3, None),
    ]


def test_unknown_fields_become_typed_columns_and_child_tables(lake):
    load(lake, response(1, [sent("old", advertised="13 08:00")]))
    records_with_new_fields = [
        sent(
            "1",
            Zone="A",
            VehicleSet={"CarCount": 2, "Load": 1},
            Seen="2026-07-14T06:00:00Z",
            Tags=["x", "y"],
        ),
        sent(
            "2",
            Zone=2,
            VehicleSet={"Load": 0.5},
            ToLocation=[{"LocationName": "Y", "Via": {"Code": 7}}],
        ),
    ]
    load(lake, response(2, records_with_new_fields), all_fields=True)
    assert read_stored_rows(
        lake, "zone", "vehicle_set__car_count", "vehicle_set__load", "seen"
    ) == {
        ("old", None, None, None, None),
        ("1", "A", 2, 1.0, parse_instant("14 08:00")),
        ("2", "2", None, 0.5, None),
    }
    assert children(lake, "tags", "value") == {("1", 0, "x"), ("1", 1, "y")}
    assert children(lake, "to_location", "via__code") == {("2", 0, 7)}

    load(
        lake, response(3, [sent("2", VehicleSet={"CarCount": "many"})]), all_fields=True
    )
    load(lake, response(4, [sent("1")]))
    assert read_stored_rows(
        lake, "vehicle_set__car_count", "vehicle_set__car_count__string"
    ) == {
        ("old", None, None),
        ("1", None, None),
        ("2", None, "many"),
    }
    assert children(lake, "tags", "value") == set()


def test_field_names_are_sanitized_against_path_traversal(lake):
    load(
        lake,
        response(1, [sent("1", **{"../../Up": [1], "it's `odd`": {"A": 1}})]),
        all_fields=True,
    )
    assert children(lake, "______up", "value") == {("1", 0, 1)}
    assert read_stored_rows(lake, "it_s__odd___a") == {("1", 1)}


def test_colliding_and_reserved_names_map_to_stable_columns(lake):
    def get_columns_by_value(train):
        (row,) = (
            lake.announcements.read()
            .filter(f"advertised_train_ident = '{train}'")
            .collect()
        )
        return {
            value: name
            for name, value in row.asDict().items()
            if str(value).startswith("of ")
        }

    names = [
        "ActivityID",
        "ActivityId",
        "RowId",
        "OperatingDay",
        "LoadSeq",
        "TrainOWNER",
        "Wins",
    ]
    names += ["Zone__String", "", "Long" * 100]
    load(
        lake,
        response(1, [sent("1", **{name: f"of {name}" for name in names})]),
        all_fields=True,
    )
    columns = get_columns_by_value("1")
    assert (
        len(set(columns.values())) == len(names)
        and columns["of ActivityId"] == "activity_id"
    )
    assert read_stored_rows(lake, "load_seq", "train_owner") == {("1", 1, None)}

    load(lake, response(2, [sent("2", ActivityID="of ActivityID")]), all_fields=True)
    assert get_columns_by_value("2").items() < columns.items()


def test_filtered_out_records_do_not_add_columns(lake):
    other_station_record = sent(
        "2", "Elsewhere", OperatingDay=1, **{f"F{n}": n for n in range(2100)}
    )
    load(lake, response(1, [sent("1", F0=0), other_station_record]), all_fields=True)
    assert read_stored_rows(lake, "f0") == {("1", 0)}
    assert "f1" not in lake.announcements.read().columns


def test_type_and_structure_mismatches_are_stored_in_separate_columns(lake):
    locations = [{"LocationName": "Y", "Priority": 1.5}]
    mismatched = sent(
        "1",
        Canceled="partly",
        Operator={"Name": "Alfa"},
        ToLocation=locations,
        Id=2**53 + 1,
    )
    load(
        lake,
        response(1, [mismatched, sent("2", Canceled=True, Id=0.5)]),
        all_fields=True,
    )
    assert read_stored_rows(
        lake, "canceled", "canceled__string", "operator", "operator__name", "id"
    ) == {
        ("1", None, "partly", None, "Alfa", "9007199254740993"),
        ("2", True, None, None, None, "0.5"),
    }
    assert children(lake, field="priority__string") == {("1", 0, "1.5")}


def test_nested_arrays_become_child_tables_replaced_with_their_parent(lake):
    def make_units(*seats_per_unit):
        return [
            {"Name": f"unit {seats}", "Cars": [{"Seats": n} for n in seats]}
            for seats in seats_per_unit
        ]

    def read_cars():
        parents = (
            lake.child("units")
            .read()
            .select(F.col("row_id").alias("parent_id"), "name")
        )
        joined = lake.child("units__cars").read().join(parents, "parent_id", "left")
        return collect_row_set(joined, "name", "list_idx", "seats")

    first_record = sent("1", Units=make_units([50, 60], [70]), Grid=[[[1, None]], []])
    load(
        lake,
        response(1, [first_record, sent("2", Units=make_units([9]))]),
        all_fields=True,
    )
    first_unit_cars = {("unit [50, 60]", 0, 50), ("unit [50, 60]", 1, 60)}
    assert read_cars() == {*first_unit_cars, ("unit [70]", 0, 70), ("unit [9]", 0, 9)}
    cells = lake.child("grid__value__value")
    assert collect_row_set(cells.read(), "list_idx", "value") == {(0, 1), (1, None)}

    load(lake, response(2, [sent("1", Units=make_units([80]))]), all_fields=True)
    assert read_cars() == {("unit [80]", 0, 80), ("unit [9]", 0, 9)}
    assert cells.read().isEmpty()


def test_execute_load_runs_supports_all_fields(spark, lake):
    runs = make_df(spark, [(1, parse_instant("14 12:00"))], schemas.LOAD_RUNS)
    responses = make_responses_df(
        spark, response(1, [sent("1", Zone="A")]), response(2, [sent(NoRun=1)])
    )
    report = execute_load_runs(
        lake, runs, responses, make_responses_df(spark), all_fields=True
    )
    assert rows(report) == [(1, "loaded", 1, 0)]
    assert read_stored_rows(lake, "zone") == {("1", "A")}
    assert "no_run" not in lake.announcements.read().columns


def test_open_schema_ingest_handles_schema_drift(spark, sample_archive):
    columns = queries.ingest_open_schema(spark, sample_archive).filter(
        "is_new AND n_values > 0"
    )
    new_columns = collect_row_set(columns, "table_name", "column_name", "data_type")
    assert ("train_announcements__composition__cars", "seats", "bigint") in new_columns
    assert ("train_announcements", "modified_time", "timestamp") in new_columns


def test_open_schema_ingest_matches_regular_load_row_counts(spark, awkward_archive):
    columns = queries.ingest_open_schema(spark, awkward_archive)
    row_counts = dict(rows(columns, "table_name", "n_rows"))
    regular_child_counts = [
        n
        for (n,) in rows(
            queries.ingest_announcements(spark, awkward_archive), "n_child_rows"
        )
    ]
    assert row_counts["train_announcements"] == len(regular_child_counts)
    n_orphans = sum(
        n for (n,) in rows(check_child_tables(spark, awkward_archive), "n_orphans")
    )
    n_children = sum(
        row_counts[f"train_announcements__{name}"] for name in schemas.LIST_COLUMNS
    )
    assert n_children == sum(regular_child_counts) + n_orphans
    new_columns = collect_row_set(
        columns.filter("is_new AND n_values > 0"),
        "table_name",
        "column_name",
        "data_type",
    )
    assert ("train_announcements", "zone", "string") in new_columns
