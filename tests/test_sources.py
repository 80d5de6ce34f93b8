"""Tests for reading saved responses and storing tables. The malformed bodies are synthetic."""

import json
import os
from datetime import date
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from railtally.jobs.audit import quarantine_lines
from railtally.operators.filters import filter_by_county
from railtally.plans.feed_profile import build_field_inventory, compute_field_statistics
from railtally.sources import feed, landing
from railtally.sources.scratch import Scratch, get_checkpoint_dir
from tests.making import (
    parse_instant,
    make_response_body,
    list_data_files,
    make_df,
    response,
    make_responses_df,
    collect_row_set,
    rows,
    sent,
)

MONDAY = date(2026, 7, 13)
TUESDAY = date(2026, 7, 14)
DAILY_SCHEMA = "operating_day date, v int"


def test_ok_status_requires_single_valid_document_with_result(spark):
    valid_body = make_response_body([sent()])
    cases = {
        valid_body: "ok",
        f"\n {valid_body}\n": "ok",
        '{"RESPONSE":{"RESULT":[{},7]}}': "ok",
        '{"RESPONSE":{"RESULT":[{"A":1,"A":2}]}}': "ok",
        '{"RESPONSE":{"RESULT":[]}}': "no_result",
        '{"RESPONSE":{"RESULT":[null,{}]}}': "no_result",
        '{"RESPONSE":{"RESULT":["{}"]}}': "no_result",
        f"[{valid_body}]": "no_result",
        "null": "no_result",
        valid_body[:-1]: "malformed",
        valid_body + valid_body: "malformed",
        f"{valid_body},{valid_body}": "malformed",
        f"{valid_body},0] tail": "malformed",
        valid_body.replace('"', "'"): "malformed",
        "": "malformed",
        None: "malformed",
    }
    responses_df = make_responses_df(
        spark, *(response(1, body) for body in cases), response(1, "x", status=400)
    )
    parsed_df = feed.parse_responses(responses_df, feed.ANNOUNCEMENT_LIST)
    assert dict(rows(parsed_df, "body", "status")) == cases | {"x": "http_error"}


def test_unparseable_values_become_null_without_dropping_record(spark):
    locations = [{"LocationName": "Y", "Priority": "high"}, 7, {"Order": 2}]
    malformed_record = sent(
        "3",
        Canceled={"no": 1},
        TimeAtLocation="okänd",
        FromLocation="Hb",
        ToLocation=locations,
    )
    records_df = feed.announcements_in(
        make_responses_df(
            spark, response(1, [5, None, sent(None), malformed_record, sent("4")])
        )
    )
    assert rows(records_df, "record_seq", "advertised_train_ident") == [
        (3, "3"),
        (4, "4"),
    ]
    null_cols = [
        "canceled",
        "time_at_location",
        "from_location",
        "estimated_time_at_location",
    ]
    assert set(rows(records_df, *null_cols)) == {(None,) * 4}
    assert rows(records_df, "to_location.location_name", "to_location.order_no")[0] == (
        ["Y", None, None],
        [None, None, 2],
    )


def test_mismatched_types_are_cast_only_when_lossless(spark):
    locations = [{"Priority": value} for value in (1.9, 2.0, "3", "04", True, 2**63)]
    text = '{"a": ["\\"_é\n'
    raw_response = response(
        1,
        [
            sent({"a": 1}),
            sent(["7"]),
            sent(412, Canceled="y", Advertised=7, Operator=[], ToLocation=locations),
            sent(text, Canceled=False, Advertised=True, Operator="[1]"),
        ],
    )
    columns = [
        "advertised_train_ident",
        "canceled",
        "advertised",
        "operator",
        "to_location.priority",
    ]
    assert rows(
        feed.announcements_in(make_responses_df(spark, raw_response)), *columns
    ) == [
        ("412", None, None, None, [None, 2, 3, None, None, None]),
        (text, False, True, "[1]", None),
    ]


def test_duplicate_json_keys_are_parsed_regardless_of_session_config(spark, set_conf):
    set_conf({"spark.sql.variant.allowDuplicateKeys": "false"})
    body = make_response_body(
        [sent("1", A=1, B={"C": 1, "D": 2}, Operator="old", Other="new"), sent("2")]
    )
    duplicate_key_body = (
        body.replace('"B"', '"A"').replace('"D"', '"C"').replace("Other", "Operator")
    )
    records_df = feed.announcements_in(
        make_responses_df(spark, response(1, duplicate_key_body))
    )
    assert rows(records_df, "advertised_train_ident", "operator") == [
        ("1", "new"),
        ("2", None),
    ]


def test_body_over_128_megabytes_is_fully_parsed(spark):
    prefix, suffix = make_response_body(["RECORDS"]).split('"RECORDS"')
    padded_record = F.replace(
        F.lit(json.dumps(sent(Note="x"))), F.lit("x"), F.expr("repeat('x', id)")
    )
    large_df = spark.range(1 << 20, (1 << 20) + 1).select(
        F.col("id").alias("load_seq"),
        F.lit(parse_instant("14 12:00")).alias("fetched_at"),
        F.lit(200).alias("http_status"),
        F.concat(
            F.lit(prefix),
            F.concat_ws(",", F.array_repeat(padded_record, 130)),
            F.lit(suffix),
        ),
    )
    assert (
        feed.announcements_in(large_df.toDF(*large_df.columns[:3], "body")).count()
        == 130
    )


def test_county_filter_accepts_array_scalar_or_missing_county(spark):
    counties = {
        "in": [1, 12],
        "one": 12,
        "null": None,
        "out": [10],
        "other": 10,
        "none": [],
        "odd": {},
        "fraction": [12.7],
    }
    records = [
        {"LocationSignature": code, "CountyNo": value}
        for code, value in counties.items()
    ]
    raw_response = response(
        1,
        [*records, {"LocationSignature": "absent"}, {"CountyNo": [12]}],
        kind="TrainStation",
    )
    filtered_df = filter_by_county(
        feed.extract_stations(make_responses_df(spark, raw_response))
    )
    assert {code for (code,) in rows(filtered_df, "location_signature")} == {
        "in",
        "one",
        "null",
        "absent",
    }


def test_field_inventory_includes_deeply_nested_fields(spark):
    nested = {"LeafValue": [1, 2.5, None, "x"], "Void": [{}]}
    for _ in range(30):
        nested = {"In": [nested]}
    responses_df = make_responses_df(spark, response(4, [nested, 7, ["no field"]]))
    with Scratch(spark) as scratch:
        statistics = compute_field_statistics(
            feed.extract_records(responses_df, feed.ANNOUNCEMENT_LIST), scratch
        )
        path = "in__" * 30 + "leaf_value"
        expected = {(path, "number", 2, 4, 4), (path, "string", 1, 4, 4)}
        assert collect_row_set(build_field_inventory(statistics)) == expected


def test_all_landing_layouts_produce_same_records(spark, tmp_path):
    bodies = [
        make_response_body([sent("1"), sent("Å\n2")]),
        make_response_body([sent("3")]),
    ]
    for name in ("files", "lines"):
        (tmp_path / name).mkdir()
    for load_seq, body in enumerate(bodies, 70):
        (tmp_path / "files" / f"poll-{load_seq}.json").write_text(
            json.dumps(json.loads(body), indent=2)
        )
    (tmp_path / "lines" / "70.jsonl").write_text(
        "\r\n".join(bodies) + "\n", encoding="utf-8"
    )
    responses_df = make_responses_df(
        spark,
        *(response(n, body, "14 12:00:00.000001") for n, body in enumerate(bodies, 70)),
    )
    landing.land_responses(responses_df, str(tmp_path / "envelopes"))
    (tmp_path / "envelopes" / "cut.json").write_text(
        '{"load_seq": 72, "fetched_at": "2026'
    )

    envelopes_df = landing.read_responses(spark, str(tmp_path / "envelopes"))
    assert collect_row_set(envelopes_df) == collect_row_set(responses_df)
    for first_seq, source_df in (
        (70, envelopes_df),
        (70, landing.read_documents(spark, str(tmp_path / "files"))),
        (
            7_000_000,
            landing.read_documents(spark, str(tmp_path / "lines"), per_line=True),
        ),
    ):
        actual = collect_row_set(
            feed.announcements_in(source_df),
            "load_seq",
            "record_seq",
            "advertised_train_ident",
        )
        assert actual == {
            (first_seq, 0, "1"),
            (first_seq, 1, "Å\n2"),
            (first_seq + 1, 0, "3"),
        }


@pytest.mark.parametrize(
    "names", [("poll-9.json", "poll-10.json"), ("2026-09-30.json", "2026-10-01.json")]
)
def test_lines_are_separate_polls_ordered_by_file_then_line(spark, tmp_path, names):
    for name, tracks in zip(names, ("abc", "d")):
        (tmp_path / name).write_text(
            "\n".join(make_response_body([sent(TrackAtLocation=t)]) for t in tracks)
        )
    responses_df = feed.deduplicate_responses(
        landing.read_documents(spark, str(tmp_path), per_line=True)
    )
    ordered_df = feed.announcements_in(responses_df).orderBy("load_seq")
    assert rows(ordered_df, "track_at_location") == [("a",), ("b",), ("c",), ("d",)]
    with pytest.raises(PySparkException, match="lines_per_file"):
        landing.read_documents(
            spark, str(tmp_path), per_line=True, lines_per_file=2
        ).collect()


@pytest.mark.parametrize(
    "names",
    [("a-1.json", "b-01.json"), ("1.json", "poll.json"), ("2026-1-15", "2026-10-2")],
)
def test_rejects_file_names_with_ambiguous_order(spark, tmp_path, names):
    for name in names:
        (tmp_path / name).write_text(make_response_body([]))
    with pytest.raises(ValueError, match="number of its own"):
        landing.read_documents(spark, str(tmp_path))


def test_malformed_lines_are_quarantined(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    malformed_lines = ['{"load_seq": 72, "fetched_at": "2026', "<html>", "{}"]
    landing.land_responses(
        make_responses_df(spark, response(1, [sent()]), response(2, None)),
        str(landing_dir),
    )
    (landing_dir / "cut.json").write_text("\n\n".join(malformed_lines))
    quarantined_df = quarantine_lines(
        lake, landing.read_malformed_lines(spark, str(landing_dir))
    )
    assert collect_row_set(quarantined_df, "text") == {
        (line,) for line in malformed_lines
    }
    assert landing.read_responses(spark, str(landing_dir)).count() == 2


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, set_conf):
    set_conf(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    for file_number, first_seq in ((1, 100_000), (2, 200_000)):
        (tmp_path / f"{file_number}.jsonl").write_text(
            "\n".join(map(str, range(first_seq, first_seq + 130)))
        )
    actual = collect_row_set(
        landing.read_documents(spark, str(tmp_path), per_line=True), "load_seq", "body"
    )
    assert len(actual) == 260 and all(
        str(load_seq) == body for load_seq, body in actual
    )


def test_skips_files_modified_before_cutoff(spark, tmp_path):
    for load_seq, modified_at in enumerate(
        [parse_instant("14 07:59"), parse_instant("14 08:01")]
    ):
        file = tmp_path / f"{load_seq}.json"
        file.write_text(make_response_body([sent()]))
        os.utime(file, (modified_at.timestamp(),) * 2)
    actual_df = landing.read_documents(
        spark, str(tmp_path), since=parse_instant("14 08:00")
    )
    assert rows(actual_df, "load_seq", "fetched_at") == [(1, parse_instant("14 08:01"))]


def test_batches_contain_each_row_exactly_once(spark):
    archived_df = spark.range(100).select(
        F.least("id", F.lit(80)).alias("load_seq"), "id"
    )
    batches = [
        collect_row_set(batch_df, "id")
        for batch_df in landing.split_into_batches(archived_df, 3)
    ]
    assert len(batches) == 3 and all(batches)
    assert sorted(row for batch in batches for row in batch) == [
        (n,) for n in range(100)
    ]


def test_partition_overwrite_clears_empty_partitions_and_preserves_others(spark, lake):
    table = lake.table("test", "t", "operating_day")
    table.replace(make_df(spark, [(MONDAY, 1), (TUESDAY, 2)], DAILY_SCHEMA))
    monday_files = {
        name for name in list_data_files(table.folder.path) if str(MONDAY) in name
    }
    table.replace(make_df(spark, [], DAILY_SCHEMA), [TUESDAY])
    assert rows(table.read()) == [(MONDAY, 1)]
    assert monday_files <= list_data_files(table.folder.path)
    assert rows(spark.read.parquet(table.data.path)) == [(1, MONDAY)]


def test_added_column_is_null_in_existing_partitions(spark, lake):
    table = lake.table("test", "t", "operating_day")
    table.replace(make_df(spark, [(MONDAY, 1)], DAILY_SCHEMA))
    table.replace(
        make_df(spark, [(TUESDAY, 2, "new")], DAILY_SCHEMA + ", w string"), [TUESDAY]
    )
    expected = {(MONDAY, 1, None), (TUESDAY, 2, "new")}
    assert collect_row_set(table.read()) == expected
    (table.data / "_schema.json").write_text('{"cut off')
    assert collect_row_set(table.read(), "operating_day", "v", "w") == expected


def test_full_overwrite_removes_old_partitions_in_dynamic_mode(spark, lake, set_conf):
    set_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    table = lake.table("test", "t", "operating_day")
    table.replace(make_df(spark, [(MONDAY, 1)], DAILY_SCHEMA))
    table.replace(make_df(spark, [], DAILY_SCHEMA))
    assert rows(table.read()) == []


def test_directory_with_unmanaged_files_is_not_overwritten(spark, lake, tmp_path):
    unmanaged_file = tmp_path / "lake" / "test" / "t" / "notes.txt"
    unmanaged_file.parent.mkdir(parents=True)
    unmanaged_file.write_text("keep")
    with pytest.raises(FileExistsError):
        lake.table("test", "t").replace(spark.range(1))
    assert unmanaged_file.read_text() == "keep"


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    with Scratch(spark) as outer:
        materialized_df = outer.keep(spark.range(3))
        with Scratch(spark) as inner:
            assert inner.folder.path.startswith(get_checkpoint_dir(spark))
        assert not inner.folder.exists()
        assert materialized_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_checkpoint_dir_is_required_on_cluster(master):
    session = Mock(**{"conf.get.return_value": None, "sparkContext.master": master})
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
