"""Test the models on a small synthetic log, with expected values calculated by hand."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from railtally import DEFAULT, schemas
from railtally.config import Direction, TypeRule
from railtally.operators.merge import newest
from railtally.operators.nesting import split_lists, with_row_id
from railtally.plans import checks, marts, reports, staging
from railtally.sources.archive import Archive
from railtally.sources.lake import DAILY_SUMMARY, PASSAGES, TRAINS
from tests.comparing import assert_same_rows
from tests.making import (
    parse_instant,
    make_df,
    make_log_df,
    make_log_record,
    collect_row_set,
    rows,
)

EAST = "Mot Ystad/Simrishamn"
WEST = "Mot Malmö/Helsingborg"
TODAY = date(2026, 7, 14)
TOMORROW = date(2026, 7, 15)
LOCAL = {"origin": "Hb", "to": "Y", "product": "Pågatågen", "operator": "OP1"}
REGIONAL = {"origin": "Y", "to": "Hb", "product": "Öresundståg", "operator": "OP2"}
FREIGHT = {"origin": "Xx", "to": "Mc", "operator": "Demo Cargo"}

LOG = [
    make_log_record(
        "101", "Srp", "Avgang", "14 08:01", 1, estimated="14 08:20", **LOCAL
    ),
    make_log_record(
        "101", "Srp", "Ankomst", "14 08:00", 2, actual="14 08:05:59", **LOCAL
    ),
    make_log_record(
        "101",
        "Srp",
        "Avgang",
        "14 08:01",
        2,
        estimated="14 08:04",
        actual="14 08:07",
        **LOCAL
    ),
    make_log_record("101", "Lmm", "Avgang", "14 07:55", 2, actual="14 07:54:30"),
    make_log_record(
        "202", "Srp", "Avgang", "14 09:00", 2, estimated="14 09:12", **REGIONAL
    ),
    make_log_record(
        "303", "Srp", "Avgang", "14 10:00", 2, actual="14 10:00", **FREIGHT
    ),
    make_log_record("101", "Srp", "Avgang", "15 00:10", 2, canceled=True, **LOCAL),
    make_log_record(
        "404", "Lmm", "Avgang", "14 12:00", 2, actual="14 12:02", traffic="Godståg"
    ),
]
STATIONS = [
    ("Srp", "Skurup", "POINT (13.5 55.4)", True, False),
    ("Lmm", "Lemmeströ", None, False, False),
    ("Y", "Ystad", None, True, False),
    ("Hb", "West End", None, True, False),
    ("Mc", "Deleted", None, True, True),
    ("Xx", "Unflagged", None, True, None),
]


@pytest.fixture(scope="module")
def stations(spark):
    return staging.stage_stations(make_df(spark, STATIONS, schemas.RAW_STATIONS))


def build_marts(spark, stations, config=DEFAULT):
    staged = staging.stage_log(make_log_df(spark, LOG))
    trains = marts.build_train_dimension(staged, config)
    fact = marts.build_passages(staged, stations, trains, config)
    return {
        TRAINS: trains,
        PASSAGES: fact,
        DAILY_SUMMARY: marts.build_daily_summary(fact, config),
    }


@pytest.fixture(scope="module")
def models(spark, stations):
    return build_marts(spark, stations)


def test_train_dimension_includes_only_trains_with_metadata(models):
    assert collect_row_set(
        models[TRAINS], "train_ident", "operating_day", "train_type"
    ) == {
        ("101", TODAY, "Pågatåg"),
        ("101", TOMORROW, "Pågatåg"),
        ("202", TODAY, "Öresundståg"),
        ("303", TODAY, "Godståg"),
    }


def test_passing_point_inherits_type_and_operator_but_not_direction(models):
    passages = models[PASSAGES].filter("location_signature = 'Lmm'")
    columns = ["train_ident", "train_type", "operator", "direction", "delay_minutes"]
    assert collect_row_set(passages, *columns) == {
        ("101", "Pågatåg", "OP1", None, -1),
        ("404", None, None, None, 2),
    }


def test_daily_summary(models):
    assert collect_row_set(models[DAILY_SUMMARY]) == {
        (TODAY, "Srp", "Skurup", EAST, "Pågatåg", 1, 2, 0, 5.5, 0.5),
        (TODAY, "Srp", "Skurup", WEST, "Öresundståg", 1, 1, 0, 12.0, 0.0),
        (TODAY, "Srp", "Skurup", None, "Godståg", 1, 1, 0, 0.0, 1.0),
        (TODAY, "Lmm", "Lemmeströ", None, "Pågatåg", 1, 1, 0, -1.0, 1.0),
        (TODAY, "Lmm", "Lemmeströ", None, None, 1, 1, 0, 2.0, 1.0),
        (TOMORROW, "Srp", "Skurup", EAST, "Pågatåg", 1, 1, 1, None, None),
    }


def test_dashboard(models):
    actual = {
        name: rows(df)
        for name, df in reports.dashboard(models[PASSAGES], "Skurup", "%-14").items()
    }
    assert set(actual.pop("trains_per_day_by_direction")) == {
        (TODAY, EAST, 1),
        (TODAY, WEST, 1),
        (TOMORROW, EAST, 1),
        (TOMORROW, WEST, 0),
    }
    delay_buckets = ["I tid / före", "1–5 min", "6–10 min", "> 10 min"]
    assert dict(actual.pop("delay_distribution")) == dict.fromkeys(delay_buckets, 1)
    assert actual == {
        "operating_days": [(TOMORROW,), (TODAY,)],
        "train_counts": [(3, 1, 1)],
        "departure_board": [
            (parse_instant("14 08:01"), "101", EAST, "Ystad", None, 6, None),
            (parse_instant("14 09:00"), "202", WEST, "West End", None, 12, None),
            (parse_instant("14 10:00"), "303", None, None, None, 0, None),
        ],
        "trains_per_day": [(TODAY, 3, 1, 1), (TOMORROW, 1, 1, 0)],
        "mean_trains_per_day": [(2.0,)],
        "punctuality_per_day": [(TODAY, 4, 5.8, 0.5), (TOMORROW, 0, None, None)],
        "punctuality_overall": [(5.8, 0.5, 12)],
    }


def test_dashboard_train_counts_for_latest_day(models):
    fact = models[PASSAGES]
    assert rows(reports.train_counts(fact, "Skurup", reports.latest_day(fact))) == [
        (1, 1, 0)
    ]
    assert rows(reports.train_counts(fact, "Lemmeströ", reports.latest_day(fact))) == [
        (0, 0, 0)
    ]


def test_custom_config_supports_another_rail_line(spark, stations):
    config = replace(
        DEFAULT,
        time_zone="UTC",
        on_time_minutes=0,
        directions=(Direction("Inland", "inland", ("Mc",)),),
        type_rules=(TypeRule("operator", "OP", "Passenger"),),
    )
    fact = build_marts(spark, stations, config)[PASSAGES]
    assert set(rows(fact, "train_type")) == {("Passenger",), ("Övrigt",), (None,)}
    assert rows(
        reports.trains_per_day(fact, "Skurup", config), "operating_day", "inland"
    ) == [(TODAY, 1)]
    assert rows(reports.punctuality_overall(fact, "Skurup", config), "andel_i_tid") == [
        (0.25,)
    ]


def test_quality_checks_report_only_injected_errors(models, stations):
    def get_failed_checks(tables):
        results = checks.check_marts(tables, stations)
        result_rows = rows(
            results, "check_name", "column_name", "n_offending", "passed"
        )
        assert len(result_rows) == 10
        return {row[:3] for row in result_rows if not row[3]}

    assert get_failed_checks(models) == {("station_coverage", "signature", 2)}
    assert collect_row_set(
        checks.find_unknown_stations(models[PASSAGES], stations)
    ) == {("Mc",), ("Xx",)}

    should_corrupt = F.col("train_ident") == "202"
    corrupted_models = models | {
        PASSAGES: models[PASSAGES].withColumns(
            {
                "train_ident": F.when(~should_corrupt, F.col("train_ident")),
                "direction": F.when(should_corrupt, "Uphill"),
            }
        )
    }
    assert get_failed_checks(corrupted_models) - get_failed_checks(models) == {
        ("not_null", "train_ident", 1),
        ("accepted_values", "direction", 1),
    }
    assert rows(
        checks.NOT_NULL_CHECKS[0].offending_rows(corrupted_models), "delay_minutes"
    ) == [(12,)]


def test_staging_from_child_tables_matches_staging_from_arrays(spark, awkward_archive):
    log = Archive(spark, awkward_archive).log()
    parents, children = split_lists(
        with_row_id(newest(log, schemas.MERGE_KEY), schemas.MERGE_KEY)
    )
    assert_same_rows(
        staging.stage_announcements(parents, children), staging.stage_log(log)
    )
