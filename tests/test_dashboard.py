"""Test the dashboard job's output and fact table scan count on synthetic passages."""

from datetime import date

import pytest

from railtally.jobs import serving
from railtally.operators.filters import ALL_DAYS
from railtally.plans import reports
from railtally.sources.lake import PASSAGES
from tests.comparing import assert_same_rows
from tests.making import parse_instant, make_df, rows
from tests.watching import written_plans

FACT_SCHEMA = """
    operating_day date, station_name string, train_ident string, activity_type string,
    direction string, delay_minutes bigint, advertised_time timestamp, to_name string,
    track string, canceled boolean"""
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 7, day) for day in (13, 14, 15))
DELAYED_ROW = (
    TUESDAY,
    "Skurup",
    "1",
    "Avgang",
    "Mot Ystad/Simrishamn",
    7,
    parse_instant("14 08:00"),
    "Ystad",
)
EDGE_CASE_ROWS = [
    DELAYED_ROW,
    DELAYED_ROW,
    (MONDAY, "Skurup", "1", "Ankomst", None, -1),
    (MONDAY, "Skurup", None, "Avgang", "Mot Malmö/Helsingborg", None),
    (None, "Skurup", "2", None, None, 30),
    (TUESDAY, None, "3", "Avgang", None, 4),
    (WEDNESDAY, "Ystad", "4", "Avgang", None, 0),
]


def run_dashboard_refresh(spark, folder, days=None):
    return serving.refresh_dashboard(
        spark, str(folder), f"{folder}/reports", "Skurup", days
    )


@pytest.mark.parametrize(
    "passages, days", [(EDGE_CASE_ROWS, None), (EDGE_CASE_ROWS, "%-14"), ([], None)]
)
def test_written_reports_match_individually_computed_reports(
    spark, tmp_path, passages, days
):
    table = serving.served_table(spark, str(tmp_path), PASSAGES)
    table.replace(make_df(spark, passages, FACT_SCHEMA))
    counts = dict(rows(run_dashboard_refresh(spark, tmp_path, days)))

    fact = table.read()
    day_filter = days or reports.latest_day(fact) or ALL_DAYS
    per_day = reports.trains_per_day(fact, "Skurup")
    expected = {
        "operating_days": reports.operating_days(fact),
        "train_counts": reports.train_counts(fact, "Skurup", day_filter),
        "departure_board": reports.departure_board(fact, "Skurup", day_filter),
        "trains_per_day": per_day,
        "mean_trains_per_day": reports.mean_trains_per_day(per_day),
        "trains_per_day_by_direction": reports.trains_per_day_by_direction(per_day),
        "punctuality_per_day": reports.punctuality_per_day(fact, "Skurup"),
        "punctuality_overall": reports.punctuality_overall(fact, "Skurup"),
        "delay_distribution": reports.delay_distribution(fact, "Skurup"),
    }
    assert list(counts) == list(expected)
    for name, df in expected.items():
        actual = (
            serving.served_table(spark, f"{tmp_path}/reports", name).read().toArrow()
        )
        assert_same_rows(actual, df)
        assert counts[name] == actual.num_rows


def test_fact_is_fully_scanned_once_for_calendar_and_once_for_station(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.maxMetadataStringLength": "2000"})
    serving.served_table(spark, str(tmp_path), PASSAGES).replace(
        make_df(spark, EDGE_CASE_ROWS, FACT_SCHEMA)
    )
    with written_plans() as plans:
        run_dashboard_refresh(spark, tmp_path)
    scans = [
        line for plan in plans for line in plan.splitlines() if f"/{PASSAGES}/" in line
    ]
    assert sum("PartitionFilters: []" in scan for scan in scans) == 2
