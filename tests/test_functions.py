from datetime import date

import pytest
from pyspark.sql import functions as F

from railtally.functions import geo, labels, naming, times, values
from tests.making import parse_instant, make_df, rows


@pytest.fixture(params=["UTC", "Europe/Stockholm", "Pacific/Kiritimati"])
def any_zone(request, set_conf):
    set_conf({"spark.sql.session.timeZone": request.param})


def check(spark, schema, expression, cases):
    """Assert that the expression returns the expected value for each ``(*inputs, expected)`` case."""
    actual = rows(make_df(spark, [case[:-1] for case in cases], schema), expression)
    assert [value for (value,) in actual] == [case[-1] for case in cases]


def test_operating_day_is_the_local_date(spark, any_zone):
    cases = [
        (parse_instant("2026-07-14 21:59:59.999999+00:00"), date(2026, 7, 14)),
        (parse_instant("2026-07-14 22:00+00:00"), date(2026, 7, 15)),
        (parse_instant("2026-10-25 22:30+00:00"), date(2026, 10, 25)),
        (parse_instant("1969-12-31 12:00+00:00"), date(1969, 12, 31)),
        (None, None),
    ]
    check(spark, "t timestamp", times.operating_day("t"), cases)


def test_local_hour_handles_repeated_dst_hour(spark, any_zone):
    cases = [
        (parse_instant("2026-10-25 02:30+02:00"), 2),
        (parse_instant("2026-10-25 02:30+01:00"), 2),
    ]
    check(spark, "t timestamp", times.local_hour("t"), cases)


def test_day_length_accounts_for_dst(spark, any_zone):
    hours = (
        times.seconds_between(times.local_midnight("d"), times.local_midnight("d", 1))
        / 3600
    )
    cases = [(date(2026, 3, 29), 23), (date(2026, 7, 14), 24), (date(2026, 10, 25), 25)]
    check(spark, "d date", hours, cases)


def test_delay_counts_minute_boundaries(spark, any_zone):
    cases = [
        (parse_instant("14 10:00:50"), parse_instant("14 10:01:10"), 1),
        (parse_instant("14 10:00:00"), parse_instant("14 10:00:59"), 0),
        (parse_instant("14 10:00:00"), parse_instant("14 09:59:30"), -1),
        (
            parse_instant("2026-10-25 02:58+02:00"),
            parse_instant("2026-10-25 02:03+01:00"),
            5,
        ),
        (
            parse_instant("2026-03-29 01:58+01:00"),
            parse_instant("2026-03-29 03:03+02:00"),
            5,
        ),
        (parse_instant("14 10:00"), None, None),
    ]
    check(spark, "a timestamp, b timestamp", times.delay_minutes("a", "b"), cases)


def test_parse_instant_requires_valid_timestamp_with_utc_offset(spark, any_zone):
    valid = [
        "2026-07-14T08:00:00.000+02:00",
        "2026-07-14T06:00:00Z",
        "2026-07-14T08:00+0200",
    ]
    invalid = [
        "2026-07-14T08:00:00",
        "2026-07-14",
        "2026-02-30T08:00:00Z",
        "now",
        "",
        None,
    ]
    cases = [(text, parse_instant("14 08:00")) for text in valid] + [
        (text, None) for text in invalid
    ]
    check(spark, "s string", times.parse_instant(F.col("s")), cases)


def test_direction_is_null_for_unmapped_stations(spark):
    cases = [
        ("Si", "Mot Ystad/Simrishamn"),
        ("Kg", "Mot Malmö/Helsingborg"),
        ("y", None),
        (None, None),
    ]
    check(spark, "s string", labels.direction(F.col("s")), cases)


def test_train_type_uses_first_matching_rule(spark):
    cases = [
        ("PÅGATÅG Express", None, "Demo Cargo", "Pågatåg"),
        ("ÖRESUNDSTÅG", "Godståg", None, "Öresundståg"),
        ("Natt", "GODSTÅG", None, "Godståg"),
        (None, None, "Demo Cargo", "Godståg"),
        ("Natt", "Tåg", "Alfa", "Natt"),
        ("", None, None, ""),
        (None, "Tåg", "Alfa", "Övrigt"),
    ]
    check(
        spark,
        "p string, t string, o string",
        labels.train_type(*map(F.col, "pto")),
        cases,
    )


def test_delay_band_upper_bounds_are_inclusive(spark):
    cases = [
        (0, "I tid / före"),
        (1, "1–5 min"),
        (5, "1–5 min"),
        (6, "6–10 min"),
        (10, "6–10 min"),
        (11, "> 10 min"),
        (None, None),
    ]
    check(spark, "d long", labels.delay_band(F.col("d")), cases)


def test_wkt_coordinates_are_parsed_independently(spark):
    cases = [
        ("POINT (13.5 55.4)", [13.5, 55.4]),
        ("POINT(13.5 55.4)", [None, 55.4]),
        ("POINT (14.2.1 -.5)", [None, -0.5]),
        ("POINT (13.7 56.1 42.0)", [13.7, 42.0]),
        ("POINT EMPTY", [None, None]),
        (None, [None, None]),
    ]
    check(spark, "s string", F.array(*geo.parse_wkt_point("s")), cases)


def test_round_to_scales_first_and_rounds_half_away_from_zero(spark):
    check(
        spark,
        "x double",
        values.round_to(F.col("x"), 3),
        [(201 / 400, 0.502), (None, None)],
    )
    check(spark, "x double", values.round_to(F.col("x"), 0), [(2.5, 3.0), (-2.5, -3.0)])


def test_first_element_returns_null_when_missing(spark):
    cases = [
        (None, None),
        ([], None),
        ([None, {"v": 2}], None),
        ([{"v": 1}, {"v": 2}], 1),
    ]
    check(spark, "a array<struct<v int>>", values.first_element("a", "v"), cases)


def test_snake_case_python_and_column_implementations_match(spark):
    cases = [
        ("AdvertisedTimeAtLocation", "advertised_time_at_location"),
        ("WGS84", "wgs84"),
        ("WGS84Point", "wgs84_point"),
        ("ATPLevel", "atp_level"),
        ("already_snake", "already_snake"),
    ]
    assert [naming.snake_case(name) for name, _ in cases] == [
        expected for _, expected in cases
    ]
    check(spark, "s string", naming.snake_case_column("s"), cases)
