"""Test named queries on small synthetic datasets against hand-calculated results.

Each example's rows collectively cover a tie, a missing value and a boundary value.
"""

from datetime import date

import pytest

from railtally import schemas
from railtally.analysis import queries as analysis
from railtally.jobs import queries as jobs
from railtally.plans import queries as plans
from railtally.streaming import queries as streams
from tests.archives import write_archive
from tests.making import parse_instant, make_log_record, response, collect_row_set, sent

SKURUP = ("Srp", "Skurup", "POINT (13 55)", True, False)


def july_date(day):
    """Return the date for the given day in July 2026. The 13th is a Monday."""
    return date(2026, 7, day)


def make_departure(train, station, advertised, actual=None, load=1, **kwargs):
    return make_log_record(
        train, station, "Avgang", advertised, load, actual=actual, **kwargs
    )


def make_arrival(train, station, advertised, actual=None, load=1, **kwargs):
    return make_log_record(
        train, station, "Ankomst", advertised, load, actual=actual, **kwargs
    )


@pytest.fixture
def ask(spark, tmp_path):
    """Run a query on an archive of the given log rows and other tables, and return its rows."""

    def run_query(query, *log_records, stations=(SKURUP,), columns=(), **tables):
        tables["announcement_log"] = [
            {"record_seq": n, **row} for n, row in enumerate(log_records)
        ]
        tables["train_stations"] = [
            dict(zip(schemas.STATION_COLUMNS, row)) for row in stations
        ]
        return collect_row_set(query(spark, write_archive(tmp_path, tables)), *columns)

    return run_query


def test_network_punctuality(ask):
    assert ask(
        analysis.network_punctuality,
        make_departure("1", "A", "13 08:00", "13 08:05"),
        make_departure("1", "A", "14 08:00", "14 08:06", canceled=True),
        make_departure("1", "B", "14 08:00"),
    ) == {
        ("station_day", "A", july_date(13), 1, 1, 0, 1, 5.0, 1.0, 5),
        ("station_day", "A", july_date(14), 1, 1, 1, 1, 6.0, 0.0, 6),
        ("station_day", "B", july_date(14), 1, 1, 0, 0, None, None, None),
        ("station", "A", None, 1, 2, 1, 2, 5.5, 0.5, 6),
        ("station", "B", None, 1, 1, 0, 0, None, None, None),
        ("day", None, july_date(13), 1, 1, 0, 1, 5.0, 1.0, 5),
        ("day", None, july_date(14), 1, 2, 1, 1, 6.0, 0.0, 6),
        ("network", None, None, 1, 3, 1, 2, 5.5, 0.5, 6),
    }


def test_operator_weekly_ranking(ask):
    assert ask(
        analysis.operator_weekly_ranking,
        make_departure("1", "A", "12 23:59", "13 00:09", operator="Alfa"),
        make_departure("2", "A", "05 08:00", "05 08:00", operator="Beta"),
        make_departure("1", "A", "13 00:00", "13 00:05", operator="Alfa"),
        make_departure("2", "A", "19 08:00", "19 08:00", operator="Beta"),
        make_departure("3", "A", "14 08:00", "14 08:06", operator="Gamma"),
        make_departure("4", "A", "14 08:00", "14 08:00"),
    ) == {
        (date(2026, 6, 29), "Beta", 1, 1.0, 1, None),
        (july_date(6), "Alfa", 1, 0.0, 1, None),
        (july_date(13), "Alfa", 1, 1.0, 1, 0.0),
        (july_date(13), "Beta", 1, 1.0, 1, None),
        (july_date(13), "Gamma", 1, 0.0, 3, None),
    }


def test_hourly_station_profile(ask):
    assert ask(
        analysis.hourly_station_profile,
        make_departure("1", "A", "2026-10-25 02:30+02:00", "2026-10-25 02:35+02:00"),
        make_departure("1", "A", "2026-10-25 02:30+01:00", "2026-10-25 02:37+01:00"),
        make_departure("1", "A", "2026-10-18 02:59+02:00"),
        make_departure("1", "A", "2026-10-18 03:00+02:00"),
    ) == {("A", 7, 2, 3, 2, 2, 6.0, 0.5), ("A", 7, 3, 1, 1, 0, None, None)}


def test_rolling_punctuality(ask):
    assert ask(
        analysis.rolling_punctuality,
        make_departure("1", "A", "01 08:00", "01 08:05"),
        make_departure("2", "A", "01 08:00", "01 08:05"),
        make_departure("1", "A", "07 08:00", "07 08:20"),
        make_departure("1", "A", "08 08:00"),
    ) == {
        ("A", july_date(1), 1, 2, 2, 5.0, 1.0),
        ("A", july_date(7), 2, 2, 3, 10.0, 2 / 3),
        ("A", july_date(8), 2, 1, 1, 20.0, 0.0),
    }


def test_worst_delays_per_station(ask):
    result = ask(
        analysis.worst_delays_per_station,
        make_arrival("9", "Srp", "14 08:00", "14 08:30", product="Natt"),
        make_departure("9", "Srp", "14 08:01", "14 08:32"),
        make_departure("8", "Srp", "13 08:00", "13 08:06"),
        *(
            make_departure(str(train), "Srp", "14 08:00", "14 08:06")
            for train in range(10, 19)
        ),
        make_departure("7", "A", "14 08:00", "14 08:05"),
        make_departure("7", "B", "14 08:00", "14 08:06"),
    )
    assert result == {
        ("Srp", "Skurup", 1, "9", july_date(14), "Natt", 31),
        ("Srp", "Skurup", 2, "8", july_date(13), None, 6),
        *(
            ("Srp", "Skurup", 3 + n, str(10 + n), july_date(14), None, 6)
            for n in range(8)
        ),
        ("B", None, 1, "7", july_date(14), None, 6),
    }


def test_route_delay_summary(ask):
    assert ask(
        analysis.route_delay_summary,
        *(
            make_departure(
                "1", f"S{n}", "14 08:00", f"14 08:0{n}", origin="Srp", to="Y"
            )
            for n in range(10)
        ),
        make_departure("1", "A", "13 08:00", origin="Srp", to="Y"),
        make_departure("2", "A", "14 08:00", origin="Y", to="Srp"),
        make_departure("3", "A", "14 08:00", "14 09:00", to="Y"),
    ) == {
        ("Srp", "Y", "Skurup", None, 2, 10, 4, 8, 9),
        ("Y", "Srp", None, "Skurup", 1, 0, None, None, None),
    }


def test_cancelled_train_days(ask):
    assert ask(
        analysis.cancelled_train_days,
        make_departure("1", "A", "14 08:00", canceled=True, product="Natt"),
        make_arrival("1", "B", "14 08:00", canceled=True),
        make_departure("1", "C", "15 00:00"),
        make_departure("2", "A", "14 08:00", canceled=True),
        make_departure("2", "B", "14 23:59"),
        make_departure("3", "A", "14 08:00", canceled=True),
        make_departure("3", "A", "14 08:00", load=2, canceled=False),
    ) == {
        ("1", july_date(14), "Natt", 2, 2, "whole", "B", "A"),
        ("2", july_date(14), None, 2, 1, "partial", "A", "A"),
    }


def test_late_streaks(ask):
    delays = {10: 6, 11: 9, 12: None, 14: 9, 15: 5, 16: 30, 17: 30}
    runs = (
        make_departure("1", "A", f"{day} 08:00", n and f"{day} 08:{n:02}")
        for day, n in delays.items()
    )
    assert ask(analysis.late_streaks, *runs) == {
        ("1", july_date(10), july_date(14), 3, 9)
    }


def test_disruption_episodes(ask):
    assert ask(
        analysis.disruption_episodes,
        make_departure("1", "A", "13 23:39", "13 23:50"),
        make_departure("2", "A", "14 00:00", "14 00:20"),
        make_departure("3", "A", "14 00:05", estimated="14 00:20"),
        make_departure("4", "A", "14 00:30", "14 00:40"),
        make_departure("5", "A", "14 00:30"),
        make_departure("6", "A", "14 00:30", "14 00:50:01"),
    ) == {("A", parse_instant("13 23:50"), parse_instant("14 00:20"), 3, 3, 46, 20)}


def test_estimate_error_stats(ask):
    def make_estimate(load, fetched, estimated):
        return make_departure(
            "1", "A", "14 08:00", None, load, fetched=fetched, estimated=estimated
        )

    assert ask(
        analysis.estimate_accuracy,
        make_estimate(1, "14 07:50", "14 08:06"),
        make_estimate(2, "14 08:00", "14 08:12"),
        make_estimate(3, "14 08:00:01", "14 08:12"),
        make_estimate(4, "14 08:10", "14 08:12"),
        make_departure("1", "A", "14 08:00", "14 08:10", 5),
        make_departure("2", "A", "14 08:00", estimated="14 08:05"),
    ) == {("A", 10, 2, -60.0, 180.0, 0.5), ("A", 0, 1, 120.0, 120.0, 1.0)}


def test_track_change_rates(ask):
    tracks_by_train = {
        "1": [None, "1", "01", None],
        "2": ["1", "2", "1"],
        "3": ["", "1"],
        "4": [None],
    }
    log_records = (
        make_departure(train, "A", "14 08:00", track_at_location=track)
        for train, tracks in tracks_by_train.items()
        for track in tracks
    )
    assert ask(analysis.track_changes, *log_records) == {
        ("A", "1", "01", 1, 2),
        ("A", "", "1", 1, 1),
    }


def test_revision_ages_detects_destination_change_after_two_days(ask):
    assert ask(
        analysis.revision_ages,
        make_departure("1", "A", "14 08:00", fetched="13 23:59", to="Y"),
        make_departure("2", "A", "14 08:00", fetched="13 23:59"),
        make_departure("1", "A", "14 08:00", load=2, fetched="16 00:00", to="Hb"),
        make_departure("2", "A", "14 08:00", load=3, fetched="17 12:00"),
    ) == {(july_date(14), -1, 2, 0, 1, 0.5), (july_date(14), 2, 0, 1, 1, 1.0)}


def test_station_reporting_quality(ask):
    assert ask(
        analysis.station_reporting_quality,
        make_departure(
            "1", "Lmm", "14 08:00", "14 08:00", fetched="14 08:01", train_owner="Zon"
        ),
        make_departure("2", "Lmm", "14 08:00", "14 08:02", fetched="14 08:01"),
        make_departure("2", "Lmm", "14 08:00", None, 2, fetched="14 09:00"),
        make_departure("1", "A", "14 08:00", estimated="14 08:01", operator="Alfa"),
    ) == {("Lmm", 2, 0, 0, 0, 1, True, -60), ("A", 1, 0, 1, 1, 0, False, None)}


def test_find_train_attribute_conflicts(ask):
    assert ask(
        analysis.conflicting_train_attributes,
        make_departure("1", "A", "14 00:00", operator="alfa", train_owner="Zon"),
        make_departure("1", "B", "14 08:00", operator="alfa", train_owner=""),
        make_departure("1", "C", "14 08:00", operator="Replaced", product="Old"),
        make_departure("1", "C", "14 08:00", load=2, operator="Beta", product="Natt"),
        make_departure("1", "D", "14 08:00", train_owner="Zon"),
        make_departure("1", "E", "15 00:00", operator="Gamma"),
    ) == {
        ("1", july_date(14), "operator", 2, "Beta", "alfa"),
        ("1", july_date(14), "train_owner", 2, "", ""),
    }


def test_departure_headways(ask):
    assert ask(
        analysis.departure_headways,
        make_departure("1", "A", "14 08:00:59", to="Y"),
        make_departure("2", "A", "14 08:00:59", to="Y", canceled=False),
        make_departure("3", "A", "14 08:05", to="Y", canceled=True),
        make_departure("4", "A", "14 08:10"),
        make_departure("5", "A", "14 08:15", to="Y"),
        make_departure("6", "A", "15 00:00", to="Y"),
    ) == {
        (
            "A",
            "Y",
            july_date(14),
            3,
            parse_instant("14 08:00:59"),
            parse_instant("14 08:15"),
            0,
            7.5,
            15,
        ),
        (
            "A",
            "Y",
            july_date(15),
            1,
            parse_instant("15 00:00"),
            parse_instant("15 00:00"),
            None,
            None,
            None,
        ),
    }


def test_segment_delay_gain(ask):
    assert ask(
        analysis.segment_delay_gain,
        make_departure("1", "A", "14 08:00", "14 08:05"),
        make_departure("1", "Unseen", "14 08:05"),
        make_arrival("1", "B", "14 08:10", "14 08:12"),
        make_departure("1", "B", "14 08:10", "14 08:20"),
        make_departure("2", "A", "14 08:00", "14 08:00"),
        make_arrival("2", "B", "14 11:00", "14 11:04"),
        make_departure("3", "A", "14 08:00", "14 08:00"),
        make_arrival("3", "B", "14 11:00:01", "14 11:30"),
    ) == {("A", "B", 2, 0.5, 4, 3, 420)}


def test_station_dwell_times(ask):
    def make_stop(train, arrived, departed):
        return make_arrival(train, "A", "14 08:00", arrived), make_departure(
            train, "A", "14 08:00", departed
        )

    assert ask(
        analysis.station_dwell_times,
        *make_stop("1", "14 08:00", "14 08:01"),
        *make_stop("2", "14 08:00", "14 08:01:01"),
        *make_stop("3", "14 08:01", "14 08:00"),
        *make_stop("4", "14 08:00", None),
    ) == {("A", None, 2, 0.0, 60.5, 61, 1)}


def test_interpolate_midpoint_times(ask):
    assert ask(
        analysis.spot_passing_times,
        make_departure("1", "Hb", "14 07:00", product="Natt"),
        make_departure("1", "Lmm", "14 08:00", "14 08:01"),
        make_arrival("1", "Srp", "14 08:04", "14 08:05:01"),
        make_departure("2", "Srp", "14 08:00", "14 07:59"),
        make_departure("2", "Lmm", "14 08:02", "14 08:01"),
        make_departure("3", "Lmm", "14 08:00", "14 08:01"),
        make_arrival("3", "Srp", "14 08:04", "14 08:01"),
        make_departure("4", "Lmm", "14 08:00", "14 08:00"),
        make_departure("4", "M", "14 08:00", "14 08:01"),
        make_departure("4", "Srp", "14 08:00", "14 08:02"),
    ) == {
        (
            "1",
            parse_instant("14 08:00"),
            "Srp",
            "Natt",
            parse_instant("14 08:02"),
            parse_instant("14 08:03"),
            60,
        ),
        (
            "2",
            parse_instant("14 08:00"),
            "Lmm",
            None,
            parse_instant("14 08:01"),
            parse_instant("14 08:00"),
            -60,
        ),
    }


def test_find_proxy_stations(ask):
    stations = [
        ("East", None, "POINT (-179 0)", True, False),
        ("West", "Väst", "POINT (179 0)", True, False),
        ("Siding", "Spår", "POINT (180 0)", None, False),
        ("Off", "Borta", "POINT (180.1 0)", True, False),
    ]
    log_records = (
        make_departure("1", code, "14 08:00", "14 08:00") for code, *_ in stations
    )
    (row,) = ask(analysis.proxy_stations, *log_records, stations=stations)
    assert row == ("Siding", "East", None, pytest.approx(111.195, abs=0.001), 1)


def test_passages_as_of(ask):
    assert ask(
        analysis.passages_as_of,
        make_departure(
            "1", "Srp", "14 08:00", "14 08:01", fetched="2026-10-25 07:00+00:00"
        ),
        make_departure(
            "1", "Srp", "14 08:00", "14 08:02", fetched="2026-10-25 07:00+00:00"
        ),
        make_departure(
            "1", "Srp", "14 08:00", "14 08:09", 2, fetched="2026-10-25 07:00:01+00:00"
        ),
        make_departure(
            "1",
            "A",
            "14 09:00",
            None,
            2,
            fetched="2026-10-25 07:00:01+00:00",
            product="Natt",
        ),
        columns=("station_name", "delay_minutes", "train_type"),
    ) == {("Skurup", 2, None)}


def test_day_load_coverage(ask):
    run_specs = [
        ("10 23:59", None),
        ("11 00:00", None),
        ("13 12:00", None),
        ("13 13:00", "stations"),
    ]
    runs = [
        {"load_seq": load, "started_at": parse_instant(started_at), "feeds": feeds}
        for load, (started_at, feeds) in enumerate(run_specs)
    ]
    assert ask(
        jobs.day_load_coverage,
        load_runs=runs,
        announcement_responses=[
            response(0, []),
            response(1, []),
            response(2, [], status=400),
        ],
        station_responses=[response(3, [], kind="TrainStation")],
    ) == {
        (july_date(10), 2, parse_instant("11 00:00"), False),
        (july_date(11), 2, parse_instant("11 00:00"), True),
        (july_date(12), 1, parse_instant("11 00:00"), True),
        (july_date(13), 0, None, True),
    }


def test_preview_feed(ask):
    duplicate_response = response(
        2, [sent(None, "A", "14 06:00"), sent("1", "A", "14 07:00"), sent("6")]
    )
    responses = [
        duplicate_response,
        duplicate_response,
        response(1, [sent(train) for train in "2345"]),
    ]
    columns = ("place", "advertised_train_ident", "n_records")
    result = ask(jobs.preview_feed, announcement_responses=responses, columns=columns)
    assert result == {(position, str(position), 6) for position in range(1, 6)}


def test_announcement_history(ask):
    assert ask(
        jobs.announcement_history,
        make_departure("1", "A", "14 08:00"),
        make_departure("1", "A", "14 08:00", load=2, operator="Alfa"),
        make_departure("1", "A", "14 08:00", load=3, track_at_location="1"),
        make_departure("1", "A", "14 08:00", load=3),
        columns=(
            "revision",
            "track_at_location",
            "n_versions",
            "valid_from",
            "valid_to",
        ),
    ) == {
        (1, None, 2, parse_instant("13 04:01"), parse_instant("13 04:03")),
        (2, "1", 1, parse_instant("13 04:03"), parse_instant("13 04:03")),
        (3, None, 1, parse_instant("13 04:03"), None),
    }


def test_load_change_counts(ask):
    redelivered = make_departure("3", "A", "14 08:00", load=5, record_seq=99)
    assert ask(
        jobs.load_change_counts,
        make_departure("1", "A", "14 08:00"),
        make_departure("2", "A", "14 08:00"),
        make_departure("1", "A", "14 08:00", load=5, operator="Undone"),
        make_departure("1", "A", "14 08:00", load=5),
        make_departure("2", "A", "14 08:00", load=5, to_location=[]),
        redelivered,
        redelivered,
    ) == {(1, 2, 2, 0, 0), (5, 4, 1, 1, 1)}


def test_check_child_tables(ask):
    child_keys = [("a", 0), ("a", 1), ("b", 1), ("A", 0)]
    assert ask(
        plans.check_child_tables,
        train_announcements=[{"row_id": row_id} for row_id in "abc"],
        train_announcements__to_location=[
            {"parent_id": p, "list_idx": i} for p, i in child_keys
        ],
    ) == {
        ("to_location", 4, 1, 1, 1, 1),
        *(
            (name, 0, 0, 3, 0, 0)
            for name in schemas.LIST_COLUMNS
            if name != "to_location"
        ),
    }


def test_stream_departure_boards(ask):
    assert ask(
        streams.stream_departure_boards,
        make_departure("gone", "A", "14 07:59:59"),
        make_departure("late", "A", "14 07:00", estimated="14 08:00", to="Srp"),
        make_departure("left", "A", "14 08:01"),
        make_departure("gone", "B", "14 07:30"),
        *(make_departure(str(train), "A", "14 09:00") for train in range(10)),
        make_departure("left", "A", "14 08:01", "14 07:58", 2, fetched="14 08:00"),
        columns=("location_signature", "place", "train_ident", "to_name"),
    ) == {("A", 1, "late", "Skurup"), *(("A", 2 + n, str(n), None) for n in range(9))}


def test_stream_feed_volume(ask):
    redelivered = make_departure(
        "1", "A", "14 08:00", fetched="14 07:59:59", record_seq=99, canceled=True
    )
    assert ask(
        streams.stream_feed_volume,
        redelivered,
        redelivered,
        make_departure("1", "A", "14 08:00", "14 08:00", 2, fetched="14 08:00"),
        make_departure(
            "1", "A", "14 08:00", None, 3, fetched="14 08:59", estimated="14 09:10"
        ),
    ) == {
        ("A", parse_instant("14 07:00"), 1, 0, 0, 1),
        ("A", parse_instant("14 08:00"), 2, 1, 1, 0),
    }


def make_station_responses(*records):
    field_names = ("LocationSignature", "AdvertisedLocationName", "Deleted", "CountyNo")
    return [
        response(
            1,
            [dict(zip(field_names, record)) for record in records],
            kind="TrainStation",
        )
    ]


def test_detect_station_changes(ask):
    existing = [(code, "Old", None, None, False) for code in "ABC"] + [
        ("D", "Old", None, None, True)
    ]
    incoming = [("A", "Between", False), ("A", "New", False), ("B", "Old", None)]
    incoming += [("C", "Old", False), ("D", "Hidden", True), ("E", "Added", False)]
    assert ask(
        jobs.station_changes,
        make_departure("1", "A", "14 08:00", origin="A", to="B"),
        make_departure("1", "D", "14 09:00", origin="A", to="E"),
        stations=existing,
        station_responses=make_station_responses(*incoming),
    ) == {
        ("A", "Old", "New", False, True, False, False, False, 2),
        ("B", "Old", "Old", False, False, False, True, False, 1),
        ("D", "Old", "Hidden", False, True, False, False, False, 0),
        ("E", None, "Added", True, False, False, False, False, 1),
    }


def test_backfill_missing_stations(ask):
    backfill_records = [
        ("A", "Old", True, [10]),
        ("A", "Alby", False, [13, 10]),
        ("B", None, None, [1]),
    ]
    assert ask(
        jobs.close_station_gaps,
        make_departure("1", "Srp", "14 08:00", origin="A", to="A"),
        make_departure("1", "B", "14 09:00", origin="A", to="C"),
        station_responses=make_station_responses(
            *backfill_records, ("Unused", "Borta", False, [10])
        ),
    ) == {
        ("A", "closed", "Alby", 10, 2),
        ("B", "not_live", None, 1, 1),
        ("C", "unknown", None, None, 1),
    }
