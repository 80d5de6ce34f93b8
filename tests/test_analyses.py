"""Test the analyses on small synthetic scenarios with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from railtally.analysis import (
    feed_quality,
    movements,
    network,
    sparse_stations,
    timetable,
)
from railtally.learning import delays, traffic
from railtally.plans import marts, staging
from tests.making import (
    parse_instant,
    make_log_df,
    make_log_record,
    collect_row_set,
    rows,
)

TODAY = date(2026, 7, 14)


def build_passages(spark, records):
    staged = staging.stage_log(make_log_df(spark, records))
    return marts.build_passages_without_names(
        staged, marts.build_train_dimension(staged)
    )


def make_observed_record(train, station, activity, advertised, late=0, **kwargs):
    actual = parse_instant(advertised) + timedelta(minutes=late)
    return make_log_record(
        train, station, activity, advertised, actual=actual, **kwargs
    )


def make_trip_records(
    train, origin, departure_time, destination, arrival_time, **kwargs
):
    return [
        make_observed_record(train, origin, "Avgang", departure_time, **kwargs),
        make_observed_record(train, destination, "Ankomst", arrival_time, **kwargs),
    ]


def test_journey_spans_midnight_and_splits_at_long_gap(spark):
    passages = build_passages(
        spark,
        [
            make_observed_record("1", "A", "Avgang", "14 23:30", late=2),
            make_log_record("1", "Silent", "Avgang", "14 23:50"),
            make_observed_record("1", "B", "Avgang", "15 02:30", late=7),
            make_observed_record("1", "C", "Ankomst", "15 05:31"),
        ],
    )
    leg_cols = ["operating_day", "dep_signature", "arr_signature", "run_seconds"]
    assert rows(movements.build_legs(passages), *leg_cols) == [
        (TODAY, "A", "B", 185 * 60)
    ]
    journey_cols = [
        "start_signature",
        "end_signature",
        "n_stations",
        "first_delay",
        "last_delay",
    ]
    assert collect_row_set(movements.build_journeys(passages), *journey_cols) == {
        ("A", "B", 3, 2, 7),
        ("C", "C", 1, 0, 0),
    }


def test_simultaneous_departure_and_arrival_do_not_overlap(spark):
    intervals = [
        ("14 23:50", "15 00:20"),
        ("15 00:10", "15 00:15"),
        ("15 00:15", "15 00:30"),
    ]
    records = [
        make_observed_record(str(train), "A", activity, time)
        for train, interval in enumerate(intervals)
        for activity, time in zip(("Ankomst", "Avgang"), interval)
    ]
    assert collect_row_set(
        movements.peak_occupancy(movements.build_stops(build_passages(spark, records)))
    ) == {
        ("A", TODAY, 1, 1, parse_instant("14 23:50")),
        ("A", date(2026, 7, 15), 2, 2, parse_instant("15 00:10")),
    }


def test_connections_exclude_the_arriving_train(spark):
    records = [
        make_observed_record("1", "A", "Ankomst", "14 08:00", late=19),
        make_observed_record("soon", "A", "Avgang", "14 08:04", late=60),
        make_observed_record("1", "A", "Avgang", "14 08:05", late=19),
        make_observed_record("1", "A", "Avgang", "14 08:06", late=19),
        make_observed_record("2", "A", "Avgang", "14 08:20"),
        make_observed_record("3", "A", "Ankomst", "14 09:00"),
        make_log_record("4", "A", "Avgang", "14 09:30", canceled=True),
        make_observed_record("5", "A", "Ankomst", "14 10:00"),
        make_observed_record("6", "A", "Avgang", "14 10:31"),
    ]
    passages = build_passages(
        spark, [record | {"advertised": True} for record in records]
    )
    assert rows(timetable.missed_connections(passages)) == [("A", TODAY, 3, 2, 1, 1)]


def test_connection_ties_are_broken_by_lowest_other_train_ident(spark):
    records = [
        *(make_observed_record(train, "A", "Ankomst", "14 08:00") for train in "123"),
        *(
            make_log_record(train, "A", "Avgang", "14 08:05", canceled=train == "2")
            for train in "1234"
        ),
    ]
    passages = build_passages(
        spark, [record | {"advertised": True} for record in records]
    )
    assert rows(timetable.missed_connections(passages)) == [("A", TODAY, 3, 3, 1, 0)]


def test_weekly_changes_ignore_dst_transition(spark):
    before = "2026-10-20 08:00+02:00"
    after = "2026-10-27 08:00+01:00"
    stops = [
        *(("same", "A", before), ("same", "A", after)),
        *(("later", "A", before), ("later", "A", "2026-10-27 08:01+01:00")),
        *(("moved", "A", before), ("moved", "B", after)),
        *(("gone", "A", before), ("new", "A", after)),
    ]
    records = [
        make_log_record(train, station, "Avgang", time)
        for train, station, time in stops
    ]
    changes = timetable.weekly_changes(build_passages(spark, records))
    assert dict(rows(changes, "train_ident", "change_kind")) == {
        "later": "retimed",
        "moved": "rerouted",
        "gone": "dropped",
        "new": "added",
    }


def test_earliest_arrivals_require_feasible_transfers_but_fastest_routes_do_not(spark):
    records = [
        *make_trip_records("too early", "Srp", "14 05:59", "A", "14 06:04"),
        *make_trip_records(
            "freight", "Srp", "14 06:00", "B", "14 06:30", operator="Demo Cargo"
        ),
        *make_trip_records("first", "Srp", "14 06:00", "A", "14 07:00"),
        *make_trip_records("missed", "A", "14 06:59", "C", "14 07:09"),
        *make_trip_records("caught", "A", "14 07:00", "B", "14 07:25"),
        *make_trip_records("apart", "X", "14 09:00", "W", "14 09:10"),
    ]
    legs = movements.build_legs(build_passages(spark, records))
    assert collect_row_set(network.earliest_arrivals(legs)) == {
        (TODAY, "A", parse_instant("14 07:00")),
        (TODAY, "B", parse_instant("14 07:25")),
    }
    assert collect_row_set(network.fastest_routes(legs)) == {
        ("Srp", 0, 0),
        ("A", 5, 1),
        ("B", 30, 1),
        ("C", 15, 2),
    }
    assert set(
        rows(network.daily_connected_components(legs), "component", "n_stations")
    ) == {("A", 4), ("W", 2)}


def test_delay_propagates_only_to_closely_following_train(spark):
    departures = [
        ("root", "A", "14 08:00", 10),
        ("second", "A", "14 08:20", 10),
        ("second", "B", "14 09:00", 10),
        ("third", "B", "14 09:05", 6),
        ("too far", "B", "14 09:26", 6),
        ("punctual", "B", "14 09:35", 0),
        ("shielded", "B", "14 09:30", 9),
    ]
    records = [
        make_observed_record(
            train, station, "Avgang", time, delay, track_at_location="1"
        )
        for train, station, time, delay in departures
    ]
    chains = network.trace_knock_on_delays(build_passages(spark, records))
    assert collect_row_set(chains, "train_ident", "root_train_ident", "depth") == {
        ("root", "root", 0),
        ("second", "root", 1),
        ("third", "root", 2),
        ("too far", "too far", 0),
        ("shielded", "shielded", 0),
    }


def test_direction_is_filled_from_nearest_passage_without_chaining(spark):
    records = [
        make_log_record("1", "A", "Avgang", "14 08:00", to="Y"),
        make_log_record("1", "tie", "Avgang", "14 08:10"),
        make_log_record("1", "B", "Avgang", "14 08:20", to="Hb"),
        make_log_record("1", "near", "Avgang", "14 11:20"),
        make_log_record("1", "far", "Avgang", "14 11:21"),
    ]
    filled = sparse_stations.fill_directions(build_passages(spark, records))
    assert dict(rows(filled, "location_signature", "filled_to_signature")) == {
        "tie": "Y",
        "near": "Hb",
        "far": None,
    }


def test_retimed_announcement_is_replaced_only_by_row_first_seen_later(spark):
    polls = [
        ("14 08:00", 1),
        ("14 08:00", 2),
        ("14 08:05", 2),
        ("14 08:05", 3),
        ("14 08:30", 3),
    ]
    log = make_log_df(
        spark, [make_log_record("1", "A", "Avgang", time, load) for time, load in polls]
    )
    retimed = feed_quality.find_retimed_announcements(staging.stage_versions(log))
    assert rows(retimed) == [
        ("1", "A", "Avgang", parse_instant("14 08:00"), parse_instant("14 08:30"), 30)
    ]


def test_flags_delay_spikes_and_dips_but_not_sustained_delays(spark):
    records = [
        make_observed_record("1", f"S{n}", "Avgang", f"14 08:{n}0", delay)
        for n, delay in enumerate([1, 61, 2, 70, 71])
    ]
    result = feed_quality.find_suspect_actual_times(build_passages(spark, records))
    outliers = collect_row_set(
        result, "location_signature", "delay_before", "delay_after"
    )
    assert outliers == {("S1", 1, 2), ("S2", 61, 70)}


@pytest.fixture(scope="module")
def three_weeks(spark):
    """Build three weeks of passages for an on-time weekday train and a daily freight train.

    The freight train departs late and its delay grows by four minutes en route.
    """
    records = []
    for day in range(6, 27):
        if date(2026, 7, day).weekday() < 5:
            local_trip = make_trip_records(
                "local", "A", f"{day:02} 08:00", "B", f"{day:02} 08:10", product="Lokal"
            )
            records += [record | {"advertised": True} for record in local_trip]
        freight_fields = {"operator": "Demo Cargo"} if day < 26 else {}
        records += [
            make_observed_record(
                "goods", "B", "Avgang", f"{day:02} 02:00", 8.5, **freight_fields
            ),
            make_observed_record(
                "goods", "C", "Ankomst", f"{day:02} 02:10", 12.5, **freight_fields
            ),
        ]
    return build_passages(spark, records)


def test_models_learn_synthetic_patterns(three_weeks):
    cutoff = date(2026, 7, 20)
    arrivals = delays.predict_arrival_delays(movements.build_legs(three_weeks), cutoff)
    assert set(rows(arrivals, "train_ident", "predicted_delay")) == {
        ("local", 0),
        ("goods", 12),
    }

    late_probs = rows(
        delays.predict_late_departures(three_weeks, cutoff),
        "train_ident",
        "late_probability",
    )
    assert {(train, round(prob)) for train, prob in late_probs} == {
        ("local", 0),
        ("goods", 1),
    }

    freight_df = traffic.detect_freight(
        three_weeks, marts.build_train_dimension(three_weeks), cutoff
    )
    predictions = {
        (label, round(prob))
        for label, prob in rows(freight_df, "is_freight", "freight_probability")
    }
    assert predictions == {(False, 0), (True, 1), (None, 1)}

    forecasts = rows(
        traffic.forecast_trains(three_weeks, cutoff), "n_trains", "predicted_trains"
    )
    assert len(forecasts) == 21 and all(n == forecast for n, forecast in forecasts)
