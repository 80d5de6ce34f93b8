"""Validate sketches against exact results and evaluate models on holdout days."""

from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from railtally.analysis import queries as analysis
from railtally.learning import delays, queries, traffic
from railtally.learning.fitting import fit_kmeans, fit_linear, fit_probability
from railtally.learning.queries import CUTOFF
from railtally.plans.from_log import timed_announcements
from railtally.plans.queries import dim_trains
from railtally.statements import statement
from tests.comparing import assert_same_rows, open_archive
from tests.making import parse_instant, make_df, rows

HOLDOUT_FILTER = f"operating_day >= DATE '{CUTOFF}'"


@pytest.fixture(params=["sample_archive", "awkward_archive", "empty_archive"])
def archive(request):
    return request.getfixturevalue(request.param)


def run_reference_query(archive, statement_name, query):
    """Run a query on the archive with the named SQL statement available as CTE ``t``."""
    return open_archive(archive).sql(f"WITH t AS ({statement(statement_name)}) {query}")


def area_under_curve(df, label_col, score_col):
    labeled = df.dropna(subset=label_col).toArrow().to_pandas()
    positive = labeled[label_col].to_numpy(bool)
    n = positive.sum()
    return (labeled[score_col].rank()[positive].sum() - n * (n + 1) / 2) / (
        n * (len(labeled) - n)
    )


def assert_between(df, column, low, high):
    assert all(low <= value <= high for (value,) in rows(df, column))


def test_approx_distinct_trains_is_within_tolerance(spark, archive):
    trains, days = defaultdict(set), defaultdict(set)
    query = "SELECT location_signature, operating_day, train_ident FROM t"
    for station, day, train in run_reference_query(
        archive, "timed_announcements", query
    ).fetchall():
        for period in ("all", str(day - timedelta(day.weekday()))):
            trains[station, period].add(train)
            days[station, period].add(day)
    actual = rows(analysis.approx_distinct_trains(spark, archive))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(distinct_days)) for key, distinct_days in days.items()
    )
    for station, period, _, estimate in actual:
        assert estimate == pytest.approx(len(trains[station, period]), rel=0.05)


def test_approx_percentiles_are_observed_delays_within_rank_tolerance(spark, archive):
    query = """
        SELECT location_signature, train_type, list(delay_minutes)
        FROM t WHERE delay_minutes IS NOT NULL GROUP BY ALL"""
    groups = {
        row[:2]: np.array(row[2])
        for row in run_reference_query(archive, "typed_passages", query).fetchall()
    }
    actual = rows(analysis.approx_delay_percentiles(spark, archive))
    assert len(actual) == len(groups)
    for station, train_type, n, *estimates in actual:
        values = groups[station, train_type]
        assert n == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.005
            assert (values <= estimate).mean() >= quantile - 0.005


def test_next_stop_delays(spark, archive, sample_archive):
    result = queries.predict_next_stop_delay(spark, archive)
    observed = result.drop("predicted_delay")
    legs = run_reference_query(
        archive,
        "train_legs",
        f"SELECT {', '.join(observed.columns)} FROM t WHERE {HOLDOUT_FILTER}",
    )
    assert_same_rows(observed, legs.to_arrow_table())
    assert_between(result, "predicted_delay", -10_000, 10_000)
    if archive == sample_archive:
        model_mae, baseline_mae = (
            F.avg(F.abs(F.col(name) - F.col("arr_delay")))
            for name in ("predicted_delay", "dep_delay")
        )
        assert result.agg(model_mae / baseline_mae).first()[0] < 0.85


def test_model_learns_consistently_large_delay_increases(spark):
    def make_leg(day):
        dep_time = parse_instant(f"{day} 08:00+00:00")
        return (
            "1",
            day,
            "A",
            dep_time,
            dep_time,
            0,
            "B",
            dep_time + timedelta(minutes=5),
            10,
            930,
        )

    legs = make_df(
        spark,
        [make_leg(CUTOFF - timedelta(days=n)) for n in range(5)],
        """train_ident string, operating_day date, dep_signature string, dep_advertised timestamp,
        dep_actual timestamp, dep_delay long, arr_signature string, arr_advertised timestamp,
        arr_delay long, run_seconds long""",
    )
    assert rows(delays.predict_arrival_delays(legs, CUTOFF), "predicted_delay") == [
        (10.0,)
    ]


def test_late_departure_probabilities(spark, archive, sample_archive):
    result = queries.predict_late_departures(spark, archive)
    query = f"""
        SELECT train_ident, location_signature, advertised_time, delay_minutes > 5 AS is_late
        FROM t WHERE activity_type = 'Avgang' AND {HOLDOUT_FILTER}"""
    expected = run_reference_query(
        archive, "timed_announcements", query
    ).to_arrow_table()
    assert_same_rows(result.drop("late_probability"), expected)
    assert_between(result, "late_probability", 0, 1)
    if archive == sample_archive:
        assert area_under_curve(result, "is_late", "late_probability") > 0.7


def test_freight_probabilities(spark, archive, sample_archive):
    result = queries.detect_freight_trains(spark, archive)
    query = f"""
        SELECT DISTINCT train_ident, operating_day, train_type = 'Godståg' AS is_freight
        FROM t WHERE train_type IS NULL OR {HOLDOUT_FILTER}"""
    expected = run_reference_query(archive, "typed_passages", query).to_arrow_table()
    assert_same_rows(result.drop("freight_probability"), expected)
    assert_between(result, "freight_probability", 0, 1)
    if archive == sample_archive:
        assert area_under_curve(result, "is_freight", "freight_probability") > 0.9


def test_daily_train_forecasts(spark, archive, sample_archive):
    query = "SELECT location_signature, operating_day, count(DISTINCT train_ident) FROM t GROUP BY ALL"
    counts = {
        row[:2]: row[2]
        for row in run_reference_query(archive, "timed_announcements", query).fetchall()
    }
    training_days = {day for _, day in counts if day < CUTOFF}
    means = defaultdict(float)
    for (station, day), n in counts.items():
        if day < CUTOFF:
            means[station] += n / len(training_days)
    forecast_keys = [
        (station, CUTOFF + timedelta(n)) for station in means for n in range(7)
    ]

    forecasts = rows(queries.forecast_daily_trains(spark, archive))
    assert sorted(row[:3] for row in forecasts) == sorted(
        (*key, counts.get(key, 0)) for key in forecast_keys
    )
    assert all(0 <= forecast < float("inf") for *_, forecast in forecasts)
    if archive == sample_archive:
        model_error = sum(abs(forecast - n) for _, _, n, forecast in forecasts)
        assert model_error < 0.9 * sum(
            abs(means[station] - n) for station, _, n, _ in forecasts
        )


def test_delay_patterns(spark, archive, sample_archive):
    result = queries.cluster_delay_patterns(spark, archive)
    query = """
        SELECT
            train_ident, operating_day,
            first(d ORDER BY advertised_time, activity_type, location_signature) AS first_delay,
            last(d ORDER BY advertised_time, activity_type, location_signature) AS last_delay,
            avg(d) AS mean_delay, max(d) AS worst_delay
        FROM (SELECT *, least(greatest(delay_minutes, -10), 60) AS d FROM t)
        WHERE delay_minutes IS NOT NULL GROUP BY ALL"""
    assert_same_rows(
        result.drop("cluster_id"),
        run_reference_query(archive, "timed_announcements", query).to_arrow_table(),
    )
    if actual := rows(result):
        points = np.array([row[2:6] for row in actual])
        ids = np.array([row[6] for row in actual])
        assert set(ids) == set(range(5))
        distances = np.array(
            [((points - points[ids == n].mean(0)) ** 2).sum(1) for n in range(5)]
        )
        assert (distances.argmin(0) == ids).mean() >= 0.99
        if archive == sample_archive:
            assert (
                distances.min(0).sum() < 0.25 * ((points - points.mean(0)) ** 2).sum()
            )


def test_predictions_have_no_target_leakage(spark, awkward_archive):
    passages = timed_announcements(spark, awkward_archive)
    legs = analysis.train_legs(spark, awkward_archive)
    trains = dim_trains(spark, awkward_archive)

    def mask(df, *columns, condition=HOLDOUT_FILTER):
        return df.withColumns(
            {name: F.when(~F.expr(condition), F.col(name)) for name in columns}
        )

    def detect_freight(df, cutoff):
        return traffic.detect_freight(df, trains, cutoff)

    train_type_cols = ("operator", "train_owner", "product_name", "traffic_type")
    time_cols = ("estimated_time", "actual_time", "effective_time", "delay_minutes")
    arrival_cols = ("arr_actual", "arr_delay", "run_seconds")
    cases = [
        (delays.predict_arrival_delays, legs, mask(legs, *arrival_cols)),
        (
            delays.predict_late_departures,
            passages,
            mask(passages, *time_cols, "track", "canceled"),
        ),
        (traffic.forecast_trains, passages, passages.where(~F.expr(HOLDOUT_FILTER))),
        (detect_freight, passages, mask(passages, *train_type_cols, condition="true")),
    ]
    for model, full, masked in cases:
        assert_same_rows(
            *(
                model(df, CUTOFF).drop("arr_delay", "is_late", "n_trains")
                for df in (full, masked)
            )
        )


@pytest.mark.parametrize(
    "data", [[(1.0, True)], [(1.0, False), (2.0, False)], [(1.0, True), (1.0, False)]]
)
def test_fitting_handles_degenerate_training_data(spark, data):
    training_df = make_df(spark, data, "x double, y boolean")
    features = [F.col("x"), F.lit(0)]
    positive_rate = sum(y for _, y in data) / len(data)
    for fit in (fit_probability, fit_linear):
        for (prediction,) in rows(training_df, fit(training_df, features, F.col("y"))):
            assert prediction == pytest.approx(positive_rate, abs=0.01)


@pytest.mark.parametrize(
    "values", [[7] * 3, [0, 0, 1, 2], [0] * 500 + [0.001, 0.002, 0.003, 60]]
)
def test_kmeans_uses_all_clusters_given_enough_distinct_points(spark, values):
    points = make_df(spark, [(value,) for value in values], "x double")
    assignments = set(rows(points, "x", fit_kmeans(points, ["x"], 5)))
    assert sorted(assignments) == [
        (value, n) for n, value in enumerate(sorted(set(values)))
    ]
