"""Compute load windows, outcomes and day coverage for a batch of loader runs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.config import DEFAULT
from railtally.functions.times import (
    local_midnight,
    operating_day,
    parse_day,
    seconds_between,
)
from railtally.operators.filters import REGULAR_DAYS_BACK
from railtally.operators.summaries import summarize
from railtally.schemas import DAY
from railtally.sources import feed

# The feeds a run can request; the first is the default.
FEEDS = ("announcements", "stations", "all")
LOADED = "loaded"

# The first and last local midnight in the years 1 to 9999, as days since the Unix epoch.
_EPOCH_DAY_BOUNDS = tuple((day - date(1970, 1, 1)).days for day in (date.min, date.max))


def resolve_windows(runs: DataFrame, tz: str = DEFAULT.time_zone) -> DataFrame:
    """Validate each run's arguments and resolve them to a window of whole local days.

    A run either specifies an inclusive date range, or covers ``days_back`` days before its start
    date through the day after it. ``status`` is ``ok`` or the first validation error:
    ``bad_feeds``, ``half_range``, ``conflict`` (dates and ``days_back``) or ``bad_date``. Only valid
    runs have ``first_day``, ``last_day`` and the half-open ``window_start`` to ``window_end``.
    A reversed range is valid but empty.
    """
    from_text, to_text = (
        F.nullif(F.col(name), F.lit("")) for name in ("from_date", "to_date")
    )
    has_dates = from_text.isNotNull()
    run_day = F.unix_date(operating_day("started_at", tz)).cast("long")
    days_back = F.coalesce("days_back", F.lit(REGULAR_DAYS_BACK))
    with_bounds = runs.withColumns(
        {
            "feeds": F.coalesce("feeds", F.lit(FEEDS[0])),
            "start": F.when(has_dates, F.unix_date(parse_day(from_text))).otherwise(
                run_day - days_back
            ),
            "end": F.when(has_dates, F.unix_date(parse_day(to_text)) + 1).otherwise(
                run_day + 2
            ),
        }
    )
    status = (
        F.when(~F.col("feeds").isin(*FEEDS), "bad_feeds")
        .when(has_dates != to_text.isNotNull(), "half_range")
        .when(has_dates & F.col("days_back").isNotNull(), "conflict")
        .when(
            F.col("start").between(*_EPOCH_DAY_BOUNDS)
            & F.col("end").between(*_EPOCH_DAY_BOUNDS),
            "ok",
        )
        .otherwise("bad_date")
    )
    is_valid = F.col("status") == "ok"
    day_ranges = with_bounds.withColumn("status", status).select(
        "load_seq",
        "started_at",
        "feeds",
        "status",
        F.when(is_valid, F.date_from_unix_date(F.col("start").cast("int"))).alias(
            "first_day"
        ),
        F.when(is_valid, F.date_from_unix_date(F.col("end").cast("int") - 1)).alias(
            "last_day"
        ),
    )
    start = local_midnight("first_day", 0, tz)
    end = local_midnight("last_day", 1, tz)
    hours = (seconds_between(start, end) / 3600).cast("long")
    return day_ranges.withColumns(
        {"window_start": start, "window_end": end, "window_hours": hours}
    )


def with_run_outcomes(
    windows: DataFrame, announcement_responses: DataFrame, station_responses: DataFrame
) -> DataFrame:
    """Add each run's ``outcome``, and the flags ``loads_announcements`` and ``loads_stations``.

    A run with invalid arguments is ``rejected``. A run missing a valid response for any requested
    feed is ``failed`` and loads neither feed. All other runs are ``loaded``.
    """
    runs = windows
    for flag, responses, kind in (
        ("got_announcements", announcement_responses, feed.ANNOUNCEMENT_LIST),
        ("got_stations", station_responses, feed.STATION_LIST),
    ):
        ok_responses = feed.parse_responses(responses, kind).filter(
            F.col("status") == feed.OK
        )
        runs = runs.join(
            summarize(ok_responses, ["load_seq"], **{flag: F.lit(True)}),
            "load_seq",
            "left",
        )
    announcements_requested = F.col("feeds") != "stations"
    stations_requested = F.col("feeds") != "announcements"
    outcome = (
        F.when(F.col("status") != "ok", "rejected")
        .when(announcements_requested & F.col("got_announcements").isNull(), "failed")
        .when(stations_requested & F.col("got_stations").isNull(), "failed")
        .otherwise(LOADED)
    )
    return runs.withColumns(
        {
            "outcome": outcome,
            "loads_announcements": (outcome == LOADED) & announcements_requested,
            "loads_stations": (outcome == LOADED) & stations_requested,
        }
    ).drop("got_announcements", "got_stations")


def compute_day_coverage(
    outcomes: DataFrame, windows: DataFrame, tz: str = DEFAULT.time_zone
) -> DataFrame:
    """Count the announcement loads covering each day from the first run to the last.

    Actual times keep arriving until a day ends, so a day needs a catch-up load until it has been
    covered by a run that started on a later day.
    """
    run_day = operating_day("started_at", tz)
    date_range = summarize(windows, [], earliest=F.min(run_day), latest=F.max(run_day))
    calendar = date_range.select(F.explode(F.sequence("earliest", "latest")).alias(DAY))

    # Group runs by window and clamp each window to the calendar before exploding it into days,
    # so that a mistyped year cannot generate a million rows.
    runs_per_window = summarize(
        outcomes.filter("loads_announcements"),
        ["first_day", "last_day"],
        n_runs=F.count("*"),
        started_at=F.max("started_at"),
    )
    first_day = F.greatest("first_day", date_range.select("earliest").scalar())
    last_day = F.least("last_day", date_range.select("latest").scalar())
    covered_days = (
        runs_per_window.withColumns({"first_day": first_day, "last_day": last_day})
        .filter(F.col("first_day") <= F.col("last_day"))
        .withColumn(DAY, F.explode(F.sequence("first_day", "last_day")))
    )
    return summarize(
        calendar.unionByName(covered_days, allowMissingColumns=True),
        [DAY],
        n_runs=F.zeroifnull(F.sum("n_runs")),
        last_started_at=F.max("started_at"),
        needs_catch_up=F.count_if(run_day > F.col(DAY)) == 0,
    )
