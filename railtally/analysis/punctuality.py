"""Punctuality metrics by station, hour, operator and route, plus disruption detection.

Cancelled passages are included throughout, as in the marts. Rows are pre-aggregated per train or
per value before grouping by station, to avoid skew from busy stations.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railtally.config import DEFAULT, Config
from railtally.functions import measures
from railtally.functions.labels import is_cancelled
from railtally.functions.times import local_hour, week_start
from railtally.operators.filters import filter_with_delay
from railtally.operators.joins import with_station_names
from railtally.operators.sequences import sessionize
from railtally.operators.summaries import exact_percentiles, summarize, top_n_per_group
from railtally.schemas import DAY, PASSAGE_ORDER, STATION, TRAIN_DAY
from railtally.sources.scratch import Scratch

DELAY_PERCENTILES = {"p50_delay": 50, "p90_delay": 90, "p99_delay": 99}


def network_punctuality(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Aggregate traffic and punctuality at the station-day, station, day and network grains.

    Train counts are exact distinct counts at each ``grain``, so they are not additive across rows.
    """
    per_train = summarize(
        passages,
        [STATION, DAY, "train_ident"],
        **measures.partial_aggregates(config.on_time_minutes),
    )
    # A cube over empty input returns no rows; add a row of zeros so the network total exists.
    count_cols = ("n_passages", "n_cancelled_passages", "n_measured")
    zero_row = passages.sparkSession.range(1).select(
        *(F.col("id").alias(name) for name in count_cols)
    )
    grains = F.array(*map(F.lit, ("station_day", "station", "day", "network")))
    cube = (
        per_train.unionByName(zero_row, allowMissingColumns=True)
        .cube(STATION, DAY)
        .agg(
            F.get(grains, F.grouping_id().cast("int")).alias("grain"),
            measures.n_trains().alias("n_trains"),
            *(
                agg.alias(name)
                for name, agg in measures.merge_partial_aggregates().items()
            ),
        )
    )
    with_traffic = cube.filter(
        (F.col("n_passages") > 0) | (F.col("grain") == "network")
    )
    return with_traffic.select(
        "grain", *(name for name in cube.columns if name != "grain")
    )


def operator_weekly_ranking(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Rank operators by weekly on-time share and include their share exactly one week earlier."""
    weekly = summarize(
        filter_with_delay(passages).dropna(subset="operator"),
        [week_start(DAY).alias("week_start"), "operator"],
        n_measured=measures.n_measured(),
        on_time_share=measures.on_time_share(config.on_time_minutes),
    )
    rank_window = Window.partitionBy("week_start").orderBy(F.desc("on_time_share"))
    operator_window = Window.partitionBy("operator").orderBy(F.unix_date("week_start"))
    return weekly.withColumns(
        {
            "place": F.rank().over(rank_window),
            "previous_share": F.max("on_time_share").over(
                operator_window.rangeBetween(-7, -7)
            ),
        }
    )


def hourly_station_profile(passages: DataFrame, config: Config = DEFAULT) -> DataFrame:
    """Aggregate traffic and punctuality per station, ISO weekday (1 is Monday) and local hour."""
    return summarize(
        passages,
        [
            STATION,
            (F.weekday(DAY) + 1).alias("iso_weekday"),
            local_hour("advertised_time", config.time_zone).alias("local_hour"),
        ],
        n_passages=measures.n_passages(),
        n_train_days=F.count_distinct(*TRAIN_DAY),
        n_measured=measures.n_measured(),
        mean_delay=measures.mean_delay(),
        on_time_share=measures.on_time_share(config.on_time_minutes),
    )


def rolling_punctuality(
    passages: DataFrame, window_days: int = 7, config: Config = DEFAULT
) -> DataFrame:
    """Compute distinct trains and punctuality over trailing calendar days, per station and day.

    A train is counted once per window, by its last visit. Each visit therefore counts until the
    train's next one, which turns the exact distinct count into a sum of small daily aggregates.
    Only those aggregates, not the visits, are exploded into every window that contains them.
    """
    partial_aggs = measures.partial_aggregates(config.on_time_minutes)
    visits = summarize(passages, ["train_ident", STATION, DAY], **partial_aggs)
    next_visit = F.lead(DAY).over(
        Window.partitionBy("train_ident", STATION).orderBy(DAY)
    )
    daily = summarize(
        visits.withColumn(
            "counts_for", F.least(F.datediff(next_visit, DAY), F.lit(window_days))
        ),
        [STATION, DAY, "counts_for"],
        n_visits=F.count("*"),
        **{name: F.sum(name) for name in ("n_measured", "n_on_time", "total_delay")},
    )
    age = F.col("age")
    final_aggs = measures.merge_partial_aggregates()
    rolling_stats = summarize(
        daily.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        ),
        [STATION, F.date_add(DAY, age).alias(DAY)],
        n_days=F.count_distinct(age),
        n_trains=F.sum(F.when(age < F.col("counts_for"), F.col("n_visits"))),
        **{
            name: final_aggs[name]
            for name in ("n_measured", "mean_delay", "on_time_share")
        },
        has_traffic=F.min(age) == 0,
    )
    return rolling_stats.filter("has_traffic").drop("has_traffic")


def worst_delays_per_station(
    fact: DataFrame, limit: int = 10, config: Config = DEFAULT
) -> DataFrame:
    """Return the most delayed train-days per station, ranking arrival and departure as one row."""
    late = summarize(
        fact.filter(F.col("delay_minutes") > config.on_time_minutes),
        [STATION, "station_name", *TRAIN_DAY, "train_type"],
        delay_minutes=measures.max_delay(),
    )
    ranked = top_n_per_group(
        late, [STATION], [F.desc("delay_minutes"), DAY, "train_ident"], limit
    )
    return ranked.select(
        STATION, "station_name", "place", *TRAIN_DAY, "train_type", "delay_minutes"
    )


def route_delay_summary(passages: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute train-day counts and exact delay percentiles per origin-destination pair."""
    route_keys = ["from_signature", "to_signature"]
    projected = passages.dropna(subset=route_keys).select(
        *route_keys, *TRAIN_DAY, "delay_minutes"
    )
    route_passages = Scratch(passages.sparkSession).keep(projected)
    traffic = summarize(
        route_passages, route_keys, n_train_days=F.count_distinct(*TRAIN_DAY)
    )
    delays = exact_percentiles(
        route_passages,
        route_keys,
        "delay_minutes",
        DELAY_PERCENTILES,
        n_measured=measures.n_measured(),
    )
    enriched = with_station_names(
        traffic.join(delays, route_keys),
        stations,
        from_name="from_signature",
        to_name="to_signature",
    )
    return enriched.select(
        *route_keys,
        "from_name",
        "to_name",
        "n_train_days",
        "n_measured",
        *DELAY_PERCENTILES,
    )


def cancelled_train_days(passages: DataFrame) -> DataFrame:
    """Return ``whole`` and ``partial`` train-day cancellations, with first and last station."""
    cancelled_sort_key = F.when(F.col("canceled"), F.struct(*PASSAGE_ORDER))
    train_days = summarize(
        passages,
        [*TRAIN_DAY, "train_type"],
        n_passages=measures.n_passages(),
        n_cancelled_passages=F.count_if("canceled"),
        extent=F.when(F.bool_and(is_cancelled()), "whole").otherwise("partial"),
        first_signature=F.min(cancelled_sort_key)[STATION],
        last_signature=F.max(cancelled_sort_key)[STATION],
    )
    return train_days.filter(F.col("n_cancelled_passages") > 0)


def late_streaks(
    passages: DataFrame, min_days: int = 3, config: Config = DEFAULT
) -> DataFrame:
    """Find streaks of days on which a train was late at any station, ignoring unmeasured days."""
    train_days = summarize(
        filter_with_delay(passages), TRAIN_DAY, delay_minutes=measures.max_delay()
    )
    is_late = F.col("delay_minutes") > config.on_time_minutes
    # Gaps and islands: the running count of on-time days identifies each streak of late days.
    streak_id = F.count_if(~is_late).over(
        Window.partitionBy("train_ident").orderBy(DAY)
    )
    streaks = summarize(
        train_days.withColumn("streak", streak_id).filter(is_late),
        ["train_ident", "streak"],
        first_day=F.min(DAY),
        last_day=F.max(DAY),
        n_days=F.count("*"),
        worst_delay=measures.max_delay(),
    )
    return streaks.filter(F.col("n_days") >= min_days).drop("streak")


def disruption_episodes(
    passages: DataFrame,
    late_minutes: int = 10,
    gap_minutes: int = 30,
    min_trains: int = 3,
) -> DataFrame:
    """Sessionize heavily delayed passages into disruption episodes per station."""
    late = passages.filter(F.col("delay_minutes") > late_minutes)
    episodes = summarize(
        sessionize(late, [STATION], "effective_time", gap_minutes),
        [STATION, "session"],
        started_at=F.min("effective_time"),
        ended_at=F.max("effective_time"),
        n_trains=measures.n_trains(),
        n_passages=measures.n_passages(),
        total_delay=F.sum("delay_minutes"),
        worst_delay=measures.max_delay(),
    )
    return episodes.filter(F.col("n_trains") >= min_trains).drop("session")
