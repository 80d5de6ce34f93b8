"""Detect the changes made by a station load and their impact on existing passages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railtally.operators.summaries import summarize
from railtally.schemas import STATION, STATION_COLUMNS


def count_passages_per_signature(passages: DataFrame) -> DataFrame:
    """Count the passages that reference each station code as station, origin or destination."""
    codes = F.array_distinct(F.array(STATION, "from_signature", "to_signature"))
    referenced_codes = passages.select(F.explode(codes).alias(STATION)).dropna()
    return summarize(referenced_codes, [STATION], n_passages=F.count("*"))


def detect_station_changes(
    before: DataFrame, after: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return one row per station added or changed between two snapshots of the raw station table.

    Only active stations supply a name, so deleting or restoring one makes the passages that reference
    it stale, just as renaming it does. They remain stale until the marts are fully rebuilt.
    """
    old, new = F.col("old"), F.col("new")
    joined = after.select(STATION, F.struct(*STATION_COLUMNS).alias("new")).join(
        before.select(STATION, F.struct(*STATION_COLUMNS).alias("old")), STATION, "left"
    )
    old_name = old["advertised_location_name"]
    new_name = new["advertised_location_name"]
    was_active, is_active = (row["deleted"].eqNullSafe(False) for row in (old, new))
    same_display_name = F.when(was_active, old_name).eqNullSafe(
        F.when(is_active, new_name)
    )
    same_geometry = old["geometry__wgs84"].eqNullSafe(new["geometry__wgs84"])
    changed = joined.filter(~old.eqNullSafe(new))
    return changed.join(count_passages_per_signature(passages), STATION, "left").select(
        STATION,
        old_name.alias("old_name"),
        new_name.alias("new_name"),
        old.isNull().alias("is_added"),
        (old.isNotNull() & ~old_name.eqNullSafe(new_name)).alias("is_renamed"),
        (old.isNotNull() & ~same_geometry).alias("is_moved"),
        (was_active & ~is_active).alias("is_deleted"),
        (old.isNotNull() & ~was_active & is_active).alias("is_restored"),
        F.zeroifnull(F.when(~same_display_name, F.col("n_passages"))).alias(
            "n_outdated_passages"
        ),
    )
