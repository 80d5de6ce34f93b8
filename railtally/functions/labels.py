"""Labels derived from a passage: direction, train type, punctuality."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from railtally.config import (
    DEFAULT,
    DELAY_BANDS,
    LAST_DELAY_BAND,
    OTHER_TYPE,
    Direction,
    TypeRule,
)


def direction(
    to_signature: Column, directions: Sequence[Direction] = DEFAULT.directions
) -> Column:
    """Map a destination to its direction label; null if no direction includes it."""
    matches = [F.when(to_signature.isin(*d.destinations), d.label) for d in directions]
    return F.coalesce(*matches, F.lit(None).cast("string"))


def train_type(
    product: Column,
    traffic_type: Column,
    operator: Column,
    rules: Sequence[TypeRule] = DEFAULT.type_rules,
) -> Column:
    """Classify a train by the first matching rule, else its product name, else ``OTHER_TYPE``."""
    attributes = {
        "product_name": product,
        "traffic_type": traffic_type,
        "operator": operator,
    }
    matches = [
        F.when(
            F.lower(attributes[rule.attribute]).contains(rule.text.lower()), rule.label
        )
        for rule in rules
    ]
    return F.coalesce(*matches, product, F.lit(OTHER_TYPE))


def delay_band(delay: Column) -> Column:
    """Bucket a delay in minutes into its dashboard band; null if the delay is null."""
    bands = [F.when(delay <= upper_bound, label) for label, upper_bound in DELAY_BANDS]
    return F.coalesce(*bands, F.when(delay.isNotNull(), LAST_DELAY_BAND))


def is_on_time(delay: Column, threshold: int = DEFAULT.on_time_minutes) -> Column:
    """Return 1 for a delay up to the threshold, including early trains, else 0. Preserves nulls."""
    return (delay <= threshold).cast("int")


def is_cancelled() -> Column:
    """Return whether a row is flagged as cancelled. The feed omits the flag for trains that run."""
    return F.col("canceled").eqNullSafe(True)
