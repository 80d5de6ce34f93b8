"""Helper expressions for numbers and arrays."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_to(value: Column, digits: int) -> Column:
    """Round a double to ``digits`` decimal places by scaling, with ties rounded away from zero.

    ``F.round(value, digits)`` rounds the double's decimal representation instead, so it differs
    from most SQL engines on near ties such as 201/400.
    """
    scale = 10.0**digits
    return F.round(value * scale) / scale


def first_element(elements: Column | str, field: str) -> Column:
    """Return a field of an array's first element; null if the array is null or empty."""
    return F.get(elements, 0)[field]


def clamp(value: Column, low: float | date, high: float | date) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
