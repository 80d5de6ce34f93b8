"""Conversion of the feed's PascalCase field names to snake_case column names."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

NESTING_SEPARATOR = "__"

# Matches the boundary before a capital that starts a word: LocationName, WGS84Point, ATPLevel.
_WORD_BOUNDARY_PATTERN = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])"


def snake_case(name: str) -> str:
    """Convert a field name to snake_case."""
    return re.sub(_WORD_BOUNDARY_PATTERN, "_", name).lower()


def snake_case_column(column: Column | str) -> Column:
    """Convert a column's values to snake_case, using the same rules as ``snake_case``."""
    return F.lower(F.regexp_replace(column, _WORD_BOUNDARY_PATTERN, "_"))
