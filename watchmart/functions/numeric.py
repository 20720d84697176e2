"""Null-safe arithmetic and great-circle distances."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    least,
    lit,
    radians,
    sin,
    sqrt,
    when,
    zeroifnull,
)

from watchmart.functions.columns import ColumnOrName

# Earth's radius in miles, and conversion factors from miles to each supported unit.
EARTH_RADIUS_MILES = 3961
UNITS_PER_MILE = {"mi": 1.0, "km": 1.60934}


def safe_add(*terms: ColumnOrName) -> Column:
    """Sum the terms, treating null as 0."""
    return reduce(operator.add, map(zeroifnull, terms))


def safe_subtract(*terms: ColumnOrName) -> Column:
    """Subtract the remaining terms from the first, treating null as 0."""
    return reduce(operator.sub, map(zeroifnull, terms))


def great_circle_distance(
    lat1: ColumnOrName,
    lon1: ColumnOrName,
    lat2: ColumnOrName,
    lon2: ColumnOrName,
    unit: str = "mi",
) -> Column:
    """Return the haversine distance between two points given in degrees, or null unless all coordinates are finite."""
    if unit not in UNITS_PER_MILE:
        raise ValueError(f"unknown unit {unit!r}; choose from {list(UNITS_PER_MILE)}")
    lat1, lon1, lat2, lon2 = map(radians, (lat1, lon1, lat2, lon2))
    haversine_term = _haversine(lat2 - lat1) + cos(lat1) * cos(lat2) * _haversine(
        lon2 - lon1
    )
    # Floating-point error can push the term just outside [0, 1], where sqrt or asin is undefined.
    central_angle = 2 * asin(sqrt(least(F.abs(haversine_term), lit(1.0))))
    return when(
        haversine_term < float("inf"),
        central_angle * EARTH_RADIUS_MILES * UNITS_PER_MILE[unit],
    )


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)
