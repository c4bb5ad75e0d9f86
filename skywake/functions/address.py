"""Column expressions that derive addresses without calling an external service."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, get, lit, when

# Countries returned by the stub geocoder. Order matters: the coordinate sum determines the index.
COUNTRIES = ("USA", "Ukraine", "Russia", "Belarus", "France", "Egypt", "UK")
SUM_LIMIT = 2**31
UNKNOWN_ADDRESS = "unknown"


def rule_address(latitude: str = "x", longitude: str = "y") -> Column:
    """Return the stub geocoder's address, a country selected by the truncated coordinate sum.

    Returns null where that geocoder fails: when the remainder is negative, or the sum is null,
    non-finite or overflows an int.
    """
    coordinate_sum = col(latitude) + col(longitude)
    index = when(F.abs(coordinate_sum) < SUM_LIMIT, coordinate_sum).cast("int") % len(
        COUNTRIES
    )
    return get(lit(list(COUNTRIES)), index)


def fill_unknown_address(address: Column) -> Column:
    """Replace a null address with ``UNKNOWN_ADDRESS`` for reporting."""
    return coalesce(address, lit(UNKNOWN_ADDRESS))


def component(components: Column, component_type: str) -> Column:
    """Return the first address component of the given type (e.g. ``town``), or null if absent."""
    return get(
        F.filter(
            components, lambda part: array_contains(part["types"], component_type)
        ),
        0,
    )
