"""Position and distance expressions. x, y and z share one Cartesian unit; x and y are also lat/lon."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, floor, sqrt, when

AXES = ("x", "y", "z")
MAX_LATITUDE = 90
MAX_LONGITUDE = 180

# Conversion factor from units per millisecond to km/h, where one unit is 100 km.
KMH_PER_UNIT_PER_MS = 360_000_000


def is_finite(value: Column) -> Column:
    """Return true if a value is neither NaN nor infinite. Uses a range to allow predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def all_finite(*column_names: str) -> Column:
    """Return true if all the given columns are finite."""
    return reduce(operator.and_, (is_finite(col(name)) for name in column_names))


def is_valid_lat_lon(latitude: str = "x", longitude: str = "y") -> Column:
    """Return true if latitude and longitude are within their valid ranges."""
    is_valid_latitude = col(latitude).between(-MAX_LATITUDE, MAX_LATITUDE)
    return is_valid_latitude & col(longitude).between(-MAX_LONGITUDE, MAX_LONGITUDE)


def vector_columns(name_template: str = "{}") -> list[Column]:
    """Return one column per axis, substituting the axis into ``name_template``."""
    return [col(name_template.format(axis)) for axis in AXES]


def subtract_vectors(a: Iterable[Column], b: Iterable[Column]) -> list[Column]:
    """Return the element-wise difference ``a - b``."""
    return [p - q for p, q in zip(a, b)]


def dot(a: Iterable[Column], b: Iterable[Column]) -> Column:
    """Return the dot product, summed in axis order so that equal distances compare as equal."""
    return reduce(operator.add, (p * q for p, q in zip(a, b)))


def length(vector: list[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    return sqrt(dot(vector, vector))


def distance(a: Iterable[Column], b: Iterable[Column]) -> Column:
    """Return the Euclidean distance between two positions."""
    return length(subtract_vectors(a, b))


def grid_index(name: str, cells_per_unit: float = 1) -> Column:
    """Return a coordinate's grid cell index, or null on non-finite input or int overflow."""
    coordinate = col(name)
    return when(is_finite(coordinate), floor(coordinate * cells_per_unit)).try_cast(
        "int"
    )
