"""Velocity statistics, computed directly or from mergeable partial aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

MAX_PLAUSIBLE_KMH = 899
# An implied speed between two positions above this threshold indicates a sensor error.
JUMP_KMH = 2000


def is_plausible_velocity() -> Column:
    """Return true if the velocity is within the valid sensor range."""
    return col("velocity").between(0, MAX_PLAUSIBLE_KMH)


def velocity_aggregates(velocity: Column | str = "velocity") -> dict[str, Column]:
    """Return the mean, max and min velocity aggregates, keyed by output column name."""
    return {
        "avg_velocity": avg(velocity),
        "max_velocity": F.max(velocity),
        "min_velocity": F.min(velocity),
    }


def partial_velocity_aggregates() -> list[Column]:
    """Return partial aggregates over events for :func:`merge_velocity_aggregates` to combine."""
    return [
        count("*").alias("events"),
        F.sum("velocity").alias("velocity_sum"),
        F.max("velocity").alias("max_velocity"),
        F.min("velocity").alias("min_velocity"),
    ]


def merge_velocity_aggregates() -> list[Column]:
    """Return expressions that merge partial aggregates, weighting every event equally."""
    return [
        F.sum("events").alias("events"),
        F.sum("velocity_sum").alias("velocity_sum"),
        F.max("max_velocity").alias("max_velocity"),
        F.min("min_velocity").alias("min_velocity"),
    ]


def mean_velocity() -> Column:
    """Compute the mean velocity from a row of partial aggregates."""
    return col("velocity_sum") / col("events")


def finalize_velocity_aggregates() -> list[Column]:
    """Return the mean, max and min velocity from a row of partial aggregates."""
    return [
        mean_velocity().alias("avg_velocity"),
        col("max_velocity"),
        col("min_velocity"),
    ]
