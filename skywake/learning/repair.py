"""Imputes missing or implausible velocities from the surrounding track.

A linear model combines the interpolation of the previous and next readings, the mean of nearby
readings, and the speed implied by the positions, all from within one minute. A sample is one plane
at one timestamp. Its own readings never leak into its features, so every sample with an observed
velocity can be used for training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    greatest,
    isnull,
    lag,
    last,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from skywake.functions.clock import MINUTE_MS
from skywake.functions.geometry import (
    AXES,
    KMH_PER_UNIT_PER_MS,
    all_finite,
    distance,
    dot,
)
from skywake.functions.velocity import MAX_PLAUSIBLE_KMH, is_plausible_velocity
from skywake.learning.linear import load_linear_weights, train_linear_model
from skywake.operators.skew import HotKeys, salted_join, estimate_num_partitions
from skywake.operators.tracks import SLICE_COLUMN, assign_time_slices, track_window
from skywake.sources.tables import has_plane_id_and_time, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

HOLDOUT_MODULUS = 10
_PLANE_TIME_KEY = ("plane_id", "event_ms")
_NEIGHBOUR_COUNT = 3
_INTERPOLATION_PRIOR = {
    "between": 1.0,
    "around": 0.0,
    "implied": 0.0,
    "alone": MAX_PLAUSIBLE_KMH / 2,
}
_NOISE_KMH = 5.0


def _partition_by_time_slice(reports: DataFrame) -> DataFrame:
    """Aggregate reports into samples, partitioned by plane and time slice to bound partition size.

    Slices with too many reports for one task are pre-aggregated before repartitioning.
    """

    def aggregate_by_timestamp(df: DataFrame) -> DataFrame:
        return df.groupBy(*_PLANE_TIME_KEY, SLICE_COLUMN, "overlap").agg(
            avg("label").alias("label"),
            bool_or("unfilled").alias("unfilled"),
            F.min("position_id").alias("position_id"),
            *(min_by(axis, "position_id").alias(axis) for axis in AXES),
        )

    label_columns = col("observed").alias("label"), isnull("observed").alias("unfilled")
    projected = reports.select(*_PLANE_TIME_KEY, *label_columns, "position_id", *AXES)
    sliced = assign_time_slices(projected, MINUTE_MS, MINUTE_MS)
    if hot_keys := HotKeys.find(sliced, ["plane_id", SLICE_COLUMN]):
        regular_rows, hot_rows = hot_keys.split(sliced)
        sliced = regular_rows.unionByName(aggregate_by_timestamp(hot_rows))
    return aggregate_by_timestamp(
        sliced.repartition(estimate_num_partitions(reports), "plane_id", SLICE_COLUMN)
    )


def extract_imputation_features(reports: DataFrame) -> DataFrame:
    """Return one feature row per plane and timestamp. ``observed`` is the only velocity column read.

    ``unfilled`` is true if any report in the sample has no observed velocity.
    """
    event_ms = col("event_ms")
    window = track_window()
    last_reading = last(
        when(col("label").isNotNull(), struct(event_ms, "label")), ignorenulls=True
    )
    preceding = Window.partitionBy("plane_id", SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = [
        offset for offset in range(-_NEIGHBOUR_COUNT, _NEIGHBOUR_COUNT + 1) if offset
    ]
    # Spark re-evaluates a window expression on every use, so store each in its own column.
    lags = {
        f"{column}_lag{offset}": lag(column, offset).over(window)
        for offset in offsets
        for column in ("event_ms", "label", *(AXES if abs(offset) == 1 else ()))
    }

    def get_lagged_value(offset: int, column: str) -> Column:
        """Return the value ``offset`` samples back, or null beyond the one-minute slice overlap."""
        is_near = F.abs(col(f"event_ms_lag{offset}") - event_ms) <= MINUTE_MS
        return when(is_near, col(f"{column}_lag{offset}"))

    labels = [get_lagged_value(offset, "label") for offset in offsets]
    neighbour_sum = sum(map(zeroifnull, labels))
    neighbour_count = sum(label.isNotNull().cast("int") for label in labels)
    *start_position, start_ms = (
        coalesce(get_lagged_value(1, c), c) for c in (*AXES, "event_ms")
    )
    *end_position, end_ms = (
        coalesce(get_lagged_value(-1, c), c) for c in (*AXES, "event_ms")
    )
    neighbour_features = {
        "around": try_divide(neighbour_sum, neighbour_count),
        "implied": try_divide(
            distance(start_position, end_position) * KMH_PER_UNIT_PER_MS,
            end_ms - start_ms,
        ),
    }

    before, after = (
        when(F.abs(col(side)["event_ms"] - event_ms) <= MINUTE_MS, col(side))
        for side in ("before", "after")
    )
    fraction = (event_ms - before["event_ms"]) / (
        after["event_ms"] - before["event_ms"]
    )
    interpolated = before["label"] + (after["label"] - before["label"]) * fraction
    implied = when(col("implied") <= MAX_PLAUSIBLE_KMH, col("implied"))
    between = col("between")
    return (
        _partition_by_time_slice(reports)
        # Run the descending window first so that neither sort has to carry the lag columns.
        .withColumn("after", last_reading.over(preceding.orderBy(event_ms.desc())))
        .withColumns({"before": last_reading.over(preceding.orderBy(event_ms)), **lags})
        .filter(~col("overlap"))
        .withColumns(neighbour_features)
        .withColumn(
            "between",
            coalesce(interpolated, before["label"], after["label"], implied, "around"),
        )
        .select(
            *_PLANE_TIME_KEY,
            "label",
            "unfilled",
            zeroifnull(between).alias("between"),
            coalesce("around", between, lit(0.0)).alias("around"),
            coalesce(implied, between, lit(0.0)).alias("implied"),
            between.isNull().cast("double").alias("alone"),
        )
    )


def train_velocity_imputer(samples: DataFrame, path: str) -> None:
    """Train on the samples that have an observed velocity, and save the model."""
    train_linear_model(
        samples.filter(col("label").isNotNull()), _INTERPOLATION_PRIOR, _NOISE_KMH, path
    )


def with_imputed_velocity(
    reports: DataFrame, samples: DataFrame, path: str
) -> DataFrame:
    """Add ``filled_velocity``: ``observed`` if present, otherwise the saved model's prediction."""
    prediction = dot(
        map(col, _INTERPOLATION_PRIOR), load_linear_weights(reports.sparkSession, path)
    )
    clamped = least(greatest(prediction, lit(0.0)), lit(float(MAX_PLAUSIBLE_KMH)))
    estimates = samples.filter("unfilled").select(
        *_PLANE_TIME_KEY, clamped.alias("filled_velocity")
    )
    is_observed = col("observed").isNotNull()
    imputed = salted_join(reports.filter(~is_observed), estimates, _PLANE_TIME_KEY)
    return (
        reports.filter(is_observed)
        .withColumn("filled_velocity", col("observed"))
        .unionByName(imputed)
    )


def learned_velocity_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an observed or imputed velocity for every report with a valid position.

    ``status`` is ``repaired`` for a missing or implausible reading, ``held_out`` for the one in ten
    valid readings that are masked and imputed to evaluate the model, and ``observed`` otherwise.
    """
    is_holdout = col("position_id") % HOLDOUT_MODULUS == 0
    status = when(
        is_plausible_velocity(), when(is_holdout, "held_out").otherwise("observed")
    )
    reports = (
        read_table(spark, sf_dir, "plane_positions")
        .filter(has_plane_id_and_time() & all_finite(*AXES))
        .withColumn("status", status.otherwise("repaired"))
        .withColumn("observed", when(col("status") == "observed", col("velocity")))
        .drop("velocity", "arrived_at")
    )
    samples = checkpoint_reliably(extract_imputation_features(reports))
    model_path = new_run_folder(spark, "repair-model")
    train_velocity_imputer(samples, model_path)
    imputed = with_imputed_velocity(reports, samples, model_path)
    return imputed.select("position_id", "status", "filled_velocity")
