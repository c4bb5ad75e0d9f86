"""Divides the airspace into traffic zones using k-means clustering."""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    get,
    lit,
    sqrt,
    var_pop,
)

from skywake.sources.tables import read_geolocated_events
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

ZONE_COUNT = 16
ZONE_SCHEMA = (
    "zone int, centre_x double, centre_y double, events bigint, squared_error double"
)
_CELLS_PER_STDDEV = 32


def train_zones(events: DataFrame, path: str, num_zones: int = ZONE_COUNT) -> None:
    """Fit k-means to the events' x and y, and save the centroids of non-empty clusters as a table.

    Events are pre-aggregated on a grid much finer than a zone. K-means then iterates over weighted
    cells, whose number depends on the spread of the traffic rather than its volume.
    """
    stddev = events.agg(sqrt(var_pop("x") + var_pop("y"))).first()[0]
    cell_size = (stddev or 1.0) / _CELLS_PER_STDDEV
    cells = events.groupBy(
        floor(col("x") / cell_size), floor(col("y") / cell_size)
    ).agg(
        array_to_vector(array(avg("x"), avg("y"))).alias("features"),
        count("*").alias("weight"),
    )
    # The block solver fails if all points are identical.
    kmeans = KMeans(
        k=num_zones, weightCol="weight", tol=cell_size, seed=1, solver="row"
    )
    model = kmeans.fit(checkpoint_reliably(cells.select("features", "weight")))
    xs, ys = zip(*compress(model.clusterCenters(), model.summary.clusterSizes))
    centroids = events.sparkSession.createDataFrame(
        pa.table({"centre_x": xs, "centre_y": ys})
    )
    centroids.coalesce(1).write.parquet(path)


def with_zone(events: DataFrame, path: str) -> DataFrame:
    """Add the nearest saved centroid: ``zone``, ``centre_x``, ``centre_y`` and ``squared_error``."""
    centroids = sorted(set(events.sparkSession.read.parquet(path).collect()))
    offsets = [(col("x") - x, col("y") - y) for x, y in centroids]
    xs, ys = (lit(list(values)) for values in zip(*centroids))
    return (
        events.withColumn("_errors", array(*(dx * dx + dy * dy for dx, dy in offsets)))
        .withColumn("squared_error", array_min("_errors"))
        .withColumn(
            "zone", array_position("_errors", col("squared_error")).cast("int") - 1
        )
        .withColumns(
            {"centre_x": get(xs, col("zone")), "centre_y": get(ys, col("zone"))}
        )
        .drop("_errors")
    )


def learned_traffic_zones(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return up to 16 traffic zones, each with its centroid, event count and sum of squared errors.

    Zones are numbered by centroid x and then y. Each event is assigned to the nearest centroid.
    """
    events = read_geolocated_events(spark, sf_dir).select("x", "y")
    if events.isEmpty():
        return spark.createDataFrame([], ZONE_SCHEMA)
    model_path = new_run_folder(spark, "zone-model")
    train_zones(events, model_path)
    zones = with_zone(events, model_path).groupBy("zone", "centre_x", "centre_y")
    return zones.agg(
        count("*").alias("events"), F.sum("squared_error").alias("squared_error")
    )
