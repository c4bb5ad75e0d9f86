"""Offline reverse geocoder trained on past responses, used when the geocoding service fails.

The model is a grid pyramid that stores the most frequent address per cell. A location gets the
address of its finest populated cell; the top level covers the whole map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    explode,
    lit,
    min_by,
    sequence,
    when,
)

from skywake.functions.geometry import grid_index, is_valid_lat_lon
from skywake.operators.ranking import first_per_group
from skywake.operators.skew import lookup_join
from skywake.sources.tables import call_succeeded, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

HOLDOUT_MODULUS = 5
MODEL_SCHEMA = "level int, row int, column int, address string"
_CELL_KEY = ("level", "row", "column")
_TILE_KEY = ("_lat_tile", "_lon_tile")
_TILES_PER_UNIT = 4
# Each level doubles the cell width. The offset makes all tiles fall into one top-level cell.
_TOP_LEVEL = 11
_TILE_OFFSET = 2 ** (_TOP_LEVEL - 1)


def _with_tile(locations: DataFrame) -> DataFrame:
    indexes = (
        grid_index(c, _TILES_PER_UNIT) + _TILE_OFFSET for c in ("latitude", "longitude")
    )
    return locations.withColumns(dict(zip(_TILE_KEY, indexes)))


def _expand_pyramid_levels(tiles: DataFrame) -> DataFrame:
    levels = tiles.withColumn("level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
    cell_indexes = (
        call_function("shiftright", col(tile), col("level")) for tile in _TILE_KEY
    )
    return levels.withColumns(dict(zip(_CELL_KEY[1:], cell_indexes)))


def train_geocoder(responses: DataFrame, path: str) -> None:
    """Save the most frequent address per cell, given ``latitude``, ``longitude`` and ``address``."""
    votes = _expand_pyramid_levels(
        _with_tile(responses).groupBy(*_TILE_KEY, "address").count()
    )
    votes = votes.groupBy(*_CELL_KEY, "address").agg(F.sum("count").alias("votes"))
    first_per_group(votes, _CELL_KEY, [desc("votes"), "address"]).drop(
        "votes"
    ).write.parquet(path)


def with_predicted_address(locations: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_address`` from a saved model. Each distinct tile is looked up once."""
    model = locations.sparkSession.read.schema(MODEL_SCHEMA).parquet(path)
    locations = _with_tile(locations)
    candidates = _expand_pyramid_levels(locations.select(*_TILE_KEY).distinct()).join(
        model, list(_CELL_KEY)
    )
    predictions = candidates.groupBy(*_TILE_KEY).agg(
        min_by("address", "level").alias("predicted_address")
    )
    return lookup_join(locations, checkpoint_reliably(predictions), _TILE_KEY).drop(
        *_TILE_KEY
    )


def learned_offline_geocoder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict an address for every call, failed or not, holding out one in five responses."""
    has_address = call_succeeded() & (col("body") != "")
    is_holdout = col("call_id") % HOLDOUT_MODULUS == 0
    status = when(
        has_address, when(is_holdout, "held_out").otherwise("train")
    ).otherwise("failed")
    calls = checkpoint_reliably(
        read_table(spark, sf_dir, "geocode_calls")
        .filter(is_valid_lat_lon("latitude", "longitude"))
        .withColumn("status", status)
        .withColumn("address", when(col("status") == "train", col("body")))
        .select("call_id", "latitude", "longitude", "status", "address")
        .distinct()
    )
    model_path = new_run_folder(spark, "geocoder-model")
    train_geocoder(calls.filter(col("status") == "train"), model_path)
    return with_predicted_address(calls, model_path).select(
        "call_id", "status", "predicted_address"
    )
