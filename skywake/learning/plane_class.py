"""Classifies planes by their velocity and altitude."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit, percentile_approx, when

from skywake.sources.tables import read_events, read_table
from skywake.sources.workspace import checkpoint_reliably, new_run_folder

HOLDOUT_MODULUS = 5
# Use quantiles because the mean, min and max are sensitive to a few faulty readings.
_QUANTILES = [0.15, 0.5, 0.85]
_QUANTILE_ACCURACY = 200


def extract_plane_features(events: DataFrame) -> DataFrame:
    """Return one row per plane with its ``events`` count and velocity and altitude quantiles."""
    quantiles = [
        percentile_approx(c, _QUANTILES, _QUANTILE_ACCURACY) for c in ("velocity", "z")
    ]
    return events.groupBy("plane_id").agg(
        count("*").alias("events"),
        array_to_vector(concat(*quantiles)).alias("features"),
    )


def train_classifier(planes: DataFrame, path: str) -> None:
    """Fit a random forest to planes that have ``features`` and a ``plane_class``, and save it."""
    indexer = StringIndexer(inputCol="plane_class", outputCol="label")
    forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=1)
    Pipeline(stages=[indexer, forest]).fit(planes).save(path)


def with_predicted_class(planes: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_class`` from a saved classifier."""
    indexer, forest = PipelineModel.load(path).stages
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=indexer.labels
    )
    return label_decoder.transform(forest.transform(planes)).select(
        *planes.columns, "predicted_class"
    )


def learned_plane_class(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the class of every plane, holding out one in five labelled planes from training."""
    status = (
        when(col("plane_class").isNull(), "unlabelled")
        .when(col("plane_id") % HOLDOUT_MODULUS == 0, "held_out")
        .otherwise("train")
    )
    planes = extract_plane_features(read_events(spark, sf_dir))
    planes = planes.join(read_table(spark, sf_dir, "plane_labels"), "plane_id", "left")
    planes = checkpoint_reliably(planes.withColumn("status", status))
    training_set = planes.filter(col("status") == "train")
    if training_set.isEmpty():
        predictions = planes.withColumn("predicted_class", lit(None).cast("string"))
    else:
        model_path = new_run_folder(spark, "class-model")
        train_classifier(training_set, model_path)
        predictions = with_predicted_class(planes, model_path)
    return predictions.select("plane_id", "events", "status", "predicted_class")
