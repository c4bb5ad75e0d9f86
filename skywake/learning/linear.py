"""Robust linear regression regularized toward a physics-based prior."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from skywake.functions.geometry import dot


def train_linear_model(
    samples_df: DataFrame,
    prior: Mapping[str, float],
    noise_scale: float,
    model_path: str,
) -> None:
    """Regress ``label`` on the features named in ``prior`` and save the weights as a one-row table.

    Uses weighted least squares without an intercept, building the normal equations in a single
    aggregation. Samples are downweighted by their residual under the prior, relative to
    ``noise_scale``, to limit the influence of sensor errors. Weak L2 regularization toward the
    prior makes the weights fall back to it wherever the data leaves them underdetermined.
    """
    residual = col("label") - dot(map(col, prior), prior.values())
    sample_weight = 1 / (1 + (residual / noise_scale) ** 2)
    terms = [
        col("trust") * col(a) * col(b) for a in prior for b in (*prior, "residual")
    ]
    sums_df = samples_df.withColumns(
        {"residual": residual, "trust": sample_weight}
    ).agg(*map(F.sum, terms))
    normal_equations = np.reshape(
        [total or 0.0 for total in sums_df.first()], (len(prior), -1)
    )

    l2_penalty = noise_scale**2 * np.eye(len(prior))
    weight_deltas = np.linalg.lstsq(
        normal_equations[:, :-1] + l2_penalty, normal_equations[:, -1], rcond=None
    )[0]
    weights = (
        lit(prior[name] + delta).alias(name)
        for name, delta in zip(prior, weight_deltas.tolist())
    )
    samples_df.sparkSession.range(0, 1, numPartitions=1).select(*weights).write.parquet(
        model_path
    )


def load_linear_weights(spark: SparkSession, model_path: str) -> list[float]:
    """Load a saved model's weights in feature order."""
    return list(spark.read.parquet(model_path).first())
