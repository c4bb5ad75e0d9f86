"""Mix sources to target weights using Poisson resampling.

A source is upsampled if its target share of the mix exceeds its share of the corpus, and
downsampled if it is lower. Each document's copy count is drawn from a Poisson distribution whose
mean is the source's sampling rate. The draw is derived from a hash of the document id, so it does
not depend on partitioning or retries, and raising a rate only ever adds copies.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from skywake.llm.corpus import deduplicate_by_id, make_temp_column_name
from skywake.llm.expressions import text_or_empty
from skywake.operators.skew import lookup_join
from skywake.sources.workspace import materialize_to_parquet

MIX_SORT_COLUMNS = ("shuffle_key", "doc_id", "copy_no")
_COPIES_PER_TASK = 1024


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
) -> DataFrame:
    """Compute the ``size``, target ``share`` of the mix and sampling ``rate`` of each ``source``.

    Size is the character count plus one per document, so empty and null texts have nonzero size.

    Args:
        docs: Rows with ``source`` and ``text``. A null source is treated as its own source.
        weights: The target weight of each source. Unlisted sources get 0, and the weights of the
            sources present in ``docs`` are normalised to sum to 1.
        exponent: Without ``weights``, each source is weighted by its size raised to this power: 1
            preserves the corpus proportions, and 0 gives all sources an equal share.
        scale: The expected size of the mix, as a multiple of the corpus size.
    """
    if not all(0 <= value < math.inf for value in (scale, *(weights or {}).values())):
        raise ValueError("weights and scale must be finite and not negative")
    sizes = docs.groupBy("source").agg(F.sum(length(text_or_empty()) + 1).alias("size"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", lit(exponent)))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = docs.sparkSession.createDataFrame(
            weight_rows, "named string, weight double"
        )
        weighted = sizes.join(
            weights_df, col("source").eqNullSafe(col("named")), "left"
        )
    weighted = materialize_to_parquet(weighted.fillna(0.0, ["weight"]))
    corpus_size, total_weight = weighted.agg(F.sum("size"), F.sum("weight")).first()
    share = col("weight") / (total_weight or 1.0)
    rate = share * (scale * (corpus_size or 0)) / col("size")
    return weighted.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    scale: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample documents at the rates from :func:`compute_sampling_rates` and shuffle the copies.

    Adds a zero-based ``copy_no`` and a ``shuffle_key``. The result is sorted by
    :data:`MIX_SORT_COLUMNS`, which also breaks ties. Null and empty texts are sampled like any
    other. Rows with a null id are dropped, and rows with the same id are deduplicated, keeping the
    greatest text. The result is empty if no source in ``docs`` has a positive weight.
    """
    docs = deduplicate_by_id(docs).drop("copy_no", "shuffle_key")
    rates = compute_sampling_rates(docs, weights, exponent, scale)
    # Wrap the join key in a struct to make the join null-safe.
    source_key = struct("source").alias("source")
    keyed_docs = docs.select(source_key, "doc_id", struct("*").alias("row"))
    with_rates = lookup_join(
        keyed_docs, rates.select(source_key, "rate"), ["source"], "inner"
    )
    uniform = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(2**53)
    n_copies = arrow_udf(_sample_copy_counts, "bigint")(uniform, "rate")
    max_rate = rates.agg(F.max("rate")).first()[0] or 0
    count_col = make_temp_column_name(docs)
    mixed = _replicate_rows(
        with_rates.select("row.*", n_copies.alias(count_col)), count_col, max_rate, seed
    )
    return mixed.orderBy(*MIX_SORT_COLUMNS)


def with_shuffle_keys(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Recompute ``copy_no`` and ``shuffle_key`` from a mix's ``doc_id`` and ``text`` columns.

    Tables do not preserve row order. This recovers the sort keys of :func:`mix_sources` for a mix
    that was stored without them. All rows are preserved.
    """
    max_copies = mixed.groupBy("doc_id").count().agg(F.max("count")).first()[0] or 0
    return _replicate_rows(
        mixed.groupBy("doc_id", "text").count(), "count", max_copies, seed
    )


def poisson_quantiles(uniform: np.ndarray, mean: float) -> np.ndarray:
    """Invert the Poisson CDF: return the smallest counts whose CDF exceeds ``uniform``.

    Probabilities are computed in log space and only for counts with non-negligible mass, so a mean
    in the millions neither underflows nor needs millions of terms.
    """
    if mean == 0:
        return np.zeros(len(uniform), np.int64)
    half_width = 12 * math.sqrt(mean) + 40
    counts = np.arange(
        max(0, math.floor(mean - half_width)), math.ceil(mean + half_width)
    )
    log_weights = np.concatenate(
        [[0.0], np.cumsum(math.log(mean) - np.log(counts[1:]))]
    )
    cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
    return counts[np.searchsorted(cumulative / cumulative[-1], uniform, side="right")]


def _sample_copy_counts(uniform: pa.Array, rates: pa.Array) -> pa.Array:
    draws = uniform.to_numpy()
    means = rates.to_numpy()
    counts = np.zeros(len(means), np.int64)
    for mean in np.unique(means):
        counts[means == mean] = poisson_quantiles(draws[means == mean], mean)
    return pa.array(counts)


def _replicate_rows(
    df: DataFrame, count_col: str, estimated_max_copies: float, seed: int
) -> DataFrame:
    """Replicate each row ``count_col`` times, spreading large counts across multiple tasks."""

    def explode_range(start: Column, end: Column, step: int = 1) -> Column:
        return explode(when(start < end, sequence(start, end - 1, lit(step))))

    chunk_start = col("copy_no")
    n_copies = col(count_col)
    chunks = df.withColumn(
        "copy_no", explode_range(lit(0).cast("long"), n_copies, _COPIES_PER_TASK)
    )
    if estimated_max_copies > _COPIES_PER_TASK:
        n_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        chunks = chunks.repartition(n_partitions, "doc_id", chunk_start)
    replicated = chunks.withColumn(
        "copy_no",
        explode_range(chunk_start, least(n_copies, chunk_start + _COPIES_PER_TASK)),
    )
    return replicated.drop(count_col).withColumn(
        "shuffle_key", xxhash64(lit(seed), "doc_id", "copy_no")
    )
