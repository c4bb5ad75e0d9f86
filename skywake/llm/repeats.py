"""Finds duplicate hash keys across a corpus, at a scale of one key per word.

One row per key would make the shuffle several times larger than the corpus. Instead, keys are
packed into arrays by shuffle partition, then exploded and counted after the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, get, posexplode_outer

from skywake.llm.batches import (
    bounds_of,
    to_list_array,
    splitmix64_mix,
    split_batches_by_bytes,
)

_PACKED_KEYS_SCHEMA = (
    "lane int, repeated boolean, key array<bigint>, doc_id array<bigint>"
)


class KeyBatch(NamedTuple):
    """The hash keys extracted from a batch of texts.

    Attributes:
        rows: The row index of the text that each key belongs to.
        values: The keys, as unsigned 64-bit integers.
        routes: Integers used for partitioning, which must be equal for equal keys. If they come
            from a second hash, two keys collide only when they also share a partition, so the
            collision probability stays constant if the partition count scales with the corpus.
    """

    rows: np.ndarray
    values: np.ndarray
    routes: np.ndarray


def find_duplicate_keys(
    docs: DataFrame, extract_keys: Callable[[pa.Array], KeyBatch]
) -> DataFrame:
    """Return ``doc_id`` and ``key`` for every occurrence of a key that repeats in the corpus.

    A key that occurs twice within a batch is a known duplicate. Only its first occurrence goes to
    the key's partition, to match other batches, and the rest are spread evenly. This avoids skew
    even when one passage makes up a third of the corpus. ``doc_id`` must be a unique key.
    """
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield _pack_keys(
                extract_keys(batch["text"]), batch["doc_id"].to_numpy(), num_partitions
            )

    # Sort so that a retried task builds the same batches and partitions each key the same way.
    packed = (
        docs.select("doc_id", "text")
        .sortWithinPartitions("doc_id")
        .mapInArrow(pack_batches, _PACKED_KEYS_SCHEMA)
    )
    return (
        packed.repartitionById(num_partitions, "lane")
        .select(
            "lane", "repeated", "doc_id", posexplode_outer("key").alias("place", "key")
        )
        .select("lane", "repeated", "key", get("doc_id", "place").alias("doc_id"))
        .withColumn("occurrences", count("*").over(Window.partitionBy("key", "lane")))
        .where(col("repeated") | (col("occurrences") > 1))
        .select("doc_id", "key")
    )


def _pack_keys(
    keys: KeyBatch, doc_ids: np.ndarray, num_partitions: int
) -> pa.RecordBatch:
    codes, _ = pd.factorize(keys.values)
    is_duplicate = np.bincount(codes)[codes] > 1
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    key_doc_ids = doc_ids[keys.rows]
    partition_ids = splitmix64_mix(
        np.where(is_first, keys.routes, key_doc_ids.astype(np.uint64))
    ) % np.uint64(num_partitions)
    bucket_ids = (2 * partition_ids + is_duplicate).astype(
        np.min_scalar_type(2 * num_partitions)
    )
    order = np.argsort(bucket_ids, kind="stable")
    bucket_sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(bucket_sizes)
    bounds = bounds_of(bucket_sizes[nonempty_buckets])
    return pa.record_batch(
        {
            "lane": (nonempty_buckets // 2).astype(np.int32),
            "repeated": nonempty_buckets % 2 == 1,
            "key": to_list_array(keys.values[order].view(np.int64), bounds),
            "doc_id": to_list_array(key_doc_ids[order].astype(np.int64), bounds),
        }
    )
