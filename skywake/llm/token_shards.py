"""Writes a corpus as shards of token ids, and reads, counts and searches them with Spark.

Documents are range-partitioned by the sort columns. Each task tokenizes its partition and writes
wavelet matrices (see :mod:`skywake.llm.wavelet`) with file names unique to the task attempt. The
``manifest`` Parquet table is written last and lists only files from successful attempts, so a lost
or retried task may leave an orphan file, but never a missing, partial or duplicate shard.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, sequence

from skywake.functions.clock import truncating_divide
from skywake.llm import batches
from skywake.llm.tokenizing import TextEncoder, default_tokenizer_path
from skywake.llm.wavelet import ShardReader, write_shard
from skywake.operators.skew import lookup_join
from skywake.sources.folders import Folder
from skywake.sources.workspace import scratch_tables, materialize_to_parquet

_FILE_STATS_SCHEMA = "file string, n_documents bigint, n_tokens bigint"
_MANIFEST_SCHEMA = f"{_FILE_STATS_SCHEMA}, start bigint"
_PARTITIONS_PER_TASK = 4
_ENCODE_BATCH_BYTES = 8 << 20
_POSITIONS_PER_BUCKET = 1 << 22

# A batch of documents as (concatenated token ids, document ids, token count per document).
EncodedBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    path: str,
    eos_id: int,
    tokenizer_path: str | None = None,
    order: Sequence[str] = ("doc_id",),
    shard_tokens: int = 10_000_000,
) -> TokenShards:
    """Tokenize each text, append ``eos_id``, and write the token ids in the given order.

    A null or empty text produces only the EOS token. Rows with duplicate ids are all written, since
    a source mix needs its upsampled copies, and sort ties are broken by text. Rows with a null id
    are dropped, and other columns are ignored. Empty input produces an empty manifest.

    Args:
        docs: Documents with ``doc_id``, ``text`` and the ``order`` columns.
        path: Output folder with no manifest, accessible to Spark and PyArrow on every executor.
        eos_id: The token id appended to each document.
        tokenizer_path: A ``tokenizers`` library file that is available on every executor.
        order: The columns to sort the documents by.
        shard_tokens: The token count at which a shard is closed. Documents are never split.
    """
    spark = docs.sparkSession
    folder = Folder(docs.sparkSession, path)
    if folder.has("manifest"):
        raise FileExistsError(f"{path} holds token shards already")
    folder.create()
    root, tokenizer_path = folder.uri(), tokenizer_path or default_tokenizer_path()

    def write_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        encoded = _encode_batches(
            record_batches,
            TextEncoder(tokenizer_path),
            eos_id,
            min(_ENCODE_BATCH_BYTES, shard_tokens),
        )
        for token_ids, doc_ids, doc_lengths in _group_into_shards(
            encoded, shard_tokens
        ):
            name = f"{partition_id:06}-{tokens_written:012}-{uuid.uuid4().hex}.wm"
            filesystem, file_path = fs.FileSystem.from_uri(f"{root}/{name}")
            with filesystem.open_output_stream(file_path) as file:
                write_shard(file, token_ids, doc_ids, batches.bounds_of(doc_lengths))
            entry = {
                "file": name,
                "n_documents": len(doc_ids),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist(
                [entry | {"task": partition_id, "before": tokens_written}]
            )
            tokens_written += len(token_ids)

    # Prefer fewer, larger tasks: each buffers one shard at a time and encodes each word only once.
    num_partitions = (
        int(spark.conf.get("spark.sql.shuffle.partitions")) // _PARTITIONS_PER_TASK
    )
    num_partitions = max(num_partitions, spark.sparkContext.defaultParallelism)
    sorted_docs = docs.dropna(subset=["doc_id"]).repartitionByRange(
        num_partitions, *order
    )
    sorted_docs = sorted_docs.sortWithinPartitions(*order, "text").select(
        "doc_id", "text"
    )
    with scratch_tables(spark) as materialize:
        shards = materialize(
            sorted_docs.mapInArrow(
                write_partition, f"{_FILE_STATS_SCHEMA}, task bigint, before bigint"
            )
        )
        # The unpartitioned window processes only one row per task.
        task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
        task_offset = F.sum("total").over(Window.orderBy("task")) - col("total")
        with_offsets = shards.join(
            task_totals.select("task", task_offset.alias("earlier")), "task"
        )
        start = (col("earlier") + col("before")).alias("start")
        materialize_to_parquet(
            with_offsets.select("file", "n_documents", "n_tokens", start),
            folder.child("manifest"),
        )
    return TokenShards(spark, folder.path)


@dataclass(frozen=True)
class TokenShards:
    """A folder of shards, read as a single zero-indexed sequence of token ids."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Return each shard's ``file``, ``n_documents``, ``n_tokens`` and global ``start``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``ids``, including the EOS token."""

        def decode_documents(shard: ShardReader, start: int) -> dict:
            ids = batches.to_list_array(
                shard.decode().astype(np.int32), shard.doc_bounds
            )
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.doc_bounds[:-1],
                "ids": ids,
            }

        return self._ask(
            decode_documents, "doc_id bigint, start bigint, ids array<int>"
        )

    def checksums(self) -> DataFrame:
        """Decode all shards and return each document's start position, token count and checksum.

        ``ids_crc32`` is computed over the token ids as little-endian unsigned 32-bit integers.
        """

        def compute_checksums(shard: ShardReader, start: int) -> dict:
            documents = np.split(shard.decode(), shard.doc_bounds[1:-1])
            return {
                "doc_id": shard.doc_ids,
                "start": start + shard.doc_bounds[:-1],
                "n_tokens": np.diff(shard.doc_bounds),
                "ids_crc32": list(map(zlib.crc32, documents)),
            }

        return self._ask(
            compute_checksums,
            "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id`` using only rank queries."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: ShardReader, _: int) -> dict:
            return {
                "token_id": unique_ids,
                "n": np.fromiter(map(shard.count, unique_ids), np.int64),
            }

        shard_counts = self._ask(count_tokens, "token_id bigint, n bigint")
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: ShardReader, start: int) -> dict:
            positions = shard.occurrences(token_id)
            rows = np.searchsorted(shard.doc_bounds, positions, side="right") - 1
            offsets = positions - shard.doc_bounds[rows]
            return {
                "position": start + positions,
                "doc_id": shard.doc_ids[rows],
                "offset": offsets,
            }

        return self._ask(
            find_occurrences, "position bigint, doc_id bigint, offset bigint"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``. Out-of-range positions are dropped."""
        root = Folder(self.spark, self.path).uri()

        def look_up_tokens(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in record_batches:
                for name in batch["file"].unique():
                    shard_requests = batch.filter(pc.equal(batch["file"], name))
                    with _open_shard(root, name.as_py()) as shard:
                        ids = shard.access(shard_requests["place"].to_numpy())
                    yield pa.record_batch(
                        {"position": shard_requests["position"], "token_id": ids}
                    )

        start = col("start")
        position = col("position").cast("long")
        bounds = start, start + col("n_tokens")
        buckets = sequence(
            *(truncating_divide(bound, _POSITIONS_PER_BUCKET) for bound in bounds)
        )
        shards = self.manifest().withColumn("cell", explode(buckets))
        requests = positions.select(
            position, truncating_divide(position, _POSITIONS_PER_BUCKET).alias("cell")
        )
        joined = lookup_join(requests, shards, ["cell"], "inner").withColumn(
            "place", position - start
        )
        in_range = joined.filter("place >= 0 AND place < n_tokens").select(
            "file", "position", "place"
        )
        sorted_requests = in_range.repartitionByRange("position").sortWithinPartitions(
            "position"
        )
        return sorted_requests.mapInArrow(
            look_up_tokens, "position bigint, token_id bigint"
        )

    def _ask(
        self, shard_fn: Callable[[ShardReader, int], dict], schema: str
    ) -> DataFrame:
        """Apply ``shard_fn`` to each shard and its start position, returning one DataFrame."""
        root = Folder(self.spark, self.path).uri()

        def map_shards(
            manifest_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (
                entry for batch in manifest_batches for entry in batch.to_pylist()
            ):
                with _open_shard(root, entry["file"]) as shard:
                    yield pa.record_batch(shard_fn(shard, entry["start"]))

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.manifest().repartition(num_partitions).mapInArrow(map_shards, schema)
        )


def _encode_batches(
    record_batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    batch_bytes: int,
) -> Iterator[EncodedBatch]:
    for batch in batches.split_batches_by_bytes(record_batches, batch_bytes):
        ids, bounds = encoder.encode(batch["text"])
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(eos_id)), copy=False
        )
        yield np.insert(ids, bounds[1:], eos_id), np.array(batch["doc_id"]), np.diff(
            bounds
        ) + 1


def _group_into_shards(
    encoded_batches: Iterator[EncodedBatch], shard_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate consecutive batches into shards, closing each once it has ``shard_tokens``."""
    buffer = []
    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(ids) for ids, _, _ in buffer) >= shard_tokens:
            shard, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield shard
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


@contextmanager
def _open_shard(root: str, name: str) -> Iterator[ShardReader]:
    filesystem, file_path = fs.FileSystem.from_uri(f"{root}/{name}")
    with filesystem.open_input_file(file_path) as file:
        yield ShardReader(file)
