"""Parquet tables written as numbered, atomically committed batches.

A batch is written to a hidden staging folder and then renamed to ``batch=<n>``. Batch writes are
idempotent, which gives restarted jobs exactly-once semantics. Files are never overwritten: a later
batch supersedes rows or partitions of an earlier one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from itertools import groupby
from posixpath import dirname

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    format_string,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import LongType, StructField, StructType

from skywake.operators.ranking import first_per_group
from skywake.sources.folders import Folder

BATCH = "batch"
WITHDRAWN = "withdrawn"
RUN_BATCHES = 16
_FILE_ROWS = 1_000_000
_NULL = "__HIVE_DEFAULT_PARTITION__"


class BatchTable:
    """A single-writer table stored as numbered batches.

    Args:
        schema: Table schema as a DDL string. A boolean ``withdrawn`` column marks tombstones.
        key: Key columns that :meth:`latest_rows` deduplicates on.
        partition_by: Column that each batch is partitioned by on disk.
        version: Column that determines the latest row for a key.
        sort_by: Column that files are sorted by, enabling data skipping for filters on it.
        rebalance: Whether to shuffle by ``partition_by`` before writing to avoid small files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        version: str = BATCH,
        sort_by: str | None = None,
        rebalance: bool = True,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition_by = partition_by
        self.version = version
        self.sort_by = sort_by
        self.rebalance = rebalance
        self._appended: set[int] = set()

    def has_batch(self, batch: int) -> bool:
        """Return whether a batch has been committed."""
        return self.folder.has(_batch_folder_name(batch))

    def batches(self) -> list[int]:
        """Return all batch numbers in ascending order."""
        return sorted(map(_parse_batch_number, self.folder.matching(f"{BATCH}=*")))

    def next_batch(self) -> int:
        """Return the latest batch number plus one, or 0 for a new table."""
        return max([-1, *self.batches()]) + 1

    def append(
        self, df: DataFrame, batch: int, superseded_partitions: Iterable[object] = ()
    ) -> None:
        """Write a batch unless it already exists. Keys must be unique within a batch.

        The batch replaces ``superseded_partitions`` even if it has no rows for them.
        """
        if not self.has_batch(batch):
            self._write(df, _batch_folder_name(batch), superseded_partitions)
            self._appended.add(batch)

    def upsert(self, df: DataFrame, batch: int) -> None:
        """Upsert a batch of new or changed rows. The table's batch numbers must be contiguous.

        Every 16 batches are compacted into a run, every 16 runs into a larger run, and so on. Each
        compaction writes only the changes in its own batches, so both write amplification and the
        number of folders a reader opens are logarithmic.
        """
        self.append(df, batch)
        run_size, end = RUN_BATCHES, batch + 1
        while end % run_size == 0:
            if not self.folder.has(name := _batch_folder_name(batch, run_size)):
                compacted_df = self._newest(end - run_size, end, lit(True))
                self.folder.create(dirname(name))
                self._write(
                    (
                        compacted_df.orderBy(self.sort_by)
                        if self.sort_by
                        else compacted_df
                    ),
                    name,
                )
            run_size *= RUN_BATCHES

    def retract(self, keys_df: DataFrame, batch: int) -> None:
        """Delete rows from earlier batches by copy-on-write, so plain Parquet readers stay correct.

        ``keys_df`` holds the key and ``batch`` of each row to delete. Only the affected files are
        rewritten, and their old versions are kept alongside them under hidden names. To resume an
        interrupted retraction, call this again with the same ``batch``.
        """
        retraction_dir = f"_retracted/{batch}"
        join_keys = [*self.key, BATCH]
        if not self.folder.has(retraction_dir):
            batch_dirs = [
                _batch_folder_name(number)
                for (number,) in keys_df.select(BATCH).distinct().collect()
            ]
            if not batch_dirs:
                return
            file_col = format_string(
                f"{BATCH}=%d/%s", BATCH, "_metadata.file_name"
            ).alias("file")
            matched_df = self._read(batch_dirs, more=[file_col]).join(
                keys_df, join_keys, "left_semi"
            )
            affected_files = [
                name for (name,) in matched_df.select("file").distinct().collect()
            ]
            staging_dir = f"_writing-{uuid.uuid4().hex}"
            retained_df = self._read(affected_files).join(
                keys_df, join_keys, "left_anti"
            )
            retained_df.write.parquet(self.folder.child(staging_dir), partitionBy=BATCH)
            self.folder.write_json(f"{staging_dir}/replaced.json", affected_files)
            self.folder.create(dirname(retraction_dir))
            self.folder.rename(staging_dir, retraction_dir)
        for name in filter(
            self.folder.has, self.folder.read_json(f"{retraction_dir}/replaced.json")
        ):
            self.folder.rename(name, name.replace("/", f"/_until-{batch}-"))
        for name in self.folder.matching(f"{retraction_dir}/{BATCH}=*/part-*"):
            self.folder.rename(name, name.removeprefix(f"{retraction_dir}/"))

    def forget_all_but(self, retained_batches: Iterable[int]) -> None:
        """Delete batches not in ``retained_batches``, but only those written by this instance."""
        for batch in self._appended.difference(retained_batches):
            self.folder.remove(_batch_folder_name(batch))
            self._appended.remove(batch)

    def all_rows(self) -> DataFrame:
        """Read the rows of all batches."""
        return self.numbered_rows().drop(BATCH)

    def numbered_rows(self) -> DataFrame:
        """Read the rows of all batches, with the batch number in a ``batch`` column."""
        return self._read([""] if self.folder.has("") else [])

    def batch_rows(self, *batches: int) -> DataFrame:
        """Read the rows of the given batches, skipping any that have not been committed."""
        return self._read(
            [_batch_folder_name(n) for n in batches if self.has_batch(n)]
        ).drop(BATCH)

    def latest_rows(
        self, predicate: Column | None = None, before: int | None = None
    ) -> DataFrame:
        """Return the latest row per key, or all rows if the table has no key, excluding tombstones.

        ``predicate`` is pushed down to the scan, so if it matches any row of a key it must also
        match the latest one. ``before`` reads the snapshot preceding that batch, without listing
        all batches.
        """
        end = self.next_batch() if before is None else before
        latest_df = self._newest(0, end, lit(True) if predicate is None else predicate)
        active_df = (
            latest_df.filter(~col(WITHDRAWN))
            if WITHDRAWN in self.schema.names
            else latest_df
        )
        return active_df.drop(BATCH, WITHDRAWN)

    def partition_batches(self) -> dict[str | None, int]:
        """Map each partition value, as a string, to the latest batch containing that partition."""
        names = sorted(
            self.folder.matching(f"{BATCH}=*/{self.partition_by}=*"),
            key=_parse_batch_number,
        )
        latest_batches = {
            name.rpartition("=")[2]: _parse_batch_number(name) for name in names
        }
        return {
            None if value == _NULL else value: batch
            for value, batch in latest_batches.items()
        }

    def latest_partitions(self) -> DataFrame:
        """Read each partition from the latest batch containing it, with the ``batch`` column."""
        latest_batches = self.partition_batches().items()
        return self._read(
            [
                f"{_batch_folder_name(batch)}/{self._partition(value)}"
                for value, batch in latest_batches
            ]
        )

    def _partition(self, value: object) -> str:
        return f"{self.partition_by}={_NULL if value is None else value}"

    def _newest(self, start: int, end: int, predicate: Column) -> DataFrame:
        """Return the latest row per key in batches ``[start, end)``, including tombstones."""
        names = self._runs(start, end)
        dfs = [
            self._read(list(group), base_dir)
            for base_dir, group in groupby(names, dirname)
        ]
        df = reduce(DataFrame.unionByName, dfs or [self._read([])]).filter(predicate)
        if len(names) > 1 and self.key:
            return first_per_group(df, self.key, [desc(self.version)])
        return df

    def _runs(self, start: int, end: int) -> list[str]:
        """Return the minimal list of run and batch folders covering batches ``[start, end)``."""
        names = []
        while end > start:
            run_size = 1
            while (
                next_run_size := run_size * RUN_BATCHES
            ) <= end - start and end % next_run_size == 0:
                if not self.folder.has(_batch_folder_name(end - 1, next_run_size)):
                    break
                run_size = next_run_size
            names.append(_batch_folder_name(end - 1, run_size))
            end -= run_size
        return list(filter(self.folder.has, names))

    def _write(
        self, df: DataFrame, name: str, superseded_partitions: Iterable[object] = ()
    ) -> None:
        staging_dir = f"_writing-{uuid.uuid4().hex}"
        df = df.select(*self.schema.names)
        if self.partition_by and self.rebalance:
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(
                *filter(None, [self.partition_by, self.sort_by])
            )
        writer = df.write.option("maxRecordsPerFile", _FILE_ROWS)
        writer.parquet(self.folder.child(staging_dir), partitionBy=self.partition_by)
        for value in superseded_partitions:
            self.folder.create(f"{staging_dir}/{self._partition(value)}")
        self.folder.rename(staging_dir, name)

    def _read(
        self, names: list[str], base_dir: str = "", more: Sequence[Column] = ()
    ) -> DataFrame:
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if not names:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.child(base_dir)
        )
        return reader.parquet(*map(self.folder.child, names)).select(
            *schema.names, *more
        )


def compute_changeset(
    before: DataFrame, after: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and tombstones that turn ``before`` into ``after``."""
    # Wrap the columns in structs, whose fields are compared null-safely.
    old_df, new_df = (
        df.select(struct(*key).alias("key"), struct(*after.columns).alias(name))
        for df, name in ((before, "old"), (after, "new"))
    )
    changed_df = old_df.join(new_df, "key", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    row = coalesce("new", "old").alias("row")
    return changed_df.select(row, isnull("new").alias(WITHDRAWN)).select(
        "row.*", WITHDRAWN
    )


def _batch_folder_name(batch: int, run_size: int = 1) -> str:
    """Return the folder name of a batch, or of the run of ``run_size`` batches ending with it."""
    return (
        f"{BATCH}={batch}" if run_size == 1 else f"_runs-of-{run_size}/{BATCH}={batch}"
    )


def _parse_batch_number(name: str) -> int:
    return int(name.split(f"{BATCH}=")[1].split("/")[0])
