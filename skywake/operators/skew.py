"""Skew-aware joins and group aggregations that keep tasks balanced despite hot keys."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    xxhash64,
    zeroifnull,
)

from skywake.session import Limits

SALT_COLUMN = "_salt"
_HASH_SLOTS = 16_384
_PER_KEY_HASH_SLOTS = 2**62
_MAX_TRACKED_GROUPS = 500

Transform = Callable[[DataFrame], DataFrame]


def _slot(keys: Sequence[str], slots: int) -> Column:
    return pmod(xxhash64(*keys), lit(slots))


def compute_salt(df: DataFrame, num_salts: Column) -> Column:
    """Compute a salt in ``[0, num_salts)`` for each row.

    The salt is a hash of the row, so it is deterministic across task retries. Duplicates are
    therefore distributed only if a column distinguishes them, such as a record number.
    """
    return pmod(xxhash64(*df.columns), num_salts)


def explode_salts(num_salts: Column) -> Column:
    """Replicate a row once per salt value."""
    return explode(sequence(lit(0).cast("long"), num_salts - 1))


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt values each needs.

    Rows are counted by hash slot rather than by key. The counts are therefore aggregated map-side,
    and the result has at most 16,384 rows regardless of key cardinality.

    A key is salted if it exceeds ``task_rows``. In a table so large that most slots do (over 3.3
    billion rows by default), rows are counted per key and the 16,384 most frequent keys are salted.
    Any other key holds less than 1/16,384 of the table.
    """

    keys: Sequence[str]
    slots: int
    pieces_by_slot: Mapping[int, int]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], slots: int = _HASH_SLOTS
    ) -> HotKeys:
        """Detect hot keys in one scan of the key columns, or two if the slots are too coarse."""
        max_rows = Limits.of(df.sparkSession).task_rows

        def find_hot_slots(num_slots: int) -> DataFrame:
            return (
                df.groupBy(_slot(keys, num_slots))
                .count()
                .filter(col("count") > max_rows)
            )

        hot_slots = find_hot_slots(slots).collect()
        if len(hot_slots) > slots // 2:
            hot_slots = (
                find_hot_slots(_PER_KEY_HASH_SLOTS).orderBy(desc("count")).take(slots)
            )
            slots = _PER_KEY_HASH_SLOTS
        return cls(
            keys,
            slots,
            {slot: math.ceil(count / max_rows) for slot, count in hot_slots},
        )

    def __bool__(self) -> bool:
        return bool(self.pieces_by_slot)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-hot keys and the rows with hot keys, in that order."""
        is_hot = _slot(self.keys, self.slots).isin(list(self.pieces_by_slot))
        return df.filter(~is_hot), df.filter(is_hot)

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt column that distributes each hot key's rows across its salt values."""
        salt = compute_salt(df, col("_pieces")) if self else lit(0)
        return self._with_pieces(df).withColumn(SALT_COLUMN, salt).drop("_pieces")

    def replicate(self, df: DataFrame) -> DataFrame:
        """Add a salt column, replicating each hot key's rows once per salt value."""
        salt = explode_salts(col("_pieces")) if self else lit(0)
        return self._with_pieces(df).withColumn(SALT_COLUMN, salt).drop("_pieces")

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left join, salting the hot keys of ``left`` across tasks."""
        if not self:
            return left.join(right, list(self.keys), how)
        key_casts = {key: col(key).cast(left.schema[key].dataType) for key in self.keys}
        replicated = self.replicate(right.withColumns(key_casts))
        return (
            self.scatter(left)
            .join(replicated, [*self.keys, SALT_COLUMN], how)
            .drop(SALT_COLUMN)
        )

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        if not self:
            return df
        entries_json = json.dumps(
            [{"_slot": s, "_pieces": n} for s, n in self.pieces_by_slot.items()]
        )
        entries = from_json(
            lit(entries_json), "array<struct<_slot: bigint, _pieces: bigint>>"
        )
        hot_slots = df.sparkSession.range(1, numPartitions=1).select(inline(entries))
        joined = df.join(
            broadcast(hot_slots), _slot(self.keys, self.slots) == col("_slot"), "left"
        )
        return joined.drop("_slot").fillna(1, ["_pieces"])


@dataclass(frozen=True)
class OversizedGroups:
    """Groups that exceed a row limit, for operations whose cost is superlinear in group size.

    At most 500 groups are tracked, by key hash. If there are more, oversized groups are assumed to
    be common and every group is treated as oversized.
    """

    keys: Sequence[str]
    sizes_by_hash: Mapping[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], max_rows: int) -> OversizedGroups:
        """Scan the key columns once for groups of more than ``max_rows`` rows."""
        sizes = df.groupBy(xxhash64(*keys)).count().filter(col("count") > max_rows)
        return cls(
            keys, dict(sizes.orderBy(desc("count")).take(_MAX_TRACKED_GROUPS + 1))
        )

    def __bool__(self) -> bool:
        return bool(self.sizes_by_hash)

    @property
    def largest(self) -> int:
        """The row count of the largest oversized group."""
        return max(self.sizes_by_hash.values())

    def apply(
        self, df: DataFrame, ordinary: Transform, crowded: Transform
    ) -> DataFrame:
        """Apply the skew-safe ``crowded`` to oversized groups and the cheaper ``ordinary`` to the rest."""
        if not self:
            return ordinary(df)
        if len(self.sizes_by_hash) > _MAX_TRACKED_GROUPS:
            return crowded(df)
        is_oversized = xxhash64(*self.keys).isin(*self.sizes_by_hash)
        return ordinary(df.filter(~is_oversized)).unionByName(
            crowded(df.filter(is_oversized))
        )


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join two large tables, salting any hot keys in ``left``."""
    return HotKeys.find(left, keys).join(left, right, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size, including strings and nested values, fits the broadcast limit."""
    row_bytes = lit(16 * len(df.columns))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(name))
        elif "<" in dtype:
            row_bytes += zeroifnull(octet_length(to_json(name)))
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= Limits.of(df.sparkSession).broadcast_bytes


def make_lookup_join(lookup: DataFrame) -> Callable[..., DataFrame]:
    """Return a reusable :func:`lookup_join` that estimates the size of ``lookup`` only once."""
    can_broadcast = fits_broadcast(lookup)

    def join(df: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
        if can_broadcast:
            return df.join(broadcast(lookup), list(keys), how)
        return salted_join(df, lookup, keys, how)

    return join


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup table, falling back to a salted join if it is too large."""
    return make_lookup_join(lookup)(df, keys, how)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    Without hot keys, this uses a window and a single shuffle. Otherwise, the groups are aggregated
    map-side and joined back with a salted join.
    """
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return with_window_aggregates(df, keys, aggregates)
    group_stats = df.groupBy(*keys).agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    return hot_keys.join(df, group_stats).select(*df.columns, *aggregates)


def with_window_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Like :func:`with_group_aggregates`, but assume that every group fits in one task."""
    window = Window.partitionBy(*keys)
    return df.withColumns(
        {name: value.over(window) for name, value in aggregates.items()}
    )


def estimate_num_partitions(df: DataFrame) -> int:
    """Return a partition count targeting ``task_rows`` rows each, with at least one per core.

    Sorting or aggregating with this count keeps per-task memory constant as the input grows.
    """
    spark = df.sparkSession
    num_partitions = math.ceil(df.count() / Limits.of(spark).task_rows)
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def repartition_small_scan(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row work.

    A few Parquet row groups would keep only a few cores busy. A scan with more partitions than
    cores is already fully parallel and is not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() <= cores else df
