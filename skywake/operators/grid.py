"""Spatial proximity joins within a time bucket, implemented as equi-joins on grid cells."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    floor,
    lit,
    sequence,
    when,
)

from skywake.functions.geometry import AXES
from skywake.operators.skew import (
    SALT_COLUMN,
    OversizedGroups,
    explode_salts,
    make_lookup_join,
    compute_salt,
)
from skywake.session import Limits
from skywake.sources.workspace import checkpoint_reliably

CELL_COLUMNS = tuple(f"cell_{axis}" for axis in AXES)
_JOIN_KEYS = ["bucket", *CELL_COLUMNS]


def compute_grid_cell(
    position: Sequence[Column], cell_size: float
) -> dict[str, Column]:
    """Return the cell containing a position. The grid is offset to avoid a boundary at height 0."""
    return {
        name: floor(value / cell_size + 0.25)
        for name, value in zip(CELL_COLUMNS, position)
    }


def explode_to_cells(
    df: DataFrame, low: Sequence[Column], high: Sequence[Column], cell_size: float
) -> DataFrame:
    """Explode each row into one row per cell that its bounding box overlaps."""
    last_cell = compute_grid_cell(high, cell_size)
    for name, first_index in compute_grid_cell(low, cell_size).items():
        df = df.withColumn(name, explode(sequence(first_index, last_cell[name])))
    return df


def find_dense_buckets(df: DataFrame) -> OversizedGroups:
    """Find the buckets with enough rows to exceed the per-cell row limit."""
    return OversizedGroups.find(df, ["bucket"], Limits.of(df.sparkSession).crowd_rows)


def join_on_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Join on bucket and cell, keeping pairs where ``plane_a`` is less than ``plane_b``."""
    return a.join(b.hint("merge"), _JOIN_KEYS).filter(col("plane_a") < col("plane_b"))


def salted_join_on_cells(a: DataFrame, b: DataFrame) -> DataFrame:
    """Perform a salted :func:`join_on_cells` for dense buckets.

    Each oversized cell of ``a`` is salted into groups of bounded size, and its rows in ``b`` are
    replicated across the salts. A plane that alone exceeds the limit gets dedicated salts, to which
    its own rows in ``b`` are not replicated, so a hot plane is not compared with itself.
    """
    keys = _JOIN_KEYS
    salt_counts = checkpoint_reliably(_find_oversized_cells(a))
    if salt_counts.isEmpty():
        return join_on_cells(a, b)
    dedicated_counts = salt_counts.filter(col("_owner").isNotNull())
    shared_counts = salt_counts.filter(col("_owner").isNull())
    shared_counts = shared_counts.select(*keys, col("_pieces").alias("_shared"))

    null_owner = lit(None).cast("long").alias("_owner")
    join_dedicated = make_lookup_join(
        dedicated_counts.withColumn("plane_a", col("_owner"))
    )
    join_shared = make_lookup_join(shared_counts)
    salted_a = join_shared(join_dedicated(a, [*keys, "plane_a"]), keys).select(
        *a.columns,
        "_owner",
        compute_salt(a, coalesce("_pieces", "_shared", lit(1))).alias(SALT_COLUMN),
    )
    shared_b = join_shared(b, keys).select(
        *b.columns,
        null_owner,
        explode_salts(coalesce("_shared", lit(1))).alias(SALT_COLUMN),
    )
    dedicated_b = join_dedicated(b, keys, "inner").filter(
        col("_owner") < col("plane_b")
    )
    dedicated_b = dedicated_b.select(
        *b.columns, "_owner", explode_salts(col("_pieces")).alias(SALT_COLUMN)
    )

    # A salted group costs far more to join than its size suggests, so partitions must not be coalesced.
    num_partitions = int(a.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_keys = [*keys, "_owned", "_owner", SALT_COLUMN]
    left, right = (
        side.withColumn("_owned", col("_owner").isNotNull())
        .fillna(0, ["_owner"])
        .repartition(num_partitions, *salted_keys)
        for side in (salted_a, shared_b.unionByName(dedicated_b))
    )
    joined = left.join(right.hint("merge"), salted_keys).drop(
        "_owned", "_owner", SALT_COLUMN
    )
    return joined.filter(col("plane_a") < col("plane_b"))


def _find_oversized_cells(a: DataFrame) -> DataFrame:
    """Return salt counts (``_pieces``) per oversized cell and ``_owner`` (null for non-hot planes)."""
    limit = Limits.of(a.sparkSession).crowd_rows
    owner = when(col("count") > limit, col("plane_a")).alias("_owner")
    return (
        a.groupBy(*_JOIN_KEYS, "plane_a")
        .count()
        .groupBy(*_JOIN_KEYS, owner)
        .agg(ceil(F.sum("count") / limit).alias("_pieces"))
        .filter(col("_pieces") > 1)
    )
