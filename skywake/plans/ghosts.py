"""Detect and repair ghost planes: corrupted plane ids that duplicate another plane's reports.

A ghost is at distance 0 from the real plane, so it ranks as that plane's nearest neighbour and
triggers false proximity alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, count, desc, lit, xxhash64

from skywake.operators.ranking import first_per_group
from skywake.operators.skew import lookup_join, salted_join, with_group_aggregates
from skywake.sources.tables import is_valid_event, read_table
from skywake.sources.workspace import (
    checkpoint_reliably,
    new_run_folder,
    materialize_to_parquet,
)

_REPORT_COLUMNS = ["event_ms", "x", "y", "z", "velocity"]


def find_ghost_planes(positions: DataFrame) -> DataFrame:
    """Find planes that share over half their distinct reports with a plane that has more reports.

    A ghost's owner is the candidate that shares the most reports, with ties broken by lowest id.

    Only reports shared by several planes enter the self-join. Planes with the same report count and
    the same shared reports are equivalent both as ghosts and as owners, so the lowest id represents
    the group. Any number of ids on one duplicated report therefore produces a single pair.
    """
    reports = checkpoint_reliably(
        positions.filter(is_valid_event()).groupBy("plane_id", *_REPORT_COLUMNS).count()
    )
    with_plane_counts = with_group_aggregates(
        reports.drop("count"), _REPORT_COLUMNS, {"planes": count("*")}
    )
    shared_reports = checkpoint_reliably(
        with_plane_counts.filter("planes > 1").drop("planes")
    )

    count_aggs = count("*").alias("reports"), F.sum("count").alias("events")
    plane_totals = reports.groupBy("plane_id").agg(*count_aggs)
    fingerprints = [
        bit_xor(xxhash64(lit(seed), *_REPORT_COLUMNS)).alias(f"echoes{seed}")
        for seed in (0, 1)
    ]
    planes = checkpoint_reliably(
        shared_reports.groupBy("plane_id")
        .agg(*fingerprints)
        .join(plane_totals, "plane_id")
    )
    equivalence_key = ["echoes0", "echoes1", "reports"]
    planes = with_group_aggregates(
        planes, equivalence_key, {"model": F.min("plane_id")}
    )
    representatives = planes.filter("plane_id = model").select("plane_id", "reports")
    candidate_reports = checkpoint_reliably(
        lookup_join(shared_reports, representatives, ["plane_id"], "inner")
    )

    owner_reports = candidate_reports.withColumnsRenamed(
        {"plane_id": "owner_plane_id", "reports": "owner_reports"}
    )
    overlaps = (
        salted_join(
            candidate_reports.withColumnRenamed("plane_id", "model"),
            owner_reports,
            _REPORT_COLUMNS,
        )
        .filter("owner_reports > reports")
        .groupBy("model", "reports", "owner_plane_id")
        .agg(count("*").alias("shared_reports"))
        .filter("2 * shared_reports > reports")
    )
    owners = first_per_group(
        overlaps, ["model"], [desc("shared_reports"), "owner_plane_id"]
    )
    return salted_join(planes, owners.drop("reports"), ["model"]).selectExpr(
        "plane_id AS ghost_plane_id",
        "owner_plane_id",
        "reports",
        "shared_reports",
        "events",
    )


def repair_ghosts(positions: DataFrame, output_path: str) -> DataFrame:
    """Write ``ghosts`` and the repaired ``positions`` to a new folder and return the ghosts.

    Every archive row is written once. A ghost's rows are remapped to its owner's ``plane_id``, even
    if the owner is itself a ghost. All rows keep their original id as ``reported_plane_id``.
    """
    ghosts = materialize_to_parquet(
        find_ghost_planes(positions), f"{output_path}/ghosts"
    )
    owners = ghosts.selectExpr("ghost_plane_id AS plane_id", "owner_plane_id")
    reported_id = col("plane_id")
    id_columns = {
        "reported_plane_id": reported_id,
        "plane_id": coalesce("owner_plane_id", reported_id),
    }
    repaired = lookup_join(positions, owners, ["plane_id"]).withColumns(id_columns)
    repaired.select(*positions.columns, "reported_plane_id").write.parquet(
        f"{output_path}/positions"
    )
    return ghosts


def ghost_plane_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each ghost plane id in the archive with the plane whose reports it duplicates.

    Also writes a copy of the archive with ghost ids remapped; see :func:`repair_ghosts`.
    """
    positions = read_table(spark, sf_dir, "plane_positions")
    return repair_ghosts(positions, new_run_folder(spark, "ghost-repair"))
