"""Connected components for graphs with long paths and high-degree nodes."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from skywake.operators.grouped import map_groups
from skywake.operators.skew import OversizedGroups, lookup_join, with_group_aggregates
from skywake.session import Limits
from skywake.sources.workspace import checkpoint_reliably, materialize_to_parquet


def connected_components(edges: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with its ``component`` (the smallest node id) and component ``size``.

    ``edges`` has the bigint endpoints ``a`` and ``b``; use a self-loop to include an isolated node.
    Each value of the ``group`` columns defines a separate graph.

    Graphs too large for one task are contracted: every node merges into its minimum-hash neighbour,
    which shrinks even a long path by a constant fraction per iteration. Graphs that are small
    enough, initially or after contraction, are labelled locally within a task.
    """
    if not group:
        return connected_components(
            edges.withColumn("_graph", lit(0)), ["_graph"]
        ).drop("_graph")
    group = list(group)
    edges = checkpoint_reliably(edges.select(*group, "a", "b"))
    return _find_large_graphs(edges, group).apply(
        edges,
        ordinary=lambda df: _label_small_graphs(df, group),
        crowded=lambda df: _label_by_contraction(df, group),
    )


def _find_large_graphs(edges: DataFrame, group: list[str]) -> OversizedGroups:
    return OversizedGroups.find(edges, group, Limits.of(edges.sparkSession).task_rows)


def _label_by_contraction(edges: DataFrame, group: list[str]) -> DataFrame:
    """Contract until every graph fits in a task, label it, and propagate the labels back."""
    levels = []
    while not levels or _find_large_graphs(edges, group):
        leaders = materialize_to_parquet(
            _select_leaders(edges, group, seed=len(levels))
        )
        edges = materialize_to_parquet(_contract_edges(edges, leaders, group))
        levels.append(leaders)

    labels = _label_small_graphs(edges, group)
    for leaders in reversed(levels):
        leader_labels = checkpoint_reliably(
            labels.select(*group, col("node").alias("leader"), "component")
        )
        labels = lookup_join(leaders, leader_labels, [*group, "leader"]).select(
            *group, "node", coalesce("component", "leader").alias("component")
        )
    labels = checkpoint_reliably(labels.withColumnRenamed("component", "_label"))
    aggregates = {"component": F.min("node"), "size": count("*")}
    return with_group_aggregates(labels, [*group, "_label"], aggregates).drop("_label")


def _select_leaders(edges: DataFrame, group: list[str], seed: int) -> DataFrame:
    """Select each node's ``leader``: the minimum-hash node among itself and its neighbours."""
    endpoints = [
        struct(xxhash64(side, lit(seed)), col(side).alias("node")) for side in "ab"
    ]
    candidates = edges.select(
        *group,
        explode(array("a", "b")).alias("node"),
        least(*endpoints)["node"].alias("leader"),
    )
    min_hash_leader = min_by("leader", xxhash64("leader", lit(seed)))
    return candidates.groupBy(*group, "node").agg(min_hash_leader.alias("leader"))


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, group: list[str]
) -> DataFrame:
    """Replace endpoints with their leaders, dropping self-loops and duplicate edges."""
    not_self_loop = col("a") != col("b")
    edges = edges.filter(not_self_loop)
    for side in "ab":
        endpoint_leaders = leaders.withColumnsRenamed(
            {"node": side, "leader": f"leader_{side}"}
        )
        edges = lookup_join(edges, endpoint_leaders, [*group, side], "inner")
    endpoints = least("leader_a", "leader_b").alias("a"), greatest(
        "leader_a", "leader_b"
    ).alias("b")
    return edges.select(*group, *endpoints).filter(not_self_loop).distinct()


def _label_small_graphs(edges: DataFrame, group: list[str]) -> DataFrame:
    """Label graphs with at most ``task_rows`` edges, processing multiple graphs per batch."""

    def label_batch(batch: pa.RecordBatch, offsets: np.ndarray) -> pa.RecordBatch:
        ids, endpoints = np.unique(
            np.concatenate([batch["a"], batch["b"]]), return_inverse=True
        )
        graph_indices = np.tile(
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), 2
        )
        nodes, endpoints = np.unique(
            graph_indices * len(ids) + endpoints, return_inverse=True
        )
        roots = _union_find_roots(len(nodes), *endpoints.reshape(2, -1))
        node_ids = ids[nodes % len(ids)]
        keys = batch.select(group).take(offsets[nodes // len(ids)])
        columns = [*keys.columns, node_ids, node_ids[roots], np.bincount(roots)[roots]]
        return pa.record_batch(columns, names=[*group, "node", "component", "size"])

    label_fields = [
        StructField(name, LongType()) for name in ("node", "component", "size")
    ]
    return map_groups(
        edges,
        group,
        label_batch,
        StructType([*edges.select(*group).schema, *label_fields]),
    )


def _union_find_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: attach larger root ids to smaller ones, then compress paths."""
    roots = np.arange(n_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
