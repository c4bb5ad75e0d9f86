"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when, zeroifnull

from skywake.operators.skew import SALT_COLUMN, HotKeys, with_group_aggregates
from skywake.sources.workspace import checkpoint_reliably


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` and in-degree (``incoming``) of each ``node``.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. The total score of
    dangling nodes (those without outgoing edges) is redistributed across all nodes. It is the only
    value sent to the driver in each iteration, and is observed while the scores are checkpointed.
    """
    transitions = checkpoint_reliably(
        _build_transition_weights(checkpoint_reliably(edges))
    )
    hot_keys = HotKeys.find(transitions, ["node"])
    join_keys = ["node", SALT_COLUMN] if hot_keys else ["node"]
    # Partition and sort the transitions once, so each iteration's join only shuffles the scores.
    transitions = hot_keys.scatter(transitions).repartition(
        max(transitions.rdd.getNumPartitions(), 1), *join_keys
    )
    transitions = transitions.sortWithinPartitions(*join_keys).persist()
    try:
        nodes = checkpoint_reliably(_aggregate_by_target(transitions))
        num_nodes, num_dangling = nodes.agg(count("*"), count_if("dead_end")).first()
        scores = nodes.withColumn("score", lit(1 / max(num_nodes, 1)))
        dangling_mass = num_dangling / max(num_nodes, 1)
        for _ in range(iterations if num_nodes else 0):
            contributions = transitions.join(
                hot_keys.replicate(scores.select("node", "score")).hint("merge"),
                join_keys,
            )
            incoming_score = (
                zeroifnull(F.sum(col("score") * col("share")))
                + dangling_mass / num_nodes
            )
            scores = _aggregate_by_target(
                contributions,
                ((1 - damping) / num_nodes + damping * incoming_score).alias("score"),
            )
            observation = Observation()
            dangling_sum = F.sum(when(col("dead_end"), col("score")).otherwise(0.0))
            scores = checkpoint_reliably(
                scores.observe(observation, dangling_sum.alias("stranded"))
            )
            dangling_mass = observation.get["stranded"]
    finally:
        transitions.unpersist()
    return scores.select("node", "score", "incoming")


def _build_transition_weights(edges: DataFrame) -> DataFrame:
    """Compute the transition probability (``share``) from each ``node`` to each ``target``.

    Each source gets a self-loop with a null share, which keeps it in every result and marks it as
    non-dangling.
    """
    edges = with_group_aggregates(edges, ["source"], {"total": F.sum("weight")})
    edges = edges.select(
        "source", "target", (col("weight") / col("total")).alias("share")
    )
    self_loops = edges.select("source", col("source").alias("target")).distinct()
    return edges.unionByName(self_loops, allowMissingColumns=True).withColumnRenamed(
        "source", "node"
    )


def _aggregate_by_target(transitions: DataFrame, *aggregates: Column) -> DataFrame:
    return transitions.groupBy(col("target").alias("node")).agg(
        count("share").alias("incoming"),
        bool_and(col("share").isNotNull()).alias("dead_end"),
        *aggregates,
    )
