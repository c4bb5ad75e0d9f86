"""An exact self-join of documents by the Jaccard similarity of their shingle sets.

1. Documents with identical sets are deduplicated to one representative.
2. Representatives emit PartEnum signatures. Similar sets share at least one signature.
3. All documents with a given signature are assigned to the *canopy* of one *pivot*: the lowest-id
   document that shares any signature with the lowest-id document among them. Every edge (a pair
   of similar documents) lies within some canopy, and near-duplicates usually share a single one.
4. Canopies are partitioned into blocks of bounded size. A task compares the sets in a block exactly
   and emits only a spanning forest, so the full list of pairs is never materialized.
5. In a multi-block canopy, only the documents still outside the main component are compared across
   blocks.

Only the last step is not linear: its cost is a canopy's size times its number of outliers, the
documents that have too few unique shingles to be pruned but are not in its main component. The
work is distributed over one task per block pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from skywake.llm.batches import bounds_of, to_list_array, split_batches_by_bytes
from skywake.llm.corpus import prevent_broadcast, deduplicate_by_id
from skywake.llm.partenum import PackedHashSets, JaccardSimilarity
from skywake.llm.repeats import find_duplicate_keys
from skywake.operators.components import connected_components
from skywake.operators.grouped import map_groups
from skywake.operators.skew import with_window_aggregates, salted_join
from skywake.sources.workspace import Materializer, scratch_tables, settled

SETS_PER_BLOCK = 512
# A set with more shingles than this counts as multiple sets towards the block size.
_SHINGLES_PER_SET = 1024
_EDGE_COLUMNS = ("a", "b", "n_shared", "n_union")


class SimilarityGroups(NamedTuple):
    """The result of the similarity join.

    Attributes:
        members: For each ``doc_id``, its ``n_shingles``, the minimum id in its connected component
            as ``component_id``, and the minimum id with an identical set as ``representative_id``.
        links: Verified edges between representatives ``a`` < ``b``, with ``n_shared`` and
            ``n_union``. They span each component, but do not include all of its edges.
    """

    members: DataFrame
    links: DataFrame


def find_similarity_groups(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    sets_per_block: int = SETS_PER_BLOCK,
    count_links: bool = False,
) -> SimilarityGroups:
    """Group similar documents into connected components. The threshold is inclusive.

    ``sets_per_block`` is how many sets a task compares at once; it never changes the components.
    ``count_links`` adds ``n_links``: how many other documents each matches, including duplicates.
    This compares every pair of distinct sets in a component, so it is off by default.

    A null text or one without words has an empty set and matches nothing, not even other empty
    sets. Rows with a null id are dropped, and duplicate ids keep only the row with the maximum
    text. Other columns are ignored.
    """
    return _run_similarity_join(
        deduplicate_by_id(docs), similarity, sets_per_block, count_links
    )


def deduplicate_by_similarity(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Keep the lowest-id document of each :func:`find_similarity_groups` group, with all columns."""
    docs = deduplicate_by_id(docs)
    members = _run_similarity_join(
        docs, similarity, SETS_PER_BLOCK, count_links=False
    ).members
    return docs.join(
        prevent_broadcast(members.filter("doc_id <> component_id")),
        "doc_id",
        "left_anti",
    )


def _run_similarity_join(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    sets_per_block: int,
    count_links: bool,
) -> SimilarityGroups:
    docs = docs.select(col("doc_id").cast("long"), "text")
    with scratch_tables(docs.sparkSession) as materialize:
        doc_groups = materialize(
            _group_identical_sets(
                materialize(_compute_fingerprints(docs, similarity)), materialize
            )
        )
        representatives = prevent_broadcast(
            doc_groups.filter("doc_id = representative_id")
        )
        distinct_docs = docs.join(representatives, "doc_id", "left_semi")
        signatures = materialize(
            find_duplicate_keys(distinct_docs, similarity.signatures)
        )
        canopies = materialize(
            _build_canopies(signatures, materialize).join(representatives, "doc_id")
        )
        canopies = materialize(
            _with_blocks_and_hub(canopies, sets_per_block, materialize)
        )
        candidates = materialize(_shingle_candidates(docs, canopies, similarity))

        edges = settled(
            _verify_candidates(
                _assign_blocks(candidates), ["pivot", "block"], similarity
            )
        )
        components = materialize(connected_components(edges))
        multi_block_canopies = canopies.filter("blocks > 1")
        if not multi_block_canopies.isEmpty():
            shingle_sets = _select_shingle_sets(
                candidates.filter(array_max("canopies.blocks") > 1)
            )
            eligible_members = materialize(
                _prune_canopy_members(multi_block_canopies, shingle_sets, similarity)
            )
            labelled = materialize(
                _with_component_id(eligible_members, "doc_id", components)
            )
            tiles = _assign_block_pairs(labelled, sets_per_block, materialize).join(
                shingle_sets, "doc_id"
            )
            cross_block_edges = settled(
                _verify_candidates(tiles, ["pivot", "low", "high"], similarity)
            )
            edges = edges.union(cross_block_edges).distinct()
            components = materialize(connected_components(edges))
        members = _with_component_id(doc_groups, "representative_id", components)
        columns = ["doc_id", "n_shingles", "component_id", "representative_id"]
        if count_links:
            shingle_sets = _select_shingle_sets(candidates)
            members = _with_edge_counts(
                materialize(members),
                shingle_sets,
                similarity,
                sets_per_block,
                materialize,
            )
            columns.append("n_links")
        return SimilarityGroups(settled(members.select(*columns)), edges)


def _compute_fingerprints(docs: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = similarity.sets(batch["text"])
            columns = [
                batch["doc_id"],
                shingle_sets.sizes,
                *shingle_sets.fingerprints(),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "low", "high"])

    return docs.mapInArrow(
        fingerprint_batches, "doc_id bigint, n_shingles bigint, low bigint, high bigint"
    )


def _shingle_candidates(
    docs: DataFrame, canopies: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the ``shingles`` and list of ``canopies`` for each document that is in a canopy.

    The list is bounded by the document's signature count. It lets each set be routed directly to
    its blocks, and the sets of multi-block canopies be selected before any shuffle.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            shingle_sets = similarity.sets(batch["text"])
            shingles = to_list_array(
                shingle_sets.values.view(np.int64), bounds_of(shingle_sets.sizes)
            )
            yield batch.drop_columns("text").append_column("shingles", shingles)

    canopy_list = collect_list(struct("pivot", "hub", "blocks")).alias("canopies")
    texts = docs.join(
        prevent_broadcast(canopies.groupBy("doc_id").agg(canopy_list)), "doc_id"
    )
    return texts.mapInArrow(
        shingle_batches, f"{texts.drop('text').schema.toDDL()}, shingles array<bigint>"
    )


def _select_shingle_sets(candidates: DataFrame) -> DataFrame:
    return prevent_broadcast(candidates.select("doc_id", "shingles"))


def _with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    materialize: Materializer,
) -> DataFrame:
    """Aggregate on the map side and join back, so that even skewed groups are split across tasks."""
    grouped = df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return salted_join(df, prevent_broadcast(materialize(grouped)), keys)


def _group_identical_sets(
    fingerprints: DataFrame, materialize: Materializer
) -> DataFrame:
    """Assign each document a ``representative_id``. A document with an empty set gets its own id."""
    keys = ["low", "high", "n_shingles"]
    grouped = _with_group_totals(
        fingerprints, keys, {"least": F.min("doc_id")}, materialize
    )
    representative = when(col("n_shingles") > 0, col("least")).otherwise(col("doc_id"))
    return grouped.select(
        "doc_id", "n_shingles", representative.alias("representative_id")
    )


def _build_canopies(signatures: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the documents of each ``pivot``, each with its total ``shared`` signature count."""
    with_pivot = _with_group_totals(
        signatures, ["key"], {"pivot": F.min("doc_id")}, materialize
    )
    doc_aggregates = {"shared": F.sum("count"), "home": F.min("pivot")}
    counts = with_pivot.groupBy("doc_id", "pivot").count()
    members = materialize(with_window_aggregates(counts, ["doc_id"], doc_aggregates))
    pivot_mapping = prevent_broadcast(
        members.filter("doc_id = pivot").select("pivot", "home")
    )
    merged = salted_join(members.drop("home"), pivot_mapping, ["pivot"])
    return merged.select(col("home").alias("pivot"), "doc_id", "shared").distinct()


def _sum_block_load(condition: Column | bool = True) -> Column:
    """Return an aggregate of the block capacity used by the sets that satisfy ``condition``."""
    return F.sum(
        greatest("n_shingles", lit(_SHINGLES_PER_SET)) * lit(condition).cast("int")
    )


def _required_block_count(load_col: str, sets_per_block: int) -> Column:
    return ceil(col(load_col) / (sets_per_block * _SHINGLES_PER_SET))


def _with_blocks_and_hub(
    canopies: DataFrame, sets_per_block: int, materialize: Materializer
) -> DataFrame:
    """Add each canopy's number of ``blocks`` and its ``hub``, which is replicated to every block.

    The hub is the member with the most shared signatures. Among edited copies of one text that is
    the original, which connects the copies into one component even if they do not match each other.
    """
    hub = max_by("doc_id", struct("shared", "doc_id"))
    members = canopies.select("pivot", "doc_id", "shared", "n_shingles")
    aggregates = {
        "load": _sum_block_load(),
        "hub": hub,
        "smallest": F.min("n_shingles"),
    }
    with_load = _with_group_totals(members, ["pivot"], aggregates, materialize)
    return with_load.withColumn(
        "blocks", _required_block_count("load", sets_per_block)
    ).drop("shared", "load")


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    members = candidates.select("doc_id", "shingles", inline("canopies"))
    hashed_block = array(pmod(xxhash64("pivot", "doc_id"), "blocks"))
    blocks = when(
        col("doc_id") == col("hub"), _index_sequence(col("blocks"))
    ).otherwise(hashed_block)
    return members.select("pivot", explode(blocks).alias("block"), "doc_id", "shingles")


def _prune_canopy_members(
    canopies: DataFrame, shingle_sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Drop members with too many unique shingles to match any other member of their canopy.

    Shingles unique to a member are in no intersection, and enlarge its union even with the smallest
    set. This prunes, in linear time, both documents that share only boilerplate and heavily edited
    copies.
    """
    shingles = canopies.join(shingle_sets, "doc_id").select(
        "pivot", "doc_id", explode("shingles")
    )
    doc_frequencies = shingles.groupBy("pivot", "col").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter("holders = 1").groupBy("pivot", "doc_id").count()
    )
    size = col("n_shingles")
    n_unique = zeroifnull("count")
    min_union_size = greatest(size, col("smallest") + n_unique)
    with_counts = canopies.join(
        prevent_broadcast(unique_counts), ["pivot", "doc_id"], "left"
    )
    return with_counts.filter(
        100 * (size - n_unique) >= similarity.percent * min_union_size
    ).drop("count")


def _with_component_id(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` for ``id_col``. A document without edges is its own component."""
    labels = components.select(col("node").alias(id_col), "component")
    labelled = salted_join(df, prevent_broadcast(labels), [id_col], "left")
    return labelled.withColumn("component_id", coalesce("component", id_col)).drop(
        "component"
    )


def _assign_block_pairs(
    members: DataFrame, sets_per_block: int, materialize: Materializer
) -> DataFrame:
    """Assign canopy members to the block pairs (tiles) that may contain a new edge.

    Outliers, the members outside the hub's component, fill the first blocks. These are paired with
    every block, while the blocks of the hub's component need not be compared with each other.
    """
    hub_component = F.max(when(col("doc_id") == col("hub"), col("component_id")))
    component_aggregates = {
        "hub_component": hub_component,
        "least_component": F.min("component_id"),
    }
    is_outlier = col("component_id") != coalesce(*component_aggregates)
    load_aggregates = {
        "stray_load": _sum_block_load(is_outlier),
        "main_load": _sum_block_load(~is_outlier),
    }
    with_components = _with_group_totals(
        members, ["pivot"], component_aggregates, materialize
    )
    with_loads = _with_group_totals(
        with_components, ["pivot"], load_aggregates, materialize
    )

    n_outlier_blocks, n_main_blocks = (
        _required_block_count(load_col, sets_per_block) for load_col in load_aggregates
    )
    doc_hash = xxhash64("doc_id")
    block = when(is_outlier, pmod(doc_hash, n_outlier_blocks)).otherwise(
        n_outlier_blocks + pmod(doc_hash, n_main_blocks)
    )
    other_blocks = explode(
        _index_sequence(
            when(is_outlier, n_outlier_blocks + n_main_blocks).otherwise(
                n_outlier_blocks
            )
        )
    )
    block_pairs = (
        with_loads.filter(n_outlier_blocks > 0)
        .withColumn("block", block)
        .withColumn("other", other_blocks)
    )
    required_pairs = block_pairs.filter(
        (col("block") != col("other")) | (n_outlier_blocks + n_main_blocks == 1)
    )
    return required_pairs.select("pivot", *_block_pair_key(), "doc_id")


def _block_pair_key() -> list[Column]:
    """Return an order-independent key for a row's ``block`` and its ``other`` block."""
    return [
        least("block", "other").alias("low"),
        greatest("block", "other").alias("high"),
    ]


def _with_edge_counts(
    members: DataFrame,
    shingle_sets: DataFrame,
    similarity: JaccardSimilarity,
    sets_per_block: int,
    materialize: Materializer,
) -> DataFrame:
    """Add ``n_links``. Edges stay within a component, where each pair is counted in one tile."""
    representatives = members.groupBy(
        "component_id", col("representative_id").alias("doc_id"), "n_shingles"
    ).agg(F.count("*").alias("copies"))
    representatives = materialize(
        _with_group_totals(
            representatives, ["component_id"], {"load": _sum_block_load()}, materialize
        )
    )
    n_blocks = _required_block_count("load", sets_per_block)
    tiles = (
        representatives.withColumn("block", pmod(xxhash64("doc_id"), n_blocks))
        .withColumn("other", explode(_index_sequence(n_blocks)))
        .select("component_id", *_block_pair_key(), "block", "doc_id", "copies")
        .join(shingle_sets, "doc_id")
    )
    count_edges = partial(_count_edges, percent=similarity.percent)
    edge_counts = map_groups(
        tiles, ["component_id", "low", "high"], count_edges, "doc_id bigint, n bigint"
    )
    edge_counts = edge_counts.union(
        representatives.select("doc_id", col("copies") - 1)
    ).groupBy("doc_id")
    totals = prevent_broadcast(
        materialize(edge_counts.sum("n").toDF("representative_id", "n_links"))
    )
    return salted_join(members, totals, ["representative_id"])


def _verify_candidates(
    members: DataFrame, keys: Sequence[str], similarity: JaccardSimilarity
) -> DataFrame:
    """Compare the sets within each group, and return a spanning forest of each group's matches."""
    schema = ", ".join(f"{name} bigint" for name in _EDGE_COLUMNS)
    build_edges = partial(_build_edge_batch, percent=similarity.percent)
    return map_groups(members, keys, build_edges, schema, ["doc_id"]).distinct()


def _compare_within_groups(
    batch: pa.RecordBatch, groups: np.ndarray, percent: int
) -> Iterator[tuple]:
    """Yield each group's row slice and its adjacency, intersection size and union size matrices."""
    values = batch["shingles"].flatten().to_numpy()
    offsets = bounds_of(batch["shingles"].value_lengths().to_numpy())
    for start, end in pairwise(groups):
        sizes = np.diff(offsets[start : end + 1])
        intersections = PackedHashSets(
            values[offsets[start] : offsets[end]], sizes
        ).overlaps()
        unions = sizes[:, None] + sizes - intersections
        yield slice(
            start, end
        ), 100 * intersections >= percent * unions, intersections, unions


def _build_edge_batch(
    batch: pa.RecordBatch, groups: np.ndarray, percent: int
) -> pa.RecordBatch:
    ids = batch["doc_id"].to_numpy()
    edges = [
        (ids[rows][a], ids[rows][b], intersections[a, b], unions[a, b])
        for rows, adjacency, intersections, unions in _compare_within_groups(
            batch, groups, percent
        )
        for a, b in map(sorted, _spanning_edges(adjacency))
    ]
    columns = np.array(edges, np.int64).reshape(-1, len(_EDGE_COLUMNS)).T
    return pa.record_batch(list(columns), list(_EDGE_COLUMNS))


def _count_edges(
    batch: pa.RecordBatch, tiles: np.ndarray, percent: int
) -> pa.RecordBatch:
    """Count each row's matching documents in the other block of its tile."""
    block, low, high, copies = (
        batch[name].to_numpy() for name in ("block", "low", "high", "copies")
    )
    other_block, counts = low + high - block, []
    for rows, adjacency, *_ in _compare_within_groups(batch, tiles, percent):
        np.fill_diagonal(adjacency, False)
        counts.append(
            (adjacency & (other_block[rows, None] == block[rows])) @ copies[rows]
        )
    return pa.record_batch({"doc_id": batch["doc_id"], "n": np.concatenate(counts)})


def _spanning_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the edges of a breadth-first spanning forest of an adjacency matrix."""
    unvisited = adjacency.sum(axis=1) > 1
    while unvisited.any():
        queue = [int(unvisited.argmax())]
        unvisited[queue] = False
        for node in queue:
            neighbours = np.flatnonzero(adjacency[node] & unvisited).tolist()
            unvisited[neighbours] = False
            queue.extend(neighbours)
            yield from ((node, neighbour) for neighbour in neighbours)
