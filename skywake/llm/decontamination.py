"""Finds benchmark items inside documents using a size-partitioned MinHash containment search.

A 20-word item inside a 20,000-word document has a Jaccard similarity of 0.001, too low for
fixed-length sketches to detect, so the search is asymmetric. Items are partitioned by shingle set
size, in powers of two, and each partition has its own bottom-k MinHash sketch length and required
number of matching hashes. A document's sketch contains all its hashes up to the maximum value in
the item sketches, so it grows with the document.

Each sketch is longer than the number of missing shingles allowed for an item in its partition, so
the search has no false negatives. Candidates are then verified against the actual shingles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    length,
    lit,
    lower,
    row_number,
    size,
    xxhash64,
)

from skywake.functions.clock import truncating_divide
from skywake.llm.corpus import prevent_broadcast, deduplicate_by_id
from skywake.llm.expressions import text_or_empty, window_starts, extract_words
from skywake.operators.skew import fits_broadcast, lookup_join, with_group_aggregates
from skywake.sources.workspace import scratch_tables, settled

_MIN_SKETCH_MATCHES = 2
_TEMPLATE_ITEM_THRESHOLD = 16


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` pairs where the document contains ``percent`` of the item.

    Words are lowercased runs of letters and digits. An item is represented by its distinct
    shingles, or by its whole word sequence if it is shorter than a shingle. Each pair includes the
    item's ``n_shingles``, the ``n_found`` in the document, and their ratio as ``containment``. The
    threshold is inclusive.

    Null texts and texts without words match nothing. Duplicate items count once, and an item
    without an id is reported with a null id. Documents with a null id are dropped, and duplicate
    ids keep the text that sorts last. Other columns are ignored.
    """
    return _find_matches(deduplicate_by_id(docs), benchmark, shingle_words, percent)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the documents that :func:`find_contamination` does not flag, keeping all columns."""
    docs = deduplicate_by_id(docs)
    return _filter_docs_by_pairs(
        docs, _find_matches(docs, benchmark, shingle_words, percent), "left_anti"
    )


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, shingle_words: int, percent: int
) -> DataFrame:
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive and percent from 1 to 100")
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", _normalised_words().alias("words")).filter(
        size("words") > 0
    )
    items = items.withColumn("item", xxhash64("words"))
    with scratch_tables(docs.sparkSession) as materialise:
        shingles = materialise(_build_item_shingles(items, shingle_words))
        sketches = materialise(_build_item_sketches(shingles, percent))
        widths, max_hash = sketches.agg(collect_set("width"), F.max("hash")).first()
        candidates = materialise(
            _find_candidate_pairs(docs, sketches, widths, max_hash)
        )
        shared_counts = _count_shared_shingles(docs, candidates, shingles, widths)
        matches = materialise(
            shared_counts.filter(100 * col("n_found") >= percent * col("n_shingles"))
        )
        matches_with_ids = lookup_join(
            matches, items.select("item", "item_id").distinct(), ["item"]
        )
        containment = (col("n_found") / col("n_shingles")).alias("containment")
        return settled(
            matches_with_ids.select(
                "doc_id", "item_id", "n_shingles", "n_found", containment
            )
        )


def _filter_docs_by_pairs(docs: DataFrame, pairs: DataFrame, how: str) -> DataFrame:
    """Filter documents by the ids in ``pairs``, which usually fit a broadcast and avoid a shuffle."""
    ids = pairs.select("doc_id")
    return docs.join(
        broadcast(ids) if fits_broadcast(ids) else prevent_broadcast(ids), "doc_id", how
    )


def _normalised_words() -> Column:
    return extract_words(lower(text_or_empty()), r"[\p{L}\p{M}\p{N}]+")


def _explode_shingles(df: DataFrame, key: str) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its ``hash``."""
    words, width = col("words"), col("width")
    starts = df.select(
        key, words, width, explode(window_starts(words, width)).alias("start")
    )
    window = F.slice(words, col("start"), width)
    return starts.select(
        key,
        width,
        array_join(window, " ").alias("shingle"),
        xxhash64(window).alias("hash"),
    )


def _build_document_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    width_column = explode(lit(sorted(widths)).cast("array<int>")).alias("width")
    return _explode_shingles(
        docs.select("doc_id", _normalised_words().alias("words"), width_column),
        "doc_id",
    )


def _build_item_shingles(items: DataFrame, shingle_words: int) -> DataFrame:
    """Return the distinct shingles of each distinct item, with their count as ``n_shingles``."""
    items_with_width = items.withColumn(
        "width", least(size("words"), lit(shingle_words))
    )
    shingles = _explode_shingles(items_with_width, "item").distinct()
    return shingles.withColumn(
        "n_shingles", count("*").over(Window.partitionBy("item"))
    )


def _build_item_sketches(shingles: DataFrame, percent: int) -> DataFrame:
    """Build each item's bottom-k sketch; ``needs`` is how many hashes a candidate must match.

    Shingles shared by many items, such as those of a prompt template, are ranked last. Otherwise a
    document containing one of them would join to all of those items.
    """
    size_bound = F.pow(lit(2), length(F.bin(col("n_shingles") - 1))).cast("long")
    max_missing = truncating_divide(size_bound * (100 - percent), 100)
    sketch_size = least(max_missing + _MIN_SKETCH_MATCHES, col("n_shingles"))
    with_item_counts = with_group_aggregates(
        shingles.drop("shingle"), ["hash"], {"items": count("*")}
    )
    rank_window = Window.partitionBy("item").orderBy(
        col("items") > _TEMPLATE_ITEM_THRESHOLD, "hash"
    )
    return (
        with_item_counts.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= sketch_size)
        .select("item", "width", "hash", (sketch_size - max_missing).alias("needs"))
    )


def _find_candidate_pairs(
    docs: DataFrame, sketches: DataFrame, widths: Sequence[int], max_hash: int | None
) -> DataFrame:
    """Return the ``doc_id``, ``item`` pairs whose sketches share enough hashes."""
    probes = _build_document_shingles(docs, widths).filter(col("hash") <= lit(max_hash))
    hits = lookup_join(probes.select("doc_id", "hash"), sketches, ["hash"], "inner")
    hit_counts = hits.groupBy("doc_id", "item", "needs").agg(
        count_distinct("hash").alias("has")
    )
    return hit_counts.filter(col("has") >= col("needs")).select("doc_id", "item")


def _count_shared_shingles(
    docs: DataFrame, candidates: DataFrame, shingles: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """For each candidate pair, count the item's shingles that have an exact match in the document."""
    doc_shingles = _build_document_shingles(
        _filter_docs_by_pairs(docs, candidates, "left_semi"), widths
    )
    benchmark_shingles = shingles.select("shingle").distinct()
    present = lookup_join(
        doc_shingles.select("doc_id", "shingle"),
        benchmark_shingles,
        ["shingle"],
        "inner",
    )
    expected = lookup_join(
        candidates, shingles.drop("width", "hash"), ["item"], "inner"
    )
    matched = expected.join(
        prevent_broadcast(present), ["doc_id", "shingle"], "left_semi"
    )
    return matched.groupBy("doc_id", "item", "n_shingles").agg(
        count("*").alias("n_found")
    )
