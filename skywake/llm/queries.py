"""Queries that run each operator on a full corpus table with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    transform,
)

from skywake.llm import pii, quality
from skywake.llm.corpus import read_corpus_table, read_documents
from skywake.llm.decontamination import find_contamination
from skywake.llm.expressions import text_or_empty, extract_words
from skywake.llm.jaccard_join import find_similarity_groups
from skywake.llm.lexicon_training import fit_lexicon, is_held_out
from skywake.llm.line_dedup import remove_duplicate_lines
from skywake.llm.mixing import mix_sources
from skywake.llm.partenum import JaccardSimilarity
from skywake.llm.substring_dedup import remove_repeated_passages
from skywake.llm.token_shards import write_token_shards
from skywake.llm.toxicity import TOXICITY_THRESHOLD, score_toxicity
from skywake.sources.workspace import new_run_folder

END_OF_DOCUMENT_ID = 2


def read_training_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the labels, excluding held-out documents."""
    return read_corpus_table(spark, corpus_dir, "labels").filter(~is_held_out())


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts, whether it fails a base rule, and whether all rules pass."""
    base_rule_names = lit([rule.name for rule in quality.BASE_RULES])
    return quality.apply_quality_rules(read_documents(spark, sf_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", base_rule_names).alias("base_failed"),
        "kept",
        "failed_rules",
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that differ from an earlier line by at most one character or one word.

    A one-word difference counts as a duplicate only if nine other words match.
    """
    docs = read_documents(spark, sf_dir).select("doc_id", "text")
    return remove_duplicate_lines(docs, shared_words=9)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find document and benchmark item pairs that share at least 80% of the item's 5-grams."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return find_contamination(read_documents(spark, sf_dir), benchmark)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_documents(spark, sf_dir))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a lexicon fitted on the training labels."""
    docs = read_documents(spark, sf_dir)
    return score_toxicity(
        docs, fit_lexicon(docs, read_training_labels(spark, sf_dir))
    ).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_matches",
    )


def token_checksums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, ordered by id, and read back their checksums."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return write_token_shards(
        docs, new_run_folder(spark, "tokens"), END_OF_DOCUMENT_ID
    ).checksums()


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and return each document's counts, digest and spans."""
    cleaned = remove_repeated_passages(read_documents(spark, sf_dir), window_words=35)
    digest = sha2(array_join(extract_words(text_or_empty()), " "), 256)
    return cleaned.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256"), "removed"
    )


def similarity_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component at 90% Jaccard similarity of 3-word shingles."""
    return find_similarity_groups(
        read_documents(spark, sf_dir), JaccardSimilarity(3, 90)
    ).members


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""
    base_kinds = [detector.kind for detector in pii.BASE_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return pii.detect_pii(read_documents(spark, sf_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        col("spans.score").alias("scores"),
    )
