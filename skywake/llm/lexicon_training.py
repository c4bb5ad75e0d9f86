"""Extends a toxicity lexicon and fits its weights from labelled documents.

Spark computes the document frequency of each word and stem in toxic and clean examples, and selects
those that predict toxicity as candidates. The weights then maximise the likelihood of the labels
under the lexicon's own score. A word that only co-occurs with abusive terms adds no predictive
value, so it receives no weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, crc32, log, when, xxhash64

from skywake.llm.batches import split_batches_by_bytes
from skywake.llm.corpus import deduplicate_by_id
from skywake.llm.folding import folded_words
from skywake.llm.toxicity import (
    ENGLISH_ABUSE_LEXICON,
    STEM_WILDCARD,
    Lexicon,
    TermMatcher,
    density,
)
from skywake.operators.ranking import first_per_group
from skywake.operators.skew import lookup_join
from skywake.sources.workspace import scratch_tables

_PREFIX_LENGTHS = range(4, 9)
_MIN_TOXIC_EXAMPLES = 3
_MIN_WEIGHT = 0.05
_EM_ITERATIONS = 200


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out to evaluate a lexicon."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_ABUSE_LEXICON,
    max_examples: int = 20_000,
    max_terms: int = 2_000,
) -> Lexicon:
    """Fit a lexicon that separates documents labelled ``toxic`` = 1 from those labelled 0.

    Labels that are null or match no document are ignored, and a document with several labels takes
    the maximum. Examples are deduplicated by id, and by identical or near-duplicate text.
    Returns ``seed_lexicon`` unless there are both toxic and clean examples.

    Args:
        docs: The documents. Only ``text`` is used for features.
        labels: Rows of ``doc_id`` and ``toxic``. Exclude those held out for evaluation.
        seed_lexicon: The initial terms, with their prior weights, and the exceptions.
        max_examples: The number of labelled documents to sample, selected by a hash of the id.
        max_terms: The maximum number of candidate terms in addition to those of ``seed_lexicon``.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max("toxic") > 0).alias("toxic"))
    with scratch_tables(docs.sparkSession) as materialize:
        sample = materialize(
            doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts = deduplicate_by_id(docs.select("doc_id", "text"))
        examples = materialize(
            _deduplicate_examples(lookup_join(texts, sample, ["doc_id"], "inner"))
        )
        n_examples, n_toxic = examples.agg(F.count("*"), count_if("toxic")).first()
        if n_toxic in (0, n_examples):
            return seed_lexicon
        candidate_terms = _select_discriminative_terms(
            examples, n_toxic / n_examples, max_terms
        )
        prior_weights = (
            dict.fromkeys(candidate_terms, 0.0) | seed_lexicon.folded_weights()
        )
        stem_exceptions = [
            word
            for word in _find_stem_exceptions(prior_weights)
            if not prior_weights[word + STEM_WILDCARD]
        ]
        matches = _compute_term_densities(
            examples, list(prior_weights), [*seed_lexicon.exceptions, *stem_exceptions]
        ).toArrow()
    weights = _fit_weights_em(
        matches, np.array(list(prior_weights.values())), n_examples, n_toxic
    )
    fitted_weights = {
        t: round(w, 6)
        for t, w in zip(prior_weights, weights.tolist())
        if w >= _MIN_WEIGHT
    }
    return Lexicon(
        fitted_weights,
        [
            *seed_lexicon.exceptions,
            *(
                word
                for word in stem_exceptions
                if word + STEM_WILDCARD in fitted_weights
            ),
        ],
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Normalise the texts, and keep one example per label and MinHash value.

    Otherwise every rare word in a heavily duplicated toxic text would appear to be abusive.
    """

    def normalise_and_hash(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            texts, min_hashes = [], []
            for text in batch["text"].fill_null("").to_pylist():
                words = folded_words(text)
                shingles = (
                    " ".join(words[i : i + 5]) for i in range(max(1, len(words) - 4))
                )
                min_hashes.append(
                    min(xxhash.xxh3_64_digest(s.encode()) for s in shingles)
                )
                texts.append(" ".join(words))
            columns = [batch["doc_id"], batch["toxic"], texts, min_hashes]
            yield pa.record_batch(columns, ["doc_id", "toxic", "text", "family"])

    normalised = examples.mapInArrow(
        normalise_and_hash, "doc_id bigint, toxic boolean, text string, family binary"
    )
    return first_per_group(normalised, ["family", "toxic"], ["doc_id"]).drop("family")


def _select_discriminative_terms(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[str]:
    """Select the words and stems most predictive of toxicity, ranked by likelihood ratio."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts_by_label = {True: Counter(), False: Counter()}
            for text, is_toxic in zip(
                batch["text"].to_pylist(), batch["toxic"].to_pylist()
            ):
                words = set(text.split())
                stems = {
                    w[:n] + STEM_WILDCARD
                    for n in _PREFIX_LENGTHS
                    for w in words
                    if len(w) > n
                }
                counts_by_label[is_toxic].update(words | stems)
            for is_toxic, term_counts in counts_by_label.items():
                if term_counts:
                    columns = [
                        list(term_counts),
                        [is_toxic] * len(term_counts),
                        list(term_counts.values()),
                    ]
                    yield pa.record_batch(columns, ["term", "toxic", "examples"])

    partial_counts = examples.mapInArrow(
        count_terms, "term string, toxic boolean, examples bigint"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum(col("examples") * col("toxic").cast("int")).alias("toxic"),
        F.sum("examples").alias("examples"),
    )
    n_toxic = col("toxic")
    n_clean = col("examples") - col("toxic")
    precision = n_toxic / col("examples")
    log_likelihood_ratio = n_toxic * log(precision / toxic_rate) + when(
        n_clean > 0, n_clean * log((1 - precision) / (1 - toxic_rate))
    ).otherwise(0)
    candidates = totals.filter(
        (n_toxic >= _MIN_TOXIC_EXAMPLES) & (precision >= (1 + toxic_rate) / 2)
    )
    top_terms = (
        candidates.orderBy(log_likelihood_ratio.desc(), "term")
        .select("term", "examples")
        .take(max_terms)
    )
    return _prune_redundant_stems(dict(top_terms))


def _prune_redundant_stems(doc_frequencies: Mapping[str, int]) -> list[str]:
    """Drop each stem (e.g. "path*") that matches no more examples than a longer term it prefixes."""
    redundant_stems = {
        stem
        for term, count in doc_frequencies.items()
        for length in _PREFIX_LENGTHS
        if (stem := term[:length] + STEM_WILDCARD) != term
        and doc_frequencies.get(stem) == count
    }
    return [term for term in doc_frequencies if term not in redundant_stems]


def _find_stem_exceptions(terms: Collection[str]) -> list[str]:
    """Return the stems whose whole-word form is not matched by any other term.

    A learned stem was counted in longer words only, so the word itself becomes an exception.
    """
    matcher = TermMatcher(terms, ())
    words = [
        term.removesuffix(STEM_WILDCARD)
        for term in terms
        if term.endswith(STEM_WILDCARD)
    ]
    return [word for word in words if len(matcher.count([word])) == 1]


def _compute_term_densities(
    examples: DataFrame, terms: Sequence[str], exceptions: Sequence[str]
) -> DataFrame:
    """Compute the density of each term, identified by index, in each example that contains it."""
    term_to_index = {term: index for index, term in enumerate(terms)}

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TermMatcher(terms, exceptions)
        for batch in split_batches_by_bytes(batches):
            matches = []
            for row in batch.to_pylist():
                words = row.pop("text").split()
                for term, n in matcher.count(words).items():
                    matches.append(
                        row
                        | {
                            "term": term_to_index[term],
                            "density": density(n, len(words)),
                        }
                    )
            if matches:
                yield pa.RecordBatch.from_pylist(matches)

    return examples.mapInArrow(
        match_terms, "doc_id bigint, toxic boolean, term bigint, density double"
    )


def _fit_weights_em(
    matches: pa.Table, prior_weights: np.ndarray, n_examples: int, n_toxic: int
) -> np.ndarray:
    """Fit weights by expectation maximisation, attributing each toxic example to its terms.

    A background rate accounts for toxicity that no term explains. Each weight is smoothed towards
    its prior with a pseudo-count of one example.
    """
    matches = matches.sort_by([("doc_id", "ascending"), ("term", "ascending")])
    _, doc_indices = np.unique(matches["doc_id"].to_numpy(), return_inverse=True)
    term_indices = matches["term"].to_numpy()
    densities = matches["density"].to_numpy()
    is_toxic = np.bincount(doc_indices, matches["toxic"].to_numpy()) > 0
    exposure = np.bincount(term_indices, densities, len(prior_weights))
    weights = prior_weights + _MIN_WEIGHT
    background_rate = n_toxic / n_examples
    for _ in range(_EM_ITERATIONS):
        rates = background_rate + np.bincount(
            doc_indices, weights[term_indices] * densities
        )
        posterior_scale = is_toxic / -np.expm1(-rates)
        expected_counts = weights * np.bincount(
            term_indices, posterior_scale[doc_indices] * densities, len(prior_weights)
        )
        unmatched_scale = (n_toxic - is_toxic.sum()) / -math.expm1(-background_rate)
        weights = (expected_counts + prior_weights) / (exposure + 1)
        background_rate = (
            background_rate * (posterior_scale.sum() + unmatched_scale) + 1
        ) / (n_examples + 1)
    return weights
