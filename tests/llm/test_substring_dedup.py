"""Test substring deduplication against reference SQL and brute-force sliding-window counts."""

from __future__ import annotations

import random
from collections import Counter
from itertools import groupby

import pytest

from skywake.llm import queries, queries_sql
from skywake.llm.substring_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows
from tests.llm import made_up


def brute_force(texts: list[str | None], width: int) -> dict[int, tuple]:
    words_by_doc = [made_up.words(text) for text in texts]
    windows_by_doc = [
        [tuple(w[i : i + width]) for i in range(len(w) - width + 1)]
        for w in words_by_doc
    ]
    counts = Counter(window for windows in windows_by_doc for window in windows)
    results = {}
    for doc_id, (words, windows) in enumerate(zip(words_by_doc, windows_by_doc)):
        removed_indices = {
            i + n
            for i, window in enumerate(windows)
            if counts[window] > 1
            for n in range(width)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(
                range(len(words)), removed_indices.__contains__
            )
            if is_removed
        ]
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results[doc_id] = (
            remaining_words,
            len(words),
            len(removed_indices),
            [(span[0], span[-1] + 1) for span in spans],
        )
    return results


def test_matches_sql_on_sample_data(spark, sample_tables):
    expected = made_up.run_sql(
        queries_sql.WORDS_OUTSIDE_REPEATED_WINDOWS_SQL, sample_tables
    )
    actual = (
        queries.deduplicated_passages(spark, sample_tables).drop("removed").toArrow()
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(("width", "vocabulary"), [(1, 9000), (4, 12), (35, 50_000)])
def test_matches_brute_force_on_synthetic_texts(either_spark, width, vocabulary):
    rng = random.Random(8)
    shared_passages = [
        made_up.generate_text(rng, n, vocabulary) for n in (34, 35, 36, 90)
    ]

    def generate_document() -> str:
        parts = [
            made_up.generate_text(rng, rng.randrange(40), vocabulary) for _ in range(2)
        ]
        parts += rng.sample(shared_passages, rng.randrange(3))
        return rng.choice([" ", "\n", "\t\r\n"]).join(rng.sample(parts, len(parts)))

    texts = [generate_document() for _ in range(120)] + [
        *made_up.EDGE_CASE_TEXTS,
        "é " * 36,
        "ü " * 35,
    ]
    result_df = remove_repeated_passages(made_up.documents(either_spark, texts), width)
    actual = made_up.index_by_doc_id(
        result_df, "text", "n_words", "n_removed", "removed"
    )
    actual = {
        doc_id: (made_up.words(row[0]), *row[1:]) for doc_id, row in actual.items()
    }
    assert actual == brute_force(texts, width)


def test_detects_duplicate_passage_at_end_of_long_text(spark):
    rng = random.Random(9)
    passage = made_up.generate_text(rng, 40)
    texts = [f"{made_up.generate_text(rng, 900_000)} {passage}", f"{passage} more"]
    result_df = remove_repeated_passages(made_up.documents(spark, texts))
    assert made_up.index_by_doc_id(result_df, "removed") == {
        0: [(900_000, 900_040)],
        1: [(0, 40)],
    }


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    docs_df = made_up.make_edge_case_documents(
        spark, "é\ta b c\n\nd\n e a b c f"
    ).selectExpr("*", "0 removed")
    result_df = remove_repeated_passages(docs_df, 3)
    expected = {1: ("é\td\n e f", 10, 6), 2: (None, 0, 0), 3: ("", 0, 0)}
    assert (
        made_up.index_by_doc_id(result_df, "text", "n_words", "n_removed") == expected
    )
    assert made_up.preserves_conflicting_columns(result_df.collect())


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_table_and_null_text(spark, texts):
    assert len(
        remove_repeated_passages(made_up.documents(spark, texts)).collect()
    ) == len(texts)
