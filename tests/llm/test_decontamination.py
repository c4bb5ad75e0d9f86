"""Test the containment search against a brute-force comparison of all document-item pairs."""

from __future__ import annotations

import random
import re

import pytest

from skywake.llm import queries, queries_sql
from skywake.llm.corpus import SCHEMAS
from skywake.llm.decontamination import decontaminate, find_contamination
from tests.comparison import assert_same_rows
from tests.llm import made_up

BENCHMARK_ITEM = "which of these rivers is the longest one that flows into the sea here"


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def brute_force(texts, items, percent: int) -> list[tuple]:
    matches = []
    for item_id, item in set(items):
        width = next((n for n in range(5, 0, -1) if shingles(item, n)), 1)
        item_shingles = shingles(item, width)
        for doc_id, text in enumerate(texts):
            n_shared = len(item_shingles & shingles(text, width))
            if item_shingles and 100 * n_shared >= percent * len(item_shingles):
                matches.append(
                    (
                        doc_id,
                        item_id,
                        len(item_shingles),
                        n_shared,
                        n_shared / len(item_shingles),
                    )
                )
    return matches


def test_sample_data_matches_sql(spark, sample_tables):
    expected = made_up.run_sql(queries_sql.BENCHMARK_LEAKS_SQL, sample_tables)
    assert expected.num_rows > 0
    assert_same_rows(queries.benchmark_leaks(spark, sample_tables), expected)


@pytest.mark.parametrize(
    ("session", "percent"), [("spark", 80), ("tight_spark", 80), ("spark", 35)]
)
def test_edited_items_in_long_documents_match_brute_force(request, session, percent):
    spark = request.getfixturevalue(session)
    rng = random.Random(7)
    prompt = made_up.generate_text(rng, 12)
    questions = [
        made_up.generate_text(rng, n)
        for n in (1, 2, 4, 5, 6, 9, 14, 20, 21, 37, 68, 150)
    ]
    questions += [
        f"{prompt} {made_up.generate_text(rng, n % 5 + 1)}" for n in range(20)
    ]
    items = [
        *enumerate(questions),
        (0, questions[0]),
        (90, questions[7]),
        (None, questions[8]),
    ]
    items += [(91, None), (92, "?!")]

    def make_contaminated_text(question: str) -> str:
        passage = (
            made_up.apply_random_edits(rng, question, rng.randrange(3))
            .upper()
            .replace(" ", ",\n")
        )
        return " ".join(
            [made_up.generate_text(rng, rng.choice([0, 3, 300])), passage, "end"]
        )

    texts = [
        *map(make_contaminated_text, questions * 4),
        *made_up.EDGE_CASE_TEXTS,
        prompt,
        " ".join(questions),
    ]
    texts.append(f"{made_up.generate_text(rng, 20_000)} {questions[6]}")
    benchmark = made_up.table(spark, items, SCHEMAS["benchmark"])
    matches = find_contamination(
        made_up.documents(spark, texts), benchmark, percent=percent
    )
    assert_same_rows(matches, brute_force(texts, items, percent))


def test_threshold_is_inclusive(spark):
    texts = [" ".join(BENCHMARK_ITEM.split()[:n]) for n in (12, 11)]
    benchmark = made_up.table(spark, [(5, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    matches = find_contamination(made_up.documents(spark, texts), benchmark)
    assert_same_rows(matches, [(0, 5, 10, 8, 0.8)])


def test_edge_case_rows(spark):
    benchmark = made_up.table(spark, [(5, BENCHMARK_ITEM)], SCHEMAS["benchmark"])
    docs = made_up.make_edge_case_documents(spark, BENCHMARK_ITEM)
    rows = decontaminate(docs, made_up.with_conflicting_columns(benchmark)).collect()
    assert sorted(row.doc_id for row in rows) == [2, 3]
    assert made_up.preserves_conflicting_columns(rows)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(5, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM], [])]
)
def test_empty_tables(spark, texts, items):
    benchmark = made_up.table(spark, items, SCHEMAS["benchmark"])
    assert decontaminate(made_up.documents(spark, texts), benchmark).count() == len(
        texts
    )
