"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

from __future__ import annotations

import os
import random
from collections.abc import Sequence
from functools import cache
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, raise_error, transform, when

from skywake.llm import line_dedup
from skywake.llm.line_dedup import (
    _find_first_occurrences,
    _explode_lines,
    _build_segments,
    remove_duplicate_lines,
)
from skywake.llm.queries import deduplicated_lines
from tests.llm import made_up

COLUMNS = "text", "n_lines", "n_exact_duplicates", "n_near_duplicates"


def within_edit_distance(a: Sequence, b: Sequence, max_edits: int) -> bool:
    if a == b or max_edits == 0 or abs(len(a) - len(b)) > max_edits:
        return a == b
    prefix_len = len(os.path.commonprefix([a, b]))
    return any(
        within_edit_distance(a[prefix_len + i :], b[prefix_len + j :], max_edits - 1)
        for i, j in ((1, 1), (1, 0), (0, 1))
    )


def within_one_word_edit(a: list[str], b: list[str], min_shared_words: int) -> bool:
    return max(len(a), len(b)) - (a != b) >= min_shared_words and within_edit_distance(
        a, b, 1
    )


def brute_force(
    texts: list[str | None], max_edits: int, min_shared_words: int | None = None
) -> dict[int, tuple]:
    def is_similar(a: str, b: str) -> bool:
        if min_shared_words and within_one_word_edit(
            tokenize(a), tokenize(b), min_shared_words
        ):
            return True
        return within_edit_distance(a, b, max_edits)

    seen = set()
    results = {}
    tokenize = cache(made_up.words)
    for doc_id, text in enumerate(texts):
        retained_lines, labels = [], []
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\v\f\r")
            is_duplicate = stripped and any(
                is_similar(stripped, seen_line) for seen_line in seen
            )
            retained_lines += [] if is_duplicate else [line]
            if stripped:
                labels.append(
                    "exact" if stripped in seen else "near" if is_duplicate else "new"
                )
                seen.add(stripped)
        deduplicated_text = None if text is None else "\n".join(retained_lines)
        results[doc_id] = (
            deduplicated_text,
            len(labels),
            labels.count("exact"),
            labels.count("near"),
        )
    return results


def make_texts_with_typos(lengths: list[int]) -> list[str | None]:
    rng, alphabet = random.Random(5), "abé😀 "

    def add_typos(line: str) -> str:
        for _ in range(rng.randrange(4)):
            position = rng.choice(
                [0, len(line) // 2, len(line), rng.randrange(len(line) + 1)]
            )
            suffix = line[position + rng.randrange(2) :]
            line = line[:position] + rng.choice(["", *alphabet]) + suffix
        return line

    originals = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    texts = ["\n".join(map(add_typos, rng.choices(originals, k=8))) for _ in range(70)]
    return [*texts, *made_up.EDGE_CASE_TEXTS, texts[0]]


def test_edit_distance_one_matches_brute_force(either_spark):
    texts = make_texts_with_typos([1, 2, 3, 4, 7, 8, 30, 31, 575, 576, 1023, 1024])
    result = remove_duplicate_lines(made_up.documents(either_spark, texts))
    assert made_up.index_by_doc_id(result, *COLUMNS) == brute_force(texts, 1)


@pytest.mark.parametrize("edits", [0, 2, 3])
def test_other_edit_distances_match_brute_force(spark, edits):
    texts = make_texts_with_typos([2, 5, 8, 8, 12, 12, 16])
    result = remove_duplicate_lines(made_up.documents(spark, texts), edits)
    assert made_up.index_by_doc_id(result, *COLUMNS) == brute_force(texts, edits)


def make_texts_with_word_edits(lengths: list[int]) -> list[str]:
    # The lines, word edits and irregular whitespace are synthetic test data.
    rng = random.Random(7)

    def add_word_edits(line: str) -> str:
        line = made_up.apply_random_edits(rng, line, rng.randrange(3))
        return line.replace(" ", rng.choice([" ", " ", " \t"]))

    originals = [
        made_up.generate_text(rng, n, vocab_size)
        for n in lengths
        for vocab_size in (2, 5000)
    ]
    return [
        "\n".join(map(add_word_edits, rng.choices(originals, k=8))) for _ in range(50)
    ]


def test_removes_corpus_lines_that_differ_by_one_word(spark, tmp_path):
    # These sentences are synthetic test data.
    line = "the ferry leaves at noon or when the tide turns"
    texts = [
        line,
        line.replace(" or ", " as "),
        f"{line} again",
        line.removeprefix("the "),
        line.replace("noon or", "or noon"),
        "the ferry leaves at noon",
        "the ferry leaves at dusk",
    ]
    corpus_dir = made_up.write_corpus(tmp_path, documents=enumerate(texts))
    actual = made_up.index_by_doc_id(deduplicated_lines(spark, corpus_dir), "text")
    assert actual == dict(enumerate([line, "", "", "", *texts[4:]]))


def test_one_word_edit_matches_brute_force(either_spark):
    # Synthetic templated lines: more share one variant than fit in a task under the tight limits.
    templated_lines = [
        f"your parcel {n**5} has left our depot and is on its way" for n in range(100)
    ]
    texts = [
        *make_texts_with_word_edits([1, 8, 9, 10, 11, 30, 575, 576]),
        *templated_lines,
        *make_texts_with_typos([4, 60]),
    ]
    result = remove_duplicate_lines(
        made_up.documents(either_spark, texts), shared_words=9
    )
    assert made_up.index_by_doc_id(result, *COLUMNS) == brute_force(texts, 1, 9)


@pytest.mark.parametrize("edits", [0, 2])
def test_one_word_edit_with_other_edit_distances_matches_brute_force(spark, edits):
    texts = make_texts_with_word_edits([1, 2, 3, 5])
    result = remove_duplicate_lines(
        made_up.documents(spark, texts), edits, shared_words=1
    )
    assert made_up.index_by_doc_id(result, *COLUMNS) == brute_force(texts, edits, 1)


def test_typical_lines_are_hashed_without_an_interpreted_lambda(spark, monkeypatch):
    docs = made_up.documents(spark, make_texts_with_word_edits([3, 12, 200]))
    original_transform = transform
    raise_if_evaluated = isnull(raise_error("a lambda was interpreted"))
    monkeypatch.setattr(
        F,
        "transform",
        lambda col, f: original_transform(when(raise_if_evaluated, col), f),
    )
    assert (
        min(len(row.frames) for row in _find_first_occurrences(docs, 9).collect()) == 4
    )


@pytest.mark.parametrize("shared_words", [None, 1, 9])
def test_frame_hashes_map_one_to_one_to_segment_frames(tight_spark, shared_words):
    lengths = [1, 2, 8, 9, 10, 575, 576, 1024, 1599, 1600]
    docs = made_up.documents(
        tight_spark,
        [*make_texts_with_word_edits(lengths), *make_texts_with_typos(lengths)],
    )
    lines = _find_first_occurrences(docs, shared_words).join(
        _explode_lines(docs), ["doc_id", "line_no"]
    )
    rows = lines.select(
        "frames", _build_segments(F.col("line"), shared_words)["frame"]
    ).collect()
    pairs = {pair for row in rows for pair in zip(*row, strict=True)}
    assert [len(set(values)) for values in zip(*pairs)] == [len(pairs)] * 2


def test_skips_frame_hashing_for_long_lines_with_unique_prefix_and_suffix(
    spark, monkeypatch
):
    rng = random.Random(8)
    original_frame_hashes = line_dedup._frame_hashes
    unrelated_lines = [
        f"{made_up.generate_text(rng, n)} LONE {made_up.generate_text(rng, n)}"
        for n in (8, 30, 400)
    ]
    line = made_up.generate_text(rng, 40)
    texts = [*unrelated_lines, line, f"{line} again", f"é{line}", unrelated_lines[0]]

    def guarded_frame_hashes(text, longer, in_words):
        hashes = original_frame_hashes(text, longer, in_words)
        return when(text.contains("LONE"), raise_error("framed in vain")).otherwise(
            hashes
        )

    monkeypatch.setattr(line_dedup, "_frame_hashes", guarded_frame_hashes)
    result = remove_duplicate_lines(made_up.documents(spark, texts), shared_words=9)
    assert made_up.index_by_doc_id(result, *COLUMNS) == brute_force(texts, 1, 9)


def test_detects_edits_at_prefix_suffix_boundary(spark):
    # Synthetic line pairs that differ only in the middle, by a typo, a word or whitespace.
    infixes = [
        " ",
        "\t",
        "    ",
        " \f\r ",
        " ab ",
        " a b ",
        " a\vb ",
        " a  b ",
        " xyz ",
        "é",
        "",
    ]
    rng, texts = random.Random(9), []
    word_counts = [line_dedup._END_WORDS + delta for delta in (-1, 0, 1)]
    for prefix_len, suffix_len, infix_pair in product(
        word_counts, word_counts, permutations(infixes, 2)
    ):
        prefix, suffix = made_up.generate_text(rng, prefix_len), made_up.generate_text(
            rng, suffix_len
        )
        texts.append("\n".join(prefix + infix + suffix for infix in infix_pair))
    result = remove_duplicate_lines(made_up.documents(spark, texts), shared_words=9)
    expected = {
        doc_id: brute_force([text], 1, 9)[0] for doc_id, text in enumerate(texts)
    }
    assert made_up.index_by_doc_id(result, *COLUMNS) == expected


def test_very_long_lines_are_compared_without_truncation(spark):
    line = made_up.generate_text(random.Random(6), 50_000)
    texts = [line, f"{line[:-9]}é{line[-8:]}", f"é{line[1:-1]}é"]
    result = remove_duplicate_lines(made_up.documents(spark, texts))
    assert made_up.index_by_doc_id(result, "n_near_duplicates") == {0: 0, 1: 1, 2: 0}


def test_long_runs_of_one_character(spark):
    half = "═" * 40_000
    texts = [half * 2, f"{half}═{half}", f"{half}╪{half}", f"{half}╫╫╫{half}"]
    result = remove_duplicate_lines(made_up.documents(spark, texts))
    assert made_up.index_by_doc_id(result, "n_near_duplicates") == {
        0: 0,
        1: 1,
        2: 1,
        3: 0,
    }


def test_edge_case_rows(spark):
    docs = made_up.make_edge_case_documents(
        spark, "Page 1\n\nPage 2\nPage 1 "
    ).selectExpr("*", "0 n_lines")
    result = remove_duplicate_lines(docs)
    expected = {1: ("Page 1\n", 3, 1, 1), 2: (None, 0, 0, 0), 3: ("", 0, 0, 0)}
    assert made_up.index_by_doc_id(result, *COLUMNS) == expected
    assert made_up.preserves_conflicting_columns(result.collect())


def test_empty_table(spark):
    assert remove_duplicate_lines(made_up.documents(spark, [])).count() == 0
