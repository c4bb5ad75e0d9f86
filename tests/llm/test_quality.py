"""Test quality counts against reference SQL, and each rule on synthetic text that violates it."""

from __future__ import annotations

import random

import pytest

from skywake.llm import queries, queries_sql
from skywake.llm.corpus import read_corpus_table
from skywake.llm.quality import QualityRule, apply_quality_rules
from tests.comparison import assert_same_rows
from tests.llm import made_up

CLEAN_TEXT = (
    "The river is wide at this point, and a ferry takes people to the other bank."
)


def assert_counts_match_sql(spark, corpus_dir):
    expected = made_up.run_sql(queries_sql.QUALITY_COUNTS_SQL, corpus_dir)
    actual = (
        queries.quality_verdicts(spark, corpus_dir)
        .toArrow()
        .select(expected.column_names)
    )
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def test_counts_match_sql_on_sample_data(spark, sample_tables):
    assert_counts_match_sql(spark, sample_tables)


def test_counts_match_sql_on_edge_case_and_long_texts(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        "x " * 6,
        "a\n \na\n \na \n",
        "#a *$%&|<> b",
        "ab " * 100_000,
    ]
    texts += [made_up.generate_text(rng, rng.randrange(80), 3) for _ in range(60)]
    texts += [made_up.generate_text(rng, 60_000, 12)]
    assert_counts_match_sql(
        spark, made_up.write_corpus(tmp_path, documents=enumerate(texts))
    )


def test_each_violation_is_reported_in_failed_rules(spark):
    cases = {
        "": CLEAN_TEXT,
        "too_short": "Only these few words.",
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "word_length": " ".join(letter * 20 for letter in "abcdefghijk"),
        "symbols": f"{CLEAN_TEXT} ##",
        "few_stop_words": made_up.generate_text(random.Random(2), 50),
        "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
        "capitals": CLEAN_TEXT.upper(),
        "repeated_lines": f"{CLEAN_TEXT}\nok\nok\nok\nok",
        "bullet_lines": "\n".join(f"- the item {n}" for n in range(100, 105)),
        "ellipsis_lines": f"{CLEAN_TEXT}\nRead more…",
    }
    result_df = apply_quality_rules(made_up.documents(spark, cases.values()))
    actual = made_up.index_by_doc_id(result_df, "failed_rules", "kept")
    assert [actual[n] for n in range(len(cases))] == [
        (name.split(), not name) for name in cases
    ]


def test_ratio_threshold_is_inclusive(spark):
    filler = made_up.generate_text(random.Random(3), 40).split()
    texts = [" ".join(["a b c d e", *filler[:n], "a b c d e"]) for n in (40, 39)]
    rule = QualityRule("repeats", "n_repeat_words", "n_words", most=0.2)
    result_df = apply_quality_rules(made_up.documents(spark, texts), [rule])
    assert made_up.index_by_doc_id(result_df, "n_repeat_words", "kept") == {
        0: (10, True),
        1: (10, False),
    }


def test_quality_verdicts_match_labels(spark, sample_tables):
    labels_df = read_corpus_table(spark, sample_tables, "labels")
    rows = (
        queries.quality_verdicts(spark, sample_tables)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert not any(row.kept for row in rows if row.base_failed or row.quality == 0)
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)


def test_rules_run_in_single_pass_without_shuffle_or_udf(spark, sample_tables):
    plan = made_up.get_executed_plan(
        apply_quality_rules(read_corpus_table(spark, sample_tables, "documents"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Generate"))
    assert plan.count("array_distinct(transform(") == 1


def test_preserves_rows_and_overwrites_existing_output_columns(spark):
    docs_df = made_up.make_edge_case_documents(spark, CLEAN_TEXT).selectExpr(
        "*", "'old' AS kept"
    )
    rows = apply_quality_rules(docs_df).collect()
    assert sorted(row.kept for row in rows) == [False] * 3 + [True] * 3
    assert made_up.preserves_conflicting_columns(rows)
    assert apply_quality_rules(docs_df.limit(0)).count() == 0


def test_rule_rejects_unknown_count_column():
    with pytest.raises(ValueError, match="n_vowels"):
        QualityRule("vowels", "n_vowels", "n_words", least=1)
