"""Test source mixing: Poisson quantiles, source proportions and independence from partitioning."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from skywake.llm.mixing import (
    MIX_SORT_COLUMNS,
    mix_sources,
    poisson_quantiles,
    compute_sampling_rates,
    with_shuffle_keys,
)
from tests.comparison import assert_same_rows
from tests.llm import made_up

SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS = {"web": 2, "books": 5, None: 3, "absent": 4}


def imbalanced_documents(spark):
    doc_specs = (
        [("web", 9)] * 9000
        + [("books", 49)] * 400
        + [(None, 9)] * 500
        + [("spam", 9)] * 500
    )
    return made_up.table(
        spark,
        [
            (doc_id, "x" * size, source)
            for doc_id, (source, size) in enumerate(doc_specs)
        ],
        SCHEMA,
    )


@pytest.mark.parametrize("mean", [1e-9, 0.3, 1, 7.5, 60])
def test_quantiles_match_sequential_search(mean):
    def find_quantile(uniform: float) -> int:
        count, pmf = 0, math.exp(-mean)
        while (uniform := uniform - pmf) >= 0:
            count += 1
            pmf *= mean / count
        return count

    draws = np.random.default_rng(1).random(2000)
    assert poisson_quantiles(draws, mean).tolist() == list(map(find_quantile, draws))


@pytest.mark.parametrize("mean", [0, 900, 3e7])
def test_mean_and_variance_are_correct_when_pmf_would_underflow(mean):
    counts = poisson_quantiles((np.arange(100_000) + 0.5) / 100_000, mean)
    assert (counts.mean(), counts.var()) == pytest.approx((mean, mean), rel=1e-3)


def test_sampling_rates_match_hand_computed_values(spark):
    expected = [
        ("web", 90_000, 0.2, 0.2 * 240 / 90),
        ("books", 20_000, 0.5, 6.0),
        (None, 5_000, 0.3, 14.4),
        ("spam", 5_000, 0.0, 0.0),
    ]
    assert_same_rows(
        compute_sampling_rates(imbalanced_documents(spark), WEIGHTS, scale=2), expected
    )
    proportional_rates = compute_sampling_rates(
        imbalanced_documents(spark), exponent=1
    ).collect()
    assert [row.rate for row in proportional_rates] == pytest.approx([1] * 4)


def test_mix_matches_target_weights_and_is_shuffled(spark):
    rows = mix_sources(imbalanced_documents(spark), WEIGHTS, scale=2).collect()
    for subset in (rows, rows[: len(rows) // 4]):
        source_sizes = Counter()
        for row in subset:
            source_sizes[row.source] += len(row.text) + 1
        proportions = {
            source: size / source_sizes.total() for source, size in source_sizes.items()
        }
        assert proportions == pytest.approx(
            {"web": 0.2, "books": 0.5, None: 0.3}, abs=0.03
        )
    assert sum(len(row.text) + 1 for row in rows) == pytest.approx(240_000, rel=0.04)
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    copy_counts = Counter(row.doc_id for row in rows)
    expected_keys = [
        (doc_id, copy_no) for doc_id, n in copy_counts.items() for copy_no in range(n)
    ]
    assert sorted((row.doc_id, row.copy_no) for row in rows) == sorted(expected_keys)


def test_mix_is_deterministic_per_seed_and_order_is_recoverable(spark, tight_spark):
    mix = mix_sources(imbalanced_documents(spark)).select(
        "doc_id", "text", "copy_no", "shuffle_key"
    )
    rows = mix.collect()
    assert (
        mix_sources(imbalanced_documents(tight_spark).repartition(5))
        .select(*mix.columns)
        .collect()
        == rows
    )
    assert (
        mix_sources(imbalanced_documents(spark), seed=1).select(*mix.columns).collect()
        != rows
    )
    assert (
        with_shuffle_keys(mix.select("doc_id", "text"))
        .orderBy(*MIX_SORT_COLUMNS)
        .collect()
        == rows
    )


def test_single_document_can_be_upsampled_to_half_the_mix(spark):
    docs = made_up.table(spark, [(0, "x" * 19_998, "long"), (1, None, "tiny")], SCHEMA)
    copy_numbers = [
        row.copy_no
        for row in mix_sources(docs, exponent=0).filter("doc_id = 1").collect()
    ]
    assert sorted(copy_numbers) == list(range(len(copy_numbers)))
    assert len(copy_numbers) == pytest.approx(10_000, abs=400)


def test_edge_case_rows(spark):
    docs = made_up.make_edge_case_documents(spark, "text").selectExpr(
        "*", "'old' AS copy_no"
    )
    rows = mix_sources(docs, scale=30).collect()
    assert {(row.doc_id, row.text) for row in rows} == {(1, "text"), (2, None), (3, "")}
    assert len({(row.doc_id, row.copy_no) for row in rows}) == len(rows)
    assert made_up.preserves_conflicting_columns(rows)


def test_empty_input_and_unmatched_or_negative_weights(spark):
    assert mix_sources(made_up.table(spark, [], SCHEMA)).count() == 0
    assert mix_sources(imbalanced_documents(spark), {"absent": 1}).count() == 0
    with pytest.raises(ValueError, match="negative"):
        mix_sources(imbalanced_documents(spark), {"web": -1})
