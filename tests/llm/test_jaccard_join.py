"""Test the similarity join against an all-pairs comparison, and check signature recall."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest

from skywake.llm import queries
from skywake.llm.jaccard_join import deduplicate_by_similarity, find_similarity_groups
from skywake.llm.partenum import JaccardSimilarity
from tests.llm import made_up


def shingles(text: str | None, width: int) -> frozenset:
    words = made_up.words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, bool(words)))
    return frozenset(tuple(words[i : i + width]) for i in starts)


def meets_jaccard_threshold(a: frozenset, b: frozenset, percent: int) -> bool:
    if not a or 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    n_shared = len(a & b)
    return 100 * n_shared >= percent * (len(a) + len(b) - n_shared)


def brute_force(
    texts: dict[int, str | None], similarity: JaccardSimilarity
) -> dict[int, tuple]:
    shingle_sets = {
        doc_id: shingles(text, similarity.shingle_words)
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if groups[a] is not groups[b] and meets_jaccard_threshold(
            shingle_sets[a], shingle_sets[b], similarity.percent
        ):
            groups[a] |= groups[b]
            groups.update(dict.fromkeys(groups[b], groups[a]))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }


def make_near_duplicate_chains() -> list[str | None]:
    """Generate transitive chains of near-duplicates, plus texts that share only boilerplate."""
    rng = random.Random(10)
    texts = [
        *made_up.EDGE_CASE_TEXTS,
        *made_up.EDGE_CASE_TEXTS,
        "One",
        "one two",
        "ONE  TWO",
        "Él",
        "él",
    ]
    for length, n_copies in ((6, 15), (25, 30), (70, 70), (130, 50), (3000, 6)):
        variants = [made_up.generate_text(rng, length)]
        for _ in range(n_copies):
            n_edits = rng.randrange(3 + length // 40)
            variants.append(
                made_up.apply_random_edits(rng, rng.choice(variants), n_edits)
            )
        texts += variants[1:]
    boilerplate = made_up.generate_text(rng, 60)
    texts += [
        f"{boilerplate} {made_up.generate_text(rng, rng.randrange(1, 20))}"
        for _ in range(50)
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("percent", [30, 80, 90, 99])
def test_sets_at_threshold_always_share_a_signature(percent):
    rng, texts = random.Random(percent), []
    for union_size in [*range(2, 260)] * 6 + [1000, 5000]:
        words = [f"w{n}" for n in rng.sample(range(10**9), union_size)]
        n_unshared = union_size * (100 - percent) // 100
        offset = rng.choice([0, n_unshared // 2, n_unshared])
        texts += [
            " ".join(words[offset:]),
            " ".join(words[: union_size - n_unshared + offset]),
        ] * (n_unshared > 0)
    signatures = [set() for _ in texts]
    for row_index, signature, _ in zip(
        *JaccardSimilarity(1, percent).signatures(pa.array(texts))
    ):
        signatures[row_index].add(signature)
    assert all(a & b for a, b in zip(signatures[::2], signatures[1::2]))


def test_unrelated_texts_share_no_signature():
    rng = random.Random(11)
    texts = pa.array(
        [made_up.generate_text(rng, rng.randrange(40, 300)) for _ in range(1000)]
    )
    signatures = JaccardSimilarity(5, 80).signatures(texts).values
    assert len(set(signatures.tolist())) == len(signatures)


def test_sample_data_matches_brute_force(spark, sample_tables):
    result = queries.similarity_components(spark, sample_tables)
    expected = brute_force(
        made_up.read_sample_texts(sample_tables), JaccardSimilarity(3, 90)
    )
    assert made_up.index_by_doc_id(result, "n_shingles", "component_id") == expected


@pytest.mark.parametrize(
    ("session", "similarity", "block_sets"),
    [
        ("spark", JaccardSimilarity(3, 90), 4),
        ("tight_spark", JaccardSimilarity(5, 80), 7),
    ],
)
def test_groups_across_many_blocks_match_brute_force(
    request, session, similarity, block_sets
):
    texts = make_near_duplicate_chains()
    docs = made_up.documents(request.getfixturevalue(session), texts)
    members, edges = find_similarity_groups(
        docs, similarity, block_sets, count_links=True
    )
    expected = brute_force(dict(enumerate(texts)), similarity)
    assert made_up.index_by_doc_id(members, "n_shingles", "component_id") == expected
    shingle_sets = [shingles(text, similarity.shingle_words) for text in texts]
    degrees = [
        sum(meets_jaccard_threshold(a, b, similarity.percent) for b in shingle_sets)
        - bool(a)
        for a in shingle_sets
    ]
    assert made_up.index_by_doc_id(members, "n_links") == dict(enumerate(degrees))
    for edge in edges.collect():
        a, b = shingle_sets[edge.a], shingle_sets[edge.b]
        assert edge.a < edge.b and meets_jaccard_threshold(a, b, similarity.percent)
        assert (edge.n_shared, edge.n_union) == (len(a & b), len(a | b))


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = [f"w{n}" for n in range(100_000)]
    texts = [" ".join(words[:n]) for n in (100_000, 90_000, 80_999)]
    members = find_similarity_groups(
        made_up.documents(spark, texts), JaccardSimilarity(1, 90)
    ).members
    assert made_up.index_by_doc_id(members, "component_id") == {0: 0, 1: 0, 2: 2}


def test_edge_case_rows(spark):
    docs = made_up.make_edge_case_documents(spark, "the same few words")
    duplicates = docs.withColumn("doc_id", docs.doc_id + 10)
    rows = deduplicate_by_similarity(docs.union(duplicates)).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3, 12, 13]
    assert made_up.preserves_conflicting_columns(rows)


def test_empty_table(spark):
    assert [
        df.count() for df in find_similarity_groups(made_up.documents(spark, []))
    ] == [0, 0]
