"""Toxicity tests: text normalization, lexicon matching and training. All insults are test data."""

from __future__ import annotations

import math
import os
import random
import zlib

import pytest

from skywake.llm import queries
from skywake.llm.corpus import SCHEMAS, read_corpus_table
from skywake.llm.folding import folded_words
from skywake.llm.lexicon_training import fit_lexicon
from skywake.llm.toxicity import (
    ENGLISH_ABUSE_LEXICON,
    Lexicon,
    drop_toxic,
    score_toxicity,
)
from tests.llm import made_up


def make_labelled_texts() -> list[tuple[str, int]]:
    """Return labelled texts, every fourth with synthetic insults, plus near-duplicates of the first."""
    rng, rows = random.Random(14), []
    for i in range(400):
        insults = [f"grumb{rng.choice(['o', 'as', 'en', 'urk'])}" for _ in range(3)]
        is_toxic = i % 4 == 0
        rows.append(
            (
                " ".join([made_up.generate_text(rng, 60, 300), *insults * is_toxic]),
                int(is_toxic),
            )
        )
    return rows + [(f"{rows[0][0]} harbour {n}", 1) for n in range(40)]


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT",
        "1d10t",
        "id!ot!",
        "іdіоt",
        "ＩＤＩＯＴ",
        "𝐢𝐝𝐢𝐨𝐭",
        "id\u200biot",
        "@ldiot",
    ],
)
def test_normalizes_obfuscated_spellings(disguise):
    assert folded_words(f"you {disguise}.") == folded_words("you idiot")


def test_normalization_preserves_numbers_and_accents():
    assert folded_words("455 a$$, año 10!") == ["455", "ass", "año", "10"]


def test_scores_match_hand_computed_values(spark):
    lexicon = Lexicon(
        {"trash": 1, "fool*": 0.5, "shut up": 2}, ["trash can", "foolproof"]
    )
    densities = {
        "Trash trash": 2 * 100 / 102,
        "TR4SH, you f00lish one": 1.5 * 100 / 104,
        "shut\nup": 2 * 100 / 102,
        "the trash can is foolproof": 0,
        "trash the trash-can": 100 / 104,
        "trashy shut upstairs tomfoolery": 0,
        "word " * 199_899 + "trash": 100 / 200_000,
        "": 0,
        None: 0,
    }
    scores = made_up.index_by_doc_id(
        score_toxicity(made_up.documents(spark, densities), lexicon), "score"
    )
    assert scores == pytest.approx(
        {n: 1 - math.exp(-d) for n, d in enumerate(densities.values())}
    )


def test_training_learns_toxic_stem_and_ignores_cooccurring_words(spark):
    rows = make_labelled_texts()
    labels_df = made_up.table(
        spark, [(n, 1, label) for n, (_, label) in enumerate(rows)], SCHEMAS["labels"]
    )
    lexicon = fit_lexicon(
        made_up.documents(spark, [text for text, _ in rows]), labels_df
    )
    eval_texts = [
        "a grumbix and a grumbette",
        "a grumpy grumb harbour",
        "an idiot and a moron",
    ]
    non_toxic_df = drop_toxic(made_up.documents(spark, eval_texts), lexicon)
    assert [row.doc_id for row in non_toxic_df.collect()] == [1]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(flip_labels: bool) -> dict:
        rows = list(enumerate(make_labelled_texts()))
        is_held_out = [zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in rows]
        corpus_dir = made_up.write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[(n, text) for n, (text, _) in rows],
            labels=[
                (n, 1, label ^ (flip_labels and is_held_out[n]))
                for n, (_, label) in rows
            ],
        )
        scores = made_up.index_by_doc_id(
            queries.toxicity_scores(spark, corpus_dir), "held_out", "score"
        )
        assert [scores[n][0] for n, _ in rows] == is_held_out
        return scores

    assert compute_scores(flip_labels=True) == compute_scores(flip_labels=False)


def test_precision_and_recall_on_held_out_samples(spark):
    corpus_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).filter("held_out")
    rows = scored_df.join(
        read_corpus_table(spark, corpus_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.9 * sum(row.toxic for row in rows)
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)


def test_handles_edge_case_rows(spark):
    docs_df = made_up.make_edge_case_documents(spark, "stupid idiot").selectExpr(
        "*", "'old' AS score"
    )
    labels = [(1, 1, 1), (1, 1, 0), (2, None, None), (3, 1, 0), (None, 1, 1), (9, 1, 1)]
    lexicon = fit_lexicon(docs_df, made_up.table(spark, labels, SCHEMAS["labels"]))
    assert sorted(
        row.score > 0.5 for row in score_toxicity(docs_df, lexicon).collect()
    ) == [
        *[False] * 3,
        *[True] * 3,
    ]
    rows = drop_toxic(docs_df, lexicon).collect()
    assert sorted((row.doc_id, row.score) for row in rows) == [
        (1, "old"),
        (2, "old"),
        (3, "old"),
    ]
    assert made_up.preserves_conflicting_columns(rows)


def test_handles_empty_input_and_empty_lexicon(spark):
    docs_df = made_up.documents(spark, [])
    labels_df = made_up.table(spark, [], SCHEMAS["labels"])
    assert fit_lexicon(docs_df, labels_df) is ENGLISH_ABUSE_LEXICON
    assert score_toxicity(docs_df).collect() == []
    assert (
        score_toxicity(made_up.documents(spark, ["idiot"]), Lexicon({})).first().score
        == 0
    )
