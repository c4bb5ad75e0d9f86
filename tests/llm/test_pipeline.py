"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from skywake.llm.corpus import read_corpus_table
from skywake.llm.mixing import mix_sources
from skywake.llm.token_shards import TokenShards
from skywake.sources.workspace import materialize_to_parquet
from tests.llm import made_up
from tests.llm.test_token_shards import END_OF_DOCUMENT, encode_texts

NUM_CLEAN_DOCUMENTS = 80


def write_synthetic_corpus(corpus_dir) -> tuple[str, list[str | None]]:
    rng = random.Random(16)
    benchmark_text = made_up.generate_text(rng, 20)
    texts = [
        made_up.generate_text(rng, 150) for _ in range(NUM_CLEAN_DOCUMENTS - 2)
    ] + [None, ""]
    texts += [
        f"{made_up.generate_text(rng, 50)} grumbo grumbo grumbo" for _ in range(12)
    ]
    texts += [texts[0], made_up.apply_random_edits(rng, texts[1], 1)]
    texts.append(f"{made_up.generate_text(rng, 9000)} {benchmark_text}")
    tables = {
        "documents": [
            (n, t, "en", "rare" if n % 8 == 0 else "web") for n, t in enumerate(texts)
        ],
        "labels": [
            (n, 1, int(n >= NUM_CLEAN_DOCUMENTS))
            for n in range(NUM_CLEAN_DOCUMENTS + 9)
        ],
        "benchmark": [(0, benchmark_text)],
    }
    return made_up.write_corpus(corpus_dir, **tables), texts


def test_shards_contain_clean_documents_in_mixed_order(spark, tmp_path):
    corpus_dir, texts = write_synthetic_corpus(tmp_path)
    rows = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()
    clean_df = read_corpus_table(spark, corpus_dir, "documents").filter(
        f"doc_id < {NUM_CLEAN_DOCUMENTS}"
    )
    expected_order = [row.doc_id for row in mix_sources(clean_df).collect()]
    assert [row.doc_id for row in rows] == expected_order != sorted(expected_order)
    assert max(Counter(expected_order).values()) > 1
    shard_rows = (
        TokenShards(spark, rows[0].folder).documents().orderBy("start").collect()
    )
    assert [row.ids for row in shard_rows] == [
        [*ids, END_OF_DOCUMENT]
        for ids in encode_texts(texts[n] for n in expected_order)
    ]


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    corpus_dir, _ = write_synthetic_corpus(tmp_path)
    docs_df = made_up.make_edge_case_documents(spark, "some text").selectExpr(
        "*", "'old' AS shuffle_key"
    )
    id_counts = {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result_df = materialize_to_parquet(stage(spark, docs_df, corpus_dir))
        id_counts[name] = Counter(row.doc_id for row in result_df.collect())
        assert name == "token_ids" or result_df.dtypes == docs_df.dtypes
    assert id_counts["toxicity"] == {1: 3, 2: 1, 3: 1, None: 1}
    assert (
        id_counts["near_duplicates"]
        == id_counts["decontamination"]
        == {1: 1, 2: 1, 3: 1}
    )
    assert set(id_counts["mixing"]) <= {1, 2, 3}
    assert id_counts["token_ids"] == {1: 3, 2: 1, 3: 1}


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(corpus_pipeline.TOKEN_FOLDER_SETTING, str(tmp_path / "tokens"))
    assert corpus_pipeline.run(session, made_up.write_corpus(tmp_path)).count() == 0
    assert TokenShards(spark, str(tmp_path / "tokens")).manifest().isEmpty()
