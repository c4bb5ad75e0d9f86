"""Tests for token shards: wavelet matrix queries against plain arrays, and tokenizer round trips."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skywake.llm import queries, tokenizing
from skywake.llm.token_shards import write_token_shards
from skywake.llm.tokenizing import TextEncoder, default_tokenizer_path
from skywake.llm.wavelet import ShardReader, write_shard
from tests.comparison import assert_same_rows
from tests.llm import made_up

END_OF_DOCUMENT = queries.END_OF_DOCUMENT_ID


def encode_texts(texts, tokenizer_path: str | None = None) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path or default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def serialize_shard(ids, block_bits: int) -> bytes:
    buffer = io.BytesIO()
    write_shard(
        buffer,
        np.array(ids, np.uint32),
        np.array([-7]),
        np.array([0, len(ids)]),
        block_bits,
    )
    return buffer.getvalue()


class CountingFile(io.BytesIO):
    bytes_read = 0

    def read(self, size=-1):
        self.bytes_read += size
        return super().read(size)


@settings(deadline=None, max_examples=80)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 70_000), min_size=1, max_size=200),
    st.sampled_from([8, 24, 1024]),
    st.integers(0, 200),
    st.integers(0, 200),
)
def test_access_rank_and_select_match_plain_array(ids, block_bits, start, end):
    shard = ShardReader(io.BytesIO(serialize_shard(ids, block_bits)))
    assert shard.decode().tolist() == ids
    assert shard.access(np.arange(len(ids))[::-1]).tolist() == ids[::-1]
    for token in {*ids[:4], 2, 70_001}:
        assert shard.count(token) == ids.count(token)
        assert shard.count(token, start, end) == ids[start:end].count(token)
        assert shard.occurrences(token).tolist() == [
            i for i, t in enumerate(ids) if t == token
        ]


@pytest.mark.parametrize("distinct", [255, 256, 257, 65_536, 65_537])
def test_round_trip_with_alphabet_sizes_at_dtype_boundaries(distinct):
    ids = np.random.default_rng(2).permutation(distinct).tolist()
    assert ShardReader(io.BytesIO(serialize_shard(ids, 4096))).decode().tolist() == ids


def test_shard_is_compressed_and_count_avoids_full_scan():
    ids = np.random.default_rng(3).zipf(1.3, 1_000_000) % 50_000
    file = CountingFile(serialize_shard(ids, 1 << 14))
    assert ShardReader(file).count(9, 1000, 900_000) == np.count_nonzero(
        ids[1000:900_000] == 9
    )
    assert file.bytes_read < len(file.getvalue()) / 5 < len(ids) / 4


def test_detects_corrupt_shards():
    # Deliberately corrupt the shard: flip a bit, then truncate the header.
    data = bytearray(serialize_shard(list(range(5000)), 1024))
    data[-9] ^= 1
    with pytest.raises(zstandard.ZstdError):
        ShardReader(io.BytesIO(data)).decode()
    with pytest.raises(ValueError, match="not a shard"):
        ShardReader(io.BytesIO(data[1:]))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 20_000)
    rng = random.Random(12)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    fragments = [
        *"    \n\t\r\x1c\x85\xa0\u1680\u2003\u3000'.é😀7\x00\x7f",
        "s",
        "ll",
        "the",
        "—",
    ]
    fragments += "Z[@`{_,"
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    texts += [*made_up.EDGE_CASE_TEXTS, "a <|endoftext|> b"]
    encoder = TextEncoder(tokenizer_path)
    for batch in ([None], texts[:50], texts[:50], texts, [" "], texts[:9]):
        ids, offsets = encoder.encode(pa.array(["cut off", *batch], pa.string())[1:])
        assert [
            tokens.tolist() for tokens in np.split(ids, offsets[1:-1])
        ] == encode_texts(batch, tokenizer_path)


def test_checksums_match_reference_on_sample_data(spark, sample_tables):
    texts = dict(sorted(made_up.read_sample_texts(sample_tables).items()))
    expected, start = {}, 0
    for doc_id, ids in zip(texts, encode_texts(texts.values())):
        expected[doc_id] = (
            start,
            len(ids) + 1,
            zlib.crc32(np.array([*ids, END_OF_DOCUMENT], "<u4")),
        )
        start += len(ids) + 1
    result_df = queries.token_checksums(spark, sample_tables)
    assert (
        made_up.index_by_doc_id(result_df, "start", "n_tokens", "ids_crc32") == expected
    )


def test_reads_multiple_shards_as_one_sequence(either_spark, tmp_path):
    rng = random.Random(13)
    texts = [
        made_up.generate_text(rng, rng.randrange(60)) for _ in range(150)
    ] + made_up.EDGE_CASE_TEXTS
    texts.insert(70, made_up.generate_text(rng, 30_000))
    docs_df = made_up.documents(either_spark, texts)
    shards = write_token_shards(
        docs_df, str(tmp_path / "to kens"), END_OF_DOCUMENT, shard_tokens=1000
    )
    # Simulate an orphaned partial file from a failed task.
    (tmp_path / "to kens" / "000000-000000000000-lost.wm").write_bytes(b"partial")

    expected = [[*ids, END_OF_DOCUMENT] for ids in encode_texts(texts)]
    flat_tokens = [
        (token, doc_id, i)
        for doc_id, ids in enumerate(expected)
        for i, token in enumerate(ids)
    ]
    assert shards.manifest().count() > 8
    assert [
        row.ids for row in shards.documents().orderBy("start").collect()
    ] == expected
    token = expected[0][1]
    occurrences = [
        (pos, doc_id, i) for pos, (t, doc_id, i) in enumerate(flat_tokens) if t == token
    ]
    assert_same_rows(shards.occurrences(token), occurrences)
    assert_same_rows(
        shards.counts([token, 50_000]), [(token, len(occurrences)), (50_000, 0)]
    )
    positions_df = either_spark.range(-97, len(flat_tokens) + 500, 97).toDF("position")
    assert_same_rows(
        shards.tokens_at(positions_df),
        [(pos, flat_tokens[pos][0]) for pos in range(0, len(flat_tokens), 97)],
    )


def test_handles_edge_case_rows(spark, tmp_path):
    shards = write_token_shards(
        made_up.make_edge_case_documents(spark, "text"),
        tmp_path.as_uri(),
        END_OF_DOCUMENT,
    )
    rows = shards.documents().orderBy("start").collect()
    expected = zip([1, 1, 1, 2, 3], encode_texts([" ", "text", "text", None, ""]))
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, [*ids, END_OF_DOCUMENT]) for doc_id, ids in expected
    ]


def test_empty_table_produces_no_shards_and_overwrite_is_rejected(spark, tmp_path):
    docs_df = made_up.documents(spark, [])
    assert (
        write_token_shards(docs_df, str(tmp_path), END_OF_DOCUMENT).checksums().count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs_df, str(tmp_path), END_OF_DOCUMENT)
