"""Test that token shards round-trip the tokenizer's IDs and that lookups match a plain array."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from loggrove.llm import token_shards
from loggrove.llm.tasks import open_atomic_file
from loggrove.llm.token_shards import WaveletShard
from loggrove.llm.tokenization import TextEncoder


@pytest.fixture(scope="module")
def expected(texts, byte_bpe_file) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(byte_bpe_file)
    return {
        doc_id: [*tokenizer.encode(texts[doc_id] or "").ids, 2]
        for doc_id in sorted(texts)
    }


@pytest.fixture(scope="module")
def folder(docs, byte_bpe_file, tmp_path_factory) -> str:
    uri = (tmp_path_factory.mktemp("shards") / "corpus").as_uri()
    token_shards.write_token_shards(
        docs, uri, byte_bpe_file, end_id=2, shard_tokens=20_000
    )
    return uri


def test_documents_round_trip_in_order(spark, folder, expected):
    assert spark.read.parquet(f"{folder}/manifest").count() > 3
    rows = sorted(token_shards.read_token_shards(spark, folder).collect())
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in rows
    } == expected
    lengths = [len(ids) for ids in expected.values()]
    assert [row.n_tokens for row in rows] == lengths
    assert [row.start for row in rows] == np.cumsum([0, *lengths[:-1]]).tolist()


def test_lookups_across_shards(spark, folder, expected):
    corpus = [
        (doc_id, *token) for doc_id, ids in expected.items() for token in enumerate(ids)
    ]
    ids = [token_id for _, _, token_id in corpus]

    range_rows = token_shards.read_token_range(spark, folder, 15_000, 45_000).collect()
    assert sorted(map(tuple, range_rows)) == list(enumerate(ids))[15_000:45_000]

    query_ids = [2, 262, 50256, 49_999, 1 << 20, -1]
    counts = token_shards.count_tokens(spark, folder, query_ids).collect()
    assert dict(map(tuple, counts)) == {
        token_id: ids.count(token_id) for token_id in query_ids
    }

    matches = sorted(map(tuple, token_shards.find_token(spark, folder, 262).collect()))
    assert matches == [
        (position, *token[:2])
        for position, token in enumerate(corpus)
        if token[2] == 262
    ]


@pytest.mark.parametrize(
    "length, n_ids", [(1, 1), (9, 2), (1 << 17, 300), (300_001, 200_000)]
)
def test_shard_lookups_match_numpy_array(length, n_ids):
    rng = np.random.default_rng(length)
    ids = (rng.zipf(1.2, length) % n_ids).astype("<u4")
    stream = pa.BufferOutputStream()
    WaveletShard.write(stream, [7], [ids])
    shard = WaveletShard(pa.BufferReader(stream.getvalue()))

    assert np.array_equal(shard.decode(), ids)
    positions = np.append(rng.integers(0, length, 50), [0, length - 1])
    assert np.array_equal(shard.access(positions), ids[positions])
    for token_id in [0, 1, int(ids[-1]), n_ids]:
        assert np.array_equal(shard.find(token_id), np.flatnonzero(ids == token_id))
        assert (
            shard.count(token_id, length // 3, length)
            == (ids[length // 3 :] == token_id).sum()
        )


def test_handles_duplicate_rows_null_ids_and_empty_input(
    spark, byte_bpe_file, tmp_path
):
    docs = spark.createDataFrame(
        [(1, "b"), (1, "a"), (1, "a"), (None, "c")], "doc_id int, text string"
    )
    token_shards.write_token_shards(docs, f"{tmp_path}/odd", byte_bpe_file, end_id=2)
    rows = sorted(token_shards.read_token_shards(spark, f"{tmp_path}/odd").collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [64, 2],
        [64, 2],
        [65, 2],
    ]

    token_shards.write_token_shards(
        docs.limit(0), f"{tmp_path}/none", byte_bpe_file, end_id=2
    )
    assert token_shards.read_token_shards(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("vocabulary", ["word_bpe_file", "byte_bpe_file"])
def test_word_splitting_and_caching_preserve_token_ids(request, spark, vocabulary):
    fragments = [
        *"abes'.,-!#<|>12  \n\t\r\x00é×Σ漢🙂\u0301\x85\xa0\u2003\u3000",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    texts += [
        " ".join("".join(rng.choices("abEéßŁДǅ", k=6)) for _ in range(2000)) + " İa"
    ]
    encoder = TextEncoder(spark, request.getfixturevalue(vocabulary))
    expected = [encoder.tokenizer.encode(text).ids for text in texts]
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(texts))
        assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == expected


def test_failed_write_leaves_no_file_at_target_path(tmp_path):
    with pytest.raises(OSError, match="lost"), open_atomic_file(
        str(tmp_path), "shard"
    ) as stream:
        stream.write(b"half")
        raise OSError("executor lost")
    assert not (tmp_path / "shard").exists()
    for _ in range(2):
        with open_atomic_file(str(tmp_path), "shard") as stream:
            stream.write(b"whole")
    assert (tmp_path / "shard").read_bytes() == b"whole"


def test_falls_back_to_whole_text_encoding_for_other_pre_tokenizers(
    spark, byte_bpe_file, tmp_path
):
    tokenizer = Tokenizer.from_file(byte_bpe_file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(f"{tmp_path}/prefixed.json")
    ids, _ = TextEncoder(spark, f"{tmp_path}/prefixed.json").encode(
        pa.array(["One, two.\nThree"])
    )
    assert ids.tolist() == tokenizer.encode("One, two.\nThree").ids


def test_sample_corpus_digests_match_reference(spark, small_dir, byte_bpe_file):
    tokenizer = Tokenizer.from_file(byte_bpe_file)
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{small_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*tokenizer.encode(doc["text"]).ids, 2], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(token_shards.stored_token_digests(spark, small_dir).collect())
        == expected
    )
