"""Tests that speculative BPE encoding matches the tokenizers library and standard BPE merging."""

from __future__ import annotations

import hashlib
import itertools
import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from loggrove.llm import bpe


@pytest.mark.parametrize("vocabulary", ["word_bpe_file", "byte_bpe_file"])
def test_ids_and_decoded_texts_match_tokenizers_library(
    request, docs, texts, vocabulary
):
    tokenizer_file = request.getfixturevalue(vocabulary)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    rows = bpe.encode_texts(docs, tokenizer_file, with_decoded=True).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, decoded in rows:
        assert (
            ids == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids
        )
        assert decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, byte_bpe_file):
    rows = [(1, [64, None, 99_999, -1, 65]), (2, None), (3, []), (4, [127, 50256])]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    decoded = dict(bpe.decode_ids(encoded, byte_bpe_file).collect())
    assert decoded == {1: "ab", 2: "", 3: "", 4: "�<|endoftext|>"}


def test_verification_rejects_exactly_the_incorrect_proposals(texts, word_bpe_file):
    model = bpe.BytePairModel(
        json.loads(Path(word_bpe_file).read_text(encoding="utf-8"))
    )
    words = {word for text in texts.values() for word in (text or "").lower().split()}
    words = sorted(word for word in words if word.isascii() and word.isalpha())
    proposals = [model.propose(word) for word in words]
    is_correct = [
        proposal == model.merge(word) for word, proposal in zip(words, proposals)
    ]
    assert model.verify(proposals).tolist() == is_correct
    assert 0 < sum(is_correct) < len(words)


@pytest.mark.parametrize("seed", range(30))
def test_random_merge_tables_match_tokenizers_library(seed):
    """Covers tables where two merges yield one token, or a merge precedes those of its inputs."""
    rng = random.Random(seed)
    tokens, merges = ["a", "b"], []
    while len(merges) < 14:
        pair = rng.choice(tokens), rng.choice(tokens)
        if pair not in merges and len("".join(pair)) <= 6:
            merges.append(pair)
            tokens.append("".join(pair))
    if seed % 2:
        rng.shuffle(merges)
    vocab = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *tokens, "bbbbbbb"]
    )
    tokenizer = Tokenizer(
        models.BPE({token: id_ for id_, token in enumerate(vocab)}, merges)
    )

    words = [
        "".join(word)
        for n in range(1, 10)
        for word in itertools.product("ab", repeat=n)
    ]
    words += ["".join(rng.choices("ab", k=200)) for _ in range(20)]
    encoded = bpe.BytePairModel(json.loads(tokenizer.to_str())).encode_words(words)
    assert encoded == [tokenizer.encode(word).ids for word in words]


def test_encoding_handles_duplicate_rows_null_ids_and_empty_input(spark, byte_bpe_file):
    docs = spark.createDataFrame(
        [(1, "a"), (1, "a"), (None, None)], "doc_id int, text string"
    )
    assert bpe.encode_texts(docs, byte_bpe_file).collect() == [
        (1, [64]),
        (1, [64]),
        (None, []),
    ]
    assert bpe.encode_texts(docs.limit(0), byte_bpe_file).collect() == []


def test_round_trip_digests_match_tokenizers_library(spark, small_dir, word_bpe_file):
    tokenizer = Tokenizer.from_file(word_bpe_file)
    expected = []
    for doc in pq.read_table(f"{small_dir}/documents.parquet").to_pylist():
        ids = tokenizer.encode(doc["text"]).ids
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert sorted(bpe.round_trip_digests(spark, small_dir).collect()) == sorted(
        expected
    )
