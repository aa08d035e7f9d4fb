"""Speculative byte-pair encoding (BPE) with vectorized verification, and BPE decoding.

Applying a word's merges one by one is slow, and greedy longest-match tokenization usually gives the
same result. A token sequence is the correct encoding if and only if each token encodes as itself
and each adjacent pair is *compatible*: no merge across their boundary would apply before both are
complete. Each word therefore gets a greedy proposal first, the pairs of all words are verified in
one vectorized pass, and only words with an incompatible pair fall back to the standard merge loop.

Normalization and pre-tokenization are delegated to the ``tokenizers`` library, so that Unicode
character classes match it exactly. Its model and decoder are not used.
"""

from __future__ import annotations

import heapq
import itertools
import json
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, coalesce, col, sha2, size
from tokenizers import Tokenizer

from loggrove.llm.tasks import split_batches_by_size
from loggrove.llm.tokenization import BATCH_BYTES, BYTE_ALPHABET, TextEncoder

_NO_MERGE_RANK = np.iinfo(np.int64).max
_SHORT_WORD_LENGTH = 64


def encode_texts(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each ``text``, returning ``doc_id``, ``ids`` and optionally the ``decoded`` text.

    The ids match those of the ``tokenizers`` library without added special tokens, truncation or
    padding. As in that library, a special token that appears literally in a text maps to its id. A
    null or empty text has no ids. Each input row yields one output row, including duplicates and
    rows with a null ``doc_id``. Other columns are ignored. Encoding a word of n bytes takes
    O(n log n) time at any length. Empty input returns no rows.
    """
    model = BytePairModel(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))
    encoder = TextEncoder(docs.sparkSession, tokenizer_file, memo_bits=21)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            ids, offsets = encoder.encode(
                batch["text"],
                lambda chunks: model.encode_chunks(chunks, encoder.tokenizer),
            )
            id_lists = pa.ListArray.from_arrays(offsets, ids.astype(np.int32))
            decoded = {"decoded": model.decode(id_lists)} if with_decoded else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **decoded}
            )

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        encode_batches, schema
    )


def decode_ids(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    A null array decodes to an empty string. Null and out-of-vocabulary ids are skipped. Empty
    input returns no rows.
    """
    model = BytePairModel(json.loads(Path(tokenizer_file).read_text(encoding="utf-8")))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": model.decode(batch["ids"])}
            )

    valid_ids = F.filter(
        coalesce("ids", array()), lambda id_: id_.between(0, model.n_ids - 1)
    )
    return encoded_df.select(
        col("doc_id").cast("long"), valid_ids.alias("ids")
    ).mapInArrow(decode_batches, "doc_id long, text string")


def round_trip_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its ids and decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(docs, tokenizer_file, with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


class BytePairModel:
    """A byte-level BPE model built from a parsed ``tokenizers`` JSON file."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        self._decoder = spec["decoder"] and spec["decoder"]["type"]
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
            raise ValueError(
                f"Only BPE models without {', '.join(unsupported_options)} are supported"
            )
        if self._decoder not in (None, "ByteLevel"):
            raise ValueError(f"The decoder {self._decoder} is not supported")

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = {
            t: id_ for t, id_ in vocab.items() if not (suffix and t.endswith(suffix))
        }
        self._final = {
            t.removesuffix(suffix): id_
            for t, id_ in vocab.items()
            if t.endswith(suffix)
        }
        self._longest = max(map(len, vocab))
        self._prefixes = {
            token[:n] for token in self._inner for n in range(2, len(token) + 1)
        }
        if not set(BYTE_ALPHABET) <= self._inner.keys() & self._final.keys():
            raise ValueError("Only byte-level vocabularies are supported")

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        alternatives = map(re.escape, sorted(self._added, key=len, reverse=True))
        self._added_pattern = re.compile(f"({'|'.join(alternatives) or '(?!)'})")
        id_to_token = {id_: token for token, id_ in (vocab | self._added).items()}
        self.n_ids = max(id_to_token) + 1
        self._spellings = self._spell(
            [id_to_token.get(id_, "") for id_ in range(self.n_ids)]
        )

        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            vocab[a] * self.n_ids + vocab[b]: rank for rank, (a, b) in enumerate(pairs)
        }
        self._merged = [vocab[a + b] for a, b in pairs]
        keys, ranks = np.array(sorted(self._ranks.items()), np.int64).reshape(-1, 2).T
        merged_ids = np.array(self._merged, np.int64)[ranks]
        self._pair_keys = np.append(keys, _NO_MERGE_RANK)
        self._pair_ranks = np.append(ranks, _NO_MERGE_RANK)

        # The merge that produces each token: its rank (-1 for single bytes) and its two children.
        self._birth = np.full(self.n_ids, -1)
        self._left, self._right = np.arange(self.n_ids), np.arange(self.n_ids)
        self._birth[merged_ids] = ranks
        self._left[merged_ids], self._right[merged_ids] = np.divmod(keys, self.n_ids)
        self._is_reachable = self._reachable_tokens()

    def encode_chunks(
        self, chunks: list[str], tokenizer: Tokenizer
    ) -> tuple[list[int], list[int]]:
        """Return the concatenated token ids of ``chunks`` and the token count of each chunk."""
        normalizer = tokenizer.normalizer
        pre_tokenizer = tokenizer.pre_tokenizer
        pretokenized_chunks: list[list[str | int]] = []
        for chunk in chunks:
            items = []
            for part in self._added_pattern.split(chunk):
                if part in self._added:
                    items.append(self._added[part])
                else:
                    part = (
                        part if normalizer is None else normalizer.normalize_str(part)
                    )
                    items += [word for word, _ in pre_tokenizer.pre_tokenize_str(part)]
            pretokenized_chunks.append(items)

        words = list(
            {
                item
                for items in pretokenized_chunks
                for item in items
                if isinstance(item, str)
            }
        )
        ids_by_item = dict(zip(words, self.encode_words(words)))
        ids_by_item |= {id_: [id_] for id_ in self._added.values()}
        encoded = [
            [id_ for item in items for id_ in ids_by_item[item]]
            for items in pretokenized_chunks
        ]
        return list(itertools.chain.from_iterable(encoded)), list(map(len, encoded))

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Encode all words greedily, falling back to ``merge`` for those that fail verification."""
        encoded = [self.propose(word) for word in words]
        for index in np.flatnonzero(~self.verify(encoded)):
            encoded[index] = self.merge(words[index])
        return encoded

    def propose(self, word: str) -> list[int]:
        """Return the greedy longest-match tokenization of ``word``."""
        ids, start, last = [], 0, len(word) - 1
        while last - start >= self._longest or word[start:] not in self._final:
            stop = start + 1
            while stop < last and word[start : stop + 1] in self._prefixes:
                stop += 1
            while (id_ := self._inner.get(word[start:stop])) is None:
                stop -= 1
            ids.append(id_)
            start = stop
        ids.append(self._final[word[start:]])
        return ids

    def verify(self, proposals: list[list[int]]) -> np.ndarray:
        """Return a mask of the proposals that are guaranteed to match the result of ``merge``."""
        ids = np.fromiter(itertools.chain.from_iterable(proposals), np.int64)
        word_indices = np.repeat(np.arange(len(proposals)), list(map(len, proposals)))
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid = self._is_reachable[ids]
        is_valid[pair_starts] &= self._compatible(
            ids[pair_starts],
            ids[pair_starts + 1],
            np.full(len(pair_starts), _NO_MERGE_RANK),
        )
        return np.bincount(word_indices[~is_valid], minlength=len(proposals)) == 0

    def merge(self, word: str) -> list[int]:
        """Apply the merges one by one, lowest rank first, breaking ties by leftmost position."""
        ids = [*map(self._inner.__getitem__, word[:-1]), self._final[word[-1]]]
        n_ids = self.n_ids
        get_rank = self._ranks.get
        merged_ids = self._merged
        ranks = [
            get_rank(left * n_ids + right, _NO_MERGE_RANK)
            for left, right in itertools.pairwise(ids)
        ]
        if len(ids) > _SHORT_WORD_LENGTH:
            return self._merge_with_queue(ids, ranks)
        while ranks and (rank := min(ranks)) < _NO_MERGE_RANK:
            pos = ranks.index(rank)
            ids[pos] = id_ = merged_ids[rank]
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = get_rank(ids[pos - 1] * n_ids + id_, _NO_MERGE_RANK)
            if pos < len(ranks):
                ranks[pos] = get_rank(id_ * n_ids + ids[pos + 1], _NO_MERGE_RANK)
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Without a decoder, tokens are joined with spaces."""
        token_bytes = pa.ListArray.from_arrays(
            id_lists.offsets, self._spellings.take(id_lists.values)
        )
        if self._decoder is None:
            return pc.binary_join(token_bytes, b" ").view(pa.string())
        joined = pc.binary_join(token_bytes, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    def _merge_with_queue(self, ids: list[int], ranks: list[int]) -> list[int]:
        """Apply the merges using a heap and a linked list, to avoid quadratic time on long words."""
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        queue = sorted(zip(ranks, itertools.count()))
        ranks.append(_NO_MERGE_RANK)
        while queue and queue[0][0] < _NO_MERGE_RANK:
            rank, left = heapq.heappop(queue)
            if ranks[left] != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right], ranks[left], ranks[right] = (
                self._merged[rank],
                None,
                None,
                None,
            )
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if pos >= 0 and next_pos[pos] < len(ids):
                    ranks[pos] = self._ranks.get(
                        ids[pos] * self.n_ids + ids[next_pos[pos]], _NO_MERGE_RANK
                    )
                    heapq.heappush(queue, (ranks[pos], pos))
        return [id_ for id_ in ids if id_ is not None]

    def _compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs with no merge across their boundary ranked below ``rank_limit``.

        Merges are undone in reverse order, vectorized over all pairs. Each step replaces the token
        that was merged last with its child at the boundary. The two tokens that are then adjacent
        must not have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            keys = left * self.n_ids + right
            positions = np.searchsorted(self._pair_keys, keys)
            would_merge = (self._pair_keys[positions] == keys) & (
                self._pair_ranks[positions] < rank_limit
            )
            is_compatible[pair_indices[would_merge]] = False

            is_active = ~would_merge & (
                np.maximum(self._birth[left], self._birth[right]) >= 0
            )
            pair_indices = pair_indices[is_active]
            left = left[is_active]
            right = right[is_active]
            undo_left = self._birth[left] > self._birth[right]
            # Rank ties go to the leftmost merge, so a boundary merge precedes the right token's.
            rank_limit = np.where(undo_left, self._birth[left], self._birth[right] + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def _reachable_tokens(self) -> np.ndarray:
        """Flag tokens that encode as themselves: bytes, and compatible pairs of earlier such tokens."""
        in_order = (
            np.maximum(self._birth[self._left], self._birth[self._right]) < self._birth
        )
        can_merge = in_order & self._compatible(self._left, self._right, self._birth)
        reachable = np.zeros(self.n_ids, bool)
        for vocab in (self._inner, self._final):
            reachable[[vocab[char] for char in BYTE_ALPHABET]] = True
        while (
            frontier := can_merge
            & reachable[self._left]
            & reachable[self._right]
            & ~reachable
        ).any():
            reachable |= frontier
        return reachable

    def _spell(self, tokens: list[str]) -> pa.BinaryArray:
        """Return the bytes that each token decodes to."""
        char_to_byte = dict(zip(BYTE_ALPHABET, range(256))) if self._decoder else {}
        token_bytes = [
            (
                bytes(map(char_to_byte.get, token))
                if char_to_byte.keys() >= set(token)
                else token.encode()
            )
            for token in tokens
        ]
        return pa.array(token_bytes, pa.binary())
