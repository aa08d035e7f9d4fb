"""Encode texts to token ids, with a cache that avoids re-tokenizing repeated words.

Ids are passed between Python and Spark *packed*: one binary value per text, holding little-endian
unsigned 32-bit integers. Trainers memory-map this format, and Spark transfers it as a single value.
"""

from __future__ import annotations

import codecs
import itertools
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from loggrove.llm.tasks import pack_rows, unpack_rows

ID_TYPE = "<u4"
BATCH_BYTES = 2 << 20

# Byte-to-character mapping of a byte-level vocabulary. Visible Latin-1 characters map to
# themselves, and the other bytes map to consecutive code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
BYTE_ALPHABET = "".join(
    chr(0x100 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)
_ENCODED_SPACE = BYTE_ALPHABET[ord(" ")]

ChunkEncoder = Callable[[list[str]], tuple[list[int], list[int]]]
"""Maps a list of text chunks to their concatenated token ids and the token count of each chunk."""

_KEY_BYTES = 32
_HASH_FACTORS = (
    np.random.default_rng(0).integers(0, 1 << 64, _KEY_BYTES // 8, np.uint64) | 1
)
_CHUNKS_PER_CALL = 128
_PLAIN_WORDS = re.compile("(?: [A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+)+")
_WORD_PROBE_TEXT = " a McÉtoile ß Łódź Да"
_SPLIT_PROBE_TEXT = "It's A. b,c d.\nE\n\n f  1 22, é. (g) h..i\t j!\nk-l m#n o'p"


class TextEncoder:
    """Caching encoder that matches the ``tokenizers`` library, without adding special tokens.

    Texts are split into word-sized chunks at boundaries where the tokenizer would split anyway.
    Only chunks missing from the Python worker's cache are tokenized. If the tokenizer does not
    split a probe text at those boundaries, it receives whole texts instead.

    Create the encoder on the driver, which reads ``tokenizer_file``, and use it inside tasks. Each
    worker's cache has 2 ** ``memo_bits`` slots of 64 bytes.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, memo_bits: int = 20
    ) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._memo_bits = memo_bits
        self._can_cut = _splits_at_chunk_starts(tokenizer)
        self._word_prefix = _word_prefix(tokenizer) if self._can_cut else None
        # Workers reuse broadcast values across tasks, so the cache stored here persists too.
        self._shared = spark.sparkContext.broadcast((tokenizer, {}))

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``."""
        return self._shared.value[0]

    def encode(
        self, texts: pa.Array, encode_chunks: ChunkEncoder | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets delimiting each text.

        Nulls are treated as empty strings. ``encode_chunks`` overrides the tokenizer's model.
        """
        data, text_offsets = unpack_rows(texts.fill_null(""), "u1")
        is_start = (
            _mark_chunk_starts(data) if self._can_cut else np.zeros(len(data) + 1, bool)
        )
        is_start[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_start)
        chunks = pack_rows(data, chunk_offsets).view(pa.string()).dictionary_encode()

        packed_ids = self._look_up(
            chunks.dictionary, encode_chunks or self._encode_chunks
        )
        ids, id_offsets = unpack_rows(
            packed_ids.take(chunks.indices), self.narrow_type()
        )
        return ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def encode_documents(
        self, texts: pa.Array, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` like ``encode``, appending ``end_id`` to each text."""
        ids, offsets = self.encode(texts)
        ids = np.insert(
            ids.astype(self.narrow_type(end_id), copy=False), offsets[1:], end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def narrow_type(self, end_id: int = 0) -> str:
        """Return the dtype of the encoded ids: uint16 if they all fit, otherwise uint32."""
        return "<u2" if max(self.n_ids - 1, end_id) < 1 << 16 else ID_TYPE

    def _look_up(self, chunks: pa.Array, encode_chunks: ChunkEncoder) -> pa.BinaryArray:
        """Return each chunk's ids packed as ``narrow_type``, encoding and caching any misses.

        The cache is a direct-mapped hash table in a single array. Each slot holds a chunk and its
        ids in two fixed-width fields, and a collision evicts the older entry. Entries too long for
        these fields are never cached.
        """
        worker_state = self._shared.value[1]
        if "memo" not in worker_state:
            # Arrow's memory pool may still hold memory freed by earlier jobs on this worker.
            pa.default_memory_pool().release_unused()
            worker_state["memo"] = np.zeros(
                (1 << self._memo_bits, 2 * _KEY_BYTES), "u1"
            )
        keys = _to_fixed_width_keys(chunks)
        slots = (keys.view("u8") @ _HASH_FACTORS >> (64 - self._memo_bits)).astype(
            np.int64
        )
        entries = worker_state["memo"].take(slots, axis=0)
        misses = np.flatnonzero(
            (entries[:, :_KEY_BYTES].view("u8") != keys.view("u8")).any(1)
        )

        # Group plain words together, since batches containing only plain words tokenize faster.
        is_word = pc.match_substring_regex(
            chunks.take(misses), f"^{_PLAIN_WORDS.pattern}$"
        )
        misses = misses[pc.sort_indices(is_word).to_numpy()]
        ids, lengths = [], [0]
        texts = chunks.take(misses).to_numpy(zero_copy_only=False).tolist()
        for start in range(0, len(texts), _CHUNKS_PER_CALL):
            batch_ids, batch_lengths = encode_chunks(
                texts[start : start + _CHUNKS_PER_CALL]
            )
            ids += batch_ids
            lengths += batch_lengths
        new_ids = pack_rows(
            np.fromiter(ids, self.narrow_type(), len(ids)), np.cumsum(lengths)
        )

        new_entries = np.hstack([keys[misses], _to_fixed_width_keys(new_ids)])
        is_cacheable = (new_entries[:, _KEY_BYTES - 1] < _KEY_BYTES) & (
            new_entries[:, -1] < _KEY_BYTES
        )
        worker_state["memo"][slots[misses[is_cacheable]]] = new_entries[is_cacheable]

        # Even rows of ``cached_ids`` hold each entry's ids; odd rows hold the bytes in between.
        starts = np.arange(_KEY_BYTES, entries.size, 2 * _KEY_BYTES)
        offsets = np.append(
            np.column_stack([starts, starts + entries[:, -1]]), entries.size
        )
        cached_ids = pack_rows(entries.ravel(), offsets)
        take_indices = 2 * np.arange(len(chunks))
        take_indices[misses] = len(cached_ids) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(take_indices)

    def _encode_chunks(self, chunks: list[str]) -> tuple[list[int], list[int]]:
        tokenizer, text = self.tokenizer, "".join(chunks)
        if self._word_prefix is not None and _PLAIN_WORDS.fullmatch(text):
            # Fast path: plain words can skip the pre-tokenizer, which costs as much as BPE merging.
            words = _pre_tokenize_plain_words(tokenizer, text, self._word_prefix)
            if len(words) == len(chunks) and all(chunk[0] == " " for chunk in chunks):
                tokens = list(map(tokenizer.model.tokenize, words))
                return [token.id for word in tokens for token in word], list(
                    map(len, tokens)
                )

        encoding = tokenizer.encode(
            chunks, is_pretokenized=True, add_special_tokens=False
        )
        chunk_indices = np.array(encoding.word_ids, np.int64)
        return encoding.ids, np.bincount(chunk_indices, minlength=len(chunks)).tolist()


def _to_fixed_width_keys(rows: pa.Array) -> np.ndarray:
    """Zero-pad or truncate rows to ``_KEY_BYTES``, storing the capped length in the last byte."""
    data, offsets = unpack_rows(rows, "u1")
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = sliding_window_view(np.pad(data, (0, _KEY_BYTES)), _KEY_BYTES)[offsets[:-1]]
    keys *= np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, "u1").take(lengths, axis=0)
    keys[:, -1] = lengths
    return keys


def _mark_chunk_starts(data: np.ndarray) -> np.ndarray:
    """Mark a space or line feed after a visible character, and punctuation after a letter."""
    prev_byte, byte = data[:-1], data[1:]
    after_visible = prev_byte > ord(" ")
    # In UTF-8, all non-ASCII whitespace is two bytes starting with C2, or three with E1 to E3.
    after_visible[1:] &= data[:-2] != 0xC2
    after_visible[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    prev_lower = prev_byte | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))

    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = after_visible & ((byte == ord(" ")) | (byte == ord("\n")))
    is_start[1:-1] |= after_letter & (byte >= ord("!")) & (byte <= ord("."))
    return is_start


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """Normalize and pre-tokenize a text into the words that the tokenizer's model receives."""
    text = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]


def _pre_tokenize_plain_words(
    tokenizer: Tokenizer, text: str, prefix: str
) -> list[str]:
    """Split a text into byte-level words, or return [] if it is not plain words once normalized."""
    text = (
        text
        if tokenizer.normalizer is None
        else tokenizer.normalizer.normalize_str(text)
    )
    if not _PLAIN_WORDS.fullmatch(text):
        return []
    byte_level_text, _ = codecs.charmap_decode(text.encode(), "strict", BYTE_ALPHABET)
    return [prefix + word for word in byte_level_text.split(_ENCODED_SPACE)[1:]]


def _splits_at_chunk_starts(tokenizer: Tokenizer) -> bool:
    def split_chunks(text: str) -> list[str]:
        data = text.encode()
        offsets = np.flatnonzero(_mark_chunk_starts(np.frombuffer(data, "u1")))
        return [
            data[start:stop].decode()
            for start, stop in itertools.pairwise([0, *offsets, None])
        ]

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if tokenizer.pre_tokenizer is None or any(
        len(split_chunks(token.content)) > 1 or token.rstrip or token.single_word
        for token in added_tokens
    ):
        return False
    chunked_words = [
        word
        for chunk in split_chunks(_SPLIT_PROBE_TEXT)
        for word in _pre_tokenize(tokenizer, chunk)
    ]
    return chunked_words == _pre_tokenize(tokenizer, _SPLIT_PROBE_TEXT)


def _word_prefix(tokenizer: Tokenizer) -> str | None:
    """Return the byte-level prefix for a word's leading space; None if the fast path is unsafe."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if not any(token.content.strip().isalpha() for token in added_tokens):
        for prefix in ("", _ENCODED_SPACE):
            words = _pre_tokenize_plain_words(tokenizer, _WORD_PROBE_TEXT, prefix)
            if words == _pre_tokenize(tokenizer, _WORD_PROBE_TEXT):
                return prefix
    return None
