"""Encode batches of texts to token ids, calling the tokenizer only for words that miss the cache."""

from itertools import chain

import numpy as np
import pyarrow as pa
import tokenizers

from cellmeter.llm.kernels.hashing import hash_bytes
from cellmeter.llm.kernels.ragged import counts_to_offsets, concat_ranges
from cellmeter.llm.kernels.texts import Spans, TextBuffer, is_whitespace

# The cache uses 32 MB for slots and 32 MB for token ids, and is cleared when the id buffer is full.
CACHE_SLOTS = 1 << 21
CACHE_IDS = 1 << 23

# Bytes that can start a whitespace character: ASCII control characters, the space, and four UTF-8 lead bytes.
_MAY_BEGIN_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Synthetic text covering every context in which a chunk boundary can occur.
_PROBE_TEXT = "It's 12.5, we'll go.\nA.b,c  d,\n\n e.g. x\t\ty...\r\nZ\xa0 é\u3000 中 'tis (q).  \n"


class CachingEncoder:
    """Splits texts at word boundaries that a byte-level tokenizer also uses, and caches each chunk's token ids.

    Falls back to encoding whole texts if chunking changes the tokenizer's output for a probe text.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizers.Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._slots = np.zeros(
            CACHE_SLOTS, [("hash", np.uint64), ("start", np.int32), ("count", np.int32)]
        )
        self._ids = np.empty(CACHE_IDS, np.uint32)
        self._used = 0
        self._in_chunks = True
        self._in_chunks = (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            == self._tokenize([_PROBE_TEXT])[0]
        )

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        texts = TextBuffer(column)
        chunks = self._chunks(texts)
        if self._used > CACHE_IDS:
            self._slots["hash"], self._used = 0, 0
        hashes = hash_bytes(texts.data, chunks.starts, chunks.ends)
        entries = self._slots.take(hashes.view(np.int64) & (CACHE_SLOTS - 1))
        misses = np.flatnonzero(entries["hash"] != hashes)
        uncached_hashes, first_idx, inverse_idx = np.unique(
            hashes[misses], return_index=True, return_inverse=True
        )
        uncached_chunks = texts.strings(
            chunks.starts[misses[first_idx]], chunks.ends[misses[first_idx]]
        )
        entries[misses] = self._learn(uncached_hashes, uncached_chunks)[inverse_idx]
        counts = entries["count"].astype(np.int64)
        return (
            self._ids.take(concat_ranges(entries["start"], counts)),
            counts_to_offsets(counts)[chunks.bounds],
        )

    def _chunks(self, texts: TextBuffer) -> Spans:
        data = texts.data
        terminator_idx = texts.bounds[1:] - 1
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._in_chunks:
            is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
            is_boundary[:-2] = is_whitespace(data[:-1]) & ~_MAY_BEGIN_SPACE.take(
                data[1:]
            )
            is_boundary[1:-1] |= is_letter[:-1] & (
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
        is_boundary[texts.bounds] = is_boundary[terminator_idx] = True
        boundaries = np.flatnonzero(is_boundary)
        offsets = np.searchsorted(boundaries, texts.bounds)
        is_text = np.ones(len(boundaries) - 1, bool)
        is_text[offsets[1:] - 1] = False
        return Spans(boundaries[:-1], boundaries[1:], offsets).where(is_text)

    def _learn(self, hashes: np.ndarray, chunks: pa.Array) -> np.ndarray:
        encoded = self._tokenize(
            [
                chunk.decode(errors="replace")
                for chunk in chunks.cast(pa.binary()).to_pylist()
            ]
        )
        offsets = self._used + counts_to_offsets(
            np.fromiter(map(len, encoded), np.int64)
        )
        if offsets[-1] > len(self._ids):
            self._ids.resize(offsets[-1], refcheck=False)
        self._ids[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), np.uint32
        )
        self._used = offsets[-1]
        entries = np.empty(len(hashes), self._slots.dtype)
        entries["hash"], entries["start"], entries["count"] = (
            hashes,
            offsets[:-1],
            np.diff(offsets),
        )
        self._slots[hashes.view(np.int64) & (CACHE_SLOTS - 1)] = entries
        return entries

    def _tokenize(self, chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]
