"""Word tokenization and hashing for batches of texts, directly on Arrow's UTF-8 buffers."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftbook.llm.arrays import (
    counts_to_offsets,
    chunk_by_size,
    concat_ranges,
    row_sums,
    splitmix64_mix,
)


def alphabet(*patterns: bytes) -> bytes:
    """Build a table mapping each byte to its first matching pattern (1-based), or 0 for separators."""
    return bytes(
        next(
            (
                n
                for n, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


NON_BLANK = alphabet(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = alphabet(rb"[0-9A-Za-z\x80-\xFF]")
WORDS_AND_SYMBOLS = alphabet(rb"[0-9A-Za-z\x80-\xFF]", rb"\n", rb"[^\x20\x09-\x0D]")

# Punctuation and spaces from the Latin-1, General Punctuation and CJK Unicode blocks.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

_MAX_BATCH_ROWS = 1 << 14
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to limit `text` bytes per batch. An oversized text gets its own batch, unsplit."""
    buffered, sizes = [], np.empty(0, np.int64)
    for batch in filter(len, batches):
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        buffered = [*buffered, batch]
        sizes = np.append(sizes, lengths + max_bytes // _MAX_BATCH_ROWS)
        *full_chunks, remainder = chunk_by_size(sizes, max_bytes)
        if full_chunks:
            combined = pa.concat_batches(buffered)
            yield from (combined[chunk] for chunk in full_chunks)
            buffered = [combined[remainder]]
            sizes = sizes[remainder]
    if buffered:
        yield pa.concat_batches(buffered)


def text_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def strings_from_buffer(data: bytes, bounds: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 `data` and the offsets in `bounds`."""
    buffers = pa.py_buffer(bounds), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Apply Unicode lowercasing and replace non-ASCII punctuation with spaces."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " ")


class Words:
    """A batch of texts split into words, which are maximal runs of bytes of the same class.

    Text i spans words `bounds[i]` to `bounds[i + 1]`. ASCII is lowercased unless `keep_case` is set.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes, keep_case: bool = False):
        data, offsets = text_bytes(texts)
        classes = np.frombuffer(data.translate(byte_classes), np.uint8)
        is_boundary = np.empty(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        self._data = data if keep_case else data.lower()
        self._cuts = np.flatnonzero(is_boundary)
        self._runs = np.flatnonzero(classes[self._cuts[:-1]] != 0)
        self._starts = self._cuts[self._runs]
        self.bounds = np.searchsorted(self._starts, offsets)

    def strings(self) -> pa.Array:
        return strings_from_buffer(self._data, self._cuts).take(self._runs)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash over all bytes of each word, stable across batches and processes."""
        uint64_view = np.ndarray(
            len(self._data), "<u8", self._data + bytes(8), strides=1
        )
        starts = self._starts
        lengths = self._cuts[self._runs + 1] - self._starts
        hashes = splitmix64_mix(
            uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_tail_chunks)
        offsets = 8 * concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
        tail_chunks = (
            uint64_view[starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - offsets, 8)]
        )
        tail_hashes = splitmix64_mix(
            splitmix64_mix(tail_chunks) + offsets.view(np.uint64) * _HASH_MULTIPLIER
        )
        hashes[long_words] += row_sums(tail_hashes, counts_to_offsets(n_tail_chunks))
        return hashes + lengths.view(np.uint64) * _HASH_MULTIPLIER


def ngram_hashes(
    hashes: np.ndarray, bounds: np.ndarray, n: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's word n-grams and the per-text offsets.

    With `keep_short`, a text with 1 to n - 1 words produces a single hash of all its words.
    """
    lengths = np.diff(bounds)
    counts = np.maximum(lengths - n + 1, (lengths > 0) & keep_short)
    end_indices = concat_ranges(bounds[1:] - counts, counts)
    rolling_hashes = hashes
    for _ in range(n - 1):
        prefix_hashes = np.roll(splitmix64_mix(rolling_hashes + _HASH_MULTIPLIER), 1)
        prefix_hashes[bounds[:-1][lengths > 0]] = 0
        rolling_hashes = prefix_hashes + hashes
    return splitmix64_mix(rolling_hashes[end_indices]), counts_to_offsets(counts)
