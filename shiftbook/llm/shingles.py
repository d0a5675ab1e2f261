"""Word shingle sets, MinHash sketches and parity bitmaps for set similarity search."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    counts_to_offsets,
    matrix_to_lists,
    offsets_to_row_indices,
    row_sums,
    splitmix64_mix,
    to_lists,
)
from shiftbook.llm.words import NON_BLANK, Words, ngram_hashes, rebatch_by_text_size

_IDENTITY_SCHEMA = "doc_id long, size long, digest struct<low: long, high: long>"


def compute_minhash_sketches(
    texts: DataFrame, shingle_words: int, halves: int, hashes_per_half: int
) -> DataFrame:
    """Return each text's `doc_id`, shingle set `size`, 128-bit set `digest` and half keys (`halves`).

    Each half key combines `hashes_per_half` minhashes. Keys at different positions never match.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = _hash_distinct_shingles(batch["text"], shingle_words)
            keys = _compute_half_keys(hashes, offsets, halves, hashes_per_half)
            yield pa.record_batch(
                _identity_columns(batch, hashes, offsets) | {"halves": keys}
            )

    return texts.mapInArrow(sketch_batches, f"{_IDENTITY_SCHEMA}, halves array<long>")


def build_shingle_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's `doc_id`, `size`, `digest`, `shingles` (as 64-bit hashes) and `parity`.

    `parity` is a bitmap with two to four bits per shingle, in which each shingle toggles one bit.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            hashes, offsets = _hash_distinct_shingles(batch["text"], shingle_words)
            shingles = to_lists(hashes.view(np.int64), offsets)
            set_columns = {
                "shingles": shingles,
                "parity": _compute_parity_bitmaps(hashes, offsets),
            }
            yield pa.record_batch(
                _identity_columns(batch, hashes, offsets) | set_columns
            )

    return texts.mapInArrow(
        shingle_batches, f"{_IDENTITY_SCHEMA}, shingles array<long>, parity array<long>"
    )


def symmetric_difference_lower_bound(parity_a: Column, parity_b: Column) -> Column:
    """Return a guaranteed lower bound on the size of two shingle sets' symmetric difference.

    Shared shingles cancel when the bitmaps are folded to the same width and XORed, so each
    remaining set bit implies at least one unshared shingle.
    """
    width = F.least(F.size(parity_a), F.size(parity_b))

    def xor_fold(parity: Column, index: Column) -> Column:
        indices = F.sequence(index, F.size(parity) - 1, width)
        return F.aggregate(
            indices, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(parity[i])
        )

    def add_differing_bits(count: Column, index: Column) -> Column:
        return count + F.bit_count(
            xor_fold(parity_a, index).bitwiseXOR(xor_fold(parity_b, index))
        )

    return F.aggregate(F.sequence(F.lit(0), width - 1), F.lit(0), add_differing_bits)


def _hash_distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, NON_BLANK)
    hashes, offsets = ngram_hashes(
        words.hashes(), words.bounds, shingle_words, keep_short=True
    )
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[offsets < len(hashes)]] = True
    return hashes[is_first_occurrence], np.searchsorted(
        np.flatnonzero(is_first_occurrence), offsets
    )


def _identity_columns(
    batch: pa.RecordBatch, hashes: np.ndarray, offsets: np.ndarray
) -> dict:
    sums = [
        row_sums(values, offsets).view(np.int64)
        for values in (hashes, splitmix64_mix(hashes))
    ]
    digest = pa.StructArray.from_arrays(sums, ["low", "high"])
    return {"doc_id": batch["doc_id"], "size": np.diff(offsets), "digest": digest}


def _compute_half_keys(
    hashes: np.ndarray, offsets: np.ndarray, halves: int, hashes_per_half: int
) -> pa.Array:
    seeds = splitmix64_mix(
        np.arange(1, halves * hashes_per_half + 1, dtype=np.uint64)
    ).reshape(halves, -1)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    hashes32 = hashes.astype(np.uint32)
    keys = np.tile(seeds[:, 0], (len(offsets) - 1, 1))
    for half, multipliers in enumerate(seeds.astype(np.uint32) | 1):
        for multiplier in multipliers:
            minhashes = np.minimum.reduceat(
                hashes32 * multiplier, offsets[nonempty_rows]
            )
            keys[nonempty_rows, half] = splitmix64_mix(
                keys[nonempty_rows, half] + minhashes
            )
    return matrix_to_lists(keys.view(np.int64))


def _compute_parity_bitmaps(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    widths = 1 << np.frexp(np.diff(offsets) // 32)[1].astype(np.int64)
    bitmap_offsets = counts_to_offsets(widths)
    row_idx = offsets_to_row_indices(offsets)
    bit_idx = 64 * bitmap_offsets[row_idx] + (
        hashes.view(np.int64) & 64 * widths[row_idx] - 1
    )
    parity_bits = np.bincount(bit_idx, minlength=64 * bitmap_offsets[-1]) % 2
    return to_lists(np.packbits(parity_bits).view(np.int64), bitmap_offsets)
