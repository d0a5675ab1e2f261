"""Simple-8b word-aligned encoding of ids (Anh and Moffat, 2010), vectorised over blocks.

The top 4 bits of each 64-bit word select how many ids are packed into the other 60, starting from
the lowest bits. Words never span blocks, so decoding can start at any block. An id that needs more
than 60 bits, such as a negative "ignore" label, is encoded as `ESCAPE` and stored in full in a
separate array.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shiftbook.llm.arrays import counts_to_offsets

# Ids per word and bits per id, indexed by selector.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

ESCAPE = (1 << 60) - 1


class PackedIds(NamedTuple):
    words: np.ndarray
    escapes: np.ndarray
    offsets: (
        np.ndarray
    )  # (word, escape) start offsets of each block, plus the final end offsets


def pack(ids: np.ndarray, block_ids: int) -> PackedIds:
    """Encode signed 64-bit ids in blocks of `block_ids`, greedily filling each word."""
    ids = np.asarray(ids, np.int64)
    values = np.minimum(ids.view(np.uint64), ESCAPE)
    selectors = _densest_selectors(values, block_ids)
    block_offsets = np.append(np.arange(0, len(ids), block_ids), len(ids))

    is_word_start = np.zeros(len(ids), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(cursors):
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        unfinished = cursors < ends
        cursors = cursors[unfinished]
        ends = ends[unfinished]

    word_starts = np.flatnonzero(is_word_start)
    word_selectors = selectors[word_starts]
    words = word_selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_idx = np.flatnonzero(word_selectors == selector)
        slots, shifts = _selector_layout(selector)
        words[word_idx] |= np.bitwise_or.reduce(
            values[word_starts[word_idx] + slots] << shifts
        )
    escape_idx = np.flatnonzero(values == ESCAPE)
    offsets = np.column_stack(
        [
            np.searchsorted(word_starts, block_offsets),
            np.searchsorted(escape_idx, block_offsets),
        ]
    )
    return PackedIds(words, ids[escape_idx], offsets)


def unpack(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode ids from the words and escapes of any contiguous range of complete blocks."""
    word_selectors = (words >> 60).astype(np.int64)
    offsets = counts_to_offsets(COUNTS[word_selectors])
    values = np.empty(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(word_selectors)):
        word_idx = np.flatnonzero(word_selectors == selector)
        slots, shifts = _selector_layout(selector)
        values[offsets[word_idx] + slots] = (
            words[word_idx] >> shifts & (1 << BITS[selector]) - 1
        )
    ids = values.view(np.int64)
    ids[ids == ESCAPE] = escapes
    return ids


def _selector_layout(selector: int) -> tuple[np.ndarray, np.ndarray]:
    slots = np.arange(COUNTS[selector])[:, None]
    return slots, (slots * BITS[selector]).astype(np.uint64)


def _densest_selectors(values: np.ndarray, block_ids: int) -> np.ndarray:
    """Return the selector that packs the most values into a word starting at each position."""
    sentinel_width = 255
    widths = np.minimum(np.frexp(values)[1], 60).astype(np.uint8)
    widths = np.pad(
        widths, (0, -len(values) % block_ids), constant_values=sentinel_width
    )
    block_padding = ((0, 0), (0, COUNTS[0]))
    max_widths = np.pad(
        widths.reshape(-1, block_ids), block_padding, constant_values=sentinel_width
    )
    selectors = np.full((len(max_widths), block_ids), 15, np.uint8)
    for selector in range(14, -1, -1):
        extra_slots = COUNTS[selector] - COUNTS[selector + 1]
        max_widths = np.maximum(
            max_widths[:, :-extra_slots], max_widths[:, extra_slots:]
        )
        selectors -= max_widths[:, :block_ids] <= BITS[selector]
    return selectors.ravel()[: len(values)]
