"""Batch encoding of texts to token ids, using a vocabulary file from the `tokenizers` library."""

from __future__ import annotations

import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from shiftbook.llm.arrays import counts_to_offsets, concat_ranges
from shiftbook.llm.words import alphabet, strings_from_buffer, text_bytes

_BLANK, _LETTER, _STOP, _OTHER = 1, 2, 3, 4

# Bytes that can start a non-ASCII whitespace character are left unclassified.
_BYTE_CLASSES = alphabet(
    rb"[ \n]", rb"[A-Za-z]", rb"[.,;:!?]", rb"[\x21-\x7E\xC3-\xE0\xE4-\xF4]"
)

_PIECES_PER_RUN = 64
_TEXTS_PER_CALL = 16
_MAX_CACHED_PIECE_LENGTH = 16
_CACHE_DECAY = 0.99


class _PieceCache(NamedTuple):
    """Distinct text pieces with their concatenated token ids and decayed usage counts."""

    texts: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    uses: np.ndarray

    def ids_of(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        counts = np.diff(self.bounds)[indices]
        return self.ids[concat_ranges(self.bounds[indices], counts)], counts_to_offsets(
            counts
        )

    def most_used(self, max_pieces: int) -> _PieceCache:
        indices = np.flatnonzero(np.diff(self.bounds) <= _MAX_CACHED_PIECE_LENGTH)
        if len(indices) > max_pieces:
            indices = np.sort(
                indices[np.argpartition(-self.uses[indices], max_pieces)[:max_pieces]]
            )
        return _PieceCache(
            self.texts.take(indices),
            *self.ids_of(indices),
            _CACHE_DECAY * self.uses[indices],
        )


class Encoder:
    """Caching encoder that returns the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across the start of the whitespace character before a word, or
    between a letter and following punctuation. Texts are split at those points, each distinct piece
    is encoded once, and the `max_pieces` most used are cached. Other tokenizer types receive the
    texts unsplit. With `literal_specials`, special token strings are encoded as ordinary text.
    """

    def __init__(
        self,
        tokenizer_json: str,
        literal_specials: bool = False,
        max_pieces: int = 200_000,
    ):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        vocabulary = self._tokenizer.get_vocab()
        self._classes = _get_split_byte_classes(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[[*vocabulary.values()]] = [*map(len, vocabulary)]
        self._max_pieces = max_pieces
        empty_pieces = pa.array([], pa.large_string())
        self._known = _PieceCache(
            empty_pieces, *self._ask_library(empty_pieces), np.empty(0)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if self._classes is None:
            return self._ask_library(texts)
        data, offsets = text_bytes(texts)
        split_points = _find_safe_split_points(data, offsets, self._classes)
        cache = self._known
        n_cached = len(self._known.texts)
        dict_array = pa.concat_arrays(
            [cache.texts, strings_from_buffer(data, split_points)]
        ).dictionary_encode()
        new_ids, new_bounds = self._encode_pieces(dict_array.dictionary[n_cached:])
        piece_indices = dict_array.indices.to_numpy()[n_cached:]
        usage_counts = np.bincount(
            piece_indices, minlength=len(dict_array.dictionary)
        ).astype(np.float32)
        usage_counts[:n_cached] += cache.uses
        bounds = np.append(cache.bounds, new_bounds[1:] + len(cache.ids))
        merged_cache = _PieceCache(
            dict_array.dictionary, np.append(cache.ids, new_ids), bounds, usage_counts
        )
        self._known = merged_cache.most_used(self._max_pieces)
        pa.default_memory_pool().release_unused()

        ids, bounds = merged_cache.ids_of(piece_indices)
        return ids, bounds[np.searchsorted(split_points, offsets)]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces in concatenated runs, then split the ids by byte offset.

        This amortizes the per-call overhead, which costs as much as encoding a word.
        """
        data, offsets = text_bytes(pieces)
        can_concat = np.isin(
            offsets,
            _find_safe_split_points(data, offsets[[0, -1]], self._classes),
            kind="table",
        )
        can_concat[:-1] &= np.diff(offsets) > 1
        can_concat[::_PIECES_PER_RUN] = can_concat[-1] = False
        ids, _ = self._ask_library(strings_from_buffer(data, offsets[~can_concat]))
        return ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            encoding.ids
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]
        return np.fromiter(chain.from_iterable(ids), np.uint32), counts_to_offsets(
            [*map(len, ids)]
        )


def _find_safe_split_points(
    data: bytes, offsets: np.ndarray, byte_classes: bytes
) -> np.ndarray:
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[:-2] = (classes[:-1] == _BLANK) & (classes[1:] > _BLANK)
    is_split_point[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _STOP)
    # Don't split at a text's last byte, where the lookahead byte belongs to the next text.
    is_split_point[offsets[1:] - 1] = False
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)


def _get_split_byte_classes(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> bytes | None:
    """Return byte classes for splitting without changing the token ids, or None if that is unsafe."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    if not isinstance(pre_tokenizer, pre_tokenizers.ByteLevel) or not isinstance(
        model, models.BPE
    ):
        return None
    if (
        tokenizer.normalizer
        or pre_tokenizer.add_prefix_space
        or not pre_tokenizer.use_regex
        or model.dropout
    ):
        return None
    has_every_byte = all(byte in vocabulary for byte in pre_tokenizer.alphabet())
    if (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or not has_every_byte
    ):
        return None
    classes = bytearray(_BYTE_CLASSES)
    for added_token in tokenizer.get_added_tokens_decoder().values():
        content = added_token.content.encode()
        is_split_safe = content.isascii() and set(content.translate(_BYTE_CLASSES)) <= {
            _LETTER,
            _OTHER,
        }
        if (
            added_token.lstrip
            or added_token.rstrip
            or added_token.single_word
            or not is_split_safe
        ):
            return None
        classes[content[0]] = 0
    return bytes(classes)
