"""Test tokenization and n-gram hashing against a regex reference."""

import re
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftbook.llm.words import (
    ALPHANUMERIC,
    NON_BLANK,
    Words,
    ngram_hashes,
    rebatch_by_text_size,
)

TEXT_FRAGMENTS = [
    "a",
    "B",
    "é",
    "İ",
    "😀",
    "\x00",
    "_",
    "!",
    " ",
    "\n",
    "\xa0",
    "abcdefgh",
    "12345678",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)
PATTERNS = {
    NON_BLANK: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def tokenize_with_regex(text: str | None, alphabet: bytes) -> list[str]:
    return re.findall(PATTERNS[alphabet], (text or "").encode().lower().decode())


@hypothesis_settings
@given(TEXTS, st.sampled_from(list(PATTERNS)))
def test_tokenization_matches_regex(texts, alphabet):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    actual = [
        words.strings()[start:stop].to_pylist()
        for start, stop in pairwise(words.bounds)
    ]
    assert actual == [tokenize_with_regex(text, alphabet) for text in texts]


@hypothesis_settings
@given(TEXTS, st.integers(1, 4))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, n):
    words = Words(pa.array(texts, pa.string()), NON_BLANK)
    hashes, _ = ngram_hashes(words.hashes(), words.bounds, n, keep_short=True)
    token_lists = [
        tokens for text in texts if (tokens := tokenize_with_regex(text, NON_BLANK))
    ]
    ngrams = [
        tuple(doc[i : i + n])
        for doc in token_lists
        for i in range(max(len(doc) - n + 1, 1))
    ]
    pairs = set(zip(ngrams, hashes.tolist(), strict=True))
    assert len(pairs) == len(set(ngrams)) == len(set(hashes.tolist()))


@pytest.mark.parametrize("batch_rows", [1, 4, 6])
def test_rebatch_keeps_texts_intact_for_any_input_batch_size(batch_rows):
    texts = pa.table({"text": ["aa", None, "b" * 9, "cc", "dd", "e"]})
    batches = rebatch_by_text_size(texts.to_batches(batch_rows), max_bytes=4)
    expected = [["aa", None], ["b" * 9], ["cc", "dd"], ["e"]]
    assert [batch["text"].to_pylist() for batch in batches] == expected
