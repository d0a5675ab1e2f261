"""Test token IDs against the reference tokenizer, and round trips through Simple-8b packing and shard files."""

import os
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from shiftbook.llm import jobs, simple8b
from shiftbook.llm.token_files import (
    EncodedBatch,
    ShardReader,
    read_token_files,
    write_shard,
    write_token_files,
)
from shiftbook.llm.tokenizing import Encoder
from tests.comparing import assert_rows, spark_settings
from tests.llm.made_up import make_documents_df, make_edge_case_documents, generate_text

TEXT_FRAGMENTS = [
    *" \n\t'.,!?-1aZsé漢😀\x00\x1c\x85\xa0\u2003\u3000",
    "  ",
    "\n\n",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), max_size=8
)

hypothesis_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def get_vocabulary_path(filename: str = jobs.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_with_reference_tokenizer(texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(get_vocabulary_path())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, jobs.END_ID] for encoding in encodings]


@pytest.mark.parametrize("literal", [False, True])
@pytest.mark.parametrize("name", [jobs.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_piecewise_encoding_matches_reference_tokenizer(name, literal):
    encoder = Encoder(
        Path(get_vocabulary_path(name)).read_text(), literal, max_pieces=200
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = literal

    @hypothesis_settings
    @given(TEXTS)
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == expected

    assert_ids_match()


def test_packed_words_match_documented_bit_layout():
    packed = simple8b.pack([1, 2, 3, 2**15 - 1, 2**15, 5, 6, -100], block_ids=1024)
    payload_4x15 = 1 | 2 << 15 | 3 << 30 | (2**15 - 1) << 45
    payload_3x20 = 2**15 | 5 << 20 | 6 << 40
    assert packed.words.tolist() == [
        12 << 60 | payload_4x15,
        13 << 60 | payload_3x20,
        2**64 - 1,
    ]
    assert packed.escapes.tolist() == [-100]


@pytest.mark.parametrize("selector", range(16))
def test_pack_chooses_densest_selector(selector):
    ids = [(1 << simple8b.BITS[selector]) // 2] * simple8b.COUNTS[selector]
    assert (simple8b.pack(ids, 1024).words >> 60).tolist() == [selector]


RUNS = st.tuples(
    st.integers(-(2**63), 2**63 - 1), st.integers(0, 64), st.integers(1, 300)
)


@hypothesis_settings
@given(st.lists(RUNS, max_size=8), st.sampled_from([1, 7, 256, 1024]), st.data())
def test_arbitrary_id_slices_round_trip_through_shard(runs, block_ids, data):
    ids = np.array(
        [value >> shift for value, shift, n in runs for _ in range(n)], np.int64
    )
    sink = pa.BufferOutputStream()
    write_shard(
        sink,
        iter([EncodedBatch(pa.array([1]), ids, np.array([len(ids)]))]),
        10**6,
        block_ids,
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    reader = ShardReader(pa.BufferReader(sink.getvalue()))
    assert reader.ids(0, len(ids)).tolist() == ids.tolist()
    assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(sink.getvalue()[:-3]))


def test_edge_case_documents_round_trip_in_order_across_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, generate_text(rng, rng.randrange(90))) for n in rng.sample(range(900), 300)
    ]
    rows += make_edge_case_documents()
    output_dir = tmp_path / "odd [ids] 100%"
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            make_documents_df(spark, rows),
            str(output_dir),
            get_vocabulary_path(),
            jobs.END_ID,
            shard_ids=2000,
        )
    assert len(list(output_dir.glob("shards/*.s8b"))) > 12
    # Simulate a partially written shard left by a lost executor.
    (output_dir / "shards/0000000-00000-lost.s8b").write_bytes(b"half written")

    actual = (
        read_token_files(spark, str(output_dir)).toArrow().sort_by("start").to_pydict()
    )
    expected = list(
        zip(
            [doc_id for doc_id, _ in rows],
            encode_with_reference_tokenizer([text for _, text in rows]),
        )
    )
    assert sorted(zip(actual["doc_id"], actual["ids"]), key=repr) == sorted(
        expected, key=repr
    )
    assert actual["doc_id"] == [
        None,
        None,
        *sorted(n for n, _ in rows if n is not None),
    ]
    assert actual["start"] == list(accumulate(map(len, actual["ids"][:-1]), initial=0))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            make_documents_df(spark, []),
            str(output_dir),
            get_vocabulary_path(),
            jobs.END_ID,
        )


def test_empty_input_returns_no_documents(spark):
    assert_rows(jobs.export_token_ids(make_documents_df(spark, [])), [])


def test_job_digests_match_reference_tokenizer(spark, sample_dir):
    docs = (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    )
    ids = encode_with_reference_tokenizer(docs["text"])
    lengths = [*map(len, ids)]
    checksums = [zlib.crc32(np.array(token_ids, "<u4")) for token_ids in ids]
    expected = list(
        zip(docs["doc_id"], accumulate(lengths, initial=0), lengths, checksums)
    )
    assert_rows(jobs.token_file_digests(spark, sample_dir), expected)
