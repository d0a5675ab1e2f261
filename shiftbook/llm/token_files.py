"""Parallel writer and reader for the binary token id files used by training jobs.

A folder contains `shards/*.s8b` and a Parquet `manifest` that lists them in order. A shard consists
of little-endian 64-bit integers:

    words      the Simple-8b words of all blocks
    escapes    ids too wide for a word
    offsets    (word offset, escape offset) at the start of each block and the end of the last
    documents  (doc_id, 1 if doc_id is null, end offset of its ids) for each document
    trailer    ids per block; the counts of words, escapes, offsets and documents; `MAGIC`

Each task attempt writes to unique file names, and Spark commits only the manifest rows of the
successful attempt. Orphaned files from a lost executor are therefore never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.llm import simple8b
from shiftbook.llm.arrays import chunk_by_size, to_lists
from shiftbook.llm.tables import small_batches, select_texts
from shiftbook.llm.tokenizing import Encoder
from shiftbook.llm.words import rebatch_by_text_size
from shiftbook.sources.filesystem import arrow_uri, escape_glob

MAGIC = b"S8BIDS01"

_MAX_TEXT_BYTES_PER_BATCH = 2 << 20
_MAX_IDS_PER_BATCH = 1 << 18
_TRAILER_BYTES = 5 * 8 + len(MAGIC)


class EncodedBatch(NamedTuple):
    """A batch of documents with their concatenated token ids and per-document end offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    ends: np.ndarray


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    literal_specials: bool = False,
    shard_ids: int = 1 << 26,
    ids_per_block: int = 1024,
) -> None:
    """Tokenize each `text` in full, append `end_id`, and write the ids in ascending `doc_id` order.

    Every row is a document: null text is treated as empty, null ids sort first, and duplicate ids
    are ordered deterministically. A shard rolls over at a document boundary once it holds
    `shard_ids` ids. `folder` must be accessible to all executors and have no existing manifest.
    `tokenizer_file` is read on the driver. Empty input produces an empty manifest.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Python workers reuse broadcast values across tasks, which preserves the encoder's cache.
    encoder_holder = docs.sparkSession.sparkContext.broadcast(SimpleNamespace(own=None))
    shards_uri = arrow_uri(docs.sparkSession, f"{folder}/shards")

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[EncodedBatch]:
        for batch in rebatch_by_text_size(
            batches, min(_MAX_TEXT_BYTES_PER_BATCH, shard_ids)
        ):
            encoder_holder.value.own = encoder_holder.value.own or Encoder(
                tokenizer_json, literal_specials
            )
            ids, bounds = encoder_holder.value.own.encode(batch["text"])
            ends = bounds[1:] + np.arange(1, len(bounds))
            yield EncodedBatch(
                batch["doc_id"], np.insert(ids, bounds[1:], end_id), ends
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        fs.create_dir(root)
        partition_id = TaskContext.get().partitionId()
        encoded_batches = encode_batches(batches)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = f"{partition_id:07d}-{shard_index:05d}-{uuid.uuid4().hex}.s8b"
            with fs.open_output_stream(f"{root}/{name}") as file:
                counts = write_shard(
                    file,
                    chain([first_batch], encoded_batches),
                    shard_ids,
                    ids_per_block,
                )
            yield pa.record_batch(
                [[name], *([n] for n in counts)], ["name", "documents", "ids"]
            )

    # Sort before encoding, because the texts are smaller than their token ids.
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_docs = (
        select_texts(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    manifest = sorted_docs.mapInArrow(
        write_partition, "name string, documents long, ids long"
    )
    with small_batches(docs.sparkSession):
        manifest.write.parquet(f"{folder}/manifest")
    encoder_holder.destroy()


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, its `start` token offset across all shards, and its `ids`.

    `ids` is an array or, with `as_bytes`, a binary value of little-endian unsigned 32-bit integers.
    """
    shards_uri = arrow_uri(spark, f"{folder}/shards")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['name']}") as file:
                shard = ShardReader(file)
                for chunk in chunk_by_size(np.diff(shard.bounds), _MAX_IDS_PER_BATCH):
                    bounds = shard.bounds[chunk.start : chunk.stop + 1]
                    ids = shard.ids(bounds[0], bounds[-1])
                    ids_column = (_to_bytes if as_bytes else to_lists)(
                        ids, bounds - bounds[0]
                    )
                    columns = [
                        shard.doc_ids[chunk],
                        bounds[:-1] + entry["start"],
                        ids_column,
                    ]
                    yield pa.record_batch(columns, ["doc_id", "start", "ids"])

    manifest = spark.read.parquet(escape_glob(f"{folder}/manifest"))
    # The unpartitioned window is safe because there is only one row per shard.
    start = F.sum("ids").over(Window.orderBy("name")) - F.col("ids")
    entries = manifest.select("name", start.alias("start")).repartition(
        max(1, manifest.count())
    )
    ids_type = "binary" if as_bytes else "array<long>"
    return entries.mapInArrow(
        read_partition, f"doc_id long, start long, ids {ids_type}"
    )


def write_shard(
    file: pa.NativeFile,
    encoded_batches: Iterator[EncodedBatch],
    shard_ids: int,
    ids_per_block: int,
) -> tuple[int, int]:
    """Stream documents into a shard until it is full, and return the document and id counts."""
    escapes = []
    offsets = [np.zeros((1, 2), np.int64)]
    documents = []

    def write_blocks(ids: np.ndarray) -> None:
        step = ids_per_block * max(1, _MAX_IDS_PER_BATCH // ids_per_block)
        for start in range(0, len(ids), step):
            packed = simple8b.pack(ids[start : start + step], ids_per_block)
            file.write(packed.words.astype("<u8").tobytes())
            escapes.append(packed.escapes)
            offsets.append(packed.offsets[1:] + offsets[-1][-1])

    buffered_ids, n_ids = np.empty(0, np.uint32), 0
    for doc_ids, ids, ends in encoded_batches:
        null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
        documents.append(
            np.column_stack([doc_ids.fill_null(0), null_mask, ends + n_ids])
        )
        buffered_ids = np.concatenate([buffered_ids, ids])
        n_ids = n_ids + len(ids)
        full_blocks, buffered_ids = np.split(
            buffered_ids, [len(buffered_ids) // ids_per_block * ids_per_block]
        )
        write_blocks(full_blocks)
        if n_ids >= shard_ids:
            break
    write_blocks(buffered_ids)

    n_documents = sum(map(len, documents))
    trailer = np.array(
        [ids_per_block, *offsets[-1][-1], sum(map(len, offsets)), n_documents]
    )
    for section in (*escapes, *offsets, *documents, trailer):
        file.write(section.astype("<i8").tobytes())
    file.write(MAGIC)
    return n_documents, n_ids


class ShardReader:
    """Reader for one shard. Document `doc_ids[i]` spans offsets `bounds[i]` to `bounds[i + 1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER_BYTES, max(0, file.size() - _TRAILER_BYTES))
        if not trailer.endswith(MAGIC):
            raise ValueError("not a complete shard of token ids")
        counts = np.frombuffer(trailer, "<i8", 5).tolist()
        self._block_ids, self._n_words, n_escapes, n_offsets, n_documents = counts
        tables = self._read(self._n_words + n_escapes, 2 * n_offsets + 3 * n_documents)
        self._offsets = tables[: 2 * n_offsets].reshape(-1, 2)
        doc_ids, null_mask, ends = tables[2 * n_offsets :].reshape(-1, 3).T
        self.doc_ids = pa.array(doc_ids, mask=null_mask == 1)
        self.bounds = np.append(0, ends)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        word_offset, escape_offset = self._offsets[start_block]
        n_words, n_escapes = self._offsets[stop_block] - self._offsets[start_block]
        words = self._read(word_offset, n_words).view("<u8")
        ids = simple8b.unpack(
            words, self._read(self._n_words + escape_offset, n_escapes)
        )
        return ids[start - start_block * self._block_ids :][: stop - start]

    def _read(self, offset: int, count: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at(8 * count, 8 * offset), "<i8")


def _to_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(4 * bounds.astype(np.int32)),
        pa.py_buffer(ids.astype("<u4")),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
