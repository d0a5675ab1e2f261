"""Positional inverted index with phrase and proximity search.

The index is a regular table that is built once and reused across searches. It is partitioned by
document: each `segment` covers a few megabytes of text, with word positions numbered consecutively
across its documents. A segment has one row per `term` with its `positions`, plus one null-term row
listing its `doc_ids` and their `lengths` in words. Building the index therefore needs no shuffle,
and posting lists are bounded by the segment size, however frequent the term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.arrays import (
    counts_to_offsets,
    from_lists,
    offsets_to_row_indices,
    chunk_by_size,
    concat_ranges,
    to_lists,
)
from shiftbook.llm.tables import materialize_for_join, select_texts
from shiftbook.llm.words import ALPHANUMERIC, Words, rebatch_by_text_size
from shiftbook.sources.filesystem import arrow_uri, escape_glob
from shiftbook.sources.scratch import materialize, new_scratch_path

_INDEX_SCHEMA = "segment long, term string, positions array<int>, doc_ids array<long>, lengths array<long>"
_BLOCKS_SCHEMA = "item_ids array<string>, vocabulary array<string>, terms array<int>, lengths array<long>"
_PASSAGES_SCHEMA = "segment long, slot long, doc_id long, start long, end long, exact boolean, item_id string"

_MAX_WINDOWS_PER_BATCH = 1 << 16
_MAX_CANDIDATES_PER_BATCH = 1 << 20


def index_documents(docs: DataFrame, segment_bytes: int = 4 << 20) -> DataFrame:
    """Build an inverted index of every word in `text`. Materialize the result before searching it.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each row
    is a separate document regardless of its id, and a null text has no words.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment_id = TaskContext.get().partitionId() << 32
        for segment_id, batch in enumerate(
            rebatch_by_text_size(batches, segment_bytes), first_segment_id
        ):
            yield from _build_inverted_index(segment_id, batch).to_batches()

    return select_texts(docs).mapInArrow(index_partition, _INDEX_SCHEMA)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `n_words`, uniquely keyed by `segment` and `slot`."""
    exploded_docs = F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias(
        "slot", "document"
    )
    return index.select("segment", exploded_docs).selectExpr(
        "segment", "slot", "document.doc_ids AS doc_id", "document.lengths AS n_words"
    )


def find_passages(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find passages that match any sliding window of `window_words` words in an item's `text`.

    Shorter items form a single window, and items with no words are ignored. A window matches where
    its words appear in order with at most `slop` intervening words, and is `exact` if there are none.
    Overlapping matches with the same `item_id` and `exact` flag are merged into one row, with the
    document's `segment`, `slot` and `doc_id` and the zero-based word range [`start`, `end`).

    Executors tokenize the items and write them to scratch storage in blocks of about `block_bytes`.
    The index is scanned once, and each segment's task reads one block at a time.
    """
    spark = index.sparkSession
    id_type = items.schema["item_id"].dataType
    blocks_path = new_scratch_path(spark, "item-blocks")
    _blocks(items, block_bytes).write.option("maxRecordsPerFile", 1).parquet(
        blocks_path
    )
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(escape_glob(blocks_path))
    uri = arrow_uri(spark, blocks_path)
    # Include the null term so the join retains each segment's document list.
    query_term = F.explode(
        F.array_append("vocabulary", F.lit(None).cast("string"))
    ).alias("wanted")
    query_terms = materialize_for_join(blocks.select(query_term).distinct(), "wanted")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        for block in _read_blocks(uri):
            yield from _search_segment(rows, block, window_words, slop).to_batches()

    passages = (
        index.join(query_terms, F.col("term").eqNullSafe(F.col("wanted")), "left_semi")
        .groupBy("segment")
        .applyInArrow(search, _PASSAGES_SCHEMA)
        .withColumn("item_id", F.col("item_id").cast(id_type))
    )
    return materialize(passages, "passages")


def _blocks(items: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize items into one row per block, with ids, word counts and dictionary-encoded terms."""

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, block_bytes):
            words = Words(batch["text"], ALPHANUMERIC)
            encoded = words.strings().cast(pa.string()).dictionary_encode()
            block = {
                "item_ids": batch["item_id"],
                "vocabulary": encoded.dictionary,
                "terms": encoded.indices,
                "lengths": np.diff(words.bounds),
            }
            yield pa.record_batch(
                {
                    name: to_lists(values, [0, len(values)])
                    for name, values in block.items()
                }
            )

    item_texts = items.select(
        F.col("item_id").cast("string"), F.make_valid_utf8("text").alias("text")
    )
    item_texts = item_texts.dropna(subset="text")
    total_bytes = item_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (
        item_texts.distinct()
        .repartition(total_bytes // block_bytes + 1)
        .mapInArrow(tokenize, _BLOCKS_SCHEMA)
    )


def _read_blocks(uri: str) -> Iterator[pa.RecordBatch]:
    fs, blocks_path = FileSystem.from_uri(uri)
    for file in fs.get_file_info(FileSelector(blocks_path)):
        if file.extension == "parquet":
            with fs.open_input_file(file.path) as source:
                yield from pq.ParquetFile(source).iter_batches(1, use_threads=False)


def _build_inverted_index(segment_id: int, batch: pa.RecordBatch) -> pa.Table:
    words = Words(batch["text"], ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    terms = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(terms << 32 | np.arange(len(terms))).astype(np.int32)
    postings = {
        "segment": np.full(len(encoded.dictionary), segment_id),
        "term": encoded.dictionary.cast(pa.string()),
        "positions": to_lists(positions, counts_to_offsets(np.bincount(terms))),
    }
    documents = {
        "segment": [segment_id],
        "doc_ids": to_lists(batch["doc_id"], [0, len(batch)]),
        "lengths": to_lists(np.diff(words.bounds), [0, len(batch)]),
    }
    return pa.concat_tables(
        [pa.table(postings), pa.table(documents)], promote_options="default"
    )


class _Segment:
    """A segment's postings for the query terms, stored as a sorted array of (term, position) keys."""

    def __init__(self, rows: pa.Table, vocabulary: pa.Array):
        documents = rows.filter(rows["term"].is_null())
        self.doc_ids = pc.list_flatten(documents["doc_ids"])
        self.doc_bounds = counts_to_offsets(from_lists(documents["lengths"])[0])
        posting_lists = (
            rows["positions"].take(pc.index_in(vocabulary, rows["term"])).fill_null([])
        )
        self.positions, self.term_bounds = from_lists(posting_lists)
        keys = offsets_to_row_indices(self.term_bounds) << 32 | self.positions
        self._keys = np.append(keys, np.iinfo(np.int64).max >> 1)

    def next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's next occurrence at or after a position, or a very large value if none."""
        return self._keys[np.searchsorted(self._keys, (terms << 32) + positions)] - (
            terms << 32
        )

    def slots(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.doc_bounds, positions, "right") - 1

    def occurrences(self, windows: np.ndarray, slop: int) -> Iterator[np.ndarray]:
        """Yield (window index, start, end) arrays for the matches of equal-length term windows."""
        frequency = np.diff(self.term_bounds)[windows]
        rarest_first = np.argsort(frequency, axis=1)
        anchor_counts = frequency.min(axis=1)
        for chunk in chunk_by_size(
            anchor_counts * (slop + 1), _MAX_CANDIDATES_PER_BATCH
        ):
            window_idx = np.arange(chunk.start, chunk.stop)
            rarest_terms = windows[window_idx, rarest_first[window_idx, 0]]
            anchors = self.positions[
                concat_ranges(self.term_bounds[rarest_terms], anchor_counts[chunk])
            ]
            window_idx = np.repeat(window_idx, anchor_counts[chunk] * (slop + 1))
            start = (anchors[:, None] - np.arange(slop + 1)).ravel() - rarest_first[
                window_idx, 0
            ]
            window_idx = window_idx[start >= 0]
            start = start[start >= 0]
            for offsets in rarest_first.T[1:]:
                expected_pos = start + offsets[window_idx]
                within_slop = (
                    self.next_position(
                        windows[window_idx, offsets[window_idx]], expected_pos
                    )
                    <= expected_pos + slop
                )
                window_idx = window_idx[within_slop]
                start = start[within_slop]
            end = start
            for offset, terms in enumerate(windows.T):
                next_pos = self.next_position(terms[window_idx], end)
                in_order = next_pos <= start + offset + (slop if offset else 0)
                window_idx = window_idx[in_order]
                start = start[in_order]
                end = next_pos[in_order] + 1
            yield np.stack([window_idx, start, end])[
                :, self.slots(start) == self.slots(end - 1)
            ]


def _search_segment(
    rows: pa.Table, block: pa.RecordBatch, window_words: int, slop: int
) -> pa.Table:
    segment = _Segment(rows, block["vocabulary"].flatten())
    terms = from_lists(block["terms"])[0].astype(np.int64)
    lengths = from_lists(block["lengths"])[0]
    item_offsets = counts_to_offsets(lengths)
    matches = [np.empty((3, 0), np.int64)]
    for length in np.unique(np.minimum(lengths[lengths > 0], window_words)):
        window_counts = np.where(
            np.minimum(lengths, window_words) == length, lengths - length + 1, 0
        )
        window_starts = concat_ranges(item_offsets[:-1], window_counts)
        item_idx = offsets_to_row_indices(counts_to_offsets(window_counts))
        for chunk in chunk_by_size(
            np.ones(len(window_starts), int), _MAX_WINDOWS_PER_BATCH
        ):
            windows = terms[window_starts[chunk, None] + np.arange(length)]
            for window_idx, start, end in segment.occurrences(windows, slop):
                group_key = 2 * item_idx[chunk][window_idx] + (end - start == length)
                matches.append(_merge_overlaps(group_key, start, end))
    group_key, start, end = _merge_overlaps(*np.concatenate(matches, axis=1))
    slot = segment.slots(start)
    return pa.table(
        {
            "segment": pa.repeat(rows["segment"][0], len(slot)),
            "slot": slot,
            "doc_id": segment.doc_ids.take(slot),
            "start": start - segment.doc_bounds[slot],
            "end": end - segment.doc_bounds[slot],
            "exact": group_key % 2 == 1,
            "item_id": block["item_ids"].flatten().take(group_key // 2),
        }
    )


def _merge_overlaps(
    group_key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    start = np.sort(group_key << 32 | start)
    end = np.sort(group_key << 32 | end)
    is_span_start = np.ones(len(start), bool)
    is_span_start[1:] = start[1:] >= end[:-1]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    return np.stack([start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF])
