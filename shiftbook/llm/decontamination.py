"""Detect benchmark contamination in training documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.postings import find_passages, index_documents, indexed_documents
from shiftbook.llm.tables import small_batches, materialize_narrow
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.sources.scratch import materialized_for_now

_DOCUMENT_KEY = ["segment", "slot"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Index `docs`, search for every word n-gram in `benchmark`, and apply `measure_overlap`.

    To check one corpus against several benchmarks, reuse the index from `index_documents` and call
    `find_passages` and `measure_overlap` for each benchmark.
    """
    index_context = materialized_for_now(index_documents(docs), "postings")
    with small_batches(docs.sparkSession), index_context as index:
        passages = find_passages(index, benchmark, window_words, slop)
        return materialize_narrow(measure_overlap(index, passages), "overlap")


def measure_overlap(index: DataFrame, passages: DataFrame) -> DataFrame:
    """Return the matched word count and matching benchmark items for each indexed document.

    `n_hit` is how many of the document's `n_words` are covered by a passage, counting overlaps
    once. A document with any hit is `contaminated`. `item_ids` is deduplicated and sorted.
    Duplicate documents each get a row, and null or empty texts are never contaminated. An item
    with a null id counts towards `n_hit` but is omitted from `item_ids`. If the benchmark is empty,
    no document is contaminated.
    """
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    hits_df = (
        passages.withColumn("new_words", new_words)
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    return (
        indexed_documents(index)
        .join(hint_sort_merge(hits_df), _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            F.coalesce(F.array_sort("item_ids"), F.array()).alias("item_ids"),
            F.col("n_hit").isNotNull().alias("contaminated"),
        )
    )
