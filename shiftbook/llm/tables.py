"""Helpers for reading corpus tables and joining small lookups to them without shuffling text."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.operators.graphs import connected_components
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.sources.filesystem import escape_glob
from shiftbook.sources.scratch import materialize, materialize_with_count

# With a few numeric columns per row, the broadcast hash table takes tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols` to avoid name clashes. Null text becomes empty."""
    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text"), *extra_cols)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 1 MB, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch, and the default limit is 64 MB.
    """
    was_unset = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None
    if was_unset:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "1m")
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def materialize_narrow(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame as one file per core rather than per shuffle partition."""
    return materialize(_repartition_per_core(df), label)


def materialize_for_join(df: DataFrame, label: str) -> DataFrame:
    """Materialize a narrow DataFrame, hinting a broadcast join if small and sort-merge otherwise.

    Materializing also makes it a plain scan, so Spark can split skewed keys on the other side.
    """
    materialized_df, row_count = materialize_with_count(
        _repartition_per_core(df), label, F.lit(True)
    )
    return (
        F.broadcast(materialized_df)
        if row_count <= MAX_BROADCAST_ROWS
        else hint_sort_merge(materialized_df)
    )


def drop_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Drop the rows of `docs` whose `doc_id` is in `rejected`, using a null-safe anti join."""
    rejected_ids = materialize_for_join(
        rejected.select("doc_id").distinct(), "rejected"
    )
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )


def sample_labels(labels: DataFrame, docs: DataFrame, at_most: int) -> DataFrame:
    """Return `doc_id` and `label` for up to `at_most` documents in `docs`, sampled by id hash.

    Null ids and labels are ignored. If an id has several labels, the maximum is used.
    """
    non_null_labels = labels.select(F.col("doc_id").cast("long"), "label").dropna()
    matched_labels = (
        non_null_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(
            hint_sort_merge(select_texts(docs).select("doc_id")), "doc_id", "left_semi"
        )
    )
    materialized_df, row_count = materialize_with_count(
        _repartition_per_core(matched_labels), "labels", F.lit(True)
    )
    return materialize_for_join(
        sample_by_hash(materialized_df, row_count, F.xxhash64("doc_id"), at_most),
        "drawn",
    )


def sample_by_hash(
    df: DataFrame, row_count: int, hash_col: Column, size: int
) -> DataFrame:
    """Sample the `size` rows, out of `row_count`, with the smallest 64-bit `hash_col`.

    Hashes are uniformly distributed, so the scan can filter down to about twice the sample size.
    """
    max_hash = 2.0**64 * ((2 * size + 100) / max(row_count, 1) - 0.5)
    return df.filter(hash_col <= max_hash).orderBy(hash_col).limit(size)


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Label each `node` of the (`a`, `b`) edges with the smallest node in its `component`."""
    members = materialize_narrow(connected_components(edges), "members")
    component_ids = members.groupBy("leader").agg(F.min("node").alias("component"))
    return members.join(materialize_for_join(component_ids, "names"), "leader").select(
        "node", "component"
    )


def _repartition_per_core(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
