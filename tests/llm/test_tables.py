"""Test label sampling, size-based broadcast joins and session config handling."""

import pytest
from pyspark.sql import functions as F

from shiftbook.llm import tables
from shiftbook.llm.tables import drop_documents, sample_labels, small_batches
from tests.comparing import assert_rows, to_row_multiset
from tests.llm.made_up import make_documents_df, get_executed_plan


def test_samples_labelled_documents_with_smallest_hashes(spark):
    docs_df = spark.range(0, 9000, 3).selectExpr("id AS doc_id", "'' AS text")
    labels_df = spark.range(0, 9000, 2).selectExpr("id AS doc_id", "1 AS label")
    expected_df = (
        labels_df.filter("doc_id % 3 = 0").orderBy(F.xxhash64("doc_id")).limit(20)
    )
    assert to_row_multiset(
        sample_labels(labels_df.union(labels_df), docs_df, 20)
    ) == to_row_multiset(expected_df)


@pytest.mark.parametrize("limit", [1, 2])
def test_broadcasts_ids_only_within_row_limit(spark, monkeypatch, limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", limit)
    docs_df = make_documents_df(spark, [(1, "a"), (2, "b"), (2, "b"), (None, "c")])
    filtered_df = drop_documents(docs_df, docs_df.filter("text > 'a'"))
    assert ("Broadcast" in get_executed_plan(filtered_df)) == (limit == 2)
    assert_rows(filtered_df.select("doc_id"), [(1,)])


def test_small_batches_restores_session_config(spark):
    original_conf = spark.conf.getAll
    with small_batches(spark):
        assert spark.conf.getAll != original_conf
    assert spark.conf.getAll == original_conf
