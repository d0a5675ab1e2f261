"""Test phrase and proximity search against a brute-force reference."""

import random

import pytest

from shiftbook.llm import jobs, jobs_sql
from shiftbook.llm.decontamination import find_contamination, measure_overlap
from shiftbook.llm.postings import find_passages, index_documents
from shiftbook.llm.words import ALPHANUMERIC
from shiftbook.sources.scratch import materialize
from tests.comparing import assert_rows
from tests.llm.made_up import (
    assert_matches_corpus_sql,
    make_documents_df,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    make_df,
    with_conflicting_columns,
)
from tests.llm.test_words import tokenize_with_regex


def make_benchmark_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "item_id long, text string", rows))


def flat(overlap_df):
    return overlap_df.withColumn("item_ids", overlap_df.item_ids.cast("string"))


def brute_force_contamination(
    text: str, items: list[tuple], ngram_size: int, slop: int
) -> tuple:
    words = tokenize_with_regex(text, ALPHANUMERIC)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize_with_regex(item, ALPHANUMERIC)
        for offset in range(max(len(item) - ngram_size + 1, bool(item))):
            ngram = item[offset : offset + ngram_size]
            for start in (i for i, word in enumerate(words) if word == ngram[0]):
                remaining = list(ngram)
                for end, word in enumerate(
                    words[start : start + len(ngram) + slop], start + 1
                ):
                    remaining = remaining[word == remaining[0] :]
                    if not remaining:
                        matched_positions.update(range(start, end))
                        matched_ids.add(item_id)
                        break
    return (
        len(words),
        len(matched_positions),
        str(sorted(matched_ids - {None})),
        bool(matched_positions),
    )


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_with_small_segments_and_blocks(spark, slop):
    rng = random.Random(slop)
    docs = [(n, generate_text(rng, rng.randrange(60), variety=7)) for n in range(150)]
    items = [
        (n % 11, generate_text(rng, rng.randrange(3, 12), variety=7)) for n in range(14)
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "W6"),
        (23, "never seen"),
        (None, "w5 w5"),
        items[0],
    ]
    index_df = materialize(
        index_documents(make_documents_df(spark, docs), segment_bytes=700), "postings"
    )
    passages_df = find_passages(
        index_df, make_benchmark_df(spark, items), 5, slop, block_bytes=150
    )
    expected = [
        (doc_id, *brute_force_contamination(text, items, 5, slop))
        for doc_id, text in docs
    ]
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_rows(flat(measure_overlap(index_df, passages_df)), expected)


def test_multi_block_search_scans_index_once_without_collecting_text(
    spark, monkeypatch
):
    texts = [(n, f"a{n} b{n} c{n}") for n in range(12)]
    stored_df = materialize(
        index_documents(make_documents_df(spark, texts)), "postings"
    )
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def forbid_string_columns(action):
        def wrapper(df, *args):
            assert "string" not in df.schema.simpleString()
            return action(df, *args)

        return wrapper

    index_df = stored_df.mapInArrow(count_rows, stored_df.schema)
    df_class = type(stored_df)
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toLocalIterator", "toPandas"):
            patch.setattr(
                df_class, name, forbid_string_columns(getattr(df_class, name))
            )
        passages_df = find_passages(
            index_df, make_benchmark_df(spark, texts), block_bytes=30
        )
    result_df = passages_df.select("doc_id", "item_id", "start", "end")
    assert_rows(result_df, [(n, n, 0, 3) for n, _ in texts])
    assert rows_scanned.value == stored_df.count()


def test_passages_report_offsets_and_exact_match_flag(spark):
    docs = enumerate(
        ["So: One, two; THREE four!", "one two and three", "one two", "three"], 1
    )
    index_df = materialize(
        index_documents(make_documents_df(spark, docs).coalesce(1)), "postings"
    )
    passages_df = find_passages(
        index_df, make_benchmark_df(spark, [(7, "one two three four")]), 3, slop=1
    )
    assert_rows(
        passages_df.select("doc_id", "item_id", "start", "end", "exact"),
        [(1, 7, 1, 5, True), (2, 7, 0, 4, False)],
    )


def test_edge_case_documents_are_fully_scanned_and_yield_one_row_each(spark):
    docs = make_edge_case_documents()
    items = [
        (1, " ".join(dict(docs)[9004].split()[-12:])),
        (2, "The same"),
        (3, "text"),
    ]
    expected = [
        (doc_id, *brute_force_contamination(text, items, 10, 0))
        for doc_id, text in docs
    ]
    assert sum(row[-1] for row in expected) == 4
    assert_rows(
        flat(
            find_contamination(
                make_documents_df(spark, docs), make_benchmark_df(spark, items)
            )
        ),
        expected,
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        flat(
            find_contamination(
                make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
            )
        ),
        [],
    )
    result_df = find_contamination(
        make_documents_df(spark, [(1, "a"), (2, None)]), make_benchmark_df(spark, [])
    )
    assert_rows(flat(result_df), [(1, 1, 0, "[]", False), (2, 0, 0, "[]", False)])


def test_indexing_does_not_shuffle(spark):
    assert "Exchange" not in get_executed_plan(
        index_documents(make_documents_df(spark, [(1, "a")]))
    )


def test_job_matches_reference_sql(spark, sample_dir):
    overlap_df = jobs.benchmark_overlap(spark, sample_dir)
    assert_matches_corpus_sql(overlap_df, jobs_sql.BENCHMARK_OVERLAP_SQL, sample_dir)
