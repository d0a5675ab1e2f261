"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

import random
from pathlib import Path

import pytest

import corpus_pipeline
from shiftbook.llm.jobs import LANGUAGE_WEIGHTS
from shiftbook.sources.scratch import materialize
from tests.comparing import assert_rows, to_row_multiset
from tests.llm.made_up import (
    INSULTS,
    make_edge_case_documents,
    generate_text,
    insert_words_randomly,
    make_df,
    with_conflicting_columns,
)

LANGUAGES = list(LANGUAGE_WEIGHTS)


def write_corpus(
    spark, data_dir: Path, docs: list[tuple], labels: list[tuple], items: list
) -> str:
    tables = {
        "documents": make_df(spark, "lang string, doc_id long, text string", docs),
        "labels": make_df(spark, "doc_id long, toxic int", labels),
        "benchmark": make_df(spark, "item_id long, text string", enumerate(items)),
    }
    for name, df in tables.items():
        with_conflicting_columns(df).write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_exactly_its_injected_defects(spark, tmp_path):
    rng = random.Random(0)
    question = generate_text(rng, 30, "exam")
    texts = {
        n: generate_text(rng, rng.randrange(100, 140), LANGUAGES[n % 4])
        for n in range(2000)
    }
    toxic_ids = range(0, 2000, 11)
    duplicated_ids = range(1, 2000, 110)
    contaminated_ids = range(2, 2000, 110)
    texts |= {
        n: insert_words_randomly(rng, texts[n], rng.choices(INSULTS, k=2))
        for n in toxic_ids
    }
    texts |= {
        n + 4000: insert_words_randomly(rng, texts[n], ["typo"] * (n % 4 // 2))
        for n in duplicated_ids
    }
    texts |= {
        n: f"{texts[n]} {' '.join(question.upper().split()[5:15])}"
        for n in contaminated_ids
    }
    texts[3] += " " + " ".join(question.split()[:9])
    rows = [(LANGUAGES[n % 4], n, text) for n, text in texts.items()]
    rows += [
        (None, n, text and text.replace(" ", ""))
        for n, text in make_edge_case_documents()
    ]
    labels = [(n, int(n in toxic_ids)) for n in range(1000)]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [question, None])

    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows_before, docs_df = to_row_multiset(docs_df), materialize(
            stage(spark, docs_df, data_dir), name
        )
        assert (
            docs_df.dtypes == input_df.dtypes
            and not to_row_multiset(docs_df) - rows_before
        )
        removed_ids[name] = {row[1] for row in rows_before - to_row_multiset(docs_df)}
    assert removed_ids["toxicity"] == set(toxic_ids)
    assert removed_ids["near_duplicates"] == {9006, *(n + 4000 for n in duplicated_ids)}
    assert removed_ids["decontamination"] == set(contaminated_ids)
    shares = docs_df.toPandas().lang.value_counts(normalize=True).to_dict()
    assert shares == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)
    assert to_row_multiset(
        corpus_pipeline.run(spark, data_dir).select("doc_id")
    ) == to_row_multiset(docs_df.select("doc_id"))


def test_handles_empty_corpus(spark, tmp_path):
    assert_rows(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])), []
    )
