"""Convert raw documents to token ID files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
labelled documents and the benchmark. Every stage except the last returns a subset of its input rows
with all columns unchanged. Filtering is keyed on `doc_id`: rows with the same ID, or a null ID, are
dropped together. Null and empty texts are never flagged as toxic, duplicate or contaminated, and
empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shiftbook.llm import jobs
from shiftbook.llm.decontamination import find_contamination
from shiftbook.llm.minhash import find_near_duplicates, keep_representatives
from shiftbook.llm.mixing import apply_mixture, plan_mixture
from shiftbook.llm.tables import drop_documents, read_table
from shiftbook.llm.toxicity import score_toxicity
from shiftbook.session import build_session
from shiftbook.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5."""
    labels = jobs.read_labels(spark, sf_dir, "toxic")
    scores = score_toxicity(
        docs, labels, labelled_docs=read_table(spark, sf_dir, "documents")
    )
    return drop_documents(docs, scores.filter("score >= 0.5"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return keep_representatives(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or all of a shorter item."""
    overlap = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return drop_documents(docs, overlap.filter("contaminated"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample roughly the largest corpus with the target language weights, without replacement."""
    plan = plan_mixture(
        docs, jobs.fit_languages(spark, sf_dir), jobs.LANGUAGE_WEIGHTS, max_rate=1
    )
    return apply_mixture(docs, plan)


def write_token_ids(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as token files and return each document's location and checksum."""
    return jobs.export_token_ids(docs, folder)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_languages),
    ("token_ids", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet.

    Token files are written to `output_dir`, which defaults to a new scratch directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (export_name, export_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return materialize(export_stage(spark, docs, sf_dir, output_dir), export_name)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="a folder of documents, labels and benchmark"
    )
    parser.add_argument("--out", required=True, help="a new folder for the token files")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many threads"
    )
    arguments = parser.parse_args(argv)
    manifest_df = run(build_session(arguments.cores), arguments.data, arguments.out)
    manifest_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
