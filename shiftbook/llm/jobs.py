"""Jobs that run each corpus operator with production settings on a data directory's full tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.decontamination import find_contamination
from shiftbook.llm.domains import DomainModel, fit_domains
from shiftbook.llm.embedding_dedup import find_similar_embeddings
from shiftbook.llm.licences import scan_licences
from shiftbook.llm.minhash import find_near_duplicates
from shiftbook.llm.mixing import plan_mixture
from shiftbook.llm.quality import fit_quality, score_quality
from shiftbook.llm.tables import read_table
from shiftbook.llm.token_files import read_token_files, write_token_files
from shiftbook.llm.toxicity import score_toxicity
from shiftbook.llm.urls import RULES_SCHEMA, apply_url_rules
from shiftbook.sources.metadata import create_local_df
from shiftbook.sources.scratch import new_scratch_path

LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates for a same-size corpus matching `LANGUAGE_WEIGHTS`."""
    docs = read_table(spark, data_dir, "documents")
    plan_df = plan_mixture(docs, fit_languages(spark, data_dir), LANGUAGE_WEIGHTS)
    posterior_cols = {
        f"p_{name}": F.col("posterior")[name] for name in LANGUAGE_WEIGHTS
    }
    return (
        plan_df.withColumns(posterior_cols)
        .fillna(0.0, list(posterior_cols))
        .drop("posterior")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for testing."""
    held_out = _in_fold(0, of=5)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    nearest_example = F.get("evidence", 0)
    return score_toxicity(read_table(spark, data_dir, "documents"), labels).select(
        *_prediction_columns(held_out),
        F.array_join("terms", " ").alias("terms"),
        nearest_example["doc_id"].alias("nearest_example"),
        nearest_example["cosine"].alias("nearest_cosine"),
    )


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token id files, read them back, and return per-document checksums."""
    return export_token_ids(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to `URL_RULES`. Pages that match no rule are allowed."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"),
        create_local_df(spark, URL_RULES, RULES_SCHEMA),
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a third of the labels held out for testing."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = fit_quality(docs, read_labels(spark, data_dir, "quality").filter(~held_out))
    return score_quality(docs, model).select(*_prediction_columns(held_out))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95; mark each group's lowest id as kept."""
    return find_similar_embeddings(read_table(spark, data_dir, "embeddings"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences whose full text or standard notice appears in each document."""
    scanned_df = scan_licences(read_table(spark, data_dir, "documents"))
    licence_names = F.nullif(F.array_join("licences", " AND "), F.lit(""))
    return scanned_df.select("doc_id", licence_names.alias("licences"), "unit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by 4-word shingle Jaccard similarity >= 0.8; mark each group's lowest id as kept."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4
    )


def read_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Read `doc_id` and the given column, aliased to `label`, from the `labels` table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def fit_languages(spark: SparkSession, data_dir: str) -> DomainModel:
    """Fit a language classifier on the `lang` column of the documents in the `labels` table."""
    docs = read_table(spark, data_dir, "documents")
    labelled_ids_df = read_table(spark, data_dir, "labels").select("doc_id")
    language_labels_df = docs.selectExpr("doc_id", "lang AS label").join(
        labelled_ids_df, "doc_id", "left_semi"
    )
    return fit_domains(docs, language_labels_df)


def export_token_ids(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token files, and read back each document's `start`, `n_tokens` and `ids_crc32`.

    `output_dir` defaults to a new scratch directory, and `tokenizer_dir` to `$TOKENIZER_DIR`.
    """
    output_dir = output_dir or new_scratch_path(docs.sparkSession, "token-ids")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(docs, output_dir, tokenizer_file, END_ID)
    return read_token_files(docs.sparkSession, output_dir, as_bytes=True).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _prediction_columns(held_out: Column) -> list[Column | str]:
    predicted = (F.col("score") >= 0.5).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
