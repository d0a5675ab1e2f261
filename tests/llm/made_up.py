"""Small test corpora. All text is synthetic, including the abusive examples."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.sources.metadata import create_local_df
from tests.comparing import assert_same_rows, to_row_multiset

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "cell col component copies count digest kept key label node part parts rate row score segment "
    "shard size term terms"
).split()

INSULTS = ("blockhead", "dolt", "nitwit", "tölpel")


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add all `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))


def generate_text(
    rng: random.Random, n_words: int, prefix: str = "w", variety: int = 2000
) -> str:
    return " ".join(f"{prefix}{int(variety ** rng.random())}" for _ in range(n_words))


def insert_words_randomly(
    rng: random.Random, text: str, extra_words: Sequence[str]
) -> str:
    words = text.split()
    for word in extra_words:
        words.insert(rng.randint(0, len(words)), word)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return null, blank, huge and duplicate texts with null, negative, extreme and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t "),
        (9004, generate_text(random.Random(0), 250_000)),
        (9005, "x" * 700_000),
        (9006, "twice the same"),
        (9006, "twice the same"),
        (None, "nobody's text"),
        (None, None),
        (-(2**63), "ŻÓŁW İ 😀 \x00 漢字"),
    ]


def assert_matches_corpus_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'"
            )
        expected = pa.table(connection.sql(sql))
        actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_row_multiset(actual), to_row_multiset(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
