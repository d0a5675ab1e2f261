"""Reading, validating and joining the lookup tables for roster codes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.errors import DuplicateKeyError
from shiftbook.operators.batches import union_batches
from shiftbook.schemas import LOOKUP_TABLES
from shiftbook.sources.inputs import read_input
from shiftbook.sources.metadata import collect_bounded

MAX_BROADCAST_BYTES = 32 << 20

_LOOKUP_KEYS = {
    "areas": "cost_centre",
    "absence_codes": "absence_code",
    "shift_codes": "work_code",
}


@dataclass(frozen=True)
class Lookups:
    """The reference data needed to build attendance from rosters and punches."""

    areas: DataFrame
    absence_codes: DataFrame
    shift_codes: DataFrame
    delegations: DataFrame

    @classmethod
    def checked(cls, delegations: DataFrame, **code_tables: DataFrame) -> Lookups:
        """Build lookups from DataFrames, validated by `validate_code_tables`."""
        return cls(delegations=delegations, **validate_code_tables(**code_tables))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Lookups:
        """Read and validate the lookups from an input directory."""
        return cls.checked(
            **{name: read_input(spark, data_dir, name) for name in LOOKUP_TABLES}
        )


def read_code_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one code table from an input directory, validated by `validate_code_tables`."""
    return validate_code_tables(**{name: read_input(spark, data_dir, name)})[name]


def validate_code_tables(**tables: DataFrame) -> dict[str, DataFrame]:
    """Reject code tables with duplicate keys, and add a broadcast hint to the small ones.

    A single query profiles all tables. Those too large to broadcast fall back to a shuffle join.
    """
    entries = union_batches(
        table.select(
            F.lit(name).alias("table"),
            F.col(_LOOKUP_KEYS[name]).cast("string").alias("key"),
            F.octet_length(F.to_json(F.struct("*"))).alias("bytes"),
        )
        for name, table in tables.items()
    )
    table_stats = (
        entries.groupBy("table", "key")
        .agg(F.count("*").alias("copies"), F.sum("bytes").alias("bytes"))
        .groupBy("table")
        .agg(
            F.sum("bytes").alias("bytes"),
            F.min(F.when(F.col("copies") > 1, F.col("key"))).alias("repeated"),
        )
    )
    oversized_tables = set()
    for name, size_bytes, duplicate_key in collect_bounded(table_stats):
        if duplicate_key is not None:
            raise DuplicateKeyError(
                f"{name} lists {_LOOKUP_KEYS[name]} {duplicate_key!r} more than once"
            )
        if size_bytes > MAX_BROADCAST_BYTES:
            oversized_tables.add(name)
    return {
        name: table if name in oversized_tables else F.broadcast(table)
        for name, table in tables.items()
    }


def join_listed(rows: DataFrame, code_table: DataFrame, key: str) -> DataFrame:
    """Left-join a code table, adding its values as `listed_<column>` and a `<key>_listed` flag.

    The flag distinguishes a matched code with a null value from an unmatched code.
    """
    value_columns = [
        F.col(name).alias(f"listed_{name}")
        for name in code_table.columns
        if name != key
    ]
    lookup_df = code_table.select(
        key, F.lit(True).alias(f"{key}_listed"), *value_columns
    )
    return rows.join(lookup_df, key, "left")
