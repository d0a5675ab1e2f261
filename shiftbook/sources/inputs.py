"""Read input tables and validate them against their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiftbook.errors import MissingTableError, SchemaMismatchError
from shiftbook.schemas import INPUT_TABLES
from shiftbook.sources.filesystem import escape_glob
from shiftbook.sources.metadata import create_local_df

# Maps each declared type to the source types that can be cast to it without loss.
_UPCASTABLE_TYPES = {
    "int": {"tinyint", "smallint"},
    "bigint": {"tinyint", "smallint", "int"},
    "timestamp": {"timestamp_ntz"},
}


def read_input(
    spark: SparkSession, data_dir: str, name: str, exact: bool = False
) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, either a single file or a possibly empty directory."""
    path = escape_glob(f"{data_dir}/{name}.parquet")
    try:
        return scan_table(spark, INPUT_TABLES[name], exact=exact, path=path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise MissingTableError(f"{data_dir} has no table {name}") from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return create_local_df(spark, [], INPUT_TABLES[name])
        raise


def scan_table(
    spark: SparkSession,
    schema: StructType,
    source: str = "parquet",
    exact: bool = False,
    **options: str,
) -> DataFrame:
    """Read a self-describing source, such as Parquet, ORC or JDBC, and conform it to `schema`.

    `options` are passed to the reader: `path=` for files, `url=` and `dbtable=` for a database.
    """
    return conform_to_schema(
        spark.read.format(source).options(**options).load(), schema, exact
    )


def conform_to_schema(
    df: DataFrame, schema: StructType, exact: bool = False
) -> DataFrame:
    """Select and cast columns in schema order, or raise an error listing every mismatch.

    Undeclared columns are dropped, or reported as mismatches if `exact` is set.
    """
    actual = dict(df.dtypes)
    expected = {field.name: field.dataType.simpleString() for field in schema}
    mismatches = [
        f"{name} is not declared" for name in actual if exact and name not in expected
    ]
    for name, dtype in expected.items():
        if name not in actual:
            mismatches.append(f"{name} is missing")
        elif actual[name] != dtype and actual[name] not in _UPCASTABLE_TYPES.get(
            dtype, ()
        ):
            mismatches.append(f"{name} is {actual[name]}, not {dtype}")
    if mismatches:
        raise SchemaMismatchError("; ".join(mismatches))
    return df.to(schema)
