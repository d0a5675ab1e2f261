"""Merging of overlapping or nearby time intervals (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_runs(
    runs: DataFrame, key_columns: Sequence[str], longest_gap: int
) -> DataFrame:
    """Merge each key's runs that overlap or are at most `longest_gap` apart, summing their `size`.

    A run is the interval from minute `first` to minute `last`. The output has the same schema, so
    runs can be merged within each day first and then across days.
    """
    window = Window.partitionBy(*key_columns).orderBy("first")
    previous_max_end = F.max("last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("breaks", F.col("first") - previous_max_end > longest_gap)
        .withColumn("run", F.count_if("breaks").over(window))
        .groupBy(*key_columns, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
        )
        .drop("run")
    )
