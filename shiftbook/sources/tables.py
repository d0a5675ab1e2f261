"""Parquet tables maintained by the jobs, with append, overwrite, delete and upsert support.

Overwrites use Spark's dynamic partition overwrite: tasks write to a staging directory, and
partitions are swapped in only once all tasks have succeeded. An overwrite can therefore read the
rows it replaces, and a lost executor only causes a retry. Each table has one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftbook.schemas import DATE, LONG, columns, order_columns_for_shuffle
from shiftbook.sources.filesystem import (
    list_child_names,
    exists,
    folders_with_data,
    escape_glob,
)
from shiftbook.sources.metadata import collect_bounded, create_local_df
from shiftbook.sources.scratch import new_scratch_path

Partition = date | int

# Each name appears once per daily file, so dictionary encoding doesn't help; rely on the codec.
_CODEC = "zstd"

# Delta encoding stores sorted ids far more compactly than dictionary encoding.
_DELTA_ENCODING_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#employee_id": "false",
}


@dataclass(frozen=True)
class Written:
    """Metrics collected by the tasks of a write.

    Attributes:
        rows: the number of rows written.
        partitions: the partitions that received at least one row.
        tally: the sum of the `tally` column passed to the write, or 0.
    """

    rows: int = 0
    partitions: frozenset[Partition] = frozenset()
    tally: int = 0

    def __add__(self, other: Written) -> Written:
        partitions = self.partitions | other.partitions
        return Written(self.rows + other.rows, partitions, self.tally + other.tally)


class PartitionedTable:
    """A table at `<root>/<name>.parquet`, partitioned by date by default.

    Partitions are identified by the value of the first `partition_by` column. Rows are sorted by
    the partition columns, then within each file by the SQL expressions in `order_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        partition_by: Sequence[str] = ("work_date",),
        order_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}.parquet"
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self._order_by = tuple(order_by)
        self._key = partition_by[0]
        self._parse = date.fromisoformat if schema[self._key].dataType == DATE else int

    def partitions(self) -> set[Partition]:
        """List all partitions, including truncated ones, without reading data."""
        folder_parts = (
            name.partition("=") for name in list_child_names(self.spark, self.path)
        )
        return {
            self._parse(value) for name, _, value in folder_parts if name == self._key
        }

    def filled(self, partitions: Iterable[Partition] | None = None) -> set[Partition]:
        """List non-empty partitions, optionally limited to `partitions`, without reading data."""
        partition_by_folder = {
            self._folder(partition): partition
            for partition in self._present(partitions)
        }
        return {
            partition_by_folder[folder]
            for folder in folders_with_data(self.spark, self.path, partition_by_folder)
        }

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others' files."""
        if not (selected := self._present(partitions)):
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        folders = [
            escape_glob(self._folder(partition)) for partition in sorted(selected)
        ]
        return reader.parquet(*folders).to(self.schema)

    def append(self, df: DataFrame, arranged: bool = False) -> Written:
        """Append `df` to the table. See `replace` for `arranged`."""
        return self._write(df if arranged else self._balance(df), "append")

    def replace(
        self,
        df: DataFrame,
        covering: Iterable[Partition] = (),
        tally: Column | None = None,
        arranged: bool = False,
    ) -> Written:
        """Overwrite the partitions present in `df`.

        Partitions in `covering` that receive no rows are truncated; all others are left untouched.
        If `arranged` is set, rebalancing is skipped and each task writes one file per partition.
        """
        result = self._write(df if arranged else self._balance(df), "overwrite", tally)
        if stale_partitions := set(covering) - result.partitions:
            self.truncate(stale_partitions)
        return result

    def delete(
        self, condition: Column, within: Iterable[Partition] | None = None
    ) -> set[Partition]:
        """Delete rows matching `condition`. Rewrite only the affected partitions and return them."""
        if affected := self.partitions_of(self.read(within).filter(condition)):
            self.replace(
                self.read(affected).filter(~condition.eqNullSafe(True)), affected
            )
        return affected

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Return the distinct partition values in `df`."""
        return {
            partition
            for (partition,) in collect_bounded(df.select(self._key).distinct())
        }

    def truncate(self, partitions: Iterable[Partition]) -> None:
        """Truncate the given partitions. An empty partitioned write leaves no data files."""
        for partition in sorted(self.filled(partitions)):
            empty_df = create_local_df(self.spark, [], self.schema)
            writer = empty_df.write.option("partitionOverwriteMode", "static")
            writer.parquet(self._folder(partition), "overwrite", self.partition_by)

    def _present(self, partitions: Iterable[Partition] | None) -> set[Partition]:
        return (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self._key}={partition}"

    def _balance(self, df: DataFrame) -> DataFrame:
        """Rebalance `df`, splitting large partitions across tasks and coalescing small ones."""
        return df.select(order_columns_for_shuffle(df.columns)).hint(
            "rebalance", *self.partition_by
        )

    def _write(self, df: DataFrame, mode: str, tally: Column | None = None) -> Written:
        # Collect metrics in the final stage, where a retried task is counted once. Observe dates as
        # strings, otherwise old dates would be converted through the Julian calendar.
        observation = Observation()
        observed_df = df.observe(
            observation,
            F.count("*").alias("rows"),
            F.collect_set(self._key).cast("array<string>").alias("partitions"),
            F.sum(F.lit(0) if tally is None else tally).alias("tally"),
        )
        writer = self._writer(observed_df.to(self.schema)).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode, self.partition_by, compression=_CODEC)
        metrics = observation.get
        partitions = frozenset(map(self._parse, metrics["partitions"]))
        return Written(metrics["rows"], partitions, metrics["tally"] or 0)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        if not self._order_by:
            return df.write
        sorted_df = df.sortWithinPartitions(
            *self.partition_by, *map(F.expr, self._order_by)
        )
        return sorted_df.write.options(**_DELTA_ENCODING_OPTIONS)


class FlatTable:
    """A table at `<root>/<name>.parquet` that supports appends and full overwrites.

    Files are stored in a single constant partition so that `reload` gets the same staged
    overwrite as partitioned tables.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: StructType):
        self.spark = spark
        self.name = name
        self.path = f"{root}/{name}.parquet"
        self.schema = schema
        self._folder = f"{self.path}/part=all"

    def read(self) -> DataFrame:
        """Read the current contents of the table."""
        if not exists(self.spark, self._folder):
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(escape_glob(self._folder))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        df.to(self.schema).write.parquet(self._folder, "append")

    def reload(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        observation = Observation()
        observed_df = df.to(self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        writer = observed_df.withColumn("part", F.lit("all")).write
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, "overwrite", "part"
        )
        if not observation.get["rows"]:
            self.truncate()
        return observation.get["rows"]

    def truncate(self) -> None:
        """Remove all rows from the table."""
        create_local_df(self.spark, [], self.schema).write.parquet(
            self._folder, "overwrite"
        )


class KeyedTable:
    """A merge-on-read table of the latest row per key. Numbered batches write only changed rows.

    Batches rotate through a ring buffer of `slots` partitions, and reads select the latest row per
    key. The batch assigned to slot 0 compacts the whole table into it, freeing all other slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: StructType,
        key: str,
        slots: int = 32,
    ):
        versioned_schema = columns(schema, batch_id=LONG, slot=LONG)
        self._ring = PartitionedTable(spark, root, name, versioned_schema, ["slot"])
        self._names = schema.names
        self._key = key
        self._slots = slots

    def read(self) -> DataFrame:
        return self._newest(self._ring.read())

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch with unique keys. Batch ids start at 0; the last batch may be replayed."""
        slot = batch_id % self._slots
        batch_columns = {"batch_id": F.lit(batch_id), "slot": F.lit(slot)}
        if slot == 0:
            df = self._newest(
                self._ring.read().unionByName(df.withColumns(batch_columns))
            )
        self._ring.replace(df.withColumns(batch_columns))

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._names), "batch_id").alias("row")
        return versions.groupBy(self._key).agg(latest_row).select("row.*")


def create_scratch_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    partition_by: Sequence[str] = ("work_date",),
) -> PartitionedTable:
    """Create an empty table in scratch space."""
    return PartitionedTable(
        spark, new_scratch_path(spark, name), name, schema, partition_by
    )
