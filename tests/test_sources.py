"""Tests for input validation, table storage and scratch space."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shiftbook.errors import SchemaMismatchError, ShiftbookError, TooManyRowsError
from shiftbook.schemas import PUNCHES
from shiftbook.sources.inputs import conform_to_schema, scan_table
from shiftbook.sources.metadata import collect_bounded
from shiftbook.sources.scratch import materialized_for_now, new_scratch_path
from shiftbook.sources.tables import FlatTable, KeyedTable, PartitionedTable
from tests.comparing import (
    assert_rows,
    to_row_multiset,
    list_data_files,
    get_rewritten_partitions,
    spark_settings,
)
from tests.made_up import DAY, day, make_punch_in, make_input_df


@pytest.fixture
def three_days(spark):
    return make_input_df(
        spark, "punches", [make_punch_in(600 + n, work_date=day(n)) for n in range(3)]
    )


@pytest.fixture
def table(spark, tmp_path, three_days) -> PartitionedTable:
    table = PartitionedTable(
        spark, str(tmp_path / "odd [root] 100%"), "punches", PUNCHES
    )
    assert table.append(three_days).rows == 3
    return table


def test_schema_error_lists_all_mismatches(three_days):
    invalid_df = three_days.drop("clock").withColumn("work_date", F.lit("2023-09-26"))
    with pytest.raises(
        SchemaMismatchError, match="work_date is string, not date; clock is missing"
    ):
        conform_to_schema(invalid_df, PUNCHES)


def test_narrower_numeric_types_and_extra_columns_are_accepted_unless_exact(three_days):
    compatible_df = three_days.withColumns(
        {"file_seq": F.lit(1), "terminal": F.lit("A")}
    )
    assert conform_to_schema(compatible_df, PUNCHES).dtypes == three_days.dtypes
    with pytest.raises(SchemaMismatchError, match="terminal is not declared"):
        conform_to_schema(compatible_df, PUNCHES, exact=True)


def test_scan_table_supports_other_formats(spark, tmp_path, three_days):
    three_days.write.orc(str(tmp_path / "orc"))
    assert to_row_multiset(
        scan_table(spark, PUNCHES, "orc", path=str(tmp_path / "orc"))
    ) == to_row_multiset(three_days)


def test_replace_can_overwrite_source_partition_without_affecting_others(table):
    before = list_data_files(table.path)
    write_result = table.replace(
        table.read([DAY]).withColumn("clock", F.col("clock") + 100)
    )
    assert (write_result.rows, write_result.partitions) == (1, {DAY})
    assert get_rewritten_partitions(before, table.path) == {str(DAY)}
    assert_rows(table.read().select("clock"), [(700,), (601,), (602,)])


def test_large_partition_is_written_by_multiple_tasks(spark, table):
    single_date_df = spark.range(200_000, numPartitions=8).selectExpr(
        "id AS employee_id",
        f"DATE'{DAY}' AS work_date",
        "600 AS clock",
        "0 AS direction",
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        assert (
            table.replace(single_date_df.withColumn("file_seq", F.lit(1))).rows
            == 200_000
        )
    assert len(list_data_files(f"{table.path}/work_date={DAY}")) > 3


def test_replace_clears_covered_partitions_without_new_rows(table):
    table.replace(table.read([DAY]), covering=[DAY, day(1), day(9)])
    assert_rows(table.read().select("clock"), [(600,), (602,)])
    assert table.read([day(1), day(9)]).isEmpty()
    assert table.filled() == {DAY, day(2)}


def test_partition_dates_in_gregorian_cutover_gap_are_preserved(spark, table):
    gap_date = date(1582, 10, 10)
    assert table.append(
        make_input_df(spark, "punches", [make_punch_in(600, 1, gap_date)])
    ).partitions == {gap_date}
    assert table.read([gap_date]).count() == 1


def test_keyed_table_upsert_keeps_latest_rows_when_slots_are_reused(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), "latest", PUNCHES, "employee_id", slots=2
    )
    for batch_id, emp_ids in [(0, [1, 2]), (1, [2, 3]), (2, [4]), (2, [4]), (3, [1])]:
        keyed_table.upsert(
            make_input_df(
                spark,
                "punches",
                [make_punch_in(batch_id, emp_id) for emp_id in emp_ids],
            ),
            batch_id,
        )
    assert_rows(
        keyed_table.read().select("employee_id", "clock"),
        [(1, 3), (2, 1), (3, 1), (4, 2)],
    )


def test_failed_replace_leaves_table_unchanged(table):
    before = to_row_multiset(table.read())
    failing_expr = F.when(F.col("clock") == 602, F.raise_error("lost task")).otherwise(
        0
    )
    with pytest.raises(Exception, match="lost task"):
        table.replace(
            table.read().withColumn("direction", F.lit(1)), tally=failing_expr
        )
    assert to_row_multiset(table.read()) == before


def test_flat_table_can_be_reloaded_from_itself_and_emptied(
    spark, tmp_path, three_days
):
    flat_table = FlatTable(spark, str(tmp_path), "live", PUNCHES)
    assert flat_table.read().isEmpty()
    flat_table.append(three_days)
    assert flat_table.reload(flat_table.read().filter("clock > 600")) == 2
    assert_rows(flat_table.read().select("clock"), [(601,), (602,)])
    assert flat_table.reload(flat_table.read().filter("clock > 900")) == 0
    assert flat_table.read().isEmpty()


def test_collect_bounded_raises_instead_of_truncating(three_days):
    assert len(collect_bounded(three_days, at_most=3)) == 3
    with pytest.raises(TooManyRowsError):
        collect_bounded(three_days, at_most=2)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "work")
    second = new_scratch_path(spark, "work")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_temporary_materialization_cleans_up_only_its_own_files(spark, three_days):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = list_data_files(checkpoint_dir)
    with materialized_for_now(three_days, "work") as materialized_df:
        assert (
            to_row_multiset(materialized_df) == to_row_multiset(three_days)
            and list_data_files(checkpoint_dir) > before
        )
    assert list_data_files(checkpoint_dir) == before


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ShiftbookError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "work")
