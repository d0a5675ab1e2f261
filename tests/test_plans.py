"""Tests for the query plan properties that jobs need to scale on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame

from shiftbook.operators import lookups as lookups_module
from shiftbook.operators.attendance import build_daily
from shiftbook.operators.lookups import Lookups
from shiftbook.operators.punches import aggregate_daily_clocks
from shiftbook.operators.repair import repair_month
from shiftbook.plans import daily
from shiftbook.plans.closing import read_tiers
from shiftbook.reports import absence, lending, misuse, staffing, working_time
from shiftbook.sources.inputs import read_input
from tests.comparing import spark_settings
from tests.made_up import (
    day,
    make_delegation_row,
    make_punch_in,
    make_input_df,
    make_roster_row,
    make_attendance_row,
    write_tables,
)

# HotSpot does not JIT-compile methods above this bytecode size, so they run several times slower.
JIT_METHOD_SIZE_LIMIT = 8000
# The daily build joins loans with direct workers, then with clocks, then with the roster.
LARGE_JOIN_COUNT = 3

WHOLE_STAGE_CODEGEN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.hugeMethodLimit": "65535",
}
SMALL_TASKS_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "50",
}


@pytest.fixture(autouse=True)
def as_if_tables_were_large(spark):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def attendance(spark, data_dir: str) -> DataFrame:
    tables = (read_input(spark, data_dir, name) for name in ("roster", "punches"))
    return build_daily(*tables, Lookups.read(spark, data_dir))


def count_sort_merge_joins(plan: str) -> int:
    return plan.count("SortMergeJoin")


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "job",
    [
        attendance,
        absence.top_absence_scores,
        lending.conflicting_delegations,
        lending.loaned_days_between_units,
        lending.swap_compliance,
        misuse.buddy_punching_pairs,
        misuse.presumed_presence_sample,
        staffing.plant_peak_occupancy,
        working_time.pair_entries_with_exits,
    ],
    ids=lambda job: job.__name__,
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, sample_dir, explain, job
):
    plan = explain(job(spark, sample_dir))
    assert not re.findall("Cartesian|NestedLoop|Python|SinglePartition", plan)


@pytest.mark.parametrize("job", [attendance, daily.corrected_shift_rule_impact])
def test_rule_chain_codegen_stays_within_jit_limit(spark, sample_dir, explain, job):
    with spark_settings(spark, WHOLE_STAGE_CODEGEN_CONF):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", explain(job(spark, sample_dir), "codegen")
        )
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT


def test_lookups_are_broadcast_only_within_size_limit(
    spark, sample_dir, explain, monkeypatch
):
    assert (
        count_sort_merge_joins(explain(attendance(spark, sample_dir), "simple"))
        == LARGE_JOIN_COUNT
    )
    monkeypatch.setattr(lookups_module, "MAX_BROADCAST_BYTES", 0)
    assert (
        count_sort_merge_joins(explain(attendance(spark, sample_dir), "simple"))
        == LARGE_JOIN_COUNT + 3
    )


def test_unbounded_inputs_are_not_broadcast_regardless_of_size_estimate(
    spark, sample_dir, explain
):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert (
            count_sort_merge_joins(explain(attendance(spark, sample_dir), "simple"))
            == LARGE_JOIN_COUNT
        )
        assert "Broadcast" not in explain(
            lending.conflicting_delegations(spark, sample_dir)
        )


def test_punches_are_hash_aggregated_before_single_shuffle(spark, sample_dir, explain):
    plan = explain(
        aggregate_daily_clocks(
            read_input(spark, sample_dir, "punches"), overnight=True
        ),
        "simple",
    )
    operators = re.findall(r"\w+Aggregate|Exchange", plan)
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "job", [absence.top_absence_scores, misuse.buddy_punching_pairs]
)
def test_window_group_limit_is_applied_map_side(spark, sample_dir, explain, job):
    assert re.search(
        "WindowGroupLimit .*Partial", explain(job(spark, sample_dir), "simple")
    )


def test_repair_month_uses_skew_join_for_heavily_duplicated_row(
    spark, sample_dir, explain
):
    stored_df, live_df, archive_df = (
        read_input(spark, sample_dir, name)
        for name in ("stored_attendance", "punches", "punch_archive")
    )
    duplicates_df = make_input_df(
        spark, "stored_attendance", [make_attendance_row()] * 200_000
    )
    with spark_settings(spark, SMALL_TASKS_CONF):
        repaired_df = repair_month(stored_df.union(duplicates_df), live_df, archive_df)
        assert repaired_df.toArrow().num_rows == stored_df.count() + 200_000
        assert "SortMergeJoin(skew=true)" in explain(repaired_df, "simple")


def test_build_daily_uses_skew_join_for_employee_with_many_roster_rows(
    spark, sample_dir, explain
):
    skewed_df = make_input_df(
        spark, "roster", [make_roster_row(full_name=str(n)) for n in range(100_000)]
    )
    roster_df = read_input(spark, sample_dir, "roster").union(skewed_df)
    punches_df = read_input(spark, sample_dir, "punches")
    with spark_settings(spark, SMALL_TASKS_CONF):
        daily_df = build_daily(roster_df, punches_df, Lookups.read(spark, sample_dir))
        assert (
            daily_df.toArrow().num_rows
            == attendance(spark, sample_dir).count() + 100_000
        )
        assert "SortMergeJoin(skew=true)" in explain(daily_df, "simple")


@pytest.mark.parametrize(
    "job", [lending.swap_compliance, lending.conflicting_delegations]
)
def test_lending_reports_use_skew_join_for_employee_with_many_swaps(
    spark, tmp_path, explain, job
):
    swaps = [
        make_delegation_row(1, "ZAMIANA ZMIAN", valid_to=day(n), swap_shift=1)
        for n in range(4000)
    ]
    swaps += [swaps[-1] | {"valid_from": day(-1), "swap_shift": 2}]
    data_dir = write_tables(tmp_path, delegations=swaps, punches=[make_punch_in(600)])
    # AQE splits a skewed partition by map task output, so the test needs several map tasks.
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with spark_settings(spark, SMALL_TASKS_CONF | no_coalesce_conf):
        report_df = job(spark, data_dir)
        assert report_df.toArrow().num_rows == 4000 + (job is lending.swap_compliance)
        assert "SortMergeJoin(skew=true)" in explain(report_df, "simple")


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, explain):
    plan = explain(absence.absence_reason_shares(spark, sample_dir))
    assert "EqualTo(status,N)" in plan
    assert "full_name" not in plan


def test_read_tiers_uses_partition_pruning(spark, store, explain):
    rows = [make_attendance_row(1, day(offset)) for offset in range(3)]
    store.attendance.append(make_input_df(spark, "stored_attendance", rows))
    assert re.search(
        r"PartitionFilters: .*= 2023-09-28", explain(read_tiers(store, only="day"))
    )
