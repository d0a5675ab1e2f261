"""Reports on possible attendance fraud: buddy punching and presence without a clock-in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.codes import PRESENT
from shiftbook.functions.text import blank_to_null
from shiftbook.operators.graphs import describe_components
from shiftbook.operators.stays import with_stay
from shiftbook.schemas import EMPLOYEE_DAY_KEY
from shiftbook.sources.inputs import read_input

MAX_GROUP_SIZE = 4
MIN_SHARED_DAYS = 4

_BUCKET_DIGITS = 4


def find_suspicious_pairs(
    attendance: DataFrame,
    max_group_size: int = MAX_GROUP_SIZE,
    min_days: int = MIN_SHARED_DAYS,
) -> DataFrame:
    """Find employee pairs in a cost centre with identical clock times on at least `min_days` dates.

    Groups larger than `max_group_size` are ignored as normal shift-change traffic. One extra member
    is enough to detect them, so each task emits at most `max_group_size + 1` rows per group. This
    avoids collecting large groups and bounds the number of pairs per group.
    """
    group_keys = ["cost_centre", "work_date", "came", "went"]
    member_rank = F.row_number().over(
        Window.partitionBy(*group_keys).orderBy("employee_id")
    )
    return (
        with_stay(attendance.filter(F.col("cost_centre").isNotNull()))
        .select(*group_keys, "employee_id")
        .distinct()
        .withColumn("seat", member_rank)
        .filter(F.col("seat") <= max_group_size + 1)
        .groupBy(*group_keys)
        .agg(F.collect_list("employee_id").alias("members"))
        .filter(F.size("members").between(2, max_group_size))
        .withColumn("employee_a", F.explode("members"))
        .withColumn("employee_b", F.explode("members"))
        .filter(F.col("employee_a") < F.col("employee_b"))
        .groupBy("employee_a", "employee_b")
        .agg(
            F.count_distinct("work_date").alias("shared_days"),
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
        )
        .filter(F.col("shared_days") >= min_days)
    )


def buddy_punching_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colleagues whose clock times repeatedly match, suggesting one person uses both badges.

    Returns one row per pair in the same cost centre who clocked in and out in the same minutes, in
    a group of at most four, on at least four dates.
    """
    return find_suspicious_pairs(read_input(spark, data_dir, "stored_attendance"))


def buddy_punching_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group suspicious pairs into rings (connected components) to investigate as single cases.

    Returns one row per employee in any suspicious pair. `ring_id` is the ring's lowest employee ID.
    """
    edges = buddy_punching_pairs(spark, data_dir).selectExpr(
        "employee_a AS a", "employee_b AS b"
    )
    return describe_components(edges).selectExpr(
        "node AS employee_id",
        "component AS ring_id",
        "nodes AS ring_size",
        "links AS ring_links",
    )


def presumed_presence_sample(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Draw an audit sample of employee-days marked present with no clock-in, stratified by plant.

    Selects the 1 / `one_in` of each plant's rows with the lowest `ticket`, the SHA-256 hash of
    'employee|date', so the sample is reproducible. Hashes are uniformly distributed, so rows are
    bucketed by hash prefix: a row's rank in its plant is its rank in its bucket plus the row count
    of all lower buckets. This avoids sorting a whole plant in a single task.
    """
    is_presumed_present = (F.col("status") == PRESENT) & blank_to_null(
        F.col("clock_in")
    ).isNull()
    candidates = (
        read_input(spark, data_dir, "stored_attendance")
        .filter(is_presumed_present)
        .select("plant", *EMPLOYEE_DAY_KEY)
        .distinct()
        .withColumn("ticket", F.sha2(F.concat_ws("|", *EMPLOYEE_DAY_KEY), 256))
        .withColumn(
            "bucket",
            F.struct("plant", F.substring("ticket", 1, _BUCKET_DIGITS).alias("start")),
        )
    )
    plant_window = Window.partitionBy("bucket.plant")
    bucket_offset = F.sum("size").over(plant_window.orderBy("bucket.start")) - F.col(
        "size"
    )
    bucket_quotas = (
        candidates.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .withColumn("candidates", F.sum("size").over(plant_window))
        .withColumn("seats", F.ceil(F.col("candidates") / one_in) - bucket_offset)
        .filter(F.col("seats") > 0)
    )
    return (
        candidates.join(bucket_quotas, "bucket")
        .withColumn(
            "seat", F.row_number().over(Window.partitionBy("bucket").orderBy("ticket"))
        )
        .filter(F.col("seat") <= F.col("seats"))
        .select("plant", *EMPLOYEE_DAY_KEY, "ticket", "candidates")
    )
