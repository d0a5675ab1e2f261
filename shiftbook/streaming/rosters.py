"""Streaming roster jobs: employee master records and expected versus actual shift attendance."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.codes import ENTRY, NO_ABSENCE
from shiftbook.operators.joins import hint_sort_merge
from shiftbook.operators.lookups import join_listed
from shiftbook.operators.merging import insert_missing, overwrite_daily_totals
from shiftbook.operators.punches import filter_by_direction
from shiftbook.operators.roster import get_current_roster, is_scheduled_off
from shiftbook.schemas import DATE, EMPLOYEE_DAY_KEY, INT, LONG, STRING, columns
from shiftbook.session import run_concurrently
from shiftbook.settings import DEFAULT_SITE, Site
from shiftbook.sources.metadata import collect_distinct_dates
from shiftbook.sources.tables import FlatTable, KeyedTable, PartitionedTable
from shiftbook.streaming.jobs import StreamJob

_EMPLOYEES = columns(
    employee_id=LONG,
    full_name=STRING,
    cost_centre=STRING,
    worker_type=STRING,
    plant=STRING,
    first_listed=DATE,
    last_listed=DATE,
)
_ARRIVALS = columns(employee_id=LONG, work_date=DATE)
_LISTINGS = columns(_ARRIVALS, plant=STRING, shift=INT, file_seq=LONG)
_TURNOUT = columns(
    work_date=DATE, plant=STRING, shift=INT, expected=LONG, arrived=LONG, missing=LONG
)


class EmployeeMaster(StreamJob):
    """The latest record per employee. A revised roster for an old date never overwrites a newer one."""

    feeds = ("roster",)

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.employees = KeyedTable(spark, root, "employees", _EMPLOYEES, "employee_id")

    def prepare(self, roster: DataFrame) -> DataFrame:
        attribute_columns = ("cost_centre", "plant", "worker_type", "full_name")
        latest_record = F.max(F.struct("work_date", "file_seq", *attribute_columns))
        return roster.groupBy("employee_id").agg(
            *(latest_record[name].alias(name) for name in attribute_columns),
            F.min("work_date").alias("first_listed"),
            latest_record["work_date"].alias("last_listed"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.employees.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.employees.read()


class ShiftTurnout(StreamJob):
    """Expected headcount per date, plant and shift, and how many of those employees have arrived.

    A new roster version retracts the previous one, which a stream-stream join can't express. The
    streams are therefore unioned and written to separate tables, which each micro-batch then joins.
    """

    feeds = ("roster", "punches")

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        shift_codes: DataFrame,
        site: Site = DEFAULT_SITE,
    ):
        super().__init__(spark, root)
        self.shift_codes = shift_codes
        self.site = site
        self.listings = PartitionedTable(spark, root, "listings", _LISTINGS)
        self.arrivals = PartitionedTable(spark, root, "arrivals", _ARRIVALS)
        self.turnout = FlatTable(spark, root, "turnout", _TURNOUT)

    def prepare(self, roster: DataFrame, punches: DataFrame) -> DataFrame:
        # Keep employees who aren't expected, with a null shift, so that their roster version still
        # supersedes earlier versions for that date.
        is_expected = (F.col("absence_code") == NO_ABSENCE) & ~is_scheduled_off(
            self.site
        )
        roster_rows = (
            join_listed(roster, self.shift_codes, "work_code")
            .withColumn("shift", F.when(is_expected, F.col("listed_shift")))
            .select(*_LISTINGS.names, F.lit(True).alias("is_listing"))
        )
        entries = filter_by_direction(punches, ENTRY)
        arrivals = entries.select(*EMPLOYEE_DAY_KEY, F.lit(False).alias("is_listing"))
        return roster_rows.unionByName(arrivals, allowMissingColumns=True)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        roster_dates, arrival_dates = run_concurrently(
            self.spark,
            lambda: self._keep_latest_issues(
                batch_df.filter("is_listing").drop("is_listing")
            ),
            lambda: insert_missing(self.arrivals, batch_df.filter("NOT is_listing")),
        )
        affected_dates = {*roster_dates, *arrival_dates}
        arrivals = self.arrivals.read(affected_dates).withColumn("came", F.lit(True))
        counts = (
            self.listings.read(affected_dates)
            .filter(F.col("shift").isNotNull())
            .join(hint_sort_merge(arrivals), EMPLOYEE_DAY_KEY, "left")
            .groupBy("work_date", "plant", "shift")
            .agg(F.count("*").alias("expected"), F.count("came").alias("arrived"))
            .withColumn("missing", F.col("expected") - F.col("arrived"))
        )
        overwrite_daily_totals(self.turnout, counts, affected_dates)

    def result(self) -> DataFrame:
        return self.turnout.read()

    def _keep_latest_issues(self, roster_rows: DataFrame) -> list[date]:
        dates = collect_distinct_dates(roster_rows)
        if dates:
            all_versions = self.listings.read(dates).unionByName(roster_rows)
            self.listings.replace(get_current_roster(all_versions).distinct())
        return dates
