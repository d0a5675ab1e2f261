"""DuckDB reference SQL for the cumulative result of incremental loads, used in tests."""

from shiftbook.operators.terms_sql import ADMITTED_PUNCHES, format_clock_sql
from shiftbook.plans.daily_sql import (
    ATTENDANCE_COLUMNS,
    NO_CUTOFF,
    build_attendance_sql,
)

ADMITTED_PUNCHES_SQL = f"""
SELECT employee_id, work_date, direction, clock, {format_clock_sql("clock")} AS clock_text, file_seq
FROM {ADMITTED_PUNCHES}"""

ROSTER_AT_MONTH_CLOSE = f"""(
    WITH issues AS (SELECT DISTINCT work_date, file_seq FROM roster),
    shown AS (
        SELECT month_end, f.file_seq, count(DISTINCT i.work_date) AS later_dates
        FROM (SELECT DISTINCT last_day(work_date) AS month_end FROM issues)
        JOIN issues i ON i.work_date > month_end
        JOIN issues f ON i.file_seq <= f.file_seq
        GROUP BY ALL),
    closes AS (SELECT month_end, min(file_seq) AS closed_by FROM shown
               WHERE later_dates >= 2 GROUP BY ALL)
    SELECT DISTINCT r.*, coalesce(closed_by, {NO_CUTOFF}) AS cutoff
    FROM roster r LEFT JOIN closes ON month_end = last_day(r.work_date)
    WHERE r.file_seq < cutoff
    QUALIFY r.file_seq = max(r.file_seq) OVER (PARTITION BY r.work_date))"""

EXIT_OR_NEXT_MORNING = (
    f"if(came IS NULL, NULL, {format_clock_sql('coalesce(went, went_next_morning)')})"
)

STANDING_ATTENDANCE_SQL = f"""
SELECT {ATTENDANCE_COLUMNS} FROM (
    SELECT * REPLACE ({EXIT_OR_NEXT_MORNING} AS clock_out)
    FROM {build_attendance_sql(ROSTER_AT_MONTH_CLOSE)})"""


def build_standing_attendance_sql(roster_sql: str, punches_sql: str) -> str:
    """Return `STANDING_ATTENDANCE_SQL` with the given queries as its roster and punches tables."""
    return f"""
WITH all_roster AS MATERIALIZED ({roster_sql}), all_punches AS MATERIALIZED ({punches_sql})
SELECT * FROM (
    WITH roster AS (FROM all_roster), punches AS (FROM all_punches)
    SELECT * FROM ({STANDING_ATTENDANCE_SQL}))"""
