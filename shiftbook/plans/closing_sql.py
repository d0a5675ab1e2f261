"""DuckDB reference queries for testing day snapshots, tiers and period counts."""

from shiftbook.operators.terms_sql import MONTH_START
from shiftbook.plans.daily_sql import ATTENDANCE_COLUMNS, DAILY, build_attendance_sql

_ROSTER_AT_DAY_CLOSE = """(
    WITH issues AS (SELECT DISTINCT work_date, file_seq FROM roster),
    closings AS (
        SELECT f.file_seq AS cutoff, max(i.work_date) AS work_date
        FROM issues f JOIN issues i ON i.file_seq < f.file_seq GROUP BY ALL)
    SELECT DISTINCT r.*, cutoff
    FROM closings c JOIN roster r ON r.work_date = c.work_date AND r.file_seq < cutoff
    QUALIFY r.file_seq = max(r.file_seq) OVER (PARTITION BY cutoff))"""

DAY_SNAPSHOTS_SQL = f"""
SELECT {ATTENDANCE_COLUMNS}, cutoff AS closed_by_file_seq
FROM {build_attendance_sql(_ROSTER_AT_DAY_CLOSE)}"""

TIERS_AFTER_ROLLOVER_SQL = f"""
WITH new_day AS (
    SELECT min(work_date) FROM roster
    WHERE work_date > ALL (SELECT DISTINCT work_date FROM stored_attendance)),
store AS MATERIALIZED (
    SELECT {ATTENDANCE_COLUMNS} FROM stored_attendance
    UNION ALL
    SELECT {ATTENDANCE_COLUMNS} FROM {DAILY} WHERE work_date = (FROM new_day)),
open_day AS (SELECT max(work_date) FROM store),
open_month AS (SELECT max({MONTH_START}) FROM store WHERE work_date < (FROM open_day))
SELECT *, CASE WHEN work_date = (FROM open_day) THEN 'day'
               WHEN {MONTH_START} = (FROM open_month) THEN 'month' ELSE 'history' END AS tier
FROM store"""

OPEN_PERIOD_SQL = f"""
WITH open_day AS (
    SELECT coalesce(max(work_date), DATE '2024-03-04') AS open_day FROM stored_attendance),
period AS (
    SELECT open_day, coalesce(
        (SELECT max({MONTH_START}) FROM stored_attendance WHERE work_date < open_day),
        DATE '2024-03-01') AS open_month
    FROM open_day)
SELECT DATE '2024-03-04' AS as_of, DATE '2024-03-03' AS yesterday,
    DATE '2024-02-01' AS previous_month, open_day, open_month,
    (SELECT count(*) FROM stored_attendance WHERE work_date = open_day) AS day_rows,
    (SELECT count(*) FROM stored_attendance
     WHERE work_date <> open_day AND {MONTH_START} = open_month) AS month_rows,
    (SELECT count(*) FROM stored_attendance
     WHERE work_date <> open_day AND {MONTH_START} <> open_month) AS history_rows,
    CAST(DATE '2024-03-04' - open_day AS INTEGER) AS days_behind
FROM period"""

PERIOD_COUNTS_SQL = """
WITH counts AS (
    SELECT year(work_date) AS y, month(work_date) AS m, count(*) AS dated,
        count(*) FILTER (year IS DISTINCT FROM year(work_date)
                         OR month IS DISTINCT FROM month(work_date)) AS misfiled
    FROM stored_attendance GROUP BY ALL
    UNION ALL BY NAME
    SELECT year(work_date) AS y, month(work_date) AS m, count(*) AS different
    FROM (SELECT DISTINCT * FROM stored_attendance) GROUP BY ALL
    UNION ALL BY NAME
    SELECT year AS y, month AS m, count(*) AS labelled FROM stored_attendance GROUP BY ALL)
SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month,
    coalesce(max(dated), 0) AS dated_rows, coalesce(max(labelled), 0) AS labelled_rows,
    coalesce(max(misfiled), 0) AS misfiled_rows,
    coalesce(max(dated) - max(different), 0) AS repeated_rows,
    dated_rows = labelled_rows AND misfiled_rows = 0 AS balanced
FROM counts GROUP BY y, m"""
