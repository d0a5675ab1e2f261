"""DuckDB reference queries for testing the punch audits."""

from shiftbook.operators.terms_sql import (
    ADMITTED_PUNCHES,
    CURRENT_ROSTER,
    ROSTERED_DAYS,
    USABLE_PUNCHES,
    format_clock_sql,
)
from shiftbook.plans.daily_sql import NO_CUTOFF, build_attendance_sql
from shiftbook.plans.updating_sql import EXIT_OR_NEXT_MORNING, ROSTER_AT_MONTH_CLOSE

LATE_CLOCKS_SQL = f"""
WITH issues AS (SELECT DISTINCT work_date, file_seq FROM roster),
closings AS (
    SELECT a.work_date, min(b.file_seq) AS closed_by_file_seq
    FROM issues a JOIN issues b ON b.work_date > a.work_date GROUP BY ALL),
clocks AS (
    SELECT employee_id, work_date, closed_by_file_seq,
        min(clock) FILTER (direction = 0 AND file_seq < closed_by_file_seq) AS came_then,
        max(clock) FILTER (direction = 1 AND file_seq < closed_by_file_seq) AS went_then,
        min(clock) FILTER (direction = 0) AS came, max(clock) FILTER (direction = 1) AS went
    FROM {ROSTERED_DAYS} JOIN closings USING (work_date)
    JOIN {ADMITTED_PUNCHES} USING (employee_id, work_date) GROUP BY ALL)
SELECT employee_id, work_date, closed_by_file_seq, {format_clock_sql("came_then")} AS closed_clock_in,
    if(came_then IS NULL, NULL, {format_clock_sql("went_then")}) AS closed_clock_out,
    {format_clock_sql("came")} AS clock_in, if(came IS NULL, NULL, {format_clock_sql("went")}) AS clock_out
FROM clocks
WHERE clock_in IS DISTINCT FROM closed_clock_in OR clock_out IS DISTINCT FROM closed_clock_out"""

_ROSTER_WITHOUT_CUTOFF = (
    f"(SELECT * REPLACE ({NO_CUTOFF} AS cutoff) FROM {ROSTER_AT_MONTH_CLOSE})"
)

CLOCKS_AFTER_MONTH_CLOSE_SQL = f"""
SELECT DISTINCT *
FROM (SELECT employee_id, work_date, cutoff AS closed_by_file_seq, clock_in AS closed_clock_in,
             {EXIT_OR_NEXT_MORNING} AS closed_clock_out
      FROM {build_attendance_sql(ROSTER_AT_MONTH_CLOSE)})
JOIN (SELECT employee_id, work_date, clock_in, {EXIT_OR_NEXT_MORNING} AS clock_out
      FROM {build_attendance_sql(_ROSTER_WITHOUT_CUTOFF)}) USING (employee_id, work_date)
WHERE clock_in IS DISTINCT FROM closed_clock_in OR clock_out IS DISTINCT FROM closed_clock_out"""

PUNCH_EXCEPTIONS_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT employee_id, work_date,
        min(clock) FILTER (direction = 0) AS came, max(clock) FILTER (direction = 1) AS went,
        bool_or(absence_code <> 0 AND status = 'N') AS absent,
        bool_or(work_code IN ('900', '901', '902')) AS day_off
    FROM {CURRENT_ROSTER} LEFT JOIN absence_codes USING (absence_code)
    JOIN {USABLE_PUNCHES} USING (employee_id, work_date) GROUP BY ALL)
SELECT employee_id, work_date, 'missing_exit' AS finding, came AS clock FROM days d
WHERE came IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM {USABLE_PUNCHES} p WHERE p.employee_id = d.employee_id AND direction = 1
        AND (p.work_date = d.work_date AND p.clock > came
             OR p.work_date = d.work_date + 1 AND p.clock < 1000))
UNION ALL
SELECT employee_id, work_date, 'missing_entry', went FROM days WHERE came IS NULL AND went >= 1000
UNION ALL
SELECT employee_id, work_date, 'entry_during_absence', came FROM days
WHERE came IS NOT NULL AND absent
UNION ALL
SELECT employee_id, work_date, 'entry_on_day_off', came FROM days
WHERE came IS NOT NULL AND day_off"""

UNROSTERED_BADGES_SQL = f"""
SELECT employee_id, count(*) AS stray_punches, count(DISTINCT work_date) AS stray_days,
    min(work_date) AS first_day, max(work_date) AS last_day,
    (SELECT max(work_date) FROM {ROSTERED_DAYS} r WHERE r.employee_id = p.employee_id)
        AS last_rostered
FROM (SELECT DISTINCT employee_id, work_date, clock, direction FROM {USABLE_PUNCHES}) p
ANTI JOIN {ROSTERED_DAYS} USING (employee_id, work_date)
WHERE work_date IN (SELECT work_date FROM roster)
GROUP BY employee_id"""
