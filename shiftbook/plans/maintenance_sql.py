"""DuckDB reference queries for the expected result of each maintenance task, used in tests."""

from shiftbook.operators.terms_sql import (
    ADMITTED_PUNCHES,
    CURRENT_ROSTER,
    IS_USABLE,
    MONTH_START,
    format_clock_sql,
    parse_clock_sql,
)
from shiftbook.plans.daily_sql import ATTENDANCE_COLUMNS, NO_CUTOFF

_DATE_PARTS = "CAST(year(work_date) AS INTEGER) AS year, CAST(month(work_date) AS INTEGER) AS month"
_THAT_DAY = "p.employee_id = s.employee_id AND p.work_date = s.work_date"
_NEXT_MORNING = f"{_THAT_DAY} + 1 AND direction = 1 AND clock < 1000"


def repaired(attendance_sql: str) -> str:
    """Build SQL that repairs attendance rows from archived and live punches.

    Live punches are used only if their `file_seq` is below the row's `cutoff`.
    """
    live_sql = "live p WHERE p.file_seq < s.cutoff"
    return f"""
WITH live AS MATERIALIZED (SELECT * FROM {ADMITTED_PUNCHES}),
archived AS (SELECT * FROM punch_archive WHERE {IS_USABLE}),
facts AS (
    SELECT *,
        (SELECT min(clock) FROM archived p WHERE {_THAT_DAY} AND direction = 0) AS archived_in,
        (SELECT min(clock) FROM {live_sql} AND {_THAT_DAY} AND direction = 0) AS live_in,
        (SELECT max(clock) FROM {live_sql} AND {_THAT_DAY} AND direction = 1) AS live_out,
        (SELECT min(clock) FROM {live_sql} AND {_NEXT_MORNING}) AS live_next,
        (SELECT min(clock) FROM archived p WHERE {_NEXT_MORNING}) AS archived_next,
        if(trim(clock_in, ' ') = '', NULL, clock_in) AS old_in,
        if(trim(clock_out, ' ') = '', NULL, clock_out) AS old_out
    FROM ({attendance_sql}) s),
entered AS (
    SELECT *, coalesce({format_clock_sql("coalesce(live_in, archived_in)")}, old_in) AS new_in,
        new_in IS NOT NULL AND old_out IS NULL AS needs_exit,
        live_in IS NOT NULL OR (needs_exit AND live_out IS NOT NULL) AS proven
    FROM facts)
SELECT {ATTENDANCE_COLUMNS} FROM (
    SELECT * REPLACE (
        new_in AS clock_in,
        if(needs_exit, {format_clock_sql("coalesce(live_out, live_next, archived_next)")}, old_out)
            AS clock_out,
        if(proven, 700, absence_code) AS absence_code, if(proven, 'O', status) AS status,
        {_DATE_PARTS})
    FROM entered)"""


REPAIRED_MONTH_SQL = repaired(f"""
    SELECT *, {NO_CUTOFF} AS cutoff
    FROM (SELECT * FROM stored_attendance QUALIFY work_date < max(work_date) OVER ())
    QUALIFY {MONTH_START} = max({MONTH_START}) OVER ()""")

RELABELLED_ROWS_SQL = """
WITH cases AS (
    SELECT s.*, c.status AS listed_status, c.reason AS listed_reason,
        if(a.cost_centre IS NULL, s.area, a.area) AS listed_area,
        if(a.cost_centre IS NULL, s.area_code, a.area_code) AS new_area_code,
        CASE WHEN trim(s.clock_in, ' ') <> '' THEN 'came' WHEN s.absence_code = 0 THEN 'no code'
             WHEN c.absence_code NOT BETWEEN 700 AND 703 THEN 'listed' ELSE 'as is' END AS found
    FROM (SELECT DISTINCT * FROM stored_attendance) s
    LEFT JOIN areas a ON a.cost_centre = s.cost_centre
    LEFT JOIN absence_codes c ON c.absence_code = s.absence_code),
labels AS (
    SELECT *, if(found = 'came', 700, absence_code) AS new_code,
        CASE found WHEN 'came' THEN 'O' WHEN 'listed' THEN listed_status
                   WHEN 'as is' THEN status END AS new_status,
        CASE found WHEN 'came' THEN 'Obecny' WHEN 'listed' THEN listed_reason
                   WHEN 'as is' THEN reason END AS new_reason,
        CASE WHEN plant = '175' THEN 'BUD.TL.' WHEN new_code = 701 THEN 'ZWIAZKI'
             ELSE listed_area END AS new_area
    FROM cases)
SELECT employee_id, work_date, cost_centre, new_code AS absence_code, new_status AS status,
       new_reason AS reason, new_area AS area, new_area_code AS area_code
FROM labels l
WHERE new_code <> l.absence_code OR new_status IS DISTINCT FROM l.status
   OR new_reason IS DISTINCT FROM l.reason OR new_area IS DISTINCT FROM l.area
   OR new_area_code IS DISTINCT FROM l.area_code"""

MIGRATED_ATTENDANCE_SQL = f"""
SELECT DISTINCT * REPLACE (
    {format_clock_sql(parse_clock_sql("clock_in"))} AS clock_in, {format_clock_sql(parse_clock_sql("clock_out"))} AS clock_out,
    {_DATE_PARTS})
FROM stored_attendance"""

ARCHIVED_AND_LIVE_PUNCHES_SQL = """
SELECT 'archive' AS held_in, employee_id, work_date, clock, direction FROM punch_archive
UNION
SELECT if(work_date = (SELECT max(work_date) FROM roster), 'live', 'archive'),
       employee_id, work_date, clock, direction
FROM punches"""

REPLACED_ROSTER_SQL = f"SELECT * FROM {CURRENT_ROSTER}"

ROWS_AFTER_DELETE_SQL = """
SELECT work_date, count(*) AS rows_before,
       if(work_date = max(work_date) OVER (), 0, count(*)) AS rows_after
FROM stored_attendance GROUP BY work_date"""
