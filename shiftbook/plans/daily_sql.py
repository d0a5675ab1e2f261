"""DuckDB reference queries for testing the daily attendance jobs."""

from shiftbook.operators.terms_sql import (
    ADMITTED_PUNCHES,
    CURRENT_ROSTER,
    LOANS,
    MONTH_START,
    ROSTERED_DAYS,
    SWAPS,
    format_clock_sql,
    clock_minutes_sql,
)
from shiftbook.schemas import ATTENDANCE

ATTENDANCE_COLUMNS = ", ".join(ATTENDANCE.names)

NO_CUTOFF = 2**63 - 1


def build_attendance_sql(roster_subquery: str) -> str:
    """Return SQL for attendance and its intermediate columns. Each roster row needs a `cutoff`."""
    employee_punches_sql = f"FROM {ADMITTED_PUNCHES} p WHERE p.employee_id = r.employee_id AND p.file_seq < r.cutoff"
    is_active_delegation = "d.employee_id = r.employee_id AND r.work_date BETWEEN d.valid_from AND d.valid_to"
    return f"""(
WITH listed AS MATERIALIZED (SELECT * FROM {roster_subquery}),
facts AS MATERIALIZED (
    SELECT r.* RENAME (absence_code AS roster_code),
        (SELECT min(clock) {employee_punches_sql} AND p.work_date = r.work_date AND direction = 0) AS came,
        (SELECT max(clock) {employee_punches_sql} AND p.work_date = r.work_date AND direction = 1) AS went,
        (SELECT min(clock) {employee_punches_sql} AND p.work_date = r.work_date + 1
            AND direction = 1 AND clock < 1000) AS went_next_morning,
        (SELECT {{'shift': swap_shift, 'quantity': quantity}} FROM {SWAPS} d WHERE {is_active_delegation}
         ORDER BY valid_from DESC, valid_to DESC, swap_shift DESC NULLS LAST,
                  quantity DESC NULLS LAST LIMIT 1) AS swap,
        EXISTS (SELECT 1 FROM {LOANS} d WHERE {is_active_delegation})
            AND EXISTS (SELECT 1 FROM listed o
                        WHERE o.employee_id = r.employee_id AND o.work_date = r.work_date
                          AND o.cutoff = r.cutoff AND o.worker_type = '2') AS delegated,
        a.area AS listed_area, a.area_code, c.status AS listed_status, c.reason AS listed_reason,
        s.work_code IS NOT NULL AS shift_is_listed, s.shift AS listed_shift
    FROM listed r
    LEFT JOIN areas a ON a.cost_centre = r.cost_centre
    LEFT JOIN absence_codes c ON c.absence_code = r.absence_code AND c.absence_code <> 0
    LEFT JOIN shift_codes s ON s.work_code = r.work_code),
cases AS MATERIALIZED (
    SELECT *, came // 100 AS entry_hour,
        came IS NULL AND plant IN ('158', '175') AND cost_centre LIKE '3%' AS union_duty,
        came IS NULL AND roster_code = 0 AND work_code IN ('900', '901', '902') AS day_off,
        swap IS NULL AND NOT delegated AS free,
        CASE WHEN came IS NOT NULL THEN 'punch_overrides_absence'
             WHEN work_code = '888' THEN 'presume_by_work_code'
             WHEN union_duty THEN 'mark_union_duty'
             WHEN day_off THEN 'mark_day_off'
             WHEN listed_status IS NOT NULL THEN 'lookup_absence'
             WHEN cost_centre LIKE '99%' THEN 'presume_by_cost_centre'
             WHEN plant IN ('158', '175') AND worker_type NOT IN ('1', '2')
                 THEN 'presume_office_staff' END AS decided_by,
        CASE WHEN swap IS NOT NULL THEN swap.shift WHEN shift_is_listed THEN listed_shift
             WHEN union_duty OR day_off THEN 1 END AS planned_shift,
        CASE WHEN swap IS NOT NULL THEN 'ZAMIANA ZMIAN' END AS planned_note
    FROM facts),
moves AS MATERIALIZED (
    SELECT *,
        CASE WHEN entry_hour < 13 AND work_code LIKE '90%' THEN 1 ELSE planned_shift END AS so_far,
        CASE WHEN so_far IN (2, 3) AND (entry_hour = 5 OR entry_hour = 6 AND free) THEN 1
             WHEN so_far IN (1, 3) AND (entry_hour = 13 OR entry_hour = 14 AND free) THEN 2
             WHEN so_far IN (1, 2) AND entry_hour = 21 THEN 3
             WHEN so_far IN (1, 3) AND entry_hour = 22 AND free THEN 3 END AS moved_to,
        CASE WHEN free AND so_far IN (1, 2, 3) THEN nullif(
            CASE WHEN entry_hour IN (5, 6) THEN 1 WHEN entry_hour IN (13, 14) THEN 2
                 WHEN entry_hour IN (21, 22) THEN 3 END, so_far) END AS corrected_move
    FROM cases)
SELECT *,
    CASE decided_by WHEN 'mark_union_duty' THEN 701 WHEN 'mark_day_off' THEN 703
         WHEN 'presume_by_cost_centre' THEN 702 WHEN 'lookup_absence' THEN roster_code
         ELSE if(decided_by IS NULL, roster_code, 700) END AS absence_code,
    CASE decided_by WHEN 'mark_day_off' THEN 'W' WHEN 'lookup_absence' THEN listed_status
         ELSE if(decided_by IS NULL, NULL, 'O') END AS status,
    CASE decided_by WHEN 'mark_union_duty' THEN 'Zwiazki' WHEN 'mark_day_off' THEN 'Z_WOLNE'
         WHEN 'lookup_absence' THEN listed_reason
         ELSE if(decided_by IS NULL, listed_reason, 'Obecny') END AS reason,
    {format_clock_sql("came")} AS clock_in,
    CASE WHEN came IS NOT NULL THEN {format_clock_sql("went")} END AS clock_out,
    CAST(month(work_date) AS INTEGER) AS month, CAST(year(work_date) AS INTEGER) AS year,
    CASE WHEN plant = '175' THEN 'BUD.TL.' WHEN union_duty THEN 'ZWIAZKI'
         ELSE listed_area END AS area,
    CASE WHEN worker_type = '1' THEN 'POSR.PROD.' WHEN worker_type = '2' THEN 'BEZP.PROD.'
         WHEN worker_type IS NOT NULL THEN 'PRAC.UMYS.' END AS worker_class,
    swap.quantity AS swap_quantity,
    coalesce(moved_to, so_far) AS shift,
    if(moved_to IS NULL, planned_note, 'INNA ZMIANA') AS shift_note,
    coalesce(corrected_move, so_far) AS corrected_shift,
    if(corrected_move IS NULL, planned_note, 'INNA ZMIANA') AS corrected_note
FROM moves)"""


DAILY = build_attendance_sql(f"(SELECT *, {NO_CUTOFF} AS cutoff FROM {CURRENT_ROSTER})")

DAILY_ATTENDANCE_SQL = f"SELECT {ATTENDANCE_COLUMNS} FROM {DAILY}"

CLOCK_TIMES_SQL = (
    f"SELECT DISTINCT employee_id, work_date, clock_in, clock_out FROM {DAILY}"
)

PRESENCE_STATUS_SQL = f"""
SELECT employee_id, work_date, cost_centre, work_code, absence_code, status, reason FROM {DAILY}"""

RULE_USAGE_SQL = f"""
SELECT {MONTH_START} AS month_start, plant, decided_by AS rule, count(*) AS row_count,
       count(*) FILTER (listed_status = 'N' AND status <> 'N') AS overruled
FROM {DAILY} GROUP BY ALL"""

AREA_AND_CLASS_SQL = f"""
SELECT employee_id, work_date, cost_centre, plant, area, area_code, worker_class FROM {DAILY}"""

PLANNED_SHIFT_SQL = f"""
SELECT employee_id, work_date, work_code, planned_shift AS shift, planned_note AS shift_note,
       swap_quantity
FROM {DAILY}"""

WORKED_SHIFT_SQL = f"""
SELECT employee_id, work_date, work_code, planned_shift, entry_hour, shift, shift_note
FROM {DAILY}"""

CORRECTED_SHIFT_IMPACT_SQL = f"""
SELECT employee_id, work_date, work_code, entry_hour, shift, shift_note, corrected_shift,
       corrected_note
FROM {DAILY}
WHERE shift IS DISTINCT FROM corrected_shift OR shift_note IS DISTINCT FROM corrected_note"""

DELEGATED_WORKERS_SQL = f"""
SELECT r.employee_id, r.work_date, count(DISTINCT d.unit) AS unit_count
FROM {CURRENT_ROSTER} r
JOIN {LOANS} d ON d.employee_id = r.employee_id AND r.work_date BETWEEN d.valid_from AND d.valid_to
WHERE r.worker_type = '2'
GROUP BY ALL"""

NIGHT_AWARE_CLOCKS_SQL = f"""
WITH admitted AS MATERIALIZED (SELECT * FROM {ADMITTED_PUNCHES}),
entries AS (
    SELECT employee_id, work_date, min(clock) AS came
    FROM admitted JOIN {ROSTERED_DAYS} USING (employee_id, work_date)
    WHERE direction = 0 GROUP BY ALL),
exits AS (
    SELECT *,
        (SELECT max(clock) FROM admitted p WHERE p.employee_id = e.employee_id AND direction = 1
            AND p.work_date = e.work_date AND clock > e.came) AS same_day,
        (SELECT min(clock) FROM admitted p WHERE p.employee_id = e.employee_id AND direction = 1
            AND p.work_date = e.work_date + 1 AND clock < 1000) AS next_day
    FROM entries e)
SELECT employee_id, work_date, {format_clock_sql("came")} AS clock_in,
    {format_clock_sql("coalesce(same_day, next_day)")} AS clock_out,
    same_day IS NULL AND next_day IS NOT NULL AS overnight,
    coalesce({clock_minutes_sql("same_day")}, {clock_minutes_sql("next_day")} + 1440) - {clock_minutes_sql("came")}
        AS minutes
FROM exits"""
