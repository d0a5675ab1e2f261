"""DuckDB reference queries used to test the staffing reports."""

from shiftbook.operators.terms_sql import CURRENT_ROSTER, STAY_ROWS

AREA_HEADCOUNT_SQL = """
SELECT work_date, area, shift, worker_class, count(*) AS rostered,
    count(*) FILTER (status = 'O') AS present, count(*) FILTER (status = 'N') AS absent,
    count(*) FILTER (status = 'W') AS day_off,
    count(*) FILTER (status IS NULL OR status NOT IN ('O', 'N', 'W')) AS unexplained,
    present / nullif(rostered - day_off, 0) AS presence_rate
FROM (SELECT DISTINCT employee_id, work_date, area, shift, worker_class, status
      FROM stored_attendance)
GROUP BY work_date, area, shift, worker_class"""

PEAK_OCCUPANCY_SQL = f"""
WITH each_minute AS (
    SELECT plant, work_date + to_minutes(minute) AS moment, count(DISTINCT employee_id) AS people
    FROM (SELECT plant, employee_id, work_date, unnest(range(came, came + minutes)) AS minute
          FROM {STAY_ROWS})
    GROUP BY ALL)
SELECT plant, CAST(moment AS DATE) AS calendar_date, max(people) AS peak,
    strftime(first(moment ORDER BY people DESC, moment), '%H:%M') AS peak_clock,
    CAST(sum(people) AS BIGINT) AS person_minutes
FROM each_minute GROUP BY ALL"""

ASSIGNMENT_HISTORY_SQL = f"""
WITH days AS (
    SELECT * FROM {CURRENT_ROSTER}
    QUALIFY row_number() OVER (
        PARTITION BY employee_id, work_date
        ORDER BY cost_centre DESC NULLS LAST, plant DESC NULLS LAST, worker_type DESC NULLS LAST
    ) = 1),
runs AS (
    SELECT employee_id, cost_centre, plant, worker_type, min(work_date) AS valid_from,
           count(*) AS listed_days
    FROM (SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY work_date)
              - row_number() OVER (PARTITION BY employee_id, cost_centre, plant, worker_type
                                   ORDER BY work_date) AS run
          FROM days)
    GROUP BY employee_id, cost_centre, plant, worker_type, run)
SELECT employee_id, CAST(row_number() OVER career AS INTEGER) AS version, cost_centre, plant,
       worker_type, valid_from, lead(valid_from) OVER career - 1 AS valid_to, listed_days
FROM runs WINDOW career AS (PARTITION BY employee_id ORDER BY valid_from)"""

HEADCOUNT_MOVEMENTS_SQL = f"""
WITH placed AS (
    SELECT employee_id, work_date, max(plant) AS plant FROM {CURRENT_ROSTER} GROUP BY ALL),
steps AS (
    SELECT work_date, lag(work_date) OVER (ORDER BY work_date) AS previous
    FROM (SELECT DISTINCT work_date FROM roster) QUALIFY previous IS NOT NULL),
compared AS (
    SELECT work_date, n.plant AS new_plant, n.listed AS is_listed, o.plant AS old_plant,
           o.listed AS was_listed, new_plant IS DISTINCT FROM old_plant AS moved
    FROM (SELECT p.*, true AS listed FROM placed p JOIN steps USING (work_date)) n
    FULL JOIN (SELECT employee_id, s.work_date, plant, true AS listed
               FROM placed p JOIN steps s ON p.work_date = s.previous) o
    USING (employee_id, work_date))
SELECT work_date, plant, count(*) FILTER (is_now) AS headcount,
    count(*) FILTER (is_now AND was_listed IS NULL) AS joiners,
    count(*) FILTER (is_now AND was_listed AND moved) AS moved_in,
    count(*) FILTER (NOT is_now AND is_listed IS NULL) AS leavers,
    count(*) FILTER (NOT is_now AND is_listed AND moved) AS moved_out
FROM (SELECT *, new_plant AS plant, true AS is_now FROM compared WHERE is_listed
      UNION ALL SELECT *, old_plant, false FROM compared WHERE was_listed)
GROUP BY ALL"""
