"""DuckDB reference SQL for the absence reports, used in tests."""

from shiftbook.operators.terms_sql import MONTH_START
from shiftbook.plans.daily_sql import DAILY

UNEXPLAINED_DAYS_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT employee_id, work_date, count(status) = 0 AS unexplained,
           count(*) FILTER (status = 'O') > 0 AS present, count(went) > 0 AS has_exit
    FROM {DAILY} GROUP BY ALL)
SELECT employee_id, work_date, has_exit,
    (SELECT count(*) FROM days e WHERE e.employee_id = d.employee_id AND e.unexplained
        AND e.work_date BETWEEN d.work_date - 29 AND d.work_date) AS unexplained_30d,
    (SELECT max(e.work_date) FROM days e WHERE e.employee_id = d.employee_id AND e.present
        AND e.work_date < d.work_date) AS last_present
FROM days d WHERE unexplained"""

ABSENCE_ROLLUP_SQL = f"""
SELECT month_start,
    CASE grouping(plant, area, cost_centre) WHEN 0 THEN 'cost_centre' WHEN 1 THEN 'area'
         WHEN 3 THEN 'plant' ELSE 'total' END AS level,
    plant, area, cost_centre,
    count(*) FILTER (status IS DISTINCT FROM 'W') AS due_days,
    count(*) FILTER (status = 'N') AS absent_days,
    count(*) FILTER (status IS NULL) AS unexplained_days,
    absent_days / nullif(due_days, 0) AS absence_rate
FROM (SELECT DISTINCT {MONTH_START} AS month_start, employee_id, work_date, plant, area,
             cost_centre, status
      FROM stored_attendance)
GROUP BY month_start, ROLLUP (plant, area, cost_centre)"""

REASON_SHARES_SQL = f"""
SELECT *, lost_days / sum(lost_days) OVER (PARTITION BY month_start, plant) AS share,
    CAST(rank() OVER (PARTITION BY month_start, plant ORDER BY lost_days DESC) AS INTEGER)
        AS reason_rank
FROM (SELECT {MONTH_START} AS month_start, plant, reason,
             count(DISTINCT (employee_id, work_date)) AS lost_days,
             count(DISTINCT employee_id) AS employees
      FROM stored_attendance WHERE status = 'N' GROUP BY ALL)"""

ABSENCE_SPELLS_SQL = """
WITH absent AS (
    SELECT employee_id, work_date, min(absence_code) AS code
    FROM stored_attendance WHERE status = 'N' GROUP BY ALL),
starts AS (
    SELECT * FROM absent a
    ANTI JOIN absent b ON a.employee_id = b.employee_id AND b.work_date = a.work_date - 1),
ends AS (
    SELECT * FROM absent a
    ANTI JOIN absent b ON a.employee_id = b.employee_id AND b.work_date = a.work_date + 1),
spells AS (
    SELECT s.employee_id, s.work_date AS first_day, s.code, min(e.work_date) AS last_day
    FROM starts s JOIN ends e ON e.employee_id = s.employee_id AND e.work_date >= s.work_date
    GROUP BY ALL)
SELECT employee_id, first_day, last_day, CAST(last_day - first_day + 1 AS INTEGER) AS days,
    code AS first_code,
    (SELECT min(work_date) FROM stored_attendance r
     WHERE r.employee_id = s.employee_id AND status = 'O' AND work_date > last_day) AS returned_on
FROM spells s"""

TOP_ABSENCE_SCORES_SQL = f"""
WITH scores AS (
    SELECT employee_id, count(*) AS spells, CAST(sum(days) AS BIGINT) AS absent_days,
        (SELECT plant FROM stored_attendance r
         WHERE r.employee_id = s.employee_id AND plant IS NOT NULL
         ORDER BY work_date DESC, plant LIMIT 1) AS plant
    FROM ({ABSENCE_SPELLS_SQL}) s GROUP BY employee_id)
SELECT plant,
    CAST(row_number() OVER (PARTITION BY plant ORDER BY score DESC, employee_id) AS INTEGER)
        AS place,
    employee_id, spells, absent_days, score
FROM (SELECT *, spells * spells * absent_days AS score FROM scores)
QUALIFY place <= 20"""

ABSENCE_SPIKES_SQL = """
WITH daily AS (
    SELECT cost_centre, work_date, count(DISTINCT employee_id) AS listed,
           count(DISTINCT employee_id) FILTER (status = 'N') AS absent
    FROM stored_attendance GROUP BY ALL),
periods AS (
    SELECT d.cost_centre, d.work_date,
        sum(e.listed) FILTER (d.work_date - e.work_date < 7) AS listed_now,
        sum(e.absent) FILTER (d.work_date - e.work_date < 7) AS absent_now,
        sum(e.listed) FILTER (d.work_date - e.work_date >= 7) AS listed_before,
        sum(e.absent) FILTER (d.work_date - e.work_date >= 7) AS absent_before
    FROM daily d JOIN daily e ON e.cost_centre IS NOT DISTINCT FROM d.cost_centre
        AND e.work_date BETWEEN d.work_date - 34 AND d.work_date
    GROUP BY ALL)
SELECT cost_centre, work_date, CAST(listed_now AS BIGINT) AS listed_7d,
    CAST(absent_now AS BIGINT) AS absent_7d, absent_now / listed_now AS rate_7d,
    absent_before / listed_before AS baseline_rate,
    listed_before IS NOT NULL AND absent_now >= 5
        AND absent_now * listed_before >= 2 * absent_before * listed_now AS spike
FROM periods"""
