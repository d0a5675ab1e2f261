"""DuckDB reference queries for testing the shift swap and transfer reports."""

from shiftbook.operators.terms_sql import (
    ADMITTED_PUNCHES,
    MONTH_START,
    SWAPS,
    TRANSFERS,
    connected_components_sql,
)

SWAP_COMPLIANCE_SQL = f"""
WITH arrivals AS (
    SELECT employee_id, work_date, min(clock) // 100 AS hour,
        CASE WHEN hour IN (5, 6) THEN 1 WHEN hour IN (13, 14) THEN 2
             WHEN hour IN (21, 22) THEN 3 END AS came_for
    FROM {ADMITTED_PUNCHES} WHERE direction = 0 GROUP BY employee_id, work_date)
SELECT employee_id, valid_from, valid_to, swap_shift, count(*) AS days_came,
    count(*) FILTER (came_for = swap_shift) AS days_kept,
    count(*) FILTER (came_for <> swap_shift) AS days_other_shift,
    count(*) FILTER (came_for IS NULL) AS days_unclear
FROM (SELECT DISTINCT employee_id, valid_from, valid_to, swap_shift FROM {SWAPS})
JOIN arrivals USING (employee_id)
WHERE swap_shift IN (1, 2, 3) AND work_date BETWEEN valid_from AND valid_to
GROUP BY ALL"""

LOANED_DAYS_SQL = f"""
SELECT {MONTH_START} AS month_start, previous_unit, unit,
    count(DISTINCT (employee_id, work_date)) AS loaned_days,
    count(DISTINCT employee_id) AS employees
FROM {TRANSFERS} JOIN stored_attendance USING (employee_id)
WHERE unit <> previous_unit AND status = 'O' AND work_date BETWEEN valid_from AND valid_to
GROUP BY ALL"""

CONFLICTS_SQL = f"""
WITH claims AS (
    SELECT *, 'shift' AS conflict, CAST(swap_shift AS VARCHAR) AS value FROM {SWAPS}
    UNION ALL SELECT *, 'unit', unit FROM {TRANSFERS})
SELECT DISTINCT employee_id, conflict, a.value AS value_a, b.value AS value_b,
    greatest(a.valid_from, b.valid_from) AS overlap_from,
    least(a.valid_to, b.valid_to) AS overlap_to
FROM claims a JOIN claims b USING (employee_id, conflict)
WHERE a.value < b.value AND a.valid_from <= a.valid_to AND b.valid_from <= b.valid_to
  AND overlap_from <= overlap_to"""

TRANSFER_CHAINS_SQL = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY valid_from, previous_unit, employee_id, valid_to, unit)
        AS id
    FROM (SELECT DISTINCT employee_id, valid_from, valid_to, previous_unit, unit FROM {TRANSFERS})
    WHERE valid_from <= valid_to AND employee_id IS NOT NULL AND previous_unit IS NOT NULL
      AND unit IS NOT NULL),
linked AS MATERIALIZED (
    SELECT *, (SELECT min(p.id) FROM moves p WHERE p.employee_id = m.employee_id
               AND p.valid_to = m.valid_from - 1 AND p.unit = m.previous_unit) AS predecessor
    FROM moves m),
chains AS (
    SELECT id, previous_unit AS home_unit, valid_from AS away_since, 0 AS hops
    FROM linked WHERE predecessor IS NULL
    UNION ALL
    SELECT l.id, home_unit, away_since, hops + 1 FROM linked l JOIN chains c ON c.id = predecessor)
SELECT employee_id, valid_from, valid_to, previous_unit, unit, home_unit, away_since, hops
FROM moves JOIN chains USING (id)"""

_UNIT_LINKS = f"""(
    SELECT previous_unit AS a, unit AS b FROM {TRANSFERS}
    WHERE previous_unit IS NOT NULL AND unit IS NOT NULL)"""

LABOUR_POOLS_SQL = f"""
SELECT node AS unit, component AS pool, count(*) OVER (PARTITION BY component) AS pool_size,
       degree AS partners
FROM {connected_components_sql(_UNIT_LINKS)}"""
