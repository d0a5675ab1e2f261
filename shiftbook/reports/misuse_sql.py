"""DuckDB reference queries for testing the misuse reports."""

from shiftbook.operators.terms_sql import STAY_ROWS, connected_components_sql

SUSPICIOUS_PAIRS_SQL = f"""
WITH parties AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT cost_centre, work_date, came, went, employee_id FROM {STAY_ROWS})
    QUALIFY count(*) OVER (PARTITION BY cost_centre, work_date, came, went) <= 4)
SELECT a.employee_id AS employee_a, b.employee_id AS employee_b,
    count(DISTINCT work_date) AS shared_days, min(work_date) AS first_day,
    max(work_date) AS last_day
FROM parties a JOIN parties b USING (cost_centre, work_date, came, went)
WHERE a.employee_id < b.employee_id
GROUP BY ALL HAVING shared_days >= 4"""

_PAIR_LINKS = f"(SELECT employee_a AS a, employee_b AS b FROM ({SUSPICIOUS_PAIRS_SQL}))"

SUSPICIOUS_RINGS_SQL = f"""
SELECT node AS employee_id, component AS ring_id, count(*) OVER ring AS ring_size,
       CAST(sum(degree) OVER ring // 2 AS BIGINT) AS ring_links
FROM {connected_components_sql(_PAIR_LINKS)} WINDOW ring AS (PARTITION BY component)"""

PRESENCE_SAMPLE_SQL = """
SELECT *, sha256(employee_id || '|' || work_date) AS ticket,
       count(*) OVER (PARTITION BY plant) AS candidates
FROM (SELECT DISTINCT plant, employee_id, work_date FROM stored_attendance
      WHERE status = 'O' AND trim(coalesce(clock_in, ''), ' ') = '')
QUALIFY row_number() OVER (PARTITION BY plant ORDER BY ticket) <= (candidates + 19) // 20"""
