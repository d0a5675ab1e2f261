"""DuckDB reference queries for the expected results of compaction and erasure, used in tests."""

COMPACTED_ROWS_SQL = """
WITH days AS MATERIALIZED (SELECT DISTINCT work_date FROM roster)
SELECT table_name, employee_id, work_date, file_seq, full_name, cost_centre, worker_type,
    absence_code, work_code, plant, clock, direction,
    (SELECT count(*) FROM days WHERE days.work_date > last_day(t.work_date)) >= 2 AS compacted
FROM (SELECT 'roster' AS table_name, * FROM roster
      UNION ALL BY NAME SELECT 'punches' AS table_name, * FROM punches) t"""

_DATED_ROWS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, employee_id, work_date FROM {name}"
    for name in ("roster", "punches", "punch_archive", "stored_attendance")
)

ROWS_AFTER_ERASURE_SQL = f"""
WITH held AS ({_DATED_ROWS} UNION ALL SELECT 'delegations', employee_id, NULL FROM delegations)
SELECT table_name, employee_id, max(max(work_date)) OVER (PARTITION BY employee_id) AS last_seen,
    count(*) AS rows_before,
    if(employee_id IS NOT NULL AND last_seen < (SELECT max(work_date) - 30 FROM roster),
       0, count(*)) AS rows_after
FROM held GROUP BY table_name, employee_id"""
