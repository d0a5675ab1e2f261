"""DuckDB reference SQL for a migrated store's attendance after all loads, used in tests."""

from shiftbook.plans.daily_sql import NO_CUTOFF
from shiftbook.plans.maintenance_sql import MIGRATED_ATTENDANCE_SQL, repaired
from shiftbook.plans.updating_sql import STANDING_ATTENDANCE_SQL

_BEFORE_ALL_FILES = -NO_CUTOFF

CONTINUED_ATTENDANCE_SQL = f"""
WITH rostered AS MATERIALIZED ({STANDING_ATTENDANCE_SQL}),
shown AS MATERIALIZED (
    SELECT work_date, min(file_seq) AS file_seq
    FROM (SELECT work_date, file_seq FROM roster
          UNION SELECT work_date, {_BEFORE_ALL_FILES} FROM stored_attendance)
    GROUP BY work_date),
closes AS (
    SELECT d.work_date, coalesce(list(s.file_seq ORDER BY s.file_seq)[2], {NO_CUTOFF}) AS cutoff
    FROM shown d LEFT JOIN shown s ON s.work_date > last_day(d.work_date) GROUP BY d.work_date),
migrated AS MATERIALIZED (
    SELECT * FROM ({MIGRATED_ATTENDANCE_SQL}) JOIN closes USING (work_date)
    WHERE work_date NOT IN (SELECT work_date FROM rostered))
SELECT * FROM rostered
UNION ALL BY NAME SELECT * EXCLUDE (cutoff) FROM migrated WHERE cutoff = {_BEFORE_ALL_FILES}
UNION ALL BY NAME ({repaired(f"SELECT * FROM migrated WHERE cutoff > {_BEFORE_ALL_FILES}")})"""
