"""DuckDB reference SQL that recomputes attendance after each type of revision, used in tests."""

from shiftbook.operators.terms_sql import MONTH_START
from shiftbook.plans.daily_sql import ATTENDANCE_COLUMNS, DAILY
from shiftbook.plans.loading_sql import (
    CHECKED_LINES,
    build_attendance_after_load_sql,
    checked,
)
from shiftbook.plans.updating_sql import (
    EXIT_OR_NEXT_MORNING,
    STANDING_ATTENDANCE_SQL,
    build_standing_attendance_sql,
)

_CORRECTED_REJECTS = """(
    SELECT l.path, kind, file_seq, corrected AS raw
    FROM arrived l JOIN (
        SELECT * FROM line_corrections
        QUALIFY correction_id = max(correction_id) OVER (PARTITION BY path, raw)
    ) c ON c.path = l.path AND hex(c.raw) = l.raw_hex
    WHERE error IS NOT NULL)"""

CORRECTED_ATTENDANCE_SQL = build_attendance_after_load_sql(f"""(
    WITH arrived AS MATERIALIZED {CHECKED_LINES}
    SELECT * FROM arrived UNION ALL SELECT * FROM {checked(_CORRECTED_REJECTS)})""")

BOTH_EDITIONS_SQL = f"""
WITH first_month AS (SELECT min({MONTH_START}) AS first_day FROM roster),
reopened AS MATERIALIZED (
    SELECT first_day FROM first_month
    WHERE (SELECT count(DISTINCT work_date) FROM roster WHERE work_date > last_day(first_day)) > 1)
SELECT *, 1 AS edition, {MONTH_START} IN (FROM reopened) AS superseded
FROM ({STANDING_ATTENDANCE_SQL})
UNION ALL
SELECT {ATTENDANCE_COLUMNS}, 2, false
FROM (SELECT * REPLACE ({EXIT_OR_NEXT_MORNING} AS clock_out) FROM {DAILY})
WHERE {MONTH_START} IN (FROM reopened)"""

_EXCLUDE_ROLLED_BACK = """ANTI JOIN (
    SELECT max(file_seq) AS file_seq FROM roster
    UNION SELECT max(file_seq) FROM (
        SELECT file_seq FROM roster QUALIFY file_seq > min(file_seq) OVER (PARTITION BY work_date))
    UNION (SELECT file_seq FROM punches GROUP BY file_seq ORDER BY count(*) DESC, file_seq LIMIT 1)
) USING (file_seq)"""

ATTENDANCE_AFTER_ROLLBACK_SQL = build_standing_attendance_sql(
    f"SELECT * FROM roster {_EXCLUDE_ROLLED_BACK}",
    f"SELECT * FROM punches {_EXCLUDE_ROLLED_BACK}",
)
