"""DuckDB reference queries for loading the captured landing folder, used in tests.

DuckDB strings cannot hold arbitrary bytes, so raw lines are decoded into `line` with one character
per byte.
"""

from shiftbook.plans.updating_sql import (
    STANDING_ATTENDANCE_SQL,
    build_standing_attendance_sql,
)


def _parse_digits_sql(offset: int, length: int) -> str:
    field = f"substr(line, {offset + 1}, {length})"
    return rf"if(regexp_full_match({field}, '\d{{{length}}}'), TRY_CAST({field} AS BIGINT), NULL)"


def _decode_sql(expr: str, charset: str) -> str:
    code_points = [
        ord(char) for char in bytes(range(256)).decode(charset, errors="replace")
    ]
    chars_sql = f"[chr({code_points}[unicode({expr}[i]) + 1]) FOR i IN range(1, length({expr}) + 1)]"
    return f"array_to_string({chars_sql}, '')"


NEW_FILES_SQL = """
SELECT path, modified_at,
    (SELECT coalesce(max(file_seq), 0) FROM file_ledger)
        + row_number() OVER (ORDER BY modified_at, path) AS file_seq,
    if((SELECT regexp_matches(hex(arg_min(raw, line_id)), '^(..)*20(..)*20')
        FROM landing_lines l WHERE l.path = f.path), 'roster', 'punch') AS kind,
    (SELECT count(*) FROM landing_lines l WHERE l.path = f.path) AS line_count
FROM landing_files f
WHERE suffix(path, '.txt') AND path NOT IN (SELECT path FROM file_ledger)"""


def checked(raw_lines_sql: str) -> str:
    """Build SQL that parses raw lines and reports each line's first validation error.

    The input relation must have `path`, `kind`, `file_seq` and `raw` columns.
    """
    return f"""(
    WITH lines AS MATERIALIZED (
        SELECT path, kind, file_seq, hex(raw) AS raw_hex, array_to_string(
            [chr(CAST('0x' || pair AS INTEGER)) FOR pair IN regexp_extract_all(hex(raw), '..')], ''
        ) AS line
        FROM {raw_lines_sql} WHERE octet_length(raw) > 3)
    SELECT *,
        if(kind = 'roster', {_parse_digits_sql(0, 5)}, {_parse_digits_sql(7, 5)})
            + 100000 * coalesce(if(kind = 'roster', {_parse_digits_sql(69, 7)}, {_parse_digits_sql(0, 7)}), 0)
            AS employee_id,
        if(kind = 'roster',
           try(make_date(nullif({_parse_digits_sql(56, 4)}, 0), {_parse_digits_sql(53, 2)}, {_parse_digits_sql(50, 2)})),
           try(make_date(2000 + {_parse_digits_sql(13, 2)}, {_parse_digits_sql(15, 2)}, {_parse_digits_sql(17, 2)})))
            AS work_date,
        CAST({_parse_digits_sql(19, 4)} AS INTEGER) AS clock, CAST({_parse_digits_sql(23, 2)} AS INTEGER) AS direction,
        CASE WHEN length(line) < if(kind = 'roster', 68, 25) THEN 'too_short'
             WHEN employee_id IS NULL THEN 'bad_employee'
             WHEN work_date IS NULL THEN 'bad_date'
             WHEN kind = 'roster' THEN NULL
             WHEN clock IS NULL OR clock > 2359 OR clock % 100 > 59 THEN 'bad_clock'
             WHEN direction IS NULL THEN 'bad_direction' END AS error
    FROM lines)"""


def _parse_punches_sql(checked_lines_sql: str) -> str:
    return f"""
SELECT employee_id, work_date, clock, direction, file_seq
FROM {checked_lines_sql} WHERE kind = 'punch' AND error IS NULL"""


def _parse_roster_sql(checked_lines_sql: str) -> str:
    return rf"""
SELECT employee_id,
    replace(concat_ws(' ', {_decode_sql("words[1]", "cp1250")}, {_decode_sql("words[2]", "iso-8859-2")}),
            '''', ' ') AS full_name,
    rtrim(substr(line, 38, 6), ' ') AS cost_centre, rtrim(substr(line, 45, 1), ' ') AS worker_type,
    coalesce(TRY_CAST(regexp_extract(substr(line, 47, 3), '^ *(\d+) *$', 1) AS BIGINT), 0)
        AS absence_code,
    work_date, rtrim(substr(line, 62, 3), ' ') AS work_code,
    rtrim(substr(line, 66, 3), ' ') AS plant, file_seq
FROM (SELECT *, regexp_extract_all(substr(line, 7, 30), '[^ ]+') AS words FROM {checked_lines_sql})
WHERE kind = 'roster' AND error IS NULL"""


def build_attendance_after_load_sql(checked_lines_sql: str) -> str:
    """Build SQL for the current attendance after loading the valid lines in `checked_lines_sql`."""
    roster_sql = f"SELECT * FROM roster UNION ALL ({_parse_roster_sql('loaded')})"
    punches_sql = f"SELECT * FROM punches UNION ALL ({_parse_punches_sql('loaded')})"
    return f"WITH loaded AS MATERIALIZED {checked_lines_sql} FROM ({build_standing_attendance_sql(roster_sql, punches_sql)})"


CHECKED_LINES = checked(f"landing_lines JOIN ({NEW_FILES_SQL}) USING (path)")

REJECTED_LINES_SQL = f"""
SELECT path, kind, raw_hex, error FROM {CHECKED_LINES} WHERE error IS NOT NULL"""

PARSED_PUNCHES_SQL = _parse_punches_sql(CHECKED_LINES)

PARSED_ROSTER_SQL = _parse_roster_sql(CHECKED_LINES)

ROWS_PER_NEW_FILE_SQL = f"""
SELECT f.path, f.file_seq, CAST(1 AS BIGINT) AS ledger_rows,
    count(*) FILTER (l.kind = 'punch' AND error IS NULL) AS punch_rows,
    count(*) FILTER (l.kind = 'roster' AND error IS NULL) AS roster_rows,
    count(error) AS rejected_rows
FROM ({NEW_FILES_SQL}) f LEFT JOIN {CHECKED_LINES} l ON l.path = f.path
GROUP BY f.path, f.file_seq"""

LEDGER_AFTER_LOAD_SQL = f"""
SELECT * FROM file_ledger
UNION ALL
SELECT path, date_trunc('second', modified_at), line_count, punch_rows + roster_rows,
       TIMESTAMPTZ '2024-03-04 06:00:00+00', file_seq
FROM ({NEW_FILES_SQL}) JOIN ({ROWS_PER_NEW_FILE_SQL}) USING (path, file_seq)"""

ATTENDANCE_AFTER_LOAD_SQL = build_attendance_after_load_sql(CHECKED_LINES)

ATTENDANCE_CHANGES_SQL = f"""
WITH was AS MATERIALIZED ({STANDING_ATTENDANCE_SQL}),
becomes AS MATERIALIZED ({ATTENDANCE_AFTER_LOAD_SQL}),
changed AS MATERIALIZED (
    SELECT DISTINCT employee_id, work_date
    FROM ((FROM was EXCEPT ALL FROM becomes) UNION ALL (FROM becomes EXCEPT ALL FROM was)))
SELECT *, if((employee_id, work_date) IN (SELECT (employee_id, work_date) FROM becomes),
             'before', 'delete') AS change
FROM was SEMI JOIN changed USING (employee_id, work_date)
UNION ALL
SELECT *, if((employee_id, work_date) IN (SELECT (employee_id, work_date) FROM was),
             'after', 'insert')
FROM becomes SEMI JOIN changed USING (employee_id, work_date)"""
