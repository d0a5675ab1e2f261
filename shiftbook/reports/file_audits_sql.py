"""DuckDB reference SQL for the file audits, used in tests."""

from shiftbook.operators.terms_sql import IS_USABLE, USABLE_PUNCHES

_LEDGER_FILES = """(
    SELECT file_seq, min(path) AS path,
           CAST(make_timestamp(epoch_us(min(modified_at))) AS DATE) AS file_date
    FROM file_ledger GROUP BY file_seq)"""

PUNCH_FILE_AUDIT_SQL = f"""
WITH marked AS (
    SELECT *, {IS_USABLE} AS usable,
        usable AND row_number() OVER (PARTITION BY employee_id, work_date, clock, direction
                                      ORDER BY file_seq) = 1 AS original,
        file_seq = min(file_seq) FILTER ({IS_USABLE})
            OVER (PARTITION BY employee_id, work_date, direction) AS won
    FROM punches)
SELECT file_seq, path, file_date, count(*) AS total_rows,
    count(*) FILTER (NOT usable) AS unusable_rows,
    count(*) FILTER (usable AND NOT original) AS repeated_rows,
    count(*) FILTER (original AND won) AS admitted_rows,
    count(*) FILTER (original AND NOT won) AS outranked_rows,
    if(file_date IS NULL, NULL, count(*) FILTER (original AND work_date < file_date - 1))
        AS late_rows
FROM marked LEFT JOIN {_LEDGER_FILES} USING (file_seq)
GROUP BY file_seq, path, file_date"""

DELIVERY_LAG_SQL = f"""
WITH lags AS MATERIALIZED (
    SELECT CAST(file_date - work_date AS INTEGER) AS days_late
    FROM {USABLE_PUNCHES} LEFT JOIN {_LEDGER_FILES} USING (file_seq)
    QUALIFY row_number() OVER (PARTITION BY employee_id, work_date, clock, direction
                               ORDER BY file_seq) = 1)
SELECT days_late, count(*) AS punches,
       (SELECT avg(CAST(o.days_late <= l.days_late AS INTEGER)) FROM lags o) AS share_arrived
FROM lags l GROUP BY days_late"""

LEDGER_AUDIT_SQL = """
WITH stored AS (SELECT file_seq FROM roster UNION ALL SELECT file_seq FROM punches)
SELECT *, path IS NULL AS not_in_ledger, ledger_rows > 1 AS entered_twice,
    (reported_rows < 0) IS TRUE AS failed_load,
    (reported_rows > 0 AND sum(stored_rows) OVER (ORDER BY file_seq) = 0) IS TRUE AS no_longer_held,
    (reported_rows >= 0 AND reported_rows <> stored_rows AND NOT no_longer_held) IS TRUE
        AS counts_differ
FROM (SELECT f.file_seq, min(path) AS path, count(path) AS ledger_rows,
          max(line_count) AS reported_lines, max(loaded_count) AS reported_rows,
          (SELECT count(*) FROM stored s WHERE s.file_seq = f.file_seq) AS stored_rows
      FROM (FROM stored UNION SELECT file_seq FROM file_ledger) f
      LEFT JOIN file_ledger l ON l.file_seq = f.file_seq GROUP BY f.file_seq)"""
