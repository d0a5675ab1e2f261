"""Shared SQL fragments for the DuckDB reference queries that tests compare job output against.

Each job module has a matching `*_sql` module that implements the same logic in simple SQL, without
optimizing for scale. The library never runs these queries. Each constant here is an expression or
subquery over views named after the input tables.
"""


def format_clock_sql(clock: str) -> str:
    """Return SQL that formats an HHMM integer as HH:MM."""
    return f"printf('%02d:%02d', ({clock}) // 100, ({clock}) % 100)"


def clock_minutes_sql(clock: str) -> str:
    """Return SQL that converts an HHMM integer to minutes after midnight."""
    return f"(({clock}) // 100 * 60 + ({clock}) % 100)"


def parse_clock_sql(clock_text: str) -> str:
    """Return SQL that parses a stored clock string to an HHMM integer, or null if invalid."""
    hhmm = f"TRY_CAST(replace(trim({clock_text}, ' '), ':', '') AS INTEGER)"
    matches_format = (
        rf"regexp_full_match(trim({clock_text}, ' '), '\d\d:\d\d|\d{{1,4}}')"
    )
    return f"(CASE WHEN {matches_format} AND {hhmm} < 2400 AND {hhmm} % 100 < 60 THEN {hhmm} END)"


def connected_components_sql(edges: str) -> str:
    """Return SQL for each node's component (min reachable node) and degree over `a`-`b` edges."""
    return f"""(
    WITH RECURSIVE given AS MATERIALIZED (SELECT a, b FROM {edges}),
    both_ways AS MATERIALIZED (SELECT * FROM (FROM given UNION SELECT b, a FROM given)),
    reach AS (
        SELECT a AS node, a AS source FROM both_ways
        UNION
        SELECT b, source FROM reach JOIN both_ways ON a = node WHERE source < b)
    SELECT node, min(source) AS component,
           (SELECT count(*) FROM both_ways WHERE a = node AND b <> node) AS degree
    FROM reach GROUP BY node)"""


MONTH_START = "CAST(date_trunc('month', work_date) AS DATE)"

IS_USABLE = "(direction IN (0, 1) AND clock BETWEEN 0 AND 2359 AND clock % 100 < 60)"

USABLE_PUNCHES = f"(SELECT * FROM punches WHERE {IS_USABLE})"

ADMITTED_PUNCHES = f"""(
    SELECT DISTINCT * FROM {USABLE_PUNCHES}
    QUALIFY file_seq = min(file_seq) OVER (PARTITION BY employee_id, work_date, direction))"""

SWIPES = f"""(
    SELECT DISTINCT employee_id, direction, work_date + to_minutes({clock_minutes_sql("clock")}) AS moment
    FROM {USABLE_PUNCHES})"""

CURRENT_ROSTER = """(
    SELECT DISTINCT * FROM roster QUALIFY file_seq = max(file_seq) OVER (PARTITION BY work_date))"""

ROSTERED_DAYS = f"(SELECT DISTINCT employee_id, work_date FROM {CURRENT_ROSTER})"

SWAPS = "(SELECT * FROM delegations WHERE upper(rtrim(kind, ' ')) = 'ZAMIANA ZMIAN')"

TRANSFERS = (
    "(SELECT * FROM delegations WHERE upper(rtrim(kind, ' ')) <> 'ZAMIANA ZMIAN')"
)

LOANS = f"""(
    SELECT * FROM {TRANSFERS}
    WHERE unit <> previous_unit
       OR (unit = previous_unit
           AND upper(rtrim(kind, ' ')) NOT IN ('POMIEDZY KZT', 'DO KZO', 'DO KZT')))"""

TIMED_ROWS = f"""(
    SELECT *, {clock_minutes_sql("entry_clock")} AS came, {clock_minutes_sql("exit_clock")} AS went
    FROM (SELECT *, {parse_clock_sql("clock_in")} AS entry_clock, {parse_clock_sql("clock_out")} AS exit_clock
          FROM stored_attendance))"""

STAY_ROWS = f"""(
    SELECT *, (went - came + 1440) % 1440 AS minutes
    FROM {TIMED_ROWS} WHERE came IS NOT NULL AND went IS NOT NULL)"""
