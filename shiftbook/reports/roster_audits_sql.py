"""DuckDB reference queries for testing the roster audits."""

from shiftbook.operators.terms_sql import CURRENT_ROSTER

_DETAIL_COLUMNS = (
    "full_name",
    "cost_centre",
    "worker_type",
    "absence_code",
    "work_code",
    "plant",
)
_VALUE_SETS = ", ".join(
    f"list_sort(list(DISTINCT {name})) AS {name}_set" for name in _DETAIL_COLUMNS
)
_CHANGED_COLUMNS = ", ".join(
    f"if(n.{name}_set IS DISTINCT FROM o.{name}_set, '{name}', NULL)"
    for name in _DETAIL_COLUMNS
)

ROSTER_REVISIONS_SQL = f"""
WITH reissues AS (
    SELECT *, lag(file_seq) OVER (PARTITION BY work_date ORDER BY file_seq) AS previous_file_seq
    FROM (SELECT DISTINCT work_date, file_seq FROM roster) QUALIFY previous_file_seq IS NOT NULL),
listings AS (
    SELECT work_date AS day, file_seq AS issue, employee_id, {_VALUE_SETS},
           list_sort(list(DISTINCT struct_pack({", ".join(_DETAIL_COLUMNS)}))) AS row_set
    FROM roster GROUP BY ALL)
SELECT work_date, file_seq, employee_id, previous_file_seq,
    CASE WHEN o.row_set IS NULL THEN 'added' WHEN n.row_set IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    if(change = 'changed', concat_ws(',', {_CHANGED_COLUMNS}), NULL) AS changed_columns
FROM (FROM reissues JOIN listings ON day = work_date AND issue = file_seq) n
FULL JOIN (FROM reissues JOIN listings ON day = work_date AND issue = previous_file_seq) o
USING (work_date, file_seq, previous_file_seq, employee_id)
WHERE n.row_set IS DISTINCT FROM o.row_set"""

UNKNOWN_CODES_SQL = f"""
WITH checks AS (
    SELECT 'cost_centre' AS field, r.cost_centre AS code, a.cost_centre IS NULL AS unlisted,
           a.area IS NULL AS incomplete, employee_id, work_date
    FROM {CURRENT_ROSTER} r LEFT JOIN areas a ON a.cost_centre = r.cost_centre
    UNION ALL
    SELECT 'work_code', r.work_code, s.work_code IS NULL, s.shift IS NULL, employee_id, work_date
    FROM {CURRENT_ROSTER} r LEFT JOIN shift_codes s ON s.work_code = r.work_code
    UNION ALL
    SELECT 'absence_code', CAST(r.absence_code AS VARCHAR), c.absence_code IS NULL,
           c.status IS NULL, employee_id, work_date
    FROM {CURRENT_ROSTER} r LEFT JOIN absence_codes c ON c.absence_code = r.absence_code
    WHERE r.absence_code <> 0)
SELECT field, code,
    CASE WHEN coalesce(code, '') = '' THEN 'missing' WHEN unlisted THEN 'unlisted'
         ELSE 'incomplete' END AS problem,
    count(*) AS row_count, count(DISTINCT employee_id) AS employees,
    min(work_date) AS first_day, max(work_date) AS last_day
FROM checks WHERE incomplete OR code = '' GROUP BY ALL"""

NAME_VARIANTS_SQL = """
SELECT employee_id, count(*) AS spellings,
    first(full_name ORDER BY days DESC, full_name) AS usual_name,
    count(DISTINCT regexp_extract_all(
        translate(full_name, 'ĄĆĘŁŃÓŚŹŻąćęłńóśźżabcdefghijklmnopqrstuvwxyz',
                             'ACELNOSZZACELNOSZZABCDEFGHIJKLMNOPQRSTUVWXYZ'), '[^ ]+'))
        AS folded_names
FROM (SELECT employee_id, full_name, count(DISTINCT work_date) AS days
      FROM roster WHERE full_name IS NOT NULL GROUP BY ALL)
GROUP BY employee_id HAVING spellings > 1"""
