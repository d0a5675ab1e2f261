"""DuckDB reference queries used to test the working-time reports."""

from shiftbook.operators.terms_sql import MONTH_START, STAY_ROWS, SWIPES, TIMED_ROWS

TIMESHEETS_SQL = f"""
WITH stays AS MATERIALIZED (
    SELECT *, len([m FOR m IN range(came, came + minutes) IF m % 1440 NOT BETWEEN 360 AND 1319])
        AS at_night
    FROM (SELECT DISTINCT employee_id, work_date, came, minutes FROM {STAY_ROWS})),
hours AS (
    SELECT employee_id, {MONTH_START} AS month_start, count(*) AS stays, sum(minutes) AS worked,
           sum(at_night) AS night, sum(greatest(minutes - 480, 0)) AS overtime
    FROM stays GROUP BY ALL),
days AS (
    SELECT employee_id, {MONTH_START} AS month_start,
        count(DISTINCT work_date) FILTER (status = 'O') AS present_days,
        count(DISTINCT work_date) FILTER (status = 'N') AS absent_days,
        count(DISTINCT work_date) FILTER (status = 'O' AND minutes IS NULL) AS untimed_days
    FROM stored_attendance LEFT JOIN stays USING (employee_id, work_date) GROUP BY ALL)
SELECT employee_id, month_start, present_days, absent_days, coalesce(stays, 0) AS stays,
    CAST(coalesce(worked, 0) AS BIGINT) AS worked_minutes,
    CAST(coalesce(night, 0) AS BIGINT) AS night_minutes,
    CAST(coalesce(overtime, 0) AS BIGINT) AS overtime_minutes, untimed_days
FROM days LEFT JOIN hours USING (employee_id, month_start)"""

ATTENDANCE_CARDS_SQL = f"""
WITH marks AS (
    SELECT employee_id, work_date, coalesce(
        CAST(min(shift) FILTER (status = 'O' AND shift IN (1, 2, 3)) AS VARCHAR),
        min(status) FILTER (status = 'O'), min(status) FILTER (status IN ('N', 'W')), '?') AS mark
    FROM stored_attendance GROUP BY ALL),
calendar AS (
    SELECT *, month_start + CAST(unnest(range(day(last_day(month_start)))) AS INTEGER) AS work_date
    FROM (SELECT DISTINCT employee_id, {MONTH_START} AS month_start FROM stored_attendance))
SELECT employee_id, month_start, string_agg(coalesce(mark, '-'), '' ORDER BY work_date) AS card,
       CAST(count(mark) AS INTEGER) AS listed_days
FROM calendar LEFT JOIN marks USING (employee_id, work_date) GROUP BY ALL"""

PUNCTUALITY_SQL = f"""
SELECT {MONTH_START} AS month_start, cost_centre, shift, count(*) AS arrivals,
    count(*) FILTER (late > 0) AS late_arrivals,
    CAST(sum(greatest(late, 0)) AS BIGINT) AS late_minutes, median(late) AS median_offset
FROM (SELECT DISTINCT employee_id, work_date, cost_centre, shift,
             (came - [360, 840, 1320][shift] + 2160) % 1440 - 720 AS late
      FROM {TIMED_ROWS}
      WHERE worker_type IN ('1', '2') AND shift IN (1, 2, 3) AND came IS NOT NULL)
GROUP BY ALL"""

VISITS_SQL = f"""
SELECT employee_id, moment AS entered_at,
    CASE WHEN gap <= 960 THEN if(next_direction = 1, 'paired', 'entered_again')
         ELSE 'open' END AS outcome,
    if(outcome = 'paired', next_moment, NULL) AS left_at,
    CAST(if(outcome = 'paired', gap, NULL) AS INTEGER) AS minutes
FROM (SELECT *, lead(moment) OVER badge AS next_moment,
             lead(direction) OVER badge AS next_direction,
             date_diff('minute', moment, next_moment) AS gap
      FROM {SWIPES} WINDOW badge AS (PARTITION BY employee_id ORDER BY moment, direction DESC))
WHERE direction = 0"""

_DUTIES = f"""(
    SELECT employee_id, work_date, work_date + to_minutes(min(came)) AS started_at,
           work_date + to_minutes(max(came + minutes)) AS ended_at
    FROM {STAY_ROWS} GROUP BY employee_id, work_date)"""

SHORT_RESTS_SQL = f"""
SELECT employee_id, work_date, started_at,
    lag(ended_at) OVER (PARTITION BY employee_id ORDER BY work_date) AS previous_ended_at,
    CAST(date_diff('minute', previous_ended_at, started_at) AS INTEGER) AS rest_minutes
FROM {_DUTIES} QUALIFY rest_minutes < 660"""

WEEKLY_BREACHES_SQL = f"""
WITH days AS MATERIALIZED (
    SELECT employee_id, work_date, max(minutes) AS minutes FROM {STAY_ROWS} GROUP BY ALL)
SELECT d.employee_id, d.work_date, CAST(sum(e.minutes) AS BIGINT) AS minutes_7d, count(*) AS days_7d
FROM days d
JOIN days e ON e.employee_id = d.employee_id AND e.work_date BETWEEN d.work_date - 6 AND d.work_date
GROUP BY ALL HAVING minutes_7d > 2880"""

UNRESTED_STRETCHES_SQL = f"""
WITH duties AS MATERIALIZED (
    SELECT employee_id, work_date, work_date + to_minutes(min(came)) AS started_at,
        work_date + to_minutes(max(came + coalesce((went - came + 1440) % 1440, 480))) AS ended_at
    FROM {TIMED_ROWS} WHERE came IS NOT NULL GROUP BY employee_id, work_date),
rested AS (
    SELECT employee_id, started_at AS since FROM duties d WHERE NOT EXISTS (
        SELECT 1 FROM duties e WHERE e.employee_id = d.employee_id AND e.work_date < d.work_date
            AND e.ended_at > d.started_at - INTERVAL 35 HOUR))
SELECT d.employee_id, since AS started_at, max(d.ended_at) AS ended_at, count(*) AS duties
FROM duties d ASOF JOIN rested r ON r.employee_id = d.employee_id AND r.since <= d.started_at
GROUP BY d.employee_id, since HAVING max(d.ended_at) > since + INTERVAL 7 DAY"""
