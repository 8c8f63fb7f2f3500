"""Expected-result SQL (DuckDB) for the call record jobs; see ``ingest_sql``."""

from .ingest_sql import VALID_CALLS, whole_minutes

_C = f"WITH calls AS ({VALID_CALLS})"
_MIN = whole_minutes("start_ts", "end_ts")

STD_SUBSCRIBERS_SQL = f"""{_C}
SELECT caller, CAST(sum({_MIN}) AS BIGINT) AS total_minutes
FROM calls WHERE std_flag = '1' GROUP BY caller HAVING sum({_MIN}) >= 60
"""

CALLER_STD_MINUTES_SQL = f"""{_C}
SELECT caller, count(*) AS std_calls, CAST(sum({_MIN}) AS BIGINT) AS total_minutes
FROM calls WHERE std_flag = '1' GROUP BY caller
"""

CALLER_CALL_SUMMARY_SQL = f"""{_C}
SELECT caller, count(*) AS calls, count(*) FILTER (WHERE std_flag = '1') AS std_calls,
       count(DISTINCT callee) AS distinct_callees,
       CAST(coalesce(sum({_MIN}) FILTER (WHERE std_flag = '1'), 0) AS BIGINT) AS std_minutes,
       CAST(coalesce(sum({_MIN}) FILTER (WHERE std_flag <> '1'), 0) AS BIGINT) AS other_minutes
FROM calls GROUP BY caller
"""

TOP_STD_CALLERS_SQL = f"""WITH t AS ({CALLER_STD_MINUTES_SQL})
SELECT CAST(rank AS INTEGER) AS rank, caller, total_minutes FROM (
  SELECT row_number() OVER (ORDER BY total_minutes DESC, caller) AS rank, caller, total_minutes FROM t)
WHERE rank <= 50
"""

DAILY_STD_SUBSCRIBERS_SQL = f"""{_C}
SELECT CAST(start_ts AS DATE) AS call_date, caller, CAST(sum({_MIN}) AS BIGINT) AS total_minutes
FROM calls WHERE std_flag = '1' GROUP BY 1, 2 HAVING sum({_MIN}) >= 60
"""

HOURLY_CALL_VOLUME_SQL = f"""{_C}
SELECT CAST(hour(start_ts) AS INTEGER) AS hour_of_day, std_flag, count(*) AS calls
FROM calls WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

CALL_DURATION_HISTOGRAM_SQL = f"""{_C}
SELECT bucket, count(*) AS calls, CAST(sum(m) AS BIGINT) AS total_minutes FROM (
  SELECT {_MIN} AS m,
         CASE WHEN {_MIN} < 0 THEN 'negative' WHEN {_MIN} = 0 THEN '0' WHEN {_MIN} < 5 THEN '1-4'
              WHEN {_MIN} < 15 THEN '5-14' WHEN {_MIN} < 60 THEN '15-59' WHEN {_MIN} < 180 THEN '60-179'
              ELSE '180+' END AS bucket
  FROM calls WHERE std_flag = '1')
GROUP BY bucket
"""

NEGATIVE_DURATION_CALLS_SQL = f"""{_C}
SELECT line_id, caller, start_ts, end_ts, date_diff('second', start_ts, end_ts) AS seconds
FROM calls WHERE end_ts < start_ts
"""

OVERLAPPING_CALLS_SQL = f"""{_C}, spans AS (
  SELECT caller, line_id, start_ts AS s, end_ts AS e FROM calls
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts)
SELECT a.caller, a.line_id AS line_a, b.line_id AS line_b,
       date_diff('second', greatest(a.s, b.s), least(a.e, b.e)) AS overlap_seconds
FROM spans a JOIN spans b ON a.caller = b.caller AND a.line_id < b.line_id AND a.s < b.e AND b.s < a.e
"""

CALLER_CALLEE_MINUTES_SQL = f"""{_C}
SELECT caller, callee, count(*) AS calls, count(*) FILTER (WHERE std_flag = '1') AS std_calls,
       CAST(coalesce(sum({_MIN}), 0) AS BIGINT) AS minutes
FROM calls GROUP BY caller, callee
"""

CALLEE_FAN_IN_SQL = f"""{_C}
SELECT callee, count(DISTINCT caller) AS distinct_callers, count(*) AS calls
FROM calls GROUP BY callee HAVING count(DISTINCT caller) >= 100
"""

CALLER_CALL_SESSIONS_SQL = f"""{_C}, spans AS (
  SELECT caller, start_ts AS s, end_ts AS e FROM calls
  WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND end_ts >= start_ts),
flagged AS (
  SELECT *, CASE WHEN max(e) OVER w IS NULL OR s > max(e) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
  FROM spans WINDOW w AS (PARTITION BY caller ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY caller ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged)
SELECT caller, min(s) AS session_start, max(e) AS session_end, count(*) AS calls
FROM numbered GROUP BY caller, sid
"""

LATE_CALL_LINES_SQL = f"""{_C}, d AS (
  SELECT CAST(end_ts AS DATE) AS call_date,
         CAST(trunc((epoch_us(landed_at) - epoch_us(timezone('UTC', end_ts))) / 1000000) AS BIGINT) AS delay
  FROM calls WHERE end_ts IS NOT NULL)
SELECT call_date, count(*) AS lines, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 21600) AS late_6h, count(*) FILTER (WHERE delay > 86400) AS late_1d,
       max(delay) AS max_delay_seconds
FROM d GROUP BY call_date
"""

CALL_DAILY_TOTALS_SQL = f"""{_C}
SELECT CAST(start_ts AS DATE) AS call_date, caller, count(*) AS calls,
       count(*) FILTER (WHERE std_flag = '1') AS std_calls,
       CAST(coalesce(sum({_MIN}) FILTER (WHERE std_flag = '1'), 0) AS BIGINT) AS std_minutes
FROM calls WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""

CALL_MINUTES_HOURLY_LATE_AWARE_SQL = f"""{_C}
SELECT date_trunc('hour', start_ts) AS window_start, count(*) AS calls,
       CAST(coalesce(sum({_MIN}) FILTER (WHERE std_flag = '1'), 0) AS BIGINT) AS std_minutes
FROM calls
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL
  AND epoch_us(landed_at) - epoch_us(timezone('UTC', greatest(start_ts, end_ts))) <= CAST(21600000000 AS BIGINT)
GROUP BY 1
"""

CALLER_WEEKLY_STD_TREND_SQL = f"""{_C}, w AS (
  SELECT caller, date_trunc('week', CAST(start_ts AS DATE)) AS week_start, count(*) AS std_calls,
         CAST(sum({_MIN}) AS BIGINT) AS std_minutes
  FROM calls WHERE std_flag = '1' GROUP BY 1, 2)
SELECT a.caller, CAST(a.week_start AS DATE) AS week_start, a.std_calls, a.std_minutes,
       CAST(coalesce(b.std_minutes, 0) AS BIGINT) AS prev_week_minutes,
       CAST(a.std_minutes - coalesce(b.std_minutes, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON a.caller = b.caller AND b.week_start = a.week_start - INTERVAL 7 DAY
"""

PEAK_CONCURRENT_CALLS_SQL = f"""{_C},
t AS (SELECT CAST(epoch(start_ts) AS BIGINT) AS s, CAST(epoch(end_ts) AS BIGINT) AS e FROM calls WHERE end_ts > start_ts),
change AS (SELECT second, sum(step) AS step FROM (SELECT s AS second, 1 AS step FROM t UNION ALL SELECT e, -1 FROM t) GROUP BY second),
level AS (SELECT second, sum(step) OVER (ORDER BY second) AS calls, lead(second) OVER (ORDER BY second) AS until FROM change),
hours AS (SELECT DISTINCT s - s % 3600 AS h FROM t)
SELECT to_timestamp(h) AS hour_start, CAST(max(calls) AS BIGINT) AS peak_calls,
       CAST(sum(calls * (least(until, h + 3600) - greatest(second, h))) AS BIGINT) AS busy_seconds
FROM hours JOIN level ON second < h + 3600 AND until > h GROUP BY h
"""
