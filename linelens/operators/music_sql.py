"""Expected-result SQL (DuckDB) for the play event jobs; see ``ingest_sql``."""

from .ingest_sql import VALID_PLAYS, play_rows

_P = f"WITH plays AS ({VALID_PLAYS})"


def _with(fields: tuple[str, ...]) -> str:
    return f"WITH plays AS (SELECT * FROM ({play_rows(fields)}) WHERE ok)"


_TU = _with(("user_id", "track_id"))

TRACK_UNIQUE_LISTENERS_SQL = f"{_TU} SELECT track_id, count(DISTINCT user_id) AS unique_listeners FROM plays GROUP BY track_id"
TRACK_TOTAL_PLAYS_SQL = f"{_TU} SELECT track_id, count(*) AS total_plays FROM plays GROUP BY track_id"
TRACK_SHARES_SQL = (
    f"{_with(('track_id', 'shared'))} SELECT track_id, CAST(sum(shared) AS BIGINT) AS shares FROM plays GROUP BY track_id"
)
TRACK_RADIO_PLAYS_SQL = (
    f"{_with(('track_id', 'radio'))} SELECT track_id, CAST(sum(radio) AS BIGINT) AS radio_plays FROM plays GROUP BY track_id"
)
TRACK_SKIPS_SQL = f"""{_with(('track_id', 'radio', 'skipped'))}
SELECT track_id, count(*) AS total_plays, CAST(sum(skipped) AS BIGINT) AS skips,
       count(*) FILTER (WHERE radio = 1 AND skipped = 1) AS radio_skips
FROM plays GROUP BY track_id
"""

TRACK_PLAY_SUMMARY_SQL = f"""{_P}
SELECT track_id, count(*) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(shared) AS BIGINT) AS shares, CAST(sum(radio) AS BIGINT) AS radio_plays,
       CAST(sum(skipped) AS BIGINT) AS skips, count(*) FILTER (WHERE radio = 1 AND skipped = 1) AS radio_skips
FROM plays GROUP BY track_id
"""

TRACK_METRICS_SQL = f"""{_P}
SELECT track_id, count(*) AS total_plays, count(DISTINCT user_id) AS unique_listeners,
       CAST(sum(shared) AS BIGINT) AS shares, CAST(sum(radio) AS BIGINT) AS radio_plays,
       CAST(sum(skipped) AS BIGINT) AS skips
FROM plays GROUP BY track_id
"""

USER_LISTENING_SUMMARY_SQL = f"""{_P}
SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks,
       CAST(sum(shared) AS BIGINT) AS shares, CAST(sum(radio) AS BIGINT) AS radio_plays,
       CAST(sum(skipped) AS BIGINT) AS skips
FROM plays GROUP BY user_id
"""

TOP_TRACKS_BY_LISTENERS_SQL = f"""WITH t AS ({TRACK_UNIQUE_LISTENERS_SQL})
SELECT CAST(rank AS INTEGER) AS rank, track_id, unique_listeners FROM (
  SELECT row_number() OVER (ORDER BY unique_listeners DESC, track_id) AS rank, * FROM t) WHERE rank <= 20
"""

TOP_USERS_BY_PLAYS_SQL = f"""{_P}, u AS (
  SELECT user_id, count(*) AS plays, count(DISTINCT track_id) AS distinct_tracks FROM plays GROUP BY user_id)
SELECT CAST(rank AS INTEGER) AS rank, user_id, plays, distinct_tracks FROM (
  SELECT row_number() OVER (ORDER BY plays DESC, user_id) AS rank, * FROM u) WHERE rank <= 100
"""

TRACK_SKIP_RATE_SQL = f"""{_P}
SELECT track_id, count(*) AS plays,
       count(*) FILTER (WHERE skipped = 1) / count(*) AS skip_rate,
       count(*) FILTER (WHERE radio = 1) AS radio_plays,
       CASE WHEN count(*) FILTER (WHERE radio = 1) > 0
            THEN count(*) FILTER (WHERE radio = 1 AND skipped = 1) / count(*) FILTER (WHERE radio = 1) END
         AS radio_skip_rate
FROM plays GROUP BY track_id HAVING count(*) >= 20
"""

USER_TRACK_PLAY_COUNTS_SQL = f"""{_P}
SELECT user_id, track_id, count(*) AS plays, CAST(sum(skipped) AS BIGINT) AS skips,
       CAST(sum(shared) AS BIGINT) AS shares
FROM plays GROUP BY user_id, track_id
"""

REPEATED_PLAY_ROWS_SQL = f"""{_P}
SELECT user_id, track_id, shared, radio, skipped, count(*) AS copies
FROM plays GROUP BY ALL HAVING count(*) >= 2
"""

TRACK_LISTENER_SHARE_BY_RADIO_SQL = f"""{_P}, l AS (
  SELECT track_id, user_id, max(CASE WHEN radio = 1 THEN 1 ELSE 0 END) AS on_r,
         max(CASE WHEN radio <> 1 THEN 1 ELSE 0 END) AS off_r
  FROM plays GROUP BY track_id, user_id)
SELECT track_id, CAST(sum(on_r) AS BIGINT) AS radio_listeners, CAST(sum(off_r) AS BIGINT) AS other_listeners,
       count(*) FILTER (WHERE on_r = 1 AND off_r = 1) AS both_listeners
FROM l GROUP BY track_id
"""

TRACK_CO_LISTENING_PAIRS_SQL = f"""{_P}, l AS (SELECT DISTINCT track_id, user_id FROM plays),
n AS (SELECT track_id, count(*) AS n FROM l GROUP BY track_id),
c AS (SELECT a.track_id AS track_a, b.track_id AS track_b, count(*) AS common_listeners
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.track_id < b.track_id GROUP BY 1, 2
      HAVING count(*) >= 5)
SELECT track_a, track_b, common_listeners,
       common_listeners / (na.n + nb.n - common_listeners) AS jaccard
FROM c JOIN n na ON na.track_id = c.track_a JOIN n nb ON nb.track_id = c.track_b
"""

TRACK_PLAYS_HOURLY_SQL = f"""{_TU}
SELECT date_trunc('hour', timezone('UTC', landed_at)) AS window_start, track_id, count(*) AS plays
FROM plays GROUP BY 1, 2
"""

TRACK_PLAYS_REPORT_SQL = f"""WITH t AS ({TRACK_TOTAL_PLAYS_SQL})
SELECT row_number() OVER (ORDER BY track_id || ',') AS line_no,
       track_id || ',' || chr(9) || CAST(total_plays AS VARCHAR) AS text
FROM t
"""

TRACK_DAILY_LISTENERS_SQL = f"""{_TU}
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS day, track_id, count(*) AS plays,
       count(DISTINCT user_id) AS listeners
FROM plays GROUP BY 1, 2
"""

_ONCE = f"""{_TU},
once AS (SELECT user_id, track_id, CAST(date_trunc('week', timezone('UTC', landed_at)) AS DATE) AS week FROM plays
         QUALIFY file_name IS NULL OR row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) = 1)"""

WEEKLY_TRACK_CHART_SQL = f"""{_ONCE},
chart AS (SELECT week, track_id, count(DISTINCT user_id) AS listeners,
                 row_number() OVER (PARTITION BY week ORDER BY count(DISTINCT user_id) DESC, track_id) AS position
          FROM once GROUP BY week, track_id QUALIFY position <= 100)
SELECT week, position, track_id, listeners,
       (SELECT b.position FROM chart b WHERE b.track_id = c.track_id AND b.week = c.week - 7) AS previous_position,
       (SELECT count(*) FROM chart b WHERE b.track_id = c.track_id AND b.week <= c.week) AS weeks_on_chart,
       (SELECT min(b.position) FROM chart b WHERE b.track_id = c.track_id AND b.week <= c.week) AS peak_position
FROM chart c
"""

LISTENER_RETENTION_SQL = f"""{_ONCE},
active AS (SELECT user_id, week, min(week) OVER (PARTITION BY user_id) AS cohort_week FROM (SELECT DISTINCT user_id, week FROM once)),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS listeners FROM active GROUP BY 1, 2)
SELECT *, listeners / max(listeners) FILTER (WHERE weeks_later = 0) OVER (PARTITION BY cohort_week) AS retention FROM n
"""
