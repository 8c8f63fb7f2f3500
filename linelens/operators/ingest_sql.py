"""The ingest rules restated in DuckDB SQL, over the landing tables as views.

Each ``*_ROWS`` constant is a SELECT over one landing table that keeps every
row and adds the parsed fields and an ``ok`` flag, so the jobs' expected-result
SQL can be written as ``WITH x AS (<rows>) SELECT ... WHERE ok``. They state
the same rules as ``ingest.py`` in a second engine, which is how the tests
check the Spark parsers.
"""

from __future__ import annotations


def blank_trim(x: str) -> str:
    """Remove characters up to U+0020 from both ends."""
    return rf"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def is_decimal(x: str) -> str:
    return rf"coalesce(regexp_full_match({x}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)"


def decimal(x: str) -> str:
    return f"CASE WHEN {is_decimal(x)} THEN TRY_CAST({x} AS DOUBLE) END"


def int32(x: str) -> str:
    return rf"CASE WHEN coalesce(regexp_full_match({x}, '[+-]?[0-9]+'), false) THEN TRY_CAST({x} AS INTEGER) END"


def record_time(x: str) -> str:
    """'yyyy-MM-dd HH:mm:ss' as a UTC timestamp, null unless real."""
    return (
        rf"CASE WHEN coalesce(regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-5][0-9]'), false) "
        rf"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S') END"
    )


def whole_minutes(start: str, end: str) -> str:
    return f"CAST(trunc(date_diff('second', {start}, {end}) / 60) AS BIGINT)"


def utc_date(ts_tz: str) -> str:
    """UTC calendar date of a TIMESTAMPTZ."""
    return f"CAST(timezone('UTC', {ts_tz}) AS DATE)"


SALARY_ROWS = f"""
SELECT line_id, file_name, line_no, landed_at, line, f[1] AS dept_id, {decimal('t2')} AS salary,
       line IS NOT NULL AND f[2] IS NOT NULL AND {decimal('t2')} IS NOT NULL AS ok
FROM (SELECT *, {blank_trim('f[2]')} AS t2
      FROM (SELECT *, string_split(line, ' ') AS f FROM salary_lines))
"""

TEMPERATURE_ROWS = f"""
SELECT line_id, file_name, line_no, landed_at, line, {blank_trim('tok[1]')} AS year, {decimal('t2')} AS temperature,
       line IS NOT NULL AND len(tok) >= 2 AND {decimal('t2')} IS NOT NULL AS ok
FROM (SELECT *, {blank_trim('tok[2]')} AS t2
      FROM (SELECT *, regexp_extract_all(line, '[^,]+') AS tok FROM temperature_lines))
"""

_MAX_RAW = "substring(line, 40, 6)"
_MIN_RAW = "substring(line, 48, 6)"

WEATHER_ROWS = f"""
SELECT line_id, file_name, line_no, landed_at, line,
       {blank_trim('substring(line, 1, 5)')} AS station_id,
       substring(line, 7, 8) AS obs_date,
       CASE WHEN max_missing THEN NULL ELSE {decimal('tmax')} END AS t_max,
       CASE WHEN min_missing THEN NULL ELSE {decimal('tmin')} END AS t_min,
       coalesce(line IS NOT NULL AND length(line) >= 53
         AND (max_missing OR {decimal('tmax')} IS NOT NULL)
         AND (min_missing OR {decimal('tmin')} IS NOT NULL), false) AS ok
FROM (SELECT *, substring(line, 39, 7) = '-9999.0' AS max_missing,
             substring(line, 47, 7) = '-9999.0' AS min_missing,
             {blank_trim(_MAX_RAW)} AS tmax, {blank_trim(_MIN_RAW)} AS tmin
      FROM weather_lines)
"""

CITATION_ROWS = """
SELECT line_id, file_name, line_no, landed_at, line, tok,
       line IS NOT NULL AND len(tok) % 2 = 0 AS ok
FROM (SELECT *, regexp_extract_all(line, '[^ ]+') AS tok FROM citation_lines)
"""

CITATION_PAIRS = f"""
SELECT line_id, CAST(k AS INTEGER) AS pair_no, tok[2 * k - 1] AS patent_id, tok[2 * k] AS related_id
FROM (SELECT line_id, tok, unnest(range(1, len(tok) // 2 + 1)) AS k
      FROM ({CITATION_ROWS}) WHERE ok)
"""

CALL_ROWS = f"""
SELECT line_id, file_name, line_no, landed_at, line,
       f[1] AS caller, f[2] AS callee, f[5] AS std_flag,
       {record_time('f[3]')} AS start_ts, {record_time('f[4]')} AS end_ts,
       coalesce(line IS NOT NULL AND len(f) >= 5
         AND (f[5] <> '1' OR ({record_time('f[3]')} IS NOT NULL AND {record_time('f[4]')} IS NOT NULL)), false) AS ok
FROM (SELECT *, string_split(regexp_replace(line, '[|]+$', ''), '|') AS f FROM call_log_lines)
"""

VALID_CALLS = f"SELECT * FROM ({CALL_ROWS}) WHERE ok"

_PLAY_TOKENS = r"regexp_extract_all(regexp_replace(line, '^\x{FEFF}', ''), '[^,]+')"


def play_rows(fields: tuple[str, ...] = ("user_id", "track_id", "shared", "radio", "skipped")) -> str:
    """Play lines with the ok flag checking only ``fields``."""
    order = ("user_id", "track_id", "shared", "radio", "skipped")
    needed = max(order.index(f) for f in fields) + 1
    checks = [f"{int32(f't{i + 1}')} IS NOT NULL" for i, name in enumerate(order) if name in fields and name != "track_id"]
    ok = " AND ".join(["line IS NOT NULL", f"len(tok) >= {needed}", *checks])
    return f"""
SELECT line_id, file_name, line_no, landed_at, line,
       {int32('t1')} AS user_id, t2 AS track_id, {int32('t3')} AS shared,
       {int32('t4')} AS radio, {int32('t5')} AS skipped,
       coalesce({ok}, false) AS ok
FROM (SELECT *, {blank_trim('tok[1]')} AS t1, {blank_trim('tok[2]')} AS t2, {blank_trim('tok[3]')} AS t3,
             {blank_trim('tok[4]')} AS t4, {blank_trim('tok[5]')} AS t5
      FROM (SELECT *, {_PLAY_TOKENS} AS tok FROM play_log_lines))
"""


PLAY_ROWS = play_rows()
VALID_PLAYS = f"SELECT * FROM ({PLAY_ROWS}) WHERE ok"

# Expected-result SQL of the ingest jobs.
INGEST_SALARIES_SQL = f"SELECT line_id, dept_id, salary FROM ({SALARY_ROWS}) WHERE ok"
INGEST_TEMPERATURES_SQL = f"SELECT line_id, year, temperature FROM ({TEMPERATURE_ROWS}) WHERE ok"
INGEST_WEATHER_SQL = f"SELECT line_id, station_id, obs_date, t_max, t_min FROM ({WEATHER_ROWS}) WHERE ok"
INGEST_PATENT_PAIRS_SQL = CITATION_PAIRS
INGEST_CALLS_SQL = f"SELECT line_id, caller, callee, start_ts, end_ts, std_flag FROM ({VALID_CALLS})"
INGEST_PLAYS_SQL = f"SELECT line_id, user_id, track_id, shared, radio, skipped FROM ({VALID_PLAYS})"

_SOURCES = (
    ("salary_lines", SALARY_ROWS),
    ("temperature_lines", TEMPERATURE_ROWS),
    ("weather_lines", WEATHER_ROWS),
    ("citation_lines", CITATION_ROWS),
    ("call_log_lines", CALL_ROWS),
    ("play_log_lines", PLAY_ROWS),
)

INGEST_ERROR_SUMMARY_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, count(*) AS lines_read, count(*) FILTER (WHERE ok) AS valid_lines,
       count(*) FILTER (WHERE NOT ok) AS malformed_lines, count(*) FILTER (WHERE line IS NULL) AS null_lines
FROM ({rows})"""
    for name, rows in _SOURCES
)

# The reason text is free-form, so the SQL states the rejected rows only.
QUARANTINED_LINES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, line_id, line FROM ({rows}) WHERE NOT ok" for name, rows in _SOURCES
)

DEDUPE_REDELIVERED_LINES_SQL = """
SELECT line_id, file_name, line_no, landed_at, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY landed_at, line_id) AS r
  FROM call_log_lines WHERE file_name IS NOT NULL) WHERE r = 1
UNION ALL
SELECT line_id, file_name, line_no, landed_at, line FROM call_log_lines WHERE file_name IS NULL
"""

LOAD_TYPED_TABLES_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS source, CAST(timezone('UTC', landed_at) AS DATE) AS load_date, count(*) AS lines_read,
       count(*) FILTER (WHERE ok AND first) AS lines_loaded, count(*) FILTER (WHERE ok AND NOT first) AS copies,
       count(*) FILTER (WHERE NOT ok) AS malformed
FROM (SELECT landed_at, ok, file_name IS NULL OR row_number() OVER (PARTITION BY ok, file_name, line_no ORDER BY landed_at, line_id) = 1 AS first
      FROM ({rows})) GROUP BY 2"""
    for name, rows in _SOURCES
)

FILE_DELIVERY_AUDIT_SQL = """
WITH r AS (%s),
n AS (SELECT source, file_name, line_no, count(*) AS n,
             count(DISTINCT line) + CAST(bool_or(line IS NULL) AS INTEGER) AS texts
      FROM r WHERE line_no >= 1 GROUP BY ALL),
f AS (SELECT source, file_name, max(line_no) AS last_line, count(*) AS numbers,
             count(*) FILTER (WHERE n > 1) AS resent, count(*) FILTER (WHERE texts > 1) AS conflicting FROM n GROUP BY ALL),
a AS (SELECT source, file_name, count(*) AS rows_landed, min(landed_at) AS first_landed, max(landed_at) AS last_landed FROM r GROUP BY ALL)
SELECT source, file_name, rows_landed, CAST(coalesce(last_line, 0) AS BIGINT) AS last_line, coalesce(last_line - numbers, 0) AS missing_lines,
       coalesce(resent, 0) AS resent_lines, coalesce(conflicting, 0) AS conflicting_lines, first_landed, last_landed
FROM a LEFT JOIN f USING (source, file_name)
""" % " UNION ALL ".join(
    f"SELECT '{name}' AS source, file_name, line_no, landed_at, line FROM {name} WHERE file_name IS NOT NULL"
    for name in ("text_lines", *[source for source, _ in _SOURCES])
)
