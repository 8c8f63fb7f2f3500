"""Expected-result SQL (DuckDB) for the station weather jobs; see ``ingest_sql``."""

from .ingest_sql import WEATHER_ROWS

_W = f"WITH w AS (SELECT * FROM ({WEATHER_ROWS}) WHERE ok)"

_LABELLED = """
SELECT station_id, 'Hot Day' AS label, obs_date, t_max AS temperature FROM w WHERE t_max > 40.0
UNION ALL
SELECT station_id, 'Cold Day' AS label, obs_date, t_min AS temperature FROM w WHERE t_min < 10.0
"""

HOT_COLD_DAYS_SQL = f"{_W}, l AS ({_LABELLED}) SELECT label, obs_date, max(temperature) AS temperature FROM l GROUP BY 1, 2"

STATION_HOT_COLD_DAYS_SQL = f"""{_W}, l AS ({_LABELLED})
SELECT station_id, label, obs_date, max(temperature) AS temperature FROM l GROUP BY 1, 2, 3
"""

STATION_MONTHLY_SUMMARY_SQL = f"""{_W}
SELECT station_id, substring(obs_date, 1, 6) AS month, count(*) AS records, avg(t_max) AS mean_max,
       avg(t_min) AS mean_min, max(t_max) AS highest, min(t_min) AS lowest,
       count(*) FILTER (WHERE t_max IS NULL) AS missing_max, count(*) FILTER (WHERE t_min IS NULL) AS missing_min
FROM w GROUP BY 1, 2
"""

WEATHER_MISSING_VALUE_REPORT_SQL = f"""
SELECT station_id, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE ok AND t_max IS NULL) AS missing_max,
       count(*) FILTER (WHERE ok AND t_min IS NULL) AS missing_min,
       count(DISTINCT CASE WHEN ok THEN obs_date END) AS distinct_dates
FROM ({WEATHER_ROWS}) WHERE line IS NOT NULL AND length(line) >= 5 GROUP BY station_id
"""

_REAL_DAY = "CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN try_strptime(obs_date, '%Y%m%d') END"

HEAT_WAVE_RUNS_SQL = f"""{_W}, h AS (
  SELECT station_id, CAST({_REAL_DAY} AS DATE) AS day, max(t_max) AS peak FROM w
  WHERE t_max > 40.0 AND {_REAL_DAY} IS NOT NULL GROUP BY 1, 2),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY station_id ORDER BY day) AS INTEGER) AS island FROM h)
SELECT station_id, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days, max(peak) AS peak
FROM g GROUP BY station_id, island HAVING count(*) >= 3
"""

DAILY_TEMPERATURE_ANOMALIES_SQL = f"""{_W}, m AS (
  SELECT *, substring(obs_date, 5, 2) AS mm FROM w WHERE t_max IS NOT NULL),
n AS (SELECT station_id, mm, avg(t_max) AS mean, stddev_pop(t_max) AS sd FROM m GROUP BY 1, 2)
SELECT line_id, station_id, obs_date, t_max, (t_max - mean) / sd AS z
FROM m JOIN n USING (station_id, mm) WHERE sd > 0 AND abs(t_max - mean) > 3 * sd
"""

STATION_RECORD_HIGHS_SQL = f"""{_W}, d AS (
  SELECT station_id, obs_date, max(t_max) AS t_max FROM w WHERE t_max IS NOT NULL GROUP BY 1, 2),
b AS (SELECT *, max(t_max) OVER (PARTITION BY station_id ORDER BY obs_date
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best FROM d)
SELECT station_id, obs_date, t_max FROM b WHERE best IS NULL OR t_max > best
"""

STATION_DAILY_RANGE_SQL = f"""{_W}
SELECT station_id, count(*) AS lines, avg(t_max - t_min) AS mean_range, min(t_max - t_min) AS min_range,
       max(t_max - t_min) AS max_range
FROM w WHERE t_max IS NOT NULL AND t_min IS NOT NULL GROUP BY station_id
"""

STATION_BREAK_POINTS_SQL = f"""{_W},
d AS (SELECT station_id, CAST({_REAL_DAY} AS DATE) AS day, max(t_max) AS t FROM w GROUP BY 1, 2 HAVING day IS NOT NULL AND t IS NOT NULL),
a AS (SELECT station_id, day, t - avg(t) OVER (PARTITION BY station_id, month(day)) AS a FROM d),
s AS (SELECT station_id, count(*) AS days, stddev_pop(a) AS sd FROM a GROUP BY 1 HAVING sd > 1e-6),
k AS (SELECT station_id, day, days, sd, row_number() OVER o - 1 AS k, avg(a) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS one,
             avg(a) OVER (o ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS two
      FROM a JOIN s USING (station_id) WINDOW o AS (PARTITION BY station_id ORDER BY day))
SELECT station_id, days, day AS break_date, k * (one / sd) ** 2 + (days - k) * (two / sd) ** 2 AS score, two - one AS shift
FROM k WHERE k >= 365 AND days - k >= 365 QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY score DESC, day) = 1
"""
