"""Expected-result SQL (DuckDB) for the yearly temperature jobs; see ``ingest_sql``."""

from .ingest_sql import TEMPERATURE_ROWS

_T = f"WITH t AS (SELECT * FROM ({TEMPERATURE_ROWS}) WHERE ok)"

MAX_TEMPERATURE_SQL = f"{_T} SELECT year, max(temperature) AS max_temperature FROM t GROUP BY year"

MAX_TEMPERATURE_REPORT_SQL = f"""WITH m AS ({MAX_TEMPERATURE_SQL})
SELECT row_number() OVER (ORDER BY year || ',') AS line_no, year || ',' || chr(9) || CAST(max_temperature AS VARCHAR) AS text FROM m
"""

YEARLY_TEMPERATURE_STATS_SQL = f"""{_T}
SELECT year, count(*) AS readings, min(temperature) AS min_temperature, max(temperature) AS max_temperature,
       avg(temperature) AS mean_temperature, stddev_samp(temperature) AS stddev_temperature
FROM t GROUP BY year
"""

NEGATIVE_ONLY_YEARS_SQL = f"""{_T}
SELECT year, count(*) AS readings, max(temperature) AS max_temperature FROM t GROUP BY year
HAVING max(temperature) < 0
"""

YEARLY_TEMPERATURE_TREND_SQL = f"""{_T}, y AS (
  SELECT CAST(year AS INTEGER) AS y, avg(temperature) AS m FROM t
  WHERE regexp_full_match(year, '[0-9]{{4}}') GROUP BY 1)
SELECT count(*) AS years_used, CASE WHEN count(*) >= 2 THEN regr_slope(m, y) * 10 END AS slope_per_decade FROM y
"""
