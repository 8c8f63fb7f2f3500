"""Expected-result SQL (DuckDB) for the payroll jobs; see ``ingest_sql``."""

from .ingest_sql import SALARY_ROWS

_S = f"WITH s AS (SELECT * FROM ({SALARY_ROWS}) WHERE ok)"

AVERAGE_SALARY_SQL = f"{_S} SELECT dept_id, sum(salary) / count(salary) AS avg_salary FROM s GROUP BY dept_id"

SALARY_STATS_BY_DEPT_SQL = f"""{_S}
SELECT dept_id, count(*) AS lines, min(salary) AS min_salary, max(salary) AS max_salary,
       sum(salary) / count(salary) AS avg_salary, stddev_samp(salary) AS stddev_salary
FROM s GROUP BY dept_id
"""

MEDIAN_SALARY_BY_DEPT_SQL = f"{_S} SELECT dept_id, median(salary) AS median_salary FROM s GROUP BY dept_id"

SALARY_BAND_HISTOGRAM_SQL = f"""{_S}
SELECT dept_id, CAST(floor(salary / 10000) * 10000 AS BIGINT) AS band_start, count(*) AS lines FROM s GROUP BY 1, 2
"""

DEPARTMENT_SALARY_RANKING_SQL = f"""{_S}, d AS (
  SELECT dept_id, sum(salary) / count(salary) AS avg_salary, sum(salary) AS total FROM s GROUP BY dept_id)
SELECT CAST(row_number() OVER (ORDER BY avg_salary DESC, dept_id) AS INTEGER) AS rank, dept_id, avg_salary,
       total / (SELECT sum(salary) FROM s) AS payroll_share
FROM d
"""

SALARY_OUTLIERS_SQL = f"""{_S}, m AS (SELECT dept_id, median(salary) AS med FROM s GROUP BY dept_id)
SELECT line_id, dept_id, salary, salary / med AS ratio FROM s JOIN m USING (dept_id)
WHERE med > 0 AND salary > 10 * med
"""

DEPARTMENT_CASE_COLLISIONS_SQL = f"""{_S}
SELECT upper(dept_id) AS dept_key, count(DISTINCT dept_id) AS variants, count(*) AS lines,
       list_sort(list_distinct(list(dept_id))) AS dept_ids
FROM s GROUP BY 1 HAVING count(DISTINCT dept_id) >= 2
"""
