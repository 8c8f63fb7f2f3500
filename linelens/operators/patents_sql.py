"""Expected-result SQL (DuckDB) for the citation jobs; see ``ingest_sql``."""

from .ingest_sql import CITATION_PAIRS

_P = f"WITH p AS ({CITATION_PAIRS})"
_E = f"{_P}, e AS (SELECT DISTINCT patent_id AS src, related_id AS dst FROM p WHERE patent_id <> related_id)"

PATENT_PAIR_COUNT_SQL = f"{_P} SELECT patent_id, count(*) AS pair_count FROM p GROUP BY patent_id"

PATENT_DISTINCT_RELATED_SQL = f"""{_P}
SELECT patent_id, count(DISTINCT related_id) AS distinct_related, count(*) AS pair_count FROM p GROUP BY patent_id
"""

PATENT_TIMES_CITED_SQL = f"""{_P}
SELECT related_id, count(DISTINCT patent_id) AS citing_patents, count(*) AS pairs FROM p
WHERE patent_id <> related_id GROUP BY related_id
"""

PATENT_DEGREE_DISTRIBUTION_SQL = f"""{_P}, d AS (SELECT patent_id, count(DISTINCT related_id) AS k FROM p GROUP BY 1)
SELECT k AS out_degree, count(*) AS patents FROM d GROUP BY k
"""

RECIPROCAL_CITATIONS_SQL = f"""{_E}
SELECT a.src AS patent_a, a.dst AS patent_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src WHERE a.src < a.dst
"""

CO_CITED_PATENTS_SQL = f"""{_P}, e AS (SELECT DISTINCT patent_id AS src, related_id AS dst FROM p)
SELECT a.dst AS patent_a, b.dst AS patent_b, count(*) AS co_citing
FROM e a JOIN e b ON a.src = b.src AND a.dst < b.dst GROUP BY 1, 2 HAVING count(*) >= 3
"""

PATENT_TWO_HOP_REACH_SQL = f"""{_E}, r AS (
  SELECT src AS a, dst AS c FROM e
  UNION
  SELECT x.src AS a, y.dst AS c FROM e x JOIN e y ON x.dst = y.src)
SELECT one.a AS patent_id, one.reach_1, two.reach_2 FROM
  (SELECT src AS a, count(*) AS reach_1 FROM e GROUP BY 1) one
  JOIN (SELECT a, count(*) AS reach_2 FROM r WHERE a <> c GROUP BY 1) two USING (a)
"""

PATENT_CITATION_COMPONENTS_SQL = f"""WITH RECURSIVE p AS ({CITATION_PAIRS}),
edges AS (SELECT patent_id AS a, related_id AS b FROM p WHERE patent_id <> related_id
          UNION SELECT related_id, patent_id FROM p WHERE patent_id <> related_id),
nodes AS (SELECT patent_id AS n FROM p UNION SELECT related_id FROM p),
reach(n, m) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT reach.n, edges.b FROM reach JOIN edges ON reach.m = edges.a)
SELECT n AS patent, min(m) AS component FROM reach GROUP BY n
"""
