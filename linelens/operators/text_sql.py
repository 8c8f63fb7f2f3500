"""Expected-result SQL (DuckDB) for the text jobs over ``text_lines``."""

_TOKEN = r"'[^\x{20}\x{09}\x{0A}\x{0D}\x{0C}]+'"
TOKENS = f"SELECT file_name, line_no, unnest(regexp_extract_all(line, {_TOKEN})) AS word FROM text_lines"
_T = f"WITH t AS ({TOKENS})"
UTF16_LENGTH = r"CAST(length(word) + len(regexp_extract_all(word, '[\x{10000}-\x{10FFFF}]')) AS INTEGER)"

WORD_COUNT_SQL = f"{_T} SELECT word, count(*) AS occurrences FROM t GROUP BY word"

WORD_LENGTH_HISTOGRAM_SQL = f"{_T} SELECT {UTF16_LENGTH} AS word_length, count(*) AS occurrences FROM t GROUP BY 1"

# Full Unicode lower-casing maps U+0130 to 'i' plus U+0307; DuckDB's lower()
# uses the one-character mapping, so the SQL spells that case out.
WORD_COUNT_FOLDED_SQL = f"""{_T}, f AS (SELECT regexp_replace(lower(replace(word, chr(304), 'i' || chr(775))), '^\\p{{P}}+|\\p{{P}}+$', '', 'g') AS word FROM t)
SELECT word, count(*) AS occurrences FROM f WHERE word <> '' GROUP BY word
"""

TOP_WORDS_SQL = f"""WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(rank AS INTEGER) AS rank, word, occurrences FROM (
  SELECT row_number() OVER (ORDER BY occurrences DESC, word) AS rank, * FROM c) WHERE rank <= 50
"""

BIGRAM_COUNT_SQL = f"""WITH tok AS (SELECT regexp_extract_all(line, {_TOKEN}) AS t FROM text_lines),
p AS (SELECT t[k] AS first, t[k + 1] AS second FROM (SELECT t, unnest(range(1, len(t))) AS k FROM tok WHERE len(t) > 1))
SELECT first, second, count(*) AS occurrences FROM p GROUP BY 1, 2 HAVING count(*) >= 3
"""

WORD_COLLOCATIONS_SQL = f"""WITH tok AS (SELECT regexp_extract_all(line, {_TOKEN}) AS t FROM text_lines),
p AS (SELECT t[k] AS first, t[k + 1] AS second FROM (SELECT t, unnest(range(1, len(t))) AS k FROM tok WHERE len(t) > 1)),
c AS (SELECT first, second, count(*) AS occurrences FROM p GROUP BY 1, 2),
m AS (SELECT *, CAST(sum(occurrences) OVER (PARTITION BY first) AS DOUBLE) AS a,
             CAST(sum(occurrences) OVER (PARTITION BY second) AS DOUBLE) AS b,
             CAST(sum(occurrences) OVER () AS DOUBLE) AS n, CAST(occurrences AS DOUBLE) AS k FROM c),
s AS (SELECT *, 2 * (k * ln(k * n / (a * b))
         + CASE WHEN a > k THEN (a - k) * ln((a - k) * n / (a * (n - b))) ELSE 0 END
         + CASE WHEN b > k THEN (b - k) * ln((b - k) * n / ((n - a) * b)) ELSE 0 END
         + CASE WHEN n - a - b + k > 0 THEN (n - a - b + k) * ln((n - a - b + k) * n / ((n - a) * (n - b))) ELSE 0 END) AS score
      FROM m WHERE k * n > a * b AND occurrences >= 3)
SELECT first, second, occurrences, score FROM s WHERE score >= 10.83
"""

INVERTED_INDEX_SQL = f"""{_T}
SELECT word, file_name, count(*) AS occurrences, CAST(min(line_no) AS INTEGER) AS first_line FROM t GROUP BY 1, 2
"""

DOCUMENT_FREQUENCY_SQL = f"{_T} SELECT word, count(DISTINCT file_name) AS documents, count(*) AS occurrences FROM t GROUP BY word"

TFIDF_TOP_TERMS_SQL = f"""{_T}, pd AS (SELECT word, file_name, count(*) AS n FROM t GROUP BY 1, 2),
dt AS (SELECT file_name, sum(n) AS total FROM pd GROUP BY 1),
df AS (SELECT word, count(*) AS df FROM pd GROUP BY 1),
nd AS (SELECT count(*) AS n_docs FROM dt),
s AS (SELECT pd.file_name, pd.word, (pd.n / dt.total) * ln(nd.n_docs / df.df) AS score
      FROM pd JOIN dt USING (file_name) JOIN df USING (word) CROSS JOIN nd)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""

LONGEST_TOKENS_SQL = f"""WITH c AS ({WORD_COUNT_SQL})
SELECT CAST(rank AS INTEGER) AS rank, word, word_length, occurrences FROM (
  SELECT row_number() OVER (ORDER BY word_length DESC, word) AS rank, * FROM (
    SELECT word, {UTF16_LENGTH} AS word_length, occurrences FROM c)) WHERE rank <= 20
"""

DOCUMENT_STATS_SQL = f"""WITH l AS (
  SELECT file_name, line, CASE WHEN line IS NULL THEN 0 ELSE len(regexp_extract_all(line, {_TOKEN})) END AS n
  FROM text_lines),
d AS (SELECT file_name, count(DISTINCT word) AS distinct_tokens FROM ({TOKENS}) GROUP BY 1)
SELECT l.file_name, count(*) AS lines, count(*) FILTER (WHERE n = 0) AS blank_lines,
       CAST(sum(n) AS BIGINT) AS tokens, coalesce(any_value(d.distinct_tokens), 0) AS distinct_tokens,
       CAST(sum(coalesce(length(line), 0)) AS BIGINT) AS chars
FROM l LEFT JOIN d USING (file_name) GROUP BY l.file_name
"""

REPEATED_LINES_ACROSS_DOCUMENTS_SQL = f"""
SELECT line, count(DISTINCT file_name) AS documents, count(*) AS copies FROM text_lines
WHERE len(regexp_extract_all(line, {_TOKEN})) > 0 GROUP BY line HAVING count(DISTINCT file_name) >= 3
"""

READ_TEXT_FOLDER_SQL = r"""
SELECT file_name, line_no,
       CASE WHEN line_no = 1 THEN regexp_replace(line, '^\x{FEFF}', '') ELSE line END AS line
FROM (SELECT file_name, line_no, arg_min(coalesce(line, ''), line_id) AS line
      FROM text_lines WHERE file_name IS NOT NULL GROUP BY file_name, line_no)
"""
