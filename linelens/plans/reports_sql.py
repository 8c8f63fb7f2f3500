"""Expected-result SQL (DuckDB) for jobs that publish several reports."""

from ..operators.calls_sql import STD_SUBSCRIBERS_SQL
from ..operators.music_sql import (
    TRACK_RADIO_PLAYS_SQL,
    TRACK_SHARES_SQL,
    TRACK_SKIPS_SQL,
    TRACK_TOTAL_PLAYS_SQL,
    TRACK_UNIQUE_LISTENERS_SQL,
)
from ..operators.patents_sql import PATENT_PAIR_COUNT_SQL
from ..operators.salary_sql import AVERAGE_SALARY_SQL
from ..operators.temperature_sql import MAX_TEMPERATURE_SQL
from ..operators.text_sql import WORD_COUNT_SQL, WORD_LENGTH_HISTOGRAM_SQL
from ..operators.weather_sql import HOT_COLD_DAYS_SQL

COUNT_REPORTS_SQL = f"""
SELECT 'patent_pair_count' AS report, row_number() OVER (ORDER BY patent_id) AS line_no,
       patent_id || chr(9) || CAST(pair_count AS VARCHAR) AS text FROM ({PATENT_PAIR_COUNT_SQL})
UNION ALL
SELECT 'word_length_histogram', row_number() OVER (ORDER BY word_length),
       CAST(word_length AS VARCHAR) || chr(9) || CAST(occurrences AS VARCHAR) FROM ({WORD_LENGTH_HISTOGRAM_SQL})
"""

# Per report: its table, its SQL, its key as text and its value columns.
_REPORTS = {
    "word_count": ("text_lines", WORD_COUNT_SQL, "word", ["occurrences"]),
    "word_length_histogram": ("text_lines", WORD_LENGTH_HISTOGRAM_SQL, "CAST(word_length AS VARCHAR)", ["occurrences"]),
    "average_salary": ("salary_lines", AVERAGE_SALARY_SQL, "dept_id", ["avg_salary"]),
    "max_temperature": ("temperature_lines", MAX_TEMPERATURE_SQL, "year", ["max_temperature"]),
    "hot_cold_days": ("weather_lines", HOT_COLD_DAYS_SQL, "label || ' ' || obs_date", ["temperature"]),
    "patent_pair_count": ("citation_lines", PATENT_PAIR_COUNT_SQL, "patent_id", ["pair_count"]),
    "std_subscribers": ("call_log_lines", STD_SUBSCRIBERS_SQL, "caller", ["total_minutes"]),
    "track_unique_listeners": ("play_log_lines", TRACK_UNIQUE_LISTENERS_SQL, "track_id", ["unique_listeners"]),
    "track_total_plays": ("play_log_lines", TRACK_TOTAL_PLAYS_SQL, "track_id", ["total_plays"]),
    "track_shares": ("play_log_lines", TRACK_SHARES_SQL, "track_id", ["shares"]),
    "track_radio_plays": ("play_log_lines", TRACK_RADIO_PLAYS_SQL, "track_id", ["radio_plays"]),
    "track_skips": ("play_log_lines", TRACK_SKIPS_SQL, "track_id", ["total_plays", "skips", "radio_skips"]),
}


def _changes_sql(job: str) -> str:
    """Figures of one report that differ without the last day of landing."""
    table, sql, key, measures = _REPORTS[job]
    day = "CAST(timezone('UTC', landed_at) AS DATE)"
    earlier = f"WITH {table} AS (SELECT * FROM main.{table} WHERE {day} < (SELECT max({day}) FROM main.{table})) SELECT * FROM ({sql})"
    figures = " UNION ALL ".join(f"SELECT {key} AS report_key, '{m}' AS measure, CAST({m} AS DOUBLE) AS %s FROM (%s)" for m in measures)
    old, new = (figures % ((name, rows) * len(measures)) for name, rows in (("old_value", earlier), ("new_value", sql)))
    return f"""SELECT '{job}' AS job, * FROM ({old}) FULL JOIN ({new}) USING (report_key, measure)
        WHERE coalesce(abs(old_value - new_value) > 1e-9 * greatest(abs(old_value), abs(new_value)), (old_value IS NULL) <> (new_value IS NULL))"""


REPORT_CHANGES_SQL = " UNION ALL ".join(map(_changes_sql, _REPORTS))
