"""Expected-result SQL (DuckDB, over the landing tables as views) per job name.

Each statement restates a job's result in a second engine; the tests run
both and compare. Jobs whose result is approximate, learned or random have
no entry.
"""

from ..operators import (
    calls_sql,
    ingest_sql,
    music_sql,
    patents_sql,
    salary_sql,
    temperature_sql,
    text_sql,
    weather_sql,
)
from . import reports_sql

ORACLE_SQL: dict[str, str] = {
    # ingest
    "ingest_salaries": ingest_sql.INGEST_SALARIES_SQL,
    "ingest_temperatures": ingest_sql.INGEST_TEMPERATURES_SQL,
    "ingest_weather": ingest_sql.INGEST_WEATHER_SQL,
    "ingest_patent_pairs": ingest_sql.INGEST_PATENT_PAIRS_SQL,
    "ingest_calls": ingest_sql.INGEST_CALLS_SQL,
    "ingest_plays": ingest_sql.INGEST_PLAYS_SQL,
    "ingest_error_summary": ingest_sql.INGEST_ERROR_SUMMARY_SQL,
    "dedupe_redelivered_lines": ingest_sql.DEDUPE_REDELIVERED_LINES_SQL,
    "file_delivery_audit": ingest_sql.FILE_DELIVERY_AUDIT_SQL,
    "load_typed_tables": ingest_sql.LOAD_TYPED_TABLES_SQL,
    # calls
    "std_subscribers": calls_sql.STD_SUBSCRIBERS_SQL,
    "std_subscribers_stream": calls_sql.STD_SUBSCRIBERS_SQL,
    "caller_std_minutes": calls_sql.CALLER_STD_MINUTES_SQL,
    "caller_call_summary": calls_sql.CALLER_CALL_SUMMARY_SQL,
    "top_std_callers": calls_sql.TOP_STD_CALLERS_SQL,
    "daily_std_subscribers": calls_sql.DAILY_STD_SUBSCRIBERS_SQL,
    "hourly_call_volume": calls_sql.HOURLY_CALL_VOLUME_SQL,
    "call_duration_histogram": calls_sql.CALL_DURATION_HISTOGRAM_SQL,
    "negative_duration_calls": calls_sql.NEGATIVE_DURATION_CALLS_SQL,
    "overlapping_calls": calls_sql.OVERLAPPING_CALLS_SQL,
    "caller_callee_minutes": calls_sql.CALLER_CALLEE_MINUTES_SQL,
    "callee_fan_in": calls_sql.CALLEE_FAN_IN_SQL,
    "caller_call_sessions": calls_sql.CALLER_CALL_SESSIONS_SQL,
    "late_call_lines": calls_sql.LATE_CALL_LINES_SQL,
    "call_daily_totals_partitioned": calls_sql.CALL_DAILY_TOTALS_SQL,
    "call_minutes_hourly_late_aware": calls_sql.CALL_MINUTES_HOURLY_LATE_AWARE_SQL,
    "caller_weekly_std_trend": calls_sql.CALLER_WEEKLY_STD_TREND_SQL,
    "peak_concurrent_calls": calls_sql.PEAK_CONCURRENT_CALLS_SQL,
    # music
    "weekly_track_chart": music_sql.WEEKLY_TRACK_CHART_SQL,
    "listener_retention": music_sql.LISTENER_RETENTION_SQL,
    "track_unique_listeners": music_sql.TRACK_UNIQUE_LISTENERS_SQL,
    "track_total_plays": music_sql.TRACK_TOTAL_PLAYS_SQL,
    "track_shares": music_sql.TRACK_SHARES_SQL,
    "track_radio_plays": music_sql.TRACK_RADIO_PLAYS_SQL,
    "track_skips": music_sql.TRACK_SKIPS_SQL,
    "track_play_summary": music_sql.TRACK_PLAY_SUMMARY_SQL,
    "track_metrics_incremental_merge": music_sql.TRACK_METRICS_SQL,
    "user_listening_summary": music_sql.USER_LISTENING_SUMMARY_SQL,
    "top_tracks_by_listeners": music_sql.TOP_TRACKS_BY_LISTENERS_SQL,
    "top_users_by_plays": music_sql.TOP_USERS_BY_PLAYS_SQL,
    "track_skip_rate": music_sql.TRACK_SKIP_RATE_SQL,
    "user_track_play_counts": music_sql.USER_TRACK_PLAY_COUNTS_SQL,
    "repeated_play_rows": music_sql.REPEATED_PLAY_ROWS_SQL,
    "track_listener_share_by_radio": music_sql.TRACK_LISTENER_SHARE_BY_RADIO_SQL,
    "track_co_listening_pairs": music_sql.TRACK_CO_LISTENING_PAIRS_SQL,
    "track_plays_hourly_stream": music_sql.TRACK_PLAYS_HOURLY_SQL,
    "track_plays_report": music_sql.TRACK_PLAYS_REPORT_SQL,
    "track_daily_listeners": music_sql.TRACK_DAILY_LISTENERS_SQL,
    # text
    "word_count": text_sql.WORD_COUNT_SQL,
    "word_count_stream": text_sql.WORD_COUNT_SQL,
    "word_length_histogram": text_sql.WORD_LENGTH_HISTOGRAM_SQL,
    "word_count_folded": text_sql.WORD_COUNT_FOLDED_SQL,
    "top_words": text_sql.TOP_WORDS_SQL,
    "bigram_count": text_sql.BIGRAM_COUNT_SQL,
    "word_collocations": text_sql.WORD_COLLOCATIONS_SQL,
    "inverted_index": text_sql.INVERTED_INDEX_SQL,
    "document_frequency": text_sql.DOCUMENT_FREQUENCY_SQL,
    "tfidf_top_terms": text_sql.TFIDF_TOP_TERMS_SQL,
    "longest_tokens": text_sql.LONGEST_TOKENS_SQL,
    "document_stats": text_sql.DOCUMENT_STATS_SQL,
    "repeated_lines_across_documents": text_sql.REPEATED_LINES_ACROSS_DOCUMENTS_SQL,
    "read_text_folder": text_sql.READ_TEXT_FOLDER_SQL,
    # payroll
    "average_salary": salary_sql.AVERAGE_SALARY_SQL,
    "salary_stats_by_dept": salary_sql.SALARY_STATS_BY_DEPT_SQL,
    "median_salary_by_dept": salary_sql.MEDIAN_SALARY_BY_DEPT_SQL,
    "salary_band_histogram": salary_sql.SALARY_BAND_HISTOGRAM_SQL,
    "department_salary_ranking": salary_sql.DEPARTMENT_SALARY_RANKING_SQL,
    "salary_outliers": salary_sql.SALARY_OUTLIERS_SQL,
    "department_case_collisions": salary_sql.DEPARTMENT_CASE_COLLISIONS_SQL,
    # temperature
    "max_temperature": temperature_sql.MAX_TEMPERATURE_SQL,
    "yearly_temperature_stats": temperature_sql.YEARLY_TEMPERATURE_STATS_SQL,
    "negative_only_years": temperature_sql.NEGATIVE_ONLY_YEARS_SQL,
    "yearly_temperature_trend": temperature_sql.YEARLY_TEMPERATURE_TREND_SQL,
    "max_temperature_report": temperature_sql.MAX_TEMPERATURE_REPORT_SQL,
    # weather
    "hot_cold_days": weather_sql.HOT_COLD_DAYS_SQL,
    "station_hot_cold_days": weather_sql.STATION_HOT_COLD_DAYS_SQL,
    "station_monthly_summary": weather_sql.STATION_MONTHLY_SUMMARY_SQL,
    "weather_missing_value_report": weather_sql.WEATHER_MISSING_VALUE_REPORT_SQL,
    "heat_wave_runs": weather_sql.HEAT_WAVE_RUNS_SQL,
    "daily_temperature_anomalies": weather_sql.DAILY_TEMPERATURE_ANOMALIES_SQL,
    "station_break_points": weather_sql.STATION_BREAK_POINTS_SQL,
    "station_record_highs": weather_sql.STATION_RECORD_HIGHS_SQL,
    "station_daily_range": weather_sql.STATION_DAILY_RANGE_SQL,
    # patents
    "patent_pair_count": patents_sql.PATENT_PAIR_COUNT_SQL,
    "patent_distinct_related": patents_sql.PATENT_DISTINCT_RELATED_SQL,
    "patent_times_cited": patents_sql.PATENT_TIMES_CITED_SQL,
    "patent_degree_distribution": patents_sql.PATENT_DEGREE_DISTRIBUTION_SQL,
    "reciprocal_citations": patents_sql.RECIPROCAL_CITATIONS_SQL,
    "co_cited_patents": patents_sql.CO_CITED_PATENTS_SQL,
    "patent_two_hop_reach": patents_sql.PATENT_TWO_HOP_REACH_SQL,
    "report_changes": reports_sql.REPORT_CHANGES_SQL,
    "refresh_count_reports": reports_sql.COUNT_REPORTS_SQL,
    "patent_citation_components": patents_sql.PATENT_CITATION_COMPONENTS_SQL,
}
