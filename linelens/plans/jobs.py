"""One runnable job per analytics question.

Every function takes a session and the folder holding the landing tables
(``<folder>/<table>.parquet``) and returns the job's result as a lazy
DataFrame; nothing runs until the caller writes or collects it. Malformed
lines are left out of every job (see ``quarantine_malformed_lines`` for
them).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import calls as calls_ops
from ..operators import deliveries
from ..operators import ingest
from ..operators import music as music_ops
from ..operators import patents as patent_ops
from ..operators import salary as salary_ops
from ..operators import temperature as temp_ops
from ..operators import text as text_ops
from ..operators import weather as weather_ops
from ..session import checkpoint_root, scratch_path
from ..sources import landing
from ..sources.landing import read_landing


# ------------------------------------------------------------------ inputs


def text_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder, landing.TEXT)


def calls(spark: SparkSession, folder: str) -> DataFrame:
    """Valid call records with their landing time."""
    parsed = ingest.parse_calls(read_landing(spark, folder, landing.CALLS))
    return ingest.valid(parsed).select(*ingest.CALL_COLUMNS, "landed_at")


def plays(spark: SparkSession, folder: str, fields: tuple[str, ...] = ingest.PLAY_FIELDS) -> DataFrame:
    return ingest.ingest_plays(read_landing(spark, folder, landing.PLAYS), fields)


def salaries(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_salaries(read_landing(spark, folder, landing.SALARIES))


def temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_temperatures(read_landing(spark, folder, landing.TEMPERATURES))


def weather(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_weather(read_landing(spark, folder, landing.WEATHER))


def citation_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_patent_pairs(read_landing(spark, folder, landing.CITATIONS))


def landing_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six record-format tables with an ingest rule."""
    return {name: read_landing(spark, folder, name) for name in ingest.PARSERS}


# ----------------------------------------------------------------- ingest


def ingest_salaries(spark: SparkSession, folder: str) -> DataFrame:
    return salaries(spark, folder)


def ingest_temperatures(spark: SparkSession, folder: str) -> DataFrame:
    return temperatures(spark, folder)


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    return weather(spark, folder)


def ingest_patent_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return citation_pairs(spark, folder)


def ingest_calls(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_calls(read_landing(spark, folder, landing.CALLS))


def ingest_plays(spark: SparkSession, folder: str) -> DataFrame:
    return plays(spark, folder)


def quarantine_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table to a fresh folder and return what it holds."""
    path = scratch_path(spark, "quarantine")
    write_quarantine(spark, folder, path)
    rejected = ingest.quarantine_all(landing_tables(spark, folder))
    return spark.read.schema(rejected.schema).parquet(path).select(rejected.columns)


def write_quarantine(spark: SparkSession, folder: str, path: str) -> None:
    """Write every rejected line to a quarantine table (Parquet, partitioned
    by source table); fails if ``path`` exists."""
    ingest.quarantine_all(landing_tables(spark, folder)).write.mode("errorifexists").partitionBy("source").parquet(path)


def ingest_error_summary(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Lines read, accepted and rejected per table. With ``strict`` the call
    fails when any line was rejected, quoting one of them."""
    tables = landing_tables(spark, folder)
    summary = ingest.ingest_summary(tables)
    if strict:
        ingest.require_clean(summary, ingest.quarantine_all(tables))
    return summary


def dedupe_redelivered_lines(spark: SparkSession, folder: str, table: str = landing.CALLS) -> DataFrame:
    """Write ``table`` without redelivered copies to a fresh folder and return
    what it holds."""
    path = scratch_path(spark, "deduplicated")
    write_deduplicated(spark, folder, table, path)
    return spark.read.parquet(path)


def write_deduplicated(spark: SparkSession, folder: str, table: str, path: str) -> None:
    """Write ``table`` without redelivered copies to ``path`` (Parquet); fails
    if ``path`` exists."""
    ingest.dedupe_redelivered(read_landing(spark, folder, table)).write.mode("errorifexists").parquet(path)


# -------------------------------------------------------------------- text


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.word_count(text_lines(spark, folder))


def word_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.word_length_histogram(text_lines(spark, folder))


def word_count_folded(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.word_count_folded(text_lines(spark, folder))


def spelling_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.spelling_suggestions(text_lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.top_words(text_lines(spark, folder))


def bigram_count(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.bigram_count(text_lines(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.word_collocations(text_lines(spark, folder))


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.inverted_index(text_lines(spark, folder))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.document_frequency(text_lines(spark, folder))


def tfidf_top_terms(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.tfidf_top_terms(text_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.approx_distinct_words(text_lines(spark, folder))


def approx_heavy_hitter_words(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.heavy_hitter_words(text_lines(spark, folder))


def longest_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.longest_tokens(text_lines(spark, folder))


def document_stats(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.document_stats(text_lines(spark, folder))


def repeated_lines_across_documents(spark: SparkSession, folder: str) -> DataFrame:
    return text_ops.repeated_lines_across_documents(text_lines(spark, folder))


# ---------------------------------------------------------------- payroll


def average_salary(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.average_salary(salaries(spark, folder))


def salary_stats_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.salary_stats_by_dept(salaries(spark, folder))


def median_salary_by_dept(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.median_salary_by_dept(salaries(spark, folder))


def approx_salary_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.approx_salary_percentiles(salaries(spark, folder))


def salary_band_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.salary_band_histogram(salaries(spark, folder))


def department_salary_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.department_salary_ranking(salaries(spark, folder))


def salary_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.salary_outliers(salaries(spark, folder))


# ------------------------------------------------------------ temperature


def max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return temp_ops.max_temperature(temperatures(spark, folder))


def yearly_temperature_stats(spark: SparkSession, folder: str) -> DataFrame:
    return temp_ops.yearly_temperature_stats(temperatures(spark, folder))


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return temp_ops.approx_temperature_quantiles(temperatures(spark, folder))


def yearly_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    return temp_ops.yearly_temperature_trend(temperatures(spark, folder))


def negative_only_years(spark: SparkSession, folder: str) -> DataFrame:
    return temp_ops.negative_only_years(temperatures(spark, folder))


# ---------------------------------------------------------------- weather


def hot_cold_days(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.hot_cold_days(weather(spark, folder))


def station_hot_cold_days(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.station_hot_cold_days(weather(spark, folder))


def station_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.station_monthly_summary(weather(spark, folder))


def weather_missing_value_report(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_weather(read_landing(spark, folder, landing.WEATHER))
    return weather_ops.weather_missing_value_report(parsed)


def station_break_points(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.station_break_points(weather(spark, folder))


def heat_wave_runs(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.heat_wave_runs(weather(spark, folder))


def daily_temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.daily_temperature_anomalies(weather(spark, folder))


def station_record_highs(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.station_record_highs(weather(spark, folder))


def weather_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.weather_gap_fill(weather(spark, folder))


# ---------------------------------------------------------------- patents


def patent_pair_count(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_pair_count(citation_pairs(spark, folder))


def patent_distinct_related(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_distinct_related(citation_pairs(spark, folder))


def patent_times_cited(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_times_cited(citation_pairs(spark, folder))


def patent_degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_degree_distribution(citation_pairs(spark, folder))


def reciprocal_citations(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.reciprocal_citations(citation_pairs(spark, folder))


def co_cited_patents(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.co_cited_patents(citation_pairs(spark, folder))


def patent_two_hop_reach(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_two_hop_reach(citation_pairs(spark, folder))


def patent_citation_components(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_citation_components(citation_pairs(spark, folder))


def patent_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_pagerank(citation_pairs(spark, folder))


def patent_citation_depth(spark: SparkSession, folder: str) -> DataFrame:
    return patent_ops.patent_citation_depth(citation_pairs(spark, folder))


# ------------------------------------------------------------------ calls


def std_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.std_subscribers(calls(spark, folder))


def shareable_call_records(spark: SparkSession, folder: str, secret_path: str | None = None) -> DataFrame:
    """Call records with lasting codes for phone numbers. The codes hang on a
    secret at ``secret_path`` (default: in the folder that spark.checkpoint.dir
    names), which is made by the first run and used by all later ones."""
    from .secrets import kept_secret

    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    secret = kept_secret(spark, secret_path or f"{root.rstrip('/')}/linelens-secrets/call-codes")
    return calls_ops.shareable_call_records(calls(spark, folder), secret)


def caller_std_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.caller_std_minutes(calls(spark, folder))


def caller_call_summary(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.caller_call_summary(calls(spark, folder))


def top_std_callers(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.top_std_callers(calls(spark, folder))


def daily_std_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.daily_std_subscribers(calls(spark, folder))


def hourly_call_volume(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.hourly_call_volume(calls(spark, folder))


def call_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.call_duration_histogram(calls(spark, folder))


def negative_duration_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.negative_duration_calls(calls(spark, folder))


def overlapping_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.overlapping_calls(calls(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.peak_concurrent_calls(calls(spark, folder))


def caller_callee_minutes(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.caller_callee_minutes(calls(spark, folder))


def callee_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.callee_fan_in(calls(spark, folder))


def approx_distinct_callees(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.approx_distinct_callees(calls(spark, folder))


def caller_call_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.caller_call_sessions(calls(spark, folder))


def late_call_lines(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.late_call_lines(calls(spark, folder))


def sampled_call_minutes_estimate(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Daily long-distance minutes estimated from a 1% sample of call lines;
    only the sampled lines are parsed."""
    sampled = calls_ops.sample_lines(read_landing(spark, folder, landing.CALLS), fraction, seed)
    return calls_ops.std_minutes_estimate(ingest.valid(ingest.parse_calls(sampled)), fraction)


def call_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.daily_caller_totals(calls(spark, folder))


# ------------------------------------------------------------------ music

_TRACK_USER = ("user_id", "track_id")


def track_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_unique_listeners(plays(spark, folder, _TRACK_USER))


def track_total_plays(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_total_plays(plays(spark, folder, _TRACK_USER))


def track_shares(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_shares(plays(spark, folder, ("track_id", "shared")))


def track_radio_plays(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_radio_plays(plays(spark, folder, ("track_id", "radio")))


def track_skips(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_skips(plays(spark, folder, ("track_id", "radio", "skipped")))


def track_play_summary(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_play_summary(plays(spark, folder))


def user_listening_summary(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.user_listening_summary(plays(spark, folder))


def top_tracks_by_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.top_tracks_by_listeners(plays(spark, folder, _TRACK_USER))


def top_users_by_plays(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.top_users_by_plays(plays(spark, folder))


def track_skip_rate(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_skip_rate(plays(spark, folder))


def user_track_play_counts(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.user_track_play_counts(plays(spark, folder))


def track_co_listening_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_co_listening_pairs(plays(spark, folder))


def approx_track_unique_listeners(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.approx_track_unique_listeners(plays(spark, folder, _TRACK_USER))


def repeated_play_rows(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.repeated_play_rows(plays(spark, folder))


def track_listener_share_by_radio(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.track_listener_share_by_radio(plays(spark, folder))


def listener_retention(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_plays(read_landing(spark, folder, landing.PLAYS), _TRACK_USER)
    return music_ops.listener_retention(ingest.valid(parsed))


def weekly_track_chart(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_plays(read_landing(spark, folder, landing.PLAYS), _TRACK_USER)
    return music_ops.weekly_track_chart(ingest.valid(parsed))


def similar_track_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    return music_ops.similar_track_pairs_minhash(plays(spark, folder))


# ----------------------------------------------------------------- models


def skip_prediction_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Skip probability of every hold-out play (line_id divisible by 5),
    learned from the other plays only; the fitted model is saved under
    ``model_path`` (default: a fresh folder under the checkpoint root)."""
    from pyspark.sql import functions as F

    from ..operators import models

    path = model_path or scratch_path(spark, "skip-model")
    p = plays(spark, folder)
    return models.skip_prediction(p, (F.col("line_id") % 5) == 0, path)


def caller_churn_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Probability that a customer of January and February 2026 makes no call in
    March, for callers whose number ends in 0 or 5, learned from all others;
    the fitted model is saved under ``model_path`` (default: a fresh folder
    under the checkpoint root)."""
    from pyspark.sql import functions as F

    from ..operators import models

    return models.caller_churn(
        calls(spark, folder),
        F.col("caller").rlike("[05]\\z"),
        since="2026-01-01 00:00:00Z",
        cutoff="2026-03-01 00:00:00Z",
        until="2026-04-01 00:00:00Z",
        model_path=model_path or scratch_path(spark, "churn-model"),
    )


def track_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import models

    return models.recommend_tracks(plays(spark, folder))


def caller_behavior_clusters(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import models

    return models.caller_segments(calls(spark, folder))


def call_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import models

    return models.forecast_hourly_volume(calls(spark, folder))


def anomalous_callers(spark: SparkSession, folder: str) -> DataFrame:
    from ..operators import models

    return models.anomalous_caller_days(calls(spark, folder))


# ---------------------------------------------------------------- reports


def track_plays_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the track_total_plays report to a fresh folder and return its
    numbered lines: (line_no, text) with text 'track_id,<TAB>total_plays', in
    key byte order."""
    from .reports import read_report

    path = scratch_path(spark, "track-plays-report")
    write_track_plays_report(spark, folder, path)
    return read_report(spark, path)


def hot_cold_days_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the hot_cold_days report and return its numbered lines:
    'label date<TAB>temperature'. An earlier report at ``path`` (default: a
    fresh folder under the checkpoint root) is replaced."""
    from .reports import read_report

    path = path or scratch_path(spark, "hot-cold-days-report")
    write_hot_cold_days_report(spark, folder, path)
    return read_report(spark, path)


def max_temperature_report(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the yearly maximum temperatures to a new report folder (default:
    one under the checkpoint root) and return its numbered lines:
    'year,<TAB>max_temperature'. Fails if ``path`` exists, leaving it as it was."""
    from .reports import read_report, write_report

    path = path or scratch_path(spark, "max-temperature-report")
    write_report(max_temperature(spark, folder), path, ["year"], "max_temperature", ",")
    return read_report(spark, path)


def refresh_count_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Replace the reports ``patent_pair_count`` and ``word_length_histogram``
    under ``root`` (default: a fresh folder under the checkpoint root) and
    return the lines of both as stored: report, line_no, text."""
    from pyspark.sql import functions as F

    from .reports import read_report, replace_report

    root = (root or scratch_path(spark, "count-reports")).rstrip("/")
    pairs, lengths = f"{root}/patent_pair_count", f"{root}/word_length_histogram"
    replace_report(patent_pair_count(spark, folder), pairs, ["patent_id"], "pair_count")
    replace_report(word_length_histogram(spark, folder), lengths, ["word_length"], "occurrences", numeric_key=True)
    stored_lines = read_report(spark, pairs).withColumn("report", F.lit("patent_pair_count")).unionByName(
        read_report(spark, lengths, numeric_key=True).withColumn("report", F.lit("word_length_histogram"))
    )
    return stored_lines.select("report", "line_no", "text")


def write_track_plays_report(spark: SparkSession, folder: str, path: str) -> None:
    """Write the track plays report to a new folder; fails if it exists."""
    from .reports import write_report

    write_report(track_total_plays(spark, folder), path, ["track_id"], "total_plays", ",")


def write_hot_cold_days_report(spark: SparkSession, folder: str, path: str) -> None:
    """Write the hot/cold days report, replacing any earlier one at ``path``."""
    from .reports import replace_report

    replace_report(hot_cold_days(spark, folder), path, ["label", "obs_date"], "temperature")


# ----------------------------------------------------- stored and resumable


def run_all_jobs(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Run the twelve core jobs, writing one report folder each under
    ``output_root`` (default: a fresh folder under the checkpoint root);
    rerunning with the same root resumes. Returns (job, rows_written)."""
    from .run_all import run_all_jobs as run

    return run(spark, folder, output_root or scratch_path(spark, "reports"))


def load_typed_tables(spark: SparkSession, folder: str, root: str | None = None, through: str | None = None) -> DataFrame:
    """Load the landed lines into one clean typed table per source under
    ``root`` (default: a fresh folder under the checkpoint root), up to the day
    ``through``, and return the counts per source and day of landing."""
    from .typed_tables import load_typed_tables as load

    return load(landing_tables(spark, folder), root or scratch_path(spark, "typed-tables"), through)


def report_changes(spark: SparkSession, folder: str) -> DataFrame:
    from .changes import report_changes as changes

    return changes(landing_tables(spark, folder) | {landing.TEXT: text_lines(spark, folder)})


def file_delivery_audit(spark: SparkSession, folder: str, ranges_path: str | None = None) -> DataFrame:
    """Lost, repeated and conflicting lines per delivered file of all landing
    tables. The ranges of lost lines are written as a table to the new folder
    ``ranges_path`` (default: one under the checkpoint root)."""
    tables = landing_tables(spark, folder) | {landing.TEXT: text_lines(spark, folder)}
    columns = ("file_name", "line_no", "landed_at", "line")
    lines = reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("source"), *columns) for name, df in tables.items()])
    deliveries.missing_line_ranges(lines).write.parquet(ranges_path or scratch_path(spark, "missing-lines"))
    return deliveries.file_delivery_audit(lines)


def track_metrics_incremental_merge(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Apply the play log day by day (UTC landing date) to a stored
    per-track metrics table and return the final table."""
    from .incremental import TrackMetricsStore, merge_daily_batches

    store = TrackMetricsStore(spark, store_root or scratch_path(spark, "track-metrics"))
    return merge_daily_batches(store, read_landing(spark, folder, landing.PLAYS), days_per_commit=1)


def call_daily_totals_partitioned(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Write per-caller daily totals partitioned by call date and return the
    stored table."""
    from .incremental import read_call_daily_totals, write_call_daily_totals

    path = table_path or scratch_path(spark, "call-daily-totals")
    write_call_daily_totals(calls(spark, folder), path)
    return read_call_daily_totals(spark, path)


# ---------------------------------------------------------- further jobs


def station_daily_range(spark: SparkSession, folder: str) -> DataFrame:
    return weather_ops.station_daily_range(weather(spark, folder))


def department_case_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return salary_ops.department_case_collisions(salaries(spark, folder))


def track_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    parsed = ingest.parse_plays(read_landing(spark, folder, landing.PLAYS), _TRACK_USER)
    return music_ops.track_daily_listeners(ingest.valid(parsed))


def caller_weekly_std_trend(spark: SparkSession, folder: str) -> DataFrame:
    return calls_ops.caller_weekly_std_trend(calls(spark, folder))
