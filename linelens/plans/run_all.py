"""Run the twelve core analytics jobs and write one report folder each.

The run is resumable: each job's report is written to a staging folder and
renamed into place, and a one-row completion record (job, rows_written) is
published the same way. On restart, jobs whose completion record exists are
skipped, and a stop at any point never leaves a partial report folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import jobs
from .reports import path_exists, publish_atomically, sorted_report


@dataclass(frozen=True)
class ReportJob:
    name: str
    build: Callable[[SparkSession, str], DataFrame]
    keys: tuple[str, ...]
    value: str
    key_suffix: str = ""
    numeric_key: bool = False


# The twelve jobs in their report layouts. Year and track reports end the
# key with a comma, as their consumers expect.
CORE_JOBS = (
    ReportJob("word_count", jobs.word_count, ("word",), "occurrences"),
    ReportJob("word_length_histogram", jobs.word_length_histogram, ("word_length",), "occurrences", numeric_key=True),
    ReportJob("average_salary", jobs.average_salary, ("dept_id",), "avg_salary"),
    ReportJob("max_temperature", jobs.max_temperature, ("year",), "max_temperature", key_suffix=","),
    ReportJob("hot_cold_days", jobs.hot_cold_days, ("label", "obs_date"), "temperature"),
    ReportJob("patent_pair_count", jobs.patent_pair_count, ("patent_id",), "pair_count"),
    ReportJob("std_subscribers", jobs.std_subscribers, ("caller",), "total_minutes"),
    ReportJob("track_unique_listeners", jobs.track_unique_listeners, ("track_id",), "unique_listeners", key_suffix=","),
    ReportJob("track_total_plays", jobs.track_total_plays, ("track_id",), "total_plays", key_suffix=","),
    ReportJob("track_shares", jobs.track_shares, ("track_id",), "shares", key_suffix=","),
    ReportJob("track_radio_plays", jobs.track_radio_plays, ("track_id",), "radio_plays", key_suffix=","),
    ReportJob("track_skips", jobs.track_skips, ("track_id",), "total_plays", key_suffix=","),
)


def run_all_jobs(spark: SparkSession, folder: str, output_root: str, only: tuple[str, ...] | None = None) -> DataFrame:
    """Run the core jobs on the landing tables under ``folder``; write
    ``<output_root>/<job>/`` reports and return (job, rows_written)."""
    root = output_root.rstrip("/")
    for job in CORE_JOBS:
        if only is not None and job.name not in only:
            continue
        done = f"{root}/_completed/{job.name}"
        if path_exists(spark, done):
            continue
        report = f"{root}/{job.name}"
        if not path_exists(spark, report):
            result = job.build(spark, folder)
            lines = sorted_report(result, list(job.keys), job.value, job.key_suffix, job.numeric_key)
            publish_atomically(spark, lambda p: lines.write.mode("errorifexists").text(p), report)
        # The row count is taken from the published report, so the record
        # always describes what is on disk.
        rows = spark.read.text(report, lineSep="\n").count()
        record = spark.createDataFrame([(job.name, rows)], "job string, rows_written long")
        publish_atomically(spark, lambda p: record.coalesce(1).write.mode("errorifexists").parquet(p), done)
    return completed_jobs(spark, root)


def completed_jobs(spark: SparkSession, output_root: str) -> DataFrame:
    """Completion records of a run: (job, rows_written)."""
    path = f"{output_root.rstrip('/')}/_completed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "job string, rows_written long")
    return spark.read.option("recursiveFileLookup", "true").parquet(path).select(
        "job", F.col("rows_written").cast("long")
    )
