"""Jobs over yearly temperature readings.

Input is the typed output of ``ingest_temperatures`` (line_id, year,
temperature). ``year`` is text exactly as parsed, so '1984' and "'84"
differ; sentinels such as -9999 are ordinary readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def max_temperature(readings: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """True maximum reading per year (negative when all readings are), for each
    value of the columns ``by``."""
    return readings.groupBy(*by, "year").agg(F.max("temperature").alias("max_temperature"))


def yearly_temperature_stats(readings: DataFrame) -> DataFrame:
    """Per year: readings, min, max, mean and sample standard deviation."""
    return readings.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        F.avg("temperature").alias("mean_temperature"),
        F.stddev_samp("temperature").alias("stddev_temperature"),
    )


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile reading per year, one bounded pass."""
    q = F.percentile_approx("temperature", [0.1, 0.5, 0.9], accuracy)
    return readings.groupBy("year").agg(q.alias("q")).select(
        "year", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def yearly_temperature_trend(readings: DataFrame) -> DataFrame:
    """Least-squares slope of yearly mean temperature on year, per decade.

    Only four-digit years count. The per-year means are tiny (one row per
    year), and ``regr_slope`` fits them in a single global aggregate.
    """
    yearly = (
        readings.where(F.col("year").rlike("^[0-9]{4}\\z"))
        .groupBy(F.col("year").cast("int").alias("y"))
        .agg(F.avg("temperature").alias("mean"))
    )
    return yearly.agg(
        F.count(F.lit(1)).alias("years_used"),
        F.when(F.count(F.lit(1)) >= 2, F.regr_slope("mean", "y") * 10).alias("slope_per_decade"),
    )


def negative_only_years(readings: DataFrame) -> DataFrame:
    """Years whose every reading is below zero: (year, readings, max_temperature)."""
    return (
        readings.groupBy("year")
        .agg(F.count(F.lit(1)).alias("readings"), F.max("temperature").alias("max_temperature"))
        .where(F.col("max_temperature") < 0)
    )
