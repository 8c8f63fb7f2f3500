"""Jobs over daily station weather records.

Input is the typed output of ``ingest_weather`` (line_id, station_id,
obs_date, t_max, t_min), where a null temperature is a missing value.
``obs_date`` is the 8-character 'yyyyMMdd' text of the line. A day is hot
when its maximum exceeds 40.0 and cold when its minimum is below 10.0,
both strict; missing values are neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_LABEL = "Hot Day"
COLD_LABEL = "Cold Day"


def _labelled(records: DataFrame, hot_above: float, cold_below: float, *keep: str) -> DataFrame:
    """Fan each record out to 0, 1 or 2 (label, temperature) rows: a record
    can be both hot and cold. Records that are neither are filtered first."""
    hot = F.col("t_max") > hot_above
    cold = F.col("t_min") < cold_below
    entries = F.array_compact(
        F.array(
            F.when(hot, F.struct(F.lit(HOT_LABEL).alias("label"), F.col("t_max").alias("temperature"))),
            F.when(cold, F.struct(F.lit(COLD_LABEL).alias("label"), F.col("t_min").alias("temperature"))),
        )
    )
    return records.where(hot | cold).select(*keep, "obs_date", F.inline(entries))


def hot_cold_days(
    records: DataFrame, hot_above: float = 40.0, cold_below: float = 10.0, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per (label, obs_date) over all stations: the hottest qualifying
    maximum ('Hot Day') or the warmest qualifying minimum ('Cold Day'), for each
    value of the columns ``by``."""
    return (
        _labelled(records, hot_above, cold_below, *by)
        .groupBy(*by, "label", "obs_date")
        .agg(F.max("temperature").alias("temperature"))
    )


def station_hot_cold_days(records: DataFrame, hot_above: float = 40.0, cold_below: float = 10.0) -> DataFrame:
    """Hot and cold days per station: (station_id, label, obs_date, temperature)."""
    return (
        _labelled(records, hot_above, cold_below, "station_id")
        .groupBy("station_id", "label", "obs_date")
        .agg(F.max("temperature").alias("temperature"))
    )


def station_monthly_summary(records: DataFrame) -> DataFrame:
    """Per (station_id, month yyyyMM): records, mean_max, mean_min, highest,
    lowest, missing_max, missing_min."""
    return records.groupBy("station_id", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("t_max").alias("mean_max"),
        F.avg("t_min").alias("mean_min"),
        F.max("t_max").alias("highest"),
        F.min("t_min").alias("lowest"),
        F.count_if(F.col("t_max").isNull()).alias("missing_max"),
        F.count_if(F.col("t_min").isNull()).alias("missing_min"),
    )


def weather_missing_value_report(parsed: DataFrame) -> DataFrame:
    """Per station, from ``parse_weather`` output (valid and rejected rows):
    lines, malformed, missing_max, missing_min and distinct_dates.

    The station of any non-null line of at least 5 characters is its
    characters 1-5 trimmed, so malformed lines are attributed too.
    """
    ok = F.col("reason").isNull()
    return (
        parsed.where(F.col("line").isNotNull() & (F.length("line") >= 5))
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~ok).alias("malformed"),
            F.count_if(ok & F.col("t_max").isNull()).alias("missing_max"),
            F.count_if(ok & F.col("t_min").isNull()).alias("missing_min"),
            F.count_distinct(F.when(ok, F.col("obs_date"))).alias("distinct_dates"),
        )
    )


def calendar_date(obs_date: Column) -> Column:
    """The date of a 'yyyyMMdd' text, null unless it is a real calendar date."""
    return F.when(obs_date.rlike("^[0-9]{8}\\z"), F.try_to_date(obs_date, "yyyyMMdd"))


def heat_wave_runs(records: DataFrame, hot_above: float = 40.0, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive hot days per station:
    (station_id, first_day, last_day, days, peak).

    Records collapse to one row per hot station-day first, so each window
    partition holds at most one row per calendar day of one station.
    """
    hot_days = (
        records.where(F.col("t_max") > hot_above)
        .select("station_id", calendar_date(F.col("obs_date")).alias("day"), "t_max")
        .where(F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.max("t_max").alias("peak"))
    )
    order = Window.partitionBy("station_id").orderBy("day")
    # Consecutive days share (day - position in the station's ordered list).
    island = F.date_sub(F.col("day"), F.row_number().over(order).cast("int"))
    return (
        hot_days.withColumn("island", island)
        .groupBy("station_id", "island")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count(F.lit(1)).cast("int").alias("days"),
            F.max("peak").alias("peak"),
        )
        .where(F.col("days") >= min_days)
        .drop("island")
    )


def daily_temperature_anomalies(records: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Lines whose maximum departs from the station's calendar-month norm
    (mean and population standard deviation over all years) by more than
    ``sigmas`` standard deviations: (line_id, station_id, obs_date, t_max, z)."""
    with_month = records.where(F.col("t_max").isNotNull()).withColumn("mm", F.substring("obs_date", 5, 2))
    norms = with_month.groupBy("station_id", "mm").agg(
        F.avg("t_max").alias("mean"), F.stddev_pop("t_max").alias("sd")
    )
    z = (F.col("t_max") - F.col("mean")) / F.col("sd")
    return (
        with_month.join(norms, ["station_id", "mm"])
        .where((F.col("sd") > 0) & (F.abs(F.col("t_max") - F.col("mean")) > sigmas * F.col("sd")))
        .select("line_id", "station_id", "obs_date", "t_max", z.alias("z"))
    )


def station_break_points(records: DataFrame, min_days: int = 365) -> DataFrame:
    """Where each station's maxima most likely jumped, as after a move or a new
    instrument: (station_id, days, break_date, score, shift).

    Days are compared with their station's mean for the calendar month, in
    standard deviations. The split that leaves the two sides furthest from the
    common mean wins, if it has ``min_days`` on both sides; ``shift`` is how
    much warmer it was from break_date on. Stations that never vary have none.
    """
    day = calendar_date(F.col("obs_date"))
    daily = records.select("station_id", day.alias("day"), "t_max").where(F.col("day").isNotNull() & F.col("t_max").isNotNull())
    daily = daily.groupBy("station_id", "day").agg(F.max("t_max").alias("t_max"))
    # A station has at most one row per calendar day, so all of its windows fit one task.
    station = Window.partitionBy("station_id")
    norm = F.avg("t_max").over(Window.partitionBy("station_id", F.month("day")))
    before = station.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        daily.repartition("station_id")
        .withColumn("anomaly", F.col("t_max") - norm)
        .select(
            "station_id",
            "day",
            F.count(F.lit(1)).over(station).alias("days"),
            F.stddev_pop("anomaly").over(station).alias("sd"),
            F.sum("anomaly").over(station).alias("total"),
            F.count(F.lit(1)).over(before).alias("k"),
            F.sum("anomaly").over(before).alias("first"),
        )
    )
    k, rest, later = F.col("k"), F.col("days") - F.col("k"), F.col("total") - F.col("first")
    score = (F.col("first") * F.col("first") / k + later * later / rest) / (F.col("sd") * F.col("sd"))
    splits = sums.where((k >= min_days) & (rest >= min_days) & (F.col("sd") > 1e-6)).select(
        "station_id", "days", "day", score.alias("score"), (later / rest - F.col("first") / k).alias("shift")
    )
    best = F.min(F.struct((-F.col("score")).alias("least"), F.col("day").alias("break_date"), "days", "score", "shift"))
    return splits.groupBy("station_id").agg(best.alias("b")).select("station_id", "b.days", "b.break_date", "b.score", "b.shift")


def station_record_highs(records: DataFrame) -> DataFrame:
    """Dates on which a station's day maximum beat every earlier date's:
    (station_id, obs_date, t_max). Dates are ordered as text."""
    daily = (
        records.where(F.col("t_max").isNotNull())
        .groupBy("station_id", "obs_date")
        .agg(F.max("t_max").alias("t_max"))
    )
    earlier = Window.partitionBy("station_id").orderBy("obs_date").rowsBetween(Window.unboundedPreceding, -1)
    best_before = F.max("t_max").over(earlier)
    return (
        daily.withColumn("best_before", best_before)
        .where(F.col("best_before").isNull() | (F.col("t_max") > F.col("best_before")))
        .select("station_id", "obs_date", "t_max")
    )


def weather_gap_fill(records: DataFrame, short_gap_days: int = 7) -> DataFrame:
    """Estimate missing daily maxima and minima.

    Per station and calendar day (real dates only; a day's value is the
    mean of its valid records), a missing value is found by the first way that
    has the data for it:

    - 'interpolated': linear between the station's nearest known days, if they
      are at most ``short_gap_days`` apart;
    - 'other_stations': the station's own mean for that month of the year, plus
      how far the other stations were from theirs on that day;
    - 'nearest_day': the station's nearest known day, the earlier of two.

    Output: station_id, obs_date, t_max, t_min (filled), and max_method /
    min_method ('observed', one of the above, or null when nothing is known).
    """
    daily = (
        records.select("station_id", "obs_date", calendar_date(F.col("obs_date")).alias("day"), "t_max", "t_min")
        .where(F.col("day").isNotNull())
        .groupBy("station_id", "obs_date", "day", F.month("day").alias("month"))
        .agg(F.avg("t_max").alias("t_max"), F.avg("t_min").alias("t_min"))
    )
    usual = daily.groupBy("station_id", "month").agg(F.avg("t_max").alias("usual_max"), F.avg("t_min").alias("usual_min"))
    daily = daily.join(usual, ["station_id", "month"])
    # A station without a value on a day adds nothing to that day's mean shift.
    shifts = daily.groupBy("day").agg(
        F.avg(F.col("t_max") - F.col("usual_max")).alias("shift_max"), F.avg(F.col("t_min") - F.col("usual_min")).alias("shift_min")
    )
    station = Window.partitionBy("station_id")
    # Later days are the ones before in falling order: a frame that grows takes one
    # step per day, while one that ends at the last day is gone through again for each.
    before, after = (station.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("day"), F.desc("day")))

    def filled(tag: str):
        value = F.col(f"t_{tag}")
        known = F.when(value.isNotNull(), F.struct("day", value.alias("value")))
        earlier, later = F.last(known, ignorenulls=True).over(before), F.last(known, ignorenulls=True).over(after)
        gap, since = F.datediff(later["day"], earlier["day"]), F.datediff("day", earlier["day"])
        between = earlier["value"] + (later["value"] - earlier["value"]) * since / gap
        nearest = F.when(later.isNull() | (since <= gap - since), earlier["value"]).otherwise(later["value"])
        ways = [
            ("observed", value),
            ("interpolated", F.when(gap <= short_gap_days, between)),
            ("other_stations", F.col(f"usual_{tag}") + F.col(f"shift_{tag}")),
            ("nearest_day", nearest),
        ]
        return F.coalesce(*(F.when(v.isNotNull(), F.struct(v.alias("value"), F.lit(name).alias("method"))) for name, v in ways))

    return (
        daily.join(shifts, "day")
        .select("station_id", "obs_date", filled("max").alias("max"), filled("min").alias("min"))
        .select(
            "station_id",
            "obs_date",
            F.col("max.value").alias("t_max"),
            F.col("min.value").alias("t_min"),
            F.col("max.method").alias("max_method"),
            F.col("min.method").alias("min_method"),
        )
    )


def station_daily_range(records: DataFrame) -> DataFrame:
    """Diurnal range per station over lines with both values:
    (station_id, lines, mean_range, min_range, max_range), range = t_max - t_min."""
    spread = F.col("t_max") - F.col("t_min")
    return (
        records.where(F.col("t_max").isNotNull() & F.col("t_min").isNotNull())
        .groupBy("station_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(spread).alias("mean_range"),
            F.min(spread).alias("min_range"),
            F.max(spread).alias("max_range"),
        )
    )
