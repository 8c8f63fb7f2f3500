"""What a day's new lines changed in the core reports."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.rules import utc_date
from ..operators import calls, ingest, music, patents, salary, temperature, text, weather
from ..sources import landing

# Flag of the lines that landed before the last day.
EARLIER = "earlier"


def _report(job: Callable[..., DataFrame], rule: Callable[..., DataFrame], *options: tuple[str, ...]) -> Callable[..., DataFrame]:
    """``job`` as a function of landed lines, which ``rule`` turns into its input;
    with ``by``, one result for each value of these columns of the lines."""

    def result(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
        return job(rule(lines, *options, keep=by), by=by) if by else job(rule(lines, *options))

    return result


def _text(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return lines.select("line", *keep)


def _std_subscribers(typed: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return calls.std_subscribers(typed, None if by else calls.STD_MINUTES, by)


# Per report: its landing table, its result over lines of that table, and its key columns.
REPORTS = {
    "word_count": (landing.TEXT, _report(text.word_count, _text), ("word",)),
    "word_length_histogram": (landing.TEXT, _report(text.word_length_histogram, _text), ("word_length",)),
    "average_salary": (landing.SALARIES, _report(salary.average_salary, ingest.ingest_salaries), ("dept_id",)),
    "max_temperature": (landing.TEMPERATURES, _report(temperature.max_temperature, ingest.ingest_temperatures), ("year",)),
    "hot_cold_days": (landing.WEATHER, _report(weather.hot_cold_days, ingest.ingest_weather), ("label", "obs_date")),
    "patent_pair_count": (landing.CITATIONS, _report(patents.patent_pair_count, ingest.ingest_patent_pairs), ("patent_id",)),
    "std_subscribers": (landing.CALLS, _report(_std_subscribers, ingest.ingest_calls), ("caller",)),
    "track_unique_listeners": (landing.PLAYS, _report(music.track_unique_listeners, ingest.ingest_plays, ("user_id", "track_id")), ("track_id",)),
    "track_total_plays": (landing.PLAYS, _report(music.track_total_plays, ingest.ingest_plays, ("user_id", "track_id")), ("track_id",)),
    "track_shares": (landing.PLAYS, _report(music.track_shares, ingest.ingest_plays, ("track_id", "shared")), ("track_id",)),
    "track_radio_plays": (landing.PLAYS, _report(music.track_radio_plays, ingest.ingest_plays, ("track_id", "radio")), ("track_id",)),
    "track_skips": (landing.PLAYS, _report(music.track_skips, ingest.ingest_plays, ("track_id", "radio", "skipped")), ("track_id",)),
}

# Reports whose figures over some lines and over the others combine into those over all lines.
COMBINED = dict.fromkeys(
    ("word_count", "word_length_histogram", "patent_pair_count", "std_subscribers", "track_total_plays", "track_shares", "track_radio_plays", "track_skips"), F.sum
) | dict.fromkeys(("max_temperature", "hot_cold_days"), F.max)

# Reports that list figures from a least value on.
LEAST = {"std_subscribers": calls.STD_MINUTES}


def _figures(result: DataFrame, keys: tuple[str, ...], value: str, by: tuple[str, ...] = ()) -> DataFrame:
    """A report as one row per figure: the columns ``by``, report_key, measure and ``value``."""
    measures = [c for c in result.columns if c not in (*by, *keys)]
    figures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias(value)) for c in measures])
    return result.select(*by, F.concat_ws(" ", *[F.col(k).cast("string") for k in keys]).alias("report_key"), F.inline(figures))


def report_changes(tables: dict[str, DataFrame], tolerance: float = 1e-9) -> DataFrame:
    """Figures of the core reports that the last day of landing changed, added
    or removed: (job, report_key, measure, old_value, new_value).

    ``tables`` maps landing tables to their lines. Each report is computed over
    all lines and over those that landed before the table's latest UTC day; a
    value that one of the two lacks is null. Sums and maxima take one pass: those
    of the earlier lines and of the last day's make up those of all lines. Values
    within ``tolerance`` of the larger one are equal, so a mean that was only
    summed in another order isn't a change.
    """
    flagged = {}
    for name, lines in tables.items():
        latest = lines.agg(F.max(utc_date(F.col("landed_at")))).scalar()
        flagged[name] = lines.withColumn(EARLIER, utc_date(F.col("landed_at")) < latest)
    changes = []
    for job, (table, result, keys) in REPORTS.items():
        lines = flagged[table]
        if job in COMBINED:
            figures = _figures(result(lines, (EARLIER,)), keys, "value", (EARLIER,))
            old, new = COMBINED[job](F.when(F.col(EARLIER), F.col("value"))), COMBINED[job]("value")
            if job in LEAST:
                old, new = F.when(old >= LEAST[job], old), F.when(new >= LEAST[job], new)
        else:
            before = _figures(result(lines.where(EARLIER)), keys, "old_value")
            figures = before.unionByName(_figures(result(lines), keys, "new_value"), allowMissingColumns=True)
            old, new = F.max("old_value"), F.max("new_value")
        both = figures.groupBy("report_key", "measure").agg(old.alias("old_value"), new.alias("new_value"))
        changes.append(both.select(F.lit(job).alias("job"), "*"))
    a, b = F.col("old_value"), F.col("new_value")
    same = F.abs(a - b) <= tolerance * F.greatest(F.abs(a), F.abs(b))
    return reduce(DataFrame.unionByName, changes).where(~F.coalesce(same, a.isNull() & b.isNull()))
