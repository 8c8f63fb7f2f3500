"""Ingest rules: turn landed raw lines into typed rows.

Each ``parse_*`` function keeps every input row and adds the parsed fields
plus a ``reason`` column that is null for a valid line and names the defect
otherwise. ``ingest_*`` keeps the valid rows in their typed schema and
``quarantine`` the rejected ones, so one parse feeds both outputs and every
line lands in exactly one of them.

All parsing is column expressions (splits, regexes, guarded casts), so it is
fused into the scan's generated code and never leaves the JVM. Columns of the
lines that ``keep`` names are added to the typed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.frames import with_computed
from ..functions.rules import (
    parse_decimal,
    parse_int32,
    parse_record_time,
    trim_blanks,
)

# Ordered play fields and their 1-based token positions.
PLAY_FIELDS = ("user_id", "track_id", "shared", "radio", "skipped")

# Value at characters 39-45 (or 47-53) that marks a missing temperature.
MISSING_TEMPERATURE = "-9999.0"


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all pass."""
    expr = None
    for failed, message in checks:
        expr = F.when(failed, F.lit(message)) if expr is None else expr.when(failed, F.lit(message))
    return expr


def valid(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull())


# ----------------------------------------------------------------- salaries


def parse_salaries(lines: DataFrame) -> DataFrame:
    """Payroll lines 'dept_id salary', split at every single space.

    Inner empty fields are kept, so a double space leaves an empty salary;
    tabs do not separate. Extra fields are ignored. ``dept_id`` is the first
    field verbatim.
    """
    split = with_computed(lines, F.split(F.col("line"), " ", -1).alias("_f"))
    typed = with_computed(
        split,
        F.get(F.col("_f"), 0).alias("dept_id"),
        parse_decimal(trim_blanks(F.get(F.col("_f"), 1))).alias("salary"),
    )
    return typed.select(
        "*",
        _first_reason(
            (F.col("line").isNull(), "null line"),
            (F.get(F.col("_f"), 1).isNull(), "fewer than two fields"),
            (F.col("salary").isNull(), "salary is not a number"),
        ).alias("reason"),
    ).drop("_f")


def ingest_salaries(lines: DataFrame) -> DataFrame:
    return valid(parse_salaries(lines)).select("line_id", "dept_id", "salary")


# ------------------------------------------------------------- temperatures


def parse_temperatures(lines: DataFrame) -> DataFrame:
    """'year,temperature' lines. Tokens are runs of non-commas, so ',,'
    collapses; both tokens are trimmed of characters up to U+0020."""
    split = with_computed(lines, F.regexp_extract_all(F.col("line"), F.lit("[^,]+"), 0).alias("_t"))
    typed = with_computed(
        split,
        trim_blanks(F.get(F.col("_t"), 0)).alias("year"),
        parse_decimal(trim_blanks(F.get(F.col("_t"), 1))).alias("temperature"),
    )
    return typed.select(
        "*",
        _first_reason(
            (F.col("line").isNull(), "null line"),
            (F.size("_t") < 2, "fewer than two tokens"),
            (F.col("temperature").isNull(), "temperature is not a number"),
        ).alias("reason"),
    ).drop("_t")


def ingest_temperatures(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid(parse_temperatures(lines)).select("line_id", "year", "temperature", *keep)


# ------------------------------------------------------------------ weather


def _fixed_width_temperature(line: Column, marker_pos: int, value_pos: int, width: int):
    """(value, is_bad) of a right-aligned temperature field.

    The 7 characters from ``marker_pos`` equal to '-9999.0' mean missing
    (null, valid); otherwise the ``width`` characters from ``value_pos``,
    trimmed, must be a decimal number.
    """
    missing = F.substring(line, marker_pos, 7) == F.lit(MISSING_TEMPERATURE)
    number = parse_decimal(trim_blanks(F.substring(line, value_pos, width)))
    value = F.when(missing, F.lit(None).cast("double")).otherwise(number)
    return value, (~missing & number.isNull())


def parse_weather(lines: DataFrame) -> DataFrame:
    """Fixed-width daily station lines (1-based columns): station 1-5, date
    7-14, daily maximum 40-45 and minimum 48-53; lines under 53 characters are
    malformed."""
    line = F.col("line")
    t_max, bad_max = _fixed_width_temperature(line, 39, 40, 6)
    t_min, bad_min = _fixed_width_temperature(line, 47, 48, 6)
    typed = with_computed(
        lines,
        trim_blanks(F.substring(line, 1, 5)).alias("station_id"),
        F.substring(line, 7, 8).alias("obs_date"),
        t_max.alias("t_max"),
        t_min.alias("t_min"),
        bad_max.alias("_bad_max"),
        bad_min.alias("_bad_min"),
    )
    return typed.select(
        "*",
        _first_reason(
            (line.isNull(), "null line"),
            (F.length(line) < 53, "shorter than 53 characters"),
            (F.col("_bad_max"), "maximum is not a number"),
            (F.col("_bad_min"), "minimum is not a number"),
        ).alias("reason"),
    ).drop("_bad_max", "_bad_min")


def ingest_weather(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid(parse_weather(lines)).select("line_id", "station_id", "obs_date", "t_max", "t_min", *keep)


# ------------------------------------------------------------------ patents


def parse_citations(lines: DataFrame) -> DataFrame:
    """Citation lines: tokens split on U+0020 only (tabs and commas belong to
    tokens), read two at a time. An odd token count is malformed; an empty
    line is valid and gives no pairs. Adds ``pairs``, an array of
    (patent_id, related_id) structs in line order."""
    pair_regex = F.lit("([^ ]+) +([^ ]+)")
    typed = with_computed(
        lines,
        F.size(F.regexp_extract_all(F.col("line"), F.lit("[^ ]+"), 0)).alias("_n"),
        F.arrays_zip(
            F.regexp_extract_all(F.col("line"), pair_regex, 1).alias("patent_id"),
            F.regexp_extract_all(F.col("line"), pair_regex, 2).alias("related_id"),
        ).alias("pairs"),
    )
    return typed.select(
        "*",
        _first_reason(
            (F.col("line").isNull(), "null line"),
            (F.col("_n") % 2 != 0, "odd number of tokens"),
        ).alias("reason"),
    ).drop("_n")


def ingest_patent_pairs(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per citation pair: line_id, pair_no (1-based), patent_id, related_id."""
    return _patent_pairs(valid(parse_citations(lines)), keep)


def _patent_pairs(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.select(
        "line_id", F.posexplode("pairs").alias("pos", "pair"), *keep
    ).select(
        "line_id",
        (F.col("pos") + 1).cast("int").alias("pair_no"),
        F.col("pair.patent_id").alias("patent_id"),
        F.col("pair.related_id").alias("related_id"),
        *keep,
    )


# -------------------------------------------------------------------- calls


def parse_calls(lines: DataFrame) -> DataFrame:
    """Pipe-separated call records 'caller|callee|start|end|std_flag'.

    Split at every '|', keeping inner empty fields and dropping trailing ones;
    fields are not trimmed. At least five fields are needed. Times are parsed
    as UTC; on a long-distance row (flag exactly '1') both must parse, on
    other rows an unparsable time is null.
    """
    split = with_computed(
        lines, F.split(F.regexp_replace(F.col("line"), "[|]+\\z", ""), "[|]", -1).alias("_f")
    )
    def field(i: int) -> Column:
        return F.get(F.col("_f"), i)

    typed = with_computed(
        split,
        field(0).alias("caller"),
        field(1).alias("callee"),
        parse_record_time(field(2)).alias("start_ts"),
        parse_record_time(field(3)).alias("end_ts"),
        field(4).alias("std_flag"),
    )
    flag = F.col("std_flag")
    return typed.select(
        "*",
        _first_reason(
            (F.col("line").isNull(), "null line"),
            (F.size("_f") < 5, "fewer than five fields"),
            ((flag == "1") & (F.col("start_ts").isNull() | F.col("end_ts").isNull()), "bad time on long-distance call"),
        ).alias("reason"),
    ).drop("_f")


CALL_COLUMNS = ("line_id", "caller", "callee", "start_ts", "end_ts", "std_flag")


def ingest_calls(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return valid(parse_calls(lines)).select(*CALL_COLUMNS, *keep)


# -------------------------------------------------------------------- plays


def parse_plays(lines: DataFrame, fields: tuple[str, ...] = PLAY_FIELDS) -> DataFrame:
    """Comma-separated play events 'user_id,track_id,shared,radio,skipped'.

    A leading U+FEFF is removed; tokens are runs of non-commas (so ',,'
    collapses), each trimmed of characters up to U+0020 (tabs, CR). Only the
    requested ``fields`` are checked: the line needs as many tokens as the
    last requested field's position, and requested integer fields must be
    32-bit integers. ``track_id`` stays text, so '007' and '7' differ.
    """
    unknown = set(fields) - set(PLAY_FIELDS)
    if unknown:
        raise ValueError(f"unknown play fields: {sorted(unknown)}")
    body = F.regexp_replace(F.col("line"), "^\\x{FEFF}", "")
    split = with_computed(lines, F.regexp_extract_all(body, F.lit("[^,]+"), 0).alias("_t"))
    values = []
    for pos, name in enumerate(PLAY_FIELDS):
        token = trim_blanks(F.get(F.col("_t"), pos))
        values.append((token if name == "track_id" else parse_int32(token)).alias(name))
    typed = with_computed(split, *values)
    needed = max(PLAY_FIELDS.index(name) for name in fields) + 1
    checks = [(F.col("line").isNull(), "null line"), (F.size("_t") < needed, f"fewer than {needed} tokens")]
    checks += [
        (F.col(name).isNull(), f"{name} is not a 32-bit integer")
        for name in PLAY_FIELDS
        if name in fields and name != "track_id"
    ]
    return typed.select("*", _first_reason(*checks).alias("reason")).drop("_t")


def ingest_plays(lines: DataFrame, fields: tuple[str, ...] = PLAY_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid play rows; fields outside ``fields`` are not checked and may be null."""
    return valid(parse_plays(lines, fields)).select("line_id", *PLAY_FIELDS, *keep)


# ------------------------------------------------------------- quarantine

# The parse rule of each landing table, with all fields checked.
PARSERS = {
    "salary_lines": parse_salaries,
    "temperature_lines": parse_temperatures,
    "weather_lines": parse_weather,
    "citation_lines": parse_citations,
    "call_log_lines": parse_calls,
    "play_log_lines": parse_plays,
}


# The typed rows of a table's valid parsed lines.
TYPED_ROWS = {
    "salary_lines": lambda parsed: parsed.select("line_id", "dept_id", "salary"),
    "temperature_lines": lambda parsed: parsed.select("line_id", "year", "temperature"),
    "weather_lines": lambda parsed: parsed.select("line_id", "station_id", "obs_date", "t_max", "t_min"),
    "citation_lines": _patent_pairs,
    "call_log_lines": lambda parsed: parsed.select(*CALL_COLUMNS),
    "play_log_lines": lambda parsed: parsed.select("line_id", *PLAY_FIELDS),
}


def quarantine(parsed: DataFrame, source: str) -> DataFrame:
    """Rejected rows of one parsed table: source, line_id, line, reason."""
    return rejected(parsed).select(
        F.lit(source).alias("source"), "line_id", "line", "reason"
    )


def quarantine_all(tables: dict[str, DataFrame]) -> DataFrame:
    """Every rejected line of every table in ``tables`` (name -> landing rows)."""
    parts = [quarantine(PARSERS[name](df), name) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def ingest_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: lines read, accepted, rejected, and null lines."""
    parts = []
    for name, df in tables.items():
        parts.append(
            PARSERS[name](df).agg(
                F.count(F.lit(1)).alias("lines_read"),
                F.count_if(F.col("reason").isNull()).alias("valid_lines"),
                F.count_if(F.col("reason").isNotNull()).alias("malformed_lines"),
                F.count_if(F.col("line").isNull()).alias("null_lines"),
            ).select(F.lit(name).alias("source"), "*")
        )
    return reduce(DataFrame.unionByName, parts)


class MalformedLineError(ValueError):
    """Raised in strict mode when an ingest rule rejects a line."""


def require_clean(summary: DataFrame, examples: DataFrame) -> None:
    """Strict mode: fail when any line was rejected, quoting one of them.

    ``summary`` is the output of ``ingest_summary`` and ``examples`` that of
    ``quarantine_all``; only a count row and one example reach the driver.
    """
    bad = summary.where(F.col("malformed_lines") > 0).select("source", "malformed_lines").collect()
    if bad:
        example = examples.limit(1).collect()
        quoted = f" e.g. {example[0]['source']} line {example[0]['line_id']}: {example[0]['line']!r} ({example[0]['reason']})" if example else ""
        counts = ", ".join(f"{row['source']}={row['malformed_lines']}" for row in bad)
        raise MalformedLineError(f"malformed lines: {counts};{quoted}")


# --------------------------------------------------------------- redelivery


def dedupe_redelivered(lines: DataFrame) -> DataFrame:
    """Drop copies of file lines that were landed more than once.

    Rows sharing (file_name, line_no) are copies; the earliest landing wins,
    ties broken by the smallest line_id. Feed rows (null file_name) are all
    kept, since identical feed records can be genuine. The minimum of a
    (landed_at, line_id, ...) struct is a plain aggregate, so copies are
    combined map-side before the shuffle.
    """
    from_files = (
        lines.where(F.col("file_name").isNotNull())
        .groupBy("file_name", "line_no")
        .agg(F.min(F.struct("landed_at", "line_id", "line")).alias("first"))
        .select("first.line_id", "file_name", "line_no", "first.landed_at", "first.line")
    )
    from_feed = lines.where(F.col("file_name").isNull()).select(
        "line_id", "file_name", "line_no", "landed_at", "line"
    )
    return from_files.unionByName(from_feed)
