"""Column expressions shared by every parser and job.

All helpers return Spark ``Column`` expressions built from built-in functions,
so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators of the word jobs: space, tab, LF, CR and form feed
# (U+0020, U+0009, U+000A, U+000D, U+000C). Every other character,
# including no-break space, vertical tab and U+3000, belongs to a token.
WORD_TOKEN_REGEX = "[^\\x{20}\\x{09}\\x{0A}\\x{0D}\\x{0C}]+"

# Characters removed from both ends of a field: every code point up to U+0020.
BLANK_CHARS = "".join(chr(code) for code in range(0x00, 0x21))

# A decimal number: optional sign, digits with an optional point or a point
# with digits, optional exponent. NaN, Infinity, '$' and ',' do not match.
DECIMAL_REGEX = "^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"

# A 32-bit integer token: optional sign, digits, leading zeros allowed.
INTEGER_REGEX = "^[+-]?[0-9]+\\z"

# Record time layout 'yyyy-MM-dd HH:mm:ss', two-digit fields, nothing else.
TIMESTAMP_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"

# Code points outside the Basic Multilingual Plane take two UTF-16 units.
SUPPLEMENTARY_REGEX = "[\\x{10000}-\\x{10FFFF}]"


def word_tokens(line: Column) -> Column:
    """Array of whitespace tokens of ``line``; null for a null line."""
    return F.regexp_extract_all(line, F.lit(WORD_TOKEN_REGEX), 0)


def utf16_length(text: Column) -> Column:
    """Length of ``text`` in UTF-16 code units (an emoji counts 2)."""
    return (F.octet_length(F.encode(text, "UTF-16BE")) / 2).cast("int")


def trim_blanks(text: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR, controls) from both ends."""
    return F.btrim(text, F.lit(BLANK_CHARS))


def parse_decimal(text: Column) -> Column:
    """Double value of ``text`` when it is a decimal number, else null."""
    return F.when(text.rlike(DECIMAL_REGEX), text.try_cast("double"))


def parse_int32(text: Column) -> Column:
    """Integer value of ``text`` when it is a 32-bit signed integer, else null."""
    return F.when(text.rlike(INTEGER_REGEX), text.try_cast("int"))


def parse_record_time(text: Column) -> Column:
    """Instant of a 'yyyy-MM-dd HH:mm:ss' text read as UTC; null unless it is a
    real calendar date and time in exactly that layout.

    The fields are cut by position after a layout check and assembled with an
    explicit UTC zone, so the result does not depend on the session time zone.
    """

    def part(pos: int, width: int) -> Column:
        return F.substring(text, pos, width).try_cast("int")

    seconds = part(18, 2)
    return F.when(
        text.rlike(TIMESTAMP_REGEX) & (seconds < 60),
        F.try_make_timestamp(
            part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), seconds, F.lit("UTC")
        ),
    )


def elapsed_seconds(start_ts: Column, end_ts: Column) -> Column:
    """Signed whole seconds from ``start_ts`` to ``end_ts``."""
    return F.unix_seconds(end_ts) - F.unix_seconds(start_ts)


def whole_minutes(start_ts: Column, end_ts: Column) -> Column:
    """Call length in whole minutes, truncated toward zero (-90 s gives -1)."""
    seconds = elapsed_seconds(start_ts, end_ts)
    # '%' keeps the dividend's sign, so subtracting it truncates toward zero.
    return ((seconds - seconds % 60) / 60).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of day (0-23) of an instant in UTC."""
    return F.pmod(F.floor(F.unix_seconds(ts) / 3600), F.lit(24)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour that contains ``ts``."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)
