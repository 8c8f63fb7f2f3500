"""Lines that a site repeats on a large share of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lookups import sized
from ..session import reliable_checkpoint

# A line on at least this share of a site's pages is boilerplate.
MAX_SHARE = 0.1
# On fewer pages than this, a share says nothing about a site.
MIN_PAGES = 5
# A line on fewer pages than this is never boilerplate.
MIN_REPEATS = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _has_words(line: Column) -> Column:
    return F.length(F.trim(line)) > 0


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per site, the hashes of its boilerplate lines: (_site, _lines).

    A line's share is the number of the site's pages that hold it over the
    number of all its pages, where near copies count as one page, so copies
    don't turn their own text into boilerplate. Pages whose smallest or largest
    line hash is the same count as near copies; pages that have only
    boilerplate in common may do so too, but they then drop out of both numbers
    alike. A site has at most (mean lines per page / max_share) such lines.
    """
    pages = docs.select(
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("_site"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("_page"),
        F.array_distinct(F.transform(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), _has_words), _line_key)).alias("_keys"),
    )
    # One row per distinct page of a site; the counts below combine map-side.
    pages = reliable_checkpoint(pages.groupBy("_site", "_page").agg(F.first("_keys").alias("_keys")))
    ends = pages.select("_site", "_keys", F.array_min("_keys").alias("_low"), F.array_max("_keys").alias("_high"))
    shared = ends.select("_site", F.explode(F.array_distinct(F.array("_low", "_high"))).alias("_end")).groupBy("_site", "_end").agg(F.count(F.lit(1)).alias("_n"))
    shared = sized(reliable_checkpoint(shared.where(F.col("_end").isNotNull() & (F.col("_n") >= MIN_REPEATS))))
    # A page belongs to the larger of the two groups that its ends name.
    grouped = ends.join(shared.toDF("_site", "_low", "_n_low"), ["_site", "_low"], "left").join(
        shared.toDF("_site", "_high", "_n_high"), ["_site", "_high"], "left"
    )
    larger = F.coalesce("_n_high", F.lit(0)) > F.coalesce("_n_low", F.lit(0))
    # The page itself is counted under a null line.
    rows = grouped.select(
        "_site",
        F.when(larger, F.col("_high")).otherwise(F.col("_low")).alias("_copies"),
        F.explode(F.concat(F.array(F.lit(None).cast("long")), "_keys")).alias("_line"),
    )
    counts = (
        rows.groupBy("_site", "_line", "_copies")
        .agg(F.count(F.lit(1)).alias("_pages"))
        .groupBy("_site", "_line")
        .agg(F.sum("_pages").alias("_pages"), F.count(F.lit(1)).alias("_groups"))
        .where(F.when(F.col("_line").isNull(), F.col("_pages") >= min_pages).otherwise((F.col("_pages") >= MIN_REPEATS) & (F.col("_groups") > 1)))
    )
    counts = reliable_checkpoint(counts)
    totals = counts.where(F.col("_line").isNull()).select("_site", F.col("_groups").alias("_total"))
    return (
        counts.where(F.col("_line").isNotNull())
        .join(sized(totals), "_site")
        .where(F.col("_groups") >= max_share * F.col("_total"))
        .groupBy("_site")
        .agg(F.collect_list("_line").alias("_lines"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines cut from ``text`` and two more columns:
    ``n_lines`` (lines before) and ``n_dropped`` (lines cut).

    Lines end at a line feed and compare without blanks around them; blank
    lines stay. Every row is returned, in whole but for the cut lines: a null
    text stays null with 0 lines, a text of boilerplate alone becomes empty,
    and rows without a site form one site of their own. Sites with fewer than
    ``min_pages`` pages keep all their lines.
    """
    lines = reliable_checkpoint(boilerplate_lines(docs, site, text, max_share, min_pages))
    tagged = docs.withColumn("_site", F.coalesce(F.col(site).cast("string"), F.lit("")))
    joined = tagged.join(sized(lines, 100_000), "_site", "left")
    split = F.split(text, "\n")
    kept = F.filter(split, lambda line: ~(_has_words(line) & F.array_contains("_lines", _line_key(line))))
    cleaned = joined.withColumn("_kept", F.when(F.col("_lines").isNotNull(), kept))
    same = F.col("_kept").isNull() | (F.size("_kept") == F.size(split))
    columns = [F.when(same, F.col(text)).otherwise(F.array_join("_kept", "\n")).alias(text) if c == text else F.col(c) for c in docs.columns if c not in ("n_lines", "n_dropped")]
    n_lines = F.when(F.col(text).isNull(), 0).otherwise(F.size(split))
    return cleaned.select(
        *columns, n_lines.alias("n_lines"), F.when(same, 0).otherwise(n_lines - F.size("_kept")).alias("n_dropped")
    )
