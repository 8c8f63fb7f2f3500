"""Jobs over free text lines: token frequencies, lengths, documents and terms.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed; case, punctuation and every other character are kept. A document is a
``file_name``. All jobs take a DataFrame of lines (``line``, and
``file_name``/``line_no`` where documents matter) and count every row,
repeated lines and redelivered copies included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.frames import attach_totals, ranked
from ..functions.lookups import sized
from ..functions.rules import utf16_length, word_tokens
from ..session import reliable_checkpoint, stored


def tokens(lines: DataFrame, *keep: str) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(word_tokens(F.col("line"))).alias("word"))


def word_count(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct token: (word, occurrences), for each value
    of the columns ``by``."""
    return tokens(lines, *by).groupBy(*by, "word").agg(F.count(F.lit(1)).alias("occurrences"))


def word_length_histogram(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Token occurrences per token length in UTF-16 units: (word_length,
    occurrences), for each value of the columns ``by``.

    The length is computed per occurrence and grouped directly, so the
    shuffle carries one partial count per length and task, not the words.
    """
    return (
        tokens(lines, *by)
        .groupBy(*by, utf16_length(F.col("word")).alias("word_length"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def top_words(lines: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` most frequent tokens: (rank, word, occurrences).

    Ties go to the smaller word in UTF-8 byte order (Spark's binary string
    order). ``orderBy(...).limit`` plans as a top-k that keeps ``limit`` rows
    per task, never a global sort.
    """
    return ranked(word_count(lines), limit, F.desc("occurrences"), F.asc("word"))


# Unicode general category P (punctuation), removed from both token ends.
_EDGE_PUNCTUATION = "^\\p{P}+|\\p{P}+\\z"


def word_count_folded(lines: DataFrame) -> DataFrame:
    """Word frequencies with case folded and surrounding punctuation removed.

    Each token is lower-cased (Unicode default case mapping, no
    normalization), then punctuation (category P) is stripped from both
    ends; tokens that become empty are dropped.
    """
    folded = F.regexp_replace(F.lower(F.col("word")), _EDGE_PUNCTUATION, "")
    return (
        tokens(lines)
        .select(folded.alias("word"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def _spelling_neighbours(word: Column) -> Column:
    """Groups in which a word meets all words one edit away, as structs of
    (bucket, offers, asks): it offers itself to those who ask there.

    Words that differ in one letter or in the order of two neighbours share a
    bucket with a mark at that place. A word and those with one letter more
    share the shorter one, in a bucket for each direction.
    """
    size = F.length(word)

    def part(start, length):
        return F.substr(word, start, length)

    def entries(last, bucket, offers, asks):
        return F.transform(
            F.sequence(F.lit(1), last), lambda k: F.struct(bucket(k).alias("bucket"), F.lit(offers).alias("offers"), F.lit(asks).alias("asks"))
        )

    def without(mark):
        return lambda k: F.concat(F.lit(mark), part(F.lit(1), k - 1), part(k + 1, size))

    def replaced(k):
        return F.concat(part(F.lit(1), k - 1), F.lit("?"), part(k + 1, size))

    def swapped(k):
        one, two = part(k, F.lit(1)), part(k + 1, F.lit(1))
        return F.concat(part(F.lit(1), k - 1), F.lit("~"), F.least(one, two), F.greatest(one, two), part(k + 2, size))

    return F.concat(
        entries(size, replaced, True, True),
        entries(size - 1, swapped, True, True),
        entries(size, without("-"), False, True),
        entries(F.lit(1), lambda k: F.concat(F.lit("-"), word), True, False),
        entries(size, without("+"), True, False),
        entries(F.lit(1), lambda k: F.concat(F.lit("+"), word), False, True),
    )


def spelling_suggestions(lines: DataFrame, times: int = 10) -> DataFrame:
    """Likely misspellings with the word that was probably meant: (word,
    occurrences, suggestion, suggestion_occurrences).

    A word of four letters or more is listed if another one occurs at least
    ``times`` as often and differs by one letter too many, missing or wrong, or
    by two neighbours swapped. The most frequent such word is suggested.
    """
    words = reliable_checkpoint(word_count_folded(lines).where(F.col("word").rlike("^[\\p{L}\\p{M}]{4,}\\z")))
    met = words.select("word", "occurrences", F.inline(_spelling_neighbours(F.col("word"))))
    # Each bucket keeps its most frequent word, so no pairs are formed.
    best = met.where("offers").groupBy("bucket").agg(F.min(F.struct((-F.col("occurrences")).alias("rank"), F.col("word").alias("suggestion"))).alias("best"))
    asked = met.where("asks").join(best, "bucket").where(-F.col("best.rank") >= times * F.col("occurrences"))
    return (
        asked.groupBy("word", "occurrences")
        .agg(F.min("best").alias("best"))
        .select("word", "occurrences", "best.suggestion", (-F.col("best.rank")).alias("suggestion_occurrences"))
    )


def bigram_count(lines: DataFrame, min_occurrences: int = 3) -> DataFrame:
    """Adjacent token pairs within a line: (first, second, occurrences),
    keeping pairs seen at least ``min_occurrences`` times."""
    return _pair_counts(lines).where(F.col("occurrences") >= min_occurrences)


def _pair_counts(lines: DataFrame) -> DataFrame:
    toks = word_tokens(F.col("line"))
    return (
        lines.where(F.size(toks) > 1)
        .select(
            F.inline(
                F.arrays_zip(
                    F.slice(toks, 1, F.size(toks) - 1).alias("first"),
                    F.slice(toks, 2, F.size(toks) - 1).alias("second"),
                )
            )
        )
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def word_collocations(lines: DataFrame, min_occurrences: int = 3, min_score: float = 10.83) -> DataFrame:
    """Adjacent tokens that stand together far more often than chance would
    have it: (first, second, occurrences, score).

    The score is the log-likelihood ratio of the two-by-two table of pairs
    with and without each token in its place; 10.83 is the 0.1 % level of
    significance. Rare pairs aren't reported but count towards how often their
    tokens occur. The text is read once; all totals come from its pair counts.
    """
    pairs, _ = stored(_pair_counts(lines), "token-pairs")
    frequent = pairs.where(F.col("occurrences") >= min_occurrences)

    def totals(place: str, name: str) -> DataFrame:
        kept = frequent.select(place).distinct()
        return pairs.groupBy(place).agg(F.sum("occurrences").alias(name)).join(kept, place, "left_semi")

    # Tokens of frequent pairs alone are looked up, so a size check decides
    # whether the totals are broadcast.
    firsts, seconds = (stored(totals(*t), "token-totals")[0] for t in (("first", "_a"), ("second", "_b")))
    counted = attach_totals(
        frequent.join(sized(firsts), "first").join(sized(seconds), "second"), pairs.agg(F.coalesce(F.sum("occurrences"), F.lit(0)).alias("_n"))
    )
    k, a, b, n = (F.col(c).cast("double") for c in ("occurrences", "_a", "_b", "_n"))

    def part(cell, row, column):
        return F.when(cell > 0, cell * F.ln(cell * n / (row * column))).otherwise(0.0)

    score = 2 * (part(k, a, b) + part(a - k, a, n - b) + part(b - k, n - a, b) + part(n - a - b + k, n - a, n - b))
    return counted.where(k * n > a * b).select("first", "second", "occurrences", score.alias("score")).where(F.col("score") >= min_score)


def inverted_index(lines: DataFrame) -> DataFrame:
    """For every (word, file_name) where the word occurs: occurrences and the
    first line number it occurs on."""
    return (
        tokens(lines, "file_name", "line_no")
        .groupBy("word", "file_name")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").cast("int").alias("first_line"))
    )


def document_frequency(lines: DataFrame) -> DataFrame:
    """Per word: documents containing it and total occurrences.

    Counts per (word, file) first, which also dedupes files for the document
    count, so a hot word is spread over its files rather than one task.
    """
    per_doc = tokens(lines, "file_name").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return per_doc.groupBy("word").agg(
        F.count("file_name").alias("documents"), F.sum("n").alias("occurrences")
    )


def tfidf_top_terms(lines: DataFrame, per_document: int = 10) -> DataFrame:
    """The ``per_document`` highest tf-idf tokens of each document.

    tf = occurrences in the file / tokens of the file; idf = ln(N / documents
    with the word), N = documents with at least one token. Ranked by score
    descending, ties by word ascending.
    """
    # All counts below derive from this one, so the texts are read once.
    per_doc = reliable_checkpoint(
        tokens(lines, "file_name").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))
    )
    doc_totals = per_doc.groupBy("file_name").agg(F.sum("n").alias("doc_tokens"))
    doc_freq = per_doc.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    n_docs = doc_totals.agg(F.count(F.lit(1)).alias("n_docs"))
    scored = attach_totals(per_doc.join(doc_totals, "file_name").join(doc_freq, "word"), n_docs).select(
        "file_name",
        "word",
        ((F.col("n") / F.col("doc_tokens")) * F.log(F.col("n_docs") / F.col("df"))).alias("score"),
    )
    ranked = scored.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("file_name").orderBy(F.desc("score"), F.asc("word"))).cast("int"),
    )
    return ranked.where(F.col("rank") <= per_document).select("file_name", "rank", "word", "score")


def approx_distinct_words(lines: DataFrame, relative_error: float = 0.005) -> DataFrame:
    """Estimated vocabulary size (HyperLogLog++) and the exact token total."""
    toks = tokens(lines)
    return toks.agg(
        F.approx_count_distinct("word", relative_error).cast("long").alias("approx_words"),
        F.count(F.lit(1)).alias("tokens"),
    )


def longest_tokens(lines: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` longest distinct tokens by UTF-16 length:
    (rank, word, word_length, occurrences); ties by word ascending."""
    counts = word_count(lines).withColumn("word_length", utf16_length(F.col("word")))
    return ranked(counts, limit, F.desc("word_length"), F.asc("word")).select(
        "rank", "word", "word_length", "occurrences"
    )


def document_stats(lines: DataFrame) -> DataFrame:
    """Per file: lines, blank lines, tokens, distinct tokens and characters.

    Line-level counts are aggregated straight from the lines; distinct tokens
    come from a (file, word) dedupe so no document's vocabulary is gathered
    into one set.
    """
    toks = word_tokens(F.col("line"))
    n_tokens = F.when(F.col("line").isNull(), F.lit(0)).otherwise(F.size(toks))
    per_line = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_tokens == 0).alias("blank_lines"),
        F.sum(n_tokens).cast("long").alias("tokens"),
        F.sum(F.coalesce(F.length("line"), F.lit(0))).cast("long").alias("chars"),
    )
    distinct = (
        tokens(lines, "file_name")
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("distinct_tokens"))
    )
    return per_line.join(distinct, "file_name", "left").select(
        "file_name",
        "lines",
        "blank_lines",
        "tokens",
        F.coalesce("distinct_tokens", F.lit(0)).cast("long").alias("distinct_tokens"),
        "chars",
    )


def repeated_lines_across_documents(lines: DataFrame, min_documents: int = 3) -> DataFrame:
    """Non-blank line texts found in at least ``min_documents`` files:
    (line, documents, copies)."""
    per_doc = (
        lines.where(F.size(word_tokens(F.col("line"))) > 0)
        .groupBy("line", "file_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_doc.groupBy("line")
        .agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("copies"))
        .where(F.col("documents") >= min_documents)
    )


def _misra_gries_summaries(counters: int):
    """Per-task Misra-Gries summary of the ``word`` column.

    Each Arrow batch is counted with pandas, merged into the running summary,
    and pruned back to ``counters`` entries by subtracting the
    (counters + 1)-th largest count (the mergeable form of the algorithm), so
    a task holds at most ``counters`` words plus one batch's vocabulary and
    every count it reports is low by at most n / (counters + 1). A final row
    with a null word carries the task's token total.
    """
    import pandas as pd

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for batch in batches:
            total += len(batch)
            summary = summary.add(batch["word"].value_counts(), fill_value=0)
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        words = pd.DataFrame({"word": summary.index.astype(object), "cnt": summary.values.astype("int64")})
        words = pd.concat([words, pd.DataFrame({"word": [None], "cnt": [total]})], ignore_index=True)
        yield words

    return summarise


def heavy_hitter_words(lines: DataFrame, support: float = 0.001, counters: int = 5000) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, in one
    bounded-memory pass: (word, est_occurrences).

    Every task keeps a Misra-Gries summary of at most ``counters`` words;
    summaries are merged by summing per word, which undercounts any word by
    at most N / (counters + 1) for N tokens in total. Words whose merged
    count reaches (support - 1 / (counters + 1)) * N are reported, so every
    word at or above ``support`` is found and none below
    support - 1 / (counters + 1) is. Only the summaries are shuffled.
    """
    slack = 1.0 / (counters + 1)
    summaries = reliable_checkpoint(tokens(lines).mapInPandas(_misra_gries_summaries(counters), "word string, cnt long"))
    total = summaries.where(F.col("word").isNull()).agg(F.sum("cnt").alias("n"))
    merged = summaries.where(F.col("word").isNotNull()).groupBy("word").agg(F.sum("cnt").alias("est_occurrences"))
    return attach_totals(merged, total).where(
        F.col("est_occurrences") >= F.col("n") * F.lit(support - slack)
    ).select("word", "est_occurrences")
