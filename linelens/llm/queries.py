"""Corpus jobs over a folder of tables, as functions of (session, folder).

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality, toxic), ``pages`` (page_id, url, html), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding). Each job runs one
operator of this package over its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.landing import read_landing as read_table
from . import boilerplate, bpe, decontaminate, passages, quality, secret_scan, shingle_join, token_counts, toxicity, vector_links, whitening, word_runs


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` or, by default, in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vector_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to another: vec_id, n_links,
    component_id, kept."""
    return vector_links.similar_vectors(read_table(spark, folder, "embeddings"), similarity=0.95)


def boilerplate_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on a tenth of
    its pages or more: doc_id, text, n_lines, n_dropped."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "source")
    return boilerplate.drop_boilerplate(docs).drop("source")


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts by pattern kind, a digest of the
    pattern-based spans, and all spans as kind:start:end."""
    found = secret_scan.find_secrets(read_table(spark, folder, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s.kind.isin(*secret_scan.BASE_KINDS))
    return found.select(
        "doc_id", *map(count, secret_scan.BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share 90 % of their three-word shingles: doc_id,
    n_shingles, component_id, n_links."""
    found = shingle_join.similar_documents(read_table(spark, folder, "documents"), words=3, percent=90)
    return found.select("doc_id", "n_shingles", "component_id", "n_links")


def contaminated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items: doc_id, item_id, score, overlap."""
    items = decontaminate.with_answers(read_table(spark, folder, "benchmark"))
    return decontaminate.contaminated_documents(read_table(spark, folder, "documents"), items)


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has too: doc_id,
    first_id, spans."""
    return passages.repeated_passages(read_table(spark, folder, "documents"))


def token_count_report(spark: SparkSession, folder: str, context: int = 1024) -> DataFrame:
    """Bytes and tokens per document, and whether it exceeds a context length."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and class per document, and whether the document was
    held out when the model was fitted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    scored = quality.score_quality(docs, model)
    return scored.select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def token_id_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    coded = bpe.round_trip(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and class per document, and whether the document was
    held out when the model was fitted."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The four main whitened coordinates of every embedding, one row each:
    vec_id, component, n, deviation, whitened, explained, identity_error."""
    white = whitening.whiten(read_table(spark, folder, "embeddings"))
    return white.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "one")
    ).select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        "n",
        F.col("deviation").try_cast("long").alias("deviation"),
        "one.whitened",
        "one.explained",
        "identity_error",
    )


def repetition_report(docs: DataFrame) -> DataFrame:
    """Runs of repeated phrases per document: doc_id, their number, the run
    with most repeats (start, length, period and 1000 * length / period), and
    digests of the list of runs and of the text without the repeats."""
    found = word_runs.find_runs(docs.select("doc_id", "text"))
    # Fractions are compared by cross-multiplication, so ties are exact; the
    # first of equals wins, as runs come by start and period.
    best = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda best, run: F.when(run.length * best.period > best.length * run.period, run).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("_best", best).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "_best.start",
        "_best.length",
        "_best.period",
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
