"""Approximate and sampled jobs against exact brute-force answers."""

import pytest
from compare import data_dir
from pyspark.sql import functions as F

from linelens.plans import jobs


def _within(est, exact, exact_limit):
    return est == exact if exact <= exact_limit else abs(est - exact) / exact


def _check_relative(pairs, exact_limit=100):
    errors = []
    for est, exact in pairs:
        if exact <= exact_limit:
            assert est == exact, (est, exact)
        else:
            errors.append(abs(est - exact) / exact)
    assert all(e <= 0.15 for e in errors)
    if errors:
        assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_approx_distinct_callees(spark):
    folder = data_dir("sf0.01")
    est = jobs.approx_distinct_callees(spark, folder)
    exact = jobs.calls(spark, folder).groupBy("caller").agg(F.count_distinct("callee").alias("x"))
    pairs = [(r["approx_callees"], r["x"]) for r in est.join(exact, "caller").collect()]
    assert len(pairs) == exact.count() == est.count()
    _check_relative(pairs)


def test_approx_track_unique_listeners(spark):
    folder = data_dir("sf0.01")
    est = jobs.approx_track_unique_listeners(spark, folder)
    exact = jobs.track_unique_listeners(spark, folder)
    pairs = [(r["approx_listeners"], r["unique_listeners"]) for r in est.join(exact, "track_id").collect()]
    assert len(pairs) == exact.count() == est.count()
    _check_relative(pairs)


def test_approx_distinct_words(spark):
    folder = data_dir("sf0.01")
    row = jobs.approx_distinct_words(spark, folder).first()
    exact = jobs.word_count(spark, folder)
    assert abs(row["approx_words"] - exact.count()) <= 0.02 * exact.count()
    assert row["tokens"] == exact.agg(F.sum("occurrences")).first()[0]


@pytest.mark.parametrize(
    "job,key,value,qs",
    [
        ("approx_salary_percentiles", "dept_id", ("salaries", "salary"), {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}),
        ("approx_temperature_quantiles", "year", ("temperatures", "temperature"), {"p10": 0.1, "p50": 0.5, "p90": 0.9}),
    ],
)
def test_approx_quantiles_rank_error(spark, job, key, value, qs):
    folder = data_dir("sf0.01")
    table, col = value
    values = {}
    for r in getattr(jobs, table)(spark, folder).select(key, col).collect():
        values.setdefault(r[key], []).append(r[col])
    for r in getattr(jobs, job)(spark, folder).collect():
        vals = sorted(values[r[key]])
        n = len(vals)
        for name, q in qs.items():
            v = r[name]
            assert v in vals
            lo = sum(x < v for x in vals)
            hi = sum(x <= v for x in vals)
            # Some rank of v (ties share ranks) lies within 0.01 * n of q * n.
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1, (r[key], name, v)


def test_sampled_estimate_intervals_cover(spark):
    folder = data_dir("sf0.1")
    est = jobs.sampled_call_minutes_estimate(spark, folder)
    calls = jobs.calls(spark, folder)
    from linelens.functions.rules import utc_date, whole_minutes

    exact = (
        calls.where((F.col("std_flag") == "1"))
        .groupBy(utc_date(F.col("start_ts")).alias("call_date"))
        .agg(F.sum(whole_minutes(F.col("start_ts"), F.col("end_ts"))).alias("x"))
    )
    rows = est.join(exact, "call_date").collect()
    assert rows
    covered = sum(r["low"] <= r["x"] <= r["high"] for r in rows)
    assert covered >= 0.9 * len(rows)


def test_similar_track_pairs_recall_and_precision(spark):
    folder = data_dir("sf0.01")
    found = {(r["track_a"], r["track_b"]): r["jaccard"] for r in jobs.similar_track_pairs_approx(spark, folder).collect()}
    exact = {
        (r["track_a"], r["track_b"]): r["jaccard"]
        for r in jobs.track_co_listening_pairs(spark, folder).collect()
    }
    assert all(j >= 0.4 for j in found.values())
    strong = [p for p, j in exact.items() if j >= 0.5]
    if strong:
        assert sum(p in found for p in strong) >= 0.9 * len(strong)
    for pair, j in found.items():
        if pair in exact:
            assert abs(exact[pair] - j) < 1e-12


def test_heavy_hitters_meet_support(spark):
    folder = data_dir("sf0.01")
    counts = {r["word"]: r["occurrences"] for r in jobs.word_count(spark, folder).collect()}
    n = sum(counts.values())
    found = {r["word"]: r["est_occurrences"] for r in jobs.approx_heavy_hitter_words(spark, folder).collect()}
    assert {w for w, c in counts.items() if c >= 0.001 * n} <= set(found)
    assert all(counts[w] >= 0.0005 * n and abs(c - counts[w]) <= 0.0005 * n for w, c in found.items())


def test_small_distinct_counts_are_exact(spark):
    from pyspark.sql import functions as F

    from linelens.functions.approximate import approx_distinct

    sizes = spark.range(1, 3000).select(F.when(F.col("id") == 7, None).otherwise(F.col("id")).alias("k"), F.least("id", F.lit(100)).alias("n"))
    df = sizes.select("k", "n", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("i")).select("k", "n", (F.xxhash64("k", "i")).alias("v"))
    big = spark.range(5000).select(F.lit(-1).alias("k"), F.lit(5000).alias("n"), F.col("id").alias("v"))
    unknown = spark.createDataFrame([(-2, 0, None)], "k long, n long, v long")
    df = df.union(df).union(big).union(unknown)
    got = {r["k"]: r["found"] for r in approx_distinct(df, "k", "v", "found").collect()}
    expected = {r["k"]: r["n"] for r in df.select("k", "n").distinct().collect()}
    assert abs(got.pop(-1) - expected.pop(-1)) < 500
    assert got == expected
