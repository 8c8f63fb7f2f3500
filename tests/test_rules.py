from pyspark.sql import functions as F

from linelens.functions import rules


def _one(spark, expr, value, schema="x string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("x")).alias("y")).first()["y"]


def test_word_tokens_keep_unusual_separators(spark):
    text = "  red fox\tred\x0bx y　z \x0cq\r"
    assert _one(spark, rules.word_tokens, text) == ["red", "fox", "red\x0bx y　z", "q"]
    assert _one(spark, rules.word_tokens, "") == []
    assert _one(spark, rules.word_tokens, None) is None


def test_utf16_length_counts_supplementary_as_two(spark):
    assert _one(spark, rules.utf16_length, "a😀") == 3
    assert _one(spark, rules.utf16_length, "Ærø") == 3
    assert _one(spark, rules.utf16_length, "�") == 1


def test_decimal_grammar(spark):
    good = {"61234.50": 61234.5, "61234": 61234.0, "6.1234e+04": 61234.0, "-5": -5.0, ".5": 0.5, "12.": 12.0, "+3E2": 300.0}
    for text, value in good.items():
        assert _one(spark, rules.parse_decimal, text) == value, text
    for text in ["NaN", "Infinity", "$5", "52,340.00", "", "n/a", "1e", "--1", " 5"]:
        assert _one(spark, rules.parse_decimal, text) is None, text


def test_int32_accepts_sign_and_zeros_rejects_overflow(spark):
    assert _one(spark, rules.parse_int32, "+7") == 7
    assert _one(spark, rules.parse_int32, "007") == 7
    assert _one(spark, rules.parse_int32, "-2147483648") == -2147483648
    for text in ["2147483648", "1.0", "x", "", "1 "]:
        assert _one(spark, rules.parse_int32, text) is None, text


def test_record_time_is_strict_and_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = spark.createDataFrame([("2026-01-01 10:00:00",)], "x string").select(
            F.unix_seconds(rules.parse_record_time(F.col("x"))).alias("s")
        ).first()["s"]
        assert ts == 1767261600
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for text in ["2026-02-30 10:00:00", "bad", "2026-01-01T10:00:00", "2026-1-01 10:00:00", "2026-01-01 24:00:00", "2026-01-01 10:00:60", " 2026-01-01 10:00:00"]:
        assert _one(spark, rules.parse_record_time, text) is None, text


def test_whole_minutes_truncates_toward_zero(spark):
    df = spark.createDataFrame([(0, 90), (0, -90), (0, 59), (0, 3660)], "a long, b long").select(
        rules.whole_minutes(F.timestamp_seconds("a"), F.timestamp_seconds("b")).alias("m")
    )
    assert [r["m"] for r in df.collect()] == [1, -1, 0, 61]
