import datetime as dt

from rows import landing
from pyspark.sql import functions as F

from linelens.operators import ingest


def test_salaries_split_on_single_space(spark):
    lines = ["eng 10", "eng 20 ignored", "eng 60", "ops 16777217", "eng", "eng x", "eng NaN", "eng  20", "", "eng\t5", " 7", None]
    parsed = ingest.parse_salaries(landing(spark, lines)).orderBy("line_id").collect()
    ok = [(r["dept_id"], r["salary"]) for r in parsed if r["reason"] is None]
    assert ok == [("eng", 10.0), ("eng", 20.0), ("eng", 60.0), ("ops", 16777217.0), ("", 7.0)]


def test_temperatures_collapse_commas(spark):
    lines = ["1990, 12.5", " 1990 ,,31", "1991,-8", "1991,-3.5,ignored", "1990", "1990,warm", "1990,Infinity", "", "1990;5", "'84,3\t"]
    rows = ingest.ingest_temperatures(landing(spark, lines)).orderBy("line_id").collect()
    assert [(r["year"], r["temperature"]) for r in rows] == [
        ("1990", 12.5), ("1990", 31.0), ("1991", -8.0), ("1991", -3.5), ("'84", 3.0)
    ]


def _weather_line(station, date, t_max, t_min):
    return f"{station:5d} {date:8s}{'':24s}{t_max:7.1f} {t_min:7.1f}"


def test_weather_fixed_width_and_missing_marker(spark):
    lines = [
        _weather_line(10001, "20200101", 41.3, 5.0),
        _weather_line(10001, "20200104", -9999.0, -9999.0),
        "10001 20200101" + " " * 24 + "   n/a     5.0",
        "short line",
        _weather_line(10001, "20200105", 40.0, 10.0) + "   extra fields",
    ]
    rows = ingest.ingest_weather(landing(spark, lines)).orderBy("line_id").collect()
    assert [(r["station_id"], r["obs_date"], r["t_max"], r["t_min"]) for r in rows] == [
        ("10001", "20200101", 41.3, 5.0),
        ("10001", "20200104", None, None),
        ("10001", "20200105", 40.0, 10.0),
    ]


def test_patent_pairs_any_number_per_line(spark):
    lines = ["p1 a p1 b  p2 c", "", "p1 a", "p1 a p2", "x\ty z,w"]
    pairs = ingest.ingest_patent_pairs(landing(spark, lines)).orderBy("line_id", "pair_no").collect()
    assert [(r["line_id"], r["pair_no"], r["patent_id"], r["related_id"]) for r in pairs] == [
        (1, 1, "p1", "a"), (1, 2, "p1", "b"), (1, 3, "p2", "c"), (3, 1, "p1", "a"), (5, 1, "x\ty", "z,w")
    ]
    bad = ingest.quarantine(ingest.parse_citations(landing(spark, lines)), "citation_lines").collect()
    assert [r["line_id"] for r in bad] == [4]


def test_calls_flagged_rows_need_times(spark):
    lines = [
        "A|Z|2020-01-01 10:00:00|2020-01-01 10:40:00|1",
        "D|Z|bad|bad|0",
        "D|Z|bad|bad|1",
        "A|Z|2020-02-30 10:00:00|2020-02-30 10:40:00|1",
        "A|Z|x|y",
        "A|Z|x|y|",
        "A|Z|x|y||z",
        "A|Z|2020-01-01 10:00:00|2020-01-01 10:40:00| 1",
        "A | Z|2020-01-01 10:00:00|2020-01-01 10:40:00|1|extra",
    ]
    rows = ingest.ingest_calls(landing(spark, lines)).orderBy("line_id").collect()
    assert [r["line_id"] for r in rows] == [1, 2, 7, 8, 9]
    assert rows[1]["start_ts"] is None and rows[1]["std_flag"] == "0"
    assert rows[2]["std_flag"] == ""
    assert rows[4]["caller"] == "A " and rows[4]["callee"] == " Z"
    assert rows[0]["start_ts"] == dt.datetime(2020, 1, 1, 10, 0)


def test_plays_tolerate_padding_bom_and_collapsed_fields(spark):
    lines = ["﻿1,7,1,1,1\r", "01,7,0,0,1", "2, 7 ,2,1,0", "3,007,0,0,0", "3,,007,0,0,0", "x,7,1", "+4,8,0,1", "5;8;0;0;0"]
    all_fields = ingest.ingest_plays(landing(spark, lines)).orderBy("line_id").collect()
    assert [(r["user_id"], r["track_id"]) for r in all_fields] == [(1, "7"), (1, "7"), (2, "7"), (3, "007"), (3, "007")]
    shares_only = ingest.ingest_plays(landing(spark, lines), ("track_id", "shared")).collect()
    assert len(shares_only) == 7


def test_quarantine_and_summary_partition_every_line(spark):
    tables = {
        "salary_lines": landing(spark, ["a 1", "b x", None]),
        "play_log_lines": landing(spark, ["1,2,3,4,5", "1,2"], with_files=False),
    }
    summary = {r["source"]: r for r in ingest.ingest_summary(tables).collect()}
    assert summary["salary_lines"]["valid_lines"] == 1 and summary["salary_lines"]["malformed_lines"] == 2
    assert summary["salary_lines"]["null_lines"] == 1
    assert summary["play_log_lines"]["malformed_lines"] == 1
    bad = ingest.quarantine_all(tables).collect()
    assert sorted((r["source"], r["line_id"]) for r in bad) == [("play_log_lines", 2), ("salary_lines", 2), ("salary_lines", 3)]
    assert all(r["reason"] for r in bad)


def test_strict_mode_quotes_a_line(spark):
    import pytest

    tables = {"salary_lines": landing(spark, ["a 1", "b x"])}
    with pytest.raises(ingest.MalformedLineError, match="b x"):
        ingest.require_clean(ingest.ingest_summary(tables), ingest.quarantine_all(tables))


def test_dedupe_keeps_first_landing_and_all_feed_rows(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        (1, "f", 1, t0 + dt.timedelta(hours=2), "a"),
        (2, "f", 1, t0, "a"),
        (3, "f", 1, t0, "a"),
        (4, None, None, t0, "x"),
        (5, None, None, t0, "x"),
        (6, "f", 2, t0, None),
    ]
    df = landing(spark, rows)
    once = ingest.dedupe_redelivered(df)
    assert sorted(r["line_id"] for r in once.collect()) == [2, 4, 5, 6]
    twice = ingest.dedupe_redelivered(once)
    assert sorted(r["line_id"] for r in twice.collect()) == [2, 4, 5, 6]
    assert once.where(F.col("line_id") == 6).first()["line"] is None
