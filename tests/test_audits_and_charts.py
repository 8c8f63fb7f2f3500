"""Delivery audit, report changes, spelling and number codes on small inputs with known answers."""

import datetime as dt
from collections import Counter

from compare import data_dir, spark_rows
from rows import landing

from linelens.operators import deliveries, text, weather
from linelens.plans import changes, jobs
from pyspark.sql import functions as F


def _one_edit_apart(a, b):
    """Whether an insertion, removal, replacement or swap of neighbours turns a into b."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))
    places = [k for k in range(len(a)) if a[k] != b[k]]
    return len(places) == 1 or (len(places) == 2 and places[1] == places[0] + 1 and a[places[0]] == b[places[1]] and a[places[1]] == b[places[0]])


def test_spelling_suggestions_equal_brute_force(spark):
    # Made-up words, most of them misspelt.
    words = {"house": 200, "hosue": 3, "hous": 2, "houses": 20, "hoouse": 1, "mouse": 21, "louse": 2, "Straße": 30, "strasse": 3,
             "straẞe": 1, "stra𝒳e": 1, "zebra": 10, "zebar": 1, "zerba": 2, "aabb": 40, "abab": 4, "aab": 1, "aabbb": 1, "bbaa": 1, "it's": 1, "cafés": 10, "cafes": 1}
    lines = landing(spark, [" ".join(f"«{w}»," for _ in range(n)) for w, n in words.items()])
    counts = Counter()
    for w, n in words.items():
        counts[w.lower()] += n
    kept = {w: n for w, n in counts.items() if len(w) >= 4 and all(c.isalpha() for c in w)}
    want = set()
    for w, n in kept.items():
        near = [(-m, v.encode(), v) for v, m in kept.items() if _one_edit_apart(w, v) and m >= 10 * n]
        if near:
            want.add((w, n, min(near)[2], -min(near)[0]))
    got = {tuple(r) for r in text.spelling_suggestions(lines).collect()}
    assert got == want and len(got) == 10


def test_lost_lines_are_listed_across_blocks(spark):
    at = dt.datetime(2026, 1, 1)
    rows = [(k, "f", n, at, "x") for k, n in enumerate([2, 3, 3, 9, 25, 26, 40])] + [(90, "g", 1, at, None), (91, "g", 1, at, ""), (92, None, None, at, "x")]
    lines = landing(spark, rows).withColumn("source", F.lit("s"))
    ranges = deliveries.missing_line_ranges(lines, block_lines=10)
    assert spark_rows(ranges) == [("s", "f", 1, 1), ("s", "f", 4, 8), ("s", "f", 10, 24), ("s", "f", 27, 39)]
    audit = {r["file_name"]: tuple(r)[2:7] for r in deliveries.file_delivery_audit(lines).collect()}
    assert audit == {"f": (7, 40, 34, 1, 0), "g": (2, 1, 0, 1, 1)}


def test_changes_turn_the_old_reports_into_the_new(spark):
    folder = data_dir("odd")
    found = jobs.report_changes(spark, folder).collect()
    assert found and all(r["old_value"] != r["new_value"] for r in found)
    tables = jobs.landing_tables(spark, folder) | {"text_lines": jobs.text_lines(spark, folder)}
    for job in ("word_count", "average_salary", "track_skips", "hot_cold_days"):
        table, result, keys = changes.REPORTS[job]
        last = max(r[0] for r in tables[table].select(F.to_date("landed_at")).distinct().collect())
        old, new = (
            {(r["report_key"], r["measure"]): r["v"] for r in changes._figures(result(lines), keys, "v").collect()}
            for lines in (tables[table].where(F.to_date("landed_at") < F.lit(last)), tables[table])
        )
        for r in found:
            if r["job"] == job:
                assert old.get((r["report_key"], r["measure"])) == r["old_value"]
                old[r["report_key"], r["measure"]] = r["new_value"]
        assert {k: round(v, 5) for k, v in old.items() if v is not None} == {k: round(v, 5) for k, v in new.items()}


def test_changes_of_odd_lines_equal_two_separate_results(spark):
    first, last = dt.datetime(2026, 1, 1, 5), dt.datetime(2026, 1, 2, 5)
    call = "{}|Z|2026-01-01 09:00:00|2026-01-01 {}:00|1"
    # Made-up lines: (landed first, landed last) per table, with null, empty and repeated ones.
    texts = {
        "text_lines": (["a b a", None, ""], ["a c", "a c", None]),
        "salary_lines": (["ENG 10", "ENG 10", " 5", None], ["ENG 40", "OPS 1", "bad"]),
        "temperature_lines": (["1990,-3", "1991,4"], ["1990,-1", "1991,2", ","]),
        "weather_lines": ([], []),
        "citation_lines": (["1 2 1 2", "3 4"], ["1 5", "", "7"]),
        # One caller reaches an hour on the last day, one falls below it, one stays below.
        "call_log_lines": ([call.format("up", "09:50"), call.format("down", "10:10"), call.format("low", "09:01")],
                           [call.format("up", "09:10"), call.format("down", "08:40"), call.format("low", "09:01"), None]),
        "play_log_lines": (["1,a,1,1,1", "1,a,1,1,1", "2, ,0,0,0"], ["1,a,0,1,0", "3,b,x,1,1", "4,b", "5,a,2", None]),
    }
    tables = {
        name: landing(spark, [(k, None, None, at, line) for k, (at, line) in enumerate([(first, x) for x in old] + [(last, x) for x in new])] or [(0, None, None, last, None)])
        for name, (old, new) in texts.items()
    }
    want = set()
    for job, (table, result, keys) in changes.REPORTS.items():
        old, new = (
            {(r["report_key"], r["measure"]): r["v"] for r in changes._figures(result(lines), keys, "v").collect()}
            for lines in (tables[table].where(F.col("landed_at") < last), tables[table])
        )
        want |= {(job, *k, old.get(k), new.get(k)) for k in old | new if old.get(k) != new.get(k)}
    assert {tuple(r) for r in changes.report_changes(tables).collect()} == want
    assert {r[1:] for r in want if r[0] == "std_subscribers"} == {("up", "total_minutes", None, 60.0), ("down", "total_minutes", 70.0, None)}


def test_changes_read_a_table_once_per_report_of_sums_or_maxima(spark):
    plan = jobs.report_changes(spark, data_dir("odd"))._jdf.queryExecution().optimizedPlan().toString()
    # Two reports take a second pass, and each one asks for its table's last day.
    assert plan.count("Relation [") == 2 * len(changes.REPORTS) + 2


def test_number_codes_last_and_tell_nothing(spark, tmp_path):
    folder = data_dir("odd")
    calls = {r["line_id"]: r for r in jobs.calls(spark, folder).collect()}
    runs = [jobs.shareable_call_records(spark, folder, str(tmp_path / name)).collect() for name in ("a", "a", "b")]
    assert sorted(runs[0]) == sorted(runs[1]) and len(runs[0]) == len(calls)
    codes, others = {}, {}
    for kept, run in ((codes, runs[0]), (others, runs[2])):
        for r in run:
            for end in ("caller", "callee"):
                assert kept.setdefault(calls[r["line_id"]][end], r[f"{end}_code"]) == r[f"{end}_code"]
    assert len(set(codes.values())) == len(codes) and not set(codes.values()) & set(others.values())
    assert all(code.isalpha() for code in codes.values())


def test_a_moved_station_breaks_on_the_day_it_moved(spark):
    start = dt.date(2020, 1, 1)
    days = [start + dt.timedelta(k) for k in range(1500)]
    # Made up: a yearly course with small steps, 3 degrees warmer from day 800 on; the other station never varies.
    rows = [("s", f"{d:%Y%m%d}", 10.0 + d.month + (k % 3) / 10 + 3 * (k >= 800)) for k, d in enumerate(days)]
    rows += [("flat", f"{d:%Y%m%d}", 5.0) for d in days] + [("short", f"{d:%Y%m%d}", float(k)) for k, d in enumerate(days[:729])]
    found = weather.station_break_points(spark.createDataFrame(rows, "station_id string, obs_date string, t_max double")).collect()
    assert [(r["station_id"], r["days"], r["break_date"]) for r in found] == [("s", 1500, days[800])]
    assert 2 < found[0]["shift"] < 3.1
