"""Typed tables: the same result however the days are loaded."""

import datetime as dt

import pytest
from compare import data_dir
from rows import landing

from linelens.operators import ingest
from linelens.plans import jobs, typed_tables
from linelens.session import stored
from linelens.sources.landing import SALARIES, read_landing

DAY = dt.datetime(2026, 1, 1, 5)


def _at(day, minute=0):
    return DAY + dt.timedelta(days=day, minutes=minute)


# Made-up payroll lines: copies within a day and across days, one with other
# text, feed lines that only look alike, malformed lines.
LINES = [
    (1, "a", 1, _at(0), "ENG 10"),
    (2, "a", 1, _at(0, 1), "ENG 10"),
    (3, "a", 2, _at(0), "bad"),
    (4, None, None, _at(0), "OPS 5"),
    (5, None, None, _at(1), "OPS 5"),
    (6, "a", 2, _at(1), "ENG 20"),
    (7, "a", 1, _at(1), "ENG 11"),
    (8, "b", 1, _at(2), "HR 7"),
    (9, "a", 2, _at(2), "ENG 20"),
]


def _state(spark, root):
    table = typed_tables.TypedTable(spark, root, SALARIES)
    counts = sorted((str(r["load_date"])[-2:], *(r[c] for c in typed_tables.COUNTS)) for r in table.counts().collect())
    return counts, sorted(r["line_id"] for r in table.rows().collect()), sorted(r["line_id"] for r in table.quarantine().collect())


WANT = ([("01", 4, 2, 1, 1), ("02", 3, 2, 1, 0), ("03", 2, 1, 1, 0)], [1, 4, 5, 6, 8], [3])


def test_days_one_by_one_or_at_once_give_the_same_tables(spark, tmp_path):
    lines, one, all_ = landing(spark, LINES), str(tmp_path / "one"), str(tmp_path / "all")
    for day in ("2026-01-01", "2026-01-02", "2026-01-02", "2026-01-03"):
        typed_tables.load_typed_tables({SALARIES: lines}, one, through=day)
    typed_tables.load_typed_tables({SALARIES: lines}, all_)
    assert _state(spark, one) == _state(spark, all_) == WANT
    assert not typed_tables.TypedTable(spark, all_, SALARIES).load(lines)
    assert _state(spark, all_) == WANT


def test_a_stopped_load_resumes_without_losing_or_doubling_rows(spark, tmp_path, monkeypatch):
    lines, root = landing(spark, LINES), str(tmp_path / "t")
    typed_tables.load_typed_tables({SALARIES: lines}, root, through="2026-01-01")
    before = _state(spark, root)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:  # after the rows, before the ledger
        stopped.setattr(ingest, "quarantine", stop)
        with pytest.raises(KeyboardInterrupt):
            typed_tables.load_typed_tables({SALARIES: lines}, root)
    assert _state(spark, root) == before
    typed_tables.load_typed_tables({SALARIES: lines}, root)
    assert _state(spark, root) == WANT


def test_lines_that_land_after_their_day_was_loaded_are_loaded_too(spark, tmp_path):
    root = str(tmp_path / "late")
    typed_tables.load_typed_tables({SALARIES: landing(spark, LINES[:3] + LINES[4:])}, root)
    typed_tables.load_typed_tables({SALARIES: landing(spark, LINES)}, root)
    assert _state(spark, root) == WANT


def test_typed_rows_equal_the_ingest_jobs_on_deduplicated_lines(spark, tmp_path):
    folder, root = data_dir("odd"), str(tmp_path / "odd")
    counts = jobs.load_typed_tables(spark, folder, root)
    totals = {r["source"]: r["sum(lines_loaded)"] for r in counts.groupBy("source").sum("lines_loaded").collect()}
    for source, parse in ingest.PARSERS.items():
        valid = ingest.valid(parse(read_landing(spark, folder, source)))
        first = ingest.dedupe_redelivered(valid.select("line_id", "file_name", "line_no", "landed_at", "line"))
        want = ingest.TYPED_ROWS[source](parse(first))
        rows = typed_tables.TypedTable(spark, root, source).rows()
        assert rows.columns == want.columns and rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
        assert totals[source] == first.count()


def test_a_first_load_stores_its_lines_once_and_only_malformed_texts(spark, tmp_path, monkeypatch):
    texts = []

    def noted(df, name):
        table, path = stored(df, name)
        texts.append(sorted(r["line"] for r in table.collect() if r["line"] is not None))
        return table, path

    monkeypatch.setattr(typed_tables, "stored", noted)
    typed_tables.load_typed_tables({SALARIES: landing(spark, LINES)}, str(tmp_path / "t"))
    assert texts == [["bad"]]


def test_null_and_repeated_rows_are_counted_alike_in_one_load_or_two(spark, tmp_path):
    # Made-up payroll lines: null texts, a file without line numbers, and rows that come twice.
    odd = [
        (1, "a", 1, _at(0), None),
        (2, "a", 1, _at(0), "ENG 1"),
        (2, "a", 1, _at(0), "ENG 1"),
        (3, None, 4, _at(0), "OPS 2"),
        (3, None, 4, _at(0), "OPS 2"),
        (4, "b", None, _at(0), "HR 3"),
        (5, "b", None, _at(0, 1), "HR 4"),
        (6, "a", 1, _at(1), None),
        (7, "a", 1, _at(1), "ENG 5"),
        (8, "b", None, _at(1), ""),
    ]
    lines, one, two = landing(spark, odd), str(tmp_path / "one"), str(tmp_path / "two")
    typed_tables.load_typed_tables({SALARIES: lines}, one)
    typed_tables.load_typed_tables({SALARIES: lines}, two, through="2026-01-01")
    typed_tables.load_typed_tables({SALARIES: lines}, two)
    assert _state(spark, one) == _state(spark, two) == ([("01", 7, 3, 3, 1), ("02", 3, 0, 1, 2)], [2, 3, 4], [1, 6, 8])
    assert {r["line"] for r in typed_tables.TypedTable(spark, two, SALARIES).quarantine().collect()} == {None, ""}


def test_tables_without_lines_load_nothing(spark, tmp_path):
    empty = landing(spark, LINES).limit(0)
    assert typed_tables.load_typed_tables({SALARIES: empty}, str(tmp_path / "none")).count() == 0
