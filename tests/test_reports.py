import os

import pytest


def _read_report(path):
    versions = [name for name in os.listdir(path) if name.startswith("version=")]
    if versions:
        (latest,) = versions
        path = os.path.join(path, latest)
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    text = ""
    for name in parts:
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            text += fh.read()
    return text.splitlines()


def test_line_numbers_are_dense_across_partitions(spark):
    from pyspark.sql import functions as F

    from linelens.functions.frames import number_lines

    df = spark.range(0, 5000, numPartitions=7).select(F.format_string("%05d", "id").alias("k"))
    numbered = number_lines(df.orderBy(F.desc("k")))
    rows = numbered.collect()
    assert sorted(r["line_no"] for r in rows) == list(range(1, 5001))
    assert all(int(r["k"]) == 5000 - r["line_no"] for r in rows)


def test_report_jobs_return_what_they_wrote(spark, data_root, tmp_path):
    from linelens.plans import jobs

    folder, out = f"{data_root}/sf0.001", str(tmp_path / "hot-cold")
    first = jobs.hot_cold_days_report(spark, folder, out).orderBy("line_no").collect()
    again = jobs.hot_cold_days_report(spark, folder, out).orderBy("line_no").collect()
    assert first == again and len(first) > 0
    assert [r["text"] for r in first] == [r["value"] for r in spark.read.text(out).orderBy("value").collect()]
    assert [r["line_no"] for r in first] == list(range(1, len(first) + 1))


def _stop_hiding(fs):
    def stopping(spark, path):
        if "part-" in path:
            raise KeyboardInterrupt
        return fs(spark, path)

    return stopping


def test_new_reports_never_overwrite_and_replaced_ones_have_no_old_lines(spark, data_root, tmp_path):
    from linelens.plans import jobs

    folder, out = f"{data_root}/sf0.001", str(tmp_path / "max")
    first = jobs.max_temperature_report(spark, folder, out).collect()
    before = sorted(os.listdir(out))
    with pytest.raises(FileExistsError):
        jobs.max_temperature_report(spark, folder, out)
    assert sorted(os.listdir(out)) == before and len(first) == jobs.max_temperature(spark, folder).count()
    root = str(tmp_path / "counts")
    assert len({jobs.refresh_count_reports(spark, folder, root).count() for _ in range(2)}) == 1
    histogram = jobs.refresh_count_reports(spark, folder, root).where("report = 'word_length_histogram'").orderBy("line_no").collect()
    lengths = [int(r["text"].split("\t")[0]) for r in histogram]
    assert lengths == sorted(lengths) and max(lengths) > 9
