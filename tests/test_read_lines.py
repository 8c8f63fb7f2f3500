from linelens.sources.landing import read_lines


def test_line_endings_bom_blank_lines_and_numbering(spark, tmp_path):
    folder = tmp_path / "texts"
    folder.mkdir()
    (folder / "a.txt").write_bytes("﻿one\r\ntwo\rthree\n\nfive\n".encode("utf-8"))
    (folder / "b.txt").write_bytes("solo".encode("utf-8"))
    rows = read_lines(spark, str(folder)).collect()
    got = sorted((r["file_name"].rsplit("/", 1)[-1], r["line_no"], r["line"]) for r in rows)
    assert got == [
        ("a.txt", 1, "one"), ("a.txt", 2, "two"), ("a.txt", 3, "three"), ("a.txt", 4, ""), ("a.txt", 5, "five"),
        ("b.txt", 1, "solo"),
    ]


def test_numbering_survives_split_files(spark, tmp_path):
    folder = tmp_path / "big"
    folder.mkdir()
    lines = [f"line {i} " + "x" * (i % 50) for i in range(20000)]
    (folder / "big.txt").write_text("\n".join(lines) + "\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_lines(spark, str(folder))
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r["line"] == lines[r["line_no"] - 1] for r in rows)


def test_partition_folders_name_the_files(spark, tmp_path):
    folder = tmp_path / "named"
    (folder / "file_name=docs%2Fone").mkdir(parents=True)
    (folder / "file_name=docs%2Fone" / "part-0.txt").write_text("a\nb\n", encoding="utf-8")
    rows = read_lines(spark, str(folder), name_column="file_name").collect()
    assert sorted(tuple(r) for r in rows) == [("docs/one", 1, "a"), ("docs/one", 2, "b")]
