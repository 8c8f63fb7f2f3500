"""Small landing DataFrames built by the tests."""


def landing(spark, rows, with_files=True):
    """A landing DataFrame from (line) values or (line_id, file_name, line_no, landed_at, line) tuples."""
    import datetime as dt

    full = []
    for i, row in enumerate(rows):
        if isinstance(row, tuple):
            full.append(row)
        else:
            full.append((i + 1, "f" if with_files else None, i + 1 if with_files else None, dt.datetime(2026, 1, 1, 0, 0, i % 60), row))
    return spark.createDataFrame(
        full, "line_id bigint, file_name string, line_no int, landed_at timestamp, line string"
    )
