"""Joins against key tables whose size decides how they travel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a few dozen bytes that every executor can hold without strain.
MAX_BROADCAST_ROWS = 1_000_000


def sized(table: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``table`` marked for broadcast if it has at most ``max_rows`` rows.

    A larger table is returned as it is, so a join with it shuffles. The
    caller passes a stored or checkpointed table of narrow rows: counting it
    must be cheap.
    """
    return F.broadcast(table) if table.count() <= max_rows else table
