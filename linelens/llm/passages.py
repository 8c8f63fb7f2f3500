"""Passages that several documents share, from compact windows of min-hashes.

Under one hash function, every stretch of a text has a smallest word shingle.
All stretches with the same smallest shingle form a compact window: a node of
the Cartesian tree over the hashed shingles. Only windows that hold a stretch
of the wanted length are kept, about two per length of text. Documents whose
windows agree under enough hash functions are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.lookups import sized
from ..session import reliable_checkpoint
from .words import hashed_words, mixed, shingles, slices

# Hash functions, and how many of them must agree before texts are compared.
HASHES = 6
AGREEING = 2


def compact_windows(values: np.ndarray, first: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cartesian-tree nodes that span at least ``length`` values of one text:
    (text, position of the smallest value, first and last position spanned).

    ``values`` holds the hashed shingles of several texts; those of text i are
    ``values[first[i]:first[i + 1]]``. Positions count from the text's start.
    """
    n = len(values)
    none = (np.zeros(0, dtype=np.int64),) * 4
    if n < length:
        return none
    # Smallest value of every stretch of exactly ``length`` values, from the
    # running minima of aligned blocks.
    padded = np.full(-(-n // length) * length, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, length)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    starts = np.arange(n - length + 1)
    smallest = np.minimum(behind[starts], ahead[starts + length - 1])
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    inside = text[starts] == text[starts + length - 1]
    new = inside.copy()
    new[1:] &= (smallest[1:] != smallest[:-1]) | ~inside[:-1]
    begin = starts[new]
    if not len(begin):
        return none
    at = np.unique(begin + values[begin[:, None] + np.arange(length)].argmin(axis=1))
    text, value = text[at], values[at]

    def nearest_smaller(value: np.ndarray, text: np.ndarray, ties: bool) -> np.ndarray:
        """Index of the closest earlier value of the same text that is smaller."""
        before = np.arange(len(value)) - 1
        while True:
            same = (before >= 0) & (text[before] == text)
            over = same & ((value[before] >= value) if ties else (value[before] > value))
            if not over.any():
                return np.where(same, before, -1)
            before[over] = before[before[over]]

    left = nearest_smaller(value, text, False)
    right = len(at) - 1 - nearest_smaller(value[::-1], text[::-1], True)[::-1]
    low = np.where(left >= 0, at[left] + 1, first[text])
    high = np.where(right < len(at), at[np.minimum(right, len(at) - 1)] - 1, first[text + 1] - 1)
    return text, at - first[text], low - first[text], high - first[text]


def _combined(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Each two windows of a text whose smallest values lie in one stretch of
    ``length`` that both span: (combined value, node, first, end).

    Batches hold (node, low, at, high, entry) and the first text with the same
    entry (node, low, high), sorted by the former in this order. Two windows that
    lie together in one first text are left out: they lead to it by themselves.
    """
    kept = None
    for batch in batches:
        rows = [batch.column(k).to_numpy() for k in range(8)]
        old = 0 if kept is None else len(kept[0])
        if old:
            rows = [np.concatenate(x) for x in zip(kept, rows)]
        new = np.ones(len(rows[0]), dtype=bool)
        new[1:] = np.any([x[1:] != x[:-1] for x in rows], axis=0)
        node, low, at, high, entry, text, begin, stop = rows = [x[new] for x in rows]
        left, step = np.arange(len(node)), 0
        while len(left):
            step += 1
            left = left[left + step < len(node)]
            right = left + step
            near = (node[left] == node[right]) & (low[right] + length <= high[left])
            left, right = left[near], right[near]
            end = np.minimum(high[left], high[right])
            fits = (right >= old) & (end - low[right] >= length) & (np.abs(at[left] - at[right]) < length)
            fits &= (at[left] >= low[right]) & (np.maximum(at[left], at[right]) < end)
            together = np.minimum(stop[left], stop[right]) - np.maximum(begin[left], begin[right]) >= length
            fits &= (text[left] != text[right]) | ~together
            a, b = left[fits], right[fits]
            if len(a):
                value = mixed(entry[a].view(np.uint64)) + mixed(entry[b].view(np.uint64))
                yield value.view(np.int64), node[a], low[a], np.maximum(high[a], high[b])
        # Windows that may overlap those of the next batch.
        if len(node):
            open_ = (node == node[-1]) & (high >= low[-1] + length)
            open_[-1] = True
            kept = [x[open_] for x in rows]


def _reach(*columns: str) -> list[Column]:
    """From the first to the last position of windows in two texts."""
    names = ("low", "high", "other_low", "other_high")
    return [(F.max if "high" in name else F.min)(c).alias(name) for c, name in zip(columns, names)]


def _covered(mine: np.ndarray, theirs: np.ndarray, length: int, percent: int) -> list[tuple[int, int]]:
    """Stretches of ``mine`` made of windows of ``length`` shingles of which
    ``percent`` or more occur in ``theirs``, as (first, end) positions."""
    if len(mine) < length:
        return []
    hits = np.concatenate([[0], np.cumsum(np.isin(mine, theirs))])
    good = np.flatnonzero(100 * (hits[length:] - hits[:-length]) >= percent * length)
    if not len(good):
        return []
    breaks = np.flatnonzero(np.diff(good) > length)
    return list(zip(good[[0, *(breaks + 1)]].tolist(), (good[[*breaks, len(good) - 1]] + length).tolist()))


def repeated_passages(
    docs: DataFrame, words: int = 50, shingle: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Passages of at least ``words`` words that an earlier document has too:
    one row per document and earlier document with key, first_id and
    ``spans``, an array of (start, end) word positions, end exclusive.

    "Earlier" means a smaller key: a document is compared with the smallest
    one that shares its windows, so a passage found in a thousand documents
    gives about a thousand rows and not their pairs. A passage counts as repeated where windows of ``words``
    words share ``percent`` of their word shingles with the earlier document.
    Null, blank and shorter texts and rows with a null key give no rows. Rows
    that repeat a key are one document and are not compared with each other.
    """
    length = words - shingle + 1
    plain = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text")).where(F.col("node").isNotNull())

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = shingles(hashed_words(part.column(1)), shingle)
                nodes = part.column(0).to_numpy()
                for k in range(HASHES):
                    hashed = mixed(values ^ mixed(np.full(1, k + 1, dtype=np.uint64)))
                    row, at, low, high = compact_windows(hashed, first, length)
                    # What is compared later: the window, at most two lengths to either side.
                    low, high = np.maximum(low, at - 2 * length), np.minimum(high, at + 2 * length) + 1
                    entry = hashed[first[row] + at].view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(entry), pa.array(nodes[row]), *(pa.array(x.astype(np.int32)) for x in (at, low, high))],
                        names=["entry", "node", "at", "low", "high"],
                    )

    found = plain.mapInArrow(windows, "entry long, node long, at int, low int, high int")
    same = Window.partitionBy("entry")
    origin = F.min(F.struct("node", "low", "high")).over(same)
    # Only what two documents have can place them side by side.
    shared = found.withColumn("origin", origin).withColumn("last", F.max("node").over(same))
    shared = reliable_checkpoint(shared.where(F.col("last") != F.col("origin.node")).drop("last"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, node, low, high in _combined(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (entry, node, low, high)], names=["entry", "node", "low", "high"])

    # A line of the passage may stand alone in an earlier document and take the
    # single windows, so two that overlap look for a first document of both.
    order = ["node", "low", "at", "high", "entry"]
    placed = shared.select(*order, *[F.col(f"origin.{c}").alias(f"first_{c}") for c in ("node", "low", "high")])
    ordered = placed.repartition("node").sortWithinPartitions(*order)
    both = ordered.mapInArrow(combine, "entry long, node long, low int, high int")
    first = both.groupBy("entry").agg(F.min(F.struct("node", "low", "high")).alias("origin"), F.max("node").alias("last"))
    both = both.join(first.where(F.col("last") != F.col("origin.node")).drop("last"), "entry")
    met = shared.select(*both.columns, F.lit(1).alias("windows")).unionByName(both.withColumn("windows", F.lit(AGREEING)))
    # The windows of all hash functions that place two texts side by side.
    pairs = (
        met.where(F.col("node") != F.col("origin.node"))
        .groupBy("node", F.col("origin.node").alias("other"), "entry")
        .agg(*_reach("low", "high", "origin.low", "origin.high"), F.max("windows").alias("windows"))
        .groupBy("node", "other")
        .agg(*_reach("low", "high", "other_low", "other_high"), F.sum("windows").alias("agreeing"))
        .where(F.col("agreeing") >= AGREEING)
        .drop("agreeing")
    )
    pairs = reliable_checkpoint(pairs)
    mine = pairs.select("node", F.struct("node", "other", F.lit(True).alias("mine"), "low", "high").alias("want"))
    theirs = pairs.select(
        F.col("other").alias("node"),
        F.struct("node", "other", F.lit(False).alias("mine"), F.col("other_low").alias("low"), F.col("other_high").alias("high")).alias("want"),
    )
    # A text asked for by very many others is read in several shares.
    share = F.pmod(F.xxhash64("want"), F.lit(64))
    wanted = reliable_checkpoint(mine.unionByName(theirs).groupBy("node", share.alias("share")).agg(F.collect_list("want").alias("wants")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The wanted stretches of each text as shingle hashes."""
        for batch in batches:
            for part in slices(batch, "text"):
                values, first = shingles(hashed_words(part.column(0)), shingle)
                for row, wants in enumerate(part.column(1).to_pylist()):
                    # Half of each hash is enough here, as whole windows must agree.
                    own = (values[first[row] : first[row + 1]] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([w["node"] for w in wants], pa.int64()),
                            pa.array([w["other"] for w in wants], pa.int64()),
                            pa.array([w["low"] if w["mine"] else None for w in wants], pa.int32()),
                            *(
                                pa.array([own[w["low"] : w["high"]] if w["mine"] == side else None for w in wants], pa.list_(pa.int32()))
                                for side in (True, False)
                            ),
                        ],
                        names=["node", "other", "low", "mine", "theirs"],
                    )

    # Only the ids travel to all texts; the texts in question then meet their wants.
    asked = reliable_checkpoint(wanted.select("node").distinct())
    parts = plain.join(sized(asked), "node", "left_semi").join(wanted, "node").select("text", "wants")
    parts = parts.mapInArrow(cut, "node long, other long, low int, mine array<int>, theirs array<int>")
    sides = parts.groupBy("node", "other").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("low", "mine", "theirs")])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            lows, mine, theirs = (batch.column(k) for k in (2, 3, 4))
            spans = [
                [{"start": low.as_py() + a, "end": low.as_py() + b + shingle - 1} for a, b in _covered(x.values.to_numpy(), y.values.to_numpy(), length, percent)]
                for low, x, y in zip(lows, mine, theirs)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(spans, kind)], names=[key, "first_id", "spans"])

    compared = sides.mapInArrow(verify, f"`{key}` long, first_id long, spans array<struct<start:int,end:int>>")
    return compared.where(F.size("spans") > 0)
