"""Stretches of text that repeat a phrase over and over.

A run is a stretch of words with smallest period q (words q apart are the
same) that holds at least MIN_REPEATS periods and MIN_WORDS words and that no
neighbouring word extends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from .words import mixed, slices

MIN_WORDS = 6
MIN_REPEATS = 4
# Periods up to this length are found by comparing words at every such lag.
SHORT_PERIOD = 8

RUN_TYPE = ArrayType(StructType([StructField(name, LongType()) for name in ("start", "length", "period")]))


def _numbered(words: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of several texts in a row, equal for equal words, and the
    place of each text's first word. A number of its own ends every text."""
    sizes = np.array([len(w) for w in words], dtype=np.int64)
    first = np.concatenate([[0], np.cumsum(sizes + 1)])
    codes, _ = pd.factorize(np.array([w for text in words for w in text], dtype=object))
    out = np.empty(first[-1], dtype=np.int64)
    ends = first[1:] - 1
    inner = np.ones(len(out), dtype=bool)
    inner[ends] = False
    out[inner] = codes
    out[ends] = -1 - np.arange(len(words))
    return out, first


def _short_runs(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Starts, ends and period of the runs of each short period."""
    for lag in range(1, min(SHORT_PERIOD, len(words) - 1) + 1):
        same = np.zeros(len(words) - lag + 2, dtype=np.int8)
        same[1:-1] = words[lag:] == words[:-lag]
        edges = np.diff(same)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) + lag
        long = ends - starts >= max(MIN_WORDS, MIN_REPEATS * lag)
        yield starts[long], ends[long], lag


def _window_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Places of the leftmost smallest hash of every window of ``width``, a power of two."""
    at = np.arange(len(hashes))
    step = 1
    while step < width and len(at) > step:
        left, right = at[:-step], at[step:]
        at = np.where(hashes[left] <= hashes[right], left, right)
        step *= 2
    chosen = np.zeros(len(hashes), dtype=bool)
    chosen[at] = True
    return np.flatnonzero(chosen)


def _extended(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """Longest stretch around ``at`` in which words ``lag`` apart are the same."""
    end, step = at, lag
    while end + lag < len(words):
        here = words[end : end + step]
        there = words[end + lag : end + lag + step]
        differ = np.flatnonzero(here[: len(there)] != there)
        if len(differ):
            end += int(differ[0])
            break
        end, step = end + len(there), step * 2
    start, step = at, lag
    while start > 0:
        low = max(0, start - step)
        differ = np.flatnonzero(words[low:start] != words[low + lag : start + lag])
        if len(differ):
            start = low + int(differ[-1]) + 1
            break
        start, step = low, step * 2
    return start, end + lag


def _long_runs(words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Starts, ends and periods of runs over SHORT_PERIOD.

    At scale k (a power of two) words are hashed in stretches of k. Inside a
    run with a period from k/2 + 1 to k, equal stretches lie exactly a period
    apart, and so do the minima of windows of k/2 stretches. Since a run holds
    four periods, two neighbouring equal minima always give it away. Only
    texts with room for four periods take part in a scale.
    """
    places = np.arange(len(words))
    hashes = mixed(words.astype(np.uint64))
    size, scale = np.diff(first), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while True:
        if scale > SHORT_PERIOD:
            room = size > MIN_REPEATS * (scale // 2 + 1)
            if not room.any():
                return
            if not room.all():
                keep = np.repeat(room, size)
                places, hashes, size = places[keep], hashes[keep], size[room]
            minima = _window_minima(hashes, scale // 2)
            order = np.argsort(hashes[minima], kind="stable")
            chosen = minima[order]
            near, far = chosen[:-1], chosen[1:]
            lags = far - near
            paired = (hashes[near] == hashes[far]) & (lags > scale // 2) & (lags <= scale)
            done: dict[int, int] = {}
            for at, lag in sorted(zip(places[near[paired]].tolist(), lags[paired].tolist())):
                if at < done.get(lag, 0):
                    continue
                start, end = _extended(words, at, lag)
                done[lag] = end - lag
                if end - start >= MIN_REPEATS * lag:
                    yield start, end, lag
        if len(hashes) <= scale:
            return
        following = np.zeros_like(hashes)
        following[:-scale] = hashes[scale:]
        hashes = mixed(hashes * factor + following)
        scale *= 2


def runs_of(words: list[list[bytes]]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Runs of several texts: start, length and period columns for all texts
    together, the first run of each text, and a mask of the words that only
    repeat an earlier period of their run."""
    numbers, first = _numbered(words)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for starts, ends, lag in _short_runs(numbers):
        found.append(np.stack([starts, ends, np.full(len(starts), lag)], axis=1))
    found.append(np.array(list(_long_runs(numbers, first)), dtype=np.int64).reshape(-1, 3))
    rows = np.concatenate(found)
    rows = rows[np.lexsort([rows[:, 2], rows[:, 1], rows[:, 0]])]
    # A stretch found with several periods has them all as multiples of the smallest.
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1)
    start, end, period = rows[new].T
    steps = np.zeros(len(numbers) + 1, dtype=np.int64)
    np.add.at(steps, start + period, 1)
    np.add.at(steps, end, -1)
    text = np.searchsorted(first, start, side="right") - 1
    order = np.lexsort([period, start])
    bounds = np.searchsorted(text, np.arange(len(words) + 1))
    columns = [(start - first[text])[order], (end - start)[order], period[order]]
    return columns, bounds, np.cumsum(steps[:-1]) > 0


def _described(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    words = [(t or "").encode().split() for t in texts.to_pylist()]
    (start, length, period), bounds, repeats = runs_of(words)
    columns = [pa.array(c, pa.int64()) for c in (start, length, period)]
    structs = pa.StructArray.from_arrays(columns, names=["start", "length", "period"])
    runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)
    kept, at = [], 0
    for text in words:
        again = repeats[at : at + len(text)]
        kept.append(b" ".join([w for w, r in zip(text, again.tolist()) if not r] if again.any() else text).decode())
        at += len(text) + 1
    return runs, pa.array(kept, pa.string())


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with the runs of each text and the text without its repeats.

    ``runs`` lists start (word number from 0), length and period by start and
    period; ``collapsed`` joins the words by single spaces, keeping the first
    period of every run. Words end at spaces, tabs and line ends and are
    compared exactly. Null and blank texts have no runs and collapse to ''.
    Columns with the names of the new ones are replaced.
    """
    kept = [c for c in docs.columns if c not in (runs, collapsed)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                yield pa.RecordBatch.from_arrays([*part.columns, *_described(part.column(text))], names=[*kept, runs, collapsed])

    schema = StructType([f for f in docs.schema if f.name in kept]).add(runs, RUN_TYPE).add(collapsed, "string")
    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(search, schema)
