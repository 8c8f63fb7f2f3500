"""Document quality scores from gradient-boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .words import hashed_words, slices, text_bytes

# Labelled documents that a model is fitted on at most; more add little to a
# model of this size.
TRAINING_ROWS = 20_000

# Byte classes whose share of a text is a feature.
_CLASSES = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digit": range(0x30, 0x3A),
    "blank": (0x20, 0x09, 0x0B, 0x0C, 0x0D),
    "newline": (0x0A,),
    "stop": b".,;:?",
    "shout": b"!",
    "quote": b"\"'()-",
    "sign": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": range(0x80, 0x100),
}
STATISTICS = (*_CLASSES, "bytes", "words", "word_bytes", "repeated_next", "distinct_words", "commonest_word", "repeated_gap", "line_bytes")


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, as float32; an empty text has zeros."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    out = np.zeros((n, len(STATISTICS)), dtype=np.float32)
    size = np.diff(offsets)
    per_byte = 1 / np.maximum(size, 1)
    classes = np.zeros(256, dtype=np.uint8)
    for k, values in enumerate(_CLASSES.values(), 1):
        classes[list(values)] = k
    row = np.repeat(np.arange(n), size)
    counts = np.bincount(row * 16 + classes[data], minlength=n * 16).reshape(n, 16)[:, 1 : len(_CLASSES) + 1]
    out[:, : len(_CLASSES)] = counts * per_byte[:, None]
    words = hashed_words(texts)
    n_words = np.diff(words.first)
    per_word = 1 / np.maximum(n_words, 1)
    at = len(_CLASSES)
    out[:, at] = np.log1p(size)
    out[:, at + 1] = np.log1p(n_words)
    out[:, at + 2] = (size - counts[:, 3] - counts[:, 4]) * per_word
    h = words.hashes
    for k, gap in ((at + 3, 1), (at + 6, 2)):
        same = np.concatenate([[0], np.cumsum(h[gap:] == h[:-gap])]) if len(h) > gap else np.zeros(1, dtype=np.int64)
        last = len(same) - 1
        out[:, k] = (same[np.clip(words.first[1:] - gap, 0, last)] - same[np.clip(words.first[:-1], 0, last)]).clip(0) * per_word
    for i in np.flatnonzero(n_words):
        _, times = np.unique(h[words.first[i] : words.first[i + 1]], return_counts=True)
        out[i, at + 4] = len(times) / n_words[i]
        out[i, at + 5] = times.max() / n_words[i]
    out[:, at + 7] = np.log1p(size / (counts[:, 4] + 1))
    return out


@dataclass
class Trees:
    """Complete binary trees in flat arrays: node k of a tree has the children
    2k + 1 (value <= threshold) and 2k + 2; leaves are numbered left to right."""

    feature: np.ndarray  # (trees, nodes)
    threshold: np.ndarray  # (trees, nodes)
    leaf: np.ndarray  # (trees, leaves)
    prior: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of ``x``."""
        total = np.full(len(x), self.prior)
        rows = np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while node[:1].size and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)] if len(x) else 0.0
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.15, bins: int = 64, ridge: float = 2.0) -> Trees:
    """Fit boosted trees to 0/1 labels with logistic loss.

    Values are binned once by their quantiles; each level of a tree takes the
    best split of every node from histograms of gradients over all bins.
    Without rows of both labels the score is the labels' share alone.
    """
    nodes, leaves = 2**depth - 1, 2**depth
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    prior = float(np.log(share / (1 - share)))
    if len(y) == 0 or y.min() == y.max():
        return Trees(np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, leaves)), prior)
    width = x.shape[1]
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins)[1:-1])).astype(np.float32) for f in range(width)]
    binned = np.stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)], axis=1)
    slots = binned + np.arange(width) * bins
    total = np.full(len(y), prior)
    features, thresholds, values = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = y - p, np.maximum(p * (1 - p), 1e-6)
        feature, threshold = np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        node = np.zeros(len(y), dtype=np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            index = ((node - first)[:, None] * (width * bins) + slots).ravel()
            shape = (count, width, bins)
            g = np.bincount(index, np.repeat(gradient, width), count * width * bins).reshape(shape).cumsum(axis=2)
            w = np.bincount(index, np.repeat(weight, width), count * width * bins).reshape(shape).cumsum(axis=2)
            g_all, w_all = g[:, :, -1:], w[:, :, -1:]
            gain = g**2 / (w + ridge) + (g_all - g) ** 2 / (w_all - w + ridge) - g_all**2 / (w_all + ridge)
            best = gain.reshape(count, -1).argmax(axis=1)
            for k in range(count):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        at = node - nodes
        leaf = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, weight, leaves) + ridge)
        total += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        values.append(leaf)
    return Trees(np.array(features), np.array(thresholds), np.array(values), prior)


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id's text, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> Trees:
    """Fit a model on at most ``max_rows`` labelled documents (labels:
    doc_id, quality 0/1) that are not held out, chosen by the hash of their id."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("quality").cast("double").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(max_rows)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                x = statistics(part.column(1))
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(list(x), pa.list_(pa.float32()))], names=["_label", "x"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("_label", "text")
    sample = rows.mapInArrow(measure, "_label double, x array<float>").toArrow()
    x = np.array(sample.column("x").to_pylist(), dtype=np.float32).reshape(-1, len(STATISTICS))
    y = sample.column("_label").to_numpy()
    order = np.lexsort([*x.T, y])  # the same model whatever order the rows arrive in
    return fit_trees(x[order], y[order])


def score_quality(docs: DataFrame, model: Trees, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a ``score`` column from 0 to 1, higher for better texts.

    The whole text is measured; a null text counts as empty, and empty texts
    get the score of an empty text. All other columns stay as they are.
    """
    kept = [c for c in docs.columns if c != score]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                scores = shared.value.scores(statistics(part.column(text)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*kept, score])

    schema = StructType([f for f in docs.schema if f.name in kept]).add(score, "double")
    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(rate, schema)
