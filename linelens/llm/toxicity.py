"""Toxicity scores from averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .words import PUNCTUATION, _VALUES, _position_factors, mixed, slices, text_bytes

# Labelled documents that a model is fitted on at most, and their greatest size
# in bytes: the label of a long text says little about any one passage.
TRAINING_ROWS = 6_000
TRAINING_BYTES = 8_192

# Lengths of the character n-grams that make up a word, besides the word itself.
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
# Words averaged at once. The worst passage of a text decides its score.
PASSAGE_WORDS = 16


@dataclass
class Subwords:
    """Embedding rows of the words of several texts in a row.

    Entry k says that word ``word[k]`` has the row ``bucket[k]``; word w has
    ``count[w]`` entries, and text i the words from ``words[i]`` to ``words[i + 1]``.
    """

    bucket: np.ndarray
    word: np.ndarray
    count: np.ndarray
    words: np.ndarray

    def word_scores(self, value: np.ndarray) -> np.ndarray:
        """Mean of ``value`` over the rows of each word."""
        return np.bincount(self.word, value[self.bucket], len(self.count)) / np.maximum(self.count, 1)


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def subwords(texts: pa.Array) -> Subwords:
    """Hash every word of a string column and its character n-grams.

    Words are runs of letters, digits and characters outside ASCII; A-Z count
    as a-z. An n-gram at either end of its word has a row of its own.
    """
    data, offsets = text_bytes(texts)
    n = len(data)
    up, down = _position_factors(n + 1)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:n], out=sums[1:])
    # Characters of words, by the place of their first byte.
    inside = ~PUNCTUATION[data]
    at = np.flatnonzero(inside & ((data & 0xC0) != 0x80))
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    new = np.ones(len(at), dtype=bool)
    new[1:] = (~inside[at[1:] - 1] | begins[at[1:]]) if len(at) else True
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(at))[: len(head)] - 1
    word = (np.cumsum(new) - 1).astype(np.int32)
    stop = np.append(at[1:], n)[: len(at)]
    lead = data[at[last]]
    stop[last] = at[last] + 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)
    below, above, shift = sums[at], sums[stop], down[at]
    buckets, owners = [_buckets((above[last] - below[head]) * shift[head] + np.uint64(7))], [np.arange(len(head), dtype=np.int32)]
    for size in NGRAMS:
        k = max(0, len(at) - size + 1)
        whole = np.flatnonzero(word[:k] == word[size - 1 :][:k])
        end = whole + (size - 1)
        edge = new[whole].astype(np.uint64) + np.uint64(2) * np.append(new[1:], True)[end]
        buckets.append(_buckets((above[end] - below[whole]) * shift[whole] + edge))
        owners.append(word[whole])
    owner = np.concatenate(owners)
    return Subwords(np.concatenate(buckets), owner, np.bincount(owner, minlength=len(head)), np.searchsorted(at[head], offsets))


def _worst_passages(scores: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and mean score of the passage with the highest mean
    in each text. Every stretch of PASSAGE_WORDS words is a passage; a shorter
    text is one passage, and a text without words has the mean 0."""
    size = np.diff(words)
    length = np.minimum(size, PASSAGE_WORDS)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    passages = size - length + 1
    first = np.concatenate([[0], np.cumsum(passages)])
    text = np.repeat(np.arange(len(size)), passages)
    start = np.arange(first[-1]) - first[text] + words[text]
    mean = (sums[start + length[text]] - sums[start]) / np.maximum(length[text], 1)
    best = np.maximum.reduceat(mean, first[:-1]) if len(size) else np.zeros(0)
    hits = np.flatnonzero(mean == best[text])
    chosen = hits[np.unique(text[hits], return_index=True)[1]]
    return start[chosen], length, best


@dataclass
class ToxicityModel:
    """Subword embeddings, and the softmax weights of the labels 0 and 1."""

    embeddings: np.ndarray  # (buckets, dimensions)
    weights: np.ndarray  # (dimensions, 2)
    bias: np.ndarray  # (2,)

    def row_scores(self) -> np.ndarray:
        """What each embedding row adds to label 1 over label 0. Averaging and
        softmax are linear in the rows, so a text needs one number per row."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])

    def probabilities(self, means: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(means + self.bias[1] - self.bias[0])))


def _descend(model: ToxicityModel, parts: Subwords, start: np.ndarray, length: np.ndarray, labels: np.ndarray, steps: int, rate: float, decay: float) -> None:
    """Follow the gradient of the mean log loss for one passage per text (Adam)."""
    ends = len(parts.count) + 1
    inside = np.cumsum(np.bincount(start, length > 0, ends) - np.bincount(start + length, length > 0, ends))[:-1] > 0
    taken = np.flatnonzero(inside[parts.word])
    buckets, word = parts.bucket[taken], parts.word[taken]
    rows, bucket = np.unique(buckets, return_inverse=True)
    text = np.repeat(np.arange(len(length)), np.diff(parts.words))[word]
    share = 1 / (parts.count[word] * length[text])
    values = [model.embeddings[rows], model.weights, model.bias]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, steps + 1):
        towards = values[1][:, 1] - values[1][:, 0]
        mean = np.bincount(text, (values[0] @ towards)[bucket] * share, len(length))
        wrong = (model.probabilities(mean) - labels) / len(labels)
        per_row = np.bincount(bucket, wrong[text] * share, len(rows))
        pull = per_row @ values[0]
        gradients = [
            np.outer(per_row, towards) + decay * values[0],
            np.stack([-pull, pull], axis=1),
            np.array([-wrong.sum(), wrong.sum()]),
        ]
        for value, gradient, (first, second) in zip(values, gradients, moments):
            first += 0.1 * (gradient - first)
            second += 0.01 * (gradient**2 - second)
            value -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-9)
    model.embeddings[rows] = values[0]


def _telling(counts: np.ndarray, labels: np.ndarray, least: float) -> np.ndarray:
    """How far each embedding row's share of toxic texts lies above or below its
    share of the others, in standard errors beyond ``least``. ``counts`` says
    how many texts of label 0 and 1 hold the row."""
    n, toxic = len(labels), labels.sum()
    share = np.clip(counts.sum(axis=0) / n, 1 / n, 1 - 1 / n)
    gap = counts[1] / toxic - counts[0] / (n - toxic)
    errors = gap / np.sqrt(share * (1 - share) * (1 / toxic + 1 / (n - toxic)))
    return np.sign(errors) * np.maximum(np.abs(errors) - least, 0)


def _parts(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple[Subwords, np.ndarray]]:
    """Subwords and labels of a few texts at a time, so that only rows worth
    keeping are ever held for all of them."""
    batch = pa.RecordBatch.from_arrays([texts, pa.array(labels)], names=["text", "label"])
    for part in slices(batch, "text"):
        yield subwords(part.column(0)), part.column(1).to_numpy()


def _rows_by_label(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """How many texts of label 0 and of label 1 hold each embedding row."""
    counts = np.zeros((2, BUCKETS))
    for part, kinds in _parts(texts, labels):
        text = np.repeat(np.arange(len(kinds)), np.diff(part.words))[part.word]
        pairs = np.unique(text * BUCKETS + part.bucket)
        toxic = kinds[pairs // BUCKETS] == 1
        for k in (0, 1):
            counts[k] += np.bincount(pairs[toxic == k] % BUCKETS, minlength=BUCKETS)
    return counts


def _known_rows(texts: pa.Array, labels: np.ndarray, known: np.ndarray) -> Subwords:
    """Subwords of all texts, without the entries of rows that aren't ``known``."""
    buckets, owners, counts, words, at = [], [], [], [np.zeros(1, dtype=np.int64)], 0
    for part, _ in _parts(texts, labels):
        kept = known[part.bucket]
        buckets.append(part.bucket[kept])
        owners.append(part.word[kept].astype(np.int64) + at)
        counts.append(part.count)
        words.append(part.words[1:] + at)
        at += len(part.count)
    return Subwords(*map(np.concatenate, (buckets, owners, counts, words)))


def fit_softmax(
    texts: pa.Array, labels: np.ndarray, rounds: int = 6, steps: int = 40, rate: float = 0.05, least: float = 4.0, decay: float = 1e-5, seed: int = 1
) -> ToxicityModel:
    """Train embeddings and softmax weights together on 0/1 labels.

    Only rows that are clearly more, or less, frequent in texts of label 1 get
    an embedding, at first in the direction of that label; all others stay
    zero, so chance words of single texts aren't learned by heart. Each round
    takes the passage of every text that now looks worst, as one bad passage
    makes a text toxic, and follows the gradient for these passages. Without
    rows of both labels the score is the labels' share alone.
    """
    rng = np.random.default_rng(seed)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99))
    weights = rng.normal(0, 1 / np.sqrt(DIMENSIONS), (DIMENSIONS, 2))
    model = ToxicityModel(np.zeros((BUCKETS, DIMENSIONS)), weights, np.array([0.0, np.log(share / (1 - share))]))
    if len(labels) == 0 or labels.min() == labels.max():
        return model
    telling = _telling(_rows_by_label(texts, labels), labels, least)
    towards = weights[:, 1] - weights[:, 0]
    model.embeddings += np.outer(telling, towards / (towards @ towards))
    parts = _known_rows(texts, labels, telling != 0)
    for _ in range(rounds):
        start, length, _ = _worst_passages(parts.word_scores(model.row_scores()), parts.words)
        _descend(model, parts, start, length, labels, steps, rate, decay)
    return model


def held_out(key: str = "doc_id"):
    """Whether a document is kept from training: crc32 of its id's text is divisible by 5."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS, max_bytes: int = TRAINING_BYTES) -> ToxicityModel:
    """Fit a model on labelled documents (labels: doc_id, toxic 0/1) that are not
    held out: ``max_rows`` chosen by the hash of their id, less those of over
    ``max_bytes``. The driver thus reads max_rows * max_bytes at most."""
    chosen = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
        .select("doc_id", F.col("toxic").cast("double").alias("_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(max_rows)
    )
    short = docs.where(F.octet_length("text") <= max_bytes).select("doc_id", "text")
    sample = short.join(F.broadcast(chosen), "doc_id").select("doc_id", "_label", "text").toArrow()
    # The same model whatever order the rows arrive in.
    sample = sample.sort_by([("doc_id", "ascending"), ("_label", "ascending"), ("text", "ascending")]).combine_chunks()
    texts = sample.column("text").cast(pa.large_string()).combine_chunks()
    return fit_softmax(texts, sample.column("_label").to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with a ``score`` column from 0 to 1, higher for more toxic texts.

    Every passage of the whole text is rated and the worst one counts. Null
    texts count as empty; texts without words get the score of an empty text.
    All other columns stay as they are.
    """
    kept = [c for c in docs.columns if c != score]
    shared = docs.sparkSession.sparkContext.broadcast((model.row_scores(), model.bias))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        value, bias = shared.value
        for batch in batches:
            for part in slices(batch, text):
                found = subwords(part.column(text))
                means = _worst_passages(found.word_scores(value), found.words)[2]
                scores = 1 / (1 + np.exp(-(means + bias[1] - bias[0])))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores, pa.float64())], names=[*kept, score])

    schema = StructType([f for f in docs.schema if f.name in kept]).add(score, "double")
    return docs.select(*[f"`{c}`" for c in kept]).mapInArrow(rate, schema)
