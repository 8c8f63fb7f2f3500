"""Words of text columns as 64-bit hashes, computed on whole Arrow columns.

A word is a run of bytes other than U+0020 and U+0009 to U+000D; A-Z count as
a-z. Hashes depend on nothing but the word, so they agree between tasks and
runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Text bytes that are hashed at once; a longer text is taken alone.
SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD6E8FEB86659FD93


def _byte_values() -> np.ndarray:
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(_BASE)
    values = values ^ (values >> np.uint64(29))
    values = values * np.uint64(_ODD)
    return values ^ (values >> np.uint64(32))


_VALUES = _byte_values()
# Bytes that end a word: blanks only, or every ASCII character but letters and digits.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_powers = [np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)]


def _position_factors(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse modulo 2^64."""
    if len(_powers[0]) < n:
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, SLICE_BYTES + 1), factor, dtype=np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


@dataclass
class Words:
    """Word hashes of several texts in a row; those of text i are
    ``hashes[first[i]:first[i + 1]]``."""

    hashes: np.ndarray
    first: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, ends: np.ndarray = BLANKS) -> Words:
    """Word hashes of a string column; ``ends`` marks the bytes between words."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64))
    begins = np.zeros(n + 1, dtype=bool)
    begins[offsets] = True
    word = ~ends[data]
    start, last = word.copy(), word.copy()
    start[1:] &= ~word[:-1] | begins[1:n]
    last[:-1] &= ~word[1:] | begins[1:n]
    starts, ends = np.flatnonzero(start), np.flatnonzero(last) + 1
    up, down = _position_factors(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up, out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.searchsorted(starts, offsets))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words that stays within one text, in
    order, and the first index of each text. A text of fewer words gives one
    shingle of all its words; a text without words gives none."""
    hashes, first = words.hashes, words.first
    counts = np.diff(first)
    factors = mixed(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_ODD)) | np.uint64(1)
    runs = max(0, len(hashes) - size + 1)
    combined = np.zeros(runs, dtype=np.uint64)
    for k in range(size):
        combined += hashes[k : k + runs] * factors[k]
    combined = mixed(combined)
    whole = counts >= size
    lengths = np.where(whole, counts - size + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(lengths)])
    out = np.empty(starts[-1], dtype=np.uint64)
    if len(out):
        index = np.arange(len(out)) + np.repeat(first[:-1] - starts[:-1], lengths)
        long = np.repeat(whole, lengths)
        out[long] = combined[index[long]]
        for i in np.flatnonzero(~whole & (counts > 0)):
            few = hashes[first[i] : first[i + 1]]
            out[starts[i]] = mixed((few * factors[: len(few)]).sum(keepdims=True) + np.uint64(len(few)))[0]
    return out, starts


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each,
    so that work arrays stay small however long the texts are."""
    texts = batch.column(column)
    if not len(texts):
        return
    _, offsets = text_bytes(texts)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to
