"""Training passages that contain test items, found by a BM25 index of the items.

Roles are turned round: the few test items are the indexed collection and
every passage of the corpus is a query. An item's term scores are divided by
the score of its own text, so one threshold means the same share of any item.
Items stand in blocks; a block whose best possible score for a passage stays
below the threshold is skipped, and all items above it are returned. Words are
compared without case and punctuation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from ..session import reliable_checkpoint
from .words import PUNCTUATION, Words, hashed_words, shingles, slices

# Share of an item's own BM25 score that makes a passage a candidate.
THRESHOLD = 0.6
# Share of word shingles of question and answer that must occur nearby.
OVERLAP = 0.8
SHINGLE = 5
# Words of test items that one index holds (about 100 MB); more are searched in several passes.
INDEX_WORDS = 2_000_000
BLOCK_ITEMS = 32
NEAR_BLOCKS = 8
# Share of an item's own score that its most common terms, left out of the search, make up at most.
COMMON_SHARE = 0.2
# Words of a passage piece at least, and sums that are held at once while searching.
PIECE_WORDS = 64
SUMS = 1 << 21


@dataclass
class ItemIndex:
    """BM25 scores as shares of the item's own: of all terms by item, and the
    best of each block of items by term."""

    ids: list
    terms: np.ndarray  # sorted word hashes
    item_first: np.ndarray  # where each item's terms begin
    item_term: np.ndarray
    item_score: np.ndarray
    block_first: np.ndarray  # where each term's blocks begin
    block: np.ndarray
    block_best: np.ndarray
    common_most: np.ndarray  # per block, all left out terms of an item together
    parts: list[list[tuple[int, np.ndarray]]]  # shingle size and shingles of question and answer, where there are any
    longest: int


def _runs(words: np.ndarray, size: int) -> np.ndarray:
    return np.unique(shingles(Words(words, np.array([0, len(words)])), size)[0])


def _overlap(parts: list[tuple[int, np.ndarray]], passage: Callable[[int], np.ndarray]) -> float:
    """The smaller share of shingles that a passage has of question and answer."""
    return min(float(np.isin(runs, passage(size), assume_unique=True).mean()) for size, runs in parts)


def _item_words(items: pa.Table | pa.RecordBatch) -> list[list[np.ndarray]]:
    """Word hashes of question and answer of each item."""
    columns = [pa.chunked_array([items.column(c)]) if isinstance(items, pa.RecordBatch) else items.column(c) for c in ("question", "answer")]
    hashed = [hashed_words(c.combine_chunks(), PUNCTUATION) for c in columns]
    return [[w.hashes[w.first[i] : w.first[i + 1]] for w in hashed] for i in range(items.num_rows)]


def build_index(items: pa.Table, found_in: pa.Table, n_items: int, mean_length: float, k1: float = 1.2, b: float = 0.75) -> ItemIndex:
    """Index of (item_id, question, answer) rows that have any words.

    ``found_in`` says in how many (``df``) of all ``n_items`` items each
    ``term`` occurs, so scores don't hang on which items an index holds.
    """
    parts = _item_words(items)
    texts = [np.concatenate(p) for p in parts]
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(known := found_in.column("term").to_numpy().view(np.uint64))
    terms, df = known[order], found_in.column("df").to_numpy()[order]
    pair, count = np.unique(np.repeat(np.arange(len(texts)), lengths) * len(terms) + np.searchsorted(terms, np.concatenate(texts)), return_counts=True)
    item, term = np.divmod(pair, len(terms))
    item_first = np.searchsorted(item, np.arange(len(texts) + 1))
    idf = np.log(1 + (n_items - df + 0.5) / (df + 0.5))
    score = idf[term] * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[item] / mean_length))
    score /= np.add.reduceat(score, item_first[:-1])[item]

    # Of each item, the terms that most items have are left out of the search.
    by_df = np.lexsort((-df[term], item))
    sums = np.cumsum(score[by_df])
    common = np.zeros(len(score), dtype=bool)
    common[by_df] = sums - (sums - score[by_df])[item_first[:-1]][item] <= COMMON_SHARE
    n_blocks = -(-len(texts) // BLOCK_ITEMS)
    common_most = np.maximum.reduceat(np.bincount(item, score * common, len(texts)), np.arange(0, len(texts), BLOCK_ITEMS))
    cells = (term * n_blocks + item // BLOCK_ITEMS)[~common]
    by_cell = np.argsort(cells, kind="stable")
    cell, first = np.unique(cells[by_cell], return_index=True)
    return ItemIndex(
        ids=items.column("item_id").to_pylist(),
        terms=terms,
        item_first=item_first,
        item_term=term,
        item_score=score,
        block_first=np.searchsorted(cell, np.arange(len(terms) + 1) * n_blocks),
        block=cell % n_blocks,
        block_best=np.maximum.reduceat(score[~common][by_cell], first),
        common_most=common_most,
        parts=[[(size := min(SHINGLE, len(p)), _runs(p, size)) for p in both if len(p)] for both in parts],
        longest=int(lengths.max()),
    )


def _promising(index: ItemIndex, term: np.ndarray, piece: np.ndarray, goes_on: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pieces, and blocks of which an item may reach the threshold in that
    piece and the next; ``goes_on`` tells whether the next is of the same text."""
    n_blocks, n_pieces = len(index.common_most), len(goes_on)
    width = np.diff(index.block_first)[term]
    cost = np.cumsum(np.bincount(piece, width, n_pieces) + n_blocks)
    begin = 0
    while begin < n_pieces:
        spent = cost[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(cost, spent + SUMS)))
        low, high = np.searchsorted(piece, [begin, end + 1])
        wide = width[low:high]
        at = np.arange(wide.sum()) + np.repeat(index.block_first[term[low:high]] - np.cumsum(wide) + wide, wide)
        cell = np.repeat(piece[low:high] - begin, wide) * n_blocks + index.block[at]
        sums = np.bincount(cell, index.block_best[at], (end - begin + 1) * n_blocks).reshape(-1, n_blocks)
        most = sums[:-1] + sums[1:] * goes_on[begin:end, None] + index.common_most
        enough = most >= THRESHOLD - 1e-6
        for k in np.flatnonzero(enough.any(axis=1)):
            yield begin + int(k), np.flatnonzero(enough[k])
        begin = end


def search(index: ItemIndex, texts: pa.Array) -> list[tuple[int, int, float, float]]:
    """(text, item, score, overlap) for all items that a text contains."""
    words = hashed_words(texts, PUNCTUATION)
    h, first = words.hashes, words.first
    if not len(h):
        return []
    term = np.searchsorted(index.terms, h).clip(max=len(index.terms) - 1)
    known = index.terms[term] == h
    # A passage is two pieces as long as the longest item: each item fits in one.
    step = max(index.longest, PIECE_WORDS)
    pieces = -(-np.diff(first) // step)
    text = np.repeat(np.arange(len(pieces)), pieces)
    piece_first = np.cumsum(pieces) - pieces
    begin = first[text] + step * (np.arange(len(text)) - piece_first[text])
    goes_on = np.append(text[1:] == text[:-1], False)
    searched = np.flatnonzero(known & (np.diff(index.block_first)[term] > 0))
    piece = np.searchsorted(begin, searched, side="right") - 1
    best, own = {}, np.zeros(len(index.terms), dtype=bool)
    for p, blocks in _promising(index, term[searched], piece, goes_on):
        here = slice(begin[p], min(begin[p] + 2 * step, first[text[p] + 1]))
        present = term[here][known[here]]
        own[present] = True
        passage = cache(partial(_runs, h[here]))
        # Blocks close to each other are scored together.
        for near in np.split(blocks, np.flatnonzero(np.diff(blocks) > NEAR_BLOCKS) + 1):
            start = int(near[0]) * BLOCK_ITEMS
            items = index.item_first[start : (int(near[-1]) + 1) * BLOCK_ITEMS + 1]
            entries = slice(items[0], items[-1])
            scores = np.add.reduceat(index.item_score[entries] * own[index.item_term[entries]], items[:-1] - items[0])
            for k in np.flatnonzero(scores >= THRESHOLD):
                item = start + int(k)
                overlap = _overlap(index.parts[item], passage)
                if overlap >= OVERLAP:
                    best[text[p], item] = max(best.get((text[p], item), (0.0, 0.0)), (float(scores[k]), overlap))
        own[present] = False
    return [(int(t), i, *found) for (t, i), found in best.items()]


def _item_terms(items: DataFrame) -> DataFrame:
    """Each distinct word of each item: item (a hash), term, and on one row per
    item its length in words."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, parts in zip(batch.column("item"), _item_words(batch)):
                text = np.concatenate(parts)
                terms = np.unique(text).view(np.int64)
                length = pa.array([len(text)] + [None] * (len(terms) - 1), pa.int64())
                if len(terms):
                    yield pa.RecordBatch.from_arrays([pa.repeat(name, len(terms)), pa.array(terms), length], names=["item", "term", "length"])

    return items.select("item", "question", "answer").mapInArrow(emit, "item long, term long, length long")


def contaminated_documents(
    docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", index_words: int = INDEX_WORDS
) -> DataFrame:
    """One row per document and test item it contains: key, item_id, score
    (share of the item's BM25 score) and overlap (share of its word shingles).

    ``items`` has item_id, question and answer; either text may be null or
    empty. Whole texts are searched. Null or blank texts and items without
    words match nothing; repeated rows give repeated results. Items of more than
    ``index_words`` words in all are searched in several passes, with the same
    scores.
    """
    plain = docs.select(F.col(key), F.col(text).alias("text"))
    kind, item_kind = plain.schema[0].dataType, items.schema["item_id"].dataType
    schema = StructType().add(key, kind).add("item_id", item_kind).add("score", "double").add("overlap", "double")
    item_arrow = to_arrow_type(item_kind)
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in ("question", "answer")]
    indexed = items.select("item_id", *texts, F.xxhash64("item_id", "question", "answer").alias("item"))
    terms = reliable_checkpoint(_item_terms(indexed))
    found_in = terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_items, n_words = terms.agg(F.count("length"), F.coalesce(F.sum("length"), F.lit(0))).first()
    passes = -(-n_words // index_words)
    results = []
    for k in range(passes):
        # Only one bounded share of the items is in memory at a time.
        share = F.pmod("item", F.lit(passes)) == k
        own = terms.where(share)
        having_words = indexed.join(own.select("item").distinct(), "item", "left_semi").toArrow()
        if not having_words.num_rows:
            continue
        index = build_index(having_words, found_in.join(own.select("term").distinct(), "term", "left_semi").toArrow(), n_items, n_words / n_items)
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def find(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, "text"):
                    found = search(shared.value, part.column(1))
                    rows, hits, scores, overlaps = zip(*found) if found else ((), (), (), ())
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column(0).take(pa.array(rows, pa.int64())),
                            pa.array([shared.value.ids[i] for i in hits], item_arrow),
                            pa.array(scores, pa.float64()),
                            pa.array(overlaps, pa.float64()),
                        ],
                        names=[key, "item_id", "score", "overlap"],
                    )

        results.append(plain.mapInArrow(find, schema))
    return reduce(DataFrame.unionByName, results) if results else docs.sparkSession.createDataFrame([], schema)


def with_answers(items: DataFrame, text: str = "text", answer: str = "answer") -> DataFrame:
    """Test items as (item_id, question, answer).

    Only a benchmark with an answer column has answers that must be found by
    themselves. Without one, the whole text of an item is its question.
    """
    given = F.col(answer) if answer in items.columns else F.lit("")
    return items.select("item_id", *[F.coalesce(c, F.lit("")).alias(n) for c, n in ((F.col(text), "question"), (given, "answer"))])
