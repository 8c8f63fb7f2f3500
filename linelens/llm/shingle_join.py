"""Documents whose word-shingle sets overlap, by an exact partition join.

The universe of shingles is hashed into segments. Two sets that are similar
enough differ in at most h shingles, so with more than h segments some segment
is the same in both, and a segment that may differ by one shingle counts for
two. Sets are indexed by these segments only, and whatever meets there is
compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import component_labels
from ..functions.lookups import sized
from ..session import reliable_checkpoint
from .cells import links_in_groups
from .words import hashed_words, mixed, shingles, slices

# A shingle in more than this share of the texts is left out of the segments.
FREQUENT = 0.002
# Index entries that are matched at a time.
BUCKET_ENTRIES = 500_000
# Index entries that an indexing task holds at a time before it passes them on.
HELD_ENTRIES = 500_000
# Bytes of an entry that travel; the bucket stands for further bits.
KEY_BYTES = 6
# Shingles that one comparing task holds per part of a group.
CELL_SHINGLES = 1_000_000


def size_bands(largest: int, percent: int) -> list[int]:
    """First size of each band, so that sets similar to one of a band's sets
    and not smaller lie in the same band or the next."""
    bands = [1, 2]
    while bands[-1] <= largest + 1:
        bands.append(max(bands[-1] + 1, (bands[-1] - 1) * 100 // percent + 1))
    return bands


@dataclass(frozen=True)
class Allocation:
    """How the sets of one size band are indexed: the first ``near`` segments
    also by all their subsets that lack one shingle, the other ``same``
    segments only as they are. Up to ``spare`` matches may be empty segments."""

    same: int
    near: int
    spare: int


def allocate(smallest: int, difference: int, sets: int) -> Allocation:
    """The cheapest allocation that finds all pairs differing in at most
    ``difference`` shingles, for ``sets`` sets of at least ``smallest``.

    The cost is the number of index entries plus that of the comparisons
    which chance matches of empty segments would cause.
    """
    best, least = None, math.inf
    for spare in range(0, 40):
        needed = difference + 1 + spare
        for near in sorted({0, 1, 2, 3, 4, needed // 4, needed // 2}):
            same = needed - 2 * near
            if same < 0:
                continue
            mean = smallest / (same + near)
            empty = math.exp(-mean)
            expected = same * empty + 2 * near * empty * (1 + mean)
            # Poisson tail: sets with more than ``spare`` empty matches.
            within = sum(math.exp(-expected + k * math.log(expected) - math.lgamma(k + 1)) for k in range(spare + 1)) if expected > 0 else 1.0
            astray = sets * max(0.0, 1 - within) if same + near > 1 else 0.0
            cost = sets * (same + near * (1 + mean)) + 50 * astray**2
            if cost < least:
                best, least = Allocation(same, near, spare), cost
    return best


def segment_entries(values: np.ndarray, band: int, plan: Allocation, frequent: np.ndarray) -> np.ndarray:
    """Index entries of one set in one band, as 64-bit hashes."""
    if len(frequent):
        at = np.searchsorted(frequent, values).clip(max=len(frequent) - 1)
        values = values[frequent[at] != values]
    segments = plan.same + plan.near
    segment = (mixed(values ^ np.uint64(band)) % np.uint64(segments)).astype(np.int64)
    element = mixed(values)
    sums = np.zeros(segments, dtype=np.uint64)
    np.add.at(sums, segment, element)
    sizes = np.bincount(segment, minlength=segments)
    empty = sizes == 0
    kept = np.ones(segments, dtype=bool)
    inner = segment < plan.near
    lacking = sums[segment[inner]] - element[inner]
    where = segment[inner]
    if empty[plan.near :].sum() + 2 * (sizes[: plan.near] <= 1).sum() <= plan.spare:
        kept = ~empty
        full = sizes[where] > 1
        lacking, where = lacking[full], where[full]
    names = np.concatenate([np.flatnonzero(kept), where]).astype(np.uint64) + np.uint64(band << 32)
    return mixed(np.concatenate([sums[kept], lacking]) ^ mixed(names))


def packed(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of 64-bit values, one after another."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """All values of a binary column of ``packed`` values."""
    data = np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8).reshape(-1, width)
    values = np.zeros((len(data), 8), dtype=np.uint8)
    values[:, :width] = data
    return values.view("<i8").ravel()


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, first = shingles(hashed_words(texts), words)
    for a, b in zip(first, first[1:]):
        yield np.unique(hashes[a:b])


def in_runs(found: Iterable[tuple[int, np.ndarray]], most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The entries of many sets and the set that each belongs to, about ``most`` at a time."""
    nodes, entries, held = [], [], 0
    for node, some in found:
        nodes.append(node)
        entries.append(some)
        held += len(some)
        if held >= most:
            yield np.concatenate(entries), np.repeat(np.array(nodes, dtype=np.int64), list(map(len, entries)))
            nodes, entries, held = [], [], 0
    if held:
        yield np.concatenate(entries), np.repeat(np.array(nodes, dtype=np.int64), list(map(len, entries)))


@dataclass(frozen=True)
class SetIndex:
    """How sets are indexed, and how their entries are dealt into buckets and packed."""

    words: int
    percent: int
    bands: np.ndarray
    plans: list[Allocation]
    common: np.ndarray
    buckets: int
    lowest: int
    node_bytes: int

    def entries(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
        """Each set's node with its index entries, once for each band it is indexed in."""
        for batch in batches:
            for part in slices(batch, "text"):
                for node, values in zip(part.column(0).to_pylist(), _sets(part.column(1), self.words)):
                    if not len(values):
                        continue
                    band = int(np.searchsorted(self.bands, len(values), side="right")) - 1
                    yield node, segment_entries(values, band, self.plans[band], self.common)
                    if band and -(-self.percent * len(values) // 100) < self.bands[band]:
                        yield node, segment_entries(values, band - 1, self.plans[band - 1], self.common)

    def rows(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Index entries of every set: bucket, entries, nodes, pairs.

        Entries are handled in runs of about HELD_ENTRIES, so a task's memory
        doesn't grow with its batches. Sets of a run that share an entry are
        linked here, and only the first of them goes on to meet the others.
        Entries travel packed, one row per bucket: they are most of what this
        join moves, and as rows of their own they would take twice the room."""
        for entry, owner in in_runs(self.entries(batches), HELD_ENTRIES):
            order = np.lexsort([owner, entry])
            entry, owner = entry[order], owner[order]
            first = np.ones(len(entry), dtype=bool)
            first[1:] = entry[1:] != entry[:-1]
            heads, again = np.flatnonzero(first), np.flatnonzero(~first)
            head, again = owner[heads[np.searchsorted(heads, again) - 1]], owner[again]
            pairs = np.unique(np.stack([again, head], axis=1)[again != head], axis=0)
            entry, owner = entry[first], owner[first]
            bucket = ((entry >> np.uint64(32)) * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int64)
            starts = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*starts[1:], len(entry)]
            width = self.node_bytes
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(bucket[starts], pa.int32()),
                    pa.array([packed(entry[a:b], KEY_BYTES) for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([packed(owner[a:b] - self.lowest, width) for a, b in zip(starts, ends)], pa.binary()),
                    pa.array([packed(p.ravel() - self.lowest, width) for p in np.array_split(pairs, len(starts))], pa.binary()),
                ],
                names=["bucket", "entries", "nodes", "pairs"],
            )


def _shared_counts(values: list[np.ndarray], rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Number of shared shingles between each of ``rows`` and each of ``others``."""
    owner = np.repeat(np.arange(len(values)), [len(v) for v in values])
    _, name, times = np.unique(np.concatenate(values), return_inverse=True, return_counts=True)
    shared = times[name] > 1
    owner, name = owner[shared], np.cumsum(times > 1)[name[shared]] - 1
    order = np.argsort(name, kind="stable")
    owner, name = owner[order], name[order]
    out = np.zeros((len(rows), len(others)), dtype=np.float32)
    width = max(256, 4_000_000 // len(values))
    for start in range(0, int(name[-1]) + 1 if len(name) else 0, width):
        a, b = np.searchsorted(name, [start, start + width])
        held = np.zeros((len(values), width), dtype=np.float32)
        held[owner[a:b], name[a:b] - start] = 1
        out += held[rows] @ held[others].T
    return out


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: key, n_shingles, n_links, component_id.

    A text's set holds its distinct runs of ``words`` words, or all its words
    as one run if they are fewer. Two documents link when 100 * (shared
    shingles) >= percent * (shingles of either). ``n_links`` counts the other
    documents linked directly and ``component_id`` is the smallest key
    reachable by links, the document's own included.

    A null or blank text has no shingles and links with nothing, nor does a
    row with a null key. Rows that repeat a key are one document.
    """
    plain = docs.select(F.col(key).cast("long").alias("node"), F.col(text).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and fingerprint of each set, and counts of the shingles frequent in a batch."""
        names = ["node", "n_shingles", "mark", "check", "frequent", "times"]
        for batch in filter(len, batches):
            sizes, marks, checks, seen = [], [], [], []
            for part in slices(batch, "text"):
                for values in _sets(part.column(1), words):
                    sizes.append(len(values))
                    marks.append(int(mixed(values).sum()) if len(values) else 0)
                    checks.append(int(mixed(values ^ np.uint64(0x5BD1E995)).sum()) if len(values) else 0)
                    seen.append(values)
            distinct, times = np.unique(np.concatenate(seen), return_counts=True)
            often = times > max(3, FREQUENT * len(seen))
            columns = [np.array(x, dtype=np.uint64).view(np.int64) for x in (marks, checks)]
            # A batch's counts travel on its first row.
            lists = [pa.array([x] + [None] * (len(sizes) - 1), pa.list_(pa.int64())) for x in (distinct[often].view(np.int64), times[often])]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *map(pa.array, columns), *lists], names=names)

    measured = reliable_checkpoint(
        plain.mapInArrow(
            measure, "node long, n_shingles long, mark long, check long, frequent array<long>, times array<long>"
        )
    )
    filled = measured.where((F.col("n_shingles") > 0) & F.col("node").isNotNull())
    # Equal sets are one node of the join; their rows are never paired up.
    classes = reliable_checkpoint(
        filled.groupBy("n_shingles", "mark", "check").agg(F.min("node").alias("first"), F.count_distinct("node").alias("copies"))
    )
    links = _class_links(plain, measured, classes, words, percent)
    found = classes.join(links, classes["first"] == links["node"], "left").select(
        "n_shingles", "mark", "check", "first", (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"), "component"
    )
    # Most classes have one row, so this join is as even as the documents.
    return measured.join(found, ["n_shingles", "mark", "check"], "left").select(
        F.col("node").alias(key),
        "n_shingles",
        F.when(F.col("node").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).alias("n_links"),
        F.when(F.col("node").isNotNull(), F.coalesce("component", "first", "node")).alias("component_id"),
    )


def _class_links(plain: DataFrame, measured: DataFrame, classes: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between different sets, each under its first key: (node, n_links, component)."""
    bands, plans, expected = _plans(classes, percent)
    buckets = max(1, expected // BUCKET_ENTRIES)
    lowest, highest = classes.agg(F.min("first"), F.max("first")).first()
    lowest, highest = lowest or 0, highest or 0
    node_bytes = max(1, -(-(highest - lowest).bit_length() // 8))
    counts = measured.select(F.explode(F.arrays_zip("frequent", "times")).alias("s")).groupBy("s.frequent").agg(F.sum("s.times").alias("n"))
    # At most (2 * mean set size / FREQUENT) shingles pass, whatever the number of texts.
    counts = counts.where(F.col("n") >= FREQUENT / 2 * measured.count()).select("frequent").toArrow()
    common = np.sort(counts.column(0).to_numpy().view(np.uint64))
    shared = plain.sparkSession.sparkContext.broadcast(SetIndex(words, percent, bands, plans, common, buckets, lowest, node_bytes))
    marks = ["n_shingles", "mark", "check"]
    copies = reliable_checkpoint(measured.join(classes, marks).where(F.col("node") != F.col("first")).select("node").distinct())
    firsts = plain.where(F.col("node").isNotNull()).join(sized(copies), "node", "left_anti")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return shared.value.rows(batches)

    def meet(rows: pa.Table) -> pa.Table:
        """Link the sets of a bucket that share an entry, each to the one before."""
        entry, node = unpacked(rows["entries"], KEY_BYTES), unpacked(rows["nodes"], node_bytes)
        order = np.lexsort([node, entry])
        entry, node = entry[order], node[order]
        same = np.flatnonzero((entry[1:] == entry[:-1]) & (node[1:] != node[:-1]))
        met = np.stack([node[same], node[same + 1]], axis=1)
        met = np.unique(np.concatenate([met, unpacked(rows["pairs"], node_bytes).reshape(-1, 2)]), axis=0) + lowest
        return pa.table({"u": met[:, 0], "v": met[:, 1]})

    met = firsts.mapInArrow(index, "bucket int, entries binary, nodes binary, pairs binary")
    groups = component_labels(met.groupBy("bucket").applyInArrow(meet, "u long, v long"))
    groups = groups.join(classes.select(F.col("first").alias("node"), "copies"), "node")
    groups = reliable_checkpoint(groups.groupBy("node").agg(F.first("component").alias("group"), F.max("copies").alias("copies")))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values = [v.view(np.int64) for v in _sets(part.column(3), words)]
                size = [max(len(v), 500) for v in values]  # also bounds the members of a cell
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], pa.array(size, pa.int64()), pa.array(values, pa.list_(pa.int64()))],
                    names=["node", "group", "copies", "size", "shingles"],
                )

    members = firsts.join(sized(groups), "node").select("node", "group", "copies", "text")
    members = reliable_checkpoint(
        members.mapInArrow(fetch, "node long, group long, copies long, size long, shingles array<long>")
    )

    def compare(cell: pa.Table, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        column = cell.column("shingles").combine_chunks()
        flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
        values = [flat[a:b] for a, b in zip(offsets, offsets[1:])]
        sizes = np.diff(offsets)
        both = _shared_counts(values, rows, others)
        either = sizes[rows][:, None] + sizes[others][None, :] - both
        left, right = np.nonzero((100 * both >= percent * either) & (both > 0))
        return rows[left], others[right]

    return links_in_groups(members, compare, CELL_SHINGLES)


def _plans(classes: DataFrame, percent: int) -> tuple[np.ndarray, list[Allocation], int]:
    """The size bands, the allocation of each and about how many index entries
    they make in all, from the number of sets by size."""
    step = 8  # per doubling of the size, so there are few rows however large the sets are
    sizes = classes.groupBy(F.floor(F.log2("n_shingles") * step).alias("k")).agg(
        F.count(F.lit(1)).alias("n"), F.max("n_shingles").alias("largest")
    )
    rows = sizes.collect()
    bands = size_bands(max([1, *(r["largest"] for r in rows)]), percent)
    plans, entries = [], 0
    for low, after in zip(bands, bands[1:]):
        reach = after * 100 / percent
        sets = sum(r["n"] for r in rows if 2 ** ((r["k"] + 1) / step) > low and 2 ** (r["k"] / step) <= reach)
        plan = allocate(low, (100 - percent) * (after - 1) // percent, max(1, sets))
        plans.append(plan)
        entries += sets * (plan.same + plan.near * (1 + after // (plan.same + plan.near)))
    return np.array(bands), plans, entries
