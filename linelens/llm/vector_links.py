"""Near-duplicate embeddings, found by binary codes of randomly rotated vectors.

A vector is rotated at random and reduced to the signs of its coordinates,
together with one correction factor: the inner product of the vector and its
code. The factor turns an inner product with the code into an unbiased
estimate of the inner product with the vector, with a known error bound. Pairs
whose bound stays below the threshold are settled by their codes; all others
are computed exactly in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import component_labels
from ..functions.lookups import sized
from ..session import reliable_checkpoint
from .cells import links_in_groups, roots_of
from .words import mixed

# Share of pairs at the threshold itself that meet in a bucket; closer pairs
# are found more often, and groups of them also through each other.
FOUND = 0.995
# Standard errors between an estimate and its confidence bound.
DEVIATIONS = 4.0
# Code bits a vector travels with while candidates are sought.
CODE_BITS = 256
# Members of a bucket that are compared with each other at once.
BLOCK = 256
# Vectors per part of a group in one comparing task.
CELL_VECTORS = 4_000


def rotations(dimension: int, count: int, seed: int = 7) -> np.ndarray:
    """``count`` random rotations of a space: (count, dimension, dimension)."""
    rng = np.random.default_rng(seed)
    return np.stack([np.linalg.qr(rng.standard_normal((dimension, dimension)))[0] for _ in range(count)])


def tables_needed(key_bits: int, similarity: float, found: float = FOUND) -> int:
    """Number of hash tables of ``key_bits`` code bits so that a pair at
    ``similarity`` shares a bucket in one of them with probability ``found``."""
    same = (1 - math.acos(similarity) / math.pi) ** key_bits
    return math.ceil(math.log(1 - found) / math.log(1 - same))


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Usable rows of a list column and their vectors scaled to length one, in
    double precision. A row is usable if it is not null or empty, has no null
    or non-finite component and is not all zeros. Rows of another length than
    the first usable one raise an error."""
    rows, out = [], []
    for k, v in enumerate(vectors.to_pylist()):
        if v and None not in v:
            v = np.array(v, dtype=np.float64)
            top = np.abs(v).max()
            if np.isfinite(top) and top > 0:
                v = v / top  # squares of very large or small values stay finite
                rows.append(k)
                out.append(v / np.linalg.norm(v))
    if len({len(v) for v in out}) > 1:
        raise ValueError("embeddings differ in length")
    return np.array(rows, dtype=np.int64), np.array(out)


def _close_in_bucket(codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Root of every member among the members its code is close to, and which
    members must meet those of other tasks.

    Members are taken in blocks. A block is compared within itself and with
    the leaders of earlier blocks: the first of each group found so far. In a
    dense bucket nearly all members have the same leader, so the work grows
    with the members and not with their square.
    """
    root, leaders = np.arange(len(codes)), np.zeros(0, dtype=np.int64)
    for start in range(0, len(codes), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(codes)))
        against = np.concatenate([leaders, block])
        apart = np.bitwise_count(codes[block][:, None, :] ^ codes[against][None, :, :]).sum(axis=2, dtype=np.int32)
        left, right = np.nonzero(apart <= most)
        local = roots_of(len(against), left + len(leaders), right)
        root[against] = against[local]
        leaders = against[np.unique(local)]
    while (root[root] != root).any():
        root = root[root]
    return root, leaders


def _linked(keys: np.ndarray, nodes: np.ndarray, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of nodes with equal keys and close codes, and the rows that must
    meet further members of their buckets."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    sizes = np.diff([*first, len(keys)])
    small = np.repeat(sizes <= 8, sizes)
    links, stay = [np.zeros((0, 2), dtype=np.int64)], [order[small]]
    for gap in range(1, 8):  # all pairs of the small buckets, one distance at a time
        at = np.flatnonzero((keys[gap:] == keys[:-gap]) & small[gap:])
        left, right = order[at], order[at + gap]
        close = np.bitwise_count(codes[left] ^ codes[right]).sum(axis=1) <= most
        links.append(np.stack([nodes[left[close]], nodes[right[close]]], axis=1))
    for start, size in zip(first[sizes > 8], sizes[sizes > 8]):
        rows = order[start : start + size]
        root, leaders = _close_in_bucket(codes[rows], most)
        links.append(np.stack([nodes[rows], nodes[rows[root]]], axis=1)[root != np.arange(size)])
        stay.append(rows[leaders])
    return np.concatenate(links), np.concatenate(stay)


def _rows(links: np.ndarray, keys: np.ndarray, nodes: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
    """Links found so far, followed by members that go on under their bucket."""
    code = pa.array([None] * len(links) + [c.tobytes() for c in codes], pa.binary())
    other = pa.concat_arrays([pa.array(links[:, 1]), pa.nulls(len(nodes), pa.int64())])
    bucket = mixed(links.sum(axis=1).view(np.uint64)).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate([bucket, keys])), pa.array(np.concatenate([links[:, 0], nodes])), code, other],
        names=["bucket", "node", "code", "other"],
    )


def similar_vectors(vectors: DataFrame, similarity: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per input row: key, n_links, component_id, kept.

    Two vectors link when their cosine in double precision is at least
    ``similarity``. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest key reachable by links, the vector's own
    included, and ``kept`` marks the vector that has it.

    Vectors that are null, empty or zero, or that hold a null or non-finite
    component, link with nothing, nor do rows with a null key. Rows that
    repeat a key are one vector. Reported links are exact; a pair at the
    threshold is found with probability FOUND at least.
    """
    plain = vectors.select(F.col(key).cast("long").alias("node"), F.col(vector).alias("vector"))
    usable = plain.where(F.col("node").isNotNull() & (F.size("vector") > 0))
    n, dimension = usable.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    key_bits = max(8, math.ceil(math.log2(n + 1)))
    tables = tables_needed(key_bits, similarity)
    turns = rotations(dimension, -(-max(CODE_BITS, tables * key_bits) // dimension))
    angle = math.acos(similarity) / math.pi
    most = int(CODE_BITS * angle + DEVIATIONS * math.sqrt(CODE_BITS * angle * (1 - angle)))
    shared = plain.sparkSession.sparkContext.broadcast(turns)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Codes of each vector under every table's key. Vectors of a batch
        that share a bucket are compared here, and only leaders go on."""
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                rows, units = unit_vectors(part.column(1))
                if not len(rows):
                    continue
                nodes = part.column(0).to_numpy()[rows]
                signs = np.concatenate([units @ turn > 0 for turn in shared.value], axis=1)
                codes = np.packbits(signs[:, :CODE_BITS], axis=1).view(np.uint64)
                weights = np.uint64(1) << np.arange(key_bits, dtype=np.uint64)
                for table in range(tables):
                    bits = signs[:, table * key_bits : (table + 1) * key_bits]
                    keys = mixed((bits * weights).sum(axis=1, dtype=np.uint64) ^ mixed(np.full(1, table, dtype=np.uint64)))
                    links, stay = _linked(keys, nodes, codes, most)
                    yield _rows(np.unique(links, axis=0), keys[stay].view(np.int64), nodes[stay], codes[stay])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the members that are left in each bucket; rows arrive
        sorted by bucket. The last bucket of a batch may go on in the next, so
        its members, or its leaders if it is dense, are carried along."""
        keys, nodes, codes = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, CODE_BITS // 64), np.uint64)
        for batch in filter(len, batches):
            known = batch.filter(batch.column("other").is_valid())
            yield known.select(["node", "other"])
            new = batch.filter(batch.column("other").is_null())
            if not len(new):
                continue
            keys = np.concatenate([keys, new.column("bucket").to_numpy()])
            nodes = np.concatenate([nodes, new.column("node").to_numpy()])
            codes = np.concatenate([codes, np.frombuffer(b"".join(new.column("code").to_pylist()), np.uint64).reshape(len(new), -1)])
            links, stay = _linked(keys, nodes, codes, most)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], names=["node", "other"])
            on = np.sort(stay[keys[stay] == keys[-1]])
            keys, nodes, codes = keys[on], nodes[on], codes[on]

    coded = usable.mapInArrow(bucket, "bucket long, node long, code binary, other long")
    near = coded.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(meet, "node long, other long")
    groups = reliable_checkpoint(component_labels(near.select(F.col("node").alias("u"), F.col("other").alias("v"))))
    members = reliable_checkpoint(
        usable.join(sized(groups), "node")
        .dropDuplicates(["node"])
        .select(F.col("component").alias("group"), "node", F.lit(1).cast("long").alias("copies"), F.lit(1).alias("size"), "vector")
    )

    def compare(cell: pa.Table, rows: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        good, units = unit_vectors(cell.column("vector").combine_chunks())
        place = np.full(len(cell), -1)
        place[good] = np.arange(len(good))
        rows, others = rows[place[rows] >= 0], others[place[others] >= 0]
        turned = units @ shared.value[0]
        code = np.where(turned > 0, 1.0, -1.0) / math.sqrt(dimension)
        factor = (turned * code).sum(axis=1)
        bound = DEVIATIONS * np.sqrt((1 - factor**2).clip(0) / max(1, dimension - 1)) / factor
        found = [np.zeros((2, 0), dtype=np.int64)]
        for start in range(0, len(rows), 256):
            block = rows[start : start + 256]
            a, b = place[block], place[others]
            estimate = (code[a] @ turned[b].T) / factor[a][:, None]
            left, right = np.nonzero(estimate + bound[a][:, None] >= similarity)
            for k in range(0, len(left), 50_000):  # exact inner products of the undecided pairs
                i, j = left[k : k + 50_000], right[k : k + 50_000]
                linked = np.einsum("ij,ij->i", units[a[i]], units[b[j]]) >= similarity
                found.append(np.stack([block[i[linked]], others[j[linked]]]))
        return tuple(np.concatenate(found, axis=1))

    links = links_in_groups(members, compare, CELL_VECTORS)
    return plain.select("node").join(links, "node", "left").select(
        F.col("node").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
        (F.col("node") == F.coalesce("component", "node")).alias("kept"),
    )
