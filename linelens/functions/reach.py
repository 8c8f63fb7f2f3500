"""Values that travel along the edges of large directed graphs.

Nodes are numbers. Every function returns tables stored under the session's
checkpoint root.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import remove_stored, stored

# Edges that one task works on at a time (five numbers each).
BLOCK_EDGES = 2_000_000


def _shuffled(nodes: DataFrame) -> DataFrame:
    """``nodes`` for a join that never collects them: a table of numbers is small as a
    file but several times as large once broadcast, and these joins come in every round."""
    return nodes.hint("merge")


def _settle(edges: pd.DataFrame) -> pd.DataFrame:
    """Raise the values of one block's nodes until none of its edges can raise
    another, and return those that rose. Only edges into nodes that have just
    risen are looked at again."""
    nodes, ends = np.unique(np.concatenate([edges["src"], edges["dst"]]), return_inverse=True)
    src, dst = ends[: len(edges)], ends[len(edges) :]
    values = np.empty(len(nodes), dtype=np.int64)
    values[src], values[dst] = edges["src_value"], edges["dst_value"]
    before = values.copy()
    order = np.argsort(dst, kind="stable")
    src, gain = src[order], edges["gain"].to_numpy()[order]
    first = np.searchsorted(dst[order], np.arange(len(nodes) + 1))
    risen = np.arange(len(nodes))
    while len(risen):
        counts = first[risen + 1] - first[risen]
        at = np.arange(counts.sum()) + np.repeat(first[risen] - (np.cumsum(counts) - counts), counts)
        offers = np.repeat(values[risen], counts) + gain[at]
        better = offers > values[src[at]]
        np.maximum.at(values, src[at[better]], offers[better])
        risen = np.unique(src[at[better]])
    up = values > before
    return pd.DataFrame({"node": nodes[up], "value": values[up]})


def highest_reachable(edges: DataFrame, values: DataFrame, block_edges: int = BLOCK_EDGES) -> tuple[DataFrame, str]:
    """The largest values that nodes can take over from those they lead to.

    ``edges`` (src, dst, gain) let src have the value of dst plus ``gain``;
    ``values`` (node, value) holds every node's own value. Gains must be 0 on
    circles. Edges are dealt evenly into blocks of bounded size; each round
    settles every block on its own and then merges what the blocks found, until
    nothing rises, however long the paths are. Returns (table, its folder).
    """
    spark = edges.sparkSession
    blocks = max(1, -(-edges.count() // block_edges))
    dealt = edges.withColumn("block", F.pmod(F.xxhash64("src", "dst"), F.lit(blocks)).cast("int"))
    current, path = stored(values, "node-values")
    while True:
        sides = dealt.join(_shuffled(current.toDF("src", "src_value")), "src").join(_shuffled(current.toDF("dst", "dst_value")), "dst")
        found = sides.groupBy("block").applyInPandas(lambda rows: _settle(rows), "node long, value long")
        risen, found_path = stored(found, "risen-values")
        any_rose = not risen.isEmpty()
        if any_rose:
            merged = current.unionByName(risen).groupBy("node").agg(F.max("value").alias("value"))
            last, (current, path) = path, stored(merged, "node-values")
            remove_stored(spark, last)
        remove_stored(spark, found_path)
        # A single block has seen every edge, so it is settled at once.
        if not any_rose or blocks == 1:
            return current, path


def circle_groups(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Groups of nodes that can reach each other along ``edges`` (src, dst):
    (node, circle), for nodes in groups of two or more.

    Every node learns the largest node that it can reach and the largest that
    can reach it. Where both are the same, the node lies on a circle with it.
    Edges between nodes that differ in either can't lie on a circle and are
    dropped; the rest goes round again. A circle's nodes always agree, so none
    is cut.
    """
    spark = edges.sparkSession
    left, path = stored(edges.where(F.col("src") != F.col("dst")).select("src", "dst"), "open-edges")
    groups = []
    while not left.isEmpty():
        own = left.select(F.explode(F.array("src", "dst")).alias("node")).distinct().withColumn("value", F.col("node"))
        forward = left.withColumn("gain", F.lit(0).cast("long"))
        down, down_path = highest_reachable(forward, own, block_edges)
        up, up_path = highest_reachable(forward.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "gain"), own, block_edges)
        both, both_path = stored(down.toDF("node", "down").join(_shuffled(up.toDF("node", "up")), "node"), "reach")
        groups.append(both.where(F.col("down") == F.col("up")).select("node", F.col("down").alias("circle")))
        unsettled = both.where(F.col("down") != F.col("up"))
        last = path
        left, path = stored(
            left.join(_shuffled(unsettled.toDF("src", "down", "up")), "src")
            .join(_shuffled(unsettled.toDF("dst", "down", "up")), ["dst", "down", "up"])
            .select("src", "dst"),
            "open-edges",
        )
        for done in (last, down_path, up_path):
            remove_stored(spark, done)
    if not groups:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("circle")).limit(0)
    return reduce(DataFrame.unionByName, groups)
