"""Comparing the members of groups pair by pair in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import component_labels
from ..functions.lookups import sized
from ..session import reliable_checkpoint


def roots_of(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n items, the first item it is connected to by the given links."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        after = root.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        np.minimum.at(after, root[left], low)
        np.minimum.at(after, root[right], low)
        after = after[after]
        if (after == root).all():
            return root
        root = after


def links_in_groups(
    members: DataFrame, compare: Callable[[pa.Table, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], cell_size: int
) -> DataFrame:
    """Compare all members of each group: (node, n_links, component).

    ``members`` is a stored table with the columns group, node (long), copies
    (how many records the node stands for), size (its share of a task's
    memory) and whatever ``compare`` reads. A group larger than ``cell_size``
    is dealt into parts and every two parts meet in one task, so no task
    holds more than two parts and every pair is compared exactly once. Tasks
    return one row per member, never pairs.

    ``compare(table, rows, others)`` gets a cell's members and the two sets of
    rows to compare, and returns the linked (row, other) index arrays.
    ``n_links`` counts linked records, further copies of the node included;
    ``component`` is the smallest node reachable by links.
    """
    groups = members.groupBy("group").agg(
        F.count(F.lit(1)).alias("_n"), F.ceil(F.sum("size") / cell_size).cast("int").alias("_parts")
    )
    groups = reliable_checkpoint(groups.where(F.col("_n") > 1).select("group", "_parts"))
    part = F.pmod(F.xxhash64("node"), F.col("_parts")).cast("int")
    dealt = members.join(sized(groups), "group").select("*", part.alias("_part"))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_other"))
    dealt = dealt.withColumns({"_a": F.least("_part", "_other"), "_b": F.greatest("_part", "_other")}).drop("_other", "_parts")

    def link(cell: pa.Table) -> pa.Table:
        node, copies = cell.column("node").to_numpy(), cell.column("copies").to_numpy()
        part, a, b = cell.column("_part").to_numpy(), cell.column("_a")[0].as_py(), cell.column("_b")[0].as_py()
        rows = np.arange(len(node))
        left, right = compare(cell, rows[part == a], rows[part == b])
        if a == b:
            once = left < right
            left, right = left[once], right[once]
        links = np.bincount(left, copies[right], len(node)) + np.bincount(right, copies[left], len(node))
        root = roots_of(len(node), left, right)
        return pa.table({"node": node, "links": links.astype(np.int64), "root": node[root]})

    linked = reliable_checkpoint(dealt.groupBy("group", "_a", "_b").applyInArrow(link, "node long, links long, root long"))
    labels = component_labels(linked.select(F.col("node").alias("u"), F.col("root").alias("v")))
    totals = linked.groupBy("node").agg(F.sum("links").alias("n_links"))
    return totals.join(labels, "node", "left").select("node", "n_links", F.coalesce("component", "node").alias("component"))
