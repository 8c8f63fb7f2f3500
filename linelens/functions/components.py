"""Connected components of large edge lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import remove_stored, stored

# Edges of one node that a single task may join; a node with more is split.
HUB_EDGES = 500_000


def _with_low(both: DataFrame, hub_edges: int) -> DataFrame:
    """Attach to every directed edge (n, m) the smallest neighbour of n as ``lo``.

    The smallest neighbours come from an aggregation with map-side combine.
    A node with more than ``hub_edges`` edges has them dealt over several
    tasks; at most one node in ``hub_edges`` edges qualifies, which bounds
    the broadcast table of such nodes.
    """
    low = both.groupBy("n").agg(F.min("m").alias("lo"), F.ceil(F.count(F.lit(1)) / hub_edges).cast("int").alias("parts"))
    hubs = low.where(F.col("parts") > 1).select("n", "parts")
    dealt = both.join(F.broadcast(hubs), "n", "left").select(
        "n", "m", F.coalesce(F.pmod(F.xxhash64("m"), F.col("parts")), F.lit(0)).cast("int").alias("part")
    )
    copied = low.select("n", "lo", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return dealt.join(copied, ["n", "part"]).select("n", "m", "lo")


def _settled(stars: DataFrame) -> bool:
    """Whether every node is either the centre of a star or hangs on one centre."""
    centres = stars.select(F.col("u").alias("n"), F.lit(0).alias("hangs"))
    ends = centres.unionByName(stars.select(F.col("v").alias("n"), F.lit(1).alias("hangs")))
    nodes = ends.groupBy("n").agg(F.sum("hangs").alias("times"), F.min("hangs").alias("always"))
    return nodes.where((F.col("times") > 1) | (F.col("times") > F.col("always"))).count() == 0


def component_labels(edges: DataFrame, hub_edges: int = HUB_EDGES) -> DataFrame:
    """Label every node of the undirected ``edges`` (u, v) with the smallest
    node of its connected component: (node, component).

    Alternates the large-star and small-star rewrites of Kiveris et al.
    (2014), which turn every component into a star around its smallest node
    in O(log^2 n) rounds, until only such stars are left; edges that form
    them already take no round. Each round is stored in the shared checkpoint
    folder and replaces the one before. Edges with a null end and self-edges
    are ignored, so only nodes with a neighbour get a row.
    """
    stars, path = stored(
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v"), (F.col("u") != F.col("v")).alias("ok"))
        .where("ok")
        .select("u", "v")
        .distinct(),
        "components",
    )
    while not _settled(stars):
        both = stars.select(F.col("v").alias("n"), F.col("u").alias("m")).unionByName(
            stars.select(F.col("u").alias("n"), F.col("v").alias("m"))
        )
        # Large star: hang every larger neighbour of n on n's smallest neighbour, or on n.
        large = (
            _with_low(both, hub_edges)
            .where(F.col("m") > F.col("n"))
            .select(F.col("m").alias("n"), F.least("n", "lo").alias("m"))
            .distinct()
        )
        # Small star: hang n and its smaller neighbours on the smallest of them.
        small = (
            _with_low(large, hub_edges)
            .select(F.col("lo").alias("u"), F.explode(F.array("n", "m")).alias("v"))
            .where(F.col("u") != F.col("v"))
            .distinct()
        )
        last = path
        stars, path = stored(small, "components")
        remove_stored(edges.sparkSession, last)
    return stars.select(F.col("v").alias("node"), F.col("u").alias("component")).unionByName(
        stars.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct()
    )
