"""Jobs over patent citation pairs.

Input is the output of ``ingest_patent_pairs`` (line_id, pair_no,
patent_id, related_id): the citing patent and the patent it cites, as text.
Graph jobs use distinct directed edges and drop self-pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.components import component_labels
from ..functions.frames import attach_totals, number_lines, split_join
from ..functions.reach import BLOCK_EDGES, circle_groups, highest_reachable
from ..session import reliable_checkpoint, remove_stored, scratch_path, stored


def patent_pair_count(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Pairs per citing patent, duplicates counted: (patent_id, pair_count), for
    each value of the columns ``by``."""
    return pairs.groupBy(*by, "patent_id").agg(F.count(F.lit(1)).alias("pair_count"))


def patent_distinct_related(pairs: DataFrame) -> DataFrame:
    """Per citing patent: distinct_related and pair_count."""
    return pairs.groupBy("patent_id").agg(
        F.count_distinct("related_id").alias("distinct_related"), F.count(F.lit(1)).alias("pair_count")
    )


def patent_times_cited(pairs: DataFrame) -> DataFrame:
    """In-degree per cited patent, self-pairs ignored: (related_id, citing_patents, pairs)."""
    return (
        pairs.where(F.col("patent_id") != F.col("related_id"))
        .groupBy("related_id")
        .agg(F.count_distinct("patent_id").alias("citing_patents"), F.count(F.lit(1)).alias("pairs"))
    )


def patent_degree_distribution(pairs: DataFrame) -> DataFrame:
    """Number of citing patents per distinct out-degree: (out_degree, patents)."""
    return (
        patent_distinct_related(pairs)
        .groupBy(F.col("distinct_related").alias("out_degree"))
        .agg(F.count(F.lit(1)).alias("patents"))
    )


def citation_edges(pairs: DataFrame) -> DataFrame:
    """Distinct directed edges (src, dst) without self-pairs."""
    return (
        pairs.where(F.col("patent_id") != F.col("related_id"))
        .select(F.col("patent_id").alias("src"), F.col("related_id").alias("dst"))
        .distinct()
    )


def citation_nodes(pairs: DataFrame) -> DataFrame:
    """Every token seen as patent_id or related_id: (node)."""
    return (
        pairs.select(F.col("patent_id").alias("node"))
        .unionByName(pairs.select(F.col("related_id").alias("node")))
        .distinct()
    )


def reciprocal_citations(pairs: DataFrame) -> DataFrame:
    """Unordered pairs citing each other: (patent_a, patent_b), patent_a < patent_b."""
    edges = citation_edges(pairs)
    forward = edges.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("patent_a"), F.col("dst").alias("patent_b")
    )
    backward = edges.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("patent_a"), F.col("src").alias("patent_b")
    )
    return forward.join(backward, ["patent_a", "patent_b"], "left_semi")


def co_cited_patents(pairs: DataFrame, min_citing: int = 3) -> DataFrame:
    """Pairs of patents cited together by at least ``min_citing`` distinct
    citing patents: (patent_a, patent_b, co_citing), patent_a < patent_b.

    Pairs are formed per citing patent from its own distinct cited patents,
    with the patents citing the most split over several tasks;
    co-citation counts are combined map-side before the final shuffle.
    """
    # Distinct directed edges; a self-citation still makes its patent one of
    # the patents the citing patent cites.
    edges = pairs.select(F.col("patent_id").alias("src"), F.col("related_id").alias("dst")).distinct()
    a = edges.select("src", F.col("dst").alias("patent_a"))
    b = edges.select("src", F.col("dst").alias("patent_b"))
    return (
        split_join(a, b, "src", "patent_a", "patent_b")
        .where(F.col("patent_a") < F.col("patent_b"))
        .groupBy("patent_a", "patent_b")
        .agg(F.count(F.lit(1)).alias("co_citing"))
        .where(F.col("co_citing") >= min_citing)
    )


def patent_two_hop_reach(pairs: DataFrame) -> DataFrame:
    """Per citing patent: reach_1 (distinct targets) and reach_2 (distinct
    patents reachable in one or two steps, itself excluded)."""
    edges = citation_edges(pairs)
    first = edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
    second = edges.select(F.col("src").alias("b"), F.col("dst").alias("c"))
    # A patent cited very often is the middle of many paths.
    two = split_join(first, second, "b", "a", "c").select("a", "c")
    reach = first.select("a", F.col("b").alias("c")).unionByName(two).where(F.col("a") != F.col("c")).distinct()
    one = first.groupBy("a").agg(F.count(F.lit(1)).alias("reach_1"))
    both = reach.groupBy("a").agg(F.count(F.lit(1)).alias("reach_2"))
    return one.join(both, "a").select(F.col("a").alias("patent_id"), "reach_1", "reach_2")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node (string order) of its
    undirected connected component: (node, component)."""
    labels = component_labels(edges.select(F.col("src").alias("u"), F.col("dst").alias("v")))
    return nodes.join(labels, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def patent_citation_components(pairs: DataFrame) -> DataFrame:
    """(patent, component): component is the smallest patent text of the
    patent's connected group, ignoring citation direction."""
    comps = connected_components(citation_nodes(pairs), citation_edges(pairs))
    return comps.select(F.col("node").alias("patent"), "component")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 400,
    check_every: int = 10,
) -> DataFrame:
    """PageRank over distinct directed edges, dangling mass spread evenly:
    r(v) = (1-d)/N + d * (sum over u->v of r(u)/outdeg(u) + dangling/N).

    The terms that are the same for all nodes only scale the ranks, so the
    sum x = 1 + dP1 + (dP)^2 1 + ... is taken and then scaled to 1. Each
    round passes the last term on along the edges. Only nodes at the end of a
    long enough path still get something, and they never become more, so
    edges that nothing passes any more are dropped; where few citations lie on
    circles or lead on from them, most rounds touch a small part of the graph.

    Every ``check_every`` rounds the last term's share of the sum is compared
    with ``tolerance``; the remaining error is then below tolerance * d / (1 - d)
    in L1. Ranks that have not settled after ``max_iterations`` raise an error.
    """
    if nodes.isEmpty():
        return nodes.select("node", F.lit(None).cast("double").alias("rank"))
    spark = nodes.sparkSession
    folder = scratch_path(spark, "rank-terms")
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("deg"))
    open_edges, edges_path = stored(edges.join(out_deg, "src").select("src", "dst", (damping / F.col("deg")).alias("w")), "weighted-citations")

    def kept(term: DataFrame, number: int) -> DataFrame:
        term.write.parquet(f"{folder}/term={number}")
        return spark.read.schema(term.schema).parquet(f"{folder}/term={number}")

    term = kept(nodes.select("node", F.lit(1.0).alias("amount")), 0)
    reached = n_nodes = term.count()
    for iteration in range(1, max_iterations + 1):
        sources = term.withColumnRenamed("node", "src")
        passed = open_edges.join(sources.hint("merge"), "src").groupBy(F.col("dst").alias("node"))
        term = kept(passed.agg(F.sum(F.col("amount") * F.col("w")).alias("amount")), iteration)
        now = term.count()
        if now < 0.8 * reached:
            last, reached = edges_path, now
            sources = term.select(F.col("node").alias("src"))
            open_edges, edges_path = stored(open_edges.join(sources.hint("merge"), "src", "left_semi"), "weighted-citations")
            remove_stored(spark, last)
        if now == 0 or (iteration % check_every == 0 and term.agg(F.sum("amount")).first()[0] < tolerance * n_nodes):
            terms = spark.read.schema(term.schema).parquet(folder)
            sums = reliable_checkpoint(terms.groupBy("node").agg(F.sum("amount").alias("amount")))
            for done in (folder, edges_path):
                remove_stored(spark, done)
            total = sums.agg(F.sum("amount").alias("total"))
            return attach_totals(sums, total).select("node", (F.col("amount") / F.col("total")).alias("rank"))
    raise RuntimeError(f"ranks still changed by more than {tolerance} after {max_iterations} iterations")


def patent_pagerank(pairs: DataFrame) -> DataFrame:
    """(patent, rank) by PageRank over distinct citation edges."""
    ranks = pagerank(citation_nodes(pairs), citation_edges(pairs))
    return ranks.select(F.col("node").alias("patent"), "rank")


def patent_citation_depth(pairs: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Length of the longest chain of citations that starts at each patent:
    (patent, depth).

    Patents that cite each other in a circle count as one, so going round adds
    nothing; a patent that cites no other has depth 0. Patents are numbered
    first, in an order unrelated to their citations, and the chains are
    followed on the numbers.
    """
    patents = number_lines(citation_nodes(pairs).orderBy(F.xxhash64("node"), "node")).withColumnRenamed("line_no", "n")
    numbered, _ = stored(
        citation_edges(pairs)
        .join(patents.toDF("src", "a"), "src")
        .join(patents.toDF("dst", "b"), "dst")
        .select(F.col("a").alias("src"), F.col("b").alias("dst")),
        "numbered-citations",
    )
    groups, _ = stored(
        patents.join(circle_groups(numbered, block_edges).toDF("n", "circle"), "n", "left").select(
            "node", "n", F.coalesce("circle", "n").alias("member_of")
        ),
        "citation-groups",
    )
    of = groups.select("n", "member_of")
    between = (
        numbered.join(of.toDF("src", "from"), "src")
        .join(of.toDF("dst", "to"), "dst")
        .where(F.col("from") != F.col("to"))
        .select(F.col("from").alias("src"), F.col("to").alias("dst"), F.lit(1).cast("long").alias("gain"))
        .distinct()
    )
    start = groups.select(F.col("member_of").alias("node"), F.lit(0).cast("long").alias("value")).distinct()
    depths, _ = highest_reachable(stored(between, "group-citations")[0], start, block_edges)
    return groups.join(depths.toDF("member_of", "depth"), "member_of").select(F.col("node").alias("patent"), "depth")
