"""Iterative graph operators over the co-travel graph.

Nodes are passengers and edges are pairs who flew together more than a
threshold number of times. Each algorithm is a loop of DataFrame joins and
aggregations: per round, one join of the edge list with the current node
values and one aggregation by node, so the graph never has to fit in one task
or on the driver. The driver only holds the loop counter and a convergence
figure. Lineage is cut every round by writing the round's table into the
session's shared checkpoint folder, so a lost executor recomputes one round,
not all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from itinera.operators.pairs import pair_counts
from itinera.session import Materializer


def co_travel_edges(bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Undirected weighted edges (passenger_1_id < passenger_2_id, n_together)."""
    return pair_counts(bookings).where(F.col("n_together") > more_than)


def _directed(edges: DataFrame, weight: str | None = None) -> DataFrame:
    cols = [F.col("passenger_1_id").alias("src"), F.col("passenger_2_id").alias("dst")]
    rev = [F.col("passenger_2_id").alias("src"), F.col("passenger_1_id").alias("dst")]
    if weight:
        cols.append(F.col(weight).alias("w"))
        rev.append(F.col(weight).alias("w"))
    return edges.select(*cols).unionByName(edges.select(*rev))


def label_components(links: DataFrame) -> DataFrame:
    """Label every node of undirected links (a, b) with the smallest node of its component.

    Rounds of two steps, each a join and an aggregation by node. In the first,
    a node links its larger neighbours to the smallest node that it sees; in the
    second, its smaller ones and itself. Components shrink to stars around their
    smallest node in a number of rounds that grows with the logarithm of the
    graph's size, however nodes are numbered. The loop ends when a round changes
    nothing. Returns (node, label); nodes without a link to another have no row.
    """
    store = Materializer(links.sparkSession, "components")
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        links = store.put(links)
        figures = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if figures == before:
            break
        before = figures
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        passed_on = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = passed_on.unionByName(least.select("a", F.col("least").alias("b"))).distinct()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionByName(roots)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every passenger with the smallest id of its connected component."""
    return label_components(edges.select(F.col("passenger_1_id").alias("a"), F.col("passenger_2_id").alias("b")))


def co_travel_components(bookings: DataFrame, more_than: int = 3) -> DataFrame:
    """Passengers linked through chains of close co-travellers, with the
    component id (its smallest passenger id) and the component size."""
    labels = connected_components(co_travel_edges(bookings, more_than))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("passenger_id"), F.col("label").alias("component_id"), "size"
    )


def weighted_pagerank(
    edges: DataFrame,
    weight: str = "n_together",
    damping: float = 0.85,
    tol: float = 1e-6,
    check_every: int = 5,
) -> DataFrame:
    """Stationary PageRank of an undirected weighted graph.

    score(v) = (1 - d)/N + d * sum_u score(u) * w(u, v) / strength(u), where
    strength is a node's total edge weight. Every node has an edge, so no rank
    leaks and scores keep summing to 1.

    The walk never leaves a connected component, so at the fixed point a
    component of n_c nodes holds exactly n_c / N of the mass. The iteration
    starts there - each component's mass spread in proportion to strength,
    the exact answer inside a component when d = 1 - so only the mixing inside
    components is left to converge. Rounds run in blocks of ``check_every``
    chained steps; each block is one Spark job written to the shared folder
    together with the last step's change per node. The loop stops once the
    largest change in one step is below ``tol / N``; the error shrinks by at
    least the damping factor per step, so the loop always ends and the result is
    far inside a relative 1e-4 of every score (each score is at least (1 - d)/N).
    The edges are written once, since the weights and the components both read them.
    """
    spark = edges.sparkSession
    store = Materializer(spark, "pagerank", keep=2)
    edges = store.put(edges, pinned=True)
    directed = _directed(edges, weight)
    strength = directed.groupBy("src").agg(F.sum("w").alias("s"))
    trans = store.put(
        directed.join(strength, "src").select("src", "dst", (F.col("w") / F.col("s")).alias("p")), pinned=True
    )
    labels = connected_components(edges)
    comp = labels.join(strength.withColumnRenamed("src", "node"), "node")
    comp_totals = comp.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"), F.sum("s").alias("s_c"))
    n = comp_totals.agg(F.sum("n_c")).first()[0]
    if not n:
        return spark.createDataFrame([], "passenger_id bigint, score double")
    scores = store.put(
        comp.join(comp_totals, "label").select(
            "node", (F.col("s") / F.col("s_c") * F.col("n_c") / F.lit(float(n))).alias("score")
        )
    )
    base = (1.0 - damping) / n

    def step(current: DataFrame) -> DataFrame:
        contrib = (
            trans.join(current.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("p") * F.col("score")).alias("c"))
        )
        return contrib.select("node", (F.lit(base) + F.lit(damping) * F.col("c")).alias("score"))

    while True:
        prev = scores
        for _ in range(check_every - 1):
            prev = step(prev)
        last = step(prev).join(prev.withColumnRenamed("score", "old"), "node")
        block = store.put(last.select("node", "score", F.abs(F.col("score") - F.col("old")).alias("change")))
        delta = block.agg(F.max("change")).first()[0]
        scores = block.select("node", "score")
        if delta < tol / n:
            return scores.select(F.col("node").alias("passenger_id"), "score")


def co_travel_rank(bookings: DataFrame, more_than: int = 3, damping: float = 0.85) -> DataFrame:
    """PageRank influence score of passengers in the weighted co-travel graph."""
    return weighted_pagerank(co_travel_edges(bookings, more_than), "n_together", damping)


__all__ = [
    "co_travel_components",
    "co_travel_edges",
    "co_travel_rank",
    "connected_components",
    "weighted_pagerank",
]
