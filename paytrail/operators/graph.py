"""Connected networks of users linked by clean succeeded transfers.

Components are found by alternating the large-star and small-star
operations of Kiveris et al., "Connected Components in MapReduce and Beyond"
(SoCC 2014).  Each round is a pair of aggregations and joins over the edge
set, the number of rounds grows with the logarithm of the component sizes,
and the edge set is checkpointed to the shared checkpoint folder after every
round so that lineage stays short and a lost executor costs one round at
most.  A high-degree user only skews aggregations, which combine map-side,
and joins to one-row-per-user minima, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytrail.config import DEFAULT_CONFIG, PipelineConfig
from paytrail.operators.metrics import succeeded


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return (
        df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def large_star(edges: DataFrame) -> DataFrame:
    """Connects every larger neighbour of each node to the node's smallest
    neighbourhood member (itself included)."""
    nb = _neighbours(edges)
    m = nb.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    return _canonical(nb.filter(F.col("v") > F.col("u")).join(m, "u"), "v", "m")


def small_star(edges: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to its smallest neighbour."""
    nb = _neighbours(edges).filter(F.col("v") < F.col("u"))
    m = nb.groupBy("u").agg(F.min("v").alias("m"))
    spokes = nb.join(m, "u").select(F.col("v").alias("x"), "m")
    centre = m.select(F.col("u").alias("x"), "m")
    return _canonical(spokes.unionByName(centre), "x", "m")


def is_star_forest(edges: DataFrame) -> bool:
    """True when every edge joins a centre ``a`` to a leaf ``b`` that has no
    other edge and is no centre: then each star is a whole component and its
    centre, the smaller end of every edge, is the component's least vertex."""
    leaves = edges.groupBy("b").agg(F.count(F.lit(1)).alias("n"))
    shared = leaves.filter(F.col("n") > 1).select("b").unionByName(
        edges.select("b").join(edges.select(F.col("a").alias("b")), "b", "left_semi")
    )
    return shared.isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(vertex, component) for every vertex of an undirected edge list
    ``a, b``; the component is its least vertex in byte-wise order."""
    current = _canonical(edges, "a", "b").checkpoint()
    rounds = 0
    while not is_star_forest(current):
        rounds += 1
        if rounds > max_rounds:
            raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
        current = small_star(large_star(current)).checkpoint()
    nb = _neighbours(current)
    return nb.groupBy(F.col("u").alias("vertex")).agg(F.least(F.col("u"), F.min("v")).alias("component"))


def payment_graph_components(silver_txns: DataFrame, cfg: PipelineConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per user in a clean succeeded transfer: user_id, component_id
    (the least user_id of its network) and component_size."""
    rows = succeeded(silver_txns, cfg).select("sender_user_id", "receiver_user_id")
    vertices = (
        rows.select(F.col("sender_user_id").alias("user_id"))
        .unionByName(rows.select(F.col("receiver_user_id").alias("user_id")))
        .distinct()
    )
    edges = rows.select(F.col("sender_user_id").alias("a"), F.col("receiver_user_id").alias("b"))
    comp = connected_components(edges)
    labelled = vertices.join(comp, vertices.user_id == comp.vertex, "left").select(
        "user_id", F.coalesce("component", "user_id").alias("component_id")
    )
    sizes = labelled.groupBy(F.col("component_id").alias("_cid")).agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, labelled.component_id == sizes._cid).select(
        "user_id", "component_id", F.col("component_size").cast("long")
    )
