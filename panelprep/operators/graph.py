"""Connected components of a large undirected graph, as a loop of DataFrame joins and aggregations.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014) rewires edges towards the smallest node of each neighbourhood until
every component is a star around its smallest node.  It needs O(log n) rounds
and never materialises all pairs of a component: the edge set never grows
beyond the input.

Each round is a few shuffles: a min-aggregation per node (combined map-side,
so a node of huge degree costs one row per task) and a join of edges to those
minima (an inner join that adaptive execution splits when one node is hot).
The edge set is checkpointed every round to the shared checkpoint folder,
which bounds the lineage and lets a lost executor's work be recomputed from the
last round instead of from the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.sources.tables import ensure_checkpoint_dir


def _neighbours(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node of u's closed neighbourhood."""
    n = _neighbours(edges)
    m = n.groupBy("u").agg(F.min("v").alias("_mv")).select("u", F.least("u", "_mv").alias("m"))
    return n.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and every smaller neighbour of u to the smallest of them."""
    n = _neighbours(edges).where(F.col("v") < F.col("u"))
    m = n.groupBy("u").agg(F.min("v").alias("m"))
    spokes = n.join(m, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centre = m.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return spokes.unionByName(centre).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node points at one other node only, and none of those points further."""
    split = edges.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("a")
    chained = edges.select("a").join(edges.select(F.col("b").alias("a")), "a", "left_semi")
    return split.unionByName(chained).isEmpty()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """Label every node with the smallest node of its component.

    `edges` has columns `src` and `dst` of one orderable type; `nodes` (column
    `node`) adds isolated nodes.  Returns (`node`, `component`).
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = (edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
         .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct())
    e = e.checkpoint(eager=True)
    while not _all_stars(e):
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    labelled = e.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        e.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
    if nodes is not None:
        isolated = nodes.select("node").distinct().join(labelled, "node", "left_anti").withColumn(
            "component", F.col("node"))
        labelled = labelled.unionByName(isolated)
    return labelled


def star_edges(rows: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """Edges linking every row of a key group to the group's smallest node (a star, not all pairs).

    Groups with a NULL key link nothing.  The smallest node per group is an
    aggregation; joining it back is an inner join that adaptive execution
    splits when one group is huge.
    """
    linked = rows.where(F.col(node).isNotNull())
    for k in keys:
        linked = linked.where(F.col(k).isNotNull())
    hub = linked.groupBy(*keys).agg(F.min(node).alias("_hub"), F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (linked.join(hub.drop("_n"), keys)
            .where(F.col(node) != F.col("_hub"))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst")))
