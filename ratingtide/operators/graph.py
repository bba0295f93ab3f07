"""Co-purchase graph operators: PageRank and connected components.

Both are iterative DataFrame jobs. Each round is a join of the links to the
current node values plus an aggregation by node; aggregations combine inside
each task first, so a product linked from a large share of all lists becomes one
partial sum per task. Every round's table is written to the shared work folder,
which keeps plans short and lets a round survive the loss of an executor.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from ratingtide.operators.catalog import also_bought_rows
from ratingtide.operators.components import component_labels
from ratingtide.session import Rounds


def _by_source(links: DataFrame) -> DataFrame:
    """Links hash-partitioned by ``src`` and persisted, for joins in every round."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, "src").persist(StorageLevel.MEMORY_AND_DISK)


def co_purchase_nodes(products: DataFrame) -> DataFrame:
    """Every distinct asin of a product row or of an ``also_bought`` element: ``id``."""
    own = products.select(F.col("asin").alias("id"))
    named = also_bought_rows(products).select(F.col("target").alias("id"))
    return own.union(named).filter(F.col("id").isNotNull()).distinct()


def co_purchase_edges(products: DataFrame) -> DataFrame:
    """Distinct directed links ``src -> dst`` from a product to what was bought with it."""
    rows = also_bought_rows(products, "asin").select(F.col("asin").alias("src"), F.col("target").alias("dst"))
    return rows.filter(F.col("src").isNotNull() & (F.col("src") != F.col("dst"))).distinct()


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-8) -> DataFrame:
    """PageRank of every node: ``id, rank``; ranks sum to 1.

    ``rank(q) = (1 - d)/N + d * (sum of rank(p)/outdeg(p) over links p->q
    + D/N)``, where ``D`` is the rank held by nodes without out-links. Power
    iteration ends when no node's rank changes by more than ``tol`` of itself.
    Each round shrinks changes by the damping, so the number of rounds depends
    on ``tol`` and not on the size of the graph.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select("id", F.lit(None).cast("double").alias("rank"))
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("outdeg"))
    links = _by_source(
        edges.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w"))
    )
    rounds = Rounds(nodes.sparkSession, "pagerank")
    state = rounds.store(
        nodes.join(outdeg.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.col("outdeg").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank"), F.lit(0.0).alias("change")
        )
    )
    held = F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0))
    dangling, change = state.agg(held).first()[0], 1.0
    while change > tol:
        sources = state.filter(~F.col("dangling")).select(F.col("id").alias("src"), "rank")
        inflow = (
            links.join(sources, "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        spread = (1.0 - damping) / n + damping * dangling / n
        rank = F.lit(spread) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        state = rounds.store(
            state.join(inflow, "id", "left").select(
                "id", "dangling", rank.alias("rank"), (F.abs(rank - F.col("rank")) / rank).alias("change")
            )
        )
        dangling, change = state.agg(held, F.max("change")).first()
    links.unpersist()
    return state.select("id", "rank")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Connected components of the undirected graph: ``id, component, size``.

    ``component`` is the smallest id (code point order) in the component. Most
    nodes may share one component: its size is dealt out anew before the join,
    so that adaptive execution can split that component's rows.
    """
    labels = nodes.join(component_labels(edges), "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size")).repartition(parts)
    return labels.join(sizes, "component").select("id", "component", "size")
