"""Connected components of an undirected graph by alternating star steps.

Links are kept as ``(big, small)`` pairs of node ids. A large-star step points
every node at its neighbour's own smallest neighbour, a small-star step points
all smaller neighbours of a node at the smallest of them. Repeating both turns
each component into a star around its smallest id in a number of rounds that
grows with the logarithm of the component, not with its diameter.

A hub can hold a large share of all links. The table of smallest neighbours is
therefore dealt out anew before it meets the links: both join sides then come
straight from a shuffle, and adaptive execution can split the hub's partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.session import Rounds


def _smallest(links: DataFrame) -> DataFrame:
    """Each node's smallest smaller neighbour: ``node, least``."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return links.groupBy(F.col("big").alias("node")).agg(F.min("small").alias("least")).repartition(parts)


def _settled(links: DataFrame) -> DataFrame:
    """Distinct links; ``moved`` tells whether any step that made a link changed it."""
    return links.groupBy("big", "small").agg(F.max("moved").alias("moved"))


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked node: ``id, component``.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; direction,
    repeats, loops and links with a null end do not matter. Nodes without a
    link to another node are not returned. The loop ends only when neither
    step changes a link, so labels are always final.
    """
    rounds = Rounds(edges.sparkSession, "components")
    links = rounds.store(
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("big"), F.least("src", "dst").alias("small"))
        .distinct()
    )
    while True:
        least = F.coalesce("least", "small")
        large = _settled(
            links.join(_smallest(links), F.col("small") == F.col("node"), "left").select(
                "big", least.alias("small"), (least != F.col("small")).alias("moved")
            )
        )
        large = rounds.store(large)
        joined = large.join(_smallest(large), F.col("big") == F.col("node"))
        others = F.col("small") != F.col("least")
        small = _settled(
            joined.select(
                F.explode(
                    F.when(
                        others,
                        F.array(
                            F.struct("big", F.col("least").alias("small"), F.lit(True).alias("moved")),
                            F.struct(F.col("small").alias("big"), F.col("least").alias("small"), F.lit(True).alias("moved")),
                        ),
                    ).otherwise(F.array(F.struct("big", "small", "moved")))
                ).alias("link")
            ).select("link.*")
        )
        small = rounds.store(small)
        links = small.select("big", "small")
        if not small.agg(F.max("moved")).first()[0]:
            return links.select(F.col("big").alias("id"), F.col("small").alias("component"))
