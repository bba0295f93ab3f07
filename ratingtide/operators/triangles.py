"""How closely the neighbours of each node are linked among themselves.

Every link is directed from the node with fewer links to the one with more. A
node then has few links going out, at most the square root of twice all links,
even one that is linked to nearly everything. A triangle is found once, at its
first link, as a node that both ends point to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingtide.operators.joins import dealt
from ratingtide.session import stored


def triangle_counts(edges: DataFrame) -> DataFrame:
    """``id, links, triangles, clustering`` of every linked node.

    ``edges`` has ``src`` and ``dst``; direction, repeats, loops and links with a
    null end do not matter. ``clustering`` is the share of pairs of neighbours
    that are linked, null for a single neighbour.
    """
    links = edges.filter(F.col("src") != F.col("dst")).select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
    links = stored(links.distinct(), "triangles")
    degrees = stored(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links")), "triangles")
    degree_of = lambda end: dealt(degrees.select(F.col("id").alias(end), F.struct("links", "id").alias(f"{end}_rank")))
    ranked = links.join(degree_of("a"), "a").join(degree_of("b"), "b")
    directed = ranked.select(F.least("a_rank", "b_rank")["id"].alias("low"), F.greatest("a_rank", "b_rank")["id"].alias("high"))
    ahead = stored(directed.groupBy("low").agg(F.collect_list("high").alias("ahead")), "triangles")
    firsts = ahead.select(F.col("low").alias("first"), F.explode("ahead").alias("low"), F.col("ahead").alias("others")).filter(F.size("others") > 1)
    thirds = firsts.join(dealt(ahead), "low").select("first", "low", F.explode(F.array_intersect("others", "ahead")).alias("third"))
    counts = thirds.select(F.explode(F.array("first", "low", "third")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    found = F.coalesce("triangles", F.lit(0).cast("long"))
    pairs = F.col("links") * (F.col("links") - 1)
    return degrees.join(counts, "id", "left").select(
        "id", "links", found.alias("triangles"), F.try_divide(2.0 * found, pairs.cast("double")).alias("clustering")
    )
