"""Named catalogue jobs: co-purchases, sales ranks, prices, the co-purchase graph, key skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratingtide.operators import catalog as ops
from ratingtide.operators import graph, profile
from ratingtide.operators.bundles import baskets, frequent_bundles
from ratingtide.operators.merge import conflicting_products, merged_catalogue
from ratingtide.operators.spelling import misspelt_names
from ratingtide.operators.triangles import triangle_counts
from ratingtide.plans.common import table
from ratingtide.schemas import PRODUCTS
from ratingtide.session import new_run_dir
from ratingtide.sources.sinks import write_table


def _products(spark: SparkSession, base_dir: str) -> DataFrame:
    return table(spark, base_dir, "products")


_ALSO_BOUGHT = "(SELECT unnest(related.also_bought) AS asin FROM products)"

CO_PURCHASE_COUNTS_SQL = f"""
SELECT asin, count(*) AS count, asin IN (SELECT asin FROM products) AS in_catalogue
FROM {_ALSO_BOUGHT} WHERE asin IS NOT NULL GROUP BY asin
"""


def co_purchase_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each product is named in co-purchase lists, and whether it is listed."""
    return ops.co_purchase_counts(_products(spark, base_dir))


MOST_CO_PURCHASED_PRODUCT_SQL = f"""
SELECT asin, count(*) AS count FROM {_ALSO_BOUGHT} WHERE asin IS NOT NULL
GROUP BY asin ORDER BY count DESC, asin LIMIT 1
"""


def most_co_purchased_product(spark: SparkSession, base_dir: str) -> DataFrame:
    """The product named most often in co-purchase lists, with its count."""
    return ops.most_co_purchased(_products(spark, base_dir))


MOST_CO_PURCHASED_RECORD_SQL = f"SELECT * FROM products WHERE asin = (SELECT asin FROM ({MOST_CO_PURCHASED_PRODUCT_SQL}))"


def most_co_purchased_record(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalogue rows of the most co-purchased product; none when it is not listed."""
    return ops.most_co_purchased_record(_products(spark, base_dir))


SALES_RANK_HISTOGRAM_SQL = """
SELECT CAST(floor(r / 1000) AS BIGINT) AS bucket, count(*) AS count
FROM (SELECT salesRank['Music'] AS r FROM products) WHERE r IS NOT NULL GROUP BY 1
"""


def sales_rank_histogram(
    spark: SparkSession, base_dir: str, category: str = "Music", width: int = 1000
) -> DataFrame:
    """Histogram of one category's sales ranks in buckets of ``width``."""
    return ops.sales_rank_histogram(_products(spark, base_dir), category, width)


SALES_RANK_HISTOGRAM_BY_CATEGORY_SQL = """
SELECT category, CAST(floor(r / 1000) AS BIGINT) AS bucket, count(*) AS count
FROM (SELECT unnest(map_keys(salesRank)) AS category, unnest(map_values(salesRank)) AS r FROM products)
WHERE r IS NOT NULL GROUP BY 1, 2
"""


def sales_rank_histogram_by_category(spark: SparkSession, base_dir: str, width: int = 1000) -> DataFrame:
    """Sales-rank histograms of every category at once."""
    return ops.sales_rank_histograms(_products(spark, base_dir), width)


def product_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate price quantiles of the catalogue at 1%, 25%, 50%, 75% and 99%."""
    return ops.price_quantiles(_products(spark, base_dir))


def co_purchase_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of every product in the co-purchase graph."""
    products = _products(spark, base_dir)
    ranks = graph.pagerank(graph.co_purchase_nodes(products), graph.co_purchase_edges(products))
    return ranks.select(F.col("id").alias("asin"), "rank")


def co_purchase_pagerank_top(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` highest-ranked products with their catalogue title: ``position, asin, title, rank``.

    Ranks equal to six significant digits are ties and go by asin. A product
    outside the catalogue has no title; of several titles the smallest counts.
    """
    ranks = co_purchase_pagerank(spark, base_dir)
    digits = F.pow(F.lit(10.0), F.lit(5) - F.floor(F.log10("rank")))
    order = [F.desc(F.round(F.col("rank") * digits) / digits), F.col("asin")]
    # Only the k rows that are left are numbered in one task.
    top = ranks.orderBy(*order).limit(int(k)).withColumn("position", F.row_number().over(Window.orderBy(*order)))
    titles = _products(spark, base_dir).groupBy("asin").agg(F.min("title").alias("title"))
    return top.join(titles, "asin", "left").select("position", "asin", "title", "rank")


CATEGORY_RATINGS_SQL = """
WITH paths AS (SELECT DISTINCT asin, unnest(categories) AS p FROM products),
whole AS (SELECT asin, p[1:coalesce(nullif(list_position(list_transform(p, lambda x: x IS NULL), true), 0) - 1, len(p))] AS p FROM paths),
nodes AS (SELECT DISTINCT asin, array_to_string(p[1:n], ' > ') AS path FROM (SELECT asin, p, unnest(range(1, len(p) + 1)) AS n FROM whole)),
r AS (SELECT asin, count(*) AS reviews, sum(overall) AS total, count(overall) AS rated FROM reviews GROUP BY asin)
SELECT path, count(*) AS products, CAST(coalesce(sum(reviews), 0) AS BIGINT) AS reviews, sum(total) / sum(rated) AS avg_rating
FROM nodes LEFT JOIN r ON nodes.asin = r.asin GROUP BY path
"""


def category_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, reviews and mean rating at every level of the category tree."""
    return ops.category_ratings(_products(spark, base_dir), table(spark, base_dir, "reviews"))


def co_purchase_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of products connected by co-purchase links, named by their smallest asin."""
    products = _products(spark, base_dir)
    comps = graph.connected_components(graph.co_purchase_nodes(products), graph.co_purchase_edges(products))
    return comps.select(F.col("id").alias("asin"), "component", "size")


REVIEW_KEY_SKEW_SQL = """
WITH c AS (SELECT asin AS key, count(*) AS n FROM reviews GROUP BY asin),
s AS (
  SELECT sum(n) AS rows, coalesce(sum(n) FILTER (WHERE key IS NULL), 0) AS null_keys,
         count(key) AS distinct_keys, max(n) FILTER (WHERE key IS NOT NULL) AS max_group,
         (SELECT key FROM c WHERE key IS NOT NULL ORDER BY n DESC, key LIMIT 1) AS top_key
  FROM c)
SELECT rows, null_keys, distinct_keys, max_group, top_key, max_group / rows AS top_share,
       (rows - null_keys) / distinct_keys AS mean_group
FROM s
"""


def review_key_skew(spark: SparkSession, base_dir: str, key: str = "asin") -> DataFrame:
    """Skew profile of a review grouping key (``asin`` or ``reviewerID``)."""
    if key not in ("asin", "reviewerID"):
        raise ValueError("key must be 'asin' or 'reviewerID'")
    return profile.key_skew(table(spark, base_dir, "reviews"), key)


def company_products_misspelt(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of catalogue titles that misspell a listed company by one edit, which company jobs miss: ``asin, word, company``."""
    return misspelt_names(_products(spark, base_dir), table(spark, base_dir, "companies"))


CO_PURCHASE_BUNDLES_SQL = """
WITH RECURSIVE b AS (
  SELECT DISTINCT asin, item FROM (SELECT asin, unnest(related.also_bought) AS item FROM products) WHERE item IS NOT NULL),
single AS (
  SELECT item, list(asin) AS held FROM b GROUP BY item
  HAVING count(*) >= 3 AND count(*) >= 0.02 * (SELECT count(DISTINCT asin) FROM b)),
sets AS (
  SELECT [item] AS products, held FROM single
  UNION ALL
  SELECT list_append(products, item), list_intersect(sets.held, single.held) FROM sets JOIN single ON item > products[-1]
  WHERE len(list_intersect(sets.held, single.held)) >= greatest(3, 0.02 * (SELECT count(DISTINCT asin) FROM b)))
SELECT products, CAST(len(held) AS BIGINT) AS baskets FROM sets WHERE len(products) > 1
"""


def co_purchase_bundles(spark: SparkSession, base_dir: str, min_share: float = 0.02) -> DataFrame:
    """Sets of two or more products that lie together in at least 3 and a share ``min_share`` of all co-purchase lists."""
    return frequent_bundles(baskets(_products(spark, base_dir)), min_share)


CO_PURCHASE_TRIANGLES_SQL = """
WITH l AS (SELECT asin AS a, unnest(related.also_bought) AS b FROM products),
e AS (SELECT a, b FROM l WHERE a <> b UNION SELECT b, a FROM l WHERE a <> b),
n AS (SELECT a AS asin, count(*) AS links FROM e GROUP BY a),
t AS (SELECT x.a AS asin, count(*) // 2 AS triangles FROM e x JOIN e y ON x.b = y.a JOIN e z ON y.b = z.a AND z.b = x.a GROUP BY x.a)
SELECT n.asin, links, CAST(coalesce(triangles, 0) AS BIGINT) AS triangles,
       CASE WHEN links > 1 THEN 2.0 * coalesce(triangles, 0) / (links * (links - 1)) END AS clustering
FROM n LEFT JOIN t ON n.asin = t.asin
"""


def co_purchase_triangles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How closely the products bought together with a product are also bought with each other."""
    return triangle_counts(graph.co_purchase_edges(_products(spark, base_dir))).withColumnRenamed("id", "asin")


def catalogue_merge(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """One record per product, so that company jobs count no review twice; load jobs and others can read it as their catalogue.

    Written to ``products.parquet`` in ``output``, by default a fresh folder, beside
    ``conflicts``: the products whose rows differ in title or price.
    """
    out = output or new_run_dir(spark, "catalogue")
    write_table(merged_catalogue(_products(spark, base_dir)), f"{out}/products.parquet")
    write_table(conflicting_products(_products(spark, base_dir)), f"{out}/conflicts")
    return spark.read.schema(PRODUCTS).parquet(f"{out}/products.parquet")
