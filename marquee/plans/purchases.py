"""Purchase-log jobs: spend per buyer, revenue per product, products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import columns as C
from marquee.operators.ordering import attach_scalars
from marquee.sources import tables

BUYER = r"lower(regexp_replace(user_name, '^\s+|\s+$', '', 'g'))"


def purchase_spend_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per buyer (name trimmed, lower-cased): purchases, refunds, exact spend and distinct products."""
    p = tables.purchases(spark, root).withColumn("buyer", C.normalized_text("user_name"))
    return p.groupBy("buyer").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_if(F.col("price") < 0).alias("n_refunds"),
        F.sum("price").cast("decimal(20,2)").alias("total_spend"),
        F.count_distinct("product").alias("n_products"),
    )


PURCHASE_SPEND_PER_USER_SQL = f"""
SELECT {BUYER} AS buyer, count(*) AS n_purchases, count(*) FILTER (WHERE price < 0) AS n_refunds,
       CAST(sum(price) AS DECIMAL(20, 2)) AS total_spend, count(DISTINCT product) AS n_products
FROM purchases GROUP BY 1
"""


def purchase_summary_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Per product: rows, distinct buyers, exact revenue and price range."""
    p = tables.purchases(spark, root)
    return p.groupBy("product").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(C.normalized_text("user_name")).alias("n_buyers"),
        F.sum("price").cast("decimal(20,2)").alias("revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


PURCHASE_SUMMARY_BY_PRODUCT_SQL = f"""
SELECT product, count(*) AS n_rows, count(DISTINCT {BUYER}) AS n_buyers,
       CAST(sum(price) AS DECIMAL(20, 2)) AS revenue, min(price) AS min_price, max(price) AS max_price
FROM purchases GROUP BY product
"""


def pairs_by_buyer(bought: DataFrame, block: int = 2000) -> DataFrame:
    """(product, other_product) once for every buyer of both, the smaller name first.

    ``bought`` has distinct (buyer, product) rows.  The products of a buyer with more than
    ``block`` are cut into blocks, and every two blocks meet under a key of their own, so
    one buyer's pairs are spread over many tasks.
    """
    sizes = bought.groupBy("buyer").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"))
    dealt = bought.join(sizes, "buyer").withColumn("own", F.pmod(F.xxhash64("product"), "blocks"))
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = dealt.select("buyer", "product", F.col("own").alias("i"), every.alias("j"))
    right = dealt.select("buyer", F.col("product").alias("other_product"), every.alias("i"), F.col("own").alias("j"))
    return left.join(right, ["buyer", "i", "j"]).where(F.col("product") < F.col("other_product")).select("product", "other_product")


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Per ordered pair of products with common buyers: how many, confidence and lift.

    Refunds (negative prices) are no purchase.  Each buyer counts once per product
    before products meet, and each pair is counted in one order only.
    """
    p = tables.purchases(spark, root).where(F.col("product").isNotNull() & ~F.coalesce(F.col("price") < 0, F.lit(False)))
    bought = p.select(C.normalized_text("user_name").alias("buyer"), "product").distinct()
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    pairs = pairs_by_buyer(bought.where(F.col("buyer").isNotNull())).groupBy("product", "other_product").agg(F.count(F.lit(1)).alias("n_both"))
    mirrored = pairs.unionByName(pairs.select(F.col("product").alias("other_product"), F.col("other_product").alias("product"), "n_both"))
    counted = mirrored.join(buyers, "product").join(
        buyers.select(F.col("product").alias("other_product"), F.col("n").alias("n_other")), "other_product")
    everyone = attach_scalars(counted, bought.agg(F.count_distinct("buyer").alias("n_all")))
    return everyone.select("product", "other_product", "n_both", (F.col("n_both") / F.col("n")).alias("confidence"),
                           (F.col("n_both") * F.col("n_all") / (F.col("n") * F.col("n_other"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH b AS (SELECT DISTINCT {BUYER} AS buyer, product FROM purchases WHERE product IS NOT NULL AND coalesce(price, 0) >= 0),
  n AS (SELECT product, count(*) AS n FROM b GROUP BY product)
SELECT x.product, y.product AS other_product, count(*) AS n_both, count(*) / any_value(nx.n) AS confidence,
       count(*) * (SELECT count(DISTINCT buyer) FROM b) / (any_value(nx.n) * any_value(ny.n)) AS lift
FROM b x JOIN b y ON y.buyer = x.buyer AND y.product <> x.product
JOIN n nx ON nx.product = x.product JOIN n ny ON ny.product = y.product
GROUP BY x.product, y.product
"""
