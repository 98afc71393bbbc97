"""Products that are bought together, counted exactly over all orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators import with_row
from orderloom.sources.scratch import saved

# Products of one order whose pairs are formed in one place.
BLOCK_PRODUCTS = 500


def _pairs(baskets: DataFrame, block_products: int) -> DataFrame:
    """Both products of every pair in an order, once per order.

    An order with more than ``block_products`` products is cut into blocks, and each pair of blocks
    is handled apart, so the largest order takes many small groups instead of one large one.
    """
    large = baskets.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_products)
    large = saved(large.select("order_id", F.ceil(F.col("_n") / block_products).cast("int").alias("_blocks")), "large_orders")
    placed = baskets.join(large, "order_id", "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    placed = placed.withColumn("_block", F.pmod(F.xxhash64("product_id"), F.col("_blocks")).cast("int"))
    met = placed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    groups = met.groupBy("order_id", F.least("_block", "_other").alias("_low"), F.greatest("_block", "_other").alias("_high")) \
        .agg(F.sort_array(F.collect_list(F.struct("product_id", "_block"))).alias("_products"))
    first = groups.where(F.size("_products") > 1).select(
        "_low", "_high", "_products", F.posexplode("_products").alias("_place", "_a"))
    both = first.select("_low", "_high", "_a", F.explode(F.slice(
        "_products", F.col("_place") + 2, F.size("_products"))).alias("_b"))
    # Products of the same block also meet wherever their block meets another; they count in their own group only.
    own = (F.col("_low") == F.col("_high")) | (F.col("_a._block") != F.col("_b._block"))
    return both.where(own).select(F.col("_a.product_id").alias("product_a"), F.col("_b.product_id").alias("product_b"))


def products_bought_together(products: DataFrame, items: DataFrame, block_products: int = BLOCK_PRODUCTS) -> DataFrame:
    """Each pair of products that share an order: in how many orders, and how much more often than chance.

    ``lift`` is the number of shared orders over the number expected if both were bought independently.
    Lines without an order or a known product don't count, and repeated lines change nothing.
    """
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "product_id")
    baskets = saved(lines.join(products.select("product_id"), "product_id", "left_semi").distinct(), "baskets")
    together = _pairs(baskets, block_products).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    alone = saved(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders")), "orders_of_products")
    for side in ("a", "b"):
        together = together.join(alone.select(F.col("product_id").alias(f"product_{side}"), F.col("_orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * F.col("_all") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return with_row(together, baskets.agg(F.count_distinct("order_id").alias("_all"))).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


# Check SQL (DuckDB).

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items
           WHERE order_id IS NOT NULL AND product_id IN (SELECT product_id FROM products)),
n AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT product_a, product_b, orders_together, p.orders AS orders_a, q.orders AS orders_b,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b)
       / (CAST(p.orders AS DOUBLE) * q.orders) AS lift
FROM t JOIN n p ON p.product_id = product_a JOIN n q ON q.product_id = product_b"""
