"""Stand-in order lines drawn from a seeded hash of each order.

Every draw is the first 8 hexadecimal digits of the MD5 of ``'<seed>:<order_id>:<draw>'``
read as an unsigned integer, so Spark, any SQL engine and a plain script produce the same
lines. Products are addressed by their position in product-id order, which the distributed
rank provides; the draw then joins on that position like any equi-join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.sqltext import half_up
from orderloom.operators import global_rank, with_row
from orderloom.schema import MONEY

QUANTITY_CHOICES = 5


def hash_draw(seed: int, key: Column, draw: str) -> Column:
    """Unsigned 32-bit integer from the MD5 of ``'<seed>:<key>:<draw>'``."""
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"), F.lit(f":{draw}"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def generate_order_items(orders: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """One line per order: a drawn product and quantity, priced with the order's discount."""
    positions = global_rank(products.select("product_id", "unit_price"), [F.col("product_id").asc()], "_rank") \
        .select((F.col("_rank") - 1).alias("_position"), "product_id", "unit_price")
    count = products.agg(F.count(F.lit(1)).alias("_products"))
    drawn = with_row(orders.select("order_id", "discount_percent"), count).select(
        "order_id",
        F.when(F.col("_products") > 0, hash_draw(seed, F.col("order_id"), "product") % F.col("_products"))
        .alias("_position"),
        (F.lit(1) + hash_draw(seed, F.col("order_id"), "quantity") % QUANTITY_CHOICES).cast("int").alias("quantity"),
        F.coalesce(F.col("discount_percent"), F.lit(0)).alias("_pct"))
    lines = drawn.join(positions, "_position", "inner")
    price = F.col("unit_price")
    return lines.select(
        F.col("order_id").alias("order_item_id"), "order_id", "product_id", "quantity", "unit_price",
        F.round(price * F.col("_pct") / 100, 2).cast(MONEY).alias("discount_amount"),
        F.round(price * F.col("quantity") * (F.lit(100) - F.col("_pct")) / 100, 2).cast(MONEY).alias("line_total"))


# Check SQL (DuckDB) for seed 42.
GENERATE_ORDER_ITEMS_SQL = f"""
WITH p AS (SELECT product_id, unit_price, row_number() OVER (ORDER BY product_id) - 1 AS pos,
                  count(*) OVER () AS n FROM products),
d AS (SELECT order_id, coalesce(discount_percent, 0) AS pct,
             CAST(('0x' || substring(md5('42:' || CAST(order_id AS VARCHAR) || ':product'), 1, 8)) AS UBIGINT) AS hp,
             CAST(('0x' || substring(md5('42:' || CAST(order_id AS VARCHAR) || ':quantity'), 1, 8)) AS UBIGINT) AS hq
      FROM retail_orders)
SELECT d.order_id AS order_item_id, d.order_id, p.product_id, CAST(1 + d.hq % 5 AS INTEGER) AS quantity,
       p.unit_price,
       {half_up('CAST(p.unit_price * d.pct * 10000 AS HUGEINT)', '10000', 2, 'DECIMAL(10,2)')} AS discount_amount,
       {half_up('CAST(p.unit_price * (1 + d.hq % 5) * (100 - d.pct) * 10000 AS HUGEINT)', '10000', 2,
                'DECIMAL(10,2)')} AS line_total
FROM d JOIN p ON p.pos = d.hp % p.n"""
