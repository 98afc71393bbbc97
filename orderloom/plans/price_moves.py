"""Prices in motion: sold prices against the list, and sales around price changes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions import div_half_up
from orderloom.functions.sqltext import cents, half_up
from orderloom.operators import product_order_pairs
from orderloom.schema import MONEY_SUM


def supplier_price_drift(products: DataFrame, items: DataFrame, tolerance_pct: float = 1) -> DataFrame:
    """Products whose mean sold price is more than ``tolerance_pct`` percent off the list price.

    Lines are reduced to one row per product before they meet the products, so a best-seller
    is one row there. Products without a positive list price or without priced lines are left out.
    """
    sold = (items.where(F.col("product_id").isNotNull() & F.col("unit_price").isNotNull())
            .dropDuplicates(["product_id", "order_item_id"])
            .groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"), F.sum("unit_price").alias("_sold")))
    at_list = F.col("line_count") * F.col("unit_price")
    gap = (F.col("_sold") - at_list) * 100
    return (products.where(F.col("unit_price") > 0).join(sold, "product_id")
            .where(F.abs(gap) > at_list * F.lit(Decimal(str(tolerance_pct))))
            .select(F.trim("supplier").alias("supplier"), "product_id", "product_name",
                    F.col("unit_price").alias("list_price"), "line_count",
                    div_half_up("_sold", "line_count", 2, 2, 0, T.DecimalType(14, 2)).alias("avg_sold_price"),
                    div_half_up(gap, at_list, 2, 2, 2, T.DecimalType(20, 2)).alias("drift_pct")))


def price_change_impact(history: DataFrame, products: DataFrame, items: DataFrame, orders: DataFrame,
                        as_of: dt.date, days: int = 30) -> DataFrame:
    """Units and revenue of a product in the ``days`` days before and from each price change.

    Sales are totalled per product and day first. Days of change and days of sale are then sorted
    together per product, and a change sums the days around it: a product has two rows per calendar day at
    most, and none is copied for the changes that it counts for.
    """
    dated = orders.where(F.col("order_date").isNotNull()).select("order_id", F.col("order_date").alias("day"))
    daily = (product_order_pairs(items).join(dated, "order_id").groupBy("product_id", "day")
             .agg(F.sum("_units").alias("_units"), F.sum("_revenue").alias("_revenue")))
    changes = (history.where(F.col("effective_date") <= F.date_sub(F.lit(as_of), days))
               .join(products.select("product_id"), "product_id", "left_semi"))
    changed = changes.select("product_id", F.col("effective_date").alias("day")).distinct().withColumn("_changed", F.lit(True))
    by_day = Window.partitionBy("product_id").orderBy(F.unix_date("day"))
    periods = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(0, days - 1)}
    sums = {f"{name}_{period}": F.sum(f"_{name}").over(frame)
            for name in ("units", "revenue") for period, frame in periods.items()}
    around = (daily.unionByName(changed, allowMissingColumns=True).withColumns(sums).where("_changed")
              .select("product_id", F.col("day").alias("effective_date"), *sums))
    moved = (changes.select("price_id", "product_id", "effective_date").join(around, ["product_id", "effective_date"])
             .groupBy("price_id").agg(*[F.sum(c).alias(c) for c in sums]))
    return changes.join(moved, "price_id", "left").select(
        "price_id", "product_id", "effective_date", "old_price", "new_price",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("units_before", "units_after")],
        *[F.coalesce(c, F.lit(0)).cast(MONEY_SUM).alias(c) for c in ("revenue_before", "revenue_after")])


# Check SQL (DuckDB), report date 2024-07-01.

SUPPLIER_PRICE_DRIFT_SQL = f"""
WITH s AS (SELECT product_id, count(*) AS n, {cents('sum(unit_price)')} AS sold
           FROM (SELECT DISTINCT * FROM order_items) WHERE unit_price IS NOT NULL GROUP BY product_id),
j AS (SELECT p.*, s.n, s.sold, s.n * {cents('p.unit_price')} AS listed
      FROM products p JOIN s ON p.product_id = s.product_id WHERE p.unit_price > 0)
SELECT trim(supplier, ' ') AS supplier, product_id, product_name, unit_price AS list_price, n AS line_count,
       {half_up('sold', 'n', 2, 'DECIMAL(14,2)')} AS avg_sold_price,
       {half_up('(sold - listed) * 10000', 'listed', 2, 'DECIMAL(20,2)')} AS drift_pct
FROM j WHERE abs(sold - listed) * 100 > listed"""

PRICE_CHANGE_IMPACT_SQL = """
WITH s AS (SELECT i.product_id, i.quantity, i.line_total, o.order_date
           FROM (SELECT DISTINCT * FROM order_items) i JOIN retail_orders o ON i.order_id = o.order_id)
SELECT h.price_id, h.product_id, h.effective_date, h.old_price, h.new_price,
       CAST(coalesce(sum(s.quantity) FILTER (s.order_date < h.effective_date), 0) AS BIGINT) AS units_before,
       CAST(coalesce(sum(s.quantity) FILTER (s.order_date >= h.effective_date), 0) AS BIGINT) AS units_after,
       CAST(coalesce(sum(s.line_total) FILTER (s.order_date < h.effective_date), 0) AS DECIMAL(20,2)) AS revenue_before,
       CAST(coalesce(sum(s.line_total) FILTER (s.order_date >= h.effective_date), 0) AS DECIMAL(20,2)) AS revenue_after
FROM pricing_history h LEFT JOIN s ON s.product_id = h.product_id
     AND s.order_date >= h.effective_date - INTERVAL 30 DAY AND s.order_date < h.effective_date + INTERVAL 30 DAY
WHERE h.product_id IN (SELECT product_id FROM products) AND h.effective_date <= DATE '2024-07-01' - INTERVAL 30 DAY
GROUP BY ALL"""
