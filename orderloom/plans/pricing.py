"""Stale-price detection: products whose price has not changed for a long time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions import ci, div_half_up, is_delivered, price_action, ts_ntz
from orderloom.functions.sqltext import half_up as _half_up
from orderloom.operators import lines_by_order
from orderloom.schema import MONEY_SUM

FALLBACK_DATE = dt.date(2023, 1, 1)


def price_age(products: DataFrame, history: DataFrame, as_of: dt.date,
              fallback: dt.date = FALLBACK_DATE) -> DataFrame:
    """Every product with the date of its latest price change and its age in days.

    A product without dated changes uses ``fallback``; changes of unknown products are ignored.
    """
    last = (history.where(F.col("effective_date").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("product_id").agg(F.max("effective_date").alias("_last_change")))
    joined = products.join(last, "product_id", "left")
    return (joined.withColumn("last_price_update", F.coalesce("_last_change", F.lit(fallback)))
            .withColumn("days_since_update", F.datediff(F.lit(as_of), F.col("last_price_update")))
            .drop("_last_change"))


def stale_pricing(products: DataFrame, history: DataFrame, as_of: dt.date, stale_days: int = 180,
                  critical_days: int = 365, fallback: dt.date = FALLBACK_DATE) -> DataFrame:
    """Products whose latest price change is older than ``stale_days``, oldest first."""
    aged = price_age(products, history, as_of, fallback)
    return (aged.where(F.col("days_since_update") > stale_days)
            .select("product_id", "product_name", "category",
                    F.col("unit_price").alias("current_price"), "last_price_update",
                    "days_since_update",
                    price_action("days_since_update", stale_days, critical_days).alias("recommended_action"))
            .orderBy(F.col("days_since_update").desc(), "product_id"))


def stale_pricing_by_category(stale: DataFrame) -> DataFrame:
    """Stale products per category (case ignored) with average and largest age."""
    return (stale.groupBy(ci("category").alias("_key"))
            .agg(F.min("category").alias("category"),
                 F.count(F.lit(1)).alias("stale_products"),
                 F.sum("days_since_update").alias("_days"),
                 F.max("days_since_update").alias("max_days_stale"))
            .select("category", "stale_products",
                    div_half_up("_days", "stale_products", 4, 0, 0, T.DecimalType(14, 4)).alias("avg_days_stale"),
                    "max_days_stale")
            .orderBy(F.col("stale_products").desc(), F.col("category").asc_nulls_first()))


def stale_pricing_status(stale: DataFrame, now: dt.datetime) -> DataFrame:
    """One status row: the number of stale-priced products and the run time."""
    return stale.agg(F.count(F.lit(1)).alias("products_flagged")).select(
        F.lit("Stale Pricing Detection Complete").alias("status"), "products_flagged",
        ts_ntz(now).alias("report_generated_at"))


def recent_delivered_sales(items: DataFrame, orders: DataFrame, as_of: dt.date, days: int = 90) -> DataFrame:
    """Per product: distinct orders, units and revenue of delivered lines in the last ``days`` days."""
    recent = (orders.where(is_delivered("order_status")
                           & (F.col("order_date") > F.date_sub(F.lit(as_of), days))
                           & (F.col("order_date") <= F.lit(as_of)))
              .select("order_id"))
    # Lines are reduced to (product, order) pairs before the per-product totals.
    lines = lines_by_order(items, "product_id", "quantity", "line_total").where(F.col("product_id").isNotNull()).join(recent, "order_id", "left_semi")
    pairs = lines.groupBy("product_id", "order_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_total").alias("_revenue"))
    return pairs.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("recent_orders"),
        F.sum("_units").alias("recent_units"),
        F.sum("_revenue").alias("recent_revenue"),
        F.lit(True).alias("_sold"))


def stale_price_sales_exposure(stale: DataFrame, items: DataFrame, orders: DataFrame,
                               as_of: dt.date) -> DataFrame:
    """Recent delivered sales of each stale-priced product."""
    sales = recent_delivered_sales(items, orders, as_of)
    joined = stale.select("product_id", "days_since_update", "recommended_action").join(sales, "product_id", "left")
    none = F.col("_sold").isNull()
    return joined.select(
        "product_id", "days_since_update", "recommended_action",
        F.when(none, 0).otherwise(F.col("recent_orders")).cast("bigint").alias("recent_orders"),
        F.when(none, 0).otherwise(F.col("recent_units")).cast("bigint").alias("recent_units"),
        F.when(none, 0).otherwise(F.col("recent_revenue")).cast(MONEY_SUM).alias("recent_revenue"))


# Check SQL (DuckDB), report date 2024-07-01.

STALE_PRICING_DETECTION_SQL = """
WITH l AS (SELECT product_id, max(effective_date) AS d FROM pricing_history
           WHERE effective_date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id),
a AS (SELECT p.product_id, p.product_name, p.category, p.unit_price AS current_price,
             coalesce(l.d, DATE '2023-01-01') AS last_price_update
      FROM products p LEFT JOIN l ON p.product_id = l.product_id),
b AS (SELECT *, CAST(date_diff('day', last_price_update, DATE '2024-07-01') AS INTEGER) AS days_since_update FROM a)
SELECT *, CASE WHEN days_since_update > 365 THEN 'Critical - Review immediately'
               ELSE 'High - Review this month' END AS recommended_action
FROM b WHERE days_since_update > 180 ORDER BY days_since_update DESC, product_id"""

STALE_PRICING_BY_CATEGORY_SQL = f"""
SELECT min(category) AS category, count(*) AS stale_products,
       {_half_up('sum(days_since_update) * 10000', 'count(*)', 4, 'DECIMAL(14,4)')} AS avg_days_stale,
       max(days_since_update) AS max_days_stale
FROM ({STALE_PRICING_DETECTION_SQL}) GROUP BY lower(category) ORDER BY stale_products DESC"""

STALE_PRICING_STATUS_SQL = f"""
SELECT 'Stale Pricing Detection Complete' AS status, count(*) AS products_flagged,
       TIMESTAMP '2024-07-01 12:00:00' AS report_generated_at FROM ({STALE_PRICING_DETECTION_SQL})"""

STALE_PRICE_SALES_EXPOSURE_SQL = f"""
WITH r AS (SELECT i.product_id, count(DISTINCT i.order_id) AS n, sum(i.quantity) AS u, sum(i.line_total) AS v
           FROM (SELECT DISTINCT * FROM order_items) i JOIN retail_orders o ON i.order_id = o.order_id
           WHERE lower(o.order_status) = 'delivered' AND o.order_date > DATE '2024-07-01' - INTERVAL 90 DAY
             AND o.order_date <= DATE '2024-07-01' AND i.product_id IS NOT NULL
           GROUP BY i.product_id)
SELECT s.product_id, s.days_since_update, s.recommended_action,
       CAST(CASE WHEN r.product_id IS NULL THEN 0 ELSE r.n END AS BIGINT) AS recent_orders,
       CAST(CASE WHEN r.product_id IS NULL THEN 0 ELSE r.u END AS BIGINT) AS recent_units,
       CAST(CASE WHEN r.product_id IS NULL THEN 0 ELSE r.v END AS DECIMAL(20,2)) AS recent_revenue
FROM ({STALE_PRICING_DETECTION_SQL}) s LEFT JOIN r ON s.product_id = r.product_id"""
