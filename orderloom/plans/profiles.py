"""One-row-per-entity profiles that combine several reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import churn_label, frequency_bucket, is_delivered, movement_status, price_action
from orderloom.plans.pricing import price_age
from orderloom.plans.quality import zero_stock_recent_products
from orderloom.plans.reports import product_sales
from orderloom.schema import MONEY_SUM
from orderloom.sources import Tables


def customer_360(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """All-status and delivered revenue, recency, frequency bucket and churn label per customer.

    Both the all-status and the delivered measures come from one aggregation of the orders.
    """
    delivered = F.coalesce(is_delivered("order_status"), F.lit(False))
    per_customer = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.sum("total_amount").alias("total_revenue"),
                         F.max("order_date").alias("_last_order"),
                         F.count_if(delivered).alias("delivered_orders"),
                         F.sum(F.when(delivered, F.col("total_amount"))).alias("delivered_revenue")))
    joined = customers.select("customer_id").join(per_customer, "customer_id", "left")
    days = F.datediff(F.lit(as_of), F.col("_last_order"))
    total_orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_id", total_orders.alias("total_orders"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.coalesce(F.col("delivered_orders"), F.lit(0)).cast("bigint").alias("delivered_orders"),
        F.coalesce(F.col("delivered_revenue"), F.lit(0)).cast(MONEY_SUM).alias("delivered_revenue"),
        days.alias("days_since_last_order"),
        frequency_bucket(total_orders).alias("frequency_bucket"),
        F.when(F.col("total_revenue") > 0, churn_label(days, "Active")).alias("churn_risk"))


def product_health(t: Tables, as_of: dt.date) -> DataFrame:
    """Sales movement, price staleness, stock and margin flags per product."""
    sales = product_sales(t.products, t.order_items)
    aged = price_age(sales, t.pricing_history, as_of)
    zero = zero_stock_recent_products(t, as_of).withColumn("_zero_recent", F.lit(True))
    joined = aged.join(zero, "product_id", "left")
    return joined.select(
        "product_id", "times_ordered", "units_sold", "total_revenue",
        movement_status("times_ordered").alias("movement_status"),
        "days_since_update", price_action("days_since_update").alias("price_action"),
        F.col("_zero_recent").isNotNull().alias("zero_stock_recent"),
        F.coalesce(F.col("cost") > F.col("unit_price"), F.lit(False)).alias("unprofitable"))


CUSTOMER_360_SQL = """
WITH o AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS s, max(order_date) AS d,
                  count(*) FILTER (WHERE lower(order_status) = 'delivered') AS dn,
                  sum(total_amount) FILTER (WHERE lower(order_status) = 'delivered') AS ds
           FROM retail_orders WHERE customer_id IS NOT NULL GROUP BY customer_id),
c AS (SELECT c.customer_id, CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
             CAST(o.s AS DECIMAL(20,2)) AS total_revenue, CAST(coalesce(o.dn, 0) AS BIGINT) AS delivered_orders,
             CAST(coalesce(o.ds, 0) AS DECIMAL(20,2)) AS delivered_revenue,
             CAST(date_diff('day', o.d, DATE '2024-07-01') AS INTEGER) AS days_since_last_order
      FROM customers c LEFT JOIN o ON c.customer_id = o.customer_id)
SELECT *, CASE WHEN total_orders >= 5 THEN 'High Frequency (5+)' WHEN total_orders >= 3 THEN 'Medium Frequency (3-4)'
               WHEN total_orders >= 1 THEN 'Low Frequency (1-2)' ELSE 'No Orders' END AS frequency_bucket,
       CASE WHEN total_revenue > 0 THEN CASE WHEN days_since_last_order > 90 THEN 'High Risk'
            WHEN days_since_last_order > 60 THEN 'Medium Risk' WHEN days_since_last_order > 30 THEN 'Low Risk'
            ELSE 'Active' END END AS churn_risk
FROM c"""

PRODUCT_HEALTH_SQL = """
WITH s AS (SELECT product_id, count(DISTINCT order_id) AS n, sum(quantity) AS u, sum(line_total) AS v
           FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY product_id),
l AS (SELECT product_id, max(effective_date) AS d FROM pricing_history
      WHERE effective_date IS NOT NULL AND product_id IS NOT NULL GROUP BY product_id),
z AS (SELECT DISTINCT i.product_id FROM order_items i JOIN retail_orders o ON i.order_id = o.order_id
      WHERE o.order_date > DATE '2024-07-01' - INTERVAL 7 DAY),
b AS (SELECT p.product_id, CAST(coalesce(s.n, 0) AS BIGINT) AS times_ordered,
             CAST(coalesce(s.u, 0) AS BIGINT) AS units_sold, CAST(coalesce(s.v, 0) AS DECIMAL(20,2)) AS total_revenue,
             CAST(date_diff('day', coalesce(l.d, DATE '2023-01-01'), DATE '2024-07-01') AS INTEGER) AS days_since_update,
             (p.stock_quantity = 0 AND z.product_id IS NOT NULL) AS zero_stock_recent,
             coalesce(p.cost > p.unit_price, false) AS unprofitable
      FROM products p LEFT JOIN s ON p.product_id = s.product_id LEFT JOIN l ON p.product_id = l.product_id
      LEFT JOIN z ON p.product_id = z.product_id)
SELECT product_id, times_ordered, units_sold, total_revenue,
       CASE WHEN times_ordered = 0 THEN 'No Sales' WHEN times_ordered <= 3 THEN 'Very Slow'
            WHEN times_ordered <= 7 THEN 'Slow' ELSE 'Normal' END AS movement_status,
       days_since_update,
       CASE WHEN days_since_update > 365 THEN 'Critical - Review immediately'
            WHEN days_since_update > 180 THEN 'High - Review this month' ELSE 'Medium - Monitor' END AS price_action,
       coalesce(zero_stock_recent, false) AS zero_stock_recent, unprofitable
FROM b"""
