"""How customers move between churn-risk labels from month to month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import churn_label


def churn_risk_migration(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Customers per month and pair of labels: at the end of the month before and of the month itself.

    Labels are those of :func:`~orderloom.plans.profiles.customer_360` with only the orders up to that day.
    Orders are reduced to one row per customer and month with orders; each such row then covers the months
    until the next one, so a customer with very many orders is as small as any other.
    """
    month = F.trunc("order_date", "month")
    active = (orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
              .groupBy("customer_id", month.alias("from_month"))
              .agg(F.sum("total_amount").alias("_amount"), F.max("order_date").alias("_last")))
    active = active.join(customers.select("customer_id"), "customer_id", "left_semi")
    path = Window.partitionBy("customer_id").orderBy("from_month")
    last_month = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    known = active.withColumns({
        "_revenue": F.sum("_amount").over(path.rowsBetween(Window.unboundedPreceding, 0)),
        "_until": F.least(F.coalesce(F.add_months(F.lead("from_month").over(path), -1), last_month), last_month)})
    months = known.where("from_month <= _until").withColumn(
        "month", F.explode(F.sequence("from_month", "_until", F.expr("interval 1 month"))))
    risk = F.when(F.col("_revenue") > 0, churn_label(F.datediff(F.last_day("month"), F.col("_last")), "Active"))
    labelled = months.select("customer_id", F.col("month").alias("_month"), risk.alias("to_risk"))
    moved = labelled.withColumn("from_risk", F.lag("to_risk").over(Window.partitionBy("customer_id").orderBy("_month")))
    return (moved.where("from_risk IS NOT NULL OR to_risk IS NOT NULL")
            .groupBy(F.date_format("_month", "yyyy-MM").alias("month"), "from_risk", "to_risk")
            .agg(F.count(F.lit(1)).alias("customer_count")))


# Check SQL (DuckDB). Months run from the one before the first order to the last that ended.

_RISK = ("CASE WHEN s > 0 THEN CASE WHEN e - d > 90 THEN 'High Risk' WHEN e - d > 60 THEN 'Medium Risk' "
         "WHEN e - d > 30 THEN 'Low Risk' ELSE 'Active' END END")

CHURN_RISK_MIGRATION_SQL = f"""
WITH m AS (SELECT last_day(CAST(x AS DATE)) AS e FROM range((SELECT date_trunc('month', min(order_date)) - INTERVAL 1 MONTH
           FROM retail_orders), date_trunc('month', DATE '2024-07-01'), INTERVAL 1 MONTH) t(x)),
r AS (SELECT c.customer_id, e, sum(o.total_amount) AS s, max(o.order_date) AS d
      FROM m CROSS JOIN customers c LEFT JOIN retail_orders o ON o.customer_id = c.customer_id AND o.order_date <= e GROUP BY ALL),
l AS (SELECT customer_id, e, {_RISK} AS to_risk FROM r),
p AS (SELECT *, lag(to_risk) OVER (PARTITION BY customer_id ORDER BY e) AS from_risk FROM l)
SELECT strftime(e, '%Y-%m') AS month, from_risk, to_risk, count(*) AS customer_count FROM p
WHERE from_risk IS NOT NULL OR to_risk IS NOT NULL GROUP BY ALL"""
