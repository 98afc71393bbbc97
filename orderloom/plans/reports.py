"""Customer, product and revenue reports.

The customer revenue summary is the base of most customer reports: orders are first
aggregated per customer (a partial aggregate per map task, so the walk-in account that
holds a large share of all orders costs no more than any other key), then joined to
the customers they belong to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.functions import (
    TIER_ORDER, churn_label, ci, discount_band, div_half_up, frequency_bucket, is_delivered,
    label_rank, money_text, month_of, movement_status,
)
from orderloom.functions.sqltext import cents as _cents, half_up as _half_up, money_text as _money
from orderloom.operators import global_rank_with_totals, product_order_pairs, with_row
from orderloom.schema import MONEY_SUM

AVG2 = T.DecimalType(14, 2)
PCT = T.DecimalType(10, 2)

SUMMARY_COLUMNS = ["customer_id", "customer_name", "customer_segment", "loyalty_tier", "city",
                   "state", "total_orders", "total_revenue", "avg_order_value",
                   "last_order_date", "days_since_last_order"]


def customer_revenue_summary(customers: DataFrame, orders: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer over its orders of every status.

    A customer without orders has ``total_orders`` 0 and NULL measures.
    """
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_orders"),
                         F.sum("total_amount").alias("total_revenue"),
                         F.avg("total_amount").alias("avg_order_value"),
                         F.max("order_date").alias("last_order_date")))
    joined = customers.select("customer_id", "customer_name", "customer_segment", "loyalty_tier",
                              "city", "state").join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id", "customer_name", "customer_segment", "loyalty_tier", "city", "state",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        F.col("avg_order_value").cast(T.DecimalType(14, 6)).alias("avg_order_value"),
        "last_order_date",
        F.datediff(F.lit(as_of), F.col("last_order_date")).alias("days_since_last_order"),
    )


def top_customers(crs: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue; NULL revenue last, ties by smaller id."""
    return crs.orderBy(F.col("total_revenue").desc_nulls_last(), F.col("customer_id").asc()).limit(n)


def _cohort_size(n: F.Column, pct: int) -> F.Column:
    """ceil(pct% of n) in integers."""
    return F.call_function("div", n * pct + 99, F.lit(100)).cast("bigint")


def revenue_cohort(crs: DataFrame, pct: int = 15) -> tuple[DataFrame, DataFrame]:
    """Rank customers by revenue and size the top ``pct`` percent of those with positive revenue.

    Returns ``(ranked, totals)``: every customer with a revenue, with ``revenue_rank``
    (positive revenues come first), and one row with ``n_positive``, ``positive_revenue``,
    ``all_revenue`` and ``cohort_size``. The totals come from the ranking's per-partition
    statistics, so the summary is read once.
    """
    revenue = F.col("total_revenue")
    ranked, totals = global_rank_with_totals(
        crs.where(revenue.isNotNull()), [revenue.desc(), F.col("customer_id").asc()], "revenue_rank",
        {"n_positive": (revenue > 0).cast("bigint"), "positive_revenue": F.when(revenue > 0, revenue),
         "all_revenue": revenue})
    totals = totals.select(F.coalesce("n_positive", F.lit(0)).alias("n_positive"), "positive_revenue",
                           "all_revenue", _cohort_size(F.coalesce("n_positive", F.lit(0)), pct).alias("cohort_size"))
    return ranked, totals


def top_share_summary(crs: DataFrame, pct: int = 15) -> DataFrame:
    """Revenue share of the top ``pct`` percent of customers with positive revenue."""
    ranked, totals = revenue_cohort(crs, pct)
    cohort = (with_row(ranked, totals).where(F.col("revenue_rank") <= F.col("cohort_size"))
              .agg(F.sum("total_revenue").alias("cohort_revenue")))
    row = with_row(totals, cohort)
    return row.select(
        F.col("cohort_size").alias("top_customer_count"),
        F.col("cohort_revenue").cast(MONEY_SUM).alias("top_customers_revenue"),
        F.col("positive_revenue").cast(MONEY_SUM).alias("total_company_revenue"),
        div_half_up(F.col("cohort_revenue") * 100, "positive_revenue", 2, 2, 2, PCT)
        .alias("revenue_percentage"),
        div_half_up("cohort_revenue", "cohort_size", 2, 2, 0, MONEY_SUM)
        .alias("avg_revenue_per_top_customer"),
    )


def top_share_customers(crs: DataFrame, pct: int = 15) -> DataFrame:
    """The top ``pct`` percent of positive-revenue customers in rank order, with percentile."""
    ranked, totals = revenue_cohort(crs, pct)
    cohort = with_row(ranked, totals).where(F.col("revenue_rank") <= F.col("cohort_size"))
    return cohort.select(
        F.col("revenue_rank").cast("bigint").alias("revenue_rank"),
        "customer_id", "customer_name", "customer_segment", "loyalty_tier", "total_orders",
        "total_revenue",
        F.round("avg_order_value", 2).cast(AVG2).alias("avg_order_value"),
        div_half_up(F.col("revenue_rank") * 100, "n_positive", 2, 0, 0, PCT).alias("percentile"),
    ).orderBy("revenue_rank")


def _revenue_by(crs: DataFrame, column: str) -> DataFrame:
    overall = crs.agg(F.sum("total_revenue").alias("_all_revenue"))
    groups = (crs.groupBy(ci(column).alias("_key"))
              .agg(F.min(column).alias(column),
                   F.count(F.lit(1)).alias("customer_count"),
                   F.sum("total_revenue").alias("total_revenue"),
                   F.count("total_revenue").alias("_with_revenue")))
    return with_row(groups, overall).select(
        column, "customer_count",
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        div_half_up("total_revenue", "_with_revenue", 2, 2, 0, AVG2).alias("avg_revenue_per_customer"),
        div_half_up(F.col("total_revenue") * 100, "_all_revenue", 2, 2, 2, PCT)
        .alias("pct_of_total_revenue"),
    )


def revenue_by_segment(crs: DataFrame) -> DataFrame:
    """Customers, revenue, average and share of total revenue per segment (case ignored)."""
    return _revenue_by(crs, "customer_segment").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_segment").asc_nulls_first())


def revenue_by_tier(crs: DataFrame) -> DataFrame:
    """As :func:`revenue_by_segment` per loyalty tier, Platinum to Bronze; other tiers first."""
    return _revenue_by(crs, "loyalty_tier").orderBy(
        label_rank("loyalty_tier", TIER_ORDER), F.col("loyalty_tier").asc_nulls_first())


def purchase_frequency(crs: DataFrame) -> DataFrame:
    """Customers bucketed by number of orders."""
    return (crs.groupBy(frequency_bucket("total_orders").alias("frequency_bucket"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("total_revenue").alias("_sum"),
                 F.count("total_revenue").alias("_n"))
            .select("frequency_bucket", "customer_count",
                    div_half_up("_sum", "_n", 2, 2, 0, AVG2).alias("avg_revenue"),
                    F.col("_sum").cast(MONEY_SUM).alias("bucket_total_revenue"))
            .orderBy(F.col("bucket_total_revenue").desc_nulls_last(), "frequency_bucket"))


def at_risk_customers(crs: DataFrame, min_days: int = 30) -> DataFrame:
    """Paying customers idle more than ``min_days`` days, with their churn label."""
    return (crs.where((F.col("total_revenue") > 0) & (F.col("days_since_last_order") > min_days))
            .withColumn("churn_risk", churn_label("days_since_last_order", active=None)))


def churn_risk(crs: DataFrame, min_days: int = 30, n: int = 20) -> DataFrame:
    """The ``n`` paying customers idle longest, labelled High, Medium or Low risk."""
    return (at_risk_customers(crs, min_days)
            .select("customer_id", "customer_name", "customer_segment", "loyalty_tier",
                    "total_orders", "total_revenue", "last_order_date", "days_since_last_order",
                    "churn_risk")
            .orderBy(F.col("days_since_last_order").desc(), F.col("total_revenue").desc(),
                     F.col("customer_id").asc())
            .limit(n))


def churn_risk_by_tier(crs: DataFrame, min_days: int = 30) -> DataFrame:
    """At-risk customers and their revenue per loyalty tier and churn label, without a limit."""
    return (at_risk_customers(crs, min_days)
            .groupBy(ci("loyalty_tier").alias("_key"), "churn_risk")
            .agg(F.min("loyalty_tier").alias("loyalty_tier"),
                 F.count(F.lit(1)).alias("customer_count"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue"))
            .select("loyalty_tier", "churn_risk", "customer_count", "total_revenue")
            .orderBy(label_rank("loyalty_tier", TIER_ORDER), "loyalty_tier", "churn_risk"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is Delivered, ignoring case."""
    return orders.where(is_delivered("order_status"))


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Delivered orders per calendar month."""
    return (delivered_orders(orders)
            .groupBy(month_of("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.countDistinct("customer_id").alias("unique_customers"),
                 F.sum("total_amount").alias("_sum"),
                 F.count("total_amount").alias("_n"))
            .select("month", "total_orders", "unique_customers",
                    F.col("_sum").cast(MONEY_SUM).alias("total_revenue"),
                    div_half_up("_sum", "_n", 2, 2, 0, AVG2).alias("avg_order_value"))
            .orderBy(F.col("month").asc_nulls_first()))


def discount_effectiveness(orders: DataFrame) -> DataFrame:
    """Delivered orders per discount band."""
    return (delivered_orders(orders)
            .groupBy(discount_band("discount_percent").alias("discount_range"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.sum("total_amount").alias("_sum"),
                 F.count("total_amount").alias("_n"))
            .select("discount_range", "order_count",
                    div_half_up("_sum", "_n", 2, 2, 0, AVG2).alias("avg_order_value"),
                    F.col("_sum").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(F.col("avg_order_value").desc_nulls_last(), "discount_range"))


def _per_customer_then_attribute(orders: DataFrame, customers: DataFrame, column: str,
                                  group: F.Column, group_name: str) -> DataFrame:
    """Delivered orders summed per (customer, group) and then given the customer's ``column``.

    Summing before the join turns a dominant customer's orders into one row per group, so
    the join sees customer-sized input without a hot key.
    """
    per_customer = (delivered_orders(orders)
                    .groupBy("customer_id", group.alias(group_name))
                    .agg(F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_sum"),
                         F.count("total_amount").alias("_n")))
    return per_customer.join(customers.select("customer_id", column), "customer_id", "left")


def monthly_segment_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered order count and revenue per month and customer segment."""
    return (_per_customer_then_attribute(orders, customers, "customer_segment", month_of("order_date"), "month")
            .groupBy("month", ci("customer_segment").alias("_key"))
            .agg(F.min("customer_segment").alias("customer_segment"),
                 F.sum("_orders").alias("total_orders"),
                 F.sum("_sum").cast(MONEY_SUM).alias("total_revenue"))
            .select("month", "customer_segment", "total_orders", "total_revenue")
            .orderBy(F.col("month").asc_nulls_first(), F.col("customer_segment").asc_nulls_first()))


def discount_impact_by_tier(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders per loyalty tier and discount band."""
    return (_per_customer_then_attribute(orders, customers, "loyalty_tier", discount_band("discount_percent"),
                                         "discount_range")
            .groupBy(ci("loyalty_tier").alias("_key"), "discount_range")
            .agg(F.min("loyalty_tier").alias("loyalty_tier"),
                 F.sum("_orders").alias("order_count"),
                 F.sum("_sum").alias("_sum"),
                 F.sum("_n").alias("_n"))
            .select("loyalty_tier", "discount_range", "order_count",
                    div_half_up("_sum", "_n", 2, 2, 0, AVG2).alias("avg_order_value"),
                    F.col("_sum").cast(MONEY_SUM).alias("total_revenue"))
            .orderBy(label_rank("loyalty_tier", TIER_ORDER), "loyalty_tier", "discount_range"))


def _month_index(col: str = "order_date") -> F.Column:
    return F.year(col) * 12 + F.month(col) - 1


def customer_cohort_retention(orders: DataFrame) -> DataFrame:
    """Share of each first-order month's customers who order in each later month.

    A customer's cohort is the month of their first order (any status); they are active in
    every month with an order. Orders are first reduced to distinct (customer, month) pairs,
    so a customer with many orders adds at most one row per month, and the pairs, not the
    orders, are joined to the first months.
    """
    active = (orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
              .select("customer_id", _month_index().alias("_month")).distinct())
    first = active.groupBy("customer_id").agg(F.min("_month").alias("_cohort"))
    counts = (active.join(first, "customer_id")
              .groupBy("_cohort", (F.col("_month") - F.col("_cohort")).alias("months_since_first"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    # One row per cohort month: bounded by the number of months in the data.
    sizes = first.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    month = F.format_string("%04d-%02d", F.floor(F.col("_cohort") / 12).cast("int"),
                            (F.col("_cohort") % 12 + 1).cast("int"))
    return (counts.join(F.broadcast(sizes), "_cohort")
            .select(month.alias("cohort_month"), F.col("months_since_first").cast("int").alias("months_since_first"),
                    "active_customers", "cohort_customers",
                    div_half_up(F.col("active_customers") * 100, "cohort_customers", 2, 0, 0, PCT)
                    .alias("retention_pct"))
            .orderBy("cohort_month", "months_since_first"))


def product_line_stats(items: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per product: distinct orders, units, line revenue and line count, repeats counted once.

    Reports that run together can share the saved ``pairs`` of :func:`product_order_pairs`.
    """
    return ((product_order_pairs(items) if pairs is None else pairs).groupBy("product_id")
            .agg(F.count("order_id").alias("times_ordered"),
                 F.sum("_units").alias("units_sold"),
                 F.sum("_revenue").alias("total_revenue"),
                 F.sum("_priced_lines").alias("_priced_lines")))


def top_products(products: DataFrame, items: DataFrame, n: int = 15, pairs: DataFrame | None = None) -> DataFrame:
    """The ``n`` products with the highest line revenue, with margin at current cost."""
    stats = product_line_stats(items, pairs)
    joined = products.select("product_id", "product_name", "category", "subcategory", "cost") \
        .join(stats, "product_id", "inner")
    margin_num = (F.col("total_revenue") - F.col("units_sold").cast(T.DecimalType(20, 0)) * F.col("cost")) * 100
    return (joined.select(
        "product_id", "product_name", "category", "subcategory",
        F.col("times_ordered").cast("bigint").alias("times_ordered"),
        F.col("units_sold").cast("bigint").alias("units_sold"),
        F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue"),
        div_half_up("total_revenue", "_priced_lines", 2, 2, 0, AVG2).alias("avg_revenue_per_order"),
        div_half_up(margin_num, "total_revenue", 2, 2, 2, MONEY_SUM).alias("profit_margin_pct"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc())
        .limit(n))


def category_performance(products: DataFrame, items: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Per product category: products sold, orders, units and line revenue.

    Lines are first reduced to (product, order) pairs. The order count comes from a
    (category, order) aggregate that also carries the sums, and the product count from the
    distinct product ids of the lines, so no pair is expanded once per distinct count.
    """
    joined = (product_order_pairs(items) if pairs is None else pairs).join(
        products.select("product_id", "category", ci("category").alias("_key")), "product_id", "inner")
    per_order = (joined.groupBy("_key", "order_id")
                 .agg(F.min("category").alias("_label"), F.sum("_units").alias("_units"),
                      F.sum("_revenue").alias("_revenue"), F.sum("_priced_lines").alias("_priced_lines")))
    per_category = per_order.groupBy("_key").agg(
        F.min("_label").alias("category"), F.count("order_id").alias("total_orders"),
        F.sum("_units").alias("units_sold"), F.sum("_revenue").alias("_sum"), F.sum("_priced_lines").alias("_n"))
    # Which products sold needs only their ids: a distinct over one column, at most one row
    # per product per task before the shuffle.
    sold_ids = (items if pairs is None else pairs).where(F.col("product_id").isNotNull()).select("product_id").distinct()
    products_sold = (sold_ids.join(products.select("product_id", ci("category").alias("_product_key")),
                                   "product_id", "inner")
                     .groupBy("_product_key").agg(F.count(F.lit(1)).alias("product_count")))
    return (per_category.join(products_sold, per_category["_key"].eqNullSafe(products_sold["_product_key"]))
            .select("category", "product_count", "total_orders",
                    F.col("units_sold").cast("bigint").alias("units_sold"),
                    F.col("_sum").cast(MONEY_SUM).alias("total_revenue"),
                    div_half_up("_sum", "_n", 2, 2, 0, AVG2).alias("avg_revenue_per_order"))
            .orderBy(F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_first()))


def product_sales(products: DataFrame, items: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Every product with its line stats; products without lines get zeros."""
    stats = product_line_stats(items, pairs)
    return (products.join(stats, "product_id", "left")
            .withColumn("times_ordered", F.coalesce("times_ordered", F.lit(0)).cast("bigint"))
            .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)).cast("bigint"))
            .withColumn("total_revenue",
                        F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM)))


def slow_movers(products: DataFrame, items: DataFrame, max_orders: int = 7, pairs: DataFrame | None = None) -> DataFrame:
    """Products in at most ``max_orders`` distinct orders, as clearance candidates."""
    return (product_sales(products, items, pairs)
            .where(F.col("times_ordered") <= max_orders)
            .select("product_id", "product_name", "category", "stock_quantity", "times_ordered",
                    "units_sold", "total_revenue",
                    movement_status("times_ordered", max_orders).alias("movement_status"))
            .orderBy(F.col("times_ordered").asc(), F.col("stock_quantity").desc_nulls_last(),
                     F.col("product_id").asc()))


def executive_summary(customers: DataFrame, orders: DataFrame, as_of: dt.date,
                      pct: int = 15) -> DataFrame:
    """Eight text lines: customers, delivered orders and revenue, and the top-cohort share."""
    crs = customer_revenue_summary(customers, orders, as_of)
    ranked, totals = revenue_cohort(crs, pct)
    cohort = (with_row(ranked, totals).where(F.col("revenue_rank") <= F.col("cohort_size"))
              .agg(F.sum("total_revenue").alias("cohort_revenue")))
    n_customers = customers.agg(F.countDistinct("customer_id").alias("n_customers"))
    delivered = delivered_orders(orders).agg(
        F.count(F.lit(1)).alias("n_delivered"), F.sum("total_amount").alias("delivered_revenue"),
        F.count("total_amount").alias("_n_amounts"))
    row = with_row(with_row(with_row(totals, cohort), n_customers), delivered)
    share = div_half_up(F.col("cohort_revenue") * 100, "all_revenue", 2, 2, 2, PCT)
    lines = [
        (1, "EXECUTIVE SUMMARY", "", F.lit("")),
        (2, "==================", "", F.lit("")),
        (3, "Total Customers", "", F.col("n_customers").cast("string")),
        (4, "Total Orders", "", F.col("n_delivered").cast("string")),
        (5, "Total Revenue", "", money_text("delivered_revenue")),
        (6, "Average Order Value", "",
         money_text(div_half_up("delivered_revenue", "_n_amounts", 2, 2, 0, AVG2))),
        (7, "Top 15% Customers" if pct == 15 else f"Top {pct}% Customers", "Count",
         F.col("cohort_size").cast("string")),
        (8, "", "% of Revenue", F.concat(share.cast("string"), F.lit("%"))),
    ]
    structs = [F.struct(F.lit(no).cast("int").alias("line_no"), F.lit(section).alias("report_section"),
                        F.lit(metric).alias("metric"), value.alias("value"))
               for no, section, metric, value in lines]
    return row.select(F.inline(F.array(*structs))).orderBy("line_no")


# Check SQL (DuckDB) over the raw tables, with the report date 2024-07-01. Tests run
# it next to the Spark plans; it is written independently of them, row by row.

def customer_revenue_summary_cte(customers: str = "customers", orders: str = "retail_orders") -> str:
    """The summary as a ``crs`` CTE over the given customer and order relations."""
    return f"""
crs AS (
  WITH o AS (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS s, count(total_amount) AS na,
           sum({_cents('total_amount')}) AS sc, max(order_date) AS last_d
    FROM {orders} WHERE customer_id IS NOT NULL GROUP BY customer_id)
  SELECT c.customer_id, c.customer_name, c.customer_segment, c.loyalty_tier, c.city, c.state,
         CAST(coalesce(o.n, 0) AS BIGINT) AS total_orders,
         CAST(o.s AS DECIMAL(20,2)) AS total_revenue,
         {_half_up('o.sc * 10000', 'o.na', 6, 'DECIMAL(14,6)')} AS avg_order_value,
         o.last_d AS last_order_date,
         CAST(date_diff('day', o.last_d, DATE '2024-07-01') AS INTEGER) AS days_since_last_order
  FROM {customers} c LEFT JOIN o ON c.customer_id = o.customer_id)"""


CUSTOMER_REVENUE_SUMMARY_CTE = customer_revenue_summary_cte()

CUSTOMER_REVENUE_SUMMARY_SQL = f"WITH {CUSTOMER_REVENUE_SUMMARY_CTE} SELECT * FROM crs"

TOP_CUSTOMERS_SQL = f"""WITH {CUSTOMER_REVENUE_SUMMARY_CTE}
SELECT * FROM crs ORDER BY total_revenue DESC NULLS LAST, customer_id LIMIT 20"""

_COHORT_CTE = f"""{CUSTOMER_REVENUE_SUMMARY_CTE},
pos AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC, customer_id) AS rn
        FROM crs WHERE total_revenue > 0),
k AS (SELECT count(*) AS n, sum(total_revenue) AS total,
             CAST((15 * count(*) + 99) // 100 AS BIGINT) AS k FROM pos),
c AS (SELECT sum(total_revenue) AS cs FROM pos, k WHERE pos.rn <= k.k)"""

TOP_SHARE_SUMMARY_SQL = f"""WITH {_COHORT_CTE}
SELECT k.k AS top_customer_count,
       CAST(c.cs AS DECIMAL(20,2)) AS top_customers_revenue,
       CAST(k.total AS DECIMAL(20,2)) AS total_company_revenue,
       {_half_up(_cents('c.cs') + ' * 10000', _cents('k.total'), 2, 'DECIMAL(10,2)')} AS revenue_percentage,
       {_half_up(_cents('c.cs'), 'k.k', 2, 'DECIMAL(20,2)')} AS avg_revenue_per_top_customer
FROM k, c"""

TOP_SHARE_CUSTOMERS_SQL = f"""WITH {_COHORT_CTE}
SELECT CAST(pos.rn AS BIGINT) AS revenue_rank, pos.customer_id, pos.customer_name,
       pos.customer_segment, pos.loyalty_tier, pos.total_orders, pos.total_revenue,
       CAST(round(pos.avg_order_value, 2) AS DECIMAL(14,2)) AS avg_order_value,
       {_half_up('pos.rn * 10000', 'k.n', 2, 'DECIMAL(10,2)')} AS percentile
FROM pos, k WHERE pos.rn <= k.k ORDER BY pos.rn"""


def _revenue_by_sql(column: str, order: str) -> str:
    return f"""WITH {CUSTOMER_REVENUE_SUMMARY_CTE},
tot AS (SELECT sum(total_revenue) AS allrev FROM crs),
g AS (SELECT lower({column}) AS k, min({column}) AS {column}, count(*) AS customer_count,
             sum(total_revenue) AS s, count(total_revenue) AS nr FROM crs GROUP BY lower({column}))
SELECT {column}, customer_count, CAST(s AS DECIMAL(20,2)) AS total_revenue,
       {_half_up(_cents('s'), 'nr', 2, 'DECIMAL(14,2)')} AS avg_revenue_per_customer,
       {_half_up(_cents('s') + ' * 10000', _cents('allrev'), 2, 'DECIMAL(10,2)')} AS pct_of_total_revenue
FROM g, tot ORDER BY {order}"""


REVENUE_BY_SEGMENT_SQL = _revenue_by_sql("customer_segment", "s DESC NULLS LAST")
REVENUE_BY_TIER_SQL = _revenue_by_sql(
    "loyalty_tier",
    "CASE lower(loyalty_tier) WHEN 'platinum' THEN 1 WHEN 'gold' THEN 2 WHEN 'silver' THEN 3 "
    "WHEN 'bronze' THEN 4 ELSE 0 END")

PURCHASE_FREQUENCY_SQL = f"""WITH {CUSTOMER_REVENUE_SUMMARY_CTE},
b AS (SELECT CASE WHEN total_orders >= 5 THEN 'High Frequency (5+)'
                  WHEN total_orders >= 3 THEN 'Medium Frequency (3-4)'
                  WHEN total_orders >= 1 THEN 'Low Frequency (1-2)' ELSE 'No Orders' END AS frequency_bucket,
             total_revenue FROM crs)
SELECT frequency_bucket, count(*) AS customer_count,
       {_half_up(_cents('sum(total_revenue)'), 'count(total_revenue)', 2, 'DECIMAL(14,2)')} AS avg_revenue,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS bucket_total_revenue
FROM b GROUP BY frequency_bucket ORDER BY bucket_total_revenue DESC NULLS LAST"""

_AT_RISK = """SELECT *, CASE WHEN days_since_last_order > 90 THEN 'High Risk'
                          WHEN days_since_last_order > 60 THEN 'Medium Risk'
                          ELSE 'Low Risk' END AS churn_risk
  FROM crs WHERE total_revenue > 0 AND days_since_last_order > 30"""

CHURN_RISK_SQL = f"""WITH {CUSTOMER_REVENUE_SUMMARY_CTE}, r AS ({_AT_RISK})
SELECT customer_id, customer_name, customer_segment, loyalty_tier, total_orders, total_revenue,
       last_order_date, days_since_last_order, churn_risk
FROM r ORDER BY days_since_last_order DESC, total_revenue DESC, customer_id LIMIT 20"""

CHURN_RISK_BY_TIER_SQL = f"""WITH {CUSTOMER_REVENUE_SUMMARY_CTE}, r AS ({_AT_RISK})
SELECT min(loyalty_tier) AS loyalty_tier, churn_risk, count(*) AS customer_count,
       CAST(sum(total_revenue) AS DECIMAL(20,2)) AS total_revenue
FROM r GROUP BY lower(loyalty_tier), churn_risk"""

_DELIVERED = "SELECT * FROM retail_orders WHERE lower(order_status) = 'delivered'"

MONTHLY_TREND_SQL = f"""
SELECT strftime(order_date, '%Y-%m') AS month, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue,
       {_half_up(_cents('sum(total_amount)'), 'count(total_amount)', 2, 'DECIMAL(14,2)')} AS avg_order_value
FROM ({_DELIVERED}) GROUP BY 1 ORDER BY 1 NULLS FIRST"""

_BAND = """CASE WHEN discount_percent = 0 THEN 'No Discount' WHEN discount_percent <= 5 THEN '1-5%'
     WHEN discount_percent <= 10 THEN '6-10%' WHEN discount_percent <= 15 THEN '11-15%'
     ELSE '16%+' END"""

DISCOUNT_EFFECTIVENESS_SQL = f"""
SELECT {_BAND} AS discount_range, count(*) AS order_count,
       {_half_up(_cents('sum(total_amount)'), 'count(total_amount)', 2, 'DECIMAL(14,2)')} AS avg_order_value,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({_DELIVERED}) GROUP BY 1 ORDER BY avg_order_value DESC NULLS LAST"""

MONTHLY_SEGMENT_REVENUE_SQL = f"""
SELECT strftime(o.order_date, '%Y-%m') AS month, min(c.customer_segment) AS customer_segment,
       count(*) AS total_orders, CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({_DELIVERED}) o LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY 1, lower(c.customer_segment)"""

DISCOUNT_IMPACT_BY_TIER_SQL = f"""
SELECT min(c.loyalty_tier) AS loyalty_tier, {_BAND.replace('discount_percent', 'o.discount_percent')} AS discount_range,
       count(*) AS order_count,
       {_half_up(_cents('sum(o.total_amount)'), 'count(o.total_amount)', 2, 'DECIMAL(14,2)')} AS avg_order_value,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS total_revenue
FROM ({_DELIVERED}) o LEFT JOIN customers c ON o.customer_id = c.customer_id
GROUP BY lower(c.loyalty_tier), 2"""

_LINE_STATS = f"""SELECT product_id, count(DISTINCT order_id) AS times_ordered, sum(quantity) AS units_sold,
         sum(line_total) AS revenue, sum({_cents('line_total')}) AS rc, count(line_total) AS nl
  FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY product_id"""

TOP_PRODUCTS_SQL = f"""WITH s AS ({_LINE_STATS})
SELECT p.product_id, p.product_name, p.category, p.subcategory,
       CAST(s.times_ordered AS BIGINT) AS times_ordered, CAST(s.units_sold AS BIGINT) AS units_sold,
       CAST(s.revenue AS DECIMAL(20,2)) AS total_revenue,
       {_half_up('s.rc', 's.nl', 2, 'DECIMAL(14,2)')} AS avg_revenue_per_order,
       {_half_up('(s.rc - s.units_sold * ' + _cents('p.cost') + ') * 10000', 's.rc', 2, 'DECIMAL(20,2)')} AS profit_margin_pct
FROM products p JOIN s ON p.product_id = s.product_id
ORDER BY s.revenue DESC NULLS LAST, p.product_id LIMIT 15"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH l AS (SELECT i.*, p.category FROM (SELECT DISTINCT * FROM order_items) i
           JOIN products p ON i.product_id = p.product_id)
SELECT min(category) AS category, count(DISTINCT product_id) AS product_count,
       count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue,
       {_half_up(_cents('sum(line_total)'), 'count(line_total)', 2, 'DECIMAL(14,2)')} AS avg_revenue_per_order
FROM l GROUP BY lower(category) ORDER BY total_revenue DESC NULLS LAST"""

SLOW_MOVERS_SQL = f"""WITH s AS ({_LINE_STATS})
SELECT p.product_id, p.product_name, p.category, p.stock_quantity,
       CAST(coalesce(s.times_ordered, 0) AS BIGINT) AS times_ordered,
       CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
       CASE WHEN coalesce(s.times_ordered, 0) = 0 THEN 'No Sales'
            WHEN s.times_ordered <= 3 THEN 'Very Slow' ELSE 'Slow' END AS movement_status
FROM products p LEFT JOIN s ON p.product_id = s.product_id
WHERE coalesce(s.times_ordered, 0) <= 7
ORDER BY times_ordered, p.stock_quantity DESC NULLS LAST, p.product_id"""

EXECUTIVE_SUMMARY_SQL = f"""WITH {_COHORT_CTE},
allrev AS (SELECT sum(total_revenue) AS allrev FROM crs),
d AS (SELECT count(*) AS n, sum(total_amount) AS s, count(total_amount) AS na FROM ({_DELIVERED}))
SELECT * FROM (
  SELECT 1 AS line_no, 'EXECUTIVE SUMMARY' AS report_section, '' AS metric, '' AS value
  UNION ALL SELECT 2, '==================', '', ''
  UNION ALL SELECT 3, 'Total Customers', '', CAST((SELECT count(DISTINCT customer_id) FROM customers) AS VARCHAR)
  UNION ALL SELECT 4, 'Total Orders', '', CAST(d.n AS VARCHAR) FROM d
  UNION ALL SELECT 5, 'Total Revenue', '', {_money('d.s')} FROM d
  UNION ALL SELECT 6, 'Average Order Value', '', {_money(_half_up(_cents('d.s'), 'd.na', 2, 'DECIMAL(14,2)'))} FROM d
  UNION ALL SELECT 7, 'Top 15% Customers', 'Count', CAST(k.k AS VARCHAR) FROM k
  UNION ALL SELECT 8, '', '% of Revenue',
     CAST({_half_up(_cents('c.cs') + ' * 10000', _cents('allrev.allrev'), 2, 'DECIMAL(10,2)')} AS VARCHAR) || '%'
     FROM c, allrev)
ORDER BY line_no"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, year(order_date) * 12 + month(order_date) - 1 AS m FROM retail_orders
           WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
f AS (SELECT customer_id, min(m) AS c FROM a GROUP BY customer_id),
n AS (SELECT f.c, a.m - f.c AS since, count(*) AS active_customers FROM a JOIN f ON a.customer_id = f.customer_id
      GROUP BY 1, 2),
s AS (SELECT c, count(*) AS cohort_customers FROM f GROUP BY c)
SELECT printf('%04d-%02d', CAST(n.c // 12 AS INTEGER), CAST(n.c % 12 + 1 AS INTEGER)) AS cohort_month,
       CAST(n.since AS INTEGER) AS months_since_first, n.active_customers, s.cohort_customers,
       {_half_up('n.active_customers * 10000', 's.cohort_customers', 2, 'DECIMAL(10,2)')} AS retention_pct
FROM n JOIN s ON n.c = s.c ORDER BY 1, 2"""
