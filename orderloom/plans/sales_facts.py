"""The sales table that analysts query, and revenue with all its subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ci, is_delivered
from orderloom.operators.asof import as_of, periods
from orderloom.operators.spread import collapsed, spread
from orderloom.schema import MONEY_SUM
from orderloom.sources import Tables
from orderloom.sources.scratch import saved


def price_periods(products: DataFrame, history: DataFrame) -> DataFrame:
    """``category`` and ``list_price`` of every product, a row per period with one price.

    Of several changes on one day the one with the largest ``price_id`` counts for that day and later;
    for earlier days it is the one with the smallest. A product without a dated change has its current price always.
    """
    dated = history.where(F.col("effective_date").isNotNull() & F.col("product_id").isNotNull())
    changes = dated.groupBy("product_id", "effective_date").agg(
        F.max_by(F.struct("new_price"), "price_id")["new_price"].alias("list_price"),
        F.min_by(F.struct("old_price"), "price_id")["old_price"].alias("earlier_price"))
    priced = periods(changes, "product_id", "effective_date", "list_price", "earlier_price").withColumn("_changed", F.lit(True))
    known = products.select("product_id", "category", F.col("unit_price").alias("_current"))
    price = F.when(F.col("_changed"), F.col("list_price")).otherwise(F.col("_current"))
    return known.join(priced, "product_id", "full").select("product_id", "since", "until", "category", price.alias("list_price"))


def build_sales_facts(tables: Tables) -> DataFrame:
    """Every order line, repeats once, with its order, customer and product attributes and the list
    price in force on the order date.

    Orders take their customer's attributes before lines join them, so lines are shuffled twice only: by order, where
    repeats go too, and by product. The second join starts from a shuffle of its own, so adaptive execution can
    spread a best-seller over tasks. Without a dated price change the product's current price counts; attributes that
    no row has are NULL.
    """
    customers = tables.customers.select("customer_id", "customer_segment", "loyalty_tier")
    orders = (tables.retail_orders.select("order_id", "customer_id", "order_date", "order_status")
              .join(customers, "customer_id", "left").withColumnRenamed("order_id", "_order"))
    lines = tables.order_items.select(
        F.coalesce("order_id", "order_item_id").alias("_place"),  # lines without an order spread over tasks
        "order_item_id", "order_id", "product_id", "quantity", "unit_price", "line_total")
    lines = spread(collapsed(lines), "_place").dropDuplicates(["_place", "order_item_id"])
    ordered = lines.join(orders, (F.col("_place") == F.col("_order")) & F.col("order_id").isNotNull(), "left")
    prices = saved(price_periods(tables.products, tables.pricing_history), "price_periods")
    return as_of(ordered, prices, "product_id", "order_date").select(
        "order_item_id", "order_id", "customer_id", "product_id", "order_date", "order_status",
        "customer_segment", "loyalty_tier", "category", "quantity", "unit_price", "line_total",
        F.when(F.col("order_date").isNotNull(), F.col("list_price")).alias("list_price"))


DIMENSIONS = ["month", "customer_segment", "loyalty_tier", "category"]


def _spellings(df: DataFrame, column: str) -> DataFrame:
    """The first spelling, in binary order, of each value that differs in letter case only."""
    return df.where(F.col(column).isNotNull()).groupBy(ci(column).alias(f"_{column}")).agg(F.min(column).alias(column))


def revenue_subtotals(tables: Tables) -> DataFrame:
    """Delivered orders, distinct customers and revenue for every subset of month, segment, tier and category.

    Lines are first totalled per order and category, and those per customer, so what is expanded
    into levels has a row per customer and combination at most. An order counts once on each level: levels
    without the category start from totals per order.
    """
    orders = tables.retail_orders.where(is_delivered("order_status")).select(
        "order_id", "customer_id", F.date_format("order_date", "yyyy-MM").alias("month"))
    lines = tables.order_items.dropDuplicates(["order_item_id"]).select("order_id", "product_id", "line_total")
    categories = tables.products.select("product_id", ci("category").alias("category"))
    customers = tables.customers.select("customer_id", ci("customer_segment").alias("customer_segment"), ci("loyalty_tier").alias("loyalty_tier"))
    sold = lines.join(orders.select("order_id"), "order_id", "left_semi").join(categories, "product_id", "left")
    per_category = saved(sold.groupBy("order_id", "category").agg(F.sum("line_total").alias("revenue")), "order_categories")
    per_order = per_category.groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    levels = None
    for totals, dims in ((per_order, DIMENSIONS[:3]), (per_category, DIMENSIONS)):
        of_customer = ["month", "customer_id", *dims[3:]]
        rows = (totals.join(orders, "order_id").groupBy(*of_customer)
                .agg(F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue"))
                .join(customers, "customer_id", "left"))
        part = rows.cube(*dims).agg(
            F.grouping_id().alias("_outside"), F.sum("orders").alias("total_orders"),
            F.count_distinct("customer_id").alias("unique_customers"), F.sum("revenue").alias("total_revenue"))
        if len(dims) == 4:
            part = part.where(F.col("_outside") % 2 == 0).withColumn("_outside", F.shiftright("_outside", 1))
        inside = [F.when(F.col("_outside").bitwiseAND(1 << (2 - place)) == 0, F.lit(name)) for place, name in enumerate(dims[:3])]
        part = part.withColumn("level", F.concat_ws(",", *inside, *[F.lit(name) for name in dims[3:]]))
        part = part if len(dims) == 4 else part.withColumn("category", F.lit(None).cast("string"))
        part = part.select("level", *DIMENSIONS, "total_orders", "unique_customers", "total_revenue")
        levels = part if levels is None else levels.unionByName(part)
    for source, column in ((tables.customers, "customer_segment"), (tables.customers, "loyalty_tier"), (tables.products, "category")):
        levels = levels.withColumnRenamed(column, f"_{column}").join(_spellings(source, column), f"_{column}", "left")
    return levels.where("total_orders > 0").select(
        "level", *DIMENSIONS, "total_orders", "unique_customers",
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))


# Check SQL (DuckDB).

BUILD_SALES_FACTS_SQL = """
SELECT i.order_item_id, i.order_id, o.customer_id, i.product_id, o.order_date, o.order_status, c.customer_segment,
       c.loyalty_tier, p.category, i.quantity, i.unit_price, i.line_total,
       CASE WHEN o.order_date IS NULL THEN NULL
            WHEN EXISTS (SELECT 1 FROM pricing_history h WHERE h.product_id = i.product_id AND h.effective_date <= o.order_date)
            THEN (SELECT h.new_price FROM pricing_history h WHERE h.product_id = i.product_id AND h.effective_date <= o.order_date
                  ORDER BY h.effective_date DESC, h.price_id DESC LIMIT 1)
            WHEN EXISTS (SELECT 1 FROM pricing_history h WHERE h.product_id = i.product_id AND h.effective_date IS NOT NULL)
            THEN (SELECT h.old_price FROM pricing_history h WHERE h.product_id = i.product_id AND h.effective_date > o.order_date
                  ORDER BY h.effective_date, h.price_id LIMIT 1)
            ELSE p.unit_price END AS list_price
FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) i LEFT JOIN retail_orders o ON o.order_id = i.order_id
LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN products p ON p.product_id = i.product_id"""

_SHOWN = {"month": "month", "customer_segment": "(SELECT min(x.customer_segment) FROM customers x WHERE lower(x.customer_segment) = t.customer_segment)",
          "loyalty_tier": "(SELECT min(x.loyalty_tier) FROM customers x WHERE lower(x.loyalty_tier) = t.loyalty_tier)",
          "category": "(SELECT min(x.category) FROM products x WHERE lower(x.category) = t.category)"}
_LEVEL = ", ".join(f"CASE WHEN grouping({d}) = 0 THEN '{d}' END" for d in DIMENSIONS)

REVENUE_SUBTOTALS_SQL = f"""
WITH l AS (SELECT i.order_id, i.line_total, o.customer_id, strftime(o.order_date, '%Y-%m') AS month,
                  lower(c.customer_segment) AS customer_segment, lower(c.loyalty_tier) AS loyalty_tier, lower(p.category) AS category
           FROM (SELECT DISTINCT ON (order_item_id) * FROM order_items) i
           JOIN retail_orders o ON o.order_id = i.order_id AND lower(o.order_status) = 'delivered'
           LEFT JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN products p ON p.product_id = i.product_id),
t AS (SELECT concat_ws(',', {_LEVEL}) AS level, month, customer_segment, loyalty_tier, category,
             count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS unique_customers,
             CAST(coalesce(sum(line_total), 0) AS DECIMAL(20,2)) AS total_revenue
      FROM l GROUP BY CUBE (month, customer_segment, loyalty_tier, category) HAVING count(*) > 0)
SELECT level, {', '.join(f'{shown} AS {name}' for name, shown in _SHOWN.items())}, total_orders, unique_customers, total_revenue
FROM t"""
