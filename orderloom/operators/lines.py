"""Order-line helpers.

The order feed re-sends some lines; a repeat is identical in every column, so any copy can
be kept. Copies collapse before the shuffle, so even a line re-sent millions of times moves
few copies. Lines are shuffled once, by their order: dropping repeats and totalling an order
both happen there. A product that holds a large share of the lines is spread over its orders,
and the per-product totals that follow aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.spread import collapsed, spread


def distinct_lines(items: DataFrame) -> DataFrame:
    """One row per ``order_item_id``."""
    return items.dropDuplicates(["order_item_id"])


def lines_by_order(items: DataFrame, *columns: str) -> DataFrame:
    """``order_id``, ``order_item_id`` and ``columns`` of the distinct lines with a non-NULL order id.

    Lines without an order id are left out; callers that need them handle them apart.
    """
    lines = items.where(F.col("order_id").isNotNull()).select("order_id", "order_item_id", *columns)
    return spread(collapsed(lines), "order_id").dropDuplicates(["order_id", "order_item_id"])


def product_order_pairs(items: DataFrame) -> DataFrame:
    """Per (product, order) pair of distinct lines with a product: units, revenue and the
    number of lines with a line total. A line without an order makes a pair of its own."""
    lines = items.where(F.col("product_id").isNotNull()).select(
        F.coalesce("order_id", "order_item_id").alias("_place"), "product_id", "order_id", "order_item_id", "quantity", "line_total")
    distinct = spread(collapsed(lines), "_place").dropDuplicates(["_place", "product_id", "order_id", "order_item_id"])
    return distinct.groupBy("_place", "product_id", "order_id").agg(
        F.sum("quantity").alias("_units"), F.sum("line_total").alias("_revenue"),
        F.count("line_total").alias("_priced_lines")).drop("_place")
