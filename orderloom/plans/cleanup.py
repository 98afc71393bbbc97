"""Order cleanup: re-entered orders, old dead orders, orphan lines, pending orders without lines.

The steps run in a fixed order, each on the previous step's output, because the order
changes the result: the dedupe ignores status, so a cancelled original can displace a
delivered copy and then be purged itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions import ci_equals, ci_in
from orderloom.operators import with_row

DUPLICATE_KEY = ["customer_id", "order_date", "total_amount"]
DEAD_STATUSES = ["Cancelled", "Failed", "Refunded"]


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def dedupe_orders(orders: DataFrame) -> DataFrame:
    """Keep the lowest order id per customer, date and amount, whatever the status.

    Rows with a NULL among the three are never duplicates. The rank filter lets Spark keep
    only the first row of each key per map task before the shuffle, so even a key shared by
    a large share of all orders moves one row per task.
    """
    complete = _all_present(DUPLICATE_KEY)
    first = (orders.where(complete)
             .withColumn("_copy_no", F.row_number().over(
                 Window.partitionBy(*DUPLICATE_KEY).orderBy("order_id")))
             .where(F.col("_copy_no") == 1).drop("_copy_no"))
    return first.unionByName(orders.where(~complete))


def purge_dead_orders(orders: DataFrame, days_threshold: int, as_of: dt.date) -> DataFrame:
    """Drop cancelled, failed and refunded orders older than ``days_threshold`` days.

    Rows with a NULL status or date stay.
    """
    dead = ci_in("order_status", DEAD_STATUSES) & (
        F.datediff(F.lit(as_of), F.col("order_date")) > days_threshold)
    return orders.where(~F.coalesce(dead, F.lit(False)))


def drop_orphan_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Drop lines whose order does not exist.

    Lines with a NULL order id stay unless there are no orders at all, as a ``NOT IN``
    subquery would decide. The guard is a semi join against at most one order row.
    """
    ids = orders.where(F.col("order_id").isNotNull()).select("order_id")
    matched = items.where(F.col("order_id").isNotNull()).join(ids, "order_id", "left_semi")
    any_order = F.broadcast(orders.select(F.lit(1).alias("_any")).limit(1))
    unkeyed = items.where(F.col("order_id").isNull()).join(any_order, how="left_semi")
    return matched.select(*items.columns).unionByName(unkeyed)


def incomplete_flags(orders: DataFrame, items: DataFrame) -> DataFrame:
    """``orders`` with boolean ``_flagged``: pending, without lines, and no NULL-order line exists."""
    with_lines = (items.where(F.col("order_id").isNotNull()).select("order_id").distinct()
                  .withColumn("_has_lines", F.lit(True)))
    guard = items.agg(F.max(F.col("order_id").isNull().cast("int")).alias("_unkeyed_lines"))
    joined = with_row(orders.join(with_lines, "order_id", "left"), guard)
    flagged = (F.coalesce(ci_equals("order_status", "Pending"), F.lit(False))
               & F.col("_has_lines").isNull()
               & (F.coalesce(F.col("_unkeyed_lines"), F.lit(0)) == 0))
    return joined.withColumn("_flagged", flagged).select(*orders.columns, "_flagged")


def apply_incomplete_flags(flagged: DataFrame, keep_flag: bool = False) -> DataFrame:
    """Set the status of flagged orders to Incomplete; drop the flag unless ``keep_flag``."""
    out = flagged.withColumn(
        "order_status", F.when(F.col("_flagged"), F.lit("Incomplete")).otherwise(F.col("order_status")))
    return out if keep_flag else out.drop("_flagged")


def flag_incomplete_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Mark pending orders that have no lines as Incomplete."""
    return apply_incomplete_flags(incomplete_flags(orders, items))


def cleanup_orders(orders: DataFrame, items: DataFrame, days_threshold: int, as_of: dt.date):
    """All four steps. Returns ``(orders_flagged, items)`` where ``orders_flagged`` still
    carries ``_flagged`` (true for orders the last step marked Incomplete).

    A pending order has a surviving line exactly when it had a line before the orphan
    step (its own lines are never orphans), so the flag step can read the input lines and
    the orders need to be computed only once.
    """
    kept = purge_dead_orders(dedupe_orders(orders), days_threshold, as_of)
    return incomplete_flags(kept, items), drop_orphan_items(items, kept)


def cleanup_summary(removed: Column, updated: Column, days_threshold: int, completed_at: Column) -> list[Column]:
    """Columns of the cleanup's one-row summary."""
    return [F.lit("Order Cleanup Complete").alias("status"),
            removed.cast("bigint").alias("records_deleted"),
            updated.cast("bigint").alias("records_updated"),
            F.lit(f"Removed orders older than {days_threshold} days").alias("cleanup_criteria"),
            completed_at.alias("completed_at")]


# Check SQL (DuckDB) with threshold 90 days, report date 2024-07-01, run time noon.

_ORDER_COLUMNS = "order_id, customer_id, order_date, ship_date, ship_mode, order_status, total_amount, discount_percent"

_DEDUPE = """SELECT * FROM retail_orders o
WHERE customer_id IS NULL OR order_date IS NULL OR total_amount IS NULL
   OR NOT EXISTS (SELECT 1 FROM retail_orders p WHERE p.customer_id = o.customer_id
                  AND p.order_date = o.order_date AND p.total_amount = o.total_amount
                  AND p.order_id < o.order_id)"""


def purge_sql(source: str) -> str:
    """Check SQL: the rows of ``source`` that survive the purge."""
    return (f"SELECT * FROM ({source}) WHERE NOT coalesce(lower(order_status) IN "
            f"('cancelled', 'failed', 'refunded') AND date_diff('day', order_date, DATE '2024-07-01') > 90, false)")


def kept_items_sql(orders: str) -> str:
    """Check SQL: the order lines that survive against the orders of ``orders``."""
    return (f"SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM ({orders})) "
            f"OR (order_id IS NULL AND EXISTS (SELECT 1 FROM ({orders})))")


def _flag(orders: str, items: str) -> str:
    return (f"lower(order_status) = 'pending' AND order_id NOT IN "
            f"(SELECT order_id FROM ({items}) WHERE order_id IS NOT NULL) "
            f"AND NOT EXISTS (SELECT 1 FROM ({items}) WHERE order_id IS NULL)")


DEDUPE_ORDERS_SQL = _DEDUPE
PURGE_DEAD_ORDERS_SQL = purge_sql("SELECT * FROM retail_orders")
DROP_ORPHAN_ITEMS_SQL = kept_items_sql("SELECT * FROM retail_orders")
FLAG_INCOMPLETE_ORDERS_SQL = (
    f"SELECT order_id, customer_id, order_date, ship_date, ship_mode, "
    f"CASE WHEN {_flag('retail_orders', 'SELECT * FROM order_items')} THEN 'Incomplete' ELSE order_status END "
    f"AS order_status, total_amount, discount_percent FROM retail_orders")

ORDER_CLEANUP_SQL = f"""
WITH p AS ({purge_sql(_DEDUPE)}), i AS ({kept_items_sql('SELECT * FROM p')})
SELECT 'Order Cleanup Complete' AS status,
       CAST((SELECT count(*) FROM retail_orders) - (SELECT count(*) FROM p)
            + (SELECT count(*) FROM order_items) - (SELECT count(*) FROM i) AS BIGINT) AS records_deleted,
       CAST((SELECT count(*) FROM p WHERE {_flag('p', 'SELECT * FROM i')}) AS BIGINT) AS records_updated,
       'Removed orders older than 90 days' AS cleanup_criteria,
       TIMESTAMP '2024-07-01 12:00:00' AS completed_at"""
