"""Tiered discounts from loyalty tier, order size and customer lifetime value.

Quotes for a batch of orders read one snapshot of the orders, so quoting all orders at
once equals quoting each on its own before any is applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ci, is_delivered
from orderloom.functions.sqltext import half_up
from orderloom.schema import MONEY, MONEY_SUM, PERCENT
from orderloom.sources.scratch import saved

# Base discount percent per loyalty tier; other tiers get none.
TIER_DISCOUNT = {"platinum": 15, "gold": 10, "silver": 5}
LARGE_ORDER_AMOUNT, LARGE_ORDER_BONUS = 1000, 5
LOYAL_VALUE, LOYAL_BONUS = 5000, 3
MAX_DISCOUNT = 25


def delivered_value_per_customer(orders: DataFrame) -> DataFrame:
    """Sum of delivered amounts per (non-NULL) customer."""
    return (orders.where(F.col("customer_id").isNotNull() & is_delivered("order_status"))
            .groupBy("customer_id").agg(F.sum("total_amount").alias("_delivered_value")))


def _lifetime_value() -> F.Column:
    counted = F.coalesce(is_delivered("order_status"), F.lit(False)) & F.col("total_amount").isNotNull()
    own = F.when(counted, F.col("total_amount")).otherwise(F.lit(0))
    return F.when(F.col("customer_id").isNull(), F.lit(0)).otherwise(
        F.coalesce(F.col("_delivered_value"), F.lit(0)) - own).cast(MONEY_SUM)


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Per order, the total of the same customer's other delivered orders (0 when none)."""
    values = saved(delivered_value_per_customer(orders), "customer_values")
    joined = orders.join(values, "customer_id", "left")
    return joined.select("order_id", "customer_id", _lifetime_value().alias("customer_lifetime_value"))


def _with_quote(orders: DataFrame, customers: DataFrame) -> DataFrame:
    # Tier and delivered value are combined per customer first (customer-sized data) and saved, so
    # the orders take a single join in which adaptive execution can split a dominant customer.
    per_customer = saved(customers.select("customer_id", "loyalty_tier")
                         .join(delivered_value_per_customer(orders), "customer_id", "full"), "customer_values")
    joined = orders.join(per_customer, "customer_id", "left")
    tier = ci("loyalty_tier")
    base = F.lit(0)
    for name, pct in reversed(list(TIER_DISCOUNT.items())):
        base = F.when(tier == name, pct).otherwise(base)
    clv = _lifetime_value()
    pct = F.least(base
                  + F.when(F.col("total_amount") > LARGE_ORDER_AMOUNT, LARGE_ORDER_BONUS).otherwise(0)
                  + F.when(clv > LOYAL_VALUE, LOYAL_BONUS).otherwise(0),
                  F.lit(MAX_DISCOUNT)).cast(PERCENT)
    final = F.round(F.col("total_amount") * (F.lit(100) - pct) / F.lit(100), 2).cast(MONEY)
    return joined.select(*[F.col(c) for c in orders.columns],
                         F.col("loyalty_tier"), clv.alias("customer_lifetime_value"),
                         pct.alias("_discount"), final.alias("_final_amount"))


def quote_discounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Quote each order's discount without changing the orders."""
    return _with_quote(orders, customers).select(
        "order_id", "customer_id", "loyalty_tier",
        F.col("total_amount").alias("original_amount"),
        F.col("_discount").alias("discount_applied"),
        F.col("_final_amount").alias("final_amount"),
        "customer_lifetime_value",
        F.lit("Discount applied successfully").alias("status"))


def apply_discounts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Rewrite every order's discount and total with its quote."""
    quoted = _with_quote(orders, customers)
    cols = []
    for c in orders.columns:
        if c == "discount_percent":
            cols.append(F.col("_discount").alias(c))
        elif c == "total_amount":
            cols.append(F.col("_final_amount").alias(c))
        else:
            cols.append(F.col(c))
    return quoted.select(*cols)


def repeated_discount_rounds(orders: DataFrame, customers: DataFrame, rounds: int = 2) -> DataFrame:
    """Apply the discount ``rounds`` times, each round quoting on the previous round's orders.

    Each round is checkpointed so the plan does not grow with the number of rounds.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    current = orders
    for _ in range(rounds):
        current = apply_discounts(current, customers).checkpoint(eager=True)
    return current



# Check SQL (DuckDB).

def _quote_sql(source: str) -> str:
    """Quotes for the orders of relation ``source`` (tiers from ``customers``)."""
    clv = ("CAST(CASE WHEN o.customer_id IS NULL THEN 0 ELSE coalesce(s.v, 0) - CASE WHEN "
           "lower(o.order_status) = 'delivered' AND o.total_amount IS NOT NULL THEN o.total_amount ELSE 0 END "
           "END AS DECIMAL(20,2))")
    pct = ("CAST(least(CASE lower(c.loyalty_tier) WHEN 'platinum' THEN 15 WHEN 'gold' THEN 10 "
           "WHEN 'silver' THEN 5 ELSE 0 END + CASE WHEN o.total_amount > 1000 THEN 5 ELSE 0 END "
           f"+ CASE WHEN {clv} > 5000 THEN 3 ELSE 0 END, 25) AS DECIMAL(5,2))")
    final = half_up(f"CAST(o.total_amount * (100 - {pct}) * 10000 AS HUGEINT)", "10000", 2, "DECIMAL(10,2)")
    return f"""SELECT o.*, c.loyalty_tier, {clv} AS clv, {pct} AS pct, {final} AS final
FROM ({source}) o
LEFT JOIN (SELECT customer_id, sum(total_amount) AS v FROM ({source})
           WHERE customer_id IS NOT NULL AND lower(order_status) = 'delivered' GROUP BY customer_id) s
  ON o.customer_id = s.customer_id
LEFT JOIN customers c ON o.customer_id = c.customer_id"""


def _apply_sql(source: str) -> str:
    return (f"SELECT order_id, customer_id, order_date, ship_date, ship_mode, order_status, "
            f"final AS total_amount, pct AS discount_percent FROM ({_quote_sql(source)})")


CUSTOMER_LIFETIME_VALUE_SQL = (
    "SELECT order_id, customer_id, clv AS customer_lifetime_value FROM ("
    + _quote_sql("SELECT * FROM retail_orders") + ")")

QUOTE_DISCOUNTS_SQL = (
    "SELECT order_id, customer_id, loyalty_tier, total_amount AS original_amount, pct AS discount_applied, "
    "final AS final_amount, clv AS customer_lifetime_value, 'Discount applied successfully' AS status FROM ("
    + _quote_sql("SELECT * FROM retail_orders") + ")")

APPLY_DISCOUNTS_SQL = _apply_sql("SELECT * FROM retail_orders")

REPEATED_DISCOUNT_ROUNDS_SQL = _apply_sql(_apply_sql("SELECT * FROM retail_orders"))
