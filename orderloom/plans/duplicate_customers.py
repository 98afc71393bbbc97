"""Merging accounts that share an email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.plans.standardize import clean_email
from orderloom.sources import write_parquet


def _email() -> F.Column:
    """What makes two accounts the same; NULL where the account has no address."""
    return F.nullif(clean_email("email"), F.lit(""))


def merge_duplicate_customers(customers: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """One account per email address, ignoring letter case and surrounding spaces, with all its orders.

    The smallest ``customer_id`` survives. Every other column takes the value of the smallest id that
    has one. Accounts without an address stay alone, and orders of unknown customers stay as they are.

    Writes ``merged_ids`` (``customer_id``, ``surviving_id``), ``retail_orders`` with the surviving ids
    and ``customers`` under ``path``. Returns the written customers with ``merged_accounts``, the accounts
    in each, and ``order_count``.

    Shared addresses are few and looked up as a table of their own, so one address on very many
    accounts, or one customer with very many orders, is spread over tasks.
    """
    keyed = customers.withColumn("_email", _email())
    held = keyed.where(F.col("_email").isNotNull()).groupBy("_email").agg(
        F.min("customer_id").alias("surviving_id"), F.count(F.lit(1)).alias("_accounts"))
    shared = write_parquet(held.where("_accounts > 1").drop("_accounts"), f"{path}/shared_emails")
    merged = write_parquet(keyed.join(shared, "_email").where("customer_id <> surviving_id")
                           .select("customer_id", "surviving_id"), f"{path}/merged_ids")
    moved = orders.join(merged, "customer_id", "left").withColumn("customer_id", F.coalesce("surviving_id", "customer_id"))
    moved = write_parquet(moved.select(*orders.columns), f"{path}/retail_orders")
    survivors = customers.join(merged, "customer_id", "left").withColumn("surviving_id", F.coalesce("surviving_id", "customer_id"))
    first_value = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c)
                   for c in customers.columns if c != "customer_id"]
    accounts = survivors.groupBy("surviving_id").agg(*first_value, F.count(F.lit(1)).alias("merged_accounts"))
    counts = moved.groupBy("customer_id").agg(F.count(F.lit(1)).alias("order_count"))
    return write_parquet(accounts.withColumnRenamed("surviving_id", "customer_id").join(counts, "customer_id", "left")
                         .select(*customers.columns, "merged_accounts",
                                 F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")), f"{path}/customers")


# Check SQL (DuckDB).

_VALUES = ", ".join(f"arg_min({c}, customer_id) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in (
    "customer_name", "email", "phone", "customer_segment", "registration_date", "city", "state", "loyalty_tier"))

MERGE_DUPLICATE_CUSTOMERS_SQL = f"""
WITH k AS (SELECT *, coalesce('@' || nullif(lower(trim(email, ' ')), ''), CAST(customer_id AS VARCHAR)) AS k FROM customers),
g AS (SELECT k, min(customer_id) AS customer_id, {_VALUES}, count(*) AS merged_accounts FROM k GROUP BY k)
SELECT g.* EXCLUDE (k), (SELECT count(*) FROM retail_orders o JOIN k USING (customer_id) WHERE k.k = g.k) AS order_count
FROM g"""
