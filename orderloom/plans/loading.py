"""Loading the order database: conforming types, appending new sign-ups and a one-row load check."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom import schema as S
from orderloom.operators import global_rank, with_row
from orderloom.sources import Tables, conform_table, write_parquet


def conform_customer_intake(intake: DataFrame) -> DataFrame:
    """Sign-up forms cast to the customer schema; ``loyalty_tier`` takes its default, no id yet."""
    return conform_table(intake, "customers")


def new_customer_rows(customers: DataFrame, intake: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
    """Customer rows for the sign-ups, with ids after the largest existing id.

    A form received twice (identical in every column, NULL equal to NULL) is loaded once, and
    one among the ``loaded`` forms not again. A form that merely equals an existing account is
    a new account. Ids follow received time, then email, name
    and phone (NULLs first).
    """
    forms = intake.distinct()
    if loaded is not None:
        forms = forms.join(loaded, [forms[c].eqNullSafe(loaded[c]) for c in forms.columns], "left_anti")
    fresh = forms.select("received_at", *[col.alias(name) for name, col in _conformed_columns(forms)])
    order = [F.col(c).asc_nulls_first() for c in
             ["received_at", "email", "customer_name", "phone", "customer_segment", "registration_date",
              "city", "state"]]
    ranked = global_rank(fresh, order, "_position")
    top = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("_max_id"))
    return (with_row(ranked, top)
            .withColumn("customer_id", (F.col("_max_id") + F.col("_position")).cast("bigint"))
            .select(*S.CUSTOMERS.fieldNames()))


def _conformed_columns(forms: DataFrame) -> list[tuple[str, Column]]:
    """The customer value columns of the sign-up forms, cast, with declared defaults."""
    defaults = S.DEFAULTS["customers"]
    present = set(forms.columns)
    out = []
    for field in S.CUSTOMERS.fields:
        if field.name == "customer_id":
            continue
        if field.name in present:
            expr = F.col(field.name).cast(field.dataType)
        elif field.name in defaults:
            expr = F.lit(defaults[field.name]).cast(field.dataType)
        else:
            expr = F.lit(None).cast(field.dataType)
        out.append((field.name, expr))
    return out


def load_summary(tables: Tables) -> DataFrame:
    """One row: rows per table as read and total order amount over all statuses."""
    row = tables.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    row = with_row(row, tables.products.agg(F.count(F.lit(1)).alias("total_products")))
    row = with_row(row, tables.retail_orders.agg(F.count(F.lit(1)).alias("total_orders"),
                                                 F.sum("total_amount").cast(S.MONEY_SUM).alias("total_revenue")))
    row = with_row(row, tables.order_items.agg(F.count(F.lit(1)).alias("total_order_items")))
    return row.select("total_customers", "total_products", "total_orders", "total_order_items", "total_revenue")


# Check SQL (DuckDB).

CONFORM_CUSTOMER_INTAKE_SQL = """
SELECT CAST(NULL AS BIGINT) AS customer_id, customer_name, email, phone, customer_segment, registration_date,
       city, state, 'Bronze' AS loyalty_tier FROM customer_intake"""

APPEND_CUSTOMER_INTAKE_SQL = """
WITH f AS (SELECT DISTINCT * FROM customer_intake)
SELECT CAST((SELECT coalesce(max(customer_id), 0) FROM customers)
            + row_number() OVER (ORDER BY received_at NULLS FIRST, email NULLS FIRST, customer_name NULLS FIRST,
                                 phone NULLS FIRST) AS BIGINT) AS customer_id,
       customer_name, email, phone, customer_segment, registration_date, city, state, 'Bronze' AS loyalty_tier
FROM f"""

LOAD_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM customers) AS total_customers, (SELECT count(*) FROM products) AS total_products,
       (SELECT count(*) FROM retail_orders) AS total_orders, (SELECT count(*) FROM order_items) AS total_order_items,
       (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) FROM retail_orders) AS total_revenue"""


def append_rows(target: DataFrame, new: DataFrame, table: str, order_by: list[Column]):
    """Bulk insert: ``new`` rows get consecutive ids after the largest id of ``target``,
    in ``order_by`` order. Returns ``(table_after, appended_rows)``."""
    key = S.key_column(table)
    ranked = global_rank(conform_table(new, table).drop(key), order_by, "_position")
    top = target.agg(F.coalesce(F.max(key), F.lit(0)).alias("_max_id"))
    rows = (with_row(ranked, top).withColumn(key, (F.col("_max_id") + F.col("_position")).cast("bigint"))
            .select(*S.SCHEMAS[table].fieldNames()))
    return target.unionByName(rows), rows


def write_tables(tables: Tables, path: str) -> Tables:
    """Write every table of the bundle under ``path`` (a new folder) and read them back."""
    written = {name: write_parquet(getattr(tables, name), f"{path}/{name}") for name in tables.names()}
    return Tables(**written)
