"""Field standardization of customers, products and orders.

Each table is rewritten in a single projection. Next to every standardized column the
plan keeps a flag telling whether that step changed the row (NULL-safe), so the number of
changed records is counted in the same pass that writes the tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import ts_ntz
from orderloom.plans.cleanup import DEDUPE_ORDERS_SQL, kept_items_sql, purge_sql
from orderloom.plans.reports import customer_revenue_summary_cte
from orderloom.operators import lines_by_order
from orderloom.schema import MONEY

# Two runs of ASCII letters joined by one space, and nothing else.
TWO_WORD_NAME = r"\A[A-Za-z]+ [A-Za-z]+\z"
LOWER_INITIAL = r"\A[a-z]"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _rest(col: Column) -> Column:
    return F.call_function("substring", col, F.lit(2))


def proper_name(col) -> Column:
    """Proper-case a two-word ASCII name; leave every other name as it is."""
    c = _c(col)
    return F.when(c.rlike(TWO_WORD_NAME), F.initcap(c)).otherwise(c)


def clean_email(col) -> Column:
    """Trim surrounding spaces (U+0020 only) and lower-case."""
    return F.lower(F.trim(_c(col)))


def digits_only(col) -> Column:
    """Keep the characters 0-9 only; the result may be empty."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def clean_state(col) -> Column:
    """Trim surrounding spaces (U+0020 only) and upper-case."""
    return F.upper(F.trim(_c(col)))


def capitalized(col) -> Column:
    """Upper-case a leading ASCII letter a-z; leave the rest."""
    c = _c(col)
    return F.when(c.rlike(LOWER_INITIAL), F.concat(F.upper(F.substring(c, 1, 1)), _rest(c))).otherwise(c)


def sentence_case_trimmed(col) -> Column:
    """First character upper-cased, the rest lower-cased, and only then trimmed."""
    c = _c(col)
    return F.trim(F.concat(F.upper(F.substring(c, 1, 1)), F.lower(_rest(c))))


def _changed(old: Column, new: Column) -> Column:
    return ~old.eqNullSafe(new)


# Steps and the flag column each leaves behind.
CUSTOMER_STEPS = ["names", "emails", "phones", "states"]
PRODUCT_STEPS = ["product_names", "categories", "prices", "suppliers"]
ORDER_STEPS = ["order_totals"]


def standardize_customers(customers: DataFrame) -> DataFrame:
    """Names, emails, phones, states and city, with a ``_chg_<step>`` flag per counted step."""
    name, email = proper_name("customer_name"), clean_email("email")
    phone, state = digits_only("phone"), clean_state("state")
    cols = []
    for c in customers.columns:
        new = {"customer_name": name, "email": email, "phone": phone, "state": state,
               "city": F.trim(F.col("city"))}.get(c)
        cols.append(new.alias(c) if new is not None else F.col(c))
    return customers.select(
        *cols,
        _changed(F.col("customer_name"), name).alias("_chg_names"),
        _changed(F.col("email"), email).alias("_chg_emails"),
        _changed(F.col("phone"), phone).alias("_chg_phones"),
        _changed(F.col("state"), state).alias("_chg_states"))


def standardize_products(products: DataFrame, now: dt.datetime) -> DataFrame:
    """Names, categories, prices and supplier; changed rows get ``last_updated = now``."""
    name = capitalized("product_name")
    has_category = F.col("category").isNotNull()
    category = F.when(has_category, sentence_case_trimmed("category")).otherwise(F.col("category"))
    subcategory = F.when(has_category & F.col("subcategory").isNotNull(),
                         sentence_case_trimmed("subcategory")).otherwise(F.col("subcategory"))
    price = F.round("unit_price", 2).cast(MONEY)
    cost = F.round("cost", 2).cast(MONEY)
    supplier = F.trim(F.col("supplier"))
    flags = {
        "_chg_product_names": _changed(F.col("product_name"), name),
        "_chg_categories": _changed(F.col("category"), category) | _changed(F.col("subcategory"), subcategory),
        "_chg_prices": _changed(F.col("unit_price"), price) | _changed(F.col("cost"), cost),
        "_chg_suppliers": _changed(F.col("supplier"), supplier),
    }
    any_change = F.lit(False)
    for flag in flags.values():
        any_change = any_change | flag
    new = {"product_name": name, "category": category, "subcategory": subcategory,
           "unit_price": price, "cost": cost, "supplier": supplier,
           "last_updated": F.when(any_change, ts_ntz(now)).otherwise(F.col("last_updated"))}
    cols = [new[c].alias(c) if c in new else F.col(c) for c in products.columns]
    return products.select(*cols, *[f.alias(n) for n, f in flags.items()])


def order_line_totals(items: DataFrame) -> DataFrame:
    """Per order id: the sum of its line totals (repeats once) and a presence flag."""
    return (lines_by_order(items, "line_total")
            .groupBy("order_id")
            .agg(F.sum("line_total").alias("_line_sum"), F.lit(True).alias("_has_lines")))


def reconcile_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with lines take the sum of their line totals; ``_chg_order_totals`` flags changes."""
    joined = orders.join(order_line_totals(items), "order_id", "left")
    total = F.when(F.col("_has_lines").isNotNull(), F.round("_line_sum", 2).cast(MONEY)) \
        .otherwise(F.col("total_amount"))
    cols = [total.alias(c) if c == "total_amount" else F.col(c) for c in orders.columns]
    return joined.select(*cols, _changed(F.col("total_amount"), total).alias("_chg_order_totals"))


def flag_columns(df: DataFrame) -> list[str]:
    """The per-step change flags a standardized table carries."""
    return [c for c in df.columns if c.startswith("_chg_")]


def without_flags(df: DataFrame) -> DataFrame:
    """The table without its change flags."""
    return df.drop(*flag_columns(df))


def change_counts(df: DataFrame) -> list[Column]:
    """Aggregates counting the rows each step changed."""
    return [F.count_if(F.col(c)).alias(c[len("_chg_"):]) for c in flag_columns(df)]


def standardize_data(customers: DataFrame, products: DataFrame, orders: DataFrame, items: DataFrame,
                     now: dt.datetime):
    """The full standardization; returns the three flagged tables (customers, products, orders)."""
    return (standardize_customers(customers), standardize_products(products, now),
            reconcile_orders(orders, items))


def standardize_summary(total_updated: Column, now: dt.datetime) -> list[Column]:
    """Columns of the standardization's one-row summary."""
    return [F.lit("Data Standardization Complete").alias("status"),
            total_updated.cast("bigint").alias("total_records_updated"),
            F.lit("All text fields formatted, prices rounded, data cleaned").alias("actions_performed"),
            ts_ntz(now).alias("completed_at")]


# Check SQL (DuckDB), run time 2024-07-01 12:00:00.

def _proper_sql(c: str) -> str:
    w1, w2 = f"split_part({c}, ' ', 1)", f"split_part({c}, ' ', 2)"
    return (f"CASE WHEN regexp_full_match({c}, '[A-Za-z]+ [A-Za-z]+') THEN "
            f"upper(substring({w1}, 1, 1)) || lower(substring({w1}, 2)) || ' ' || "
            f"upper(substring({w2}, 1, 1)) || lower(substring({w2}, 2)) ELSE {c} END")


def _sentence_sql(c: str) -> str:
    return f"trim(upper(substring({c}, 1, 1)) || lower(substring({c}, 2)), ' ')"


_CAPITALIZED = ("CASE WHEN regexp_matches(product_name, '^[a-z]') THEN "
                "upper(substring(product_name, 1, 1)) || substring(product_name, 2) ELSE product_name END")
_CATEGORY = f"CASE WHEN category IS NOT NULL THEN {_sentence_sql('category')} ELSE category END"
_SUBCATEGORY = (f"CASE WHEN category IS NOT NULL AND subcategory IS NOT NULL THEN {_sentence_sql('subcategory')} "
                f"ELSE subcategory END")
_LINE_SUMS = ("SELECT order_id, sum(line_total) AS t FROM (SELECT DISTINCT * FROM order_items) "
              "WHERE order_id IS NOT NULL GROUP BY order_id")
_RECONCILED = ("CASE WHEN s.order_id IS NOT NULL THEN CAST(round(s.t, 2) AS DECIMAL(10,2)) "
               "ELSE o.total_amount END")

STANDARDIZE_NAMES_SQL = (
    f"SELECT customer_id, {_proper_sql('customer_name')} AS customer_name, email, phone, customer_segment, "
    f"registration_date, city, state, loyalty_tier FROM customers")
STANDARDIZE_EMAILS_SQL = "SELECT customer_id, lower(trim(email, ' ')) AS email FROM customers"
STANDARDIZE_PHONES_SQL = "SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone FROM customers"
STANDARDIZE_STATES_SQL = "SELECT customer_id, upper(trim(state, ' ')) AS state FROM customers"
CAPITALIZE_PRODUCT_NAMES_SQL = f"SELECT product_id, {_CAPITALIZED} AS product_name FROM products"
STANDARDIZE_CATEGORIES_SQL = f"SELECT product_id, {_CATEGORY} AS category, {_SUBCATEGORY} AS subcategory FROM products"
ROUND_PRICES_SQL = ("SELECT product_id, CAST(round(unit_price, 2) AS DECIMAL(10,2)) AS unit_price, "
                    "CAST(round(cost, 2) AS DECIMAL(10,2)) AS cost FROM products")
RECONCILE_ORDER_TOTALS_SQL = (
    f"SELECT o.order_id, o.customer_id, o.order_date, o.ship_date, o.ship_mode, o.order_status, "
    f"{_RECONCILED} AS total_amount, o.discount_percent FROM retail_orders o LEFT JOIN ({_LINE_SUMS}) s "
    f"ON o.order_id = s.order_id")
TRIM_TEXT_FIELDS_SQL = "SELECT customer_id, trim(city, ' ') AS city FROM customers"

STANDARDIZE_DATA_SQL = f"""
SELECT 'Data Standardization Complete' AS status, CAST(
  (SELECT count(*) FILTER (WHERE customer_name IS DISTINCT FROM {_proper_sql('customer_name')})
        + count(*) FILTER (WHERE email IS DISTINCT FROM lower(trim(email, ' ')))
        + count(*) FILTER (WHERE phone IS DISTINCT FROM regexp_replace(phone, '[^0-9]', '', 'g'))
        + count(*) FILTER (WHERE state IS DISTINCT FROM upper(trim(state, ' '))) FROM customers)
+ (SELECT count(*) FILTER (WHERE product_name IS DISTINCT FROM {_CAPITALIZED})
        + count(*) FILTER (WHERE category IS DISTINCT FROM {_CATEGORY} OR subcategory IS DISTINCT FROM {_SUBCATEGORY})
        + count(*) FILTER (WHERE unit_price IS DISTINCT FROM round(unit_price, 2) OR cost IS DISTINCT FROM round(cost, 2))
        + count(*) FILTER (WHERE supplier IS DISTINCT FROM trim(supplier, ' ')) FROM products)
+ (SELECT count(*) FILTER (WHERE o.total_amount IS DISTINCT FROM {_RECONCILED})
   FROM retail_orders o LEFT JOIN ({_LINE_SUMS}) s ON o.order_id = s.order_id) AS BIGINT) AS total_records_updated,
  'All text fields formatted, prices rounded, data cleaned' AS actions_performed,
  TIMESTAMP '2024-07-01 12:00:00' AS completed_at"""

CLEANED_CUSTOMER_REVENUE_SQL = (
    "WITH p AS (" + purge_sql(DEDUPE_ORDERS_SQL) + "), i AS (" + kept_items_sql("SELECT * FROM p") + "), "
    "o AS (SELECT p.order_id, p.customer_id, p.order_date, CASE WHEN s.order_id IS NOT NULL "
    "THEN CAST(round(s.t, 2) AS DECIMAL(10,2)) ELSE p.total_amount END AS total_amount FROM p LEFT JOIN "
    "(SELECT order_id, sum(line_total) AS t FROM (SELECT DISTINCT * FROM i) WHERE order_id IS NOT NULL "
    "GROUP BY order_id) s ON p.order_id = s.order_id), "
    "c AS (SELECT customer_id, " + _proper_sql("customer_name") + " AS customer_name, customer_segment, "
    "loyalty_tier, trim(city, ' ') AS city, upper(trim(state, ' ')) AS state FROM customers), "
    + customer_revenue_summary_cte("c", "o") + " SELECT * FROM crs")

# Every step but the category step returns its own output unchanged, and the category step
# settles on its second application, so a run takes at most three rounds: everything, then
# only categories whose first character was a space, then nothing.
STANDARDIZE_TO_FIXPOINT_SQL = f"""
WITH r1 AS (SELECT total_records_updated AS n FROM ({STANDARDIZE_DATA_SQL})),
p1 AS (SELECT {_CATEGORY} AS category, {_SUBCATEGORY} AS subcategory FROM products),
r2 AS (SELECT count(*) FILTER (WHERE category IS DISTINCT FROM {_CATEGORY}
                               OR subcategory IS DISTINCT FROM {_SUBCATEGORY}) AS n FROM p1)
SELECT round_no, CAST(total AS BIGINT) AS total_records_updated FROM (
  SELECT 1 AS round_no, r1.n AS total FROM r1
  UNION ALL SELECT 2, r2.n FROM r1, r2 WHERE r1.n > 0
  UNION ALL SELECT 3, 0 FROM r1, r2 WHERE r1.n > 0 AND r2.n > 0)
ORDER BY round_no"""
