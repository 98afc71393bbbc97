"""Entry points: each job reads the tables it needs from a folder and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds one Parquet file (or folder)
per table. The clock is explicit: ``as_of`` is the report date and ``now`` the run time;
their defaults are the close of the exported snapshot (reports dated 2024-07-01, runs at
noon). Jobs that repair or load data write their tables into a new folder under the
session's shared checkpoint root (``spark.checkpoint.dir``), or into ``out_dir`` when given,
and never over their input.
"""

from __future__ import annotations

import datetime as dt
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions import ts_ntz
from orderloom.operators import product_order_pairs
from orderloom.plans import approx as A
from orderloom.plans import baskets as B
from orderloom.plans import changes as CH
from orderloom.plans import churn_moves as CM
from orderloom.plans import cleanup as C
from orderloom.plans import constraints as K
from orderloom.plans import discounts as D
from orderloom.plans import duplicate_customers as DC
from orderloom.plans import forecast as FC
from orderloom.plans import generate as G
from orderloom.plans import loading as L
from orderloom.plans import models as M
from orderloom.plans import price_moves as PM
from orderloom.plans import pricing as P
from orderloom.plans import profiles as PR
from orderloom.plans import quality as Q
from orderloom.plans import reports as R
from orderloom.plans import sales_facts as SF
from orderloom.plans import standardize as S
from orderloom.plans import stock as ST
from orderloom.schema import DATABASE_TABLES
from orderloom.sources import Tables, load_tables, read_table, run_folder, write_observed, write_parquet
from orderloom.sources.fs import exists
from orderloom.sources.scratch import saved

REPORT_DATE = dt.date(2024, 7, 1)
RUN_TIME = dt.datetime(2024, 7, 1, 12, 0, 0)


def _t(spark: SparkSession, folder: str, *names: str):
    return [read_table(spark, folder, n) for n in names]


def _summary(spark, folder, as_of) -> DataFrame:
    customers, orders = _t(spark, folder, "customers", "retail_orders")
    return R.customer_revenue_summary(customers, orders, as_of)


# Customer reports ---------------------------------------------------------------------

def customer_revenue_summary(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE,
                             out_dir: str | None = None) -> DataFrame:
    """Per-customer revenue summary, written as a table for the other reports."""
    path = run_folder(spark, out_dir, "customer_revenue_summary", folder, as_of=as_of)
    return write_parquet(_summary(spark, folder, as_of), path)


def top_customers(spark, folder, as_of=REPORT_DATE, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue over orders of every status."""
    return R.top_customers(_summary(spark, folder, as_of), n)


def top_share_summary(spark, folder, as_of=REPORT_DATE, pct: int = 15) -> DataFrame:
    """Revenue share of the top ``pct`` percent of customers with positive revenue."""
    return R.top_share_summary(_summary(spark, folder, as_of), pct)


def top_share_customers(spark, folder, as_of=REPORT_DATE, pct: int = 15) -> DataFrame:
    """The top ``pct`` percent of positive-revenue customers in rank order, with percentile."""
    return R.top_share_customers(_summary(spark, folder, as_of), pct)


def revenue_by_segment(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Customers, revenue, average revenue per customer and share of revenue per segment."""
    return R.revenue_by_segment(_summary(spark, folder, as_of))


def revenue_by_tier(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """As the segment report per loyalty tier, Platinum to Bronze."""
    return R.revenue_by_tier(_summary(spark, folder, as_of))


def purchase_frequency(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Customers bucketed by order count, with count, average and total revenue."""
    return R.purchase_frequency(_summary(spark, folder, as_of))


def churn_risk(spark, folder, as_of=REPORT_DATE, min_days: int = 30, n: int = 20) -> DataFrame:
    """The ``n`` paying customers idle longest (over ``min_days``), labelled by churn risk."""
    return R.churn_risk(_summary(spark, folder, as_of), min_days, n)


def churn_risk_by_tier(spark, folder, as_of=REPORT_DATE, min_days: int = 30) -> DataFrame:
    """At-risk customers and their revenue per loyalty tier and churn label."""
    return R.churn_risk_by_tier(_summary(spark, folder, as_of), min_days)


def executive_summary(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Eight text lines: customers, delivered orders and revenue, top-15% size and share."""
    customers, orders = _t(spark, folder, "customers", "retail_orders")
    return R.executive_summary(customers, orders, as_of)


# Order reports ------------------------------------------------------------------------

def monthly_trend(spark, folder) -> DataFrame:
    """Delivered orders per month: count, distinct customers, revenue, average value."""
    (orders,) = _t(spark, folder, "retail_orders")
    return R.monthly_trend(orders)


def customer_cohort_retention(spark, folder) -> DataFrame:
    """Share of each first-order month's customers who order in each later month."""
    (orders,) = _t(spark, folder, "retail_orders")
    return R.customer_cohort_retention(orders)


def discount_effectiveness(spark, folder) -> DataFrame:
    """Delivered orders per discount band: count, average value and revenue."""
    (orders,) = _t(spark, folder, "retail_orders")
    return R.discount_effectiveness(orders)


def monthly_segment_revenue(spark, folder) -> DataFrame:
    """Delivered order count and revenue per month and customer segment."""
    orders, customers = _t(spark, folder, "retail_orders", "customers")
    return R.monthly_segment_revenue(orders, customers)


def discount_impact_by_tier(spark, folder) -> DataFrame:
    """Delivered orders per loyalty tier and discount band."""
    orders, customers = _t(spark, folder, "retail_orders", "customers")
    return R.discount_impact_by_tier(orders, customers)


# Product reports ----------------------------------------------------------------------

def top_products(spark, folder, n: int = 15) -> DataFrame:
    """The ``n`` products with the highest line revenue, with orders, units and margin."""
    products, items = _t(spark, folder, "products", "order_items")
    return R.top_products(products, items, n)


def category_performance(spark, folder) -> DataFrame:
    """Per category: products sold, orders, units, line revenue and average line revenue."""
    products, items = _t(spark, folder, "products", "order_items")
    return R.category_performance(products, items)


def slow_movers(spark, folder, max_orders: int = 7) -> DataFrame:
    """Products in at most ``max_orders`` distinct orders, labelled as clearance candidates."""
    products, items = _t(spark, folder, "products", "order_items")
    return R.slow_movers(products, items, max_orders)


# Data quality ---------------------------------------------------------------------------

_DB = ["customers", "products", "retail_orders", "order_items"]


def _db(spark, folder, names=None) -> Tables:
    return load_tables(spark, folder, names or _DB)


def _rule_job(name: str):
    def job(spark: SparkSession, folder: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
        return Q.run_rule(_db(spark, folder), name, as_of)
    job.__name__ = name
    job.__doc__ = f"Result row of the quality rule '{Q.RULES_BY_NAME[name].check_name}'."
    return job


dq_missing_email = _rule_job("dq_missing_email")
dq_missing_phone = _rule_job("dq_missing_phone")
dq_missing_category = _rule_job("dq_missing_category")
dq_invalid_ship_date = _rule_job("dq_invalid_ship_date")
dq_negative_price = _rule_job("dq_negative_price")
dq_unprofitable_product = _rule_job("dq_unprofitable_product")
dq_date_sequence = _rule_job("dq_date_sequence")
dq_negative_stock = _rule_job("dq_negative_stock")
dq_email_format = _rule_job("dq_email_format")
dq_excessive_discount = _rule_job("dq_excessive_discount")
dq_zero_value_order = _rule_job("dq_zero_value_order")
dq_order_without_items = _rule_job("dq_order_without_items")
dq_high_quantity = _rule_job("dq_high_quantity")
dq_orphan_item = _rule_job("dq_orphan_item")
dq_invalid_product_ref = _rule_job("dq_invalid_product_ref")
dq_invalid_customer_ref = _rule_job("dq_invalid_customer_ref")
dq_order_outlier = _rule_job("dq_order_outlier")
dq_duplicate_email = _rule_job("dq_duplicate_email")
dq_zero_stock_active = _rule_job("dq_zero_stock_active")


def quality_check_group(spark, folder, category: str = "Missing Data", as_of=REPORT_DATE) -> DataFrame:
    """Result rows of the quality rules of one category, passing rules included."""
    return Q.quality_check_group(_db(spark, folder), category, as_of)


def quality_scorecard(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """All nineteen quality rule results with their error rate; the log is not touched."""
    return Q.quality_scorecard(_db(spark, folder), as_of)


def _log(spark, folder) -> DataFrame:
    return read_table(spark, folder, "data_quality_log")


def quality_severity_summary(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """One day's log rows per severity, with the affected categories."""
    return Q.quality_severity_summary(_log(spark, folder), as_of)


def latest_quality_report(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """One day's log rows with their error rate, most severe and largest first."""
    return Q.latest_quality_report(_log(spark, folder), as_of)


def quality_trends(spark, folder, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    """Daily log totals per check category over the last ``days`` days."""
    return Q.quality_trends(_log(spark, folder), as_of, days)


def quality_rule_history(spark, folder) -> DataFrame:
    """Each logged rule result with the same rule's previous issue count and the change."""
    return Q.quality_rule_history(_log(spark, folder))


def _write_log(spark, log: DataFrame, path: str) -> DataFrame:
    """Write a log partitioned by check date and read it back with its own columns."""
    written = write_parquet(log.withColumn("check_date", F.to_date("checked_at")), path,
                            partition_by=["check_date"])
    return written.select(*Q.LOG_COLUMNS)


def prune_quality_log(spark, folder, now: dt.datetime = RUN_TIME, days: int = 30,
                      out_dir: str | None = None) -> DataFrame:
    """Drop log rows older than ``days`` days and write the pruned log to a new folder."""
    pruned = Q.prune_quality_log(_log(spark, folder), now, days)
    return _write_log(spark, pruned, run_folder(spark, out_dir, "quality_log", folder, now=now, days=days))


def _last_log(spark, folder, log_dir: str | None) -> DataFrame:
    """The log an earlier run wrote to ``log_dir``, or else the one in ``folder``."""
    return spark.read.parquet(log_dir).select(*Q.LOG_COLUMNS) if log_dir else _log(spark, folder)


def append_quality_log(spark, folder, now: dt.datetime = RUN_TIME, as_of: dt.date | None = None,
                       out_dir: str | None = None, log_dir: str | None = None) -> DataFrame:
    """Evaluate the nineteen rules and write the log with one new row per failing rule.

    With ``log_dir`` the run carries on the log an earlier run wrote there."""
    as_of = as_of or now.date()
    results = Q.evaluate_rules(_db(spark, folder), as_of)
    log = Q.append_quality_log(_last_log(spark, folder, log_dir), results, now)
    return _write_log(spark, log, run_folder(spark, out_dir, "quality_log", folder, now=now, as_of=as_of, log_dir=log_dir))


def run_quality_checks_full(spark, folder, now: dt.datetime = RUN_TIME, out_dir: str | None = None,
                            log_dir: str | None = None):
    """Prune the log, run all rules, append failing ones and write the log.

    Returns ``(log, status, severity_summary)``; the log is written partitioned by check
    date into a folder of this run, so a restarted run rewrites nothing twice.
    """
    as_of = now.date()
    pruned = Q.prune_quality_log(_last_log(spark, folder, log_dir), now)
    results = Q.evaluate_rules(_db(spark, folder), as_of)
    log = _write_log(spark, Q.append_quality_log(pruned, results, now),
                     run_folder(spark, out_dir, "quality_log", folder, now=now, log_dir=log_dir))
    status = Q.issues_on(log, as_of).select(
        F.lit("Data Quality Check Complete").alias("status"), "total_issues_found",
        ts_ntz(now).alias("completed_at"))
    return log, status, Q.quality_severity_summary(log, as_of)


def run_quality_checks(spark, folder, now: dt.datetime = RUN_TIME, out_dir: str | None = None,
                       log_dir: str | None = None) -> DataFrame:
    """Status row of a full quality run; ``log_dir`` is the log of the run before, if any."""
    return run_quality_checks_full(spark, folder, now, out_dir, log_dir)[1]


# Order cleanup --------------------------------------------------------------------------

def dedupe_orders(spark, folder) -> DataFrame:
    """Orders without re-entries: the lowest id per customer, date and amount is kept."""
    (orders,) = _t(spark, folder, "retail_orders")
    return C.dedupe_orders(orders)


def purge_dead_orders(spark, folder, days_threshold: int = 90, as_of=REPORT_DATE) -> DataFrame:
    """Orders without cancelled, failed and refunded ones older than ``days_threshold``."""
    (orders,) = _t(spark, folder, "retail_orders")
    return C.purge_dead_orders(orders, days_threshold, as_of)


def drop_orphan_items(spark, folder) -> DataFrame:
    """Order lines whose order exists (NULL-order lines stay while there are orders)."""
    items, orders = _t(spark, folder, "order_items", "retail_orders")
    return C.drop_orphan_items(items, orders)


def flag_incomplete_orders(spark, folder) -> DataFrame:
    """Orders with pending ones that have no lines marked Incomplete."""
    orders, items = _t(spark, folder, "retail_orders", "order_items")
    return C.flag_incomplete_orders(orders, items)


def order_cleanup_full(spark, folder, days_threshold: int = 90, as_of=REPORT_DATE, now=RUN_TIME,
                       out_dir: str | None = None):
    """Run the cleanup and write cleaned orders and lines into a new folder.

    Returns ``(orders, items, summary)``. The orders are computed once: they are written
    first, and the orphan step reads the written order ids back.
    """
    out = run_folder(spark, out_dir, "order_cleanup", folder, days_threshold=days_threshold, as_of=as_of, now=now)
    orders, items = _t(spark, folder, "retail_orders", "order_items")
    flagged, _ = C.cleanup_orders(orders, items, days_threshold, as_of)
    orders_out, metrics = write_observed(
        C.apply_incomplete_flags(flagged, keep_flag=True), f"{out}/retail_orders",
        [F.count_if("_flagged").alias("updated")], drop=["_flagged"])
    items_out = write_parquet(C.drop_orphan_items(items, orders_out), f"{out}/order_items")
    deleted = (orders.count() - orders_out.count()) + (items.count() - items_out.count())
    summary = spark.range(1).select(*C.cleanup_summary(
        F.lit(deleted), F.lit(metrics["updated"]), days_threshold, ts_ntz(now)))
    return orders_out, items_out, summary


def order_cleanup(spark, folder, days_threshold: int = 90, as_of=REPORT_DATE, now=RUN_TIME,
                  out_dir: str | None = None) -> DataFrame:
    """Summary row of the order cleanup; the cleaned tables are written beside it."""
    return order_cleanup_full(spark, folder, days_threshold, as_of, now, out_dir)[2]


# Discounts ------------------------------------------------------------------------------

def customer_lifetime_value(spark, folder) -> DataFrame:
    """Per order, the total of the same customer's other delivered orders."""
    (orders,) = _t(spark, folder, "retail_orders")
    return D.customer_lifetime_value(orders)


def quote_discounts(spark, folder) -> DataFrame:
    """Each order's tiered discount quote, without changing the orders."""
    orders, customers = _t(spark, folder, "retail_orders", "customers")
    return D.quote_discounts(orders, customers)


def apply_discounts(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write the quotes, then merge them into the orders on ``order_id`` and write those."""
    out = run_folder(spark, out_dir, "apply_discounts", folder)
    orders, customers = _t(spark, folder, "retail_orders", "customers")
    quotes = write_parquet(D.quote_discounts(orders, customers), f"{out}/quotes")
    changes = quotes.select("order_id", F.col("discount_applied").alias("_pct"),
                            F.col("final_amount").alias("_final"), F.lit(True).alias("_quoted"))
    merged = orders.join(changes, "order_id", "left")
    cols = []
    for c in orders.columns:
        if c == "discount_percent":
            cols.append(F.when(F.col("_quoted"), F.col("_pct")).otherwise(F.col(c)).alias(c))
        elif c == "total_amount":
            cols.append(F.when(F.col("_quoted"), F.col("_final")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return write_parquet(merged.select(*cols), f"{out}/retail_orders")


def repeated_discount_rounds(spark, folder, rounds: int = 2) -> DataFrame:
    """Orders after applying the discount ``rounds`` times, each round on the last."""
    orders, customers = _t(spark, folder, "retail_orders", "customers")
    return D.repeated_discount_rounds(orders, customers, rounds)


# Stale prices ---------------------------------------------------------------------------

def _stale(spark, folder, as_of):
    products, history = _t(spark, folder, "products", "pricing_history")
    return P.stale_pricing(products, history, as_of)


def stale_pricing_detection_full(spark, folder, as_of=REPORT_DATE, now=RUN_TIME, out_dir: str | None = None):
    """Write the stale-price report, its status row and its summary by category; returns the three.

    The status row and category summary read the written report, not the inputs.
    """
    out = run_folder(spark, out_dir, "stale_pricing", folder, as_of=as_of, now=now)
    stale = write_parquet(_stale(spark, folder, as_of), f"{out}/stale_pricing")
    status = write_parquet(P.stale_pricing_status(stale, now), f"{out}/status")
    by_category = write_parquet(P.stale_pricing_by_category(stale), f"{out}/by_category")
    return stale.orderBy(F.col("days_since_update").desc(), "product_id"), status, by_category


def stale_pricing_detection(spark, folder, as_of=REPORT_DATE, now=RUN_TIME, out_dir: str | None = None) -> DataFrame:
    """Products whose price has not changed for over 180 days, with the action to take. The report, its
    status row and its summary by category are written beside each other."""
    return stale_pricing_detection_full(spark, folder, as_of, now, out_dir)[0]


def stale_pricing_by_category(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Stale-priced products per category with their average and largest age."""
    return P.stale_pricing_by_category(_stale(spark, folder, as_of))


def stale_pricing_status(spark, folder, as_of=REPORT_DATE, now=RUN_TIME) -> DataFrame:
    """One status row for a stale-pricing run: products flagged and when."""
    return P.stale_pricing_status(_stale(spark, folder, as_of), now)


def stale_price_sales_exposure(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Recent delivered sales of each stale-priced product."""
    items, orders = _t(spark, folder, "order_items", "retail_orders")
    return P.stale_price_sales_exposure(_stale(spark, folder, as_of), items, orders, as_of)


def supplier_price_drift(spark, folder, tolerance_pct: float = 1) -> DataFrame:
    """Products that suppliers' lines sell off their list price, to renegotiate or re-list."""
    products, items = _t(spark, folder, "products", "order_items")
    return PM.supplier_price_drift(products, items, tolerance_pct)


def price_change_impact(spark, folder, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    """Sales before and after each price change, to see what repricing does to demand."""
    history, products, items, orders = _t(spark, folder, "pricing_history", "products", "order_items", "retail_orders")
    return PM.price_change_impact(history, products, items, orders, as_of, days)


# Standardization ------------------------------------------------------------------------

def standardize_names(spark, folder) -> DataFrame:
    """Customers with two-word ASCII names proper-cased."""
    (customers,) = _t(spark, folder, "customers")
    return customers.withColumn("customer_name", S.proper_name("customer_name"))


def standardize_emails(spark, folder) -> DataFrame:
    """Customer emails trimmed and lower-cased."""
    (customers,) = _t(spark, folder, "customers")
    return customers.select("customer_id", S.clean_email("email").alias("email"))


def standardize_phones(spark, folder) -> DataFrame:
    """Customer phone numbers reduced to their digits."""
    (customers,) = _t(spark, folder, "customers")
    return customers.select("customer_id", S.digits_only("phone").alias("phone"))


def standardize_states(spark, folder) -> DataFrame:
    """Customer states trimmed and upper-cased."""
    (customers,) = _t(spark, folder, "customers")
    return customers.select("customer_id", S.clean_state("state").alias("state"))


def capitalize_product_names(spark, folder) -> DataFrame:
    """Product names with a leading lower-case ASCII letter capitalized."""
    (products,) = _t(spark, folder, "products")
    return products.select("product_id", S.capitalized("product_name").alias("product_name"))


def standardize_categories(spark, folder) -> DataFrame:
    """Product category and subcategory: capital first letter, lower-case rest, trimmed."""
    (products,) = _t(spark, folder, "products")
    flagged = S.standardize_products(products, RUN_TIME)
    return flagged.select("product_id", "category", "subcategory")


def round_prices(spark, folder) -> DataFrame:
    """Product prices and costs rounded half away from zero to cents."""
    (products,) = _t(spark, folder, "products")
    return products.select("product_id", F.round("unit_price", 2).cast("decimal(10,2)").alias("unit_price"),
                           F.round("cost", 2).cast("decimal(10,2)").alias("cost"))


def reconcile_order_totals(spark, folder) -> DataFrame:
    """Orders whose total is the sum of their line totals where they have lines."""
    orders, items = _t(spark, folder, "retail_orders", "order_items")
    return S.without_flags(S.reconcile_orders(orders, items))


def trim_text_fields(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Customer cities trimmed; products with trimmed suppliers are written as a side output."""
    customers, products = _t(spark, folder, "customers", "products")
    out = run_folder(spark, out_dir, "trim_text_fields", folder)
    write_parquet(products.withColumn("supplier", F.trim("supplier")), f"{out}/products")
    return customers.select("customer_id", F.trim("city").alias("city"))


def _standardize_tables(spark, customers, products, orders, items, now, out):
    cust, prod, ords = S.standardize_data(customers, products, orders, items, now)
    counts = {}
    written = {}
    for name, df in (("customers", cust), ("products", prod), ("retail_orders", ords)):
        flags = S.flag_columns(df)
        written[name], values = write_observed(df, f"{out}/{name}", S.change_counts(df), drop=flags,
                                               name=f"standardize_{name}")
        counts.update(values)
    return written, counts


def standardize_data_full(spark, folder, now=RUN_TIME, out_dir: str | None = None):
    """Standardize and write customers, products and reconciled orders; returns
    ``(tables, summary)`` with the per-step changed-row counts summed in the summary."""
    out = run_folder(spark, out_dir, "standardize_data", folder, now=now)
    customers, products, orders, items = _t(spark, folder, "customers", "products", "retail_orders",
                                            "order_items")
    written, counts = _standardize_tables(spark, customers, products, orders, items, now, out)
    summary = spark.range(1).select(*S.standardize_summary(F.lit(sum(counts.values())), now))
    return written, summary


def standardize_data(spark, folder, now=RUN_TIME, out_dir: str | None = None) -> DataFrame:
    """Summary row of a full standardization; the standardized tables are written beside it."""
    return standardize_data_full(spark, folder, now, out_dir)[1]


def standardize_to_fixpoint(spark, folder, now=RUN_TIME, out_dir: str | None = None) -> DataFrame:
    """Repeat the standardization on its own output until a round changes nothing."""
    out = run_folder(spark, out_dir, "standardize_to_fixpoint", folder, now=now)
    customers, products, orders, items = _t(spark, folder, "customers", "products", "retail_orders",
                                            "order_items")
    history = []
    for round_no in count(1):
        written, counts = _standardize_tables(spark, customers, products, orders, items, now,
                                              f"{out}/round={round_no}")
        total = sum(counts.values())
        history.append((round_no, total))
        customers, products, orders = written["customers"], written["products"], written["retail_orders"]
        if total == 0:
            break
    return spark.createDataFrame(history, "round_no int, total_records_updated bigint")


def cleaned_customer_revenue(spark, folder, as_of=REPORT_DATE, now=RUN_TIME,
                             days_threshold: int = 90) -> DataFrame:
    """Customer revenue after the order cleanup and then the standardization."""
    customers, products, orders, items = _t(spark, folder, "customers", "products", "retail_orders",
                                            "order_items")
    flagged, kept_items = C.cleanup_orders(orders, items, days_threshold, as_of)
    cust, _, ords = S.standardize_data(customers, products, C.apply_incomplete_flags(flagged),
                                       kept_items, now)
    return R.customer_revenue_summary(S.without_flags(cust), S.without_flags(ords), as_of)


# Loading --------------------------------------------------------------------------------

def conform_customer_intake(spark, folder) -> DataFrame:
    """Sign-up forms cast to the customer schema with declared defaults, without ids."""
    (intake,) = _t(spark, folder, "customer_intake")
    return L.conform_customer_intake(intake)


def append_customer_intake(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write the customers table with the new sign-ups appended; returns the appended rows.

    The appended rows are written first and the full table is the input plus those rows,
    so a restart recomputes the same rows. The loaded forms are kept beside the table, and a run
    over a folder that has them skips just those.
    """
    out = run_folder(spark, out_dir, "append_customer_intake", folder)
    customers, intake = _t(spark, folder, "customers", "customer_intake")
    known = f"{folder.rstrip('/')}/loaded_forms"
    loaded = spark.read.parquet(known) if exists(spark, known) else None
    added = write_parquet(L.new_customer_rows(customers, intake, loaded), f"{out}/appended")
    write_parquet(customers.unionByName(added), f"{out}/customers")
    forms = intake if loaded is None else loaded.unionByName(intake, allowMissingColumns=True)
    write_parquet(forms.distinct(), f"{out}/loaded_forms")
    return added


def validate_constraints(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write and return the list of broken constraints."""
    out = run_folder(spark, out_dir, "validate_constraints", folder)
    tables = load_tables(spark, folder, DATABASE_TABLES)
    return write_parquet(K.validate_constraints(tables), f"{out}/constraint_violations")


def load_retail_tables(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Read the five tables with their declared schemas, conform them, write them to a new
    folder, write the constraint violations beside them, and report rows per table."""
    out = run_folder(spark, out_dir, "load_retail_tables", folder)
    written = {}
    for name in ["customers", "products", "retail_orders", "order_items", "pricing_history"]:
        written[name] = write_parquet(read_table(spark, folder, name), f"{out}/{name}")
    rows = write_parquet(K.violating_rows(Tables(**written)), f"{out}/violating_rows")
    write_parquet(K.violations_from_rows(rows), f"{out}/constraint_violations")
    bad = rows.groupBy("table_name").agg(F.count(F.lit(1)).alias("violation_rows"))
    counts = spark.createDataFrame([(n, df.count()) for n, df in written.items()],
                                   "table_name string, row_count bigint")
    return (counts.join(bad, "table_name", "left")
            .select("table_name", "row_count",
                    F.coalesce("violation_rows", F.lit(0)).cast("bigint").alias("violation_rows")))


def enforce_constraints(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write the rows that keep every declared constraint to a new folder, the others to
    ``quarantine`` beside them, and return the refused rows with the rules they break."""
    out = run_folder(spark, out_dir, "enforce_constraints", folder)
    return K.enforce_constraints(load_tables(spark, folder, DATABASE_TABLES), out)[1]


def load_summary(spark, folder) -> DataFrame:
    """One-row load check: rows per table and total order amount over all statuses."""
    return L.load_summary(_db(spark, folder))


def generate_order_items(spark, folder, seed: int = 42) -> DataFrame:
    """One stand-in line per order from a seeded hash draw of product and quantity."""
    orders, products = _t(spark, folder, "retail_orders", "products")
    return G.generate_order_items(orders, products, seed)


def merge_duplicate_customers(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write one account per email address and the orders moved to it; returns the accounts."""
    out = run_folder(spark, out_dir, "merge_duplicate_customers", folder)
    customers, orders = _t(spark, folder, "customers", "retail_orders")
    return DC.merge_duplicate_customers(customers, orders, out)


# Sales ----------------------------------------------------------------------------------

def products_bought_together(spark, folder) -> DataFrame:
    """Pairs of products bought in the same order, for bundles and recommendations."""
    products, items = _t(spark, folder, "products", "order_items")
    return B.products_bought_together(products, items)


def product_demand_forecast(spark, folder, as_of=REPORT_DATE, days: int = 30) -> DataFrame:
    """Units of each product expected in the next 30 days, with a backtest on the last 30."""
    products, orders, items = _t(spark, folder, "products", "retail_orders", "order_items")
    return FC.product_demand_forecast(products, orders, items, as_of, days)


def stock_cover_report(spark, folder, as_of=REPORT_DATE, days: int = 30, lead_days: int = 14) -> DataFrame:
    """How long each product's stock lasts at its forecast demand, and how much to order now."""
    forecast = product_demand_forecast(spark, folder, as_of, days)
    return ST.stock_cover(*_t(spark, folder, "products"), forecast, as_of, days, lead_days)


def build_sales_facts(spark, folder, out_dir: str | None = None) -> DataFrame:
    """Write and return the order lines with all they refer to and the list price of their day."""
    out = run_folder(spark, out_dir, "build_sales_facts", folder)
    return write_parquet(SF.build_sales_facts(load_tables(spark, folder, DATABASE_TABLES)), f"{out}/sales")


def revenue_subtotals(spark, folder) -> DataFrame:
    """Delivered revenue, orders and customers by month, segment, tier and category, with all subtotals."""
    return SF.revenue_subtotals(_db(spark, folder))


# Profiles -------------------------------------------------------------------------------

def customer_360(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """One profile row per customer: all-status and delivered revenue, recency, bucket, churn."""
    customers, orders = _t(spark, folder, "customers", "retail_orders")
    return PR.customer_360(customers, orders, as_of)


def product_health(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """One row per product: sales movement, price staleness, stock and margin flags."""
    tables = load_tables(spark, folder, ["products", "order_items", "retail_orders", "pricing_history"])
    return PR.product_health(tables, as_of)


def churn_risk_migration(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """How many customers move from one churn-risk label to another between month ends."""
    customers, orders = _t(spark, folder, "customers", "retail_orders")
    return CM.churn_risk_migration(customers, orders, as_of)


# Approximate reports ------------------------------------------------------------------------

def approx_monthly_unique_customers(spark, folder) -> DataFrame:
    """Estimated distinct customers per month of delivered orders."""
    (orders,) = _t(spark, folder, "retail_orders")
    return A.approx_monthly_unique_customers(orders)


def approx_customer_revenue_quantiles(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Approximate median, 90th and 99th percentile of revenue per segment."""
    return A.approx_customer_revenue_quantiles(_summary(spark, folder, as_of))


def approx_top_share_summary(spark, folder, as_of=REPORT_DATE) -> DataFrame:
    """Approximate revenue share of the top 15% of customers, without a global sort."""
    return A.approx_top_share_summary(_summary(spark, folder, as_of))


def approx_product_order_counts(spark, folder) -> DataFrame:
    """Products in at least half a percent of the orders with lines, with order counts."""
    (items,) = _t(spark, folder, "order_items")
    return A.approx_product_order_counts(items)


# Models -----------------------------------------------------------------------------------

def churn_propensity_model(spark, folder, as_of=REPORT_DATE, horizon_days: int = 90) -> DataFrame:
    """Each ordering customer's learned probability of placing no order in the next horizon."""
    customers, orders, items = _t(spark, folder, "customers", "retail_orders", "order_items")
    return M.churn_propensity_model(customers, orders, items, as_of, horizon_days)


def customer_value_clusters(spark, folder, as_of=REPORT_DATE, k: int = 4) -> DataFrame:
    """Ordering customers grouped by recency, frequency and spend with k-means."""
    return M.customer_value_clusters(_summary(spark, folder, as_of), k)


# Audits -----------------------------------------------------------------------------------

def audit_nightly_changes(spark, folder, as_of=REPORT_DATE, now=RUN_TIME, days_threshold: int = 90,
                          out_dir: str | None = None) -> DataFrame:
    """Load the new sign-ups, clean the orders, standardize the fields, and report every row that this
    added, removed or changed. All tables and the report are written into a new folder."""
    out = run_folder(spark, out_dir, "audit_nightly_changes", folder, as_of=as_of, now=now, days_threshold=days_threshold)
    before = _db(spark, folder)
    append_customer_intake(spark, folder, f"{out}/intake")
    orders, items, _ = order_cleanup_full(spark, folder, days_threshold, as_of, now, f"{out}/cleanup")
    after, _ = _standardize_tables(spark, spark.read.parquet(f"{out}/intake/customers"), before.products, orders, items,
                                   now, f"{out}/standardize")
    report = None
    for name in ("customers", "products", "retail_orders", "order_items"):
        part = CH.table_differences(getattr(before, name), after.get(name, items), name)
        report = part if report is None else report.unionByName(part)
    return write_parquet(report, f"{out}/changes")


# The nightly run ----------------------------------------------------------------------------

def nightly_maintenance_run(spark, folder, now=RUN_TIME, days_threshold: int = 90,
                            out_dir: str | None = None) -> DataFrame:
    """Cleanup, standardization, discount quotes, stale prices, quality checks and the
    customer and product reports, in that order, each step reading what the previous wrote.

    Returns one row per written output: step number, step, output name, rows and path.
    """
    out = run_folder(spark, out_dir, "nightly_maintenance_run", folder, now=now, days_threshold=days_threshold)
    as_of = now.date()
    produced: list[tuple[int, str, str, DataFrame, str]] = []

    def record(step_no, step, name, df, path):
        produced.append((step_no, step, name, df, path))

    orders, items, cleanup = order_cleanup_full(spark, folder, days_threshold, as_of, now, f"{out}/01_cleanup")
    record(1, "order cleanup", "retail_orders", orders, f"{out}/01_cleanup/retail_orders")
    record(1, "order cleanup", "order_items", items, f"{out}/01_cleanup/order_items")

    customers, products = _t(spark, folder, "customers", "products")
    written, counts = _standardize_tables(spark, customers, products, orders, items, now, f"{out}/02_standardize")
    for name, df in written.items():
        record(2, "standardization", name, df, f"{out}/02_standardize/{name}")
    customers, products, orders = written["customers"], written["products"], written["retail_orders"]

    quotes = write_parquet(D.quote_discounts(orders, customers), f"{out}/03_discounts/quotes")
    record(3, "discount quotes", "quotes", quotes, f"{out}/03_discounts/quotes")

    (history,) = _t(spark, folder, "pricing_history")
    stale = write_parquet(P.stale_pricing(products, history, as_of), f"{out}/04_stale_pricing/stale_pricing")
    record(4, "stale prices", "stale_pricing", stale, f"{out}/04_stale_pricing/stale_pricing")

    tables = Tables(customers=customers, products=products, retail_orders=orders, order_items=items)
    log = _write_log(spark, Q.append_quality_log(Q.prune_quality_log(_log(spark, folder), now),
                                                 Q.evaluate_rules(tables, as_of), now),
                     f"{out}/05_quality/data_quality_log")
    record(5, "quality checks", "data_quality_log", log, f"{out}/05_quality/data_quality_log")

    summary = write_parquet(R.customer_revenue_summary(customers, orders, as_of),
                            f"{out}/06_reports/customer_revenue_summary")
    record(6, "customer reports", "customer_revenue_summary", summary, f"{out}/06_reports/customer_revenue_summary")
    customer_reports = {
        "top_customers": R.top_customers(summary), "top_share_summary": R.top_share_summary(summary),
        "top_share_customers": R.top_share_customers(summary), "revenue_by_segment": R.revenue_by_segment(summary),
        "revenue_by_tier": R.revenue_by_tier(summary), "purchase_frequency": R.purchase_frequency(summary),
        "churn_risk": R.churn_risk(summary), "monthly_trend": R.monthly_trend(orders),
        "discount_effectiveness": R.discount_effectiveness(orders),
        "executive_summary": R.executive_summary(customers, orders, as_of)}
    pairs = saved(product_order_pairs(items), "product_order_pairs")
    product_reports = {
        "top_products": R.top_products(products, items, pairs=pairs),
        "category_performance": R.category_performance(products, items, pairs),
        "slow_movers": R.slow_movers(products, items, pairs=pairs)}
    for no, step, reports in ((6, "customer reports", customer_reports), (7, "product reports", product_reports)):
        for name, df in reports.items():
            path = f"{out}/0{no}_reports/{name}"
            record(no, step, name, write_parquet(df, path), path)
    rows = [(no, step, name, df.count(), path) for no, step, name, df, path in produced]
    return spark.createDataFrame(rows, "step_no int, step string, output string, rows bigint, path string")
