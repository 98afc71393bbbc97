"""Threshold and NULL edge cases on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderloom import schema as S
from orderloom.functions import discount_band, div_half_up, money_text
from orderloom.plans import cleanup, discounts, pricing, quality, reports, standardize
from orderloom.sources import Tables

AS_OF = dt.date(2024, 7, 1)
NOW = dt.datetime(2024, 7, 1, 12, 0, 0)


def day(n):
    """The date ``n`` days before the report date."""
    return AS_OF - dt.timedelta(days=n)


def orders_df(spark, rows):
    """rows: (order_id, customer_id, order_date, status, amount[, discount[, ship_date]])"""
    full = []
    for r in rows:
        order_id, customer_id, order_date, status, amount = r[:5]
        discount = r[5] if len(r) > 5 else D("0")
        ship = r[6] if len(r) > 6 else None
        full.append((order_id, customer_id, order_date, ship, "Standard", status,
                     None if amount is None else D(str(amount)), None if discount is None else D(str(discount))))
    return spark.createDataFrame(full, S.ORDERS)


def customers_df(spark, rows):
    """rows: (customer_id, name, tier[, email[, segment]])"""
    full = [(r[0], r[1], r[3] if len(r) > 3 else None, None, r[4] if len(r) > 4 else "Retail", None, None, None, r[2])
            for r in rows]
    return spark.createDataFrame(full, S.CUSTOMERS)


def items_df(spark, rows):
    """rows: (order_item_id, order_id, product_id, quantity, line_total)"""
    full = [(i, o, p, q, None, None, None if t is None else D(str(t))) for i, o, p, q, t in rows]
    return spark.createDataFrame(full, S.ORDER_ITEMS)


def products_df(spark, rows):
    """rows: (product_id, name, category, subcategory, price, cost, stock[, supplier])"""
    full = [(r[0], r[1], r[2], r[3], None if r[4] is None else D(str(r[4])), None if r[5] is None else D(str(r[5])),
             r[7] if len(r) > 7 else "Acme", r[6], dt.datetime(2024, 1, 1)) for r in rows]
    return spark.createDataFrame(full, S.PRODUCTS)


# Cohort -----------------------------------------------------------------------------------

def _crs(spark, revenues):
    customers = customers_df(spark, [(i, f"C{i}", "Bronze") for i in range(1, len(revenues) + 1)])
    orders = orders_df(spark, [(i, i, day(5), "Delivered", r) for i, r in enumerate(revenues, start=1)])
    return reports.customer_revenue_summary(customers, orders, AS_OF)


@pytest.mark.parametrize("n,k", [(1, 1), (20, 3), (21, 4), (100, 15), (101, 16)])
def test_cohort_size_is_ceiling_of_fifteen_percent(spark, n, k):
    row = reports.top_share_summary(_crs(spark, [10] * n)).first()
    assert row.top_customer_count == k
    assert row.top_customers_revenue == D(10 * k)


def test_empty_cohort_gives_zero_and_nulls(spark):
    row = reports.top_share_summary(_crs(spark, [-5, 0])).first()
    assert row.top_customer_count == 0
    assert row.top_customers_revenue is None and row.revenue_percentage is None
    assert row.avg_revenue_per_top_customer is None and row.total_company_revenue is None


def test_tie_at_the_cut_goes_to_the_smaller_id(spark):
    crs = _crs(spark, [50, 100, 100, 10, 10, 10, 10])  # k = ceil(1.05) = 2
    rows = reports.top_share_customers(crs).collect()
    assert [(r.revenue_rank, r.customer_id) for r in rows] == [(1, 2), (2, 3)]
    assert rows[0].percentile == D("14.29")


def test_executive_share_divides_by_all_customers_including_negative(spark):
    crs_rev = [100, 100, -100]
    customers = customers_df(spark, [(i, f"C{i}", "Gold") for i in range(1, 4)])
    orders = orders_df(spark, [(i, i, day(3), "Delivered", r) for i, r in enumerate(crs_rev, start=1)])
    lines = {r.line_no: r.value for r in reports.executive_summary(customers, orders, AS_OF).collect()}
    assert lines[7] == "1"
    assert lines[8] == "100.00%"  # 100 of a total of 100
    assert lines[5] == "$100.00" and lines[6] == "$33.33"


# Money and ratios ---------------------------------------------------------------------------

def test_half_cent_rounds_away_from_zero(spark):
    df = spark.createDataFrame([(D("0.03"), 2), (D("-0.03"), 2), (D("1.00"), 0), (None, 3)],
                               "n decimal(10,2), d bigint")
    got = [r[0] for r in df.select(div_half_up("n", "d", 2, 2, 0)).collect()]
    assert got == [D("0.02"), D("-0.02"), None, None]


def test_money_text(spark):
    df = spark.createDataFrame([(D("1234.5"),), (D("-5"),), (None,), (D("1234567.89"),)], "x decimal(20,2)")
    assert [r[0] for r in df.select(money_text("x")).collect()] == ["$1,234.50", "$-5.00", None, "$1,234,567.89"]


def test_discount_bands(spark):
    values = [None, "-1", "0", "5", "5.01", "10", "15", "15.01"]
    df = spark.createDataFrame([(None if v is None else D(v),) for v in values], "discount_percent decimal(5,2)")
    got = [r[0] for r in df.select(discount_band()).collect()]
    assert got == ["16%+", "1-5%", "No Discount", "1-5%", "6-10%", "6-10%", "11-15%", "16%+"]


# Movement and churn -------------------------------------------------------------------------

def test_movement_labels(spark):
    products = products_df(spark, [(p, f"P{p}", "Furniture", None, 10, 5, 1) for p in range(1, 6)])
    counts = {1: 0, 2: 3, 3: 4, 4: 7, 5: 8}
    rows, line = [], 0
    for product, n in counts.items():
        for order in range(n):
            line += 1
            rows.append((line, 1000 * product + order, product, 1, 10))
    rows.append((line, 1000 * 2, 2, 1, 10))  # a line re-sent by the feed counts once
    out = {r.product_id: (r.times_ordered, r.movement_status)
           for r in reports.slow_movers(products, items_df(spark, rows)).collect()}
    assert out == {1: (0, "No Sales"), 2: (3, "Very Slow"), 3: (4, "Slow"), 4: (7, "Slow")}


def test_churn_thresholds_and_numeric_revenue_order(spark):
    days = {1: 30, 2: 31, 3: 60, 4: 61, 5: 90, 6: 91, 7: 91}
    customers = customers_df(spark, [(i, f"C{i}", "Bronze") for i in days])
    amounts = {6: 900, 7: 2000}
    orders = orders_df(spark, [(i, i, day(d), "Delivered", amounts.get(i, 50)) for i, d in days.items()])
    rows = reports.churn_risk(reports.customer_revenue_summary(customers, orders, AS_OF)).collect()
    assert [(r.customer_id, r.churn_risk) for r in rows] == [
        (7, "High Risk"), (6, "High Risk"), (5, "Medium Risk"), (4, "Medium Risk"), (3, "Low Risk"), (2, "Low Risk")]


# Cleanup ------------------------------------------------------------------------------------

def test_dedupe_keeps_lowest_id_and_null_keys(spark):
    orders = orders_df(spark, [
        (1, 7, day(200), "Cancelled", 10), (2, 7, day(200), "Delivered", 10), (3, 7, day(200), "Delivered", 10),
        (4, None, day(5), "Delivered", 10), (5, None, day(5), "Delivered", 10),
        (6, 8, None, "Pending", 10), (7, 8, None, "Pending", 10)])
    kept = sorted(r.order_id for r in cleanup.dedupe_orders(orders).collect())
    assert kept == [1, 4, 5, 6, 7]
    # The cancelled original displaced its delivered copies and is then purged itself.
    purged = cleanup.purge_dead_orders(cleanup.dedupe_orders(orders), 90, AS_OF)
    assert sorted(r.order_id for r in purged.collect()) == [4, 5, 6, 7]


def test_purge_keeps_null_status_and_date(spark):
    orders = orders_df(spark, [(1, 1, day(91), "cancelled", 5), (2, 1, day(90), "Failed", 5),
                               (3, 1, day(400), None, 5), (4, 1, None, "Refunded", 5),
                               (5, 1, day(400), "Cancelled ", 5)])
    kept = sorted(r.order_id for r in cleanup.purge_dead_orders(orders, 90, AS_OF).collect())
    assert kept == [2, 3, 4, 5]


def test_orphan_lines_with_null_order(spark):
    orders = orders_df(spark, [(1, 1, day(1), "Pending", 5)])
    items = items_df(spark, [(1, 1, 1, 1, 5), (2, 2, 1, 1, 5), (3, None, 1, 1, 5)])
    assert sorted(r.order_item_id for r in cleanup.drop_orphan_items(items, orders).collect()) == [1, 3]
    assert cleanup.drop_orphan_items(items, orders.limit(0)).count() == 0
    assert cleanup.drop_orphan_items(items.limit(0), orders).count() == 0


def test_a_null_order_line_stops_incomplete_flags(spark):
    orders = orders_df(spark, [(1, 1, day(1), "Pending", 5), (2, 1, day(1), "PENDING", 5), (3, 1, day(1), "Delivered", 5)])
    items = items_df(spark, [(1, 1, 1, 1, 5)])
    flagged = {r.order_id: r.order_status for r in cleanup.flag_incomplete_orders(orders, items).collect()}
    assert flagged == {1: "Pending", 2: "Incomplete", 3: "Delivered"}
    with_null = items_df(spark, [(1, 1, 1, 1, 5), (2, None, 1, 1, 5)])
    unchanged = {r.order_id: r.order_status for r in cleanup.flag_incomplete_orders(orders, with_null).collect()}
    assert unchanged == {1: "Pending", 2: "PENDING", 3: "Delivered"}


def test_cleanup_is_idempotent(spark):
    orders = orders_df(spark, [(1, 7, day(200), "Cancelled", 10), (2, 7, day(200), "Delivered", 10),
                               (3, 8, day(2), "Pending", 20), (4, 9, day(2), "Delivered", 30)])
    items = items_df(spark, [(1, 4, 1, 1, 30), (2, 99, 1, 1, 5)])
    flagged, kept_items = cleanup.cleanup_orders(orders, items, 90, AS_OF)
    once = cleanup.apply_incomplete_flags(flagged)
    assert sorted((r.order_id, r.order_status) for r in once.collect()) == [(3, "Incomplete"), (4, "Delivered")]
    again, again_items = cleanup.cleanup_orders(once, kept_items, 90, AS_OF)
    assert again.where("_flagged").count() == 0
    assert again.count() == once.count() and again_items.count() == kept_items.count()


# Discounts ----------------------------------------------------------------------------------

def test_discount_thresholds(spark):
    customers = customers_df(spark, [(1, "A", "Gold"), (2, "B", "platinum"), (3, "C", None), (4, "D", "Silver ")])
    orders = orders_df(spark, [
        (1, 1, day(1), "Pending", 1000), (2, 1, day(1), "Pending", "1000.01"),
        (3, 2, day(1), "Delivered", 5000), (4, 2, day(1), "Pending", 10),
        (5, 3, day(1), "Delivered", "5000.01"), (6, 3, day(1), "Pending", 10),
        (7, None, day(1), "Pending", 2000), (8, 4, day(1), "Pending", None)])
    quotes = {r.order_id: (r.discount_applied, r.final_amount, r.customer_lifetime_value)
              for r in discounts.quote_discounts(orders, customers).collect()}
    assert quotes[1] == (D("10.00"), D("900.00"), D("0.00"))
    assert quotes[2] == (D("15.00"), D("850.01"), D("0.00"))
    assert quotes[3] == (D("20.00"), D("4000.00"), D("0.00"))
    assert quotes[4][:2] == (D("15.00"), D("8.50")) and quotes[4][2] == D("5000.00")
    assert quotes[6] == (D("3.00"), D("9.70"), D("5000.01"))
    assert quotes[7] == (D("5.00"), D("1900.00"), D("0.00"))
    assert quotes[8] == (D("0.00"), None, D("0.00"))


def test_discounts_compound_when_reapplied(spark):
    customers = customers_df(spark, [(1, "A", "Gold")])
    orders = orders_df(spark, [(1, 1, day(1), "Delivered", 1250), (2, 1, day(2), "Delivered", 9900)])
    once = {r.order_id: r.total_amount for r in discounts.apply_discounts(orders, customers).collect()}
    assert once[1] == D("1025.00")
    twice = {r.order_id: r.total_amount for r in discounts.repeated_discount_rounds(orders, customers, 2).collect()}
    assert twice[1] == D("840.50")


# Stale prices -------------------------------------------------------------------------------

def test_stale_price_boundaries(spark):
    products = products_df(spark, [(p, f"P{p}", "Furniture", None, 10, 5, 1) for p in range(1, 8)])
    history = spark.createDataFrame(
        [(1, 1, None, None, day(180), "x"), (2, 2, None, None, day(181), "x"), (3, 3, None, None, day(365), "x"),
         (4, 4, None, None, day(366), "x"), (5, 6, None, None, AS_OF + dt.timedelta(days=3), "x"),
         (6, 7, None, None, None, "x"), (7, 99, None, None, day(999), "x")], S.PRICING_HISTORY)
    out = {r.product_id: (r.days_since_update, r.recommended_action)
           for r in pricing.stale_pricing(products, history, AS_OF).collect()}
    assert out == {2: (181, "High - Review this month"), 3: (365, "High - Review this month"),
                   4: (366, "Critical - Review immediately"), 5: (547, "Critical - Review immediately"),
                   7: (547, "Critical - Review immediately")}


# Text ---------------------------------------------------------------------------------------

NAMES = {
    "ADA STONE": "Ada Stone", "ben McRae": "Ben Mcrae", "Jo Ann Lee": "Jo Ann Lee", "Mary-Jane Doe": "Mary-Jane Doe",
    "Ana\tLee": "Ana\tLee", " Ana Lee": " Ana Lee", "Ana  Lee": "Ana  Lee", "Ana Lee\n": "Ana Lee\n",
    "José Diaz": "José Diaz", "Cher": "Cher",
}


def test_two_word_names_only(spark):
    df = spark.createDataFrame([(k,) for k in NAMES] + [(None,)], "customer_name string")
    got = [r[0] for r in df.select(standardize.proper_name("customer_name")).collect()]
    assert got == list(NAMES.values()) + [None]


def test_categories_capitalize_before_trimming(spark):
    products = products_df(spark, [
        (1, "lamp", "OFFICE SUPPLIES", "PAPER", 1, 1, 1), (2, "lamp", " electronics", " cables", 1, 1, 1),
        (3, " lamp", None, "MESSY sub", 1, 1, 1), (4, "Émile", "", None, 1, 1, 1)])
    out = standardize.without_flags(standardize.standardize_products(products, NOW))
    got = {r.product_id: (r.product_name, r.category, r.subcategory) for r in out.collect()}
    assert got == {1: ("Lamp", "Office supplies", "Paper"), 2: ("Lamp", "electronics", "cables"),
                   3: (" lamp", None, "MESSY sub"), 4: ("Émile", "", None)}
    second = standardize.without_flags(standardize.standardize_products(out, NOW))
    assert {r.product_id: r.category for r in second.collect()}[2] == "Electronics"


def test_change_counts_skip_city_but_count_supplier(spark):
    customers = spark.createDataFrame(
        [(1, "Ada Stone", "a@b.co", "5551234", "Retail", None, " Austin ", "TX", "Gold")], S.CUSTOMERS)
    flagged = standardize.standardize_customers(customers)
    counts = flagged.agg(*standardize.change_counts(flagged)).first().asDict()
    assert sum(counts.values()) == 0
    assert standardize.without_flags(flagged).first().city == "Austin"
    products = products_df(spark, [(1, "Lamp", "Furniture", "Desk", 1, 1, 1, " Acme ")])
    p = standardize.standardize_products(products, NOW)
    assert sum(p.agg(*standardize.change_counts(p)).first().asDict().values()) == 1
    assert p.first().last_updated == NOW


def test_reconcile_totals(spark):
    orders = orders_df(spark, [(1, 1, day(1), "Delivered", 99), (2, 1, day(1), "Delivered", 50),
                               (3, 1, day(1), "Delivered", 70)])
    items = items_df(spark, [(1, 1, 1, 1, 10), (2, 1, 1, 1, 15), (2, 1, 1, 1, 15), (3, 2, 1, 1, None)])
    got = {r.order_id: r.total_amount for r in standardize.without_flags(
        standardize.reconcile_orders(orders, items)).collect()}
    assert got == {1: D("25.00"), 2: None, 3: D("70.00")}


# Quality rules ------------------------------------------------------------------------------

def test_rule_edge_cases(spark):
    customers = customers_df(spark, [(1, "A", "Gold", "a@b"), (2, "B", "Gold", "@."), (3, "C", "Gold", "X@Y.com"),
                                     (4, "D", "Gold", "x@y.com"), (5, "E", "Gold", ""), (6, "F", "Gold", ""),
                                     (7, "G", "Gold", None), (8, "H", "Gold", " x@y.com")])
    orders = orders_df(spark, [(1, 1, day(7), None, 0), (2, 1, day(6), "Refunded", -5), (3, 1, day(6), "pending", 0)])
    products = products_df(spark, [(1, "P", "Furniture", None, 10, 5, 0), (2, "Q", "Furniture", None, 10, 5, 0)])
    items = items_df(spark, [(1, 1, 1, 1, 5), (2, 2, 2, 1, 5)])
    t = Tables(customers=customers, products=products, retail_orders=orders, order_items=items)
    out = {r.check_name: (r.records_checked, r.issues_found)
           for r in quality.evaluate_rules(t, AS_OF).collect()}
    assert out["Invalid Email Format"] == (7, 1)
    assert out["Duplicate Customer Emails"] == (5, 1)
    assert out["Missing Customer Emails"] == (8, 3)
    assert out["Zero Value Orders"] == (3, 1)
    assert out["Zero Stock Active Products"] == (2, 1)


def test_log_boundaries(spark):
    rows = [(1, "c", "Missing Data", 10, 1, "High", "1 x", dt.datetime(2024, 6, 1, 12, 0, 0)),
            (2, "c", "Missing Data", 10, 2, "High", "2 x", dt.datetime(2024, 6, 1, 11, 59, 59)),
            (3, "c", "missing data", 0, 3, "high", "3 x", dt.datetime(2024, 7, 1, 6, 0, 0)),
            (4, "c", "Missing Data", 10, 4, "Low", "4 x", None)]
    log = spark.createDataFrame(rows, S.QUALITY_LOG)
    assert sorted(r.log_id for r in quality.prune_quality_log(log, NOW).collect()) == [1, 3, 4]
    trends = quality.quality_trends(log, AS_OF).collect()
    assert [(r.check_date, r.total_checks) for r in trends] == [(AS_OF, 1), (dt.date(2024, 6, 1), 2)]
    report = quality.latest_quality_report(log, AS_OF).collect()
    assert len(report) == 1 and report[0].error_rate_pct is None
    summary = quality.quality_severity_summary(log, AS_OF).collect()
    assert [(r.severity, r.issue_count, r.affected_areas) for r in summary] == [("high", 1, "missing data")]


def test_new_log_rows_follow_the_largest_id(spark):
    log = spark.createDataFrame([(41, "c", "k", 1, 1, "Low", "1 x", NOW)], S.QUALITY_LOG)
    customers = customers_df(spark, [(1, "A", "Gold", None)])
    t = Tables(customers=customers, products=products_df(spark, [(1, "P", None, None, -1, 5, 1)]),
               retail_orders=orders_df(spark, [(1, 1, day(1), "Delivered", 5, 0, day(0))]),
               order_items=items_df(spark, [(1, 1, 1, 1, 5)]))
    new = quality.new_log_rows(log, quality.evaluate_rules(t, AS_OF), NOW).orderBy("log_id").collect()
    assert [r.log_id for r in new] == list(range(42, 42 + len(new)))
    assert [r.check_name for r in new] == ["Missing Customer Emails", "Missing Customer Phones",
                                          "Missing Product Categories", "Negative Prices",
                                          "Unprofitable Products"]
    assert all(r.checked_at == NOW for r in new)


def test_rule_detail_text(spark):
    t = Tables(customers=customers_df(spark, [(1, "A", "Gold", None)]))
    row = quality.run_rule(t, "dq_missing_email", AS_OF).first()
    assert row.issue_details == "1 customers have missing email addresses"
