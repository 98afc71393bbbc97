"""Enforced loading, merged accounts, baskets, forecasts and change reports on small made-up rows."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from decimal import Decimal as D
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderloom import jobs
from orderloom import schema as S
from orderloom.plans import baskets, changes, constraints, duplicate_customers, price_moves, stock
from orderloom.plans.forecast import product_demand_forecast
from orderloom.sources import Tables, load_tables
from tests.conftest import data_dir

DAY = dt.date(2024, 6, 1)
NOW = dt.datetime(2024, 6, 1)


def customer(i, email=None, name="Ann", phone=None):
    return i, name, email, phone, "Retail", DAY, None, None, "Gold"


def order(i, customer_id, amount="10.00", day=DAY):
    return i, customer_id, day, None, None, "Delivered", D(amount), D("0")


def line(i, order_id, product_id, quantity=1):
    return i, order_id, product_id, quantity, D("1.00"), D("0"), D("1.00")


def product(i):
    return i, f"P{i}", "Cables", None, D("1"), D("1"), None, 1, NOW


def new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="orderloom-test-"), "out")


def test_refusals_cascade_from_customer_to_line(spark):
    tables = Tables(
        customers=spark.createDataFrame([customer(1, name=None), customer(2, "A@x.y"), customer(3, "a@X.y"), customer(4, "a@x.y", "N" * 101)], S.CUSTOMERS),
        products=spark.createDataFrame([product(1), product(2), product(2)], S.PRODUCTS),
        retail_orders=spark.createDataFrame([order(1, 1), order(2, 2), order(3, 3), order(4, None), order(5, 9)], S.ORDERS),
        order_items=spark.createDataFrame([line(1, 1, 1), line(2, 2, 1), line(2, 2, 1), line(3, 3, 1), line(4, 4, 2), line(5, None, None)], S.ORDER_ITEMS),
        pricing_history=spark.createDataFrame([(1, 2, None, None, DAY, None), (2, 1, None, None, DAY, None)], S.PRICING_HISTORY))
    out = new_folder()
    loaded, refused = constraints.enforce_constraints(tables, out)
    assert sorted(tuple(r) for r in refused.collect()) == [
        ("customers", 1, "not_null:customer_name"), ("customers", 3, "unique:email"), ("customers", 4, "length:customer_name"),
        ("order_items", 1, "foreign_key:order_id"), ("order_items", 3, "foreign_key:order_id"), ("order_items", 4, "foreign_key:product_id"),
        ("pricing_history", 1, "foreign_key:product_id"), ("products", 2, "primary_key:product_id"),
        ("retail_orders", 1, "foreign_key:customer_id"), ("retail_orders", 3, "foreign_key:customer_id"), ("retail_orders", 5, "foreign_key:customer_id")]
    assert sorted(r.order_item_id for r in loaded.order_items.collect()) == [2, 5]
    assert spark.read.parquet(f"{out}/quarantine/products").count() == 2


def test_enforced_tables_break_nothing(spark):
    loaded, refused = constraints.enforce_constraints(load_tables(spark, data_dir("odd"), S.DATABASE_TABLES), new_folder())
    assert refused.count() > 0 and constraints.validate_constraints(loaded).count() == 0
    assert constraints.enforce_constraints(loaded, new_folder())[1].count() == 0


@pytest.fixture
def no_broadcasts(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def splits_hot_keys(df):
    """Whether adaptive execution split a skewed join of ``df``, which this runs."""
    df.collect()
    return "skew=true" in df._jdf.queryExecution().executedPlan().toString()


def test_baskets_equal_brute_force_with_a_huge_order(spark):
    draw = random.Random(3)
    bought = [(i, o, draw.randrange(60)) for i, o in enumerate(draw.choices(range(40), k=300))] + [(1000 + p, 99, p) for p in range(60)]
    items = spark.createDataFrame([line(i, o, p) for i, o, p in bought + bought[:20]] + [line(5000, None, 1), line(5001, 1, 999)], S.ORDER_ITEMS)
    orders = {}
    for _, o, p in bought:
        orders.setdefault(o, set()).add(p)
    pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    alone = Counter(p for held in orders.values() for p in held)
    for block in (500, 7):
        found = baskets.products_bought_together(spark.createDataFrame([product(i) for i in range(60)], S.PRODUCTS), items, block).collect()
        assert {(r.product_a, r.product_b): r.orders_together for r in found} == pairs and len(found) == len(pairs)
        assert all(r.lift == pytest.approx(r.orders_together * len(orders) / alone[r.product_a] / alone[r.product_b]) for r in found)


def test_merged_accounts_keep_their_values_and_orders(spark):
    rows = [customer(3, " A@x.y", "Cy", "3"), customer(1, "a@x.y ", None), customer(2, "a@X.Y", "Bo", "2"), customer(4, ""), customer(5, " "), customer(6, None)]
    orders = spark.createDataFrame([order(1, 3), order(2, 2), order(3, None), order(4, 77), order(5, 6)], S.ORDERS)
    out = new_folder()
    merged = {r.customer_id: r for r in duplicate_customers.merge_duplicate_customers(spark.createDataFrame(rows, S.CUSTOMERS), orders, out).collect()}
    assert sorted(merged) == [1, 4, 5, 6]
    assert (merged[1].customer_name, merged[1].phone, merged[1].email, merged[1].merged_accounts, merged[1].order_count) == ("Bo", "2", "a@x.y ", 3, 2)
    moved = spark.read.parquet(f"{out}/retail_orders")
    assert sorted((r.order_id, r.customer_id) for r in moved.collect()) == [(1, 1), (2, 1), (3, None), (4, 77), (5, 6)]
    again = duplicate_customers.merge_duplicate_customers(spark.read.parquet(f"{out}/customers").select(*S.CUSTOMERS.fieldNames()), moved, new_folder())
    assert again.where("merged_accounts > 1").count() == 0


def test_forecast_beats_repeating_the_last_month_and_never_looks_ahead(spark):
    t = load_tables(spark, data_dir("sf0.01"), ["products", "retail_orders", "order_items"])
    as_of = dt.date(2024, 7, 1)
    found = {r.product_id: r for r in product_demand_forecast(t.products, t.retail_orders, t.order_items, as_of).collect()}
    before = product_demand_forecast(t.products, t.retail_orders, t.order_items, as_of - dt.timedelta(days=30))
    naive = sum(abs(r.actual_units - found[r.product_id].actual_units) for r in before.collect())
    assert sum(abs(r.backtest_units - r.actual_units) for r in found.values()) <= naive
    assert all(r.backtest_units >= 0 and r.forecast_units >= 0 for r in found.values())
    earlier = t.retail_orders.where(F.col("order_date") < as_of - dt.timedelta(days=30))
    cut = product_demand_forecast(t.products, earlier, t.order_items, as_of).collect()
    assert {r.product_id: r.backtest_units for r in cut} == {i: r.backtest_units for i, r in found.items()}


def test_stock_cover(spark):
    # Stock, expected units, last expected and last sold units.
    cases = [(10, 30.0, 30.0, 30), (20, 30.0, 20.0, 25), (100, 30.0, 30.0, 0), (5, 0.0, 0.0, 0), (-4, 0.0, 0.0, 0),
             (None, 30.0, 30.0, 30), (0, 3.0, 3.0, 3), (2_000_000_000, 0.001, 0.0, 0)]
    products = spark.createDataFrame([(*product(i)[:7], case[0], NOW) for i, case in enumerate(cases)], S.PRODUCTS)
    forecast = spark.createDataFrame([(i, *case[1:]) for i, case in enumerate(cases)],
                                     "product_id int, forecast_units double, backtest_units double, actual_units long")
    found = [(r.days_of_cover, r.runs_out_on, r.action, r.order_units) for r in
             stock.stock_cover(products, forecast, DAY).orderBy("product_id").collect()]
    assert found[:7] == [
        (10, dt.date(2024, 6, 11), "Order now", 34), (20, dt.date(2024, 6, 21), "Order soon", 29),
        (100, dt.date(2024, 9, 9), "Enough", 0), (None, None, "No demand", 0), (None, None, "Order now", 4),
        (None, None, "Count stock", None), (0, DAY, "Order now", 5)]
    assert found[7][1:] == (None, "Enough", 0)


def test_stock_cover_lists_every_product(spark):
    report = jobs.stock_cover_report(spark, data_dir("sf0.001"))
    assert report.count() == load_tables(spark, data_dir("sf0.001"), ["products"]).products.count()


def test_differences_count_copies_and_name_columns(spark):
    before = spark.createDataFrame([line(1, 1, 1), line(2, 1, 1), line(2, 1, 1), line(3, 1, 1), line(4, None, 1)], S.ORDER_ITEMS)
    after = spark.createDataFrame([line(1, 2, 1, 5), line(2, 1, 1), line(4, None, 1), line(5, 1, 1)], S.ORDER_ITEMS)
    found = sorted(tuple(r)[1:] for r in changes.table_differences(before, after, "order_items").collect())
    assert found == [(1, "changed", 1, 1, "order_id,quantity"), (2, "changed", 2, 1, ""), (3, "removed", 1, 0, None), (5, "added", 0, 1, None)]
    assert changes.table_differences(before, before, "order_items").count() == 0


def test_audit_adds_up(spark):
    source, out = data_dir("sf0.001"), new_folder()
    report = jobs.audit_nightly_changes(spark, source, out_dir=out)
    gained = {r.table_name: r.n for r in report.groupBy("table_name").agg(F.sum(F.col("copies_after") - F.col("copies_before")).alias("n")).collect()}
    before = load_tables(spark, source, ["customers", "retail_orders", "order_items"])
    assert gained["customers"] == spark.read.parquet(f"{out}/standardize/customers").count() - before.customers.count()
    assert gained["retail_orders"] == spark.read.parquet(f"{out}/standardize/retail_orders").count() - before.retail_orders.count()
    assert gained["order_items"] == spark.read.parquet(f"{out}/cleanup/order_items").count() - before.order_items.count()


def test_stale_price_report_has_status_and_summary(spark):
    out = new_folder()
    stale = jobs.stale_pricing_detection(spark, data_dir("sf0.001"), out_dir=out)
    summary = spark.read.parquet(f"{out}/by_category")
    assert summary.columns == jobs.stale_pricing_by_category(spark, data_dir("sf0.001")).columns
    assert spark.read.parquet(f"{out}/status").count() == 1 and stale.count() > 0


def test_price_changes_sum_their_days_without_copying_them(spark):
    """Sales on the first and last day of each period count, those a day outside do not."""
    change = dt.date(2024, 5, 1)
    shifts = {-31: 1, -30: 2, -1: 4, 0: 8, 29: 16, 30: 32}
    orders = spark.createDataFrame([order(i, 1, day=change + dt.timedelta(shift)) for i, shift in enumerate(shifts)], S.ORDERS)
    items = spark.createDataFrame([line(i, i, 5, n) for i, n in enumerate(shifts.values())] * 2, S.ORDER_ITEMS)
    history = spark.createDataFrame([(i, p, D("1"), D("2"), day, None) for i, p, day in [
        (1, 5, change), (2, 5, change), (3, 5, change + dt.timedelta(1)), (4, 6, change), (5, 7, change), (6, 5, None)]], S.PRICING_HISTORY)
    products = spark.createDataFrame([product(5), product(6)], S.PRODUCTS)
    impact = price_moves.price_change_impact(history, products, items, orders, dt.date(2024, 7, 1))
    got = {r.price_id: (r.units_before, r.units_after, r.revenue_before, r.revenue_after) for r in impact.collect()}
    assert got == {1: (6, 24, 2, 2), 2: (6, 24, 2, 2), 3: (12, 48, 2, 2), 4: (0, 0, 0, 0)}
    assert "explode" not in impact._jdf.queryExecution().optimizedPlan().toString()
