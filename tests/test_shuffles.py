"""Large tables are shuffled and computed no more often than a result needs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderloom import schema as S
from orderloom.operators import product_order_pairs, spread
from orderloom.plans import changes, models, reports, sales_facts
from orderloom.sources import Tables

DAY = dt.date(2024, 3, 1)


@pytest.fixture
def tables(spark, tmp_path):
    """Small order tables on disk; lines 1 and 2 come twice, and line 3 has no order."""
    lines = [(i, None if i == 3 else 1 + i % 4, 1 + i % 3, 2, D("1"), None, D("2")) for i in (1, 1, 2, 2, 3, 4, 5, 6)]
    rows = {
        "customers": ([(c, "A B", None, None, "Retail", DAY, None, None, "Gold") for c in (1, 2)], S.CUSTOMERS),
        "products": ([(p, f"P{p}", "Cables", None, D("3"), D("1"), None, 1, dt.datetime(2024, 1, 1)) for p in (1, 2, 3)], S.PRODUCTS),
        "retail_orders": ([(o, 1 + o % 2, DAY, None, None, "Delivered", D("4"), D("0")) for o in (1, 2, 3, 4)], S.ORDERS),
        "order_items": (lines, S.ORDER_ITEMS),
        "pricing_history": ([(1, 1, D("2"), D("5"), DAY, None)], S.PRICING_HISTORY)}
    for name, (values, schema) in rows.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}")
    return Tables(**{name: spark.read.parquet(f"{tmp_path}/{name}") for name in rows})


@pytest.fixture
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_product_totals_shuffle_lines_once(tables, capsys):
    assert plan(product_order_pairs(tables.order_items), capsys).count("Exchange") == 1
    stats = {r.product_id: (r.times_ordered, r.units_sold) for r in reports.product_line_stats(tables.order_items).collect()}
    assert stats == {1: (1, 4), 2: (2, 4), 3: (2, 4)}


def test_product_totals_use_more_tasks_for_larger_tables(tables, monkeypatch):
    monkeypatch.setattr(spread, "BYTES_PER_TASK", 100)
    assert product_order_pairs(tables.order_items).rdd.getNumPartitions() > 8


def test_churn_model_learns_from_saved_rows(tables, monkeypatch):
    class Seen(Exception):
        pass

    class Pipeline:
        def fit(self, rows):
            raise Seen(rows.inputFiles())

    monkeypatch.setattr(models, "_churn_pipeline", Pipeline)
    with pytest.raises(Seen) as seen:
        models.churn_propensity_model(tables.customers, tables.retail_orders, tables.order_items, dt.date(2024, 7, 1))
    assert seen.value.args[0] and all("churn_training" in path for path in seen.value.args[0])


def test_product_reports_can_share_saved_totals(tables):
    pairs = product_order_pairs(tables.order_items)
    for report in (reports.top_products, reports.category_performance, reports.slow_movers):
        assert report(tables.products, None, pairs=pairs).collect() == report(tables.products, tables.order_items).collect()


def test_versions_of_a_table_meet_in_one_shuffle(tables, no_broadcast, capsys):
    assert plan(changes.table_differences(tables.order_items, tables.order_items, "order_items"), capsys).count("Exchange") == 1


def test_sales_table_shuffles_lines_twice(tables, no_broadcast, capsys):
    sales = sales_facts.build_sales_facts(tables)
    capsys.readouterr()
    sales.explain("formatted")
    steps = capsys.readouterr().out.split("\n\n")
    assert sum("Exchange" in step.split("\n")[0] and "quantity#" in step for step in steps) == 2
    assert {r.order_item_id: (r.customer_id, r.category, r.list_price) for r in sales.collect()} == {
        1: (1, "Cables", D("3")), 2: (2, "Cables", D("3")), 3: (None, "Cables", None),
        4: (2, "Cables", D("3")), 5: (1, "Cables", D("3")), 6: (2, "Cables", D("5"))}


def test_price_of_a_day_before_between_and_after_changes(spark, tables):
    days = [DAY - dt.timedelta(1), DAY, DAY + dt.timedelta(1), DAY + dt.timedelta(9), None]
    orders = spark.createDataFrame([(o, None, day, None, None, None, None, None) for o, day in enumerate(days)], S.ORDERS)
    lines = spark.createDataFrame([(10 * p + o, o, p, 1, None, None, None) for p in (1, 8, 9) for o in range(5)], S.ORDER_ITEMS)
    changes_made = [(1, 1, D("1"), D("2"), DAY, None), (2, 1, D("2"), D("4"), DAY, None), (3, 1, D("4"), None, DAY + dt.timedelta(9), None),
                    (4, 8, D("6"), D("7"), DAY, None)]  # product 8 is in the price history only, product 9 nowhere
    history = spark.createDataFrame(changes_made, S.PRICING_HISTORY)
    sales = sales_facts.build_sales_facts(tables.with_(retail_orders=orders, order_items=lines, pricing_history=history))
    prices = {r.order_item_id: r.list_price for r in sales.collect()}
    assert [prices.pop(10 + o) for o in range(5)] == [D("1"), D("4"), D("4"), None, None]
    assert [prices.pop(80 + o) for o in range(5)] == [D("6"), D("7"), D("7"), D("7"), None]
    assert len(prices) == 5 and set(prices.values()) == {None}
