"""Results of a small invented shop, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from orderloom import schema as S
from orderloom.plans import discounts, pricing, reports

AS_OF = dt.date(2024, 7, 1)
# Made-up customers (id, tier), orders (customer, day, amount) and price changes (product, day).
CUSTOMERS = [(1, "Gold"), (2, "Bronze"), (3, "Silver"), (4, "Bronze")]
ORDERS = [(1, "2024-05-02", "400.00"), (1, "2024-05-20", "1200.00"), (2, "2024-05-31", "100.00"), (3, "2024-06-11", "300.00")]
PRICED = [(1, "2024-06-01"), (2, "2023-12-01")]


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame([(i, f"Buyer {i}", None, None, "Retail", None, None, None, t) for i, t in CUSTOMERS], S.CUSTOMERS)
    orders = spark.createDataFrame(
        [(n, c, dt.date.fromisoformat(day), None, "Standard", "Delivered", D(amount), D(0)) for n, (c, day, amount) in enumerate(ORDERS, 1)], S.ORDERS)
    products = spark.createDataFrame(
        [(i, f"Lamp {i}", "Furniture", None, D(10), D(5), None, 1, dt.datetime(2024, 1, 1)) for i in (1, 2)], S.PRODUCTS)
    history = spark.createDataFrame(
        [(n, p, D(9), D(10), dt.date.fromisoformat(day), "admin") for n, (p, day) in enumerate(PRICED, 1)], S.PRICING_HISTORY)
    return customers, orders, products, history


def test_customer_summary(shop):
    rows = {r.customer_id: (r.total_orders, r.total_revenue, r.days_since_last_order)
            for r in reports.customer_revenue_summary(shop[0], shop[1], AS_OF).collect()}
    assert rows == {1: (2, D("1600.00"), 42), 2: (1, D("100.00"), 31), 3: (1, D("300.00"), 20), 4: (0, None, None)}


def test_top_share(shop):
    row = reports.top_share_summary(reports.customer_revenue_summary(shop[0], shop[1], AS_OF)).first()
    assert (row.top_customer_count, row.top_customers_revenue, row.revenue_percentage) == (1, D("1600.00"), D("80.00"))


def test_monthly_trend(shop):
    assert [(r.month, r.total_revenue) for r in reports.monthly_trend(shop[1]).collect()] \
        == [("2024-05", D("1700.00")), ("2024-06", D("300.00"))]


def test_lifetime_value(shop):
    values = {r.order_id: r.customer_lifetime_value for r in discounts.customer_lifetime_value(shop[1]).collect()}
    assert values == {1: D("1200.00"), 2: D("400.00"), 3: D(0), 4: D(0)}


def test_stale_prices(shop):
    assert {r.product_id: r.days_since_update for r in pricing.stale_pricing(shop[2], shop[3], AS_OF).collect()} == {2: 213}
