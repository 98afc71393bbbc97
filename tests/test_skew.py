"""Results stay whole and exact when one key or one group of copies holds a third of the rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal as D

from pyspark.sql import functions as F

from orderloom import schema as S
from orderloom.plans import cleanup, reports, standardize

AS_OF = dt.date(2024, 7, 1)


def test_mass_copies_of_one_line_count_once(spark):
    # 3,000 lines, of which 1,000 are copies of line 1 (one order, one product).
    rows = [(1, 10, 7, 2, None, None, D("5.00"))] * 1000
    rows += [(i, 10 + i % 50, 7 if i % 3 == 0 else i % 40, 1, None, None, D("1.00")) for i in range(2, 2002)]
    items = spark.createDataFrame(rows, S.ORDER_ITEMS).repartition(6)
    orders = spark.createDataFrame([(o, 1, AS_OF, None, None, "Delivered", D("0.00"), D("0")) for o in range(10, 60)],
                                   S.ORDERS)
    totals = {r.order_id: r.total_amount for r in standardize.without_flags(
        standardize.reconcile_orders(orders, items)).collect()}
    expected = {}
    for i, o, p, q, _, _, t in [rows[0]] + rows[1000:]:
        expected[o] = expected.get(o, D("0")) + t
    assert totals == {o: expected.get(o, D("0.00")) for o in range(10, 60)}
    products = spark.createDataFrame([(p, f"P{p}", "Cables", None, D("1"), D("1"), None, 1, dt.datetime(2024, 1, 1))
                                      for p in range(0, 40)], S.PRODUCTS)
    stats = {r.product_id: (r.times_ordered, r.units_sold)
             for r in reports.product_sales(products, items).collect()}
    distinct = {}
    for i, o, p, q, _, _, _ in [rows[0]] + rows[1000:]:
        orders_seen, units = distinct.get(p, (set(), 0))
        orders_seen.add(o)
        distinct[p] = (orders_seen, units + q)
    assert stats[7] == (len(distinct[7][0]), distinct[7][1])


def test_dedupe_with_a_hot_group_of_copies(spark):
    # A third of the orders are re-entries of order 1.
    copies = [(i, 1, AS_OF, None, None, "Delivered", D("10.00"), D("0")) for i in range(1, 1001)]
    others = [(i, i, AS_OF, None, None, "Delivered", D("10.00"), D("0")) for i in range(1001, 3001)]
    orders = spark.createDataFrame(copies + others, S.ORDERS).repartition(8)
    kept = cleanup.dedupe_orders(orders)
    assert kept.count() == 2001
    assert kept.where(F.col("customer_id") == 1).first().order_id == 1


def test_walk_in_customer_holding_a_third_of_orders(spark):
    customers = spark.createDataFrame([(c, f"C{c}", None, None, "Retail", None, None, None, "Gold")
                                       for c in range(1, 101)], S.CUSTOMERS)
    rows = [(i, 1 if i % 3 == 0 else 2 + i % 99, AS_OF - dt.timedelta(days=i % 30), None, None, "Delivered",
             D("1.00"), D("0")) for i in range(3000)]
    orders = spark.createDataFrame(rows, S.ORDERS).repartition(8)
    summary = {r.customer_id: r.total_orders for r in reports.customer_revenue_summary(customers, orders, AS_OF)
               .collect()}
    assert summary[1] == 1000 and sum(summary.values()) == 3000
    paying = sum(1 for n in summary.values() if n > 0)
    share = reports.top_share_summary(reports.customer_revenue_summary(customers, orders, AS_OF)).first()
    assert share.top_customer_count == math.ceil(0.15 * paying)
    assert share.total_company_revenue == D("3000.00")
    assert share.top_customers_revenue > D("1000.00")
