"""Approximate reports against exact answers, and held-out quality of the learned models."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderloom import jobs
from orderloom.sources import read_table
from tests.conftest import data_dir


def test_monthly_unique_customers_within_five_percent(spark):
    folder = data_dir()
    exact = {r.month: r.unique_customers for r in jobs.monthly_trend(spark, folder).collect()}
    approx = {r.month: r.approx_unique_customers
              for r in jobs.approx_monthly_unique_customers(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for month, n in exact.items():
        assert abs(approx[month] - n) <= 0.05 * n


def test_revenue_quantiles_rank_error(spark):
    folder = data_dir()
    crs = jobs.customer_revenue_summary(spark, folder).where("total_revenue IS NOT NULL")
    groups = {}
    for r in crs.select(F.lower("customer_segment").alias("k"), "total_revenue").collect():
        groups.setdefault(r.k, []).append(r.total_revenue)
    for r in jobs.approx_customer_revenue_quantiles(spark, folder).collect():
        values = sorted(groups[r.customer_segment.lower() if r.customer_segment else None])
        assert r.customers == len(values)
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = math.floor(q * n - 0.01 * n), math.ceil(q * n + 0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(lo <= k <= hi for k in ranks)


def test_top_share_estimate_within_one_percent(spark):
    folder = data_dir()
    exact = jobs.top_share_summary(spark, folder).first()
    approx = jobs.approx_top_share_summary(spark, folder).first()
    assert approx.top_customer_count == exact.top_customer_count
    assert approx.total_company_revenue == exact.total_company_revenue
    assert abs(approx.approx_top_revenue - float(exact.top_customers_revenue)) <= 0.01 * float(exact.top_customers_revenue)


def test_product_order_counts_cover_heavy_products(spark):
    folder = data_dir()
    items = read_table(spark, folder, "order_items")
    total = items.where("order_id IS NOT NULL").select("order_id").distinct().count()
    exact = {r.product_id: r.c for r in items.where("product_id IS NOT NULL AND order_id IS NOT NULL")
             .groupBy("product_id").agg(F.countDistinct("order_id").alias("c")).collect()}
    got = {r.product_id: r.approx_orders for r in jobs.approx_product_order_counts(spark, folder).collect()}
    for product, c in exact.items():
        if c >= 0.005 * total:
            assert product in got and abs(got[product] - c) <= 0.01 * c
        if c < 0.004 * total:
            assert product not in got


def test_churn_model_beats_chance_on_held_out_customers(spark):
    from orderloom.plans.models import churn_model_auc

    folder = data_dir()
    customers, orders, items = (read_table(spark, folder, n) for n in ("customers", "retail_orders", "order_items"))
    assert churn_model_auc(customers, orders, items, jobs.REPORT_DATE) > 0.6
    scores = jobs.churn_propensity_model(spark, folder)
    assert scores.where((F.col("churn_score") < 0) | (F.col("churn_score") > 1)).count() == 0


def test_value_clusters_are_ranked_by_spend(spark):
    folder = data_dir()
    clusters = jobs.customer_value_clusters(spark, folder)
    means = {r.value_segment: r.m for r in clusters.groupBy("value_segment").agg(F.avg("monetary").alias("m")).collect()}
    assert sorted(means) == [1, 2, 3, 4]
    assert [means[k] for k in sorted(means)] == sorted(means.values(), reverse=True)
