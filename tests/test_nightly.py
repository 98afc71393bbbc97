"""The nightly run writes every report, each from the tables the steps before it wrote."""

from __future__ import annotations

import os

from orderloom import jobs
from orderloom.plans import reports
from tests.conftest import rows_of, same_rows

CUSTOMER_REPORTS = {"customer_revenue_summary", "top_customers", "top_share_summary", "top_share_customers",
                    "revenue_by_segment", "revenue_by_tier", "purchase_frequency", "churn_risk", "monthly_trend",
                    "discount_effectiveness", "executive_summary"}
PRODUCT_REPORTS = {"top_products", "category_performance", "slow_movers"}


def test_nightly_run_writes_all_reports(spark):
    written = jobs.nightly_maintenance_run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    assert {r.output for r in written if r.step_no == 6} == CUSTOMER_REPORTS
    assert {r.output for r in written if r.step_no == 7} == PRODUCT_REPORTS
    tables = {(r.step_no, r.output): spark.read.parquet(r.path) for r in written}
    assert all(tables[r.step_no, r.output].count() == r.rows for r in written)
    # The reports describe the repaired and standardized orders, not the input.
    assert same_rows(rows_of(tables[6, "monthly_trend"]), rows_of(reports.monthly_trend(tables[2, "retail_orders"])))
