"""Every query with check SQL is compared with it, row for row, on two datasets: the
small regular tables and the odd copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from orderloom import jobs
from orderloom.plans import (
    baskets, churn_moves, cleanup, constraints, discounts, duplicate_customers, generate, loading, price_moves, pricing, profiles,
    quality, reports, sales_facts, standardize,
)
from orderloom.streaming import jobs as stream_jobs
from orderloom.streaming import sessions
from tests.conftest import duck, rows_of, same_rows, sql_rows

CASES = [
    (jobs.customer_revenue_summary, reports.CUSTOMER_REVENUE_SUMMARY_SQL),
    (jobs.top_customers, reports.TOP_CUSTOMERS_SQL),
    (jobs.top_share_summary, reports.TOP_SHARE_SUMMARY_SQL),
    (jobs.top_share_customers, reports.TOP_SHARE_CUSTOMERS_SQL),
    (jobs.revenue_by_segment, reports.REVENUE_BY_SEGMENT_SQL),
    (jobs.revenue_by_tier, reports.REVENUE_BY_TIER_SQL),
    (jobs.purchase_frequency, reports.PURCHASE_FREQUENCY_SQL),
    (jobs.churn_risk, reports.CHURN_RISK_SQL),
    (jobs.churn_risk_by_tier, reports.CHURN_RISK_BY_TIER_SQL),
    (jobs.executive_summary, reports.EXECUTIVE_SUMMARY_SQL),
    (jobs.monthly_trend, reports.MONTHLY_TREND_SQL),
    (jobs.customer_cohort_retention, reports.CUSTOMER_COHORT_RETENTION_SQL),
    (jobs.discount_effectiveness, reports.DISCOUNT_EFFECTIVENESS_SQL),
    (jobs.monthly_segment_revenue, reports.MONTHLY_SEGMENT_REVENUE_SQL),
    (jobs.discount_impact_by_tier, reports.DISCOUNT_IMPACT_BY_TIER_SQL),
    (jobs.top_products, reports.TOP_PRODUCTS_SQL),
    (jobs.category_performance, reports.CATEGORY_PERFORMANCE_SQL),
    (jobs.slow_movers, reports.SLOW_MOVERS_SQL),
    *[(getattr(jobs, name), quality.RULE_SQL[name]) for name in quality.RULES_BY_NAME],
    (jobs.quality_check_group, quality.QUALITY_CHECK_GROUP_SQL),
    (jobs.quality_scorecard, quality.QUALITY_SCORECARD_SQL),
    (jobs.append_quality_log, quality.APPEND_QUALITY_LOG_SQL),
    (jobs.prune_quality_log, quality.PRUNE_QUALITY_LOG_SQL),
    (jobs.quality_severity_summary, quality.QUALITY_SEVERITY_SUMMARY_SQL),
    (jobs.latest_quality_report, quality.LATEST_QUALITY_REPORT_SQL),
    (jobs.quality_trends, quality.QUALITY_TRENDS_SQL),
    (jobs.quality_rule_history, quality.QUALITY_RULE_HISTORY_SQL),
    (jobs.run_quality_checks, quality.RUN_QUALITY_CHECKS_SQL),
    (jobs.cleaned_customer_revenue, standardize.CLEANED_CUSTOMER_REVENUE_SQL),
    (jobs.dedupe_orders, cleanup.DEDUPE_ORDERS_SQL),
    (jobs.purge_dead_orders, cleanup.PURGE_DEAD_ORDERS_SQL),
    (jobs.drop_orphan_items, cleanup.DROP_ORPHAN_ITEMS_SQL),
    (jobs.flag_incomplete_orders, cleanup.FLAG_INCOMPLETE_ORDERS_SQL),
    (jobs.order_cleanup, cleanup.ORDER_CLEANUP_SQL),
    (jobs.customer_lifetime_value, discounts.CUSTOMER_LIFETIME_VALUE_SQL),
    (jobs.quote_discounts, discounts.QUOTE_DISCOUNTS_SQL),
    (jobs.apply_discounts, discounts.APPLY_DISCOUNTS_SQL),
    (jobs.repeated_discount_rounds, discounts.REPEATED_DISCOUNT_ROUNDS_SQL),
    (jobs.stale_pricing_detection, pricing.STALE_PRICING_DETECTION_SQL),
    (jobs.stale_pricing_by_category, pricing.STALE_PRICING_BY_CATEGORY_SQL),
    (jobs.stale_pricing_status, pricing.STALE_PRICING_STATUS_SQL),
    (jobs.stale_price_sales_exposure, pricing.STALE_PRICE_SALES_EXPOSURE_SQL),
    (jobs.supplier_price_drift, price_moves.SUPPLIER_PRICE_DRIFT_SQL),
    (jobs.price_change_impact, price_moves.PRICE_CHANGE_IMPACT_SQL),
    (jobs.standardize_names, standardize.STANDARDIZE_NAMES_SQL),
    (jobs.standardize_emails, standardize.STANDARDIZE_EMAILS_SQL),
    (jobs.standardize_phones, standardize.STANDARDIZE_PHONES_SQL),
    (jobs.standardize_states, standardize.STANDARDIZE_STATES_SQL),
    (jobs.capitalize_product_names, standardize.CAPITALIZE_PRODUCT_NAMES_SQL),
    (jobs.standardize_categories, standardize.STANDARDIZE_CATEGORIES_SQL),
    (jobs.round_prices, standardize.ROUND_PRICES_SQL),
    (jobs.reconcile_order_totals, standardize.RECONCILE_ORDER_TOTALS_SQL),
    (jobs.trim_text_fields, standardize.TRIM_TEXT_FIELDS_SQL),
    (jobs.standardize_data, standardize.STANDARDIZE_DATA_SQL),
    (jobs.standardize_to_fixpoint, standardize.STANDARDIZE_TO_FIXPOINT_SQL),
    (jobs.conform_customer_intake, loading.CONFORM_CUSTOMER_INTAKE_SQL),
    (jobs.append_customer_intake, loading.APPEND_CUSTOMER_INTAKE_SQL),
    (jobs.load_summary, loading.LOAD_SUMMARY_SQL),
    (jobs.validate_constraints, constraints.VALIDATE_CONSTRAINTS_SQL),
    (jobs.load_retail_tables, constraints.LOAD_RETAIL_TABLES_SQL),
    (jobs.enforce_constraints, constraints.ENFORCE_CONSTRAINTS_SQL),
    (jobs.merge_duplicate_customers, duplicate_customers.MERGE_DUPLICATE_CUSTOMERS_SQL),
    (jobs.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (jobs.build_sales_facts, sales_facts.BUILD_SALES_FACTS_SQL),
    (jobs.revenue_subtotals, sales_facts.REVENUE_SUBTOTALS_SQL),
    (jobs.churn_risk_migration, churn_moves.CHURN_RISK_MIGRATION_SQL),
    (sessions.stream_event_sessions, sessions.STREAM_EVENT_SESSIONS_SQL),
    (stream_jobs.stream_pending_without_lines, stream_jobs.STREAM_PENDING_WITHOUT_LINES_SQL),
    (jobs.generate_order_items, generate.GENERATE_ORDER_ITEMS_SQL),
    (jobs.customer_360, profiles.CUSTOMER_360_SQL),
    (jobs.product_health, profiles.PRODUCT_HEALTH_SQL),
    (stream_jobs.stream_ingest_order_items, stream_jobs.STREAM_INGEST_ORDER_ITEMS_SQL),
    (stream_jobs.stream_customer_intake, loading.APPEND_CUSTOMER_INTAKE_SQL),
    (stream_jobs.stream_monthly_trend, reports.MONTHLY_TREND_SQL),
    (stream_jobs.stream_order_dedupe, cleanup.DEDUPE_ORDERS_SQL),
    (stream_jobs.stream_product_sales, stream_jobs.STREAM_PRODUCT_SALES_SQL),
    (stream_jobs.stream_quality_counts, stream_jobs.STREAM_QUALITY_COUNTS_SQL),
]


def _datasets():
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, name) for name in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, name))]


@pytest.fixture(scope="module", params=_datasets(), ids=os.path.basename)
def dataset(request):
    return request.param, duck(request.param)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, dataset, job, sql):
    folder, con = dataset
    ours = rows_of(job(spark, folder))
    expected = sql_rows(con, sql)
    assert len(ours) == len(expected)
    assert same_rows(ours, expected)


def test_schemas_match_check_sql(spark, dataset):
    folder, con = dataset
    for job, sql in [(jobs.top_share_summary, reports.TOP_SHARE_SUMMARY_SQL),
                     (jobs.customer_revenue_summary, reports.CUSTOMER_REVENUE_SUMMARY_SQL),
                     (jobs.quality_scorecard, quality.QUALITY_SCORECARD_SQL)]:
        ours = [name for name, _ in job(spark, folder).dtypes]
        theirs = [d[0] for d in con.execute(f"DESCRIBE {sql}").fetchall()]
        assert ours == theirs
