"""Row order of the ordered reports (the row comparison ignores order)."""

from __future__ import annotations

from orderloom import jobs
from tests.conftest import data_dir


def _is_sorted(values, key):
    keys = [key(v) for v in values]
    return keys == sorted(keys)


def test_top_customers_order(spark):
    rows = jobs.top_customers(spark, data_dir()).collect()
    assert _is_sorted(rows, lambda r: (r.total_revenue is None, -(r.total_revenue or 0), r.customer_id))


def test_churn_risk_order_and_labels(spark):
    rows = jobs.churn_risk(spark, data_dir()).collect()
    assert _is_sorted(rows, lambda r: (-r.days_since_last_order, -r.total_revenue, r.customer_id))
    for r in rows:
        expected = "High Risk" if r.days_since_last_order > 90 else (
            "Medium Risk" if r.days_since_last_order > 60 else "Low Risk")
        assert r.churn_risk == expected


def test_top_share_customers_ranks_are_consecutive(spark):
    rows = jobs.top_share_customers(spark, data_dir()).collect()
    assert [r.revenue_rank for r in rows] == list(range(1, len(rows) + 1))
    assert _is_sorted(rows, lambda r: (-r.total_revenue, r.customer_id))


def test_revenue_by_tier_order(spark):
    rows = jobs.revenue_by_tier(spark, data_dir()).collect()
    rank = {"platinum": 1, "gold": 2, "silver": 3, "bronze": 4}
    assert _is_sorted(rows, lambda r: rank.get((r.loyalty_tier or "").lower(), 0))


def test_slow_movers_order(spark):
    rows = jobs.slow_movers(spark, data_dir()).collect()
    assert _is_sorted(rows, lambda r: (r.times_ordered, r.stock_quantity is None,
                                       -(r.stock_quantity or 0), r.product_id))


def test_executive_summary_lines(spark):
    rows = jobs.executive_summary(spark, data_dir()).collect()
    assert [r.line_no for r in rows] == list(range(1, 9))
    assert rows[4].value.startswith("$") and rows[7].value.endswith("%")


def test_cohort_retention_starts_at_full_cohort(spark):
    rows = jobs.customer_cohort_retention(spark, data_dir()).collect()
    first = [r for r in rows if r.months_since_first == 0]
    assert first and all(r.active_customers == r.cohort_customers and r.retention_pct == 100 for r in first)
    assert all(r.months_since_first >= 0 and r.active_customers <= r.cohort_customers for r in rows)
    assert _is_sorted(rows, lambda r: (r.cohort_month, r.months_since_first))


def test_rule_history_changes_follow_previous_runs(spark):
    rows = jobs.quality_rule_history(spark, data_dir()).collect()
    assert _is_sorted(rows, lambda r: (r.check_name, r.checked_at))
    previous = {}
    for r in rows:
        assert r.previous_issues == previous.get(r.check_name)
        if r.previous_issues is not None:
            assert r.change == r.issues_found - r.previous_issues
        previous[r.check_name] = r.issues_found
