"""Physical plan checks: pruning and pushdown reach the scan, no Python in the hot path,
and no whole-table window in one partition."""

from __future__ import annotations

from orderloom import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_trend_prunes_columns_and_pushes_filters(spark):
    plan = jobs.monthly_trend(spark, data_dir())._jdf.queryExecution().sparkPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,order_date:date,order_status:string,total_amount:decimal(10,2)>" in plan
    assert "PushedFilters: [IsNotNull(order_status)]" in plan


def test_reports_run_without_python(spark):
    for job in [jobs.top_share_summary, jobs.quality_scorecard, jobs.apply_discounts, jobs.category_performance,
                jobs.reconcile_order_totals, jobs.validate_constraints]:
        plan = _plan(job(spark, data_dir()))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_dedupe_limits_each_key_before_the_shuffle(spark):
    plan = _plan(jobs.dedupe_orders(spark, data_dir()))
    assert "WindowGroupLimit" in plan


def test_customer_rank_is_not_a_single_partition_window(spark):
    lines = _plan(jobs.top_share_customers(spark, data_dir())).splitlines()
    single = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    # Single-partition steps only gather one-row partial totals or the per-partition row
    # counts (one row per partition), never customer rows.
    assert all("_n#" in lines[i + 1] or "HashAggregate(keys=[]" in lines[i + 1] for i in single)


def test_no_cross_joins(spark):
    for job in [jobs.top_share_summary, jobs.executive_summary, jobs.revenue_by_segment, jobs.quality_scorecard,
                jobs.order_cleanup, jobs.apply_discounts, jobs.generate_order_items, jobs.category_performance]:
        plan = _plan(job(spark, data_dir()))
        assert "CartesianProduct" not in plan
        assert "Cross" not in plan


def test_model_scoring_runs_without_python(spark):
    plan = _plan(jobs.churn_propensity_model(spark, data_dir()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "ScalaUDF" not in plan
