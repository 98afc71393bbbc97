"""Loading: conformance defaults, id assignment, repeated runs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from orderloom import jobs
from orderloom import schema as S
from orderloom.plans import loading
from orderloom.sources import Tables, conform_table, read_table
from tests.conftest import data_dir


def test_conform_fills_declared_defaults_only_for_absent_columns(spark):
    raw = spark.createDataFrame([(1, "Ada", None), (2, "Bo", "Pending ")], "order_id int, ORDER_STATUS string, x string")
    raw = raw.select("order_id", F.col("ORDER_STATUS").alias("customer_id"), "x").drop("customer_id")
    out = conform_table(raw, "retail_orders").collect()
    assert [r.order_status for r in out] == ["Pending", "Pending"]
    assert [r.discount_percent for r in out] == [0, 0]
    present = spark.createDataFrame([(1, None)], "order_id long, order_status string")
    assert conform_table(present, "retail_orders").first().order_status is None
    assert conform_table(present, "retail_orders").schema == S.ORDERS


def test_append_customer_intake_twice_adds_nothing(spark):
    source = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="orderloom-append-")
    added = jobs.append_customer_intake(spark, source, os.path.join(out, "first"))
    ids = sorted(r.customer_id for r in added.collect())
    top = read_table(spark, source, "customers").agg(F.max("customer_id")).first()[0]
    assert ids == list(range(top + 1, top + 1 + len(ids)))
    customers_after = spark.read.parquet(os.path.join(out, "first", "customers"))
    forms = spark.read.parquet(os.path.join(out, "first", "loaded_forms"))
    intake = read_table(spark, source, "customer_intake")
    assert loading.new_customer_rows(customers_after, intake, forms).count() == 0
    assert added.where(F.col("loyalty_tier") != "Bronze").count() == 0


def test_append_rows_numbers_after_the_maximum(spark):
    target = spark.createDataFrame([(5, 1, None, None, None, None)], S.PRICING_HISTORY)
    new = spark.createDataFrame([(9, 3), (7, 4)], "product_id long, x int")
    table, rows = loading.append_rows(target, new, "pricing_history", [F.col("product_id").asc()])
    assert [(r.price_id, r.product_id) for r in rows.orderBy("price_id").collect()] == [(6, 7), (7, 9)]
    assert table.count() == 3


def test_load_retail_tables_writes_same_rows(spark):
    source = data_dir("sf0.001")
    out = tempfile.mkdtemp(prefix="orderloom-load-")
    report = {r.table_name: (r.row_count, r.violation_rows)
              for r in jobs.load_retail_tables(spark, source, os.path.join(out, "run")).collect()}
    for name, (rows, bad) in report.items():
        written = spark.read.parquet(os.path.join(out, "run", name))
        assert written.count() == rows == read_table(spark, source, name).count()
        assert 0 <= bad <= rows
        assert written.schema == S.SCHEMAS[name]


def test_write_tables_round_trip(spark):
    customers = read_table(spark, data_dir("sf0.001"), "customers")
    out = os.path.join(tempfile.mkdtemp(prefix="orderloom-write-"), "copy")
    back = loading.write_tables(Tables(customers=customers), out)
    assert sorted(back.customers.collect()) == sorted(customers.collect())


def test_restarted_cleanup_reuses_finished_tables(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="orderloom-restart-"), "cleanup")
    first = jobs.order_cleanup(spark, source, out_dir=out).first()
    again = jobs.order_cleanup(spark, source, out_dir=out).first()
    assert first == again
    assert spark.read.parquet(os.path.join(out, "retail_orders")).count() == \
        jobs.order_cleanup_full(spark, source)[0].count()


def test_form_equal_to_an_account_is_a_new_account(spark):
    # An invented account and the same person's second sign-up.
    person = ("Ida Holm", "ida@example.com", "555", "Retail", dt.date(2024, 6, 1), "Oslo", "OS")
    customers = spark.createDataFrame([(7, *person, "Bronze")], S.CUSTOMERS)
    form = [(dt.datetime(2024, 6, 25), *person, "web")]
    intake = spark.createDataFrame(form * 2, "received_at timestamp, customer_name string, email string, phone string, "
                                   "customer_segment string, registration_date date, city string, state string, source_channel string")
    assert [r.customer_id for r in loading.new_customer_rows(customers, intake).collect()] == [8]
    assert loading.new_customer_rows(customers, intake, intake).count() == 0


def test_folder_of_another_run_is_refused(spark):
    source = data_dir("sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="orderloom-claim-"), "summary")
    first = jobs.customer_revenue_summary(spark, source, dt.date(2024, 7, 1), out)
    assert jobs.customer_revenue_summary(spark, source, dt.date(2024, 7, 1), out).count() == first.count()
    with pytest.raises(ValueError, match="another run"):
        jobs.customer_revenue_summary(spark, source, dt.date(2024, 8, 1), out)


def test_quality_log_carries_on(spark):
    source, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="orderloom-log-")
    now = dt.datetime(2024, 7, 2, 12)
    first = jobs.run_quality_checks(spark, source, now, f"{out}/a").first().total_issues_found
    again = jobs.run_quality_checks(spark, source, now + dt.timedelta(hours=1), f"{out}/b", log_dir=f"{out}/a").first()
    assert first > 0 and again.total_issues_found == 2 * first
