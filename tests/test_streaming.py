"""Streams read in several batches give the batch answers, and a restart adds nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from orderloom import jobs
from orderloom import schema as S
from orderloom.sources import read_table
from orderloom.streaming import jobs as stream_jobs
from orderloom.streaming import sessions
from tests.conftest import data_dir, rows_of, same_rows


@pytest.fixture(scope="module")
def feed(spark):
    """The small tables with orders, lines and sign-ups split into several files, so the
    streams see several batches; some re-sent lines and forms land in later files, and the
    orders arrive out of id order."""
    source = data_dir("sf0.001")
    folder = tempfile.mkdtemp(prefix="orderloom-feed-")
    for name in ["customers", "products", "pricing_history", "data_quality_log"]:
        read_table(spark, source, name).write.parquet(os.path.join(folder, name))
    items = read_table(spark, source, "order_items")
    items.orderBy("order_item_id").repartition(4).write.parquet(os.path.join(folder, "order_items"))
    orders = read_table(spark, source, "retail_orders")
    orders.orderBy(-orders.order_id).coalesce(1).write.mode("append").parquet(os.path.join(folder, "staging"))
    orders.repartition(5, "order_date").write.parquet(os.path.join(folder, "retail_orders"))
    read_table(spark, source, "customer_intake").repartition(3).write.parquet(os.path.join(folder, "customer_intake"))
    return source, folder


def test_ingest_keeps_each_line_once_and_resumes(spark, feed):
    source, folder = feed
    out = tempfile.mkdtemp(prefix="orderloom-stream-")
    first = rows_of(stream_jobs.stream_ingest_order_items(spark, folder, out, max_files_per_trigger=1))
    expected = rows_of(read_table(spark, source, "order_items").distinct())
    assert same_rows(first, expected)
    again = rows_of(stream_jobs.stream_ingest_order_items(spark, folder, out, max_files_per_trigger=1))
    assert same_rows(again, expected)


def test_monthly_trend_stream_equals_batch(spark, feed):
    source, folder = feed
    out = tempfile.mkdtemp(prefix="orderloom-stream-")
    expected = rows_of(jobs.monthly_trend(spark, source))
    for _ in range(2):
        got = rows_of(stream_jobs.stream_monthly_trend(spark, folder, out, max_files_per_trigger=1))
        assert same_rows(got, expected)
    tables = spark.read.parquet(os.path.join(out, "monthly_trend")).groupBy("batch_id").count().collect()
    assert len(tables) > 1


def test_order_dedupe_stream_equals_batch(spark, feed):
    source, folder = feed
    out = tempfile.mkdtemp(prefix="orderloom-stream-")
    got = rows_of(stream_jobs.stream_order_dedupe(spark, folder, out, max_files_per_trigger=1))
    assert same_rows(got, rows_of(jobs.dedupe_orders(spark, source)))
    assert same_rows(rows_of(stream_jobs.stream_order_dedupe(spark, folder, out)), got)


def test_product_sales_stream(spark, feed):
    source, folder = feed
    got = {r.product_id: (r.line_count, r.units_sold, r.total_revenue)
           for r in stream_jobs.stream_product_sales(spark, folder, max_files_per_trigger=1).collect()}
    lines = read_table(spark, source, "order_items").distinct().where("product_id IS NOT NULL")
    expected = {r.product_id: (r.n, r.u, r.v) for r in
                lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("u"),
                                                F.sum("line_total").alias("v")).collect()}
    assert got == expected


def test_customer_intake_stream(spark, feed):
    source, folder = feed
    out = tempfile.mkdtemp(prefix="orderloom-stream-")
    got = stream_jobs.stream_customer_intake(spark, folder, out, max_files_per_trigger=1)
    batch = jobs.append_customer_intake(spark, source)
    assert same_rows(rows_of(got.drop("customer_id")), rows_of(batch.drop("customer_id")))
    ids = [r.customer_id for r in got.collect()]
    top = read_table(spark, source, "customers").agg({"customer_id": "max"}).first()[0]
    assert len(set(ids)) == len(ids) and min(ids) > top
    assert stream_jobs.stream_customer_intake(spark, folder, out).count() == len(ids)


def test_quality_counts_stream(spark, feed):
    source, folder = feed
    got = {r.check_name: (r.records_checked, r.issues_found)
           for r in stream_jobs.stream_quality_counts(spark, folder, max_files_per_trigger=1).collect()}
    for name in ["dq_date_sequence", "dq_excessive_discount", "dq_zero_value_order"]:
        row = getattr(jobs, name)(spark, source).first()
        assert got[row.check_name] == (row.records_checked, row.issues_found)


def test_sessions_from_events_in_any_order(spark):
    source = data_dir("sf0.001")
    expected = rows_of(sessions.stream_event_sessions(spark, source))
    events = spark.read.parquet(os.path.join(source, "events.parquet"))
    for order in (F.col("ts").desc(), F.xxhash64("event_id")):
        folder, out = (tempfile.mkdtemp(prefix="orderloom-events-") for _ in range(2))
        events.unionByName(events.limit(50)).repartitionByRange(5, order).write.parquet(os.path.join(folder, "events"))
        for _ in range(2):
            got = rows_of(sessions.stream_event_sessions(spark, folder, out, max_files_per_trigger=1))
            assert same_rows(got, expected)


def test_pending_orders_leave_the_report_when_a_line_arrives(spark):
    source = data_dir("sf0.001")
    folder, out = (tempfile.mkdtemp(prefix="orderloom-pending-") for _ in range(2))
    orders, items = (read_table(spark, source, name) for name in ("retail_orders", "order_items"))
    orders.repartition(3).write.parquet(os.path.join(folder, "retail_orders"))
    items.where("order_item_id % 2 = 0").write.parquet(os.path.join(folder, "order_items"))
    early = {r.order_id for r in stream_jobs.stream_pending_without_lines(spark, folder, out).collect()}
    items.where("order_item_id % 2 = 1").write.mode("append").parquet(os.path.join(folder, "order_items"))
    late = rows_of(stream_jobs.stream_pending_without_lines(spark, folder, out, max_files_per_trigger=1))
    assert same_rows(late, rows_of(stream_jobs.stream_pending_without_lines(spark, source)))
    assert len(late) < len(early) and {row[0] for row in late} <= early


@pytest.fixture(scope="module")
def parquet_folders(spark):
    """Made-up tables, each stored as a folder ``<name>.parquet`` of several files. Line 1 came twice."""
    folder, day, late = tempfile.mkdtemp(prefix="orderloom-folders-"), dt.date(2024, 5, 1), dt.date(2024, 4, 1)
    line = (1, 1, 5, 2, D("5.00"), D("0.00"), D("10.00"))
    tables = {
        "customers": [(9, "Ann Ode", None, None, "Retail", day, None, None, "Gold")],
        "customer_intake": [(dt.datetime(2024, 6, 1), name, None, None, "Retail", day, None, None, "web") for name in ("Bo Lind", "Cy Moor")],
        "retail_orders": [(1, 9, day, late, None, "Delivered", D("10.00"), D("0.00")), (2, 9, day, late, None, "Delivered", D("10.00"), D("0.00")),
                          (3, 9, day, None, None, "Pending", D("4.00"), D("0.00"))],
        "order_items": [line, line, (2, 2, 5, 1, D("5.00"), D("0.00"), D("5.00"))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.SCHEMAS[name]).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,columns,expected", [
    (stream_jobs.stream_customer_intake, ["customer_name"], [("Bo Lind",), ("Cy Moor",)]),
    (stream_jobs.stream_ingest_order_items, ["order_item_id", "quantity"], [(1, 2), (2, 1)]),
    (stream_jobs.stream_monthly_trend, ["month", "total_orders", "unique_customers"], [("2024-05", 2, 1)]),
    (stream_jobs.stream_order_dedupe, ["order_id"], [(1,), (3,)]),
    (stream_jobs.stream_pending_without_lines, ["order_id"], [(3,)]),
    (stream_jobs.stream_product_sales, ["product_id", "line_count", "units_sold"], [(5, 2, 3)]),
    (stream_jobs.stream_quality_counts, ["check_name", "records_checked", "issues_found"],
     [("Excessive Discounts", 3, 0), ("Invalid Date Sequence", 3, 2), ("Zero Value Orders", 3, 0)]),
])
def test_streams_read_tables_stored_as_parquet_folders(spark, parquet_folders, job, columns, expected):
    assert sorted(tuple(r) for r in job(spark, parquet_folders).select(*columns).collect()) == expected


@pytest.fixture(scope="module")
def parquet_folders(spark):
    """Made-up tables, each stored as a folder ``<name>.parquet`` of several files. Line 1 came twice."""
    folder, day, late = tempfile.mkdtemp(prefix="orderloom-folders-"), dt.date(2024, 5, 1), dt.date(2024, 4, 1)
    line = (1, 1, 5, 2, D("5.00"), D("0.00"), D("10.00"))
    tables = {
        "customers": [(9, "Ann Ode", None, None, "Retail", day, None, None, "Gold")],
        "customer_intake": [(dt.datetime(2024, 6, 1), name, None, None, "Retail", day, None, None, "web") for name in ("Bo Lind", "Cy Moor")],
        "retail_orders": [(1, 9, day, late, None, "Delivered", D("10.00"), D("0.00")), (2, 9, day, late, None, "Delivered", D("10.00"), D("0.00")),
                          (3, 9, day, None, None, "Pending", D("4.00"), D("0.00"))],
        "order_items": [line, line, (2, 2, 5, 1, D("5.00"), D("0.00"), D("5.00"))]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, S.SCHEMAS[name]).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,columns,expected", [
    (stream_jobs.stream_customer_intake, ["customer_name"], [("Bo Lind",), ("Cy Moor",)]),
    (stream_jobs.stream_ingest_order_items, ["order_item_id", "quantity"], [(1, 2), (2, 1)]),
    (stream_jobs.stream_monthly_trend, ["month", "total_orders", "unique_customers"], [("2024-05", 2, 1)]),
    (stream_jobs.stream_order_dedupe, ["order_id"], [(1,), (3,)]),
    (stream_jobs.stream_pending_without_lines, ["order_id"], [(3,)]),
    (stream_jobs.stream_product_sales, ["product_id", "line_count", "units_sold"], [(5, 2, 3)]),
    (stream_jobs.stream_quality_counts, ["check_name", "records_checked", "issues_found"],
     [("Excessive Discounts", 3, 0), ("Invalid Date Sequence", 3, 2), ("Zero Value Orders", 3, 0)]),
])
def test_streams_read_tables_stored_as_parquet_folders(spark, parquet_folders, job, columns, expected):
    assert sorted(tuple(r) for r in job(spark, parquet_folders).select(*columns).collect()) == expected
