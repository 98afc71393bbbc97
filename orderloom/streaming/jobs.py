"""Streaming jobs over the order feed, the order table and the sign-up forms.

Each job takes ``(spark, folder)`` plus an optional ``out_dir`` that holds its checkpoints
and outputs; running it again with the same ``out_dir`` resumes rather than repeats. The
returned DataFrame is the job's current result, read from what the stream has written.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom import schema as S
from orderloom.functions import ci_equals, div_half_up, is_delivered, month_of
from orderloom.operators import global_rank, with_row
from orderloom.plans.cleanup import DUPLICATE_KEY
from orderloom.plans.loading import _conformed_columns
from orderloom.plans.quality import RULES_BY_NAME
from orderloom.schema import MONEY_SUM
from orderloom.session import new_output_dir
from orderloom.sources import read_table
from orderloom.streaming.common import (
    BATCH_COLUMN, ensure_increments, read_increments, run_until_caught_up, stream_table, write_increment,
)


def _out(spark, out_dir, job):
    return out_dir or new_output_dir(spark, job)


# Order-line feed ------------------------------------------------------------------------

def stream_ingest_order_items(spark: SparkSession, folder: str, out_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest the order-line feed into a line table, each re-sent line once.

    The seen line ids live in the stream's state store; the file sink records committed
    batches, so a restart neither loses nor repeats a line.
    """
    out = _out(spark, out_dir, "stream_ingest_order_items")
    lines = stream_table(spark, folder, "order_items", max_files_per_trigger)
    run_until_caught_up(lines.dropDuplicates(["order_item_id"]), f"{out}/_checkpoint",
                        sink_path=f"{out}/order_items")
    return spark.read.schema(S.ORDER_ITEMS).parquet(f"{out}/order_items")


_PRODUCT_DELTA = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("line_count", T.LongType()),
    T.StructField("units_sold", T.LongType()), T.StructField("total_revenue", MONEY_SUM)])


def stream_product_sales(spark: SparkSession, folder: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Running line count, units and revenue per product over the deduplicated feed."""
    out = _out(spark, out_dir, "stream_product_sales")
    root = f"{out}/increments"
    ensure_increments(spark, root, _PRODUCT_DELTA)

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = (batch.where(F.col("product_id").isNotNull()).groupBy("product_id")
                 .agg(F.count(F.lit(1)).alias("line_count"),
                      F.sum("quantity").cast("bigint").alias("units_sold"),
                      F.sum("line_total").cast(MONEY_SUM).alias("total_revenue")))
        write_increment(delta, root, batch_id)

    lines = stream_table(spark, folder, "order_items", max_files_per_trigger).dropDuplicates(["order_item_id"])
    run_until_caught_up(lines, f"{out}/_checkpoint", process)
    return (read_increments(spark, root).groupBy("product_id")
            .agg(F.sum("line_count").cast("bigint").alias("line_count"),
                 F.sum("units_sold").cast("bigint").alias("units_sold"),
                 F.sum("total_revenue").cast(MONEY_SUM).alias("total_revenue")))


# Orders ---------------------------------------------------------------------------------

_QUALITY_DELTA = T.StructType([
    T.StructField("records", T.LongType()), T.StructField("date_sequence", T.LongType()),
    T.StructField("excessive_discount", T.LongType()), T.StructField("zero_value", T.LongType())])


def stream_quality_counts(spark: SparkSession, folder: str, out_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Row-level order rules (date sequence, excessive discount, zero value) counted as orders arrive."""
    out = _out(spark, out_dir, "stream_quality_counts")
    root = f"{out}/increments"
    ensure_increments(spark, root, _QUALITY_DELTA)
    active = ~F.lower("order_status").isin("cancelled", "refunded")

    def process(batch: DataFrame, batch_id: int) -> None:
        delta = batch.agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.coalesce(F.col("ship_date") < F.col("order_date"), F.lit(False))).alias("date_sequence"),
            F.count_if(F.coalesce(F.col("discount_percent") > 30, F.lit(False))).alias("excessive_discount"),
            F.count_if(F.coalesce((F.col("total_amount") <= 0) & active, F.lit(False))).alias("zero_value"))
        write_increment(delta, root, batch_id)

    run_until_caught_up(stream_table(spark, folder, "retail_orders", max_files_per_trigger),
                        f"{out}/_checkpoint", process)
    totals = read_increments(spark, root).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                                                for c in _QUALITY_DELTA.fieldNames()])
    rows = [(RULES_BY_NAME["dq_date_sequence"].check_name, "date_sequence"),
            (RULES_BY_NAME["dq_excessive_discount"].check_name, "excessive_discount"),
            (RULES_BY_NAME["dq_zero_value_order"].check_name, "zero_value")]
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col("records").alias("records_checked"),
                 F.col(col).alias("issues_found")) for name, col in rows])))


_MONTH_DELTA = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("revenue", MONEY_SUM), T.StructField("priced", T.LongType()),
    T.StructField("new_customers", T.LongType())])
_MONTH_CUSTOMER = T.StructType([T.StructField("month", T.StringType()), T.StructField("customer_id", T.LongType())])
_MONTH_TREND = T.StructType([
    T.StructField("month", T.StringType()), T.StructField("total_orders", T.LongType()),
    T.StructField("unique_customers", T.LongType()), T.StructField("total_revenue", MONEY_SUM),
    T.StructField("avg_order_value", T.DecimalType(14, 2))])


def _trend_from(increments: DataFrame) -> DataFrame:
    per_month = increments.groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("orders", "revenue", "priced", "new_customers")])
    return per_month.select(
        "month", F.col("orders").alias("total_orders"), F.col("new_customers").alias("unique_customers"),
        F.col("revenue").cast(MONEY_SUM).alias("total_revenue"),
        div_half_up("revenue", "priced", 2, 2, 0, T.DecimalType(14, 2)).alias("avg_order_value"))


def stream_monthly_trend(spark: SparkSession, folder: str, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered orders per month kept current as orders arrive, late-dated ones included.

    Each batch adds its totals per month and the customers not yet seen in a month, and then writes
    the whole table anew to ``monthly_trend/batch_id=<n>``. Readers take the highest batch, so they always see
    a complete table; orders that were read once are not read again.
    """
    out = _out(spark, out_dir, "stream_monthly_trend")
    totals, seen, trend = f"{out}/totals", f"{out}/customers", f"{out}/monthly_trend"
    for root, schema in ((totals, _MONTH_DELTA), (seen, _MONTH_CUSTOMER), (trend, _MONTH_TREND)):
        ensure_increments(spark, root, schema)

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        known = read_increments(session, seen).where(F.col(BATCH_COLUMN) < batch_id)
        pairs = batch.where(F.col("customer_id").isNotNull()).select("month", "customer_id").distinct()
        is_new = [pairs["month"].eqNullSafe(known["month"]), pairs["customer_id"] == known["customer_id"]]
        write_increment(pairs.join(known, is_new, "left_anti"), seen, batch_id)
        new = read_increments(session, seen).where(F.col(BATCH_COLUMN) == batch_id)
        none = F.lit(0).cast("bigint")
        delta = batch.groupBy("month").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("revenue"),
            F.count("total_amount").alias("priced"), none.alias("new_customers")).unionByName(
            new.groupBy("month").agg(none.alias("orders"), F.lit(None).cast(MONEY_SUM).alias("revenue"),
                                     none.alias("priced"), F.count(F.lit(1)).alias("new_customers")))
        write_increment(delta, totals, batch_id)
        write_increment(_trend_from(read_increments(session, totals).where(F.col(BATCH_COLUMN) <= batch_id)), trend, batch_id)

    orders = stream_table(spark, folder, "retail_orders", max_files_per_trigger).where(is_delivered("order_status"))
    run_until_caught_up(orders.select(month_of("order_date").alias("month"), "customer_id", "total_amount"),
                        f"{out}/_checkpoint", process)
    written = read_increments(spark, trend)
    last = written.agg(F.max(BATCH_COLUMN)).first()[0]
    last = -1 if last is None else last
    return written.where(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN).orderBy(F.col("month").asc_nulls_first())


_WAITING = T.StructType([f for f in S.ORDERS.fields if f.name in ("order_id", "customer_id", "order_date", "total_amount")])


def stream_pending_without_lines(spark: SparkSession, folder: str, out_dir: str | None = None,
                                 as_of: dt.date = dt.date(2024, 7, 1), wait_days: int = 7,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pending orders at least ``wait_days`` old of which no line has arrived, from two streams.

    One query keeps the orders that would be reported, the other the order ids of all lines, each
    in a folder per batch that a repeated batch replaces. Lines may come before their order or long after
    it: the report is what remains of the orders without the lines, so an order leaves it when its line comes.
    """
    out = _out(spark, out_dir, "stream_pending_without_lines")
    orders_root, lines_root = f"{out}/waiting_orders", f"{out}/orders_with_lines"
    ensure_increments(spark, orders_root, _WAITING)
    ensure_increments(spark, lines_root, T.StructType([T.StructField("order_id", T.LongType())]))
    orders = stream_table(spark, folder, "retail_orders", max_files_per_trigger)
    waiting = orders.where(ci_equals("order_status", "Pending") & (F.col("order_date") <= F.date_sub(F.lit(as_of), wait_days)))
    run_until_caught_up(waiting.select(*_WAITING.fieldNames()), f"{out}/_checkpoint_orders",
                        lambda batch, batch_id: write_increment(batch, orders_root, batch_id))
    lines = stream_table(spark, folder, "order_items", max_files_per_trigger).where("order_id IS NOT NULL").select("order_id")
    run_until_caught_up(lines, f"{out}/_checkpoint_lines",
                        lambda batch, batch_id: write_increment(batch.distinct(), lines_root, batch_id))
    return (read_increments(spark, orders_root).drop(BATCH_COLUMN).dropDuplicates(["order_id"])
            .join(read_increments(spark, lines_root), "order_id", "left_anti").select(*_WAITING.fieldNames()))


def stream_order_dedupe(spark: SparkSession, folder: str, out_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Re-entered orders removed from an order stream, whichever copy arrives first.

    A stateful aggregation keeps, per (customer, date, amount), the order with the lowest
    id seen so far; rows with a NULL among the three are their own group. Each batch writes
    the groups it changed, and the current result keeps the lowest id per group.
    """
    out = _out(spark, out_dir, "stream_order_dedupe")
    root = f"{out}/increments"
    complete = F.col("customer_id").isNotNull() & F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
    row = F.struct(*[F.col(c) for c in S.ORDERS.fieldNames()])
    group_schema = T.StructType([T.StructField("_group", T.StringType()),
                                 T.StructField("_first", S.ORDERS)])
    ensure_increments(spark, root, group_schema)
    orders = stream_table(spark, folder, "retail_orders", max_files_per_trigger)
    group = F.when(complete, F.to_json(F.struct(*DUPLICATE_KEY))).otherwise(
        F.concat(F.lit("order:"), F.col("order_id").cast("string")))
    firsts = orders.groupBy(group.alias("_group")).agg(F.min(row).alias("_first"))

    def process(batch: DataFrame, batch_id: int) -> None:
        write_increment(batch, root, batch_id)

    run_until_caught_up(firsts, f"{out}/_checkpoint", process, output_mode="update")
    return (read_increments(spark, root).groupBy("_group").agg(F.min("_first").alias("_first"))
            .select("_first.*"))


# Sign-up forms --------------------------------------------------------------------------

def stream_customer_intake(spark: SparkSession, folder: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Append sign-ups to the customers table as forms arrive, each distinct form once.

    Forms already seen are dropped by the stream's state store. Each batch records the
    largest id it gave out (one row); the next batch starts after the largest of those marks
    and of the base table, so ids are never reused, and a replayed batch rewrites its own
    folders with the same ids.
    """
    out = _out(spark, out_dir, "stream_customer_intake")
    root, marks = f"{out}/customers_appended", f"{out}/id_marks"
    ensure_increments(spark, root, S.CUSTOMERS)
    ensure_increments(spark, marks, T.StructType([T.StructField("max_id", T.LongType())]))
    customers = read_table(spark, folder, "customers")
    base_max = customers.agg(F.coalesce(F.max("customer_id"), F.lit(0)).alias("m")).first()["m"]
    forms = stream_table(spark, folder, "customer_intake", max_files_per_trigger)
    distinct_forms = forms.dropDuplicates(forms.columns)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.select("received_at", *[c.alias(n) for n, c in _conformed_columns(batch)])
        top = (read_increments(spark, marks).where(F.col(BATCH_COLUMN) < batch_id)
               .agg(F.greatest(F.coalesce(F.max("max_id"), F.lit(base_max)), F.lit(base_max)).alias("_max_id")))
        ranked = global_rank(fresh, [F.col(c).asc_nulls_first() for c in
                                     ["received_at", "email", "customer_name", "phone"]], "_position")
        added = (with_row(ranked, top)
                 .withColumn("customer_id", (F.col("_max_id") + F.col("_position")).cast("bigint"))
                 .select(*S.CUSTOMERS.fieldNames()))
        write_increment(added, root, batch_id)
        written = spark.read.parquet(os.path.join(root, f"{BATCH_COLUMN}={batch_id}"))
        write_increment(with_row(written.agg(F.max("customer_id").alias("_added_max")), top)
                        .select(F.coalesce("_added_max", "_max_id").cast("bigint").alias("max_id")),
                        marks, batch_id)

    run_until_caught_up(distinct_forms, f"{out}/_checkpoint", process)
    return read_increments(spark, root).drop(BATCH_COLUMN)


def customers_table(spark: SparkSession, folder: str, out_dir: str) -> DataFrame:
    """The customers table as it stands: the base rows plus every appended batch."""
    base = read_table(spark, folder, "customers")
    return base.unionByName(read_increments(spark, os.path.join(out_dir, "customers_appended")).drop(BATCH_COLUMN))


# Check SQL (DuckDB): the final result of each stream equals a batch query.

STREAM_INGEST_ORDER_ITEMS_SQL = "SELECT DISTINCT * FROM order_items"

STREAM_PRODUCT_SALES_SQL = """
SELECT product_id, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(line_total) AS DECIMAL(20,2)) AS total_revenue
FROM (SELECT DISTINCT * FROM order_items) WHERE product_id IS NOT NULL GROUP BY product_id"""

STREAM_QUALITY_COUNTS_SQL = """
SELECT * FROM (
  SELECT 'Invalid Date Sequence' AS check_name, count(*) AS records_checked,
         count(*) FILTER (WHERE ship_date < order_date) AS issues_found FROM retail_orders
  UNION ALL SELECT 'Excessive Discounts', count(*), count(*) FILTER (WHERE discount_percent > 30) FROM retail_orders
  UNION ALL SELECT 'Zero Value Orders', count(*), count(*) FILTER (WHERE total_amount <= 0
         AND lower(order_status) NOT IN ('cancelled', 'refunded')) FROM retail_orders)"""

STREAM_PENDING_WITHOUT_LINES_SQL = """
SELECT order_id, customer_id, order_date, total_amount FROM retail_orders o
WHERE lower(order_status) = 'pending' AND order_date <= DATE '2024-07-01' - 7
  AND NOT EXISTS (SELECT 1 FROM order_items i WHERE i.order_id = o.order_id)"""
