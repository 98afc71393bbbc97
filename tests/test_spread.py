"""Shuffles that grow in tasks, not in rows per task, as the input grows."""

from __future__ import annotations

from decimal import Decimal as D

from orderloom import schema as S
from orderloom.operators import spread
from orderloom.plans import constraints
from orderloom.sources import Tables


def test_tasks_that_count_keys_follow_the_input_size(spark, tmp_path, monkeypatch):
    spark.range(20_000).selectExpr("IF(id % 4 = 0, 7, id) AS id").repartition(3).write.parquet(f"{tmp_path}/keys")
    keys = spark.read.parquet(f"{tmp_path}/keys")
    monkeypatch.setattr(spread, "BYTES_PER_TASK", 4_000)
    counts = spread.key_counts(keys, "id")
    assert counts.rdd.getNumPartitions() > 8  # more than the session's shuffle partitions
    assert counts.count() == 15_000
    assert [(r.value, r.copies) for r in counts.where("copies > 1").collect()] == [(7, 5_001)]


def test_references_are_checked_over_many_tasks(spark, tmp_path, monkeypatch):
    lines = [(i, i % 50 or None, 3, 1, D("1"), None, D("1")) for i in range(1, 3000)] + [(5, 5, 3, 1, D("1"), None, D("1"))]
    spark.createDataFrame(lines, S.ORDER_ITEMS).write.parquet(f"{tmp_path}/lines")
    items = spark.read.parquet(f"{tmp_path}/lines")
    orders = spark.createDataFrame([(o, None, None, None, None, None, None, None) for o in range(2, 60)], S.ORDERS)
    monkeypatch.setattr(spread, "BYTES_PER_TASK", 1_000)
    broken = constraints._broken_keys(items, "order_items", Tables(order_items=items, retail_orders=orders))
    assert broken.rdd.getNumPartitions() > 16
    assert sorted(map(tuple, broken.collect())) == [("foreign_key:order_id", 1), ("primary_key:order_item_id", 5)]
