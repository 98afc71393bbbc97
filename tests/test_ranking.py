"""The distributed rank equals a single global row_number, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderloom.operators import global_rank


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_global_rank_matches_row_number(spark, partitions):
    rnd = random.Random(partitions)
    # A third of the rows share one value, so the range partitioner must split the tie.
    rows = [(i, 500 if i % 3 == 0 else rnd.randint(0, 1000)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, v long").repartition(5)
    order = [F.col("v").desc(), F.col("id").asc()]
    ours = {r.id: r.rank for r in global_rank(df, order, "rank", partitions).collect()}
    expected = {r.id: r.rn for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("rn")).collect()}
    assert ours == expected


def test_global_rank_of_empty_input(spark):
    df = spark.createDataFrame([], "id long, v long")
    assert global_rank(df, [F.col("v").asc(), F.col("id").asc()]).count() == 0
