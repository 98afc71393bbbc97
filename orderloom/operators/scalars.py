"""Attaching global totals to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be a global aggregate (an ``agg`` without grouping), so it has exactly
    one row. It is evaluated once as a scalar subquery and read by every task as a constant:
    nothing is joined, shuffled or multiplied.
    """
    packed = one_row.select(F.struct(*one_row.columns).alias("_row")).scalar()
    return (df.withColumn("_row", packed)
            .select(*[F.col(c) for c in df.columns], *[F.col("_row").getField(c).alias(c) for c in one_row.columns]))
