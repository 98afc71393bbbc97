"""Shuffles whose tasks stay small however large the input is.

Collapsing copies in a map task takes a hash table with an entry for nearly every row when the keys are
nearly unique, and adaptive execution then joins partitions of short rows until one task holds millions
of keys. Here copies collapse within each batch of rows instead, which needs no more memory than the batch
and still leaves only one row per batch of a key that very many rows share, and the number of partitions
follows the size of the input.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.sources.fs import input_bytes

BYTES_PER_TASK = 16 << 20  # of the files read; about a million order lines


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` shuffled by ``keys``, over more tasks the more its files hold."""
    spark = df.sparkSession
    wanted = -(-sum(input_bytes(spark, path) for path in df.inputFiles()) // BYTES_PER_TASK)
    if wanted <= 1:
        return df.repartition(*keys)
    return df.repartition(max(wanted, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)


def collapsed(df: DataFrame) -> DataFrame:
    """``df`` with rows that are equal in every column once per batch."""
    def once(batches):
        for batch in batches:
            rows = pa.Table.from_batches([batch]).group_by(batch.schema.names, use_threads=False).aggregate([])
            yield from rows.select(batch.schema.names).combine_chunks().to_batches()
    return df.mapInArrow(once, df.schema)


def key_counts(df: DataFrame, column: str) -> DataFrame:
    """``(value, copies)``: each non-NULL value of ``column`` with the number of rows that hold it."""
    def counts(batches):
        for batch in batches:
            rows = pa.table([batch.column(0)], ["value"]).group_by("value", use_threads=False).aggregate([([], "count_all")])
            yield from rows.select(["value", "count_all"]).rename_columns(["value", "copies"]).combine_chunks().to_batches()
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value"))
    counted = values.mapInArrow(counts, f"value {values.schema['value'].dataType.simpleString()}, copies bigint")
    return spread(counted, "value").groupBy("value").agg(F.sum("copies").alias("copies"))
