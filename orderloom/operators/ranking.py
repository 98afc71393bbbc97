"""Exact global ranking without moving all rows into one partition.

``row_number()`` over an unpartitioned window sends every row to a single task. Here
rows are range-partitioned on the sort key (Spark samples the key to pick balanced
boundaries, so even a value shared by a third of the rows is split by the tie-breaker),
sorted inside each partition and numbered locally. A reliable checkpoint fixes which
partition each row landed in. The per-partition counts, one row per partition and so
bounded by the partition count, are gathered once, turned into running offsets and
broadcast back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def _ranked(df: DataFrame, order: list[Column], rank_col: str, num_partitions: int | None,
            sums: dict[str, Column]):
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(num_partitions, *order)
              .sortWithinPartitions(*order)
              .withColumn("_row_tag", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    # One row per partition (at most num_partitions rows): its size and the sums asked for.
    sizes = tagged.groupBy(part.alias("_part")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(expr).alias(name) for name, expr in sums.items()])
    stats = sorted(sizes.collect(), key=lambda r: r["_part"])
    running, offsets = 0, []
    for row in stats:
        offsets.append((row["_part"], running))
        running += row["_n"]
    offsets_df = spark.createDataFrame(offsets, "_part bigint, _offset bigint")
    ranked = (tagged.withColumn("_part", part)
              .join(F.broadcast(offsets_df), "_part")
              .withColumn(rank_col, F.col("_offset") + local + 1)
              .drop("_part", "_offset", "_row_tag"))
    totals = {"rows": running}
    for name in sums:
        values = [r[name] for r in stats if r[name] is not None]
        totals[name] = sum(values[1:], values[0]) if values else None
    sum_types = {name: sizes.schema[name].dataType for name in sums}
    totals_df = spark.createDataFrame(
        [tuple(totals.values())],
        T.StructType([T.StructField("rows", T.LongType())]
                     + [T.StructField(name, dtype) for name, dtype in sum_types.items()]))
    return ranked, totals_df


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the ranks to be
    deterministic. The result is checkpointed, so it can be read several times cheaply.
    """
    return _ranked(df, order, rank_col, num_partitions, {})[0]


def global_rank_with_totals(df: DataFrame, order: list[Column], rank_col: str, sums: dict[str, Column],
                            num_partitions: int | None = None) -> tuple[DataFrame, DataFrame]:
    """:func:`global_rank` plus one row with ``rows`` and the total of each expression in ``sums``.

    The totals come from the per-partition statistics the offsets are built from, so they
    cost no extra pass over the rows.
    """
    return _ranked(df, order, rank_col, num_partitions, sums)
