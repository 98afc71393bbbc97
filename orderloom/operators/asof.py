"""As-of lookup: the version of a value that was in force on a date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def periods(changes: DataFrame, key: str, day: str, value: str, before: str) -> DataFrame:
    """The whole calendar of each key as periods with one ``value`` each: ``key``, ``since``, ``until``, ``value``.

    ``changes`` has at most one row per ``(key, day)``. Its ``value`` is in force from that day until the next
    change, and ``before`` of the first change before it. ``until`` is the day after a period; NULL is an open end.
    """
    order = Window.partitionBy(key).orderBy(day)
    after = F.struct(F.col(day).alias("since"), F.col("_next").alias("until"), F.col(value).alias(value))
    first = F.struct(F.lit(None).cast("date").alias("since"), F.col(day).alias("until"), F.col(before).alias(value))
    return (changes.withColumns({"_next": F.lead(day).over(order), "_place": F.row_number().over(order)})
            .select(key, F.inline(F.when(F.col("_place") == 1, F.array(first, after)).otherwise(F.array(after)))))


def as_of(rows: DataFrame, versions: DataFrame, key: str, day: str) -> DataFrame:
    """``rows`` with the columns of the period in ``versions`` that holds their ``day``; NULL for keys without one.

    The periods of a key must not overlap. A row without a day takes the first period. Rows are shuffled once, by
    ``key``, and compared with the periods of their key only.
    """
    begun = versions["since"].isNull() | (versions["since"] <= rows[day])
    ended = versions["until"] <= rows[day]
    held = (rows[key] == versions[key]) & begun & ~F.coalesce(ended, F.lit(False))
    return rows.join(versions, held, "left").drop(versions[key], versions["since"], versions["until"])
