"""What a run changed: rows added, removed or changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.schema import key_column


def table_differences(before: DataFrame, after: DataFrame, table: str) -> DataFrame:
    """One row per key of ``table`` whose rows differ between ``before`` and ``after``.

    ``change`` is ``added``, ``removed`` or ``changed``: a value or the number of copies differs, where NULL
    equals NULL. ``changed_columns`` names the columns that differ. Rows with the same key are equal in
    each version. Both versions meet in one shuffle by key.
    """
    key = key_column(table)
    names = [c for c in before.columns if c != key]
    old, new = (df.select(F.col(key).cast("bigint").alias("row_id"), F.struct(*names).alias("_values"), F.lit(is_new).alias("_new"))
                for df, is_new in ((before, False), (after, True)))
    both = old.unionByName(new).groupBy("row_id").agg(
        F.count_if(~F.col("_new")).alias("copies_before"), F.count_if("_new").alias("copies_after"),
        F.max(F.when(~F.col("_new"), F.col("_values"))).alias("_before"), F.max(F.when(F.col("_new"), F.col("_values"))).alias("_after"))
    columns = F.concat_ws(",", *[F.when(~F.col(f"_before.{c}").eqNullSafe(F.col(f"_after.{c}")), F.lit(c)) for c in names])
    change = F.when(F.col("copies_before") == 0, "added").when(F.col("copies_after") == 0, "removed").otherwise("changed")
    return (both.withColumns({"change": change, "_columns": columns})
            .where((F.col("change") != "changed") | (F.col("_columns") != "") | (F.col("copies_before") != F.col("copies_after")))
            .select(F.lit(table).alias("table_name"), "row_id", "change", "copies_before", "copies_after",
                    F.when(F.col("change") == "changed", F.col("_columns")).alias("changed_columns")))
