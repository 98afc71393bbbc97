"""Intermediate tables in the folder the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from orderloom.session import new_output_dir
from orderloom.sources.fs import delete_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than its own tasks,
    and the optimizer sees plain rows: adaptive execution can split a skewed key of a join only
    where both sides come straight from a shuffle.
    """
    return _saved(df, new_output_dir(df.sparkSession, name))


def _saved(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Intermediate tables that go when the block ends::

        with Scratch() as scratch:
            pairs = scratch.saved(pairs, "pairs")
            result = saved(pairs.groupBy("a").count(), "result")
    """

    def __init__(self):
        self._made: list[tuple] = []

    def __enter__(self) -> Scratch:
        return self

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        path = new_output_dir(df.sparkSession, name)
        self._made.append((df.sparkSession, path))
        return _saved(df, path)

    def __exit__(self, *error) -> None:
        for spark, path in self._made:
            delete_folder(spark, path)
