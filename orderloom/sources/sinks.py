"""Writing tables. Jobs always write into a folder of their own and never over their input.

A job names its settings and inputs when it takes an output folder, and a folder taken with
others is refused. A job restarted with the same ones reuses every table an earlier attempt finished
(Spark marks a finished write with ``_SUCCESS``) and rewrites only a table that attempt left
unfinished, so a restart never writes a row twice.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from orderloom.session import new_output_dir
from orderloom.sources.fs import input_bytes, is_empty, read_note, write_note, write_state


def run_folder(spark: SparkSession, out_dir: str | None, job: str, folder: str, **settings) -> str:
    """The folder a run writes into: ``out_dir``, or a new one under the shared root.

    A note beside the folder holds the job, its settings and the size of its input. Taking the
    folder again for the same run resumes it; for any other run it is an error.
    """
    path = (out_dir or new_output_dir(spark, job)).rstrip("/")
    run = json.dumps({"job": job, "folder": folder, "input_bytes": input_bytes(spark, folder), **settings},
                     default=str, sort_keys=True)
    known = read_note(spark, f"{path}.run.json")
    if known is None and is_empty(spark, path):
        write_note(spark, f"{path}.run.json", run)
    elif known != run:
        raise ValueError(f"{path} holds the results of another run ({known}); this one is {run}")
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return a DataFrame reading the written copy back.

    Reading back cuts the lineage: later steps start from the files rather than re-running
    the plan that produced them.
    """
    spark = df.sparkSession
    state = write_state(spark, path)
    if state != "complete":
        writer = df.write.mode("overwrite" if state == "partial" else "errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return spark.read.parquet(path)


def write_observed(df: DataFrame, path: str, metrics, drop: list[str] | None = None,
                   partition_by: list[str] | None = None, name: str = "metrics"):
    """Write ``df`` while computing ``metrics`` (aggregate columns) in the same pass.

    Returns ``(written, values)``: the written table read back (without the ``drop``
    columns) and a dict of the metric values. The metrics are collected from the write
    itself, so the data is read once; when an earlier attempt already finished the table,
    they are computed by a separate aggregate instead.
    """
    from pyspark.sql import Observation

    spark = df.sparkSession
    if write_state(spark, path) == "complete":
        return spark.read.parquet(path), df.agg(*metrics).first().asDict()
    observation = Observation(name)
    observed = df.observe(observation, *metrics)
    if drop:
        observed = observed.drop(*drop)
    written = write_parquet(observed, path, partition_by=partition_by)
    return written, dict(observation.get)
