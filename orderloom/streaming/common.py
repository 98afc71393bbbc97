"""Stream sources and restart-safe sinks.

Every stream runs with a checkpoint, so a stopped job resumes where it left off. Running
results are kept as per-batch increments in folders named by the micro-batch id: a batch
that is replayed after a failure rewrites its own folder with the same content, and the
current result is the sum of the increments, computed when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderloom import schema as S
from orderloom.sources import table_path
from orderloom.sources.fs import is_file, write_state

BATCH_COLUMN = "batch_id"


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None,
                 schema: T.StructType | str | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream with ``schema``, or else its declared one.

    A table stored as one file ``name.parquet`` is picked from the folder by a file-name filter; a
    table stored as a folder, ``name.parquet`` or ``name``, streams every file that lands in it.
    """
    reader = spark.readStream.schema(schema or S.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(spark, folder, name)
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)


def write_increment(df: DataFrame, root: str, batch_id: int) -> None:
    """Write the increment of one micro-batch; a replay of the batch replaces its own folder."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def ensure_increments(spark: SparkSession, root: str, schema: T.StructType) -> None:
    """Create ``root`` with an empty increment so reading it works before the first batch."""
    path = f"{root.rstrip('/')}/{BATCH_COLUMN}=-1"
    if write_state(spark, path) != "complete":
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def read_increments(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(root)


def run_until_caught_up(stream: DataFrame, checkpoint: str, process_batch=None, sink_path: str | None = None,
                        output_mode: str = "append", name: str | None = None) -> None:
    """Process everything available now, then stop; the checkpoint keeps the progress."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if process_batch is not None:
        writer = writer.foreachBatch(process_batch)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
