"""Path checks through Hadoop's FileSystem, so they work on local disks, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def write_state(spark: SparkSession, path: str) -> str:
    """``absent``, ``partial`` (no ``_SUCCESS`` marker) or ``complete``."""
    if not exists(spark, path):
        return "absent"
    return "complete" if exists(spark, path.rstrip("/") + "/_SUCCESS") else "partial"


def input_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files under ``path``."""
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def is_empty(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is absent or a folder without entries."""
    fs, p = _fs(spark, path)
    return not fs.exists(p) or len(fs.listStatus(p)) == 0


def read_note(spark: SparkSession, path: str) -> str | None:
    """Text of a small file, or ``None`` if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    stream = fs.create(p)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
