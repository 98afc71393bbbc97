"""User sessions kept current while events arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderloom.session import new_output_dir
from orderloom.streaming.common import BATCH_COLUMN, ensure_increments, read_increments, run_until_caught_up, stream_table

GAP_MINUTES = 30

_EVENT = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("ts", T.TimestampNTZType()),
    T.StructField("event_id", T.LongType()), T.StructField("bought", T.BooleanType())])
_SESSION = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("session_start", T.TimestampNTZType()),
    T.StructField("session_end", T.TimestampNTZType()), T.StructField("event_count", T.LongType()),
    T.StructField("purchase_count", T.LongType())])


def event_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The columns sessions need, for every event with a user and a time."""
    schema = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
    events = stream_table(spark, folder, "events", max_files_per_trigger, schema)
    return events.where("user_id IS NOT NULL AND ts IS NOT NULL").select(
        "user_id", "ts", "event_id", F.coalesce(F.col("event_type") == "purchase", F.lit(False)).alias("bought"))


def _joined(spans: DataFrame, gap: str) -> DataFrame:
    """``spans`` (user, start, end, ``changed``) with those at most ``gap`` apart made one."""
    order = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce((F.col("session_start") > reached + F.expr(gap)).cast("int"), F.lit(1))
    numbered = spans.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.max("changed").alias("changed"))


def _current(sessions: DataFrame) -> DataFrame:
    """Each user's sessions as the last batch with events of that user left them."""
    latest = sessions.groupBy("user_id").agg(F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return sessions.join(latest, ["user_id", BATCH_COLUMN], "left_semi")


def stream_event_sessions(spark: SparkSession, folder: str, out_dir: str | None = None, gap_minutes: int = GAP_MINUTES,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions per user: events at most ``gap_minutes`` apart, with their distinct events and purchases.

    Each batch adds its events to a table partitioned by day and looks at the users it has events of. Their
    known sessions and the new events are joined as time spans. Only sessions that got an event are counted
    again, from the events of the days they cover, so work follows what arrives and not what is stored. An event
    counts however late it comes, and a late one can connect two sessions. Each batch writes folders of its own,
    which a repeated batch replaces; running with the same ``out_dir`` again resumes.
    """
    out = out_dir or new_output_dir(spark, "stream_event_sessions")
    ensure_increments(spark, f"{out}/sessions", _SESSION)
    gap = f"INTERVAL {int(gap_minutes)} MINUTES"

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = f"{out}/events/{BATCH_COLUMN}={batch_id}"
        if batch.isEmpty():
            return
        batch.distinct().withColumn("day", F.to_date("ts")).write.mode("overwrite").partitionBy("day").parquet(events)
        new = session.read.schema(_EVENT).parquet(events).select("user_id", F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), F.lit(True).alias("changed"))
        before = _current(read_increments(session, f"{out}/sessions").where(F.col(BATCH_COLUMN) < batch_id)) \
            .join(new.select("user_id").distinct(), "user_id", "left_semi")
        spans = before.select("user_id", "session_start", "session_end", F.lit(False).alias("changed")).unionByName(new)
        merged = _joined(spans, gap).drop("_session")
        path = f"{out}/spans/{BATCH_COLUMN}={batch_id}"
        merged.write.mode("overwrite").parquet(path)
        merged = session.read.parquet(path)
        changed = merged.where("changed").drop("changed")
        days = changed.agg(F.to_date(F.min("session_start")), F.to_date(F.max("session_end"))).first()
        stored = session.read.parquet(f"{out}/events").where(F.col("day").between(*days) & (F.col(BATCH_COLUMN) <= batch_id))
        inside = (F.col("ts") >= F.col("session_start")) & (F.col("ts") <= F.col("session_end"))
        counted = changed.join(stored, "user_id").where(inside).groupBy("user_id", "session_start", "session_end").agg(
            F.count_distinct("event_id").alias("event_count"),
            F.count_distinct(F.when(F.col("bought"), F.col("event_id"))).alias("purchase_count"))
        same = before.join(merged.where("NOT changed"), ["user_id", "session_start"], "left_semi").select(*_SESSION.fieldNames())
        same.unionByName(counted).write.mode("overwrite").parquet(f"{out}/sessions/{BATCH_COLUMN}={batch_id}")

    run_until_caught_up(event_stream(spark, folder, max_files_per_trigger), f"{out}/_checkpoint", process)
    return _current(read_increments(spark, f"{out}/sessions")).select(*_SESSION.fieldNames())


# Check SQL (DuckDB).

STREAM_EVENT_SESSIONS_SQL = """
WITH e AS (SELECT *, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE AS opens
           FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END) OVER (PARTITION BY user_id ORDER BY ts) AS s FROM e)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS event_count,
       count(DISTINCT event_id) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM n GROUP BY user_id, s"""
