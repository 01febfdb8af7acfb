"""User sessions kept up to date as events arrive, however late.

Each micro-batch lands its events and changes only the sessions near them. It
writes the new sessions, and a mark for each start that is none any more, under
``<out>/{events,sessions}/batch_id=N/attempt=T``. For every user and start, the
latest batch tells what holds. A replayed batch writes a new attempt and looks
only at earlier batches, so stops and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.sessions import find_sessions, join_sessions, session_events
from tessera.session import persist_cut, work_path
from tessera.sources.tables import read_table
from tessera.streaming.attempts import attempt_part, latest_attempts
from tessera.streaming.loads import table_stream_path


def _current(rows: DataFrame) -> DataFrame:
    """The sessions that hold after all batches in ``rows``."""
    last = F.max_by(F.struct("ended_at", "events"), "batch_id").alias("last")
    return rows.groupBy("user_id", "started_at").agg(last).select("user_id", "started_at", "last.*").where("ended_at is not null")


def _days(sessions: DataFrame) -> DataFrame:
    days = F.sequence(F.to_date("started_at"), F.to_date("ended_at"))
    return sessions.withColumn("day", F.explode(days))


def update_sessions(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    """Bring the sessions under ``out`` up to date with the events of one micro-batch."""
    part = attempt_part(batch_id)
    arriving = session_events(batch).withColumn("day", F.to_date("ts"))
    arriving.write.partitionBy("day").parquet(f"{out}/events/{part}")
    # With a schema, batches without any session event can be read too.
    arrived = spark.read.schema(arriving.schema).parquet(f"{out}/events/{part}")
    new = find_sessions(arrived).select("user_id", "started_at", "ended_at", F.lit(True).alias("new"))
    if batch_id:
        stored = latest_attempts(spark.read.parquet(f"{out}/sessions")).where(F.col("batch_id") < batch_id)
        old = _current(stored).join(arrived.select("user_id").distinct(), "user_id", "left_semi")
        new = new.union(old.select("user_id", "started_at", "ended_at", F.lit(False)))
    joined = persist_cut(join_sessions(new), "sessions")
    touched = joined.groupBy("user_id", "session").agg(F.max("ended_at").alias("ended_at"), F.max("new").alias("new")).where("new")
    changed = touched.select("user_id", F.col("session").alias("started_at"), "ended_at")
    # Events may have come before, so they are counted again, but only those of the changed sessions.
    schema = T.StructType(arriving.schema.fields + [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.LongType())])
    events = spark.read.schema(schema).parquet(f"{out}/events").where(F.col("batch_id") <= batch_id)
    counts = (
        latest_attempts(events)
        .join(_days(changed), ["user_id", "day"])
        .where("ts between started_at and ended_at")
        .groupBy("user_id", "started_at", "ended_at")
        .agg(F.count_distinct("event_id").alias("events"))
    )
    # Starts of earlier sessions that now lie within another one.
    gone = joined.where("not new and started_at != session").select(
        "user_id", "started_at", F.lit(None).cast(joined.schema["ended_at"].dataType).alias("ended_at"), F.lit(None).cast("long").alias("events")
    )
    counts.union(gone).write.parquet(f"{out}/sessions/{part}")


def stream_user_sessions(
    spark: SparkSession, folder: str, out: str | None = None, events_path: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read all events available as a stream; return the sessions: (user_id, started_at, ended_at, events).

    Rerunning with the same ``out`` resumes from the stream's checkpoint.
    """
    out = out or work_path(spark, "stream_user_sessions")
    options = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": str(max_files_per_trigger)}
    schema = read_table(spark, folder, "events").schema
    stream = spark.readStream.schema(schema).options(**options).parquet(events_path or table_stream_path(folder, "events"))
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: update_sessions(spark, out, batch, batch_id))
        .option("checkpointLocation", f"{out}/_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _current(latest_attempts(spark.read.parquet(f"{out}/sessions")))
