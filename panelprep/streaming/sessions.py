"""User sessions kept current while events arrive as a stream, in any order and however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.plans.activity import QUIET_MINUTES, session_slots, sessions_from_slots
from panelprep.sources import tables
from panelprep.sources.feeds import EVENTS, read_table_stream, table_path
from panelprep.streaming.feeds import StreamPaths, run_until_caught_up


def _slots(paths: StreamPaths) -> tables.KeyedTable:
    return tables.KeyedTable(paths.target, ["user_id", "slot"], [F.col("_batch").desc()])


def sessions_handler(paths: StreamPaths):
    """foreachBatch function: store the batch's events, then count anew the half hours they fall into.

    An event that was delivered before has the same key again and changes
    nothing.  Only stored events from the batch's span of time are read.
    """
    events = tables.KeyedTable(paths.side("events"), ["user_id", "ts", "event_id"], [F.col("event_id")], sort_by="ts")
    slots = _slots(paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("user_id is not null and ts is not null").select("user_id", "ts", "event_id").distinct()
        events.add(fresh, batch_id)
        first, last = fresh.agg(F.min("ts"), F.max("ts")).first()
        if first is None:
            return
        quiet = F.make_interval(mins=F.lit(QUIET_MINUTES))
        near = F.col("ts").between(F.lit(first).cast("timestamp_ntz") - quiet, F.lit(last).cast("timestamp_ntz") + quiet)
        touched = session_slots(fresh).select("user_id", "slot")
        counted = session_slots(events.current(batch.sparkSession).where(near)).join(touched, ["user_id", "slot"], "left_semi")
        slots.add(counted.withColumn("_batch", F.lit(batch_id)), batch_id)

    return handle


def stream_sessions(spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the events that are available and return all sessions as they stand then.

    A late event changes the half hour it falls into.  Sessions are put together from
    these when they are read, so it can extend a session, join two or form its own.
    """
    run_until_caught_up(read_table_stream(spark, source, EVENTS, max_files_per_trigger), sessions_handler(paths), paths.checkpoint)
    stored = _slots(paths).current(spark)
    if stored is None:
        return spark.createDataFrame([], "user_id long, session_start timestamp_ntz, session_end timestamp_ntz, events long")
    return sessions_from_slots(stored)


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions that end after 30 quiet minutes, from the event log read as a stream."""
    source = table_path(tables_dir, EVENTS)
    return stream_sessions(spark, source, StreamPaths(spark, "user_sessions", source))
