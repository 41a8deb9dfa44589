"""User activity in the event log: sessions, paths from signup to purchase, and distinct users of any period."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.operators.groups import previous_within_groups, row_numbers_within_groups, seconds_of
from panelprep.sources import tables
from panelprep.sources.feeds import EVENTS, read_table, table_path

#: Minutes without an event after which a session has ended.
QUIET_MINUTES = 30


# --- sessions -----------------------------------------------------------------

def session_slots(events: DataFrame) -> DataFrame:
    """First and last event and their number per user and half hour of the clock.

    Events of one half hour always belong to the same session, so a user with
    very many events still has at most 48 rows a day from here on.
    """
    slot = F.floor(seconds_of("ts") / (60 * QUIET_MINUTES)).alias("slot")
    return events.groupBy("user_id", slot).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"))


def sessions_from_slots(slots: DataFrame) -> DataFrame:
    """Sessions out of the slots of `session_slots`: those less than half an hour of quiet apart belong together."""
    user = Window.partitionBy("user_id").orderBy("slot")
    quiet = F.col("first_ts") > F.lag("last_ts").over(user) + F.make_interval(mins=F.lit(QUIET_MINUTES))
    numbered = slots.withColumn("new", F.coalesce(quiet, F.lit(True)).cast("int")).withColumn("session", F.sum("new").over(user))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"), F.max("last_ts").alias("session_end"), F.sum("events").alias("events")).drop("session")


# The sessions of all events found at once.
USER_SESSIONS_SQL = """WITH e AS (SELECT DISTINCT event_id, user_id, ts FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
flagged AS (SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTE, true) AS new FROM e WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, sum(CAST(new AS INT)) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM flagged)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events FROM numbered GROUP BY user_id, session"""


# --- from signup to purchase ----------------------------------------------------

def signup_to_purchase_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users who sign up, view and purchase within seven days, with the number of errors they met on the way.

    Nothing but errors may lie between the three events.  Users with very many
    events are cut into parts, so no task gets all of one user's.
    """
    order = ["ts", "event_id", "event_type"]
    events = read_table(spark, tables_dir, EVENTS).select("user_id", *order).dropna().distinct()
    numbered = row_numbers_within_groups(events, ["user_id"], order, seconds_of("ts"), out="place")
    steps = previous_within_groups(numbered.where("event_type != 'error'"), ["user_id"], order, seconds_of("ts"), carry=[*order, "place"])
    steps = steps.where("(prev_event_type, event_type) in (('signup', 'view'), ('view', 'purchase'))")
    # Both sides of the join below start from the few steps found, not from the events.
    steps = tables.write_and_read(
        spark, steps, tables.output_path(spark, "tables", f"path_steps_{tables.source_tag(table_path(tables_dir, EVENTS))}"))
    # A place is unique within a user, so each purchase meets at most the one view before it.
    views = steps.where("event_type = 'view'").select(
        "user_id", F.col("place").alias("prev_place"), F.col("prev_event_id").alias("signup_id"), F.col("prev_ts").alias("signup_at"),
        F.col("prev_place").alias("signup_place"))
    paths = steps.where("event_type = 'purchase'").join(views, ["user_id", "prev_place"])
    return paths.where("ts <= signup_at + interval 168 hours").select(
        "user_id", "signup_id", "signup_at", F.col("prev_ts").alias("view_at"), F.col("ts").alias("purchase_at"),
        (F.col("place") - F.col("signup_place") - 2).alias("errors"))


SIGNUP_TO_PURCHASE_PATHS_SQL = """WITH e AS (
  SELECT DISTINCT event_id, user_id, ts, event_type FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL AND event_id IS NOT NULL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS place FROM e
), steps AS (
  SELECT *, lag(event_type) OVER w AS type_1, lag(event_type, 2) OVER w AS type_2, lag(ts) OVER w AS ts_1, lag(ts, 2) OVER w AS ts_2,
         lag(event_id, 2) OVER w AS id_2, lag(place, 2) OVER w AS place_2
  FROM numbered WHERE event_type <> 'error' WINDOW w AS (PARTITION BY user_id ORDER BY place)
)
SELECT user_id, id_2 AS signup_id, ts_2 AS signup_at, ts_1 AS view_at, ts AS purchase_at, place - place_2 - 2 AS errors
FROM steps WHERE event_type = 'purchase' AND type_1 = 'view' AND type_2 = 'signup' AND ts <= ts_2 + INTERVAL 168 HOUR"""


# --- distinct users of any period --------------------------------------------------

#: Sketches of 2**14 registers are off by less than one percent as a rule; small counts are exact.
SKETCH_BITS = 14


def day_summaries(events: DataFrame) -> DataFrame:
    """One sketch of the distinct users per day with events."""
    known = events.where("user_id is not null and ts is not null")
    return known.groupBy(F.to_date("ts").alias("day")).agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("users"))


def add_day_summaries(events: DataFrame, path: str) -> None:
    """Add the users of some more events to the stored summaries, without reading earlier events.

    Merging sketches counts a user once however often it occurs, so events that
    come late or twice, or a write that is repeated after a failure, do no harm.
    """
    day_summaries(events).write.mode("append").parquet(path)


def users_between(summaries: DataFrame, first: str, last: str) -> int:
    """Estimated number of distinct users from one day to another, both included."""
    within = summaries.where(F.col("day").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return within.agg(F.hll_sketch_estimate(F.hll_union_agg("users"))).first()[0] or 0


def users_by_period(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct users of the periods of each length that end on each day from the first summary to the last.

    A day's sketch goes to every period that holds the day, which is a few dozen small rows a day.
    """
    ends = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    days = ends.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("last_day"))
    periods = days.select("last_day", F.explode(F.array(*map(F.lit, lengths))).alias("days"))
    merged = summaries.groupBy("day").agg(F.hll_union_agg("users").alias("users"))
    longest = merged.select("users", "day", F.explode(F.sequence(F.lit(0), F.lit(max(lengths) - 1))).alias("ago"))
    reached = longest.join(F.broadcast(summaries.sparkSession.createDataFrame([(n,) for n in lengths], "days int")), F.col("ago") < F.col("days"))
    counted = (reached.groupBy(F.date_add("day", F.col("ago")).alias("last_day"), "days")
               .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users")))
    return periods.join(counted, ["last_day", "days"], "left").select("last_day", "days", F.coalesce("users", F.lit(0)).alias("users"))


def distinct_users_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users, from one stored summary per day."""
    path = tables.output_path(spark, "tables", f"daily_users_{tables.source_tag(table_path(tables_dir, EVENTS))}")
    return users_by_period(tables.write_and_read(spark, day_summaries(read_table(spark, tables_dir, EVENTS)), path))
