"""Events and orders: long users and large orders, streams in parts, and sketches against exact counts."""

from __future__ import annotations

import itertools
import random
from collections import Counter
from datetime import date, datetime, timedelta

import pandas as pd
import pytest

from oracle import assert_same
from panelprep.plans import activity, order_reports
from panelprep.sources.feeds import EVENTS, read_table
from panelprep.streaming.feeds import StreamPaths
from panelprep.streaming.sessions import stream_sessions


@pytest.fixture(scope="module")
def shuffled_events(spark, tables_dir, scratch):
    """The event log in seven files, out of order, some events in two files."""
    path = f"{scratch}/event-files"
    rows = read_table(spark, tables_dir, EVENTS)
    rows.unionByName(rows.where("event_id % 10 = 3")).repartition(7).write.parquet(path)
    return path


def test_sessions_survive_late_events_and_a_restart(spark, tables_dir, shuffled_events, scratch):
    paths = StreamPaths(spark, "sessions", "", root=f"{scratch}/sessions")
    assert_same(stream_sessions(spark, shuffled_events, paths, max_files_per_trigger=2), tables_dir, activity.USER_SESSIONS_SQL)
    late = [(10**6 + i, datetime(2023, 12, 31, 23, 50) + timedelta(minutes=29 * i), 7, "view") for i in range(3)]
    more = spark.createDataFrame(late, "event_id long, ts timestamp_ntz, user_id long, event_type string")
    more.write.mode("append").parquet(shuffled_events)
    again = stream_sessions(spark, shuffled_events, paths).where("user_id = 7").orderBy("session_start").first()
    assert again.session_start == late[0][1] and again.events >= 3


def test_paths_of_a_user_with_very_many_events(spark, tmp_path):
    rnd = random.Random(2)
    events = [(i, datetime(2024, 1, 1) + timedelta(hours=rnd.randint(0, 3000)), rnd.choice([1, 1, 1, 2, None]),
               rnd.choice(["signup", "view", "purchase", "error", None])) for i in range(3000)]
    spark.createDataFrame(events, "event_id long, ts timestamp_ntz, user_id long, event_type string").write.parquet(f"{tmp_path}/events.parquet")
    expected = []
    for user in (1, 2):
        mine = sorted((ts, i, kind) for i, ts, u, kind in events if u == user and kind)
        steps = [(n, *e) for n, e in enumerate(mine) if e[2] != "error"]
        for a, b, c in zip(steps, steps[1:], steps[2:]):
            if (a[3], b[3], c[3]) == ("signup", "view", "purchase") and c[1] - a[1] <= timedelta(hours=168):
                expected.append((user, a[2], a[1], b[1], c[1], c[0] - a[0] - 2))
    found = activity.signup_to_purchase_paths(spark, str(tmp_path)).collect()
    assert sorted(tuple(r) for r in found) == sorted(expected) and expected


@pytest.mark.parametrize("large", [1, 4, 200])
def test_pairs_of_parts_with_large_orders(spark, large):
    rnd = random.Random(4)
    orders = {i: set(rnd.choices(range(60), k=rnd.randint(1, 6))) for i in range(40)}
    orders |= {100: set(range(50)), 101: set(range(30, 90)), 102: set(range(200, 260))}
    counts = Counter(pair for parts in orders.values() for pair in itertools.combinations(sorted(parts), 2))
    items = spark.createDataFrame([(o, p) for o, parts in orders.items() for p in parts], "order long, part long")
    found = {(r.part_a, r.part_b): r.orders for r in order_reports.pairs_in_two_orders(items, large).collect()}
    assert found == {pair: n for pair, n in counts.items() if n > 1}


def test_pairs_of_parts_are_counted_by_as_many_tasks_as_they_need(spark):
    items = spark.range(4000).selectExpr("id div 5 as order", "id % 10 as part")
    pairs = order_reports.pairs_in_two_orders(items, task_pairs=400)
    assert pairs.rdd.getNumPartitions() >= 20
    assert {r.orders for r in pairs.collect()} == {400} and pairs.count() == 20


def test_distinct_users_stay_within_their_bound(spark, tables_dir):
    events = read_table(spark, tables_dir, EVENTS).toPandas().dropna(subset=["user_id", "ts"])
    events["day"] = events.ts.dt.date
    found = activity.distinct_users_any_period(spark, tables_dir).collect()
    assert len(found) == 3 * ((events.day.max() - events.day.min()).days + 1)
    for row in found:
        exact = events[(events.day <= row.last_day) & (events.day > row.last_day - timedelta(row.days))].user_id.nunique()
        assert abs(row.users - exact) <= (1 if exact < 20 else 0.05 * exact)


def test_a_new_day_is_added_to_the_stored_summaries(spark, tmp_path):
    def day(d, users):
        return spark.createDataFrame(pd.DataFrame({"user_id": users, "ts": [datetime(2024, 1, d, 5)] * len(users)})).selectExpr(
            "user_id", "cast(ts as timestamp_ntz) as ts")

    path = f"{tmp_path}/summaries"
    for events in (day(1, [1, 2, 3]), day(4, [3, 4]), day(4, [4, 5]), day(4, [4, 5])):
        activity.add_day_summaries(events, path)
    stored = spark.read.parquet(path)
    assert activity.users_between(stored, "2024-01-01", "2024-01-03") == 3
    assert activity.users_between(stored, "2024-01-01", "2024-01-04") == 5
    assert activity.users_between(stored, "2024-02-01", "2024-02-04") == 0
    counts = {(r.last_day, r.days): r.users for r in activity.users_by_period(stored).collect()}
    assert len(counts) == 12 and counts[date(2024, 1, 3), 1] == 0 and counts[date(2024, 1, 4), 28] == 5
