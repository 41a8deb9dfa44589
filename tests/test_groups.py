"""Bucketed group operations agree with plain per-group computations, also when groups split."""

from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql import functions as F

from panelprep.operators.groups import bucket_groups, exact_median, previous_within_groups, row_numbers_within_groups

# All rows in this file are made up for the test.


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    uid = 0
    # One hot group holding most rows, many small ones, and a NULL key group.
    for key, n in [("hot", 400), (None, 25)] + [(f"k{i}", rnd.randint(1, 4)) for i in range(40)]:
        for _ in range(n):
            uid += rnd.randint(1, 50)
            rows.append((key, uid, rnd.choice([None, 1.0, 2.0, 2.0, 3.5, rnd.random() * 100])))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunk", [7, 1000])
@pytest.mark.parametrize("seed", [1, 2])
def test_row_numbers_match_sorting(spark, chunk, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k string, uid long, v double")
    out = row_numbers_within_groups(df, ["k"], ["uid"], F.col("uid"), "rn", chunk=chunk)
    got = {r.uid: r.rn for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        for i, uid in enumerate(sorted(r[1] for r in rows if r[0] == key), start=1):
            expected[uid] = i
    assert got == expected


@pytest.mark.parametrize("chunk", [5, 1000])
def test_previous_row_matches_sorting(spark, chunk):
    rows = _rows(3)
    df = spark.createDataFrame(rows, "k string, uid long, v double").withColumn("t", (F.col("uid") / 7).cast("long"))
    out = previous_within_groups(df, ["k"], ["t", "uid"], F.col("t"), carry=["uid", "v"], chunk=chunk)
    got = {r.uid: (r.prev_uid, r.prev_v) for r in out.collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        grp = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] // 7, r[1]))
        prev = (None, None)
        for r in grp:
            expected[r[1]] = prev
            prev = (r[1], r[2])
    assert got == expected


def test_previous_row_shuffles_small_groups_once(spark):
    df = spark.createDataFrame(_rows(3), "k string, uid long, v double")
    out = previous_within_groups(df, ["k"], ["uid"], F.col("uid"), carry=["v"])
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


@pytest.mark.parametrize("margin", [0.001, 0.3])
def test_exact_median(spark, margin):
    rows = _rows(4)
    df = spark.createDataFrame(rows, "k string, uid long, v double")
    got = {r.k: r.m for r in exact_median(df, ["k"], "v", "m", margin=margin).collect()}
    expected = {}
    for key in {r[0] for r in rows}:
        vals = [r[2] for r in rows if r[0] == key and r[2] is not None]
        if vals:
            expected[key] = statistics.median(vals)
    assert got.keys() == expected.keys()
    for key, value in expected.items():
        assert got[key] == pytest.approx(value)


def test_exact_median_of_a_large_group_with_an_outlier(spark):
    rows = spark.range(200_001).select(F.lit("k").alias("k"), (F.xxhash64("id") % 1_000_003 / 1_000_003).alias("v"))
    rows = rows.unionByName(spark.createDataFrame([("k", 1e12)], "k string, v double"))
    expected = statistics.median(r.v for r in rows.collect())
    assert [r.m for r in exact_median(rows, ["k"], "v", "m").collect()] == [pytest.approx(expected, rel=1e-12)]


def test_fractions_and_an_outlier_leave_buckets_even(spark):
    rows = spark.range(50_000).select(F.lit("k").alias("k"), (F.col("id") / 50_000).alias("v"))
    rows = rows.unionByName(spark.createDataFrame([("k", 1e12)], "k string, v double"))
    sizes = [r["count"] for r in bucket_groups(rows, ["k"], F.col("v"), chunk=1000).groupBy("_bucket").count().collect()]
    assert sum(sizes) == 50_001 and max(sizes) < 1000


def test_exact_median_never_turns_null(spark):
    """A range that misses the middle, here one with its ends swapped, stops the job."""
    rows = spark.range(100).select(F.lit("k").alias("k"), F.col("id").cast("double").alias("v"))
    with pytest.raises(Exception, match="outside its approximate range"):
        exact_median(rows, ["k"], "v", "m", margin=-0.2).collect()
