"""Daily amounts from totals, column profiles and the location dashboard on small rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import pytest

from panelprep.operators.daily import spread_totals
from panelprep.operators.profile import profile_columns
from panelprep.plans.location_reports import publish_location_dashboard
from panelprep.sources.feeds import CASE_REPORTS_SCHEMA, VACCINATION_REPORTS_SCHEMA

START = date(2021, 1, 1)


def plain_amounts(totals: dict[int, int]) -> dict[int, float]:
    """Daily amounts by day number, one total after the other."""
    days = sorted(totals)
    lowered = {d: min(totals[e] for e in days if e >= d) for d in days}
    return {d: (lowered[b] - lowered[a]) / (b - a) for a, b in zip(days, days[1:]) for d in range(a + 1, b + 1)}


def test_spread_totals_equal_a_plain_loop(spark):
    rnd = random.Random(5)
    totals = {(who, kind): {d: rnd.randint(0, 99) for d in rnd.sample(range(60), n)}
              for who, sizes in {"a": (20, 3), "b": (1, 0), "c": (0, 7), "none": (0, 0)}.items() for kind, n in zip("xy", sizes)}
    rows = [(who, START + timedelta(d), totals[who, "x"].get(d), totals[who, "y"].get(d)) for who in ("a", "b", "c", "none") for d in range(60)]
    data = spark.createDataFrame(rows, "who string, day date, x long, y long")
    found = defaultdict(dict)
    for r in spread_totals(data, "who", "day", {"new_x": "x", "new_y": "y"}).collect():
        assert (r.day - START).days not in found[r.who]
        found[r.who][(r.day - START).days] = (r.new_x, r.new_y)
    assert set(found) == {"a", "b", "c"}
    for who, days in found.items():
        known = [*totals[who, "x"], *totals[who, "y"]]
        x, y = (plain_amounts(totals[who, kind]) for kind in "xy")
        assert days == {d: (x.get(d), y.get(d)) for d in range(min(known), max(known) + 1)}
    assert spread_totals(data.limit(0), "who", "day", {"new_x": "x"}).count() == 0


def test_profile_counts_values_exactly(spark):
    rows = [(0.0, "a", b"\x00"), (-0.0, "A", b"\xff"), (math.nan, "", None), (math.nan, "a ", None), (None, "a", None), (math.nan, None, None)]
    data = spark.createDataFrame(rows, "x double, `a.b` string, raw binary")
    found = {r.column_name: tuple(r)[1:] for r in profile_columns(data).collect()}
    assert found == {"x": (6, 1, 2, 3), "a.b": (6, 1, 4, 2), "raw": (6, 4, 2, 1)}
    empty = profile_columns(data.limit(0)).collect()
    assert Counter(tuple(r)[1:] for r in empty) == {(0, 0, 0, 0): 3}


def test_profile_holds_one_column_in_a_task(spark, tmp_path):
    spark.range(9).selectExpr("id", "id % 2 AS odd", "string(id) AS text").write.parquet(f"{tmp_path}/rows")
    plan = profile_columns(spark.read.parquet(f"{tmp_path}/rows"))._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {"id:bigint", "odd:bigint", "text:string"}


def test_dashboard_shows_reports_that_arrive_after_it_was_published(spark, tmp_path):
    def cases(report, day, total, continent="Asia"):
        row = (report, "I", continent, "Here ", START + timedelta(day), 200, 1, total, 1, None, datetime(2022, 1, 1))
        return spark.createDataFrame([row], CASE_REPORTS_SCHEMA)

    cases(1, 0, 10).write.parquet(f"{tmp_path}/case_reports.parquet")
    spark.createDataFrame([], VACCINATION_REPORTS_SCHEMA).write.parquet(f"{tmp_path}/vaccination_reports.parquet")
    name = "dashboard_for_test"
    for _ in range(2):
        (first,) = publish_location_dashboard(spark, str(tmp_path), name).collect()
    assert (first.location, first.total_cases, first.total_deaths, first.death_pct) == ("Here", 10, None, None)
    assert first.infection_pct == pytest.approx(5)
    cases(2, 1, 30).write.mode("append").parquet(f"{tmp_path}/case_reports.parquet")
    cases(3, 2, 99, None).write.mode("append").parquet(f"{tmp_path}/case_reports.parquet")
    (later,) = spark.newSession().table(name).collect()
    assert (later.last_case_date, later.total_cases) == (START + timedelta(1), 30)
