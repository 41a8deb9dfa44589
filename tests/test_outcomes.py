"""Forecasts, waves, as-of lookups, report history and the price index against plain versions of their rules."""

from __future__ import annotations

import itertools
import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelprep.operators.asof import with_latest_value
from panelprep.plans import outcomes, price_index, report_history
from panelprep.plans.panel_reports import current_cases
from panelprep.sources.feeds import CASE_REPORTS_SCHEMA, read_case_reports, read_property_sales


def test_latest_value_equals_a_loop_over_all_days(spark):
    rnd = random.Random(1)
    asks = [(e, date(2021, 1, 1) + timedelta(rnd.randint(0, 60)), i) for i, e in enumerate("abc" * 15)]
    known = {(rnd.choice("abx"), date(2021, 1, 1) + timedelta(rnd.randint(0, 60))): rnd.choice([None, 1, 2, 3]) for _ in range(40)}
    rows = spark.createDataFrame(asks, "who string, day date, n int")
    values = spark.createDataFrame([(*k, v) for k, v in known.items()], "who string, day date, v int")
    found = {r.n: r.v for r in with_latest_value(rows, values, "who", "day", "v").collect()}
    assert found == {n: max(((d, v) for (w, d), v in known.items() if w == who and d <= day and v is not None),
                            default=(None, None))[1] for who, day, n in asks}


@pytest.fixture(scope="module")
def forecasts(spark, tables_dir):
    return outcomes.forecast_deaths(spark, tables_dir).toPandas()


def test_forecast_beats_repeating_the_last_two_weeks(spark, tables_dir, forecasts):
    cases = current_cases(spark, tables_dir).where("continent is not null and total_deaths is not null").toPandas()
    assert len(forecasts) == 52 * current_cases(spark, tables_dir).where("continent is not null").select("location").distinct().count()
    assert np.isfinite(forecasts.predicted_deaths).all() and (forecasts.predicted_deaths >= 0).all()
    deaths = {location: rows.sort_values("date") for location, rows in cases.groupby("location")}

    def total(location, day):
        earlier = deaths[location][deaths[location].date < day].total_deaths if location in deaths else []
        return earlier.iloc[-1] if len(earlier) else 0

    error = baseline = 0
    for row in forecasts[forecasts.forecast_date <= date(2023, 12, 18)].itertuples():
        before, now, later = (total(row.location, row.forecast_date + timedelta(d)) for d in (-14, 0, 14))
        error += abs(row.predicted_deaths - (later - now))
        baseline += abs((now - before) - (later - now))
    assert error <= 0.5 * baseline


def test_forecast_uses_earlier_rows_only(spark, tables_dir, forecasts):
    cases = current_cases(spark, tables_dir).where("continent is not null")
    later = F.col("date") >= "2023-06-05"
    changed = cases.withColumns({c: F.when(later, F.col(c) * 3 + 1000).otherwise(F.col(c)) for c in ("total_cases", "total_deaths")})
    weeks = outcomes.weekly_totals(changed, "2023-01-02", "2023-12-25", ["total_cases", "total_deaths"])
    again = {(r.location, r.monday): r.predicted_deaths for r in outcomes.forecast_from_cases(weeks).collect()}
    same = [again[r.location, r.forecast_date] == r.predicted_deaths for r in forecasts.itertuples() if r.forecast_date <= date(2023, 6, 5)]
    assert same and all(same)
    assert any(again[r.location, r.forecast_date] != r.predicted_deaths for r in forecasts.itertuples())


def test_phases_cost_least_of_all_cuts():
    numbers = np.random.default_rng(3)

    def cost(x, cuts):
        return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() + 2 for a, b in itertools.pairwise(cuts))

    for _ in range(30):
        x = np.repeat(numbers.uniform(0, 5, 4), 4) + numbers.normal(0, 0.5, 16)
        found = outcomes.phases(x)
        every = [(0, *inner, 16) for n in range(4) for inner in itertools.combinations(range(4, 13), n)]
        least = min(cost(x, cuts) for cuts in every if min(b - a for a, b in itertools.pairwise(cuts)) >= 4)
        assert cost(x, [0, *(b for _, b in found)]) == pytest.approx(least)
    assert outcomes.phases(np.ones(3)) == []


def test_waves_start_peak_and_end_where_planted(spark, tmp_path):
    weeks = [5] * 10 + [400] * 5 + [3000] * 6 + [300] * 5 + [4] * 12 + [900] * 8
    weeks[17] = 3500
    monday, rows = date(2021, 1, 4), []
    for name, counts in {"two waves ": weeks, "short": [1, 900, 1], "even": [7] * 20, "falls": [800] * 6 + [1] * 6}.items():
        rows += [(i, "I", "C", name, monday + timedelta(7 * i + 2), 1, n, 0, None, None, datetime(2022, 1, 1)) for i, n in enumerate(counts)]
    spark.createDataFrame(rows, CASE_REPORTS_SCHEMA).write.parquet(f"{tmp_path}/case_reports.parquet")
    found = sorted(tuple(r) for r in outcomes.case_waves(spark, str(tmp_path)).collect())

    def week(i):
        return monday + timedelta(7 * i)

    assert found == [("falls", week(0), week(0), week(5), 800, 4800),
                     ("two waves", week(10), week(17), week(25), 3500, sum(weeks[10:26])),
                     ("two waves", week(38), week(38), week(45), 900, 7200)]


@pytest.mark.parametrize("moment", ["2020-12-01 00:00:00", "2022-03-04 05:06:07", "2024-12-31 00:00:00"])
def test_known_panel_equals_current_rows_of_what_had_arrived(spark, tables_dir, moment):
    reports = read_case_reports(spark, tables_dir).toPandas()
    reports["location"] = reports.location.str.rstrip(" ")
    arrived = reports[reports.reported_at <= pd.Timestamp(moment)].sort_values(["reported_at", "report_id"])
    expected = set(arrived.drop_duplicates(["location", "date"], keep="last").report_id)
    known = report_history.panel_known_at(report_history.panel_as_reported(spark, tables_dir), moment).collect()
    assert {r.report_id for r in known} == expected and len(known) == len(expected)


def test_price_index_equals_least_squares_over_all_pairs(spark, tables_dir):
    sales = read_property_sales(spark, tables_dir).toPandas()
    sales = sales[sales.property_address.notna() & (sales.sale_price >= 1000)].sort_values(["sale_date", "unique_id"])
    sales["quarter"] = sales.sale_date.dt.to_period("Q")
    sales["place"] = sales.parcel_id + "|" + sales.property_address.str.upper().str.replace(" ", "")
    before = sales.groupby("place")[["quarter", "sale_price"]].shift(1)
    pairs = pd.DataFrame({"a": before.quarter, "b": sales.quarter, "y": np.log(sales.sale_price / before.sale_price)}).dropna()
    pairs = pairs[pairs.a != pairs.b]
    quarters = sorted(set(pairs.a) | set(pairs.b))
    design = np.zeros((len(pairs), len(quarters)))
    for i, (a, b) in enumerate(zip(pairs.a, pairs.b, strict=True)):
        design[i, quarters.index(a)], design[i, quarters.index(b)] = -1, 1
    levels = np.linalg.lstsq(design[:, 1:], pairs.y.to_numpy(), rcond=None)[0]
    found = price_index.repeat_sales_price_index(spark, tables_dir).collect()
    assert [r.quarter_start for r in found] == [q.start_time.date() for q in quarters]
    assert [r.pairs for r in found] == np.abs(design).sum(axis=0).tolist()
    assert np.allclose([r.price_index for r in found], 100 * np.exp([0, *levels]), rtol=1e-9)


def test_price_levels_of_unlinked_periods_are_unknown(spark, tables_dir, tmp_path):
    levels = price_index.repeat_sales_levels([(0, 1, 2, 0.4), (1, 3, 1, 0.3), (2, 4, 5, 1.0)], 5)
    assert np.allclose(levels, [0, 0.2, np.nan, 0.5, np.nan], equal_nan=True)
    read_property_sales(spark, tables_dir).limit(0).write.parquet(f"{tmp_path}/property_sales.parquet")
    assert price_index.repeat_sales_price_index(spark, str(tmp_path)).count() == 0
