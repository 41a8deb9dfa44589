"""Panel operators on a small hand-built panel with the edge cases that matter.

Location A has a first day with no deaths yet, B a single day, C a zero
population, and World is a summary row without a continent.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from panelprep.operators import panel
from panelprep.operators.current import current_reports

D = datetime.date

# All rows in this file are made up for the test.


def day(n: int) -> datetime.date:
    return D(2021, 1, n)


CASES = [
    ("X", "A", day(1), 1000, 0, 0, None, None),
    ("X", "A", day(2), 1000, 40, 40, 2, 2),
    ("X", "A", day(3), 1000, 60, 100, 8, 10),
    ("X", "B", day(1), 100, 20, 20, 5, 5),
    ("Y", "C", day(1), 0, 5, 5, 0, 0),
    (None, "World", day(1), 1100, 25, 25, 5, 5),
]
CASE_SCHEMA = ("continent string, location string, date date, population bigint, new_cases bigint, "
               "total_cases bigint, new_deaths bigint, total_deaths bigint")
VACC = [("A", day(1), None), ("A", day(2), 250), ("A", day(3), 1000), ("C", day(1), 7), ("World", day(1), 7),
        ("Z", day(1), 9)]


@pytest.fixture(scope="module")
def cases(spark):
    return spark.createDataFrame(CASES, CASE_SCHEMA)


@pytest.fixture(scope="module")
def vacc(spark):
    return spark.createDataFrame(VACC, "location string, date date, new_vaccinations bigint")


def test_rate_per_row(cases):
    out = panel.with_rate(cases, "total_deaths", "total_cases", "death_pct")
    got = [r.death_pct for r in out.collect()]
    assert got == [None, 5.0, 10.0, 25.0, 0.0, 20.0]


def test_peaks_take_each_maximum_from_any_row(cases):
    known = cases.where(F.col("continent").isNotNull())
    out = panel.peaks(known, ["continent"], {"population": "population", "total_cases": "total_cases",
                                             "total_deaths": "total_deaths"}, ("total_deaths", "population", "pct"))
    got = {r.continent: tuple(r)[1:] for r in out.collect()}
    assert got == {"X": (1000, 100, 10, 5.0), "Y": (0, 5, 0, None)}


def test_entity_peaks_include_summary_rows(cases):
    out = panel.peaks(cases, ["location", "population"], {"peak": "total_cases"},
                      ("total_cases", "population", "pct"))
    got = {r.location: r.pct for r in out.collect()}
    assert got["B"] == 20.0 and got["A"] == 10.0 and got["C"] is None
    assert got["World"] == pytest.approx(25 / 1100 * 100)


def test_totals_one_row_and_empty_input(spark, cases):
    known = cases.where(F.col("continent").isNotNull())
    assert [tuple(r) for r in panel.totals(known, "new_cases", "new_deaths").collect()] == [(125, 15, 12.0)]
    empty = panel.totals(known.limit(0), "new_cases", "new_deaths").collect()
    assert [tuple(r) for r in empty] == [(None, None, None)]


def test_running_coverage_counts_joined_days_only(cases, vacc):
    out = panel.running_coverage(cases, vacc)
    got = sorted((r.location, r.date.day, r.running_total, r.coverage_pct) for r in out.collect())
    assert got == [("A", 1, None, None), ("A", 2, 250.0, 25.0), ("A", 3, 1250.0, 125.0), ("C", 1, 7.0, None)]


def test_running_sum_ties_share_a_total_and_nulls_carry(spark):
    df = spark.createDataFrame(
        [("k", 1, None), ("k", 2, 10), ("k", 2, 5), ("k", 3, None), ("k", 4, 1)], "k string, d int, v int")
    out = panel.running_sum(df, "k", "d", "v", "total")
    got = sorted((r.d, r.total) for r in out.collect())
    assert got == [(1, None), (2, 15), (2, 15), (3, 15), (4, 16)]
    assert dict(out.dtypes)["total"] == "bigint"


def test_global_sum_widens_past_32_bits(spark):
    df = spark.createDataFrame([(2147483647,), (1,)], "v int")
    assert df.agg(F.sum("v")).first()[0] == 2147483648


def test_current_reports_keep_latest_then_highest_id(spark):
    ts = datetime.datetime
    rows = [
        (1, "A", day(1), ts(2021, 1, 2), 10),
        (1, "A", day(1), ts(2021, 1, 2), 10),   # exact copy
        (2, "A ", day(1), ts(2021, 1, 5), 12),  # later revision, trailing space
        (3, "A", day(2), ts(2021, 1, 3), 7),
        (5, "A", day(2), ts(2021, 1, 3), 8),    # same arrival time, higher id wins
        (4, "a", day(1), ts(2021, 1, 9), 99),   # case matters
    ]
    df = spark.createDataFrame(rows, "report_id long, location string, date date, reported_at timestamp_ntz, v long")
    got = sorted((r.location, r.date.day, r.report_id, r.v) for r in current_reports(df).collect())
    assert got == [("A", 1, 2, 12), ("A", 2, 5, 8), ("a", 1, 4, 99)]
