"""What follows from reported cases: deaths by level of vaccination, forecasts of deaths, and waves of cases."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent
from panelprep.operators.asof import with_latest_value
from panelprep.plans.coverage_reports import CURRENT_VACCINATIONS_SQL, current_vaccinations
from panelprep.plans.panel_reports import CURRENT_CASES_SQL, current_cases


# --- deaths by vaccinated share -------------------------------------------------

def deaths_by_vaccinated_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths per case in bands of ten percent of people vaccinated, to compare days of low and high vaccination.

    A case row counts in the band of its location's latest vaccination figure up
    to that day; before the first one nobody is vaccinated.
    """
    cases = (current_cases(spark, tables_dir).where("continent is not null and population > 0")
             .select("location", "date", "population", "new_cases", "new_deaths"))
    rows = with_latest_value(cases, current_vaccinations(spark, tables_dir), "location", "date", "people_vaccinated")
    # Whole-number arithmetic, so that exactly 10 percent falls into the band that starts there.
    tenths = F.coalesce("people_vaccinated", F.lit(0)) * 10
    band = F.expr("(tenths - pmod(tenths, population)) div population").cast("int") * 10
    by_location = (rows.withColumn("tenths", tenths).groupBy(band.alias("band_start_pct"), "location")
                   .agg(F.count(F.lit(1)).alias("days"), F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")))
    return (by_location.groupBy("band_start_pct")
            .agg(F.sum("days").alias("case_days"), F.count(F.lit(1)).alias("locations"),
                 F.sum("cases").alias("new_cases"), F.sum("deaths").alias("new_deaths"))
            .withColumn("death_pct", percent("new_deaths", "new_cases")))


DEATHS_BY_VACCINATED_SHARE_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL},
placed AS (
  SELECT c.location, c.new_cases, c.new_deaths,
         CAST(coalesce(v.people_vaccinated, 0) * 10 // c.population * 10 AS INTEGER) AS band_start_pct
  FROM (SELECT * FROM current_cases WHERE continent IS NOT NULL AND population > 0) c
  ASOF LEFT JOIN (SELECT * FROM current_vaccinations WHERE people_vaccinated IS NOT NULL) v
    ON c.location = v.location AND c.date >= v.date
)
SELECT band_start_pct, count(*) AS case_days, count(DISTINCT location) AS locations,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_pct
FROM placed GROUP BY band_start_pct"""


# --- forecast of deaths -----------------------------------------------------------

HORIZON_WEEKS = 2
#: Weeks from a case to a death, and weeks over which deaths per case are measured.
DELAYS, SPANS = (2, 3), (8, 12)


def weekly_totals(cases: DataFrame, first: str, last: str, totals: Iterable[str]) -> DataFrame:
    """Per location and Monday, each cumulative total as its latest row before that Monday gives it, 0 if none does.

    The Mondays of a location run without a gap from its first row, or `first` if that is earlier, to `last`.
    """
    def latest(total: str) -> Column:
        return F.max(F.when(F.col(total).isNotNull(), F.struct("date", total)))[total].alias(total)

    known = cases.groupBy("location", F.next_day("date", "MON").alias("monday")).agg(*map(latest, totals))
    mondays = F.sequence(F.least(F.min("monday"), F.lit(first).cast("date")), F.lit(last).cast("date"), F.expr("interval 7 days"))
    every = known.groupBy("location").agg(mondays.alias("monday")).select("location", F.explode("monday").alias("monday"))
    upto = Window.partitionBy("location").orderBy("monday").rowsBetween(Window.unboundedPreceding, 0)
    return every.join(known, ["location", "monday"], "left").withColumns(
        {total: F.coalesce(F.last(total, ignorenulls=True).over(upto), F.lit(0)) for total in totals})


def forecast_from_cases(weeks: DataFrame) -> DataFrame:
    """`weeks`, as `weekly_totals` returns them, with predicted_deaths: the deaths of the two weeks from each Monday on.

    Some simple rules compete: the last two weeks repeat themselves, or recent
    cases end in death as often as the location's earlier cases did, with a delay of two or
    three weeks.  Each Monday uses the rule whose forecasts for all locations were
    furthest right in total until then, so nothing is learnt from later figures.
    """
    by_location = Window.partitionBy("location").orderBy("monday")

    def before(total: str, n: int) -> Column:
        return F.lag(total, n, 0).over(by_location)

    def not_negative(value: Column) -> Column:
        return F.greatest(F.coalesce(value, F.lit(0)), F.lit(0)).cast("double")

    rules = {"repeated": not_negative(F.col("total_deaths") - before("total_deaths", HORIZON_WEEKS))}
    for delay in DELAYS:
        recent = not_negative(before("total_cases", delay - HORIZON_WEEKS) - before("total_cases", delay))
        for span in SPANS:
            share = F.try_divide(F.col("total_deaths") - before("total_deaths", span),
                                 before("total_cases", delay) - before("total_cases", delay + span))
            rules[f"after_{delay}_weeks_as_in_{span}"] = recent * F.least(not_negative(share), F.lit(1.0))
    actual = F.lead("total_deaths", HORIZON_WEEKS).over(by_location) - F.col("total_deaths")
    tried = weeks.withColumns(rules | {"actual": actual})

    # One row per Monday: how far each rule has been off in all forecasts that can be judged by then.
    errors = tried.groupBy("monday").agg(*(F.sum(F.abs(F.col(rule) - F.col("actual"))).alias(rule) for rule in rules))
    judged = Window.orderBy("monday").rowsBetween(Window.unboundedPreceding, -HORIZON_WEEKS)
    totals = errors.select("monday", F.array(*(F.coalesce(F.sum(rule).over(judged), F.lit(0.0)) for rule in rules)).alias("errors"))
    best = totals.select("monday", F.array_position("errors", F.array_min("errors")).cast("int").alias("best"))
    return tried.join(best, "monday").withColumn("predicted_deaths", F.element_at(F.array(*rules), F.col("best")))


def forecast_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's deaths over the next two weeks, forecast on every Monday of 2023."""
    cases = current_cases(spark, tables_dir).where("continent is not null")
    weeks = weekly_totals(cases, "2023-01-02", "2023-12-25", ["total_cases", "total_deaths"])
    return (forecast_from_cases(weeks).where("monday >= '2023-01-02'")
            .select("location", F.col("monday").alias("forecast_date"), "predicted_deaths"))


# --- waves of cases ------------------------------------------------------------------

#: Shortest phase in weeks, and what a further phase must save in squared differences.
SHORTEST_PHASE, PHASE_COST = 4, 2.0


def phases(x: np.ndarray) -> list[tuple[int, int]]:
    """First and end index of the phases of a series: each as even as possible, for a fixed cost per phase.

    Dynamic programming over the end of the last phase; a series shorter than a phase has none.
    """
    n = len(x)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    cost, begin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(SHORTEST_PHASE, n + 1):
        first = np.arange(end - SHORTEST_PHASE + 1)
        uneven = squares[end] - squares[first] - (sums[end] - sums[first]) ** 2 / (end - first)
        total = cost[first] + uneven + PHASE_COST
        begin[end] = total.argmin()
        cost[end] = total[begin[end]]
    found, end = [], n
    while end and np.isfinite(cost[n]):
        found.append((int(begin[end]), end))
        end = begin[end]
    return found[::-1]


def waves(cases: np.ndarray) -> list[tuple[int, int]]:
    """First and end week of the waves in weekly case counts: stretches of phases that no lower phase interrupts."""
    x = np.log1p(np.maximum(cases, 0).astype("f8"))
    parts = phases(x)
    means = [np.inf, *(x[a:b].mean() for a, b in parts), np.inf]
    high = [not means[i] < min(means[i - 1], means[i + 1]) for i in range(1, len(parts) + 1)]
    found: list[tuple[int, int]] = []
    for i, (first, end) in enumerate(parts):
        if high[i]:
            found.append((found.pop()[0] if i and high[i - 1] else first, end))
    return found


def _location_waves(rows: pa.Table) -> pa.Table:
    week = rows["week"].to_numpy().astype("datetime64[D]").astype(int) // 7
    cases = np.zeros(week.max() - week.min() + 1, "i8")
    cases[week - week.min()] = rows["cases"].to_numpy()
    monday = rows["week"].to_numpy().astype("datetime64[D]").min()
    found = [(rows["location"][0].as_py(), *(monday + 7 * np.array([a, a + cases[a:b].argmax(), b - 1])).tolist(),
              int(cases[a:b].max()), int(cases[a:b].sum())) for a, b in waves(cases)]
    schema = pa.schema({"location": pa.string(), "start_week": pa.date32(), "peak_week": pa.date32(), "end_week": pa.date32(),
                        "peak_cases": pa.int64(), "new_cases": pa.int64()})
    columns = zip(*found, strict=True) if found else [[]] * len(schema)
    return pa.table([pa.array(list(c), t) for c, t in zip(columns, schema.types, strict=True)], schema)


def case_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start, peak, end and size of each wave of cases per location.

    Spark adds up the weeks; what a location sends to Python is one row a week.
    """
    weekly = (current_cases(spark, tables_dir)
              .groupBy("location", F.trunc("date", "week").alias("week"))
              .agg(F.coalesce(F.sum("new_cases"), F.lit(0)).alias("cases")))
    return weekly.groupBy("location").applyInArrow(
        _location_waves, "location string, start_week date, peak_week date, end_week date, peak_cases long, new_cases long")
