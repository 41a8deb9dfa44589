"""Time-series views and data-quality checks on the case panel.

Per-location windows run over current rows, which hold at most one row per
location and calendar day, so a window task is bounded by the calendar no matter
how many raw deliveries a location has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent
from panelprep.operators.current import trim_location
from panelprep.operators.groups import exact_median
from panelprep.plans.panel_reports import CURRENT_CASES_SQL, current_cases
from panelprep.sources.feeds import read_case_reports

_DAY_MICROS = 86_400_000_000


def rolling_average_cases(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Trailing `days`-day average of new cases per location; missing days count as 0."""
    w = (Window.partitionBy("location").orderBy(F.unix_date("date"))
         .rangeBetween(-(days - 1), Window.currentRow))
    df = current_cases(spark, tables_dir)
    return df.select(
        "location", "date", "new_cases",
        (F.sum(F.coalesce("new_cases", F.lit(0))).over(w) / F.lit(float(days))).alias("avg_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("days_reported"),
    )


ROLLING_AVERAGE_CASES_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, date, new_cases,
       CAST(sum(coalesce(new_cases, 0)) OVER w AS DOUBLE) / 7 AS avg_7d,
       CAST(count(*) OVER w AS INTEGER) AS days_reported
FROM current_cases
WINDOW w AS (PARTITION BY location ORDER BY date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""


def weekly_summary(cases: DataFrame) -> DataFrame:
    """Weekly totals per location in calendar weeks starting Monday."""
    return (cases.withColumn("week_start", F.trunc("date", "week"))
            .groupBy("location", "week_start").agg(
                F.sum("new_cases").alias("new_cases"),
                F.sum("new_deaths").alias("new_deaths"),
                F.max_by("total_cases", "date").alias("last_total_cases"),
                F.count(F.lit(1)).cast("int").alias("days_reported")))


def weekly_case_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly new cases and deaths per location, with the week's last cumulative count."""
    return weekly_summary(current_cases(spark, tables_dir))


WEEKLY_CASE_SUMMARY_SQL = f"""WITH {CURRENT_CASES_SQL},
weekly AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
         arg_max_null(total_cases, date) AS last_total_cases, CAST(count(*) AS INTEGER) AS days_reported
  FROM current_cases GROUP BY location, week_start
)
SELECT * FROM weekly"""


def case_growth_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week-over-week change in new cases per location, against the week exactly seven days earlier."""
    weekly = weekly_summary(current_cases(spark, tables_dir)).select("location", "week_start", "new_cases")
    w = Window.partitionBy("location").orderBy("week_start")
    prev_week = F.lag("week_start").over(w)
    prev_cases = F.lag("new_cases").over(w)
    df = weekly.withColumn(
        "prev_new_cases", F.when(prev_week == F.date_sub("week_start", 7), prev_cases))
    return df.withColumn(
        "growth_pct", percent(F.col("new_cases") - F.col("prev_new_cases"), "prev_new_cases"))


CASE_GROWTH_RATE_SQL = f"""WITH {CURRENT_CASES_SQL},
weekly AS (
  SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
         CAST(sum(new_cases) AS BIGINT) AS new_cases
  FROM current_cases GROUP BY location, week_start
)
SELECT a.location, a.week_start, a.new_cases, b.new_cases AS prev_new_cases,
       CAST(a.new_cases - b.new_cases AS DOUBLE) / NULLIF(b.new_cases, 0) * 100 AS growth_pct
FROM weekly a LEFT JOIN weekly b ON a.location = b.location AND b.week_start = a.week_start - INTERVAL 7 DAY"""


def panel_date_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing days between each location's first and last reported day."""
    w = Window.partitionBy("location").orderBy("date")
    df = current_cases(spark, tables_dir).select("location", "date", F.lag("date").over(w).alias("_prev"))
    gap = F.datediff("date", "_prev") - 1
    return (df.where(gap > 0)
            .select("location",
                    F.date_add("_prev", 1).alias("gap_start"),
                    F.date_sub("date", 1).alias("gap_end"),
                    gap.cast("int").alias("gap_days")))


PANEL_DATE_GAPS_SQL = f"""WITH {CURRENT_CASES_SQL},
prev AS (SELECT location, date, lag(date) OVER (PARTITION BY location ORDER BY date) AS p FROM current_cases)
SELECT location, CAST(p + 1 AS DATE) AS gap_start, CAST(date - 1 AS DATE) AS gap_end,
       CAST(date - p - 1 AS INTEGER) AS gap_days
FROM prev WHERE date - p > 1"""


def cumulative_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows whose cumulative total differs from the previous total plus the day's new cases."""
    w = Window.partitionBy("location").orderBy("date")
    df = current_cases(spark, tables_dir).withColumn("prev_total_cases", F.lag("total_cases").over(w))
    diff = F.col("total_cases") - F.col("prev_total_cases") - F.col("new_cases")
    return (df.withColumn("diff", diff)
            .where(F.col("diff").isNotNull() & (F.col("diff") != 0))
            .select("location", "date", "prev_total_cases", "new_cases", "total_cases", "diff"))


CUMULATIVE_MISMATCH_SQL = f"""WITH {CURRENT_CASES_SQL},
prev AS (SELECT *, lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS prev_total_cases
         FROM current_cases)
SELECT location, date, prev_total_cases, new_cases, total_cases,
       total_cases - prev_total_cases - new_cases AS diff
FROM prev WHERE total_cases - prev_total_cases - new_cases <> 0"""


def negative_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case rows with negative new counts or a cumulative total below the previous day's."""
    w = Window.partitionBy("location").orderBy("date")
    df = (current_cases(spark, tables_dir)
          .withColumn("prev_total_cases", F.lag("total_cases").over(w))
          .withColumn("_prev_deaths", F.lag("total_deaths").over(w)))
    cond = ((F.col("new_cases") < 0) | (F.col("new_deaths") < 0)
            | (F.col("total_cases") < F.col("prev_total_cases"))
            | (F.col("total_deaths") < F.col("_prev_deaths")))
    return df.where(F.coalesce(cond, F.lit(False))).select(
        "location", "date", "new_cases", "total_cases", "prev_total_cases", "new_deaths", "total_deaths")


NEGATIVE_CORRECTIONS_SQL = f"""WITH {CURRENT_CASES_SQL},
prev AS (SELECT *, lag(total_cases) OVER w AS prev_total_cases, lag(total_deaths) OVER w AS prev_deaths
         FROM current_cases WINDOW w AS (PARTITION BY location ORDER BY date))
SELECT location, date, new_cases, total_cases, prev_total_cases, new_deaths, total_deaths
FROM prev
WHERE coalesce(new_cases < 0, false) OR coalesce(new_deaths < 0, false)
   OR coalesce(total_cases < prev_total_cases, false) OR coalesce(total_deaths < prev_deaths, false)"""


def report_revision_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and day delivered more than once: deliveries, distinct reports and arrival span."""
    raw = trim_location(read_case_reports(spark, tables_dir))
    df = raw.groupBy("location", "date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("report_id").alias("reports"),
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    )
    return df.where(F.col("deliveries") > 1).withColumn("revised", F.col("reports") > 1)


REPORT_REVISION_COUNTS_SQL = """SELECT rtrim(location) AS location, date, count(*) AS deliveries,
       count(DISTINCT report_id) AS reports, min(reported_at) AS first_reported_at,
       max(reported_at) AS last_reported_at, count(DISTINCT report_id) > 1 AS revised
FROM case_reports GROUP BY rtrim(location), date HAVING count(*) > 1"""


def late_report_summary(spark: SparkSession, tables_dir: str, late_days: int = 7) -> DataFrame:
    """Per location: distinct reports, those arriving over `late_days` after their day, and the longest delay.

    Copies share a report id and are identical, so each report counts once.
    The de-duplication is an aggregation on report_id with map-side combining.
    """
    raw = trim_location(read_case_reports(spark, tables_dir)).select("report_id", "location", "date", "reported_at")
    reports = raw.dropDuplicates(["report_id"])
    delay = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("reported_at"))
    return reports.withColumn("_delay", delay).groupBy("location").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("_delay") > F.lit(late_days * _DAY_MICROS)).cast("long").alias("late_reports"),
        F.floor(F.max("_delay") / F.lit(_DAY_MICROS)).cast("int").alias("max_delay_days"),
    )


LATE_REPORT_SUMMARY_SQL = """WITH reports AS (
  SELECT DISTINCT report_id, rtrim(location) AS location, date, reported_at FROM case_reports
), d AS (
  SELECT location, epoch_us(reported_at) - epoch_us(CAST(date AS TIMESTAMP)) AS delay FROM reports
)
SELECT location, count(*) AS reports, count(*) FILTER (WHERE delay > 7 * 86400000000) AS late_reports,
       CAST(floor(max(delay) / 86400000000) AS INTEGER) AS max_delay_days
FROM d GROUP BY location"""


def reporting_delay_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent and month, the exact median delay in hours from a day to its first report.

    Each location and day counts once, with the earliest report that arrived
    for it; its continent is that report's.  Summary rows (no continent) are
    left out.  Shows whether the feed gets faster or slower over time.
    """
    raw = trim_location(read_case_reports(spark, tables_dir))
    first = (raw.groupBy("location", "date")
             .agg(F.min_by(F.struct("continent", "reported_at"), F.struct("reported_at", "report_id")).alias("_f"))
             .select("location", "date", "_f.continent", "_f.reported_at")
             .where(F.col("continent").isNotNull()))
    delay = F.timestamp_diff("MICROSECOND", F.col("date").cast("timestamp_ntz"), F.col("reported_at"))
    hours = first.select("continent", F.trunc("date", "month").alias("month_start"),
                         (delay.cast("double") / F.lit(3_600_000_000.0)).alias("_hours"))
    days = hours.groupBy("continent", "month_start").agg(F.count(F.lit(1)).alias("days"))
    med = exact_median(hours, ["continent", "month_start"], "_hours", "median_delay_hours")
    return days.join(med, ["continent", "month_start"]).select("continent", "month_start", "days", "median_delay_hours")


REPORTING_DELAY_TREND_SQL = """WITH first AS (
  SELECT rtrim(location) AS location, date, arg_min_null(continent, (reported_at, report_id)) AS continent,
         min(reported_at) AS reported_at
  FROM case_reports GROUP BY rtrim(location), date
)
SELECT continent, CAST(date_trunc('month', date) AS DATE) AS month_start, count(*) AS days,
       median(CAST(epoch_us(reported_at) - epoch_us(CAST(date AS TIMESTAMP)) AS DOUBLE) / CAST(3600000000 AS DOUBLE))
         AS median_delay_hours
FROM first WHERE continent IS NOT NULL GROUP BY continent, month_start"""
