"""The case panel as it was known at any moment, from a table with every version of each figure."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.operators.current import trim_location
from panelprep.sources import tables
from panelprep.sources.feeds import CASE_REPORTS, read_case_reports, table_path


def report_versions(reports: DataFrame) -> DataFrame:
    """Every report that was ever current for its location and day, with the time in which it was.

    A report is current from its `reported_at` (valid_from) until a later one
    replaces it (valid_to, NULL for the latest).  Of reports that arrive at the same moment
    the highest report_id is current, the others never are.
    """
    # Copies of a delivery are removed before the rows of a day meet.
    once = trim_location(reports).distinct()
    history = Window.partitionBy("location", "date").orderBy("reported_at", "report_id")
    return (once.withColumn("valid_to", F.lead("reported_at").over(history))
            .where("valid_to is null or valid_to > reported_at")
            .withColumnRenamed("reported_at", "valid_from"))


def was_known(moment: Column) -> Column:
    """Condition on versions: current at `moment`."""
    return (F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def panel_known_at(versions: DataFrame, moment: str) -> DataFrame:
    """The panel as it was known at a moment such as '2021-03-01 12:00:00', one row per location and day."""
    return versions.where(was_known(F.lit(moment).cast("timestamp_ntz"))).drop("valid_from", "valid_to")


def panel_as_reported(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of versions, replacing an earlier one, and return it."""
    path = tables.output_path(spark, "tables", f"case_versions_{tables.source_tag(table_path(tables_dir, CASE_REPORTS))}")
    return tables.write_and_read(spark, report_versions(read_case_reports(spark, tables_dir)), path)


PANEL_AS_REPORTED_SQL = """WITH versions AS (
  SELECT DISTINCT * REPLACE (rtrim(location, ' ') AS location) FROM case_reports
  QUALIFY report_id = max(report_id) OVER (PARTITION BY rtrim(location, ' '), date, reported_at)
)
SELECT report_id, iso_code, continent, location, date, population, new_cases, total_cases, new_deaths, total_deaths,
       reported_at AS valid_from, lead(reported_at) OVER (PARTITION BY location, date ORDER BY reported_at) AS valid_to
FROM versions"""


def monthly_cases_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases of each continent and month as known when the month ended, 30 days later, and now.

    The difference tells how far recent figures can still move.
    """
    month_end = F.add_months(F.trunc("date", "month"), 1).cast("timestamp_ntz")
    moments = {"at_month_end": month_end, "after_30_days": month_end + F.make_interval(days=F.lit(30))}
    versions = panel_as_reported(spark, tables_dir).where("continent is not null")
    sums = [F.sum(F.when(was_known(moment), F.col("new_cases"))).alias(name) for name, moment in moments.items()]
    return (versions.groupBy("continent", F.trunc("date", "month").alias("month_start"))
            .agg(*sums, F.sum(F.when(F.col("valid_to").isNull(), F.col("new_cases"))).alias("latest")))


MONTHLY_CASES_AS_KNOWN_SQL = f"""WITH v AS ({PANEL_AS_REPORTED_SQL}),
m AS (SELECT *, date_trunc('month', date) AS month_start, date_trunc('month', date) + INTERVAL 1 MONTH AS month_end
      FROM v WHERE continent IS NOT NULL)
SELECT continent, CAST(month_start AS DATE) AS month_start,
       CAST(sum(new_cases) FILTER (valid_from <= month_end AND (valid_to IS NULL OR valid_to > month_end)) AS BIGINT) AS at_month_end,
       CAST(sum(new_cases) FILTER (valid_from <= month_end + INTERVAL 30 DAY
         AND (valid_to IS NULL OR valid_to > month_end + INTERVAL 30 DAY)) AS BIGINT) AS after_30_days,
       CAST(sum(new_cases) FILTER (valid_to IS NULL) AS BIGINT) AS latest
FROM m GROUP BY ALL"""
