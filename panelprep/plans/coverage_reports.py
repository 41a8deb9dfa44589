"""Vaccination coverage: the case and vaccination panels joined, accumulated and published.

The running total per location counts vaccinations only on days that appear in
both panels, as the coverage reports always have; ``vaccinations_without_cases``
lists what that join drops.

Plan shape: each feed is reduced to current rows with one shuffle on
(location, day); the two reduced sides are then already partitioned alike, so the
inner join adds no exchange; the running total needs one more shuffle on
location over the joined (deduplicated) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent
from panelprep.operators.current import current_reports, latest_per_key
from panelprep.operators.panel import running_coverage as coverage_rows
from panelprep.plans.panel_reports import CURRENT_CASES_SQL, current_cases
from panelprep.sources import tables
from panelprep.sources.feeds import CASE_REPORTS, VACCINATION_REPORTS, read_vaccination_reports, table_path


def current_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vaccination rows: latest report per location and day."""
    return current_reports(read_vaccination_reports(spark, tables_dir))


# Current vaccination rows as a DuckDB common table expression.
CURRENT_VACCINATIONS_SQL = """current_vaccinations AS (
  SELECT report_id, iso_code, rtrim(location) AS location, date, new_vaccinations,
         total_vaccinations, people_vaccinated, reported_at
  FROM vaccination_reports
  QUALIFY row_number() OVER (PARTITION BY rtrim(location), date
                             ORDER BY reported_at DESC, report_id DESC) = 1
)"""

# Joined panels with the running total as a double, the base of the coverage reports.
RUNNING_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL},
joined AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
  FROM current_cases c JOIN current_vaccinations v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
),
running AS (
  SELECT *, sum(CAST(new_vaccinations AS DOUBLE)) OVER (PARTITION BY location ORDER BY date) AS running_total
  FROM joined
)"""


def running_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative vaccinations per location as a double and as a percentage of population."""
    return coverage_rows(current_cases(spark, tables_dir), current_vaccinations(spark, tables_dir))


RUNNING_COVERAGE_SQL = f"""{RUNNING_TOTALS_SQL}
SELECT continent, location, date, population, new_vaccinations, running_total,
       running_total / NULLIF(population, 0) * 100 AS coverage_pct
FROM running"""


def joined_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative vaccinations per location as a 64-bit integer, in continent, location, day order."""
    df = coverage_rows(
        current_cases(spark, tables_dir), current_vaccinations(spark, tables_dir),
        as_double=False, with_percent=False,
    )
    return df.orderBy("continent", "location", "date")


JOINED_RUNNING_TOTAL_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL},
joined AS (
  SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations
  FROM current_cases c JOIN current_vaccinations v ON c.location = v.location AND c.date = v.date
  WHERE c.continent IS NOT NULL
)
SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT) AS running_total
FROM joined ORDER BY continent, location, date"""


# Column types of the coverage staging table, in insert order.
STAGING_COLUMNS = (
    "continent STRING, location STRING, date TIMESTAMP_NTZ, population DECIMAL(18,0), "
    "new_vaccinations DECIMAL(18,0), running_total DECIMAL(18,0)"
)


def staged_coverage(
    spark: SparkSession, tables_dir: str, name: str = "percent_population_vaccinated",
    location: str | None = None,
) -> DataFrame:
    """Store the running totals in a typed staging table (replacing any earlier one) and report from it.

    Steps: drop the staging table if it exists, create it with fixed types,
    insert the converted running totals by position, read it back and add the
    coverage percentage.  The stored rows are a snapshot in shared storage, so
    the report survives lost executors and does not recompute the join.
    """
    location = location or tables.output_path(spark, "staging", name)
    rows = coverage_rows(
        current_cases(spark, tables_dir), current_vaccinations(spark, tables_dir), with_percent=False)
    stored = tables.stage_table(spark, rows, name, STAGING_COLUMNS, location)
    return stored.withColumn("coverage_pct", percent("running_total", "population"))


STAGED_COVERAGE_SQL = f"""{RUNNING_TOTALS_SQL},
staged AS (
  SELECT continent, location, CAST(date AS TIMESTAMP) AS date,
         CAST(population AS DECIMAL(18,0)) AS population,
         CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
         CAST(running_total AS DECIMAL(18,0)) AS running_total
  FROM running
)
SELECT *, CAST(running_total AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS coverage_pct
FROM staged"""


# Spark SQL of the view: the running totals over the current reports of both feeds.
RUNNING_TOTALS_VIEW = """
WITH cases AS (
  SELECT continent, rtrim(location) AS location, date, population,
         row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) AS pick
  FROM parquet.`{cases}`
), vaccinations AS (
  SELECT rtrim(location) AS location, date, new_vaccinations,
         row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) AS pick
  FROM parquet.`{vaccinations}`
)
SELECT c.continent, c.location, c.date, c.population, v.new_vaccinations,
       sum(CAST(v.new_vaccinations AS DOUBLE)) OVER (PARTITION BY c.location ORDER BY c.date) AS running_total
FROM cases c JOIN vaccinations v ON c.location = v.location AND c.date = v.date
WHERE c.pick = 1 AND v.pick = 1 AND c.continent IS NOT NULL"""


def coverage_view(spark: SparkSession, tables_dir: str, name: str = "percent_population_vaccinated_view") -> DataFrame:
    """Publish the running totals as a named view (no percentage column) and read it back."""
    return tables.publish_view(spark, name, RUNNING_TOTALS_VIEW.format(
        cases=table_path(tables_dir, CASE_REPORTS), vaccinations=table_path(tables_dir, VACCINATION_REPORTS)))


COVERAGE_VIEW_SQL = f"""{RUNNING_TOTALS_SQL}
SELECT continent, location, date, population, new_vaccinations, running_total FROM running"""


def coverage_milestones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First day each location's coverage reaches 50 and 100 percent of population."""
    cov = running_coverage(spark, tables_dir)
    latest = F.struct("date")
    return cov.groupBy("location").agg(
        F.max_by("continent", latest).alias("continent"),
        F.max_by("population", latest).alias("population"),
        F.min(F.when(F.col("coverage_pct") >= 50, F.col("date"))).alias("first_50_date"),
        F.min(F.when(F.col("coverage_pct") >= 100, F.col("date"))).alias("first_100_date"),
    )


COVERAGE_MILESTONES_SQL = f"""{RUNNING_TOTALS_SQL},
cov AS (SELECT *, running_total / NULLIF(population, 0) * 100 AS coverage_pct FROM running)
SELECT location, arg_max_null(continent, date) AS continent, arg_max_null(population, date) AS population,
       min(date) FILTER (WHERE coverage_pct >= 50) AS first_50_date,
       min(date) FILTER (WHERE coverage_pct >= 100) AS first_100_date
FROM cov GROUP BY location"""


def latest_coverage_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense rank of each location's latest coverage within its continent, 1 for the highest."""
    latest = latest_per_key(running_coverage(spark, tables_dir), ["location"], [F.col("date").desc()])
    w = Window.partitionBy("continent").orderBy(F.desc_nulls_last("coverage_pct"))
    rank = F.when(F.col("coverage_pct").isNotNull(), F.dense_rank().over(w))
    return latest.select("continent", "location", "date", "coverage_pct", rank.alias("coverage_rank"))


LATEST_COVERAGE_RANK_SQL = f"""{RUNNING_TOTALS_SQL},
cov AS (SELECT *, running_total / NULLIF(population, 0) * 100 AS coverage_pct FROM running),
latest AS (SELECT * FROM cov QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1)
SELECT continent, location, date, coverage_pct,
       CASE WHEN coverage_pct IS NOT NULL THEN CAST(dense_rank() OVER (
         PARTITION BY continent ORDER BY coverage_pct DESC NULLS LAST) AS INTEGER) END AS coverage_rank
FROM latest"""


def cases_without_vaccinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, its case days and how many of them have no vaccination report that day."""
    cases = current_cases(spark, tables_dir).select("location", "date")
    vacc = current_vaccinations(spark, tables_dir).select("location", "date", F.lit(True).alias("_vaccinated"))
    joined = cases.join(vacc, ["location", "date"], "left")
    return joined.groupBy("location").agg(
        F.count(F.lit(1)).alias("case_days"),
        F.count_if(F.col("_vaccinated").isNull()).cast("long").alias("unmatched_days"),
    )


CASES_WITHOUT_VACCINATIONS_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL}
SELECT c.location, count(*) AS case_days, count(*) FILTER (WHERE v.location IS NULL) AS unmatched_days
FROM current_cases c LEFT JOIN current_vaccinations v ON c.location = v.location AND c.date = v.date
GROUP BY c.location"""


def vaccinations_without_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination reports whose location and day have no case report, dropped by the coverage join."""
    cases = current_cases(spark, tables_dir).select("location", "date")
    vacc = current_vaccinations(spark, tables_dir).select("location", "date", "new_vaccinations")
    orphans = vacc.join(cases, ["location", "date"], "left_anti")
    case_locations = cases.select("location").distinct().withColumn("location_known", F.lit(True))
    return (orphans.join(case_locations, "location", "left")
            .select("location", "date", "new_vaccinations",
                    F.coalesce("location_known", F.lit(False)).alias("location_known")))


VACCINATIONS_WITHOUT_CASES_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL}
SELECT v.location, v.date, v.new_vaccinations,
       v.location IN (SELECT location FROM current_cases) AS location_known
FROM current_vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM current_cases c WHERE c.location = v.location AND c.date = v.date)"""


def vaccination_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw vaccination report, in location, day and report order."""
    return read_vaccination_reports(spark, tables_dir).orderBy("location", "date", "report_id")


VACCINATION_LISTING_SQL = """SELECT * FROM vaccination_reports ORDER BY location, date, report_id"""


def vaccination_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vaccination rows whose cumulative doses differ from the previous total plus the new doses."""
    w = Window.partitionBy("location").orderBy("date")
    df = current_vaccinations(spark, tables_dir).withColumn("prev_total", F.lag("total_vaccinations").over(w))
    diff = F.col("total_vaccinations") - F.col("prev_total") - F.col("new_vaccinations")
    return (df.withColumn("diff", diff)
            .where(F.col("diff").isNotNull() & (F.col("diff") != 0))
            .select("location", "date", "prev_total", "new_vaccinations", "total_vaccinations", "diff"))


VACCINATION_TOTAL_MISMATCH_SQL = f"""WITH {CURRENT_VACCINATIONS_SQL},
prev AS (
  SELECT *, lag(total_vaccinations) OVER (PARTITION BY location ORDER BY date) AS prev_total
  FROM current_vaccinations
)
SELECT location, date, prev_total, new_vaccinations, total_vaccinations,
       total_vaccinations - prev_total - new_vaccinations AS diff
FROM prev WHERE total_vaccinations - prev_total - new_vaccinations <> 0"""


def vaccination_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: days from the first joined day with doses to the day coverage reaches 50 percent.

    first_dose_date is the earliest joined day with a positive running total,
    half_date the earliest with coverage_pct >= 50 (NULL if never),
    days_to_half their distance in days, and avg_daily_doses the running total
    on half_date divided by days_to_half + 1 (the days counted inclusively).
    """
    cov = running_coverage(spark, tables_dir)
    firsts = cov.groupBy("location").agg(
        F.min(F.when(F.col("running_total") > 0, F.col("date"))).alias("first_dose_date"),
        F.min_by("running_total", F.when(F.col("coverage_pct") >= 50, F.col("date"))).alias("_half_total"),
        F.min(F.when(F.col("coverage_pct") >= 50, F.col("date"))).alias("half_date"))
    days = F.datediff("half_date", "first_dose_date")
    return firsts.where(F.col("first_dose_date").isNotNull()).select(
        "location", "first_dose_date", "half_date", days.cast("int").alias("days_to_half"),
        F.when(F.col("half_date").isNotNull(), F.col("_half_total") / (days + 1)).alias("avg_daily_doses"))


VACCINATION_PACE_SQL = f"""{RUNNING_TOTALS_SQL},
cov AS (SELECT *, running_total / NULLIF(population, 0) * 100 AS coverage_pct FROM running),
f AS (
  SELECT location, min(date) FILTER (WHERE running_total > 0) AS first_dose_date,
         min(date) FILTER (WHERE coverage_pct >= 50) AS half_date
  FROM cov GROUP BY location
)
SELECT f.location, f.first_dose_date, f.half_date, CAST(f.half_date - f.first_dose_date AS INTEGER) AS days_to_half,
       c.running_total / (f.half_date - f.first_dose_date + 1) AS avg_daily_doses
FROM f LEFT JOIN cov c ON c.location = f.location AND c.date = f.half_date
WHERE f.first_dose_date IS NOT NULL"""
