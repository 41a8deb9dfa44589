"""Reports on the case panel: listings, rates, peaks and totals.

Every job reads the raw case feed, reduces it to its current rows (one per
location and day, see ``current_reports``) and computes one report.  Each job
takes ``(spark, tables_dir)`` and returns a DataFrame; nothing is collected.

Beside each job is the same report written as DuckDB SQL over the raw tables.
The tests run both and compare them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent
from panelprep.operators.current import current_reports, latest_per_key
from panelprep.operators.panel import listing, peaks, totals, with_rate
from panelprep.sources.feeds import read_case_reports


def current_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current case rows: latest report per location and day."""
    return current_reports(read_case_reports(spark, tables_dir))


def known_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current case rows of locations with a continent (summary rows excluded)."""
    return current_cases(spark, tables_dir).where(F.col("continent").isNotNull())


# Current case rows as a DuckDB common table expression, shared by the reference SQL below.
CURRENT_CASES_SQL = """current_cases AS (
  SELECT report_id, iso_code, continent, rtrim(location) AS location, date, population,
         new_cases, total_cases, new_deaths, total_deaths, reported_at
  FROM case_reports
  QUALIFY row_number() OVER (PARTITION BY rtrim(location), date
                             ORDER BY reported_at DESC, report_id DESC) = 1
)"""


def panel_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main case measures per location and day, in location and day order."""
    return listing(
        current_cases(spark, tables_dir), "location", "date",
        ["total_cases", "new_cases", "total_deaths", "population"],
    )


PANEL_LISTING_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM current_cases ORDER BY location, date"""


def fatality_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths as a percentage of cases for every location and day, summary rows included."""
    df = current_cases(spark, tables_dir).select("location", "date", "total_cases", "total_deaths")
    return with_rate(df, "total_deaths", "total_cases", "death_pct").orderBy("location", "date")


FATALITY_RATE_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, date, total_cases, total_deaths,
       CAST(total_deaths AS DOUBLE) / NULLIF(total_cases, 0) * 100 AS death_pct
FROM current_cases ORDER BY location, date"""


def infection_rate(spark: SparkSession, tables_dir: str, location: str = "Karania") -> DataFrame:
    """Cases as a percentage of population over time for one location."""
    name = location.rstrip(" ")
    # startswith reaches the Parquet scan as a pushed filter; the exact match follows the trim.
    raw = read_case_reports(spark, tables_dir).where(F.col("location").startswith(name))
    df = current_reports(raw).where(F.col("location") == F.lit(name))
    df = df.select("location", "date", "population", "total_cases")
    return with_rate(df, "total_cases", "population", "infection_pct").orderBy("date")


INFECTION_RATE_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, date, population, total_cases,
       CAST(total_cases AS DOUBLE) / NULLIF(population, 0) * 100 AS infection_pct
FROM current_cases WHERE location = 'Karania' ORDER BY date"""


def region_peak_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent the largest population, cases and deaths of any row, and the peak death percentage."""
    df = peaks(
        known_cases(spark, tables_dir), ["continent"],
        {"population": "population", "total_cases": "total_cases", "total_deaths": "total_deaths"},
        ("total_deaths", "population", "death_pct"),
    )
    return df.orderBy(F.desc_nulls_last("total_deaths"), "continent")


REGION_PEAK_SUMMARY_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT continent, max(population) AS population, max(total_cases) AS total_cases,
       max(total_deaths) AS total_deaths,
       max(CAST(total_deaths AS DOUBLE) / NULLIF(population, 0)) * 100 AS death_pct
FROM current_cases WHERE continent IS NOT NULL
GROUP BY continent ORDER BY total_deaths DESC NULLS LAST, continent"""


def entity_peak_infection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and population the peak cases and peak percentage infected, summary rows included."""
    df = peaks(
        current_cases(spark, tables_dir), ["location", "population"],
        {"peak_cases": "total_cases"}, ("total_cases", "population", "infected_pct"),
    )
    return df.orderBy(F.desc_nulls_last("infected_pct"), "location", "population")


ENTITY_PEAK_INFECTION_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, population, max(total_cases) AS peak_cases,
       max(CAST(total_cases AS DOUBLE) / NULLIF(population, 0)) * 100 AS infected_pct
FROM current_cases GROUP BY location, population
ORDER BY infected_pct DESC NULLS LAST, location, population NULLS FIRST"""


def region_peak_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent the peak death count of any row and the peak percentage died."""
    df = peaks(
        known_cases(spark, tables_dir), ["continent"],
        {"peak_deaths": "total_deaths"}, ("total_deaths", "population", "died_pct"),
    )
    return df.orderBy(F.desc_nulls_last("peak_deaths"), "continent")


REGION_PEAK_DEATHS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT continent, max(total_deaths) AS peak_deaths,
       max(CAST(total_deaths AS DOUBLE) / NULLIF(population, 0)) * 100 AS died_pct
FROM current_cases WHERE continent IS NOT NULL
GROUP BY continent ORDER BY peak_deaths DESC NULLS LAST, continent"""


def entity_peak_deaths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and population with a known continent, peak deaths and peak percentage died."""
    df = peaks(
        known_cases(spark, tables_dir), ["location", "population"],
        {"peak_deaths": "total_deaths"}, ("total_deaths", "population", "died_pct"),
    )
    return df.orderBy(F.desc_nulls_last("peak_deaths"), "location", "population")


ENTITY_PEAK_DEATHS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, population, max(total_deaths) AS peak_deaths,
       max(CAST(total_deaths AS DOUBLE) / NULLIF(population, 0)) * 100 AS died_pct
FROM current_cases WHERE continent IS NOT NULL GROUP BY location, population
ORDER BY peak_deaths DESC NULLS LAST, location, population NULLS FIRST"""


def global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: all new cases and deaths over known-continent locations, and deaths as a percentage."""
    return totals(known_cases(spark, tables_dir), "new_cases", "new_deaths")


GLOBAL_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT CAST(sum(new_cases) AS BIGINT) AS total_new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_pct
FROM current_cases WHERE continent IS NOT NULL"""


def daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: new cases and deaths over known-continent locations, and deaths as a percentage."""
    df = totals(known_cases(spark, tables_dir), "new_cases", "new_deaths", by=["date"])
    df = df.select("date", "total_new_cases", "total_new_deaths", "death_pct")
    return df.orderBy(F.asc_nulls_first("total_new_cases"), F.asc_nulls_first("total_new_deaths"), "date")


DAILY_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT date, CAST(sum(new_cases) AS BIGINT) AS total_new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_pct
FROM current_cases WHERE continent IS NOT NULL GROUP BY date
ORDER BY total_new_cases NULLS FIRST, total_new_deaths NULLS FIRST, date"""


def location_pattern_totals(spark: SparkSession, tables_dir: str, text: str = "KA") -> DataFrame:
    """Totals over known-continent locations whose name contains `text`, ignoring letter case."""
    df = known_cases(spark, tables_dir).where(F.lower("location").contains(text.lower()))
    return totals(df, "new_cases", "new_deaths")


LOCATION_PATTERN_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT CAST(sum(new_cases) AS BIGINT) AS total_new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths,
       CAST(sum(new_deaths) AS DOUBLE) / NULLIF(sum(new_cases), 0) * 100 AS death_pct
FROM current_cases WHERE continent IS NOT NULL AND contains(lower(location), lower('KA'))"""


def continent_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True per-continent daily sums of new cases and deaths, with the number of locations summed."""
    return known_cases(spark, tables_dir).groupBy("continent", "date").agg(
        F.sum("new_cases").alias("new_cases"),
        F.sum("new_deaths").alias("new_deaths"),
        F.count(F.lit(1)).alias("reporting_locations"),
    )


CONTINENT_DAILY_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT continent, date, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS reporting_locations
FROM current_cases WHERE continent IS NOT NULL GROUP BY continent, date"""


def continent_latest_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Continent totals as the sum of each location's latest cumulative figures."""
    latest = latest_per_key(known_cases(spark, tables_dir), ["location"], [F.col("date").desc()])
    return latest.groupBy("continent").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("total_cases").alias("total_cases"),
        F.sum("total_deaths").alias("total_deaths"),
    )


CONTINENT_LATEST_TOTALS_SQL = f"""WITH {CURRENT_CASES_SQL},
latest AS (
  SELECT * FROM current_cases WHERE continent IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1
)
SELECT continent, count(*) AS locations, CAST(sum(total_cases) AS BIGINT) AS total_cases,
       CAST(sum(total_deaths) AS BIGINT) AS total_deaths
FROM latest GROUP BY continent"""


def cases_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases and deaths per location, per continent and overall, in one result."""
    by_location = known_cases(spark, tables_dir).groupBy("continent", "location").agg(
        F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"), F.count(F.lit(1)).alias("rows"))
    sums = [F.sum("new_cases").alias("new_cases"), F.sum("new_deaths").alias("new_deaths"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    none = F.lit(None).cast("string")
    by_continent = by_location.groupBy("continent").agg(*sums).withColumn("location", none)
    # Without groups, the overall row exists even if there are no cases.
    overall = by_location.agg(*sums).withColumns({"continent": none, "location": none})
    return reduce(DataFrame.unionByName, [
        rows.select(F.lit(level).alias("level"), "continent", "location", "new_cases", "new_deaths", "rows")
        for level, rows in (("location", by_location), ("continent", by_continent), ("all", overall))])


CASES_ROLLUP_SQL = f"""WITH {CURRENT_CASES_SQL},
known AS (SELECT * FROM current_cases WHERE continent IS NOT NULL)
SELECT 'location' AS level, continent, location, CAST(sum(new_cases) AS BIGINT) AS new_cases,
       CAST(sum(new_deaths) AS BIGINT) AS new_deaths, count(*) AS rows
FROM known GROUP BY continent, location
UNION ALL
SELECT 'continent', continent, NULL, CAST(sum(new_cases) AS BIGINT), CAST(sum(new_deaths) AS BIGINT), count(*)
FROM known GROUP BY continent
UNION ALL
SELECT 'all', NULL, NULL, CAST(sum(new_cases) AS BIGINT), CAST(sum(new_deaths) AS BIGINT), count(*)
FROM known"""


# Calendar years the continent pivot reports, one column each.
PIVOT_YEARS = (2020, 2021, 2022, 2023)


def continent_year_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases per continent and calendar year, one column per year."""
    df = known_cases(spark, tables_dir).withColumn("year", F.year("date"))
    pivoted = df.groupBy("continent").pivot("year", list(PIVOT_YEARS)).agg(F.sum("new_cases"))
    return pivoted.select("continent", *[F.col(str(y)).alias(f"cases_{y}") for y in PIVOT_YEARS])


CONTINENT_YEAR_PIVOT_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT continent,
       CAST(sum(new_cases) FILTER (WHERE year(date) = 2020) AS BIGINT) AS cases_2020,
       CAST(sum(new_cases) FILTER (WHERE year(date) = 2021) AS BIGINT) AS cases_2021,
       CAST(sum(new_cases) FILTER (WHERE year(date) = 2022) AS BIGINT) AS cases_2022,
       CAST(sum(new_cases) FILTER (WHERE year(date) = 2023) AS BIGINT) AS cases_2023
FROM current_cases WHERE continent IS NOT NULL GROUP BY continent"""


def top_locations_by_deaths(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k locations with the highest peak death count in each continent."""
    peak = (known_cases(spark, tables_dir).groupBy("continent", "location")
            .agg(F.max("total_deaths").alias("peak_deaths"))
            .where(F.col("peak_deaths").isNotNull()))
    w = Window.partitionBy("continent").orderBy(F.desc("peak_deaths"), F.asc("location"))
    return (peak.withColumn("rank_in_continent", F.row_number().over(w))
            .where(F.col("rank_in_continent") <= k)
            .select("continent", "location", "peak_deaths", "rank_in_continent"))


TOP_LOCATIONS_BY_DEATHS_SQL = f"""WITH {CURRENT_CASES_SQL},
peak AS (
  SELECT continent, location, max(total_deaths) AS peak_deaths
  FROM current_cases WHERE continent IS NOT NULL GROUP BY continent, location
  HAVING max(total_deaths) IS NOT NULL
)
SELECT continent, location, peak_deaths,
       CAST(row_number() OVER (PARTITION BY continent ORDER BY peak_deaths DESC, location) AS INTEGER)
         AS rank_in_continent
FROM peak
QUALIFY rank_in_continent <= 10"""


def peak_case_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day with the most new cases for each location (earliest on ties)."""
    df = current_cases(spark, tables_dir).where(F.col("new_cases").isNotNull())
    best = latest_per_key(df, ["location"], [F.col("new_cases").desc(), F.col("date").asc()])
    return best.select("location", F.col("date").alias("peak_date"), F.col("new_cases").alias("peak_new_cases"))


PEAK_CASE_DAY_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location, date AS peak_date, new_cases AS peak_new_cases
FROM current_cases WHERE new_cases IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location ORDER BY new_cases DESC, date) = 1"""


def first_death_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each location's first reported case to its first reported death."""
    df = current_cases(spark, tables_dir).groupBy("location").agg(
        F.min(F.when(F.col("total_cases") > 0, F.col("date"))).alias("first_case_date"),
        F.min(F.when(F.col("total_deaths") > 0, F.col("date"))).alias("first_death_date"),
    )
    return (df.where(F.col("first_case_date").isNotNull())
            .withColumn("lag_days", F.datediff("first_death_date", "first_case_date").cast("int")))


FIRST_DEATH_LAG_SQL = f"""WITH {CURRENT_CASES_SQL},
firsts AS (
  SELECT location, min(date) FILTER (WHERE total_cases > 0) AS first_case_date,
         min(date) FILTER (WHERE total_deaths > 0) AS first_death_date
  FROM current_cases GROUP BY location
)
SELECT location, first_case_date, first_death_date,
       CAST(first_death_date - first_case_date AS INTEGER) AS lag_days
FROM firsts WHERE first_case_date IS NOT NULL"""


def population_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations whose current rows hold more than one population (NULL counting as a value)."""
    pop = F.col("population")
    df = current_cases(spark, tables_dir).groupBy("location").agg(
        (F.count_distinct(pop) + F.max(F.when(pop.isNull(), 1).otherwise(0))).cast("long").alias("populations"),
        F.min(pop).alias("min_population"),
        F.max(pop).alias("max_population"),
    )
    return df.where(F.col("populations") > 1)


POPULATION_CHANGES_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT location,
       CAST(count(DISTINCT population) + max(CASE WHEN population IS NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS populations,
       min(population) AS min_population, max(population) AS max_population
FROM current_cases GROUP BY location
HAVING count(DISTINCT population) + max(CASE WHEN population IS NULL THEN 1 ELSE 0 END) > 1"""


def approx_distinct_locations_daily(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate number of locations with new cases on each day (HyperLogLog++ sketch).

    The sketch merges map-side, so a day's count costs a few kilobytes of
    shuffle however many locations report on it.
    """
    active = F.when(F.col("new_cases") > 0, F.col("location"))
    return current_cases(spark, tables_dir).groupBy("date").agg(
        F.approx_count_distinct(active, rsd).alias("active_locations"))


def approx_fatality_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the deaths-to-cases percentage per continent."""
    df = known_cases(spark, tables_dir).withColumn("death_pct", percent("total_deaths", "total_cases"))
    q = F.percentile_approx("death_pct", [0.5, 0.9], accuracy)
    out = df.groupBy("continent").agg(F.count("death_pct").alias("n"), q.alias("_q"))
    return out.where(F.col("n") > 0).select(
        "continent", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def deaths_per_million_by_continent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per continent and day, new deaths per million people over locations reporting that day.

    Sums new deaths and populations of the continent's current rows with a
    known, positive population, so continents of different size compare
    fairly.  NULL when no such location reports deaths that day.
    """
    df = known_cases(spark, tables_dir).where(F.col("population") > 0)
    out = df.groupBy("continent", "date").agg(
        F.sum("new_deaths").alias("new_deaths"),
        F.sum(F.when(F.col("new_deaths").isNotNull(), F.col("population"))).alias("population"))
    return out.withColumn("deaths_per_million", F.try_divide(F.col("new_deaths").cast("double"),
                                                             F.col("population")) * F.lit(1_000_000.0))


DEATHS_PER_MILLION_BY_CONTINENT_SQL = f"""WITH {CURRENT_CASES_SQL}
SELECT continent, date, CAST(sum(new_deaths) AS BIGINT) AS new_deaths,
       CAST(sum(population) FILTER (WHERE new_deaths IS NOT NULL) AS BIGINT) AS population,
       CAST(sum(new_deaths) AS DOUBLE)
         / NULLIF(sum(population) FILTER (WHERE new_deaths IS NOT NULL), 0) * 1000000 AS deaths_per_million
FROM current_cases WHERE continent IS NOT NULL AND population > 0 GROUP BY continent, date"""
