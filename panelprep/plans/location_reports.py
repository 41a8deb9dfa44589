"""Cases, deaths and vaccinations of each location side by side: a daily series without gaps, and a dashboard view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelprep.operators.daily import spread_totals
from panelprep.plans.coverage_reports import CURRENT_VACCINATIONS_SQL, current_vaccinations
from panelprep.plans.panel_reports import CURRENT_CASES_SQL, current_cases
from panelprep.sources import tables
from panelprep.sources.feeds import CASE_REPORTS, VACCINATION_REPORTS, table_path


def gap_free_daily_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New cases, deaths and vaccinations for every calendar day, to compare weekly reporters with daily ones.

    The figures come from the cumulative totals: rises are spread over the days since
    the total before, and totals that were corrected downwards later are lowered.
    """
    cases = current_cases(spark, tables_dir).select("location", "date", "total_cases", "total_deaths")
    doses = current_vaccinations(spark, tables_dir).select("location", "date", "total_vaccinations")
    # Both sides are partitioned by location and date already, so the join adds no shuffle.
    return spread_totals(cases.join(doses, ["location", "date"], "full"), "location", "date", {
        "new_cases": "total_cases", "new_deaths": "total_deaths", "new_vaccinations": "total_vaccinations"})


GAP_FREE_DAILY_PANEL_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL},
totals AS (
  SELECT location, date, 'cases' AS measure, total_cases AS total FROM current_cases
  UNION ALL SELECT location, date, 'deaths', total_deaths FROM current_cases
  UNION ALL SELECT location, date, 'vaccinations', total_vaccinations FROM current_vaccinations
),
lowered AS (
  SELECT location, measure, date, min(total) OVER (PARTITION BY location, measure ORDER BY date
                                                   ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS total
  FROM totals WHERE total IS NOT NULL
),
steps AS (
  SELECT location, measure, date, lag(date) OVER w AS before,
         (total - lag(total) OVER w) / date_diff('day', lag(date) OVER w, date) AS amount
  FROM lowered WINDOW w AS (PARTITION BY location, measure ORDER BY date)
),
days AS (
  SELECT location, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM lowered GROUP BY location
)
SELECT d.location, d.date, max(amount) FILTER (WHERE measure = 'cases') AS new_cases,
       max(amount) FILTER (WHERE measure = 'deaths') AS new_deaths,
       max(amount) FILTER (WHERE measure = 'vaccinations') AS new_vaccinations
FROM days d LEFT JOIN steps s ON d.location = s.location AND d.date > s.before AND d.date <= s.date
GROUP BY d.location, d.date"""


# Spark SQL of the view: the latest known figure of each kind over the current reports of both feeds.
LOCATION_DASHBOARD_VIEW = """
WITH cases AS (
  SELECT rtrim(location) AS location, date, continent, population, total_cases, total_deaths,
         row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) AS pick
  FROM parquet.`{cases}`
), vaccinations AS (
  SELECT rtrim(location) AS location, date, total_vaccinations, people_vaccinated,
         row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) AS pick
  FROM parquet.`{vaccinations}`
), latest_cases AS (
  SELECT location, max_by(continent, date) AS continent, max(date) AS last_case_date,
         max_by(population, date) FILTER (WHERE population IS NOT NULL) AS population,
         max_by(total_cases, date) FILTER (WHERE total_cases IS NOT NULL) AS total_cases,
         max_by(total_deaths, date) FILTER (WHERE total_deaths IS NOT NULL) AS total_deaths
  FROM cases WHERE pick = 1 AND continent IS NOT NULL GROUP BY location
), latest_vaccinations AS (
  SELECT location,
         max_by(total_vaccinations, date) FILTER (WHERE total_vaccinations IS NOT NULL) AS total_vaccinations,
         max_by(people_vaccinated, date) FILTER (WHERE people_vaccinated IS NOT NULL) AS people_vaccinated
  FROM vaccinations WHERE pick = 1 GROUP BY location
)
SELECT c.location, c.continent, c.last_case_date, c.population, c.total_cases, c.total_deaths,
       v.total_vaccinations, v.people_vaccinated,
       CAST(c.total_deaths AS DOUBLE) / nullif(c.total_cases, 0) * 100 AS death_pct,
       CAST(c.total_cases AS DOUBLE) / nullif(c.population, 0) * 100 AS infection_pct,
       CAST(v.people_vaccinated AS DOUBLE) / nullif(c.population, 0) * 100 AS vaccinated_pct
FROM latest_cases c LEFT JOIN latest_vaccinations v ON c.location = v.location"""


def publish_location_dashboard(spark: SparkSession, tables_dir: str, name: str = "location_dashboard") -> DataFrame:
    """Publish the latest figures of each location with a known continent as a named view, and read it back."""
    return tables.publish_view(spark, name, LOCATION_DASHBOARD_VIEW.format(
        cases=table_path(tables_dir, CASE_REPORTS), vaccinations=table_path(tables_dir, VACCINATION_REPORTS)))


LOCATION_DASHBOARD_SQL = f"""WITH {CURRENT_CASES_SQL}, {CURRENT_VACCINATIONS_SQL},
known AS (SELECT * FROM current_cases WHERE continent IS NOT NULL),
figures AS (
  SELECT l.location, l.continent, l.date AS last_case_date,
    (SELECT population FROM known k WHERE k.location = l.location AND population IS NOT NULL ORDER BY date DESC LIMIT 1) AS population,
    (SELECT total_cases FROM known k WHERE k.location = l.location AND total_cases IS NOT NULL ORDER BY date DESC LIMIT 1) AS total_cases,
    (SELECT total_deaths FROM known k WHERE k.location = l.location AND total_deaths IS NOT NULL ORDER BY date DESC LIMIT 1) AS total_deaths,
    (SELECT total_vaccinations FROM current_vaccinations v WHERE v.location = l.location AND total_vaccinations IS NOT NULL
     ORDER BY date DESC LIMIT 1) AS total_vaccinations,
    (SELECT people_vaccinated FROM current_vaccinations v WHERE v.location = l.location AND people_vaccinated IS NOT NULL
     ORDER BY date DESC LIMIT 1) AS people_vaccinated
  FROM (SELECT * FROM known QUALIFY row_number() OVER (PARTITION BY location ORDER BY date DESC) = 1) l
)
SELECT *, CAST(total_deaths AS DOUBLE) / nullif(total_cases, 0) * 100 AS death_pct,
       CAST(total_cases AS DOUBLE) / nullif(population, 0) * 100 AS infection_pct,
       CAST(people_vaccinated AS DOUBLE) / nullif(population, 0) * 100 AS vaccinated_pct
FROM figures"""
