"""Loading the raw feeds: declared schemas, validation, quarantine and the current tables.

* The case and vaccination feeds are validated, invalid rows are written to a
  quarantine table with their reason, and the valid rows are reduced to the
  current report per location and day and written as the current panel.
* The sales register is validated the same way and merged into a durable sales
  table keyed by unique_id, where a later load replaces a stored row.

Each job writes under the shared storage root (see ``panelprep.sources.tables``)
and returns the stored table.  Writes replace their target, so a re-run gives
the same rows.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators import validation
from panelprep.operators.current import current_reports
from panelprep.operators.profile import profile_columns
from panelprep.sources import tables
from panelprep.sources.feeds import (
    CASE_REPORTS,
    PROPERTY_SALES,
    SCHEMAS,
    VACCINATION_REPORTS,
    read_table,
    table_path,
)

RULES = {
    CASE_REPORTS: validation.case_report_rules,
    VACCINATION_REPORTS: validation.vaccination_report_rules,
    PROPERTY_SALES: validation.property_sale_rules,
}


def source_path(spark: SparkSession, kind: str, tables_dir: str, feed: str) -> str:
    """Where a job keeps its output for one source of a feed; other jobs and sources have paths of their own."""
    return tables.output_path(spark, kind, f"{feed}_{tables.source_tag(table_path(tables_dir, feed))}")


def write_quarantine(spark: SparkSession, raw: DataFrame, feed: str, path: str) -> DataFrame:
    """Write the failing rows of a feed with their reason, replacing an earlier quarantine at `path`."""
    return tables.write_and_read(spark, validation.quarantined(raw, RULES[feed]()), path)


def load_current_panel(spark: SparkSession, tables_dir: str, feed: str, out_path: str | None = None) -> DataFrame:
    """Validate a report feed, quarantine bad rows, and write its current rows per location and day."""
    raw = read_table(spark, tables_dir, feed)
    write_quarantine(spark, raw, feed, source_path(spark, "quarantine", tables_dir, feed))
    current = current_reports(validation.valid_rows(raw, RULES[feed]()))
    out_path = out_path or source_path(spark, "current", tables_dir, feed)
    return tables.write_and_read(spark, current.select(*raw.columns), out_path)


def case_report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw case feed failing validation, each with the first failing reason."""
    path = source_path(spark, "quarantine_reports", tables_dir, CASE_REPORTS)
    return write_quarantine(spark, read_table(spark, tables_dir, CASE_REPORTS), CASE_REPORTS, path)


def vaccination_report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the raw vaccination feed failing validation, each with the first failing reason."""
    path = source_path(spark, "quarantine_reports", tables_dir, VACCINATION_REPORTS)
    return write_quarantine(spark, read_table(spark, tables_dir, VACCINATION_REPORTS), VACCINATION_REPORTS, path)


def ingest_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, current case panel: one row per location and day, written to shared storage."""
    return load_current_panel(spark, tables_dir, CASE_REPORTS)


def ingest_vaccination_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, current vaccination panel: one row per location and day, written to shared storage."""
    return load_current_panel(spark, tables_dir, VACCINATION_REPORTS)


LOADED_AT = "_loaded_at"


def sales_table(path: str) -> tables.KeyedTable:
    """Register rows by unique_id; a later load replaces a stored row."""
    return tables.KeyedTable(path, ["unique_id"], [F.col(LOADED_AT).desc()])


def merge_sales_batch(batch: DataFrame, path: str, loaded_at: int | None = None) -> None:
    """Add one load of register rows to the sales table at `path`, its invalid rows to the quarantine beside it."""
    loaded_at = loaded_at if loaded_at is not None else time.time_ns() // 1000
    rules = RULES[PROPERTY_SALES]()
    rejected = validation.quarantined(batch, rules).withColumn(LOADED_AT, F.lit(loaded_at))
    tables.add_batch(f"{path}/quarantine", rejected, loaded_at)
    sales_table(path).add(validation.valid_rows(batch, rules).withColumn(LOADED_AT, F.lit(loaded_at)), loaded_at)


def read_sales_table(spark: SparkSession, path: str) -> DataFrame:
    return sales_table(path).current(spark).drop(LOADED_AT)


def read_rejected_sales(spark: SparkSession, path: str) -> DataFrame:
    """The invalid rows of all loads, with reason and load."""
    return tables.read_batches(spark, f"{path}/quarantine")


def ingest_property_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the register with its schema, quarantine bad rows and merge it into the sales table."""
    raw = read_table(spark, tables_dir, PROPERTY_SALES)
    path = source_path(spark, "sales", tables_dir, PROPERTY_SALES)
    merge_sales_batch(raw, path)
    return read_sales_table(spark, path).select(*raw.columns)


# Reference SQL: quarantine reasons (first failing check) and current rows of valid reports.
CASE_QUARANTINE_SQL = """SELECT *, CASE
    WHEN trim(location) = '' THEN 'empty_location'
    WHEN population < 0 THEN 'negative_population'
    WHEN total_cases < 0 THEN 'negative_total_cases'
    WHEN total_deaths < 0 THEN 'negative_total_deaths'
    WHEN new_deaths < 0 THEN 'negative_new_deaths' END AS reason
FROM case_reports"""

CASE_REPORT_QUARANTINE_SQL = f"SELECT * FROM ({CASE_QUARANTINE_SQL}) WHERE reason IS NOT NULL"

INGEST_CASE_REPORTS_SQL = f"""SELECT report_id, iso_code, continent, rtrim(location) AS location, date, population,
       new_cases, total_cases, new_deaths, total_deaths, reported_at
FROM ({CASE_QUARANTINE_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) = 1"""

VACCINATION_QUARANTINE_SQL = """SELECT *, CASE
    WHEN trim(location) = '' THEN 'empty_location'
    WHEN new_vaccinations < 0 THEN 'negative_new_vaccinations'
    WHEN total_vaccinations < 0 THEN 'negative_total_vaccinations'
    WHEN people_vaccinated < 0 THEN 'negative_people_vaccinated' END AS reason
FROM vaccination_reports"""

VACCINATION_REPORT_QUARANTINE_SQL = f"SELECT * FROM ({VACCINATION_QUARANTINE_SQL}) WHERE reason IS NOT NULL"

INGEST_VACCINATION_REPORTS_SQL = f"""SELECT report_id, iso_code, rtrim(location) AS location, date, new_vaccinations,
       total_vaccinations, people_vaccinated, reported_at
FROM ({VACCINATION_QUARANTINE_SQL}) WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) = 1"""

INGEST_PROPERTY_SALES_SQL = """SELECT * FROM property_sales
WHERE NOT coalesce(trim(parcel_id) = '', false) AND NOT coalesce(sale_price < 0, false)"""


def profile_raw_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, distinct and most frequent values of every column of the three feeds, to look at before a run."""
    profiles = [profile_columns(read_table(spark, tables_dir, name)).select(F.lit(name).alias("table_name"), "*") for name in RULES]
    return reduce(DataFrame.unionByName, profiles)


PROFILE_RAW_TABLES_SQL = " UNION ALL ".join(f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS "rows",
       count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
       (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM {table} GROUP BY {column})) AS most_common_rows
FROM {table}""" for table in RULES for column in SCHEMAS[table].fieldNames())
