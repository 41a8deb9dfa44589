"""Declared schemas of the raw tables and readers for them.

Tables live as Parquet datasets named ``<name>.parquet`` under a tables folder
(a single file or a folder of part files).  Reading with the declared schema,
rather than trusting whatever a file carries, makes a type change in a feed fail
loudly at the scan instead of deep inside a report.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CASE_REPORTS = "case_reports"
VACCINATION_REPORTS = "vaccination_reports"
PROPERTY_SALES = "property_sales"
EVENTS = "events"
ORDER_LINES = "lineitem"

CASE_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("population", T.LongType()),
    T.StructField("new_cases", T.LongType()),
    T.StructField("total_cases", T.LongType()),
    T.StructField("new_deaths", T.LongType()),
    T.StructField("total_deaths", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

VACCINATION_REPORTS_SCHEMA = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("new_vaccinations", T.LongType()),
    T.StructField("total_vaccinations", T.LongType()),
    T.StructField("people_vaccinated", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
])

PROPERTY_SALES_SCHEMA = T.StructType([
    T.StructField("unique_id", T.LongType()),
    T.StructField("parcel_id", T.StringType()),
    T.StructField("land_use", T.StringType()),
    T.StructField("property_address", T.StringType()),
    T.StructField("sale_date", T.TimestampNTZType()),
    T.StructField("sale_price", T.LongType()),
    T.StructField("legal_reference", T.StringType()),
    T.StructField("sold_as_vacant", T.StringType()),
    T.StructField("owner_name", T.StringType()),
    T.StructField("owner_address", T.StringType()),
    T.StructField("acreage", T.DoubleType()),
    T.StructField("tax_district", T.StringType()),
    T.StructField("land_value", T.LongType()),
    T.StructField("building_value", T.LongType()),
    T.StructField("total_value", T.LongType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("full_bath", T.IntegerType()),
    T.StructField("half_bath", T.IntegerType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
])

# Only what the reports on orders use.
ORDER_LINES_SCHEMA = T.StructType([
    T.StructField("l_orderkey", T.LongType()),
    T.StructField("l_partkey", T.LongType()),
])

SCHEMAS = {
    EVENTS: EVENTS_SCHEMA,
    ORDER_LINES: ORDER_LINES_SCHEMA,
    CASE_REPORTS: CASE_REPORTS_SCHEMA,
    VACCINATION_REPORTS: VACCINATION_REPORTS_SCHEMA,
    PROPERTY_SALES: PROPERTY_SALES_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CASE_REPORTS)


def read_vaccination_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, VACCINATION_REPORTS)


def read_property_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROPERTY_SALES)


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Path a file stream can watch: the folder itself, or a glob naming one file.

    The streaming file source lists a folder for new files; a table that is a
    single Parquet file is watched through a glob that matches exactly it.
    """
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if system.exists(file) and system.getFileStatus(file).isFile():
        head, _, tail = path.rpartition("/")
        return f"{head}/{tail[:-1]}[{tail[-1]}]"
    return path


def read_table_stream(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a raw table's files with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_source_path(spark, path))
