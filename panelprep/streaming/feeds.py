"""Streaming jobs over the raw feeds, written with Structured Streaming and ``foreachBatch``.

Every job reads a feed as a file stream with its declared schema and applies
each micro-batch to durable keyed tables (``panelprep.sources.tables.KeyedTable``).
The newest row of a key is chosen by the data itself (latest ``reported_at``, then
highest ``report_id``; lowest row id for donors; the newest batch for derived
rows).  A batch writes folders of its own and changes no others: when it is broken
off, even between two tables, the stream's checkpoint (offsets and commits in
shared storage) repeats it, and only what is missing is written.

The registered jobs run the stream until all available input is processed
(``availableNow``) and return the target table.  Their tables and checkpoints
are named after the source location, so two sources never share state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent
from panelprep.operators import validation
from panelprep.operators.cleaning import CleaningSpec, clean_records, sibling_donors
from panelprep.operators.current import trim_location
from panelprep.operators.panel import running_coverage
from panelprep.sources import tables
from panelprep.sources.feeds import (
    CASE_REPORTS,
    CASE_REPORTS_SCHEMA,
    PROPERTY_SALES,
    PROPERTY_SALES_SCHEMA,
    VACCINATION_REPORTS,
    VACCINATION_REPORTS_SCHEMA,
    read_table_stream,
    table_path,
)

RULES = {
    CASE_REPORTS: validation.case_report_rules,
    VACCINATION_REPORTS: validation.vaccination_report_rules,
}


def latest_report():
    """Ordering that puts the current report of a key first."""
    return [F.col("reported_at").desc(), F.col("report_id").desc()]


# Layout version of stream state; a change of layout starts new state instead of resuming old.
STATE_VERSION = 4

COVERAGE_SCHEMA = ("continent string, location string, date date, population bigint, new_vaccinations bigint, "
                   "running_total double, coverage_pct double")


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def start_stream(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str,
    processing_time: str | None = None, output_mode: str = "append",
) -> StreamingQuery:
    """Start applying micro-batches with `on_batch`; returns the running query.

    With `processing_time` (e.g. "5 minutes") the query keeps running and picks
    up new files as they land; without it, it processes what is available now
    and stops.  Either way it resumes from `checkpoint` after a stop.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(
    stream: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append",
) -> None:
    """Process everything available now in micro-batches, then stop; resumable from `checkpoint`."""
    query = start_stream(stream, on_batch, checkpoint, output_mode=output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")


class StreamPaths:
    """Target, checkpoint and side tables of one streaming job over one source."""

    def __init__(self, spark: SparkSession, job: str, source: str, root: str | None = None):
        base = root or tables.output_path(
            spark, "streams", f"{job}_v{STATE_VERSION}_{tables.source_tag(source)}")
        self.base = base
        self.target = f"{base}/table"
        self.checkpoint = f"{base}/checkpoint"
        self.quarantine = f"{base}/quarantine"

    def side(self, name: str) -> str:
        return f"{self.base}/{name}"


# --- current panels ----------------------------------------------------------

def current_panel(path: str) -> tables.KeyedTable:
    """The latest report of each location and day."""
    return tables.KeyedTable(path, ["location", "date"], latest_report(), sort_by="date")


def panel_batch_handler(feed: str, paths: StreamPaths):
    """foreachBatch function: validate, quarantine, and add the valid reports to the current panel."""
    rules, panel = RULES[feed](), current_panel(paths.target)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # A micro-batch is a fixed list of files; re-reading it is cheaper than caching it.
        tables.add_batch(paths.quarantine, validation.quarantined(batch, rules), batch_id)
        panel.add(trim_location(validation.valid_rows(batch, rules)), batch_id)

    return handle


def stream_current_panel(
    spark: SparkSession, source: str, feed: str, paths: StreamPaths, max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current panel of a report feed up to date from its files; return the target table."""
    stream = read_table_stream(spark, source, feed, max_files_per_trigger)
    run_until_caught_up(stream, panel_batch_handler(feed, paths), paths.checkpoint)
    return read_keyed_panel(spark, paths, feed)


def read_keyed_panel(spark: SparkSession, paths: StreamPaths, feed: str) -> DataFrame:
    """The current panel a stream maintains, in the feed's column order (empty before any output)."""
    schema = CASE_REPORTS_SCHEMA if feed == CASE_REPORTS else VACCINATION_REPORTS_SCHEMA
    return (current_panel(paths.target).current(spark) or _empty(spark, schema)).select(*schema.names)


def stream_case_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current case panel kept up to date from the case feed read as a stream."""
    src = table_path(tables_dir, CASE_REPORTS)
    return stream_current_panel(spark, src, CASE_REPORTS, StreamPaths(spark, "case_panel", src))


def stream_vaccination_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current vaccination panel kept up to date from the vaccination feed read as a stream."""
    src = table_path(tables_dir, VACCINATION_REPORTS)
    return stream_current_panel(spark, src, VACCINATION_REPORTS, StreamPaths(spark, "vaccination_panel", src))


# --- daily totals with a lateness cutoff -------------------------------------

def accepted_within(days: int):
    """Reports arriving at most `days` days after midnight at the start of their day."""
    return F.col("reported_at") <= F.col("date").cast("timestamp_ntz") + F.make_interval(days=F.lit(days))


def _daily_totals(paths: StreamPaths) -> tables.KeyedTable:
    return tables.KeyedTable(paths.target, ["date"], [F.col("_batch").desc()])


def daily_totals_handler(paths: StreamPaths, cutoff_days: int = 30):
    """foreachBatch function: keep accepted current rows and recompute the days that the batch reports.

    A day whose rows have all lost their continent stays in the table, marked as
    unknown, so that it replaces the totals it had before.
    """
    panel, day_totals = current_panel(paths.side("current")), _daily_totals(paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted = trim_location(batch.where(accepted_within(cutoff_days)))
        panel.add(accepted, batch_id)
        days = accepted.select("date").distinct()
        first, last = days.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        rows = panel.current(batch.sparkSession, among=days).where(F.col("date").between(first, last))
        known = F.col("continent").isNotNull()
        totals = (rows.groupBy("date")
                  .agg(F.sum(F.when(known, F.col("new_cases"))).alias("total_new_cases"),
                       F.sum(F.when(known, F.col("new_deaths"))).alias("total_new_deaths"),
                       F.max(known).alias("_known")))
        day_totals.add(totals.withColumn("_batch", F.lit(batch_id)), batch_id)

    return handle


def stream_daily_totals(
    spark: SparkSession, source: str, paths: StreamPaths, cutoff_days: int = 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    stream = read_table_stream(spark, source, CASE_REPORTS, max_files_per_trigger)
    run_until_caught_up(stream, daily_totals_handler(paths, cutoff_days), paths.checkpoint)
    totals = _daily_totals(paths).current(spark)
    if totals is None:
        return _empty(spark, "date date, total_new_cases bigint, total_new_deaths bigint")
    return totals.where("_known").select("date", "total_new_cases", "total_new_deaths")


def stream_daily_totals_late_cutoff(spark: SparkSession, tables_dir: str, cutoff_days: int = 30) -> DataFrame:
    """Streaming daily totals of new cases and deaths, ignoring reports over `cutoff_days` late."""
    src = table_path(tables_dir, CASE_REPORTS)
    return stream_daily_totals(spark, src, StreamPaths(spark, f"daily_totals_cutoff{cutoff_days}", src), cutoff_days)


# The batch result the late-cutoff stream ends with: daily totals over reports arriving within
# 30 days of their day, latest per location and day.
STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL = """WITH accepted AS (
  SELECT * FROM case_reports WHERE reported_at <= CAST(date AS TIMESTAMP) + INTERVAL 30 DAY
), cur AS (
  SELECT * FROM accepted
  QUALIFY row_number() OVER (PARTITION BY rtrim(location), date ORDER BY reported_at DESC, report_id DESC) = 1
)
SELECT date, CAST(sum(new_cases) AS BIGINT) AS total_new_cases, CAST(sum(new_deaths) AS BIGINT) AS total_new_deaths
FROM cur WHERE continent IS NOT NULL GROUP BY date"""


# --- monthly sales volume (stateful aggregation) ------------------------------

def monthly_sales_stream(stream: DataFrame) -> DataFrame:
    """Running monthly totals; Spark keeps one state row per month in its checkpointed state store."""
    return (stream.groupBy(F.trunc(F.to_date("sale_date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("sales"), F.sum("sale_price").alias("total_price")))


def monthly_sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly sales and value over sales arriving in any order, late rows for old months included."""
    src = table_path(tables_dir, PROPERTY_SALES)
    paths = StreamPaths(spark, "monthly_sales", src)
    months = tables.KeyedTable(paths.target, ["month_start"], [F.col("_batch").desc()])

    def handle(updated: DataFrame, batch_id: int) -> None:
        months.add(updated.withColumn("_batch", F.lit(batch_id)), batch_id)

    stream = monthly_sales_stream(read_table_stream(spark, src, PROPERTY_SALES))
    run_until_caught_up(stream, handle, paths.checkpoint, output_mode="update")
    empty = _empty(spark, "month_start date, sales bigint, total_price bigint")
    return (months.current(spark) or empty).select("month_start", "sales", "total_price")


# The batch result the monthly stream ends with: sales count and value by calendar month.
MONTHLY_SALES_VOLUME_SQL = """SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month_start, count(*) AS sales,
       CAST(sum(sale_price) AS BIGINT) AS total_price
FROM property_sales GROUP BY 1"""


# --- incremental record cleaning --------------------------------------------

def _cleaned_sales(paths: StreamPaths, spec: CleaningSpec) -> tables.KeyedTable:
    return tables.KeyedTable(paths.target, [spec.row_id], [F.col("_batch").desc(), F.col("_own").desc()])


def sales_cleaning_handler(paths: StreamPaths, spec: CleaningSpec = CleaningSpec()):
    """foreachBatch function keeping the cleaned sales table current.

    Side tables: `donors` (per parcel, the lowest-id sale with an address) and
    `missing` (sales without an address).  A batch re-cleans its own rows and the
    stored address-less rows of every parcel whose donor it may have improved,
    so an earlier fill is revised when a lower-id donor arrives and a later
    address-less row is filled from rows already seen.  The input is read once for
    each side table and once for its rows with an address; the other steps work on
    what the side tables stored of the batch.
    """
    key, row_id, addr = spec.key, spec.row_id, spec.address
    donors = tables.KeyedTable(paths.side("donors"), [key], [F.col("_donor_id").asc()])
    missing = tables.KeyedTable(paths.side("missing"), [row_id], [F.col("_seen").desc()])
    cleaned = _cleaned_sales(paths, spec)

    def handle(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        donors.add(sibling_donors(rows, addr, key, row_id), batch_id)
        improved = donors.batch(spark, batch_id).select(key)
        earlier = missing.current(spark, among=improved)
        missing.add(rows.where(F.col(addr).isNull()).withColumn("_seen", F.lit(batch_id)), batch_id)
        added = missing.batch(spark, batch_id)
        unfilled, parcels = added.select(*rows.columns, F.lit(True).alias("_own")), added.select(key)
        if earlier is not None:
            # Address-less rows of earlier batches whose parcel may have a better donor now.
            revised = earlier.where(F.col("_seen") < batch_id).join(improved, key, "left_semi")
            unfilled = unfilled.unionByName(revised.select(*rows.columns, F.lit(False).alias("_own")))
            parcels = parcels.union(improved)
        # The fill treats rows with and without an address apart.  As these columns tell Spark
        # that one side is never NULL and the other always is, each side is read only once.
        known = rows.where(F.col(addr).isNotNull()).withColumns({addr: F.coalesce(addr, F.lit("")), "_own": F.lit(True)})
        redo = known.unionByName(unfilled.withColumn(addr, F.lit(None).cast("string")))
        result = clean_records(redo, spec, donors=donors.current(spark, among=parcels.distinct()))
        cleaned.add(result.withColumn("_batch", F.lit(batch_id)), batch_id)

    return handle


def stream_sales_cleaning(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The cleaned sales table kept current while sales arrive as a stream."""
    src = table_path(tables_dir, PROPERTY_SALES)
    return stream_clean_sales(spark, src, StreamPaths(spark, "clean_sales", src), max_files_per_trigger)


def stream_clean_sales(
    spark: SparkSession, source: str, paths: StreamPaths, max_files_per_trigger: int | None = None,
) -> DataFrame:
    stream = read_table_stream(spark, source, PROPERTY_SALES, max_files_per_trigger)
    run_until_caught_up(stream, sales_cleaning_handler(paths), paths.checkpoint)
    stored = _cleaned_sales(paths, CleaningSpec()).current(spark)
    if stored is None:
        return clean_records(_empty(spark, PROPERTY_SALES_SCHEMA))
    return stored.drop("_batch", "_own")


# --- incremental running coverage -----------------------------------------

COVERAGE_FEED_COLUMNS = ["kind", "report_id", "location", "date", "reported_at", "continent", "population",
                         "new_vaccinations"]


def coverage_feed(cases: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Both feeds as one stream of the columns coverage needs, tagged by kind."""
    c = cases.select(F.lit("case").alias("kind"), "report_id", "location", "date", "reported_at", "continent",
                     "population", F.lit(None).cast("long").alias("new_vaccinations"))
    v = vaccinations.select(F.lit("vaccination").alias("kind"), "report_id", "location", "date", "reported_at",
                            F.lit(None).cast("string").alias("continent"), F.lit(None).cast("long").alias("population"),
                            "new_vaccinations")
    return c.unionByName(v)


def _coverage(paths: StreamPaths) -> tables.KeyedTable:
    return tables.KeyedTable(paths.target, ["location", "date"], [F.col("_batch").desc()])


def coverage_refresh_handler(paths: StreamPaths):
    """foreachBatch function: update current rows, then recompute coverage from each changed day on.

    A report for a location can only change that location's running totals
    from the report's day on.  So for every location in the batch, with
    `start` its earliest reported day, the joined rows from `start` on are
    recomputed and written, offset by the stored running total of the last
    joined day before `start`.  No other location's rows are written.  Days
    without a continent are written too, marked as unknown, so that a revision
    can take a day out of the result.
    """
    current_cases = current_panel(paths.side("current_cases"))
    current_vaccinations = current_panel(paths.side("current_vaccinations"))
    coverage = _coverage(paths)

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = trim_location(batch)
        current_cases.add(rows.where("kind = 'case'").drop("kind", "new_vaccinations"), batch_id)
        current_vaccinations.add(rows.where("kind = 'vaccination'").select(
            "report_id", "location", "date", "reported_at", "new_vaccinations"), batch_id)
        starts = rows.groupBy("location").agg(F.min("date").alias("_start"))
        first = starts.agg(F.min("_start")).first()[0]
        if first is None:
            return

        def changed(panel: tables.KeyedTable) -> DataFrame:
            recent = panel.current(spark, among=starts.select("location")).where(F.col("date") >= first)
            return recent.join(starts, "location").where(F.col("date") >= F.col("_start")).drop("_start")

        cases = changed(current_cases)
        tail = running_coverage(cases, changed(current_vaccinations), with_percent=False)
        stored = coverage.current(spark, among=starts.select("location"))
        if stored is not None:
            before = (stored.where("_known").join(starts, "location").where(F.col("date") < F.col("_start"))
                      .groupBy("location").agg(F.max_by("running_total", "date").alias("_offset")))
            tail = tail.join(before, "location", "left")
        else:
            tail = tail.withColumn("_offset", F.lit(None).cast("double"))
        total = F.when(F.col("running_total").isNull() & F.col("_offset").isNull(), F.lit(None)).otherwise(
            F.coalesce("running_total", F.lit(0.0)) + F.coalesce("_offset", F.lit(0.0)))
        known = (tail.withColumn("running_total", total.cast("double")).drop("_offset")
                 .withColumns({"coverage_pct": percent("running_total", "population"), "_known": F.lit(True)}))
        unknown = cases.where("continent is null").select("location", "date", F.lit(False).alias("_known"))
        fresh = known.unionByName(unknown, allowMissingColumns=True)
        coverage.add(fresh.withColumn("_batch", F.lit(batch_id)), batch_id)

    return handle


def refresh_coverage(
    spark: SparkSession, cases_source: str, vaccinations_source: str, paths: StreamPaths,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    stream = coverage_feed(
        read_table_stream(spark, cases_source, CASE_REPORTS, max_files_per_trigger),
        read_table_stream(spark, vaccinations_source, VACCINATION_REPORTS, max_files_per_trigger))
    run_until_caught_up(stream, coverage_refresh_handler(paths), paths.checkpoint)
    stored = _coverage(paths).current(spark)
    if stored is None:
        return _empty(spark, COVERAGE_SCHEMA)
    return stored.where("_known").select(
        "continent", "location", "date", "population", "new_vaccinations", "running_total", "coverage_pct")


def refresh_coverage_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored running coverage kept current as case and vaccination reports arrive."""
    cases_src = table_path(tables_dir, CASE_REPORTS)
    vacc_src = table_path(tables_dir, VACCINATION_REPORTS)
    paths = StreamPaths(spark, "coverage", cases_src + "|" + vacc_src)
    return refresh_coverage(spark, cases_src, vacc_src, paths)
