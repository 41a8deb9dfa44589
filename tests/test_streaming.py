"""Streaming jobs end where the batch jobs do, also when stopped and restarted part-way."""

from __future__ import annotations

import glob
import os
import shutil
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_rows, normalized
from panelprep.plans import coverage_reports, ingest, sales_reports
from panelprep.sources.feeds import CASE_REPORTS, PROPERTY_SALES, VACCINATION_REPORTS, read_table, table_path
from panelprep.streaming import feeds


def _split_feed(df, parts: int, order) -> list[str]:
    """Write a feed as `parts` files in the given row order; return the file paths in that order."""
    out = tempfile.mkdtemp(prefix="feed-parts-")
    (df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
     .repartition(parts, "_part").sortWithinPartitions("_part").drop("_part")
     .write.mode("overwrite").parquet(os.path.join(out, "all")))
    return sorted(glob.glob(os.path.join(out, "all", "part-*.parquet")))


def _deliver(files: list[str], source: str) -> None:
    os.makedirs(source, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(source, os.path.basename(f)))


def _rows(df):
    return normalized(df.collect())


def test_case_panel_stream_resumes(spark, tables_dir):
    raw = read_table(spark, tables_dir, CASE_REPORTS)
    files = _split_feed(raw, 6, F.rand(11))
    work = tempfile.mkdtemp(prefix="case-stream-")
    source = os.path.join(work, "source")
    paths = feeds.StreamPaths(spark, "case_panel_test", source, root=os.path.join(work, "job"))
    _deliver(files[:3], source)
    feeds.stream_current_panel(spark, source, CASE_REPORTS, paths, max_files_per_trigger=1)
    _deliver(files[3:], source)
    final = feeds.stream_current_panel(spark, source, CASE_REPORTS, paths, max_files_per_trigger=1)
    assert _rows(final) == _rows(ingest.ingest_case_reports(spark, tables_dir))


def test_vaccination_stream_registered_job(spark, tables_dir):
    final = feeds.stream_vaccination_reports(spark, tables_dir)
    assert_same(final, tables_dir, ingest.INGEST_VACCINATION_REPORTS_SQL)
    again = feeds.stream_vaccination_reports(spark, tables_dir)
    assert _rows(again) == _rows(final)


def test_sales_cleaning_stream_revises_fills(spark, tables_dir):
    raw = read_table(spark, tables_dir, PROPERTY_SALES)
    # Highest row ids first: the lowest-id donors of a parcel arrive last, so fills must be revised.
    files = _split_feed(raw, 4, F.desc("unique_id"))
    work = tempfile.mkdtemp(prefix="sales-stream-")
    source = os.path.join(work, "source")
    paths = feeds.StreamPaths(spark, "clean_sales_test", source, root=os.path.join(work, "job"))
    _deliver(files[:2], source)
    feeds.stream_clean_sales(spark, source, paths, max_files_per_trigger=1)
    _deliver(files[2:], source)
    final = feeds.stream_clean_sales(spark, source, paths, max_files_per_trigger=1)
    batch = sales_reports.cleaned_sales(spark, tables_dir)
    assert sorted(final.columns) == sorted(batch.columns)
    assert _rows(final.select(*batch.columns)) == _rows(batch)


def test_coverage_refresh_resumes(spark, tables_dir):
    cases = _split_feed(read_table(spark, tables_dir, CASE_REPORTS), 4, F.rand(3))
    vacc = _split_feed(read_table(spark, tables_dir, VACCINATION_REPORTS), 4, F.rand(4))
    work = tempfile.mkdtemp(prefix="coverage-stream-")
    csrc, vsrc = os.path.join(work, "cases"), os.path.join(work, "vacc")
    paths = feeds.StreamPaths(spark, "coverage_test", work, root=os.path.join(work, "job"))
    _deliver(cases[:2], csrc)
    _deliver(vacc[:1], vsrc)
    feeds.refresh_coverage(spark, csrc, vsrc, paths, max_files_per_trigger=1)
    _deliver(cases[2:], csrc)
    _deliver(vacc[1:], vsrc)
    final = feeds.refresh_coverage(spark, csrc, vsrc, paths, max_files_per_trigger=1)
    assert _rows(final) == _rows(coverage_reports.running_coverage(spark, tables_dir))


@pytest.mark.parametrize("job,sql", [
    (feeds.stream_daily_totals_late_cutoff, feeds.STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL),
    (feeds.monthly_sales_volume, feeds.MONTHLY_SALES_VOLUME_SQL),
    (feeds.stream_case_reports, ingest.INGEST_CASE_REPORTS_SQL),
    (feeds.stream_sales_cleaning, sales_reports.CLEAN_SALES_RECORDS_SQL),
    (feeds.refresh_coverage_incremental, coverage_reports.RUNNING_COVERAGE_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_registered_stream_jobs_match_sql(spark, tables_dir, job, sql):
    df = job(spark, tables_dir)
    cols, _ = duckdb_rows(tables_dir, sql)
    assert_same(df.select(*cols), tables_dir, sql)


def test_monthly_volume_counts_late_rows_across_restarts(spark, tables_dir):
    raw = read_table(spark, tables_dir, PROPERTY_SALES)
    files = _split_feed(raw, 5, F.rand(5))
    work = tempfile.mkdtemp(prefix="monthly-stream-")
    source = os.path.join(work, "source")
    _deliver(files[:2], source)
    src_tables = os.path.join(work, "tables")
    os.makedirs(src_tables)
    os.symlink(source, table_path(src_tables, PROPERTY_SALES))
    feeds.monthly_sales_volume(spark, src_tables)
    _deliver(files[2:], source)
    final = feeds.monthly_sales_volume(spark, src_tables)
    assert_same(final, tables_dir, feeds.MONTHLY_SALES_VOLUME_SQL)


def test_continuous_stream_picks_up_new_files(spark, tables_dir):
    raw = read_table(spark, tables_dir, CASE_REPORTS)
    files = _split_feed(raw, 3, F.rand(21))
    work = tempfile.mkdtemp(prefix="case-continuous-")
    source = os.path.join(work, "source")
    _deliver(files[:1], source)
    paths = feeds.StreamPaths(spark, "case_panel_continuous", source, root=os.path.join(work, "job"))
    stream = feeds.read_table_stream(spark, source, CASE_REPORTS)
    query = feeds.start_stream(stream, feeds.panel_batch_handler(CASE_REPORTS, paths), paths.checkpoint,
                               processing_time="1 second")
    try:
        query.processAllAvailable()
        _deliver(files[1:], source)
        query.processAllAvailable()
    finally:
        query.stop()
    final = feeds.read_keyed_panel(spark, paths, CASE_REPORTS)
    assert _rows(final) == _rows(ingest.ingest_case_reports(spark, tables_dir))


def test_sales_cleaning_reads_each_batch_three_times(spark, small_tables_dir, tmp_path):
    sales = read_table(spark, small_tables_dir, PROPERTY_SALES)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    handle = feeds.sales_cleaning_handler(feeds.StreamPaths(spark, "", "", root=str(tmp_path)))
    for number, part in enumerate(("unique_id % 2 = 1", "unique_id % 2 = 0")):
        handle(sales.where(part).mapInArrow(counted, sales.schema), number)
    assert read.value == 3 * sales.count()
