"""Stored outputs and views: inputs that arrive later, and jobs that do not disturb each other."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelprep.plans import coverage_reports, ingest, panel_reports
from panelprep.sources.feeds import read_case_reports, read_table_stream, read_vaccination_reports


def test_view_sees_files_that_arrive_later(spark, small_tables_dir, scratch):
    folder = f"{scratch}/growing"
    cases, early = read_case_reports(spark, small_tables_dir), F.col("date") < "2021-03-01"
    cases.where(early).write.parquet(f"{folder}/case_reports.parquet")
    read_vaccination_reports(spark, small_tables_dir).write.parquet(f"{folder}/vaccination_reports.parquet")
    before = coverage_reports.coverage_view(spark, folder, "growing_coverage").count()
    cases.where(~early).write.mode("append").parquet(f"{folder}/case_reports.parquet")
    after = spark.table("growing_coverage").count()
    assert before < after == coverage_reports.running_coverage(spark, small_tables_dir).count()
    assert coverage_reports.coverage_view(spark, folder, "growing_coverage").count() == after


def test_results_outlast_other_jobs_and_sources(spark, small_tables_dir, tables_dir):
    first = ingest.case_report_quarantine(spark, small_tables_dir)
    loaded = ingest.ingest_case_reports(spark, small_tables_dir)
    n = loaded.count()
    ingest.ingest_case_reports(spark, tables_dir)
    assert first.count() >= 0 and loaded.count() == n


def test_rollup_has_an_overall_row_without_cases(spark, small_tables_dir, scratch):
    folder = f"{scratch}/no_cases"
    read_case_reports(spark, small_tables_dir).limit(0).write.parquet(f"{folder}/case_reports.parquet")
    rows = panel_reports.cases_rollup(spark, folder).collect()
    assert [tuple(r) for r in rows] == [("all", None, None, None, None, 0)]


def test_stream_reads_a_single_file_given_as_uri(spark, small_tables_dir):
    path = f"file://{small_tables_dir}/case_reports.parquet"
    stream = read_table_stream(spark, path, "case_reports")
    query = stream.writeStream.format("memory").queryName("one_file").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("one_file").count() == read_case_reports(spark, small_tables_dir).count()
