"""Tables that grow in batches: broken-off writes, merges, and revisions that take rows away."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, duckdb_rows
from panelprep.plans import coverage_reports, ingest, sales_reports
from panelprep.sources import tables
from panelprep.sources.feeds import read_case_reports, read_vaccination_reports
from panelprep.streaming import feeds


@pytest.mark.parametrize("job,sql", [
    (feeds.stream_case_reports, ingest.INGEST_CASE_REPORTS_SQL),
    (feeds.stream_vaccination_reports, ingest.INGEST_VACCINATION_REPORTS_SQL),
    (feeds.stream_daily_totals_late_cutoff, feeds.STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL),
    (feeds.monthly_sales_volume, feeds.MONTHLY_SALES_VOLUME_SQL),
    (feeds.stream_sales_cleaning, sales_reports.CLEAN_SALES_RECORDS_SQL),
    (feeds.refresh_coverage_incremental, coverage_reports.RUNNING_COVERAGE_SQL),
    (ingest.ingest_property_sales, ingest.INGEST_PROPERTY_SALES_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_jobs_survive_writes_that_break_off(spark, small_tables_dir, scratch, monkeypatch, job, sql):
    folder = f"{scratch}/broken_off_{job.__name__}"
    shutil.copytree(small_tables_dir, folder)
    write, calls = tables._write_folder, []

    def unreliable(rows, path, kind, number):
        calls.append(path)
        if calls.count(path) == 1:
            # The first write to each table breaks off after half of the rows.
            rows.sample(0.5, 1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
                f"{path}/{kind}-{number}-broken-{len(calls)}")
            raise OSError("made-up failure")
        write(rows, path, kind, number)

    monkeypatch.setattr(tables, "_write_folder", unreliable)
    result = None
    while result is None:
        assert len(calls) < 20
        try:
            result = job(spark, folder)
        except Exception as error:
            assert "made-up failure" in str(error)
    assert len(calls) > 1
    columns, _ = duckdb_rows(small_tables_dir, sql)
    assert_same(result.select(*columns), small_tables_dir, sql)


def test_merges_keep_the_newest_rows(spark, scratch):
    path = f"{scratch}/merged_table"
    table = tables.KeyedTable(path, ["k"], [F.col("v").desc()], sort_by="k", merge_at=2)
    assert table.current(spark) is None
    for number in range(7):
        table.add(spark.createDataFrame([(number % 3, number), (100, -number)], "k int, v int"), number)
    assert sorted(map(tuple, table.current(spark).collect())) == [(0, 6), (1, 4), (2, 5), (100, 0)]
    assert any(name.startswith("merged-") for name in os.listdir(path))
    table.add(spark.createDataFrame([(0, 1000)], "k int, v int"), 3)
    assert table.current(spark).where("v = 1000").isEmpty()


def test_revision_without_continent_takes_the_day_out(spark, small_tables_dir, scratch):
    cases, vaccinations = f"{scratch}/revised/cases", f"{scratch}/revised/vaccinations"
    all_cases = read_case_reports(spark, small_tables_dir)
    all_cases.write.parquet(cases)
    read_vaccination_reports(spark, small_tables_dir).write.parquet(vaccinations)
    totals, coverage = (feeds.StreamPaths(spark, "", "", root=f"{scratch}/revised/{n}") for n in ("totals", "coverage"))

    def results():
        return (feeds.stream_daily_totals(spark, cases, totals, cutoff_days=100_000),
                feeds.refresh_coverage(spark, cases, vaccinations, coverage))

    before = [r.select("date").distinct().count() for r in results()]
    day = results()[1].agg(F.min("date")).first()[0]
    # Made up for the test: every location's report of one day comes again, without its continent.
    revised = all_cases.where(F.col("date") == day).withColumns({
        "continent": F.lit(None).cast("string"), "report_id": F.col("report_id") + 10 ** 9,
        "reported_at": F.col("reported_at") + F.expr("interval 900 days")})
    revised.write.mode("append").parquet(cases)
    after = results()
    assert [r.select("date").distinct().count() for r in after] == [n - 1 for n in before]
    assert all(r.where(F.col("date") == day).isEmpty() for r in after)


def test_newest_rows_of_some_keys_only(spark, tmp_path):
    table = tables.KeyedTable(str(tmp_path / "some"), ["id"], [F.col("n").desc()])
    schema = "id long, parcel string, n int"
    table.add(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (None, None, 1), (3, "a", 1)], schema), 0)
    table.add(spark.createDataFrame([(1, "b", 2), (None, "c", 2)], schema), 1)

    def newest(values, column):
        wanted = spark.createDataFrame([(v,) for v in values], column)
        return {(r.id, r.parcel, r.n) for r in table.current(spark, among=wanted).collect()}

    assert newest([1, 1, None, 9], "id long") == {(1, "b", 2), (None, "c", 2)}
    # Sale 1 has left parcel a: its newest row says so.
    assert newest(["a"], "parcel string") == {(1, "b", 2), (3, "a", 1)}
    assert newest([], "id long") == set()
