"""The four forms of the running vaccination total agree, and storing them can be repeated."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelprep.plans import coverage_reports as C


def _totals(df):
    return {(r.location, str(r.date)[:10]): (None if r.running_total is None else float(r.running_total))
            for r in df.select("location", "date", "running_total").collect()}


def test_running_total_forms_agree(spark, tables_dir):
    joined = _totals(C.joined_running_total(spark, tables_dir))
    coverage = _totals(C.running_coverage(spark, tables_dir))
    staged = _totals(C.staged_coverage(spark, tables_dir))
    view = _totals(C.coverage_view(spark, tables_dir))
    assert joined == coverage == staged == view
    assert len(joined) > 0


def test_staging_and_view_run_twice(spark, tables_dir):
    first = C.staged_coverage(spark, tables_dir).count()
    assert C.staged_coverage(spark, tables_dir).count() == first
    assert C.coverage_view(spark, tables_dir).count() == C.coverage_view(spark, tables_dir).count()
    types = dict(spark.table("percent_population_vaccinated").dtypes)
    assert types["date"] == "timestamp_ntz" and types["running_total"] == "decimal(18,0)"


def test_last_running_total_is_the_sum_of_joined_rows(spark, tables_dir):
    cov = C.joined_running_total(spark, tables_dir)
    last = cov.groupBy("location").agg(F.max_by("running_total", "date").alias("last"),
                                       F.sum("new_vaccinations").alias("sum"))
    assert last.where(~F.col("last").eqNullSafe(F.col("sum"))).count() == 0
