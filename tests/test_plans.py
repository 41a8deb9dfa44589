"""Physical plans stay on the JVM, avoid all-pairs joins, and push filters and columns to the scan."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from catalog import JOBS_WITH_SQL
from panelprep.plans import coverage_reports, panel_reports, sales_reports

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")

# Jobs that write or train run actions while planning; their plans are checked through the jobs they wrap.
PURE = [j for j, _, _ in JOBS_WITH_SQL if j.__module__.endswith(("panel_reports", "coverage_reports",
                                                                  "panel_quality", "sales_reports"))
        and j.__name__ not in ("staged_coverage", "clean_sales_records", "clean_sales_records_deduped")]


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("job", PURE, ids=[j.__name__ for j in PURE])
def test_no_python_or_cartesian_operators(spark, tables_dir, job):
    text = plan_text(job(spark, tables_dir))
    for op in FORBIDDEN:
        assert op not in text, op


def test_location_filter_reaches_the_scan(spark, tables_dir):
    text = plan_text(panel_reports.infection_rate(spark, tables_dir))
    assert "StringStartsWith(location,Karania)" in text


def test_scan_reads_only_needed_columns(spark, tables_dir):
    text = plan_text(sales_reports.recode_sold_as_vacant(spark, tables_dir))
    schema_line = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "owner_name" not in schema_line and "sold_as_vacant" in schema_line


def test_coverage_join_reuses_the_dedup_partitioning(spark, tables_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(coverage_reports.running_coverage(spark, tables_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # One shuffle per feed for current rows, one for the running total; none extra for the join.
    assert 1 <= len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) <= 3
    assert "SortMergeJoin" in text


def test_cleaning_collapses_row_wise_steps(spark, tables_dir):
    text = plan_text(sales_reports.cleaned_sales(spark, tables_dir))
    assert "SortMergeJoin" in text or "BroadcastHashJoin" in text or "ShuffledHashJoin" in text
    for op in FORBIDDEN:
        assert op not in text
