"""Validation reasons and keyed merges of the loading jobs (all rows here are made up for the test)."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from panelprep.operators import validation
from panelprep.plans import ingest
from panelprep.sources.feeds import CASE_REPORTS_SCHEMA, PROPERTY_SALES, read_table


def test_first_failing_check_names_the_reason(spark):
    ts = datetime.datetime(2021, 1, 2)
    day = datetime.date(2021, 1, 1)
    rows = [
        (1, "AAAA", "X", "  ", day, -5, 1, 1, 1, 1, ts),          # empty location wins over negative population
        (2, "AAAA", "X", "A", day, -5, 1, -1, 1, 1, ts),          # negative population before totals
        (3, "AAAA", "X", "A", day, None, 1, -1, None, None, ts),  # NULL never fails
        (4, "AAAA", "X", "A", day, 10, -3, 5, -1, 2, ts),         # negative new cases are valid; new deaths are not
        (5, "AAAA", "X", "A", day, 10, -3, 5, 1, 2, ts),
    ]
    df = spark.createDataFrame(rows, CASE_REPORTS_SCHEMA)
    got = {r.report_id: r.reason for r in validation.quarantined(df, validation.case_report_rules()).collect()}
    assert got == {1: "empty_location", 2: "negative_population", 3: "negative_total_cases",
                   4: "negative_new_deaths"}
    assert [r.report_id for r in validation.valid_rows(df, validation.case_report_rules()).collect()] == [5]


def test_sales_merge_later_batch_wins_and_invalid_rows_stay_out(spark, tables_dir):
    sales = read_table(spark, tables_dir, PROPERTY_SALES)
    first = sales.where(F.col("unique_id") % 2 == 0)
    # The second batch re-delivers a slice of the first with a changed price, adds the rest,
    # and carries one invalid row (empty parcel) that must not be merged.
    changed = first.limit(50).withColumn("sale_price", F.col("sale_price") + 1)
    rest = sales.where(F.col("unique_id") % 2 == 1)
    bad = rest.limit(1).withColumn("parcel_id", F.lit("   "))
    second = changed.unionByName(rest.join(bad.select("unique_id"), "unique_id", "left_anti")).unionByName(bad)
    table = os.path.join(tempfile.mkdtemp(prefix="sales-merge-"), "sales")
    ingest.merge_sales_batch(first, table, loaded_at=1)
    ingest.merge_sales_batch(second, table, loaded_at=2)
    stored = ingest.read_sales_table(spark, table)
    bad_id = bad.first().unique_id
    assert stored.count() == sales.count() - 1
    assert stored.where(F.col("unique_id") == bad_id).count() == 0
    changed_ids = [r.unique_id for r in changed.select("unique_id").collect()]
    got = {r.unique_id: r.sale_price for r in stored.where(F.col("unique_id").isin(changed_ids)).collect()}
    want = {r.unique_id: r.sale_price for r in changed.collect()}
    assert got == want
    # Rejected rows of a load stay when a later load has none.
    ingest.merge_sales_batch(changed, table, loaded_at=3)
    assert [r.unique_id for r in ingest.read_rejected_sales(spark, table).collect()] == [bad_id]
    # Applying the same batch again changes nothing.
    before = sorted(stored.collect())
    ingest.merge_sales_batch(second, table, loaded_at=2)
    assert sorted(ingest.read_sales_table(spark, table).collect()) == before
