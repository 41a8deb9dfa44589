"""Laws of the cleaning and panel operators on generated tables (made-up rows, odd values included)."""

from __future__ import annotations

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelprep.operators import panel

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

parcels = st.sampled_from(["P1", "P2", "P3", None])
addresses = st.sampled_from(["1 Elm, Town", "2 Oak, Town", " 3 Ash ,Town ", None])
sale_rows = st.lists(st.tuples(parcels, addresses, st.sampled_from([100, 200, None])), min_size=1, max_size=30)


def _sales(spark, rows):
    data = [(i + 1, p, a, price) for i, (p, a, price) in enumerate(rows)]
    return spark.createDataFrame(data, "uid long, parcel string, address string, price long")


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 1000)), min_size=1, max_size=25),
       parts=st.integers(1, 5))
def test_last_running_total_is_the_sum_and_independent_of_partitioning(spark, values, parts):
    start = datetime.date(2021, 1, 1)
    data = [("L", start + datetime.timedelta(days=i), v) for i, v in enumerate(values)]
    df = spark.createDataFrame(data, "location string, date date, v long").repartition(parts)
    out = panel.running_sum(df, "location", "date", "v", "total")
    last = out.orderBy(F.desc("date")).first().total
    present = [v for v in values if v is not None]
    assert last == (sum(present) if present else None)
