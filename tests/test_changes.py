"""Table-change transforms keep types and refuse silent mistakes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from panelprep.operators import changes

# All rows in this file are made up for the test.


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame([(1, "2013-04-09 10:00:00", "a"), (2, None, "b")], "id long, t string, x string")


def test_update_keeps_type_and_honours_where(df):
    out = changes.update_column(df, "id", F.col("id") * 2.6, where=F.col("x") == "a")
    assert dict(out.dtypes)["id"] == "bigint"
    assert [r.id for r in out.orderBy("x").collect()] == [2, 2]


def test_add_and_drop_refuse_mistakes(df):
    out = changes.add_column(df, "d", "date")
    assert dict(out.dtypes)["d"] == "date" and out.where(F.col("d").isNotNull()).count() == 0
    with pytest.raises(ValueError):
        changes.add_column(df, "x", "string")
    with pytest.raises(ValueError):
        changes.drop_columns(df, ["x", "nope"])
    assert changes.drop_columns(df, ["x", "t"]).columns == ["id"]


def test_rename_by_position(df):
    assert changes.rename_by_position(df, ["a", "b", "c"]).columns == ["a", "b", "c"]
    with pytest.raises(ValueError):
        changes.rename_by_position(df, ["a"])
