"""Column helpers where the obvious Spark spelling means something else."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelprep.functions import expressions as E


def test_trimmed_length_ignores_trailing_spaces(spark):
    assert spark.range(1).select(E.trimmed_length(F.lit("ab  "))).first()[0] == 2


def test_percent_guards_zero_and_null(spark):
    row = spark.range(1).select(E.percent(F.lit(1), F.lit(0)), E.percent(F.lit(1), F.lit(None).cast("long")),
                                E.percent(F.lit(1), F.lit(4))).first()
    assert tuple(row) == (None, None, 25.0)


def test_address_city(spark):
    df = spark.createDataFrame([("1 A ST, oakhollow ",), ("1 A ST",), ("1 A ST, ",), (None,), ("A, B, C",)], "a string")
    assert [r[0] for r in df.select(E.address_city("a")).collect()] == ["OAKHOLLOW", None, None, None, "C"]


def test_yes_no_flag(spark):
    df = spark.createDataFrame([(v,) for v in ["Y", " yes", "no ", "N", "maybe", None]], "f string")
    assert [r[0] for r in df.select(E.yes_no_flag("f")).collect()] == [True, True, False, False, None, None]


def test_normalized_address(spark):
    df = spark.createDataFrame([(" 12  elm st ,  town  ",), ("12 ELM ST, TOWN",)], "a string")
    got = [r[0] for r in df.select(E.normalized_address("a")).collect()]
    assert got == ["12 ELM ST, TOWN", "12 ELM ST, TOWN"]
