"""Row validation: ordered checks, each with a reason, and the split into valid and quarantined rows.

A row fails a check only when the check is true; a NULL value never fails.  A
failing row carries the reason of the first failing check, so a report of the
quarantine explains every row once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Rule = tuple[str, Column]


def _empty_after_trim(c: str) -> Column:
    return F.trim(F.col(c)) == F.lit("")


def _negative(c: str) -> Column:
    return F.col(c) < 0


def case_report_rules() -> list[Rule]:
    """Checks on the case feed, in the order their reasons are reported."""
    return [
        ("empty_location", _empty_after_trim("location")),
        ("negative_population", _negative("population")),
        ("negative_total_cases", _negative("total_cases")),
        ("negative_total_deaths", _negative("total_deaths")),
        ("negative_new_deaths", _negative("new_deaths")),
    ]


def vaccination_report_rules() -> list[Rule]:
    """Checks on the vaccination feed, in the order their reasons are reported."""
    return [
        ("empty_location", _empty_after_trim("location")),
        ("negative_new_vaccinations", _negative("new_vaccinations")),
        ("negative_total_vaccinations", _negative("total_vaccinations")),
        ("negative_people_vaccinated", _negative("people_vaccinated")),
    ]


def property_sale_rules() -> list[Rule]:
    """Checks on the sales register, in the order their reasons are reported."""
    return [
        ("empty_parcel", _empty_after_trim("parcel_id")),
        ("negative_price", _negative("sale_price")),
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first failing check, or NULL for a valid row."""
    out = None
    for reason, failing in rules:
        cond = F.coalesce(failing, F.lit(False))
        out = F.when(cond, F.lit(reason)) if out is None else out.when(cond, F.lit(reason))
    return out if out is not None else F.lit(None).cast("string")


def with_reason(df: DataFrame, rules: Sequence[Rule], col: str = "reason") -> DataFrame:
    return df.withColumn(col, first_failure(rules))


def quarantined(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Failing rows with every column unchanged plus `reason`; repeats appear as often as they occur."""
    return with_reason(df, rules).where(F.col("reason").isNotNull())


def valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows passing every check, columns unchanged."""
    return with_reason(df, rules).where(F.col("reason").isNull()).drop("reason")
