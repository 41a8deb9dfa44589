"""Panel analytics on an entity-by-day table: rates, peaks, totals and running sums.

All operators take DataFrames and column names and return DataFrames built only
from built-in expressions.  They do not sort unless sorting is the point of the
report (``listing`` and the ``*_sorted`` helpers), so composing them adds no
global sort.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.functions.expressions import percent, ratio


def listing(df: DataFrame, entity: str, day: str, measures: Sequence[str]) -> DataFrame:
    """Chosen measures in entity and day order."""
    return df.select(entity, day, *measures).orderBy(entity, day)


def with_rate(df: DataFrame, numerator: str, denominator: str, out: str) -> DataFrame:
    """Add numerator / denominator * 100 for every row."""
    return df.withColumn(out, percent(numerator, denominator))


def peaks(
    df: DataFrame,
    by: Sequence[str],
    measures: Mapping[str, str],
    ratio_of: tuple[str, str, str] | None = None,
) -> DataFrame:
    """Per group, the maximum of each measure and the largest per-row ratio times 100.

    `measures` maps output names to input columns.  `ratio_of` is
    (numerator, denominator, output): the ratio is taken per row (NULL on a zero
    or NULL divisor), the maximum is taken, and only then scaled by 100.  Each
    maximum may come from a different row.  NULL group keys form their own group.
    """
    aggs: list[Column] = [F.max(c).alias(out) for out, c in measures.items()]
    if ratio_of is not None:
        num, den, out = ratio_of
        aggs.append((F.max(ratio(num, den)) * F.lit(100.0)).alias(out))
    return df.groupBy(*by).agg(*aggs)


def totals(
    df: DataFrame,
    cases: str,
    deaths: str,
    by: Sequence[str] = (),
    names: tuple[str, str, str] = ("total_new_cases", "total_new_deaths", "death_pct"),
) -> DataFrame:
    """Sums of two daily counts and the second as a percentage of the first.

    Without `by` the result is exactly one row, also for empty input (sums are
    NULL then).  Sums are exact 64-bit integers.
    """
    c_out, d_out, pct_out = names
    aggs = [
        F.sum(cases).alias(c_out),
        F.sum(deaths).alias(d_out),
        percent(F.sum(deaths), F.sum(cases)).alias(pct_out),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def join_panels(
    cases: DataFrame,
    vaccinations: DataFrame,
    entity: str = "location",
    day: str = "date",
    value: str = "new_vaccinations",
) -> DataFrame:
    """Case rows with a known continent matched to vaccination rows on entity and day.

    Inner join: vaccinations on days without a case row never count.  Both sides
    must hold one row per entity and day (see ``current_reports``), otherwise
    repeated keys multiply rows.
    """
    known = cases.where(F.col("continent").isNotNull()).select("continent", entity, day, "population")
    return known.join(vaccinations.select(entity, day, value), [entity, day], "inner")


def running_sum(
    df: DataFrame,
    partition: str,
    order: str,
    value: str,
    out: str,
    as_double: bool = False,
) -> DataFrame:
    """Cumulative sum per partition in `order`, rows with equal order values sharing a total.

    The total is NULL until the first non-NULL value and then carries over NULLs.
    Integer sums widen to 64 bits; `as_double` sums the value as a double.  The
    window puts one entity in one task; an entity has at most one row per day,
    so the task size is bounded by the length of the calendar, not by the data.
    """
    v = F.col(value).cast("double") if as_double else F.col(value).cast("long")
    w = Window.partitionBy(partition).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(v).over(w))


def running_coverage(
    cases: DataFrame,
    vaccinations: DataFrame,
    entity: str = "location",
    day: str = "date",
    value: str = "new_vaccinations",
    base: str = "population",
    as_double: bool = True,
    with_percent: bool = True,
) -> DataFrame:
    """Joined panels, the running total per entity and (optionally) it as a percentage of `base`."""
    joined = join_panels(cases, vaccinations, entity, day, value)
    out = running_sum(joined, entity, day, value, "running_total", as_double=as_double)
    out = out.select("continent", entity, day, "population", value, "running_total")
    if with_percent:
        out = out.withColumn("coverage_pct", percent("running_total", base))
    return out
