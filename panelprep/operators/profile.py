"""Profiles of the columns of a table: missing, distinct and most frequent values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def profile_column(df: DataFrame, name: str) -> DataFrame:
    """The row of one column in ``profile_columns``."""
    counts = df.groupBy(F.col(f"`{name}`").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    missing = F.col("value").isNull()
    return counts.agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(missing, F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.max(F.when(~missing, F.col("n"))).alias("most_common_rows"),
    ).na.fill(0).select(F.lit(name).alias("column_name"), "*")


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column of `df`: rows, nulls, distinct_values and most_common_rows, all exact.

    most_common_rows counts the rows with the most frequent value that is not NULL.
    Equal values are counted together before the shuffle, so a constant column
    of any length sends one row per task.  Each column is read and counted by itself,
    so that a task holds the different values of one column and not of all at once.
    Text is equal only if it is the same byte for byte; 0.0 and -0.0 are equal, and so
    are all NaN.  An empty table gives zeros.  Columns hold plain values, not arrays,
    maps or structs.
    """
    return reduce(DataFrame.unionByName, [profile_column(df, name) for name in df.columns])
