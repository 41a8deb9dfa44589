"""Table changes expressed as transforms: the DataFrame counterparts of UPDATE and ALTER TABLE.

A stored table is never changed in place.  Each change returns a new
DataFrame; chaining them and writing once (``panelprep.sources.tables``)
replaces a sequence of in-place statements, and Catalyst collapses the chain
into one projection.  Unlike Spark's own ``withColumn`` and ``drop``, these
refuse silent mistakes: adding a column that exists, dropping one that does
not, or changing a column's type by assignment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_column(df: DataFrame, name: str, value: Column, where: Column | None = None) -> DataFrame:
    """Reassign `name` in every row (or where `where` holds); the column keeps its type."""
    if name not in df.columns:
        raise ValueError(f"unknown column {name!r}")
    kept_type = df.schema[name].dataType
    new = value.cast(kept_type)
    if where is not None:
        new = F.when(F.coalesce(where, F.lit(False)), new).otherwise(F.col(name))
    return df.withColumn(name, new)


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append an all-NULL column of the given type; fails if the name exists."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove columns; fails on an unknown name."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns {missing}")
    return df.drop(*names)


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give the columns new names by position, as a column list after a named subquery does."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)
