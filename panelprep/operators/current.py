"""Current rows of a report feed: one row per entity and day.

A feed delivers the same report more than once (exact copies share a report id)
and revises earlier days with new reports.  The current row of a key is the one
with the latest ``reported_at``, then the highest ``report_id``; exact copies tie
on both and are identical, so any of them is the answer.

The ranking is a window with ``row_number() == 1``.  Catalyst turns it into a
partial top-1 per key before the shuffle (``WindowGroupLimit``) and a final one
after it, so copies of a hot key are collapsed map-side and the exchange carries
at most one row per key and input partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under `order` (descending columns pick the latest)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def trim_location(df: DataFrame, col: str = "location") -> DataFrame:
    """Locations compare and appear without trailing spaces; case is kept."""
    return df.withColumn(col, F.rtrim(F.col(col)))


def current_reports(df: DataFrame, entity: str = "location", day: str = "date") -> DataFrame:
    """Latest report per entity and day, the entity with trailing spaces removed."""
    return latest_per_key(
        trim_location(df, entity),
        [entity, day],
        [F.col("reported_at").desc(), F.col("report_id").desc()],
    )
