"""As-of lookups: the latest earlier value of another table, without a join that multiplies rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest_value(rows: DataFrame, values: DataFrame, entity: str, day: str, value: str) -> DataFrame:
    """`rows` with the entity's latest non-NULL `value` of a day up to their own, NULL if there is none.

    Both tables are laid over each other in one ordered pass per entity, so the
    work is their sum.  They hold few rows per entity and day, which bounds
    the pass by the calendar.
    """
    known = values.where(F.col(value).isNotNull()).select(entity, day, F.col(value).alias("_value"), F.lit(0).alias("_asks"))
    both = known.unionByName(rows.withColumn("_asks", F.lit(1)), allowMissingColumns=True)
    # Values of a day come before the rows that ask on that day.
    upto = Window.partitionBy(entity).orderBy(day, "_asks").rowsBetween(Window.unboundedPreceding, 0)
    return (both.withColumn(value, F.last("_value", ignorenulls=True).over(upto))
            .where("_asks = 1").select(*rows.columns, value))
