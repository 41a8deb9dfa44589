"""Daily amounts from cumulative totals that are reported irregularly and corrected now and then."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spread_totals(rows: DataFrame, entity: str, day: str, amounts: Mapping[str, str]) -> DataFrame:
    """One row per entity and calendar day with the daily amount behind each cumulative total.

    `amounts` maps output names to the totals they come from; `rows` holds one row
    per entity and day, any total of which may be NULL.  A total that a later one
    undercuts is lowered to it, so no amount is negative.  The rise between two
    reported totals is spread evenly over the days after the first.  Amounts are NULL
    up to an entity's first total and after its last.  Days run from the first to the
    last row with any total; rows without one do not count.

    All windows share one shuffle by entity and see one row per day, so a task is
    bounded by the calendar.
    """
    forward = Window.partitionBy(entity).orderBy(day)
    earlier = forward.rowsBetween(Window.unboundedPreceding, -1)
    # The rows from the current one on, read backwards so that each is visited once.
    onward = Window.partitionBy(entity).orderBy(F.desc(day)).rowsBetween(Window.unboundedPreceding, 0)

    def where_reported(total, value):
        return F.when(F.col(total).isNotNull(), value)

    totals = set(amounts.values())
    lowered = (rows.select(entity, day, *totals).where(F.coalesce(*totals).isNotNull())
               .withColumns({t: where_reported(t, F.min(t).over(onward)) for t in totals}))
    before = {t: F.last(where_reported(t, F.struct(F.col(day).alias("day"), F.col(t).alias("total"))), ignorenulls=True).over(earlier)
              for t in totals}
    linked = lowered.withColumns({f"_before_{t}": c for t, c in before.items()} | {"_day_before": F.lag(day).over(forward)})
    # In a struct, the missing amount of a first total is told from a day without a total.
    steps = linked.withColumns({f"_step_{t}": where_reported(t, F.struct(
        ((F.col(t) - F.col(f"_before_{t}.total")) / F.datediff(day, f"_before_{t}.day")).alias("amount"))) for t in totals})
    spread = steps.withColumns({out: F.last(f"_step_{t}", ignorenulls=True).over(onward)["amount"] for out, t in amounts.items()})
    days = F.sequence(F.coalesce(F.date_add("_day_before", 1), day), day)
    return spread.select(entity, F.explode(days).alias(day), *amounts)
