"""A house price index from repeated sales of the same property."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.groups import previous_within_groups, seconds_of
from panelprep.sources.feeds import read_property_sales

#: Sales below this price are transfers, not sales at market value.
LEAST_PRICE = 1000


def repeat_sales_levels(links: list[tuple[int, int, int, float]], n_periods: int) -> np.ndarray:
    """Log price level of each period by least squares, 0 for the first; NaN where no chain of links leads to it.

    A link is an earlier and a later period, the number of its pairs and the sum
    of their log price ratios.
    """
    matrix, right = np.zeros((n_periods, n_periods)), np.zeros(n_periods)
    for earlier, later, pairs, ratio in links:
        matrix[[earlier, later], [earlier, later]] += pairs
        matrix[[earlier, later], [later, earlier]] -= pairs
        right[later] += ratio
        right[earlier] -= ratio
    linked = np.arange(n_periods) == 0
    while (grown := linked | (matrix[linked] != 0).any(axis=0)).sum() > linked.sum():
        linked = grown
    levels = np.full(n_periods, np.nan)
    levels[:1] = 0
    free = np.flatnonzero(linked)[1:]
    levels[free] = np.linalg.solve(matrix[np.ix_(free, free)], right[free])
    return levels


def repeat_sales_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarterly price index, 100 for the first quarter, from pairs of successive sales of the same property.

    Comparing a property with itself keeps a changing mix of homes out of the
    index (Bailey, Muth and Nourse, "A regression method for real estate price index construction").
    Spark adds up the pairs of every two quarters; only these sums, as many as the
    calendar has pairs of quarters, are needed to solve for the quarters' levels.
    """
    address = F.upper(F.replace("property_address", F.lit(" "), F.lit("")))
    sales = (read_property_sales(spark, tables_dir)
             .where(F.col("property_address").isNotNull() & (F.col("sale_price") >= LEAST_PRICE))
             .select("unique_id", "parcel_id", address.alias("address"), "sale_date", "sale_price",
                     F.trunc(F.to_date("sale_date"), "quarter").alias("quarter")))
    pairs = previous_within_groups(sales, ["parcel_id", "address"], ["sale_date", "unique_id"], seconds_of("sale_date"),
                                   carry=["sale_price", "quarter"]).where("prev_quarter < quarter")
    sums = pairs.groupBy("prev_quarter", "quarter").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum(F.log(F.col("sale_price") / F.col("prev_sale_price"))).alias("ratio")).collect()

    quarters = sorted({row[c] for row in sums for c in ("prev_quarter", "quarter")})
    place = {quarter: i for i, quarter in enumerate(quarters)}
    levels = repeat_sales_levels([(place[r["prev_quarter"]], place[r["quarter"]], r["pairs"], r["ratio"]) for r in sums], len(quarters))
    index = [(quarter, sum(r["pairs"] for r in sums if quarter in (r["prev_quarter"], r["quarter"])),
              None if np.isnan(level) else float(100 * np.exp(level))) for quarter, level in zip(quarters, levels, strict=True)]
    return spark.createDataFrame(index, "quarter_start date, pairs bigint, price_index double")
