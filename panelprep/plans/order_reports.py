"""Parts that are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.sources import tables
from panelprep.sources.feeds import ORDER_LINES, read_table

#: Orders with more parts than this are not expanded to pairs by themselves.
LARGE_ORDER = 200
#: Pairs that one task makes or counts.
TASK_PAIRS = 2_000_000


def _pairs(parts: str) -> F.Column:
    """All pairs of a sorted array, the lower value first."""
    later = F.transform(parts, lambda a, i: F.transform(F.slice(parts, i + 2, F.size(parts)), lambda b: F.struct(a.alias("part_a"), b.alias("part_b"))))
    return F.inline(F.flatten(later))


def pairs_in_two_orders(items: DataFrame, large: int = LARGE_ORDER, task_pairs: int = TASK_PAIRS) -> DataFrame:
    """Pairs of parts (part_a < part_b) that at least two orders contain, with the number of such orders.

    `items` has one row per order and part.  Parts of a single order are dropped
    first.  Orders of up to `large` parts are expanded to pairs.  Larger ones
    would square, so they only count for pairs that occur elsewhere too: in a smaller order, or
    in what two large orders have in common, all of whose pairs belong to the result.
    The number of tasks follows the number of pairs, so a task needs the same memory for any number of orders.
    """
    frequent = items.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("part")
    sizes = items.groupBy("order").agg(F.count(F.lit(1)).alias("size"))
    pairs = F.when(F.col("size") <= large, F.col("size") * (F.col("size") - 1) / 2)
    total = sizes.agg(F.coalesce(F.sum(pairs), F.lit(0.0)).alias("pairs"), F.max("size").alias("largest")).first()
    tasks = int(total.pairs // task_pairs) + 1
    kept = items.join(frequent, "part", "left_semi").join(sizes, "order")
    small = (kept.where(F.col("size") <= large).repartition(tasks, "order")
             .groupBy("order").agg(F.sort_array(F.collect_list("part")).alias("parts")).select(_pairs("parts"))
             .repartition(tasks, "part_a", "part_b").groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders")))
    if (total.largest or 0) <= large:
        return small.where("orders > 1")

    big = kept.where(F.col("size") > large).select("order", "part")
    first, second = big.select("part", F.col("order").alias("one")), big.select("part", F.col("order").alias("other"))
    common = (first.join(second, "part").where("one < other").groupBy("one", "other")
              .agg(F.sort_array(F.collect_list("part")).alias("parts")).select(_pairs("parts")).distinct())
    wanted = small.select("part_a", "part_b").union(common).distinct()
    # Large orders with both parts of a wanted pair: look up the first part, then the second in the same order.
    with_a = wanted.join(big.withColumnRenamed("part", "part_a"), "part_a")
    in_large = (with_a.join(big.withColumnRenamed("part", "part_b"), ["order", "part_b"])
                .groupBy("part_a", "part_b").agg(F.count(F.lit(1)).alias("orders")))
    return (small.unionByName(in_large).repartition(tasks, "part_a", "part_b").groupBy("part_a", "part_b").agg(F.sum("orders").alias("orders"))
            .where("orders > 1"))


def parts_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of parts in two or more orders, and how much more often than chance would have it (lift)."""
    lines = read_table(spark, tables_dir, ORDER_LINES)
    items = tables.write_and_read(
        spark, lines.where("l_partkey is not null").select(F.col("l_orderkey").alias("order"), F.col("l_partkey").alias("part")).distinct(),
        tables.output_path(spark, "tables", f"order_parts_{tables.source_tag(tables_dir)}"))
    orders = items.groupBy("part").agg(F.count(F.lit(1)).alias("orders"))
    of_a, of_b = (orders.toDF(f"part_{x}", f"orders_{x}") for x in "ab")
    all_orders = items.select("order").distinct().count()
    lift = F.col("orders").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (pairs_in_two_orders(items).join(of_a, "part_a").join(of_b, "part_b")
            .select("part_a", "part_b", "orders", "orders_a", "orders_b", lift.alias("lift")))


PARTS_BOUGHT_TOGETHER_SQL = """WITH i AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
n AS (SELECT p, count(*) AS orders FROM i GROUP BY p),
pairs AS (SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders FROM i a JOIN i b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) > 1)
SELECT part_a, part_b, pairs.orders, a.orders AS orders_a, b.orders AS orders_b,
       CAST(pairs.orders AS DOUBLE) * (SELECT count(DISTINCT o) FROM i) / (CAST(a.orders AS DOUBLE) * b.orders) AS lift
FROM pairs JOIN n a ON a.p = part_a JOIN n b ON b.p = part_b"""
