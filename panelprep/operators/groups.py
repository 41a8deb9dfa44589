"""Ordered operations within groups that stay balanced when one group is huge.

A window partitioned by a group key sends every row of a group to one task.  If
one parcel, deed or copy group holds a large share of all rows, that task holds
that share of the data.  The helpers here split each group into contiguous
ranges of its ordering value ("buckets"), limited by the group's own quantiles,
do the window work inside each (group, bucket), and stitch the buckets together
through a small per-bucket table:

* row numbers: local row number plus the row count of all earlier buckets;
* previous row: lag within a bucket, which also gets a copy of the last row of the
  nearest earlier non-empty bucket.

Small groups get a single bucket.  The
statistics are aggregations with map-side combining, and the one join that sees
a whole hot group is an inner join that adaptive execution splits when skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1_000_000
#: Parts into which larger groups are cut.
BUCKETS = 256
#: Classes of groups whose rows are counted to find out which groups may be large; a power of two.
CLASSES = 8192


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where NULL equals NULL, keeping one copy of each key column."""
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def seconds_of(ts: str | Column) -> Column:
    """Monotonic seconds of a timestamp without time zone (no zone or daylight-saving effects)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def bucket_groups(
    df: DataFrame, keys: Sequence[str], order_value: Column, chunk: int = DEFAULT_CHUNK,
    keep_size: str | None = None, min_group_size: int = 1,
) -> DataFrame:
    """Add `_bucket`: a range of `order_value` within the group, one for groups of up to `chunk` rows.

    Limits of larger groups are quantiles, so a bucket holds about one of
    BUCKETS parts of the group however its values are spread.  The bucket never
    decreases with the ordering value, so rows with equal values share one and
    bucket order follows row order.  Groups with fewer than `min_group_size` rows
    are dropped.  `keep_size` keeps the group's row count.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_group_size)
    sized = null_safe_join(df.withColumn("_ov", order_value.cast("double")), sizes, keys)
    shares = [i / BUCKETS for i in range(1, BUCKETS)]
    limits = (sized.where(F.col("_n") > chunk).groupBy(*keys)
              .agg(F.percentile_approx("_ov", shares, 10 * BUCKETS).alias("_limits")))
    below = F.size(F.filter("_limits", lambda limit: limit < F.col("_ov")))
    out = null_safe_join(sized, limits, keys, "left").withColumn(
        "_bucket", F.when(F.col("_limits").isNull(), F.lit(0)).otherwise(below)).drop("_ov", "_limits")
    return out.withColumnRenamed("_n", keep_size) if keep_size else out.drop("_n")


def row_numbers_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    order_value: Column,
    out: str = "row_num",
    chunk: int = DEFAULT_CHUNK,
    group_size: str | None = None,
    min_group_size: int = 1,
) -> DataFrame:
    """Number rows 1, 2, ... within each group (NULL keys grouping together) by `order`.

    `order_value` is a numeric expression that never decreases along `order`
    (typically its first column); it decides the buckets.  With `group_size`
    the group's row count is kept in that column.  Rows of groups smaller than
    `min_group_size` are left out, which spares the window work for them.
    """
    keys = list(keys)
    b = bucket_groups(df, keys, order_value, chunk, keep_size=group_size, min_group_size=min_group_size)
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    local = b.withColumn("_local", F.row_number().over(w))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_off"))
    out_df = null_safe_join(local, offsets, keys + ["_bucket"])
    return out_df.withColumn(out, (F.col("_local") + F.col("_off")).cast("long")).drop("_local", "_off", "_bucket")


def previous_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    order_value: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add prefix+c for each c in `carry`: the value on the previous row of the group under `order`.

    The first row of a group gets NULLs.  `order` must be a total order within
    each group (end it with a unique column).

    Groups fall into CLASSES classes by a hash of their keys.  A class of up to `chunk`
    rows has no large group: its rows are shuffled once, for the window.  Only the rows
    of other classes go through ``bucket_groups``.
    """
    # Never NULL, so the joins add no filter for it, which would keep Spark from reusing the shuffles that `df` needs.
    group_class = F.xxhash64(*keys).bitwiseAND(F.lit(CLASSES - 1)).alias("_class")
    # At most CLASSES numbers, however large the input is.
    large = F.broadcast(df.groupBy(group_class).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > chunk).select("_class"))
    rows = df.select("*", group_class)
    whole = rows.join(large, "_class", "left_anti").drop("_class").withColumn("_bucket", F.lit(0))
    cut = bucket_groups(rows.join(large, "_class", "left_semi").drop("_class"), keys, order_value, chunk)

    values = [c for c in dict.fromkeys([*order, *carry]) if c not in keys]
    lasts = cut.groupBy(*keys, "_bucket").agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    following = F.lead("_bucket").over(Window.partitionBy(*keys).orderBy("_bucket"))
    copies = (lasts.withColumn("_bucket", following).where(F.col("_bucket").isNotNull())
              .select(*keys, "_bucket", "_last.*", F.lit(True).alias("_copy")))

    w = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    out = whole.unionByName(cut).unionByName(copies, allowMissingColumns=True)
    out = out.withColumns({f"{prefix}{c}": F.lag(c).over(w) for c in carry})
    return out.where(F.col("_copy").isNull()).drop("_copy", "_bucket")


def exact_median(df: DataFrame, keys: Sequence[str], value: str, out: str, margin: float = 0.001) -> DataFrame:
    """Exact median of `value` per group: the middle value, or the mean of the two middle ones.

    NULL values are skipped.  Approximate quantiles first give a narrow range
    around each group's middle, `margin` of its rows to either side, ten times
    the error of the quantiles.  Rows below and above that range are only
    counted, combined map-side like equal values within it, so a task ranks a
    small share of a group's distinct values.  A middle value outside the range,
    which the error of the quantiles rules out, would stop the job.
    """
    keys, v = list(keys), F.col(value)
    rows = df.where(v.isNotNull()).select(*keys, value)
    ends = F.percentile_approx(value, [0.5 - margin, 0.5 + margin], max(10_000, round(10 / margin)))
    ranged = null_safe_join(rows, rows.groupBy(*keys).agg(ends.alias("_ends")), keys)
    side = F.when(v < F.col("_ends")[0], -1).when(v > F.col("_ends")[1], 1).otherwise(0)
    counts = (ranged.select(*keys, side.alias("_side"), F.when(side == 0, v.cast("double")).alias("_v"))
              .groupBy(*keys, "_side", "_v").agg(F.count(F.lit(1)).alias("_w")))
    group = Window.partitionBy(*keys)
    upto = F.sum("_w").over(group.orderBy("_side", "_v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumns({"_upto": upto, "_size": F.sum("_w").over(group)})

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") - F.col("_w") < rank) & (F.col("_upto") >= rank), F.col("_v")))

    low, high = at(F.floor((F.col("_size") + 1) / 2)), at(F.ceil((F.col("_size") + 1) / 2))
    # Interpolated as low + (high - low) / 2, the usual continuous-median formula.
    median = low + (high - low) * F.lit(0.5)
    outside = F.raise_error(F.lit(f"the middle of {value} lies outside its approximate range"))
    return ranked.groupBy(*keys).agg(F.coalesce(median, outside).alias(out))
