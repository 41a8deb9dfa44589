"""Learned models over the sales register, trained and applied as Spark ML pipelines.

Features are built with DataFrame expressions (missing values become a
sentinel plus an indicator, text classes their average label), and the models are
trees, which Spark trains with distributed histogram aggregation, so training
scales with the cluster rather than one machine.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.functions.expressions import address_city
from panelprep.operators.groups import exact_median
from panelprep.sources.tables import ensure_checkpoint_dir

NUMERIC_ATTRIBUTES = (
    "acreage", "land_value", "building_value", "total_value", "year_built", "bedrooms", "full_bath", "half_bath",
)
CATEGORIES = ("land_use", "city", "tax_district")
#: A value is frequent if more than one of this many training rows has it, so there are fewer frequent values than this.
FREQUENT = 10_000


def sale_features(df: DataFrame, with_price: bool = False) -> DataFrame:
    """Model inputs of a sale: attributes with missing-value indicators, calendar and address facts."""
    cols = {}
    for c in NUMERIC_ATTRIBUTES:
        cols[f"f_{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        cols[f"f_{c}_missing"] = F.col(c).isNull().cast("double")
    cols["f_year"] = F.year("sale_date").cast("double")
    cols["f_month"] = F.month("sale_date").cast("double")
    cols["f_has_unit"] = F.coalesce(F.instr(F.upper("property_address"), "UNIT") > 0, F.lit(False)).cast("double")
    cols["f_address_missing"] = F.col("property_address").isNull().cast("double")
    cols["f_owner_missing"] = F.col("owner_name").isNull().cast("double")
    if with_price:
        cols["f_log_price"] = F.coalesce(F.log1p(F.greatest(F.col("sale_price"), F.lit(0)).cast("double")),
                                         F.lit(-1.0))
    out = df.withColumns(cols)
    out = out.withColumn("city", F.coalesce(address_city("property_address"), F.lit("UNKNOWN")))
    out = out.withColumn("land_use", F.coalesce("land_use", F.lit("UNKNOWN")))
    return out.withColumn("tax_district", F.coalesce("tax_district", F.lit("UNKNOWN")))


def look_up(rows: DataFrame, table: DataFrame, key: str, column: str) -> DataFrame:
    """Add to each row the `column` that `table` has for its `key`, or NULL.

    `table` has one row per key with a boolean `frequent`.  Frequent keys are sent to
    all tasks, as a single one may have most of the rows; only the rows of other keys meet by key.
    """
    known = rows.join(F.broadcast(table.where("frequent").select(key, F.col(column).alias("_frequent"))), key, "left")
    others = table.where("not frequent")
    if others.isEmpty():
        return known.withColumnRenamed("_frequent", column)
    # Rows that have their value already are spread by their ids.
    spread = F.when(F.col("_frequent").isNull(), F.xxhash64(key)).otherwise(F.xxhash64("unique_id"))
    return (known.withColumn("_spread", spread)
            .join(others.select(key, column, F.xxhash64(key).alias("_spread")), [key, "_spread"], "left")
            .withColumn(column, F.coalesce("_frequent", column)).drop("_frequent", "_spread"))


@dataclass
class CategoryMeans:
    """The average label of each category value among the training rows, drawn towards the overall average if rare."""

    tables: dict[str, DataFrame]
    overall: float

    def add_to(self, rows: DataFrame) -> DataFrame:
        """Add a column m_<category> for each category; values not seen in training get the overall average."""
        for c, means in self.tables.items():
            rows = look_up(rows, means, c, f"m_{c}").withColumn(f"m_{c}", F.coalesce(f"m_{c}", F.lit(self.overall)))
        return rows


def category_means(data: DataFrame, label: str = "label", weight: float = 100.0) -> CategoryMeans:
    """Learn the averages of `label`; `weight` is the number of rows at which a value counts as much as the overall average.

    The tables stay DataFrames and are joined to rows, so any number of values will do.
    """
    overall, n = data.agg(F.coalesce(F.avg(label), F.lit(0.0)), F.count(F.lit(1))).first()
    mean = (F.sum(label) + overall * weight) / (F.count(label) + weight)
    means = {c: data.groupBy(c).agg(mean.alias(f"m_{c}"), (F.count(F.lit(1)) > n / FREQUENT).alias("frequent")).checkpoint()
             for c in CATEGORIES}
    return CategoryMeans(means, overall)


def _assembler(with_price: bool) -> VectorAssembler:
    numeric = [f"f_{c}" for c in NUMERIC_ATTRIBUTES] + [f"f_{c}_missing" for c in NUMERIC_ATTRIBUTES]
    numeric += ["f_year", "f_month", "f_has_unit", "f_address_missing", "f_owner_missing"]
    if with_price:
        numeric.append("f_log_price")
    return VectorAssembler(inputCols=[f"m_{c}" for c in CATEGORIES] + numeric, outputCol="features")


@dataclass
class SegmentMedianModel:
    """Median price per land-use class, refined by a regression tree on the remaining log-price error.

    The class medians are exact medians of the training prices.  The tree
    then looks for attribute splits that explain the log ratio of price to
    class median; a split must reduce that error's variance by `min_info_gain`,
    so noise is not fitted.  Each leaf shifts its class medians by the exact
    median log ratio of its training sales; a tree without any split shifts
    nothing.  Both tables are tiny: one row per class and one per leaf (at
    most 2**max_depth).
    """

    pipeline: PipelineModel
    categories: CategoryMeans
    class_medians: DataFrame
    overall_median: float
    leaf_shifts: DataFrame


def fit_price_model(
    train: DataFrame, max_depth: int = 4, min_leaf_share: float = 0.002, min_info_gain: float = 0.005,
    seed: int = 7,
) -> SegmentMedianModel:
    ensure_checkpoint_dir(train.sparkSession)
    data = sale_features(train)
    frequent = data.groupBy("land_use").agg((F.count(F.lit(1)) > data.count() / FREQUENT).alias("frequent"))
    class_medians = exact_median(data, ["land_use"], "sale_price", "class_median").join(frequent, "land_use").checkpoint()
    overall = exact_median(data.withColumn("_all", F.lit(0)), ["_all"], "sale_price", "m").first()["m"]
    data = (look_up(data, class_medians, "land_use", "class_median")
            .withColumn("label", F.log(F.col("sale_price") / F.col("class_median"))))
    categories = category_means(data)
    # Written once; the count, each pass of the tree and the leaf medians read them.
    data = categories.add_to(data).checkpoint()
    min_leaf = max(50, int(data.count() * min_leaf_share))
    tree = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                 minInstancesPerNode=min_leaf, minInfoGain=min_info_gain,
                                 leafCol="leaf", seed=seed)
    pipeline = Pipeline(stages=[_assembler(False), tree]).fit(data)
    if pipeline.stages[-1].numNodes <= 1:
        shifts = data.select(F.lit(0.0).alias("leaf"), F.lit(0.0).alias("shift")).limit(1)
    else:
        leaves = pipeline.transform(data).select("leaf", "label")
        shifts = exact_median(leaves, ["leaf"], "label", "shift")
    return SegmentMedianModel(pipeline, categories, class_medians, overall, shifts.checkpoint())


def predict_price(model: SegmentMedianModel, rows: DataFrame) -> DataFrame:
    """unique_id and predicted_price, a positive finite price."""
    scored = model.pipeline.transform(model.categories.add_to(sale_features(rows))).select("unique_id", "land_use", "leaf")
    base = F.coalesce(F.col("class_median"), F.lit(model.overall_median))
    price = base * F.exp(F.coalesce(F.col("shift"), F.lit(0.0)))
    # The leaf table has at most 2**max_depth rows.
    return (look_up(scored, model.class_medians, "land_use", "class_median")
            .join(F.broadcast(model.leaf_shifts), "leaf", "left")
            .select("unique_id", F.greatest(price, F.lit(1.0)).alias("predicted_price")))


def vacant_label(col: str = "sold_as_vacant"):
    """1.0 for Y/YES, 0.0 for N/NO (trimmed, any case), NULL otherwise."""
    v = F.upper(F.trim(F.col(col)))
    return F.when(v.isin("Y", "YES"), F.lit(1.0)).when(v.isin("N", "NO"), F.lit(0.0))


@dataclass
class VacantModel:
    """A classification tree and the category averages it reads."""

    pipeline: PipelineModel
    categories: CategoryMeans


def fit_vacant_model(
    train: DataFrame, max_depth: int = 4, min_leaf_share: float = 0.002, seed: int = 7,
) -> VacantModel:
    """A classification tree whose leaves give the share of vacant-land sales among their training sales.

    Large leaves keep the tree from fitting noise in the flag: a split must
    hold a few percent of the training sales on each side.
    """
    ensure_checkpoint_dir(train.sparkSession)
    data = sale_features(train, with_price=True).withColumn("label", vacant_label())
    categories = category_means(data)
    data = categories.add_to(data).checkpoint()
    min_leaf = max(50, int(data.count() * min_leaf_share))
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth,
                                  minInstancesPerNode=min_leaf, seed=seed)
    return VacantModel(Pipeline(stages=[_assembler(True), tree]).fit(data), categories)


def predict_vacant(model: VacantModel, rows: DataFrame) -> DataFrame:
    """unique_id, p_vacant in [0, 1] and predicted_vacant (p_vacant >= 0.5)."""
    scored = model.pipeline.transform(model.categories.add_to(sale_features(rows, with_price=True)))
    p = vector_to_array("probability")[1]
    return scored.select("unique_id", p.alias("p_vacant"), (p >= 0.5).alias("predicted_vacant"))
