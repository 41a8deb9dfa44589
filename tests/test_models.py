"""The learned models do at least as well as simple per-class baselines on held-out sales."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelprep.operators import models
from panelprep.plans import sales_models
from panelprep.sources.feeds import read_property_sales


def test_price_model_beats_class_median(spark, tables_dir):
    sales = read_property_sales(spark, tables_dir)
    pred = sales_models.sale_price_model(spark, tables_dir)
    scored_2019 = sales.where(F.year("sale_date") == 2019)
    assert pred.count() == scored_2019.count()
    bad = pred.where(F.col("predicted_price").isNull() | (F.col("predicted_price") <= 0)
                     | F.col("predicted_price").isin(float("inf"), float("nan")))
    assert bad.count() == 0
    train = sales.where((F.col("sale_date") < "2019-01-01") & (F.col("sale_price") >= 1000))
    overall = train.agg(F.median("sale_price")).first()[0]
    medians = train.groupBy("land_use").agg(F.median("sale_price").alias("m"))
    test = scored_2019.where(F.col("sale_price") >= 1000).join(pred, "unique_id").join(medians, "land_use", "left")
    err = F.abs(F.log("predicted_price") - F.log("sale_price"))
    base_err = F.abs(F.log(F.coalesce("m", F.lit(overall))) - F.log("sale_price"))
    r = test.agg(F.median(err).alias("model"), F.median(base_err).alias("base")).first()
    assert r.model <= r.base + 1e-12


def test_vacant_classifier_matches_majority_baseline(spark, tables_dir):
    sales = read_property_sales(spark, tables_dir)
    pred = sales_models.vacant_land_classifier(spark, tables_dir)
    assert pred.where((F.col("p_vacant") < 0) | (F.col("p_vacant") > 1)).count() == 0
    assert pred.where(F.col("predicted_vacant") != (F.col("p_vacant") >= 0.5)).count() == 0
    flag = F.upper(F.trim("sold_as_vacant"))
    labelled = sales.withColumn("y", F.when(flag.isin("Y", "YES"), True).when(flag.isin("N", "NO"), False)) \
        .where(F.col("y").isNotNull())
    train = labelled.where(F.col("sale_date") < "2019-01-01")
    majority = train.groupBy("land_use").agg((F.avg(F.col("y").cast("int")) > 0.5).alias("maj"))
    test = (labelled.where(F.year("sale_date") == 2019).join(pred, "unique_id")
            .join(majority, "land_use", "left").withColumn("maj", F.coalesce("maj", F.lit(False))))
    r = test.agg(F.avg((F.col("predicted_vacant") == F.col("y")).cast("double")).alias("model"),
                 F.avg((F.col("maj") == F.col("y")).cast("double")).alias("base")).first()
    assert r.model >= r.base - 0.01


def test_models_take_any_number_of_cities(spark, tables_dir, scratch):
    city = F.concat(F.lit("1 MAIN ST, CITY "), F.pmod("unique_id", F.lit(300)).cast("string"))
    many = f"{scratch}/many_cities"
    read_property_sales(spark, tables_dir).withColumn("property_address", city).write.parquet(f"{many}/property_sales.parquet")
    expected = read_property_sales(spark, many).where(F.year("sale_date") == 2019).count()
    assert sales_models.sale_price_model(spark, many).count() == expected
    assert sales_models.vacant_land_classifier(spark, many).count() == expected


def test_rows_of_a_frequent_category_stay_in_several_tasks(spark):
    rows = spark.range(8000).selectExpr("id as unique_id", "if(id % 10 = 0, concat('C', id), if(id % 10 = 1, 'new', 'A')) as city")
    table = rows.where("city <> 'new'").groupBy("city").agg(F.max("unique_id").alias("highest")).withColumn("frequent", F.col("city") == "A")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = models.look_up(rows, table, "city", "highest").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(found) == 8000
    assert all(r.highest == {"A": 7999, "new": None}.get(r.city, r.unique_id) for r in found)
    tasks = [r.task for r in found if r.city == "A"]
    assert max(tasks.count(task) for task in set(tasks)) < len(tasks) / 2
