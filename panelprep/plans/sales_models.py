"""Predictions for the latest year of sales from models trained on earlier sales.

Both jobs train on sales dated before the cut-off day and score every sale on
or after it, so a model never sees the year it predicts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.models import fit_price_model, fit_vacant_model, predict_price, predict_vacant, vacant_label
from panelprep.sources.feeds import read_property_sales

CUTOFF = datetime.date(2019, 1, 1)
MIN_TRAINING_PRICE = 1000


def _split(sales: DataFrame, cutoff: datetime.date):
    before = F.col("sale_date") < F.lit(cutoff).cast("timestamp_ntz")
    scored_year = F.year("sale_date") == cutoff.year
    return sales.where(before), sales.where(scored_year)


def sale_price_model(spark: SparkSession, tables_dir: str, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Predicted price of every sale in the cut-off year, from a model of earlier sales."""
    sales = read_property_sales(spark, tables_dir)
    train, score = _split(sales, cutoff)
    model = fit_price_model(train.where(F.col("sale_price") >= MIN_TRAINING_PRICE))
    return predict_price(model, score)


def vacant_land_classifier(spark: SparkSession, tables_dir: str, cutoff: datetime.date = CUTOFF) -> DataFrame:
    """Probability and prediction that each sale in the cut-off year was of vacant land."""
    sales = read_property_sales(spark, tables_dir)
    train, score = _split(sales, cutoff)
    model = fit_vacant_model(train.where(vacant_label().isNotNull()))
    return predict_vacant(model, score)
