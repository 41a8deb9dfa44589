"""Intermediate tables of one run, in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from panelprep.sources.tables import storage_root


def run_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run; nothing has been written there before."""
    return f"{storage_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows that later steps read more than once and return the written table.

    The files outlive lost executors, and later steps start from them instead
    of from the raw texts.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_step(df: DataFrame, name: str) -> DataFrame:
    """`stored`, after which the shuffle files of the steps before are removed.

    Spark removes them when the driver's garbage collector finds them unused,
    which a driver with little to do may leave for half an hour; a job of many large
    steps would keep all their files until then.
    """
    table = stored(df, name)
    df.sparkSession.sparkContext._jvm.System.gc()
    return table
