"""Session settings for running the jobs at scale.

The jobs never change session settings themselves; this helper is for the
application that creates the session.  Partition counts follow the data: a
shuffle partition should hold a few hundred megabytes so it sorts and spills
within one executor core's share of memory, and input splits stay at the
Parquet default unless files are tiny.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(total_cores: int, shuffle_bytes: int | None = None) -> dict[str, str]:
    """Settings for a cluster with `total_cores` executor cores and an expected largest shuffle size."""
    partitions = 2 * total_cores
    if shuffle_bytes:
        partitions = max(partitions, math.ceil(shuffle_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        # Spark removes the checkpoint files it wrote once their DataFrames are gone.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # No web server unless the operator turns it on.
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }


def build_session(app_name: str, total_cores: int, shuffle_bytes: int | None = None, **overrides: str) -> SparkSession:
    """A session with the recommended settings; `overrides` win."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**recommended_conf(total_cores, shuffle_bytes), **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
