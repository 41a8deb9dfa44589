"""Durable outputs: written tables, staging tables, named views and tables that grow in batches.

Where outputs go.  Jobs that write take an explicit folder when the caller gives
one; otherwise they write under the session's shared storage root, which is the
folder named by ``spark.checkpoint.dir`` (the cluster's shared checkpoint
folder), unless ``spark.panelprep.storage.dir`` names another shared folder.
Only when neither is set, as in a bare local session, the root falls back to
Spark's warehouse folder.  Nothing is written to a machine-local temporary
folder.

A write replaces its target as a whole (``overwrite``) or adds a numbered batch
in a folder of its own, so re-running a job, or re-running a task after an
executor is lost, never duplicates rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators.current import latest_per_key
from panelprep.operators.groups import null_safe_join

_ROOT_KEY = "spark.checkpoint.dir"
# Optional session setting that sends this library's outputs to another shared folder.
OVERRIDE_KEY = "spark.panelprep.storage.dir"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables, staging data and stream checkpoints."""
    root = spark.conf.get(OVERRIDE_KEY, None) or spark.conf.get(_ROOT_KEY, None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() usable: keep the configured folder, else use the storage root."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = f"{storage_root(spark)}/_rdd_checkpoints"
    sc.setCheckpointDir(root)
    return root


def output_path(spark: SparkSession, kind: str, name: str) -> str:
    """Location of an output: <root>/<kind>/<name>, e.g. tables/case_panel."""
    return f"{storage_root(spark)}/{kind}/{name}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table, replacing whatever was stored at `path` before."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write `df` as the table at `path` and return the stored table.

    Reading the written files back cuts the lineage: later steps and retries
    start from durable data rather than recomputing the whole plan.
    """
    write_table(df, path)
    return spark.read.parquet(path)


# --- staging tables -------------------------------------------------------

def drop_staging_table(spark: SparkSession, name: str) -> None:
    """Drop the staging table if it exists; do nothing otherwise."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def create_staging_table(spark: SparkSession, name: str, ddl: str, location: str) -> None:
    """Create an empty, typed staging table stored at `location`."""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{location}'")


def insert_by_position(df: DataFrame, name: str) -> None:
    """Insert rows into a staging table by column position, converting to its declared types.

    Each column is cast explicitly to the type of the matching table column, so
    whole-number decimals round half away from zero and dates become midnight
    timestamps.  The insert overwrites, so files left under the location by an
    earlier run never survive into the new table.
    """
    target = df.sparkSession.table(name).schema
    if len(target) != len(df.columns):
        raise ValueError(f"{name} has {len(target)} columns, the rows have {len(df.columns)}")
    converted = df.select([F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target)])
    converted.write.insertInto(name, overwrite=True)


def stage_table(spark: SparkSession, df: DataFrame, name: str, ddl: str, location: str) -> DataFrame:
    """Store `df` as a typed staging table, replacing any earlier one, and return the stored table.

    The three steps a staging table takes: drop it if it exists, create it
    empty with the declared column types, insert the rows by position.
    """
    drop_staging_table(spark, name)
    create_staging_table(spark, name, ddl, location)
    insert_by_position(df, name)
    return spark.table(name)


# --- views -----------------------------------------------------------------

def publish_view(spark: SparkSession, name: str, query: str) -> DataFrame:
    """Create a catalog view from SQL text, replacing an earlier one, and read it back; it stores no rows.

    The query names its input files by path, so each read lists them anew and
    includes files that arrived since.  The view lasts as long as the catalog.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return spark.table(name)


# --- tables that grow in batches ---------------------------------------------

#: Batches of a keyed table after which adding one also merges them.
MERGE_AT = 50


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _complete_folders(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Folder of each completely written batch (or merge) at `path`, by its number."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{kind}-*/_SUCCESS")
    system = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [mark.getPath().getParent() for mark in system.globStatus(marks) or []]
    return {int(f.getName().split("-")[1]): f.toString() for f in folders}


def _write_folder(rows: DataFrame, path: str, kind: str, number: int) -> None:
    rows.write.parquet(f"{path}/{kind}-{number}-{uuid.uuid4().hex}")


def add_batch(path: str, rows: DataFrame, number: int) -> None:
    """Write a batch of rows to a folder of its own, unless the batch of that number is complete already.

    Nothing that was written before is touched.  What a broken-off write left
    behind is never read, so repeating the batch after a failure is enough.
    """
    if number not in _complete_folders(rows.sparkSession, path, "batch"):
        _write_folder(rows, path, "batch", number)


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """All rows of the complete batches at `path`, or None before the first."""
    folders = _complete_folders(spark, path, "batch")
    return spark.read.parquet(*folders.values()) if folders else None


class KeyedTable:
    """A table that shows the newest row of each key, fed by numbered batches of changes.

    The first row of a key under `order` is the newest.  As the data decides,
    the order in which batches arrive does not matter, and a repeated batch
    changes nothing.  Now and then all rows are merged into one folder, sorted by
    `sort_by` where readers filter on it; a reader takes the last complete merge
    and the batches after it.  Older folders stay for readers that still use them.
    """

    def __init__(self, path: str, keys: list[str], order: list[Column], sort_by: str | None = None,
                 merge_at: int = MERGE_AT):
        self.path, self.keys, self.order, self.sort_by, self.merge_at = path, keys, order, sort_by, merge_at

    def _folders(self, spark: SparkSession) -> dict[int, str]:
        merges = _complete_folders(spark, self.path, "merged")
        last = max(merges, default=None)
        later = {n: f for n, f in _complete_folders(spark, self.path, "batch").items() if last is None or n > last}
        return later if last is None else {last: merges[last], **later}

    def add(self, rows: DataFrame, number: int) -> None:
        """Add a batch.  Numbers must grow; a number that was used before stands for the same rows."""
        spark = rows.sparkSession
        merged = max(_complete_folders(spark, self.path, "merged"), default=number)
        if number < merged and number not in _complete_folders(spark, self.path, "batch"):
            raise ValueError(f"batch {number} comes after batch {merged} was merged")
        add_batch(self.path, rows, number)
        folders = self._folders(spark)
        if len(folders) > self.merge_at:
            current = self.current(spark)
            if self.sort_by:
                current = current.repartitionByRange(self.sort_by).sortWithinPartitions(self.sort_by)
            _write_folder(current, self.path, "merged", max(folders))

    def batch(self, spark: SparkSession, number: int) -> DataFrame:
        """The rows of one batch as they were added."""
        return spark.read.parquet(_complete_folders(spark, self.path, "batch")[number])

    def current(self, spark: SparkSession, among: DataFrame | None = None) -> DataFrame | None:
        """The newest row of each key, or None before the first batch.  Filters on key columns reach the files.

        With `among`, only keys of which any stored row has its values in those columns
        (NULL equals NULL).  Other keys are left out before the newest rows are picked.
        """
        folders = self._folders(spark)
        if not folders:
            return None
        rows = spark.read.parquet(*folders.values())
        if among is not None:
            found = null_safe_join(rows, among, among.columns, "left_semi")
            # A column outside the key may have changed: all rows of such a key decide which is the newest.
            rows = found if set(among.columns) <= set(self.keys) else null_safe_join(
                rows, found.select(*self.keys), self.keys, "left_semi")
        return latest_per_key(rows, self.keys, self.order)


def source_tag(path: str) -> str:
    """Short stable tag of a source path, so outputs of different sources never mix."""
    return hashlib.sha1(path.encode()).hexdigest()[:12]
