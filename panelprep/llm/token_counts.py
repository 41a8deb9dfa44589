"""Token counts with a cache of texts counted before.

The cache is a Parquet table keyed by two SHA-256 digests: that of the text and
that of the tokenizer file, so a new tokenizer version never meets old counts.
A run joins its texts' digests to the cache, encodes one document of each
distinct text that is missing, appends the new counts and reads all counts back
from the cache.  Texts move only for the documents that are encoded.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.tokens import column_of_ids
from panelprep.sources.tables import try_read


def tokenizer_version(path: str) -> str:
    """SHA-256 of a tokenizer file."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _length_column(text: str, tokenizer: str) -> Column:
    return column_of_ids(text, tokenizer, lambda ids, ends: pa.array(np.diff(ends)), T.LongType())


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens), one row for each row of `docs`.

    `docs` has doc_id and text; other columns are ignored.  A null text counts
    as an empty one, repeated rows are all returned, and a null doc_id is kept.
    `cache` is the folder of the cache table, created by the first run.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    keyed = texts.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes"))

    missing = keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    counted = try_read(spark, cache)
    if counted is not None:
        known = counted.where(F.col("tokenizer") == version).select("digest")
        missing = missing.join(known, "digest", "left_anti")
    m = missing.select(F.col("doc_id").alias("one_id"), F.col("digest").alias("one_digest"))
    to_encode = texts.join(m, F.col("doc_id").eqNullSafe(F.col("one_id")) & (F.col("digest") == F.col("one_digest")),
                           "left_semi")
    (to_encode.select("digest", F.lit(version).alias("tokenizer"), _length_column("text", tokenizer).alias("n_tokens"))
     .dropDuplicates(["digest"]).write.mode("append").parquet(cache))

    # Repeated rows, or a run that was broken off and repeated, may have stored a text twice.
    counts = (spark.read.parquet(cache).where(F.col("tokenizer") == version)
              .groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")))
    return (keyed.join(counts, "digest")
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
