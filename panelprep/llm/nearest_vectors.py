"""The nearest vectors of many query vectors, by block-wise matrix products of 8-bit numbers.

Queries and vectors are dealt into blocks, and each pair of blocks is a task.  There
every vector is rounded to 8-bit numbers with a scale of its own.  Products of these
give all inner products up to a known error.  Whatever can't be among a query's
nearest by that error is left out; the rest is computed again from the original
vectors in double precision, so the result is exact.  A heap for each query merges what
the slices of a block yield, and its worst entry prunes the slices that follow.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.llm.storage import stored
from panelprep.llm.vector_columns import is_finite, matrix, padded
from panelprep.llm.workers import share_package

#: Components of all queries and of all vectors in a task, at most; a block has 16,384 queries of 64 dimensions.
QUERY_BLOCK, VECTOR_BLOCK = 1 << 20, 1 << 22
#: Queries and vectors multiplied at once.
QUERIES, VECTORS = 512, 4096


@dataclass
class Rounded:
    """Vectors as 8-bit numbers times a scale, the length of the rounded vectors and that of the rounding errors."""

    numbers: np.ndarray
    scale: np.ndarray
    length: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Rounded:
        vectors = vectors.astype("f8")
        scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
        numbers = np.rint(vectors / scale)
        return cls(numbers.astype("i1"), scale[:, 0], np.linalg.norm(numbers * scale, axis=1),
                   np.linalg.norm(vectors - numbers * scale, axis=1))

    def part(self, rows: slice) -> Rounded:
        return Rounded(self.numbers[rows], self.scale[rows], self.length[rows], self.error[rows])


def product_bounds(one: Rounded, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the inner products of all pairs of original vectors."""
    # Sums of fewer than 1,040 products of 8-bit numbers are exact in single precision.
    exact = "f4" if one.numbers.shape[1] < 1040 else "f8"
    product = (one.numbers.astype(exact) @ other.numbers.astype(exact).T) * one.scale[:, None] * other.scale
    # (a + d)(b + e) - ab = ae + db + de, each at most the product of its lengths; the last term allows for rounding.
    error = np.stack([one.length + one.error, one.error, 1e-12 * one.length], axis=1) @ np.stack([other.error, other.length, other.length])
    return product - error, product + error


def _without_many_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows in ascending order of id, of equal vectors the first k + 1: no query can have more of them among its nearest."""
    order = np.argsort(ids)
    octets = np.ascontiguousarray(vectors[order]).view(f"V{vectors.shape[1] * 4}")[:, 0]
    _, group = np.unique(octets, return_inverse=True)
    together = np.argsort(group, kind="stable")
    begins = np.searchsorted(group[together], np.arange(group.max(initial=-1) + 1))
    place = np.arange(len(group)) - begins[group[together]]
    return order[np.sort(together[place <= k])]


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> list[list[tuple[float, int]]]:
    """For each query a heap of its k nearest vectors as (inner product, -id), its own id left out."""
    kept = _without_many_copies(ids, vectors, k)
    ids, vectors = ids[kept], vectors[kept]
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rounded_queries, size = Rounded.of(queries), vectors.shape[1]
    for begin in range(0, len(ids), VECTORS):
        some = slice(begin, begin + VECTORS)
        rounded, some_ids, some_vectors = Rounded.of(vectors[some]), ids[some], vectors[some]
        for first in range(0, len(query_ids), QUERIES):
            part = slice(first, first + QUERIES)
            low, high = product_bounds(rounded_queries.part(part), rounded)
            worst = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps[part]])
            if low.shape[1] > k:
                # One more than k, as the query itself may be among them.
                worst = np.maximum(worst, np.partition(low, -k - 1, axis=1)[:, -k - 1])
            query, vector = np.nonzero(high >= worst[:, None])
            other = query_ids[part][query] != some_ids[vector]
            query, vector = query[other], vector[other]
            step = max(1, VECTOR_BLOCK // size)
            score = np.concatenate([np.zeros(0), *(
                (queries[first + query[at:at + step]].astype("f8") * some_vectors[vector[at:at + step]]).sum(axis=1)
                for at in range(0, len(query), step))])
            order = np.lexsort((some_ids[vector], -score, query))
            query, vector, score = query[order], vector[order], score[order]
            best = np.arange(len(query)) - np.searchsorted(query, query) < k
            for q, item in zip(query[best].tolist(), zip(score[best].tolist(), (-some_ids[vector[best]]).tolist(), strict=True), strict=True):
                heap = heaps[first + q]
                if len(heap) < k:
                    heapq.heappush(heap, item)
                elif item > heap[0]:
                    heapq.heapreplace(heap, item)
    return heaps


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the `k` vectors with the largest inner product for each query.

    Queries are the rows of `embeddings` (vec_id, embedding) for which `is_query`, a
    condition on vec_id, holds; all other vectors are their candidates.  Scores are inner products of
    the original vectors in double precision; ties go to the smaller vec_id.
    Rows without vec_id, null and zero vectors and those with null or non-finite components
    take no part.  Shorter vectors count as if zeros followed.  Of rows with the same vec_id, only the
    one with the smallest vector counts.  Other columns are ignored.
    """
    share_package()
    spark = embeddings.sparkSession
    usable = embeddings.where(F.col("vec_id").isNotNull() & is_finite("embedding") & F.exists("embedding", lambda x: x != 0))
    vectors = stored(usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
                     .withColumn("is_query", F.coalesce(is_query, F.lit(False))), "vectors")
    n, n_queries, size = vectors.agg(
        F.count(F.lit(1)), F.count_if("is_query"), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    # Small tables still give every core a block.
    vector_blocks = max(-(-n * size // VECTOR_BLOCK), min(2 * spark.sparkContext.defaultParallelism, -(-n // 1000)), 1)
    query_blocks = max(-(-n_queries * size // QUERY_BLOCK), 1)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    rows = vectors.select("vec_id", padded("embedding", size).alias("vector"), "is_query")
    asked = rows.where("is_query").withColumn("query_block", block(query_blocks)).withColumn("vector_block", every(vector_blocks))
    searched = (rows.withColumn("is_query", F.lit(False)).withColumn("vector_block", block(vector_blocks))
                .withColumn("query_block", every(query_blocks)))

    def search(tile: pa.Table) -> pa.Table:
        ids, values = tile["vec_id"].to_numpy(), matrix(tile["vector"], size)
        query = tile["is_query"].to_numpy()
        heaps = nearest_in_block(ids[query], values[query], ids[~query], values[~query], k)
        found = [(q, -i, score) for q, heap in zip(ids[query].tolist(), heaps, strict=True) for score, i in heap]
        columns = zip(*found, strict=True) if found else ([], [], [])
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)),
                        pa.schema({"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}))

    found = (asked.unionByName(searched).groupBy("query_block", "vector_block")
             .applyInArrow(search, "query_id long, vec_id long, score double"))
    # Spark keeps the first k of each query before and after the shuffle.
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
