"""Embeddings compressed to short codes: each part of a vector becomes the number of its nearest codebook entry.

Vectors are made whole numbers and cut into parts, each with a codebook learnt by
rounds of assigning parts to entries and moving entries to the mean of their parts.
All of this is exact, so a run can be repeated anywhere with the same result.

Distances to a few fixed pivots are computed once and stored with the parts.  By the
triangle inequality, a part and an entry are at least as far apart as their
distances to any pivot differ.  In each round the entries are tried in the order of this
bound, and trying stops as soon as the bound exceeds the nearest distance found
(Mico, Oncina and Vidal, "A new version of the nearest-neighbour approximating and
eliminating search algorithm (AESA) with linear preprocessing time").
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.storage import stored
from panelprep.llm.vector_columns import is_finite, matrix, padded
from panelprep.llm.workers import share_package

#: Whole numbers that one unit is made of, and the largest number kept; squared distances then fit 64 bits.
SCALE, LARGEST = 4096, 1 << 26
PIVOTS = 4
#: Allowance for rounding in stored distances, relative to them.
ROUNDING = 1e-6
#: Rows compared at once.
ROWS = 4096


@dataclass
class Codebooks:
    """Entries by part, entry and position, and the fixed pivots of each part."""

    entries: np.ndarray
    pivots: np.ndarray

    def text(self) -> str:
        """All numbers in order, joined by commas."""
        return ",".join(map(str, self.entries.ravel().tolist()))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(SCALE * vectors.astype("f8")), -LARGEST, LARGEST).astype("i4")


def pivot_distances(parts: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distance of each part (rows, parts, width) to each pivot (parts, pivots, width)."""
    near = [np.sqrt(((parts - pivots[:, i]) ** 2).sum(axis=2, dtype="i8")) for i in range(pivots.shape[1])]
    return np.stack(near, axis=2).astype("f4")


def nearest_entries(part: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry for each row, the lowest among equals, and its squared distance."""
    bound = np.zeros((len(part), len(entries)), "f4")
    for i, pivot in enumerate(pivots):
        between = np.sqrt(((entries - pivot) ** 2).sum(axis=1)).astype("f4")
        to_pivot = to_pivots[:, i, None]
        np.maximum(bound, np.abs(to_pivot - between) - ROUNDING * (to_pivot + between), out=bound)
    order = np.argsort(bound, axis=1)
    nearest, index = np.full(len(part), np.iinfo("i8").max), np.zeros(len(part), "i8")
    rows = np.arange(len(part))
    for rank in range(len(entries)):
        entry = order[rows, rank]
        open_ = bound[rows, entry].astype("f8") ** 2 <= nearest[rows]
        rows, entry = rows[open_], entry[open_]
        distance = ((part[rows] - entries[entry]) ** 2).sum(axis=1)
        closer = (distance < nearest[rows]) | ((distance == nearest[rows]) & (entry < index[rows]))
        nearest[rows[closer]], index[rows[closer]] = distance[closer], entry[closer]
    return index, nearest


def _assigned(batch: pa.RecordBatch, books: Codebooks):
    """Slices of a batch: first row, parts as (rows, parts, width), and index and squared distance by row and part."""
    n_parts, _, width = books.entries.shape
    values = matrix(batch["parts"], n_parts * width).reshape(-1, n_parts, width)
    to_pivots = matrix(batch["to_pivots"], n_parts * books.pivots.shape[1]).reshape(len(values), n_parts, -1)
    for first in range(0, len(values), ROWS):
        rows = slice(first, first + ROWS)
        parts = values[rows].astype("i8")
        found = [nearest_entries(parts[:, p], to_pivots[rows, p], books.entries[p], books.pivots[p]) for p in range(n_parts)]
        yield first, parts, np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def _next_entries(prepared: DataFrame, books: Codebooks) -> np.ndarray:
    """Entries moved to the mean of the parts nearest to them; entries without parts stay."""
    n_parts, n_entries, width = books.entries.shape

    def add_up(batches):
        counts = np.zeros((n_parts, n_entries), "i8")
        sums = np.zeros((n_parts, n_entries, width), "i8")
        for batch in batches:
            for _, parts, index, _ in _assigned(batch, books):
                for p in range(n_parts):
                    chosen = (index[:, p] == np.arange(n_entries)[:, None]).astype("f8")
                    counts[p] += chosen.sum(axis=1).astype("i8")
                    # Sums over so few rows are exact in double precision.
                    sums[p] += (chosen @ parts[:, p]).astype("i8")
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used.astype("i4")), pa.array(counts.ravel()[used]),
             pa.array(list(sums.reshape(-1, width)[used]), pa.list_(pa.int64()))], ["entry", "n", "sums"])

    # A task returns one row for each entry; the totals are as many numbers as the codebooks hold.
    totals = (prepared.mapInArrow(add_up, "entry int, n long, sums array<long>")
              .select("entry", "n", F.posexplode("sums").alias("position", "value"))
              .groupBy("entry", "position").agg(F.sum("n").alias("n"), F.sum("value").alias("total")).collect())
    entries = books.entries.copy().reshape(-1, width)
    for row in totals:
        entries[row["entry"], row["position"]] = row["total"] // row["n"]
    return entries.reshape(books.entries.shape)


def vector_codes(embeddings: DataFrame, n_parts: int = 8, n_entries: int = 16, rounds: int = 6,
                 keep: Sequence[str] = ()) -> tuple[DataFrame, Codebooks]:
    """vec_id, the columns named in `keep`, code and error of each vector, and the codebooks.

    code lists the number of the nearest entry for each part, error is the sum of the
    squared distances to them.  Components become floor(4096 * x), held within 2**26.  The codebooks
    start from the vectors with the smallest vec_ids.  Null vectors and those
    with null or non-finite components are left out; shorter ones count as if zeros followed, up
    to a length that parts evenly.  Repeated rows count as vectors of their own.
    """
    share_package()
    usable = embeddings.where(is_finite("embedding")).select("vec_id", *keep, "embedding")
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 1
    width = -(-longest // n_parts)
    size = width * n_parts
    vectors = usable.withColumn("embedding", padded("embedding", size))
    start = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").limit(n_entries).collect()
    first = whole_numbers(np.array([row["embedding"] for row in start], "f4").reshape(-1, size))
    entries = first.reshape(-1, n_parts, width).transpose(1, 0, 2).astype("i8")
    books = Codebooks(entries, entries[:, :PIVOTS])

    def prepare(batches):
        for batch in batches:
            values = whole_numbers(matrix(batch["embedding"], size))
            near = pivot_distances(values.reshape(-1, n_parts, width).astype("i8"), books.pivots)
            columns = [batch[c] for c in ("vec_id", *keep)]
            columns += [pa.array(list(values), pa.list_(pa.int32())),
                        pa.array(list(near.reshape(len(values), n_parts * near.shape[2])), pa.list_(pa.float32()))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", *keep, "parts", "to_pivots"])

    carried = [vectors.schema[c] for c in ("vec_id", *keep)]
    schema = T.StructType([*carried, T.StructField("parts", T.ArrayType(T.IntegerType())),
                           T.StructField("to_pivots", T.ArrayType(T.FloatType()))])
    prepared = stored(vectors.mapInArrow(prepare, schema), "vector-parts")
    for _ in range(rounds if start else 0):
        books = Codebooks(_next_entries(prepared, books), books.pivots)

    def encode(batches):
        for batch in batches:
            found = [(index, distance.sum(axis=1)) for _, _, index, distance in _assigned(batch, books)]
            if found:
                codes, errors = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [*(batch[c] for c in ("vec_id", *keep)), pa.array(list(codes.astype("i4")), pa.list_(pa.int32())),
                     pa.array(errors)], ["vec_id", *keep, "code", "error"])

    schema = T.StructType([*carried, T.StructField("code", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return prepared.mapInArrow(encode, schema), books
