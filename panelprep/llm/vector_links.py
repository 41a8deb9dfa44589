"""Groups of near-duplicate embeddings by iterative quantisation.

A rotation is learnt that brings the vectors, less their mean, close to the corners
of a cube.  Cutting each rotated coordinate at its median makes a balanced binary
code.  Each code is cut into short substrings, one for each table; near vectors agree
on at least one substring and meet in the same bucket.  There the original vectors
are compared.

The number of tables follows from the threshold and the width of the substrings, and
the width from the number of vectors, so buckets grow far more slowly than the data.  Buckets
that are large all the same are cut into blocks, each pair of blocks being a task
of its own.  A task returns one row for each vector, not one for each pair.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.storage import stored
from panelprep.llm.workers import share_package
from panelprep.operators.graph import connected_components

#: Vectors from which rotations are learnt, at most; all vectors are indexed.
SAMPLE = 20_000
#: Share of the pairs right at the threshold that the tables are laid out to miss; closer pairs are missed more rarely.
MISSED = 0.05
#: Comparisons that cost as much as placing a vector in a table.
PLACING = 32
#: Vectors of a bucket that one task compares with each other or with as many others of it.
BLOCK = 1000
#: Vectors in the smaller buckets that are handed to Python together, on average.
BATCH = 4000


def learn_rotation(vectors: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """A rotation that brings unit vectors close to their signs (Gong and Lazebnik, "Iterative Quantization")."""
    size = vectors.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(vectors.T @ np.sign(vectors @ rotation))
        rotation = left @ right
    return rotation


def table_layout(n_vectors: int, size: int, threshold: float, mean_cosine: float = 0.0) -> tuple[int, int]:
    """Bits of a substring and number of tables for so many vectors of `size` dimensions, linked from a cosine of `threshold` on.

    Codes describe how vectors differ from their mean.  The more they have in common, the
    wider the angle between the differences of two vectors at the threshold.
    """
    near = max((threshold - mean_cosine) / (1 - mean_cosine), 0.0) if mean_cosine < 1 else threshold
    same_bit = 1 - math.acos(min(near, 0.99)) / math.pi

    def tables(width: int) -> int:
        return math.ceil(math.log(MISSED) / math.log(1 - same_bit ** width))

    # Wider substrings mean fewer comparisons in more tables.
    width = min(range(1, min(size, 24) + 1), key=lambda w: tables(w) * (PLACING + n_vectors / 2 ** w))
    return width, tables(width)


def _matrix(column: pa.Array | pa.ChunkedArray, dtype: str) -> np.ndarray:
    """An Arrow column of lists of equal length as a matrix."""
    return np.asarray(pc.list_flatten(column), dtype).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index reachable from each of `n` rows by links between a and b, each link given both ways."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, a, label[b])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def link_buckets(rows: pa.Table, threshold: float) -> pa.Table:
    """Links within each bucket, or between two blocks of it: for each vector its number of partners and one edge.

    A pair that shares several buckets counts in the first table where it does.
    """
    tables, buckets = rows["table"].to_numpy(), rows["code"].to_numpy()
    order = np.lexsort((buckets, tables))
    tables, buckets = tables[order], buckets[order]
    ids, copies, block = (rows[c].to_numpy()[order] for c in ("class_id", "copies", "block"))
    vectors, codes = _unit(_matrix(rows["vector"], "f8"))[order], _matrix(rows["codes"], "i4")[order]
    between = rows["first_block"][0].as_py() != rows["last_block"][0].as_py()
    ends = np.flatnonzero((np.diff(tables) != 0) | (np.diff(buckets) != 0)) + 1
    pairs = []
    for start, end in pairwise([0, *ends.tolist(), len(ids)]):
        near = vectors[start:end]
        pair = np.stack(np.nonzero(np.triu(near @ near.T >= threshold, 1))) + start
        if between:
            pair = pair[:, block[pair[0]] != block[pair[1]]]
        for earlier in range(tables[start]):
            if not pair.size:
                break
            pair = pair[:, codes[pair[0], earlier] != codes[pair[1], earlier]]
        if pair.size:
            pairs += [pair, pair[::-1]]
    a, b = np.concatenate([np.zeros((2, 0), "i8"), *pairs], axis=1)
    partners = np.zeros(len(ids), "i8")
    np.add.at(partners, a, copies[b])
    found = partners > 0
    return pa.table({"class_id": ids[found], "partners": partners[found], "hub": ids[_components(len(ids), a, b)][found]})


def vector_links(embeddings: DataFrame, threshold: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of `embeddings` (vec_id, embedding).

    Vectors are linked when their cosine, in double precision, is at least
    `threshold`.  n_links counts the other vectors linked to this one directly,
    component_id is the smallest vec_id reachable by links, and kept marks the
    vector that represents its component.  Null, empty and zero vectors and those
    with null or non-finite components are linked with nothing.  Shorter vectors
    count as if zeros followed.  Repeated rows count as vectors of their own;
    other columns are ignored.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    vectors = embeddings.select("vec_id", "embedding", usable.alias("usable"))
    # -0.0 and 0.0 are the same number with different bytes.
    plain = F.transform("embedding", lambda x: x + F.lit(0.0).cast("float"))
    usable_vectors = (vectors.where("usable").withColumn("embedding", plain)
                      .withColumns({"key_a": F.xxhash64("embedding"), "key_b": F.xxhash64(F.reverse("embedding"))}))
    classes = stored(usable_vectors.groupBy("key_a", "key_b").agg(
        F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies"),
        F.first("embedding").alias("embedding")), "distinct-vectors")
    n, size = classes.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(1))).first()
    pad = F.concat("embedding", F.array_repeat(F.lit(0.0).cast("float"), F.lit(size) - F.size("embedding")))
    classes = classes.select("class_id", "copies", "key_a", "key_b", pad.alias("vector"))

    sample = classes.orderBy(F.xxhash64("class_id")).limit(SAMPLE).select("vector").toPandas()["vector"]
    known = _unit(np.array(sample.tolist(), "f8").reshape(-1, size))
    mean = known.mean(axis=0) if n else np.zeros(size)
    width, tables = table_layout(n, size, threshold, float(mean @ mean))
    per_code = size // width
    rotations = []
    for seed in range(-(-tables // per_code) if n else 0):
        apart = known - mean
        rotation = learn_rotation(apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-12), seed)
        # Cut at its median, each bit is set in half of the vectors.
        rotations.append((rotation, np.median(known @ rotation, axis=0)))
    share_package()

    def substrings(column: pa.Array) -> pa.Array:
        rows = _unit(_matrix(column, "f8"))
        bits = [(rows @ r > middle)[:, :width * per_code].reshape(-1, per_code, width) for r, middle in rotations]
        codes = np.concatenate(bits, axis=1)[:, :tables] @ (1 << np.arange(width))
        return pa.array(list(codes.astype("i4")), pa.list_(pa.int32()))

    coded = stored(classes.withColumn("codes", F.arrow_udf(substrings, T.ArrayType(T.IntegerType()))("vector")), "codes")
    places = coded.select("*", F.posexplode("codes").alias("table", "code"))
    sizes = places.groupBy("table", "code").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    # Small buckets share a batch; each pair of blocks of a larger one is a batch of its own.
    batch = F.when(blocks == 1, F.pmod(F.xxhash64("table", "code"), F.lit(n * tables // BATCH + 1)))
    tiles = (places.join(sizes, ["table", "code"])
             .withColumn("block", F.pmod(F.xxhash64("class_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first_block", F.least("block", "other")).withColumn("last_block", F.greatest("block", "other"))
             .withColumns({"batch": batch, "of_table": F.when(blocks > 1, F.col("table")), "of_code": F.when(blocks > 1, F.col("code"))}))
    found = stored(tiles.groupBy("batch", "of_table", "of_code", "first_block", "last_block")
                   .applyInArrow(lambda rows: link_buckets(rows, threshold), "class_id long, partners long, hub long"), "links")

    partners = found.groupBy("class_id").agg(F.sum("partners").alias("partners"))
    components = connected_components(found.select(F.col("class_id").alias("src"), F.col("hub").alias("dst")))
    of_class = (coded.select("class_id", "copies", "key_a", "key_b").join(partners, "class_id", "left")
                .join(components.toDF("class_id", "component_id"), "class_id", "left")
                .select("key_a", "key_b", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
                        F.coalesce("component_id", "class_id").alias("component_id")))
    linked = usable_vectors.select("vec_id", "key_a", "key_b").join(of_class, ["key_a", "key_b"])
    alone = vectors.where("not usable").select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (linked.select("vec_id", "n_links", "component_id").unionByName(alone)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
