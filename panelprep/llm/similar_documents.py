"""Documents whose sets of word shingles overlap: an exact Jaccard join without comparing all pairs.

Sets that reach the threshold differ in few shingles and in little of their
size.  Sizes fall into bands, so that similar sets lie in one band or in two
neighbouring ones.  Within a band the hashed shingles are dealt into parts, and
each part's combined hash is a key; sets with few differences agree on some
whole parts.  The documents that share a key form a tile.

In a tile, a 512-bit signature holds the parity of the shingles hashed to each
bit.  The number of bits in which two signatures differ bounds the number of
differing shingles from below, hence the overlap from above, and only pairs that
can still reach the threshold have their sorted shingle arrays intersected.

Large groups of copies cost no more than their size: equal sets are one class;
the other members of a tile are first compared with its smallest document, and
only tiles that then still hold separate components are searched pair by pair,
in blocks of bounded size.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.storage import stored
from panelprep.llm.word_hashes import mix, shingles, words
from panelprep.llm.workers import release_memory, share_package
from panelprep.operators.graph import connected_components

#: Keys of a set in each of its two bands.  Two sets just at the threshold agree on a part with a probability
#: of 0.36 or more, so all keys miss such a pair once in a million times, and a closer pair more rarely still.
KEYS = 32
#: 64-bit words of a signature, and members of a tile that one task compares with as many others.
SIGNATURE, BLOCK = 8, 2000


def _band_keys(hashes: np.ndarray, band: int, threshold: float) -> np.ndarray:
    """Combined hashes of up to KEYS parts of a shingle set in a size band."""
    largest = threshold ** -(band + 1)
    parts = int(2 * largest * (1 - threshold) / (1 + threshold)) + 1
    rounds = max(1, KEYS // parts)
    seeds = mix(np.arange(1, rounds + 1, dtype="u8") + np.uint64(band << 20))
    dealt = mix(hashes ^ seeds[:, None])
    part = (dealt >> np.uint64(33)) % np.uint64(parts) + np.arange(rounds, dtype="u8")[:, None] * np.uint64(parts)
    used = part < KEYS
    keys = np.zeros(KEYS, "u8")
    np.add.at(keys, part[used].astype("i8"), dealt[used])
    numbers = np.flatnonzero(keys)
    return mix(keys[numbers] + numbers.astype("u8") * np.uint64(0x9E3779B97F4A7C15))


def _describe(hashes: np.ndarray, threshold: float) -> tuple:
    """Size, two sums that identify the set, signature and keys of a sorted shingle set."""
    n = len(hashes)
    if not n:
        return 0, 0, 0, None, None
    odd = np.bincount((hashes & np.uint64(64 * SIGNATURE - 1)).astype("i8"), minlength=64 * SIGNATURE) & 1
    band = int(np.log(n) / -np.log(threshold) + 1e-9)
    keys = np.concatenate([_band_keys(hashes, b, threshold) for b in (band, band + 1)])
    sums = np.array([hashes.sum(dtype="u8"), mix(hashes ^ np.uint64(BASE_B)).sum(dtype="u8")]).view("i8")
    return n, *sums.tolist(), np.packbits(odd.astype("u1")).view("i8"), np.unique(keys).view("i8")


#: Makes the second identifying sum independent of the first.
BASE_B = 0xD6E8FEB86659FD93


def _sets(texts: pa.Array, k: int):
    """Sorted distinct shingle hashes of each text."""
    for found in words(texts):
        hashes, where = shingles(found, k)
        ends = np.searchsorted(where, found.ends)
        for start, end in zip(ends[:-1], ends[1:], strict=True):
            yield np.unique(hashes[start:end])


def shingle_sets(docs: DataFrame, k: int, threshold: float) -> DataFrame:
    """doc_id and what the join needs to know of its shingle set."""
    share_package()

    def describe(batches):
        for batch in batches:
            n, a, b, signature, keys = zip(*(_describe(s, threshold) for s in _sets(batch["text"], k)), strict=True)
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(signature, longs), pa.array(keys, longs)],
                ["doc_id", "n_shingles", "sum_a", "sum_b", "signature", "keys"])
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: describe(b for b in batches if b.num_rows),
        "doc_id long, n_shingles long, sum_a long, sum_b long, signature array<long>, keys array<long>")


def _can_link(threshold: float) -> Column:
    """Whether sizes and signatures of left_ and right_ columns leave room for the threshold."""
    differ = reduce(add, [F.bit_count(F.col("left_signature")[i].bitwiseXOR(F.col("right_signature")[i]))
                          for i in range(SIGNATURE)])
    total = F.col("left_n") + F.col("right_n")
    most = F.least("left_n", "right_n", (total - differ) / 2)
    return most >= (total - most) * threshold - 1e-6


def _links(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs (src, dst) whose shingle arrays reach the threshold."""
    percent = round(threshold * 100)
    left = sets.select(F.col("doc_id").alias("src"), F.col("hashes").alias("left"))
    right = sets.select(F.col("doc_id").alias("dst"), F.col("hashes").alias("right"))
    # Long arrays are compared row by row; batches of them for a Python worker would take memory on both sides.
    both = F.size(F.array_intersect("left", "right")).cast("long")
    return (pairs.join(left, "src").join(right, "dst")
            .where((100 + percent) * both >= percent * (F.size("left").cast("long") + F.size("right"))).select("src", "dst"))


def _side(tiles: DataFrame, side: str) -> DataFrame:
    return tiles.select("key", "first_block", "last_block", *(
        F.col(c).alias(f"{side}_{name}") for c, name in
        (("doc_id", "id"), ("n_shingles", "n"), ("signature", "signature"), ("component", "component"), ("block", "block"))))


def similar_documents(docs: DataFrame, k: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id reachable by links, for each row of `docs`.

    Two documents are linked when the Jaccard similarity of their sets of
    `k`-word shingles is at least `threshold`, a whole number of percent.  A
    document with fewer than k words has one shingle; one without words, or with
    a null text, has none and is linked with nothing.  Repeated rows are all
    returned; a row without doc_id takes part with a null component.  Other
    columns are ignored.
    """
    described = stored(shingle_sets(docs, k, threshold), "shingle-sets")
    classes = (described.where("n_shingles > 0").groupBy("sum_a", "sum_b")
               .agg(F.min("doc_id").alias("class_id")))
    firsts = (described.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
              .dropDuplicates(["doc_id"]))
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first")).where("n > 1")
    members = stored(keyed.join(shared, "key"), "tiles")

    in_tiles = members.select("doc_id").distinct()
    share_package()

    def hashes(texts: pa.Array) -> pa.Array:
        found = pa.array([s.view("i8") for s in _sets(texts, k)], pa.list_(pa.int64()))
        release_memory()
        return found

    sets = stored(docs.select("doc_id", "text").join(in_tiles, "doc_id", "left_semi")
                  .select("doc_id", F.arrow_udf(hashes, T.ArrayType(T.LongType()))("text").alias("hashes"))
                  .dropDuplicates(["doc_id"]), "shingle-arrays")

    facts = firsts.select("doc_id", "n_shingles", "signature")
    left = facts.toDF("src", "left_n", "left_signature")
    right = facts.toDF("dst", "right_n", "right_signature")
    with_first = (members.where("doc_id != first").select(F.col("doc_id").alias("src"), F.col("first").alias("dst"))
                  .distinct().join(left, "src").join(right, "dst").where(_can_link(threshold)).select("src", "dst"))
    links = stored(_links(with_first, sets, threshold), "links")
    found = connected_components(links)

    # Tiles that still hold several components, their members dealt into blocks; each pair of blocks meets once.
    labelled = (members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low != high").select("key"))
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    tiles = (labelled.join(mixed, "key").join(facts, "doc_id")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("first_block", F.least("block", "other")).withColumn("last_block", F.greatest("block", "other")))
    near = (_side(tiles, "left").join(_side(tiles, "right"), ["key", "first_block", "last_block"])
            .where((F.col("left_id") < F.col("right_id")) & (F.col("left_component") != F.col("right_component"))
                   & ((F.col("first_block") == F.col("last_block")) | (F.col("left_block") != F.col("right_block")))
                   & _can_link(threshold))
            .select(F.col("left_id").alias("src"), F.col("right_id").alias("dst")).distinct())
    all_links = links.unionByName(stored(_links(near, sets, threshold), "links"))
    components = connected_components(all_links).toDF("class_id", "component_id")

    of_class = (classes.join(components, "class_id", "left")
                .select("sum_a", "sum_b", F.coalesce("component_id", "class_id").alias("component_id")))
    small = described.select("doc_id", "n_shingles", "sum_a", "sum_b")
    linked = small.where("n_shingles > 0").join(of_class, ["sum_a", "sum_b"])
    alone = small.where("n_shingles = 0").withColumn("component_id", F.col("doc_id"))
    return linked.unionByName(alone).select("doc_id", "n_shingles", "component_id")
