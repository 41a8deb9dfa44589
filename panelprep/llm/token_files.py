"""Token ids in compact binary files.

Ids are replaced by their rank in frequency order over the whole corpus, so
common tokens have small numbers, and each rank takes as many whole bytes as it
needs.  The byte counts stand apart from the bytes: a control byte holds those
of four ranks, two bits each.  A reader looks the control bytes up in a table
of 256 rows and gathers all values of a document at once.

Files are Parquet with one row per document in ascending doc_id order: its
control bytes, its data bytes, its number of ids and the number of ids before it
in the same part.  Beside them lies the table of ranks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.storage import stored
from panelprep.llm.tokens import column_of_ids
from panelprep.llm.workers import share_package

#: Byte counts (1 to 4) of the four ranks that each control byte describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype("u1") + 1


def as_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """One byte string for the values ends[i] to ends[i + 1] of each row i."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((ends * values.itemsize).astype("i4")), pa.py_buffer(values)])


def values_of(rows: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of byte strings without nulls, one after another, and the ends of each row's."""
    ends = np.frombuffer(rows.buffers()[1], "i4")[rows.offset:rows.offset + len(rows) + 1].astype("i8")
    octets = np.frombuffer(rows.buffers()[2] or b"", "u1")[ends[0]:ends[-1]]
    return octets.view(kind), (ends - ends[0]) // np.dtype(kind).itemsize


def _places(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the ranks of each document stand when every document begins at a new control byte; ends of the control bytes."""
    sizes = np.diff(ends)
    control_ends = np.concatenate([np.zeros(1, "i8"), np.cumsum(-(-sizes // 4))])
    return np.arange(ends[-1]) + np.repeat(4 * control_ends[:-1] - ends[:-1], sizes), control_ends


def pack_all(ranks: np.ndarray, ends: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Control bytes and data bytes of each document; document d has ranks ends[d] to ends[d + 1]."""
    ranks = ranks.astype("<u4")
    extra = (ranks >= 1 << 8).astype("u1") + (ranks >= 1 << 16) + (ranks >= 1 << 24)
    places, control_ends = _places(ends)
    fours = np.zeros(4 * control_ends[-1], "u1")
    fours[places] = extra
    control = fours.reshape(-1, 4) @ np.array([1, 4, 16, 64], "u1")
    data = ranks.view("u1").reshape(-1, 4)[np.arange(4, dtype="u1") <= extra[:, None]]
    data_ends = np.concatenate([np.zeros(1, "i8"), np.cumsum(extra + np.int64(1))])[ends]
    return as_binary(control, control_ends), as_binary(data, data_ends)


def unpack_all(control: pa.Array, data: pa.Array, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of all documents, `sizes` of each, and their ends."""
    ends = np.concatenate([np.zeros(1, "i8"), np.cumsum(sizes)])
    lengths = LENGTHS[values_of(control, "u1")[0]].reshape(-1)[_places(ends)[0]]
    starts = np.cumsum(lengths, dtype="i8") - lengths
    octets = np.concatenate([values_of(data, "u1")[0], np.zeros(3, "u1")])
    ranks = octets[starts].astype("u4")
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        ranks[longer] |= octets[starts[longer] + k].astype("u4") << np.uint32(8 * k)
    return ranks, ends


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of one document's ranks."""
    control, data = pack_all(ranks, np.array([0, len(ranks)]))
    return control[0].as_py(), data[0].as_py()


def unpack_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The `n` ranks of one document."""
    return unpack_all(pa.array([control]), pa.array([data]), np.array([n]))[0]


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id and its ids with the end id, as 32-bit numbers in a byte string."""
    def add_ends(ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        ends = ends + np.arange(len(ends))
        with_end, is_end = np.full(ends[-1], end_id, "<u4"), np.zeros(ends[-1], bool)
        is_end[ends[1:] - 1] = True
        with_end[~is_end] = ids
        return as_binary(with_end, ends)

    return docs.select("doc_id", column_of_ids("text", tokenizer, add_ends, T.BinaryType()).alias("ids"))


def _ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """All ids that occur, most frequent first.  At most as many as the vocabulary has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, "i8")
        for batch in batches:
            counts = np.bincount(values_of(batch["ids"], "<u4")[0], minlength=len(total))
            counts[:len(total)] += total
            total = counts
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    rows = (encoded.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    return rows.sort_values(["n", "id"], ascending=[False, True])["id"].to_numpy("u4")


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 1) -> None:
    """Encode every text of `docs` (doc_id, text) and write the ids, each document's followed by `end_id`.

    A null text is an empty one and still gets its end id.  Repeated rows are
    written as often as they occur; other columns are ignored.
    """
    encoded = stored(_encoded(docs, tokenizer, end_id), "token-ids")
    by_rank = _ids_by_frequency(encoded)
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, "u4")
    rank_of[by_rank] = np.arange(len(by_rank))

    def to_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, ends = values_of(batch["ids"], "<u4")
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends)), *pack_all(rank_of[ids], ends)],
                                             ["doc_id", "n_tokens", "control", "data"])

    def add_starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in batches:
            sizes = batch["n_tokens"].to_numpy()
            yield batch.append_column("start_in_part", pa.array(before + np.cumsum(sizes) - sizes))
            before += int(sizes.sum())

    columns = "doc_id long, n_tokens long, control binary, data binary"
    # Written before they are sorted: Python ranks once, and the packed bytes, not the ids, are shuffled.
    packed = stored(encoded.mapInArrow(to_ranks, columns), "token-ranks")
    (packed.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(add_starts, columns + ", start_in_part long")
     .withColumn("part", F.spark_partition_id())
     .write.parquet(f"{path}/documents"))
    spark = docs.sparkSession
    (spark.createDataFrame([(by_rank.astype("<u4").tobytes(),)], "ids_by_rank binary")
     .coalesce(1).write.parquet(f"{path}/ranks"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, in bytes of four per id."""
    share_package()
    files = spark.read.parquet(f"{path}/documents")
    by_rank = np.frombuffer(spark.read.parquet(f"{path}/ranks").first()["ids_by_rank"], "<u4")

    def to_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, ends = unpack_all(batch["control"], batch["data"], batch["n_tokens"].to_numpy())
            ids = as_binary(by_rank[ranks], ends)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "part", "start_in_part", "n_tokens")), ids],
                ["doc_id", "part", "start_in_part", "n_tokens", "ids"])

    # One row for each part that was written.
    sizes = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("part_start"))
    ids = files.mapInArrow(to_ids, "doc_id long, part int, start_in_part long, n_tokens long, ids binary")
    return (ids.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "ids"))
