"""Texts rearranged so that a model learns to fill in a missing middle.

Two cuts, drawn from a hash of the document's id, part a text into prefix, middle and
suffix; the middle moves to the end, behind marks that tell the parts apart.  Cuts
are counted in code points but made in UTF-8 bytes.  To find the byte at which a code
point ends, the bytes of a whole batch are read as 64-bit words: a few shifts mark all
bytes that end a code point, eight at a time, a bit count gives their number in
each word, a search in the running count finds the word, and a multiplication the
place within it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.llm.workers import share_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes handled at once, beyond which only a single longer text goes.
CHUNK = 1 << 22
EACH_BYTE = np.uint64(0x0101010101010101)
HIGH_BITS = np.uint64(0x8080808080808080)


class UnitEnds:
    """Where the code points of some UTF-8 bytes end."""

    def __init__(self, octets: np.ndarray):
        padded = np.zeros((len(octets) // 8 + 2) * 8, "u1")
        padded[:len(octets)] = octets
        words = padded.view("<u8")
        # Bytes 10xxxxxx continue a code point, so the byte before any other byte ends one.
        continues = (words >> np.uint64(7)) & ~(words >> np.uint64(6)) & EACH_BYTE
        follower = (continues[:-1] >> np.uint64(8)) | (continues[1:] << np.uint64(56))
        self.marks = follower ^ EACH_BYTE
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.marks), dtype="i8")])

    def count(self, stop: np.ndarray) -> np.ndarray:
        """Number of code points that end before byte `stop`."""
        word, inside = np.divmod(stop, 8)
        below = (np.uint64(1) << (8 * inside).astype("u8")) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.marks[word] & below)

    def stop(self, count: np.ndarray) -> np.ndarray:
        """The byte behind the first `count` code points."""
        word = np.maximum(np.searchsorted(self.before, count) - 1, 0)
        wanted = (count - self.before[word]).astype("u8")
        # Byte i of the product counts the ends up to byte i of the word; its high bit then tells whether they suffice.
        upto = self.marks[word] * EACH_BYTE
        enough = ((upto | HIGH_BITS) - wanted * EACH_BYTE) & HIGH_BITS
        return np.where(count > 0, 8 * word + 9 - np.bitwise_count(enough), 0)


def cut_places(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """For each text its length n in code points and two cuts, `one` and `other` modulo n + 1 in ascending order.

    Cuts are given in code points (first, second) and in bytes (first_byte, second_byte).
    """
    texts = texts.cast(pa.large_binary())
    bounds = np.frombuffer(texts.buffers()[1], "i8")[texts.offset:texts.offset + len(texts) + 1]
    octets = np.frombuffer(texts.buffers()[2] or b"", "u1")
    draws = np.sort([one.to_numpy(zero_copy_only=False), other.to_numpy(zero_copy_only=False)], axis=0)
    columns, begin = [], 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + CHUNK, "right")) - 1)
        ends = UnitEnds(octets[bounds[begin]:bounds[end]])
        at = bounds[begin:end + 1] - bounds[begin]
        upto = ends.count(at)
        n = np.diff(upto)
        cuts = np.sort(draws[:, begin:end] % (n + 1), axis=0)
        columns.append([n, *cuts, *(ends.stop(upto[:-1] + cut) - at[:-1] for cut in cuts)])
        begin = end
    names = ["n", "first", "second", "first_byte", "second_byte"]
    arrays = np.concatenate(columns, axis=1) if columns else np.zeros((5, 0), "i8")
    return pa.StructArray.from_arrays([pa.array(column.astype("i8")) for column in arrays], names)


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """doc_id, n, form, prefix_chars, middle_chars and output for each row of `docs` (doc_id, text).

    n is the length in code points.  The form is psm (prefix, suffix, middle), spm
    (suffix, prefix, middle) for `suffix_first_percent` of the cut texts, or plain, the
    text unchanged: for `plain_percent` of all texts, for empty and null ones, and for
    those that hold a mark themselves.  Plain rows have no prefix_chars and
    middle_chars.  All choices follow from `seed` and doc_id, so a repeated row
    gets the same result; a null doc_id counts as an empty one.  Other columns are ignored.
    """
    share_package()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = {f"draw_{i}": F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)}
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(draws)
    cuts = F.arrow_udf(cut_places, "n long, first long, second long, first_byte long, second_byte long")
    cut = drawn.withColumn("cuts", cuts("text", "draw_0", "draw_1")).select("*", "cuts.*")

    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (F.col("draw_2") % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(F.col("draw_3") % 100 < suffix_first_percent, "spm").otherwise("psm")
    octets = F.col("text").cast("binary")
    prefix = F.substring(octets, F.lit(1), F.col("first_byte").cast("int")).cast("string")
    middle = F.substring(octets, (F.col("first_byte") + 1).cast("int"),
                         (F.col("second_byte") - F.col("first_byte")).cast("int")).cast("string")
    suffix = F.substring(octets, (F.col("second_byte") + 1).cast("int"), F.octet_length("text")).cast("string")
    prefix, middle, suffix = (F.concat(F.lit(mark), part) for mark, part in ((PREFIX, prefix), (MIDDLE, middle), (SUFFIX, suffix)))
    output = (F.when(F.col("form") == "plain", F.col("text"))
              .when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).otherwise(F.concat(suffix, prefix, middle)))
    is_cut = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", "n", "form", F.when(is_cut, F.col("first")).alias("prefix_chars"),
        F.when(is_cut, F.col("second") - F.col("first")).alias("middle_chars"), output.alias("output"))


def restored_text(output: str, form: str) -> Column:
    """The text that an output column of `fill_in_middle` was made from."""
    part = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    one, two, three = (F.get(part, F.lit(i)) for i in (1, 2, 3))
    return (F.when(F.col(form) == "psm", F.concat(one, three, two))
            .when(F.col(form) == "spm", F.concat(two, three, one)).otherwise(F.col(output)))
