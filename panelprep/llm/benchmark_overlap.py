"""Passages of benchmark items in training texts, found even where up to a quarter of the words were replaced.

Every run of seven words is hashed twice, each time through a fixed mask that leaves
two positions out.  A replaced word at a position that a mask ignores does not
change that hash, so a copied passage keeps a hash in common with its source.  Texts and
items are joined on these hashes.  Each hit lays an item beside a text; then
all words that stand side by side are compared.

The job consists of DataFrame functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 1: the word at this position counts; 0: it may be any word.
MASKS = ("1100111", "1011101")
SPAN = len(MASKS[0])
#: Fewest words of an overlap.
LEAST_WORDS = 12
#: Hashed runs of benchmark words up to which every task gets a copy of them (about 130 bytes each).
BROADCAST_ROWS = 500_000


def _words(text: str) -> Column:
    """Hashes of a text's words: runs of letters and digits in lower case."""
    found = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.transform(found, lambda word: F.xxhash64(word))


def _seeds(rows: DataFrame, key: str, text: str, prefix: str) -> DataFrame:
    """A row for each run of SPAN words and each mask: key, its position and its masked hash."""
    hashed = rows.select(key, _words(text).alias("words"))
    runs = F.size("words") - (SPAN - 1)
    columns = [f"{prefix}{i}" for i in range(SPAN)]
    zipped = F.arrays_zip(F.sequence(F.lit(0), runs - 1).alias("at"),
                          *(F.slice("words", F.lit(i + 1), runs).alias(c) for i, c in enumerate(columns)))
    placed = hashed.select(key, F.inline(F.when(runs > 0, zipped))).toDF(key, f"{prefix}at", *columns)
    masked = [F.xxhash64(F.lit(m), *(c for c, used in zip(columns, mask, strict=True) if used == "1"))
              for m, mask in enumerate(MASKS)]
    return placed.select(key, f"{prefix}at", F.explode(F.array(*masked)).alias("seed"))


def benchmark_overlaps(docs: DataFrame, items: DataFrame, min_share: float = 0.75) -> DataFrame:
    """Overlaps of texts (`docs`: doc_id, text) with benchmark items (`items`: item_id, text).

    One row per document, item and alignment: doc_id, item_id, first_word (in
    the document, from 0), n_words (length of the overlap, twelve at least) and
    n_equal (words that agree, `min_share` of them at least).  An overlap is all of the item that
    the document has room for or, if too little of that agrees, the part between the
    first and the last hash in common.  Null or empty texts, and texts or items of
    fewer than twelve words, overlap with nothing.  Repeated rows give one overlap;
    rows without doc_id or item_id are left out; other columns are ignored.
    """
    wanted = _seeds(items, "item_id", "text", "b")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    shift = (F.col("wat") - F.col("bat")).alias("shift")
    hits = (_seeds(docs, "doc_id", "text", "w").join(wanted, "seed").groupBy("doc_id", "item_id", shift)
            .agg(F.min("wat").alias("low"), (F.max("wat") + SPAN).alias("high")))
    # Only documents with a hit are read again.
    beside = (docs.select("doc_id", "text").join(hits, "doc_id").withColumn("words", _words("text")).drop("text")
              .join(items.select("item_id", _words("text").alias("item_words")), "item_id"))
    first = F.greatest("shift", F.lit(0))
    n = F.least(F.size("words") - first, F.size("item_words") - first + F.col("shift"))
    pairs = F.zip_with(F.slice("words", first + 1, n), F.slice("item_words", first - F.col("shift") + 1, n), lambda a, b: a == b)
    compared = beside.select("doc_id", "item_id", "low", "high", first.alias("first"), pairs.alias("equal"))

    def overlap(begin: Column, words: Column) -> Column:
        equal = F.size(F.filter(F.slice("equal", begin - F.col("first") + 1, words), lambda same: same))
        enough = (words >= LEAST_WORDS) & (equal >= words * min_share)
        return F.when(enough, F.struct(begin.alias("first_word"), words.alias("n_words"), equal.alias("n_equal")))

    whole, part = overlap(F.col("first"), F.size("equal")), overlap(F.col("low"), F.col("high") - F.col("low"))
    return (compared.select("doc_id", "item_id", F.coalesce(whole, part).alias("overlap")).where("overlap is not null")
            .select("doc_id", "item_id", "overlap.*").distinct())


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a passage of a benchmark item; rows and columns stay as they are."""
    leaking = benchmark_overlaps(docs, items).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)
