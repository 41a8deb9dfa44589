"""Passages that stand in more than one document, found through seeds that both texts must have.

A passage may differ from the earlier one in so few words that a long enough run of
equal words is left between them.  Every such run has a seed: of the dozen-word
shingles in any stretch of that length, the one with the smallest hash.  So two
texts that share a passage share a seed in it, for certain, and a text has
only about one seed for every seven words.

Windows, the words around a seed, meet at equal seeds.  Those with equal words all around
lead to the first of them at once.  Each of the others keeps those earlier ones whose common
words reach furthest to either side: whatever other documents share with it here lies
within.  An earlier window that reaches further has the next few words as well, at the
same distance from the seed or one word off, so only windows found by these words are compared, until
none is left.  A seed that very many texts have is dealt to many tasks, in which all
its windows meet.  In the end the words themselves are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.llm.storage import stored_step
from panelprep.llm.word_hashes import BASE, Words, mix, shingles, stretches, words
from panelprep.llm.workers import release_memory, share_package

SHINGLE = 5
#: Windows that a task takes.
GROUP = 20_000
#: Words after a change among which two texts may agree again.
DRIFT = 16


def compact_windows(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Centre, first and last place of all compact windows of at least `width` places.

    A zero ends a text: no window holds or crosses it.  Of equal values the
    first counts as the smaller one.
    """
    n = len(values)
    # lows[j][i]: smallest value among the 2**j places from i on.
    lows = [values]
    while 2 ** len(lows) <= n and lows[-1].any():
        half = 2 ** (len(lows) - 1)
        lows.append(np.minimum(lows[-1][:-half], lows[-1][half:]))
    # A centre is the smallest of some stretch of exactly `width` places.
    step = width.bit_length() - 1
    if n < width or len(lows) <= step:
        return (np.zeros(0, "i8"),) * 3
    low = np.minimum(lows[step][:n - width + 1], lows[step][width - 2 ** step:][:n - width + 1])
    fresh = (low[1:] != low[:-1]) | (values[:len(low) - 1] == low[:-1])
    begins = np.flatnonzero((low > 0) & np.concatenate([[True], fresh]))
    # Both limits: step over ever smaller blocks that hold no smaller value.
    centre = begins.copy()
    for j in reversed(range(len(lows))):
        inside = np.flatnonzero(centre + 2 ** j <= n)
        skip = inside[lows[j][centre[inside]] > low[begins[inside]]]
        centre[skip] += 2 ** j
    centre = np.unique(centre)
    value = values[centre]
    first, last = centre.copy(), centre + 1
    for j in reversed(range(len(lows))):
        inside = np.flatnonzero(first >= 2 ** j)
        skip = inside[lows[j][first[inside] - 2 ** j] > value[inside]]
        first[skip] -= 2 ** j
        inside = np.flatnonzero(last + 2 ** j <= n)
        skip = inside[lows[j][last[inside]] >= value[inside]]
        last[skip] += 2 ** j
    return centre, first, last - 1


def equal_run(min_words: int, threshold: float) -> int:
    """Words of the longest run without a change that every passage of `min_words` or more has at least.

    A missing word costs a text SHINGLE - 1 shingles and the other one SHINGLE; other changes cost more.
    """
    def longest(size: int) -> int:
        changes = int((size - SHINGLE + 1) * (1 - threshold) / (SHINGLE - 1 + SHINGLE * threshold))
        return -((changes - size) // (changes + 1))

    return min(map(longest, range(min_words, 10 * min_words)))


def _windows_of(found: Words, seed: int, width: int, side: int):
    """Index of the text, hash of the seed, hash of all words around it and place of each window."""
    hashes, where = shingles(found, seed)
    text = np.searchsorted(found.ends, where, "right") - 1
    # A free place after each text keeps seeds within it.
    place = np.arange(len(where)) + text
    values = np.zeros(len(where) + len(found.ends), "u8")
    values[place] = hashes | np.uint64(1)
    at = np.searchsorted(place, compact_windows(values, width)[0])
    text, where = text[at], where[at]
    first = np.maximum(where - side, found.ends[text])
    around = mix(stretches(found, first, np.minimum(where + seed + side, found.ends[text + 1])) ^ (where - first).astype("u8"))
    return text + found.first_text, hashes[at].view("i8"), around.view("i8"), where - found.ends[text]


def windows(docs: DataFrame, min_words: int, seed: int, width: int) -> DataFrame:
    """All windows: doc_id, key (hash of the seed), around (hash of the words around it) and at (its first word)."""
    share_package()

    def find(batches):
        for batch in batches:
            for found in words(batch["text"]):
                text, key, around, at = _windows_of(found, seed, width, min_words - seed)
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(text)), pa.array(key), pa.array(around), pa.array(at.astype("i4"))],
                    ["doc_id", "key", "around", "at"])
            release_memory()

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, key long, around long, at int")


def _runs(a: np.ndarray, b: np.ndarray, shift: int, low: int, high: int) -> list[tuple[int, int, int]]:
    """First and end word in `a`, and shift, of the runs of SHINGLE equal words or more between two places of `a`."""
    low, high = max(low, shift, 0), min(high, len(a), len(b) + shift)
    if high - low < SHINGLE:
        return []
    equal = np.concatenate([[False], a[low:high] == b[low - shift:high - shift], [False]])
    edges = np.flatnonzero(equal[1:] != equal[:-1]).reshape(-1, 2) + low
    return [(start, end, shift) for start, end in edges[edges[:, 1] - edges[:, 0] >= SHINGLE].tolist()]


def _next_shift(a: np.ndarray, b: np.ndarray) -> int | None:
    """How much the shift changes where two rows of words, different at first, soonest share a shingle again."""
    a, b = a[:DRIFT + SHINGLE], b[:DRIFT + SHINGLE]
    if min(len(a), len(b)) < SHINGLE:
        return None
    same = a[:, None] == b
    n, m = len(a) - SHINGLE + 1, len(b) - SHINGLE + 1
    i, j = np.nonzero(np.logical_and.reduce([same[k:k + n, k:k + m] for k in range(SHINGLE)]))
    if not len(i):
        return None
    nearest = np.argmin(i + j)
    return int(i[nearest] - j[nearest])


def shared_spans(a: np.ndarray, b: np.ndarray, places: list[tuple[int, int, int]], min_words: int,
                 threshold: float) -> list[tuple[int, int]]:
    """First word and length of all passages of `a` that `b` has too, around places given as shift, first and end word.

    Runs of equal words are joined across replaced, added and missing words as
    long as the shingles of the whole keep a Jaccard similarity of `threshold`.
    """
    runs: set[tuple[int, int, int]] = set()
    covered = 0
    for low, high, shift in sorted((low, -high, shift) for shift, low, high in places):
        if -high <= covered:
            continue
        todo = _runs(a, b, shift, low, -high)
        while todo:
            run = todo.pop()
            if run in runs:
                continue
            runs.add(run)
            start, end, at = run
            if start <= low and end >= -high:
                covered = max(covered, end)
            after = _next_shift(a[end:], b[end - at:])
            if after:
                todo += _runs(a, b, at + after, end, end + min_words + DRIFT)
            before = _next_shift(a[:start][::-1], b[:start - at][::-1])
            if before:
                todo += _runs(a, b, at - before, start - min_words - DRIFT, start)
    spans: list[list[int]] = []
    for start, end, shift in sorted(runs, key=lambda run: (run[0], -run[1])):
        if spans and end <= spans[-1][1]:
            continue
        span = [start, end, start - shift, end - shift, end - start - SHINGLE + 1]
        while spans:
            first, last, other_first, other_last, same = spans[-1]
            # Equal words beside a change may belong to the runs on both sides of it.
            twice = max(0, last - span[0], other_last - span[2])
            both = same + span[4] - twice
            places_of_both = span[1] - first + span[3] - other_first - 2 * (SHINGLE - 1)
            if span[3] <= other_last or both < threshold * (places_of_both - both):
                break
            spans.pop()
            span = [first, span[1], other_first, span[3], both]
        spans.append(span)
    return [(span[0], span[1] - span[0]) for span in spans if span[1] - span[0] >= min_words]


def _reach(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row, how many words of `a` agree with `b` from the first on: without a change, and across one."""
    n, width = a.shape
    rows, known = np.arange(n), a > 0

    def ends(equal: np.ndarray) -> np.ndarray:
        stop = np.where(equal, width, np.arange(equal.shape[1])).astype("i2")
        stop = np.minimum.accumulate(stop[:, ::-1], axis=1)[:, ::-1]
        return np.concatenate([np.minimum(stop, equal.shape[1]), np.full((n, width + 2 - equal.shape[1]), equal.shape[1], "i2")], axis=1)

    replaced = ends((a == b) & known)
    exact = replaced[:, 0]
    across = (replaced[rows, exact + 1], ends((a[:, 1:] == b[:, :-1]) & known[:, 1:])[rows, exact] + 1,
              ends((a[:, :-1] == b[:, 1:]) & known[:, :-1])[rows, exact])
    changed = exact
    for reach, skipped in zip(across, (1, 1, 0), strict=True):
        # Fewer words behind a change are no shingle.
        changed = np.where(reach - exact - skipped >= SHINGLE, np.maximum(changed, reach), changed)
    return exact, np.minimum(changed, width)


class _Runs:
    """Finds the earlier windows of a group that have SHINGLE given words of a window, at the same place or one beside it."""

    def __init__(self, group: np.ndarray, around: np.ndarray):
        n, self.places = len(around), around.shape[1] - SHINGLE + 1
        bits = np.uint64(max(1, n.bit_length()))
        index, self.mask = np.arange(n, dtype="u8"), (np.uint64(1) << bits) - np.uint64(1)
        total, known = np.repeat(group.astype("u8")[:, None], self.places, axis=1), np.ones((n, self.places), bool)
        for k in range(SHINGLE):
            total = total * np.uint64(BASE) + around[:, k:k + self.places]
            known &= around[:, k:k + self.places] > 0
        total = np.ascontiguousarray((mix(total) & ~self.mask).T)
        self.sorted = np.sort(total | index, axis=1)
        self.begin, self.end = np.zeros((2, self.places, 3, n), "i4")
        for place in range(self.places):
            order = (self.sorted[place] & self.mask).astype("i8")
            wanted = total[place, order]
            for k, other in enumerate((place - 1, place, place + 1)):
                if 0 <= other < self.places:
                    self.begin[place, k, order] = np.searchsorted(self.sorted[other], wanted)
                    self.end[place, k, order] = np.searchsorted(self.sorted[other], wanted | order.astype("u8"))
            self.end[place] = np.where(known[:, place], self.end[place], self.begin[place])

    def counts(self) -> np.ndarray:
        """How many there are, by place and window."""
        return (self.end - self.begin).sum(axis=1)

    def some(self, window: np.ndarray, place: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and earlier ones with the same words at `place`: the `n` from number `first` on."""
        later, earlier = [np.zeros(0, "i8")], [np.zeros(0, "i8")]
        for k in range(3):
            begin = self.begin[place, k, window] + first
            sizes = np.minimum(self.end[place, k, window] - begin, n)
            use = np.flatnonzero(sizes > 0)
            if len(use):
                sizes = sizes[use]
                at = np.arange(sizes.sum()) + np.repeat(begin[use] - np.cumsum(sizes) + sizes, sizes)
                later.append(np.repeat(window[use], sizes))
                earlier.append((self.sorted[np.repeat(place[use] + k - 1, sizes), at] & self.mask).astype("i8"))
        return np.concatenate(later), np.concatenate(earlier)


def furthest_partners(rows: pa.Table, side: int, seed: int) -> pa.Table:
    """For each window the earlier ones of its seed that share the furthest reaching passages with it."""
    rows = rows.sort_by([("key", "ascending"), ("block", "ascending"), ("doc_id", "ascending"), ("at", "ascending")])
    key, block, doc = (rows[c].to_numpy() for c in ("key", "block", "doc_id"))
    around = np.frombuffer(b"".join(rows["words"].to_pylist()), "<u2").reshape(len(rows), -1)
    left, right = np.ascontiguousarray(around[:, :side][:, ::-1]), np.ascontiguousarray(around[:, side + seed:])
    runs = _Runs(np.cumsum(np.concatenate([[True], (key[1:] != key[:-1]) | (block[1:] != block[:-1])])), around)
    # Places of the runs that hold the word behind a reach, or begin behind it.
    steps = np.arange(1 - SHINGLE, 2)
    reaches = np.arange(side)
    places = [np.maximum(side - SHINGLE - reaches[:, None] - steps, 0),
              np.minimum(side + seed + reaches[:, None] + steps, runs.places - 1)]
    # A passage goes beyond one of any two reaches that are too short together: start with the rarest words.
    counts = runs.counts()
    to_left, to_right = (sum(counts[p] for p in at.T) for at in places)
    reached = np.zeros((2, len(rows)), "i8")
    reached[0] = np.argmin(to_left + to_right[::-1], axis=0)
    reached[1] = side - 1 - reached[0]
    partner, tried = np.full((2, len(rows)), -1), np.zeros(len(rows), "i8")
    open_ = np.arange(len(rows))
    several = 1
    while len(open_):
        found = []
        for which in (0, 1):
            further = open_[reached[which, open_] < side]
            for step in range(len(steps)):
                found.append(runs.some(further, places[which][reached[which, further], step], tried[further], several))
        one, other = (np.concatenate(x) for x in zip(*found, strict=True))
        open_ = np.unique(one)
        tried[open_] += several
        one, other = np.divmod(np.unique(one * len(doc) + other), len(doc))
        use = doc[other] < doc[one]
        one, other = one[use], other[use]
        for at in range(0, len(one), 20_000):
            a, b = one[at:at + 20_000], other[at:at + 20_000]
            left_exact, left_changed = _reach(left[a], left[b])
            right_exact, right_changed = _reach(right[a], right[b])
            for reach_left, reach_right in ((left_exact, right_changed), (left_changed, right_exact)):
                long = np.flatnonzero(reach_left + reach_right >= side)
                a_long, b_long = a[long], b[long]
                # The first passage found replaces the reaches to start with.
                new = np.unique(a_long[partner[0, a_long] < 0])
                reached[:, new] = -1
                for which, reach in enumerate((reach_left[long], reach_right[long])):
                    order = np.lexsort((b_long, -reach, a_long))
                    best = order[np.unique(a_long[order], return_index=True)[1]]
                    best = best[reach[best] > reached[which, a_long[best]]]
                    reached[which, a_long[best]], partner[which, a_long[best]] = reach[best], b_long[best]
                    tried[a_long[best]] = 0
        several = min(2 * several, max(16, 20_000 // max(1, len(open_))))
    index = np.arange(len(rows))
    pairs = np.unique(np.concatenate([np.array([index[p >= 0], p[p >= 0]]) for p in partner], axis=1), axis=1)
    one, other = rows.take(pa.array(pairs[0])), rows.take(pa.array(pairs[1]))
    release_memory()
    return pa.table({"doc_id": one["doc_id"], "at": one["at"], "first_doc_id": other["doc_id"], "first_at": other["at"]})


def _dealt(windows_: DataFrame) -> DataFrame:
    """`windows_` with the blocks in which they are compared: one for most seeds.

    A seed with more than GROUP windows has them dealt to chunks, and a block for every two chunks.
    """
    large = F.broadcast(windows_.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GROUP))
    chunks = F.ceil(F.coalesce("n", F.lit(1)) / GROUP).cast("int")
    chunk = F.pmod(F.xxhash64("doc_id", "at"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    return (windows_.join(large, "key", "left").withColumn("chunks", chunks).withColumn("chunk", chunk).withColumn("other", other)
            .withColumn("block", F.least("chunk", "other") * F.col("chunks") + F.greatest("chunk", "other"))
            .drop("n", "chunks", "chunk", "other"))


def _partners(docs: DataFrame, min_words: int, threshold: float, seed: int) -> DataFrame:
    """Pairs of windows with one seed: doc_id, at, first_doc_id and first_at."""
    run, side = equal_run(min_words, threshold), min_words - seed
    of_key = Window.partitionBy("key")
    equal = Window.partitionBy("key", "around").orderBy("doc_id", "at")
    found = stored_step(
        windows(docs, min_words, seed, run - seed + 1)
        .withColumns({"first_doc_id": F.first("doc_id").over(equal), "first_at": F.first("at").over(equal)})
        .withColumns({"low_id": F.min("doc_id").over(of_key), "high_id": F.max("doc_id").over(of_key),
                      "differ": F.min("around").over(of_key) < F.max("around").over(of_key)})
        .where("low_id < high_id and (differ or doc_id > first_doc_id)")
        .select("key", "doc_id", "at", "first_doc_id", "first_at", "differ"), "windows")
    pair = ["doc_id", "at", "first_doc_id", "first_at"]
    same = found.where("doc_id > first_doc_id").select(pair)
    # Windows with equal words around them are compared with others through their first.
    distinct = found.where("differ and doc_id = first_doc_id and at = first_at").select("key", "doc_id", "at").distinct()

    def letters(texts: pa.Array) -> pa.Array:
        edge = bytes(2 * side)
        return pa.array([edge + (found.hashes[a:b] % np.uint64(65535) + np.uint64(1)).astype("<u2").tobytes() + edge
                         for found in words(texts) for a, b in zip(found.ends[:-1], found.ends[1:], strict=True)], pa.binary())

    of_text = docs.select("doc_id", F.arrow_udf(letters, T.BinaryType())("text").alias("letters")).dropDuplicates(["doc_id"])
    around = F.col("letters").substr(2 * F.col("at") + 1, F.lit(2 * (2 * side + seed)))
    parts = distinct.count() // GROUP + 1
    near = (_dealt(distinct).join(of_text, "doc_id")
            .select("key", "block", "doc_id", "at", around.alias("words"))
            .withColumn("part", F.pmod(F.xxhash64("key", "block"), F.lit(parts)))
            .groupBy("part").applyInArrow(lambda rows: furthest_partners(rows, side, seed),
                                          "doc_id long, at int, first_doc_id long, first_at int"))
    return same.unionByName(near)


def repeated_passages(docs: DataFrame, min_words: int = 50, threshold: float = 0.8) -> DataFrame:
    """Passages of at least `min_words` words that an earlier document (one with a smaller doc_id) has too.

    Returns doc_id, first_doc_id, first_word (from 0, words being runs without
    white space) and n_words.  The first document with a passage is not listed
    for it.  Single words may be replaced, added or missing, as long as the
    passages' five-word shingles keep a similarity of `threshold`; letters A-Z
    match a-z.  Null, empty and shorter texts have no passages; repeated rows
    count as one document, and rows without doc_id are left out.  Other columns
    are ignored.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    seed = equal_run(min_words, threshold) // 2
    both = _partners(docs, min_words, threshold, seed)
    low = F.greatest(F.lit(0), F.col("at") - (min_words - seed))
    high = F.col("at") + min_words
    pairs = (both.groupBy("doc_id", "first_doc_id", (F.col("at") - F.col("first_at")).alias("shift"))
             .agg(F.min(low).alias("low"), F.max(high).alias("high"))
             .groupBy("doc_id", "first_doc_id")
             .agg(F.collect_list(F.struct("shift", "low", "high")).alias("places"),
                  F.min("low").alias("low"), F.max("high").alias("high"),
                  F.greatest(F.lit(0), F.min(F.col("low") - F.col("shift")) - DRIFT).alias("first_low"),
                  (F.max(F.col("high") - F.col("shift")) + DRIFT).alias("first_high")))
    pairs = stored_step(pairs, "passage-pairs")

    involved = pairs.select("doc_id").unionByName(pairs.select(F.col("first_doc_id").alias("doc_id"))).distinct()

    def word_list(texts: pa.Array) -> pa.Array:
        lists = [found.hashes[a:b].astype("u4").view("i4") for found in words(texts)
                 for a, b in zip(found.ends[:-1], found.ends[1:], strict=True)]
        return pa.array(lists, pa.list_(pa.int32()))

    texts = stored_step(docs.join(involved, "doc_id", "left_semi").select(
        "doc_id", F.arrow_udf(word_list, T.ArrayType(T.IntegerType()))("text").alias("words"))
        .dropDuplicates(["doc_id"]), "passage-words")

    def compare(left: pa.Array, right: pa.Array, low: pa.Array, first_low: pa.Array, places: pa.Array) -> pa.Array:
        out = []
        for a, b, begin, first_begin, where in zip(left, right, low.to_pylist(), first_low.to_pylist(), places.to_pylist(), strict=True):
            moved = [(p["shift"] - begin + first_begin, p["low"] - begin, p["high"] - begin) for p in where]
            out.append([{"start": start + begin, "n_words": n} for start, n in shared_spans(
                a.values.to_numpy(), b.values.to_numpy(), moved, min_words, threshold)])
        return pa.array(out, pa.list_(pa.struct({"start": pa.int32(), "n_words": pa.int32()})))

    # Only the words that the windows reach travel on.
    left = pairs.join(texts, "doc_id").select(
        *pairs.columns, F.slice("words", F.col("low") + 1, F.col("high") - F.col("low")).alias("left"))
    both = left.join(texts.withColumnRenamed("doc_id", "first_doc_id"), "first_doc_id").select(
        "doc_id", "first_doc_id", "low", "first_low", "places", "left",
        F.slice("words", F.col("first_low") + 1, F.col("first_high") - F.col("first_low")).alias("right"))
    spans = F.arrow_udf(compare, "array<struct<start:int,n_words:int>>")("left", "right", "low", "first_low", "places")
    return (both.select("doc_id", "first_doc_id", F.inline(spans))
            .select("doc_id", "first_doc_id", F.col("start").alias("first_word"), "n_words"))


def without_repeats(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """`docs` with the listed passages cut out of their texts; all rows and other columns stay.

    White space around a cut stays as it is, so the rest of the text is unchanged.
    """
    spans = (passages.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "n_words")).alias("cuts"))
             .withColumnRenamed("doc_id", "cut_doc_id"))
    share_package()

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out, lists = texts.to_pylist(), cuts.to_pylist()
        for found in words(texts):
            for i, (first, end) in enumerate(zip(found.ends[:-1], found.ends[1:], strict=True), found.first_text):
                if not lists[i]:
                    continue
                text, begin = out[i].encode(), found.text_starts[i - found.first_text]
                keep = np.ones(len(text), bool)
                for span in lists[i]:
                    a = first + span["first_word"]
                    b = min(a + span["n_words"], end)
                    keep[found.starts[a] - begin:found.stops[b - 1] - begin] = False
                out[i] = np.frombuffer(text, "u1")[keep].tobytes().decode()
        return pa.array(out, pa.string())

    joined = docs.join(spans, F.col("doc_id") == F.col("cut_doc_id"), "left")
    text = F.arrow_udf(cut, T.StringType())("text", "cuts")
    return joined.withColumn("text", text).select(docs.columns)
