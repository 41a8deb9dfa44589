"""Similar documents, repeated passages, benchmark leaks and embedding groups against plain comparisons of all pairs."""

from __future__ import annotations

import math
import random
import re

import numpy as np
import pytest

from panelprep.llm.benchmark_overlap import benchmark_overlaps, without_benchmark
from panelprep.llm.repeated_passages import compact_windows, repeated_passages, without_repeats
from panelprep.llm.similar_documents import _links, similar_documents
from panelprep.llm.vector_links import learn_rotation, table_layout, vector_links

WORDS = [f"w{i}" for i in range(400)]


def made_up(rnd: random.Random, n: int) -> list[str]:
    return rnd.choices(WORDS, k=n)


def shingle_set(text: str | None, k: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))) if words else frozenset()


def components(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("k", "threshold"), [(3, 0.9), (5, 0.8)])
def test_similar_documents_equal_all_pairs(spark, odd_docs, k, threshold):
    rnd, texts = random.Random(k), []
    for size in (4, 12, 40, 150, 600):
        text = made_up(rnd, size)
        for _ in range(12):  # a chain of ever more changed copies
            texts.append(" ".join(text))
            text = text.copy()
            for _ in range(max(1, size // 120)):
                text[rnd.randrange(size)] = rnd.choice(WORDS)
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    rows = {r.doc_id: shingle_set(r.text, k) for r in docs.collect()}
    links = [(a, b) for a in rows for b in rows if a < b and rows[a] and rows[b]
             and 100 * len(rows[a] & rows[b]) >= round(100 * threshold) * len(rows[a] | rows[b])]
    label = components(list(rows), links)
    found = similar_documents(docs, k, threshold).collect()
    assert len(found) == docs.count() and len(links) > 20
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(s), label[i]) for i, s in rows.items()}


def test_shingle_arrays_are_compared_without_python_workers(spark):
    sets = spark.createDataFrame([(1, [*range(19)]), (2, [*range(1, 20)]), (3, [*range(2, 21)])], "doc_id long, hashes array<long>")
    found = _links(spark.createDataFrame([(1, 2), (1, 3)], "src long, dst long"), sets, 0.9)
    assert [tuple(row) for row in found.collect()] == [(1, 2)]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_compact_windows_equal_all_stretches():
    rnd = random.Random(3)
    for _ in range(200):
        width, values = rnd.randint(1, 9), np.array(rnd.choices(range(12), k=rnd.randint(1, 40)), "u8")
        smallest = {i + int(values[i:j].argmin()) for i in range(len(values)) for j in range(i + width, len(values) + 1)
                    if values[i:j].all()}
        centres, firsts, lasts = compact_windows(values, width)
        assert set(centres.tolist()) == smallest
        for centre, first, last in zip(centres, firsts, lasts, strict=True):
            assert values[first:last + 1].min() == values[centre] and last - first + 1 >= width


def test_repeated_passages_are_found_and_cut(spark, odd_docs):
    rnd = random.Random(1)
    shared, short = made_up(rnd, 60), made_up(rnd, 30)
    changed = [*shared[:48], "other", *shared[49:]]
    texts = {20: made_up(rnd, 50) + shared + made_up(rnd, 40), 21: shared + made_up(rnd, 90), 22: made_up(rnd, 70) + changed,
             23: short + made_up(rnd, 80), 24: made_up(rnd, 80) + short, 25: made_up(rnd, 200)}
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    docs = docs.unionByName(odd_docs.select("doc_id", "text"))
    found = repeated_passages(docs)
    rows = {r.doc_id: r for r in found.collect()}
    assert set(rows) == {21, 22} and {r.first_doc_id for r in rows.values()} == {20}
    assert abs(rows[22].first_word - 70) <= 1 and abs(rows[22].n_words - 60) <= 2
    left = {r.doc_id: r.text for r in without_repeats(docs, found).collect()}
    assert left[21].split()[-85:] == texts[21][-85:] and len(left[21].split()) <= 90
    assert all(left[r.doc_id] == r.text for r in docs.collect() if r.doc_id not in rows)
    assert repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passages_whose_parts_stand_in_earlier_documents(spark):
    rnd, texts, expected = random.Random(5), {}, set()
    for i in range(0, 400, 10):
        parts = [made_up(rnd, 30), made_up(rnd, 30)]
        for j, part in enumerate([parts[0], parts[1], parts[0] + parts[1], parts[0] + parts[1]]):
            texts[i + j] = made_up(rnd, 70) + part + made_up(rnd, 70)
        expected.add((i + 3, i + 2, 70, 60))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.first_doc_id): r for r in repeated_passages(docs).collect()}
    assert set(found) == {e[:2] for e in expected}
    assert all(abs(found[d, f].first_word - at) <= 2 and abs(found[d, f].n_words - n) <= 4 for d, f, at, n in expected)


@pytest.mark.parametrize("group", [100, 10_000])
def test_repeated_passages_around_a_line_that_hundreds_of_documents_have(spark, monkeypatch, group):
    """Every text has the same line of thirty words; some also share the words before or behind it."""
    monkeypatch.setattr("panelprep.llm.repeated_passages.GROUP", group)
    rnd, texts, expected = random.Random(6), {}, set()
    line = made_up(rnd, 30)
    for i in range(0, 600, 2):
        before, behind = made_up(rnd, 40), made_up(rnd, 40)
        texts[i] = made_up(rnd, 20) + before + line + behind
        texts[i + 1] = made_up(rnd, 60) + line + made_up(rnd, 60)
        if i % 10 == 0:
            texts[i + 1] = made_up(rnd, 30) + (before + line + made_up(rnd, 40) if i % 20 else made_up(rnd, 40) + line + behind)
            expected.add((i + 1, i))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {(r.doc_id, r.first_doc_id) for r in repeated_passages(docs).collect()} == expected


@pytest.mark.parametrize("group", [100, 10_000])
def test_repeated_passages_with_a_changed_word_beside_a_line_that_hundreds_of_documents_have(spark, monkeypatch, group):
    """Every text has the same line of 42 words; some also share the nine words behind it, the first of them replaced."""
    monkeypatch.setattr("panelprep.llm.repeated_passages.GROUP", group)
    rnd, texts, expected = random.Random(9), {}, set()
    line = made_up(rnd, 42)
    for i in range(0, 600, 2):
        behind = made_up(rnd, 9)
        texts[i] = made_up(rnd, 60) + line + behind + made_up(rnd, 50)
        texts[i + 1] = made_up(rnd, 60) + line + made_up(rnd, 60)
        if i % 10 == 0:
            texts[i + 1] = made_up(rnd, 50) + line + ["other", *behind[1:]] + made_up(rnd, 50)
            expected.add((i + 1, i))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    assert {(r.doc_id, r.first_doc_id) for r in repeated_passages(docs).collect()} == expected


@pytest.mark.parametrize(("size", "change"), [(60, "added"), (80, "missing")])
def test_repeated_passages_with_an_added_or_missing_word(spark, size, change):
    rnd, texts = random.Random(size), {}
    for i in range(0, 400, 10):
        shared = made_up(rnd, size)
        half = size // 2
        changed = shared[:half] + (["other"] if change == "added" else []) + shared[half + (change == "missing"):]
        texts[i], texts[i + 1] = (made_up(rnd, 70) + part + made_up(rnd, 70) for part in (shared, changed))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = [r for r in repeated_passages(docs).collect() if r.doc_id == r.first_doc_id + 1]
    assert len({r.doc_id for r in found}) >= 36
    assert all(abs(r.first_word - 70) <= 2 and abs(r.n_words - size) <= 4 for r in found)


def test_benchmark_passages_with_replaced_words(spark, odd_docs):
    rnd = random.Random(2)
    item = made_up(rnd, 40)
    changed = [w if i not in (9, 27) else "other" for i, w in enumerate(item)]
    texts = {30: made_up(rnd, 30) + item, 31: changed + made_up(rnd, 9), 32: made_up(rnd, 90), 33: item[:8] + made_up(rnd, 50)}
    docs = odd_docs.unionByName(spark.createDataFrame(
        [(i, ", ".join(t).upper(), "k", 0) for i, t in texts.items()], odd_docs.schema))
    items = spark.createDataFrame([(1, " ".join(item), "x"), (2, None, "x"), (3, "short", "x")], "item_id long, text string, key string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_overlaps(docs, items).collect()}
    assert set(found) == {(30, 1), (31, 1)}
    assert (found[30, 1].first_word, found[30, 1].n_words, found[31, 1].n_equal) == (30, 40, 38)
    kept = without_benchmark(docs, items)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert benchmark_overlaps(docs, items.limit(0)).count() == 0


def test_benchmark_passages_with_a_quarter_of_the_words_replaced(spark):
    """Items of 15 to 59 words, words replaced at random and at regular steps; clean texts share short phrases with items."""
    rnd = random.Random(8)
    items = {i: made_up(rnd, size) for i, size in enumerate([15, 16, 19, 20, 24, 30, 41, 59] * 12)}
    texts = {}
    for i, item in items.items():
        step = 4 + i % 3
        replaced = set(rnd.sample(range(len(item)), len(item) // 4)) if i % 2 else set(range(i % step, len(item), step))
        replaced = set(sorted(replaced)[:len(item) // 4])
        copy = ["other" if at in replaced else word for at, word in enumerate(item)]
        texts[i] = made_up(rnd, rnd.randint(0, 60)) + copy + made_up(rnd, rnd.randint(0, 60))
        texts[1000 + i] = made_up(rnd, 40) + item[3:12] + made_up(rnd, 40)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark_overlaps(
        docs, spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")).collect()}

    def agree(text, item):
        return any(sum(a == b for a, b in zip(text[at:], item)) >= 0.75 * len(item) for at in range(len(text) - len(item) + 1))

    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if agree(text, item)}
    assert len(expected) >= len(items) and found <= expected
    assert len(found) >= 0.95 * len(expected)


def test_vector_links_equal_all_pairs(spark):
    random_numbers = np.random.default_rng(4)
    centres = random_numbers.standard_normal((150, 32))
    vectors = np.repeat(centres, 4, axis=0) + 0.12 * random_numbers.standard_normal((600, 32))
    vectors[5] = vectors[4]
    rows = [(i, v.astype("f4").tolist(), 0) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    data = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: r for r in vector_links(data).collect()}
    unit = np.array([r[1] for r in rows[:600]], "f8")
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    counted = np.array([found[i].n_links for i in range(600)])
    assert (counted <= links).all() and counted.sum() >= 0.9 * links.sum() > 0
    assert all(found[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))
    assert found[5].component_id == found[4].component_id and all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vector_links(data.limit(0)).count() == 0


def test_vector_links_are_found_and_buckets_stay_small_where_all_vectors_are_alike(spark):
    random_numbers = np.random.default_rng(6)
    # Any two centres have a cosine of about 0.5.
    centres = random_numbers.standard_normal((2000, 64)) + random_numbers.choice([-1, 1], 64)
    vectors = np.repeat(centres, 2, axis=0) + 0.35 * random_numbers.standard_normal((4000, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert 0.4 < (unit.mean(axis=0) ** 2).sum() < 0.6
    data = spark.createDataFrame([(i, v.astype("f4").tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    counted = np.array([r.n_links for r in vector_links(data).orderBy("vec_id").collect()])
    assert (counted <= links).all() and counted.sum() >= 0.9 * links.sum() > 1000
    # The same codes by hand: a bucket holds about as many vectors as evenly spread ones would.
    width, tables = table_layout(4000, 64, 0.9, 0.5)
    apart = unit - unit.mean(axis=0)
    turned = unit @ learn_rotation(apart / np.linalg.norm(apart, axis=1, keepdims=True), 0)
    codes = (turned > np.median(turned, axis=0))[:, :width] @ (1 << np.arange(width))
    assert (np.bincount(codes) ** 2).sum() / 4000 < 4 * (1 + 4000 / 2 ** width)


@pytest.mark.parametrize("threshold", [0.9, 0.95])
def test_vector_tables_miss_few_pairs_at_the_threshold_however_many_vectors(threshold):
    for n in (100, 10_000, 100_000, 10**7, 10**8):
        width, tables = table_layout(n, 64, threshold)
        assert (1 - (1 - math.acos(threshold) / math.pi) ** width) ** tables <= 0.05
