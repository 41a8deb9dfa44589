"""Vector codes, nearest vectors and middle filling against plain versions of their rules."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelprep.llm.jobs import compressed_embeddings, middle_filling_texts, nearest_embeddings
from panelprep.llm.middle_filling import UnitEnds, cut_places, fill_in_middle, restored_text
from panelprep.llm.nearest_vectors import Rounded, nearest_in_block, nearest_vectors, product_bounds
from panelprep.llm.vector_codes import nearest_entries, pivot_distances, vector_codes

ODD_VECTORS = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [float("inf")] + [1.0] * 31]
SCHEMA = "vec_id long, embedding array<float>, label int, code string, rank int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors: clusters, many copies of one vector, short, huge and unusable ones, and clashing column names."""
    numbers = np.random.default_rng(7)
    centres = numbers.standard_normal((12, 32))
    values = np.repeat(centres, 25, axis=0) + 0.3 * numbers.standard_normal((300, 32))
    values[100:180] = values[100]
    values[5] *= 1e6
    rows = [(i, v.astype("f4").tolist(), i % 4 or None, "c", 1) for i, v in enumerate(values)]
    rows += [(1000 + i, v, 1, "c", 1) for i, v in enumerate(ODD_VECTORS)]
    rows.append((2000, [1.0, -2.0, 0.5], 2, "c", 1))
    return spark.createDataFrame(rows, SCHEMA)


def usable(vectors, size=32):
    rows = {}
    for row in vectors.collect():
        if row.embedding is not None and all(x is not None and np.isfinite(x) for x in row.embedding):
            rows[row.vec_id] = np.array(row.embedding + [0.0] * (size - len(row.embedding)), "f4"), row.label
    return dict(sorted(rows.items()))


def plain_codes(rows, n_parts, n_entries, rounds):
    values = np.clip(np.floor(4096 * np.array([v for v, _ in rows.values()], "f8")), -2**26, 2**26).astype("i8")
    parts = values.reshape(len(values), n_parts, -1)
    books = parts[:n_entries].copy()
    for last in range(rounds + 1):
        distance = ((parts[:, None] - books) ** 2).sum(axis=3)
        code = distance.argmin(axis=1)
        if last < rounds:
            for p in range(n_parts):
                for e in range(len(books)):
                    mine = parts[code[:, p] == e, p]
                    if len(mine):
                        books[e, p] = mine.sum(axis=0) // len(mine)
    return code, distance.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)


@pytest.mark.parametrize(("n_parts", "n_entries", "rounds"), [(8, 16, 6), (4, 3, 2), (8, 400, 1)])
def test_vector_codes_equal_all_distances(vectors, n_parts, n_entries, rounds):
    rows = usable(vectors)
    code, error, books = plain_codes(rows, n_parts, n_entries, rounds)
    found, learnt = vector_codes(vectors, n_parts, n_entries, rounds, keep=["label"])
    assert found.columns == ["vec_id", "label", "code", "error"]
    assert (learnt.entries == books).all()
    assert {r.vec_id: (r.code, r.error, r.label) for r in found.collect()} == {
        i: (c.tolist(), e, label) for (i, (_, label)), c, e in zip(rows.items(), code, error, strict=True)}


def test_vector_codes_of_no_rows(vectors):
    found, books = vector_codes(vectors.limit(0))
    assert found.count() == 0 and books.text() == ""


def test_nearest_entry_is_the_lowest_among_equals():
    numbers = np.random.default_rng(1)
    part, entries = numbers.integers(-3, 4, (500, 3)), numbers.integers(-3, 4, (40, 3))
    pivots = entries[:4]
    index, distance = nearest_entries(part, pivot_distances(part[:, None], pivots[None])[:, 0], entries, pivots)
    expected = ((part[:, None] - entries) ** 2).sum(axis=2)
    assert (index == expected.argmin(axis=1)).all() and (distance == expected.min(axis=1)).all()


def test_codes_of_a_table_of_embeddings(spark, tables_dir):
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 64)
    code, error, books = plain_codes(rows, 8, 16, 6)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {}
    for (_, label), e in zip(rows.values(), error.tolist(), strict=True):
        by_label[label] = by_label.get(label, 0) + e
    expected = {(i, "".join(f"{x:02x}" for x in c), e, by_label[label], digest)
                for (i, (_, label)), c, e in zip(rows.items(), code, error.tolist(), strict=True)}
    assert {tuple(r) for r in compressed_embeddings(spark, tables_dir).collect()} == expected


def plain_nearest(rows, is_query, k):
    ids = np.array([i for i, (v, _) in rows.items() if v.any()])
    values = np.array([rows[i][0] for i in ids], "f8")
    out = {}
    for i, v in zip(ids.tolist(), values, strict=True):
        if is_query(i):
            score = (values * v).sum(axis=1)
            order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
            out |= {(i, rank): (int(ids[j]), float(score[j])) for rank, j in enumerate(order, 1)}
    return out


@pytest.mark.parametrize("k", [1, 20, 500])
def test_nearest_vectors_equal_all_products(vectors, k):
    found = nearest_vectors(vectors, F.col("vec_id") % 3 == 0, k).collect()
    expected = plain_nearest(usable(vectors), lambda i: i % 3 == 0, k)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found} == expected and len(found) == len(expected)


def test_nearest_vectors_of_repeated_and_missing_rows(vectors):
    once = nearest_vectors(vectors, F.col("vec_id") % 3 == 0).collect()
    assert sorted(nearest_vectors(vectors.unionByName(vectors), F.col("vec_id") % 3 == 0).collect()) == sorted(once)
    assert nearest_vectors(vectors.limit(0), F.col("vec_id") % 3 == 0).count() == 0
    assert nearest_vectors(vectors, F.col("vec_id") < 0).count() == 0


def test_product_bounds_hold_and_slices_merge():
    numbers = np.random.default_rng(2)
    values = (numbers.standard_normal((9000, 16)) * numbers.lognormal(0, 2, (9000, 1))).astype("f4")
    queries = values[:700]
    low, high = product_bounds(Rounded.of(queries), Rounded.of(values))
    products = queries.astype("f8") @ values.astype("f8").T
    assert (low <= products).all() and (products <= high).all()
    heaps = nearest_in_block(np.arange(700), queries, np.arange(9000), values, 5)
    np.fill_diagonal(products, -np.inf)
    assert [sorted(-i for _, i in heap) for heap in heaps] == np.sort(np.argsort(-products, axis=1)[:, :5], axis=1).tolist()


def test_nearest_of_a_table_of_embeddings(spark, tables_dir):
    rows = usable(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), 64)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_embeddings(spark, tables_dir).collect()}
    assert found == plain_nearest(rows, lambda i: i % 20 == 0, 20)


def test_code_points_end_where_python_says():
    rnd = random.Random(4)
    for _ in range(50):
        text = "".join(rnd.choices("aé€😀\x00 ", k=rnd.randint(0, 60)))
        stops = np.cumsum([0] + [len(c.encode()) for c in text])
        ends = UnitEnds(np.frombuffer(text.encode(), "u1"))
        assert ends.stop(np.arange(len(text) + 1)).tolist() == stops.tolist()
        assert ends.count(stops).tolist() == list(range(len(text) + 1))
    texts = pa.array(["skipped", "aé", "", "😀😀b"])[1:]
    found = cut_places(texts, pa.array([4, 5, 6]), pa.array([2, 7, 9])).to_pylist()
    assert [tuple(f.values()) for f in found] == [(2, 1, 2, 1, 3), (0, 0, 0, 0, 0), (3, 1, 2, 4, 8)]


def plain_middle(doc_id, text):
    text = text or ""
    h = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i:i + 8], 16) for i in (0, 8, 16, 24))
    n = len(text)
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    spm = h4 % 100 < 20
    return n, "spm" if spm else "psm", a, b - a, suffix + prefix + middle if spm else prefix + suffix + middle


def test_middle_filling_equals_plain_slices(spark, odd_docs):
    rnd = random.Random(5)
    texts = ["".join(rnd.choices("aé€😀 \n<PSM>", k=rnd.randint(1, 80))) for _ in range(300)] + ["x<M>y", "<", "é" * 200_000]
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t, "k", 0) for i, t in enumerate(texts)], odd_docs.schema))
    found = fill_in_middle(docs).withColumn("restored", restored_text("output", "form"))
    rows = {r.doc_id: r for r in found.collect()}
    given = {r.doc_id: r.text for r in docs.collect()}
    assert found.count() == docs.count() and {r.form for r in rows.values()} == {"plain", "psm", "spm"}
    for doc_id, text in given.items():
        assert tuple(rows[doc_id][1:]) == (*plain_middle(doc_id, text), text or "")
    no_id = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert fill_in_middle(no_id).count() == docs.count() and fill_in_middle(docs.limit(0)).count() == 0


def test_digests_of_a_table_of_documents(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text").collect()

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {(i, *plain_middle(i, t)[:4], digest(plain_middle(i, t)[4]), digest(t or "")) for i, t in docs}
    assert {tuple(r) for r in middle_filling_texts(spark, tables_dir).collect()} == expected
