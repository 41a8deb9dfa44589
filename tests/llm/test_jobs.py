"""The jobs over whole tables: empty tables, columns against plain computation, and the pipeline from stage to stage."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from panelprep.llm import jobs

JOBS = [jobs.repeated_document_passages, jobs.document_quality, jobs.document_token_files, jobs.document_similarity_groups,
        jobs.page_records, jobs.embedding_groups, jobs.page_texts, jobs.benchmark_passages, jobs.document_token_counts,
        jobs.encoded_documents, jobs.compressed_embeddings, jobs.middle_filling_texts, jobs.nearest_embeddings, corpus_pipeline.run]


@pytest.fixture(scope="module")
def empty_tables(spark, small_tables_dir, scratch):
    for name in ("documents", "labels", "pages", "benchmark", "embeddings"):
        spark.read.parquet(f"{small_tables_dir}/{name}.parquet").limit(0).write.parquet(f"{scratch}/empty/{name}.parquet")
    return f"{scratch}/empty"


@pytest.mark.parametrize("job", JOBS, ids=[f"{j.__module__.split('.')[-1]}-{j.__name__}" for j in JOBS])
def test_empty_tables_give_no_rows(spark, empty_tables, job):
    assert job(spark, empty_tables).count() == 0


@pytest.fixture(scope="module")
def texts(spark, small_tables_dir):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_tables_dir}/documents.parquet").collect()}


def test_token_files_of_all_documents(spark, small_tables_dir, texts, tokenizer_dir):
    library, start, expected = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), 0, set()
    for doc_id in sorted(texts):
        ids = [*library.encode(texts[doc_id], add_special_tokens=False).ids, 1]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in jobs.document_token_files(spark, small_tables_dir).collect()} == expected


def test_encoded_documents_have_the_digests_of_the_library(spark, small_tables_dir, texts, tokenizer_dir):
    library, expected = Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json"), set()
    for doc_id, text in texts.items():
        ids = library.encode(text, add_special_tokens=False).ids
        digests = (hashlib.sha256(x.encode()).hexdigest() for x in (" ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)))
        expected.add((doc_id, len(ids), *digests))
    assert {tuple(r) for r in jobs.encoded_documents(spark, small_tables_dir).collect()} == expected


def test_page_records_point_to_the_first_equal_payload(spark, small_tables_dir):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{small_tables_dir}/pages.parquet").collect()}
    first, expected = {}, set()
    for page_id, payload in sorted(pages.items()):
        seen = first.setdefault(payload, page_id) if len(payload) >= 100 else page_id
        again = seen != page_id
        expected.add((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", seen if again else None))
    assert {tuple(r) for r in jobs.page_records(spark, small_tables_dir).collect()} == expected


def test_pipeline_stages_hand_on_what_they_keep(spark, tables_dir):
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, tables_dir)
        if stage is not corpus_pipeline.encode_texts:
            assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stored(kept, "stage")
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert {r.doc_id for r in docs.collect()} == {r.doc_id for r in corpus_pipeline.run(spark, tables_dir).collect()}
    assert docs.where("n_tokens != size(ids)").count() == 0
