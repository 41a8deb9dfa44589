"""The jobs over a folder of tables: each reads its whole table and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm import (
    benchmark_overlap,
    main_text,
    middle_filling,
    nearest_vectors,
    quality,
    repeated_passages,
    similar_documents,
    token_counts,
    token_files,
    tokens,
    vector_codes,
    vector_links,
    web_archive,
)
from panelprep.llm.storage import run_folder, stored
from panelprep.operators.groups import null_safe_join
from panelprep.sources.tables import output_path, source_tag


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of tokens, with digests of its ids and of the text they decode to."""
    tokenizer = _tokenizer("word_bpe_49k.json")
    docs = _table(spark, tables_dir, "documents")
    ids = docs.select("doc_id", tokens.encode_column("text", tokenizer).alias("ids"))
    decoded = ids.withColumn("decoded", tokens.decode_column("ids", tokenizer))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with a cache kept for each folder of tables."""
    cache = output_path(spark, "token_counts", source_tag(tables_dir))
    return token_counts.count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.json"), cache)


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token ids to binary files and read them back: place, count and checksum of each."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json"), path)
    return (token_files.read_token_files(spark, path)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def document_similarity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return similar_documents.similar_documents(_table(spark, tables_dir, "documents"), k=3, threshold=0.9)


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of benchmark items in all documents, single replaced words allowed."""
    return benchmark_overlap.benchmark_overlaps(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def repeated_document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with passages of fifty words or more that earlier documents have too: which documents, and where."""
    found = repeated_passages.repeated_passages(_table(spark, tables_dir, "documents"))
    return found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("first_doc_id")).alias("first_doc_ids"),
        F.sort_array(F.collect_set(F.struct("first_word", "n_words"))).alias("passages"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a quarter of the documents, by checksum of their id, is held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         quality.score_column(model, "text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPTED).cast("int"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and list what each record holds."""
    path = run_folder(spark, "web-archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), path)
    referred = F.regexp_extract(web_archive.header_field("WARC-Refers-To"), "([0-9-]+)>$", 1)
    return web_archive.read_archive(spark, path).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), web_archive.header_field("WARC-Type").alias("record_type"),
        referred.cast("long").alias("refers_to"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_links.vector_links(_table(spark, tables_dir, "embeddings"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", main_text.main_text_column("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and the error of all vectors of its label."""
    codes, books = vector_codes.vector_codes(_table(spark, tables_dir, "embeddings"), keep=["label"])
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    hexadecimal = F.array_join(F.transform("code", lambda x: F.format_string("%02x", x)), "")
    return null_safe_join(codes, by_label, ["label"]).select(
        "vec_id", hexadecimal.alias("code"), "error", "label_error", F.sha2(F.lit(books.text()), 256).alias("codebooks_sha256"))


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents rearranged for filling in the middle: where they are cut, and digests of the output and of the text rebuilt from it."""
    filled = middle_filling.fill_in_middle(_table(spark, tables_dir, "documents"))
    return filled.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(middle_filling.restored_text("output", "form"), 256).alias("restored_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product for every twentieth embedding."""
    return nearest_vectors.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)
