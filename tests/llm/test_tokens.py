"""Encoding, counting and storing tokens agree with the tokenizers library."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelprep.llm import token_counts, token_files, tokens

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


@pytest.mark.parametrize("name", FILES)
def test_encoder_equals_library(tokenizer_dir, name):
    path = f"{tokenizer_dir}/{name}"
    library, encoder = Tokenizer.from_file(path), tokens.BoundaryEncoder(path)
    letters, rnd = "aAbe\u0301\u00e9\u00df \n\t ' sdt.1\u00b2<|>\x1c\u4e2d\u0130\u03a3\u3000\xa0", random.Random(7)
    texts = ["".join(rnd.choices(letters, k=rnd.randint(1, 40))) for _ in range(3000)]
    for text in [*texts, "a<|endoftext|> b", "  lead   trail  ", "a \n b", "</w> a</w>b",
                 *("".join(c for c in text if c < "\u0250") for text in texts)]:
        ids = library.encode(text, add_special_tokens=False).ids
        found = np.frombuffer(encoder.encode(text), "<u4")
        assert found.tolist() == ids, repr(text)
        assert encoder.decode(found) == library.decode(ids, skip_special_tokens=False)


def test_each_piece_is_encoded_once(tokenizer_dir, monkeypatch):
    encoder, encoded = tokens.BoundaryEncoder(f"{tokenizer_dir}/{FILES[0]}"), []
    encode = encoder.encode_pieces
    monkeypatch.setattr(encoder, "encode_pieces", lambda pieces: encoded.extend(pieces.to_pylist()) or encode(pieces))
    for texts in (["one two one", None, "two three"], ["three four", "one"]):
        encoder.encode_all(pa.array(texts))
    assert sorted(filter(None, encoded)) == ["four", "one", "three", "two"]


def test_encoder_forgets_without_losing_ids(tokenizer_dir, monkeypatch):
    monkeypatch.setattr(tokens, "KNOWN", 20)
    monkeypatch.setattr(tokens, "GATHERED", 3)
    path, rnd = f"{tokenizer_dir}/{FILES[0]}", random.Random(5)
    library, encoder = Tokenizer.from_file(path), tokens.BoundaryEncoder(path)
    some = ["don't", "Stop.", "x" * 60, "\u4e2d\u6587", "<|endoftext|>", "a\x1cb", *(f"w{i}" for i in range(30))]
    for _ in range(40):
        texts = pa.array([" ".join(rnd.choices(some, k=rnd.randrange(6))) for _ in range(5)])
        ids, ends = encoder.encode_all(texts[1:])
        for text, start, end in zip(texts.to_pylist()[1:], ends[:-1], ends[1:], strict=True):
            assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids
        assert len(encoder.pieces) <= 20 + len(some)


@pytest.mark.parametrize("name", FILES)
def test_columns_go_through_batches_in_parts(spark, tokenizer_dir, monkeypatch, name):
    functions, path = [], f"{tokenizer_dir}/{name}"
    monkeypatch.setattr(tokens, "PART", 50)
    monkeypatch.setattr(tokens.F, "arrow_udf", lambda function, kind: functions.append(function) or (lambda column: column))
    tokens.encode_column("text", path)
    tokens.decode_column("ids", path)
    encode, decode = functions
    texts, library = pa.array(["", *["one two"] * 40, None, "long " * 30, "", "end"]), Tokenizer.from_file(path)
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts.to_pylist()]

    parts = list(encode(iter([texts, texts[:0], texts[3:]])))
    assert pa.concat_arrays(parts).to_pylist() == expected + expected[3:]
    # Seven letters a text: a part has eight of them at most, and what is empty.
    assert max(map(len, parts)) <= 10
    ids = pa.concat_arrays(parts)
    decoded = list(decode(iter([ids[2:]])))
    assert pa.concat_arrays(decoded).to_pylist() == [library.decode(x, skip_special_tokens=False) for x in (expected + expected[3:])[2:]]
    assert len(decoded) > 3


def test_columns_encode_and_decode_odd_rows(spark, odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/{FILES[1]}"
    ids = odd_docs.select("text", tokens.encode_column("text", path).alias("ids"))
    for row in ids.withColumn("back", tokens.decode_column("ids", path)).collect():
        assert row.back == (row.text or "")


def test_counts_with_and_without_cache(spark, odd_docs, tokenizer_dir, tmp_path):
    path, cache = f"{tokenizer_dir}/{FILES[1]}", str(tmp_path / "cache")
    library = Tokenizer.from_file(path)
    expected = sorted((r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "").ids)) for r in odd_docs.collect())
    for _ in range(2):
        rows = token_counts.count_tokens(odd_docs, path, cache).collect()
        assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in rows) == expected
        assert all(r.over_limit == (r.n_tokens > 512) for r in rows)
    # Each distinct text was encoded once; the second run added nothing.
    assert spark.read.parquet(cache).count() == odd_docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_ranks_survive_packing():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1, 7, 300], "u4")
    for n in range(len(ranks) + 1):
        assert token_files.unpack_ranks(*token_files.pack_ranks(ranks[:n]), n).tolist() == ranks[:n].tolist()


def test_files_give_ids_back_in_order(spark, odd_docs, tokenizer_dir, tmp_path):
    path = f"{tokenizer_dir}/{FILES[0]}"
    library = Tokenizer.from_file(path)
    token_files.write_token_files(odd_docs, path, str(tmp_path / "files"))
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "files")).collect(), key=lambda r: (r.doc_id, r.start))
    texts = [r.text or "" for r in sorted(odd_docs.collect(), key=lambda r: r.doc_id)]
    start = 0
    for row, text in zip(rows, texts, strict=True):
        ids = [*library.encode(text, add_special_tokens=False).ids, 1]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids and (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_empty_tables(spark, odd_docs, tokenizer_dir, tmp_path):
    none, path = odd_docs.limit(0), f"{tokenizer_dir}/{FILES[0]}"
    assert token_counts.count_tokens(none, path, str(tmp_path / "none")).count() == 0
    token_files.write_token_files(none, path, str(tmp_path / "no-files"))
    assert token_files.read_token_files(spark, str(tmp_path / "no-files")).count() == 0


def test_latin_pattern_finds_the_same_words():
    letters = "".join(map(chr, range(32, 0x250)))
    texts = [letters, " ".join(letters), "it's ÉTÉ's 12½ x²y __a-b!!'ll 'lx", ""]
    for pattern in (r"'s|'ll|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+", tokens.BYTE_LEVEL_WORDS):
        for text in texts:
            assert tokens.latin_pattern(pattern).findall(text) == regex.findall(pattern, text)
