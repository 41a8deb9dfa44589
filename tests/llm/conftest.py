import os

import pytest

#: Made-up rows: null, empty and blank texts, repeats, a text without spaces, control characters, special tokens.
ODD_TEXTS = [None, "", "   ", "a", "One two  three\n\nfour", "One two  three\n\nfour", "x" * 30_000, "é" * 50 + " 　 end ",
             "stop<|endoftext|>here", "tab\there \x1c odd \x1f", "It's 10% of ²½ ΣΑΣ İ"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with columns whose names the operators use themselves, and a repeated row."""
    rows = [(i, text, "k", i % 2) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[4]], "doc_id long, text string, key string, n_tokens int")


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
