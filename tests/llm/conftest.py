import os

import pytest

#: Made-up rows: missing and empty texts, a repeated row, white space only, odd characters, a long text.
TEXTS = [
    (1, None), (2, ""), (3, " \n\t "), (4, "The cat sat on the mat."), (4, "The cat sat on the mat."), (5, "the  CAT\nsat "),
    (6, "▁ x́ <s> ’tis 🙂 12"), (7, "word " * 3000), (8, "x" * 5000), (9, " lead and trail "), (None, "no key at all"),
]


@pytest.fixture(scope="session")
def texts(spark):
    """The rows above with columns that are named like results."""
    rows = [(key, text, "old", 7, 1.5) for key, text in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int, score double")


@pytest.fixture(scope="session")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def word_tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
