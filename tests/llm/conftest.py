import os

import pytest

ODD_TEXTS = [None, "", " \n\t", "a", "The cat", "The cat sat on the mat. " * 30, "x" * 5000, "École  Straße—ÿ 'twas\x0b<|endoftext|> 12"]


@pytest.fixture()
def odd_docs(spark):
    """Null, empty, long, repeated and unnamed rows, and extra columns whose names operators use inside."""
    rows = [(i, t, "en", i % 3) for i, t in enumerate(ODD_TEXTS)] + [(5, ODD_TEXTS[5], "en", 2), (None, "no name at all", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id long")


@pytest.fixture()
def empty_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture()
def labels(spark):
    return spark.createDataFrame([(i, i % 2) for i in range(8)], "doc_id long, quality int")


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
