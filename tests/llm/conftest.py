import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, or (doc_id, text) pairs, with extra columns whose names operators also use."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, score double, component_id string"

    def make(texts, langs=None, sources=None):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, langs[k] if langs else "en", sources[k] if sources else "s", len(t or ""), 0.5, "x")
             for k, (i, t) in enumerate(rows)], schema)

    return make


#: Rows that every operator must take: made up for the tests.
@pytest.fixture(scope="session")
def odd_texts():
    return [(0, None), (1, ""), (2, " \n\t "), (3, "word " * 30_000), (4, "same text here"), (4, "same text here"),
            (None, "no key at all"), (5, "x" * 20_000), (6, "Ünïcode 漢字 🎉 don't")]
