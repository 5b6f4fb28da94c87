import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture()
def documents(spark):
    """Make a documents table, with columns that clash with names the operators use."""
    def make(rows):
        schema = "doc_id long, text string, lang string, source string, n_chars long, place int, fingerprint string"
        full = [(i, t, "en", s, len(t or ""), 1, "x") for i, t, s in rows]
        return spark.createDataFrame(full, schema)
    return make
