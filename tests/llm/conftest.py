"""Small documents with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import pytest

from tests.llm.texts import odd_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, fingerprint string"


@pytest.fixture(scope="session")
def documents(spark, tmp_path_factory):
    """The odd texts as a stored table whose further columns have names that operators use themselves."""
    rows = [(i, t, lang, s, None if t is None else len(t), "x", "y", "z") for i, t, lang, s in odd_texts()]
    path = str(tmp_path_factory.mktemp("texts") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
