"""Small documents with the rows that real corpora spring on a job."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, score string, tokens string, count long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, repeated rows and ids, a null id, a very long word, and columns named like results."""
    texts = [
        (1, "The cat sat on the mat.\nAll rights reserved."), (2, "the  cat\tsat \n\n on the mat"), (3, None), (4, ""), (5, "   \n "),
        (6, "x" * 50_000), (7, "naïve café 日本語 🙂 <|endoftext|> don't"), (7, "another text with the same id"), (1, "The cat sat on the mat.\nAll rights reserved."),
        (None, "no id here"), (9, "123 456"), (10, "a b c " * 20_000),
    ]
    return spark.createDataFrame([(i, t, None if i == 4 else "en", None if i == 2 else "site", "s", "t", 1) for i, t in texts], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
