"""Made-up documents with the odd rows that every corpus operator must take."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column but the key, empty, blank, very long and repeated texts, and a repeated row."""
    long = " ".join(f"word{i} of the tale" for i in range(30_000))
    texts = [
        None, "", " \n\t ", "one", "Ünïcode wörds, and 日本語 text.\n" * 3, long, long, "a b c a b c\na b c\n\nx", "x\x1cy z"
    ]
    rows = [
        (i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame([*rows, rows[4]], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
