"""Small made-up documents with the oddities that every operator must take."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from corpus import sentence

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, items string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null and empty texts, a long one, repeated rows, a shared id and a missing id; two extra columns
    are named like results of some operators."""
    texts = [(1, sentence(1)), (1, sentence(1)), (2, None), (3, ""), (4, "?! ..."), (5, sentence(5, 40_000)),
             (6, sentence(6)), (6, sentence(7)), (None, sentence(8)), (9, "Ünïcödé " + sentence(9)),
             (10, sentence(1) + " more"), (11, "one")]
    rows = [(i, t, "en" if t else None, None if i == 3 else "a", None, "x", "y") for i, t in texts]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
