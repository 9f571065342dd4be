"""Small document tables with the odd rows every operator must take."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_words long, shard int"


@pytest.fixture(scope="session")
def prose():
    """Invented words, a passage shared by several texts, copies, edits, and odd texts."""
    pick = random.Random(5)
    words = [f"w{pick.randrange(400)}é" if i % 9 == 0 else f"v{pick.randrange(300)}" for i in range(4000)]
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    passage, original = text(70), text(200)
    rows = [(i, text(pick.randrange(20, 260))) for i in range(30)]
    rows += [(30 + i, f"{text(40)}\n{passage} {text(30)}") for i in range(5)]
    rows += [(40 + i, original) for i in range(4)]
    rows += [(50 + i, " ".join(w if pick.random() > 0.01 * i else "edit" for w in original.split())) for i in range(8)]
    rows += [(60, "ab " * 600), (61, ""), (62, None), (63, " \n\t "), (64, "one two"), (65, text(9000)), (66, "é" * 900)]
    rows += [(67, f"{text(30)}<|endoftext|>{text(30)} <|endoftext|> {text(5)}")]  # made up: texts joined by an end mark
    return rows


@pytest.fixture(scope="session")
def documents(spark, prose):
    return spark.createDataFrame([(d, t, "en" if d % 2 else None, f"s{d % 3}" if d % 5 else None, 7, 8) for d, t in prose],
                                 DOCUMENT)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Repeated rows, a repeated id with another text, and rows of nulls."""
    long = "same words again and again " * 30
    return spark.createDataFrame([(1, long, "en", "a", 1, 1), (1, long, "en", "a", 1, 1), (1, "other text", None, None, None, None),
                                  (None, long, "en", "a", 1, 1), (None, None, None, None, None, None)], DOCUMENT)
