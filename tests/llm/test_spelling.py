"""Spelling variants against a comparison of all pairs of words, on words made up for the test."""

from __future__ import annotations

import random

import pytest

from pitwall.llm.spelling import LETTERS, group_spellings, near_words


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_pairs_equal_a_comparison_of_all(spark):
    rng = random.Random(6)
    words = {"".join(rng.choice("abÿ") for _ in range(rng.randint(1, 7))) for _ in range(500)}
    words |= {"".join(rng.choice(LETTERS) for _ in range(3)) for _ in range(300)} | {"a" * 300, "a" * 299, "a" * 150 + "b" + "a" * 149}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    found = [tuple(r) for r in near_words(df).collect()]
    expected = {(a, len(a), b, len(b)) for a in words for b in words if one_edit_apart(a, b)}
    assert len(found) == len(expected) and set(found) == expected


def test_forms_and_roots(spark):
    counts = {"colour": 1000, "color": 900, "colouur": 100, "colouurr": 6, "colourr": 90, "letter": 5, "better": 5, "Lettér": 4}
    texts = [(w, "x", 1) for w, n in counts.items() for _ in range(n)] + [(None, "x", 1), ("", "x", 1), ("seldom", "x", 1)]
    df = spark.createDataFrame(texts, "body string, word string, n int")
    rows = {r["word"]: tuple(r)[1:] for r in group_spellings(df, "body").collect()}
    assert rows == {
        "colour": (None, "colour", 1000, 2, None),
        "colouur": ("colour", "colour", 100, 3, 1000),
        "colouurr": ("colouur", "colour", 6, 2, 100),
        "colourr": ("colour", "colour", 90, 3, 1000),
        "letter": (None, "letter", 5, 1, None),
        "better": (None, "better", 5, 1, None),
    }
    assert group_spellings(df.where("false"), "body").count() == 0
    with pytest.raises(ValueError):
        group_spellings(df, "body", times=1)
