"""Periodic runs against a comparison of every lag, and the operator on odd tables."""

from __future__ import annotations

import random

import numpy as np

from pitwall.llm.word_runs import find_runs, periodic_runs


def every_lag(words: list[int], least: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_equals_a_comparison_of_every_lag():
    rng = random.Random(5)
    total = 0
    for _ in range(600):
        texts = []
        for _ in range(rng.randint(1, 4)):
            kinds = rng.choice([1, 2, 3, 5, 20])
            text = [rng.randrange(kinds) for _ in range(rng.randint(0, 60))]
            text += ([rng.randrange(kinds) for _ in range(rng.randint(1, 20))] * 9)[: rng.randint(0, 70)]
            texts.append(text + text[: rng.randint(0, 40)])
        least = rng.choice([2, 5, 12])
        edges = np.cumsum([0, *map(len, texts)])
        words = np.array([w for text in texts for w in text], np.int64)
        expected = [
            (s + edges[k], e + edges[k], q) for k, text in enumerate(texts) for s, e, q in every_lag(text, least)
        ]
        assert [tuple(r) for r in find_runs(words, edges, least).tolist()] == expected
        total += len(expected)
    assert total > 1000


def test_very_long_repetitive_texts():
    assert find_runs(np.zeros(400_000, np.int64), np.array([0, 400_000])).tolist() == [[0, 400_000, 1]]
    assert find_runs(np.arange(400_000) % 150_001, np.array([0, 400_000])).tolist() == [[0, 400_000, 150_001]]


def test_odd_rows(spark):
    line = "one line\tthat repeats\n"
    rows = [(1, "so " + line * 4 + "ends"), (1, "so " + line * 4 + "ends"), (None, None), (2, ""), (3, " \n "), (4, "a " * 11)]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], "id long, body string, runs string, collapsed int")
    found = sorted(map(str, (tuple(r) for r in periodic_runs(df, "id", "body").collect())))
    run = "[Row(start=1, length=16, period=4)]"
    assert found == sorted(
        [f"(1, {run}, 'so one line that repeats ends')"] * 2
        + ["(None, [], '')", "(2, [], '')", "(3, [], '')", f"(4, [], '{' '.join('a' * 11)}')"]
    )
    assert periodic_runs(df.where("false"), "id", "body").count() == 0
