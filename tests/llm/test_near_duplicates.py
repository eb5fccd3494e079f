"""Near-duplicate groups against brute force over all pairs, on delivered and on made-up texts."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pitwall.llm import near_duplicates as nd


def brute(texts: dict[int, str | None], words: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in texts.items():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        runs = [tuple(w[k : k + words]) for k in range(len(w) - words + 1)]
        sets[i] = set(runs if len(w) >= words else [tuple(w)] if w else [])
    group = {i: i for i in texts}
    holders: dict[tuple, list[int]] = {}
    for i in sorted(sets):
        shared: dict[int, int] = {}
        for run in sets[i]:
            for j in holders.setdefault(run, []):
                shared[j] = shared.get(j, 0) + 1
            holders[run].append(i)
        for j, both in shared.items():
            if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in texts}


def found(df, *args):
    rows = nd.near_duplicates(df, "id", "text", *args).collect()
    assert all(r["kept"] == (r["id"] == r["component_id"]) for r in rows)
    return {r["id"]: (r["n_shingles"], r["component_id"]) for r in rows}


@pytest.mark.parametrize("words,percent", [(3, 85), (5, 80)])
def test_delivered_documents(spark, data_root, words, percent):
    df = spark.read.parquet(f"{data_root}/odd/documents.parquet").withColumnRenamed("doc_id", "id")
    texts = {r["id"]: r["text"] for r in df.select("id", "text").collect()}
    assert found(df, words, percent) == brute(texts, words, percent)


def test_large_group_of_variants_and_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(1)
    base = [f"w{k}" for k in range(150)]
    texts = {0: None, 1: "", 2: " \t", 3: "One", 4: "one", 5: "one two", 6: "x" * 100_000}
    for i in range(7, 160):
        words = list(base)
        for k in rng.integers(0, 150, rng.integers(0, 8)):
            words[k] = f"v{rng.integers(5)}"
        texts[i] = " ".join(words)
    df = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "id long, text string, component string")
    assert found(df, 3, 85) == brute(texts, 3, 85)
    assert found(df.limit(0), 3, 85) == {}
