"""Removed passages against a plain count of every string, on delivered and on made-up texts."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import repeated_passages as rp


def brute(texts: dict[int, str | None], length: int) -> dict[int, tuple]:
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(hash(b[k : k + length]) for b in data.values() for k in range(len(b) - length + 1))
    result = {}
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for k in range(len(b) - length + 1):
            if seen[hash(b[k : k + length])] > 1:
                gone[k : k + length] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        runs = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        result[i] = (len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return result


def found(df, length):
    rows = rp.remove_repeated_passages(df, "doc_id", "text", length)
    assert rows.columns[: len(df.columns)] == df.columns
    return {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in rows.collect()}


def test_delivered_documents(spark, data_root):
    df = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    assert found(df, 400) == brute({r["doc_id"]: r["text"] for r in df.collect()}, 400)


def test_made_up_texts(spark, monkeypatch):
    monkeypatch.setattr(rp, "TASK_ENTRIES", 20)
    rng = np.random.default_rng(7)
    word = lambda: "".join(rng.choice(list("abcdé"), rng.integers(1, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    passages = [text(n) for n in (20, 25, 30, 60, 300)]
    texts = {0: None, 1: "", 2: "x" * 3000, 3: "ab" * 900, 4: "x" * 149, 5: "x" * 150, 6: passages[4], 7: passages[4]}
    for i in range(8, 80):
        parts = [text(rng.integers(0, 40)) for _ in range(rng.integers(1, 4))]
        for _ in range(rng.integers(0, 4)):
            p = passages[rng.integers(5)]
            a = int(rng.integers(0, 30))
            parts.insert(int(rng.integers(0, len(parts) + 1)), p[a : len(p) - int(rng.integers(0, 30))])
        texts[i] = " ".join(parts)
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert found(df, 150) == brute(texts, 150)
    assert found(df.limit(0), 150) == {}
    with pytest.raises(ValueError):
        rp.remove_repeated_passages(df, "doc_id", "text", 10)


def test_phrases_do_not_depend_on_the_step(monkeypatch):
    data = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    data[1000:2000] = 97
    at_once = rp.phrases_of(data, 400)
    monkeypatch.setattr(rp, "_STEP", 333)
    assert all((a == b).all() for a, b in zip(at_once, rp.phrases_of(data, 400)))


def test_strings_of_words(spark, monkeypatch):
    monkeypatch.setattr(rp, "TASK_ENTRIES", 20)
    rng = np.random.default_rng(8)
    passages = [[f"p{k}w{i}" for i in range(60)] for k in range(4)]
    texts = {0: None, 1: " ", 2: "x " * 300}
    for i in range(3, 90):
        parts = [str(n) for n in rng.integers(0, 10**9, rng.integers(0, 40))]
        for _ in range(rng.integers(0, 4)):
            a = int(rng.integers(0, 30))
            parts += [*passages[rng.integers(4)][a : a + int(rng.integers(10, 60))], str(rng.integers(10**9))]
        texts[i] = "".join(w.upper() * (i % 2) + w * (1 - i % 2) + str(rng.choice([" ", "\n", "  "])) for w in parts)
    words = {i: (t or "").lower().split() for i, t in texts.items()}
    seen = Counter(tuple(w[k : k + 20]) for w in words.values() for k in range(len(w) - 19))
    left = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 19) if seen[tuple(w[k : k + 20])] > 1 for j in range(20)}
        left[i] = [x for k, x in enumerate(w) if k not in gone]
    df = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = rp.remove_repeated_passages(df, "doc_id", "text", 20, rp.WORDS).collect()
    assert {r["doc_id"]: (r["text"] or "").lower().split() for r in rows} == left
    assert sum(map(len, left.values())) < 0.8 * sum(map(len, words.values()))


def test_other_columns_keep_their_names_and_values(spark):
    names = ["hits", "hit", "id", "row", "mark", "_bits", "_bucket", "shared"]
    text = "one line that is long enough to be found again " * 5
    df = spark.createDataFrame(
        [(i, text if i % 2 else f"{i}", *[f"{name}{i}" for name in names]) for i in range(6)], ["doc", "text", *names]
    )
    rows = rp.remove_repeated_passages(df, "doc", "text", 150).collect()
    assert sorted(tuple(r[n] for n in names) for r in rows) == sorted(tuple(f"{n}{i}" for n in names) for i in range(6))
    assert {r["doc"]: r["text"] for r in rows} == {i: "" if i % 2 else f"{i}" for i in range(6)}
