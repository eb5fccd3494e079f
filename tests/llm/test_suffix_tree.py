"""Likelihoods: word scores against a plain count, tree scores against a plain walk, held-out gain."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from pitwall.llm import jobs, suffix_tree


def tokens(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def test_documents(spark, data_root):
    tables = f"{data_root}/odd"
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    held = {i: zlib.crc32(str(i).encode()) % 5 == 1 for i in texts}
    counts = Counter(t for i, text in texts.items() if not held[i] for t in tokens(text))
    total = sum(counts.values())
    rows = {r["doc_id"]: r for r in jobs.document_likelihood(spark, tables).collect()}
    assert set(rows) == set(texts)
    for i, text in texts.items():
        own = tokens(text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["train_tokens"]) == (held[i], len(own), total)
        assert r["n_known"] == sum(t in counts for t in own)
        assert r["base_score"] == pytest.approx(base, rel=1e-9)
        assert r["score"] < 0
    # Few documents to learn from: the tree, which spells unseen words, comes close to the word score,
    # which does not. Both are far better than guessing bytes.
    fresh = [r for r in rows.values() if r["held_out"]]
    assert sum(r["score"] for r in fresh) > 1.15 * sum(r["base_score"] for r in fresh)


def test_tree_follows_the_longest_retained_context(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree, "_STEP", 4096)
    rng = np.random.default_rng(2)
    texts = [" ".join(rng.choice(["ab", "abc", "CAB", "é"], rng.integers(0, 2000))) for _ in range(6)] + [None, " "]
    df = spark.createDataFrame([(t,) for t in texts], "body string")
    tree = suffix_tree.fit_suffix_tree(df, "body")
    assert len(tree.logs) > 10
    walked = []
    for text in texts:
        state, total = 0, 0.0
        line = suffix_tree._START + " ".join(t for t in tokens(text) if t).encode() + b"\n"
        for k, byte in enumerate(line):
            total += float(tree.logs[state, tree.column[byte]]) if k >= suffix_tree.DEPTH else 0
            state = tree.follow[state, tree.column[byte]]
        walked.append(total)
    assert np.allclose(tree.scores(texts), walked, rtol=1e-5)
    sums = (10.0 ** tree.logs[:, tree.column].astype(float)).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (1, None)], "id long, score string")
    tree = suffix_tree.fit_suffix_tree(df.limit(0), "score")
    rows = suffix_tree.score_texts(df, "id", "score", tree, suffix_tree.count_words(df.limit(0), "score")).collect()
    assert sorted(r["n_tokens"] for r in rows) == [1, 3] and all(r["n_known"] == 0 for r in rows)
    assert max(r["score"] for r in rows) == pytest.approx(-math.log10(256), rel=1e-5)
