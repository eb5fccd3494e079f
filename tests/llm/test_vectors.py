"""Vector searches against dense brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import approximate_search, exact_search, jobs, vector_tiles

ODD = [
    (0, [0.5, -0.25]), (1, [0.5, -0.25]), (2, None), (3, [0.1, float("nan")]), (4, [0.0, 0.0]),
    (5, [1.0, None]), (6, [float("inf"), 1.0]), (7, [-0.5, 0.25]), (8, [0.3]), (10, [0.3, 0.3]), (12, []),
]


def brute(ids, scores, asks, k):
    wanted = {}
    for q in np.flatnonzero(asks):
        order = sorted((i for i in range(len(ids)) if i != q), key=lambda i: (-scores[q][i], ids[i]))[:k]
        wanted[int(ids[q])] = [(int(ids[i]), scores[q][i]) for i in order]
    return wanted


def answers(df, name="id"):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        found.setdefault(r["query_id"], []).append((r[name], r["score"]))
        assert len(found[r["query_id"]]) == r["rank"]
    return found


def delivered(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").select("vec_id", "embedding").collect()
    return np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)


def test_exact_search_equals_brute_force(spark, data_root, monkeypatch):
    monkeypatch.setattr(vector_tiles, "BLOCK_ROWS", 50)
    ids, vectors = delivered(spark, data_root)
    whole = np.floor(256 * vectors).astype(int)
    assert answers(jobs.largest_embedding_products(spark, f"{data_root}/sf0.1"), "vec_id") == brute(
        ids, (whole @ whole.T).tolist(), ids % 50 == 0, 5
    )


def test_approximate_search_finds_the_nearest(spark, data_root):
    ids, vectors = delivered(spark, data_root)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = units @ units.T
    wanted = brute(ids, cosines, ids % 50 == 0, 5)
    found = answers(jobs.nearest_embeddings(spark, f"{data_root}/sf0.1"), "vec_id")
    hits = sum(len({i for i, _ in wanted[q]} & {i for i, _ in found.get(q, [])}) for q in wanted)
    assert hits >= 0.9 * sum(map(len, wanted.values()))
    place = {int(i): n for n, i in enumerate(ids)}
    for q, hits in found.items():
        assert all(abs(score - cosines[place[q], place[i]]) < 1e-12 and i != q for i, score in hits)


@pytest.mark.parametrize("search", ["exact", "approximate"])
def test_odd_vectors(spark, search):
    df = spark.createDataFrame([(*row, "x") for row in ODD], "id long, v array<double>, score string")
    ask = F.col("id") % 2 == 0
    if search == "exact":
        found = answers(exact_search.largest_products(df, "id", "v", ask, 3, 256))
        assert [i for i, _ in found[0]] == [1, 10, 4] and [i for i, _ in found[4]] == [0, 1, 7]
        assert exact_search.largest_products(df.limit(0), "id", "v", ask, 3, 256).count() == 0
        huge = spark.createDataFrame([(0, [1e30]), (1, [1e30]), (2, [-1e30])], "id long, v array<double>")
        assert answers(exact_search.largest_products(huge, "id", "v", ask, 3, 256))[0][0] == (1, 2**63 - 1)
    else:
        found = answers(approximate_search.nearest_by_cosine(df, "id", "v", ask, 3))
        assert [i for i, _ in found[0]] == [1, 10, 7] and set(found) == {0, 10}
        assert approximate_search.nearest_by_cosine(df.limit(0), "id", "v", ask, 3).count() == 0


def test_isolated_queries_look_into_more_lists(spark):
    rng = np.random.default_rng(8)
    crowd = rng.normal(size=(3000, 8)) * 0.05 + np.eye(8)[0]
    vectors = np.concatenate([crowd, -np.eye(8)[:1], -np.eye(8)[:1] + 0.3 * np.eye(8)[1:2]])
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, v array<double>")
    found = answers(approximate_search.nearest_by_cosine(df, "id", "v", F.col("id") >= 2990, 5))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    wanted = brute(np.arange(len(vectors)), units @ units.T, np.arange(len(vectors)) >= 2990, 5)
    assert set(found) == set(wanted) and all(len(hits) == 5 for hits in found.values())
    assert all(found[q][0] == pytest.approx(wanted[q][0]) for q in (3000, 3001))
