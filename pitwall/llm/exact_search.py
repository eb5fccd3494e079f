"""Exact search for the largest inner products of integer vectors.

Components are scaled and rounded down to integers. Queries and candidates meet as tiles: one
matrix product each, a partial selection per query, and a tree that merges the short lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.vector_tiles import best_in_rows, top_k, usable

_QUERIES_AT_ONCE = 512
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact integer inner products; those beyond 64 bits stop at the largest or smallest long."""
    if np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1] < 2**53:
        return (queries @ candidates.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(queries) @ whole(candidates).T, _LOWEST + 1, _HIGHEST).astype(np.int64)


def largest_products(df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, scale: int) -> DataFrame:
    """For each query row, the ``k`` other rows with the largest inner product: query_id, rank, id, score.

    Each component x counts as floor(scale * x). Ties go to smaller ids; with fewer other rows,
    all are returned. Rows whose vector is null, empty or holds null or non-finite components
    take no part, and only vectors of the same length are compared. Rows that share a query's id
    are not among its answers.
    """
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & usable(F.col("vector")))
    rows = rows.select(F.size("vector").cast("long").alias("grp"), "id", F.col("vector").cast("array<double>"), "asks")

    def scan(query_ids, queries, ids, candidates) -> Iterator:
        candidates = np.floor(scale * candidates)
        for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
            asking = query_ids[a : a + _QUERIES_AT_ONCE]
            scores = _products(np.floor(scale * queries[a : a + _QUERIES_AT_ONCE]), candidates)
            for row in np.flatnonzero(np.isin(asking, ids)):
                scores[row, np.searchsorted(ids, asking[row]) : np.searchsorted(ids, asking[row], "right")] = _LOWEST
            at, column = best_in_rows(scores, k)
            real = scores[at, column] > _LOWEST
            yield asking[at[real]], ids[column[real]], scores[at[real], column[real]]

    return top_k(rows.drop("asks"), rows.where("asks").drop("asks"), k, scan, "long")
