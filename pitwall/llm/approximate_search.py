"""Approximate search for the nearest vectors by cosine.

Vectors are dealt into lists by their nearest centre, and a query looks into the lists whose
centres are nearest to it. Inside a list, vectors are compared in a random rotation, a block of
columns at a time: after each block the partial distance, scaled up to all columns, is tested
against the query's current bound, and candidates that are farther with high confidence are
abandoned. What remains is scored exactly on the original vectors.

Centres, and the number of lists to look into, are fitted on a bounded sample: the number is the
smallest that finds ``recall`` of the sample's true neighbours. Every row is indexed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import staged
from pitwall.llm.vector_tiles import best_in_rows, top_k, usable

_QUERIES_AT_ONCE = 128
_PAIRS_AT_ONCE = 100_000
_WIDER = 8  # times as many lists for queries that found too few vectors
_DOUBT = 2.1  # width of the test: larger abandons less


@dataclass
class ListIndex:
    """Centres of the lists by dimension, and how many of the nearest ones a query looks into."""

    centres: dict[int, np.ndarray]
    probes: dict[int, int]


def _unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)  # keeps squares in range
    scaled = vectors / np.where(largest > 0, largest, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-300)


def _fit(units: np.ndarray, lists: int, k: int, recall: float, rounds: int = 12) -> tuple[np.ndarray, int]:
    centres = units[np.linspace(0, len(units) - 1, lists).astype(int)].copy()
    for _ in range(rounds):
        own = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        filled = np.linalg.norm(sums, axis=1) > 0
        centres[filled] = _unit(sums[filled])
    own = (units @ centres.T).argmax(axis=1)
    asking = np.arange(0, len(units), max(1, len(units) // 500))
    near = units[asking] @ units.T
    near[np.arange(len(asking)), asking] = -2
    at, neighbour = best_in_rows(near, k)
    place = np.argsort(np.argsort(-(units[asking] @ centres.T), axis=1), axis=1)
    needed = np.sort(place[at, own[neighbour]])
    return centres, int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1 if len(needed) else 1


def fit_index(rows: DataFrame, k: int, recall: float, sample_rows: int = 20_000, max_lists: int = 256) -> ListIndex:
    """Fit on the ``sample_rows`` rows with the smallest hashes; a list per 64 of them, up to ``max_lists``."""
    order = F.xxhash64("id")
    sample: dict[int, list] = {}
    for row in rows.select(order.alias("h"), "id", "vector").orderBy("h", "id").limit(sample_rows).collect():
        sample.setdefault(len(row["vector"]), []).append(row["vector"])
    centres, probes = {}, {}
    for size, vectors in sample.items():
        lists = min(max_lists, max(1, len(vectors) // 64))
        centres[size], probes[size] = _fit(_unit(np.array(vectors, float)), lists, k, recall)
    return ListIndex(centres, probes)


def _assign(rows: DataFrame, index: ListIndex, wider: int = 0) -> DataFrame:
    """Rows with ``grp``, the number of their list, or once for each of ``wider`` times the lists to look into."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(1)
            sizes = np.diff(column.offsets.to_numpy())
            for size in np.unique(sizes).tolist():
                rows_of = np.flatnonzero(sizes == size)
                part = batch.take(pa.array(rows_of))
                units = _unit(part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(rows_of), size))
                # Lengths that the sample did not hold make one list each.
                centres = index.centres.get(size, np.zeros((1, size)))
                wanted = min(wider * index.probes.get(size, 1), len(centres)) if wider else 1
                lists = np.argsort(-(units @ centres.T), axis=1, kind="stable")[:, :wanted]
                taken = part.take(pa.array(np.repeat(np.arange(len(rows_of)), wanted)))
                numbers = pa.array(lists.ravel() + (size << 20), pa.int64())
                yield pa.RecordBatch.from_arrays([numbers, *taken.columns], names=["grp", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(run, "grp long, id long, vector array<double>")


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b) / np.sqrt(np.einsum("ij,ij->i", a, a) * np.einsum("ij,ij->i", b, b))


def _scan_list(k: int, column_block: int):
    def scan(query_ids, queries, ids, candidates) -> Iterator:
        size = candidates.shape[1]
        turn = np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]
        q_all, c_all = _unit(queries) @ turn, _unit(candidates) @ turn
        primer = np.linspace(0, len(ids) - 1, min(len(ids), 256)).astype(int)
        for a in range(0, len(query_ids), _QUERIES_AT_ONCE):
            q, asking = q_all[a : a + _QUERIES_AT_ONCE], query_ids[a : a + _QUERIES_AT_ONCE]
            # The bound: the k-th distance among a few candidates, none of them the query itself.
            some = np.maximum(2 - 2 * q @ c_all[primer].T, 0)
            some[asking[:, None] == ids[primer]] = np.inf
            bound = np.partition(some, min(k, len(primer)) - 1, axis=1)[:, min(k, len(primer)) - 1]
            if len(primer) < k:
                bound[:] = np.inf
            bound += 1e-9
            first = min(column_block, size)
            part = (
                (q[:, :first] ** 2).sum(axis=1)[:, None] + (c_all[:, :first] ** 2).sum(axis=1)
                - 2 * q[:, :first] @ c_all[:, :first].T
            )
            alive = part * (size / first) <= ((1 + _DOUBT / np.sqrt(first)) ** 2 * bound)[:, None]
            alive &= asking[:, None] != ids
            at, column = np.nonzero(alive)
            found = []
            for b in range(0, len(at), _PAIRS_AT_ONCE):
                row, other = at[b : b + _PAIRS_AT_ONCE], column[b : b + _PAIRS_AT_ONCE]
                distance = part[row, other]
                for d in range(first, size, column_block):
                    end = min(d + column_block, size)
                    distance = distance + ((q[row, d:end] - c_all[other, d:end]) ** 2).sum(axis=1)
                    doubt = 1 + _DOUBT / np.sqrt(end) if end < size else 1.0
                    near = distance * (size / end) <= doubt**2 * bound[row]
                    row, other, distance = row[near], other[near], distance[near]
                found.append((row, other, _cosines(queries[a + row], candidates[other])))
            if found:
                row, other, score = map(np.concatenate, zip(*found, strict=True))
                order = np.lexsort((other, -score, row))
                row, other, score = row[order], other[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                best = place < k
                yield asking[row[best]], ids[other[best]], score[best]

    return scan


def nearest_by_cosine(
    df: DataFrame, id_col: str, vector_col: str, is_query: Column, k: int, recall: float = 0.97, column_block: int = 16
) -> DataFrame:
    """For each query row, ``k`` other rows of largest cosine that were found: query_id, rank, id, score.

    Ties go to smaller ids. Rows whose vector is null, empty, zero or holds null or non-finite
    components take no part, and only vectors of the same length are compared. Rows that share
    a query's id are not among its answers. A query whose lists hold fewer than ``k`` vectors looks
    into more of them, in the end into all.
    """
    vector = F.col("vector")
    rows = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    ).where(F.col("id").isNotNull() & usable(vector) & F.exists(vector, lambda x: x != 0))
    rows = rows.withColumn("vector", vector.cast("array<double>"))
    index = fit_index(rows, k, recall)
    lists, asking, wider, found = _assign(rows, index), rows.where("asks"), 1, None
    while True:
        answers = top_k(lists, _assign(asking, index, wider), k, _scan_list(k, column_block), "double")
        answers = staged(answers, "neighbours")
        full = answers.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
        short = asking.join(full, "id", "left_anti")
        everywhere = all(wider * index.probes[size] >= len(index.centres[size]) for size in index.centres)
        if everywhere or not short.limit(1).count():
            return found.unionAll(answers) if found else answers
        done = answers.join(full, answers["query_id"] == full["id"], "left_semi")
        found = found.unionAll(done) if found else done
        asking, wider = short, wider * _WIDER
