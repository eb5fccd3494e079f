"""Compare vectors in tiles: blocks of queries against blocks of candidates of the same group.

A group is whatever keeps comparable vectors together: a dimension, or a list of an index. A
large group is cut into many blocks by a hash of the id, so that no task holds more than one
block of either side. Each tile keeps the best candidates of each query, and the partial lists
are merged in a tree, so no query's lists meet in one place before they are short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
FAN_IN = 16


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    finite = F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    )
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def _blocks(vectors: DataFrame) -> DataFrame:
    """One row per block: group, chunk, the ids in ascending order and their vectors as doubles."""
    sizes = vectors.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("chunks"))
    cut = vectors.join(sizes, "grp").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))

    def block(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        ids = rows["id"].to_numpy()
        order = np.argsort(ids, kind="stable")
        flat = rows["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        matrix = flat.astype(float).reshape(len(ids), -1)[order]
        return pa.table({
            "grp": pa.array([rows["grp"][0].as_py()], pa.int64()),
            "chunk": pa.array([rows["chunk"][0].as_py()], pa.int64()),
            "chunks": pa.array([rows["chunks"][0].as_py()], pa.int64()),
            "ids": pa.array([ids[order].tobytes()], pa.binary()),
            "matrix": pa.array([matrix.tobytes()], pa.binary()),
        })

    return cut.groupBy("grp", "chunk").applyInArrow(
        block, "grp long, chunk long, chunks long, ids binary, matrix binary"
    )


def best_in_rows(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the k largest scores of each row, ties going to smaller columns."""
    k = min(k, scores.shape[1])
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, [scores.shape[1] - k]]
    above, level = scores > edge, scores == edge
    missing = k - above.sum(axis=1, keepdims=True)
    return np.nonzero(above | (level & (np.cumsum(level, axis=1) <= missing)))


Scan = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]


def top_k(candidates: DataFrame, queries: DataFrame, k: int, scan: Scan, score_type: str) -> DataFrame:
    """The k best candidates of each query: query_id, rank from 1, id, score; ties go to smaller ids.

    Both tables have grp long, id long and vector array<double>. ``scan`` gets the ids and
    vectors of a query block and of a candidate block and yields (query ids, ids, scores) that
    hold at least each query's k best of the block.
    """
    answers = _blocks(candidates)
    asked = _blocks(queries).select("grp", F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"))
    chunks = candidates.groupBy("grp").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("chunks"))
    spread = asked.join(chunks, "grp").select(
        "grp", "q_ids", "q_matrix", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("chunk")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                block = {name: batch.column(i)[tile].as_py() for i, name in enumerate(batch.schema.names)}
                sides = []
                for ids, matrix in (("q_ids", "q_matrix"), ("ids", "matrix")):
                    numbers = np.frombuffer(block[ids], np.int64)
                    sides += [numbers, np.frombuffer(block[matrix], float).reshape(len(numbers), -1)]
                for query_ids, ids, scores in scan(*sides):
                    yield pa.RecordBatch.from_pydict({
                        "query_id": query_ids, "node": np.full(len(ids), block["node"], np.int64), "id": ids,
                        "score": scores,
                    })

    tiles = answers.drop("chunks").join(spread, ["grp", "chunk"]).select(
        F.pmod(F.xxhash64("grp", "chunk"), F.lit(1 << 30)).alias("node"), "q_ids", "q_matrix", "ids", "matrix"
    )
    lists = tiles.mapInArrow(run, f"query_id long, node long, id long, score {score_type}")
    nodes = chunks.agg(F.sum("chunks")).first()[0] or 1
    while True:
        nodes = -(-nodes // FAN_IN)
        best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "id"))), 1, k)
        merged = lists.groupBy("query_id", (F.col("node") % nodes).alias("node")).agg(best.alias("best"))
        found = merged.select("query_id", "node", F.posexplode("best").alias("place", "hit"))
        lists = found.select("query_id", "node", F.col("hit.id").alias("id"), (-F.col("hit.s")).alias("score"), "place")
        if nodes == 1:
            return lists.select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "id", "score")
