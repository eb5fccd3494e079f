"""Idempotent per-batch changelogs for streaming aggregates, with snapshots.

Without a transactional table format, a stateful stream in update mode emits
the new value of every key it changed in a micro-batch. Each batch is written
to its own folder ``batch=<id>`` with overwrite, so a batch replayed after a
failure replaces its own earlier attempt instead of adding to it. The current
table is the latest emitted value of every key.

Every ``snapshot_every`` batches the current table is also written as a
snapshot ``upto=<id>`` beside the changelog. Reading the current table then
takes the newest snapshot plus only the batches after it (pruned by the
``batch`` partition column), so reads do not grow with the stream's history.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch"
UPTO = "upto"


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def batch_writer(
    path: str,
    keys: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
    snapshot_every: int | None = None,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch's changed keys to ``path``.

    With ``keys``, ``columns`` and ``snapshot_every``, a snapshot of the current
    table is written after every ``snapshot_every``-th batch.
    """
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/{BATCH}={batch_id}")
        if snapshot_every and keys and columns and (batch_id + 1) % snapshot_every == 0:
            snapshot(batch.sparkSession, base, keys, columns, batch_id)

    return write


def _latest_snapshot(spark: SparkSession, path: str) -> tuple[DataFrame | None, int]:
    try:
        snaps = spark.read.parquet(_snapshots(path))
    except AnalysisException:
        return None, -1
    upto = snaps.agg(F.max(UPTO)).first()[0]
    if upto is None:
        return None, -1
    return snaps.where(F.col(UPTO) == upto).drop(UPTO), int(upto)


def current(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The latest emitted row of every key: the newest snapshot plus the batches after it."""
    base, upto = _latest_snapshot(spark, path)
    log = spark.read.parquet(path).where(F.col(BATCH) > upto).select(*columns, BATCH)
    if base is not None:
        log = base.select(*columns).withColumn(BATCH, F.lit(upto).cast(log.schema[BATCH].dataType)).unionByName(log)
    values = [c for c in columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*columns)


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], columns: Sequence[str], upto: int) -> None:
    """Write the current table as of batch ``upto`` as a snapshot (overwriting a replayed one)."""
    state = current(spark, path, keys, columns)
    state.write.mode("overwrite").parquet(f"{_snapshots(path)}/{UPTO}={upto}")
