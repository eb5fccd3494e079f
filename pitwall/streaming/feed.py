"""The results feed as a stream of corrections upserted into the results table.

Each micro-batch is parsed, lines that name no result are set aside in a
quarantine folder (one folder per batch, overwritten on replay), and its
winning versions are merged into the results table. The table keeps each
row's version (received_at, path, line_no), and a merge only replaces a row
with a version that wins over it, so replays and out-of-order files leave the
same table. The table is bucketed by resultId, so a batch rewrites only the
buckets its results fall in.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall.plans.corrections import (
    FIELDS,
    VERSION,
    feed_versions,
    parse_feed,
    unusable_lines,
    versioned_results,
)
from pitwall.plans.lake import upsert_table

__all__ = ["FIELDS", "run_feed_upsert", "start_table", "upsert_batch"]

def upsert_batch(spark: SparkSession, target: str, quarantine: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging one batch of feed lines into the keyed ``target``."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        unusable_lines(lines).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        upsert_table(spark, feed_versions(parse_feed(lines)), target, ["resultId"], fmt, VERSION)
        lines.unpersist()

    return apply


def start_table(spark: SparkSession, results: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Create the keyed results table the feed is merged into."""
    return upsert_table(spark, versioned_results(results), target, ["resultId"], fmt, VERSION)


def run_feed_upsert(stream: DataFrame, spark: SparkSession, target: str, quarantine: str, checkpoint: str):
    query = (
        stream.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(upsert_batch(spark, target, quarantine))
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
