"""Streaming jobs over lap-time files as they arrive.

Sources are file folders read with a declared schema; every job keeps its
progress in a checkpoint folder and runs with ``availableNow``, processing what
has arrived in bounded micro-batches and stopping. Rerunning with the same
checkpoint resumes after the last committed batch, so a stopped job restarts
without losing or repeating rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pitwall.operators.partitioning import partition_by_rows
from pitwall.plans.lake import LOAD, append_table
from pitwall.streaming.changelog import batch_writer, current

LAP_KEY = ["raceId", "driverId", "lap"]
CAR = ["raceId", "driverId"]


def read_files(
    spark: SparkSession, source: str, schema: T.StructType, fmt: str = "parquet", files_per_batch: int = 1000
) -> DataFrame:
    """A stream of the rows of files arriving in ``source``."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(source)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


@dataclass(frozen=True)
class Compared:
    """Arriving rows, and what a batch of them adds to a table in view of all that came before.

    ``added`` gets the batch, its number, the rows that earlier batches added (None if there is no table
    yet) and a folder of its own. What was seen before is thus read from tables, which Spark sorts and
    spills, and not held in a streaming operator's memory for each row ever seen. A batch costs a pass
    over the earlier ones, so many rows should arrive in few batches.
    """

    arriving: DataFrame
    added: Callable[[DataFrame, int, DataFrame | None, str], DataFrame]


def append_to_table(
    stream: DataFrame | Compared, table: str, checkpoint: str, fmt: str = "parquet"
) -> StreamingQuery:
    """Append every arriving row, or what it adds, to a table exactly once, beside whatever batch loads append to it.

    Each micro-batch is a load of its own, named after the stream's checkpoint and the batch's
    number. A batch that is replayed after a stop therefore replaces its own earlier attempt. The
    table is created if absent.
    """
    stream_name = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]

    def append(batch: DataFrame, batch_id: int) -> None:
        load = f"{stream_name}-{batch_id}"
        if isinstance(stream, Compared):
            spark, earlier = batch.sparkSession, None
            if spark.catalog.tableExists(table):
                earlier = spark.table(table).where(F.col(LOAD).startswith(f"{stream_name}-") & (F.col(LOAD) != load))
            batch = stream.added(batch, batch_id, earlier, f"{checkpoint.rstrip('/')}_arrived")
        append_table(batch, table, fmt, load=load)

    arriving = stream.arriving if isinstance(stream, Compared) else stream
    return _run(
        arriving.writeStream.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(append)
        .start()
    )


def dedup_laps(stream: DataFrame) -> Compared:
    """Each car's lap once, however late a repeat arrives."""
    return Compared(stream, _laps_not_added)


def _laps_not_added(batch: DataFrame, batch_id: int, earlier: DataFrame | None, folder: str) -> DataFrame:
    """The laps of a batch, each once, without those that earlier batches added.

    A car's laps stay together, so that its repeated values take little room in the shuffle and the table.
    """
    values = [c for c in batch.columns if c not in LAP_KEY]
    rows = batch.select(*LAP_KEY, F.struct(*values).alias("row"), F.lit(False).alias("known"))
    if earlier is not None:
        nothing = F.lit(None).cast(rows.schema["row"].dataType)
        rows = rows.unionByName(earlier.select(*LAP_KEY, nothing.alias("row"), F.lit(True).alias("known")))
    laps = partition_by_rows(rows, CAR).groupBy(*LAP_KEY).agg(
        F.max("row").alias("row"), F.max("known").alias("known")
    )
    return laps.where(~F.col("known")).select(*LAP_KEY, "row.*").select(*batch.columns)


def latest_positions(stream: DataFrame) -> DataFrame:
    """Per car and race: highest lap seen so far and the position at that lap."""
    latest = F.max(F.struct(F.col("lap"), F.col("position")))
    return stream.groupBy("raceId", "driverId").agg(latest.alias("_l")).select(
        "raceId", "driverId", F.col("_l.lap").alias("last_lap"), F.col("_l.position").alias("position")
    )


def run_changelog(
    aggregate: DataFrame,
    changelog: str,
    checkpoint: str,
    keys: list[str] | None = None,
    snapshot_every: int | None = None,
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an idempotent changelog.

    With ``keys`` and ``snapshot_every``, the current table is snapshotted every
    ``snapshot_every`` batches so later reads stay bounded.
    """
    writer = batch_writer(changelog, keys, aggregate.columns, snapshot_every)
    return _run(
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(writer)
        .start()
    )


def latest_positions_table(spark: SparkSession, changelog: str) -> DataFrame:
    return current(spark, changelog, CAR, [*CAR, "last_lap", "position"])
