"""Streams of pit stops: counts in ten-minute windows of the stop clock, and stops with their laps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.temporal import clock_parts
from pitwall.operators.partitioning import partition_by_rows
from pitwall.plans.laps import LAP_KEY
from pitwall.streaming.changelog import BATCH, current
from pitwall.streaming.laps import Compared

WINDOW_MINUTES = 10


def clock_window_start(clock: str = "time", minutes: int = WINDOW_MINUTES) -> F.Column:
    """``HH:mm:ss`` of the window holding a clock, rounded down to ``minutes``; NULL when invalid."""
    hour, minute, second, three = clock_parts(clock)
    valid = three & hour.between(0, 23) & minute.between(0, 59) & (second >= 0) & (second < 60)
    floor = F.floor(minute / minutes) * minutes
    return F.when(valid, F.format_string("%02d:%02d:00", hour, floor.cast("int")))


def pit_stop_windows(stream: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Distinct stops per race and clock window; no stop is dropped as late."""
    stops = (
        stream.select("raceId", "driverId", "stop", clock_window_start("time", minutes).alias("window_start"))
        .where(F.col("window_start").isNotNull())
        .dropDuplicates(["raceId", "driverId", "stop", "window_start"])
    )
    return stops.groupBy("raceId", "window_start").agg(F.count(F.lit(1)).alias("stops"))


WINDOW_KEY = ["raceId", "window_start"]


def pit_stop_windows_table(spark: SparkSession, changelog: str) -> DataFrame:
    return current(spark, changelog, WINDOW_KEY, [*WINDOW_KEY, "stops"])


STOP_KEY = ["raceId", "driverId", "stop"]


def stops_with_laps(pit_stops: DataFrame, lap_times: DataFrame) -> Compared:
    """Each pit stop with the lap it was made on, both arriving as streams, whichever comes first.

    Repeats count once. A stop or lap waits for the other however long that takes, so all that arrives is kept.
    """
    stops = pit_stops.select(
        *LAP_KEY, "stop", "milliseconds", F.lit(None).cast("int").alias("position"), F.lit(True).alias("stopped")
    )
    laps = lap_times.select(
        *LAP_KEY, F.lit(None).cast("int").alias("stop"), "milliseconds", "position", F.lit(False).alias("stopped")
    )
    return Compared(stops.unionByName(laps), _stops_matched_now)


def _stops_matched_now(batch: DataFrame, batch_id: int, earlier: DataFrame | None, folder: str) -> DataFrame:
    """The stops whose own first arrival or that of their lap, whichever is later, is in this batch."""
    batch.write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
    arrived = batch.sparkSession.read.parquet(folder).where(F.col(BATCH) <= batch_id)
    first_stop = F.min(F.struct(BATCH, "lap", F.col("milliseconds").alias("stop_ms")))
    stops = arrived.where("stopped").groupBy(*STOP_KEY).agg(first_stop.alias("s")).select(
        *STOP_KEY, "s.lap", "s.stop_ms", F.col(f"s.{BATCH}").alias("stop_batch")
    )
    first_lap = F.struct(BATCH, F.col("milliseconds").alias("lap_ms"), "position")
    laps = arrived.where("not stopped").select(*LAP_KEY, first_lap.alias("l"))
    stops, laps = (partition_by_rows(rows, LAP_KEY, counted=arrived) for rows in (stops, laps))
    matched = stops.join(laps, LAP_KEY).groupBy(*STOP_KEY, "lap", "stop_ms", "stop_batch").agg(F.min("l").alias("l"))
    return matched.where(F.greatest("stop_batch", f"l.{BATCH}") == batch_id).select(
        *STOP_KEY, "lap", "stop_ms", "l.lap_ms", "l.position"
    )
