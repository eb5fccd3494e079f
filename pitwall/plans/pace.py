"""Pace clusters: cars grouped per race by their typical lap time.

A car's pace is its median timed lap (robust to pit, safety-car and red-flag
laps). Within a race, cars are ordered by pace and a new cluster starts where
the step from the previous car exceeds ``gap`` of the race's best pace. This
one-dimensional gap clustering needs only a per-race ordering, so it runs as
window functions over rows already reduced to one per car.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.plans.laps import distinct_laps


def lap_pace_clusters(lap_times: DataFrame, gap: float = 0.005, accuracy: int = 10000) -> DataFrame:
    """Per race and car: timed laps, median lap, ratio to the race's best median, and pace cluster."""
    cars = (
        distinct_laps(lap_times)
        .where(F.col("milliseconds").isNotNull())
        .groupBy("raceId", "driverId")
        .agg(
            F.count(F.lit(1)).alias("timed_laps"),
            F.percentile_approx("milliseconds", 0.5, accuracy).alias("pace_ms"),
        )
    )
    race = Window.partitionBy("raceId")
    order = Window.partitionBy("raceId").orderBy("pace_ms", "driverId")
    ratio = cars.withColumn("pace_ratio", F.col("pace_ms") / F.min("pace_ms").over(race))
    step = ratio.withColumn(
        "_break", F.when(F.col("pace_ratio") - F.lag("pace_ratio").over(order) > gap, 1).otherwise(0)
    )
    return step.select(
        "raceId",
        "driverId",
        "timed_laps",
        "pace_ms",
        F.col("pace_ratio").cast("double").alias("pace_ratio"),
        (F.lit(1) + F.sum("_break").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .cast("int")
        .alias("cluster"),
    )
