"""Driver ratings from race outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.pagerank import pagerank_by_place


def finishing_places(results: DataFrame) -> DataFrame:
    """One row per (race, driver): the driver's best finishing order in that race."""
    return (
        results.dropDuplicates(["resultId"])
        .groupBy("raceId", "driverId")
        .agg(F.min("positionOrder").alias("place"))
    )


def driver_pagerank(results: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of drivers over "finished behind" links, one unit per race and pair."""
    return pagerank_by_place(finishing_places(results), "raceId", "driverId", "place", damping, tolerance)
