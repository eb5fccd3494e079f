"""Season-partitioned exports of result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def export_by_season(df: DataFrame, folder: str) -> None:
    """Write ``df`` to one subfolder per ``year``, replacing whatever the folder held.

    Rows are brought together by year before the write, and seasons larger than
    the session's advisory partition size are split, so the number of writing
    tasks follows the data and each writes few season folders. Rows without a year go to Spark's default partition.
    """
    (
        df.hint("rebalance", "year")
        .write.mode("overwrite")
        .partitionBy("year")
        .parquet(folder)
    )


def read_export(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Read an export back, ``year`` taken from the subfolder names."""
    return spark.read.parquet(folder).select(*columns)
