"""Hash partitions whose number follows the number of rows.

With a fixed number of partitions a task's sorts and hash tables grow with the table, and
Spark joins small shuffled blocks again by their compressed size, which says little about the
memory of narrow rows. Here a partition holds about ``ROWS_PER_TASK`` rows, however many there are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000


def partitions_for(spark: SparkSession, rows: int) -> int:
    """As many partitions as the session shuffles to, or more if they would hold over ``ROWS_PER_TASK`` rows."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


def partition_by_rows(df: DataFrame, columns: Sequence[str], counted: DataFrame | None = None) -> DataFrame:
    """``df`` hash-partitioned by ``columns``, with about ``ROWS_PER_TASK`` rows in a partition, or fewer.

    ``counted`` names a frame with at least as many rows that is cheaper to count, such as the table
    that ``df`` comes from: Parquet keeps its number of rows in the footers.
    """
    rows = (df if counted is None else counted).count()
    if rows <= ROWS_PER_TASK:
        return df.repartition(*columns)
    return df.repartition(partitions_for(df.sparkSession, rows), *columns)
