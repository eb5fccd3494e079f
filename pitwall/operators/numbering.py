"""Gap-free sequence numbers over a whole table, computed in parallel.

``ROW_NUMBER() OVER (ORDER BY ...)`` without a partition sends every row to a
single task and counts in 32 bits. Here the rows are range-partitioned on the
full sort key and sorted within each partition, and each row is tagged with its
partition and its position inside it. The tagged rows are written once as
Parquet under the shared checkpoint folder, which fixes the partition
boundaries (range sampling is not repeatable) and survives lost executors.
From that table, each partition's row count is taken (one row per partition),
the running total of those counts gives each partition's offset, and every
row's number is its offset plus its position. Numbers do not depend on how the
staged files are read back. Only the offsets table, one row per partition, is
broadcast.

Because the range key is the complete sort key, a value that holds a large
share of the rows in its leading column is still split across many
partitions; a per-row salt appended as the last key splits even a large group
of identical rows (which are interchangeable, so the result does not change).
Numbers are 64-bit and exact on any row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.workspace import new_folder

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sort_key(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def sequential_id(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``id_name``: 1..N without gaps, ascending on ``order_by`` (NULLs first).

    Rows tied on every key get consecutive numbers in an arbitrary order; pass
    all columns as keys when the numbering must be fully determined.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = df.columns
    salted = df.withColumn("_salt", F.monotonically_increasing_id())
    keys = [_sort_key(c) for c in order_by] + [F.col("_salt")]
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _ROW_BITS)
    staged_path = new_folder(spark, "numbering")
    (
        salted.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .select(part.alias("_part"), position.alias("_pos"), *columns)
        .write.parquet(staged_path)
    )
    staged = spark.read.parquet(staged_path)
    counts = staged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    return staged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint").alias(id_name), *columns
    )


def sequential_id_window(df: DataFrame, order_by: Sequence[str | Column], id_name: str) -> DataFrame:
    """The single-task form (a plain window); kept for comparison on small inputs."""
    w = Window.orderBy(*[_sort_key(c) for c in order_by])
    return df.select(F.row_number().over(w).cast("bigint").alias(id_name), *df.columns)
