"""The rows before and after each row of a group, without a group in one task.

``lag`` and ``lead`` over a group sort the whole group in one task. Here rows are
range-partitioned on (group, order), so a large group spans many partitions, and
staged as Parquet tagged with their partition, which fixes the sampled boundaries.
Neighbours within a partition come from a window over the partition; those across
a boundary from a table with the first and last row of each partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.workspace import new_folder


def with_neighbours(
    df: DataFrame, group: Sequence[str], order: Sequence[str], columns: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """``df`` with structs ``previous`` and ``following``: ``columns`` of the rows beside it in its group.

    Rows are ordered by ``order``, NULLs first, which must tell the rows of a group apart. At the
    ends of a group the struct is NULL.
    """
    spark = df.sparkSession
    keys = [F.col(c).asc_nulls_first() for c in (*group, *order)]
    path = new_folder(spark, "neighbours")
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(parts, *keys).withColumn("_part", F.spark_partition_id()).write.parquet(path)
    staged = spark.read.parquet(path)
    row = F.struct(F.struct(*group).alias("group"), F.struct(*order).alias("order"), F.struct(*columns).alias("values"))
    within = Window.partitionBy("_part").orderBy(*keys)
    beside = staged.withColumns({"_before": F.lag(row).over(within), "_after": F.lead(row).over(within)})
    ends = staged.groupBy("_part").agg(F.min(row).alias("first"), F.max(row).alias("last"))
    parts_in_order = Window.orderBy("_part")  # one row per partition
    borders = ends.select(
        "_part", F.lag("last").over(parts_in_order).alias("_last"), F.lead("first").over(parts_in_order).alias("_first")
    )

    def own(neighbour: Column) -> Column:
        return F.when(neighbour["group"].eqNullSafe(F.struct(*group)), neighbour["values"])

    return beside.join(F.broadcast(borders), "_part").select(
        *df.columns,
        own(F.coalesce("_before", "_last")).alias("previous"),
        own(F.coalesce("_after", "_first")).alias("following"),
    )
