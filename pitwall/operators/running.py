"""Running totals and maxima within groups, without a group in one task.

A window ``PARTITION BY group ORDER BY order`` sends every row of a group to
one task, so one very large group (one driver racing in every race of a
season, one season holding most races) becomes one long sort. Here rows of
equal (group, order) are first combined; the combined rows are
range-partitioned on (group, order), so a large group spans many partitions,
and staged as Parquet tagged with their partition (which fixes the sampled
boundaries). Each partition computes running values per group locally; each
(partition, group) pair contributes its total, and the running combination of
those totals over earlier partitions is the offset added to every local value.
Only sums and maxima are supported, since both combine associatively.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.workspace import new_folder

_COMBINE = {"sum": F.sum, "max": F.max}


def _merge(kind: str, offset: Column, local: Column) -> Column:
    if kind == "sum":
        return F.coalesce(offset, F.lit(0)) + local
    return F.when(offset.isNull(), local).otherwise(F.greatest(offset, local))


def running_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, tuple[Column, str]],
    num_partitions: int | None = None,
) -> DataFrame:
    """One row per (group, order) value with each ``values`` entry accumulated up to and including it.

    ``values`` maps an output name to (expression, "sum" or "max"). Rows with
    equal group and order values are peers and share their running value.
    """
    spark = df.sparkSession
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group, *order]
    combined = df.groupBy(*keys).agg(*[_COMBINE[kind](expr).alias(name) for name, (expr, kind) in values.items()])
    staged_path = new_folder(spark, "running")
    (
        combined.repartitionByRange(parts, *[F.col(c).asc_nulls_first() for c in keys])
        .select(F.spark_partition_id().alias("_part"), *keys, *values)
        .write.parquet(staged_path)
    )
    staged = spark.read.parquet(staged_path)
    local_window = (
        Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = staged.select(
        "_part", *keys, *[_COMBINE[kind](name).over(local_window).alias(name) for name, (_, kind) in values.items()]
    )
    totals = staged.groupBy("_part", *group).agg(
        *[_COMBINE[kind](name).alias(name) for name, (_, kind) in values.items()]
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *group, *[_COMBINE[kind](name).over(earlier).alias(f"_off_{name}") for name, (_, kind) in values.items()]
    )
    return local.join(offsets, ["_part", *group]).select(
        *keys, *[_merge(kind, F.col(f"_off_{name}"), F.col(name)).alias(name) for name, (_, kind) in values.items()]
    )
