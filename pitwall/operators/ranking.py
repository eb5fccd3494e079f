"""Competition ranking within groups without sorting a whole group in one task.

A row's rank is 1 + the number of rows of its group with a strictly better
key, so equal keys share a rank and the next rank skips. Rows are first
reduced to their distinct keys with counts (a map-side aggregation); the
running count of better keys is then taken over each group's distinct keys,
whose number is bounded by the range of key values rather than by the number
of rows; finally each row takes its key's rank by an equi-join on the group
and key columns. The rows are staged once before that: computing them twice
could add floating-point totals in another order, and then the keys of the two
sides would not be equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.workspace import new_folder


def competition_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], key: Sequence[str], rank_name: str
) -> DataFrame:
    """Add ``rank_name``: 1 + rows of the same group whose ``key`` sorts strictly before by ``order``.

    ``key`` names the columns ``order`` sorts on; NULL keys are compared as
    equal to each other, as in ``rank()``.
    """
    staged = new_folder(df.sparkSession, "ranking")
    df.write.parquet(staged)
    df = df.sparkSession.read.schema(df.schema).parquet(staged)
    counts = df.groupBy(*group, *key).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select(
        *group, *key, (F.lit(1) + F.coalesce(F.sum("_n").over(before), F.lit(0))).cast("int").alias(rank_name)
    )
    on = [df[c].eqNullSafe(ranks[c]) for c in (*group, *key)]
    return df.join(ranks, on, "inner").select(df["*"], ranks[rank_name])
