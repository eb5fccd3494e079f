"""PageRank over "finished behind" edges, without materialising the edges.

In every group (a race), each member placed behind another sends one unit of
weight to it. Listing those pairs costs n² rows per race. Instead, for a member
v the rank flowing in from its race is the sum of r(u)/W(u) over the members u
placed behind v, which is the race total minus a running sum in place order:
one window over the race's rows. A member's out-weight W(u) is, likewise, the
count of members placed ahead of it (a rank within the race) summed over races.

Each iteration joins the current ranks (one row per node) to the member rows,
which are cached by node so that they need not move for it, evaluates that window, and sums per node. Ranks are checkpointed to the
shared checkpoint folder every iteration so lineage stays one step long; only
two scalars per iteration (the change and the next dangling mass, taken in one
aggregation) reach the driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.workspace import checkpoint_root


def pagerank_by_place(
    members: DataFrame,
    group: str,
    node: str,
    place: str,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """PageRank of nodes where a node placed behind another in a group links to it.

    ``members`` holds one row per (group, node) with a numeric place (lower is
    better; equal places link neither way). Returns (node, rank), ranks summing to 1.
    Raises if they have not settled within ``max_iterations``.
    """
    spark = members.sparkSession
    checkpoint_root(spark)
    rows = members.select(F.col(group).alias("g"), F.col(node).alias("v"), F.col(place).alias("p"))
    ahead = F.rank().over(Window.partitionBy("g").orderBy("p")) - 1
    out_weight = rows.select("v", ahead.alias("ahead")).groupBy("v").agg(F.sum("ahead").cast("double").alias("w"))
    nodes = out_weight.checkpoint()
    n = nodes.count()
    rows = rows.repartition("v").persist(StorageLevel.MEMORY_AND_DISK)

    ranks = nodes.select("v", "w", F.lit(1.0 / n).alias("r")).checkpoint()
    dangling = ranks.where(F.col("w") == 0).agg(F.sum("r")).first()[0] or 0.0
    by_place = Window.partitionBy("g").orderBy("p").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("g")
    for _ in range(max_iterations):
        share = ranks.select("v", F.when(F.col("w") > 0, F.col("r") / F.col("w")).otherwise(0.0).alias("x"))
        flows = rows.join(share, "v").select(
            "v", (F.sum("x").over(whole) - F.sum("x").over(by_place)).alias("inflow")
        )
        inflow = flows.groupBy("v").agg(F.sum("inflow").alias("inflow"))
        base = (1.0 - damping) / n + damping * dangling / n
        updated = (
            ranks.join(inflow, "v", "left")
            .select("v", "w", F.col("r").alias("old"), (F.lit(base) + damping * F.coalesce("inflow", F.lit(0.0))).alias("r"))
            .checkpoint()
        )
        change, dangling = updated.agg(
            F.sum(F.abs(F.col("r") - F.col("old"))), F.coalesce(F.sum(F.when(F.col("w") == 0, F.col("r"))), F.lit(0.0))
        ).first()
        ranks = updated.select("v", "w", "r")
        if change is not None and change < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {change} after {max_iterations} iterations")
    rows.unpersist()
    return ranks.select(F.col("v").alias(node), F.col("r").alias("rank"))
