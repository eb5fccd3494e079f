"""Layered tables (tracking, silver, gold) in the Spark catalog.

A :class:`Lake` maps a layer to a namespace ``<prefix>_<layer>`` stored under
one root folder, so several lakes can live in one catalog. Appends never
deduplicate; promotions and published queries are created only when absent.

Every load is a partition of its own, written aside and moved into the table as
one folder, so a table never holds part of a load, and a load that is repeated
under its name replaces itself. Keyed tables keep the versions of a bucket as
partitions in the same way. ``read_table`` shows the rows without these columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.operators.partitioning import partitions_for

LAYERS = ("tracking", "silver", "gold")
LAYER_COMMENT = "Motor-racing tables of the {layer} layer"


@dataclass(frozen=True)
class Lake:
    """Where and how the layered tables are stored."""

    root: str
    prefix: str = "f1"
    fmt: str = "parquet"
    catalog: str | None = None

    def namespace(self, layer: str) -> str:
        ns = f"{self.prefix}_{layer}"
        return f"{self.catalog}.{ns}" if self.catalog else ns

    def table(self, layer: str, name: str) -> str:
        return f"{self.namespace(layer)}.{name}"

    def location(self, layer: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}"


def create_layers(spark: SparkSession, lake: Lake, layers: Iterable[str] = LAYERS) -> None:
    """Create the layer namespaces with a comment and location, if absent."""
    for layer in layers:
        comment = LAYER_COMMENT.format(layer=layer).replace("'", "")
        spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {lake.namespace(layer)} "
            f"COMMENT '{comment}' LOCATION '{lake.location(layer)}'"
        )


def create_empty_table(spark: SparkSession, name: str, schema: T.StructType, fmt: str = "parquet") -> None:
    """Create a typed empty table if absent."""
    if not spark.catalog.tableExists(name):
        spark.createDataFrame([], schema).write.format(fmt).mode("ignore").saveAsTable(name)


LOAD = "load_id"


def _create_partitioned(
    spark: SparkSession, name: str, schema: T.StructType, columns: list[str], fmt: str, clustered: str = ""
) -> None:
    """Create an empty table whose overwritten partitions replace only themselves, if it is absent."""
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({fields}) USING {fmt} "
        f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY ({', '.join(columns)}) {clustered}"
    )


def append_table(df: DataFrame, name: str, fmt: str = "parquet", load: str | None = None) -> DataFrame:
    """Append rows as one load, creating the table on first use; never deduplicates. Returns the table's rows.

    A load of a given name replaces an earlier one of that name, so it can be repeated after a stop.
    If ``df`` has a column ``load_id``, its values name several loads.
    """
    spark = df.sparkSession
    if LOAD not in df.columns:
        df = df.withColumn(LOAD, F.lit(load or uuid.uuid4().hex))
    _create_partitioned(spark, name, df.schema, [LOAD], fmt)
    df.select(*spark.table(name).columns).write.mode("overwrite").insertInto(name)
    return read_table(spark, name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a table: of a loaded one, without the names of its loads; of a keyed one, those in force."""
    table = spark.table(name)
    column = next((c for c in table.columns if c.startswith(BUCKET)), None)
    return _in_force(spark, name, column).drop(column, MERGE) if column else table.drop(LOAD)


def materialize_query(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Store a query result as a table only if the table is absent. Returns the table."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        df.write.format(fmt).mode("ignore").saveAsTable(name)
    return spark.table(name)


def promote_table(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Copy a table unchanged to the next layer, only if the target is absent."""
    if spark.catalog.tableExists(target):
        return spark.table(target)
    return materialize_query(read_table(spark, source), target, fmt)


def row_counts(spark: SparkSession, lake: Lake, tables: Iterable[tuple[str, str]]) -> DataFrame:
    """(layer, table_name, row_count) for the given tables, in one job."""
    parts = [
        spark.table(lake.table(layer, name)).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count"
        )
        for layer, name in tables
    ]
    return reduce(DataFrame.unionAll, parts)


BUCKET = "key_bucket_of_"  # the bucket column's name ends in the table's number of buckets
MERGE = "merge_number"
DELIVERED = "_delivered"
NTH = "_nth_of_key"
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"  # files that a task may hold open


def _latest_merges(spark: SparkSession, name: str) -> dict[int, list[int]]:
    """The buckets of a keyed table by the number of the last merge that wrote them."""
    latest: dict[int, int] = {}
    for row in spark.sql(f"SHOW PARTITIONS {name}").collect():
        bucket, merge = (int(part.split("=")[1]) for part in row[0].split("/"))
        latest[bucket] = max(merge, latest.get(bucket, 0))
    by_merge: dict[int, list[int]] = {}
    for bucket, merge in latest.items():
        by_merge.setdefault(merge, []).append(bucket)
    return by_merge


def _in_force(spark: SparkSession, name: str, column: str) -> DataFrame:
    """The last version of every bucket; older ones are pruned from the scan."""
    chosen = [(F.col(MERGE) == m) & F.col(column).isin(b) for m, b in _latest_merges(spark, name).items()]
    return spark.table(name).where(reduce(lambda a, b: a | b, chosen, F.lit(False)))


def best_per_key(df: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    """One row per key, the first of its rows in ``order``.

    The rows are sorted once and kept as they are. An aggregation would sort them too, as texts do
    not fit its hash table, and copy the values of every row twice.
    """
    nth = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(NTH, nth).where(F.col(NTH) == 1).drop(NTH)


def _overwrite_partitions(df: DataFrame, name: str) -> None:
    """Write rows to a table in place of the partitions that they belong to.

    A task writes the rows of its first partition as they come, and sorts only those of others.
    Spark by default sorts all rows of a task by partition first.
    """
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES)
    conf.set(OPEN_FILES, max(1, int(before)))
    try:
        df.select(*df.sparkSession.table(name).columns).write.mode("overwrite").insertInto(name)
    finally:
        conf.set(OPEN_FILES, before)


def upsert_table(
    spark: SparkSession,
    delivery: DataFrame,
    name: str,
    keys: list[str],
    fmt: str = "parquet",
    version: str | None = None,
    buckets: int | None = None,
    leading: int | None = None,
) -> DataFrame:
    """Merge a delivery into a keyed table and return the table (without its bucket column).

    A new key is inserted; an existing key takes the delivered row, or, when
    ``version`` names a column, whichever row has the greater version (NULL is the
    least; of equal versions the table's row stays). The
    table is partitioned by a hash bucket of the key and a merge number: a merge
    writes new versions of the buckets its delivery touches, beside those in
    force, which it never changes. They count once the catalog lists their
    partitions, after all are written. Rerunning the same delivery changes no
    row, so a merge that stopped is simply run again. Old versions stay until
    their partitions are dropped.

    A merge shuffles the delivery once, a bucket to a task. The table's own rows stay where they
    are, as it is also clustered for Spark by the columns whose hash is the bucket: all keys, or the
    first ``leading`` of them, so that similar rows take less room together. No value of these
    may hold a large share of the rows. Both this and ``buckets``, by default so many that about a
    million rows of the first delivery are in each, are chosen when the table is created.
    """
    if not spark.catalog.tableExists(name):
        most = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = buckets or min(most, partitions_for(spark, delivery.count()))
        column, chosen_by = f"{BUCKET}{buckets}", [f"`{c}`" for c in delivery.columns if c in keys[:leading]]
        schema = T.StructType(delivery.schema.fields + [T.StructField(c, T.IntegerType()) for c in (column, MERGE)])
        clustered = f"CLUSTERED BY ({', '.join(chosen_by)}) INTO {buckets} BUCKETS"
        _create_partitioned(spark, name, schema, [column, MERGE], fmt, clustered)
    column = next(c for c in spark.table(name).columns if c.startswith(BUCKET))
    buckets, chosen_by = int(column.removeprefix(BUCKET)), [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    bucket = F.pmod(F.hash(*chosen_by), F.lit(buckets)).cast("int")
    merge = max(_latest_merges(spark, name), default=0) + 1
    rows = delivery.withColumn(DELIVERED, F.lit(True)).repartition(buckets, *chosen_by)
    if merge > 1:
        touched = [r[0] for r in delivery.select(bucket.alias("b")).distinct().collect()]
        current = _in_force(spark, name, column).where(F.col(column).isin(touched)).drop(column, MERGE)
        rows = rows.unionByName(current.withColumn(DELIVERED, F.lit(False)))
    order = [F.col(version).desc_nulls_last(), F.col(DELIVERED)] if version else [F.col(DELIVERED).desc()]
    merged = best_per_key(rows, keys, *order).withColumns({column: bucket, MERGE: F.lit(merge)})
    _overwrite_partitions(merged, name)
    return read_table(spark, name)
