"""Loads that take only what is new, by a ledger of the folders that were loaded.

Each folder is a load of its own name, so a run that stopped after appending a
folder but before its ledger row simply loads it again, in place of the first attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.ingest import DATASETS, LoadOptions
from pitwall.plans.lake import LOAD, Lake, append_table, create_empty_table, create_layers, read_table
from pitwall.sources import schemas
from pitwall.sources.files import file_inventory
from pitwall.sources.readers import scan


def _folder(path: Column, name: str) -> Column:
    """The folder of a file, from the folder ``name`` on; ``path`` is percent-encoded.

    This is worked out for every row, so it keeps to plain text functions: a regular expression
    takes longer than the reading of the row.
    """
    start = F.locate(f"{name}/", path)
    file_name = F.substring_index(path, "/", -1)
    folder = F.substring(path, start, F.length(path) - F.length(file_name) - start)
    return F.url_decode(F.replace(folder, F.lit("+"), F.lit("%2B")))  # a plus sign in a path is no space


def load_new_folders(
    spark: SparkSession, lake: Lake, root: str, name: str, fmt: str, options: LoadOptions = LoadOptions()
) -> list[str]:
    """Load the folders below ``root/name`` that the ledger does not list; returns their names.

    All new folders are read and appended in one job, whole and unchanged but for the cleaning of
    their dataset. Then the ledger gets one row for each.
    """
    dataset = DATASETS[name]
    create_layers(spark, lake, ["tracking", dataset.layer])
    ledger = lake.table("tracking", "summary")
    create_empty_table(spark, ledger, schemas.LEDGER, lake.fmt)
    arrived = file_inventory(spark, root, name).select(F.col("folder").alias("FOLDER_NAME")).distinct()
    new = [r[0] for r in arrived.join(spark.table(ledger), "FOLDER_NAME", "left_anti").collect()]
    if new:
        base = root.rstrip("/")
        rows = scan(spark, [f"{base}/{folder}" for folder in new], fmt, dataset.schema)
        folder = _folder(F.col("_metadata.file_path"), name)
        named = dataset.clean(rows.withColumn(LOAD, folder), options)
        append_table(named, lake.table(dataset.layer, name), lake.fmt)
        loaded = spark.createDataFrame([(folder, uuid.uuid4().hex) for folder in new], "FOLDER_NAME string, UUID string")
        loaded.select(F.current_timestamp().alias("TRANSACTION_DATE"), "FOLDER_NAME", "UUID").write.insertInto(ledger)
    return new


def loaded_folders(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """Every folder in the ledger with the number of rows that came from it."""
    rows = spark.table(lake.table(DATASETS[name].layer, name)).groupBy(F.col(LOAD).alias("FOLDER_NAME")).count()
    return read_table(spark, lake.table("tracking", "summary")).join(rows, "FOLDER_NAME", "left").select(
        "FOLDER_NAME", F.coalesce("count", F.lit(0)).cast("bigint").alias("row_count")
    )
