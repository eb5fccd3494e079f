"""Typed and untyped readers for raw CSV, JSON and Parquet deliveries.

Every typed read supplies its schema, so Spark never samples files to infer
types, and every read is PERMISSIVE: a value that does not fit its declared type
becomes NULL while the rest of the row survives. No reader drops a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv_untyped(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read CSV with column names from the header line; every column is text."""
    return spark.read.option("header", True).option("multiLine", multi_line).csv(path)


def scan_csv_typed(
    spark: SparkSession, path: str, schema: T.StructType, header: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read one CSV file, a folder or a glob under a declared schema.

    Columns bind by position, not by header name. With ``header`` one line per
    file is skipped, so headerless files lose their first record. Files are
    split across tasks; set ``multi_line`` only for quoted values holding line
    breaks, which makes every file a single task.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .csv(path)
    )


def scan_json_lines(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON lines (one object per line) under a declared, possibly nested, schema.

    Keys bind by name, case-sensitively; a line that is not JSON gives a row of
    NULLs instead of failing the job.
    """
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read whole-file JSON documents; a top-level array yields one row per element.

    Such files cannot be split, so parallelism comes from the number of files.
    """
    return (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .json(path)
    )


def scan_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a columnar delivery under the declared schema (columns bind by name)."""
    return spark.read.schema(schema).parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a whole catalog table."""
    return spark.table(name)


READERS = {
    "csv": lambda spark, path, schema, header=True: scan_csv_typed(spark, path, schema, header),
    "json": lambda spark, path, schema, header=True: scan_json_lines(spark, path, schema),
    "multiline_json": lambda spark, path, schema, header=True: scan_json_multiline(spark, path, schema),
    "parquet": lambda spark, path, schema, header=True: scan_parquet(spark, path, schema),
}


def scan(spark: SparkSession, path: str, fmt: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Dispatch to the typed reader for ``fmt`` (csv, json, multiline_json, parquet)."""
    try:
        reader = READERS[fmt]
    except KeyError:
        raise ValueError(f"unknown delivery format {fmt!r}; expected one of {sorted(READERS)}") from None
    return reader(spark, path, schema, header)
