"""Helpers shared by the text and vector operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.workspace import new_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    This fixes its rows for every later use, cuts the lineage and survives lost executors.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_ROWS = 1024  # rows with texts looked at at a time


def in_parts(
    run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` on parts of the batches, so that work on texts needs little memory, which is given back at the end."""

    def limited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(b.slice(start, _ROWS) for b in batches for start in range(0, b.num_rows, _ROWS))
        finally:
            pa.default_memory_pool().release_unused()

    return limited


def map_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    rows: Callable[[Iterator[tuple[list, list[str]]]], Iterator[dict[str, list]]],
    schema: str,
) -> DataFrame:
    """Run ``rows`` over batches of (ids, texts), a null text being empty, one task per partition.

    ``rows`` yields one dictionary of columns per batch; the result has the id column first,
    then the columns of ``schema``, given as lists or Arrow arrays. Other columns of ``df`` are neither read nor moved.
    """
    id_field = df.schema[id_col]
    full = StructType([id_field, *StructType.fromDDL(schema).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(full)
        pairs = ((b.column(0).to_pylist(), [t or "" for t in b.column(1).to_pylist()]) for b in batches)
        for columns in rows(pairs):
            yield pa.RecordBatch.from_arrays(
                [
                    c if isinstance(c := columns[field.name], pa.Array) else pa.array(c, type=field.type)
                    for field in arrow
                ],
                schema=arrow,
            )

    return df.select(id_col, text_col).mapInArrow(in_parts(run), full)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Rows sorted by their first ``keys`` columns, integers, regrouped so that no group is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy() for i in range(keys)]
        if held and any(held[-1].column(i)[-1].as_py() != c[0] for i, c in enumerate(columns)):
            yield pa.Table.from_batches(held)
            held = []
        changes = np.flatnonzero(np.any([np.diff(c) != 0 for c in columns], axis=0))
        if len(changes):
            cut = int(changes[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def maybe_among(df: DataFrame, id_col: str, ids: DataFrame, flag: str) -> DataFrame:
    """``df`` with a column ``flag`` that is true for every id of ``ids``, and for few others.

    The ids are marked in a bitmap of 2^25 bits, 4 MB whatever their number, so rows that a later
    join would drop need not be shuffled. With very many ids all flags are true, which is right too.
    """
    place = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1 << 25))
    marked = ids.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("_bits")
    )
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return df.withColumn("_bucket", F.bitmap_bucket_number(place)).join(F.broadcast(marked), "_bucket", "left").select(
        *df.columns, F.coalesce(found, F.lit(False)).alias(flag)
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their given order."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def span_digest(df: DataFrame, id_col: str, kinds: list[str]) -> DataFrame:
    """Counts per kind and a fingerprint of the pattern-based spans, and the text of all spans."""
    base = F.filter("spans", lambda s: s["origin"] == "pattern")

    def number(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return df.select(
        id_col,
        *map(number, kinds),
        F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"),
        span_text(F.col("spans")).alias("spans"),
    )
