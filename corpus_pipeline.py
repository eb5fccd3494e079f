"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps, with the same
columns; the last returns where every piece of a document lies in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import jobs, near_duplicates, packing, quality, repeated_passages, secrets
from pitwall.llm.common import read_table, staged

REPEATED_WORDS = 51

def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a fixed number for each row, ``_row``, since ids may repeat or be null."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    return quality.keep_good(docs, "text", jobs.document_quality_model(spark, tables_dir), jobs.MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest id; null ids come last."""
    rows = _numbered(docs)
    groups = near_duplicates.near_duplicates(rows, "_row", "text").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "_row")
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of over 50 words that also occur elsewhere."""
    cut = repeated_passages.remove_repeated_passages(
        _numbered(docs), "_row", "text", REPEATED_WORDS, repeated_passages.WORDS
    ).withColumn("n_chars", F.length("text"))
    return cut.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their credentials masked."""
    masked = secrets.redact_secrets(docs, "text").withColumn("n_chars", F.length("text"))
    return masked.select(*[F.col(c).cast(docs.schema[c].dataType) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of the tokenised documents lies in sequences of 2048 tokens."""
    pieces = packing.token_pieces(docs, "doc_id", "text", jobs.SEQUENCE_TOKENS, jobs.VOCABULARY, jobs.DEFINITION)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table, each written as Parquet and read back for the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
