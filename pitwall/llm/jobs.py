"""Ready-to-run jobs over a folder with one Parquet file per table.

Each applies one operator of this package to a whole table and returns one row per document,
piece or hit, with fingerprints in place of long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import (
    approximate_search,
    exact_search,
    merge_dropout,
    near_duplicates,
    packing,
    personal_data,
    prefix_tokens,
    quality,
    repeated_passages,
    secrets,
    spelling,
    suffix_tree,
    word_runs,
)
from pitwall.llm.common import read_table, span_digest

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
VOCABULARY = "byte_bpe_50k.tiktoken"
DEFINITION = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORD_VOCABULARY = "word_bpe_49k.json"


def _fold(id_col: str) -> Column:
    """Fold 0 to 4 of a document, by the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts per kind, a fingerprint of the pattern spans, all spans."""
    labelled = spark.createDataFrame([(line,) for line in personal_data.LABELLED_LINES], "line string")
    model = personal_data.train_field_model(labelled, "line")
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"), "doc_id", "text", model)
    return span_digest(found, "doc_id", personal_data.KINDS)


def secrets_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind, a fingerprint of the pattern spans, all spans."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return span_digest(found, "doc_id", secrets.KINDS)


def document_quality_model(spark: SparkSession, tables_dir: str) -> quality.QualityModel:
    """The quality model of the labelled documents, without those of the held-out fold."""
    labels = read_table(spark, tables_dir, "labels").where(_fold("doc_id") != 0)
    return quality.fit_quality_model(
        read_table(spark, tables_dir, "documents"), labels, "doc_id", "text", "quality"
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document as a score and a verdict; a fifth of the labels is never learned from."""
    model = document_quality_model(spark, tables_dir)
    scored = quality.score_quality(read_table(spark, tables_dir, "documents"), "doc_id", "text", model)
    return scored.select(
        "doc_id",
        (_fold("doc_id") == 0).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, in pieces of at most 2048, with their place in a training sequence."""
    documents = read_table(spark, tables_dir, "documents")
    pieces = packing.token_pieces(documents, "doc_id", "text", SEQUENCE_TOKENS, VOCABULARY, DEFINITION)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def largest_embedding_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest integer inner product."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    asks = F.col("vec_id") % 50 == 0
    return exact_search.largest_products(embeddings, "vec_id", "embedding", asks, k=5, scale=256).withColumnRenamed(
        "id", "vec_id"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five nearest others by cosine that the list index finds."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    asks = F.col("vec_id") % 50 == 0
    return approximate_search.nearest_by_cosine(embeddings, "vec_id", "embedding", asks, k=5).withColumnRenamed(
        "id", "vec_id"
    )


def varied_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, a tenth of the candidate merges left out."""
    documents = read_table(spark, tables_dir, "documents")
    return merge_dropout.encode(documents, "doc_id", "text", PIECES, dropout=0.1, seed=1)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: sets of three-word shingles at least 85 % alike."""
    documents = read_table(spark, tables_dir, "documents")
    return near_duplicates.near_duplicates(documents, "doc_id", "text", words=3, percent=85)


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document's text is, learned from four fifths of them: by words and by a suffix tree."""
    documents = read_table(spark, tables_dir, "documents")
    train = documents.where(_fold("doc_id") != 1)
    tree = suffix_tree.fit_suffix_tree(train, "text")
    scored = suffix_tree.score_texts(documents, "doc_id", "text", tree, suffix_tree.count_words(train, "text"))
    return scored.select("doc_id", (_fold("doc_id") == 1).alias("held_out"), *scored.columns[1:])


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that also begin elsewhere.

    Passages of over 50 words may be shorter than that: ``n_in_long_passages`` counts the bytes in
    those that also occur elsewhere.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    left = repeated_passages.remove_repeated_passages(documents, "doc_id", "text", length=400).drop("text")
    passages = repeated_passages.remove_repeated_passages(documents, "doc_id", "text", 51, repeated_passages.WORDS)
    return left.join(passages.select("doc_id", F.col("n_removed").alias("n_in_long_passages")), "doc_id")


def document_word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with the word-end vocabulary and decoded again, as fingerprints."""
    encoded = prefix_tokens.encode(read_table(spark, tables_dir, "documents"), "doc_id", "text", WORD_VOCABULARY)
    decoded = prefix_tokens.decode(encoded, "ids", WORD_VOCABULARY)
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def word_run_summary(documents: DataFrame) -> DataFrame:
    """Of each document's periodic runs of words: their number, the longest, and fingerprints.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    found = word_runs.periodic_runs(documents, "doc_id", "text")
    order = F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = found.withColumns({"best": F.array_max(order), "lines": F.array_join(lines, "")})
    length, period = F.col("best.length"), -F.col("best.col3")
    return best.select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("best.col2")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def document_spellings(documents: DataFrame) -> DataFrame:
    """Every frequent word of the documents, the far more frequent word it is a variant of, and the last of these."""
    return spelling.group_spellings(documents, "text")
