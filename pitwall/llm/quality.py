"""Score text quality by compression.

Two zstandard dictionaries are built from pieces of texts labelled good and bad. Text that
resembles one class compresses better with that class's dictionary. A text is compressed in
pieces, so that the dictionaries keep their influence however long it is; the difference of the
two compressed sizes over their sum, and how far the text compresses at all, go through a
logistic curve fitted on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.llm.common import in_parts, map_texts

PIECE = 2048  # bytes that are compressed at a time


def _pieces(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + PIECE] for i in range(0, len(data), PIECE)] or [b""]


@dataclass
class QualityModel:
    """Dictionaries of both classes and the weights of the calibration curve."""

    good: bytes
    bad: bytes
    weights: np.ndarray

    def __getstate__(self) -> dict:
        return {"good": self.good, "bad": self.bad, "weights": self.weights}

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        made = []
        for data in (self.good, self.bad, b""):
            prime = zstandard.ZstdCompressionDict(data) if data else None
            if prime:
                prime.precompute_compress(level=3)
            made.append(zstandard.ZstdCompressor(level=3, dict_data=prime, write_content_size=False))
        return made

    def measures(self, text: str) -> tuple[float, ...]:
        """Difference of the compressed sizes over their sum, over the text and at its worst; own density."""
        pieces = _pieces(text)
        good, bad, plain = (np.array([len(c.compress(p)) for p in pieces], float) for c in self._compressors)
        lean = (bad - good) / (bad + good)
        size = sum(map(len, pieces))
        return (
            1.0, 10 * float((bad.sum() - good.sum()) / (bad.sum() + good.sum())), 10 * float(lean.min()),
            float(plain.sum() / (size + 16)), float(np.log1p(size) / 10),
        )

    def scores(self, texts: list[str]) -> list[float]:
        if not texts:
            return []
        return (1 / (1 + np.exp(-np.array([self.measures(t) for t in texts]) @ self.weights))).tolist()


def _dictionary(pieces: list[bytes], size: int) -> bytes:
    """A dictionary trained on pieces of texts; the pieces themselves where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, pieces, k=64, d=8, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[-size:]


def _fit_curve(x: np.ndarray, y: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by Newton steps; ``rows``: how many rows each example stands for."""
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (rows * (y - p)) - 0.01 * weights
        curve = (x * (rows * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights))
        weights += np.clip(np.linalg.solve(curve, slope), -5, 5)
    return weights


def fit_quality_model(
    df: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    rows_per_class: int = 1500,
    pieces_per_class: int = 1500,
    dictionary_bytes: int = 65536,
) -> QualityModel:
    """Fit on at most ``rows_per_class`` labelled rows of either class, chosen by a hash of the id.

    Every other of them trains the dictionaries: of all pieces of their whole texts, those
    ``pieces_per_class`` of either class with the smallest hashes. The rest fit the curve, measured
    as whole texts in the tasks, so only pieces and figures reach the driver, whatever the texts'
    lengths. Null labels, ids and texts are skipped. With no example of a class, the score is the
    share of the other class; with no example at all, as in an empty table, it is one half.
    """
    marked = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    marked = marked.where("id is not null and label in (0, 1)")
    totals = {r["label"]: r["count"] for r in marked.groupBy("label").count().collect()}
    order = F.xxhash64("id")
    chosen = marked.where("label = 0").orderBy(order, "id").limit(rows_per_class).unionAll(
        marked.where("label = 1").orderBy(order, "id").limit(rows_per_class)
    )
    place = F.row_number().over(Window.partitionBy("label").orderBy(order, "id"))
    # The chosen ids number at most twice rows_per_class, which bounds the window and the broadcast.
    roles = F.broadcast(chosen.select("id", "label", (place % 2 == 1).alias("trains")))
    sample = df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null").join(roles, "id")

    number = F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / PIECE).cast("int"))).alias("number")
    pieces = sample.where("trains and text <> ''").select("id", "label", "text", number).select(
        "label", F.xxhash64("id", "number").alias("h"), F.substring("text", F.col("number") * PIECE + 1, F.lit(PIECE)).alias("piece")
    )
    training: dict[int, list[bytes]] = {0: [], 1: []}
    for label in training:
        few = pieces.where(F.col("label") == label).orderBy("h", "piece").limit(pieces_per_class)
        training[label] = [r["piece"].encode() for r in few.collect()]
    if not training[0] or not training[1]:
        share = 0.5 if not any(training.values()) else 0.999 if training[1] else 0.001
        return QualityModel(b"", b"", np.array([np.log(share / (1 - share)), 0, 0, 0, 0]))
    model = QualityModel(
        _dictionary(training[1], dictionary_bytes), _dictionary(training[0], dictionary_bytes), np.zeros(5)
    )

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            figures = [model.measures(t) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(figures, pa.list_(pa.float64()))], names=["label", "figures"]
            )

    def measured(rows: DataFrame) -> list[tuple[int, list[float]]]:
        found = rows.select("label", "text").mapInArrow(in_parts(measure), "label int, figures array<double>").collect()
        return sorted((r["label"], r["figures"]) for r in found)

    fresh = measured(sample.where("not trains"))
    if {label for label, _ in fresh} != {0, 1}:  # a class with one example has no other
        fresh = measured(sample)
    y = np.array([label for label, _ in fresh], float)
    rows = np.where(y == 1, totals[1] / max(1, y.sum()), totals[0] / max(1, (1 - y).sum()))
    model.weights = _fit_curve(np.array([f for _, f in fresh]), y, rows * len(y) / rows.sum())
    return model


def score_quality(df: DataFrame, id_col: str, text_col: str, model: QualityModel) -> DataFrame:
    """One row per input row: its id and ``score`` in 0 to 1, higher for texts like the good ones.

    Null texts score as empty ones; repeated rows score alike; an empty table stays empty; other columns
    are ignored.
    """

    def rows(batches):
        for ids, texts in batches:
            yield {id_col: ids, "score": model.scores(texts)}

    return map_texts(df, id_col, text_col, rows, "score double")


def keep_good(df: DataFrame, text_col: str, model: QualityModel, min_score: float) -> DataFrame:
    """The rows of ``df``, unchanged, whose text scores at least ``min_score``.

    Null texts score as empty ones; an empty table stays empty. Nothing is shuffled, and only the
    texts go to Python: the other columns wait for the scores.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.scores([text.as_py() or ""])[0] for text in texts], pa.float64())

    return df.where(score(F.col(text_col)) >= min_score)
