"""Group spelling variants: words one edit apart, the rarer one a variant of the far more frequent.

The vocabulary is marked in blocked Bloom filters, one for each word length, of bounded size. Every
word's edits are generated and probed there in numpy; only those that the filters hold are
shuffled to an exact join with the vocabulary, which removes the filters' false positives. Of each
pair one word generates the other: a longer word by a deletion, the smaller of two by a replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.common import staged
from pitwall.llm.words import mixed

LETTERS = "".join(map(chr, [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)]))
_SHARDS = 32  # word lengths with a filter of their own; longer words share the last
_BLOCKS = 1 << 18  # 64-bit blocks of one filter at most, so that all filters together stay below 64 MB
_PROBES = 1 << 18  # edits probed in one go
_BASE = np.uint64(0x9E3779B97F4A7C15)
_VALUES = np.random.default_rng(7).integers(1, 2**64, 0x110000 >> 8, np.uint64)


def _values(codes: np.ndarray) -> np.ndarray:
    """A 64-bit number for every code point."""
    return _VALUES[codes >> 8] * (codes.astype(np.uint64) * np.uint64(2) + np.uint64(1))


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their places in ``words`` and their code points, one row each."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, _PROBES // (length * len(LETTERS)))
        for i in range(0, len(places), step):
            part = places[i : i + step]
            text = "".join([words[k] for k in part])
            yield part, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(part), length)


def _marks(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its bits there."""
    mixed_hashes = mixed(hashes)
    bits = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        bits |= np.uint64(1) << (mixed_hashes >> np.uint64(shift) & np.uint64(63))
    return (mixed_hashes >> np.uint64(32) & np.uint64(blocks - 1)).astype(np.int64), bits


def vocabulary(df: DataFrame, text_col: str, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Words of ``LETTERS`` in all texts, A to Z in lower case, with their number of occurrences ``n``.

    Only words of at least ``min_length`` letters and ``min_count`` occurrences are kept. Null texts have none.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(
        F.translate(F.col(text_col), capitals, capitals.lower()),
        F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0),
    )
    counts = df.select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def length_filters(words: DataFrame) -> list[np.ndarray]:
    """A blocked Bloom filter for each word length, made in parallel and bounded in size."""
    shard = F.least(F.length("word"), F.lit(_SHARDS - 1))
    counts = {r["shard"]: r["count"] for r in words.groupBy(shard.alias("shard")).count().collect()}
    blocks = [min(_BLOCKS, 1 << max(4, (counts.get(i, 0) // 2).bit_length())) for i in range(_SHARDS)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, codes in _by_length(batch.column(0).to_pylist()):
                own = min(codes.shape[1], _SHARDS - 1)
                block, bits = _marks((_values(codes) * _powers(codes.shape[1])).sum(axis=1), blocks[own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(codes), own)), pa.array(block), pa.array(bits.view(np.int64))],
                    names=["shard", "block", "bits"],
                )

    marked = words.select("word").mapInArrow(run, "shard long, block long, bits long")
    table = marked.groupBy("shard", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
    filters = [np.zeros(size, np.uint64) for size in blocks]
    shards, places, bits = (table.column(i).to_numpy() for i in range(3))
    for i in np.unique(shards).tolist():
        filters[i][places[shards == i]] = bits[shards == i].view(np.uint64)
    return filters


def _held(filters: list[np.ndarray], length: int, hashes: np.ndarray) -> np.ndarray:
    own = filters[min(length, _SHARDS - 1)]
    block, bits = _marks(hashes, len(own))
    return own[block] & bits == bits


def likely_edits(words: list[str], filters: list[np.ndarray]) -> Iterator[tuple[int, str]]:
    """The edits of each word that the filters hold: the word's place in ``words`` and the edited word.

    A word's edits are all its deletions and its replacements by a later letter, each once.
    """
    letters = np.frombuffer(LETTERS.encode("utf-32-le"), np.uint32)
    for places, codes in _by_length(words):
        length = codes.shape[1]
        powers, values = _powers(length), _values(codes)
        terms = values * powers
        total = terms.sum(axis=1)
        if length > 1:
            # Letters after the deleted one move one place forward. In a row of equal letters, one deletion stands for all.
            before = np.cumsum(terms, axis=1) - terms
            moved = np.zeros_like(terms)
            moved[:, 1:] = values[:, 1:] * powers[:-1]
            after = moved.sum(axis=1, keepdims=True) - np.cumsum(moved, axis=1)
            fresh = np.ones(codes.shape, bool)
            fresh[:, 1:] = codes[:, 1:] != codes[:, :-1]
            row, at = np.nonzero(fresh)
            held = _held(filters, length - 1, (before + after)[row, at])
            for i, k in zip(row[held].tolist(), at[held].tolist(), strict=True):
                word = words[places[i]]
                yield places[i], word[:k] + word[k + 1 :]
        for start in range(0, length, max(1, _PROBES // len(letters))):
            part = slice(start, start + max(1, _PROBES // len(letters)))
            row, at, letter = np.nonzero(letters > codes[:, part, None])
            at += start
            change = (_values(letters)[letter] - values[row, at]) * powers[at]
            held = _held(filters, length, total[row] + change)
            for i, k, c in zip(row[held].tolist(), at[held].tolist(), letter[held].tolist(), strict=True):
                word = words[places[i]]
                yield places[i], word[:k] + LETTERS[c] + word[k + 1 :]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words of a vocabulary (word, n) that are one edit apart, in both directions.

    Columns: word, n, near, near_n. An edit inserts, deletes or replaces one letter of ``LETTERS``.
    """
    filters = length_filters(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits = list(likely_edits(batch.column(0).to_pylist(), filters))
            places = pa.array([i for i, _ in edits], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(c.take(places) for c in batch.columns), pa.array([e for _, e in edits], pa.string())],
                names=["word", "n", "near"],
            )

    edits = words.select("word", "n").mapInArrow(run, "word string, n long, near string")
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    ends = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(ends))


def follow_forms(forms: DataFrame) -> DataFrame:
    """For links (word, form) without circles: each word and its ``root``, the end of its chain of forms.

    Every round doubles the steps taken, so a chain of any length takes its logarithm in rounds.
    """
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = staged(roots.join(ahead, "root", "left").select("word", "root", "further"), "roots")
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        if not joined.where("further is not null").limit(1).count():
            return roots


def group_spellings(
    df: DataFrame, text_col: str, min_length: int = 6, min_count: int = 5, times: int = 5
) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    ``n`` counts the word, ``n_near`` the words one edit apart. ``form`` is the most frequent of those
    (of equals the first in code-point order) if it occurs at least ``times`` as often as the word,
    else null; ``form_n`` counts it. ``root`` is where following forms ends: the word itself if it has no
    form. Null and empty texts add nothing, repeated rows count again, an empty table gives an
    empty result, and other columns are ignored.
    """
    if times < 2:
        raise ValueError("times must be at least 2")
    words = staged(vocabulary(df, text_col, min_length, min_count), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    frequent = -F.col("best.less") >= times * F.col("n")
    found = staged(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.near")).alias("form"),
            F.when(frequent, -F.col("best.less")).alias("form_n"),
        ),
        "spellings",
    )
    roots = follow_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
