"""Score texts with a probabilistic suffix tree, beside a plain word-frequency score.

The tree predicts the next byte of a text from the longest retained context before it. Contexts
of up to ``DEPTH`` bytes are counted over the whole training corpus; one is retained if it makes
up at least a given share of the corpus and its next-byte distribution diverges enough from that
of the retained context it extends. Each distribution is smoothed towards the shorter context's.
Since every retained context has a least share, the tree's size is bounded whatever the corpus.

A text is its words in lower case (A to Z), one space between them, then an end sign. Scores are
base-10 logarithms of the probability of exactly that sequence.

The word-frequency score needs a count for every word. Frequent words, whose number is bounded by
their share of the corpus, are looked up in each task; the others are joined by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.llm.common import staged
from pitwall.llm.words import word_hashes

DEPTH = 5
FREQUENT_SHARE = 2.0**-18
_END_WORD = np.uint64(0x0A)  # stands for the end of a text among word hashes
_START = b"\0" * (DEPTH - 1) + b"\n"
_STEP = 1 << 19  # symbols counted or scored at a time
_LANE = 512
_HELD = 1 << 21  # distinct keys a task adds up before it passes them on


def _symbols(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts, each after a start mark, and where each text's mark begins."""
    lines = [_START + b" ".join((t or "").encode().lower().split()) + b"\n" for t in texts]
    return np.frombuffer(b"".join(lines), np.uint8), np.cumsum([0, *map(len, lines)])


def _portions(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in groups of about _STEP characters, so that no large arrays are made for many texts."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text or "")
        if size >= _STEP:
            yield held
            held, size = [], 0
    if held:
        yield held


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, place = np.unique(np.concatenate(keys), return_inverse=True)
    return values, np.bincount(place, np.concatenate(counts), len(values)).astype(np.int64)


def _counted(df: DataFrame, text_col: str, of_batch, key: str) -> DataFrame:
    """Counts of the 64-bit keys that ``of_batch`` finds in the texts, added up per task before the shuffle."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, held = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
        for batch in batches:
            for found in of_batch(batch.column(0)):
                values, times = np.unique(found, return_counts=True)
                keys.append(values)
                counts.append(times)
                held += len(values)
                if held > _HELD:
                    values, times = _summed(keys, counts)
                    keys, counts, held = [values], [times], 0
                    if len(values) > _HELD // 2:
                        yield pa.RecordBatch.from_pydict({key: values.view(np.int64), "n": times})
                        keys, counts = [values[:0]], [times[:0]]
        values, times = _summed(keys, counts)
        yield pa.RecordBatch.from_pydict({key: values.view(np.int64), "n": times})

    return df.select(text_col).mapInArrow(run, f"{key} long, n long").groupBy(key).agg(F.sum("n").alias("n"))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """How often each word (by its hash) and the end of a text occur: word, n."""

    def of_batch(texts: pa.StringArray) -> Iterator[np.ndarray]:
        yield word_hashes(texts)[0]
        yield np.full(len(texts), _END_WORD)

    return staged(_counted(df, text_col, of_batch, "word"), "word-counts")


@dataclass
class SuffixTree:
    """For each state and next byte: log10 of its probability, and the state that follows.

    Bytes that training never saw are equally likely everywhere, so they share one column.
    """

    column: np.ndarray  # of each byte
    logs: np.ndarray  # states x columns
    follow: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        return np.concatenate([np.zeros(0), *map(self._scores, _portions(texts))])

    def _scores(self, texts: list[str | None]) -> np.ndarray:
        symbols, edges = _symbols(texts)
        width, logs, follow = self.logs.shape[1], self.logs.ravel(), self.follow.ravel()
        found = np.zeros(len(symbols), np.float32)
        for at in range(0, len(symbols), _STEP):
            # Lanes of neighbouring symbols run side by side, each from DEPTH symbols earlier.
            part = symbols[max(0, at - DEPTH) : at + _STEP]
            part = np.concatenate([np.zeros(DEPTH - min(at, DEPTH), np.uint8), part])
            lanes = -(-(len(part) - DEPTH) // _LANE)
            part = np.concatenate([part, np.zeros(lanes * _LANE + DEPTH - len(part), np.uint8)])
            side_by_side = np.lib.stride_tricks.sliding_window_view(self.column[part], _LANE + DEPTH)[::_LANE].T
            out = np.empty((_LANE, lanes), np.float32)
            state = np.zeros(lanes, np.int64)
            for t, column in enumerate(np.ascontiguousarray(side_by_side)):
                cell = state * width + column
                if t >= DEPTH:
                    out[t - DEPTH] = logs.take(cell)
                state = follow.take(cell)
            found[at : at + _STEP] = out.T.ravel()[: len(symbols) - at]
        found[(edges[:-1, None] + np.arange(DEPTH)).ravel()] = 0
        return np.add.reduceat(found, edges[:-1], dtype=float)


def _grams(texts: pa.StringArray) -> Iterator[np.ndarray]:
    """Every symbol with the DEPTH symbols before it, as one number, the symbol in its lowest byte."""
    for portion in _portions(texts.to_pylist()):
        yield from _portion_grams(portion)


def _portion_grams(texts: list[str | None]) -> Iterator[np.ndarray]:
    symbols, edges = _symbols(texts)
    marks = np.zeros(len(symbols), bool)
    marks[(edges[:-1, None] + np.arange(DEPTH)).ravel()] = True
    for at in range(DEPTH, len(symbols), _STEP):
        end = min(at + _STEP, len(symbols))
        grams = np.zeros(end - at, np.uint64)
        for back in range(DEPTH, -1, -1):
            grams <<= np.uint64(8)
            grams |= symbols[at - back : end - back]
        yield grams[~marks[at:end]]


def fit_suffix_tree(
    df: DataFrame, text_col: str, least_share: float = 1e-5, divergence: float = 0.005, prior: float = 4.0
) -> SuffixTree:
    """Fit on all texts of ``df``; null texts count as empty ones.

    A context is retained if it precedes at least ``least_share`` of all symbols and the Kullback-
    Leibler divergence of its distribution from the shorter context's is at least ``divergence``
    nats. ``prior`` is the weight, in symbols, of the shorter context's distribution. Without any
    text, every byte is equally likely.
    """
    grams = staged(_counted(df, text_col, _grams, "gram"), "contexts")
    total = grams.agg(F.sum("n")).first()[0] or 0
    levels = grams.select(
        F.explode(F.array([
            F.struct(F.lit(d).alias("depth"), F.col("gram").bitwiseAND(F.lit((1 << 8 * (d + 1)) - 1)).alias("gram"))
            for d in range(DEPTH + 1)
        ])).alias("at"), "n",
    ).groupBy("at.depth", "at.gram").agg(F.sum("n").alias("n"))
    levels = levels.withColumn("context", F.shiftright("gram", 8))
    common = levels.groupBy("depth", "context").agg(F.sum("n").alias("uses")).where(
        F.col("uses") >= F.lit(max(1.0, least_share * total))
    )
    # At most 1 / least_share contexts of each depth are left, whatever the corpus.
    rows = levels.join(common, ["depth", "context"]).select("depth", "context", "gram", "n").collect()
    counts: dict[bytes, np.ndarray] = {}
    for depth, context, gram, n in rows:
        counts.setdefault(context.to_bytes(depth, "big"), np.zeros(256))[gram & 255] += n

    root = counts.get(b"", np.zeros(256)) + 0.5
    retained = {b"": root / root.sum()}
    for context in sorted(counts, key=lambda c: (len(c), c)):
        if context:
            shorter = next(retained[context[k:]] for k in range(1, len(context) + 1) if context[k:] in retained)
            seen = counts[context]
            share = seen[seen > 0] / seen.sum()
            if (share * np.log(share / shorter[seen > 0])).sum() >= divergence:
                retained[context] = (seen + prior * shorter) / (seen.sum() + prior)
    # States are the retained contexts and all that leads up to them.
    states = sorted({c[:k] for c in retained for k in range(len(c) + 1)}, key=lambda c: (len(c), c))
    number = {c: i for i, c in enumerate(states)}
    longer_states: dict[bytes, list[tuple[int, int]]] = {}
    for state in states[1:]:
        longer_states.setdefault(state[:-1], []).append((state[-1], number[state]))
    seen_bytes = np.flatnonzero(root > 0.5)
    column = np.full(256, len(seen_bytes), np.uint8)
    column[seen_bytes] = np.arange(len(seen_bytes))
    a_byte = np.append(seen_bytes, np.flatnonzero(root == 0.5)[:1])  # one for each column
    logs = np.zeros((len(states), len(a_byte)), np.float32)
    follow = np.zeros((len(states), len(a_byte)), np.int32)
    for i, state in enumerate(states):
        logs[i] = np.log10(next(retained[state[k:]] for k in range(len(state) + 1) if state[k:] in retained)[a_byte])
        if state:
            follow[i] = follow[number[next(state[k:] for k in range(1, len(state) + 1) if state[k:] in number)]]
        for byte, longer in longer_states.get(state, []):
            follow[i, column[byte]] = longer
    return SuffixTree(column, logs, follow)


def score_texts(df: DataFrame, id_col: str, text_col: str, tree: SuffixTree, words: DataFrame) -> DataFrame:
    """One row per input row: id, n_tokens, n_known, train_tokens, base_score, score.

    ``words`` are the training counts of ``count_words``. Tokens are the words and one end.
    ``base_score`` sums log10((c + 0.5) / (N + 0.5 (V + 1))) over them: c is the token's count, N
    that of all, V the number of distinct ones. ``score`` is the tree's. Null texts score as
    empty ones; repeated rows score alike; other columns are ignored.
    """
    tokens, distinct = words.agg(F.sum("n"), F.count(F.lit(1))).first()
    tokens = tokens or 0
    frequent = words.where(F.col("n") >= F.lit(max(1.0, FREQUENT_SHARE * tokens))).orderBy("word").collect()
    keys = np.array([r["word"] for r in frequent], np.int64)
    logs = np.log10(np.array([r["n"] for r in frequent], float) + 0.5)
    scale = float(np.log10(tokens + 0.5 * (distinct + 1)))
    fields = "n_tokens long, known long, logs double, score double, rare array<long>"
    schema = StructType([df.schema[id_col], *StructType.fromDDL(fields).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, edges = word_hashes(batch.column(1))
            hashes = np.insert(hashes, edges[1:], _END_WORD).view(np.int64)
            edges = edges + np.arange(len(edges))
            place = np.searchsorted(keys, hashes)
            known = np.zeros(len(hashes), bool)
            inside = place < len(keys)
            known[inside] = keys[place[inside]] == hashes[inside]
            found = np.zeros(len(hashes))
            found[known] = logs[place[known]]
            counted, summed = (np.append(0, np.cumsum(x)) for x in (known, found))
            sums = np.add.reduceat(found, edges[:-1]) if len(edges) > 1 else summed[:0]
            yield pa.RecordBatch.from_arrays([
                batch.column(0),
                pa.array(np.diff(edges)),
                pa.array(np.diff(counted[edges])),
                pa.array(sums),
                pa.array(tree.scores(batch.column(1).to_pylist())),
                pa.ListArray.from_arrays(pa.array((edges - counted[edges]).astype(np.int32)), pa.array(hashes[~known])),
            ], names=schema.names)

    scored = staged(
        df.select(id_col, text_col).mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare = scored.select("row", F.explode("rare").alias("word")).join(words, "word", "left")
    rest = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("more_logs"), F.count("n").alias("more_known")
    )
    none = F.lit(0)
    return scored.drop("rare").join(rest, "row", "left").select(
        id_col,
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", none)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * F.lit(scale)).alias("base_score"),
        "score",
    )
