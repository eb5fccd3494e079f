"""Pack tokenised documents into as few fixed-length sequences as possible.

Only the number of items of each length matters for the plan, and there are at most
``capacity`` lengths, so the plan is made from that histogram whatever the number of items.
It is bin completion by branch and bound: best fit gives a first solution, then the largest length
left is completed with the undominated fillings of the room beside it, the fullest first. A branch is
left once it wastes more than a better solution may, and the search ends at the least number of
sequences that could hold all lengths, or after ``SEARCH`` fillings beyond its first branch.
A filling is used for as many sequences as its lengths last. Spark numbers the items of each length
in parallel and looks up their places in the plan.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitwall.llm.common import map_texts, staged

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
ALTERNATIVES = 3  # fillings tried for one largest length
SEARCH = 2000  # fillings looked into after the first branch
_SPACES = re.compile(r"\s ")
_BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
_REMEMBERED = 150_000  # words a worker keeps the tokens of, the first it meets


class WordTokens(dict):
    """Word, without the space before it, to the bytes of its 32-bit token ids."""

    def __init__(self, encoding: tiktoken.Encoding, definition: str):
        super().__init__()
        self.encoding, self.definition = encoding, definition

    def ids(self, text: str) -> bytes:
        try:
            ids = self.encoding.encode(text, allowed_special="all")
        except ValueError:  # its pattern gives up on runs of very many spaces
            ids = Tokenizer.from_file(self.definition).encode(text, add_special_tokens=False).ids
        return np.array(ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.ids(" " + word)
        if len(self) < _REMEMBERED:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text. No token reaches from other characters into a space after them."""
        if _SPACES.search(text):
            first, *rest = _BEFORE_SPACE.split(text)
            return self.ids(first) + b"".join([self[piece[1:]] for piece in rest])
        first, *rest = text.split(" ")
        return self.ids(first) + b"".join([self[word] for word in rest])


def load_encoding(path: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of base64 tokens and ranks; the end-of-text sign takes the next id."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        "byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)}
    )


def token_pieces(
    df: DataFrame, id_col: str, text_col: str, capacity: int, vocabulary: str, definition: str, end_id: int = 0
) -> DataFrame:
    """The pieces of at most ``capacity`` tokens into which each tokenised text, ended by ``end_id``, is cut.

    Columns: the id, ``piece`` from 0, ``start`` and ``length`` in tokens, ``ids_crc32`` of the
    little-endian 32-bit ids. Only the first piece of a longer text may be shorter than
    ``capacity``. A null or empty text is its end alone. ``vocabulary`` is a rank file and
    ``definition`` the full definition of the same vocabulary, for texts that the quicker library
    cannot split; both are on every executor, relative to ``TOKENIZER_DIR`` if that is set.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    end = np.array([end_id], "<u4").tobytes()

    def rows(batches: Iterator) -> Iterator[dict]:
        folder = os.environ.get("TOKENIZER_DIR", "")
        words = WordTokens(load_encoding(os.path.join(folder, vocabulary)), os.path.join(folder, definition))
        for ids, texts in batches:
            out: dict[str, list] = {id_col: [], "piece": [], "start": [], "length": [], "ids_crc32": []}
            for doc, text in zip(ids, texts, strict=True):
                data = words.encode(text) + end
                total = len(data) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    crc = zlib.crc32(memoryview(data)[4 * a : 4 * b])
                    for name, value in zip(out, (doc, piece, a, b - a, crc)):
                        out[name].append(value)
            yield out

    return map_texts(df, id_col, text_col, rows, "piece int, start long, length long, ids_crc32 long")


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, largest first, that fill ``room`` as far as possible, each used at most as often as it is there.

    Of the best fillings it is the one with the largest lengths, so no others could be joined into
    one length that is there. Sums are kept as the bits of a number, for all lengths up to each.
    """
    within = (1 << room + 1) - 1
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    sums = [1]
    for length in lengths:
        reached, left, step = sums[-1], min(int(counts[length]), room // length), 1
        while left:
            taken = min(step, left)
            reached |= reached << taken * length & within
            left -= taken
            step *= 2
        sums.append(reached)
    filled = sums.pop().bit_length() - 1
    best: list[int] = []
    for length in reversed(lengths):
        smaller = sums.pop()
        most = min(int(counts[length]), filled // length)
        taken = next(n for n in range(most, -1, -1) if smaller >> filled - n * length & 1)
        best += [length] * taken
        filled -= taken * length
    return best


def undominated_fillings(room: int, counts: np.ndarray) -> list[list[int]]:
    """The fullest filling of ``room`` and some less full ones that are not simply the same with smaller lengths."""
    found = [best_filling(room, counts)]
    while len(found) < ALTERNATIVES and (filled := sum(found[-1])) > 1:
        other = best_filling(filled - 1, counts)
        if not other:
            break
        found.append(other)
    return [
        f for i, f in enumerate(found)
        if not any(len(g) >= len(f) and all(a >= b for a, b in zip(g, f)) for g in found[:i])
    ]


def best_fit(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fillings and how often each is used if every length, largest first, goes where the least room is left."""
    open_by_room: dict[int, list[tuple[list[int], int]]] = {capacity: []}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            room = min((r for r, bins in open_by_room.items() if r >= length and bins), default=None)
            if room is None:
                per = capacity // length
                filling, times = ([length] * per, left // per) if left >= per else ([length] * left, 1)
            else:
                old, times = open_by_room[room].pop()
                if times > left:
                    open_by_room[room].append((old, times - left))
                    times = left
                filling = [*old, length]
            left -= times * (filling.count(length) if room is None else 1)
            open_by_room.setdefault(capacity - sum(filling), []).append((filling, times))
    return [bin_ for bins in open_by_room.values() for bin_ in bins]


def few_sequences(counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Fillings that hold all lengths, and how often each is used, by bin completion."""
    total = int(counts @ np.arange(len(counts)))
    best, used = best_fit(counts, capacity), 0
    fewest = sum(times for _, times in best)
    branches = deque([(counts, 0, None, None)], maxlen=SEARCH)  # lengths left, waste, filling to take, what was taken
    first = True  # the first branch is followed to its end at any length
    while branches and fewest > -(-total // capacity) and used < SEARCH:
        left, waste, filling, taken = branches.pop()
        while True:
            if filling:
                per = np.bincount(filling, minlength=len(left))
                times = int((left[per > 0] // per[per > 0]).min())
                left, waste = left - times * per, waste + times * (capacity - sum(filling))
                taken = (taken, filling, times)
            if waste > (fewest - 1) * capacity - total:
                break
            if not left.any():
                best = []
                while taken:
                    taken, filling, times = taken
                    best.append((filling, times))
                fewest = sum(times for _, times in best)
                break
            largest = int(np.flatnonzero(left)[-1])
            rest = left.copy()
            rest[largest] -= 1
            filling, *others = ([largest, *f] for f in undominated_fillings(capacity - largest, rest))
            branches.extend((left, waste, other, taken) for other in reversed(others))
            used += not first
            if used >= SEARCH:
                break
        first = False
    return best


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for all items: (length, first rank, last rank, per sequence, first sequence, first offset).

    The item of rank r, counted from 0 among those of its length, is number j = r - first rank of
    its row; it goes to sequence ``first sequence + j // per sequence``, ``j % per sequence``
    lengths after ``first offset``.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    ranks = np.zeros(capacity + 1, np.int64)
    plan, sequence = [], 0
    for filling, times in few_sequences(counts, capacity):
        offset = 0
        for length in sorted(set(filling), reverse=True):
            n, rank = filling.count(length), int(ranks[length])
            plan.append((length, rank, rank + n * times - 1, n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    return plan


def pack(items: DataFrame, capacity: int) -> DataFrame:
    """``items``, which have a ``length`` of 1 to ``capacity``, with ``sequence_id`` and ``offset``.

    The items of a sequence follow each other from offset 0 without gaps. Items that fill a
    sequence alone get negative numbers. Columns named ``sequence_id`` or ``offset`` are replaced.
    An empty table stays empty; equal items are packed one by one.
    """
    names = [c for c in items.columns if c not in ("sequence_id", "offset")]
    kept = staged(
        items.select(F.struct(*names).alias("item"), F.col("length").cast("long").alias("size"))
        .withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}),
        "packing",
    )
    if kept.where(f"size is null or size < 1 or size > {capacity}").limit(1).count():
        raise ValueError(f"every length must be between 1 and {capacity}")
    loose = kept.where(F.col("size") < capacity)
    by_part = staged(loose.groupBy("part", "size").agg(F.count(F.lit(1)).alias("n")), "packing-counts")
    histogram = {r["size"]: r["n"] for r in by_part.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = kept.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity),
        "size long, first long, last long, per long, sequence long, place long",
    )
    before = by_part.select(
        "part", "size",
        (F.sum("n").over(Window.partitionBy("size").orderBy("part")) - F.col("n")).alias("before"),
    )
    rank = F.row_number().over(Window.partitionBy("part", "size").orderBy("row")) - 1
    ranked = loose.withColumn("rank", rank).join(before, ["part", "size"]).withColumn(
        "rank", F.col("rank") + F.col("before")
    )
    # The plan has a few rows per length, whatever the number of items.
    placed = ranked.join(
        F.broadcast(plan), (ranked["size"] == plan["size"]) & ranked["rank"].between(plan["first"], plan["last"])
    )
    nth = F.col("rank") - F.col("first")
    alone = kept.where(F.col("size") == capacity)
    return placed.select(
        "item.*",
        (F.col("sequence") + F.floor(nth / F.col("per"))).cast("long").alias("sequence_id"),
        (F.col("place") + nth % F.col("per") * F.col("length")).cast("long").alias("offset"),
    ).unionAll(
        alone.select("item.*", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    )
