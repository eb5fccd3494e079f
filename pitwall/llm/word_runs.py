"""Find periodic runs of words: stretches that repeat with a fixed period at least twice.

A run holds each of its words at least twice, so a word that occurs once within a segment splits
it, and the pieces are split again until nothing changes. Little of ordinary text survives. The
surviving segments are scanned by lag, in bands from each power of two to the next: a run whose
period lies in a band repeats some aligned block of words at that lag, so only lags at which a whole
block recurs are followed, to the left and right as far as the words agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitwall.llm.common import map_texts

_TOGETHER = 200_000  # words looked at in one go; a longer text is taken alone
_WORDS = 2_000_000  # distinct words that are numbered before the numbering starts anew


def split_by_rare_words(words: np.ndarray, segments: np.ndarray, least: int) -> np.ndarray:
    """Places of the words that may lie in runs of ``least`` words or more, in order.

    ``segments`` numbers the texts that the words belong to, in order.
    """
    at = np.arange(len(words))
    done: list[np.ndarray] = []
    while len(at):
        keys = segments * (int(words.max()) + 1) + words[at]
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        kept = counts[inverse] > 1
        # Segments that lost no word are final.
        changed = np.zeros(int(segments.max()) + 1, bool)
        changed[segments[~kept]] = True
        done.append(at[~changed[segments]])
        kept &= changed[segments]
        at, segments = at[kept], segments[kept]
        if len(at):
            segments = np.cumsum(np.append(False, (np.diff(at) > 1) | (np.diff(segments) > 0)))
            long = np.bincount(segments) >= least
            at, segments = at[long[segments]], segments[long[segments]]
    return np.sort(np.concatenate([np.zeros(0, np.int64), *done]))


def _numbered(keys: np.ndarray) -> np.ndarray:
    return np.unique(keys, return_inverse=True)[1]


def _equal_after(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words from ``x`` on equal those from ``y`` on, where ``x < y``."""
    length = np.zeros(len(x), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        names = levels[k]
        there = np.flatnonzero(y + length < len(names))
        same = there[names[x[there] + length[there]] == names[y[there] + length[there]]]
        length[same] += 1 << k
    return length


def _equal_before(levels: list[np.ndarray], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many words before ``x`` equal those before ``y``, where ``x < y``."""
    length = np.zeros(len(x), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        names = levels[k]
        there = np.flatnonzero(x - length >= 1 << k)
        back = length[there] + (1 << k)
        same = there[names[x[there] - back] == names[y[there] - back]]
        length[same] += 1 << k
    return length


def find_runs(words: np.ndarray, edges: np.ndarray, least: int = 12) -> np.ndarray:
    """All runs in several texts, as rows (start, end, period) ordered by start, then period.

    ``words`` numbers the words of all texts, equal words alike; ``edges`` says where each text
    begins and the last ends. A run has at least ``least`` words and two periods, its period is the
    smallest, and no neighbouring word of its text continues it.
    """
    texts = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    at = split_by_rare_words(words, texts, least)
    if not len(at):
        return np.zeros((0, 3), np.int64)
    # Segments are now stretches of neighbouring places in one text; equal names mean the same segment too.
    segments = np.cumsum(np.append(False, (np.diff(at) > 1) | (np.diff(texts[at]) > 0)))
    longest = int(np.bincount(segments).max())
    levels = [_numbered(segments * (int(words.max()) + 1) + words[at])]  # names of blocks of 1, 2, 4, ... words
    while 2 << (len(levels) - 1) <= longest:
        half, names = 1 << (len(levels) - 1), levels[-1]
        levels.append(_numbered(names[:-half] * (int(names.max()) + 1) + names[half:]))
    found = []
    band = 1
    while 2 * band <= longest:
        # In a run of period q, at least max(least - q, q) neighbouring words equal those q further on.
        agreeing = min(max(least - q, q) for q in range(band, min(2 * band, band + least)))
        level = min(((agreeing + 1) // 2).bit_length() - 1, len(levels) - 1)
        names, block = levels[level], 1 << level
        size = len(names)
        order = np.argsort(names, kind="stable")
        keys = names[order] * size + order
        x = np.arange(0, size, block)
        # Within a run of a period up to the block's length, further recurrences only show that run again.
        known = np.concatenate([[[-1, 0, 1]], *found])
        known = known[known[:, 2] <= block]
        known = known[np.argsort(known[:, 0])]
        reach = np.maximum.accumulate(known[:, 1])[np.searchsorted(known[:, 0], x, "right") - 1]
        first = np.maximum(x + band, np.minimum(reach - block + 1, x + 2 * band))
        first = np.searchsorted(keys, names[x] * size + np.minimum(first, size))
        last = np.searchsorted(keys, names[x] * size + np.minimum(x + 2 * band, size))
        hits = last - first
        x = np.repeat(x, hits)
        y = order[np.repeat(first - np.cumsum(hits) + hits, hits) + np.arange(len(x))]
        period = y - x
        start = x - _equal_before(levels, x, y)
        end = y + _equal_after(levels, x, y)
        whole = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack([start, end, period], 1)[whole], axis=0))
        band *= 2
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found])
    # A multiple of a run's period gives the same stretch: keep the smallest.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.append(True, np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1))[: len(runs)]]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return np.stack([at[runs[:, 0]], at[runs[:, 0]] + runs[:, 1] - runs[:, 0], runs[:, 2]], 1)


def _groups(batches: Iterator[tuple[list, list[str]]]) -> Iterator[tuple[list, list[list[bytes]]]]:
    """Ids and words of some texts at a time."""
    for ids, texts in batches:
        own, split, size = [], [], 0
        for doc, text in zip(ids, texts, strict=True):
            own.append(doc)
            split.append(text.encode().split())
            size += len(split[-1])
            if size >= _TOGETHER:
                yield own, split
                own, split, size = [], [], 0
        if own:
            yield own, split


def periodic_runs(df: DataFrame, id_col: str, text_col: str, least: int = 12) -> DataFrame:
    """One row per input row: its id, ``runs`` (start, length, period; in words from 0) and ``collapsed``.

    Words are separated by ASCII white space and compared exactly. Runs may overlap and are ordered by
    start, then period. ``collapsed`` is the text with each run cut down to its first period and single
    spaces between words. Null, empty and blank texts have no runs and an empty ``collapsed``; repeated
    rows are looked at one by one, an empty table stays empty, and other columns are ignored.
    """

    def rows(batches: Iterator) -> Iterator[dict]:
        numbers: dict[bytes, int] = {}
        for ids, texts in _groups(batches):
            if len(numbers) > _WORDS:
                numbers.clear()
            edges = np.cumsum([0, *map(len, texts)])
            words = np.fromiter(
                (numbers.setdefault(word, len(numbers)) for text in texts for word in text), np.int64, edges[-1]
            )
            runs = find_runs(words, edges, least)
            bounds = np.searchsorted(runs[:, 0], edges)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 1], -1)
            dropped = np.cumsum(change) > 0
            collapsed = []
            for k, text in enumerate(texts):
                if bounds[k] < bounds[k + 1]:
                    gone = dropped[edges[k] : edges[k + 1]].tolist()
                    text = [word for word, drop in zip(text, gone, strict=True) if not drop]
                collapsed.append(b" ".join(text))
            begins = np.repeat(edges[:-1], np.diff(bounds))
            spans = pa.StructArray.from_arrays(
                [pa.array(runs[:, 0] - begins), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])],
                names=["start", "length", "period"],
            )
            yield {
                id_col: ids,
                "runs": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans),
                "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
            }

    return map_texts(
        df, id_col, text_col, rows, "runs array<struct<start:long,length:long,period:long>>, collapsed string"
    )
