"""Hash the words of whole batches of texts at once, without building a Python string per word.

Words are runs of bytes other than space and tab to carriage return; A to Z count as lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_STEP = 1 << 13  # bytes looked at in one go: small arrays are reused, large ones are fetched from the system anew; a step ends at the next space
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_VALUES = np.random.default_rng(20).integers(1, 2**64, 256, np.uint64)[_LOWER]
_BASE = np.uint64(0x5851F42D4C957F2D - 2)  # 3 modulo 8


def _powers(count: int) -> np.ndarray:
    powers = np.full(count, _BASE, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, one after another, and where each text starts and the last ends."""
    texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    edges = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[edges[0] : edges[-1]], edges - edges[0]


def word_edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of one text begins and where it ends, in bytes."""
    change = np.diff(~_SPACE[data], prepend=False, append=False)
    return np.flatnonzero(change)[::2], np.flatnonzero(change)[1::2]


def word_hashes(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and the number of words before each text and in all."""
    data, edges = text_bytes(texts)
    borders = np.zeros(len(data) + 1, bool)
    borders[edges] = True
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at = 0
    while at < len(data):
        end = at + _STEP
        while end < len(data) and not (gap := _SPACE[data[end : end + 4096]]).any():
            end += 4096
        end = min(len(data), end + int(gap.argmax()) if end < len(data) else end)
        solid = ~_SPACE[data[at:end]]
        place = np.flatnonzero(solid)
        if len(place):
            first = np.ones(len(place), bool)
            first[1:] = (np.diff(place) > 1) | borders[at + place[1:]]
            begins = np.flatnonzero(first)
            lengths = np.diff(begins, append=len(place))
            inside = np.arange(len(place)) - np.repeat(begins, lengths)
            values = _VALUES[data[at:end][place]] * _powers(int(lengths.max()))[inside]
            hashes.append(mixed(np.add.reduceat(values, begins)))
            starts.append(at + place[begins])
        at = end
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(starts, edges)


def shingle_sets(texts: pa.StringArray, words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    A shorter text has one run, all its words; one without words has none.
    """
    hashes, edges = word_hashes(texts)
    odd = _powers(words + 1)[1:]
    count = max(0, len(hashes) - words + 1)
    runs = np.zeros(count, np.uint64)
    for k in range(words):
        runs += hashes[k : k + count] * odd[k]
    runs = mixed(runs)
    sets = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        if b - a >= words:
            own = np.sort(runs[a : b - words + 1])
            sets.append(own[np.append(True, own[1:] != own[:-1])])
        elif b > a:
            sets.append(mixed((hashes[a:b] * odd[: b - a]).sum(keepdims=True) + np.uint64(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
