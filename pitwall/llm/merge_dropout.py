"""Encode text with a merge-type SentencePiece vocabulary while leaving out some merges at random.

Characters are merged into pieces from an agenda, best merge first, and each candidate merge that
comes up is skipped with the dropout rate. The draws run on through a document: hashes of the
seed, the document's id and a counter say how many candidates are taken until the next is skipped.
So one seed always gives the same pieces, another seed gives others, a word is drawn anew wherever
it occurs, and every segmentation decodes to the same text. What a word becomes after given skips
is remembered, so that a word costs little more than its draws.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, count, repeat
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from pitwall.llm.common import map_texts
from pitwall.llm.words import mixed

SPACE = "▁"
_WORDS = re.compile(r" +[^ ]*|[^ ]+")
_WORDS_AND_BREAKS = re.compile(r" +[^ \n]*|[^ \n]+|\n+")
_REMEMBERED = 250_000  # segmentations a Python worker keeps, the first it makes
_NEVER = 1 << 40
_LONG = 32  # characters from which a word is merged anew each time
_DRAWS = 256  # drawn at a time


class Vocabulary:
    """Pieces, their merge scores and the pieces for single bytes."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.texts: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.bytes = [0] * 256
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[3:5], 16)] = i
                self.texts.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.texts.append(b"")
            else:
                self.ids[piece.replace(SPACE, " ")] = i
                self.scores[piece.replace(SPACE, " ")] = model.get_score(i)
                self.texts.append(piece.replace(SPACE, " ").encode())
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.order = {piece: ranks[score] for piece, score in self.scores.items()}
        # Where no piece joins a line break to anything else, words end there too and repeat more often.
        joined = any("\n" in piece and piece.strip("\n") for piece in self.ids)
        self.words = _WORDS if joined else _WORDS_AND_BREAKS

    def segment(self, word: str, left: float, draws: Iterator[float]) -> tuple[bytes, float]:
        """Piece ids of one word, spaces before it included, and how many candidates are still taken after it.

        ``left`` candidate merges are taken before the first is skipped, then as many as ``draws`` says each time.
        """
        pieces, left = (self._merge_few if len(word) < _LONG else self._merge_many)(word, left, draws)
        return array("i", self.numbers(pieces)).tobytes(), left

    def _merge_many(self, word: str, left: float, draws: Iterator[float]) -> tuple[list[str], float]:
        pieces: list[str | None] = list(word)
        length = len(pieces)
        after = list(range(1, length + 1))
        before = list(range(-1, length - 1))
        agenda: list[tuple[float, int, str, int]] = []
        scores = self.scores

        def propose(first: int, second: int) -> None:
            text = pieces[first] + pieces[second]
            if text in scores:
                heappush(agenda, (-scores[text], first, text, second))

        for i in range(length - 1):
            propose(i, i + 1)
        while agenda:
            _, first, text, second = heappop(agenda)
            if pieces[first] is None or pieces[second] is None or after[first] != second:
                continue
            if len(pieces[first]) + len(pieces[second]) != len(text):
                continue
            if not left:
                left = next(draws)
                continue
            left -= 1
            pieces[first], pieces[second] = text, None
            after[first] = after[second]
            if after[first] < length:
                before[after[first]] = first
                propose(first, after[first])
            if before[first] >= 0:
                propose(before[first], first)
        return [piece for piece in pieces if piece is not None], left

    def _merge_few(self, word: str, left: float, draws: Iterator[float]) -> tuple[list[str], float]:
        """The same with an agenda that lists the neighbours' places in the merge order: quicker for short words."""
        pieces, place = list(word), self.order.get
        agenda = list(map(place, map(add, word, word[1:]), repeat(_NEVER)))
        while agenda and (best := min(agenda)) < _NEVER:
            at = agenda.index(best)
            if left:
                left -= 1
                merged = pieces[at] = pieces[at] + pieces.pop(at + 1)
                del agenda[at]
                if at:
                    agenda[at - 1] = place(pieces[at - 1] + merged, _NEVER)
                if at < len(agenda):
                    agenda[at] = place(merged + pieces[at + 1], _NEVER)
            else:
                left = next(draws)
                agenda[at] = _NEVER
        return pieces, left

    def numbers(self, pieces: list[str]) -> list[int]:
        """The ids of pieces; characters without a piece become bytes."""
        try:
            return [self.ids[piece] for piece in pieces]
        except KeyError:
            found: list[int] = []
        for piece in pieces:
            number = self.ids.get(piece)
            found += [number] if number is not None else [self.bytes[b] for b in piece.encode()]
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that was encoded: the pieces joined, without the space put before the first word."""
        return b"".join([self.texts[i] for i in ids]).decode()[1:]


@lru_cache(maxsize=1)
def _vocabulary(name: str) -> Vocabulary:
    return Vocabulary(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name))


class Segmentation:
    """A word's pieces after given skips, and how many candidate merges came up since the last of them."""

    __slots__ = ("gaps", "longer", "pieces", "taken")

    def __init__(self, model: Vocabulary, word: str, gaps: tuple[int, ...]):
        first, *others = (*gaps, _NEVER)
        self.pieces, left = model.segment(word, first, iter(others))
        self.taken = _NEVER - left
        self.gaps = gaps  # the candidates taken before each skip
        self.longer: dict[float, Segmentation] | None = None  # with one more skip, by the candidates taken before it


class Words(dict):
    """Words to their segmentations without skips, from which those with skips are reached."""

    def __init__(self, model: Vocabulary):
        super().__init__()
        self.model = model
        self.made = 0
        self.met = bytearray(1 << 22)

    def is_kept(self, key: object) -> bool:
        """Whether to remember something: not the first time, as most of it never comes again, nor when enough is."""
        if self.made >= _REMEMBERED:
            return False
        place = hash(key) % len(self.met)
        again, self.met[place] = self.met[place], 1
        self.made += again
        return bool(again)

    def __missing__(self, word: str) -> Segmentation | None:
        """The segmentation without skips, if it is to be remembered; long words never are."""
        if len(word) >= _LONG or not self.is_kept(word):
            return None
        at = self[word] = Segmentation(self.model, word, ())
        return at

    def skipping(self, at: Segmentation, word: str, taken: int) -> Segmentation | None:
        """The segmentation that also skips a candidate, ``taken`` others after the last skip of ``at``, if remembered."""
        following = at.longer.get(taken) if at.longer else None
        if following is None and self.is_kept((word, at.gaps, taken)):
            at.longer = at.longer or {}
            following = at.longer[taken] = Segmentation(self.model, word, (*at.gaps, taken))
        return following

    def encode(self, text: str, draws: Iterator[float]) -> bytes:
        """Piece ids of a whole text; ``draws`` are the numbers of candidates taken between skips."""
        encoded, segment = [], self.model.segment
        left = next(draws)
        for word in self.model.words.findall(" " + text):
            at = self[word]
            if at is None:
                pieces, left = segment(word, left, draws)
                encoded.append(pieces)
                continue
            while left < at.taken:
                following = self.skipping(at, word, left)
                if following is None:  # merged anew, with the skips that were drawn for it so far
                    first, *others = (*at.gaps, left)
                    pieces, left = segment(word, first, chain(others, draws))
                    break
                at, left = following, next(draws)
            else:
                pieces = at.pieces
                left -= at.taken
            encoded.append(pieces)
        return b"".join(encoded)


def candidates_between_skips(key: int, dropout: float) -> Iterator[float]:
    """How many candidates are taken before the next is skipped, again and again, each skipped at the same rate."""
    if dropout <= 0:
        yield from repeat(math.inf)
    if dropout >= 1:
        yield from repeat(0)
    for start in count(0, _DRAWS):
        numbers = np.arange(start, start + _DRAWS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(key)
        even = ((mixed(numbers) >> np.uint64(11)) + 0.5) * 2.0**-53
        yield from (np.log(even) / math.log1p(-dropout)).astype(np.int64).tolist()


@lru_cache(maxsize=1)
def _words(vocabulary: str) -> Words:
    """A Python worker keeps the words it has seen from task to task."""
    return Words(_vocabulary(vocabulary))


def encode(
    df: DataFrame, id_col: str, text_col: str, vocabulary: str, dropout: float = 0.1, seed: int = 0
) -> DataFrame:
    """One row per input row: its id and ``pieces``, the piece ids of the whole text.

    Null texts encode as empty ones, to the pieces of the leading space alone; other columns are
    ignored. ``vocabulary`` is a model file on every executor, relative to ``TOKENIZER_DIR`` if
    that is set.
    """

    def rows(batches: Iterator) -> Iterator[dict]:
        words = _words(vocabulary)
        for ids, texts in batches:
            parts, ends = [], [0]
            for doc, text in zip(ids, texts, strict=True):
                key = xxhash.xxh3_64_intdigest(f"{seed} {doc}")
                parts.append(words.encode(text, candidates_between_skips(key, dropout)))
                ends.append(ends[-1] + len(parts[-1]) // 4)
            flat = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            yield {id_col: ids, "pieces": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)}

    return map_texts(df, id_col, text_col, rows, "pieces array<int>")


def decode(df: DataFrame, id_col: str, pieces_col: str, vocabulary: str) -> DataFrame:
    """One row per input row: its id and the ``text`` of its pieces; null pieces give null."""
    schema = StructType([df.schema[id_col], StructField("text", StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _vocabulary(vocabulary)
        for batch in batches:
            texts = [None if p is None else model.decode(p) for p in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=schema.names)

    return df.select(id_col, pieces_col).mapInArrow(run, schema)
