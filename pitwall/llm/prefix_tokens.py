"""Encode text with a byte-pair vocabulary by dynamic programming over prefixes.

The last token of a prefix's encoding is unique. An automaton over the vocabulary finds all tokens
that end a prefix; the right one is the token that the encoding before it cannot merge with. It is
stored for every prefix, and the back-pointers from the end of a word give its tokens, exactly
those that merging in order of rank would leave.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from pitwall.llm.common import map_texts

END = " "  # stands for the sign of a word's end, which byte-level text cannot hold
_REMEMBERED = 150_000  # newer entries of each cache of a Python worker, which holds as many older ones
_LONG = 64  # bytes from which a text is encoded anew each time
_NEVER = 1 << 40
# Latin letters and common signs. Normalizing only lowers them, and all definitions of letters agree on them.
_PLAIN = regex.compile("[ -~\u00a1-\u00ac\u00ae-\u017f]*+")
# Byte-level text has a printable letter for every byte; these are the letters of the bytes without one in Latin-1.
_LETTERS = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


class Remembered(dict):
    """A function's results for short keys, made when first asked for.

    When they are too many, those not asked for since the last time are forgotten, so frequent ones stay.
    """

    def __init__(self, make: Callable):
        super().__init__()
        self.make = make
        self.older: dict = {}

    def __missing__(self, key: bytes | str | int) -> object:
        made = self.older[key] if key in self.older else self.make(key)
        if isinstance(key, int) or len(key) < _LONG:
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[key] = made
        return made


class PrefixEncoder:
    """A vocabulary with its merges, and the tokens of the words and chunks seen so far."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            text = file.read()
        definition = json.loads(text)
        settings = definition["model"]
        suffix = settings.get("end_of_word_suffix") or ""
        rules = Tokenizer.from_str(text)
        self.normalizer, self.splitter = rules.normalizer, rules.pre_tokenizer
        # Plain text is split here by the definition's own pattern, at a third of the cost.
        first, *others = (definition["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        plain = first.get("type") == "Split" and first["invert"] and first["behavior"] == "Removed"
        plain = plain and [(o["type"], o["use_regex"], o["add_prefix_space"]) for o in others] == [("ByteLevel", False, False)]
        self.pattern = regex.compile(first["pattern"]["Regex"]) if plain else None
        self.lowers = bool(self.normalizer) and self.normalizer.normalize_str("A") == "a"
        self.texts = {i: token for token, i in rules.get_vocab(with_added_tokens=True).items()}
        self.special = {t.content: i for i, t in rules.get_added_tokens_decoder().items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.end = END if suffix else ""
        numbers = settings["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in settings["merges"]]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = numbers[left], numbers[right]
            self.rank[pair] = rank
            self.halves[numbers[left + right]] = (*pair, rank)
        self.tokens = ahocorasick.Automaton()
        reached: set[int] = set()
        merged = [numbers[left + right] for left, right in merges]
        for number in [*(i for i in numbers.values() if i not in self.halves), *merged]:
            if number in self.halves:
                left, right, rank = self.halves[number]
                if left not in reached or right not in reached or not self.stay_apart(left, right, rank):
                    continue
            reached.add(number)
            token = self.texts[number]
            own = token.removesuffix(suffix) + END if suffix and token.endswith(suffix) else token
            self.tokens.add_word(own, (number, len(own)))
        self.tokens.make_automaton()
        self.size = max(self.texts) + 1
        self.fits = Remembered(lambda pair: self.stay_apart(*divmod(pair, self.size)))  # a pair is one number
        self.words = Remembered(self.word)
        self.chunks = Remembered(self.chunk)

    def stay_apart(self, left: int, right: int, until: int = _NEVER) -> bool:
        """Whether no merge of a rank below ``until`` joins the neighbours ``left`` and ``right``.

        Before they were whole, their parts met at the same border. A merge of two such parts
        happens unless either was merged into its own token earlier; of equal ranks the left comes first.
        """
        x, x_until = left, until
        while True:
            y, y_until = right, until
            while True:
                rank = self.rank.get((x, y), _NEVER)
                if rank < x_until and rank <= y_until:
                    return False
                if y not in self.halves:
                    break
                y, _, y_until = self.halves[y]
            if x not in self.halves:
                return True
            _, x, x_until = self.halves[x]

    def word(self, text: str) -> bytes:
        """Token ids, as 32-bit numbers, of one word in byte-level letters."""
        at = len(text) + len(self.end)
        last = [-1] * (at + 1)  # of each prefix's encoding, the last token
        begin = [0] * (at + 1)  # and where it begins
        fits, size, done = self.fits, self.size, -1
        for end, (number, length) in self.tokens.iter(text + self.end):
            if end != done:
                start = end + 1 - length
                if not start or (last[start] >= 0 and fits[last[start] * size + number]):
                    last[end + 1], begin[end + 1], done = number, start, end
        ids = []
        while at:
            ids.append(last[at])
            at = begin[at]
        ids.reverse()
        return array("i", ids).tobytes()

    def chunk(self, data: bytes) -> bytes:
        """Token ids of text without white space or special tokens."""
        text = data.decode()
        if self.pattern and _PLAIN.fullmatch(text):
            found = self.pattern.findall(text.lower() if self.lowers else text)
            if not text.isascii():
                found = [word.encode().decode("latin-1").translate(_LETTERS) for word in found]
            return b"".join([self.words[word] for word in found])
        text = self.normalizer.normalize_str(text) if self.normalizer else text
        return b"".join([self.words[word] for word, _ in self.splitter.pre_tokenize_str(text)])

    def encode(self, text: str) -> bytes:
        """Token ids, as 32-bit numbers, of a whole text. No word reaches over white space."""
        if self.special and any(sign in text for sign in self.special):
            return b"".join(
                [
                    array("i", [self.special[part]]).tobytes() if part in self.special else self.encode(part)
                    for part in self.special_pattern.split(text)
                ]
            )
        return b"".join([self.chunks[data] for data in text.encode().split()])


def _path(vocabulary: str) -> str:
    return os.path.join(os.environ.get("TOKENIZER_DIR", ""), vocabulary)


@lru_cache(maxsize=1)
def load_encoder(vocabulary: str) -> PrefixEncoder:
    """A Python worker keeps the encoder from task to task."""
    return PrefixEncoder(_path(vocabulary))


@lru_cache(maxsize=1)
def load_tokens(vocabulary: str) -> pa.Array:
    """The text of every token, by id."""
    with open(_path(vocabulary), encoding="utf-8") as file:
        definition = json.load(file)
    texts = {i: token for token, i in definition["model"]["vocab"].items()}
    texts |= {token["id"]: token["content"] for token in definition["added_tokens"]}
    return pa.array([texts.get(i, "") for i in range(max(texts) + 1)], pa.large_string())


def encode(df: DataFrame, id_col: str, text_col: str, vocabulary: str) -> DataFrame:
    """One row per input row: its id and ``ids``, the token ids of the whole text.

    Null, empty and blank texts have no tokens; repeated rows are encoded alike, an empty table
    stays empty, and other columns are ignored. ``vocabulary`` is a definition file of a byte-level
    vocabulary that drops white space, on every executor, relative to ``TOKENIZER_DIR`` if that is set.
    """

    def rows(batches: Iterator) -> Iterator[dict]:
        encoder = load_encoder(vocabulary)
        for ids, texts in batches:
            parts = [encoder.encode(text) for text in texts]
            ends = np.cumsum([0, *(len(p) // 4 for p in parts)])
            flat = pa.array(np.frombuffer(b"".join(parts), "<i4"))
            yield {id_col: ids, "ids": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)}

    return map_texts(df, id_col, text_col, rows, "ids array<int>")


def decode(df: DataFrame, ids_col: str, vocabulary: str, text_col: str = "decoded") -> DataFrame:
    """``df`` with ``text_col``: the tokens of ``ids_col``, special ones included, joined by single spaces.

    The vocabulary defines no other way back to text. Null ids give null; a column of that name is replaced.
    """
    kept = [c for c in df.columns if c != text_col]
    at = kept.index(ids_col)
    schema = StructType([*(df.schema[c] for c in kept), StructField(text_col, StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = load_tokens(vocabulary)
        for batch in batches:
            ids = batch.column(at)
            ends = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False).cumsum()
            lists = pa.LargeListArray.from_arrays(
                pa.array(np.append(0, ends), pa.int64()), tokens.take(ids.flatten())
            )
            joined = pc.if_else(ids.is_valid(), pc.binary_join(lists, pa.scalar(" ", pa.large_string())), None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, joined], names=schema.names)

    return df.select(*kept).mapInArrow(run, schema)
