"""Find credentials in texts: exact patterns, plus strings that compression cannot explain.

Patterns find assignments to secret-sounding names, access key ids and long hexadecimal
strings. Beyond them, every long mixed string that follows a sensitive word is a candidate.
Its novelty is the number of bytes it adds when zstandard compresses it after the text around
it, primed with a dictionary of ordinary identifiers and placeholders, over its length. A
placeholder, a repeated name or a path costs almost nothing; a random key costs its full length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pitwall.llm.common import in_parts, map_texts

KINDS = ["assign", "access", "hex"]
SPANS = "spans array<struct<kind: string, start: int, end: int, origin: string, novelty: double>>"

# Ordinary identifiers and placeholders that are not secrets.
IDENTIFIERS = (
    "password passwd secret token api_key apikey access_key client_secret private_key public_key "
    "your_api_key_here your-token-here example changeme placeholder undefined default username "
    "localhost 127.0.0.1 00000000-0000-0000-0000-000000000000 0123456789abcdef "
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/= "
    "application/json Content-Type Authorization Bearer Basic https://www.example.com/index.html "
    "environment variable process.env os.environ getenv config settings credentials "
    "base64 sha256 sha512 md5 hmac signature certificate BEGIN END RSA PRIVATE KEY "
    "import export function return class public static void string integer boolean null true false "
)

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}+")
_SENSITIVE = re.compile(
    r"(?ai:passw|passphrase|secret|token|credential|bearer|authorization|signature|(?:api|access|private|secret|encryption)[_\x20-]?key)"
)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}+")
_MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])", re.DOTALL)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, order of the kind, end) of every exact match, as code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


class NoveltyMeter:
    """Marginal compressed bytes of a string after the text around it."""

    def __init__(self, identifiers: str, around: int):
        prime = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=prime, write_content_size=False)
        self.around = around

    def novelty(self, text: str, start: int, end: int) -> float:
        context = (text[max(0, start - self.around) : start] + "\n" + text[end : end + self.around]).encode()
        piece = text[start:end].encode()
        size = len(self.compressor.compress(context + b"\n" + piece)) - len(self.compressor.compress(context + b"\n"))
        return size / len(piece)


def _candidates(text: str, reach: int) -> list[tuple[int, int]]:
    """Long strings of letters and digits that begin within ``reach`` characters after a sensitive word."""
    found, last = [], 0
    for word in _SENSITIVE.finditer(text):
        at = max(word.end(), last)
        while near := _CANDIDATE.search(text, at, word.end() + reach + 16):
            at = last = _CANDIDATE.match(text, near.start()).end()
            if _MIXED.match(text[near.start() : at]):
                found.append((near.start(), at))
    return found


@dataclass(frozen=True)
class SecretFinder:
    """Spans of patterns and of novel strings in one text; the settings of a scan."""

    identifiers: str = IDENTIFIERS
    reach: int = 48  # characters between a sensitive word and a candidate
    around: int = 512  # characters of context on either side
    min_novelty: float = 0.7

    @cached_property
    def meter(self) -> NoveltyMeter:
        return NoveltyMeter(self.identifiers, self.around)

    def spans(self, text: str) -> list[dict]:
        spans = [(s, kind, e, KINDS[kind], "pattern") for s, kind, e in pattern_spans(text)]
        taken = [(s, e) for s, _, e, _, _ in spans]
        at, covered = 0, 0
        for start, end in _candidates(text, self.reach):
            while at < len(taken) and taken[at][0] < end:
                covered = max(covered, taken[at][1])
                at += 1
            if covered <= start:
                spans.append((start, len(KINDS), end, "novel", "novelty"))
        found = [
            {"kind": kind, "start": s, "end": e, "origin": origin, "novelty": self.meter.novelty(text, s, e)}
            for s, _, e, kind, origin in sorted(spans)
        ]
        return [s for s in found if s["origin"] == "pattern" or s["novelty"] >= self.min_novelty]

    def redacted(self, text: str, mask: str) -> str:
        parts, at = [], 0
        for span in self.spans(text):
            if span["end"] > at:
                if span["start"] >= at:
                    parts += [text[at : span["start"]], mask]
                at = span["end"]
        return "".join([*parts, text[at:]])


def find_secrets(df: DataFrame, id_col: str, text_col: str, **settings) -> DataFrame:
    """One row per input row: its id and ``spans``, ordered by start, then kind.

    Pattern spans always stay (``origin`` ``pattern``); a candidate that overlaps none of them
    and whose novelty is at least ``min_novelty`` is added as kind ``novel`` (``origin``
    ``novelty``). Positions are code points with an exclusive end. Null and empty texts have no
    spans; repeated rows give repeated results; an empty table gives an empty result. Other
    columns are ignored, whatever their names. ``settings`` are those of ``SecretFinder``.
    """

    def rows(batches: Iterator) -> Iterator[dict]:
        finder = SecretFinder(**settings)
        for ids, texts in batches:
            yield {id_col: ids, "spans": [finder.spans(t) for t in texts]}

    return map_texts(df, id_col, text_col, rows, SPANS)


def redact_secrets(df: DataFrame, text_col: str, mask: str = "[secret]", **settings) -> DataFrame:
    """``df`` with every secret in its text replaced by ``mask``; nulls and all other columns stay."""
    at = df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = SecretFinder(**settings)
        for batch in batches:
            arrays = batch.columns
            texts = [None if t is None else finder.redacted(t, mask) for t in arrays[at].to_pylist()]
            arrays[at] = pa.array(texts, arrays[at].type)
            yield pa.RecordBatch.from_arrays(arrays, schema=batch.schema)

    return df.mapInArrow(in_parts(run), df.schema)
