"""Remove passages that occur more than once in a corpus, by prefix-free parsing.

Every position of the corpus begins a string of ``length`` bytes; a byte goes if a string that
covers it also begins elsewhere. Comparing all strings would move the corpus many times over, so
texts are parsed into phrases first. The trigger of a string is the place in it where a rolling
hash of 128 bytes is smallest. Neighbouring strings share triggers, and equal strings have
theirs at the same distance, so the stretches of text around one trigger are the phrases of a
dictionary, and the parse lists which phrase stands where.

- A phrase whose trigger bytes occur once holds no repeated string.
- In a phrase that occurs twice, all strings are repeated.
- Only different phrases with equal trigger bytes are looked into. Each is taken once from the
  dictionary, and its suffixes, cut to ``length`` bytes, are put into groups of equal ones: what
  the suffix order of dictionary and parse would bring together. Groups are formed by 128-bit
  fingerprints instead of by sorting, since only equality matters and no order has to be moved.

Then the results go back from the dictionary to every place in the parse.

Strings can also be counted in words. A text is then the sequence of its words' hashes, and all of
the above holds with a word in place of a byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pitwall.llm.common import in_parts, maybe_among, staged, whole_groups
from pitwall.llm.words import mixed, text_bytes, word_edges, word_hashes

COMMON = 200  # a phrase in over this part of all places is common; there are fewer of them than this
TASK_ENTRIES = 4096  # different phrases with equal trigger bytes that one task compares
_STEP = 1 << 13  # string starts looked at in one go; small arrays are reused, large ones are fetched from the system anew
_VALUES = np.random.default_rng(400).integers(1, 2**64, 256, np.uint64)
_BASE = np.uint64(0x2545F4914F6CDD1D)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


class Unit(NamedTuple):
    """What strings are made of."""

    split: Callable[[pa.StringArray], tuple[np.ndarray, np.ndarray]]  # all units, and where each text starts and the last ends
    size: int  # bytes that stand for a unit
    trigger: int  # units that a rolling hash covers


BYTES = Unit(text_bytes, 1, 128)
WORDS = Unit(word_hashes, 8, 16)


def _rolling(data: np.ndarray, trigger: int) -> np.ndarray:
    """A hash of the ``trigger`` units from each position on, where there are as many."""
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_VALUES[data] if data.dtype == np.uint8 else data) * powers, out=sums[1:])
    back = np.full(len(data) - trigger + 1, _INVERSE, np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mixed((sums[trigger:] - sums[:-trigger]) * back)


def _leftmost_lowest(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` hashes, the place of its smallest, the first among equals."""
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    blocks = -(-len(keys) // width)
    padded = np.full(blocks * width, 2**64 - 1, np.uint64)
    padded[: len(keys)] = keys
    padded = padded.reshape(blocks, width)
    ahead = np.minimum.accumulate(padded, axis=1).ravel()
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(keys) - width + 1
    return (np.minimum(behind[:count], ahead[width - 1 : width - 1 + count]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def phrases_of(
    data: np.ndarray, length: int, trigger: int = BYTES.trigger
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of one text: trigger, first and last start of the strings that have this trigger."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3
    found: list[np.ndarray] = []
    for at in range(0, len(data) - length + 1, _STEP):
        part = data[at : at + _STEP + length - 1]
        found.append(at + _leftmost_lowest(_rolling(part, trigger), length - trigger + 1))
    triggers = np.concatenate(found)
    first = np.flatnonzero(np.diff(triggers, prepend=-1))
    return triggers[first], first, np.append(first[1:], len(triggers)) - 1


def _parse(df: DataFrame, id_col: str, text_col: str, length: int, unit: Unit) -> DataFrame:
    """The parse of all texts: doc, mark and phrase, first, last.

    ``mark`` is a hash of the trigger's units and ``phrase`` of the whole phrase; together they
    name an entry of the dictionary in 128 bits. ``first`` and ``last`` are the starts of the
    phrase's strings.
    """
    schema = StructType([
        StructField("doc", df.schema[id_col].dataType),
        *StructType.fromDDL("mark long, phrase long, first int, last int").fields,
    ])
    size = unit.size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = unit.split(batch.column(1))
            docs, marks, phrases, places = [], [], [], []
            for doc, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
                triggers, firsts, lasts = phrases_of(data[a:b], length, unit.trigger)
                text = data[a:b].tobytes()
                for trigger, first, last in zip(triggers.tolist(), firsts.tolist(), lasts.tolist(), strict=True):
                    marks.append(xxhash.xxh3_64_intdigest(text[trigger * size : (trigger + unit.trigger) * size]))
                    phrases.append(xxhash.xxh3_64_intdigest(text[first * size : (last + length) * size], seed=trigger - first))
                docs.append(np.full(len(firsts), doc))
                places.append(np.array([firsts, lasts], np.int32))
            if marks:
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.concatenate(docs))),
                    pa.array(np.array(marks, np.uint64).view(np.int64)),
                    pa.array(np.array(phrases, np.uint64).view(np.int64)),
                    *map(pa.array, np.concatenate(places, axis=1)),
                ], names=schema.names)

    return df.select(id_col, text_col).mapInArrow(in_parts(run), schema)


def _entry_texts(texts: DataFrame, length: int, unit: Unit) -> DataFrame:
    """The units of the given entries of the dictionary: mark, phrase, text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, edges = unit.split(batch.column(0))
            rows = [
                (e["mark"], e["phrase"], data[start + e["first"] : start + e["last"] + length].tobytes())
                for start, entries in zip(edges[:-1].tolist(), batch.column(1).to_pylist(), strict=True)
                for e in entries
            ]
            if rows:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), names=["mark", "phrase", "text"])

    return texts.select("text", "entries").mapInArrow(in_parts(run), "mark long, phrase long, text binary")


def _prints(texts: list[bytes], length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each string of ``length`` units, the number of its text, and its place there."""
    counts = np.array([len(t) // size - length + 1 for t in texts])
    width = length * size
    prints = [xxhash.xxh3_64_intdigest(t[k : k + width]) for t in texts for k in range(0, len(t) - width + 1, size)]
    row = np.repeat(np.arange(len(texts)), counts)
    return np.array(prints, np.uint64), row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def _equal_in_task(entries: DataFrame, length: int, size: int) -> DataFrame:
    """For entries with equal marks, the strings that another of them holds too: mark, phrase, starts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 1):
            marks = table["mark"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(marks)) + 1).tolist(), len(marks)]
            found = []
            for a, b in zip(edges, edges[1:]):
                prints, row, place = _prints(table["text"][a:b].to_pylist(), length, size)
                _, inverse, times = np.unique(prints, return_inverse=True, return_counts=True)
                twice = times[inverse] > 1
                for k, phrase in enumerate(table["phrase"][a:b].to_pylist()):
                    if len(starts := place[twice & (row == k)] if b - a < 32 else place[twice][row[twice] == k]):
                        found.append((int(marks[a]), phrase, starts.tolist()))
            if found:
                marks_of, phrases, starts = map(list, zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(marks_of), pa.array(phrases), pa.array(starts, pa.list_(pa.int32()))],
                    names=["mark", "phrase", "starts"],
                )

    return entries.repartition("mark").sortWithinPartitions("mark").select("mark", "phrase", "text").mapInArrow(
        run, "mark long, phrase long, starts array<int>"
    )


def _equal_across_tasks(entries: DataFrame, length: int, size: int) -> DataFrame:
    """The same for marks that have too many entries for one task: strings are shuffled by their hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, row, place = _prints(batch.column(2).to_pylist(), length, size)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)),
                pa.array(place.astype(np.int32)), pa.array(prints.view(np.int64)),
            ], names=["mark", "phrase", "start", "print"])

    strings = entries.select("mark", "phrase", "text").mapInArrow(run, "mark long, phrase long, start int, print long")
    twice = strings.groupBy("mark", "print").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    return strings.join(twice, ["mark", "print"]).groupBy("mark", "phrase").agg(F.collect_list("start").alias("starts"))


def repeated_starts(df: DataFrame, id_col: str, text_col: str, length: int, unit: Unit = BYTES) -> DataFrame:
    """Where strings of ``length`` units begin that also begin elsewhere: the id and ``hits``.

    A hit is a phrase with ``first`` and ``last``; all strings that begin between them are
    repeated, or, if ``starts`` is not null, those that begin so far after ``first``.
    """
    every = staged(_parse(df, id_col, text_col, length, unit), "parse")
    marks = every.groupBy("mark").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("mark")
    # A mark that passes although it is used once has one phrase in one place, which gives no hit.
    parse = staged(maybe_among(every, "mark", marks, "shared").where("shared").drop("shared"), "shared-parse")
    dictionary = staged(
        parse.groupBy("mark", "phrase").agg(
            F.count(F.lit(1)).alias("places"), F.min(F.struct("doc", "first", "last")).alias("at")
        ),
        "dictionary",
    )
    several = dictionary.groupBy("mark").agg(F.count(F.lit(1)).alias("entries")).where("entries > 1")
    looked_into = dictionary.join(several, "mark")
    in_texts = looked_into.groupBy(F.col("at.doc").alias(id_col)).agg(
        F.collect_list(F.struct("mark", "phrase", "at.first", "at.last")).alias("entries")
    )
    texts = maybe_among(df.select(id_col, F.col(text_col).alias("text")), id_col, in_texts, "_wanted").where("_wanted")
    entries = staged(
        _entry_texts(texts.join(in_texts, id_col), length, unit).join(several, "mark"), "dictionary-texts"
    )
    partly = _equal_in_task(entries.where(F.col("entries") <= TASK_ENTRIES), length, unit.size).unionByName(
        _equal_across_tasks(entries.where(F.col("entries") > TASK_ENTRIES), length, unit.size)
    )
    once = partly.join(dictionary.where("places = 1").select("mark", "phrase"), ["mark", "phrase"])
    whole = dictionary.where("places > 1").select("mark", "phrase", F.lit(None).cast("array<int>").alias("starts"))
    # Phrases that stand in very many places are few: their rows are picked out without a join.
    most = dictionary.agg(F.sum("places")).first()[0] or 0
    common = dictionary.where(F.col("places") > max(1, most // COMMON)).select("mark", "phrase").collect()
    is_common = F.col("mark").isin([r["mark"] for r in common]) & F.col("phrase").isin([r["phrase"] for r in common])
    hits = parse.where(~is_common).join(whole.unionByName(once).where(~is_common), ["mark", "phrase"]).select(
        "doc", "first", "last", "starts"
    ).unionAll(parse.where(is_common).select("doc", "first", "last", F.lit(None).cast("array<int>")))
    return staged(
        hits.groupBy(F.col("doc").alias(id_col)).agg(
            F.collect_list(F.struct("first", "last", "starts")).alias("hits")
        ),
        "repeated-starts",
    )


def _bytes_of_words(covered: np.ndarray, begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which bytes of a text lie in runs of covered words, from a run's first word to the end of its last."""
    edges = np.diff(covered.astype(np.int8), prepend=0, append=0)
    change = np.zeros(size + 1, np.int32)
    change[begins[edges[:-1] == 1]] += 1
    change[ends[edges[1:] == -1]] -= 1
    return np.cumsum(change[:-1]) > 0


def remove_repeated_passages(
    df: DataFrame, id_col: str, text_col: str, length: int = 400, unit: Unit = BYTES
) -> DataFrame:
    """``df`` without bytes that a repeated string of ``length`` bytes, or of ``length`` words, covers.

    Words are equal if they differ only in the case of A to Z; the space between them does not
    count, and goes with them.

    Texts are UTF-8 bytes; strings never cross texts, but may repeat within one; all are judged
    on the input. The text column holds what is left, a character of which any byte stays being
    dropped if it is broken. Added columns: ``n_bytes``, ``n_removed``, ``n_spans`` (longest
    removed runs), ``kept_sha256`` (of the exact remaining bytes); columns of these names are
    replaced. Null texts count as empty and stay null. Ids must be unique and not null.
    """
    if length <= unit.trigger:
        raise ValueError(f"length must be over {unit.trigger}")
    added = StructType.fromDDL("n_bytes long, n_removed long, n_spans long, kept_sha256 string").fields
    columns = [c for c in df.columns if c not in {f.name for f in added}]
    fields = [df.schema[c] for c in columns]
    at = columns.index(text_col)
    in_words = unit.split is word_hashes
    spans = repeated_starts(df.select(id_col, text_col), id_col, text_col, length, unit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = batch.column(0).flatten()
            column = arrays[at]
            data, edges = text_bytes(column)
            texts, figures = [], []
            for row, hits in enumerate(batch.column(1).to_pylist()):
                text = data[edges[row] : edges[row + 1]]
                begins, ends = word_edges(text) if hits and in_words else (None, None)
                change = np.zeros((len(text) if begins is None else len(begins)) + 1, np.int32)
                for hit in hits or []:
                    if hit["starts"] is None:
                        change[hit["first"]] += 1
                        change[hit["last"] + length] -= 1
                    else:
                        starts = hit["first"] + np.array(hit["starts"])
                        change[starts] += 1
                        change[starts + length] -= 1
                covered = np.cumsum(change[:-1]) > 0
                if begins is not None:
                    covered = _bytes_of_words(covered, begins, ends, len(text))
                kept = text[~covered].tobytes()
                runs = int((np.diff(covered.astype(np.int8), prepend=0) == 1).sum())
                figures.append((len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
                texts.append(kept.decode(errors="ignore") if column[row].is_valid else None)
            arrays[at] = pa.array(texts, column.type)
            more = [pa.array(list(x), pa.string() if k == 3 else pa.int64()) for k, x in enumerate(zip(*figures))]
            if figures:
                yield pa.RecordBatch.from_arrays([*arrays, *more], names=[*columns, *(f.name for f in added)])

    # Rows travel as one column, so that no name of theirs can clash. Texts without repeats, most of
    # them, are not shuffled.
    rows = df.select(F.col(id_col).alias("id"), F.struct(*columns).alias("row"))
    spans = spans.select(F.col(id_col).alias("id"), "hits")
    flagged = maybe_among(rows, "id", spans, "hit")
    joined = flagged.where("hit").join(spans, "id", "left").select("row", "hits")
    alone = flagged.where("not hit").select("row", F.lit(None).cast(spans.schema["hits"].dataType).alias("hits"))
    return joined.unionAll(alone).mapInArrow(in_parts(run), StructType([*fields, *added]))
