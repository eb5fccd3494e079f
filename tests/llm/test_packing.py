"""Packing: pieces against the reference tokenizer, a valid and nearly full layout, odd inputs."""

from __future__ import annotations

import os
import zlib
from itertools import pairwise

import numpy as np
import pytest
from tokenizers import Tokenizer

from pitwall.llm import jobs, packing


def layout_is_valid(rows, capacity):
    places = {}
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        assert parts[0][0] == 0 and all(a + n == b for (a, n), (b, _) in pairwise(parts))
        assert sum(n for _, n in parts) <= capacity
    return len(places)


def test_documents_fill_few_sequences(spark, data_root):
    rows = jobs.packed_documents(spark, f"{data_root}/sf0.01").collect()
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()}
    used = layout_is_valid(rows, 2048)
    assert used <= 1.01 * sum(r["length"] for r in rows) / 2048 + 1
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = {}
    for r in rows:
        pieces.setdefault(r["doc_id"], []).append(r)
    assert set(pieces) == set(texts)
    for doc, parts in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0], "<u4")
        parts.sort(key=lambda r: r["piece"])
        assert sum(p["length"] for p in parts) == len(ids) and all(p["length"] == 2048 for p in parts[1:])
        for p in parts:
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"] : p["start"] + p["length"]].tobytes())


def test_odd_texts_tokenise_alike():
    directory = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(directory, "byte_bpe_50k.json"))
    words = packing.WordTokens(
        packing.load_encoding(os.path.join(directory, jobs.VOCABULARY)), os.path.join(directory, jobs.DEFINITION)
    )
    for text in ("", " ", "  a  b\n c ", "a<|endoftext|> b", "it's\t 12ab ,,\n\n x", "\x1c 　 é 😀", "a\x00 b", " \n ", " " * 1_000_000 + "b"):
        ids = np.frombuffer(words.encode(text), "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids, repr(text)


def test_odd_items(spark):
    items = spark.createDataFrame(
        [(i % 7, length, "x") for i, length in enumerate([10, 10, 10, 7, 7, 3, 3, 3, 1, 9, 5, 5] * 20)],
        "id int, length int, offset string",
    )
    rows = packing.pack(items, 10).collect()
    # 10, 9+1, 7+3 and 5+5 are full; twenty 3s are left, three to a sequence.
    assert len(rows) == 240 and layout_is_valid(rows, 10) == 20 * 7 + 7
    assert packing.pack(items.limit(0), 10).count() == 0
    with pytest.raises(ValueError):
        packing.pack(items, 9)
    df = spark.createDataFrame([(1, None), (1, ""), (2, "a " * 30)], "id int, t string")
    pieces = packing.token_pieces(df, "id", "t", 16, jobs.VOCABULARY, jobs.DEFINITION).collect()
    assert sorted(r["length"] for r in pieces)[:2] == [1, 1] and len(pieces) == 4


def test_thousands_of_empty_texts(spark):
    df = spark.range(5000).selectExpr("id", "if(id % 2 = 0, null, '') as t").unionAll(
        spark.createDataFrame([(-1, "a " * 1500)], "id long, t string")
    )
    pieces = packing.token_pieces(df, "id", "t", 2048, jobs.VOCABULARY, jobs.DEFINITION)
    rows = packing.pack(pieces, 2048).collect()
    assert len(rows) == pieces.count() and {r["id"] for r in rows} == set(range(-1, 5000))
    assert layout_is_valid(rows, 2048) == -(-sum(r["length"] for r in rows) // 2048)


def test_filling_is_the_best_one():
    rng = np.random.default_rng(3)
    for _ in range(200):
        counts = np.zeros(41, int)
        for length in rng.integers(1, 41, rng.integers(1, 7)):
            counts[length] += 1
        room = int(rng.integers(1, 41))
        items = [length for length in range(41) for _ in range(counts[length])]
        sums = {0}
        for item in items:
            sums |= {s + item for s in sums if s + item <= room}
        assert sum(packing.best_filling(room, counts)) == max(sums)


def fewest_bins(items, capacity):
    """Every way of placing the items, largest first."""
    best = len(items)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(items):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= items[i]}:
            others = list(rooms)
            others.remove(room)
            place(i + 1, [*others, room - items[i]])
        place(i + 1, [*rooms, capacity - items[i]])

    place(0, [])
    return best


def test_few_items_take_the_fewest_sequences():
    rng = np.random.default_rng(11)
    for _ in range(150):
        capacity = int(rng.integers(5, 30))
        items = sorted(rng.integers(max(1, capacity // 5), capacity, rng.integers(1, 10)).tolist(), reverse=True)
        fillings = packing.few_sequences(np.bincount(items, minlength=capacity + 1), capacity)
        assert sorted(sum((f * times for f, times in fillings), []), reverse=True) == items
        assert all(sum(f) <= capacity for f, _ in fillings)
        assert sum(times for _, times in fillings) == fewest_bins(items, capacity)


def test_the_search_ends_where_few_lengths_fit_together():
    lengths, counts = np.unique(np.random.default_rng(1).integers(500, 1400, 5000), return_counts=True)
    plan = packing.plan_sequences(dict(zip(lengths.tolist(), counts.tolist())), 2048)
    assert sum((last - first + 1) for _, first, last, *_ in plan) == 5000
