"""Merge dropout: exact round trips, the library's own pieces without dropout, seeds, odd texts."""

from __future__ import annotations

import math
import os
from itertools import repeat

import numpy as np
import pytest
import sentencepiece

from pitwall.llm import merge_dropout

MODEL = "piece_bpe_32k.model"
ODD = [None, "", " ", "  two  spaces ", "▁ literal ▁mark", "<s> </s> <unk> <0x41>", "é😀\x00\n\ttab", "a" * 5000]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text", "source")


def pieces(df, **options):
    return {r[0]: r["pieces"] for r in merge_dropout.encode(df, "doc_id", "text", MODEL, **options).collect()}


def test_round_trip(spark, documents):
    odd = spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate(ODD)], documents.schema)
    df = documents.unionAll(odd)
    encoded = merge_dropout.encode(df, "doc_id", "text", MODEL, dropout=0.2, seed=5)
    decoded = {r["doc_id"]: r["text"] for r in merge_dropout.decode(encoded, "doc_id", "pieces", MODEL).collect()}
    assert decoded == {r["doc_id"]: r["text"] or "" for r in df.collect()}


def test_without_dropout_pieces_are_the_usual_ones(documents):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    found = pieces(documents, dropout=0.0)
    assert all(found[r["doc_id"]] == model.encode(r["text"]) for r in documents.collect())


def test_seeds_repeat_and_differ(documents):
    first = pieces(documents, dropout=0.1, seed=1)
    assert first == pieces(documents, dropout=0.1, seed=1)
    other, plain = pieces(documents, dropout=0.1, seed=2), pieces(documents, dropout=0.0)
    assert sum(first[d] != other[d] for d in first) > 0.9 * len(first)
    assert 1.02 < sum(map(len, first.values())) / sum(map(len, plain.values())) < 1.5


def test_a_word_is_drawn_anew_wherever_it_occurs(spark, documents):
    df = spark.createDataFrame([(i, "understanding " * 2000, None) for i in (1, 2)], documents.schema)
    found = pieces(df, dropout=0.1, seed=1)
    assert found[1] != found[2]
    model = merge_dropout._vocabulary(MODEL)
    for own in found.values():
        words = "|".join(model.texts[i].decode() for i in own).split("| ")
        assert len(set(words)) > 20


def plain_merging(model, word, draws, left):
    """The best pair of neighbours again and again, skipped where the draws say so."""
    pieces, dead = [(i, c) for i, c in enumerate(word)], set()
    while True:
        pairs = [
            (-model.scores[a[1] + b[1]], k) for k, (a, b) in enumerate(zip(pieces, pieces[1:]))
            if a[1] + b[1] in model.scores and (a, b) not in dead
        ]
        if not pairs:
            return [p for _, p in pieces], left
        k = min(pairs)[1]
        if left == 0:
            dead.add((pieces[k], pieces[k + 1]))
            left = next(draws)
        else:
            pieces[k : k + 2] = [(pieces[k][0], pieces[k][1] + pieces[k + 1][1])]
            left -= 1


@pytest.mark.parametrize("remembered", [0, 40, 100_000])
def test_equals_plain_merging_with_the_same_draws(documents, monkeypatch, remembered):
    monkeypatch.setattr(merge_dropout, "_REMEMBERED", remembered)
    text = " ".join(r["text"] for r in documents.limit(20).collect()) + " " + "understanding" * 5
    model = merge_dropout._vocabulary(MODEL)
    draws = merge_dropout.candidates_between_skips(3, 0.2)
    left, expected = next(draws), []
    for word in model.words.findall(" " + text):
        pieces, left = plain_merging(model, word, draws, left)
        expected += model.numbers(pieces)
    found = merge_dropout.Words(model).encode(text, merge_dropout.candidates_between_skips(3, 0.2))
    assert np.frombuffer(found, "<i4").tolist() == expected


def test_remembered_segmentations_are_those_of_merging_anew(documents, monkeypatch):
    text = " ".join(r["text"] for r in documents.limit(50).collect())
    model = merge_dropout._vocabulary(MODEL)

    def encoded():
        return merge_dropout.Words(model).encode(text, merge_dropout.candidates_between_skips(7, 0.1))

    remembered = encoded()
    monkeypatch.setattr(merge_dropout, "_LONG", 0)
    assert remembered == encoded()
    draws = merge_dropout.candidates_between_skips(7, 0.1)
    assert np.mean([next(draws) for _ in range(100_000)]) == pytest.approx(9, abs=0.15)


def test_a_word_with_several_skips_is_merged_once(monkeypatch):
    model = merge_dropout._vocabulary(MODEL)
    words, segment, merged = merge_dropout.Words(model), model.segment, []
    words.encode("understanding understanding understanding", repeat(math.inf))
    assert " understanding" in words

    def noted(word, *draws):
        merged.append(word)
        return segment(word, *draws)

    monkeypatch.setattr(model, "segment", noted)
    words.encode("understanding", iter([1, 0, 2, math.inf]))
    assert merged == [" understanding"]
