"""Prefix encoding against the tokenizers library: the same ids, and the same text back."""

from __future__ import annotations

import os
import random
from array import array

from tokenizers import Tokenizer

from pitwall.llm import jobs, prefix_tokens

ODD = [
    None, "", " \n\t ", "Hello, World's 1234 ... it's", "<|endoftext|>a<|startoftext|> B", "éÉ İI ß Σας 漢字 😀",
    "a" * 50_000 + " " * 50_000 + "ab" * 20_000, "same", "same", "\x1c\x85 x",
]


def test_ids_and_text_equal_those_of_the_library(spark):
    letters = random.Random(4)
    texts = ODD + ["".join(letters.choice("abcdehilnorst  .'") for _ in range(200)) for _ in range(300)]
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY))
    df = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "id long, body string, ids int, decoded string")
    encoded = prefix_tokens.encode(df, "id", "body", jobs.WORD_VOCABULARY)
    rows = {r["id"]: r for r in prefix_tokens.decode(encoded, "ids", jobs.WORD_VOCABULARY).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[i]["ids"] == ids
        assert rows[i]["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_null_ids_and_empty_tables(spark):
    df = spark.createDataFrame([(1, None), (2, [])], "id long, ids array<int>")
    assert [tuple(r) for r in prefix_tokens.decode(df, "ids", jobs.WORD_VOCABULARY).sort("id").collect()] == [
        (1, None, None), (2, [], ""),
    ]
    assert prefix_tokens.encode(df.where("false"), "id", "ids", jobs.WORD_VOCABULARY).count() == 0


def test_plain_and_other_letters_are_split_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY)
    library, encoder = Tokenizer.from_file(path), prefix_tokens.PrefixEncoder(path)
    for sign in map(chr, [*range(1, 0x250), 0x301, 0x2019, 0x3A3, 0x4E2D]):
        text = f"{sign} a{sign}B {sign}'S{sign}1{sign}. e{sign}\u0301"
        assert array("i", encoder.encode(text)).tolist() == library.encode(text, add_special_tokens=False).ids


def test_frequent_words_stay_remembered(monkeypatch):
    monkeypatch.setattr(prefix_tokens, "_REMEMBERED", 10)
    made = []
    memory = prefix_tokens.Remembered(lambda key: made.append(key) or key.upper())
    for i in range(100):
        assert memory["often"] == "OFTEN"
        assert memory[f"rare{i}"] == f"RARE{i}"
    assert made.count("often") == 1
    assert len(memory) + len(memory.older) <= 20
