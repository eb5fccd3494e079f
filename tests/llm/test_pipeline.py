"""The pipeline's stages on a small copy of the tables full of nulls, repeated rows and odd texts."""

from __future__ import annotations

import corpus_pipeline
from pitwall.llm import secrets


def test_every_stage_takes_effect(spark, data_root):
    tables = f"{data_root}/odd"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before = {r["doc_id"]: r["text"] for r in docs.collect()}
    counts = [len(before)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.staged(stage(spark, docs, tables), "test")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] == counts[4] > 0.7 * counts[0]
    finder = secrets.SecretFinder()
    left = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert not any(finder.spans(t) for t in left.values() if t)
    assert any("[secret]" in t for t in left.values() if t)
    packed = corpus_pipeline.pack_sequences(spark, docs, tables)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == set(left)


def test_short_passages_of_over_50_words_are_cut(spark):
    def words(name, count):
        return " ".join(f"{name}{i}" for i in range(count))

    passage, shorter = " ".join(f"{i:02}" for i in range(51)), " ".join(f"x{i}" for i in range(50))
    texts = [f"{words('a', 30)} {passage} {shorter} end", f"{passage}\n{words('b', 9)}", f"{words('c', 9)} {shorter}", None]
    docs = spark.createDataFrame(
        [(i, t, "en", "web", 0) for i, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    cut = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert cut == {0: f"{words('a', 30)}  {shorter} end", 1: f"\n{words('b', 9)}", 2: texts[2], 3: None}


def test_repeated_rows_and_null_ids_keep_one_document_each(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(200))

    rows = [(7, "a"), (7, "a"), (None, "b"), (None, "c"), (None, "d"), (3, "d"), (5, "d"), (7, "e")]
    docs = spark.createDataFrame(
        [(i, text(name), "en", "web", len(text(name))) for i, name in rows],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    kept = corpus_pipeline.staged(corpus_pipeline.keep_one_of_each_group(spark, docs, ""), "test")
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert kept.columns == cut.columns == docs.columns
    expected = {(7, text("a")), (None, text("b")), (None, text("c")), (3, text("d")), (7, text("e"))}
    for result in (kept, cut):
        found = [(r["doc_id"], r["text"]) for r in result.collect()]
        assert len(found) == 5 and set(found) == expected
