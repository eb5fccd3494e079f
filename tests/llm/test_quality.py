"""The compression classifier: held-out accuracy on the delivered labels, and odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from pitwall.llm import jobs, quality


def test_held_out_accuracy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scores = jobs.document_quality(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    held = scores.where("held_out").join(labels, "doc_id")
    right, bad_caught, bad = held.select(
        F.avg((F.col("predicted") == F.col("quality")).cast("int")),
        F.sum(((F.col("predicted") == 0) & (F.col("quality") == 0)).cast("int")),
        F.sum((F.col("quality") == 0).cast("int")),
    ).first()
    assert right > 0.97 and bad_caught > 0.85 * bad


def test_odd_rows_and_missing_classes(spark):
    df = spark.createDataFrame([(1, "a b c", 0.5), (2, None, None), (2, "", 0.1)], "id long, body string, score double")
    for labels, expected in (([], 0.5), ([(1, 1)], 0.999), ([(1, 0), (2, None)], 0.001)):
        model = quality.fit_quality_model(df, spark.createDataFrame(labels, "id long, y int"), "id", "body", "y")
        rows = quality.score_quality(df, "id", "body", model).collect()
        assert len(rows) == 3 and all(abs(r["score"] - expected) < 1e-6 for r in rows)
    kept = quality.keep_good(df, "body", model, 0.0)
    assert kept.schema == df.schema and kept.count() == 3
    assert quality.score_quality(df.limit(0), "id", "body", model).count() == 0
