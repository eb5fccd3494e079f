"""Table writes: appends, create-once publication and keyed upserts (rows made up for the test)."""

from __future__ import annotations

import glob
import os
import re

from pyspark.sql import DataFrameWriter
from pyspark.sql.types import StructType

from pitwall.operators import partitioning
from pitwall.plans.lake import (
    Lake,
    append_table,
    create_empty_table,
    create_layers,
    materialize_query,
    promote_table,
    read_table,
    upsert_table,
)

SCHEMA = "raceId bigint, driverId bigint, lap int, position int, time string, milliseconds int"


def _lake(tmp_path, prefix):
    return Lake(root=str(tmp_path / prefix), prefix=prefix)


def test_appends_never_deduplicate(spark, tmp_path):
    lake = _lake(tmp_path, "t_append")
    create_layers(spark, lake, ["silver"])
    rows = spark.createDataFrame([(1, 1, 1, 1, "1:30.000", 90000)] * 2, SCHEMA)
    append_table(rows, lake.table("silver", "laps"))
    assert append_table(rows, lake.table("silver", "laps")).count() == 4


def test_promotion_happens_once(spark, tmp_path):
    lake = _lake(tmp_path, "t_promote")
    create_layers(spark, lake, ["silver", "gold"])
    silver, gold = lake.table("silver", "laps"), lake.table("gold", "laps")
    append_table(spark.createDataFrame([(1, 1, 1, 1, "1:30.000", 90000)], SCHEMA), silver)
    assert promote_table(spark, silver, gold).count() == 1
    append_table(spark.createDataFrame([(1, 1, 2, 1, "1:31.000", 91000)], SCHEMA), silver)
    assert promote_table(spark, silver, gold).count() == 1
    assert materialize_query(spark.table(silver), gold).count() == 1


def test_upsert_inserts_updates_and_is_idempotent(spark, tmp_path):
    lake = _lake(tmp_path, "t_upsert")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "laps")
    keys = ["raceId", "driverId", "lap"]
    first = spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000) for lap in range(1, 41)], SCHEMA)
    upsert_table(spark, first, target, keys, buckets=8)
    change = spark.createDataFrame([(1, 1, 3, 2, "1:35.000", 95000), (1, 1, 41, 1, "1:29.000", 89000)] * 2, SCHEMA)
    files_before = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(lake.location("gold"), "laps", "*", "*"))}
    upsert_table(spark, change, target, keys, buckets=8)
    out = upsert_table(spark, change, target, keys, buckets=8)
    rows = {(r.raceId, r.driverId, r.lap): r for r in out.collect()}
    assert len(rows) == 41 and rows[(1, 1, 3)].milliseconds == 95000 and rows[(1, 1, 41)].position == 1
    files_after = {p: os.path.getmtime(p) for p in glob.glob(os.path.join(lake.location("gold"), "laps", "*", "*"))}
    kept = [p for p in files_before if p in files_after and files_after[p] == files_before[p]]
    assert kept, "a merge touching two keys rewrote every bucket"


def test_versioned_upsert_keeps_the_winning_version(spark, tmp_path):
    lake = _lake(tmp_path, "t_version")
    create_layers(spark, lake, ["silver"])
    target = lake.table("silver", "results")
    schema = "resultId bigint, points float, v int"
    upsert_table(spark, spark.createDataFrame([(1, 1.0, None), (2, 2.0, None)], schema), target, ["resultId"], version="v")
    upsert_table(spark, spark.createDataFrame([(1, 9.0, 5), (1, 8.0, 3)], schema), target, ["resultId"], version="v")
    out = upsert_table(spark, spark.createDataFrame([(1, 7.0, 4), (3, 3.0, 1)], schema), target, ["resultId"], version="v")
    assert sorted((r.resultId, r.points) for r in out.collect()) == [(1, 9.0), (2, 2.0), (3, 3.0)]


def test_of_equal_versions_the_stored_row_stays(spark, tmp_path):
    lake = _lake(tmp_path, "t_equal_version")
    create_layers(spark, lake, ["silver"])
    schema = "resultId bigint, points float, v int"
    for points in (1.0, 2.0):
        delivery = spark.createDataFrame([(1, points, None), (2, points, 7), (None, points, 7)], schema)
        out = upsert_table(spark, delivery, lake.table("silver", "results"), ["resultId"], version="v")
        assert sorted(out.collect(), key=str) == sorted([(1, 1.0, None), (2, 1.0, 7), (None, 1.0, 7)], key=str)


def test_upsert_leaves_no_staging_table(spark, tmp_path):
    lake = _lake(tmp_path, "t_staging")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "laps")
    rows = spark.createDataFrame([(1, 1, 1, 1, "1:30.000", 90000)], SCHEMA)
    upsert_table(spark, rows, target, ["raceId", "driverId", "lap"], buckets=4)
    upsert_table(spark, rows, target, ["raceId", "driverId", "lap"], buckets=4)
    names = [t.name for t in spark.catalog.listTables(lake.namespace("gold"))]
    assert names == ["laps"]


def test_upsert_keeps_every_row_when_the_shuffle_setting_changes(spark, tmp_path):
    lake = _lake(tmp_path, "t_setting")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "points")
    upsert_table(spark, spark.range(1000).selectExpr("id", "0 AS points"), target, ["id"])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "12")
    try:
        out = upsert_table(spark, spark.range(3).selectExpr("id", "1 AS points"), target, ["id"])
        assert out.count() == 1000 and out.where("points = 1").count() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_a_merge_shuffles_only_its_delivery_and_once(spark, tmp_path, monkeypatch, capsys):
    lake = _lake(tmp_path, "t_shuffle")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "laps")
    rows = spark.range(3000).selectExpr("id % 50 AS car", "id AS lap", "0 AS ms")
    write, plans = DataFrameWriter.insertInto, []

    def explained(writer, name):
        capsys.readouterr()
        writer._df.explain()
        plans.append(capsys.readouterr().out)
        write(writer, name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explained)
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    for _ in range(2):
        out = upsert_table(spark, rows.unionAll(rows), target, ["car", "lap"], leading=1)
        assert sorted(out.collect()) == sorted(rows.collect())
    # Rows are sorted once, to find those of a key, and not aggregated.
    assert [(plan.count("Sort ["), plan.count("Aggregate")) for plan in plans] == [(1, 0)] * 2
    # 6,000 delivered rows, 100 to a task.
    assert [re.findall(r"Exchange (.*?)#.*, (\d+)\)", plan) for plan in plans] == [[("hashpartitioning(car", "60")]] * 2
    assert len(glob.glob(os.path.join(lake.location("gold"), "laps", "*", "merge_number=2", "*.parquet"))) == len(
        glob.glob(os.path.join(lake.location("gold"), "laps", "*"))
    )


def test_a_repeated_merge_keeps_rows_with_a_null_in_their_key_once(spark, tmp_path):
    lake = _lake(tmp_path, "t_null")
    create_layers(spark, lake, ["gold"])
    rows = spark.createDataFrame([(None, 1, 5), (1, None, 6)], "a int, b int, c int")
    for _ in range(2):
        out = upsert_table(spark, rows, lake.table("gold", "points"), ["a", "b"])
        assert out.count() == 2


def test_a_merge_that_stopped_halfway_is_run_again(spark, tmp_path):
    lake = _lake(tmp_path, "t_stop")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "points")
    upsert_table(spark, spark.range(100).selectExpr("id", "0 AS points"), target, ["id"], buckets=4)
    delivery = spark.range(50).selectExpr("id", "5 AS points")
    upsert_table(spark, delivery, target, ["id"])
    column = next(c for c in spark.table(target).columns if c.startswith("key_bucket"))
    # What such a stop leaves: only some of the touched buckets in their new version.
    spark.sql(f"ALTER TABLE {target} DROP PARTITION ({column} = 1, merge_number = 2)")
    assert read_table(spark, target).count() == 100
    assert 0 < read_table(spark, target).where("points = 5").count() < 50
    for _ in range(2):
        assert upsert_table(spark, delivery, target, ["id"]).count() == 100
    assert read_table(spark, target).where("points = 5").count() == 50


def test_a_named_load_replaces_itself_and_no_other(spark, tmp_path):
    lake = _lake(tmp_path, "t_load")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "points")
    for name, rows in (("a", 5), ("b", 3), ("a", 4)):
        out = append_table(spark.range(rows), target, load=name)
    assert out.columns == ["id"] and out.count() == 7


def test_layers_carry_comments_and_the_ledger_its_columns(spark, tmp_path):
    lake = _lake(tmp_path, "t_comment")
    create_layers(spark, lake, ["tracking"])
    described = {r[0]: r[1] for r in spark.sql(f"DESCRIBE NAMESPACE {lake.namespace('tracking')}").collect()}
    assert "tracking" in described["Comment"]
    schema = StructType.fromDDL("name string, loaded_at timestamp, rows bigint")
    create_empty_table(spark, lake.table("tracking", "loads"), schema)
    assert [f.simpleString() for f in spark.table(lake.table("tracking", "loads")).schema] == [
        f.simpleString() for f in schema
    ]
