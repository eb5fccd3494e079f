"""Streaming jobs over small files arriving in two waves, with a restart between them."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pitwall.operators import partitioning
from pitwall.plans.lake import Lake, append_table, create_layers, read_table
from pitwall.sources import schemas
from pitwall.streaming import laps, pits


def _laps(spark, rows):
    return spark.createDataFrame(rows, schemas.nullable(schemas.LAP_TIMES))


def _deliver(spark, rows, folder, name):
    staging = f"{folder}_staging_{name}"
    _laps(spark, rows).coalesce(1).write.parquet(staging)
    (part,) = [p for p in os.listdir(staging) if p.startswith("part-")]
    os.makedirs(folder, exist_ok=True)
    os.replace(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


# made-up laps: (race, driver, lap, position, time, ms); the repeat of lap 2 arrives late
WAVE1 = [(1, 1, 1, 2, "1:30.000", 90000), (1, 1, 2, 1, "1:29.000", 89000), (1, 2, 1, 1, "1:29.500", 89500)]
WAVE2 = [(1, 2, 2, None, "1:31.000", 91000), (1, 1, 2, 1, "1:29.000", 89000)]


def test_append_survives_restart_exactly_once(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "lake"), prefix="stream_a")
    create_layers(spark, lake, ["gold"])
    source, checkpoint = str(tmp_path / "src"), str(tmp_path / "ckpt")
    target = lake.table("gold", "lap_times")
    _deliver(spark, WAVE1, source, "a")
    laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, checkpoint)
    laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, checkpoint)
    _deliver(spark, WAVE2, source, "b")
    laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, checkpoint)
    assert sorted(tuple(r) for r in read_table(spark, target).collect()) == sorted(WAVE1 + WAVE2)


def test_a_replayed_batch_replaces_its_first_attempt(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "lake"), prefix="stream_r")
    create_layers(spark, lake, ["gold"])
    target, source, checkpoint = lake.table("gold", "lap_times"), str(tmp_path / "src"), tmp_path / "ckpt"
    _deliver(spark, WAVE1, source, "a")
    laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, str(checkpoint))
    # What a stop after the write but before the batch was marked as done leaves behind.
    for name in os.listdir(checkpoint / "commits"):
        os.remove(checkpoint / "commits" / name)
    laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, str(checkpoint))
    assert sorted(tuple(r) for r in read_table(spark, target).collect()) == sorted(WAVE1)


def test_dedup_and_latest_positions_ignore_arrival_order(spark, tmp_path):
    source = str(tmp_path / "src")
    lake = Lake(root=str(tmp_path / "lake"), prefix="stream_b")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "distinct_laps")
    changelog = str(tmp_path / "changelog")
    for i, wave in enumerate([WAVE2, WAVE1]):
        _deliver(spark, wave, source, f"w{i}")
        stream = laps.read_files(spark, source, schemas.LAP_TIMES)
        laps.append_to_table(laps.dedup_laps(stream), target, str(tmp_path / "ckpt_dedup"))
        laps.run_changelog(laps.latest_positions(stream), changelog, str(tmp_path / "ckpt_latest"), laps.CAR, 1)
    assert read_table(spark, target).count() == 4
    assert not (tmp_path / "ckpt_dedup" / "state").exists()  # no operator holds every lap ever seen
    latest = {(r.raceId, r.driverId): (r.last_lap, r.position) for r in laps.latest_positions_table(spark, changelog).collect()}
    assert latest == {(1, 1): (2, 1), (1, 2): (2, None)}


def test_new_laps_of_a_car_stay_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 50)
    lap = lambda car, lap, ms=90000: (1, car, lap, 1, None, ms)
    batch = [lap(car, n) for car in (*range(10), None) for n in (*range(20), None)]
    batch += [lap(3, 4), lap(3, 5, 90001), lap(None, None, None)]  # a copy, a greater time, no time
    earlier = _laps(spark, [lap(2, 7, 1), lap(None, 7), lap(99, 1)])
    added = laps._laps_not_added(_laps(spark, batch), 1, earlier, str(tmp_path)).withColumn("task", F.spark_partition_id())
    rows, tasks = added.drop("task").collect(), added.select("driverId", "task").distinct().collect()
    expected = {lap(car, n, 90001 if (car, n) == (3, 5) else 90000) for car in (*range(10), None) for n in (*range(20), None)}
    assert sorted(rows, key=str) == sorted(_laps(spark, expected - {lap(2, 7), lap(None, 7)}).collect(), key=str)
    assert len(tasks) == 11 and len({r.task for r in tasks}) > 1


def test_stops_and_laps_wait_for_each_other(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "lake"), prefix="stream_p")
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", "pit_stop_laps")
    stop = lambda driver, stop, lap: (1, driver, stop, lap, "13:00:00", "20.1", 20100)
    waves = [  # made-up stops and laps: a lap first, then its stops; a stop first, then its lap; both repeated late
        ([stop(1, 1, 9)], [(1, 2, 5, 3, None, None)]),
        ([stop(2, 1, 5), stop(2, 2, 5), stop(1, 1, 9), stop(3, 1, 1)], [(1, 1, 9, 1, "1:30.000", 90000), (1, 2, 5, 3, None, None)]),
    ]
    for stops, times in waves:
        for name, rows, schema in (("stops", stops, schemas.PIT_STOPS), ("laps", times, schemas.LAP_TIMES)):
            spark.createDataFrame(rows, schemas.nullable(schema)).write.mode("append").parquet(str(tmp_path / name))
        arriving = (laps.read_files(spark, str(tmp_path / name), schema)
                    for name, schema in (("stops", schemas.PIT_STOPS), ("laps", schemas.LAP_TIMES)))
        laps.append_to_table(pits.stops_with_laps(*arriving), target, str(tmp_path / "ckpt"))
    assert sorted(map(tuple, read_table(spark, target).collect())) == [
        (1, 1, 1, 9, 20100, 90000, 1), (1, 2, 1, 5, 20100, None, 3), (1, 2, 2, 5, 20100, None, 3),
    ]
    assert not (tmp_path / "ckpt" / "state").exists()  # no operator holds every stop and lap ever seen


def test_pit_windows_count_distinct_stops(spark, tmp_path):
    source = str(tmp_path / "src")
    # made-up stops: (race, driver, stop, lap, clock, duration, ms), one repeated and one bad clock
    rows = [(1, 1, 1, 10, "13:04:59", "20.1", 20100), (1, 2, 1, 11, "13:09:00", "21.0", 21000),
            (1, 1, 1, 10, "13:04:59", "20.1", 20100), (1, 1, 2, 30, "13:10:00", "20.5", 20500),
            (1, 3, 1, 12, "25:00:00", "22.0", 22000)]
    staging = str(tmp_path / "staging")
    spark.createDataFrame(rows, schemas.nullable(schemas.PIT_STOPS)).coalesce(1).write.parquet(staging)
    os.makedirs(source)
    (part,) = [p for p in os.listdir(staging) if p.startswith("part-")]
    os.replace(os.path.join(staging, part), os.path.join(source, "stops.parquet"))
    changelog = str(tmp_path / "changelog")
    stream = laps.read_files(spark, source, schemas.PIT_STOPS)
    laps.run_changelog(pits.pit_stop_windows(stream), changelog, str(tmp_path / "ckpt"))
    got = {(r.raceId, r.window_start): r.stops for r in pits.pit_stop_windows_table(spark, changelog).collect()}
    assert got == {(1, "13:00:00"): 2, (1, "13:10:00"): 1}


def test_feed_stream_upsert_ignores_file_order(spark, tmp_path):
    import datetime

    from pitwall.plans.corrections import FIELDS, merge_result_corrections, parse_feed
    from pitwall.streaming import feed

    # made-up results and feed lines: result 1 corrected twice, result 3 inserted, one truncated line
    base = {f: None for f in FIELDS}
    results = spark.createDataFrame(
        [tuple({**base, "resultId": r, "raceId": 1, "points": float(r)}[f] for f in FIELDS) for r in (1, 2)],
        schemas.nullable(schemas.RESULTS),
    )
    early, late = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 2, 1)
    files = {
        "late": [("b.json", 1, '{"resultId": 1, "raceId": 1, "points": 9.0}', late)],
        "early": [("a.json", 1, '{"resultId": 1, "raceId": 1, "points": 5.0}', early),
                  ("a.json", 2, '{"resultId": 3, "raceId": 1, "points": 1.0}', early),
                  ("a.json", 3, '{"resultId": 2, "points": ', early)],
    }
    lake = Lake(root=str(tmp_path / "lake"), prefix="stream_feed")
    create_layers(spark, lake, ["silver"])
    target = lake.table("silver", "results_live")
    feed.start_table(spark, results, target)
    source = str(tmp_path / "src")
    os.makedirs(source)
    for name in ("late", "early"):
        staging = str(tmp_path / f"staging_{name}")
        spark.createDataFrame(files[name], schemas.nullable(schemas.RESULT_FEED)).coalesce(1).write.parquet(staging)
        (part,) = [p for p in os.listdir(staging) if p.startswith("part-")]
        os.replace(os.path.join(staging, part), os.path.join(source, f"{name}.parquet"))
        feed.run_feed_upsert(
            laps.read_files(spark, source, schemas.RESULT_FEED), spark, target, str(tmp_path / "quarantine"),
            str(tmp_path / "ckpt"),
        )
    got = sorted((r.resultId, r.points) for r in read_table(spark, target).select(*FIELDS).collect())
    all_lines = spark.createDataFrame(files["late"] + files["early"], schemas.nullable(schemas.RESULT_FEED))
    want = sorted((r.resultId, r.points) for r in merge_result_corrections(results, parse_feed(all_lines)).collect())
    assert got == want == [(1, 9.0), (2, 2.0), (3, 1.0)]
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 1


def test_batch_and_streamed_appends_share_a_table(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "shared"), prefix="t_shared")
    create_layers(spark, lake, ["gold"])
    target, source = lake.table("gold", "laps"), str(tmp_path / "arriving")
    five = spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000) for lap in range(5)], schemas.LAP_TIMES)
    append_table(five, target)
    five.write.parquet(source)
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        laps.append_to_table(laps.read_files(spark, source, schemas.LAP_TIMES), target, str(tmp_path / "progress"))
        assert read_table(spark, target).count() == 10
    append_table(five, target)
    assert read_table(spark, target).count() == 15
