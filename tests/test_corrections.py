"""Corrections, their history and what they move, on small rows made up for the test."""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from pitwall.operators.neighbours import with_neighbours
from pitwall.plans import championship, corrections, incremental, ingest, publish
from pitwall.plans.lake import Lake, read_table, row_counts
from pitwall.sources import schemas

DAYS = [datetime.datetime(2026, 1, day) for day in range(1, 10)]


def result_rows(spark, rows):
    base = dict.fromkeys(corrections.FIELDS)
    return spark.createDataFrame(
        [tuple((base | row)[f] for f in corrections.FIELDS) for row in rows], schemas.nullable(schemas.RESULTS)
    )


def feed_lines(spark, lines):
    rows = [(f"f{i}.json", 1, line, DAYS[i]) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schemas.nullable(schemas.RESULT_FEED))


def test_number_text_comes_from_the_line_s_own_object(spark):
    lines = [
        '{"resultId":1,"extra":{"time":7},"time":2.50}',
        '{"resultId":2,"time":1e5,"extra":[{"time":7}]}',
        '{"resultId":3,"extra":"} \\"time\\":7 {","time" : 201.500}',
        '{"resultId":4,"extra":{"time":7}}',
        '{"resultId":5,"extra":{"a":["}",{"time":7}]},"time":"x"}',
    ]
    rows = corrections.parse_feed(feed_lines(spark, lines)).collect()
    assert {r["resultId"]: r["time"] for r in rows} == {1: "2.50", 2: "1e5", 3: "201.500", 4: None, 5: "x"}


def test_history_collapses_unchanged_versions_and_ends_with_the_merged_table(spark):
    results = result_rows(spark, [{"resultId": 1, "raceId": 1, "points": 1.0}, {"resultId": 2, "raceId": 1}])
    line = '{"resultId":%d,"raceId":1,"points":%s}'
    feed = feed_lines(spark, [line % (1, 1.0), line % (1, 5.0), line % (1, 5.0), line % (1, 1.0), line % (3, 2.0)])
    parsed = corrections.parse_feed(feed)
    history = corrections.result_version_history(results, parsed)
    found = {(r["resultId"], r["version"]): (r["points"], r["valid_from"], r["valid_to"]) for r in history.collect()}
    assert found == {
        (1, 1): (1.0, None, DAYS[1]), (1, 2): (5.0, DAYS[1], DAYS[3]), (1, 3): (1.0, DAYS[3], None),
        (2, 1): (None, None, None), (3, 1): (2.0, DAYS[4], None),
    }
    last = history.where("valid_to is null").select(*corrections.FIELDS)
    merged = corrections.merge_result_corrections(results, parsed)
    assert sorted(map(str, last.collect())) == sorted(map(str, merged.collect()))


def test_neighbours_in_one_large_group(spark):
    rows = [(1, i, f"v{i}") for i in range(500)] + [(g, None, "only") for g in range(2, 6)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "g int, i int, v string")
    found = {(r["g"], r["i"]): (r["previous"], r["following"]) for r in with_neighbours(df, ["g"], ["i"], ["v"], 16).collect()}
    assert len(found) == 504 and all(found[g, None] == (None, None) for g in range(2, 6))
    assert found[1, 0][0] is None and found[1, 499][1] is None
    assert all(found[1, i][0]["v"] == f"v{i - 1}" and found[1, i - 1][1]["v"] == f"v{i}" for i in range(1, 500))


def test_margin_when_totals_fall(spark):
    """Random points, some negative, against totals added up race by race."""
    rng = random.Random(9)
    races = [(r, 2000 + r % 3, f"2000-01-{1 + rng.randrange(28):02}") for r in range(60)]
    rows = [
        {"resultId": 100 * r + d, "raceId": r, "driverId": d, "points": float(rng.choice([-9, -1, 0, 3, 8])),
         "position": rng.randrange(1, 5)}
        for r in range(60) if r % 7 for d in rng.sample(range(1, 12), rng.randrange(4))
    ]
    df = spark.createDataFrame(races, "raceId bigint, year int, date string")
    found = {r["raceId"]: tuple(r)[2:] for r in championship.championship_margin_by_round(result_rows(spark, rows), df).collect()}
    expected = {}
    for year in {y for _, y, _ in races}:
        totals = {}
        for r in [r for r, y, _ in sorted(races, key=lambda x: (x[2], x[0])) if y == year]:
            for row in rows:
                if row["raceId"] == r:
                    points, wins = totals.get(row["driverId"], (0.0, 0))
                    totals[row["driverId"]] = points + row["points"], wins + (row["position"] == 1)
            best = sorted((-p, -w, d) for d, (p, w) in totals.items())[:2]
            if best:
                (p, _, d), second = best[0], best[1] if len(best) > 1 else None
                expected[r] = (d, -p, *((second[2], -second[0], second[0] - p) if second else (None, None, None)))
    assert found == expected


def test_refreshed_tables_agree_and_a_rerun_changes_nothing(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "lake"), prefix="t_refresh")
    results = result_rows(spark, [{"resultId": i, "raceId": 1, "driverId": i, "points": float(i)} for i in range(5)])
    tables = ["results", "driverStandings", "constructorStandings", "constructorResults"]
    runs = []
    for _ in range(2):
        publish.refresh_gold_results(spark, lake, results)
        assert {r["row_count"] for r in row_counts(spark, lake, [("gold", t) for t in tables]).collect()} == {5}
        runs.append([sorted(map(str, spark.table(lake.table("gold", t)).collect())) for t in tables])
    assert runs[0] == runs[1]


def test_every_result_is_trusted_or_set_aside_once(spark, tmp_path):
    lake = Lake(root=str(tmp_path / "lake"), prefix="t_trust")
    rows = [{"resultId": i, "raceId": i % 2, "driverId": i % 3, "constructorId": 1} for i in range(12)]
    ids = lambda column, *known: spark.createDataFrame([(i,) for i in known], f"{column} bigint")
    referenced = {"races": ids("raceId", 1, 1), "drivers": ids("driverId", 0, 1, None), "constructors": ids("constructorId", 1)}
    trusted = publish.publish_trusted_results(spark, lake, result_rows(spark, rows + rows), referenced)
    aside = {r["resultId"]: r["reason"] for r in read_table(spark, lake.table("tracking", "untrusted_results")).collect()}
    assert sorted(r["resultId"] for r in trusted.collect()) == [1, 3, 7, 9]
    assert len(aside) == 8 and aside[2] == "unknown raceId, unknown driverId" and aside[5] == "unknown driverId"


def test_a_folder_is_loaded_once_even_after_a_stop_before_its_ledger_row(spark, tmp_path, monkeypatch):
    lake, root = Lake(root=str(tmp_path / "lake"), prefix="t_ledger"), str(tmp_path / "raw")
    laps = spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000) for lap in range(4)], schemas.LAP_TIMES)
    laps.write.option("header", True).csv(f"{root}/lap_times/2020")
    with monkeypatch.context() as broken:
        broken.setattr(F, "current_timestamp", lambda: 1 / 0)
        try:
            incremental.load_new_folders(spark, lake, root, "lap_times", "csv")
        except ZeroDivisionError:
            pass
    assert read_table(spark, lake.table("gold", "lap_times")).count() == 4
    laps.write.option("header", True).csv(f"{root}/lap_times/2021")
    assert sorted(incremental.load_new_folders(spark, lake, root, "lap_times", "csv")) == ["lap_times/2020", "lap_times/2021"]
    assert incremental.load_new_folders(spark, lake, root, "lap_times", "csv") == []
    folders = incremental.loaded_folders(spark, lake, "lap_times").collect()
    assert sorted(map(tuple, folders)) == [("lap_times/2020", 4), ("lap_times/2021", 4)]
    assert read_table(spark, lake.table("gold", "lap_times")).count() == 8


def test_folders_are_named_as_they_are_listed(spark, tmp_path):
    lake, root = Lake(root=str(tmp_path / "lake"), prefix="t_names"), str(tmp_path / "raw zone")
    laps = spark.createDataFrame([(1, 1, lap, 1, "1:30.000", 90000) for lap in range(4)], schemas.LAP_TIMES)
    names = ["lap_times", "lap_times/2020", "lap_times/50% wet", "lap_times/old/lap_times/a+b"]
    for rows, name in enumerate(names, 1):
        laps.limit(rows).write.mode("append").option("header", True).csv(f"{root}/{name}")
    assert sorted(incremental.load_new_folders(spark, lake, root, "lap_times", "csv")) == sorted(names)
    folders = incremental.loaded_folders(spark, lake, "lap_times").collect()
    assert sorted(map(tuple, folders)) == sorted((name, rows) for rows, name in enumerate(names, 1))


def test_strict_loads_judge_a_clock_beside_a_bad_date(spark):
    races = spark.createDataFrame([(1, "2020-02-30", "10:00:00")], "raceId bigint, date string, time string")
    start = ingest.clean_races(races.withColumn("date", F.lit(None).cast("string")), ingest.LoadOptions(strict=True))
    assert start.first()["time"] is None
    wrong = ingest.clean_races(
        races.withColumns({"date": F.lit("\\N"), "time": F.lit("25:00:00")}), ingest.LoadOptions(strict=True)
    )
    try:
        wrong.collect()
    except Exception as error:
        assert ingest.NOT_READABLE in str(error)
    else:
        raise AssertionError("a bad clock was let through")
