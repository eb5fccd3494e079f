"""Edge cases of the loads, on small rows built in the test (all values made up)."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from pitwall.functions.temporal import clock_on_date, lap_time_ms, parse_date, race_start
from pitwall.plans import ingest
from pitwall.plans.ingest import LoadOptions
from pitwall.plans.publish import constructor_results_of, seasons_of
from pitwall.sources import schemas

N = "\\N"


def _results_rows(spark, rows):
    base = dict.fromkeys(schemas.RESULTS.fieldNames())
    data = []
    for r in rows:
        row = dict(base)
        row.update(r)
        data.append(tuple(row[c] for c in schemas.RESULTS.fieldNames()))
    return spark.createDataFrame(data, schemas.nullable(schemas.RESULTS))


def test_seasons_keep_one_row_per_race(spark):
    races = spark.createDataFrame([(2020, "a"), (2020, "b"), (2021, "c")], "year int, url string")
    assert seasons_of(races).count() == 3


def test_constructor_results_number_rows_not_teams(spark):
    results = spark.createDataFrame(
        [(1, 7, 10.0), (1, 7, 6.0), (1, 3, 8.0), (2, 3, 1.0)], "raceId bigint, constructorId bigint, points float"
    )
    got = [tuple(r) for r in constructor_results_of(results).orderBy("constructorResultsId").collect()]
    assert got == [(1, 1, 3, 8.0), (2, 1, 7, 6.0), (3, 1, 7, 10.0), (4, 2, 3, 1.0)]


def test_driver_code_label_touches_only_exact_token(spark):
    drivers = spark.createDataFrame(
        [(1, N), (2, None), (3, ""), (4, "ABC"), (5, " \\N")], "driverId bigint, code string"
    )
    df = drivers.select(
        "driverId", F.lit(None).cast("string").alias("driverRef"), F.lit(None).cast("int").alias("number"), "code",
        F.lit(None).cast(schemas.DRIVER_NAME).alias("name"), F.lit(None).cast("string").alias("dob"),
        F.lit(None).cast("string").alias("nationality"), F.lit(None).cast("string").alias("url"),
    )
    out = {r.driverId: (r.code, r.number, r.forename) for r in ingest.clean_drivers(df, LoadOptions()).collect()}
    assert out == {
        1: ("Sin registro", 0, None), 2: (None, 0, None), 3: ("", 0, None), 4: ("ABC", 0, None), 5: (" \\N", 0, None),
    }


def test_results_zero_fill_and_labels(spark):
    rows = _results_rows(spark, [
        {"resultId": 1, "position": None, "positionText": N, "time": N, "points": float("nan"), "fastestLapSpeed": "201.50"},
    ])
    (r,) = ingest.clean_results(rows, LoadOptions()).collect()
    assert r.position == 0 and r.points == 0.0 and r.grid == 0
    assert r.positionText == N and r.time == "Sin registro" and r.fastestLapSpeed == "201.50"
    assert r.fastestLapTime is None


def test_cleaning_is_idempotent(spark):
    rows = _results_rows(spark, [{"resultId": 1, "time": N}, {"resultId": 2, "time": None, "grid": None}])
    once = ingest.clean_results(rows, LoadOptions())
    twice = ingest.clean_results(once, LoadOptions())
    assert sorted(once.collect()) == sorted(twice.collect())


@pytest.mark.parametrize(
    "day, clock, expected",
    [
        ("2020-02-29", "13:05:09", datetime.datetime(2020, 2, 29, 13, 5, 9)),
        ("2020-02-29", N, datetime.datetime(2020, 2, 29, 0, 0, 0)),
        ("2020-02-29", "", None),
        ("2020-02-29", None, None),
        ("2021-02-30", "13:05:09", None),
        ("2020-02-29", "25:00:00", None),
        ("2020-02-29", "13:60:00", None),
        ("2020-02-29", "13:05:60", datetime.datetime(2020, 2, 29, 13, 6, 0)),
        ("2020-12-31", "23:59:60", datetime.datetime(2021, 1, 1, 0, 0, 0)),
        ("2020-02-29", "13:05:60.5", None),
        ("2020-02-29", "13:05:61", None),
        ("2020-02-29", "13:05", None),
        ("2020-02-29", "x:00:00", None),
        ("2020-02-29", " 13:05:09", datetime.datetime(2020, 2, 29, 13, 5, 9)),
    ],
)
def test_race_start(spark, day, clock, expected):
    df = spark.createDataFrame([(day, clock)], "d string, t string")
    (row,) = df.select(race_start(parse_date("d"), "t").alias("ts")).collect()
    assert row.ts == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2020-02-29", datetime.date(2020, 2, 29)), ("1971-02-30", None), ("02/03/1971", None), (N, None),
     (None, None), ("2020-2-3", None), (" 2020-02-03", None)],
)
def test_parse_date_is_exact(spark, text, expected):
    (row,) = spark.createDataFrame([(text,)], "t string").select(parse_date("t").alias("d")).collect()
    assert row.d == expected


def test_pit_clock_uses_anchor_date_not_run_date(spark):
    df = spark.createDataFrame([("09:10:11",), ("9:10",)], "t string")
    got = [r.ts for r in df.select(clock_on_date("t", "2020-02-29").alias("ts")).collect()]
    assert got == [datetime.datetime(2020, 2, 29, 9, 10, 11), None]


@pytest.mark.parametrize(
    "text, ms", [("1:32.100", 92100), ("10:01.005", 601005), ("1:60.000", None), ("1:32.1", None),
                 (N, None), (None, None), (" 1:32.100", None)],
)
def test_lap_time_ms(spark, text, ms):
    (row,) = spark.createDataFrame([(text,)], "t string").select(lap_time_ms("t").alias("ms")).collect()
    assert row.ms == ms
