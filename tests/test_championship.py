"""Championship and lap rules on small rows built in the test (all values made up)."""

from __future__ import annotations

from pitwall.plans import championship, laps
from pitwall.sources import schemas


def _results(spark, rows):
    names = schemas.RESULTS.fieldNames()
    data = []
    for i, r in enumerate(rows, start=1):
        row = dict.fromkeys(names)
        row.update({"resultId": i, "positionText": "x", "statusId": 1, "laps": 1}, **r)
        data.append(tuple(row[c] for c in names))
    return spark.createDataFrame(data, schemas.nullable(schemas.RESULTS))


def _races(spark, rows):
    return spark.createDataFrame(
        [(race, year, 1, 1, "GP", day, None, None) for race, year, day in rows], schemas.nullable(schemas.RACES)
    )


def test_equal_records_share_a_position_and_the_next_skips(spark):
    races = _races(spark, [(1, 2020, "2020-03-01"), (2, 2020, "2020-04-01")])
    results = _results(spark, [
        {"raceId": 1, "driverId": 10, "constructorId": 1, "points": 10.0, "position": 1, "positionOrder": 1},
        {"raceId": 1, "driverId": 11, "constructorId": 1, "points": 6.0, "position": 2, "positionOrder": 2},
        {"raceId": 2, "driverId": 12, "constructorId": 2, "points": 10.0, "position": 1, "positionOrder": 1},
        {"raceId": 2, "driverId": 11, "constructorId": 1, "points": 4.0, "position": 2, "positionOrder": 2},
        {"raceId": 2, "driverId": 13, "constructorId": 2, "points": None, "position": None, "positionOrder": 3},
    ])
    got = {r.driverId: (r.points, r.wins, r.races, r.position)
           for r in championship.driver_season_standings(results, races).collect()}
    assert got == {10: (10.0, 1, 1, 1), 12: (10.0, 1, 1, 1), 11: (10.0, 0, 2, 3), 13: (0.0, 0, 1, 4)}


def test_rescoring_gives_nothing_beyond_the_scale_or_when_unclassified(spark):
    races = _races(spark, [(1, 2021, "2021-03-01")])
    results = _results(spark, [
        {"raceId": 1, "driverId": 1, "constructorId": 1, "points": 0.0, "position": 1, "positionOrder": 1},
        {"raceId": 1, "driverId": 2, "constructorId": 1, "points": 0.0, "position": 3, "positionOrder": 3},
        {"raceId": 1, "driverId": 3, "constructorId": 1, "points": 0.0, "position": None, "positionOrder": 2},
    ])
    got = {r.driverId: (r.points, r.position)
           for r in championship.points_rescore_standings(results, races, scale=(5, 3)).collect()}
    assert got == {1: (5.0, 1), 2: (0.0, 2), 3: (0.0, 2)}


def test_team_mates_appear_in_both_directions(spark):
    races = _races(spark, [(1, 2022, "2022-03-01"), (2, 2022, "2022-04-01")])
    results = _results(spark, [
        {"raceId": 1, "driverId": 1, "constructorId": 7, "positionOrder": 1},
        {"raceId": 1, "driverId": 2, "constructorId": 7, "positionOrder": 4},
        {"raceId": 2, "driverId": 1, "constructorId": 7, "positionOrder": 6},
        {"raceId": 2, "driverId": 2, "constructorId": 7, "positionOrder": 2},
        {"raceId": 2, "driverId": 3, "constructorId": 8, "positionOrder": 1},
    ])
    got = {(r.driverId, r.teammateId): (r.races_together, r.ahead)
           for r in championship.teammate_head_to_head(results, races).collect()}
    assert got == {(1, 2): (2, 1), (2, 1): (2, 1)}


def test_pit_lap_closes_its_stint(spark):
    lap_rows = [(1, 1, lap, 1, None, 90000) for lap in (1, 2, 3, 4, 5, 6)] + [(1, 1, 3, 1, None, 90000)]
    lap_times = spark.createDataFrame(lap_rows, schemas.nullable(schemas.LAP_TIMES))
    pit_stops = spark.createDataFrame(
        [(1, 1, 1, 3, "13:00:00", "20.0", 20000), (1, 1, 2, 3, "13:00:00", "20.0", 20000),
         (1, 1, 3, 8, "13:30:00", "20.0", 20000)],
        schemas.nullable(schemas.PIT_STOPS),
    )
    got = sorted(tuple(r) for r in laps.race_stints(lap_times, pit_stops).collect())
    assert got == [(1, 1, 1, 1, 3, 3), (1, 1, 2, 4, 6, 3)]
