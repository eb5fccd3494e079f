"""Races as nested documents, each with all that an application shows of it."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _entries(rows: DataFrame, name: str, order: list[Column], fields: list[str]) -> DataFrame:
    """One row per race with its rows as a list of structs, in order. A race has a bounded number of them."""
    entry = F.struct(F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)]).alias("order"), F.struct(*fields).alias("entry"))
    return rows.groupBy("raceId").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["entry"]).alias(name)
    )


def race_documents(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One document per race: its circuit, results, qualifying and pit stops, with drivers' and teams' names.

    Repeated rows count once. A name that is not known is NULL, and a race without entries has an empty list.
    """
    drivers = tables["drivers"].where("driverId is not null").dropDuplicates(["driverId"]).select(
        "driverId", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname")
    )
    teams = tables["constructors"].dropDuplicates(["constructorId"]).select("constructorId", F.col("name").alias("team"))
    circuits = tables["circuits"].dropDuplicates(["circuitId"]).select("circuitId", F.col("name").alias("circuit_name"))

    def named(name: str, key: list[str]) -> DataFrame:
        rows = tables[name].dropDuplicates(key).join(drivers, "driverId", "left")
        return rows.join(teams, "constructorId", "left") if "constructorId" in rows.columns else rows

    lists = {
        "results": _entries(
            named("results", ["resultId"]), "results", [F.col("positionOrder"), F.col("resultId")],
            ["resultId", "driverId", "forename", "surname", "team", "grid", "positionOrder", "positionText", "points",
             "laps", "time"],
        ),
        "qualifying": _entries(
            named("qualifying", ["qualifyId"]), "qualifying",
            [F.isnull("position"), F.col("position"), F.col("qualifyId")],
            ["qualifyId", "driverId", "forename", "surname", "team", "position", "q1", "q2", "q3"],
        ),
        "pit_stops": _entries(
            named("pit_stops", ["raceId", "driverId", "stop"]), "pit_stops",
            [F.col("lap"), F.col("driverId"), F.col("stop")],
            ["driverId", "forename", "surname", "stop", "lap", "milliseconds"],
        ),
    }
    races = tables["races"].dropDuplicates(["raceId"]).join(circuits, "circuitId", "left")
    for entries in lists.values():
        races = races.join(entries, "raceId", "left")
    return races.select(
        "raceId", "year", "round", "name", "date", "circuit_name",
        *[F.coalesce(F.col(name), F.array().cast(entries.schema[name].dataType)).alias(name) for name, entries in lists.items()],
    )


def publish_race_documents(tables: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Write the documents to ``folder`` as JSON, one object per line and race, and read them back."""
    documents = race_documents(tables)
    documents.write.json(folder)
    return documents.sparkSession.read.schema(documents.schema).json(folder)


# Reference SQL (DuckDB, over the delivered tables as views).

PUBLISH_RACE_DOCUMENTS_SQL = """
WITH d AS (SELECT DISTINCT driverId, name.forename AS forename, name.surname AS surname FROM drivers),
t AS (SELECT constructorId, name AS team FROM constructors),
r AS (SELECT raceId, list({'resultId': resultId, 'driverId': r.driverId, 'forename': forename, 'surname': surname,
        'team': team, 'grid': grid, 'positionOrder': positionOrder, 'positionText': positionText, 'points': points,
        'laps': laps, 'time': time} ORDER BY positionOrder, resultId) AS entries
      FROM (SELECT DISTINCT * FROM results) AS r LEFT JOIN d ON d.driverId = r.driverId
      LEFT JOIN t ON t.constructorId = r.constructorId GROUP BY raceId),
q AS (SELECT raceId, list({'qualifyId': qualifyId, 'driverId': q.driverId, 'forename': forename, 'surname': surname,
        'team': team, 'position': position, 'q1': q1, 'q2': q2, 'q3': q3}
        ORDER BY position NULLS LAST, qualifyId) AS entries
      FROM (SELECT DISTINCT * FROM qualifying) AS q LEFT JOIN d ON d.driverId = q.driverId
      LEFT JOIN t ON t.constructorId = q.constructorId GROUP BY raceId),
p AS (SELECT raceId, list({'driverId': p.driverId, 'forename': forename, 'surname': surname, 'stop': stop, 'lap': lap,
        'milliseconds': milliseconds} ORDER BY lap, p.driverId, stop) AS entries
      FROM (SELECT DISTINCT * FROM pit_stops) AS p LEFT JOIN d ON d.driverId = p.driverId GROUP BY raceId)
SELECT a.raceId, a.year, a.round, a.name, a.date, c.name AS circuit_name, coalesce(r.entries, []) AS results,
       coalesce(q.entries, []) AS qualifying, coalesce(p.entries, []) AS pit_stops
FROM (SELECT DISTINCT * FROM races) AS a LEFT JOIN circuits AS c ON c.circuitId = a.circuitId
LEFT JOIN r ON r.raceId = a.raceId LEFT JOIN q ON q.raceId = a.raceId LEFT JOIN p ON p.raceId = a.raceId
"""
