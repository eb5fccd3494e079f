"""Declared read schemas of the eight racing deliveries and the results feed.

Column names, order and types define what the loads write. Ids are
64-bit (bigint) so that keys never overflow at scale; everything else keeps the
declared width. Declared non-nullability is recorded but, as with every Spark
file reader, not enforced: a NULL in a required column is kept, never rejected.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _f(name: str, dtype: T.DataType, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable)


_I = T.IntegerType()
_L = T.LongType()
_S = T.StringType()
_F = T.FloatType()

CIRCUITS = T.StructType([
    _f("circuitId", _L, False),
    _f("circuitRef", _S, False),
    _f("name", _S, False),
    _f("location", _S),
    _f("country", _S),
    _f("lat", _F),
    _f("lng", _F),
    _f("alt", _I),
    _f("url", _S, False),
])

CONSTRUCTORS = T.StructType([
    _f("constructorId", _L, False),
    _f("constructorRef", _S),
    _f("name", _S),
    _f("nationality", _S),
    _f("url", _S),
])

DRIVER_NAME = T.StructType([_f("forename", _S), _f("surname", _S)])

DRIVERS = T.StructType([
    _f("driverId", _L),
    _f("driverRef", _S),
    _f("number", _I),
    _f("code", _S),
    _f("name", DRIVER_NAME),
    _f("dob", _S),
    _f("nationality", _S),
    _f("url", _S),
])

# The stop clock arrives as HH:mm:ss text; the load turns it into a timestamp
# on an explicit anchor date, so the result never depends on the run date.
PIT_STOPS = T.StructType([
    _f("raceId", _L, False),
    _f("driverId", _L, False),
    _f("stop", _I, False),
    _f("lap", _I, False),
    _f("time", _S, False),
    _f("duration", _S),
    _f("milliseconds", _I),
])

RACES = T.StructType([
    _f("raceId", _L, False),
    _f("year", _I, False),
    _f("round", _I, False),
    _f("circuitId", _L, False),
    _f("name", _S, False),
    _f("date", _S, False),
    _f("time", _S),
    _f("url", _S),
])

RESULTS = T.StructType([
    _f("resultId", _L, False),
    _f("raceId", _L, False),
    _f("driverId", _L, False),
    _f("constructorId", _L, False),
    _f("number", _I),
    _f("grid", _I, False),
    _f("position", _I),
    _f("positionText", _S, False),
    _f("positionOrder", _I, False),
    _f("points", _F, False),
    _f("laps", _I, False),
    _f("time", _S),
    _f("milliseconds", _I),
    _f("fastestLap", _I),
    _f("rank", _I),
    _f("fastestLapTime", _S),
    _f("fastestLapSpeed", _S),
    _f("statusId", _L, False),
])

LAP_TIMES = T.StructType([
    _f("raceId", _L, False),
    _f("driverId", _L, False),
    _f("lap", _I, False),
    _f("position", _I),
    _f("time", _S),
    _f("milliseconds", _I),
])

QUALIFYING = T.StructType([
    _f("qualifyId", _L, False),
    _f("raceId", _L, False),
    _f("driverId", _L, False),
    _f("constructorId", _L, False),
    _f("number", _I, False),
    _f("position", _I),
    _f("q1", _S),
    _f("q2", _S),
    _f("q3", _S),
])

# Later deliveries of results: one raw JSON object per line, with its file.
RESULT_FEED = T.StructType([
    _f("path", _S, False),
    _f("line_no", _I, False),
    _f("line", _S, False),
    _f("received_at", T.TimestampType(), False),
])

# The load ledger: created empty, never written by the loads.
LEDGER = T.StructType([
    _f("TRANSACTION_DATE", T.TimestampType()),
    _f("FOLDER_NAME", _S),
    _f("UUID", _S),
])

BY_NAME = {
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "pit_stops": PIT_STOPS,
    "races": RACES,
    "results": RESULTS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
    "result_feed": RESULT_FEED,
}


def nullable(schema: T.StructType) -> T.StructType:
    """The schema with every field nullable, as file readers deliver it."""
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])
