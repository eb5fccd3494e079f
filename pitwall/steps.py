"""Each reusable step of the loads, run alone over a whole delivered table.

These jobs take ``(spark, folder)`` like :mod:`pitwall.jobs` and show one
operator at a time on real deliveries: a projection, a struct flattening, a
missing-value rule, a date or clock function, the parallel numbering, or a
table write. The loads in :mod:`pitwall.plans.ingest` chain the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.functions import columns, missing, temporal
from pitwall.jobs import DEFAULT_ANCHOR_DATE, fresh_lake, table
from pitwall.operators.numbering import sequential_id as number_rows
from pitwall.plans.ingest import parquet_folder
from pitwall.plans.lake import append_table as append_rows
from pitwall.plans.lake import create_layers, read_table
from pitwall.plans import ingest


def scan_table(spark: SparkSession, folder: str) -> DataFrame:
    """Load circuits into a catalog table, then read the whole table back by name."""
    lake = fresh_lake(spark)
    ingest.load(spark, lake, "circuits", parquet_folder(folder)["circuits"])
    return read_table(spark, lake.table("gold", "circuits"))


def append_table(spark: SparkSession, folder: str) -> DataFrame:
    """Append the results delivery to a new table, creating it; returns the table."""
    lake = fresh_lake(spark)
    create_layers(spark, lake, ["silver"])
    return append_rows(table(spark, folder, "results"), lake.table("silver", "results_once"), lake.fmt)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Year and URL of every race row, duplicates kept."""
    return columns.project_columns(table(spark, folder, "races"), ["year", "url"])


def flatten_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with the nested name lifted to forename and surname in its place."""
    return columns.flatten_struct(table(spark, folder, "drivers"), "name")


def derive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Races with date parsed, then time replaced by the start timestamp on that date."""
    return columns.derive_columns(
        table(spark, folder, "races"),
        {"date": temporal.parse_date("date"), "time": temporal.race_start("date", "time")},
    )


def label_sentinel(spark: SparkSession, folder: str) -> DataFrame:
    """Qualifying with an exact missing-value token in q1, q2, q3 labelled."""
    return missing.label_sentinel(table(spark, folder, "qualifying"), ["q1", "q2", "q3"])


def default_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Races with a missing-value start clock replaced by midnight."""
    return table(spark, folder, "races").withColumn("time", missing.default_clock("time"))


def default_null(spark: SparkSession, folder: str) -> DataFrame:
    """Drivers with a missing car number replaced by 0."""
    return table(spark, folder, "drivers").withColumn("number", missing.default_null("number", 0))


def fill_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Results with NULL and NaN replaced by 0 in every numeric column."""
    return missing.fill_numeric(table(spark, folder, "results"), 0)


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each driver's birth-date text and its exact yyyy-MM-dd parse."""
    return table(spark, folder, "drivers").select("driverId", "dob", temporal.parse_date("dob").alias("dob_date"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Each race's parsed date with its year, month and day of month."""
    day = temporal.parse_date("date")
    year, month, dom = temporal.date_parts(day)
    return table(spark, folder, "races").select(
        "raceId", day.alias("date"), year.alias("year"), month.alias("month"), dom.alias("day")
    )


def split_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each race's start clock split on colons."""
    return table(spark, folder, "races").select("raceId", "time", temporal.split_clock("time").alias("parts"))


def array_element(spark: SparkSession, folder: str) -> DataFrame:
    """Hour, minute and second texts of each race's start clock (NULL when missing)."""
    parts = temporal.split_clock("time")
    return table(spark, folder, "races").select(
        "raceId",
        temporal.clock_part(parts, 0).alias("hour"),
        temporal.clock_part(parts, 1).alias("minute"),
        temporal.clock_part(parts, 2).alias("second"),
    )


def combine_date_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Each race's start timestamp from its date and clock, without defaulting the clock."""
    return table(spark, folder, "races").select(
        "raceId", "date", "time", temporal.combine_date_clock(temporal.parse_date("date"), "time").alias("start")
    )


def parse_timestamp_on_read(spark: SparkSession, folder: str, anchor_date=None) -> DataFrame:
    """Pit stops with the bare stop clock read as a timestamp on the anchor date."""
    return table(spark, folder, "pit_stops").withColumn(
        "time", temporal.clock_on_date("time", anchor_date or DEFAULT_ANCHOR_DATE)
    )


def sequential_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every results row numbered 1..N by race, then driver, then the remaining columns."""
    results = table(spark, folder, "results")
    return number_rows(results, ["raceId", "driverId"] + results.columns, "result_row_id")


# Reference SQL (DuckDB, over the delivered tables as views).

PROJECT_COLUMNS_SQL = "SELECT year, url FROM races"
FLATTEN_STRUCT_SQL = """
SELECT driverId, driverRef, number, code, struct_extract(name, 'forename') AS forename,
       struct_extract(name, 'surname') AS surname, dob, nationality, url FROM drivers
"""
LABEL_SENTINEL_SQL = r"""
SELECT qualifyId, raceId, driverId, constructorId, number, position,
       CASE WHEN q1 = '\N' THEN 'Sin registro' ELSE q1 END AS q1,
       CASE WHEN q2 = '\N' THEN 'Sin registro' ELSE q2 END AS q2,
       CASE WHEN q3 = '\N' THEN 'Sin registro' ELSE q3 END AS q3
FROM qualifying
"""
DEFAULT_CLOCK_SQL = r"""
SELECT raceId, year, round, circuitId, name, date, CASE WHEN time = '\N' THEN '00:00:00' ELSE time END AS time, url
FROM races
"""
DEFAULT_NULL_SQL = """
SELECT driverId, driverRef, coalesce(number, 0) AS number, code, name, dob, nationality, url FROM drivers
"""
_ISO = ingest.ISO_DATE_SQL
PARSE_DATE_SQL = f"SELECT driverId, dob, {_ISO.format('dob')} AS dob_date FROM drivers"
DATE_PARTS_SQL = f"""
WITH d AS (SELECT raceId, {_ISO.format('date')} AS date FROM races)
SELECT raceId, date, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day FROM d
"""
ARRAY_ELEMENT_SQL = """
SELECT raceId, string_split(time, ':')[1] AS hour,
       CASE WHEN len(string_split(time, ':')) >= 2 THEN string_split(time, ':')[2] END AS minute,
       CASE WHEN len(string_split(time, ':')) >= 3 THEN string_split(time, ':')[3] END AS second
FROM races
"""
COMBINE_DATE_CLOCK_SQL = f"""
SELECT raceId, date, time, {ingest.clock_on_day_sql(_ISO.format('date'), 'time')} AS start FROM races
"""
PARSE_TIMESTAMP_ON_READ_SQL = ingest.ingest_pit_stops_sql(DEFAULT_ANCHOR_DATE.isoformat())
SEQUENTIAL_ID_SQL = """
SELECT row_number() OVER (ORDER BY raceId NULLS FIRST, driverId NULLS FIRST, resultId NULLS FIRST,
         raceId NULLS FIRST, driverId NULLS FIRST, constructorId NULLS FIRST, number NULLS FIRST, grid NULLS FIRST,
         position NULLS FIRST, positionText NULLS FIRST, positionOrder NULLS FIRST, points NULLS FIRST,
         laps NULLS FIRST, time NULLS FIRST, milliseconds NULLS FIRST, fastestLap NULLS FIRST, rank NULLS FIRST,
         fastestLapTime NULLS FIRST, fastestLapSpeed NULLS FIRST, statusId NULLS FIRST)::BIGINT AS result_row_id, *
FROM results
"""
DERIVE_COLUMNS_SQL = ingest.INGEST_RACES_SQL
SPLIT_STRING_SQL = "SELECT raceId, time, string_split(time, ':') AS parts FROM races"
FILL_NUMERIC_SQL = """
SELECT coalesce(resultId, 0) AS resultId, coalesce(raceId, 0) AS raceId, coalesce(driverId, 0) AS driverId,
       coalesce(constructorId, 0) AS constructorId, coalesce(number, 0) AS number, coalesce(grid, 0) AS grid,
       coalesce(position, 0) AS position, positionText, coalesce(positionOrder, 0) AS positionOrder,
       CASE WHEN points IS NULL OR isnan(points) THEN 0 ELSE points END::FLOAT AS points,
       coalesce(laps, 0) AS laps, time, coalesce(milliseconds, 0) AS milliseconds,
       coalesce(fastestLap, 0) AS fastestLap, coalesce(rank, 0) AS rank, fastestLapTime, fastestLapSpeed,
       coalesce(statusId, 0) AS statusId
FROM results
"""
