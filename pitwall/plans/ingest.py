"""Loads of the eight racing deliveries into the silver and gold layers.

Each dataset is declared as data: where its raw file lives, its format, its
declared schema, its cleaning step and its target layer. A load reads the
delivery under that schema, cleans it with column expressions only (one
narrow, pipelined stage; no shuffle), and appends it to its table. Every load
keeps one output row per input record: nothing is filtered or deduplicated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.columns import flatten_struct
from pitwall.functions.missing import default_null, fill_numeric, label_sentinel
from pitwall.functions.temporal import NOT_READABLE, clock_on_date, or_raise, parse_date, race_start
from pitwall.plans.lake import Lake, append_table, create_empty_table, create_layers, row_counts
from pitwall.sources import schemas
from pitwall.sources.readers import scan


@dataclass(frozen=True)
class LoadOptions:
    """Parameters of the cleaning steps."""

    anchor_date: date | str | None = None  # day on which bare pit-stop clocks are placed
    strict: bool = False  # fail on a date or clock that cannot be read, instead of giving NULL


def _checked(parsed: Column, text: Column | str, options: LoadOptions) -> Column:
    return or_raise(parsed, text) if options.strict else parsed


def _as_is(df: DataFrame, options: LoadOptions) -> DataFrame:
    return df


def clean_drivers(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Flatten the name record, parse dob, default a missing car number to 0, label a missing code."""
    flat = flatten_struct(df, "name")
    flat = flat.withColumns({
        "dob": _checked(parse_date("dob"), "dob", options),
        "number": default_null("number", 0),
    })
    return label_sentinel(flat, ["code"])


def clean_races(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Parse the race date, then replace ``time`` with the start timestamp on that date."""
    day = parse_date("date")
    start = race_start(day, "time")
    if options.strict:  # the clock is judged by itself, whatever the date beside it
        start = or_raise(start, "time", readable=race_start(F.lit("2000-01-01").cast("date"), "time"))
    return df.withColumns({"date": _checked(day, "date", options), "time": start})


def clean_qualifying(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Label missing session times."""
    return label_sentinel(df, ["q1", "q2", "q3"])


def clean_results(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Zero-fill every numeric column, then label missing time texts (positionText is kept)."""
    return label_sentinel(fill_numeric(df, 0), ["time", "fastestLapTime", "fastestLapSpeed"])


def clean_pit_stops(df: DataFrame, options: LoadOptions) -> DataFrame:
    """Place the bare stop clock on the anchor date."""
    if options.anchor_date is None:
        raise ValueError("pit-stop loads need an anchor_date for the bare stop clocks")
    return df.withColumn("time", _checked(clock_on_date("time", options.anchor_date), "time", options))


@dataclass(frozen=True)
class Dataset:
    """One raw delivery and how it becomes a table."""

    name: str
    location: str  # path relative to the raw root; may be a glob
    fmt: str  # csv, json, multiline_json or parquet
    schema: T.StructType
    layer: str
    clean: Callable[[DataFrame, LoadOptions], DataFrame] = field(default=_as_is)


# The eight deliveries in load order, as laid out in the raw zone.
DATASETS: dict[str, Dataset] = {
    d.name: d
    for d in [
        Dataset("circuits", "circuits.csv", "csv", schemas.CIRCUITS, "gold"),
        Dataset("constructors", "constructors.json", "json", schemas.CONSTRUCTORS, "gold"),
        Dataset("drivers", "drivers.json", "json", schemas.DRIVERS, "silver", clean_drivers),
        Dataset("races", "races.csv", "csv", schemas.RACES, "silver", clean_races),
        Dataset("qualifying", "qualifying/*.json", "multiline_json", schemas.QUALIFYING, "silver", clean_qualifying),
        Dataset("results", "results.json", "json", schemas.RESULTS, "silver", clean_results),
        Dataset("pit_stops", "pit_stops.json", "multiline_json", schemas.PIT_STOPS, "gold", clean_pit_stops),
        Dataset("lap_times", "lap_times/*.csv", "csv", schemas.LAP_TIMES, "gold"),
    ]
}
LOAD_ORDER = tuple(DATASETS)


@dataclass(frozen=True)
class Delivery:
    """Where one delivery is read from, and in which format."""

    path: str
    fmt: str
    header: bool = True  # whether every CSV file starts with a line of column names


def raw_zone(root: str) -> dict[str, Delivery]:
    """Deliveries laid out as raw files under ``root`` (CSV and JSON)."""
    base = root.rstrip("/")
    return {n: Delivery(f"{base}/{d.location}", d.fmt) for n, d in DATASETS.items()}


def parquet_folder(folder: str) -> dict[str, Delivery]:
    """Deliveries given as one Parquet file or folder per dataset, ``<name>.parquet``."""
    base = folder.rstrip("/")
    return {n: Delivery(f"{base}/{n}.parquet", "parquet") for n in DATASETS}


def read_delivery(spark: SparkSession, dataset: Dataset, delivery: Delivery) -> DataFrame:
    """Read one delivery under its declared schema, rows unchanged."""
    return scan(spark, delivery.path, delivery.fmt, dataset.schema, delivery.header)


def prepare(spark: SparkSession, name: str, delivery: Delivery, options: LoadOptions = LoadOptions()) -> DataFrame:
    """The cleaned rows of one delivery, ready to append."""
    dataset = DATASETS[name]
    return dataset.clean(read_delivery(spark, dataset, delivery), options)


def load(
    spark: SparkSession,
    lake: Lake,
    name: str,
    delivery: Delivery,
    options: LoadOptions = LoadOptions(),
) -> DataFrame:
    """Read, clean and append one delivery to its layer's table; returns the table."""
    dataset = DATASETS[name]
    create_layers(spark, lake, [dataset.layer])
    return append_table(prepare(spark, name, delivery, options), lake.table(dataset.layer, name), lake.fmt)


def ingest_all(
    spark: SparkSession,
    lake: Lake,
    deliveries: Mapping[str, Delivery],
    options: LoadOptions = LoadOptions(),
    datasets: Iterable[str] = LOAD_ORDER,
) -> DataFrame:
    """Set up the layers and the empty ledger, then run each load as its own commit.

    Returns (layer, table_name, row_count) for the ledger and every loaded
    table. The ledger is created but never written.
    """
    create_layers(spark, lake)
    create_empty_table(spark, lake.table("tracking", "summary"), schemas.LEDGER, lake.fmt)
    names = list(datasets)
    for name in names:
        load(spark, lake, name, deliveries[name], options)
    tables = [("tracking", "summary")] + [(DATASETS[n].layer, n) for n in names]
    return row_counts(spark, lake, tables)


def loaded_tables(lake: Lake, names: Iterable[str] = LOAD_ORDER) -> list[tuple[str, str]]:
    """(layer, table) of each load's target."""
    return [(DATASETS[n].layer, n) for n in names]


# Reference SQL (DuckDB, over the delivered tables as views) stating what each
# load writes; the test suite compares the loads with it.

ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d')::DATE END"
)


def clock_on_day_sql(day: str, clock: str) -> str:
    """Timestamp of an H:M:S clock on a day: three numeric parts forming a valid moment, else NULL."""
    part = "trim(string_split({c}, ':')[{i}])"
    h = f"try_cast({part.format(c=clock, i=1)} AS INTEGER)"
    m = f"try_cast({part.format(c=clock, i=2)} AS INTEGER)"
    sec = f"try_cast({part.format(c=clock, i=3)} AS DECIMAL(16, 6))"
    return (
        f"CASE WHEN {day} IS NOT NULL AND len(string_split({clock}, ':')) = 3 "
        f"AND {h} BETWEEN 0 AND 23 AND {m} BETWEEN 0 AND 59 AND {sec} >= 0 AND {sec} <= 60 "
        f"THEN make_timestamp(year({day}), month({day}), day({day}), {h}, {m}, 0) "
        f"+ to_microseconds(({sec} * 1000000)::BIGINT) END"
    )


INGEST_CIRCUITS_SQL = "SELECT * FROM circuits"
INGEST_CONSTRUCTORS_SQL = "SELECT * FROM constructors"
INGEST_LAP_TIMES_SQL = "SELECT * FROM lap_times"

INGEST_DRIVERS_SQL = f"""
SELECT driverId, driverRef, coalesce(number, 0) AS number,
       CASE WHEN code = '\\N' THEN 'Sin registro' ELSE code END AS code,
       struct_extract(name, 'forename') AS forename, struct_extract(name, 'surname') AS surname,
       {ISO_DATE_SQL.format('dob')} AS dob, nationality, url
FROM drivers
"""

INGEST_RACES_SQL = f"""
WITH d AS (SELECT *, {ISO_DATE_SQL.format('date')} AS day,
                  CASE WHEN time = '\\N' THEN '00:00:00' ELSE time END AS clock FROM races)
SELECT raceId, year, round, circuitId, name, day AS date, {clock_on_day_sql('day', 'clock')} AS time, url FROM d
"""

INGEST_QUALIFYING_SQL = """
SELECT qualifyId, raceId, driverId, constructorId, number, position,
       CASE WHEN q1 = '\\N' THEN 'Sin registro' ELSE q1 END AS q1,
       CASE WHEN q2 = '\\N' THEN 'Sin registro' ELSE q2 END AS q2,
       CASE WHEN q3 = '\\N' THEN 'Sin registro' ELSE q3 END AS q3
FROM qualifying
"""

INGEST_RESULTS_SQL = """
SELECT coalesce(resultId, 0) AS resultId, coalesce(raceId, 0) AS raceId, coalesce(driverId, 0) AS driverId,
       coalesce(constructorId, 0) AS constructorId, coalesce(number, 0) AS number, coalesce(grid, 0) AS grid,
       coalesce(position, 0) AS position, positionText, coalesce(positionOrder, 0) AS positionOrder,
       CASE WHEN points IS NULL OR isnan(points) THEN 0 ELSE points END::FLOAT AS points,
       coalesce(laps, 0) AS laps,
       CASE WHEN time = '\\N' THEN 'Sin registro' ELSE time END AS time,
       coalesce(milliseconds, 0) AS milliseconds, coalesce(fastestLap, 0) AS fastestLap, coalesce(rank, 0) AS rank,
       CASE WHEN fastestLapTime = '\\N' THEN 'Sin registro' ELSE fastestLapTime END AS fastestLapTime,
       CASE WHEN fastestLapSpeed = '\\N' THEN 'Sin registro' ELSE fastestLapSpeed END AS fastestLapSpeed,
       coalesce(statusId, 0) AS statusId
FROM results
"""


def ingest_pit_stops_sql(anchor_date: str) -> str:
    """Pit stops with the bare clock placed on ``anchor_date`` (yyyy-MM-dd)."""
    day = f"DATE '{anchor_date}'"
    return (
        f"SELECT raceId, driverId, stop, lap, {clock_on_day_sql(day, 'time')} AS time, duration, milliseconds "
        "FROM pit_stops"
    )


def ingest_all_sql() -> str:
    """Row counts of every table after one load on an empty lake."""
    parts = ["SELECT 'tracking' AS layer, 'summary' AS table_name, 0::BIGINT AS row_count"]
    for name, dataset in DATASETS.items():
        parts.append(f"SELECT '{dataset.layer}', '{name}', count(*)::BIGINT FROM {name}")
    return "\nUNION ALL\n".join(parts)
