"""Data-quality reports over the delivered tables.

Each report is a handful of aggregations per table (one pass each), unioned
into one result. Reports count; they never change or drop delivered rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.missing import NULL_TOKEN
from pitwall.functions.temporal import is_strict_clock, parse_date

# Foreign keys between the delivered tables: (child, column, parent, parent column).
REFERENCES = (
    ("races", "circuitId", "circuits", "circuitId"),
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct values of each foreign key that match no parent row.

    Child values are first reduced to (value, rows) so the anti-join handles
    one row per distinct id, however large the child table.
    """
    parts = []
    for child, column, parent, parent_column in REFERENCES:
        values = (
            tables[child].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
                F.count(F.lit(1)).alias("_rows")
            )
        )
        keys = tables[parent].select(F.col(parent_column).alias("_v")).distinct()
        orphans = values.join(keys, "_v", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_values"),
            ).select(
                F.lit(child).alias("child_table"),
                F.lit(column).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "orphan_rows",
                "orphan_values",
            )
        )
    return _union(parts)


def duplicate_rows_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and distinct first-column values of each table."""
    parts = []
    for name, df in tables.items():
        first = df.columns[0]
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(
            grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_distinct(first).alias("distinct_first"),
            ).select(F.lit(name).alias("table_name"), "row_count", "distinct_rows", "distinct_first")
        )
    return _union(parts)


def missing_value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per column: NULLs, exact missing-value tokens and blank texts; one pass per table."""
    parts = []
    for name, df in tables.items():
        metrics = [F.count(F.lit(1)).alias("row_count")]
        for i, field in enumerate(df.schema.fields):
            c = F.col(field.name)
            metrics.append(F.count(F.when(c.isNull(), 1)).alias(f"n{i}"))
            if isinstance(field.dataType, T.StringType):
                metrics.append(F.count(F.when(c == F.lit(NULL_TOKEN), 1)).alias(f"t{i}"))
                metrics.append(F.count(F.when(c.rlike(r"^\s*$"), 1)).alias(f"b{i}"))
            else:
                metrics.append(F.lit(0).cast("bigint").alias(f"t{i}"))
                metrics.append(F.lit(0).cast("bigint").alias(f"b{i}"))
        wide = df.agg(*metrics)
        rows = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(field.name).alias("column_name"),
                        F.col(f"n{i}").alias("nulls"),
                        F.col(f"t{i}").alias("null_tokens"),
                        F.col(f"b{i}").alias("blanks"),
                    )
                    for i, field in enumerate(df.schema.fields)
                ]
            )
        )
        parts.append(
            wide.select("row_count", rows.alias("_c")).select(
                F.lit(name).alias("table_name"),
                "_c.column_name",
                "row_count",
                "_c.nulls",
                "_c.null_tokens",
                "_c.blanks",
            )
        )
    return _union(parts)


def invalid_dates_report(drivers: DataFrame, races: DataFrame) -> DataFrame:
    """Birth dates, race dates and start clocks that are present but not valid."""

    def bad(df: DataFrame, table: str, column: str, id_column: str, valid: F.Column) -> DataFrame:
        v = F.col(column)
        return df.where(v.isNotNull() & (v != F.lit(NULL_TOKEN)) & ~F.coalesce(valid, F.lit(False))).select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(id_column).alias("row_id"),
            v.alias("value"),
        )

    return _union([
        bad(drivers, "drivers", "dob", "driverId", parse_date("dob").isNotNull()),
        bad(races, "races", "date", "raceId", parse_date("date").isNotNull()),
        bad(races, "races", "time", "raceId", is_strict_clock("time")),
    ]).distinct()


def dedup_drivers(drivers: DataFrame) -> DataFrame:
    """Distinct driver rows (the nested name compared whole), with the name flattened."""
    return drivers.dropDuplicates().select(
        "driverId", "driverRef", "number", "code",
        F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname"),
        "dob", "nationality", "url",
    )


def contradictory_race_results(results: DataFrame) -> DataFrame:
    """Values that several results of one race hold, and places held though the one before is free.

    One row per race, fault and value, with the number of the race's results that hold it.
    """
    named = {"place": "position", "grid": "grid", "number": "number", "driver": "driverId"}
    held = results.dropDuplicates(["resultId"]).select(
        "raceId", F.inline(F.array(*[
            F.struct(F.lit(kind).alias("kind"), F.col(column).cast("bigint").alias("value"))
            for kind, column in named.items()
        ])),
    ).where("value is not null").groupBy("raceId", "kind", "value").agg(F.count(F.lit(1)).alias("results"))
    fault = F.when(F.col("kind") == "driver", "driver_repeated").otherwise(F.concat("kind", F.lit("_shared")))
    shared = held.where("results > 1 and not (kind = 'grid' and value <= 0)").select("raceId", fault.alias("fault"), "value", "results")
    places = held.where("kind = 'place'")
    skipped = places.where("value > 1").join(
        places.select("raceId", (F.col("value") + 1).alias("value")), ["raceId", "value"], "left_anti"
    )
    return shared.unionAll(skipped.select("raceId", F.lit("place_skipped").alias("fault"), "value", "results"))


# Reference SQL (DuckDB, over the delivered tables as views) stating what each
# report returns; the test suite compares the DataFrame jobs with it.

def _orphan_sql(child: str, column: str, parent: str, parent_column: str) -> str:
    return (
        f"SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table, "
        f"count(*)::BIGINT AS orphan_rows, count(DISTINCT {column})::BIGINT AS orphan_values "
        f"FROM {child} WHERE {column} IS NOT NULL AND {column} NOT IN "
        f"(SELECT {parent_column} FROM {parent} WHERE {parent_column} IS NOT NULL)"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)


def _duplicates_sql(table: str, first: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS row_count, "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS distinct_rows, "
        f"(SELECT count(DISTINCT {first}) FROM {table})::BIGINT AS distinct_first"
    )


def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for field in schema.fields:
        c = field.name
        text = isinstance(field.dataType, T.StringType)
        tokens = f"count(*) FILTER (WHERE {c} = '\\N')" if text else "0"
        blanks = f"count(*) FILTER (WHERE regexp_full_match({c}, '\\s*'))" if text else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS row_count, "
            f"count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, ({tokens})::BIGINT AS null_tokens, "
            f"({blanks})::BIGINT AS blanks FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _profiled() -> dict[str, T.StructType]:
    from pitwall.sources import schemas

    names = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops", "lap_times", "result_feed")
    return {n: schemas.BY_NAME[n] for n in names}


DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicates_sql(name, schema.fields[0].name) for name, schema in _profiled().items()
)

MISSING_VALUE_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(name, schema) for name, schema in _profiled().items())

_VALID_DATE_SQL = (
    "(regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({0}, '%Y-%m-%d') IS NOT NULL)"
)

INVALID_DATES_REPORT_SQL = f"""
SELECT 'drivers' AS table_name, 'dob' AS column_name, driverId AS row_id, dob AS value FROM drivers
WHERE dob IS NOT NULL AND dob <> '\\N' AND NOT {_VALID_DATE_SQL.format('dob')}
UNION
SELECT 'races', 'date', raceId, date FROM races
WHERE date IS NOT NULL AND date <> '\\N' AND NOT {_VALID_DATE_SQL.format('date')}
UNION
SELECT 'races', 'time', raceId, time FROM races
WHERE time IS NOT NULL AND time <> '\\N'
  AND NOT regexp_full_match(time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
"""

DEDUP_DRIVERS_SQL = """
SELECT driverId, driverRef, number, code, struct_extract(name, 'forename') AS forename,
       struct_extract(name, 'surname') AS surname, dob, nationality, url
FROM (SELECT DISTINCT * FROM drivers)
"""

CONTRADICTORY_RACE_RESULTS_SQL = """
WITH r AS (SELECT DISTINCT * FROM results),
h AS (SELECT raceId, 'place_shared' AS fault, position::BIGINT AS value FROM r
      UNION ALL SELECT raceId, 'grid_shared', grid FROM r WHERE grid > 0
      UNION ALL SELECT raceId, 'number_shared', number FROM r
      UNION ALL SELECT raceId, 'driver_repeated', driverId FROM r)
SELECT raceId, fault, value, count(*)::BIGINT AS results FROM h WHERE value IS NOT NULL GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT raceId, 'place_skipped', position, count(*)::BIGINT FROM r
WHERE position > 1 AND NOT EXISTS (SELECT 1 FROM r AS o WHERE o.raceId = r.raceId AND o.position = r.position - 1)
GROUP BY raceId, position
"""
