"""Publication of the gold layer from silver, each table created only if absent.

Four tables are promoted unchanged; ``seasons`` is the year and URL of every
gold race row; the three numbered tables give every gold result a gap-free
64-bit id ordered by race, then driver or constructor, with the remaining
output columns breaking ties so the numbering is fully determined. Numbering
uses the parallel :func:`~pitwall.operators.numbering.sequential_id`, never a
single-task window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.numbering import sequential_id
from pitwall.plans import ingest
from pitwall.plans.lake import Lake, append_table, create_layers, materialize_query, promote_table, row_counts
from pitwall.workspace import new_folder

PROMOTED = ("drivers", "qualifying", "races", "results")


def _promote(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    create_layers(spark, lake, ["gold"])
    return promote_table(spark, lake.table("silver", name), lake.table("gold", name), lake.fmt)


def gold_drivers(spark: SparkSession, lake: Lake) -> DataFrame:
    return _promote(spark, lake, "drivers")


def gold_qualifying(spark: SparkSession, lake: Lake) -> DataFrame:
    return _promote(spark, lake, "qualifying")


def gold_races(spark: SparkSession, lake: Lake) -> DataFrame:
    return _promote(spark, lake, "races")


def gold_results(spark: SparkSession, lake: Lake) -> DataFrame:
    return _promote(spark, lake, "results")


def _create_once(spark: SparkSession, lake: Lake, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    create_layers(spark, lake, ["gold"])
    target = lake.table("gold", name)
    if spark.catalog.tableExists(target):
        return spark.table(target)
    return materialize_query(build(), target, lake.fmt)


def seasons_of(races: DataFrame) -> DataFrame:
    """One row per race row: its year and URL (no DISTINCT)."""
    return races.select("year", "url")


def driver_standings_of(results: DataFrame) -> DataFrame:
    cols = ["raceId", "driverId", "points", "position", "positionText"]
    return sequential_id(results.select(*cols), cols, "driverStandingsId")


def constructor_standings_of(results: DataFrame) -> DataFrame:
    cols = ["raceId", "constructorId", "points", "position", "positionText"]
    return sequential_id(results.select(*cols), cols, "constructorStandingsId")


def constructor_results_of(results: DataFrame) -> DataFrame:
    cols = ["raceId", "constructorId", "points"]
    return sequential_id(results.select(*cols), cols, "constructorResultsId")


def constructor_results_from(standings: DataFrame) -> DataFrame:
    """constructorResults from constructorStandings, whose numbering is valid for it too."""
    return standings.select(
        F.col("constructorStandingsId").alias("constructorResultsId"), "raceId", "constructorId", "points"
    )


def gold_seasons(spark: SparkSession, lake: Lake) -> DataFrame:
    return _create_once(spark, lake, "seasons", lambda: seasons_of(spark.table(lake.table("gold", "races"))))


def gold_driver_standings(spark: SparkSession, lake: Lake) -> DataFrame:
    return _create_once(
        spark, lake, "driverStandings", lambda: driver_standings_of(spark.table(lake.table("gold", "results")))
    )


def gold_constructor_standings(spark: SparkSession, lake: Lake) -> DataFrame:
    return _create_once(
        spark, lake, "constructorStandings",
        lambda: constructor_standings_of(spark.table(lake.table("gold", "results"))),
    )


def gold_constructor_results(spark: SparkSession, lake: Lake) -> DataFrame:
    return _create_once(
        spark, lake, "constructorResults",
        lambda: constructor_results_of(spark.table(lake.table("gold", "results"))),
    )


PUBLISHED = (
    "drivers", "qualifying", "races", "results",
    "seasons", "driverStandings", "constructorStandings", "constructorResults",
)


def _publish_constructor_tables(spark: SparkSession, lake: Lake) -> None:
    """Create constructorStandings and constructorResults, numbering the results once when both are absent.

    The standings order (race, constructor, points, position, positionText)
    refines the results order (race, constructor, points), and rows still tied
    on the shorter key are identical in constructorResults' columns, so the
    standings ids are a valid numbering of constructorResults too.
    """
    standings, results = lake.table("gold", "constructorStandings"), lake.table("gold", "constructorResults")
    if spark.catalog.tableExists(standings) or spark.catalog.tableExists(results):
        gold_constructor_standings(spark, lake)
        gold_constructor_results(spark, lake)
        return
    published = gold_constructor_standings(spark, lake)
    materialize_query(constructor_results_from(published), results, lake.fmt)


def publish_all(spark: SparkSession, lake: Lake) -> DataFrame:
    """Publish the eight gold tables in dependency order; returns their row counts."""
    for step in (gold_drivers, gold_qualifying, gold_races, gold_results):
        step(spark, lake)
    gold_seasons(spark, lake)
    gold_driver_standings(spark, lake)
    _publish_constructor_tables(spark, lake)
    return row_counts(spark, lake, [("gold", name) for name in PUBLISHED])


def refresh_gold_results(spark: SparkSession, lake: Lake, results: DataFrame) -> DataFrame:
    """Replace gold results, given as delivered and corrected, and the three tables numbered from them.

    All four are computed to the end before the first is replaced. A run that stopped in between is
    simply repeated; with the same results nothing changes. Returns gold driverStandings.
    """
    create_layers(spark, lake, ["gold"])
    folder = new_folder(spark, "refresh")

    def computed(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    current = computed("results", ingest.clean_results(results, ingest.LoadOptions()))
    standings = computed("constructorStandings", constructor_standings_of(current))
    tables = {
        "results": current,
        "driverStandings": computed("driverStandings", driver_standings_of(current)),
        "constructorStandings": standings,
        "constructorResults": constructor_results_from(standings),
    }
    for name, df in tables.items():
        df.write.format(lake.fmt).mode("overwrite").saveAsTable(lake.table("gold", name))
    return spark.table(lake.table("gold", "driverStandings"))


REFERENCES = {"raceId": "races", "driverId": "drivers", "constructorId": "constructors"}


def publish_trusted_results(
    spark: SparkSession, lake: Lake, results: DataFrame, referenced: Mapping[str, DataFrame]
) -> DataFrame:
    """Split results into the gold table ``trusted_results`` and the quarantine ``untrusted_results``.

    A result is trusted if its race, driver and team are in ``referenced``, by table name. The
    quarantine gives each other result once, with a reason naming every id that is not. Returns the
    trusted ones.
    """
    create_layers(spark, lake, ["gold", "tracking"])
    checked = results.dropDuplicates(["resultId"])
    columns = checked.columns
    for column, name in REFERENCES.items():
        known = referenced[name].select(column).where(F.col(column).isNotNull()).distinct()
        checked = checked.join(known.withColumn(f"known_{column}", F.lit(True)), column, "left")
    unknown = [F.when(F.col(f"known_{c}").isNull(), F.lit(f"unknown {c}")) for c in REFERENCES]
    path = new_folder(spark, "checked-results")
    checked.select(*columns, F.concat_ws(", ", *unknown).alias("reason")).write.parquet(path)
    split = spark.read.parquet(path)
    append_table(split.where("reason <> ''"), lake.table("tracking", "untrusted_results"), lake.fmt)
    return append_table(split.where("reason = ''").drop("reason"), lake.table("gold", "trusted_results"), lake.fmt)


# Reference SQL (DuckDB, over silver tables registered under their names) stating
# what each published table holds; the test suite compares publication with it.

SEASONS_SQL = "SELECT year, url FROM races"

DRIVER_STANDINGS_SQL = """
SELECT row_number() OVER (ORDER BY raceId NULLS FIRST, driverId NULLS FIRST, points NULLS FIRST,
                                   position NULLS FIRST, positionText NULLS FIRST)::BIGINT AS driverStandingsId,
       raceId, driverId, points, position, positionText
FROM results
"""

CONSTRUCTOR_STANDINGS_SQL = """
SELECT row_number() OVER (ORDER BY raceId NULLS FIRST, constructorId NULLS FIRST, points NULLS FIRST,
                                   position NULLS FIRST, positionText NULLS FIRST)::BIGINT AS constructorStandingsId,
       raceId, constructorId, points, position, positionText
FROM results
"""

CONSTRUCTOR_RESULTS_SQL = """
SELECT row_number() OVER (ORDER BY raceId NULLS FIRST, constructorId NULLS FIRST,
                                   points NULLS FIRST)::BIGINT AS constructorResultsId,
       raceId, constructorId, points
FROM results
"""

GOLD_SEASONS_SQL = f"WITH races AS ({ingest.INGEST_RACES_SQL}) {SEASONS_SQL}"
GOLD_DRIVER_STANDINGS_SQL = f"WITH results AS ({ingest.INGEST_RESULTS_SQL}) {DRIVER_STANDINGS_SQL}"
GOLD_CONSTRUCTOR_STANDINGS_SQL = f"WITH results AS ({ingest.INGEST_RESULTS_SQL}) {CONSTRUCTOR_STANDINGS_SQL}"
GOLD_CONSTRUCTOR_RESULTS_SQL = f"WITH results AS ({ingest.INGEST_RESULTS_SQL}) {CONSTRUCTOR_RESULTS_SQL}"

PUBLISH_ALL_SQL = """
SELECT 'gold' AS layer, t.table_name, t.row_count FROM (
  SELECT 'drivers' AS table_name, (SELECT count(*) FROM drivers)::BIGINT AS row_count
  UNION ALL SELECT 'qualifying', (SELECT count(*) FROM qualifying)::BIGINT
  UNION ALL SELECT 'races', (SELECT count(*) FROM races)::BIGINT
  UNION ALL SELECT 'results', (SELECT count(*) FROM results)::BIGINT
  UNION ALL SELECT 'seasons', (SELECT count(*) FROM races)::BIGINT
  UNION ALL SELECT 'driverStandings', (SELECT count(*) FROM results)::BIGINT
  UNION ALL SELECT 'constructorStandings', (SELECT count(*) FROM results)::BIGINT
  UNION ALL SELECT 'constructorResults', (SELECT count(*) FROM results)::BIGINT) AS t
"""

PUBLISH_TRUSTED_RESULTS_SQL = """
SELECT DISTINCT * FROM results
WHERE raceId IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
  AND driverId IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
  AND constructorId IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
"""
