"""Ready-to-run jobs over a folder of delivered tables.

Each function takes a Spark session and the folder holding one Parquet file
per delivered table (``circuits.parquet``, ``lap_times.parquet``, ...) and
returns the job's result as a DataFrame. Jobs that write tables do so in a
fresh lake under the session's shared checkpoint folder, so every run starts
from an empty lake.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.functions.columns import preview_rows
from pitwall.operators.numbering import sequential_id
from pitwall.plans import championship, corrections, documents, ingest, laps, pace, prediction, publish, quality, ratings
from pitwall.plans.export import export_by_season, read_export
from pitwall.plans.ingest import LoadOptions, parquet_folder
from pitwall.plans.lake import Lake, append_table, create_layers, row_counts, upsert_table
from pitwall.sources import schemas
from pitwall.sources.readers import scan_parquet
from pitwall.workspace import new_folder

# Day on which bare pit-stop clocks are placed when a job is not given one.
DEFAULT_ANCHOR_DATE = date(2026, 1, 1)


def fresh_lake(spark: SparkSession) -> Lake:
    """An empty lake with its own namespaces and folder."""
    return Lake(root=new_folder(spark, "lake"), prefix=f"f1_{uuid.uuid4().hex[:10]}")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table read under its declared schema."""
    return scan_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schemas.BY_NAME[name])


def _options(anchor_date) -> LoadOptions:
    return LoadOptions(anchor_date=anchor_date or DEFAULT_ANCHOR_DATE)


def _load_one(spark: SparkSession, folder: str, name: str, anchor_date=None) -> DataFrame:
    lake = fresh_lake(spark)
    return ingest.load(spark, lake, name, parquet_folder(folder)[name], _options(anchor_date))


def ingest_circuits(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "circuits")


def ingest_constructors(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "constructors")


def ingest_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "drivers")


def ingest_races(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "races")


def ingest_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "qualifying")


def ingest_results(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "results")


def ingest_pit_stops(spark: SparkSession, folder: str, anchor_date=None) -> DataFrame:
    return _load_one(spark, folder, "pit_stops", anchor_date)


def ingest_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return _load_one(spark, folder, "lap_times")


def ingest_all(spark: SparkSession, folder: str, anchor_date=None) -> DataFrame:
    return ingest.ingest_all(spark, fresh_lake(spark), parquet_folder(folder), _options(anchor_date))


_PROMOTIONS = {
    "drivers": publish.gold_drivers,
    "qualifying": publish.gold_qualifying,
    "races": publish.gold_races,
    "results": publish.gold_results,
}


def _silver_then(spark: SparkSession, folder: str, name: str, step) -> DataFrame:
    """Load one delivery into silver, promote it to gold, then run ``step`` on that lake."""
    lake = fresh_lake(spark)
    ingest.load(spark, lake, name, parquet_folder(folder)[name], _options(None))
    _PROMOTIONS[name](spark, lake)
    return step(spark, lake)


def gold_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "drivers", publish.gold_drivers)


def gold_qualifying(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "qualifying", publish.gold_qualifying)


def gold_races(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "races", publish.gold_races)


def gold_results(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "results", publish.gold_results)


def gold_seasons(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "races", publish.gold_seasons)


def gold_driver_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "results", publish.gold_driver_standings)


def gold_constructor_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "results", publish.gold_constructor_standings)


def gold_constructor_results(spark: SparkSession, folder: str) -> DataFrame:
    return _silver_then(spark, folder, "results", publish.gold_constructor_results)


_SILVER = ("drivers", "races", "qualifying", "results")


def publish_all(spark: SparkSession, folder: str) -> DataFrame:
    lake = fresh_lake(spark)
    ingest.ingest_all(spark, lake, parquet_folder(folder), _options(None), datasets=_SILVER)
    return publish.publish_all(spark, lake)


def rerun_ingest_publish(spark: SparkSession, folder: str, anchor_date=None) -> DataFrame:
    """Load and publish twice on one lake: appends double, published tables stay."""
    lake = fresh_lake(spark)
    deliveries = parquet_folder(folder)
    for _ in range(2):
        ingest.ingest_all(spark, lake, deliveries, _options(anchor_date))
        publish.publish_all(spark, lake)
    tables = [("tracking", "summary")] + ingest.loaded_tables(lake) + [
        ("gold", n) for n in publish.PUBLISHED if n not in _SILVER
    ] + [("gold", n) for n in _SILVER]
    return row_counts(spark, lake, tables)


def resume_ingest_after_stop(spark: SparkSession, folder: str, k: int = 4, anchor_date=None) -> DataFrame:
    """A load that stopped after its k-th table, then a complete run on the same lake."""
    lake = fresh_lake(spark)
    deliveries = parquet_folder(folder)
    ingest.ingest_all(spark, lake, deliveries, _options(anchor_date), datasets=ingest.LOAD_ORDER[:k])
    ingest.ingest_all(spark, lake, deliveries, _options(anchor_date))
    return row_counts(spark, lake, ingest.loaded_tables(lake))


def append_table_twice(spark: SparkSession, folder: str) -> DataFrame:
    """Append the same results batch twice to a new table: every row appears twice."""
    lake = fresh_lake(spark)
    create_layers(spark, lake, ["silver"])
    target = lake.table("silver", "results_appended")
    batch = table(spark, folder, "results")
    append_table(batch, target, lake.fmt)
    return append_table(batch, target, lake.fmt)


# Analytics, quality reports and corrections over the delivered tables.


DELIVERED = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops", "lap_times")


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [table(spark, folder, n) for n in names]


def fastest_lap_per_race(spark: SparkSession, folder: str) -> DataFrame:
    return laps.fastest_lap_per_race(*_t(spark, folder, "lap_times"))


def lap_stats_per_driver_race(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_stats_per_driver_race(*_t(spark, folder, "lap_times"))


def lap_time_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_time_percentiles(*_t(spark, folder, "lap_times"))


def approx_distinct_drivers_per_season(spark: SparkSession, folder: str) -> DataFrame:
    return laps.approx_distinct_drivers_per_season(*_t(spark, folder, "lap_times", "races"))


def gap_to_leader(spark: SparkSession, folder: str) -> DataFrame:
    return laps.gap_to_leader(*_t(spark, folder, "lap_times"))


def laps_led(spark: SparkSession, folder: str) -> DataFrame:
    return laps.laps_led(*_t(spark, folder, "lap_times"))


def race_stints(spark: SparkSession, folder: str) -> DataFrame:
    return laps.race_stints(*_t(spark, folder, "lap_times", "pit_stops"))


def pit_stop_summary(spark: SparkSession, folder: str) -> DataFrame:
    return laps.pit_stop_summary(*_t(spark, folder, "pit_stops"))


def pit_stop_by_constructor_season(spark: SparkSession, folder: str) -> DataFrame:
    return laps.pit_stop_by_constructor_season(*_t(spark, folder, "pit_stops", "results", "races"))


def lap_overtakes(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_overtakes(*_t(spark, folder, "lap_times"))


def circuit_lap_records(spark: SparkSession, folder: str) -> DataFrame:
    return laps.circuit_lap_records(*_t(spark, folder, "lap_times", "races"))


def career_laps_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    return laps.career_laps_by_driver(*_t(spark, folder, "lap_times"))


def lap_consistency_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return laps.lap_consistency_by_season(*_t(spark, folder, "lap_times", "races"))


def dedup_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    return laps.dedup_lap_times(*_t(spark, folder, "lap_times"))


def teammate_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return championship.teammate_head_to_head(*_t(spark, folder, "results", "races"))


def driver_age_at_first_win(spark: SparkSession, folder: str) -> DataFrame:
    return championship.driver_age_at_first_win(*_t(spark, folder, "drivers", "results", "races"))


def qualifying_best_time(spark: SparkSession, folder: str) -> DataFrame:
    return championship.qualifying_best_time(*_t(spark, folder, "qualifying"))


def dnf_rate_by_season(spark: SparkSession, folder: str) -> DataFrame:
    return championship.dnf_rate_by_season(*_t(spark, folder, "results", "races"))


def dnf_rate_by_constructor_season(spark: SparkSession, folder: str) -> DataFrame:
    return championship.dnf_rate_by_constructor_season(*_t(spark, folder, "results", "races"))


def circuit_history(spark: SparkSession, folder: str) -> DataFrame:
    return championship.circuit_history(*_t(spark, folder, "circuits", "races"))


def points_rescore_standings(spark: SparkSession, folder: str, scale=championship.DEFAULT_POINTS_SCALE) -> DataFrame:
    return championship.points_rescore_standings(*_t(spark, folder, "results", "races"), scale=scale)


def season_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return championship.season_calendar(*_t(spark, folder, "races"))


def driver_season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return championship.driver_season_standings(*_t(spark, folder, "results", "races"))


def constructor_season_standings(spark: SparkSession, folder: str) -> DataFrame:
    return championship.constructor_season_standings(*_t(spark, folder, "results", "races"))


def driver_points_running_total(spark: SparkSession, folder: str) -> DataFrame:
    return championship.driver_points_running_total(*_t(spark, folder, "results", "races"))


def constructor_race_points(spark: SparkSession, folder: str) -> DataFrame:
    return championship.constructor_race_points(*_t(spark, folder, "results"))


def driver_career_summary(spark: SparkSession, folder: str) -> DataFrame:
    return championship.driver_career_summary(*_t(spark, folder, "results", "races", "qualifying", "drivers"))


def race_winners(spark: SparkSession, folder: str) -> DataFrame:
    return championship.race_winners(*_t(spark, folder, "races", "results", "drivers", "constructors"))


def race_results_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return championship.race_results_enriched(
        *_t(spark, folder, "results", "races", "circuits", "drivers", "constructors")
    )


def pole_to_win_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return championship.pole_to_win_by_circuit(*_t(spark, folder, "races", "qualifying", "results", "circuits"))


def qualifying_gap_to_pole(spark: SparkSession, folder: str) -> DataFrame:
    return championship.qualifying_gap_to_pole(*_t(spark, folder, "qualifying"))


def championship_leader_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return championship.championship_leader_by_round(*_t(spark, folder, "results", "races"))


def positions_gained(spark: SparkSession, folder: str) -> DataFrame:
    return championship.positions_gained(*_t(spark, folder, "results", "races"))


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphan_references({n: table(spark, folder, n) for n in DELIVERED})


def duplicate_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_rows_report({n: table(spark, folder, n) for n in DELIVERED + ("result_feed",)})


def missing_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.missing_value_profile({n: table(spark, folder, n) for n in DELIVERED + ("result_feed",)})


def invalid_dates_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.invalid_dates_report(*_t(spark, folder, "drivers", "races"))


def dedup_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dedup_drivers(*_t(spark, folder, "drivers"))


def scan_results_feed_permissive(spark: SparkSession, folder: str) -> DataFrame:
    return corrections.parse_feed(*_t(spark, folder, "result_feed"))


def quarantine_bad_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quarantine table of bad feed lines and return it."""
    lake = fresh_lake(spark)
    create_layers(spark, lake, ["tracking"])
    bad = corrections.quarantine_bad_feed_lines(*_t(spark, folder, "result_feed"))
    return append_table(bad, lake.table("tracking", "feed_quarantine"), lake.fmt)


def merge_result_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into a keyed results table by resultId.

    Feed lines without a resultId are set aside in a quarantine table.
    """
    lake = fresh_lake(spark)
    create_layers(spark, lake, ["silver", "tracking"])
    results, feed = _t(spark, folder, "results", "result_feed")
    target = lake.table("silver", "results_merged")
    parsed = corrections.parse_feed(feed, "line")
    append_table(
        parsed.where(parsed.resultId.isNull()).select("path", "line_no", "line"),
        lake.table("tracking", "feed_without_id"),
        lake.fmt,
    )
    keys = ["resultId"]
    upsert_table(spark, corrections.versioned_results(results), target, keys, lake.fmt, corrections.VERSION)
    merged = upsert_table(spark, corrections.feed_versions(parsed), target, keys, lake.fmt, corrections.VERSION)
    return merged.select(*corrections.FIELDS)


def preview_races(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return preview_rows(*_t(spark, folder, "races"), n=n)


def sequential_id_laps(spark: SparkSession, folder: str) -> DataFrame:
    lap_times = table(spark, folder, "lap_times")
    return sequential_id(lap_times, lap_times.columns, "lap_row_id")


def upsert_lap_times(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the lap delivery into an empty keyed table twice; laps never duplicate."""
    lake = fresh_lake(spark)
    create_layers(spark, lake, ["gold"])
    delivery = table(spark, folder, "lap_times")
    target = lake.table("gold", "lap_times_keyed")
    for _ in range(2):
        merged = upsert_table(spark, delivery, target, laps.LAP_KEY, lake.fmt, leading=len(laps.CAR))
    return merged


def export_results_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Write the enriched results by season twice into one folder and read them back."""
    enriched = championship.race_results_enriched(
        *_t(spark, folder, "results", "races", "circuits", "drivers", "constructors")
    )
    target = new_folder(spark, "export")
    for _ in range(2):
        export_by_season(enriched, target)
    return read_export(spark, target, enriched.columns)


def result_version_history(spark: SparkSession, folder: str) -> DataFrame:
    results, feed = _t(spark, folder, "results", "result_feed")
    return corrections.result_version_history(results, corrections.parse_feed(feed))


def correction_impact_on_standings(spark: SparkSession, folder: str) -> DataFrame:
    results, feed, races = _t(spark, folder, "results", "result_feed", "races")
    return corrections.correction_impact_on_standings(results, corrections.parse_feed(feed), races)


def refresh_gold_results(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the delivered results, then replace the gold tables by the corrected ones; gives driverStandings."""
    lake = fresh_lake(spark)
    ingest.load(spark, lake, "results", parquet_folder(folder)["results"], _options(None))
    publish.gold_results(spark, lake)
    for step in (publish.gold_driver_standings, publish.gold_constructor_standings, publish.gold_constructor_results):
        step(spark, lake)
    results, feed = _t(spark, folder, "results", "result_feed")
    merged = corrections.merge_result_corrections(results, corrections.parse_feed(feed))
    return publish.refresh_gold_results(spark, lake, merged)


def publish_trusted_results(spark: SparkSession, folder: str) -> DataFrame:
    referenced = {name: table(spark, folder, name) for name in publish.REFERENCES.values()}
    return publish.publish_trusted_results(spark, fresh_lake(spark), *_t(spark, folder, "results"), referenced)


def longest_winning_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return championship.longest_winning_streaks(*_t(spark, folder, "results", "races"))


def championship_margin_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return championship.championship_margin_by_round(*_t(spark, folder, "results", "races"))


def reconcile_results_with_laps(spark: SparkSession, folder: str) -> DataFrame:
    return laps.reconcile_results_with_laps(*_t(spark, folder, "results", "lap_times"))


def pace_loss_by_circuit(spark: SparkSession, folder: str) -> DataFrame:
    return laps.pace_loss_by_circuit(*_t(spark, folder, "lap_times", "pit_stops", "races"))


def contradictory_race_results(spark: SparkSession, folder: str) -> DataFrame:
    return quality.contradictory_race_results(*_t(spark, folder, "results"))


def ingest_strict_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Load drivers and races once as usual and once in strict mode, which fails on an unreadable date or clock."""
    lake, deliveries, rows = fresh_lake(spark), parquet_folder(folder), []
    for name in ("drivers", "races"):
        ingest.load(spark, lake, name, deliveries[name])
        try:
            ingest.load(spark, lake, name, deliveries[name], LoadOptions(strict=True))
            failed = False
        except PySparkException as error:
            if ingest.NOT_READABLE not in str(error):
                raise
            failed = True
        counted = row_counts(spark, lake, [(ingest.DATASETS[name].layer, name)])
        rows.append(counted.select("table_name", F.lit(failed).alias("failed"), "row_count"))
    return rows[0].unionAll(rows[1])


def publish_race_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write every race as one nested JSON document and read the documents back."""
    names = ("races", "circuits", "drivers", "constructors", "results", "qualifying", "pit_stops")
    return documents.publish_race_documents(
        {name: table(spark, folder, name) for name in names}, new_folder(spark, "documents")
    )


def driver_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.driver_pagerank(*_t(spark, folder, "results"))


def lap_pace_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return pace.lap_pace_clusters(*_t(spark, folder, "lap_times"))


def predict_finish_position(spark: SparkSession, folder: str, split_year: int = 2020) -> DataFrame:
    """Train on races before ``split_year``, save the model, score the later races."""
    model_path = new_folder(spark, "model")
    return prediction.train_and_score(
        *_t(spark, folder, "results", "races", "qualifying"), model_path=model_path, split_year=split_year
    )



# Reference SQL (DuckDB, over the delivered tables as views) for the jobs above
# whose result is a direct function of the delivered tables.

INGEST_PIT_STOPS_SQL = ingest.ingest_pit_stops_sql(DEFAULT_ANCHOR_DATE.isoformat())

_APPENDED = [(d.layer, n) for n, d in ingest.DATASETS.items()]
_PUBLISHED_ONLY = {"seasons": "races", "driverStandings": "results", "constructorStandings": "results",
                   "constructorResults": "results"}

RERUN_INGEST_PUBLISH_SQL = "\nUNION ALL\n".join(
    ["SELECT 'tracking' AS layer, 'summary' AS table_name, 0::BIGINT AS row_count"]
    + [f"SELECT '{layer}', '{name}', (2 * count(*))::BIGINT FROM {name}" for layer, name in _APPENDED]
    + [f"SELECT 'gold', '{name}', count(*)::BIGINT FROM {source}" for name, source in _PUBLISHED_ONLY.items()]
    + [f"SELECT 'gold', '{name}', count(*)::BIGINT FROM {name}" for name in _SILVER]
)

RESUME_INGEST_AFTER_STOP_SQL = "\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, ({2 if i < 4 else 1} * count(*))::BIGINT AS row_count FROM {name}"
    for i, (layer, name) in enumerate(_APPENDED)
)

APPEND_TABLE_TWICE_SQL = "SELECT * FROM results UNION ALL SELECT * FROM results"

PREVIEW_RACES_SQL = """
SELECT * FROM races
ORDER BY raceId NULLS FIRST, year NULLS FIRST, round NULLS FIRST, circuitId NULLS FIRST, name NULLS FIRST,
         date NULLS FIRST, time NULLS FIRST, url NULLS FIRST
LIMIT 20
"""

SEQUENTIAL_ID_LAPS_SQL = """
SELECT row_number() OVER (ORDER BY raceId NULLS FIRST, driverId NULLS FIRST, lap NULLS FIRST, position NULLS FIRST,
                                   time NULLS FIRST, milliseconds NULLS FIRST)::BIGINT AS lap_row_id, *
FROM lap_times
"""

REFRESH_GOLD_RESULTS_SQL = f"""
WITH results AS ({corrections.MERGE_RESULT_CORRECTIONS_SQL}),
cleaned AS ({ingest.INGEST_RESULTS_SQL})
{publish.DRIVER_STANDINGS_SQL.replace("FROM results", "FROM cleaned")}
"""

_ISO_DOB, _ISO_DAY = ingest.ISO_DATE_SQL.format("dob"), ingest.ISO_DATE_SQL.format("date")
_CLOCK = ingest.clock_on_day_sql("DATE '2000-01-01'", "time")

INGEST_STRICT_DATES_SQL = f"""
WITH b AS (SELECT 'drivers' AS table_name, dob <> '\\N' AND ({_ISO_DOB}) IS NULL AS bad FROM drivers
           UNION ALL SELECT 'races', (date <> '\\N' AND ({_ISO_DAY}) IS NULL) OR (time <> '\\N' AND ({_CLOCK}) IS NULL)
           FROM races)
SELECT table_name, coalesce(bool_or(bad), false) AS failed,
       (CASE WHEN coalesce(bool_or(bad), false) THEN 1 ELSE 2 END * count(*))::BIGINT AS row_count
FROM b GROUP BY table_name
"""
