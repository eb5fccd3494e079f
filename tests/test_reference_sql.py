"""Every job with reference SQL returns exactly what the SQL states, on the delivered
tables at a small scale and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from pitwall import jobs, steps
from pitwall.plans import championship, corrections, documents, ingest, laps, publish, quality
from tests.reference import differences, duck

CASES = [
    (jobs.ingest_circuits, ingest.INGEST_CIRCUITS_SQL),
    (jobs.ingest_constructors, ingest.INGEST_CONSTRUCTORS_SQL),
    (jobs.ingest_drivers, ingest.INGEST_DRIVERS_SQL),
    (jobs.ingest_races, ingest.INGEST_RACES_SQL),
    (jobs.ingest_qualifying, ingest.INGEST_QUALIFYING_SQL),
    (jobs.ingest_results, ingest.INGEST_RESULTS_SQL),
    (jobs.ingest_pit_stops, jobs.INGEST_PIT_STOPS_SQL),
    (jobs.ingest_lap_times, ingest.INGEST_LAP_TIMES_SQL),
    (jobs.ingest_all, ingest.ingest_all_sql()),
    (jobs.gold_drivers, ingest.INGEST_DRIVERS_SQL),
    (jobs.gold_races, ingest.INGEST_RACES_SQL),
    (jobs.gold_seasons, publish.GOLD_SEASONS_SQL),
    (jobs.gold_driver_standings, publish.GOLD_DRIVER_STANDINGS_SQL),
    (jobs.gold_constructor_standings, publish.GOLD_CONSTRUCTOR_STANDINGS_SQL),
    (jobs.gold_constructor_results, publish.GOLD_CONSTRUCTOR_RESULTS_SQL),
    (jobs.publish_all, publish.PUBLISH_ALL_SQL),
    (jobs.rerun_ingest_publish, jobs.RERUN_INGEST_PUBLISH_SQL),
    (jobs.resume_ingest_after_stop, jobs.RESUME_INGEST_AFTER_STOP_SQL),
    (jobs.append_table_twice, jobs.APPEND_TABLE_TWICE_SQL),
    (jobs.fastest_lap_per_race, laps.FASTEST_LAP_PER_RACE_SQL),
    (jobs.lap_stats_per_driver_race, laps.LAP_STATS_PER_DRIVER_RACE_SQL),
    (jobs.gap_to_leader, laps.GAP_TO_LEADER_SQL),
    (jobs.laps_led, laps.LAPS_LED_SQL),
    (jobs.race_stints, laps.RACE_STINTS_SQL),
    (jobs.pit_stop_summary, laps.PIT_STOP_SUMMARY_SQL),
    (jobs.pit_stop_by_constructor_season, laps.PIT_STOP_BY_CONSTRUCTOR_SEASON_SQL),
    (jobs.lap_overtakes, laps.LAP_OVERTAKES_SQL),
    (jobs.circuit_lap_records, laps.CIRCUIT_LAP_RECORDS_SQL),
    (jobs.career_laps_by_driver, laps.CAREER_LAPS_BY_DRIVER_SQL),
    (jobs.dedup_lap_times, laps.DEDUP_LAP_TIMES_SQL),
    (jobs.lap_consistency_by_season, laps.LAP_CONSISTENCY_BY_SEASON_SQL),
    (jobs.teammate_head_to_head, championship.TEAMMATE_HEAD_TO_HEAD_SQL),
    (jobs.driver_age_at_first_win, championship.DRIVER_AGE_AT_FIRST_WIN_SQL),
    (jobs.qualifying_best_time, championship.QUALIFYING_BEST_TIME_SQL),
    (jobs.dnf_rate_by_season, championship.DNF_RATE_BY_SEASON_SQL),
    (jobs.dnf_rate_by_constructor_season, championship.DNF_RATE_BY_CONSTRUCTOR_SEASON_SQL),
    (jobs.circuit_history, championship.CIRCUIT_HISTORY_SQL),
    (jobs.points_rescore_standings, championship.POINTS_RESCORE_STANDINGS_SQL),
    (jobs.season_calendar, championship.SEASON_CALENDAR_SQL),
    (jobs.driver_season_standings, championship.DRIVER_SEASON_STANDINGS_SQL),
    (jobs.constructor_season_standings, championship.CONSTRUCTOR_SEASON_STANDINGS_SQL),
    (jobs.driver_points_running_total, championship.DRIVER_POINTS_RUNNING_TOTAL_SQL),
    (jobs.constructor_race_points, championship.CONSTRUCTOR_RACE_POINTS_SQL),
    (jobs.driver_career_summary, championship.DRIVER_CAREER_SUMMARY_SQL),
    (jobs.race_winners, championship.RACE_WINNERS_SQL),
    (jobs.race_results_enriched, championship.RACE_RESULTS_ENRICHED_SQL),
    (jobs.pole_to_win_by_circuit, championship.POLE_TO_WIN_BY_CIRCUIT_SQL),
    (jobs.positions_gained, championship.POSITIONS_GAINED_SQL),
    (jobs.qualifying_gap_to_pole, championship.QUALIFYING_GAP_TO_POLE_SQL),
    (jobs.championship_leader_by_round, championship.CHAMPIONSHIP_LEADER_BY_ROUND_SQL),
    (jobs.orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (jobs.duplicate_rows_report, quality.DUPLICATE_ROWS_REPORT_SQL),
    (jobs.missing_value_profile, quality.MISSING_VALUE_PROFILE_SQL),
    (jobs.invalid_dates_report, quality.INVALID_DATES_REPORT_SQL),
    (jobs.dedup_drivers, quality.DEDUP_DRIVERS_SQL),
    (jobs.scan_results_feed_permissive, corrections.PARSE_FEED_SQL),
    (jobs.quarantine_bad_feed_lines, corrections.QUARANTINE_BAD_FEED_LINES_SQL),
    (jobs.merge_result_corrections, corrections.MERGE_RESULT_CORRECTIONS_SQL),
    (jobs.preview_races, jobs.PREVIEW_RACES_SQL),
    (jobs.sequential_id_laps, jobs.SEQUENTIAL_ID_LAPS_SQL),
    (jobs.upsert_lap_times, laps.DEDUP_LAP_TIMES_SQL),
    (jobs.export_results_by_season, championship.RACE_RESULTS_ENRICHED_SQL),
    (jobs.result_version_history, corrections.RESULT_VERSION_HISTORY_SQL),
    (jobs.correction_impact_on_standings, corrections.CORRECTION_IMPACT_ON_STANDINGS_SQL),
    (jobs.refresh_gold_results, jobs.REFRESH_GOLD_RESULTS_SQL),
    (jobs.publish_trusted_results, publish.PUBLISH_TRUSTED_RESULTS_SQL),
    (jobs.publish_race_documents, documents.PUBLISH_RACE_DOCUMENTS_SQL),
    (jobs.longest_winning_streaks, championship.LONGEST_WINNING_STREAKS_SQL),
    (jobs.championship_margin_by_round, championship.CHAMPIONSHIP_MARGIN_BY_ROUND_SQL),
    (jobs.reconcile_results_with_laps, laps.RECONCILE_RESULTS_WITH_LAPS_SQL),
    (jobs.pace_loss_by_circuit, laps.PACE_LOSS_BY_CIRCUIT_SQL),
    (jobs.contradictory_race_results, quality.CONTRADICTORY_RACE_RESULTS_SQL),
    (jobs.ingest_strict_dates, jobs.INGEST_STRICT_DATES_SQL),
    (steps.scan_table, ingest.INGEST_CIRCUITS_SQL),
    (steps.append_table, "SELECT * FROM results"),
    (steps.project_columns, steps.PROJECT_COLUMNS_SQL),
    (steps.flatten_struct, steps.FLATTEN_STRUCT_SQL),
    (steps.derive_columns, steps.DERIVE_COLUMNS_SQL),
    (steps.label_sentinel, steps.LABEL_SENTINEL_SQL),
    (steps.default_clock, steps.DEFAULT_CLOCK_SQL),
    (steps.default_null, steps.DEFAULT_NULL_SQL),
    (steps.fill_numeric, steps.FILL_NUMERIC_SQL),
    (steps.parse_date, steps.PARSE_DATE_SQL),
    (steps.date_parts, steps.DATE_PARTS_SQL),
    (steps.split_string, steps.SPLIT_STRING_SQL),
    (steps.array_element, steps.ARRAY_ELEMENT_SQL),
    (steps.combine_date_clock, steps.COMBINE_DATE_CLOCK_SQL),
    (steps.parse_timestamp_on_read, steps.PARSE_TIMESTAMP_ON_READ_SQL),
    (steps.sequential_id, steps.SEQUENTIAL_ID_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    df = job(spark, path)
    problems = differences(df.collect(), df.columns, duck(path).execute(sql))
    assert not problems, "\n".join(problems)


def test_publish_all_tables_match_reference_sql(spark, data_root):
    from pitwall.jobs import fresh_lake
    from pitwall.plans.ingest import LoadOptions, ingest_all, parquet_folder

    path = os.path.join(data_root, "odd")
    lake = fresh_lake(spark)
    ingest_all(spark, lake, parquet_folder(path), LoadOptions(anchor_date="2026-01-01"),
               datasets=("drivers", "races", "qualifying", "results"))
    publish.publish_all(spark, lake)
    con = duck(path)
    for name, sql in [
        ("driverStandings", publish.GOLD_DRIVER_STANDINGS_SQL),
        ("constructorStandings", publish.GOLD_CONSTRUCTOR_STANDINGS_SQL),
        ("constructorResults", publish.GOLD_CONSTRUCTOR_RESULTS_SQL),
        ("seasons", publish.GOLD_SEASONS_SQL),
    ]:
        df = spark.table(lake.table("gold", name))
        problems = differences(df.collect(), df.columns, con.execute(sql))
        assert not problems, name + "\n" + "\n".join(problems)
