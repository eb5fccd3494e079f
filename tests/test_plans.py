"""Physical-plan properties that keep the jobs scalable (planning only, nothing runs)."""

from __future__ import annotations

import os
import re

import pytest

from pitwall import jobs
from pitwall.operators import partitioning
from pitwall.plans import ingest
from pitwall.plans.ingest import Delivery, LoadOptions, parquet_folder, prepare


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _hash_shuffles(plan: str) -> int:
    return len(re.findall(r"Arguments: hashpartitioning", plan))


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", list(ingest.DATASETS))
def test_load_cleaning_never_shuffles(spark, folder, capsys, name):
    df = ingest.prepare(spark, name, parquet_folder(folder)[name], LoadOptions(anchor_date="2026-01-01"))
    assert "Exchange" not in _plan(df, capsys)


@pytest.mark.parametrize(
    "job, most",
    [(jobs.gap_to_leader, 2), (jobs.lap_overtakes, 1), (jobs.race_stints, 1), (jobs.lap_stats_per_driver_race, 1)],
)
def test_per_car_lap_jobs_share_one_partitioning(spark, folder, capsys, job, most):
    assert _hash_shuffles(_plan(job(spark, folder), capsys)) <= most


@pytest.mark.parametrize(
    "job, of_other_tables",
    [
        (jobs.lap_overtakes, 0),
        (jobs.gap_to_leader, 0),
        (jobs.lap_consistency_by_season, 0),
        (jobs.race_stints, 0),
        (jobs.pace_loss_by_circuit, 0),
        (jobs.career_laps_by_driver, 0),
        (jobs.lap_stats_per_driver_race, 0),
        (jobs.reconcile_results_with_laps, 1),
    ],
)
def test_tasks_hold_a_bounded_number_of_laps(spark, folder, capsys, monkeypatch, job, of_other_tables):
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", 100)
    least = jobs.table(spark, folder, "lap_times").where("position is not null").count() // 100
    plan = _plan(job(spark, folder), capsys)
    shuffles = re.findall(r"hashpartitioning\(raceId#\d+L?, (?:driverId|lap)#[^)]*, (\d+)\)", plan)
    assert len([n for n in shuffles if int(n) < least]) == of_other_tables < len(shuffles)


def test_lap_scans_read_only_needed_columns(spark, folder, capsys):
    plan = _plan(jobs.fastest_lap_per_race(spark, folder), capsys)
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("time" not in s and "position" not in s for s in schemas)


ANALYTICS = [
    jobs.fastest_lap_per_race, jobs.lap_stats_per_driver_race, jobs.lap_time_percentiles,
    jobs.approx_distinct_drivers_per_season, jobs.gap_to_leader, jobs.laps_led, jobs.race_stints,
    jobs.pit_stop_summary, jobs.pit_stop_by_constructor_season, jobs.lap_overtakes, jobs.circuit_lap_records,
    jobs.career_laps_by_driver, jobs.lap_consistency_by_season, jobs.teammate_head_to_head,
    jobs.driver_age_at_first_win, jobs.qualifying_best_time, jobs.dnf_rate_by_season, jobs.circuit_history,
    jobs.points_rescore_standings, jobs.season_calendar, jobs.driver_season_standings,
    jobs.constructor_season_standings, jobs.constructor_race_points, jobs.driver_career_summary,
    jobs.race_winners, jobs.race_results_enriched, jobs.pole_to_win_by_circuit, jobs.positions_gained,
    jobs.qualifying_gap_to_pole, jobs.orphan_references, jobs.duplicate_rows_report, jobs.missing_value_profile,
    jobs.invalid_dates_report, jobs.dedup_drivers, jobs.scan_results_feed_permissive, jobs.lap_pace_clusters,
]


@pytest.mark.parametrize("job", ANALYTICS, ids=[j.__name__ for j in ANALYTICS])
def test_analytics_stay_in_the_jvm(spark, folder, capsys, job):
    plan = _plan(job(spark, folder), capsys)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan and "MapInPandas" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_headerless_files_load_every_record(spark, tmp_path):
    for i in range(2):
        (tmp_path / f"laps_{i}.csv").write_text("".join(f"{i},{j},1,1,1:30.000,90000\n" for j in range(3)))
    assert prepare(spark, "lap_times", Delivery(f"{tmp_path}/*.csv", "csv", header=False)).count() == 6
    assert prepare(spark, "lap_times", Delivery(f"{tmp_path}/*.csv", "csv")).count() == 4


def test_strict_loads_fail_on_an_unreadable_date_or_clock(spark, tmp_path):
    header = "raceId,year,round,circuitId,name,date,time,url\n"
    # Made-up races: a missing clock, a missing date, then an impossible date and an impossible clock.
    (tmp_path / "good.csv").write_text(header + "1,2020,1,1,A,2020-03-01,\\N,u\n2,2020,2,1,B,\\N,10:00:00,u\n")
    (tmp_path / "date.csv").write_text(header + "1,2020,1,1,A,2020-02-30,10:00:00,u\n")
    (tmp_path / "clock.csv").write_text(header + "1,2020,1,1,A,2020-03-01,25:00:00,u\n")
    strict = LoadOptions(strict=True)
    rows = prepare(spark, "races", Delivery(f"{tmp_path}/good.csv", "csv"), strict).orderBy("raceId").collect()
    assert rows[0].time is not None and rows[1].date is None and rows[1].time is None
    for name in ("date", "clock"):
        delivery = Delivery(f"{tmp_path}/{name}.csv", "csv")
        assert prepare(spark, "races", delivery).collect()[0].time is None
        with pytest.raises(Exception, match="not a valid date or clock"):
            prepare(spark, "races", delivery, strict).collect()
