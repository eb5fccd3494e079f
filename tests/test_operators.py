"""Operators checked against brute force: numbering, PageRank, estimates, model quality."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators.numbering import sequential_id, sequential_id_window
from pitwall.operators.pagerank import pagerank_by_place
from pitwall.operators.ranking import competition_rank
from pitwall.plans import prediction
from pitwall.plans.pace import lap_pace_clusters
from tests.reference import duck

KEYS = ["a", "b"]


def _rows(spark, rows):
    return spark.createDataFrame(rows, "a int, b string, c double")


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.one_of(st.none(), st.sampled_from("xyz")), st.just(1.0)),
        max_size=40,
    ),
    st.integers(1, 7),
)
def test_sequential_id_equals_single_task_window(spark, rows, parts):
    df = _rows(spark, rows)
    cols = ["a", "b", "c"]
    got = sorted(tuple(r) for r in sequential_id(df, cols, "id", num_partitions=parts).collect())
    want = sorted(tuple(r) for r in sequential_id_window(df, cols, "id").collect())
    assert got == want
    assert [r[0] for r in got] == list(range(1, len(rows) + 1))


def test_sequential_id_is_64_bit_and_first(spark):
    df = _rows(spark, [(1, "x", 1.0)])
    out = sequential_id(df, KEYS, "id")
    assert out.columns[0] == "id" and dict(out.dtypes)["id"] == "bigint"


def _brute_pagerank(members, damping=0.85):
    nodes = sorted({v for _, v, _ in members})
    index = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    weight = np.zeros((n, n))
    groups = {}
    for g, v, p in members:
        groups.setdefault(g, []).append((v, p))
    for entries in groups.values():
        for u, pu in entries:
            for v, pv in entries:
                if u != v and pu > pv:
                    weight[index[u], index[v]] += 1
    out = weight.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = rank[out == 0].sum()
        flow = np.zeros(n)
        for u in range(n):
            if out[u] > 0:
                flow += rank[u] * weight[u] / out[u]
        new = (1 - damping) / n + damping * (flow + dangling / n)
        if np.abs(new - rank).sum() < 1e-14:
            rank = new
            break
        rank = new
    return {v: rank[index[v]] for v in nodes}


def test_pagerank_matches_dense_power_iteration(spark):
    # made-up finishing places: (race, driver, place), including a tie and a lone finisher
    members = [(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 11, 1), (2, 12, 2), (2, 13, 2), (3, 13, 1), (4, 14, 1)]
    df = spark.createDataFrame(members, "g bigint, v bigint, p int")
    got = {r.v: r.rank for r in pagerank_by_place(df, "g", "v", "p", tolerance=1e-13).collect()}
    want = _brute_pagerank(members)
    assert set(got) == set(want)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v, r in want.items():
        assert math.isclose(got[v], r, rel_tol=1e-7), (v, got[v], r)


def test_driver_pagerank_on_delivered_results(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    places = duck(folder).execute(
        "SELECT raceId, driverId, min(positionOrder) FROM (SELECT DISTINCT * FROM results) GROUP BY 1, 2"
    ).fetchall()
    want = _brute_pagerank(places)
    got = {r.driverId: r.rank for r in jobs.driver_pagerank(spark, folder).collect()}
    assert set(got) == set(want)
    for v, r in want.items():
        assert math.isclose(got[v], r, rel_tol=1e-6), (v, got[v], r)


def test_lap_time_percentiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    laps = duck(folder).execute(
        "SELECT raceId, list(milliseconds ORDER BY milliseconds) FROM (SELECT DISTINCT raceId, driverId, lap, milliseconds "
        "FROM lap_times) WHERE milliseconds IS NOT NULL GROUP BY raceId"
    ).fetchall()
    truth = dict(laps)
    got = jobs.lap_time_percentiles(spark, folder).collect()
    assert len(got) == len(truth)
    for row in got:
        values = truth[row.raceId]
        n = len(values)
        assert row.timed_laps == n
        for q, est in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_approx_distinct_drivers_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = dict(duck(folder).execute(
        "SELECT r.year, count(DISTINCT l.driverId) FROM lap_times l JOIN (SELECT DISTINCT raceId, year FROM races) r "
        "ON r.raceId = l.raceId GROUP BY r.year"
    ).fetchall())
    got = {r.year: r.drivers for r in jobs.approx_distinct_drivers_per_season(spark, folder).collect()}
    assert set(got) == set(exact)
    for year, n in exact.items():
        assert abs(got[year] - n) <= 0.05 * n


def test_pace_clusters_are_ordered_by_pace(spark, data_root):
    out = lap_pace_clusters(jobs.table(spark, os.path.join(data_root, "sf0.001"), "lap_times")).toPandas()
    for _, race in out.groupby("raceId"):
        race = race.sort_values(["pace_ms", "driverId"])
        assert race["cluster"].iloc[0] == 1
        assert (race["cluster"].diff().fillna(0) >= 0).all()
        assert math.isclose(race["pace_ratio"].min(), 1.0)


def test_finish_prediction_beats_mean_and_saves_model(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    results, races, qualifying = (jobs.table(spark, folder, n) for n in ("results", "races", "qualifying"))
    model_path = str(tmp_path / "model")
    scored = prediction.train_and_score(results, races, qualifying, model_path)
    assert os.path.isdir(model_path)
    test_rows = results.dropDuplicates(["resultId"]).join(races.dropDuplicates(["raceId"]), "raceId").where(
        F.col("year") >= 2020
    )
    assert scored.count() == test_rows.count()
    (mae,) = prediction.mean_absolute_errors(results, races, scored).collect()
    assert mae.model_mae <= 0.95 * mae.baseline_mae


@pytest.mark.parametrize("parts", [1, 3])
def test_sequential_id_of_empty_input(spark, parts):
    assert sequential_id(_rows(spark, []), KEYS, "id", num_partitions=parts).count() == 0


def test_sequential_id_spreads_identical_rows(spark):
    import glob

    import pyarrow.parquet as pq

    copies = spark.range(4000).select(F.lit(1).alias("a"), F.lit("x").alias("b"), F.lit(0.5).alias("c"))
    out = sequential_id(copies, KEYS, "id", num_partitions=4)
    assert sorted(r.id for r in out.collect()) == list(range(1, 4001))
    root = spark.conf.get("spark.checkpoint.dir")
    latest = max(glob.glob(os.path.join(root, "numbering-*")), key=os.path.getmtime)
    sizes = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(os.path.join(latest, "*.parquet"))]
    assert max(sizes) <= 2000


def test_pace_clusters_match_brute_force(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    laps = duck(folder).execute(
        "SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL"
    ).fetchdf()
    want = {}
    for race_id, race in laps.groupby("raceId"):
        cars = []
        for driver_id, car in race.groupby("driverId"):
            values = sorted(car["milliseconds"])
            median = values[math.ceil(0.5 * len(values)) - 1]
            cars.append((median, driver_id, len(values)))
        cars.sort()
        best = cars[0][0]
        cluster, previous = 1, None
        for median, driver_id, n in cars:
            ratio = median / best
            if previous is not None and ratio - previous > 0.005:
                cluster += 1
            previous = ratio
            want[(race_id, driver_id)] = (n, median, cluster)
    got = {
        (r.raceId, r.driverId): (r.timed_laps, r.pace_ms, r.cluster)
        for r in lap_pace_clusters(jobs.table(spark, folder, "lap_times")).collect()
    }
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.integers(0, 9), st.integers(-3, 3)), max_size=60),
    st.integers(1, 6),
)
def test_running_aggregates_equal_plain_window(spark, rows, parts):
    from pyspark.sql import Window

    from pitwall.operators.running import running_aggregates

    df = spark.createDataFrame(rows, "g int, o int, x int")
    got = running_aggregates(
        df, ["g"], ["o"], {"total": (F.col("x"), "sum"), "peak": (F.col("x"), "max")}, num_partitions=parts
    )
    w = Window.partitionBy("g").orderBy("o").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("g", "o", F.sum("x").over(w).alias("total"), F.max("x").over(w).alias("peak")).distinct()
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())


def test_competition_rank_keeps_rows_with_fractional_totals(spark):
    rows = spark.range(1200).selectExpr("id % 120 AS driver", "cast((id * 7 % 31) / 10 AS double) AS points")
    totals = rows.repartition(7).groupBy("driver").agg(F.sum("points").alias("points")).selectExpr("1 AS year", "*")
    ranked = competition_rank(totals, ["year"], [F.desc("points")], ["points"], "position").collect()
    assert len(ranked) == 120
    assert all(r.position == 1 + sum(o.points > r.points for o in ranked) for r in ranked)
