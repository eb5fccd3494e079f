"""Lap-time and pit-stop analytics.

Deliveries repeat some rows; every query here first keeps each car's lap (or
stop) once. Lap data is the largest table and one driver holds a large share
of it, so groupings are keyed by race and driver together (never by driver
alone before a race-level reduction), aggregations run map-side before each
shuffle, and lookups of a per-race figure join on (race, value) so no single
race key collects all of a hot group's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.operators.partitioning import partition_by_rows

LAP_KEY = ["raceId", "driverId", "lap"]
CAR = ["raceId", "driverId"]


def distinct_laps(lap_times: DataFrame) -> DataFrame:
    """Each car's lap once (rows equal in race, driver and lap are copies)."""
    return lap_times.dropDuplicates(LAP_KEY)


def laps_by_car(lap_times: DataFrame) -> DataFrame:
    """Each car's lap once, hash-partitioned by (race, driver).

    That one partitioning serves both the de-duplication and any later
    per-car window, so they share a single shuffle of the lap rows. A car's
    laps in one race are bounded by the race length, so no partition is hot,
    and the number of partitions follows the number of laps.
    """
    return partition_by_rows(lap_times, CAR).dropDuplicates(LAP_KEY)


def distinct_stops(pit_stops: DataFrame) -> DataFrame:
    """Each car's stop once (rows equal in race, driver and stop are copies)."""
    return pit_stops.dropDuplicates(["raceId", "driverId", "stop"])


def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Every lap equal to its race's fastest time, ties included."""
    timed = lap_times.where(F.col("milliseconds").isNotNull()).select(*LAP_KEY, "milliseconds")
    best = timed.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    return timed.join(best, ["raceId", "milliseconds"], "left_semi").dropDuplicates(LAP_KEY).select(
        *LAP_KEY, "milliseconds"
    )


def lap_stats_per_driver_race(lap_times: DataFrame) -> DataFrame:
    """Per car and race: laps, timed laps, total, best, worst, mean and sample spread."""
    ms = F.col("milliseconds")
    return laps_by_car(lap_times.select(*LAP_KEY, "milliseconds")).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count(ms).alias("timed_laps"),
        F.sum(ms).cast("bigint").alias("total_ms"),
        F.min(ms).alias("best_ms"),
        F.max(ms).alias("worst_ms"),
        F.avg(ms).cast("double").alias("mean_ms"),
        F.stddev_samp(ms).cast("double").alias("stddev_ms"),
    )


def lap_time_percentiles(lap_times: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per race: exact timed-lap count and approximate median and 90th percentile.

    ``percentile_approx`` keeps a bounded sketch per race and merges sketches
    across partitions; its rank error is at most n / ``accuracy``.
    """
    timed = distinct_laps(lap_times).where(F.col("milliseconds").isNotNull())
    q = F.percentile_approx("milliseconds", [0.5, 0.9], accuracy)
    return (
        timed.groupBy("raceId")
        .agg(F.count(F.lit(1)).alias("timed_laps"), q.alias("_q"))
        .select(
            "raceId",
            "timed_laps",
            F.col("_q")[0].cast("int").alias("p50_ms"),
            F.col("_q")[1].cast("int").alias("p90_ms"),
        )
    )


def approx_distinct_drivers_per_season(lap_times: DataFrame, races: DataFrame, lg_k: int = 14) -> DataFrame:
    """Approximate distinct drivers with laps per season.

    One HyperLogLog sketch is built per race straight from the lap rows (a
    map-side reduction of the largest table), then the race sketches of a season
    are unioned. Relative error is about 1.04 / sqrt(2^lg_k).
    """
    per_race = lap_times.groupBy("raceId").agg(F.hll_sketch_agg("driverId", lg_k).alias("sketch"))
    years = races.select("raceId", "year").dropDuplicates(["raceId"])
    return (
        per_race.join(years, "raceId")
        .groupBy("year")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("drivers"))
    )


def gap_to_leader(lap_times: DataFrame) -> DataFrame:
    """Running race time per car and lap, and its gap to the fastest car on that lap.

    The running time is defined only while every lap from 1 is present and timed.
    """
    laps = laps_by_car(lap_times.select(*LAP_KEY, "milliseconds"))
    upto = Window.partitionBy(*CAR).orderBy("lap").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    timed = F.when((F.col("lap") >= 1) & F.col("milliseconds").isNotNull(), 1).otherwise(0)
    running = laps.select(
        *LAP_KEY,
        F.when(F.sum(timed).over(upto) == F.col("lap"), F.sum("milliseconds").over(upto))
        .cast("bigint")
        .alias("cum_ms"),
    )
    running = partition_by_rows(running, ["raceId", "lap"], counted=lap_times)
    leader = Window.partitionBy("raceId", "lap")
    return running.select(*LAP_KEY, "cum_ms", (F.col("cum_ms") - F.min("cum_ms").over(leader)).alias("gap_ms"))


def laps_led(lap_times: DataFrame) -> DataFrame:
    """Per car and race: distinct laps completed in first place."""
    return (
        lap_times.where(F.col("position") == 1)
        .groupBy(*CAR)
        .agg(F.count_distinct("lap").alias("laps_led"))
    )


def race_stints(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Stints between pit stops: a lap's stint is 1 + the car's pit laps below it.

    Laps and pit laps of a car are merged into one ordered sequence (a pit lap
    sorts after the recorded lap with the same number, so it closes its stint)
    and a running count of pit markers numbers the stints.
    """
    laps = lap_times.select(*CAR, "lap", F.lit(0).alias("pit"))
    pits = pit_stops.select(*CAR, "lap", F.lit(1).alias("pit"))
    seq = Window.partitionBy(*CAR).orderBy("lap", "pit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    marked = partition_by_rows(laps.unionByName(pits), CAR).dropDuplicates([*LAP_KEY, "pit"]).select(
        *CAR, "lap", "pit", (F.lit(1) + F.sum("pit").over(seq)).cast("int").alias("stint")
    )
    return (
        marked.where(F.col("pit") == 0)
        .groupBy(*CAR, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
        )
    )


def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Per car and race: stops, timed stops, total and quickest stop time."""
    ms = F.col("milliseconds")
    return distinct_stops(pit_stops).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("stops"),
        F.count(ms).alias("timed_stops"),
        F.sum(ms).cast("bigint").alias("total_ms"),
        F.min(ms).alias("fastest_ms"),
    )


def lap_overtakes(lap_times: DataFrame) -> DataFrame:
    """Per car and race: places gained on track between consecutive positioned laps."""
    laps = laps_by_car(lap_times.where(F.col("position").isNotNull()).select(*LAP_KEY, "position"))
    prev = Window.partitionBy(*CAR).orderBy("lap")
    gains = laps.select(
        *CAR,
        F.when(
            F.lag("lap").over(prev) == F.col("lap") - 1,
            F.greatest(F.lag("position").over(prev) - F.col("position"), F.lit(0)),
        )
        .otherwise(0)
        .alias("gain"),
    )
    return gains.groupBy(*CAR).agg(F.sum("gain").cast("bigint").alias("places_gained"))


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Fastest lap ever at each circuit with every tied holder.

    Race minima are computed map-side from the lap rows, reduced to circuit
    minima, and only laps matching a record race and time are looked up.
    """
    timed = lap_times.where(F.col("milliseconds").isNotNull()).select(*LAP_KEY, "milliseconds")
    race_best = timed.groupBy("raceId").agg(F.min("milliseconds").alias("milliseconds"))
    known = races.select("raceId", "circuitId", "year").dropDuplicates(["raceId"])
    per_race = race_best.join(known, "raceId")
    circuit_best = per_race.groupBy("circuitId").agg(F.min("milliseconds").alias("milliseconds"))
    record_races = per_race.join(circuit_best, ["circuitId", "milliseconds"])
    return (
        timed.join(record_races, ["raceId", "milliseconds"])
        .dropDuplicates(LAP_KEY)
        .select("circuitId", *LAP_KEY, "year", "milliseconds")
    )


def career_laps_by_driver(lap_times: DataFrame) -> DataFrame:
    """Per driver: races, laps and total lap time over a whole career.

    Reduced first per (race, driver), so a driver with a large share of all
    laps is summed in parallel across its races before the per-driver merge.
    """
    per_race = laps_by_car(lap_times.select(*LAP_KEY, "milliseconds")).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("laps"), F.sum("milliseconds").alias("total_ms")
    )
    return per_race.groupBy("driverId").agg(
        F.count(F.lit(1)).alias("races"),
        F.sum("laps").cast("bigint").alias("laps"),
        F.sum("total_ms").cast("bigint").alias("total_ms"),
    )


def dedup_lap_times(lap_times: DataFrame) -> DataFrame:
    """Distinct lap rows: one row per car and lap."""
    return lap_times.dropDuplicates()


def pit_stop_by_constructor_season(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Average pit-stop time per team and season."""
    stops = distinct_stops(pit_stops).select(*CAR, "milliseconds")
    teams = results.select(*CAR, "constructorId").dropDuplicates()
    years = races.select("raceId", "year").dropDuplicates(["raceId"])
    return (
        stops.join(teams, CAR)
        .join(years, "raceId")
        .groupBy("year", "constructorId")
        .agg(F.count(F.lit(1)).alias("stops"), F.avg("milliseconds").cast("double").alias("avg_ms"))
    )



def lap_consistency_by_season(lap_times: DataFrame, races: DataFrame, slow_factor: float = 1.07) -> DataFrame:
    """Per driver and season: how tightly clean laps cluster around the driver's own pace.

    A car's pace in a race is its median timed lap. A clean lap is any timed
    lap after the first that is at most ``slow_factor`` times that median (pit,
    safety-car and red-flag laps drop out). The spread is the sample standard
    deviation, in percent, of clean laps relative to their race's median, so
    circuits of different length can be pooled. The median is a window
    aggregate over the per-car partitioning of the laps: one scan and one
    shuffle of lap rows before the per-season reduction.
    """
    laps = laps_by_car(lap_times.select(*LAP_KEY, "milliseconds")).where(F.col("milliseconds").isNotNull())
    median = F.percentile_approx("milliseconds", 0.5, 10000).over(Window.partitionBy(*CAR))
    clean = (
        laps.withColumn("median_ms", median)
        .where((F.col("lap") > 1) & (F.col("milliseconds") <= F.lit(slow_factor) * F.col("median_ms")))
        .select(*CAR, (F.col("milliseconds") / F.col("median_ms")).alias("ratio"))
    )
    years = races.select("raceId", "year").dropDuplicates(["raceId"])
    return (
        clean.join(years, "raceId")
        .groupBy("year", "driverId")
        .agg(
            F.count_distinct("raceId").alias("races"),
            F.count(F.lit(1)).alias("clean_laps"),
            (F.stddev_samp("ratio") * 100.0).cast("double").alias("spread_pct"),
        )
    )


def reconcile_results_with_laps(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Every car's reported laps and race time beside what was recorded lap by lap.

    Cars of races with recorded laps, found in either table; one that is only in the other has NULL
    or no laps there and does not agree.
    """
    recorded = laps_by_car(lap_times.select(*LAP_KEY, "milliseconds")).groupBy(*CAR).agg(
        F.count(F.lit(1)).alias("recorded_laps"), F.sum("milliseconds").cast("bigint").alias("recorded_ms")
    )
    reported = results.dropDuplicates(["resultId"]).groupBy(*CAR).agg(
        F.sum("laps").cast("bigint").alias("reported_laps"), F.sum("milliseconds").cast("bigint").alias("reported_ms")
    ).join(lap_times.select("raceId").distinct(), "raceId", "left_semi")
    recorded_laps = F.coalesce("recorded_laps", F.lit(0)).cast("bigint")
    return reported.join(recorded, CAR, "full").select(
        *CAR, "reported_laps", recorded_laps.alias("recorded_laps"), "reported_ms", "recorded_ms",
        F.coalesce(F.col("reported_laps") == recorded_laps, F.lit(False)).alias("laps_agree"),
    )


def pace_loss_by_circuit(lap_times: DataFrame, pit_stops: DataFrame, races: DataFrame) -> DataFrame:
    """Milliseconds that cars lose per lap between pit stops, at each circuit.

    The slope of lap time over lap number, with a level of its own for every stint, fitted by least
    squares over all laps that are neither the first, nor beside a stop, nor over 7 % slower than the
    car's best of these. Sums per stint are all that leaves a car's rows.
    """
    timed = lap_times.select(*LAP_KEY, "milliseconds", F.lit(False).alias("stopped"))
    stops = pit_stops.select(*LAP_KEY, F.lit(None).cast("int").alias("milliseconds"), F.lit(True).alias("stopped"))
    marked = partition_by_rows(timed.unionByName(stops), CAR).dropDuplicates([*LAP_KEY, "stopped"])
    # A range takes in the rows of the same lap, so a stop on a lap counts for that lap too.
    until = Window.partitionBy(*CAR).orderBy("lap").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    stints = marked.withColumns({
        "stint": F.count_if("stopped").over(until),
        "last_stop": F.max(F.when(F.col("stopped"), F.col("lap"))).over(until),
    }).where(
        (F.col("lap") != 1) & F.col("milliseconds").isNotNull()
        & (F.col("last_stop").isNull() | (F.col("lap") > F.col("last_stop") + 1))
    )
    clean = stints.withColumn("best", F.min("milliseconds").over(Window.partitionBy(*CAR))).where(
        100 * F.col("milliseconds").cast("bigint") <= 107 * F.col("best").cast("bigint")
    )
    lap, ms = F.col("lap").cast("double"), F.col("milliseconds").cast("double")
    sums = clean.groupBy(*CAR, "stint").agg(
        F.count(F.lit(1)).alias("laps"), F.covar_pop(lap, ms).alias("together"), F.var_pop(lap).alias("spread")
    )
    places = races.dropDuplicates(["raceId"]).select("raceId", "circuitId")
    slope = F.sum(F.col("laps") * F.col("together")) / F.nullif(F.sum(F.col("laps") * F.col("spread")), F.lit(0.0))
    return sums.join(places, "raceId").groupBy("circuitId").agg(
        F.sum("laps").cast("bigint").alias("laps"), slope.alias("ms_per_lap")
    )


# Reference SQL (DuckDB, over the delivered tables as views) stating what each
# query returns; the test suite compares the DataFrame jobs with it.

FASTEST_LAP_PER_RACE_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL)
SELECT raceId, driverId, lap, milliseconds FROM t
WHERE milliseconds = (SELECT min(m.milliseconds) FROM t AS m WHERE m.raceId = t.raceId)
"""

LAP_STATS_PER_DRIVER_RACE_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times)
SELECT raceId, driverId, count(DISTINCT lap)::BIGINT AS laps, count(milliseconds)::BIGINT AS timed_laps,
       sum(milliseconds)::BIGINT AS total_ms, min(milliseconds)::INT AS best_ms, max(milliseconds)::INT AS worst_ms,
       avg(milliseconds)::DOUBLE AS mean_ms, stddev_samp(milliseconds)::DOUBLE AS stddev_ms
FROM t GROUP BY raceId, driverId
"""

GAP_TO_LEADER_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
c AS (
  SELECT raceId, driverId, lap,
         CASE WHEN sum(CASE WHEN lap >= 1 AND milliseconds IS NOT NULL THEN 1 ELSE 0 END) OVER w = lap
              THEN sum(milliseconds) OVER w END AS cum_ms
  FROM t WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT raceId, driverId, lap, cum_ms::BIGINT AS cum_ms,
       (cum_ms - min(cum_ms) OVER (PARTITION BY raceId, lap))::BIGINT AS gap_ms
FROM c
"""

LAPS_LED_SQL = """
SELECT raceId, driverId, count(DISTINCT lap)::BIGINT AS laps_led
FROM lap_times WHERE position = 1 GROUP BY raceId, driverId
"""

RACE_STINTS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap FROM lap_times),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
s AS (
  SELECT l.raceId, l.driverId, l.lap, 1 + count(p.lap) AS stint
  FROM l LEFT JOIN p ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap
  GROUP BY l.raceId, l.driverId, l.lap)
SELECT raceId, driverId, stint::INT AS stint, min(lap)::INT AS first_lap, max(lap)::INT AS last_lap,
       count(*)::BIGINT AS laps
FROM s GROUP BY raceId, driverId, stint
"""

PIT_STOP_SUMMARY_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops)
SELECT raceId, driverId, count(DISTINCT stop)::BIGINT AS stops, count(milliseconds)::BIGINT AS timed_stops,
       sum(milliseconds)::BIGINT AS total_ms, min(milliseconds)::INT AS fastest_ms
FROM t GROUP BY raceId, driverId
"""

PIT_STOP_BY_CONSTRUCTOR_SEASON_SQL = """
WITH s AS (SELECT DISTINCT raceId, driverId, stop, milliseconds FROM pit_stops),
r AS (SELECT DISTINCT raceId, driverId, constructorId FROM results),
y AS (SELECT DISTINCT raceId, year FROM races)
SELECT y.year, r.constructorId, count(*)::BIGINT AS stops, avg(s.milliseconds)::DOUBLE AS avg_ms
FROM s JOIN r ON r.raceId = s.raceId AND r.driverId = s.driverId JOIN y ON y.raceId = s.raceId
GROUP BY y.year, r.constructorId
"""

LAP_OVERTAKES_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, position FROM lap_times WHERE position IS NOT NULL),
g AS (
  SELECT raceId, driverId,
         CASE WHEN lag(lap) OVER w = lap - 1 THEN greatest(lag(position) OVER w - position, 0) ELSE 0 END AS gain
  FROM t WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap))
SELECT raceId, driverId, sum(gain)::BIGINT AS places_gained FROM g GROUP BY raceId, driverId
"""

CIRCUIT_LAP_RECORDS_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL),
r AS (SELECT DISTINCT raceId, circuitId, year FROM races),
j AS (SELECT r.circuitId, t.raceId, t.driverId, t.lap, r.year, t.milliseconds FROM t JOIN r ON r.raceId = t.raceId)
SELECT circuitId, raceId, driverId, lap, year, milliseconds FROM j
WHERE milliseconds = (SELECT min(m.milliseconds) FROM j AS m WHERE m.circuitId = j.circuitId)
"""

CAREER_LAPS_BY_DRIVER_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times)
SELECT driverId, count(DISTINCT raceId)::BIGINT AS races, count(*)::BIGINT AS laps,
       sum(milliseconds)::BIGINT AS total_ms
FROM t GROUP BY driverId
"""

DEDUP_LAP_TIMES_SQL = "SELECT DISTINCT * FROM lap_times"

LAP_CONSISTENCY_BY_SEASON_SQL = """
WITH t AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times WHERE milliseconds IS NOT NULL),
m AS (SELECT raceId, driverId, quantile_disc(milliseconds, 0.5) AS median_ms FROM t GROUP BY raceId, driverId),
c AS (SELECT t.raceId, t.driverId, t.milliseconds / m.median_ms AS ratio
      FROM t JOIN m ON m.raceId = t.raceId AND m.driverId = t.driverId
      WHERE t.lap > 1 AND t.milliseconds <= 1.07 * m.median_ms),
y AS (SELECT DISTINCT raceId, year FROM races)
SELECT y.year, c.driverId, count(DISTINCT c.raceId)::BIGINT AS races, count(*)::BIGINT AS clean_laps,
       (stddev_samp(c.ratio) * 100.0)::DOUBLE AS spread_pct
FROM c JOIN y ON y.raceId = c.raceId GROUP BY y.year, c.driverId
"""

RECONCILE_RESULTS_WITH_LAPS_SQL = """
WITH l AS (SELECT DISTINCT raceId, driverId, lap, milliseconds FROM lap_times),
c AS (SELECT raceId, driverId, count(DISTINCT lap) AS laps, sum(milliseconds)::BIGINT AS ms FROM l GROUP BY ALL),
r AS (SELECT raceId, driverId, sum(laps)::BIGINT AS laps, sum(milliseconds)::BIGINT AS ms
      FROM (SELECT DISTINCT * FROM results) WHERE raceId IN (SELECT raceId FROM l) GROUP BY ALL)
SELECT coalesce(r.raceId, c.raceId) AS raceId, coalesce(r.driverId, c.driverId) AS driverId, r.laps AS reported_laps,
       coalesce(c.laps, 0)::BIGINT AS recorded_laps, r.ms AS reported_ms, c.ms AS recorded_ms,
       coalesce(r.laps = coalesce(c.laps, 0), false) AS laps_agree
FROM r FULL JOIN c ON c.raceId = r.raceId AND c.driverId = r.driverId
"""

PACE_LOSS_BY_CIRCUIT_SQL = """
WITH l AS (SELECT DISTINCT t.raceId, driverId, lap, milliseconds, circuitId
           FROM lap_times AS t JOIN (SELECT DISTINCT raceId, circuitId FROM races) AS r ON r.raceId = t.raceId),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops),
k AS (SELECT l.*, (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS stint
      FROM l WHERE lap <> 1 AND milliseconds IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap IN (l.lap, l.lap - 1))),
q AS (SELECT * FROM k QUALIFY 100 * milliseconds::BIGINT <= 107 * min(milliseconds) OVER (PARTITION BY raceId, driverId)),
d AS (SELECT circuitId, lap - avg(lap) OVER w AS x, milliseconds - avg(milliseconds) OVER w AS y FROM q
      WINDOW w AS (PARTITION BY raceId, driverId, stint))
SELECT circuitId, count(*)::BIGINT AS laps, sum(x * y) / nullif(sum(x * x), 0) AS ms_per_lap FROM d GROUP BY circuitId
"""
