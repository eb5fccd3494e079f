"""Results, standings and race-level analytics.

Results, races and drivers may repeat identical rows; each query keeps one row
per key (resultId, raceId, driverId) before counting. Season-level figures take
the year from the race a result belongs to, and results of unknown races are
left out. Rankings are competition ranks (equal records share a place and the
next place skips), computed over each season's distinct records rather than by
sorting a whole season in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.functions.temporal import completed_years, lap_time_ms, parse_date
from pitwall.operators.neighbours import with_neighbours
from pitwall.operators.ranking import competition_rank
from pitwall.operators.running import running_aggregates

# Points for places 1 to 10 under the scale used from 2010 on.
DEFAULT_POINTS_SCALE = (25, 18, 15, 12, 10, 8, 6, 4, 2, 1)


def unique_results(results: DataFrame) -> DataFrame:
    return results.dropDuplicates(["resultId"])


def unique_races(races: DataFrame) -> DataFrame:
    return races.dropDuplicates(["raceId"])


def unique_drivers(drivers: DataFrame) -> DataFrame:
    return drivers.dropDuplicates(["driverId"])


def with_year(results: DataFrame, races: DataFrame) -> DataFrame:
    """Results of known races, each with its race's year."""
    return unique_results(results).join(unique_races(races).select("raceId", "year"), "raceId")


def _points() -> F.Column:
    return F.coalesce(F.col("points").cast("double"), F.lit(0.0))


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def _season_rank(totals: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``position``: 1 + entries of the same season with a better record (higher first)."""
    return competition_rank(totals, ["year"], [F.desc(c) for c in key], key, "position")


def driver_season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Final drivers' table per season: points, wins, races and position."""
    totals = with_year(results, races).groupBy("year", "driverId").agg(
        F.sum(_points()).alias("points"),
        _count_if(F.col("position") == 1).alias("wins"),
        F.count_distinct("raceId").alias("races"),
    )
    return _season_rank(totals, ["points", "wins"])


def constructor_season_standings(results: DataFrame, races: DataFrame) -> DataFrame:
    """Final constructors' table per season from all of a team's cars."""
    totals = with_year(results, races).groupBy("year", "constructorId").agg(
        F.sum(_points()).alias("points"),
        _count_if(F.col("position") == 1).alias("wins"),
    )
    return _season_rank(totals, ["points", "wins"])


def points_rescore_standings(
    results: DataFrame, races: DataFrame, scale: Sequence[float] = DEFAULT_POINTS_SCALE
) -> DataFrame:
    """Drivers' tables recomputed under another points scale for finishing places."""
    table = F.array(*[F.lit(float(p)) for p in scale])
    pos = F.col("position")
    scored = F.when(pos.between(1, len(scale)), F.element_at(table, pos)).otherwise(F.lit(0.0))
    totals = with_year(results, races).groupBy("year", "driverId").agg(F.sum(scored).alias("points"))
    return _season_rank(totals, ["points"])


def driver_points_running_total(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each result with the driver's season points and wins up to and including that race.

    Running totals come from :func:`~pitwall.operators.running.running_aggregates`,
    so a driver who races in every race of a season is summed across many tasks.
    """
    dated = unique_races(races).select("raceId", "year", parse_date("date").alias("race_date"))
    rows = unique_results(results).join(dated.where(F.col("race_date").isNotNull()), "raceId")
    group, order = ["year", "driverId"], ["race_date", "raceId"]
    totals = running_aggregates(
        rows,
        group,
        order,
        {
            "points_to_date": (_points(), "sum"),
            "wins_to_date": (F.when(F.col("position") == 1, 1).otherwise(0).cast("bigint"), "sum"),
        },
    )
    return rows.join(totals, [*group, *order]).select(
        "resultId", "year", "raceId", "driverId", "points_to_date", F.col("wins_to_date").cast("bigint")
    )


def constructor_race_points(results: DataFrame) -> DataFrame:
    """Each team's points per race summed over its cars."""
    return unique_results(results).groupBy("raceId", "constructorId").agg(
        F.sum(_points()).alias("points"), F.count(F.lit(1)).alias("cars")
    )


def positions_gained(results: DataFrame, races: DataFrame) -> DataFrame:
    """Average places gained from grid to finish per driver and season."""
    counted = with_year(results, races).where(F.col("position").isNotNull() & (F.col("grid") > 0))
    return counted.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("finishes"),
        F.avg((F.col("grid") - F.col("position")).cast("double")).alias("avg_gain"),
    )


def dnf_rate_by_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of entries per season not classified at the finish."""
    return _dnf(with_year(results, races), ["year"])


def dnf_rate_by_constructor_season(results: DataFrame, races: DataFrame) -> DataFrame:
    """Share of each team's entries per season not classified at the finish."""
    return _dnf(with_year(results, races), ["year", "constructorId"])


def _dnf(rows: DataFrame, keys: list[str]) -> DataFrame:
    return (
        rows.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("entries"), _count_if(F.col("position").isNull()).alias("unclassified"))
        .withColumn("rate", (F.col("unclassified") / F.col("entries")).cast("double"))
    )


def season_calendar(races: DataFrame) -> DataFrame:
    """Each season with its number of races and first and last valid race dates."""
    return (
        unique_races(races)
        .withColumn("race_date", parse_date("date"))
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.min("race_date").alias("first_date"),
            F.max("race_date").alias("last_date"),
        )
    )


def circuit_history(circuits: DataFrame, races: DataFrame) -> DataFrame:
    """Every circuit with its number of races and first and last season."""
    held = unique_races(races).groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("races"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    return circuits.select("circuitId", "name", "country").join(held, "circuitId", "left").select(
        "circuitId",
        "name",
        "country",
        F.coalesce("races", F.lit(0)).cast("bigint").alias("races"),
        "first_year",
        "last_year",
    )


def qualifying_best_time(qualifying: DataFrame) -> DataFrame:
    """Each qualifying entry's session times in milliseconds and the best of them."""
    times = [lap_time_ms(c) for c in ("q1", "q2", "q3")]
    counted = sum((F.when(t.isNotNull(), 1).otherwise(0) for t in times), F.lit(0))
    return qualifying.select(
        "qualifyId",
        "raceId",
        "driverId",
        counted.cast("int").alias("sessions"),
        F.least(*times).alias("best_ms"),
    )


def _names(drivers: DataFrame) -> DataFrame:
    return unique_drivers(drivers).select(
        "driverId", F.col("name.forename").alias("forename"), F.col("name.surname").alias("surname")
    )


def driver_age_at_first_win(drivers: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Each winner's first win date and race, and age in whole years on that day."""
    dated = unique_races(races).select("raceId", parse_date("date").alias("race_date")).where(
        F.col("race_date").isNotNull()
    )
    wins = unique_results(results).where(F.col("positionOrder") == 1).join(dated, "raceId")
    first = wins.groupBy("driverId").agg(F.min(F.struct("race_date", "raceId")).alias("_first"))
    born = unique_drivers(drivers).select("driverId", parse_date("dob").alias("dob"))
    return first.join(born, "driverId", "left").select(
        "driverId",
        F.col("_first.race_date").alias("first_win_date"),
        F.col("_first.raceId").alias("first_win_raceId"),
        completed_years("dob", F.col("_first.race_date")).alias("age_years"),
    )


def race_winners(races: DataFrame, results: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """The winner of every race with driver and team names."""
    winners = (
        unique_results(results)
        .where(F.col("positionOrder") == 1)
        .groupBy("raceId", "driverId")
        .agg(F.min("constructorId").alias("constructorId"))
    )
    race = unique_races(races).select(
        "raceId", "year", F.col("name").alias("race_name"), parse_date("date").alias("date")
    )
    teams = constructors.dropDuplicates(["constructorId"]).select(
        "constructorId", F.col("name").alias("constructor_name")
    )
    return (
        winners.join(race, "raceId")
        .join(_names(drivers), "driverId", "left")
        .join(teams, "constructorId", "left")
        .select(
            "raceId", "driverId", "year", "race_name", "date", "forename", "surname",
            "constructorId", "constructor_name",
        )
    )


def race_results_enriched(
    results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame
) -> DataFrame:
    """Every result with its race, circuit, driver and team descriptions."""
    race = unique_races(races).select(
        "raceId", "year", F.col("name").alias("race_name"), parse_date("date").alias("race_date"), "circuitId"
    )
    circuit = circuits.dropDuplicates(["circuitId"]).select("circuitId", F.col("name").alias("circuit_name"))
    teams = constructors.dropDuplicates(["constructorId"]).select(
        "constructorId", F.col("name").alias("constructor_name")
    )
    return (
        unique_results(results)
        .join(race, "raceId", "left")
        .join(circuit, "circuitId", "left")
        .join(_names(drivers), "driverId", "left")
        .join(teams, "constructorId", "left")
        .select(
            "resultId", "raceId", "year", "race_name", "race_date", "circuit_name", "driverId",
            "forename", "surname", "constructorId", "constructor_name", "positionOrder", "points", "statusId",
        )
    )


def pole_to_win_by_circuit(
    races: DataFrame, qualifying: DataFrame, results: DataFrame, circuits: DataFrame
) -> DataFrame:
    """Per circuit: races with a pole and a winner, and how often a pole sitter won."""
    poles = qualifying.where(F.col("position") == 1).select("raceId", "driverId").distinct()
    winners = unique_results(results).where(F.col("positionOrder") == 1).select("raceId", "driverId").distinct()
    counted = poles.select("raceId").distinct().join(winners.select("raceId").distinct(), "raceId")
    converted = poles.join(winners, ["raceId", "driverId"]).select("raceId").distinct().withColumn("won", F.lit(1))
    per_race = counted.join(converted, "raceId", "left").join(
        unique_races(races).select("raceId", "circuitId"), "raceId"
    )
    names = circuits.dropDuplicates(["circuitId"]).select("circuitId", F.col("name").alias("circuit_name"))
    return (
        per_race.groupBy("circuitId")
        .agg(F.count(F.lit(1)).alias("races"), F.count("won").alias("pole_wins"))
        .join(names, "circuitId", "left")
        .select(
            "circuitId", "circuit_name", "races", "pole_wins",
            (F.col("pole_wins") / F.col("races")).cast("double").alias("rate"),
        )
    )


def driver_career_summary(
    results: DataFrame, races: DataFrame, qualifying: DataFrame, drivers: DataFrame
) -> DataFrame:
    """Each driver's career: races, wins, podiums, points, poles and first and last season."""
    years = unique_races(races).select("raceId", "year")
    rows = unique_results(results).join(years, "raceId", "left")
    pos = F.col("position")
    career = rows.groupBy("driverId").agg(
        F.count_distinct("raceId").alias("races"),
        _count_if(pos == 1).alias("wins"),
        _count_if(pos.between(1, 3)).alias("podiums"),
        F.sum(_points()).alias("points"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    poles = (
        qualifying.where(F.col("position") == 1)
        .groupBy("driverId")
        .agg(F.count_distinct("raceId").alias("poles"))
    )
    return (
        career.join(poles, "driverId", "left")
        .join(_names(drivers), "driverId", "left")
        .select(
            "driverId", "forename", "surname", "races", "wins", "podiums", "points",
            F.coalesce("poles", F.lit(0)).cast("bigint").alias("poles"), "first_year", "last_year",
        )
    )


def teammate_head_to_head(results: DataFrame, races: DataFrame) -> DataFrame:
    """Per season, how often each driver finished ahead of each team-mate.

    The answer is a table of driver pairs, so pairs are formed, but only
    within one team's cars in one race (two or three cars), after keeping each
    driver's best place there; counts are then summed per season.
    """
    cars = (
        with_year(results, races)
        .groupBy("year", "raceId", "constructorId", "driverId")
        .agg(F.min("positionOrder").alias("place"))
    )
    mate = cars.select(
        "raceId", "constructorId", F.col("driverId").alias("teammateId"), F.col("place").alias("mate_place")
    )
    pairs = cars.join(mate, ["raceId", "constructorId"]).where(F.col("driverId") != F.col("teammateId"))
    per_race = pairs.groupBy("year", "driverId", "teammateId", "raceId").agg(
        F.max((F.col("place") < F.col("mate_place")).cast("int")).alias("ahead")
    )
    return per_race.groupBy("year", "driverId", "teammateId").agg(
        F.count(F.lit(1)).alias("races_together"), F.sum("ahead").cast("bigint").alias("ahead")
    )



def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifying entry's best time and its gap to the race's pole time (ms and percent).

    The pole time is the race's smallest counted session time; entries without
    a counted time have NULL gaps.
    """
    best = qualifying_best_time(qualifying)
    pole = best.groupBy("raceId").agg(F.min("best_ms").alias("pole_ms"))
    gap = F.col("best_ms") - F.col("pole_ms")
    return best.join(pole, "raceId", "left").select(
        "qualifyId", "raceId", "driverId", "best_ms", "pole_ms",
        gap.alias("gap_ms"),
        (gap * 100.0 / F.col("pole_ms")).cast("double").alias("gap_pct"),
    )


def championship_leader_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """The drivers' championship leader after every dated race of each season.

    Season totals only grow, so the leader after a race is the best running
    total seen at or before it: each race is reduced to its best running total
    (map-side), then a running maximum is taken over the season's races, spread
    over many tasks however many races a season holds. Ties go to more wins,
    then the lower driverId.
    """
    running = driver_points_running_total(results, races)
    dated = unique_races(races).select("raceId", parse_date("date").alias("race_date"))
    record = F.struct(
        F.col("points_to_date").alias("points"), F.col("wins_to_date").alias("wins"),
        (-F.col("driverId")).alias("neg_driver"),
    )
    per_race = running.groupBy("year", "raceId").agg(F.max(record).alias("_best")).join(dated, "raceId")
    lead = running_aggregates(per_race, ["year"], ["race_date", "raceId"], {"_lead": (F.col("_best"), "max")})
    return lead.select(
        "year", "raceId", "race_date",
        (-F.col("_lead.neg_driver")).alias("driverId"),
        F.col("_lead.points").alias("points"),
        F.col("_lead.wins").alias("wins"),
    )


def _dated_races(races: DataFrame) -> DataFrame:
    """Races with a valid date: raceId, year and race_date."""
    dated = unique_races(races).select("raceId", "year", parse_date("date").alias("race_date"))
    return dated.where(F.col("race_date").isNotNull())


def longest_winning_streaks(results: DataFrame, races: DataFrame) -> DataFrame:
    """Every winning driver's longest run of won races among the races the driver entered.

    Wins with the same number of lost races before them follow each other. That number is a running
    total, and a streak is a count with its ends, which tasks combine, so no career is in one task.
    """
    won = F.max(F.when(F.col("position") == 1, 1).otherwise(0))
    entered = unique_results(results).join(_dated_races(races), "raceId").groupBy("driverId", "race_date", "raceId").agg(
        won.alias("won")
    )
    lost = running_aggregates(entered, ["driverId"], ["race_date", "raceId"], {"lost": (1 - F.col("won"), "sum")})
    race = F.struct("race_date", "raceId")
    streaks = entered.where("won = 1").join(lost, ["driverId", "race_date", "raceId"]).groupBy("driverId", "lost").agg(
        F.count(F.lit(1)).alias("wins"), F.min(race).alias("first"), F.max(race).alias("last")
    )
    best = F.min(F.struct((-F.col("wins")).alias("less"), "first", "last")).alias("best")
    return streaks.groupBy("driverId").agg(best).select(
        "driverId", (-F.col("best.less")).alias("wins"), F.col("best.first.raceId").alias("first_raceId"),
        F.col("best.last.raceId").alias("last_raceId"),
    )


def championship_margin_by_round(results: DataFrame, races: DataFrame) -> DataFrame:
    """After every dated race of a season, by how much the leader of the drivers' championship is ahead.

    Totals can fall, so any driver may lead again later. A driver's total holds from one of their
    races to the next. These stretches of a season are cut into blocks whose lengths are powers of two,
    each block keeps its two best drivers, and a race looks only at the few blocks it lies in.
    Ties go to more wins, then the lower driverId.
    """
    dated = _dated_races(races)
    nth = running_aggregates(dated, ["year"], ["race_date", "raceId"], {"nth": (F.lit(1), "sum")})
    seasons = dated.groupBy("year").agg(F.count(F.lit(1)).alias("races"))
    calendar = nth.join(seasons, "year")
    entries = unique_results(results).where(F.col("driverId").isNotNull()).join(dated, "raceId")
    totals = running_aggregates(
        entries, ["year", "driverId"], ["race_date", "raceId"],
        {"points": (_points(), "sum"), "wins": (F.when(F.col("position") == 1, 1).otherwise(0), "sum")},
    )
    held = with_neighbours(totals.join(calendar, ["year", "race_date", "raceId"]), ["year", "driverId"], ["nth"], ["nth"])

    size = F.expr("shiftleft(1L, level)")
    levels = F.explode(F.sequence(F.lit(0), F.ceil(F.log2("races")).cast("int"))).alias("level")
    stretch = held.select(
        "year", "driverId", "points", "wins", (F.col("nth") - 1).alias("begin"),
        F.coalesce(F.col("following.nth") - 1, "races").alias("end"), levels,
    )
    begin, end = F.ceil(F.col("begin") / size), F.floor(F.col("end") / size)
    blocks = stretch.where(begin < end).select(
        "year", "level", "driverId", "points", "wins",
        F.explode(F.array(F.when(begin % 2 == 1, begin), F.when(end % 2 == 1, end - 1))).alias("block"),
    ).where("block is not null")
    two_best = Window.partitionBy("year", "level", "block").orderBy(F.desc("points"), F.desc("wins"), "driverId")
    kept = blocks.withColumn("place", F.row_number().over(two_best)).where("place <= 2")

    record = F.struct("points", "wins", (-F.col("driverId")).alias("less"))
    candidates = calendar.select("year", "raceId", "nth", levels).withColumn(
        "block", F.floor((F.col("nth") - 1) / size)
    ).join(kept, ["year", "level", "block"])
    ranked = candidates.groupBy("year", "raceId").agg(F.sort_array(F.collect_list(record), False).alias("best"))
    first, second = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    return ranked.select(
        "year", "raceId", (-first["less"]).alias("leaderId"), first["points"].alias("leader_points"),
        (-second["less"]).alias("secondId"), second["points"].alias("second_points"),
        (first["points"] - second["points"]).alias("margin"),
    )


# Reference SQL (DuckDB, over the delivered tables as views) stating what each
# query returns; the test suite compares the DataFrame jobs with it.

_ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN try_strptime({0}, '%Y-%m-%d')::DATE END"
)
_RESULTS_YEAR_SQL = """
r AS (SELECT DISTINCT * FROM results),
y AS (SELECT DISTINCT raceId, year FROM races),
ry AS (SELECT r.*, y.year FROM r JOIN y ON y.raceId = r.raceId)"""

def driver_season_standings_sql(results: str) -> str:
    """The final drivers' tables made from the given results."""
    return f"""
WITH r AS (SELECT DISTINCT * FROM {results}),
y AS (SELECT DISTINCT raceId, year FROM races),
ry AS (SELECT r.*, y.year FROM r JOIN y ON y.raceId = r.raceId),
s AS (SELECT year, driverId, sum(coalesce(points::DOUBLE, 0)) AS points,
             count(*) FILTER (WHERE position = 1) AS wins, count(DISTINCT raceId) AS races
      FROM ry GROUP BY year, driverId)
SELECT year, driverId, points, wins::BIGINT AS wins, races::BIGINT AS races,
       (rank() OVER (PARTITION BY year ORDER BY points DESC, wins DESC))::INT AS position
FROM s
"""


DRIVER_SEASON_STANDINGS_SQL = driver_season_standings_sql("results")

CONSTRUCTOR_SEASON_STANDINGS_SQL = f"""
WITH {_RESULTS_YEAR_SQL},
s AS (SELECT year, constructorId, sum(coalesce(points::DOUBLE, 0)) AS points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM ry GROUP BY year, constructorId)
SELECT year, constructorId, points, wins::BIGINT AS wins,
       (rank() OVER (PARTITION BY year ORDER BY points DESC, wins DESC))::INT AS position
FROM s
"""

POINTS_RESCORE_STANDINGS_SQL = f"""
WITH {_RESULTS_YEAR_SQL},
s AS (SELECT year, driverId,
             sum(CASE WHEN position BETWEEN 1 AND 10 THEN [25, 18, 15, 12, 10, 8, 6, 4, 2, 1][position]
                      ELSE 0 END)::DOUBLE AS points
      FROM ry GROUP BY year, driverId)
SELECT year, driverId, points, (rank() OVER (PARTITION BY year ORDER BY points DESC))::INT AS position FROM s
"""

DRIVER_POINTS_RUNNING_TOTAL_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM results),
d AS (SELECT DISTINCT raceId, year, {_ISO_DATE_SQL.format('date')} AS race_date FROM races),
j AS (SELECT r.resultId, d.year, r.raceId, r.driverId, r.points, r.position, d.race_date
      FROM r JOIN d ON d.raceId = r.raceId WHERE d.race_date IS NOT NULL)
SELECT resultId, year, raceId, driverId,
       sum(coalesce(points::DOUBLE, 0)) OVER w AS points_to_date,
       (sum(CASE WHEN position = 1 THEN 1 ELSE 0 END) OVER w)::BIGINT AS wins_to_date
FROM j WINDOW w AS (PARTITION BY year, driverId ORDER BY race_date, raceId
                    RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

CONSTRUCTOR_RACE_POINTS_SQL = """
SELECT raceId, constructorId, sum(coalesce(points::DOUBLE, 0)) AS points, count(*)::BIGINT AS cars
FROM (SELECT DISTINCT * FROM results) GROUP BY raceId, constructorId
"""

POSITIONS_GAINED_SQL = f"""
WITH {_RESULTS_YEAR_SQL}
SELECT year, driverId, count(*)::BIGINT AS finishes, avg((grid - position)::DOUBLE) AS avg_gain
FROM ry WHERE position IS NOT NULL AND grid > 0 GROUP BY year, driverId
"""

DNF_RATE_BY_SEASON_SQL = f"""
WITH {_RESULTS_YEAR_SQL}
SELECT year, count(*)::BIGINT AS entries, count(*) FILTER (WHERE position IS NULL)::BIGINT AS unclassified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS rate
FROM ry GROUP BY year
"""

DNF_RATE_BY_CONSTRUCTOR_SEASON_SQL = f"""
WITH {_RESULTS_YEAR_SQL}
SELECT year, constructorId, count(*)::BIGINT AS entries,
       count(*) FILTER (WHERE position IS NULL)::BIGINT AS unclassified,
       (count(*) FILTER (WHERE position IS NULL))::DOUBLE / count(*) AS rate
FROM ry GROUP BY year, constructorId
"""

SEASON_CALENDAR_SQL = f"""
WITH r AS (SELECT DISTINCT raceId, year, {_ISO_DATE_SQL.format('date')} AS race_date FROM races)
SELECT year, count(DISTINCT raceId)::BIGINT AS races, min(race_date) AS first_date, max(race_date) AS last_date
FROM r GROUP BY year
"""

CIRCUIT_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT raceId, circuitId, year FROM races),
h AS (SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year FROM r GROUP BY circuitId)
SELECT c.circuitId, c.name, c.country, coalesce(h.races, 0)::BIGINT AS races,
       h.first_year::INT AS first_year, h.last_year::INT AS last_year
FROM circuits AS c LEFT JOIN h ON h.circuitId = c.circuitId
"""

_LAP_TIME_MS_SQL = (
    "CASE WHEN regexp_full_match({0}, '([0-9]{{1,2}}):([0-5][0-9])\\.([0-9]{{3}})') THEN "
    "regexp_extract({0}, '([0-9]{{1,2}}):([0-5][0-9])\\.([0-9]{{3}})', 1)::BIGINT * 60000 + "
    "regexp_extract({0}, '([0-9]{{1,2}}):([0-5][0-9])\\.([0-9]{{3}})', 2)::BIGINT * 1000 + "
    "regexp_extract({0}, '([0-9]{{1,2}}):([0-5][0-9])\\.([0-9]{{3}})', 3)::BIGINT END"
)

QUALIFYING_BEST_TIME_SQL = f"""
WITH q AS (SELECT qualifyId, raceId, driverId, {_LAP_TIME_MS_SQL.format('q1')} AS t1,
                  {_LAP_TIME_MS_SQL.format('q2')} AS t2, {_LAP_TIME_MS_SQL.format('q3')} AS t3 FROM qualifying)
SELECT qualifyId, raceId, driverId,
       ((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT)::INT AS sessions,
       least(t1, t2, t3)::BIGINT AS best_ms
FROM q
"""

_NAMES_SQL = """
d AS (SELECT DISTINCT driverId, struct_extract(name, 'forename') AS forename,
                      struct_extract(name, 'surname') AS surname FROM drivers)"""

DRIVER_AGE_AT_FIRST_WIN_SQL = f"""
WITH rd AS (SELECT DISTINCT raceId, {_ISO_DATE_SQL.format('date')} AS race_date FROM races),
w AS (SELECT DISTINCT r.driverId, rd.race_date, r.raceId
      FROM results AS r JOIN rd ON rd.raceId = r.raceId WHERE r.positionOrder = 1 AND rd.race_date IS NOT NULL),
f AS (SELECT driverId, min(race_date) AS first_win_date FROM w GROUP BY driverId),
fr AS (SELECT f.driverId, f.first_win_date, min(w.raceId) AS first_win_raceId
       FROM f JOIN w ON w.driverId = f.driverId AND w.race_date = f.first_win_date
       GROUP BY f.driverId, f.first_win_date),
b AS (SELECT DISTINCT driverId, {_ISO_DATE_SQL.format('dob')} AS dob FROM drivers)
SELECT fr.driverId, fr.first_win_date, fr.first_win_raceId,
       (year(fr.first_win_date) - year(b.dob)
        - CASE WHEN month(fr.first_win_date) > month(b.dob)
                 OR (month(fr.first_win_date) = month(b.dob) AND day(fr.first_win_date) >= day(b.dob))
               THEN 0 ELSE 1 END)::INT AS age_years
FROM fr LEFT JOIN b ON b.driverId = fr.driverId
"""

RACE_WINNERS_SQL = f"""
WITH w AS (SELECT raceId, driverId, min(constructorId) AS constructorId
           FROM (SELECT DISTINCT * FROM results) WHERE positionOrder = 1 GROUP BY raceId, driverId),
ra AS (SELECT DISTINCT raceId, year, name, date FROM races),
{_NAMES_SQL},
c AS (SELECT DISTINCT constructorId, name FROM constructors)
SELECT w.raceId, w.driverId, ra.year, ra.name AS race_name, {_ISO_DATE_SQL.format('ra.date')} AS date,
       d.forename, d.surname, w.constructorId, c.name AS constructor_name
FROM w JOIN ra ON ra.raceId = w.raceId
LEFT JOIN d ON d.driverId = w.driverId
LEFT JOIN c ON c.constructorId = w.constructorId
"""

RACE_RESULTS_ENRICHED_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM results),
ra AS (SELECT DISTINCT raceId, year, name, date, circuitId FROM races),
ci AS (SELECT DISTINCT circuitId, name FROM circuits),
{_NAMES_SQL},
c AS (SELECT DISTINCT constructorId, name FROM constructors)
SELECT r.resultId, r.raceId, ra.year, ra.name AS race_name, {_ISO_DATE_SQL.format('ra.date')} AS race_date,
       ci.name AS circuit_name, r.driverId, d.forename, d.surname, r.constructorId, c.name AS constructor_name,
       r.positionOrder, r.points, r.statusId
FROM r LEFT JOIN ra ON ra.raceId = r.raceId
LEFT JOIN ci ON ci.circuitId = ra.circuitId
LEFT JOIN d ON d.driverId = r.driverId
LEFT JOIN c ON c.constructorId = r.constructorId
"""

POLE_TO_WIN_BY_CIRCUIT_SQL = """
WITH poles AS (SELECT DISTINCT raceId, driverId FROM qualifying WHERE position = 1),
wins AS (SELECT DISTINCT raceId, driverId FROM results WHERE positionOrder = 1),
counted AS (SELECT DISTINCT raceId FROM poles WHERE raceId IN (SELECT raceId FROM wins)),
conv AS (SELECT DISTINCT p.raceId FROM poles AS p JOIN wins AS w ON p.raceId = w.raceId AND p.driverId = w.driverId),
ra AS (SELECT DISTINCT raceId, circuitId FROM races),
per AS (SELECT ra.circuitId, c.raceId, CASE WHEN c.raceId IN (SELECT raceId FROM conv) THEN 1 ELSE 0 END AS won
        FROM counted AS c JOIN ra ON ra.raceId = c.raceId),
ci AS (SELECT DISTINCT circuitId, name FROM circuits)
SELECT per.circuitId, ci.name AS circuit_name, count(*)::BIGINT AS races, sum(won)::BIGINT AS pole_wins,
       sum(won)::DOUBLE / count(*) AS rate
FROM per LEFT JOIN ci ON ci.circuitId = per.circuitId GROUP BY per.circuitId, ci.name
"""

DRIVER_CAREER_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM results),
y AS (SELECT DISTINCT raceId, year FROM races),
{_NAMES_SQL},
c AS (SELECT r.driverId, count(DISTINCT r.raceId) AS races, count(*) FILTER (WHERE r.position = 1) AS wins,
             count(*) FILTER (WHERE r.position BETWEEN 1 AND 3) AS podiums,
             sum(coalesce(r.points::DOUBLE, 0)) AS points, min(y.year) AS first_year, max(y.year) AS last_year
      FROM r LEFT JOIN y ON y.raceId = r.raceId GROUP BY r.driverId),
p AS (SELECT driverId, count(DISTINCT raceId) AS poles FROM qualifying WHERE position = 1 GROUP BY driverId)
SELECT c.driverId, d.forename, d.surname, c.races::BIGINT AS races, c.wins::BIGINT AS wins,
       c.podiums::BIGINT AS podiums, c.points, coalesce(p.poles, 0)::BIGINT AS poles,
       c.first_year::INT AS first_year, c.last_year::INT AS last_year
FROM c LEFT JOIN p ON p.driverId = c.driverId LEFT JOIN d ON d.driverId = c.driverId
"""

TEAMMATE_HEAD_TO_HEAD_SQL = f"""
WITH {_RESULTS_YEAR_SQL},
c AS (SELECT year, raceId, constructorId, driverId, min(positionOrder) AS place
      FROM ry GROUP BY year, raceId, constructorId, driverId),
p AS (SELECT a.year, a.driverId, b.driverId AS teammateId, a.raceId,
             max(CASE WHEN a.place < b.place THEN 1 ELSE 0 END) AS ahead
      FROM c AS a JOIN c AS b ON a.raceId = b.raceId AND a.constructorId = b.constructorId
                              AND a.driverId <> b.driverId
      GROUP BY a.year, a.driverId, b.driverId, a.raceId)
SELECT year, driverId, teammateId, count(*)::BIGINT AS races_together, sum(ahead)::BIGINT AS ahead
FROM p GROUP BY year, driverId, teammateId
"""

QUALIFYING_GAP_TO_POLE_SQL = f"""
WITH b AS ({QUALIFYING_BEST_TIME_SQL}),
p AS (SELECT raceId, min(best_ms) AS pole_ms FROM b GROUP BY raceId)
SELECT b.qualifyId, b.raceId, b.driverId, b.best_ms, p.pole_ms, b.best_ms - p.pole_ms AS gap_ms,
       ((b.best_ms - p.pole_ms) * 100.0 / p.pole_ms)::DOUBLE AS gap_pct
FROM b LEFT JOIN p ON p.raceId = b.raceId
"""

CHAMPIONSHIP_LEADER_BY_ROUND_SQL = f"""
WITH rt AS ({DRIVER_POINTS_RUNNING_TOTAL_SQL}),
d AS (SELECT DISTINCT raceId, {_ISO_DATE_SQL.format('date')} AS race_date FROM races),
per AS (SELECT rt.year, rt.raceId, d.race_date,
               max({{'points': rt.points_to_date, 'wins': rt.wins_to_date, 'neg_driver': -rt.driverId}}) AS best
        FROM rt JOIN d ON d.raceId = rt.raceId GROUP BY rt.year, rt.raceId, d.race_date),
lead AS (SELECT year, raceId, race_date,
                max(best) OVER (PARTITION BY year ORDER BY race_date, raceId
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS l FROM per)
SELECT year, raceId, race_date, (-l.neg_driver)::BIGINT AS driverId, l.points AS points, l.wins::BIGINT AS wins
FROM lead
"""

_DATED_SQL = f"""
r AS (SELECT DISTINCT * FROM results),
d AS (SELECT DISTINCT raceId, year, {_ISO_DATE_SQL.format('date')} AS day FROM races),
y AS (SELECT * FROM d WHERE day IS NOT NULL)"""

LONGEST_WINNING_STREAKS_SQL = f"""
WITH {_DATED_SQL},
e AS (SELECT driverId, day, y.raceId, max(coalesce((position = 1)::INT, 0)) AS won
      FROM r JOIN y ON y.raceId = r.raceId GROUP BY driverId, day, y.raceId),
n AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY day, raceId)
               - row_number() OVER (PARTITION BY driverId, won ORDER BY day, raceId) AS streak FROM e),
s AS (SELECT driverId, count(*) AS wins, min((day, raceId)) AS first, max((day, raceId)) AS last
      FROM n WHERE won = 1 GROUP BY driverId, streak)
SELECT driverId, wins::BIGINT AS wins, first[2] AS first_raceId, last[2] AS last_raceId FROM s
QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY wins DESC, first) = 1
"""

CHAMPIONSHIP_MARGIN_BY_ROUND_SQL = f"""
WITH {_DATED_SQL},
t AS (SELECT y.year, y.raceId, r.driverId, sum(coalesce(r.points::DOUBLE, 0)) AS points,
             count(*) FILTER (WHERE r.position = 1) AS wins
      FROM y JOIN y AS e ON e.year = y.year AND (e.day, e.raceId) <= (y.day, y.raceId)
             JOIN r ON r.raceId = e.raceId
      WHERE r.driverId IS NOT NULL GROUP BY y.year, y.raceId, r.driverId),
n AS (SELECT *, row_number() OVER (PARTITION BY raceId ORDER BY points DESC, wins DESC, driverId) AS place FROM t)
SELECT a.year, a.raceId, a.driverId AS leaderId, a.points AS leader_points, b.driverId AS secondId,
       b.points AS second_points, a.points - b.points AS margin
FROM n AS a LEFT JOIN n AS b ON b.raceId = a.raceId AND b.place = 2 WHERE a.place = 1
"""
