"""Quality reports on small rows built in the test, odd values included (all made up)."""

from __future__ import annotations

from pitwall.plans import quality
from pitwall.sources import schemas

N = "\\N"


def _drivers(spark, rows):
    return spark.createDataFrame(
        [(i, None, None, None, None, dob, None, None) for i, dob in rows], schemas.nullable(schemas.DRIVERS)
    )


def _races(spark, rows):
    return spark.createDataFrame(
        [(i, 2020, 1, circuit, "GP", day, clock, None) for i, circuit, day, clock in rows],
        schemas.nullable(schemas.RACES),
    )


def test_invalid_dates_report_flags_present_but_invalid_values(spark):
    drivers = _drivers(spark, [(1, "1971-02-30"), (2, N), (3, None), (4, "02/03/1971"), (5, "1980-01-01"), (6, " ")])
    races = _races(spark, [
        (10, 1, "2020-02-29", "25:00:00"), (11, 1, "2021-02-30", "13:00:00"), (12, 1, "2020-01-01", " 13:00:00"),
        (13, 1, "2020-01-01", N), (14, 1, "2020-01-01", "13:05"), (15, 1, "2020-01-01", "09:59:59"),
    ])
    got = {(r.table_name, r.column_name, r.row_id, r.value) for r in quality.invalid_dates_report(drivers, races).collect()}
    assert got == {
        ("drivers", "dob", 1, "1971-02-30"), ("drivers", "dob", 4, "02/03/1971"), ("drivers", "dob", 6, " "),
        ("races", "time", 10, "25:00:00"), ("races", "date", 11, "2021-02-30"),
        ("races", "time", 12, " 13:00:00"), ("races", "time", 14, "13:05"),
    }


def test_missing_value_profile_counts_each_spelling(spark):
    drivers = spark.createDataFrame(
        [(1, N, None, "", None, None, None, None), (2, " \t", 7, N, None, None, None, None),
         (2, " \t", 7, N, None, None, None, None)],
        schemas.nullable(schemas.DRIVERS),
    )
    rows = {r.column_name: r for r in quality.missing_value_profile({"drivers": drivers}).collect()}
    assert (rows["driverRef"].null_tokens, rows["driverRef"].blanks, rows["driverRef"].nulls) == (1, 2, 0)
    assert (rows["code"].null_tokens, rows["code"].blanks) == (2, 1)
    assert (rows["number"].nulls, rows["number"].null_tokens, rows["number"].blanks) == (1, 0, 0)
    assert rows["name"].nulls == 3 and rows["driverId"].row_count == 3


def test_orphans_ignore_nulls_and_count_repeats(spark):
    circuits = spark.createDataFrame([(1, "a", "A", None, None, None, None, None, "u")], schemas.nullable(schemas.CIRCUITS))
    races = _races(spark, [(10, 1, "2020-01-01", None), (11, 9, "2020-01-01", None), (12, 9, "2020-01-01", None),
                           (13, None, "2020-01-01", None)])
    empty = {n: spark.createDataFrame([], schemas.nullable(schemas.BY_NAME[n]))
             for n in ("constructors", "drivers", "results", "qualifying", "pit_stops", "lap_times")}
    report = {(r.child_table, r.child_column): (r.orphan_rows, r.orphan_values)
              for r in quality.orphan_references({"circuits": circuits, "races": races, **empty}).collect()}
    assert len(report) == 11
    assert report[("races", "circuitId")] == (2, 1)
    assert report[("results", "driverId")] == (0, 0)


def test_duplicate_report_counts_rows_distinct_rows_and_first_values(spark):
    drivers = spark.createDataFrame(
        [(1, "a", None, None, ("A", "B"), None, None, None)] * 2 + [(None, "b", None, None, None, None, None, None)],
        schemas.nullable(schemas.DRIVERS),
    )
    (row,) = quality.duplicate_rows_report({"drivers": drivers}).collect()
    assert (row.row_count, row.distinct_rows, row.distinct_first) == (3, 2, 1)
