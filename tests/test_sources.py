"""Readers and listings on small files written by the test (contents made up)."""

from __future__ import annotations

import json

import pytest
from pyspark.errors import AnalysisException

from pitwall.plans.corrections import parse_feed, quarantine_bad_feed_lines
from pitwall.sources import schemas, scan_csv_typed, scan_json_lines, scan_json_multiline

N = "\\N"


def test_header_skips_one_line_per_file(spark, tmp_path):
    for i in range(3):
        (tmp_path / f"laps_{i}.csv").write_text("".join(f"{i},{j},{j},1,1:30.000,90000\n" for j in range(3)))
    glob = str(tmp_path / "*.csv")
    assert scan_csv_typed(spark, glob, schemas.LAP_TIMES, header=True).count() == 6
    assert scan_csv_typed(spark, glob, schemas.LAP_TIMES, header=False).count() == 9


def test_csv_keeps_short_rows_and_missing_ids(spark, tmp_path):
    (tmp_path / "circuits.csv").write_text("circuitId,circuitRef,name\n,ref,Name\n7,short\n")
    rows = scan_csv_typed(spark, str(tmp_path / "circuits.csv"), schemas.CIRCUITS).collect()
    assert len(rows) == 2 and rows[0].circuitId is None and rows[1].name is None


def test_glob_without_files_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        scan_csv_typed(spark, str(tmp_path / "none" / "*.csv"), schemas.LAP_TIMES).collect()


def test_json_lines_are_permissive(spark, tmp_path):
    good = {"resultId": 1, "grid": "7", "position": N, "fastestLapSpeed": 201.50, "positionText": "R"}
    (tmp_path / "results.json").write_text(json.dumps(good) + "\nnot json at all\n")
    rows = scan_json_lines(spark, str(tmp_path / "results.json"), schemas.RESULTS).collect()
    assert len(rows) == 2
    first = [r for r in rows if r.resultId == 1][0]
    assert first.grid is None and first.position is None and first.fastestLapSpeed == "201.5"
    broken = [r for r in rows if r.resultId is None][0]
    assert all(v is None for v in broken)


def test_multiline_documents_give_one_row_per_element(spark, tmp_path):
    for i in range(2):
        docs = [{"qualifyId": i * 10 + j, "raceId": 1, "driverId": j, "constructorId": 1, "number": 5,
                 "position": N, "q1": N, "q2": None, "q3": "1:30.000"} for j in range(3)]
        (tmp_path / f"q_{i}.json").write_text(json.dumps(docs, indent=2))
    rows = scan_json_multiline(spark, str(tmp_path / "*.json"), schemas.QUALIFYING).collect()
    assert len(rows) == 6
    assert {r.q1 for r in rows} == {N} and {r.position for r in rows} == {None}


def test_feed_parse_and_quarantine(spark):
    # made-up feed lines: good, quoted integer, missing id, truncated, JSON number in a text field
    lines = [
        '{"resultId": 1, "raceId": 2, "points": 1.5, "time": "+1.0"}',
        '{"resultId": 2, "grid": "7"}',
        '{"raceId": 3}',
        '{"resultId": 4, "raceId": ',
        '  {"resultId": 5, "fastestLapSpeed": 201.50, "rank": "\\\\N"}  ',
        '{"resultId": "6"}',
    ]
    feed = spark.createDataFrame(
        [("f.json", i + 1, line) for i, line in enumerate(lines)], "path string, line_no int, line string"
    ).selectExpr("path", "line_no", "line", "timestamp'2026-01-01 00:00:00' AS received_at")
    parsed = {r.line_no: r for r in parse_feed(feed).collect()}
    assert parsed[1].points == 1.5 and parsed[2].grid is None and parsed[4].resultId is None
    assert parsed[5].fastestLapSpeed == "201.50" and parsed[5].rank is None
    reasons = {r.line_no: r.reason for r in quarantine_bad_feed_lines(feed).collect()}
    assert reasons == {2: "bad_value", 3: "missing_id", 4: "unparseable", 6: "missing_id"}


def test_only_one_complete_object_is_a_good_feed_line(spark):
    # made-up bad lines: trailing text, two objects, a stray brace, single quotes, a repeated key
    bad = ['{"resultId": 2} trailing', '{"resultId": 2}{"resultId": 3}', '{"resultId": 2}}', "{'resultId': 2}",
           '{"resultId": 2, "resultId": 3}', '{"resultId": 2},{"resultId": 3}', "", "[1]"]
    good = ['{"resultId": 7, "points": "NaN", "fastestLapSpeed": 1e3}', ' {"resultId": 8, "points": "Infinity"} ']
    feed = spark.createDataFrame(
        [("f.json", i, line) for i, line in enumerate(good + bad)], "path string, line_no int, line string"
    ).selectExpr("path", "line_no", "line", "timestamp'2026-01-01 00:00:00' AS received_at")
    parsed = {r.line_no: r for r in parse_feed(feed).collect()}
    assert [parsed[i].resultId for i in range(len(parsed))] == [7, 8] + [None] * len(bad)
    assert parsed[0].points is None and parsed[1].points is None and parsed[0].fastestLapSpeed == "1e3"
    reasons = {r.line_no: r.reason for r in quarantine_bad_feed_lines(feed).collect()}
    assert reasons == {0: "bad_value", 1: "bad_value"} | {i + 2: "unparseable" for i in range(len(bad))}
