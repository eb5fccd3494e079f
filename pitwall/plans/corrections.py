"""The raw results feed: parsing, quarantine and upsert into the results table.

Feed lines are raw JSON objects re-sending results by ``resultId``. Parsing
applies the declared results schema permissively. The quarantine check works
on Spark's VARIANT type, which keeps each JSON value's kind (integer, decimal,
string, ...) so a quoted number can be told from a number without leaving the
JVM. The upsert keeps, for each resultId, the version delivered last (latest
``received_at``, then greatest ``path``, then greatest ``line_no``); picking it
is an ordinary aggregation with map-side combining, so a result re-sent many
times never gathers all its versions in one place before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitwall.functions.missing import NULL_TOKEN
from pitwall.operators.neighbours import with_neighbours
from pitwall.operators.running import running_aggregates
from pitwall.plans.championship import driver_season_standings, driver_season_standings_sql
from pitwall.sources import schemas

FIELDS = [f.name for f in schemas.RESULTS.fields]
FEED_KEYS = ["path", "line_no", "received_at"]
_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _documents(feed: DataFrame) -> DataFrame:
    """Feed lines with ``_doc``, the one complete JSON object the line holds, or NULL.

    The line is read as the first of two array elements, so that anything after the object makes
    it invalid. The generator keeps the parser from running again for every field.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(',"end"]')))
    lines = feed.select("*", F.explode(F.array(pair)).alias("_pair"))
    kind = F.schema_of_variant(F.try_variant_get("_pair", "$[0]", "variant"))
    complete = (
        kind.startswith("OBJECT")
        & (F.try_variant_get("_pair", "$[1]", "string") == "end")
        & F.try_variant_get("_pair", "$[2]", "variant").isNull()
    )
    return lines.withColumn("_doc", F.when(complete, F.try_variant_get("_pair", "$[0]", "variant"))).drop("_pair")


def _kind(name: str) -> F.Column:
    return F.schema_of_variant(F.try_variant_get("_doc", f"$.{name}", "variant"))


def _digits_as_written(name: str) -> F.Column:
    """The number that the line's object itself, not one nested in it, holds under a key.

    Parsers rewrite numbers, so the text comes from the line. It is cut after each such key; braces
    and brackets outside strings tell how deep the next piece begins.
    """
    def deeper(piece: F.Column) -> F.Column:
        bare = F.regexp_replace(piece, r'"(?:[^"\\]|\\.)*+"', "")
        return F.length(F.translate(bare, "]}", "")) - F.length(F.translate(bare, "[{", ""))

    def look(found: F.Column, piece: F.Column) -> F.Column:
        number = F.regexp_extract(piece, r"^-?[0-9][0-9.eE+-]*", 0)
        own = F.when(found["behind_key"] & (found["depth"] == 1) & (number != ""), number)
        return F.struct(
            (found["depth"] + deeper(piece)).cast("int").alias("depth"), F.coalesce(found["text"], own).alias("text"),
            F.lit(True).alias("behind_key"),
        )

    start = F.struct(
        F.lit(0).alias("depth"), F.lit(None).cast("string").alias("text"), F.lit(False).alias("behind_key")
    )
    return F.aggregate(F.split("line", rf'(?<!\\)"{name}"\s*:\s*'), start, look)["text"]


def _value(field: T.StructField) -> F.Column:
    """A field under its declared type; NULL if the JSON value is of another kind."""
    kind, path = _kind(field.name), f"$.{field.name}"
    integer = kind.isin(*_INTEGER_KINDS)
    number = integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        return F.when(integer, F.try_variant_get("_doc", path, field.dataType.simpleString()))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return F.when(number, F.try_variant_get("_doc", path, field.dataType.simpleString()))
    # A number in a text field keeps its digits as written, which only the line still has.
    return F.when(number, _digits_as_written(field.name)).otherwise(F.try_variant_get("_doc", path, "string"))


def parse_feed(feed: DataFrame, *more: str) -> DataFrame:
    """One row per feed line: path, line_no, received_at, ``more`` columns and the 18 results fields.

    A value that does not fit its type is NULL; a line that is not one complete JSON
    object gives NULL in every field. No line is dropped.
    """
    return _documents(feed).select(
        *FEED_KEYS, *more, *[_value(f).alias(f.name) for f in schemas.RESULTS.fields]
    )


def _fits(kind: F.Column, is_token: F.Column, dtype: T.DataType) -> F.Column:
    """True when a JSON value (given by its kind) is absent, null, the missing-value token or of the field's kind."""
    integer = kind.isin(*_INTEGER_KINDS)
    number = integer | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        fits = integer
    elif isinstance(dtype, (T.FloatType, T.DoubleType)):
        fits = number
    else:
        fits = (kind == "STRING") | number
    return kind.isNull() | (kind == "VOID") | ((kind == "STRING") & is_token) | fits


def unusable_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that name no result, so that they cannot be merged."""
    return quarantine_bad_feed_lines(feed).where(F.col("reason") != "bad_value")


def quarantine_bad_feed_lines(feed: DataFrame) -> DataFrame:
    """Feed lines that cannot be trusted, each with the first reason that applies.

    unparseable: not one JSON object; missing_id: resultId absent, null, the
    token or not a JSON integer; bad_value: another known field holds a value
    of the wrong kind. The kind of every field is read once from the VARIANT
    form of the line, then the rules are checked on those kinds.
    """
    kinds = _documents(feed).select(
        "path", "line_no", "line", F.col("_doc").isNotNull().alias("_object"),
        *[
            _kind(f.name).alias(f"_k{i}")
            for i, f in enumerate(schemas.RESULTS.fields)
        ],
        *[
            (F.try_variant_get("_doc", f"$.{f.name}", "string") == F.lit(NULL_TOKEN)).alias(f"_t{i}")
            for i, f in enumerate(schemas.RESULTS.fields)
        ],
    )
    id_kind = F.col("_k0")
    missing_id = ~F.coalesce(id_kind.isin(*_INTEGER_KINDS), F.lit(False))
    bad_value = F.lit(False)
    for i, f in enumerate(schemas.RESULTS.fields):
        if i > 0:
            bad_value = bad_value | ~F.coalesce(_fits(F.col(f"_k{i}"), F.col(f"_t{i}"), f.dataType), F.lit(True))
    reason = (
        F.when(~F.col("_object"), "unparseable")
        .when(missing_id, "missing_id")
        .when(bad_value, "bad_value")
    )
    return kinds.select("path", "line_no", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


VERSION = "_version"


def versioned_results(results: DataFrame) -> DataFrame:
    """Results as rows of a keyed table: one per resultId, with no feed version yet."""
    order_type = "struct<received_at:timestamp,path:string,line_no:int>"
    return results.dropDuplicates(["resultId"]).select(*FIELDS, F.lit(None).cast(order_type).alias(VERSION))


def feed_versions(parsed_feed: DataFrame) -> DataFrame:
    """Feed lines with a resultId as versioned results rows (version: received_at, path, line_no)."""
    return parsed_feed.where(F.col("resultId").isNotNull()).select(
        *FIELDS, F.struct("received_at", "path", "line_no").alias(VERSION)
    )


def latest_versions(parsed_feed: DataFrame) -> DataFrame:
    """The winning feed version of each resultId (lines without a resultId are ignored)."""
    order = F.struct("received_at", "path", "line_no")
    return (
        parsed_feed.where(F.col("resultId").isNotNull())
        .groupBy("resultId")
        .agg(F.max_by(F.struct(*FIELDS), order).alias("_v"), F.max(order).alias("_order"))
        .select(*[F.col(f"_v.{f}").alias(f) for f in FIELDS], "_order")
    )


def merge_result_corrections(results: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """Upsert: each resultId's latest feed version replaces its row whole; new ids are inserted."""
    winners = latest_versions(parsed_feed).select(*FIELDS)
    base = results.dropDuplicates(["resultId"]).select(*FIELDS)
    kept = base.join(winners.select("resultId"), "resultId", "left_anti")
    return kept.unionByName(winners)


def result_version_history(results: DataFrame, parsed_feed: DataFrame) -> DataFrame:
    """Every version a result has had, numbered, with the time from which and until which it held.

    A result's first version is its row in ``results``; the feed's follow in the order of their
    delivery. A version equal to the one before it in all fields gives no row.
    """
    first = results.dropDuplicates(["resultId"]).select(
        *FIELDS, F.lit(0).alias("delivered"), F.lit(None).cast("timestamp").alias("received_at"),
        F.lit("").alias("path"), F.lit(0).alias("line_no"),
    )
    later = parsed_feed.where(F.col("resultId").isNotNull()).select(
        *FIELDS, F.lit(1).alias("delivered"), "received_at", "path", "line_no"
    )
    order = ["delivered", "received_at", "path", "line_no"]
    versions = with_neighbours(first.unionByName(later), ["resultId"], order, FIELDS)
    same = F.col("previous").isNotNull() & F.col("previous").eqNullSafe(F.struct(*FIELDS))
    held = with_neighbours(
        versions.where(~same).select(*FIELDS, *order), ["resultId"], order, ["received_at"]
    ).withColumn("_order", F.struct("delivered", F.coalesce("received_at", F.timestamp_seconds(F.lit(0))), "path", "line_no"))
    numbers = running_aggregates(held, ["resultId"], ["_order"], {"version": (F.lit(1), "sum")})
    return held.join(numbers, ["resultId", "_order"]).select(
        "resultId", F.col("version").cast("int").alias("version"), F.col("received_at").alias("valid_from"),
        F.col("following.received_at").alias("valid_to"), *FIELDS[1:],
    )


def correction_impact_on_standings(results: DataFrame, parsed_feed: DataFrame, races: DataFrame) -> DataFrame:
    """Drivers whose points, wins or place in a season's championship the corrections change.

    Each figure is given before and after; a side that lacks the driver has NULLs.
    """
    merged = merge_result_corrections(results, parsed_feed).where(F.col("driverId").isNotNull())
    figures = ["points", "wins", "position"]
    before, after = (
        driver_season_standings(rows, races).select("year", "driverId", *[F.col(c).alias(f"{c}_{side}") for c in figures])
        for rows, side in ((results, "before"), (merged, "after"))
    )
    same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in figures]
    return before.join(after, ["year", "driverId"], "full").where(~(same[0] & same[1] & same[2])).select(
        "year", "driverId", *[f"{c}_{side}" for c in figures for side in ("before", "after")]
    )


# Reference SQL (DuckDB, over the delivered tables as views) stating what each
# query returns; the test suite compares the DataFrame jobs with it.

def _field_sql(field: T.StructField) -> str:
    path = f"'$.{field.name}'"
    kind = f"json_type(j, {path})"
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        sql_type = "INTEGER" if isinstance(field.dataType, T.IntegerType) else "BIGINT"
        value = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT') THEN try_cast(j->>{path} AS {sql_type}) END"
    elif isinstance(field.dataType, T.FloatType):
        value = f"CASE WHEN {kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(j->>{path} AS FLOAT) END"
    else:
        value = f"CASE WHEN {kind} <> 'NULL' THEN j->>{path} END"
    return f"CASE WHEN json_type(j) = 'OBJECT' THEN {value} END AS {field.name}"


# ``j`` is the line when it is valid JSON, else NULL, so no JSON function sees invalid text.
_VALID_JSON_SQL = "SELECT *, CASE WHEN json_valid(trim(line)) THEN trim(line) END AS j FROM result_feed"

PARSE_FEED_SQL = (
    "SELECT path, line_no, received_at, "
    + ", ".join(_field_sql(f) for f in schemas.RESULTS.fields)
    + f" FROM ({_VALID_JSON_SQL})"
)

_COLUMNS_SQL = ", ".join(FIELDS)

PARSE_FEED_COLUMNS_SQL = f"SELECT {_COLUMNS_SQL} FROM ({PARSE_FEED_SQL})"

MERGE_RESULT_CORRECTIONS_SQL = f"""
WITH f AS ({PARSE_FEED_SQL}),
v AS (SELECT * FROM f WHERE resultId IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY received_at DESC, path DESC, line_no DESC) = 1),
b AS (SELECT DISTINCT * FROM results)
SELECT {_COLUMNS_SQL} FROM b WHERE resultId NOT IN (SELECT resultId FROM v)
UNION ALL
SELECT {_COLUMNS_SQL} FROM v
"""


def _fits_sql(field: T.StructField) -> str:
    path = f"'$.{field.name}'"
    kind = f"json_type(j, {path})"
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        kinds = "'BIGINT', 'UBIGINT'"
    elif isinstance(field.dataType, T.FloatType):
        kinds = "'BIGINT', 'UBIGINT', 'DOUBLE'"
    else:
        kinds = "'BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR'"
    token = f"({kind} = 'VARCHAR' AND j->>{path} = '\\N')"
    return f"({kind} IS NULL OR {kind} = 'NULL' OR {token} OR {kind} IN ({kinds}))"


QUARANTINE_BAD_FEED_LINES_SQL = f"""
WITH g AS ({_VALID_JSON_SQL}),
c AS (
  SELECT path, line_no, line,
         CASE WHEN coalesce(json_type(j), 'NONE') <> 'OBJECT' THEN 'unparseable'
              WHEN coalesce(json_type(j, '$.resultId'), 'NULL') NOT IN ('BIGINT', 'UBIGINT') THEN 'missing_id'
              WHEN NOT ({' AND '.join(_fits_sql(f) for f in schemas.RESULTS.fields[1:])}) THEN 'bad_value'
         END AS reason
  FROM g)
SELECT path, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""


RESULT_VERSION_HISTORY_SQL = f"""
WITH f AS ({PARSE_FEED_SQL}),
v AS (SELECT {_COLUMNS_SQL}, 0 AS delivered, NULL::TIMESTAMP AS received_at, '' AS path, 0 AS line_no
      FROM (SELECT DISTINCT * FROM results)
      UNION ALL SELECT {_COLUMNS_SQL}, 1, received_at, path, line_no FROM f WHERE resultId IS NOT NULL),
c AS (SELECT *, ROW({_COLUMNS_SQL})::VARCHAR AS own,
             lag(ROW({_COLUMNS_SQL})::VARCHAR) OVER (PARTITION BY resultId ORDER BY delivered, received_at, path, line_no) AS before
      FROM v),
k AS (SELECT * FROM c WHERE before IS NULL OR own <> before)
SELECT resultId,
       (row_number() OVER (PARTITION BY resultId ORDER BY delivered, received_at, path, line_no))::INT AS version,
       received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY resultId ORDER BY delivered, received_at, path, line_no) AS valid_to,
       {', '.join(FIELDS[1:])}
FROM k
"""

CORRECTION_IMPACT_ON_STANDINGS_SQL = f"""
WITH merged AS ({MERGE_RESULT_CORRECTIONS_SQL}),
b AS ({driver_season_standings_sql("results")}),
a AS ({driver_season_standings_sql("(SELECT * FROM merged WHERE driverId IS NOT NULL)")})
SELECT coalesce(b.year, a.year) AS year, coalesce(b.driverId, a.driverId) AS driverId,
       b.points AS points_before, a.points AS points_after, b.wins AS wins_before, a.wins AS wins_after,
       b.position AS position_before, a.position AS position_after
FROM b FULL JOIN a ON a.year = b.year AND a.driverId = b.driverId
WHERE b.points IS DISTINCT FROM a.points OR b.wins IS DISTINCT FROM a.wins OR b.position IS DISTINCT FROM a.position
"""
