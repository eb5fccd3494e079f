"""Missing-value handling.

Raw deliveries spell "missing" in several ways: SQL NULL, the two-character
token ``\\N`` and, after cleaning, 0 or the label ``Sin registro``. Each helper
touches exactly one spelling so that NULL and ``\\N`` never get confused, and
each is idempotent: applying it twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The token raw files use for a missing value: backslash followed by N.
NULL_TOKEN = "\\N"
# Label the silver layer gives to a missing time or code ("no record").
NO_RECORD = "Sin registro"
# Clock used for a race whose start time is the missing-value token.
MIDNIGHT = "00:00:00"


def label_sentinel(
    df: DataFrame,
    columns: Iterable[str],
    sentinel: str = NULL_TOKEN,
    label: str = NO_RECORD,
) -> DataFrame:
    """Replace a value exactly equal to ``sentinel`` by ``label`` in the named columns.

    NULL stays NULL; padded or differently cased variants are left alone.
    """
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(sentinel), F.lit(label)).otherwise(F.col(c)) for c in columns}
    )


def default_clock(column: Column | str, sentinel: str = NULL_TOKEN, default: str = MIDNIGHT) -> Column:
    """Turn an exact ``sentinel`` clock text into ``default`` so it can be parsed."""
    c = F.col(column) if isinstance(column, str) else column
    return F.when(c == F.lit(sentinel), F.lit(default)).otherwise(c)


def default_null(column: Column | str, value) -> Column:
    """Replace NULL in one column with a literal."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(value))


def fill_numeric(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL (and NaN in float columns) with ``value`` in every numeric column."""
    return df.na.fill(value)
