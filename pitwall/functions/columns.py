"""Column-level reshaping: projection, struct flattening, in-place derivation, previews."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Pick and order columns; duplicates rows are kept."""
    return df.select(*columns)


def flatten_struct(df: DataFrame, column: str) -> DataFrame:
    """Lift a struct column's fields to top level, at the struct's position.

    A NULL struct gives NULL in every lifted field.
    """
    out: list[Column] = []
    for field in df.schema.fields:
        if field.name == column:
            out.extend(F.col(column).getField(sub.name).alias(sub.name) for sub in field.dataType.fields)
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def derive_columns(df: DataFrame, expressions: Mapping[str, Column | str]) -> DataFrame:
    """Replace or add columns in order; later expressions see earlier results.

    Values may be Columns or SQL expression text.
    """
    for name, expression in expressions.items():
        df = df.withColumn(name, F.expr(expression) if isinstance(expression, str) else expression)
    return df


def preview_rows(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all columns ascending, NULLs first, by default).

    Spark plans ``orderBy`` + ``limit`` as a top-k, so no full sort happens.
    """
    keys = list(order_by) if order_by else list(df.columns)
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)
