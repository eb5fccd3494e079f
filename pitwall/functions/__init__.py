"""Column functions: missing values, dates and clocks, reshaping."""

from pitwall.functions.columns import derive_columns, flatten_struct, preview_rows, project_columns
from pitwall.functions.missing import (
    MIDNIGHT,
    NO_RECORD,
    NULL_TOKEN,
    default_clock,
    default_null,
    fill_numeric,
    label_sentinel,
)
from pitwall.functions.temporal import (
    clock_on_date,
    combine_date_clock,
    completed_years,
    is_strict_clock,
    lap_time_ms,
    parse_date,
    race_start,
)

__all__ = [
    "derive_columns", "flatten_struct", "preview_rows", "project_columns",
    "MIDNIGHT", "NO_RECORD", "NULL_TOKEN", "default_clock", "default_null", "fill_numeric",
    "label_sentinel", "clock_on_date", "combine_date_clock", "completed_years",
    "is_strict_clock", "lap_time_ms", "parse_date", "race_start",
]
