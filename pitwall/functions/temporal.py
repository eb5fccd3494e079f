"""Date, clock and lap-time parsing that raises only on request.

Every parser returns NULL for text it cannot read, whether or not ANSI mode is
on, so one malformed row never fails a load over billions of rows; ``or_raise`` is for
loads that must fail instead. Parsing is
exact: a date must be ``yyyy-MM-dd`` naming a real day, a clock must have three
numeric parts forming a valid moment.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitwall.functions.missing import NULL_TOKEN, default_clock

NOT_READABLE = "not a valid date or clock"  # begins the message of a failed strict load
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_STRICT_CLOCK = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
_LAP_TIME = r"^([0-9]{1,2}):([0-5][0-9])\.([0-9]{3})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Parse date text; NULL unless it is exactly ``yyyy-MM-dd`` naming a real calendar day."""
    c = _col(text)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, pattern))


def date_parts(day: Column | str) -> tuple[Column, Column, Column]:
    """Year, month and day of month of a date."""
    d = _col(day)
    return F.year(d), F.month(d), F.dayofmonth(d)


def split_clock(clock: Column | str, delimiter: str = ":") -> Column:
    """Clock text split into its parts (the delimiter is a regular expression)."""
    return F.split(_col(clock), delimiter)


def clock_part(parts: Column, index: int) -> Column:
    """Zero-based element of split clock text; NULL when out of range."""
    return F.get(parts, index)


def clock_parts(clock: Column | str) -> tuple[Column, Column, Column, Column]:
    """Split clock text on ``:`` into hour, minute and second numbers plus a 3-part check.

    Parts are read as numbers with surrounding blanks ignored; a part that is
    not a number is NULL.
    """
    parts = split_clock(clock)
    hour = clock_part(parts, 0).try_cast("int")
    minute = clock_part(parts, 1).try_cast("int")
    second = clock_part(parts, 2).try_cast("decimal(16,6)")
    return hour, minute, second, F.size(parts) == 3


def combine_date_clock(day: Column | str, clock: Column | str) -> Column:
    """Timestamp of the wall-clock ``clock`` on ``day`` in the session time zone.

    A second of exactly 60 is second 0 of the next minute. NULL when the day or clock is NULL, the
    clock does not have exactly three numeric parts, or the moment does not exist (hour 25, minute 60,
    second 61).
    """
    d = _col(day)
    hour, minute, second, three = clock_parts(clock)
    year, month, dom = date_parts(d)
    stamp = F.try_make_timestamp(year, month, dom, hour, minute, second)
    return F.when(three & d.isNotNull() & (second <= 60), stamp)


def race_start(day: Column | str, clock: Column | str) -> Column:
    """Race start: a clock equal to the missing-value token counts as midnight."""
    return combine_date_clock(day, default_clock(clock, NULL_TOKEN))


def clock_on_date(clock: Column | str, anchor: date | str) -> Column:
    """Timestamp of a bare ``HH:mm:ss`` clock on an explicit anchor date."""
    return combine_date_clock(F.lit(anchor).cast("date"), clock)


def or_raise(parsed: Column, text: Column | str, readable: Column | None = None) -> Column:
    """``parsed``, failing the query where ``text`` is there but could not be read.

    NULL and the missing-value token count as missing and stay NULL. ``readable`` is NULL where the
    text cannot be read, if ``parsed`` may be NULL for other reasons too.
    """
    c = _col(text)
    fine = (parsed if readable is None else readable).isNotNull() | c.isNull() | (c == NULL_TOKEN)
    return F.when(fine, parsed).otherwise(F.raise_error(F.concat(F.lit(f"{NOT_READABLE}: "), c)))


def is_strict_clock(clock: Column | str) -> Column:
    """True for exactly ``HH:mm:ss`` with two digits each and a valid time of day."""
    return _col(clock).rlike(_STRICT_CLOCK)


def lap_time_ms(text: Column | str) -> Column:
    """Milliseconds of ``m:ss.SSS`` or ``mm:ss.SSS`` lap-time text; NULL for anything else."""
    c = _col(text)
    minutes = F.regexp_extract(c, _LAP_TIME, 1).cast("bigint")
    seconds = F.regexp_extract(c, _LAP_TIME, 2).cast("bigint")
    millis = F.regexp_extract(c, _LAP_TIME, 3).cast("bigint")
    return F.when(c.rlike(_LAP_TIME), minutes * 60000 + seconds * 1000 + millis)


def completed_years(born: Column | str, on: Column | str) -> Column:
    """Whole years completed from ``born`` to ``on`` (an age)."""
    b, o = _col(born), _col(on)
    had_birthday = (F.month(o) > F.month(b)) | (
        (F.month(o) == F.month(b)) & (F.dayofmonth(o) >= F.dayofmonth(b))
    )
    return (F.year(o) - F.year(b) - F.when(had_birthday, 0).otherwise(1)).cast("int")
