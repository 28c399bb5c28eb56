"""Date and time helpers on Columns.

Landed times are text in several formats.  ``parse_timestamp`` tries each
format in order and keeps the first that matches the whole text and names a
real calendar time; anything else becomes null instead of failing the job.
The value comes from ``to_timestamp_ntz`` so it is independent of the
session time zone; ``try_to_timestamp`` is only the guard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Formats seen in the landed tables, most common first.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd-MMM-yyyy")
TIMESTAMP_FORMATS = ("yyyy-MM-dd HH:mm:ss", "MM/dd/yyyy hh:mm a")


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_timestamp(col, formats: Sequence[str]) -> Column:
    """First format of ``formats`` that parses the whole text, as a timestamp without time zone."""
    c = _c(col)
    tries = [
        F.when(F.try_to_timestamp(c, F.lit(fmt)).isNotNull(), F.to_timestamp_ntz(c, F.lit(fmt)))
        for fmt in formats
    ]
    return tries[0] if len(tries) == 1 else F.coalesce(*tries)


def parse_date(col, formats: Sequence[str]) -> Column:
    """Like :func:`parse_timestamp`, reduced to a date."""
    return F.to_date(parse_timestamp(col, formats))


def floor_time(col, grain: str = "day") -> Column:
    """Floor a date or timestamp to its ``day`` or ``month`` (as a date)."""
    c = F.to_date(_c(col))
    if grain == "day":
        return c
    if grain == "month":
        return F.trunc(c, "month")
    if grain == "year":
        return F.trunc(c, "year")
    raise ValueError(f"unknown grain {grain!r}")


def calendar_parts(col) -> dict[str, Column]:
    """Year, month, day, English weekday name and ISO-8601 week of a date."""
    c = _c(col)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "weekday": F.date_format(c, "EEEE"),
        "week": F.weekofyear(c),
    }


def elapsed_days(start, end) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, floored (23:00 on the 1st to 01:00 on the 5th is 3)."""
    micros = F.timestamp_diff("MICROSECOND", _c(start), _c(end))
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def format_date(col, pattern: str = "yyyy-MM-dd") -> Column:
    """Date or timestamp rendered as text."""
    return F.date_format(_c(col), pattern)


def decade_label(year_col) -> Column:
    """1987 becomes ``'1980s'``."""
    y = _c(year_col)
    return F.concat((F.floor(y / 10) * 10).cast("string"), F.lit("s"))
