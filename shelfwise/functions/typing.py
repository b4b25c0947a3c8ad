"""Typing of raw text and doubles into the model types.

Invalid dates fail the job instead of turning into NULL, whatever the
session's ANSI setting, because a silently dropped date would change results.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType


def utc_ntz(col: Column) -> Column:
    """A stored UTC instant as a zone-less timestamp showing UTC wall time."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col.cast("timestamp_ntz"))


def utc_instant(value: datetime) -> Column:
    """A literal instant for a zone-less UTC value, comparable with stored load stamps.

    Keeping the stored column bare lets the comparison reach the Parquet scan.
    """
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return F.lit(value)


def money(col: Column, precision: int = 10) -> Column:
    """Double to decimal(p, 2): half up at the second place of its shortest decimal form."""
    return col.cast(DecimalType(precision, 2))


def percent(col: Column) -> Column:
    """Discount percentage as decimal(5,2); a value below 1 stays a (small) percentage."""
    return col.cast(DecimalType(5, 2))


def _fail_when_unparsed(raw: Column, parsed: Column, what: str) -> Column:
    return F.when(raw.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {what}: "), raw))).otherwise(parsed)


def try_iso_date(col: Column) -> Column:
    """ISO year-month-day text, optionally followed by a time; NULL for any other text, spaces included."""
    iso = r"^\d{4}-\d{1,2}-\d{1,2}([T ]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})?)?$"
    return F.when(col.rlike(iso), col.try_cast("date"))


def iso_date(col: Column, what: str = "date") -> Column:
    """Like ``try_iso_date``, but any other text fails the run."""
    return _fail_when_unparsed(col, try_iso_date(col), what)


def try_day_first_date(col: Column) -> Column:
    """Day/month/year text, with or without leading zeros; NULL when invalid."""
    return F.try_to_date(col, "d/M/yyyy")


def day_first_date(col: Column, what: str = "date") -> Column:
    """Day/month/year text, with or without leading zeros (05/03/2020 and 5/3/2020)."""
    return _fail_when_unparsed(col, try_day_first_date(col), what)


def ntz_literal(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
