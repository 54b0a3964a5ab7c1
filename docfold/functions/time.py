"""Time conversions that never depend on the session time zone.

Source times are UTC wall-clock values held as ``timestamp_ntz``. On a log they
travel as epoch milliseconds, and the document store keeps three of them as
calendar days. Every conversion here works on zone-free types, so the same job
gives the same answer whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docfold.functions.columns import as_col

MILLIS_PER_DAY = 86_400_000
MILLIS_PER_HOUR = 3_600_000


def epoch_ntz() -> Column:
    """1970-01-01 00:00:00 as a zone-free timestamp."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def to_epoch_millis(c) -> Column:
    """Milliseconds from the epoch to a ``timestamp_ntz`` read as UTC.

    ``unix_millis`` only takes zoned timestamps, and casting first would shift
    the value by the session offset, so the difference is taken on NTZ values.
    """
    return F.timestamp_diff("MILLISECOND", epoch_ntz(), as_col(c))


def epoch_millis_to_timestamp(c) -> Column:
    """Epoch milliseconds back to a UTC wall-clock ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", as_col(c), epoch_ntz())


def epoch_millis_to_date(c) -> Column:
    """The UTC calendar day holding an epoch millisecond.

    Rounds toward minus infinity, so -1 ms is 1969-12-31.
    """
    return F.date_from_unix_date(F.floor(as_col(c) / F.lit(MILLIS_PER_DAY)).cast("int"))


def timestamp_to_day(c) -> Column:
    """Calendar day of a UTC wall-clock time (zone-free cast)."""
    return as_col(c).cast("date")


def day_start(c) -> Column:
    """Midnight UTC of a date, as ``timestamp_ntz``."""
    return as_col(c).cast("timestamp_ntz")


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a fraction; negative when end is earlier."""
    return F.timestamp_diff("MICROSECOND", as_col(start), as_col(end)) / F.lit(3_600_000_000.0)


def shift_time(c, unit: str, amount) -> Column:
    """Add ``amount`` of ``unit`` (DAY, HOUR, ...) to a timestamp, keeping its type.

    Unlike ``date_add`` this keeps the time of day.
    """
    quantity = F.lit(amount) if isinstance(amount, int) else as_col(amount)
    return F.timestamp_add(unit.upper(), quantity, as_col(c))


def ntz_literal(value) -> Column:
    """A UTC wall-clock literal from a string or ``datetime``."""
    return F.lit(str(value)).cast("timestamp_ntz")
