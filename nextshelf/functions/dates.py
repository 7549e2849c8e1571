"""Date arithmetic on local timestamps, independent of the session time zone and the current time."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr, lit, trunc, unix_date

DateLike = str | date


def to_timestamp_ntz(value: DateLike | None) -> Column:
    """Convert a date, datetime or ISO string to a `timestamp_ntz` literal. None becomes null."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def days_interval(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return expr(f"INTERVAL {int(count)} DAYS")


def in_time_range(
    column: str, start: DateLike | None = None, end: DateLike | None = None
) -> Column:
    """Check `start <= column < end`. None means unbounded; nulls match only if both bounds are None."""
    condition = lit(True)
    if start is not None:
        condition &= col(column) >= to_timestamp_ntz(start)
    if end is not None:
        condition &= col(column) < to_timestamp_ntz(end)
    return condition


def month_start(column: str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(col(column).cast("date"), "month")


def week_start(column: str) -> Column:
    """Truncate a timestamp to the Monday on or before it."""
    return trunc(col(column).cast("date"), "week")


def epoch_day(column: str) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(col(column).cast("date"))


def days_until(column: str, end_date: DateLike) -> Column:
    """Return the number of calendar days from the date in `column` to `end_date`."""
    return datediff(to_timestamp_ntz(end_date).cast("date"), col(column).cast("date"))


def split_into_periods(
    boundaries: Sequence[DateLike],
) -> list[tuple[DateLike | None, DateLike | None]]:
    """Return the (start, end) periods defined by ascending `boundaries`. The first and last are open-ended."""
    return list(zip((None, *boundaries), (*boundaries, None)))
