"""Helpers for UTC ``timestamp_ntz`` columns. None depend on the session time zone or the current time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradequay.days import ONE_DAY, DayRange, ds_of
from tradequay.functions.choices import all_of
from tradequay.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_STRICT_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def start_of_day(day: date) -> Column:
    """Return a timestamp literal for midnight at the start of ``day``."""
    return F.expr(f"TIMESTAMP_NTZ '{day.isoformat()} 00:00:00'")


def timestamp_in_range(time: ColumnOrName, date_range: DayRange) -> Column:
    """Check whether a timestamp is in the date range, using simple comparisons to allow predicate pushdown."""
    time = as_column(time)
    conditions = [time.isNotNull()]
    if date_range.first:
        conditions.append(time >= start_of_day(date_range.first))
    if date_range.last:
        conditions.append(time < start_of_day(date_range.last + ONE_DAY))
    return all_of(conditions)


def ds_in_range(ds: ColumnOrName, date_range: DayRange) -> Column:
    """Check whether a ``yyyyMMdd`` date key is in the date range."""
    ds = as_column(ds)
    conditions = []
    if date_range.first:
        conditions.append(ds >= ds_of(date_range.first))
    if date_range.last:
        conditions.append(ds <= ds_of(date_range.last))
    return all_of(conditions)


def day_key(time: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyyMMdd`` date key."""
    return F.date_format(F.to_date(as_column(time)), "yyyyMMdd")


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp as a ``yyyy-MM`` month key."""
    return F.date_format(F.to_date(as_column(time)), "yyyy-MM")


def truncate_to_seconds(time: ColumnOrName) -> Column:
    """Drop the fractional seconds from a timestamp."""
    time = as_column(time)
    return time - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), time) % 1)


def format_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return truncate_to_seconds(time).cast("string")


def from_epoch_micros(
    micros: ColumnOrName, cut_to_seconds: int | None = None
) -> Column:
    """Convert epoch microseconds to a timestamp, optionally floored to a multiple of ``cut_to_seconds`` seconds."""
    micros = as_column(micros)
    if cut_to_seconds:
        micros = F.try_subtract(
            micros, F.pmod(micros, F.lit(cut_to_seconds * MICROS_PER_SECOND))
        )
    return F.timestamp_add("MICROSECOND", micros, start_of_day(date(1970, 1, 1)))


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a whole-second timestamp. Carriers' "not yet" sentinels, 0 and -1, become null."""
    millis = as_column(millis)
    return from_epoch_micros(
        F.when(millis > 0, F.try_multiply(millis, F.lit(1000))), cut_to_seconds=1
    )


def parse_strict_timestamp(text: ColumnOrName) -> Column:
    """Trim and parse a timestamp in exactly ``yyyy-MM-dd HH:mm:ss`` format. Invalid input returns null."""
    text = F.trim(as_column(text))
    return F.when(text.rlike(_STRICT_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def _elapsed_time(start: ColumnOrName, end: ColumnOrName, unit_seconds: int) -> Column:
    """Return elapsed units to two decimal places. Integer thousandths of a unit are enough to round correctly."""
    thousandth_interval = F.expr(f"INTERVAL '{unit_seconds / 1000}' SECOND")
    return (
        F.call_function("div", as_column(end) - as_column(start), thousandth_interval)
        * F.expr("0.001")
    ).cast("decimal(18,2)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the hours from ``start`` to ``end``, rounded half up to two decimal places, or null if either is null."""
    return _elapsed_time(start, end, SECONDS_PER_HOUR)


def days_since(start: ColumnOrName, as_of: date) -> Column:
    """Return the days from ``start`` to the beginning of ``as_of``, to two decimal places, or 0 if negative or null."""
    return F.greatest(
        _elapsed_time(start, start_of_day(as_of), SECONDS_PER_DAY), F.lit(0)
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the days from ``start`` to ``end`` as an unrounded double."""
    return (as_column(end) - as_column(start)).cast("decimal(20,6)").cast(
        "double"
    ) / SECONDS_PER_DAY
