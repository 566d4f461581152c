"""Number, date and time expressions that never fail the job on dirty input."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rivulet.functions.text import strip_whitespace

# The wall-clock form of event times in the messages.
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column, type_name: str = "int", strip: bool = True) -> Column:
    """Optional sign and decimal digits within range, else NULL. Fractions, 'NA' and '' give NULL."""
    text = strip_whitespace(_col(c)) if strip else _col(c)
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def parse_double(c: str | Column) -> Column:
    """Text with surrounding white space removed, read as a double; NULL when it is not a decimal
    number (so also for 'NaN', 'Infinity' and the suffixed forms '12d' and '7f')."""
    text = strip_whitespace(_col(c))
    return F.when(text.rlike(_DECIMAL_TEXT), text.try_cast("double"))


def celsius_to_fahrenheit(c: str | Column) -> Column:
    """``c * 9 / 5 + 32`` in double precision, evaluated in that order."""
    return _col(c).cast("double") * F.lit(9.0) / F.lit(5.0) + F.lit(32.0)


def thousands(c: str | Column, decimals: int = 2) -> Column:
    """Comma thousands separators and a fixed number of decimals, rounded half-even."""
    return F.format_number(_col(c), decimals)


def date_parts(c: str | Column, prefix: str = "") -> dict[str, Column]:
    """Year, month, day of month and day of year of a date or timestamp column."""
    col = _col(c)
    return {
        f"{prefix}year": F.year(col),
        f"{prefix}month": F.month(col),
        f"{prefix}day": F.dayofmonth(col),
        f"{prefix}day_of_year": F.dayofyear(col),
    }


def parse_event_time(c: str | Column, pattern: str = EVENT_TIME_FORMAT, zone_offset: str = "+0000") -> Column:
    """Wall-clock text in an exact pattern to the instant it names in the given zone (UTC by
    default), whatever the session's time zone; NULL when the text does not fit the pattern."""
    return F.try_to_timestamp(F.concat(_col(c), F.lit(f" {zone_offset}")), F.lit(f"{pattern} Z"))


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_date(c: str | Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_hour_start(c: str | Column) -> Column:
    """The instant truncated to the start of its UTC hour, whatever the session's time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(_col(c)) / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def add_duration(c: str | Column, **duration: float) -> Column:
    """Timestamp plus a fixed duration, e.g. ``add_duration(ts, minutes=5)``."""
    return _col(c) + F.lit(_dt.timedelta(**duration))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def micros_between(later: str | Column, earlier: str | Column) -> Column:
    return F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
