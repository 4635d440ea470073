"""Calendar parts that do not depend on the session time zone.

Epoch seconds are turned into UTC days with integer arithmetic, and wall-clock
timestamps without a zone (``timestamp_ntz``) are handled as stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.numeric import ColumnOrName, _col, half_away_ratio


def epoch_utc_date(epoch_seconds: ColumnOrName) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    days = F.floor(_col(epoch_seconds) / 86400).cast("int")
    return F.date_from_unix_date(days)


def epoch_utc_year(epoch_seconds: ColumnOrName) -> Column:
    """UTC calendar year of an epoch-seconds value: 2020-12-31T23:59:59Z is 2020."""
    return F.year(epoch_utc_date(epoch_seconds))


def wallclock_seconds(ts: ColumnOrName) -> Column:
    """Whole seconds of a ``timestamp_ntz`` wall-clock value since 1970-01-01 00:00:00 of
    the same clock.  ``unix_timestamp`` reads a value without a zone as UTC, so no session
    time zone is involved."""
    return F.unix_timestamp(_col(ts))


def duration_seconds(start: ColumnOrName, end: ColumnOrName) -> Column:
    """end - start in whole seconds of the stored wall-clock values (may be 0 or negative).

    Both sides must be ``timestamp_ntz``; the difference is taken on the wall clock, never
    through a time zone, so a drive across a daylight-saving change is not shifted.
    """
    return wallclock_seconds(end) - wallclock_seconds(start)


def duration_minutes(start: ColumnOrName, end: ColumnOrName, dp: int | None = 1) -> Column:
    """Whole-second difference divided by 60, rounded half away from zero to ``dp``
    (exactly, from the integer seconds); ``dp=None`` keeps the unrounded double."""
    if dp is None:
        return duration_seconds(start, end) / 60.0
    if isinstance(start, str) and isinstance(end, str):
        secs = f"unix_timestamp(`{end}`) - unix_timestamp(`{start}`)"
        return half_away_ratio(secs, "60", dp, wide=False)
    return half_away_ratio(duration_seconds(start, end), F.lit(60), dp, wide=False)


def wallclock_date(ts: ColumnOrName) -> Column:
    """Calendar day of a wall-clock timestamp."""
    return F.to_date(_col(ts).cast("timestamp_ntz"))


def month_start(c: ColumnOrName) -> Column:
    """First day of the calendar month of a date or wall-clock timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def wallclock_as_utc_instant(ts: ColumnOrName) -> Column:
    """Read a stored wall-clock value as if it were UTC and return that ``timestamp`` instant."""
    return F.timestamp_seconds(wallclock_seconds(ts))
