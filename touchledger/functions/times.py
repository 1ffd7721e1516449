"""Arithmetic on timestamps without a time zone (TIMESTAMP_NTZ).

Several Spark functions, such as ``date_trunc`` and ``timestampdiff``, convert these timestamps
through the session time zone, shifting them around DST transitions. The functions in this module
are independent of the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchledger.functions.columns import ColumnOrName, as_column
from touchledger.taxonomy import LOCAL_ZONE

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def wall_clock(moment: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(F.expr(_EPOCH), time)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert epoch microseconds to a TIMESTAMP_NTZ. Inverse of :func:`epoch_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH))


def time_literal(micros: str) -> str:
    """Return the SQL equivalent of :func:`from_epoch_micros`.

    Use this when there are too many literals to build a Column for each.
    """
    return f"timestampadd(MICROSECOND, {micros}, {_EPOCH})"


def floor_time(time: ColumnOrName, step_micros: int) -> Column:
    """Round a timestamp down to a multiple of ``step_micros`` microseconds."""
    micros = epoch_micros(time)
    return from_epoch_micros(micros - F.pmod(micros, F.lit(step_micros)))


def day_of(time: ColumnOrName) -> Column:
    """Return the timestamp's date, without time zone conversion."""
    return as_column(time).cast("date")


def week_of(time: ColumnOrName) -> Column:
    """Return the Monday on or before the timestamp's date."""
    return F.trunc(day_of(time), "week")


def month_of(time: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(time), "month")


def _to_utc(local_micros: Column, zone: str) -> Column:
    return F.unix_micros(F.to_utc_timestamp(F.timestamp_micros(local_micros), zone))


def _to_wall_clock(utc_micros: Column, zone: str) -> Column:
    return F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(utc_micros), zone))


def localize_time(time: ColumnOrName, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local ``time`` in ``zone`` to UTC, or null if it is ambiguous or nonexistent.

    Two candidates are computed using the UTC offsets of the previous and the next day. If they
    differ, a DST transition is near, and exactly one must round-trip to the local time.
    """
    local_micros = epoch_micros(time)
    old_utc, new_utc = (
        _to_utc(local_micros + shift, zone) - shift for shift in (-DAY, DAY)
    )
    old_valid, new_valid = (
        _to_wall_clock(utc, zone) == local_micros for utc in (old_utc, new_utc)
    )
    return from_epoch_micros(
        F.when(
            (old_utc == new_utc) | (old_valid != new_valid), _to_utc(local_micros, zone)
        )
    )


def day_in_zone(utc_time: ColumnOrName, zone: str) -> Column:
    """Return the local date in ``zone`` for a UTC timestamp."""
    if zone == "UTC":
        return day_of(utc_time)
    return day_of(from_epoch_micros(_to_wall_clock(epoch_micros(utc_time), zone)))
