"""Column expressions for timestamp arithmetic, time zone conversion and calendar fields.

These expressions are independent of the session time zone. Spark's ``hour``, ``to_date``,
``date_trunc`` and interval arithmetic all depend on it, so epoch arithmetic is used instead. A
wall-clock time (``wall_time``) is represented as the timestamp with the same date and time in UTC.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
LOCAL_ZONE = "Europe/Helsinki"

HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
MINUTE_MICROS = 60_000_000
HOUR_MICROS = 3_600_000_000

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal, treating a naive datetime as UTC."""
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc))


def epoch_hour(times: Column | str) -> Column:
    """Return the number of hours from the Unix epoch to ``times``, rounded down."""
    return F.floor(F.unix_seconds(times) / HOUR_SECONDS)


def from_epoch_hour(hour: Column) -> Column:
    """Return the start timestamp of an epoch hour."""
    return F.timestamp_seconds(hour * HOUR_SECONDS)


def hour_start(times: Column | str) -> Column:
    """Truncate ``times`` to the start of its UTC hour."""
    return from_epoch_hour(epoch_hour(times))


def nearest_hour(times: Column | str) -> Column:
    """Round to the nearest UTC hour, with ties rounded to the even hour."""
    tie_break = F.pmod(epoch_hour(times), F.lit(2))
    shifted_micros = F.unix_micros(times) + (HOUR_MICROS // 2 - 1) + tie_break
    return hour_start(F.timestamp_micros(shifted_micros))


def add_hours(times: Column | str, hours: int) -> Column:
    """Add elapsed hours to a timestamp, regardless of daylight saving time (DST) transitions."""
    return F.timestamp_micros(F.unix_micros(times) + hours * HOUR_MICROS)


def add_minutes(times: Column | str, minutes: Column) -> Column:
    """Add elapsed minutes to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(times) + minutes.cast("bigint") * MINUTE_MICROS
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional hours, negative if ``end`` precedes ``start``."""
    return (F.unix_micros(end) - F.unix_micros(start)) / HOUR_MICROS


def utc_to_wall(times: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to wall-clock time in ``zone``."""
    if zone == UTC:
        return F.col(times) if isinstance(times, str) else times
    return F.from_utc_timestamp(times, zone)


def is_nonexistent_time(wall_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return whether a wall-clock time falls in the spring-forward DST gap."""
    return utc_to_wall(F.to_utc_timestamp(wall_time, zone), zone) != wall_time


def is_ambiguous_time(wall_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Return whether a wall-clock time occurs twice due to a one-hour fall-back DST transition."""
    return (
        utc_to_wall(add_hours(F.to_utc_timestamp(wall_time, zone), 1), zone)
        == wall_time
    )


def wall_to_utc(wall_time: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a wall-clock time in ``zone`` to a UTC timestamp.

    Ambiguous times map to two instants, so they become null. Nonexistent times resolve to the
    instant of the DST transition.
    """
    dst_transition = F.to_utc_timestamp(hour_start(wall_time), zone)
    return F.when(is_nonexistent_time(wall_time, zone), dst_transition).when(
        ~is_ambiguous_time(wall_time, zone), F.to_utc_timestamp(wall_time, zone)
    )


def wall_from_ntz(timestamp_ntz: Column) -> Column:
    """Convert a ``timestamp_ntz`` to this module's wall-clock representation."""
    return F.timestamp_seconds(
        (timestamp_ntz - F.expr(_EPOCH_NTZ)).cast("decimal(18, 6)")
    )


def wall_to_ntz(wall_time: Column | str) -> Column:
    """Convert a wall-clock time to a ``timestamp_ntz``."""
    return F.expr(_EPOCH_NTZ) + F.unix_micros(wall_time) * F.expr(
        "INTERVAL 1 MICROSECOND"
    )


def date_of(times: Column | str, zone: str = UTC) -> Column:
    """Return the calendar date of a timestamp in ``zone``."""
    epoch_day = F.floor(F.unix_seconds(utc_to_wall(times, zone)) / DAY_SECONDS)
    return F.date_from_unix_date(epoch_day.cast("int"))


def hour_of(times: Column | str, zone: str = UTC) -> Column:
    """Return the hour of the day (0 to 23) in ``zone``."""
    return F.pmod(epoch_hour(utc_to_wall(times, zone)), F.lit(24)).cast("int")


def weekday_of(times: Column | str, zone: str = UTC) -> Column:
    """Return the ISO weekday (Monday is 1, Sunday is 7) in ``zone``."""
    return F.weekday(date_of(times, zone)) + 1


def month_of(times: Column | str, zone: str = UTC) -> Column:
    """Return the month (1 to 12) in ``zone``."""
    return F.month(date_of(times, zone))


def iso_week_of(times: Column | str, zone: str = UTC) -> Column:
    """Return the ISO week number (1 to 53) in ``zone``."""
    return F.weekofyear(date_of(times, zone))


def day_start(day: Column | str, zone: str = UTC) -> Column:
    """Return the UTC timestamp at which a date begins in ``zone``."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY_SECONDS)
    return midnight if zone == UTC else F.to_utc_timestamp(midnight, zone)


def hours_in_day(day: Column | str, zone: str = UTC) -> Column:
    """Return the number of hours in a day in ``zone``: 24, or 23 or 25 on DST transition days."""
    return hours_between(
        day_start(day, zone), day_start(F.date_add(day, 1), zone)
    ).cast("int")
