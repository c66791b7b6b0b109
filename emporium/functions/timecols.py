"""UTC time buckets as column expressions.

All bucketing is done on the epoch-microsecond value of an instant, so the
results are UTC whatever ``spark.sql.session.timeZone`` the caller's
session uses. Everything stays a built-in expression inside whole-stage
codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Exact text form of message timestamps: yyyy-MM-ddTHH:mm:ss.SSS, UTC.
MESSAGE_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"
MESSAGE_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_utc_millis(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS`` text as a UTC instant; null otherwise.

    The text must match the format exactly (three fraction digits, no zone);
    impossible dates such as February 30 also give null.
    """
    t = _col(text)
    return F.when(
        t.rlike(MESSAGE_TS_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("Z")), F.lit(MESSAGE_TS_FORMAT + "X")),
    )


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as a zone-free timestamp."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))


def format_utc_millis(ts: Column | str) -> Column:
    """Format an instant as ``yyyy-MM-ddTHH:mm:ss.SSS`` in UTC."""
    return F.date_format(utc_wall_clock(ts), MESSAGE_TS_FORMAT)


def _floor_micros(ts: Column, unit: int) -> Column:
    micros = F.unix_micros(ts)
    return micros - F.pmod(micros, F.lit(unit))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC clock hour holding an instant."""
    return F.timestamp_micros(_floor_micros(_col(ts), MICROS_PER_HOUR))


def utc_minute_start(ts: Column | str) -> Column:
    """Start of the UTC minute holding an instant."""
    return F.timestamp_micros(_floor_micros(_col(ts), MICROS_PER_MINUTE))


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of day, 0 to 23, of an instant in UTC."""
    return (F.pmod(F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def utc_instant(wall_clock: Column | str) -> Column:
    """Read a zone-free timestamp (or date) as a UTC wall-clock time; returns the instant."""
    local = F.convert_timezone(F.lit("UTC"), F.current_timezone(), _col(wall_clock).cast("timestamp_ntz"))
    return local.cast("timestamp")
