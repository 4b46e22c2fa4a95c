"""Time conversions. Every result is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Access-log time: unpadded day, English month, optional milliseconds, offset.
ACCESS_TIME_FORMAT = "d/MMM/yyyy:HH:mm:ss[.SSS] Z"
# The format alone would also take fractions of one or two digits.
ACCESS_TIME_SHAPE = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{3})? [+-][0-9]{4}\z"
# Client-log time: no zone in the text; the zone is supplied separately.
CLIENT_TIME_FORMAT = "dd.MM.yyyy HH:mm:ss.SSS"
# Time cell of a result-table dump: microseconds and an offset.
DUMP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSZ"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def access_time(s) -> Column:
    """Access-log time with offset to epoch ms; null when not a real time."""
    c = _col(s)
    return F.when(c.rlike(ACCESS_TIME_SHAPE), F.unix_millis(F.try_to_timestamp(c, F.lit(ACCESS_TIME_FORMAT))))


def client_time(s, tz: str = "UTC") -> Column:
    """Zoneless client-log time read in zone ``tz`` to epoch ms.

    The zone is appended to the text and parsed with the pattern, so the
    session time zone plays no part.
    """
    return F.unix_millis(
        F.try_to_timestamp(
            F.concat(_col(s), F.lit(" " + tz)), F.lit(CLIENT_TIME_FORMAT + " VV")
        )
    )


def dump_time(s) -> Column:
    """Dump time with microseconds and offset to epoch ms (microseconds cut)."""
    return F.unix_millis(F.try_to_timestamp(_col(s), F.lit(DUMP_TIME_FORMAT)))


def event_time(ms) -> Column:
    """Epoch milliseconds as a TIMESTAMP usable for windows and watermarks."""
    return F.timestamp_millis(_col(ms))


def utc_date(ts) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def epoch_seconds(ts) -> Column:
    """TIMESTAMP to epoch seconds as DOUBLE (the dashboard's x value)."""
    return F.unix_millis(_col(ts)) / F.lit(1000.0)
