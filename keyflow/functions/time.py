"""Time helpers that depend only on epoch values, never on the session zone.

Dates and hours are always UTC here: they are computed from epoch
milliseconds / microseconds with floor division, so a job gives the same
answer whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Timestamps count microseconds in 64 bits.
MAX_TIMESTAMP_MS = (2**63 - 1) // 1000


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ms_to_ts(ms: Column | str) -> Column:
    """Epoch milliseconds to a timestamp instant; null beyond the range of timestamps."""
    value = col_of(ms)
    return F.when(value.between(-MAX_TIMESTAMP_MS, MAX_TIMESTAMP_MS), F.timestamp_millis(value))


def ts_to_ms(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds (floored)."""
    return F.floor(F.unix_micros(col_of(ts)) / F.lit(1000)).cast("long")


def floor_ms(ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the ``size_ms`` bucket holding ``ms``, buckets shifted by ``offset_ms``.

    Floor division (not truncation), so times before the epoch fall into
    the earlier bucket.
    """
    m = col_of(ms)
    return (m - F.pmod(m - F.lit(offset_ms), F.lit(size_ms))).cast("long")


def utc_day_of_ms(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-ms value."""
    return F.date_from_unix_date(F.floor(col_of(ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_day_of_ts(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return utc_day_of_ms(ts_to_ms(ts))


def utc_hour_of_ts(ts: Column | str) -> Column:
    """Epoch-aligned UTC hour holding a timestamp, as a timestamp."""
    micros = F.unix_micros(col_of(ts))
    size = F.lit(MS_PER_HOUR * 1000)
    return F.timestamp_micros(micros - F.pmod(micros, size))


def utc_hour_of_ms(ms: Column | str) -> Column:
    """Epoch-aligned UTC hour holding an epoch-ms value, as a timestamp."""
    return ms_to_ts(floor_ms(ms, MS_PER_HOUR))
