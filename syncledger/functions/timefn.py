"""Timestamps: RFC 3339 input text and instants stored as UTC wall-clock values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "1970-01-01 00:00:00"  # as text: a Python datetime would be read in the session zone
RFC3339 = r"(?i)^\d{4}-\d{2}-\d{2}[t ]\d{2}:\d{2}:\d{2}(\.\d+)?(z|[+-]\d{2}:\d{2})$"


def utc_ntz(instant: Column) -> Column:
    """An instant (timestamp with zone) as a zone-less UTC value, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.lit(_EPOCH).cast("timestamp_ntz"))


def is_rfc3339(text: Column) -> Column:
    """True for an RFC 3339 date-time with a zone that names a real instant."""
    return text.rlike(RFC3339) & F.try_to_timestamp(text).isNotNull()


def parse_rfc3339(text: Column) -> Column:
    """RFC 3339 text as a UTC ``timestamp_ntz``; NULL when it is not a valid date-time."""
    return F.when(is_rfc3339(text), utc_ntz(F.try_to_timestamp(text)))


def ntz_micros(ts: Column) -> Column:
    """Microseconds since the epoch of a zone-less timestamp, independent of the session zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), ts)
