"""Time expressions.  The session is pinned to UTC, so buckets are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "1970-01-01 00:00:00"
HOUR_MS = 3_600_000
MAX_EPOCH_MS = (2**63 - 1) // 1000  # timestamps hold microseconds in 64 bits


def epoch_ms_to_timestamp(col: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond.

    Null for a time that no timestamp can hold, such as one sent in nanoseconds."""
    ms = F.col(col) if isinstance(col, str) else col
    return F.when(ms.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(ms))


def hour_bucket(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``; buckets are [start, start + 1h)."""
    return F.date_trunc("hour", F.col(ts) if isinstance(ts, str) else ts)


def minute_bucket(ts: Column | str) -> Column:
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)


def stamp_ingested_at(now: Column | None = None) -> Column:
    """Load time to the whole second (the current batch time by default)."""
    return F.date_trunc("second", now if now is not None else F.current_timestamp())


def epoch_timestamp() -> Column:
    """1970-01-01 00:00:00, the high-water mark of an empty table."""
    return F.to_timestamp(F.lit(EPOCH))


def ingest_lag_ms(ingested_at: Column | str, epoch_ms: Column | str) -> Column:
    """Milliseconds between a trade's time and its landing."""
    ing = F.col(ingested_at) if isinstance(ingested_at, str) else ingested_at
    ms = F.col(epoch_ms) if isinstance(epoch_ms, str) else epoch_ms
    return F.unix_millis(ing) - ms
