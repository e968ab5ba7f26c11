"""Tumbling time buckets aligned to the Unix epoch.

Computed with integer arithmetic on microseconds, which is exact, independent
of the session time zone, and cheaper than a window() expression in batch
plans. Streaming jobs use window() so the watermark can close state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_SECONDS = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}


def duration_seconds(text: str) -> int:
    """'10 seconds' -> 10, '1 hour' -> 3600, '1 minute' -> 60."""
    amount, unit = text.strip().split()
    return int(amount) * UNIT_SECONDS[unit.lower()]


def bucket_start(ts: Column, duration: str | int) -> Column:
    """Start of the epoch-aligned bucket of ``duration`` that holds ``ts``."""
    seconds = duration if isinstance(duration, int) else duration_seconds(duration)
    step = seconds * 1_000_000
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
