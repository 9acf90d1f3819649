"""Stable sensor identities.

A newly detected sensor needs an identity that a retried or replayed task
reproduces exactly, so it is derived from where and when the sensor was first
seen (gateway, pin, cycle) instead of being drawn at random.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F


def sensor_uuid(gateway_id, pin, cycle_no) -> Column:
    """36-character lower-case hex id, grouped 8-4-4-4-12, from gateway, pin and cycle."""
    parts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string")
             for c in (gateway_id, pin, cycle_no)]
    h = F.md5(F.concat_ws(":", F.lit("sensor"), *parts))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def sensor_uuid_text(gateway_id: int, pin: int, cycle_no: int) -> str:
    """Python twin of :func:`sensor_uuid`, for code that folds state in Python."""
    h = hashlib.md5(f"sensor:{gateway_id}:{pin}:{cycle_no}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-{h[12:16]}-{h[16:20]}-{h[20:]}"
