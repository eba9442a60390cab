"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``timestampdiff``, ``unix_timestamp`` and ``date_format`` all use that zone, so they shift times that fall in a DST gap.
"""

from __future__ import annotations

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def seconds_between(start: str, end: str) -> str:
    """Compute ``end`` minus ``start`` in seconds, as an exact decimal."""
    return f"CAST({end} - {start} AS DECIMAL(18, 6))"


def as_utc_instant(wall_clock: str) -> str:
    """Convert a ``TIMESTAMP_NTZ`` to an instant (``TIMESTAMP``), interpreting it as UTC."""
    return f"timestamp_micros(bigint({seconds_between(EPOCH, wall_clock)} * 1000000))"


def utc_wall_clock(instant: str) -> str:
    """Convert an instant (``TIMESTAMP``) to a ``TIMESTAMP_NTZ`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({instant}), {EPOCH})"
