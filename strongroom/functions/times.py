"""Time helpers. The vault stores ``timestamp_ntz`` in UTC, regardless of the session time zone."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_LAG_UNITS = {"day": 86_400, "hour": 3_600, "minute": 60, "second": 1}


def utc(moment: datetime | None = None) -> datetime:
    """Convert ``moment`` (default: now) to naive UTC. Naive input is assumed to be UTC."""
    moment = moment or datetime.now(timezone.utc)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{utc(moment).isoformat()}'")


def parse_lag(text: str) -> timedelta:
    """Parse a lag such as ``1 day`` or ``90 minutes``."""
    match = re.fullmatch(rf"\s*(\d+)\s*({'|'.join(_LAG_UNITS)})s?\s*", text.lower())
    if not match:
        raise ValueError(
            f"cannot read the lag {text!r}; write it like '1 day' or '6 hours'"
        )
    return timedelta(seconds=int(match[1]) * _LAG_UNITS[match[2]])


def hours_since_midnight(date_col: str, moment: str) -> Column:
    """Return the hours from midnight on a date to a timestamp, floored even when negative."""
    return F.datediff(F.col(moment).cast("date"), date_col).cast("long") * 24 + F.hour(
        moment
    )
