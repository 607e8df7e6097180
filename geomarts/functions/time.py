"""Column expressions for event times, calendars and local wall-clock time.

Event times are UTC wall-clock values stored as ``timestamp_ntz``, so results
never depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(event: str = "event") -> Column:
    """Time of an event: its ``datetime`` field, else its ``message_ts`` field."""
    return F.coalesce(F.col(f"{event}.datetime"), F.col(f"{event}.message_ts"))


def local_time(ts: Column | str, tz: Column | str) -> Column:
    """Wall-clock time in zone ``tz`` of the UTC instant ``ts``, daylight saving included.

    The result stays ``timestamp_ntz``; a null time or zone gives null.
    """
    ts_c = F.col(ts) if isinstance(ts, str) else ts
    tz_c = F.col(tz) if isinstance(tz, str) else tz
    return F.convert_timezone(F.lit("UTC"), tz_c, ts_c)


def calendar_columns(ts: Column | str) -> dict[str, Column]:
    """UTC calendar keys of a time: day, year, month and ISO-8601 week number."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return {
        "day": F.to_date(c),
        "year": F.year(c),
        "month": F.month(c),
        "week": F.weekofyear(c),
    }


def instant_literal(now: dt.datetime | str | None) -> Column:
    """The processing instant as a UTC ``timestamp_ntz``; the current time when ``now`` is None."""
    if now is None:
        # The session-local wall clock of the current instant, moved to UTC.
        return F.convert_timezone(
            F.current_timezone(), F.lit("UTC"), F.current_timestamp().cast("timestamp_ntz")
        )
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    # A text literal casts to timestamp_ntz without consulting any time zone.
    return F.lit(now.isoformat(sep=" ")).cast("timestamp_ntz")
