"""Next-row lookup along each key's time order that stays balanced under skew.

A plain ``lead`` over ``Window.partitionBy(user)`` sends all rows of a user to
one task; an automated account that sends a large share of all rows would then
serialise the job. Here each key's rows are split into time buckets: ``lead``
runs inside each (key, bucket), and the row that ends a bucket takes the first
row of the key's next non-empty bucket, found by a second, much smaller window
over one summary row per (key, bucket). The second window holds at most one
row per bucket of the key's time span, however many rows the key has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: F.Column, unit: str) -> F.Column:
    """A number that grows with the wall-clock ``timestamp_ntz`` value, one per hour or day.

    Built from the calendar day and the hour of the value itself, so it does
    not depend on the session time zone.
    """
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    if unit == "day":
        return day
    if unit == "hour":
        return day * 24 + F.hour(ts)
    raise ValueError(f"unknown bucket unit {unit!r}; expected 'hour' or 'day'")


def with_next(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    tiebreak: str,
    values: Sequence[str],
    bucket: str = "hour",
) -> DataFrame:
    """Add ``next_<v>`` for each value column: that column on the key's next row.

    Rows are ordered by (``ts``, ``tiebreak``), which must be unique within a
    key and non-null. The last row of a key gets nulls. ``bucket`` is
    ``"hour"`` or ``"day"`` and sets the granularity of the split.
    """
    keys = list(keys)
    payload = list(dict.fromkeys([ts, tiebreak, *values]))
    b = "_bucket"
    rows = df.withColumn(b, time_bucket(F.col(ts), bucket))
    inner = Window.partitionBy(*keys, b).orderBy(F.col(ts), F.col(tiebreak))
    rows = rows.withColumn("_next_in", F.lead(F.struct(*payload)).over(inner))
    heads = rows.groupBy(*keys, b).agg(F.min(F.struct(*payload)).alias("_head"))
    outer = Window.partitionBy(*keys).orderBy(F.col(b))
    heads = heads.select(*keys, b, F.lead("_head").over(outer).alias("_next_head"))
    joined = rows.join(heads, [*keys, b], "left")
    nxt = F.coalesce(F.col("_next_in"), F.col("_next_head"))
    return joined.withColumns({f"next_{v}": nxt[v] for v in values}).drop(
        b, "_next_in", "_next_head"
    )
