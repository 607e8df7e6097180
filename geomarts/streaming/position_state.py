"""Per-user state of the last-positions stream, run inside Python workers.

The module needs only pandas. It is registered with cloudpickle to travel by
value, so executors run it whether or not this package is installed there.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming.state import GroupState


def track_last_positions(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Keep one user's positions at their latest time; emit the set when it changes."""
    best, points = None, set()
    if state.exists:
        best, lats, lons = state.get
        points = set(zip(lats, lons))
    changed = False
    for pdf in batches:
        if pdf.empty:
            continue
        top = int(pdf["ts_us"].max())
        if best is None or top > best:
            best, points, changed = top, set(), True
        if top == best:
            at = pdf[pdf["ts_us"] == best]
            fresh = set(zip(at["lat"].tolist(), at["lon"].tolist())) - points
            if fresh:
                points |= fresh
                changed = True
    if changed:
        ordered = sorted(points)
        state.update((best, [p[0] for p in ordered], [p[1] for p in ordered]))
        yield pd.DataFrame(
            {
                "user_id": [key[0]] * len(ordered),
                "ts_us": [best] * len(ordered),
                "lat": [p[0] for p in ordered],
                "lon": [p[1] for p in ordered],
            }
        )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
