"""The three marts on a hand-built 16-event log, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import GOLDEN, events_frame, tz_frame, zone_sheet

from geomarts.plans import marts
from geomarts.sources.zones import parse_zones

NOW = "2022-06-03 00:00:00"


@pytest.fixture(scope="module")
def inputs(spark):
    return events_frame(spark, GOLDEN), parse_zones(zone_sheet(spark)), tz_frame(spark)


def _t(s):
    return dt.datetime.fromisoformat(s)


def test_user_mart_nearest(inputs):
    events, zones, tz = inputs
    rows = {r.user_id: tuple(r)[1:] for r in marts.user_mart(events, zones, tz, 3, "nearest").collect()}
    assert rows == {
        1: ("Sydney", "Sydney", 2, ["Melbourne", "Melbourne"], _t("2022-06-02 11:00:00")),
        2: ("Sydney", None, 1, ["Sydney"], _t("2022-06-02 12:00:00")),
        3: ("Sydney", None, 1, ["Sydney"], _t("2022-06-02 13:00:00")),
        4: ("Sydney", None, 1, ["Sydney"], _t("2022-06-02 14:00:00")),
        5: ("Newcastle", "Newcastle", None, None, _t("2022-05-29 15:00:00")),
    }


def test_user_mart_drop_removes_unmatched_city(inputs):
    events, zones, tz = inputs
    users = {r.user_id for r in marts.user_mart(events, zones, tz, 3, "drop").collect()}
    assert users == {1, 2, 3, 4}


def test_user_mart_default_uses_canberra(inputs):
    events, zones, tz = inputs
    rows = {r.user_id: r.local_time for r in marts.user_mart(events, zones, tz, 3, "default").collect()}
    assert rows[5] == _t("2022-05-29 15:00:00")


def test_zone_mart(inputs):
    events, zones, _ = inputs
    got = {(r.month, r.week, r.zone_id): tuple(r)[3:] for r in marts.zone_mart(events, zones).collect()}
    n = None
    assert got == {
        (5, 21, 1): (1, 2, n, n, 1, 3, n, n),
        (5, 21, 7): (n, 2, n, 1, n, 2, n, 1),
        (5, 22, 1): (n, 1, n, n, 1, 3, n, n),
        (5, 22, 2): (n, 1, n, n, n, 1, n, n),
        (6, 22, 1): (n, n, 4, n, n, n, 4, n),
        (6, 22, 2): (n, 1, n, n, n, 1, n, n),
    }


def test_friend_mart(inputs):
    events, zones, tz = inputs
    rows = [tuple(r) for r in marts.friend_mart(events, zones, tz, 1.0, NOW).collect()]
    assert rows == [(1, 2, dt.date(2022, 6, 3), 1, _t("2022-06-03 10:00:00"))]


def test_refresh_writes_and_reads_back_all_marts(spark, inputs, scratch):
    events, _, _ = inputs
    log = f"{scratch}/events"
    events.write.partitionBy("date").parquet(log)
    sheet = f"{scratch}/geo.csv"
    zone_sheet(spark).coalesce(1).write.option("header", "true").option("sep", ";").csv(sheet)
    tz_path = f"{scratch}/tz"
    tz_frame(spark).write.parquet(tz_path)
    out = f"{scratch}/marts"
    args = (spark, log, sheet, tz_path, out, "2022-06-02", 7, 3, 1.0, NOW)
    counts = {r.mart: r.rows for r in marts.refresh_marts(*args).collect()}
    assert counts == {"user": 5, "zone": 6, "friend": 1}
    again = {r.mart: r.rows for r in marts.refresh_marts(*args).collect()}
    assert again == counts
