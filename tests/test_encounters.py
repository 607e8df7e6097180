"""Meetings and log rebuilds, on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators.skew import blocked_join
from geomarts.plans import encounters
from geomarts.plans.encounters import user_encounters


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2022-05-{text}")


@pytest.mark.parametrize("rows_per_block", [1, 512])
def test_meetings_at_the_limits(spark, rows_per_block):
    rows = [
        (1, at("01 23:50:00"), 10.0, 180.0),
        (1, at("01 23:50:00"), 10.0, 180.0),
        (2, at("02 00:05:00"), 10.0, -179.995),  # across midnight and the 180th meridian, exactly 15 minutes later
        (3, at("02 00:05:00.000001"), 10.0, 180.0),  # too late for user 1, in time for user 2
        (4, at("01 23:50:00"), 10.0, 179.98),  # over a kilometre away
        (2, at("09 12:00:00"), -40.0, 5.0),
        (1, at("09 12:00:00"), -40.0, 5.0),  # the same moment
        (5, at("09 12:00:00"), float("nan"), 5.0),
        (None, at("09 12:00:00"), -40.0, 5.0),
        (6, None, -40.0, 5.0),
    ]
    events = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, lat double, lon double")
    found = {tuple(r) for r in user_encounters(events, rows_per_block=rows_per_block).collect()}
    assert found == {
        (1, 2, 2, at("02 00:05:00"), at("09 12:00:00")),
        (2, 3, 1, at("02 00:05:00.000001"), at("02 00:05:00.000001")),
    }


def test_an_event_looks_into_few_cells(spark, monkeypatch):
    sizes = []

    def join(left, right, *args):
        sizes.extend((left.count(), right.count()))
        return blocked_join(left, right, *args)

    monkeypatch.setattr(encounters, "blocked_join", join)
    events = spark.range(2000).selectExpr(
        "id AS user_id", "timestampadd(SECOND, id * 977, TIMESTAMP_NTZ'2022-05-01') AS ts", "id % 97 * 0.7 AS lat", "id % 89 * 1.3 AS lon"
    )
    assert user_encounters(events).isEmpty()
    assert sizes[1] == 2000 and sizes[0] < 7 * 2000


def test_rebuild_merges_copies_of_both_id_types(spark, sf_small, scratch):
    events = jobs.geo_events(spark, sf_small).where("event_type = 'message' AND event.message_ts IS NOT NULL").limit(5)
    first, second = dt.date(2022, 5, 1), dt.date(2022, 5, 2)
    sender = F.col("event").withField("message_from", F.col("event.message_from").cast("string"))
    days = [(events, first), (events.withColumn("event", sender), second)]
    for rows, day in days:
        rows.drop("date").write.parquet(f"{scratch}/log/date={day}")
    rebuilt = jobs.rebuild_event_log(spark, f"{scratch}/log")
    expected = events.distinct().withColumn("date", F.to_date(F.coalesce("event.datetime", "event.message_ts")))
    assert rebuilt.schema == events.schema
    assert sorted(map(str, rebuilt.collect())) == sorted(map(str, expected.distinct().collect()))
