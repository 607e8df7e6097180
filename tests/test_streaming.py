"""Streams resume after a stop, merge late copies, and retract friend pairs."""

from __future__ import annotations

import datetime as dt

from fixtures import event_row, events_frame, tz_frame, zone_sheet

from geomarts.operators import social
from geomarts.operators.located import event_calendar, located_events
from geomarts.operators import activity
from geomarts.sources.zones import parse_zones
from geomarts.streaming import friends
from geomarts.streaming import marts as streams


def _deliver(spark, rows, folder):
    """Append rows to the day-partitioned log, as a new delivery would."""
    events_frame(spark, rows).write.mode("append").partitionBy("date").parquet(folder)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_zone_mart_stream_resumes_and_merges_late_copies(spark, scratch):
    zones = parse_zones(zone_sheet(spark))
    first = [
        event_row("reaction", 1, "2022-05-01 01:00:00", "Perth"),
        event_row("subscription", 2, "2022-05-02 01:00:00", "Darwin", channel=5),
    ]
    # A copy of the first event delivered days later, a new late event, and
    # an event whose clock is a year behind.
    second = [
        event_row("reaction", 1, "2022-05-01 01:00:00", "Perth", delivered="2022-05-05"),
        event_row("message", 3, "2022-05-01 09:00:00", "Perth", to=1, delivered="2022-05-05"),
        event_row("registration", 4, "2021-05-03 01:00:00", "Perth", delivered="2022-05-06"),
    ]
    log, state = f"{scratch}/log", f"{scratch}/state"
    _deliver(spark, first, log)
    streams.zone_mart_stream(spark, log, zones, state).collect()
    _deliver(spark, second, log)
    got = streams.zone_mart_stream(spark, log, zones, state)
    want = activity.zone_mart(event_calendar(located_events(events_frame(spark, first + second), zones)))
    assert _rows(got) == _rows(want)
    # A third call with nothing new changes nothing.
    assert _rows(streams.zone_mart_stream(spark, log, zones, state)) == _rows(want)


def test_last_positions_stream_keeps_latest_time_only(spark, scratch):
    first = [event_row("subscription", 1, "2022-05-02 01:00:00", "Perth", channel=1)]
    second = [
        event_row("registration", 1, "2022-05-01 01:00:00", "Darwin", delivered="2022-05-03"),
        event_row("subscription", 1, "2022-05-02 01:00:00", "Sydney", channel=2, delivered="2022-05-03"),
    ]
    log, state = f"{scratch}/log", f"{scratch}/state"
    _deliver(spark, first, log)
    streams.last_positions_stream(spark, log, state).collect()
    _deliver(spark, second, log)
    got = streams.last_positions_stream(spark, log, state)
    want = social.last_positions(events_frame(spark, first + second))
    assert _rows(got) == _rows(want)
    assert got.count() == 2


def test_friend_candidates_appear_and_are_retracted(spark, scratch):
    zones, tz = parse_zones(zone_sheet(spark)), tz_frame(spark)
    log, state = f"{scratch}/log", f"{scratch}/state"
    near = [
        event_row("subscription", 1, "2022-05-01 01:00:00", (-33.870, 151.210), channel=9),
        event_row("subscription", 2, "2022-05-01 02:00:00", (-33.871, 151.211), channel=9),
        event_row("subscription", 3, "2022-05-01 03:00:00", (-33.872, 151.212), channel=9),
    ]
    _deliver(spark, near, log)
    friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00")
    pairs = {(r.user_left, r.user_right) for r in friends.current_candidates(spark, state).collect()}
    assert pairs == {(1, 2), (1, 3), (2, 3)}
    # Users 1 and 2 start talking, and user 3 moves to Perth.
    later = [
        event_row("message", 2, "2022-05-03 01:00:00", None, to=1),
        event_row("registration", 3, "2022-05-03 02:00:00", "Perth"),
    ]
    _deliver(spark, later, log)
    friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00")
    assert friends.current_candidates(spark, state).count() == 0
    mart = friends.current_friend_mart(spark, state)
    assert mart.count() == 0 and mart.columns == ["user_left", "user_right", "processed_dttm", "zone_id", "local_time"]


def test_friend_mart_snapshot_matches_batch(spark, scratch):
    from geomarts.plans import marts

    zones, tz = parse_zones(zone_sheet(spark)), tz_frame(spark)
    rows = [
        event_row("subscription", 1, "2022-05-01 01:00:00", (-33.870, 151.210), channel=9),
        event_row("subscription", 2, "2022-05-02 02:00:00", (-33.871, 151.211), channel=9),
    ]
    log, state = f"{scratch}/log", f"{scratch}/state"
    _deliver(spark, rows, log)
    friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00", files_per_trigger=1)
    got = friends.current_friend_mart(spark, state)
    want = marts.friend_mart(events_frame(spark, rows), zones, tz, 1.0, "2022-05-10 00:00:00")
    assert _rows(got) == _rows(want) == [(1, 2, dt.date(2022, 5, 10), 1, dt.datetime(2022, 5, 10, 10, 0))]


def test_changelog_snapshots_give_the_same_table(spark, scratch):
    import os

    from pyspark.sql import types as T

    from geomarts.streaming.common import current_rows, latest_rows, maybe_compact, read_changelog, snapshot_path

    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])
    path = f"{scratch}/log"
    for epoch in range(7):
        rows = [(k, epoch * 10 + k) for k in range(epoch % 3, 6, 2)] + [(None, epoch)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        maybe_compact(spark, path, schema, ["k"], epoch, compact_every=2)
        full = latest_rows(read_changelog(spark, path, schema), ["k"])
        assert _rows(current_rows(spark, path, schema, ["k"])) == _rows(full)
    assert sorted(os.listdir(snapshot_path(path))) == ["epoch=2", "epoch=4", "epoch=6"]
    # Replaying an epoch rewrites its snapshot with the same content.
    before = _rows(spark.read.parquet(f"{snapshot_path(path)}/epoch=4"))
    maybe_compact(spark, path, schema, ["k"], 4, compact_every=2)
    assert _rows(spark.read.parquet(f"{snapshot_path(path)}/epoch=4")) == before
    as_of_3 = latest_rows(read_changelog(spark, path, schema).where("epoch <= 3"), ["k"])
    assert _rows(current_rows(spark, path, schema, ["k"], through_epoch=3)) == _rows(as_of_3)


def test_user_mart_stream_applies_late_rows_mid_history(spark, scratch):
    from geomarts.plans import marts

    zones, tz = parse_zones(zone_sheet(spark)), tz_frame(spark)
    first = [event_row("reaction", 1, f"2022-05-0{d} 01:00:00", "Perth") for d in range(1, 6)]
    # Late rows: a trip to Darwin inside the Perth run. Perth still has an
    # event every day, so home stays Perth, and the trip becomes an away
    # visit in the middle of the history.
    late = [
        event_row("reaction", 1, "2022-05-03 05:00:00", "Darwin", delivered="2022-05-08"),
        event_row("reaction", 2, "2022-05-02 01:00:00", "Sydney", delivered="2022-05-08"),
    ]
    log, state = f"{scratch}/log", f"{scratch}/state"
    _deliver(spark, first, log)
    before = streams.user_mart_stream(spark, log, zones, tz, state)
    assert [(r.user_id, r.home_city, r.travel_count) for r in before.collect()] == [(1, "Perth", None)]
    _deliver(spark, late, log)
    got = streams.user_mart_stream(spark, log, zones, tz, state)
    want = marts.user_mart(events_frame(spark, first + late), zones, tz)
    assert _rows(got) == _rows(want)
    after = {r.user_id: (r.home_city, r.travel_array) for r in got.collect()}
    assert after[1] == ("Perth", ["Darwin"]) and after[2] == (None, ["Sydney"])


def test_position_snapshots_keep_the_latest_time_not_the_latest_epoch(spark, scratch):
    from geomarts.streaming.common import current_rows, maybe_compact
    from geomarts.streaming.friends import POSITIONS, SOCIAL_TABLES

    fold = dict((name, f) for name, _, _, f in SOCIAL_TABLES)["positions"]
    path = f"{scratch}/positions"
    t = dt.datetime.fromisoformat
    deltas = [
        [(1, t("2022-05-02 00:00:00"), 1.0, 1.0), (2, t("2022-05-01 00:00:00"), 2.0, 2.0)],
        [(1, t("2022-05-01 00:00:00"), 9.0, 9.0)],  # late row with an older time
        [(2, t("2022-05-03 00:00:00"), 3.0, 3.0), (2, t("2022-05-03 00:00:00"), 4.0, 4.0)],
        [(1, t("2022-05-02 00:00:00"), 5.0, 5.0)],  # another position at the latest time
    ]
    for epoch, rows in enumerate(deltas):
        spark.createDataFrame(rows, POSITIONS).write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
        maybe_compact(spark, path, POSITIONS, ["user_id"], epoch, compact_every=1, fold=fold)
    got = current_rows(spark, path, POSITIONS, ["user_id"], fold=fold)
    assert sorted((r.user_id, r.lat) for r in got.collect()) == [(1, 1.0), (1, 5.0), (2, 3.0), (2, 4.0)]


def test_user_mart_stream_rebuilds_users_once_a_call(spark, scratch):
    import os

    from geomarts.plans import marts

    zones, tz = parse_zones(zone_sheet(spark)), tz_frame(spark)
    rows = [event_row("reaction", 1, f"2022-05-0{d} 01:00:00", "Perth") for d in range(1, 5)]
    log, state = f"{scratch}/log", f"{scratch}/state"
    _deliver(spark, rows, log)
    got = streams.user_mart_stream(spark, log, zones, tz, state, files_per_trigger=2)
    assert _rows(got) == _rows(marts.user_mart(events_frame(spark, rows), zones, tz))
    assert len(os.listdir(f"{state}/checkpoint/commits")) > 2
    written = [path for path, _, files in os.walk(state) if "_SUCCESS" in files and {"home_city"} <= set(spark.read.parquet(path).columns)]
    assert len(written) == 1


def test_friend_pairs_are_updated_once_a_call_and_after_an_interruption(spark, scratch, monkeypatch):
    import os

    import pytest

    zones, tz = parse_zones(zone_sheet(spark)), tz_frame(spark)
    log, state = f"{scratch}/log", f"{scratch}/state"
    near = [
        event_row("subscription", user, f"2022-05-0{user} 01:00:00", (-33.870, 151.210 + user / 1000), channel=9)
        for user in (1, 2, 3)
    ]
    _deliver(spark, near, log)
    friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00", files_per_trigger=1)
    assert friends.current_candidates(spark, state).count() == 3
    assert len(os.listdir(f"{state}/edges")) > 2 and len([f for f in os.listdir(f"{state}/candidates") if "=" in f]) == 1

    def stop(*_):
        raise KeyboardInterrupt

    _deliver(spark, [event_row("message", 2, "2022-05-05 01:00:00", None, to=1)], log)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(friends, "finish_update", stop)
        friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00")
    assert friends.current_candidates(spark, state).count() == 3
    # The events were read by the interrupted call; the next one has no new ones.
    friends.maintain_friends(spark, log, zones, tz, state, "2022-05-10 00:00:00")
    assert {(r.user_left, r.user_right) for r in friends.current_candidates(spark, state).collect()} == {(1, 3), (2, 3)}
    assert friends.current_friend_mart(spark, state).count() == 2
