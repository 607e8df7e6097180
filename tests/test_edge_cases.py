"""One test per tricky rule: distances, ties, streaks, calendars, time zones, scans."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from fixtures import event_row, events_frame, tz_frame, zone_sheet
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators import activity, mobility, social
from geomarts.operators.located import event_calendar, located_events
from geomarts.operators.nearest import nearest_zone
from geomarts.operators.timezones import zone_timezones, zone_tz_match, zone_tz_resolution
from geomarts.plans import marts
from geomarts.sources.events import read_events_by_event_time, read_events_window
from geomarts.sources.zones import parse_zones


def _km(spark, a, b):
    df = spark.createDataFrame([tuple(float(x) for x in (*a, *b))], "lat1 double, lon1 double, lat2 double, lon2 double")
    return df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0]


def test_distances(spark):
    assert _km(spark, (-33.87, 151.21), (-37.81, 144.96)) == pytest.approx(713.377, abs=1e-3)
    assert _km(spark, (0, 0), (1, 0)) == pytest.approx(111.195, abs=1e-3)
    assert _km(spark, (0, 0), (0, 180)) == pytest.approx(20015.087, abs=1e-3)
    assert _km(spark, (0, 179.999), (0, -179.999)) == pytest.approx(0.222, abs=1e-3)


def test_null_coordinate_gives_null_distance(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "lat1 double, lon1 double, lat2 double, lon2 double")
    assert df.select(haversine_km("lat1", "lon1", "lat2", "lon2")).first()[0] is None


def test_zone_with_null_centre_is_never_chosen(spark):
    zones = parse_zones(zone_sheet(spark, [("1", "A", "0,0", "0,0"), ("2", "B", "0,0", None)]))
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    assert [r.zone_id for r in nearest_zone(pts, zones).collect()] == [1]


def test_equidistant_point_takes_lowest_id_or_all_ties(spark):
    zones = parse_zones(zone_sheet(spark, [("5", "A", "0", "1"), ("3", "B", "0", "-1")]))
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lon double")
    assert [r.zone_id for r in nearest_zone(pts, zones).collect()] == [3]
    ties = sorted(r.zone_id for r in nearest_zone(pts, zones, keep_ties=True).collect())
    assert ties == [3, 5]


@pytest.mark.parametrize("n_zones", [3, 20_500])
def test_nearest_zone_equals_brute_force_for_few_and_many_zones(spark, n_zones):
    centres = [(i, -80 + (i * 7.13) % 160, -180 + (i * 11.37) % 360) for i in range(1, n_zones + 1)]
    zones = spark.createDataFrame([(i, f"Z{i}", a, o) for i, a, o in centres], "zone_id int, city string, lat double, lon double")
    spots = [(-30.0 + i * 2.37, 120.0 - i * 14.91) for i in range(20)] + [(None, 5.0), (5.0, None), (None, None)]
    spots += [(90.0, 0.0), (-90.0, 180.0), (0.0, 180.0), (-12.3, -180.0), (45.0, 359.9), (0.0, 0.0), (95.0, 10.0)]
    points = spark.createDataFrame([(i, *s) for i, s in enumerate(spots)], "id int, lat double, lon double")

    def nearest(lat, lon):
        if lat is None or lon is None:
            return None
        p, l = math.radians(lat), math.radians(lon)
        def h(a, o):
            a, o = math.radians(a), math.radians(o)
            return math.sin((a - p) / 2) ** 2 + math.cos(p) * math.cos(a) * math.sin((o - l) / 2) ** 2
        return min((h(a, o), i) for i, a, o in centres)[1]

    want = {i: nearest(*s) for i, s in enumerate(spots)}
    for ties in (False, True):
        got = nearest_zone(points, zones, keep_ties=ties).collect()
        assert {r.id: r.zone_id for r in got} == want and len(got) == len(spots)


def test_time_zone_given_in_the_sheet_overrides_the_name(spark):
    rows = [("1", "Sydney", "0", "0", "Australia/Perth"), ("2", "Darwin", "0", "9", ""), ("3", "Nowhere", "0", "1", None)]
    sheet = spark.createDataFrame(rows, "id string, city string, lat string, lng string, tz string")
    got = {r.zone_id: (r.own_tz, r.tz, r.tz_zone_id) for r in zone_tz_resolution(parse_zones(sheet), tz_frame(spark)).collect()}
    assert got == {
        1: ("Australia/Perth", "Australia/Perth", 1),
        2: ("Australia/Darwin", "Australia/Darwin", 2),
        3: (None, "Australia/Perth", 1),
    }
    drop = {r.zone_id: r.tz for r in zone_timezones(parse_zones(sheet), tz_frame(spark), "drop").collect()}
    assert drop == {1: "Australia/Perth", 2: "Australia/Darwin"}


def test_days_with_user_ids_stored_as_text_still_read(spark, tmp_path):
    # Made-up users 9 and 10, who have messaged: one day stores their ids as text.
    log = events_frame(spark, [
        event_row("message", 9, "2022-06-01 01:00:00", "Sydney", to=10),
        event_row("subscription", 9, "2022-06-02 01:00:00", "Sydney", channel=7),
        event_row("subscription", 10, "2022-06-02 01:00:00", "Sydney", channel=7),
    ])
    path = str(tmp_path / "log")
    log.where("date = '2022-06-01'").drop("date").write.parquet(f"{path}/date=2022-06-01")
    text = log.where("date = '2022-06-02'").drop("date")
    for name in ("user", "message_from"):
        text = text.withColumn("event", F.col("event").withField(name, F.col(f"event.{name}").cast("string")))
    text.write.parquet(f"{path}/date=2022-06-02")
    got = read_events_window(spark, path, "2022-06-02", 3)
    assert got.schema == log.schema
    assert sorted(map(str, got.collect())) == sorted(map(str, log.collect()))
    pairs = social.shared_channel_pairs(social.subscription_edges(got))
    assert pairs.count() == 1
    assert social.uncontacted_channel_pairs(pairs, social.contact_edges(got)).count() == 0


def _zones(spark):
    return parse_zones(zone_sheet(spark))


def _located(spark, rows):
    return located_events(events_frame(spark, rows), _zones(spark))


def test_recent_qualifying_streak_beats_older_longer_one(spark):
    rows = [event_row("reaction", 1, f"2022-05-0{d} 01:00:00", "Perth") for d in range(1, 6)]
    rows += [event_row("reaction", 1, f"2022-05-1{d} 01:00:00", "Darwin") for d in range(1, 4)]
    located = _located(spark, rows)
    homes = mobility.home_city(mobility.presence_streaks(mobility.daily_presence(located)), 3)
    assert [(r.home_city) for r in homes.collect()] == ["Darwin"]


def test_two_cities_each_day_both_streaks_qualify(spark):
    rows = []
    for d in range(1, 4):
        rows.append(event_row("reaction", 1, f"2022-05-0{d} 01:00:00", "Perth"))
        rows.append(event_row("reaction", 1, f"2022-05-0{d} 02:00:00", "Darwin"))
    located = _located(spark, rows)
    streaks = mobility.presence_streaks(mobility.daily_presence(located))
    assert sorted((r.city, r.days) for r in streaks.collect()) == [("Darwin", 3), ("Perth", 3)]
    homes = mobility.home_city(streaks, 3)
    assert [r.home_city for r in homes.collect()] == ["Darwin"]


def test_visits_compress_runs_and_keep_last_event(spark):
    cities = ["Perth", "Perth", "Darwin", "Perth"]
    rows = [event_row("reaction", 1, f"2022-05-0{i + 1} 01:00:00", c) for i, c in enumerate(cities)]
    got = mobility.visits(_located(spark, rows)).orderBy("ts").collect()
    assert [r.city for r in got] == ["Perth", "Darwin", "Perth"]
    assert got[0].ts == dt.datetime(2022, 5, 2, 1, 0)


def test_visits_across_hour_buckets_and_days(spark):
    # A run that spans many hours and days still compresses to its last event.
    rows = [event_row("reaction", 1, f"2022-05-01 {h:02d}:30:00", "Perth") for h in range(0, 24, 3)]
    rows += [event_row("reaction", 1, "2022-05-03 10:00:00", "Perth")]
    rows += [event_row("reaction", 1, "2022-05-04 10:00:00", "Darwin")]
    got = mobility.visits(_located(spark, rows)).orderBy("ts").collect()
    assert [(r.city, r.ts.day) for r in got] == [("Perth", 3), ("Darwin", 4)]


def test_same_month_of_two_years_merges_unless_by_year(spark):
    rows = [
        event_row("reaction", 1, "2022-05-10 01:00:00", "Perth"),
        event_row("reaction", 1, "2021-05-11 01:00:00", "Perth"),
    ]
    cal = event_calendar(_located(spark, rows))
    merged = activity.zone_mart(cal).collect()
    assert sum(r.month_reaction for r in merged) == 2 * len(merged)
    split = activity.zone_mart(cal, by_year=True).collect()
    assert sorted((r.year, r.month_reaction) for r in split) == [(2021, 1), (2022, 1)]


def test_iso_week_and_month_keys(spark):
    rows = [
        event_row("reaction", 1, "2022-06-01 01:00:00", "Perth"),
        event_row("reaction", 1, "2022-01-02 01:00:00", "Perth"),
    ]
    got = sorted((r.month, r.week) for r in event_calendar(_located(spark, rows)).collect())
    assert got == [(1, 52), (6, 22)]


def test_message_moves_user_mart_but_not_friend_positions(spark):
    rows = [
        event_row("subscription", 1, "2022-05-01 01:00:00", "Sydney", channel=1),
        event_row("message", 1, "2022-05-02 01:00:00", "Perth", to=2),
    ]
    events = events_frame(spark, rows)
    current = mobility.current_city(located_events(events, _zones(spark))).first()
    assert current.act_city == "Perth"
    pos = social.last_positions(events).first()
    assert (pos.lat, pos.lon) == (-33.87, 151.21)


def test_two_positions_at_last_time_give_one_friend_row(spark):
    rows = [
        event_row("subscription", 1, "2022-05-01 01:00:00", (-33.87, 151.21), channel=1),
        event_row("registration", 1, "2022-05-01 01:00:00", (-33.8705, 151.2105)),
        event_row("subscription", 2, "2022-05-01 02:00:00", (-33.871, 151.211), channel=1),
    ]
    events = events_frame(spark, rows)
    assert social.last_positions(events).where(F.col("user_id") == 1).count() == 2
    friends = marts.friend_mart(events, _zones(spark), tz_frame(spark), 1.0, "2022-05-02 00:00:00")
    assert [(r.user_left, r.user_right, r.zone_id) for r in friends.collect()] == [(1, 2, 1)]


def test_local_time_follows_daylight_saving(spark):
    rows = [
        event_row("reaction", 1, "2022-06-02 01:00:00", "Adelaide"),
        event_row("reaction", 2, "2022-01-02 01:00:00", "Adelaide"),
    ]
    mart = marts.user_mart(events_frame(spark, rows), _zones(spark), tz_frame(spark))
    got = {r.user_id: r.local_time for r in mart.collect()}
    assert got == {1: dt.datetime(2022, 6, 2, 10, 30), 2: dt.datetime(2022, 1, 2, 11, 30)}


def test_time_zone_name_match_is_exact_substring(spark):
    sheet = zone_sheet(spark, [("1", "York", "0", "0"), ("2", "Broken Hill", "0", "0"), ("3", "sydney", "0", "0"), ("4", "", "0", "0")])
    got = {r.city: r.tz for r in zone_tz_match(parse_zones(sheet), tz_frame(spark)).collect()}
    assert got == {"York": "America/New_York", "Broken Hill": None, "sydney": None, "": None}


def test_unmatched_city_time_zone_by_policy(spark):
    sheet = zone_sheet(spark, [("1", "Perth", "-31,95", "115,86"), ("2", "Bunbury", "-33,33", "115,64"), ("3", "Sydney", "-33,87", "151,21")])
    zones, tz = parse_zones(sheet), tz_frame(spark)
    res = {r.zone_id: (r.tz, r.tz_zone_id) for r in zone_tz_resolution(zones, tz).collect()}
    assert res[2] == ("Australia/Perth", 1)
    assert {r.zone_id: r.tz for r in zone_timezones(zones, tz, "default").collect()}[2] == "Australia/Canberra"
    assert 2 not in {r.zone_id for r in zone_timezones(zones, tz, "drop").collect()}


def test_event_without_actor_or_time(spark):
    rows = [
        event_row("reaction", None, "2022-05-01 01:00:00", "Perth"),
        event_row("reaction", 7, None, "Perth"),
        event_row("reaction", 7, "2022-05-01 03:00:00", "Darwin"),
    ]
    located = _located(spark, rows)
    current = {r.user_id: r.act_city for r in mobility.current_city(located).collect()}
    assert current == {None: "Perth", 7: "Darwin"}
    counts = activity.zone_mart(event_calendar(located)).collect()
    assert sum(r.week_reaction for r in counts) == 2


def test_untimed_events_never_make_a_home(spark):
    rows = [event_row("reaction", 7, None, "Perth", delivered=f"2022-05-0{d}") for d in range(1, 5)]
    located = _located(spark, rows)
    homes = mobility.home_city(mobility.presence_streaks(mobility.daily_presence(located)), 1)
    assert homes.count() == 0


def test_zones_with_one_name_count_apart(spark):
    sheet = zone_sheet(spark, [("26", "Richmond", "-33,60", "150,75"), ("27", "Richmond", "-20,73", "143,14")])
    rows = [
        event_row("reaction", 1, "2022-05-01 01:00:00", (-33.6, 150.75)),
        event_row("reaction", 2, "2022-05-01 01:00:00", (-20.73, 143.14)),
    ]
    cal = event_calendar(located_events(events_frame(spark, rows), parse_zones(sheet)))
    assert sorted(r.zone_id for r in activity.zone_mart(cal).collect()) == [26, 27]


def test_missing_days_and_empty_window(spark, scratch):
    rows = [event_row("reaction", 1, "2022-05-01 01:00:00", "Perth"), event_row("reaction", 1, "2022-05-05 01:00:00", "Perth")]
    events_frame(spark, rows).write.partitionBy("date").parquet(f"{scratch}/log")
    window = read_events_window(spark, f"{scratch}/log", "2022-05-05", 5)
    assert window.count() == 2
    assert read_events_window(spark, f"{scratch}/log", "2022-05-04", 3).count() == 0
    none = read_events_window(spark, f"{scratch}/log", "2022-05-04", 0)
    assert none.count() == 0 and none.columns == ["event", "event_type", "lat", "lon", "date"]


def test_a_missing_log_is_an_error(spark, scratch):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_events_window(spark, f"{scratch}/nowhere", "2022-05-04", 3)


def test_event_time_window_finds_late_rows(spark, scratch):
    rows = [event_row("reaction", 1, "2022-05-01 01:00:00", "Perth", delivered="2022-05-04")]
    events_frame(spark, rows).write.partitionBy("date").parquet(f"{scratch}/log")
    assert read_events_by_event_time(spark, f"{scratch}/log", "2022-05-02", 2).count() == 1
    assert read_events_window(spark, f"{scratch}/log", "2022-05-02", 2).count() == 0


def test_decimal_comma_parsing(spark):
    sheet = zone_sheet(spark, [("31", "Port Macquarie", "-31.4333", "152.9000"), ("30", "Orange", "-33,28", None), ("9", "X", "abc", "")])
    got = {r.zone_id: (r.lat, r.lon) for r in parse_zones(sheet).collect()}
    assert got == {31: (-31.4333, 152.9), 30: (-33.28, None), 9: (None, None)}
