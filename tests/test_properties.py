"""Properties checked against brute force on generated inputs."""

from __future__ import annotations

import itertools
import math
import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from geomarts.functions.geo import haversine_km
from geomarts.operators import social
from geomarts.operators.nearest import nearest_zone
from geomarts.operators.skew import blocked_join


def _hav(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    dl = math.radians(b[1]) - math.radians(a[1])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(1.0, h)))


def _clustered_points(seed: int, n: int):
    """Users crowded around a few centres, including one at a pole and one on the 180th meridian."""
    rng = random.Random(seed)
    centres = [(-33.87, 151.21), (89.9995, 10.0), (0.0, 179.9995), (51.5, -0.12)]
    pts = []
    for user in range(n):
        c = rng.choice(centres)
        for _ in range(rng.choice([1, 1, 2])):
            lat = max(-90.0, min(90.0, c[0] + rng.uniform(-0.01, 0.01)))
            lon = c[1] + rng.uniform(-0.01, 0.01)
            lon = lon - 360.0 if lon > 180 else lon
            pts.append((user, lat, lon))
    return pts


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), radius=st.sampled_from([0.3, 1.0, 2.5]))
def test_grid_join_equals_all_pairs(spark, seed, radius):
    pts = _clustered_points(seed, 60)
    positions = spark.createDataFrame(pts, "user_id bigint, lat double, lon double")
    got = {
        (r.user_left, r.user_right): r.km
        for r in social.pairs_within_radius(social.position_pairs_within(positions, radius, 4)).collect()
    }
    want = {}
    for a, b in itertools.combinations(pts, 2):
        if a[0] == b[0]:
            continue
        left, right = (a, b) if a[0] < b[0] else (b, a)
        km = _hav(left[1:], right[1:])
        if km <= radius:
            key = (left[0], right[0])
            want[key] = min(km, want.get(key, math.inf))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_blocked_join_equals_plain_join(spark):
    rng = random.Random(7)
    # One hot key holds most rows; the others are small.
    rows = [(1, i) for i in range(300)] + [(rng.randint(2, 20), 1000 + i) for i in range(100)]
    df = spark.createDataFrame(rows, "k int, item int")
    left = df.withColumnRenamed("item", "a")
    right = df.withColumnRenamed("item", "b")
    blocked = blocked_join(left, right, ["k"], "a", "b", rows_per_block=16)
    plain = left.join(right, "k")
    assert sorted(map(tuple, blocked.select("k", "a", "b").collect())) == sorted(
        map(tuple, plain.select("k", "a", "b").collect())
    )


def test_shared_pairs_equal_brute_force(spark):
    rng = random.Random(3)
    edges = {(rng.randint(1, 80), rng.choice([1001, 1001, 1001, 7, 8, 9])) for _ in range(400)}
    df = spark.createDataFrame(sorted(edges), "user_id bigint, channel_id bigint")
    got = {(r.user_left, r.user_right): r.n_shared for r in social.shared_channel_pairs(df, 8).collect()}
    by_user = {}
    for u, c in edges:
        by_user.setdefault(u, set()).add(c)
    want = {}
    for a, b in itertools.combinations(sorted(by_user), 2):
        n = len(by_user[a] & by_user[b])
        if n:
            want[(a, b)] = n
    assert got == want


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 60), rng.randint(1, 60)) for _ in range(50)] + [(5, 5)]
    pairs = {(min(a, b), max(a, b)) for a, b in edges}
    df = spark.createDataFrame(sorted(pairs), "user_left bigint, user_right bigint")
    got = {r.user_id: (r.component, r.size) for r in social.contact_components(df).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for u in parent:
        groups.setdefault(find(u), []).append(u)
    want = {u: (min(g), len(g)) for g in groups.values() for u in g}
    assert got == want


def test_week_counts_sum_to_month_counts_and_travel_sizes(spark, sf_small):
    from geomarts import jobs

    mart = jobs.zone_mart(spark, sf_small)
    for s in ("message", "reaction", "subscription", "user"):
        bad = (
            mart.groupBy("zone_id", "month")
            .agg(F.sum(f"week_{s}").alias("w"), F.max(f"month_{s}").alias("m"), F.min(f"month_{s}").alias("m0"))
            .where(~F.col("w").eqNullSafe(F.col("m")) | ~F.col("m").eqNullSafe(F.col("m0")))
        )
        assert bad.count() == 0
    users = jobs.user_mart(spark, sf_small)
    assert users.where(~F.size("travel_array").eqNullSafe(F.col("travel_count")) & F.col("travel_count").isNotNull()).count() == 0


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000), bucket=st.sampled_from(["hour", "day"]))
def test_bucketed_next_row_equals_plain_lead(spark, seed, bucket):
    import datetime as dt

    from pyspark.sql import Window

    from geomarts.operators.sequence import with_next

    rng = random.Random(seed)
    start = dt.datetime(2022, 5, 1)
    rows = set()
    for _ in range(400):
        user = rng.choice([1, 1, 1, 2, 3])  # user 1 is the busy one
        t = start + dt.timedelta(minutes=rng.choice([rng.randint(0, 60 * 24 * 5), rng.randint(0, 90)]))
        rows.add((user, t, rng.randint(1, 4)))
    df = spark.createDataFrame(sorted(rows), "user_id bigint, ts timestamp_ntz, zone_id int")
    got = {(r.user_id, r.ts, r.zone_id): r.next_zone_id for r in with_next(df, ["user_id"], "ts", "zone_id", ["zone_id"], bucket).collect()}
    w = Window.partitionBy("user_id").orderBy("ts", "zone_id")
    want = {(r.user_id, r.ts, r.zone_id): r.n for r in df.withColumn("n", F.lead("zone_id").over(w)).collect()}
    assert got == want


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(0, 10_000))
def test_nearest_zone_equals_brute_force(spark, seed):
    from geomarts.operators.nearest import nearest_zone

    rng = random.Random(seed)
    zones = [(i, f"Z{i}", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(1, 25)]
    zones.append((99, "Twin", zones[0][2], zones[0][3]))  # same centre as zone 1: a tie
    pts = [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(200)] + [(zones[0][2], zones[0][3])]
    zdf = spark.createDataFrame(zones, "zone_id int, city string, lat double, lon double")
    pdf = spark.createDataFrame(pts, "lat double, lon double")
    got = {(r.lat, r.lon): (r.zone_id, r.distance_km) for r in nearest_zone(pdf, zdf).collect()}
    for p in pts:
        best = min(zones, key=lambda z: (round(_hav(p, z[2:]), 9), z[0]))
        zone_id, km = got[p]
        assert abs(km - _hav(p, best[2:])) < 1e-6
        assert zone_id == best[0] or abs(_hav(p, zones[[z[0] for z in zones].index(zone_id)][2:]) - km) < 1e-9


def test_next_row_ignores_session_time_zone_changes(spark):
    import datetime as dt

    from pyspark.sql import Window

    from geomarts.operators.sequence import with_next

    # Wall-clock times around a spring-forward night in New York.
    times = ["2022-03-13 01:50:00", "2022-03-13 02:10:00", "2022-03-13 02:40:00", "2022-03-13 03:05:00", "2022-03-13 03:20:00"]
    rows = [(1, dt.datetime.fromisoformat(t), z) for t, z in zip(times, [1, 2, 2, 1, 3])]
    df = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, zone_id int")
    w = Window.partitionBy("user_id").orderBy("ts", "zone_id")
    want = {r.ts: r.n for r in df.withColumn("n", F.lead("zone_id").over(w)).collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.ts: r.next_zone_id for r in with_next(df, ["user_id"], "ts", "zone_id", ["zone_id"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == want


def test_blocked_join_keeps_every_row_when_few_rows_meet_a_crowd(spark):
    few = spark.range(3).selectExpr("'x' AS k", "id AS a")
    crowd = spark.range(5000).selectExpr("'x' AS k", "id AS b")
    for left, right, items in ((few, crowd, ("a", "b")), (crowd, few, ("b", "a"))):
        joined = blocked_join(left, right, ["k"], *items, rows_per_block=100)
        assert joined.count() == joined.distinct().count() == 15_000


@pytest.mark.parametrize("spread", [0.5, 60.0])
def test_cells_list_every_zone_that_can_be_nearest(spark, spread):
    """Crowded and scattered zones, and points on and beside the edges of cells."""
    rng = random.Random(11)
    zones = [(i, f"Z{i}", rng.gauss(-33.5, spread / 3), rng.gauss(179.8, spread)) for i in range(400)]
    zones = [(i, c, a, o - 360 if o > 180 else o) for i, c, a, o in zones if abs(a) <= 90 and abs(o) <= 360]
    points = [(rng.gauss(-33.5, spread / 2), rng.uniform(-180, 180) if i % 2 else 179.9) for i in range(400)]
    points += [(round(a, 1), round(o, 1)) for a, o in points]
    points = [(a, o) for a, o in points if abs(a) <= 90]
    zdf = spark.createDataFrame(zones, "zone_id int, city string, lat double, lon double")
    pdf = spark.createDataFrame(points, "lat double, lon double")
    every = pdf.distinct().crossJoin(zdf.select("zone_id", F.col("lat").alias("zlat"), F.col("lon").alias("zlon")))
    least = every.groupBy("lat", "lon").agg(F.min(haversine_km("lat", "lon", "zlat", "zlon")).alias("km"))
    got = nearest_zone(pdf.distinct(), zdf).join(least, ["lat", "lon"])
    assert got.count() == len(set(points))
    assert got.where(F.abs(F.col("km") - F.col("distance_km")) > 1e-6).count() == 0
