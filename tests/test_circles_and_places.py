"""Communities, neighbours at any distance, haunts and city reports on small rows built to be awkward."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

import numpy as np
from fixtures import event_row, events_frame
from test_properties import _hav

from geomarts import jobs
from geomarts.operators.events import dedup_events, normalize_events
from geomarts.operators.social import contact_components
from geomarts.plans import circles, cities, haunts, placement, routes


def test_planted_circles_are_found_in_spite_of_a_bridge(spark):
    rng = random.Random(4)
    rows = []
    for start, size in ((0, 12), (100, 30), (200, 5), (300, 20)):
        members = range(start, start + size)
        rows += [(a, b, float(rng.randint(2, 6))) for a in members for b in members if a < b and (b == a + 1 or rng.random() < 0.6)]
    rows += [(3, 105, 3.0), (7, 201, 1.0), (110, 305, 2.0), (120, 310, 1.0)]
    messages = spark.createDataFrame(rows, "a bigint, b bigint, weight double")
    found = {r.user_id: (r.community, r["size"]) for r in circles.contact_communities(messages).collect()}
    assert found == {u: (s, n) for s, n in ((0, 12), (100, 30), (200, 5), (300, 20)) for u in range(s, s + n)}
    assert circles.contact_communities(messages.limit(0)).count() == 0


def test_size_estimates_do_not_grow_from_round_to_round(spark, capsys):
    chain = spark.range(60).selectExpr("id AS a", "id + 1 AS b", "1D AS weight")
    contacts = chain.selectExpr("a AS user_left", "b AS user_right")
    for found in (circles.contact_communities(chain), contact_components(contacts)):
        found.explain("cost")
        plan = capsys.readouterr().out
        assert "sizeInBytes=" in plan and "E+" not in plan


def test_a_hub_with_many_single_contacts_is_one_community(spark):
    star = spark.range(1, 2000).selectExpr("0L AS a", "id AS b", "1D AS weight")
    assert {(r.community, r["size"]) for r in circles.contact_communities(star).collect()} == {(0, 2000)}


def test_triangles_of_a_hub_and_its_neighbours(spark):
    edges = [(0, i) for i in range(1, 40)] + [(i, i + 1) for i in range(1, 39)] + [(5, 5), (1, 0)]
    rows = spark.createDataFrame(edges, "user_left bigint, user_right bigint")
    found = {r.user_id: (r.contacts, r.triangles, r.clustering) for r in circles.contact_triangles(rows, rows_per_block=4).collect()}
    assert found[0] == (39, 38, 38 / (39 * 19))
    assert found[1] == (2, 1, 1.0) and found[20] == (3, 2, 2 / 3)
    assert sum(t for _, t, _ in found.values()) == 3 * 38


def test_nearest_users_in_crowds_and_deserts(spark):
    rng = random.Random(8)
    places = [(i, 51.5 + rng.gauss(0, 0.02), rng.gauss(0, 0.02)) for i in range(150)]
    places += [(200 + i, 10.0, 20.0) for i in range(40)]
    places += [(300, -60.0, 179.999), (301, -60.0, -179.999), (302, 90.0, 0.0), (303, -89.9, 5.0), (304, 0.0, -150.0)]
    places += [(305, 51.5, 0.0), (305, -33.0, 151.0), (306, None, 1.0), (307, float("nan"), 1.0), (304, 0.0, -150.0)]
    known: dict[int, set] = {}
    for user, lat, lon in places:
        if lat == lat and lat is not None:
            known.setdefault(user, set()).add((lat, lon))
    apart = lambda a, b: min(_hav(p, q) for p in known[a] for q in known[b])
    found: dict[int, list] = {}
    frame = spark.createDataFrame(places, "user_id bigint, lat double, lon double")
    for r in placement.nearest_users(frame, 5).orderBy("user_id", "rank").collect():
        found.setdefault(r.user_id, []).append((round(r.km, 6), r.neighbour_id))
    assert found == {u: sorted((round(apart(u, v), 6), v) for v in known if v != u)[:5] for u in known}
    few = placement.nearest_users(frame.where("user_id IN (300, 304)"), 5).collect()
    assert sorted((r.user_id, r.rank, r.neighbour_id) for r in few) == [(300, 1, 304), (304, 1, 300)]
    assert placement.nearest_users(frame.limit(0), 5).count() == 0


def test_events_take_the_last_earlier_position(spark):
    rows = [
        event_row("login", 1, "2022-06-01 01:00:00", (1.0, 1.0)),
        event_row("message", 1, "2022-06-01 01:00:00", None, to=2),
        event_row("login", 1, "2022-06-01 01:00:00", (1.0, 0.5)),
        event_row("message", 1, "2022-06-01 00:59:59", None, to=2),
        event_row("reaction", 1, "2022-06-20 05:00:00", None),
        event_row("reaction", 1, "2022-06-20 05:00:00", None, delivered="2022-06-21"),
        event_row("reaction", 1, "2022-06-20 05:30:00", (2.0, 2.0)),
        event_row("reaction", 1, "2022-06-20 05:45:00", None),
        event_row("reaction", None, "2022-06-20 05:45:00", None),
        event_row("message", 2, None, None),
    ]
    for bucket in ("hour", "day"):
        placed = placement.placed_events(events_frame(spark, rows), bucket).collect()
        got = sorted((str(r.ts), r.user_id or 0, r.lat, r.lon, str(r.position_ts)) for r in placed)
        first = "2022-06-01 01:00:00"
        assert got == [
            ("2022-06-01 00:59:59", 1, None, None, "None"),
            (first, 1, 1.0, 1.0, first),
            ("2022-06-20 05:00:00", 1, 1.0, 1.0, first),
            ("2022-06-20 05:30:00", 1, 2.0, 2.0, "2022-06-20 05:30:00"),
            ("2022-06-20 05:45:00", 0, None, None, "None"),
            ("2022-06-20 05:45:00", 1, 2.0, 2.0, "2022-06-20 05:30:00"),
            ("None", 2, None, None, "None"),
        ]


def test_a_haunt_may_lie_across_the_180th_meridian(spark):
    spots = [(0.001, 179.995), (0.001, -179.995), (0.011, 179.995), (5.0, 5.0)]
    rows = [event_row("reaction", 1, f"2022-06-0{d} 01:00:00", s) for d in (1, 2, 3) for s in spots]
    rows += [event_row("reaction", 1, "2022-06-04 01:00:00", s) for s in spots[:1]]
    rows += [event_row("reaction", 2, f"2022-06-0{d} 01:00:00", spots[0]) for d in (1, 2)]
    events = dedup_events(normalize_events(events_frame(spark, rows)))
    found = sorted((r.cell_row, r.cell_col, r.cells, r.days, r.events) for r in haunts.user_haunts(events).collect())
    assert found == [(9000, 35999, 3, 4, 10), (9500, 18500, 1, 3, 3)]


def test_stored_summaries_estimate_users_of_any_span(spark, sf_small):
    seen: dict[tuple, set] = {}
    for r in jobs.located_events(spark, sf_small).where("user_id IS NOT NULL AND ts IS NOT NULL").collect():
        seen.setdefault((r.zone_id, r.ts.date()), set()).add(r.user_id)
    found = jobs.zone_rolling_active_users(spark, sf_small).collect()
    assert {(r.zone_id, r.day) for r in found} == set(seen)
    for r in found:
        for days, estimate in ((1, r.users_1d), (7, r.users_7d), (28, r.users_28d)):
            span = [seen.get((r.zone_id, r.day - dt.timedelta(days=n)), set()) for n in range(days)]
            assert abs(estimate - len(set().union(*span))) <= 1


def test_estimates_stay_close_for_many_users(spark):
    events = spark.range(40_000).selectExpr("id % 20000 AS user_id", "int(id % 4) AS zone_id", "timestamp_ntz'2022-06-01 00:00:00' AS ts")
    found = cities.rolling_active_users(cities.daily_user_sketches(events)).collect()
    assert len(found) == 4 and all(abs(r.users_7d / 5000 - 1) < 0.05 for r in found)


def test_importance_solves_its_equations(spark):
    flows = [(1, 2, 5), (2, 1, 1), (2, 3, 9), (3, 1, 2), (4, 3, 1), (1, 5, 1)]
    moves = spark.createDataFrame(flows, "from_zone_id int, to_zone_id int, moves bigint")
    zones = spark.createDataFrame([(i, "Same" if i < 3 else f"Z{i}") for i in range(1, 8)], "zone_id int, city string")
    matrix = np.zeros((5, 5))
    for a, b, n in flows:
        matrix[b - 1, a - 1] = n
    matrix[:, 4] = 1
    want = np.linalg.solve(np.eye(5) - 0.85 * matrix / matrix.sum(axis=0), np.full(5, 0.03))
    found = {r.zone_id: r.importance for r in cities.city_importance(moves, zones).collect()}
    assert np.allclose([found[i] for i in range(1, 6)], want, rtol=1e-7) and abs(sum(found.values()) - 1) < 1e-9
    assert cities.city_importance(moves.limit(0), zones).count() == 0


def test_routes_are_all_frequent_subsequences(spark):
    rng = random.Random(6)
    trips = {user: [rng.randint(1, 4) for _ in range(rng.randint(1, 8))] for user in range(160)}
    rows = [(u, dt.datetime(2022, 6, 1, hour), z) for u, trip in trips.items() for hour, z in enumerate(trip)]
    visits = spark.createDataFrame(rows, "user_id bigint, ts timestamp_ntz, zone_id int")
    users = Counter(r for t in trips.values() for r in {c for n in range(2, len(t) + 1) for c in combinations(t, n)})
    found = {tuple(r.route): r.users for r in routes.common_routes(visits).collect()}
    assert found == {route: n for route, n in users.items() if n >= 4}
    assert routes.common_routes(visits.where("user_id < 2")).count() == routes.common_routes(visits.limit(0)).count() == 0
