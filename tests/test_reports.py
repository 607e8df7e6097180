"""Top-per-group, approximate reports against exact values, quarantine, time-zone independence."""

from __future__ import annotations

import math
from pathlib import Path

from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import events as ev
from geomarts.operators.topk import top_per_group
from geomarts.session import checkpoint_folder


def test_top_per_group_with_and_without_ties(spark):
    rows = [("a", 3, 1), ("a", 3, 2), ("a", 1, 9), ("b", None, 5), ("b", 2, 0), ("c", None, 1)]
    df = spark.createDataFrame(rows, "k string, t int, z int")
    one = {r.k: (r.t, r.z) for r in top_per_group(df, ["k"], ["t", "z"]).collect()}
    assert one == {"a": (3, 2), "b": (2, 0), "c": (None, 1)}
    tied = sorted(tuple(r) for r in top_per_group(df, ["k"], ["t"], ties=True).collect())
    assert tied == [("a", 3, 1), ("a", 3, 2), ("b", 2, 0)]


def test_approx_distinct_users_within_bounds(spark, sf_small):
    approx = jobs.zone_week_active_users_approx(spark, sf_small)
    cal = jobs.event_calendar(spark, sf_small)
    exact = cal.groupBy("month", "week", "zone_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("exact")
    )
    rows = approx.join(exact, ["month", "week", "zone_id"], "full").collect()
    assert all(r.events == r.n and r.users <= r.events for r in rows)
    close = sum(1 for r in rows if abs(r.users - r.exact) <= 0.05 * r.exact)
    assert close >= 0.99 * len(rows)


def test_approx_quantiles_within_rank_error(spark, sf_small):
    approx = {r.zone_id: r for r in jobs.zone_distance_quantiles_approx(spark, sf_small).collect()}
    dists = {}
    for r in jobs.located_events(spark, sf_small).select("zone_id", "distance_km").collect():
        dists.setdefault(r.zone_id, []).append(r.distance_km)
    assert approx.keys() == dists.keys()
    for zone, values in dists.items():
        values.sort()
        n, got = len(values), approx[zone]
        assert got.n == n and got.max_km == values[-1]
        assert got.p50_km <= got.p90_km <= got.max_km
        for q, v in ((0.5, got.p50_km), (0.9, got.p90_km)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_rejects_are_quarantined_and_accounted(spark, sf_small):
    known = set(Path(checkpoint_folder(spark).removeprefix("file:")).glob("event_rejects_quarantine-*"))
    summary = {r.reason: r.rows for r in jobs.event_rejects(spark, sf_small).collect()}
    total = jobs.geo_events(spark, sf_small).count()
    assert sum(summary.values()) == total
    assert summary["kept"] == jobs.dedup_events(spark, sf_small).count()
    (folder,) = set(Path(checkpoint_folder(spark).removeprefix("file:")).glob("event_rejects_quarantine-*")) - known
    quarantine = spark.read.parquet(str(folder))
    got = {r.reason: r.n for r in quarantine.groupBy("reason").agg(F.sum("copies").alias("n")).collect()}
    assert got == {k: v for k, v in summary.items() if k != "kept"}


def test_rejects_of_identical_copies(spark):
    from fixtures import event_row, events_frame

    rows = [event_row("reaction", 1, "2022-05-01 01:00:00", "Perth")] * 3
    rows += [event_row("reaction", 1, "2022-05-01 01:00:00", "Perth", delivered="2022-05-02")]
    rows += [event_row("login", 2, "2022-05-01 01:00:00", "Perth"), event_row("reaction", 3, "2022-05-01 01:00:00", None)]
    summary, quarantine = ev.event_rejects(events_frame(spark, rows))
    assert {r.reason: r.rows for r in summary.collect()} == {"kept": 1, "repeated": 3, "unknown_type": 1, "no_position": 1}
    assert quarantine.where(F.col("reason") == "repeated").agg(F.sum("copies")).first()[0] == 3


def test_results_do_not_depend_on_session_time_zone(spark, sf_small):
    before = sorted(map(tuple, jobs.user_mart(spark, sf_small).collect()), key=str)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = sorted(map(tuple, jobs.user_mart(spark, sf_small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    base = sorted(map(tuple, jobs.zone_mart(spark, sf_small).collect()), key=str)
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        other = sorted(map(tuple, jobs.zone_mart(spark, sf_small).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert base == other
