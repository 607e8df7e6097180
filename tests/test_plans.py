"""Physical plans: no Python in the hot path, pruned scans, no Cartesian products."""

from __future__ import annotations

from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.operators import social
from geomarts.sources.events import read_events_window


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_marts_have_no_python_evaluation(spark, sf_small):
    # These return the marts' own plans; the jobs that write a mart return a scan of its folder.
    for name in ("user_mart_tz_default", "zone_mart_by_year", "friend_mart_tz_default"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
            assert node not in plan, (name, node)


def test_window_scan_pushes_the_day_filter(spark, sf_small):
    plan = _plan(read_events_window(spark, f"{sf_small}/geo_events.parquet", "2022-06-30", 3))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2022-06-28)" in plan


def test_nearest_zone_does_not_shuffle_events(spark, sf_small):
    df = jobs.located_events(spark, sf_small)
    plan = _plan(df)
    # The only exchanges are the de-duplication's and the zone subquery's.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_friend_pairs_and_time_zones_are_joined_on_keys(spark, sf_small):
    pairs = social.position_pairs_within(jobs.last_positions(spark, sf_small))
    for df in (pairs, jobs.friend_mart_tz_default(spark, sf_small), jobs.zone_tz_match(spark, sf_small)):
        plan = _plan(df)
        assert "Join" in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_channel_pairs_stay_where_they_are_made(spark, sf_small):
    for query in (jobs.shared_channel_pairs, jobs.uncontacted_channel_pairs, jobs.pair_positions):
        after, made, _ = _plan(query(spark, sf_small)).partition("MapInArrow")
        assert made and "Exchange" not in after


def test_pairs_of_users_with_one_position_are_not_grouped(spark):
    positions = spark.range(40).selectExpr("id AS user_id", "1D AS lat", "id / 1000 AS lon")
    for extra, grouped in ((positions.limit(0), False), (positions.limit(1).withColumn("lat", F.lit(1.001)), True)):
        near = social.pairs_within_radius(social.position_pairs_within(positions.union(extra)))
        assert ("min(km" in _plan(near)) == grouped
        assert near.count() == near.select("user_left", "user_right").distinct().count() > 40


def test_nearby_pairs_are_not_shuffled_to_meet_their_channels(spark):
    nearby = spark.range(9).selectExpr("id AS user_left", "id + 1 AS user_right", "0.5D AS km")
    edges = spark.range(10).selectExpr("id AS user_id", "id div 2 AS channel_id")
    sharing = social.nearby_channel_pairs(nearby, edges)
    assert "Exchange hashpartitioning(user_left" not in _plan(sharing)
    assert sorted(r.user_left for r in sharing.collect()) == [0, 2, 4, 6, 8]


def test_scans_read_only_needed_columns(spark, sf_small):
    plan = _plan(jobs.subscription_edges(spark, sf_small))
    assert "ReadSchema: struct<event:struct<user:bigint,subscription_channel:bigint>,event_type:string>" in plan
