"""Marts written to folders read back unchanged, and a refresh leaves nothing stale."""

from __future__ import annotations

import os

from fixtures import GOLDEN, events_frame, zone_sheet
from pyspark.sql import functions as F

from geomarts import jobs
from geomarts.plans import marts
from geomarts.sources.events import read_event_log, read_events_window
from geomarts.sources.marts import write_mart


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_user_mart_round_trip_keeps_arrays_and_times(spark, sf_small, scratch):
    mart = jobs.user_mart(spark, sf_small)
    path = f"{scratch}/user"
    write_mart(mart, path)
    back = marts.read_user_mart(spark, path)
    assert back.schema == mart.schema
    assert _rows(back) == _rows(mart)
    write_mart(mart.where(F.col("user_id") < 0), path)
    assert marts.read_user_mart(spark, path).count() == 0


def test_partitioned_zone_mart_replaces_all_partitions(spark, sf_small, scratch):
    mart = jobs.zone_mart(spark, sf_small)
    path = f"{scratch}/zone"
    write_mart(mart, path, ["month", "week"])
    june = mart.where(F.col("month") == 6)
    write_mart(june, path, ["month", "week"])
    back = marts.read_zone_mart(spark, path)
    assert _rows(back) == _rows(june)
    months = {d for d in os.listdir(path) if d.startswith("month=")}
    assert months == {"month=6"}
    assert dict(back.dtypes)["month"] == "int" and dict(back.dtypes)["week"] == "int"


def test_refresh_over_another_window_ends_as_a_clean_run(spark, sf_small, scratch):
    paths = (f"{sf_small}/geo_events.parquet", f"{sf_small}/geo_cities.parquet", f"{sf_small}/tz_names.parquet")
    rest = (jobs.WINDOW_DAYS, jobs.HOME_DAYS, jobs.RADIUS_KM, jobs.NOW)
    clean = {r.mart: r.rows for r in marts.refresh_marts(spark, *paths, f"{scratch}/a", jobs.AS_OF, *rest).collect()}
    marts.refresh_marts(spark, *paths, f"{scratch}/b", "2022-05-15", *rest).collect()
    again = {r.mart: r.rows for r in marts.refresh_marts(spark, *paths, f"{scratch}/b", jobs.AS_OF, *rest).collect()}
    assert again == clean
    for name in ("user", "zone", "friend"):
        assert _rows(spark.read.parquet(f"{scratch}/a/{name}")) == _rows(spark.read.parquet(f"{scratch}/b/{name}"))


def test_empty_window_writes_empty_marts_with_schemas(spark, sf_small, scratch):
    paths = (f"{sf_small}/geo_events.parquet", f"{sf_small}/geo_cities.parquet", f"{sf_small}/tz_names.parquet")
    out = f"{scratch}/marts"
    counts = marts.refresh_marts(spark, *paths, out, "2019-01-01", 3, 3, 1.0, jobs.NOW)
    assert {r.mart: r.rows for r in counts.collect()} == {"user": 0, "zone": 0, "friend": 0}
    assert marts.read_user_mart(spark, f"{out}/user").columns == [
        "user_id", "act_city", "home_city", "travel_count", "travel_array", "local_time"
    ]
    assert marts.read_zone_mart(spark, f"{out}/zone").columns[:3] == ["month", "week", "zone_id"]
    assert spark.read.parquet(f"{out}/friend").columns == [
        "user_left", "user_right", "processed_dttm", "zone_id", "local_time"
    ]


def test_partitioned_write_keeps_rows_in_few_files(spark, sf_small, scratch):
    mart = jobs.zone_mart(spark, sf_small)
    path = f"{scratch}/zone"
    write_mart(mart, path, ["month", "week"])
    assert _rows(marts.read_zone_mart(spark, path)) == _rows(mart)
    one = next(d for d in os.listdir(path) if d.startswith("month="))
    week = next(d for d in os.listdir(f"{path}/{one}") if d.startswith("week="))
    files = [f for f in os.listdir(f"{path}/{one}/{week}") if f.endswith(".parquet")]
    assert len(files) == 1


def test_empty_partitioned_mart_keeps_its_columns(spark, sf_small, scratch):
    mart = jobs.zone_mart(spark, sf_small)
    write_mart(mart, f"{scratch}/zone", ["month", "week"])
    write_mart(mart.limit(0), f"{scratch}/zone", ["month", "week"])
    back = spark.read.parquet(f"{scratch}/zone")
    assert back.count() == 0 and set(back.columns) == set(mart.columns)


def test_incremental_mart_of_each_folder_is_its_own(spark, sf_small):
    other = sf_small.replace("sf0.001", "odd")
    for folder in (sf_small, other):
        assert _rows(jobs.zone_mart_incremental(spark, folder)) == _rows(jobs.zone_mart(spark, folder))


def test_a_day_may_hold_user_ids_as_text_and_as_numbers(spark, scratch):
    events = events_frame(spark, GOLDEN)
    text = events.withColumn(
        "event",
        F.col("event").withField("user", F.col("event.user").cast("string")).withField(
            "message_from", F.col("event.message_from").cast("string")
        ),
    )
    path = f"{scratch}/a log"
    events.where("event_type != 'subscription'").write.mode("append").partitionBy("date").parquet(path)
    text.where("event_type = 'subscription'").write.mode("append").partitionBy("date").parquet(path)
    assert _rows(read_event_log(spark, path)) == _rows(events)
    window = read_events_window(spark, path, "2022-06-02", 2)
    assert _rows(window) == _rows(events.where("date >= '2022-06-01'"))
    assert read_events_window(spark, path, "2022-06-02", 0).count() == 0
    assert read_events_window(spark, path, "2021-06-02", 3).count() == 0


def test_incremental_mart_of_an_empty_log_is_empty(spark, scratch):
    events_frame(spark, []).write.parquet(f"{scratch}/geo_events.parquet")
    zone_sheet(spark).write.parquet(f"{scratch}/geo_cities.parquet")
    mart = jobs.zone_mart_incremental(spark, scratch)
    assert mart.columns == list(marts.ZONE_MART_COLUMNS) and mart.count() == 0
