"""The command line parses the job's arguments and refreshes the marts."""

from __future__ import annotations

from fixtures import GOLDEN, events_frame, tz_frame, zone_sheet

from geomarts.cli import parse_args, run
from geomarts.sources.zones import tz_catalogue


def test_refresh_command(spark, scratch):
    events_frame(spark, GOLDEN).write.partitionBy("date").parquet(f"{scratch}/events")
    zone_sheet(spark).coalesce(1).write.option("header", "true").option("sep", ";").csv(f"{scratch}/out/geo.csv")
    tz_frame(spark).write.parquet(f"{scratch}/tz")
    args = parse_args(
        ["refresh", "2022-06-02", "7", "3", f"{scratch}/events", f"{scratch}/out",
         "--tz-names", f"{scratch}/tz", "--now", "2022-06-03 00:00:00"]
    )
    assert {r.mart: r.rows for r in run(spark, args).collect()} == {"user": 5, "zone": 6, "friend": 1}


def test_jvm_time_zone_catalogue(spark):
    names = {r.tz_name for r in tz_catalogue(spark).collect()}
    assert {"Australia/Sydney", "Australia/Canberra", "UTC"} <= names


def test_refresh_command_with_jvm_catalogue(spark, scratch):
    events_frame(spark, GOLDEN).write.partitionBy("date").parquet(f"{scratch}/events")
    zone_sheet(spark).coalesce(1).write.option("header", "true").option("sep", ";").csv(f"{scratch}/out/geo.csv")
    args = parse_args(["refresh", "2022-06-02", "7", "3", f"{scratch}/events", f"{scratch}/out", "--now", "2022-06-03 00:00:00"])
    assert {r.mart: r.rows for r in run(spark, args).collect()} == {"user": 5, "zone": 6, "friend": 1}
