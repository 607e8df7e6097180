"""Command line: refresh the three marts for one window of day partitions.

    spark-submit --conf spark.checkpoint.dir=<shared folder> \\
        --py-files geomarts.zip geomarts/__main__.py refresh 2022-06-30 3 3 <events path> <output path> \\
        [--zones <city sheet>] [--tz-names <table>] [--policy nearest|drop|default] \\
        [--radius-km 1.0] [--now "2022-07-05 00:00:00"]

The positional arguments are the window's last day, its length in days, the
home threshold in days, the event log folder and the output folder. The city
sheet defaults to ``<output>/geo.csv``; without a time-zone table the JVM's
zone catalogue is used. Prints the rows written per mart.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from geomarts.plans.marts import refresh_marts


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="geomarts", description="Geo-social activity marts")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="build and write the user, zone and friend marts")
    refresh.add_argument("as_of", type=dt.date.fromisoformat, help="last delivery day of the window")
    refresh.add_argument("days", type=int, help="window length in days, as_of included")
    refresh.add_argument("home_days", type=int, help="shortest run of days that makes a home")
    refresh.add_argument("events", help="event log folder (date=YYYY-MM-DD partitions)")
    refresh.add_argument("output", help="folder receiving user/, zone/ and friend/")
    refresh.add_argument("--zones", help="city sheet (';'-separated text or Parquet)")
    refresh.add_argument("--tz-names", help="table of time-zone names (column tz_name)")
    refresh.add_argument("--policy", default="nearest", choices=["nearest", "drop", "default"])
    refresh.add_argument("--radius-km", type=float, default=1.0)
    refresh.add_argument("--now", help="processing instant, UTC; defaults to the current time")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the parsed command and return its result table."""
    output = args.output.rstrip("/")
    return refresh_marts(
        spark,
        args.events,
        args.zones or f"{output}/geo.csv",
        args.tz_names,
        output,
        args.as_of,
        args.days,
        args.home_days,
        args.radius_km,
        args.now,
        args.policy,
    )


def main(argv: list[str] | None = None) -> None:
    args = parse_args(argv)
    spark = SparkSession.builder.appName("geomarts-refresh").getOrCreate()
    run(spark, args).show()
