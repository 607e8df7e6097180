"""Scans of the city sheet and the time-zone name list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.functions.geo import decimal_comma_double


def parse_zones(sheet: DataFrame) -> DataFrame:
    """Typed zones from the raw city sheet (``id``, ``city``, ``lat``, ``lng`` as text).

    ``zone_id`` is the id as an integer; ``city`` is kept exactly as written (no
    trimming, case kept); ``lat`` and ``lon`` are read from decimal-comma text,
    an unreadable value giving null. Rows with the same name stay separate zones.
    A sheet with a ``tz`` column keeps it; it overrides the time zone found by name.
    """
    given = [F.col("tz").cast("string").alias("tz")] if "tz" in sheet.columns else []
    return sheet.select(
        F.trim(F.col("id").cast("string")).try_cast("int").alias("zone_id"),
        F.col("city").cast("string").alias("city"),
        decimal_comma_double(F.col("lat").cast("string")).alias("lat"),
        decimal_comma_double(F.col("lng").cast("string")).alias("lon"),
        *given,
    )


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Zones from the city sheet at ``path``.

    The sheet is either a ``;``-separated text file with a header, as typed by
    hand, or the same four text columns stored as Parquet.
    """
    if path.rstrip("/").endswith((".csv", ".txt")):
        sheet = spark.read.options(header="true", sep=";", inferSchema="false").csv(path)
    else:
        sheet = spark.read.parquet(path)
    return parse_zones(sheet)


def read_tz_names(spark: SparkSession, path: str) -> DataFrame:
    """The list of valid time-zone names, one ``tz_name`` per row."""
    return spark.read.parquet(path).select(F.col("tz_name").cast("string"))


def tz_catalogue(spark: SparkSession) -> DataFrame:
    """The time-zone names the JVM knows, sorted, as a ``tz_name`` table.

    A default for when no name list is supplied; the catalogue has a few
    hundred entries, fixed by the Java runtime.
    """
    names = sorted(str(n) for n in spark.sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds())
    return spark.createDataFrame([(n,) for n in names], "tz_name string")
