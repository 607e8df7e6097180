"""Places where a user keeps being seen, smaller than a city or far from any."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.graph import connected_components
from geomarts.session import materialize

# Cells are joined by following every chain of touching cells.
USER_HAUNTS_SQL = """
WITH RECURSIVE seen AS (
  SELECT user_id, ts, CAST(floor((lat + 90) * 100) AS INT) AS r, CAST(floor((lon + 180) * 100) AS INT) % 36000 AS c
  FROM (
    SELECT DISTINCT event, event_type, lat, lon, coalesce(event.message_from, event."user", event.reaction_from) AS user_id,
           coalesce(event.datetime, event.message_ts) AS ts
    FROM geo_events WHERE event_type IN ('message', 'reaction', 'subscription', 'registration'))
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), cells AS (
  SELECT user_id, r, c, count(DISTINCT CAST(ts AS DATE)) AS days, count(*) AS n
  FROM seen GROUP BY ALL HAVING count(DISTINCT CAST(ts AS DATE)) >= 3
), walk AS (
  SELECT user_id, r AS r0, c AS c0, r, c FROM cells
  UNION
  SELECT w.user_id, w.r0, w.c0, x.r, x.c FROM walk w JOIN cells x
    ON x.user_id = w.user_id AND abs(x.r - w.r) <= 1 AND (abs(x.c - w.c) <= 1 OR abs(x.c - w.c) = 35999)
), home AS (
  SELECT user_id, r, c, min(row(r0, c0)) AS haunt FROM walk GROUP BY ALL
), main AS (
  SELECT user_id, haunt, r, c FROM home JOIN cells USING (user_id, r, c)
  QUALIFY row_number() OVER (PARTITION BY user_id, haunt ORDER BY days DESC, n DESC, r, c) = 1
)
SELECT user_id, main.r AS cell_row, main.c AS cell_col, count(DISTINCT row(s.r, s.c)) AS cells,
       count(DISTINCT CAST(s.ts AS DATE)) AS days, count(*) AS events, min(s.ts) AS first_ts, max(s.ts) AS last_ts
FROM seen s JOIN home h USING (user_id, r, c) JOIN main USING (user_id, haunt)
GROUP BY user_id, haunt, main.r, main.c
"""

COLS = 36_000


def user_haunts(events: DataFrame, min_days: int = 3) -> DataFrame:
    """One row per user and haunt: touching cells of 0.01 degrees, each visited on ``min_days`` days or more.

    ``events`` are distinct events with ``user_id``, ``ts``, ``lat`` and ``lon``;
    those without a user or time or with a position off the globe are left out.
    Cells touch at sides and corners, also across the 180th meridian.
    ``cell_row`` and ``cell_col`` name the haunt's cell with the most days, then
    the most events, then the lowest row and column.

    Events are first counted per user, cell and day, so what follows grows with
    the places people return to and not with their events.
    """
    cell = {
        "cell_row": F.floor((F.col("lat") + 90) * 100).cast("int"),
        "cell_col": F.pmod(F.floor((F.col("lon") + 180) * 100).cast("int"), F.lit(COLS)),
    }
    usable = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180)
    keys = ("user_id", "cell_row", "cell_col")
    daily = (
        events.where(usable)
        .withColumns(cell)
        .groupBy(*keys, F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )
    days = daily.groupBy(*keys).agg(F.collect_list(F.struct("day", "n", "first_ts", "last_ts")).alias("days"))
    regular = days.where(F.size("days") >= min_days).withColumn("node", F.struct(*keys)).transform(materialize)

    # Half of the eight directions, so that each touching pair is looked up once; a cell also meets itself.
    steps = F.array(*(F.struct(F.lit(r).alias("r"), F.lit(c).alias("c")) for r, c in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))))
    beside = regular.select("user_id", F.col("node").alias("a"), F.explode(steps).alias("step")).select(
        "user_id",
        "a",
        (F.col("a.cell_row") + F.col("step.r")).alias("cell_row"),
        F.pmod(F.col("a.cell_col") + F.col("step.c"), F.lit(COLS)).alias("cell_col"),
    )
    touching = beside.join(regular.select(*keys, F.col("node").alias("b")), list(keys)).select("a", "b")
    haunts = connected_components(touching, "a", "b")

    cells = regular.join(haunts, "node").withColumn("n", F.aggregate("days", F.lit(0).cast("bigint"), lambda s, d: s + d["n"]))
    rank = F.struct(F.size("days").alias("days"), "n", (-F.col("cell_row")).alias("r"), (-F.col("cell_col")).alias("c"))
    main = cells.groupBy("component").agg(F.max(rank).alias("main"), F.count(F.lit(1)).alias("cells"), F.sum("n").alias("events"))
    spans = cells.select("component", F.explode("days").alias("d")).groupBy("component").agg(
        F.countDistinct("d.day").alias("days"), F.min("d.first_ts").alias("first_ts"), F.max("d.last_ts").alias("last_ts")
    )
    return main.join(spans, "component").select(
        "component.user_id", (-F.col("main.r")).alias("cell_row"), (-F.col("main.c")).alias("cell_col"), "cells", "days", "events", "first_ts", "last_ts"
    )
