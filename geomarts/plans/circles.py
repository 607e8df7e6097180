"""Circles in the contact graph: triangles of contacts, and communities that mostly write to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomarts.operators.skew import ROWS_PER_BLOCK, blocked_join
from geomarts.session import materialize, store

# Every group of three contacts listed.
CONTACT_TRIANGLES_SQL = """
WITH edges AS (
  SELECT DISTINCT least(event.message_from, event.message_to) AS a, greatest(event.message_from, event.message_to) AS b
  FROM geo_events WHERE event_type = 'message' AND event.message_from <> event.message_to
), ends AS (
  SELECT a AS u, b AS v FROM edges UNION ALL SELECT b, a FROM edges
), sizes AS (
  SELECT u, count(*) AS contacts FROM ends GROUP BY u
), closed AS (
  SELECT x.u, count(*) AS n FROM ends x JOIN ends y ON x.u = y.u AND x.v < y.v JOIN edges e ON e.a = x.v AND e.b = y.v GROUP BY x.u
)
SELECT u AS user_id, contacts, coalesce(n, 0) AS triangles,
       CASE WHEN contacts > 1 THEN coalesce(n, 0) / (contacts * (contacts - 1) / 2) END AS clustering
FROM sizes LEFT JOIN closed USING (u)
"""


def contact_triangles(contacts: DataFrame, rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """``contacts``, ``triangles`` and ``clustering`` of every user with a contact other than themself.

    ``contacts`` has ``user_left`` and ``user_right``. A triangle is a pair of a
    user's contacts who are contacts of each other; ``clustering`` is their share
    of all such pairs, null with a single contact.

    Each edge points to its end with more contacts. A triangle then has one user
    who points at the two others, and even a hub with millions of contacts points
    at few, so pairs are only formed where there are few to form.
    """
    edges = contacts.where("user_left != user_right").selectExpr("least(user_left, user_right) AS a", "greatest(user_left, user_right) AS b").distinct()
    edges = edges.transform(materialize)
    ends = edges.select(F.explode(F.array("a", "b")).alias("user_id"))
    sizes = ends.groupBy("user_id").agg(F.count(F.lit(1)).alias("contacts")).transform(materialize)
    a, b = (sizes.select(F.col("user_id").alias(c), F.col("contacts").alias(f"n_{c}")) for c in "ab")
    up = F.struct("n_a", "a") < F.struct("n_b", "b")
    pointed = (
        edges.join(a, "a")
        .join(b, "b")
        .select(F.when(up, F.col("a")).otherwise(F.col("b")).alias("u"), F.when(up, F.col("b")).otherwise(F.col("a")).alias("v"))
        .transform(materialize)
    )
    pairs = blocked_join(pointed, pointed.withColumnRenamed("v", "w"), ["u"], "v", "w", rows_per_block).where("v < w")
    closed = pairs.join(edges.select(F.col("a").alias("v"), F.col("b").alias("w")), ["v", "w"])
    triangles = closed.select(F.explode(F.array("u", "v", "w")).alias("user_id")).groupBy("user_id").agg(F.count(F.lit(1)).alias("triangles"))
    n = F.col("contacts")
    return sizes.join(triangles, "user_id", "left").select(
        "user_id",
        "contacts",
        F.coalesce("triangles", F.lit(0)).alias("triangles"),
        F.when(n > 1, F.coalesce("triangles", F.lit(0)) / (n * (n - 1) / 2)).alias("clustering"),
    )


def message_counts(events: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``weight``: how many messages two different users exchanged, smaller id first."""
    a, b = F.col("event.message_from"), F.col("event.message_to")
    return (
        events.where((F.col("event_type") == "message") & (a != b))
        .groupBy(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def contact_communities(messages: DataFrame) -> DataFrame:
    """``user_id``, ``community`` (its smallest user id) and its ``size`` for everyone who exchanged messages.

    ``messages`` is the result of :func:`message_counts`. Communities are chosen
    for high modularity: more messages inside them than their members' activity
    would give by chance, so a few messages between two circles do not merge them.

    Every group, at first a single user, looks for the neighbour that it would
    gain most by joining. Where two groups choose each other, the one with the
    smaller id becomes a host, and all groups that chose it join it. The messages
    between groups are then added up, so the graph shrinks from round to round,
    until no group gains by any move.
    """
    edges = messages.selectExpr("inline(array(struct(a AS u, b AS v, weight), struct(b AS u, a AS v, weight)))").transform(store)
    total = edges.agg(F.sum("weight")).first()[0] or 0.0
    nodes = edges.groupBy("u").agg(F.sum("weight").alias("degree"))
    found = nodes.select(F.col("u").alias("user_id"), F.col("u").alias("home")).transform(store)
    while total:
        degrees = [nodes.select(F.col("u").alias(c), F.col("degree").alias(f"degree_{c}")) for c in "uv"]
        gain = F.col("weight") - F.col("degree_u") * F.col("degree_v") / total
        best = edges.where("u != v").join(degrees[0], "u").join(degrees[1], "v").where(gain > 1e-9)
        best = best.groupBy("u").agg(F.max(F.struct(F.round(gain, 9).alias("gain"), (-F.col("v")).alias("v"))).alias("best"))
        chosen = best.select("u", (-F.col("best.v")).alias("to")).transform(store)
        if chosen.isEmpty():
            break
        back = chosen.select(F.col("u").alias("to"), F.col("to").alias("back"))
        hosts = chosen.join(back, "to").where("back = u AND u < to").select(F.col("u").alias("to"))
        moves = chosen.join(hosts, "to", "left_semi")
        moved = lambda df, c: df.join(moves.select(F.col("u").alias(c), "to"), c, "left").withColumn(c, F.coalesce("to", c)).drop("to")
        found = moved(found, "home").transform(store)
        edges = moved(moved(edges, "u"), "v").groupBy("u", "v").agg(F.sum("weight").alias("weight")).transform(store)
        nodes = edges.groupBy("u").agg(F.sum("weight").alias("degree"))
    groups = found.groupBy("home").agg(F.min("user_id").alias("community"), F.count(F.lit(1)).alias("size"))
    return found.join(groups, "home").select("user_id", "community", "size")
