"""Reference SQL for DuckDB that states what each query returns, by brute force.

Each constant is the full result of one query over the tables ``geo_events``,
``geo_cities`` and ``tz_names`` registered as views. The SQL deliberately
avoids the Spark plans' shortcuts: the nearest zone ranks every event-zone
pair, proximity compares every pair of positions, components come from a
recursive closure. Tests compare each query with its constant.
"""

from __future__ import annotations

from geomarts.plans.circles import CONTACT_TRIANGLES_SQL
from geomarts.plans.encounters import USER_ENCOUNTERS_SQL
from geomarts.plans.haunts import USER_HAUNTS_SQL
from geomarts.plans.placement import NEAREST_USERS_SQL, PLACED_EVENTS_SQL

KNOWN = "('message', 'reaction', 'subscription', 'registration')"
NOW = "TIMESTAMP '2022-07-05 00:00:00'"


def hav(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Haversine km on a 6371 km sphere, h above 1 counted as 1."""
    h = (
        f"(sin((radians({lat2}) - radians({lat1})) / 2) * sin((radians({lat2}) - radians({lat1})) / 2)"
        f" + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * sin((radians({lon2}) - radians({lon1})) / 2) * sin((radians({lon2}) - radians({lon1})) / 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(CASE WHEN {h} > 1 THEN 1.0 ELSE {h} END)))"


def chain(
    source: str = "geo_events", home_days: int = 3, scope: str | None = None, zones_from: str | None = None
) -> str:
    """The CTEs every query builds on; ``scope`` prefixes every key (e.g. a window's last day).

    ``zones_from`` names a relation of typed zones (zone_id, city, lat, lon)
    to use instead of parsing the city sheet.
    """
    zones_sql = (
        f"SELECT zone_id, city, lat, lon FROM {zones_from}"
        if zones_from
        else """SELECT TRY_CAST(id AS INTEGER) AS zone_id, city,
         TRY_CAST(replace(lat, ',', '.') AS DOUBLE) AS lat,
         TRY_CAST(replace(lng, ',', '.') AS DOUBLE) AS lon
  FROM geo_cities"""
    )
    s = f"{scope}, " if scope else ""
    p = f"PARTITION BY {scope}, " if scope else "PARTITION BY "
    using = f"{scope}, " if scope else ""
    return f"""
zones AS (
  {zones_sql}
),
centred AS (SELECT * FROM zones WHERE lat IS NOT NULL AND lon IS NOT NULL),
norm AS (
  SELECT *, coalesce(event.message_from, event."user", event.reaction_from) AS user_id,
         coalesce(event.datetime, event.message_ts) AS ts
  FROM {source}
  WHERE event_type IN {KNOWN} AND lat IS NOT NULL AND lon IS NOT NULL
),
dedup AS (
  SELECT {s}event, event_type, lat, lon, any_value(user_id) AS user_id, any_value(ts) AS ts
  FROM norm GROUP BY {s}event, event_type, lat, lon
),
ranked AS (
  SELECT d.*, z.zone_id, z.city, {hav('d.lat', 'd.lon', 'z.lat', 'z.lon')} AS km
  FROM (SELECT *, row_number() OVER () AS eid FROM dedup) d, centred z
),
located AS (
  SELECT {s}user_id, event_type, ts, lat, lon, zone_id, city, km AS distance_km FROM (
    SELECT *, row_number() OVER (PARTITION BY eid ORDER BY km, zone_id) AS rn FROM ranked
  ) WHERE rn = 1
),
cal AS (
  SELECT {s}user_id, zone_id, event_type, ts, CAST(ts AS DATE) AS day, year(ts) AS year,
         month(ts) AS month, weekofyear(ts) AS week
  FROM located WHERE ts IS NOT NULL
),
current_c AS (
  SELECT {s}user_id, zone_id AS act_zone_id, city AS act_city, ts FROM (
    SELECT *, row_number() OVER ({p}user_id ORDER BY ts DESC NULLS LAST, zone_id DESC) AS rn
    FROM located
  ) WHERE rn = 1
),
daily AS (
  SELECT {s}user_id, zone_id, city, CAST(ts AS DATE) AS day, max(ts) AS last_ts
  FROM located WHERE user_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY {s}user_id, zone_id, city, CAST(ts AS DATE)
),
streaks AS (
  SELECT {s}user_id, zone_id, city, min(day) AS start_day, max(day) AS end_day,
         CAST(count(*) AS INTEGER) AS days, max(last_ts) AS last_ts
  FROM (SELECT *, day - CAST(row_number() OVER ({p}user_id, zone_id ORDER BY day) AS INTEGER) AS grp FROM daily)
  GROUP BY {s}user_id, zone_id, city, grp
),
home AS (
  SELECT {s}user_id, zone_id AS home_zone_id, city AS home_city FROM (
    SELECT *, row_number() OVER ({p}user_id ORDER BY last_ts DESC, zone_id DESC) AS rn
    FROM streaks WHERE days >= {home_days}
  ) WHERE rn = 1
),
visit_rows AS (
  SELECT {s}user_id, ts, zone_id, city FROM (
    SELECT *, lead(zone_id) OVER ({p}user_id ORDER BY ts, zone_id) AS nz FROM (
      SELECT DISTINCT {s}user_id, ts, zone_id, city FROM located
      WHERE user_id IS NOT NULL AND ts IS NOT NULL
    )
  ) WHERE nz IS NULL OR nz <> zone_id
),
away AS (
  SELECT v.* FROM visit_rows v LEFT JOIN home h USING ({using}user_id)
  WHERE h.home_zone_id IS NULL OR v.zone_id <> h.home_zone_id
),
travel AS (
  SELECT {s}user_id, count(*) AS travel_count, list(city ORDER BY ts, zone_id) AS travel_array
  FROM away GROUP BY {s}user_id
),
tzmatch AS (
  SELECT z.zone_id, z.city, min(t.tz_name) AS tz
  FROM zones z LEFT JOIN tz_names t
    ON z.city IS NOT NULL AND length(z.city) > 0 AND contains(t.tz_name, z.city)
  GROUP BY z.zone_id, z.city
),
tzres AS (
  SELECT c.zone_id, m.tz AS own_tz,
         CASE WHEN m.tz IS NOT NULL THEN m.tz ELSE nb.tz END AS tz,
         CASE WHEN m.tz IS NOT NULL THEN c.zone_id ELSE nb.zone_id END AS tz_zone_id
  FROM centred c JOIN tzmatch m ON m.zone_id = c.zone_id
  LEFT JOIN (
    SELECT a.zone_id AS asking, b.zone_id, b.tz,
           row_number() OVER (PARTITION BY a.zone_id ORDER BY {hav('a.lat', 'a.lon', 'b.lat', 'b.lon')}, b.zone_id) AS rn
    FROM centred a,
         (SELECT c2.*, m2.tz FROM centred c2 JOIN tzmatch m2 ON m2.zone_id = c2.zone_id WHERE m2.tz IS NOT NULL) b
  ) nb ON nb.asking = c.zone_id AND nb.rn = 1
),
wk AS (SELECT zone_id, month, week, event_type, count(*) AS n FROM cal GROUP BY ALL),
mo AS (SELECT zone_id, month, event_type, count(*) AS n FROM cal GROUP BY ALL),
wp AS (
  SELECT zone_id, month, week,
    CAST(sum(n) FILTER (WHERE event_type = 'message') AS BIGINT) AS week_message,
    CAST(sum(n) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS week_reaction,
    CAST(sum(n) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS week_subscription,
    CAST(sum(n) FILTER (WHERE event_type = 'registration') AS BIGINT) AS week_user
  FROM wk GROUP BY zone_id, month, week
),
mp AS (
  SELECT zone_id, month,
    CAST(sum(n) FILTER (WHERE event_type = 'message') AS BIGINT) AS month_message,
    CAST(sum(n) FILTER (WHERE event_type = 'reaction') AS BIGINT) AS month_reaction,
    CAST(sum(n) FILTER (WHERE event_type = 'subscription') AS BIGINT) AS month_subscription,
    CAST(sum(n) FILTER (WHERE event_type = 'registration') AS BIGINT) AS month_user
  FROM mo GROUP BY zone_id, month
),
zmart AS (
  SELECT w.month, w.week, w.zone_id, week_message, week_reaction, week_subscription, week_user,
         month_message, month_reaction, month_subscription, month_user
  FROM wp w JOIN mp m ON m.zone_id = w.zone_id AND m.month = w.month
),
edges AS (
  SELECT DISTINCT event."user" AS user_id, event.subscription_channel AS channel_id FROM {source}
  WHERE event_type = 'subscription' AND event."user" IS NOT NULL AND event.subscription_channel IS NOT NULL
),
contacts AS (
  SELECT DISTINCT least(event.message_from, event.message_to) AS user_left,
         greatest(event.message_from, event.message_to) AS user_right
  FROM {source}
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
lastpos AS (
  SELECT DISTINCT user_id, ts, lat, lon FROM (
    SELECT event."user" AS user_id, event.datetime AS ts, lat, lon,
           max(event.datetime) OVER (PARTITION BY event."user") AS mx
    FROM {source}
    WHERE event."user" IS NOT NULL AND event.datetime IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
  ) WHERE ts = mx
),
pospairs AS (
  SELECT a.user_id AS user_left, b.user_id AS user_right, a.lat AS lat_left, a.lon AS lon_left,
         b.lat AS lat_right, b.lon AS lon_right, {hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
  FROM lastpos a JOIN lastpos b ON a.user_id < b.user_id
),
within_r AS (SELECT user_left, user_right, min(km) AS km FROM pospairs WHERE km <= 1.0 GROUP BY ALL),
sharing AS (
  SELECT * FROM within_r w WHERE EXISTS (
    SELECT 1 FROM edges e1 JOIN edges e2 ON e1.channel_id = e2.channel_id
    WHERE e1.user_id = w.user_left AND e2.user_id = w.user_right)
),
candidates AS (
  SELECT * FROM sharing s WHERE NOT EXISTS (
    SELECT 1 FROM contacts c WHERE c.user_left = s.user_left AND c.user_right = s.user_right)
),
pair_zone AS (
  SELECT DISTINCT user_left, user_right, zone_id, km FROM (
    SELECT *, min(km) OVER (PARTITION BY user_left, user_right) AS m FROM (
      SELECT lp.user_left, lp.user_right, z.zone_id, {hav('lp.lat_left', 'lp.lon_left', 'z.lat', 'z.lon')} AS km
      FROM (
        SELECT DISTINCT p.user_left, p.user_right, p.lat_left, p.lon_left FROM pospairs p
        JOIN candidates c ON c.user_left = p.user_left AND c.user_right = p.user_right
        WHERE p.km <= 1.0
      ) lp, centred z
    )
  ) WHERE km = m
),
pair_choice AS (SELECT user_left, user_right, min(zone_id) AS zone_id FROM pair_zone GROUP BY ALL)
"""


def _with(body: str, prefix: str = "", **kw) -> str:
    return f"WITH {prefix}{chain(**kw)}\n{body}"


def user_mart_sql(tz_join: str, tz_expr: str, **kw) -> str:
    """The user mart with a given time-zone join; ``kw`` go to :func:`_with`."""
    return _with(
        f"""SELECT c.user_id, c.act_city, h.home_city, t.travel_count, t.travel_array,
       timezone({tz_expr}, timezone('UTC', c.ts)) AS local_time
FROM current_c c LEFT JOIN home h ON h.user_id = c.user_id
LEFT JOIN travel t ON t.user_id = c.user_id
{tz_join}""",
        **kw,
    )


def friend_mart_sql(tz_join: str, tz_expr: str, now: str = NOW, **kw) -> str:
    """The friend mart at instant ``now`` with a given time-zone join."""
    return _with(
        f"""SELECT p.user_left, p.user_right, CAST({now} AS DATE) AS processed_dttm, p.zone_id,
       timezone({tz_expr}, timezone('UTC', {now})) AS local_time
FROM pair_choice p {tz_join}""",
        **kw,
    )


READ_EVENTS_WINDOW_SQL = "SELECT * FROM geo_events WHERE date BETWEEN DATE '2022-06-28' AND DATE '2022-06-30'"
READ_EVENTS_BY_EVENT_TIME_SQL = """SELECT * FROM geo_events
WHERE CAST(coalesce(event.datetime, event.message_ts) AS DATE) BETWEEN DATE '2022-06-28' AND DATE '2022-06-30'"""
READ_ZONES_SQL = _with("SELECT * FROM zones")
NORMALIZE_EVENTS_SQL = _with("SELECT event, event_type, lat, lon, date, user_id, ts FROM norm")
DEDUP_EVENTS_SQL = _with("SELECT * FROM dedup")
LOCATED_EVENTS_SQL = _with("SELECT * FROM located")
EVENT_REJECTS_SQL = f"""SELECT reason, count(*) AS rows FROM (
  SELECT CASE
    WHEN event_type IS NULL OR event_type NOT IN {KNOWN} THEN 'unknown_type'
    WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
    WHEN row_number() OVER (PARTITION BY event, event_type, lat, lon ORDER BY date) > 1 THEN 'repeated'
    ELSE 'kept' END AS reason
  FROM geo_events
) GROUP BY reason"""
LATE_EVENTS_SQL = """SELECT date, CAST(date - CAST(coalesce(event.datetime, event.message_ts) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM geo_events WHERE coalesce(event.datetime, event.message_ts) IS NOT NULL GROUP BY ALL"""
EVENT_CALENDAR_SQL = _with("SELECT * FROM cal")
ZONE_DISTANCE_MATRIX_SQL = _with(
    f"SELECT a.zone_id AS zone_a, b.zone_id AS zone_b, {hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km FROM centred a, centred b"
)
ZONE_TZ_MATCH_SQL = _with("SELECT * FROM tzmatch")
ZONE_TZ_RESOLUTION_SQL = _with("SELECT * FROM tzres")
CURRENT_CITY_SQL = _with("SELECT * FROM current_c")
USER_LOCAL_TIME_SQL = _with(
    """SELECT c.user_id, c.act_city, r.tz, timezone(r.tz, timezone('UTC', c.ts)) AS local_time
FROM current_c c JOIN tzres r ON r.zone_id = c.act_zone_id WHERE r.tz IS NOT NULL"""
)
CURRENT_AND_HOME_CITY_SQL = _with(
    """SELECT c.user_id, c.act_city, h.home_zone_id, h.home_city
FROM current_c c LEFT JOIN home h ON h.user_id = c.user_id"""
)
DAILY_PRESENCE_SQL = _with("SELECT user_id, zone_id, day, last_ts FROM daily")
PRESENCE_STREAKS_SQL = _with("SELECT user_id, zone_id, start_day, end_day, days, last_ts FROM streaks")
HOME_CITY_SQL = _with("SELECT * FROM home")
HOME_CITY_27_DAYS_SQL = _with("SELECT * FROM home", home_days=27)
VISITS_SQL = _with("SELECT * FROM visit_rows")
AWAY_VISITS_SQL = _with("SELECT * FROM away")
TRAVEL_SUMMARY_SQL = _with("SELECT * FROM travel")
CITY_MOVES_SQL = _with(
    """SELECT zone_id AS from_zone_id, nz AS to_zone_id, count(*) AS moves, count(DISTINCT user_id) AS users
FROM (SELECT *, lead(zone_id) OVER (PARTITION BY user_id ORDER BY ts, zone_id) AS nz FROM visit_rows)
WHERE nz IS NOT NULL GROUP BY ALL"""
)
ZONE_CURRENT_USERS_SQL = _with(
    """SELECT act_zone_id AS zone_id, act_city AS city, count(DISTINCT user_id) AS users
FROM current_c WHERE user_id IS NOT NULL GROUP BY ALL"""
)
ZONE_RESIDENTS_SQL = _with(
    "SELECT home_zone_id AS zone_id, home_city AS city, count(*) AS residents FROM home GROUP BY ALL"
)
ZONE_AWAY_VISITS_SQL = _with(
    "SELECT zone_id, city, count(*) AS visits, count(DISTINCT user_id) AS visitors FROM away GROUP BY ALL"
)
ZONE_LOCAL_HOUR_ACTIVITY_SQL = _with(
    """SELECT l.zone_id, l.city, CAST(hour(timezone(r.tz, timezone('UTC', l.ts))) AS INTEGER) AS local_hour,
       count(*) AS events, count(DISTINCT l.user_id) AS users
FROM located l JOIN tzres r ON r.zone_id = l.zone_id
WHERE l.ts IS NOT NULL AND r.tz IS NOT NULL GROUP BY ALL"""
)
USER_TRAVEL_KM_SQL = _with(
    f"""SELECT user_id, count(*) AS moves, sum({hav('a.lat', 'a.lon', 'b.lat', 'b.lon')}) AS km
FROM (SELECT *, lead(zone_id) OVER (PARTITION BY user_id ORDER BY ts, zone_id) AS nz FROM visit_rows) v
JOIN centred a ON a.zone_id = v.zone_id JOIN centred b ON b.zone_id = v.nz
GROUP BY user_id"""
)
CHANNEL_ZONE_REACH_SQL = _with(
    """SELECT e.channel_id, count(DISTINCT e.user_id) AS subscribers,
       count(DISTINCT CASE WHEN h.home_zone_id IS NOT NULL THEN e.user_id END) AS with_home,
       count(DISTINCT h.home_zone_id) AS home_zones
FROM edges e LEFT JOIN home h ON h.user_id = e.user_id GROUP BY e.channel_id"""
)
CHANNEL_ZONE_REACH_BY_WEEK_SQL = _with(
    """SELECT w.channel_id, w.iso_year, w.week, count(DISTINCT w.user_id) AS subscribers,
       count(DISTINCT CASE WHEN h.home_zone_id IS NOT NULL THEN w.user_id END) AS with_home,
       count(DISTINCT h.home_zone_id) AS home_zones,
       (SELECT count(DISTINCT h2.home_zone_id) FROM subs p JOIN home h2 ON h2.user_id = p.user_id
        WHERE p.channel_id = w.channel_id AND (p.iso_year, p.week) <= (w.iso_year, w.week)) AS home_zones_to_date
FROM subs w LEFT JOIN home h ON h.user_id = w.user_id GROUP BY w.channel_id, w.iso_year, w.week""",
    prefix="""subs AS (
  SELECT event.user AS user_id, event.subscription_channel AS channel_id,
         CAST(isoyear(coalesce(event.datetime, event.message_ts)) AS INTEGER) AS iso_year,
         CAST(week(coalesce(event.datetime, event.message_ts)) AS INTEGER) AS week
  FROM geo_events WHERE event_type = 'subscription' AND event.user IS NOT NULL
    AND event.subscription_channel IS NOT NULL AND coalesce(event.datetime, event.message_ts) IS NOT NULL),
""",
)
CHANNEL_MEMBERSHIPS_SQL = """WITH steps AS (
  SELECT DISTINCT event.user AS user_id, event.subscription_channel AS channel_id,
         coalesce(event.datetime, event.message_ts) AS ts, event_type AS kind
  FROM geo_events WHERE event_type IN ('subscription', 'unsubscribe')
), subs AS (SELECT * FROM steps WHERE kind = 'subscription' AND ts IS NOT NULL AND user_id IS NOT NULL AND channel_id IS NOT NULL),
ends AS (
  SELECT s.user_id, s.channel_id, s.ts, (SELECT min(u.ts) FROM steps u WHERE u.kind = 'unsubscribe'
    AND u.user_id = s.user_id AND u.channel_id = s.channel_id AND u.ts >= s.ts) AS to_ts FROM subs s)
SELECT user_id, channel_id, min(ts) AS from_ts, to_ts FROM ends GROUP BY user_id, channel_id, to_ts"""
CHANNEL_RECOMMENDATIONS_SQL = _with(
    """SELECT user_id, channel_id, CAST(rank AS INTEGER) AS rank, contacts FROM (
  SELECT user_id, channel_id, contacts,
         row_number() OVER (PARTITION BY user_id ORDER BY contacts DESC, channel_id) AS rank
  FROM (SELECT k.a AS user_id, e.channel_id, count(DISTINCT k.b) AS contacts
        FROM (SELECT user_left AS a, user_right AS b FROM contacts UNION SELECT user_right, user_left FROM contacts) k
        JOIN edges e ON e.user_id = k.b
        WHERE k.a <> k.b AND NOT EXISTS (SELECT 1 FROM edges o WHERE o.user_id = k.a AND o.channel_id = e.channel_id)
        GROUP BY k.a, e.channel_id))
WHERE rank <= 10"""
)
REGISTRATION_RETENTION_SQL = f"""WITH rows AS (
  SELECT coalesce(event.message_from, event.user, event.reaction_from) AS user_id, event_type,
         CAST(date_trunc('week', coalesce(event.datetime, event.message_ts)) AS DATE) AS week
  FROM geo_events WHERE event_type IN {KNOWN}
), cohorts AS (
  SELECT user_id, min(week) AS cohort_week FROM rows
  WHERE event_type = 'registration' AND week IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id)
SELECT c.cohort_week, CAST((r.week - c.cohort_week) // 7 AS INTEGER) AS weeks_since,
       (SELECT count(*) FROM cohorts o WHERE o.cohort_week = c.cohort_week) AS cohort_users,
       count(DISTINCT c.user_id) AS active_users
FROM cohorts c JOIN rows r ON r.user_id = c.user_id AND r.week >= c.cohort_week
GROUP BY c.cohort_week, weeks_since"""
USER_MART_SQL = user_mart_sql("LEFT JOIN tzres r ON r.zone_id = c.act_zone_id", "r.tz")
USER_MART_TZ_DROP_SQL = user_mart_sql(
    "JOIN tzmatch r ON r.zone_id = c.act_zone_id AND r.tz IS NOT NULL", "r.tz"
)
USER_MART_TZ_DEFAULT_SQL = user_mart_sql(
    "LEFT JOIN tzmatch r ON r.zone_id = c.act_zone_id", "coalesce(r.tz, 'Australia/Canberra')"
)
USER_MART_DAILY_SQL = f"""WITH spread AS (
  SELECT g.*, CAST(g.date + d.k AS DATE) AS as_of
  FROM geo_events g, (SELECT unnest([0, 1, 2]) AS k) d
  WHERE g.date + d.k <= (SELECT max(date) FROM geo_events)
), {chain(source='spread', scope='as_of')}
SELECT c.as_of, c.user_id, c.act_city, h.home_city, t.travel_count, t.travel_array,
       timezone(r.tz, timezone('UTC', c.ts)) AS local_time
FROM current_c c
LEFT JOIN home h ON h.as_of = c.as_of AND h.user_id = c.user_id
LEFT JOIN travel t ON t.as_of = c.as_of AND t.user_id = c.user_id
LEFT JOIN tzres r ON r.zone_id = c.act_zone_id"""
ZONE_WEEK_COUNTS_SQL = _with("SELECT * FROM wk")
ZONE_MONTH_COUNTS_SQL = _with("SELECT * FROM mo")
ZONE_WEEK_PIVOT_SQL = _with("SELECT * FROM wp")
ZONE_MONTH_PIVOT_SQL = _with("SELECT * FROM mp")
ZONE_MART_SQL = _with("SELECT * FROM zmart")
ZONE_MART_BY_YEAR_SQL = _with(
    """SELECT year, month, week, zone_id, week_message, week_reaction, week_subscription, week_user,
  CAST(sum(week_message) OVER m AS BIGINT) AS month_message,
  CAST(sum(week_reaction) OVER m AS BIGINT) AS month_reaction,
  CAST(sum(week_subscription) OVER m AS BIGINT) AS month_subscription,
  CAST(sum(week_user) OVER m AS BIGINT) AS month_user
FROM (
  SELECT year, month, week, zone_id,
    nullif(count(*) FILTER (WHERE event_type = 'message'), 0) AS week_message,
    nullif(count(*) FILTER (WHERE event_type = 'reaction'), 0) AS week_reaction,
    nullif(count(*) FILTER (WHERE event_type = 'subscription'), 0) AS week_subscription,
    nullif(count(*) FILTER (WHERE event_type = 'registration'), 0) AS week_user
  FROM cal GROUP BY year, month, week, zone_id
)
WINDOW m AS (PARTITION BY zone_id, year, month)"""
)
SUBSCRIPTION_EDGES_SQL = _with("SELECT * FROM edges")
CONTACT_EDGES_SQL = _with("SELECT * FROM contacts")
CHANNEL_SUBSCRIBER_COUNTS_SQL = _with(
    "SELECT channel_id, count(DISTINCT user_id) AS subscribers FROM edges GROUP BY ALL"
)
LAST_POSITIONS_SQL = _with("SELECT * FROM lastpos")
SHARED_CHANNEL_PAIRS_SQL = _with(
    """SELECT a.user_id AS user_left, b.user_id AS user_right, count(*) AS n_shared
FROM edges a JOIN edges b ON a.channel_id = b.channel_id AND a.user_id < b.user_id GROUP BY ALL"""
)
_UNCONTACTED = """SELECT DISTINCT a.user_id AS user_left, b.user_id AS user_right
FROM edges a JOIN edges b ON a.channel_id = b.channel_id AND a.user_id < b.user_id
WHERE NOT EXISTS (SELECT 1 FROM contacts c WHERE c.user_left = a.user_id AND c.user_right = b.user_id)"""
UNCONTACTED_CHANNEL_PAIRS_SQL = _with(_UNCONTACTED)
PAIR_POSITIONS_SQL = _with(
    f"""SELECT u.user_left, u.user_right, a.lat AS lat_left, a.lon AS lon_left, b.lat AS lat_right,
       b.lon AS lon_right, {hav('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS km
FROM ({_UNCONTACTED}) u JOIN lastpos a ON a.user_id = u.user_left JOIN lastpos b ON b.user_id = u.user_right"""
)
PAIRS_WITHIN_RADIUS_SQL = _with("SELECT * FROM within_r")
NEARBY_CHANNEL_PAIRS_SQL = _with("SELECT * FROM sharing")
FRIEND_CANDIDATES_SQL = _with("SELECT * FROM candidates")
FRIEND_PAIR_ZONES_SQL = _with("SELECT * FROM pair_zone")
FRIEND_MART_SQL = friend_mart_sql("LEFT JOIN tzres r ON r.zone_id = p.zone_id", "r.tz")
FRIEND_MART_TZ_DROP_SQL = friend_mart_sql("JOIN tzmatch r ON r.zone_id = p.zone_id AND r.tz IS NOT NULL", "r.tz")
FRIEND_MART_TZ_DEFAULT_SQL = friend_mart_sql(
    "LEFT JOIN tzmatch r ON r.zone_id = p.zone_id", "coalesce(r.tz, 'Australia/Canberra')"
)
CONTACT_COMPONENTS_SQL = f"""WITH RECURSIVE
contacts AS (
  SELECT DISTINCT least(event.message_from, event.message_to) AS a,
         greatest(event.message_from, event.message_to) AS b
  FROM geo_events
  WHERE event_type = 'message' AND event.message_from IS NOT NULL AND event.message_to IS NOT NULL
),
links AS (SELECT a, b FROM contacts UNION SELECT b, a FROM contacts),
reach(u, v) AS (
  SELECT a, b FROM links
  UNION
  SELECT r.u, l.b FROM reach r JOIN links l ON l.a = r.v
),
comp AS (SELECT u AS user_id, least(u, min(v)) AS component FROM reach GROUP BY u)
SELECT user_id, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""
_WINDOW = "win AS (SELECT * FROM geo_events WHERE date BETWEEN DATE '2022-06-28' AND DATE '2022-06-30'),"
REFRESH_MARTS_SQL = f"""WITH {_WINDOW} {chain(source='win')}
SELECT 'user' AS mart, (SELECT count(*) FROM current_c) AS rows
UNION ALL SELECT 'zone', (SELECT count(*) FROM zmart)
UNION ALL SELECT 'friend', (SELECT count(*) FROM pair_choice)"""


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL."""
    names = {
        "read_events_window": READ_EVENTS_WINDOW_SQL,
        "read_events_by_event_time": READ_EVENTS_BY_EVENT_TIME_SQL,
        "read_zones": READ_ZONES_SQL,
        "normalize_events": NORMALIZE_EVENTS_SQL,
        "dedup_events": DEDUP_EVENTS_SQL,
        "located_events": LOCATED_EVENTS_SQL,
        "event_rejects": EVENT_REJECTS_SQL,
        "late_events": LATE_EVENTS_SQL,
        "event_calendar": EVENT_CALENDAR_SQL,
        "zone_distance_matrix": ZONE_DISTANCE_MATRIX_SQL,
        "zone_tz_match": ZONE_TZ_MATCH_SQL,
        "zone_tz_resolution": ZONE_TZ_RESOLUTION_SQL,
        "current_city": CURRENT_CITY_SQL,
        "user_local_time": USER_LOCAL_TIME_SQL,
        "current_and_home_city": CURRENT_AND_HOME_CITY_SQL,
        "daily_presence": DAILY_PRESENCE_SQL,
        "presence_streaks": PRESENCE_STREAKS_SQL,
        "home_city": HOME_CITY_SQL,
        "home_city_27_days": HOME_CITY_27_DAYS_SQL,
        "visits": VISITS_SQL,
        "away_visits": AWAY_VISITS_SQL,
        "travel_summary": TRAVEL_SUMMARY_SQL,
        "city_moves": CITY_MOVES_SQL,
        "zone_current_users": ZONE_CURRENT_USERS_SQL,
        "zone_residents": ZONE_RESIDENTS_SQL,
        "zone_away_visits": ZONE_AWAY_VISITS_SQL,
        "zone_local_hour_activity": ZONE_LOCAL_HOUR_ACTIVITY_SQL,
        "user_travel_km": USER_TRAVEL_KM_SQL,
        "user_mart": USER_MART_SQL,
        "user_mart_tz_drop": USER_MART_TZ_DROP_SQL,
        "user_mart_tz_default": USER_MART_TZ_DEFAULT_SQL,
        "user_mart_write": USER_MART_SQL,
        "user_mart_daily": USER_MART_DAILY_SQL,
        "zone_week_counts": ZONE_WEEK_COUNTS_SQL,
        "zone_month_counts": ZONE_MONTH_COUNTS_SQL,
        "zone_week_pivot": ZONE_WEEK_PIVOT_SQL,
        "zone_month_pivot": ZONE_MONTH_PIVOT_SQL,
        "zone_mart": ZONE_MART_SQL,
        "zone_mart_by_year": ZONE_MART_BY_YEAR_SQL,
        "zone_mart_partitioned_write": ZONE_MART_SQL,
        "subscription_edges": SUBSCRIPTION_EDGES_SQL,
        "contact_edges": CONTACT_EDGES_SQL,
        "channel_subscriber_counts": CHANNEL_SUBSCRIBER_COUNTS_SQL,
        "last_positions": LAST_POSITIONS_SQL,
        "shared_channel_pairs": SHARED_CHANNEL_PAIRS_SQL,
        "uncontacted_channel_pairs": UNCONTACTED_CHANNEL_PAIRS_SQL,
        "pair_positions": PAIR_POSITIONS_SQL,
        "pairs_within_radius": PAIRS_WITHIN_RADIUS_SQL,
        "nearby_channel_pairs": NEARBY_CHANNEL_PAIRS_SQL,
        "friend_candidates": FRIEND_CANDIDATES_SQL,
        "friend_pair_zones": FRIEND_PAIR_ZONES_SQL,
        "friend_mart": FRIEND_MART_SQL,
        "friend_mart_tz_drop": FRIEND_MART_TZ_DROP_SQL,
        "friend_mart_tz_default": FRIEND_MART_TZ_DEFAULT_SQL,
        "contact_components": CONTACT_COMPONENTS_SQL,
        "channel_zone_reach": CHANNEL_ZONE_REACH_SQL,
        "channel_zone_reach_by_week": CHANNEL_ZONE_REACH_BY_WEEK_SQL,
        "channel_memberships": CHANNEL_MEMBERSHIPS_SQL,
        "channel_recommendations": CHANNEL_RECOMMENDATIONS_SQL,
        "registration_retention": REGISTRATION_RETENTION_SQL,
        "user_encounters": USER_ENCOUNTERS_SQL,
        "contact_triangles": CONTACT_TRIANGLES_SQL,
        "nearest_users": NEAREST_USERS_SQL,
        "placed_events": PLACED_EVENTS_SQL,
        "user_haunts": USER_HAUNTS_SQL,
        "refresh_marts": REFRESH_MARTS_SQL,
        "zone_mart_incremental": ZONE_MART_SQL,
    }
    return names
