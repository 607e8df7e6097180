"""Ready-to-run jobs over a folder of tables.

Each function takes a session and ``data_dir``, a folder holding the tables
``geo_events`` (the event log), ``geo_cities`` (the city sheet) and
``tz_names`` (valid time-zone names) as Parquet, and returns a DataFrame. Jobs
that write output put it under the session's checkpoint folder (see
:func:`geomarts.session.new_folder`). Parameters default to the project's
standard run: a window ending 2022-06-30, a 3-day home threshold, a 1 km
radius and a processing instant of 2022-07-05 00:00 UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geomarts.functions.time import local_time
from geomarts.operators import activity, events as ev, mobility, social
from geomarts.operators.located import event_calendar as calendar_of, located_events as locate
from geomarts.operators.nearest import zone_distance_matrix as distance_matrix
from geomarts.operators.timezones import zone_tz_match as tz_match
from geomarts.operators.timezones import zone_tz_resolution as tz_resolution
from geomarts.plans import circles, cities, communities, encounters, haunts, marts, placement, reports, routes
from geomarts.session import materialize, new_folder
from geomarts.sources.events import read_event_log
from geomarts.sources.events import read_events_by_event_time as scan_by_event_time
from geomarts.sources.events import read_events_window as scan_window
from geomarts.sources.marts import read_mart, write_mart
from geomarts.sources.zones import read_tz_names, read_zones as scan_zones

AS_OF = dt.date(2022, 6, 30)
WINDOW_DAYS = 3
HOME_DAYS = 3
RADIUS_KM = 1.0
NOW = dt.datetime(2022, 7, 5, 0, 0, 0)


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def geo_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_event_log(spark, _path(data_dir, "geo_events"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_zones(spark, _path(data_dir, "geo_cities"))


def tz_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tz_names(spark, _path(data_dir, "tz_names"))


def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return locate(geo_events(spark, data_dir), zones(spark, data_dir))


def _located_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located events computed once, for jobs that read them in several branches."""
    return materialize(_located(spark, data_dir))


# ---- scans -----------------------------------------------------------------


def read_events_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the 3 delivery days ending 2022-06-30."""
    return scan_window(spark, _path(data_dir, "geo_events"), AS_OF, WINDOW_DAYS)


def read_events_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose event time falls on the 3 UTC days ending 2022-06-30, wherever delivered."""
    return scan_by_event_time(spark, _path(data_dir, "geo_events"), AS_OF, WINDOW_DAYS)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city sheet as typed zones."""
    return zones(spark, data_dir)


# ---- events ----------------------------------------------------------------


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known-type events with a position, with acting user and event time."""
    return ev.normalize_events(geo_events(spark, data_dir))


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct event; re-delivered copies merged."""
    return ev.dedup_events(ev.normalize_events(geo_events(spark, data_dir)))


def located_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct event in its nearest zone."""
    return _located(spark, data_dir)


def event_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per outcome (kept or reject reason); rejected rows are quarantined to a folder."""
    summary, quarantine = ev.event_rejects(geo_events(spark, data_dir))
    write_mart(quarantine, new_folder(spark, "event_rejects_quarantine"), ["reason"])
    return summary


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per delivery day and delivery lag in days."""
    return ev.late_events(geo_events(spark, data_dir))


def event_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTC calendar keys of each located event with a time."""
    return calendar_of(_located(spark, data_dir))


# ---- zones and time zones ---------------------------------------------------


def zone_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Great-circle km between every ordered pair of zone centres."""
    return distance_matrix(zones(spark, data_dir))


def zone_tz_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's own time-zone name, if its city name is contained in one."""
    return tz_match(zones(spark, data_dir), tz_names(spark, data_dir))


def zone_tz_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each zone's own time zone, else the nearest matching zone's."""
    return tz_resolution(zones(spark, data_dir), tz_names(spark, data_dir))


# ---- where users are ---------------------------------------------------------


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's zone at their latest located event."""
    return mobility.current_city(_located(spark, data_dir))


def user_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local wall-clock time of each user's latest event in their current city."""
    current = mobility.current_city(_located(spark, data_dir))
    tz = marts.zone_tz_lookup(zones(spark, data_dir), tz_names(spark, data_dir), "nearest", "act_zone_id")
    return current.join(tz.where(F.col("tz").isNotNull()), "act_zone_id").select(
        "user_id", "act_city", "tz", local_time("ts", "tz").alias("local_time")
    )


def _homes(located: DataFrame, home_days: int) -> DataFrame:
    streaks = mobility.presence_streaks(mobility.daily_presence(located))
    return mobility.home_city(streaks, home_days)


def current_and_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current city next to home city (null without a home)."""
    located = _located_once(spark, data_dir)
    return (
        mobility.current_city(located)
        .join(_homes(located, HOME_DAYS), "user_id", "left")
        .select("user_id", "act_city", "home_zone_id", "home_city")
    )


def daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days each user spent in each zone, with the last event time there."""
    return mobility.daily_presence(_located(spark, data_dir)).drop("city")


def presence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive days a user was seen in the same zone."""
    daily = mobility.daily_presence(_located(spark, data_dir))
    return mobility.presence_streaks(daily).select(
        "user_id", "zone_id", "start_day", "end_day", "days", "last_ts"
    )


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home zone of each user: most recent run of at least 3 days."""
    return _homes(_located(spark, data_dir), HOME_DAYS)


def home_city_27_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home zone under the stricter threshold of 27 consecutive days."""
    return _homes(_located(spark, data_dir), 27)


def home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every home city of each user with its period."""
    return mobility.home_city_history(mobility.daily_presence(_located(spark, data_dir)), HOME_DAYS)


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's events compressed into visits."""
    return mobility.visits(_located(spark, data_dir))


def _away(located: DataFrame) -> DataFrame:
    return mobility.away_visits(mobility.visits(located), _homes(located, HOME_DAYS))


def away_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits outside the user's home zone."""
    return _away(_located_once(spark, data_dir))


def travel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and ordered cities of each user's away visits."""
    return mobility.travel_summary(_away(_located_once(spark, data_dir)))


def city_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive visits, per (from zone, to zone)."""
    return mobility.city_moves(mobility.visits(_located(spark, data_dir)))


def zone_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users currently in each zone."""
    return reports.zone_current_users(mobility.current_city(_located(spark, data_dir)))


def zone_residents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose home is each zone."""
    return reports.zone_residents(_homes(_located(spark, data_dir), HOME_DAYS))


def zone_local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and users per zone and local hour of day."""
    tz = marts.zone_tz_lookup(zones(spark, data_dir), tz_names(spark, data_dir), "nearest", "zone_id")
    return reports.zone_local_hour_activity(_located(spark, data_dir), tz)


def user_travel_km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive visits and km between city centres, per user."""
    return reports.user_travel_km(mobility.visits(_located(spark, data_dir)), zones(spark, data_dir))


def zone_away_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Away visits and distinct visitors per zone."""
    return reports.zone_away_visits(_away(_located_once(spark, data_dir)))


# ---- user mart ---------------------------------------------------------------


def _user_mart(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    return marts.user_mart(
        geo_events(spark, data_dir), zones(spark, data_dir), tz_names(spark, data_dir), HOME_DAYS, policy
    )


def user_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user mart over the whole log, nearest-zone time-zone policy, and read it back."""
    path = new_folder(spark, "user_mart")
    write_mart(_user_mart(spark, data_dir, "nearest"), path)
    return marts.read_user_mart(spark, path)


def user_mart_tz_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user mart keeping only users whose current city matches a time-zone name."""
    return _user_mart(spark, data_dir, "drop")


def user_mart_tz_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user mart with Australia/Canberra for cities matching no time-zone name."""
    return _user_mart(spark, data_dir, "default")


def user_mart_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user mart to its folder, replacing earlier output, and read it back."""
    return user_mart(spark, data_dir)


def user_mart_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """User mart of every 3-day partition window, one dated folder per window's last day."""
    daily = marts.user_mart_daily(
        geo_events(spark, data_dir), zones(spark, data_dir), tz_names(spark, data_dir), WINDOW_DAYS, HOME_DAYS
    )
    path = new_folder(spark, "user_mart_daily")
    write_mart(daily, path, ["as_of"])
    schema = T.StructType([*marts.USER_MART_SCHEMA.fields, T.StructField("as_of", T.DateType())])
    back = read_mart(spark, path, schema)
    return back.select("as_of", *marts.USER_MART_SCHEMA.fieldNames())


# ---- zone mart ---------------------------------------------------------------


def _calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_of(_located(spark, data_dir))


def zone_week_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located events per zone, month, ISO week and type."""
    return activity.zone_week_counts(_calendar(spark, data_dir))


def zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Located events per zone, month and type."""
    return activity.zone_month_counts(_calendar(spark, data_dir))


def zone_week_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts with one column per type."""
    return activity.zone_week_pivot(activity.zone_week_counts(_calendar(spark, data_dir)))


def zone_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly counts with one column per type."""
    return activity.zone_month_pivot(activity.zone_month_counts(_calendar(spark, data_dir)))


def zone_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone mart over the whole log, partitioned by month and week, and read it back."""
    path = new_folder(spark, "zone_mart")
    write_mart(activity.zone_mart(_calendar(spark, data_dir)), path, ["month", "week"])
    return marts.read_zone_mart(spark, path)


def zone_mart_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zone mart with the calendar year in its key."""
    return activity.zone_mart(_calendar(spark, data_dir), by_year=True)


def zone_mart_partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone mart partitioned by month and week, replacing all partitions; read back."""
    return zone_mart(spark, data_dir)


def zone_week_active_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact events and estimated distinct users per (month, week, zone)."""
    return reports.zone_week_active_users_approx(_calendar(spark, data_dir))


def zone_distance_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of event-to-centre distance per zone."""
    return reports.zone_distance_quantiles_approx(_located(spark, data_dir))


# ---- friend mart -------------------------------------------------------------


def _friends(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return marts.friend_pipeline(geo_events(spark, data_dir), zones(spark, data_dir), RADIUS_KM)


def subscription_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct user-channel subscription edges."""
    return social.subscription_edges(geo_events(spark, data_dir))


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct undirected messaging pairs."""
    return social.contact_edges(geo_events(spark, data_dir))


def channel_subscriber_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers per channel."""
    return social.channel_subscriber_counts(social.subscription_edges(geo_events(spark, data_dir)))


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every position of each user at their latest event time."""
    return social.last_positions(geo_events(spark, data_dir))


def shared_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users sharing a channel, with the number of shared channels."""
    return social.shared_channel_pairs(social.subscription_edges(geo_events(spark, data_dir)))


def uncontacted_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel-sharing pairs that never messaged."""
    events = geo_events(spark, data_dir)
    shared = social.shared_channel_pairs(social.subscription_edges(events))
    return social.uncontacted_channel_pairs(shared, social.contact_edges(events))


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both users' last positions for each uncontacted channel-sharing pair."""
    events = geo_events(spark, data_dir)
    shared = social.shared_channel_pairs(social.subscription_edges(events))
    pairs = social.uncontacted_channel_pairs(shared, social.contact_edges(events))
    return social.pair_positions(pairs, social.last_positions(events))


def pairs_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """User pairs whose last positions are within 1 km."""
    return _friends(spark, data_dir)["pairs_within_radius"]


def nearby_channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within 1 km that share a channel."""
    return _friends(spark, data_dir)["nearby_channel_pairs"]


def friend_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs within 1 km, sharing a channel, never messaged."""
    return _friends(spark, data_dir)["friend_candidates"]


def friend_pair_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones nearest to the left user of each candidate pair, ties kept."""
    return _friends(spark, data_dir)["friend_pair_zones"]


def _friend_mart(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    return marts.friend_mart(
        geo_events(spark, data_dir), zones(spark, data_dir), tz_names(spark, data_dir), RADIUS_KM, NOW, policy
    )


def friend_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the friend mart over the whole log, nearest-zone time-zone policy, and read it back."""
    path = new_folder(spark, "friend_mart")
    mart = _friend_mart(spark, data_dir, "nearest")
    write_mart(mart, path)
    return read_mart(spark, path, mart.schema)


def friend_mart_tz_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friend mart keeping only pairs whose zone matches a time-zone name."""
    return _friend_mart(spark, data_dir, "drop")


def friend_mart_tz_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """The friend mart with Australia/Canberra for zones matching no time-zone name."""
    return _friend_mart(spark, data_dir, "default")


def channel_zone_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers per channel and how many distinct home cities they live in."""
    edges = social.subscription_edges(geo_events(spark, data_dir))
    return reports.channel_zone_reach(edges, _homes(_located(spark, data_dir), HOME_DAYS))


def channel_zone_reach_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each channel spreads over home cities, per ISO week of subscription."""
    homes = _homes(_located(spark, data_dir), HOME_DAYS)
    return communities.channel_zone_reach_by_week(geo_events(spark, data_dir), homes)


def channel_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each user belonged to each channel, honouring unsubscribes."""
    return communities.channel_memberships(geo_events(spark, data_dir))


def channel_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten channels for each user that their contacts subscribe to and they do not."""
    events = geo_events(spark, data_dir)
    return communities.channel_recommendations(social.contact_edges(events), social.subscription_edges(events))


def registration_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each week's newly registered users are active in later weeks."""
    return communities.registration_retention(geo_events(spark, data_dir))


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected components of the contact graph."""
    return social.contact_components(social.contact_edges(geo_events(spark, data_dir)))


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circles of users who mostly message each other."""
    return circles.contact_communities(circles.message_counts(geo_events(spark, data_dir)))


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each user's contacts are contacts of each other."""
    return circles.contact_triangles(social.contact_edges(geo_events(spark, data_dir)))


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five users nearest to each user, however far away."""
    return placement.nearest_users(social.last_positions(geo_events(spark, data_dir)), 5)


def placed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event at its own position or at its user's last earlier one."""
    return placement.placed_events(geo_events(spark, data_dir))


def user_haunts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Small places to which each user keeps returning."""
    return haunts.user_haunts(dedup_events(spark, data_dir), 3)


def zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of users per zone and day, and estimate daily, weekly and monthly active users from these."""
    path = new_folder(spark, "daily_users")
    write_mart(cities.daily_user_sketches(_located(spark, data_dir)), path)
    return cities.rolling_active_users(read_mart(spark, path))


def city_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each city matters by where travellers come from and go to."""
    return cities.city_importance(city_moves(spark, data_dir), zones(spark, data_dir))


def common_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities that at least 2 % of users, and three of them, visited in the same order."""
    return routes.common_routes(visits(spark, data_dir), 3, 2)


def user_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of users who were within 1 km of each other within 15 minutes, anywhere in the log."""
    return encounters.user_encounters(ev.normalize_events(geo_events(spark, data_dir)), RADIUS_KM)


# ---- the refresh job ---------------------------------------------------------


def refresh_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all three marts for the window ending 2022-06-30; rows written per mart."""
    return marts.refresh_marts(
        spark,
        _path(data_dir, "geo_events"),
        _path(data_dir, "geo_cities"),
        _path(data_dir, "tz_names"),
        new_folder(spark, "marts"),
        AS_OF,
        WINDOW_DAYS,
        HOME_DAYS,
        RADIUS_KM,
        NOW,
    )


def rebuild_event_log(spark: SparkSession, log_path: str) -> DataFrame:
    """Rewrite the log at ``log_path`` with one schema, each event once, in folders by event day; read it back."""
    out = new_folder(spark, "event_log")
    write_mart(ev.rebuilt_log(read_event_log(spark, log_path)), out, ["date"])
    return read_event_log(spark, out)


def zone_mart_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart two weeks of day partitions at a time, rewriting only touched months."""
    from geomarts.plans.incremental import build_incrementally

    events = geo_events(spark, data_dir)
    # One value per delivery day: bounded by the calendar, not by the data.
    days = sorted(r.date for r in events.select("date").distinct().collect())
    root = new_folder(spark, "zone_mart_incremental")
    return build_incrementally(spark, events, zones(spark, data_dir), f"{root}/store", f"{root}/mart", days, 14)
