"""Serving queries: point lookups, filtered pages, summaries and lane rankings.

A lookup key may be a plain value or a one-row DataFrame (for instance a key
chosen by another aggregation); the latter is applied as a broadcast semi
join, which is safe because a global aggregate has exactly one row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import count_where, date_literal, ratio
from parcelkit.operators.relational import filter_by_keys, latest_per_key, lookup, paginate
from parcelkit.plans.features import (
    CUSTOMER_SEGMENTS_SQL,
    DELIVERY_PREDICTIONS_SQL,
    ROUTE_PERFORMANCE_SQL,
)
from parcelkit.plans.staging import STG_LOCATIONS_SQL, STG_PACKAGES_SQL, STG_TRACKING_EVENTS_SQL
from parcelkit.plans.warehouse import FACT_DELIVERIES_SQL

DELIVERY_COLUMNS = [
    "package_id", "tracking_number", "sender_customer_id", "recipient_customer_id",
    "origin_location_id", "destination_location_id", "origin_state", "destination_state",
    "service_type", "status", "weight_lbs", "volume_cubic_in", "shipping_cost", "created_at",
    "estimated_delivery_date", "actual_delivery_date", "is_on_time", "transit_days",
]

SCAN_COLUMNS = [
    "event_id", "package_id", "event_type", "event_timestamp", "location_id", "location_city",
    "location_state", "driver_id", "notes", "latitude", "longitude",
]

DELIVERY_FEATURE_COLUMNS = [
    "package_id", "origin_region", "destination_region", "service_type", "weight_lbs",
    "volume_cubic_in", "day_of_week", "is_weekend", "is_holiday", "is_peak_season",
    "route_avg_transit_hours_7d", "route_avg_transit_hours_30d", "route_on_time_rate_7d",
    "actual_transit_hours",
]

LANE = ["origin_region", "destination_region", "service_type"]


def match_keys(df: DataFrame, keys: dict) -> DataFrame:
    """Rows whose columns equal the given values (exact, NULL never matches).

    ``keys`` maps column -> value, or holds the single entry ``None -> frame``
    with a one-row DataFrame whose columns name the key columns.
    """
    if None in keys:
        frame = keys[None]
        cond = [df[c] == frame[c] for c in frame.columns]
        return df.join(F.broadcast(frame), cond, "left_semi")
    cond = F.lit(True)
    for column, value in keys.items():
        cond = cond & (F.col(column) == F.lit(value))
    return df.filter(cond)


def _one(df: DataFrame, key: str, value) -> DataFrame:
    keys = {None: value} if isinstance(value, DataFrame) else {key: value}
    return match_keys(df, keys).limit(1)


def get_delivery(fact: DataFrame, package_id) -> DataFrame:
    """One delivery by package id (no row when unknown)."""
    return _one(fact, "package_id", package_id).select(*DELIVERY_COLUMNS)


def filter_deliveries(fact: DataFrame, status: str | None = None, service_type: str | None = None,
                      origin_state: str | None = None, destination_state: str | None = None,
                      start_date: date | str | None = None, end_date: date | str | None = None) -> DataFrame:
    """AND of the given filters: exact equalities (None or '' means no filter) and an
    inclusive created_date range, which prunes date partitions of a stored fact."""
    cond: Column = F.lit(True)
    for column, value in [("status", status), ("service_type", service_type),
                          ("origin_state", origin_state), ("destination_state", destination_state)]:
        if value:
            cond = cond & (F.col(column) == F.lit(value))
    if start_date:
        cond = cond & (F.col("created_date") >= date_literal(start_date))
    if end_date:
        cond = cond & (F.col("created_date") <= date_literal(end_date))
    return fact.filter(cond)


def list_deliveries(fact: DataFrame, limit: int = 100, offset: int = 0, **filters) -> DataFrame:
    """A page of matching deliveries, newest first, with the total count of matches."""
    matches = filter_deliveries(fact, **filters)
    total = matches.agg(F.count(F.lit(1)).alias("total_count"))
    page = paginate(matches.select(*DELIVERY_COLUMNS),
                    [F.col("created_at").desc(), F.col("package_id")], limit, offset)
    return page.crossJoin(F.broadcast(total))


def delivery_summary(fact: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """One summary row over deliveries created in the optional inclusive range."""
    rows = filter_deliveries(fact, start_date=start_date, end_date=end_date)
    return rows.agg(
        F.count(F.lit(1)).alias("total_packages"),
        count_where(F.col("status") == "delivered").alias("delivered_count"),
        count_where(F.col("status") == "in_transit").alias("in_transit_count"),
        ratio(count_where(F.col("is_on_time")), F.count("is_on_time")).alias("on_time_rate"),
        F.avg("transit_days").alias("avg_transit_days"),
        F.sum("shipping_cost").alias("total_revenue"),
        F.avg("weight_lbs").alias("avg_weight_lbs"),
    )


def located_scans(stg_events: DataFrame, stg_locations: DataFrame) -> DataFrame:
    """All staged scans with the city and state of their location, as the scan lookups read them."""
    return lookup(stg_events, stg_locations, "location_id", "location_id",
                  {"city": "location_city", "state": "location_state"}).select(*SCAN_COLUMNS)


def tracking_history(scans: DataFrame, package_ids) -> DataFrame:
    """Located scans of the given packages, oldest first per package."""
    return (filter_by_keys(scans, "package_id", package_ids)
            .orderBy("package_id", F.col("event_timestamp").asc_nulls_first(), "event_id"))


def latest_tracking_event(scans: DataFrame, package_ids) -> DataFrame:
    """The most recent located scan of each given package (NULL timestamps lose)."""
    wanted = filter_by_keys(scans, "package_id", package_ids)
    return latest_per_key(wanted, ["package_id"], "event_timestamp", [F.col("event_id")]).select(*SCAN_COLUMNS)


def get_customer_features(segments: DataFrame, customer_id) -> DataFrame:
    """One customer's full feature row (no row when unknown)."""
    return _one(segments, "customer_id", customer_id)


def get_delivery_features(predictions: DataFrame, package_id) -> DataFrame:
    """One package's serving features for transit prediction."""
    return _one(predictions, "package_id", package_id).select(*DELIVERY_FEATURE_COLUMNS)


def get_route_features(routes: DataFrame, origin_region=None, destination_region=None,
                       service_type=None, lane: DataFrame | None = None) -> DataFrame:
    """One lane's scorecard, by values or by a one-row DataFrame of the lane."""
    keys = {None: lane} if lane is not None else {
        "origin_region": origin_region, "destination_region": destination_region,
        "service_type": service_type}
    return match_keys(routes, keys).limit(1).select(
        *LANE, "total_packages", "packages_7d", "packages_30d", "avg_transit_hours",
        "median_transit_hours", "p90_transit_hours", "on_time_rate", "exception_rate",
        "avg_shipping_cost", "performance_tier")


def busiest_routes(routes: DataFrame, min_packages: int = 100) -> DataFrame:
    """Lanes at or above a package volume, busiest first."""
    return (routes.filter(F.col("total_packages") >= min_packages)
            .select(*LANE, "total_packages", "packages_30d", "avg_transit_hours", "on_time_rate",
                    "exception_rate", "performance_tier")
            .orderBy(F.desc("total_packages"), *LANE))


def underperforming_routes(routes: DataFrame, threshold: float = 0.8, min_packages: int = 100) -> DataFrame:
    """Lanes with enough volume whose on-time rate is below the threshold, worst first."""
    return (routes.filter((F.col("on_time_rate") < threshold) & (F.col("total_packages") >= min_packages))
            .select(*LANE, "total_packages", "avg_transit_hours", "on_time_rate", "exception_rate",
                    "performance_tier")
            .orderBy(F.asc("on_time_rate"), *LANE))


def sample_null_keys(raw: DataFrame, key: str = "package_id", limit: int = 100) -> DataFrame:
    """Up to ``limit`` raw rows without a key, for triage."""
    return raw.filter(F.col(key).isNull()).limit(limit)

# ---------------------------------------------------------------- SQL statements


GET_DELIVERY_SQL = f"""
WITH f AS ({FACT_DELIVERIES_SQL})
SELECT {", ".join(DELIVERY_COLUMNS)} FROM f WHERE package_id = (SELECT min(package_id) FROM f)
"""

LIST_DELIVERIES_SQL = f"""
WITH f AS ({FACT_DELIVERIES_SQL})
SELECT {", ".join(DELIVERY_COLUMNS)}, (SELECT count(*) FROM f)::BIGINT AS total_count
FROM f ORDER BY created_at DESC, package_id LIMIT 100
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_packages,
       count(*) FILTER (WHERE status = 'delivered')::BIGINT AS delivered_count,
       count(*) FILTER (WHERE status = 'in_transit')::BIGINT AS in_transit_count,
       count(*) FILTER (WHERE is_on_time)::DOUBLE / nullif(count(is_on_time), 0) AS on_time_rate,
       avg(transit_days) AS avg_transit_days, sum(shipping_cost) AS total_revenue, avg(weight_lbs) AS avg_weight_lbs
FROM ({FACT_DELIVERIES_SQL})
"""

_SCANS_WITH_PLACE = f"""
SELECT e.event_id, e.package_id, e.event_type, e.event_timestamp, e.location_id, l.city AS location_city,
       l.state AS location_state, e.driver_id, e.notes, e.latitude, e.longitude
FROM ({STG_TRACKING_EVENTS_SQL}) e LEFT JOIN ({STG_LOCATIONS_SQL}) l ON e.location_id = l.location_id
WHERE e.package_id IN (SELECT package_id FROM ({STG_PACKAGES_SQL}))
"""

TRACKING_HISTORY_SQL = _SCANS_WITH_PLACE

LATEST_TRACKING_EVENT_SQL = f"""
SELECT * FROM ({_SCANS_WITH_PLACE})
QUALIFY row_number() OVER (PARTITION BY package_id
                           ORDER BY event_timestamp DESC NULLS LAST, event_id ASC NULLS FIRST) = 1
"""

GET_CUSTOMER_FEATURES_SQL = f"""
WITH s AS ({CUSTOMER_SEGMENTS_SQL})
SELECT * FROM s WHERE customer_id = (SELECT min(customer_id) FROM s)
"""

GET_DELIVERY_FEATURES_SQL = f"""
WITH p AS ({DELIVERY_PREDICTIONS_SQL})
SELECT {", ".join(DELIVERY_FEATURE_COLUMNS)} FROM p WHERE package_id = (SELECT min(package_id) FROM p)
"""

GET_ROUTE_FEATURES_SQL = f"""
SELECT {", ".join(LANE)}, total_packages, packages_7d, packages_30d, avg_transit_hours, median_transit_hours,
       p90_transit_hours, on_time_rate, exception_rate, avg_shipping_cost, performance_tier
FROM ({ROUTE_PERFORMANCE_SQL})
ORDER BY total_packages DESC, origin_region DESC NULLS LAST, destination_region DESC NULLS LAST,
         service_type DESC NULLS LAST
LIMIT 1
"""

BUSIEST_ROUTES_SQL = f"""
SELECT {", ".join(LANE)}, total_packages, packages_30d, avg_transit_hours, on_time_rate, exception_rate,
       performance_tier
FROM ({ROUTE_PERFORMANCE_SQL}) WHERE total_packages >= 100
"""

UNDERPERFORMING_ROUTES_SQL = f"""
SELECT {", ".join(LANE)}, total_packages, avg_transit_hours, on_time_rate, exception_rate, performance_tier
FROM ({ROUTE_PERFORMANCE_SQL}) WHERE on_time_rate < 0.8 AND total_packages >= 100
"""
