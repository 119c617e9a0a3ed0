"""Warehouse models: enriched deliveries, customer metrics, dimensions, calendar, facts.

Scan summaries and customer metrics are aggregated before they are joined
(partial aggregation combines hot keys, such as one very large sender, on
the map side).  Dimension keys are deterministic hashes of the natural id,
so facts attach a key by testing the id's presence in the dimension and
never need the dimension's other columns.  Calendar keys are computed
arithmetically with a range check instead of a join.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import (
    count_where,
    days_before,
    days_between,
    ratio,
    surrogate_key,
    ts_literal,
    utc_date,
    whole_hours,
)
from parcelkit.operators.relational import latest_per_key, lookup
from parcelkit.plans.staging import (
    AS_OF_SQL,
    STG_CUSTOMERS_SQL,
    STG_LOCATIONS_SQL,
    STG_PACKAGES_SQL,
    STG_TRACKING_EVENTS_SQL,
)
from parcelkit.settings import CALENDAR_END, CALENDAR_START, DEFAULT_AS_OF

# ---------------------------------------------------------------- enriched


def scan_summary(stg_events: DataFrame) -> DataFrame:
    """Per package: scan count, exception scans, first/last scan and the latest delivery scan
    (ties on time go to the greatest event id).

    All of it is one aggregation, so the scans are deduplicated and moved once.
    """
    is_exception = F.col("event_type").contains("EXCEPTION") | F.col("event_type").contains("DELAY")
    delivery = F.struct("event_timestamp", "event_id", "driver_id", "vehicle_id")
    return stg_events.groupBy("package_id").agg(
        F.count(F.lit(1)).alias("total_tracking_events"),
        count_where(is_exception).alias("exception_count"),
        F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"),
        F.max(F.when(F.col("event_type") == "DELIVERED", delivery)).alias("_delivery"),
    )


def deliveries_enriched(stg_packages: DataFrame, stg_events: DataFrame,
                        stg_locations: DataFrame) -> DataFrame:
    """One row per staged package with its scan summary, delivery scan, lane geography,
    lateness, transit hours and route type."""
    summary = scan_summary(stg_events)
    joined = stg_packages.join(summary, "package_id", "left")
    joined = lookup(joined, stg_locations, "origin_location_id", "location_id",
                    {"city": "origin_city", "state": "origin_state", "region": "origin_region"})
    joined = lookup(joined, stg_locations, "destination_location_id", "location_id",
                    {"city": "destination_city", "state": "destination_state",
                     "region": "destination_region"})
    delivered_at = F.col("_delivery.event_timestamp")
    route_type = (
        F.when(F.col("origin_region") == F.col("destination_region"), "local")
        .when(F.col("origin_state") == F.col("destination_state"), "intrastate")
        .otherwise("interstate")
    )
    return joined.select(
        "package_id", "tracking_number", "sender_customer_id", "recipient_customer_id",
        "origin_location_id", "destination_location_id",
        "origin_city", "origin_state", "origin_region",
        "destination_city", "destination_state", "destination_region",
        "weight_lbs", "volume_cubic_in", "service_type", "status", "is_on_time",
        "created_at", "created_date", "estimated_delivery_date", "actual_delivery_date",
        "transit_days", "shipping_cost", "declared_value",
        "signature_required", "is_fragile", "is_hazardous",
        F.coalesce("total_tracking_events", F.lit(0)).cast("long").alias("total_tracking_events"),
        F.coalesce("exception_count", F.lit(0)).cast("long").alias("exception_count"),
        "first_event_at", "last_event_at",
        delivered_at.alias("delivered_at"),
        F.col("_delivery.driver_id").alias("delivery_driver_id"),
        F.col("_delivery.vehicle_id").alias("delivery_vehicle_id"),
        days_between("estimated_delivery_date", "actual_delivery_date").alias("days_late"),
        whole_hours("created_at", F.coalesce(delivered_at, F.col("last_event_at"))).alias("actual_transit_hours"),
        route_type.alias("route_type"),
    )


DELIVERIES_ENRICHED_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}),
e AS ({STG_TRACKING_EVENTS_SQL}),
l AS ({STG_LOCATIONS_SQL}),
s AS (
  SELECT package_id,
         count(*) AS total_tracking_events,
         count(*) FILTER (WHERE event_type LIKE '%EXCEPTION%' OR event_type LIKE '%DELAY%') AS exception_count,
         min(event_timestamp) AS first_event_at,
         max(event_timestamp) AS last_event_at
  FROM e GROUP BY package_id
),
d AS (
  SELECT package_id, event_timestamp AS delivered_at, driver_id AS delivery_driver_id,
         vehicle_id AS delivery_vehicle_id
  FROM e WHERE event_type = 'DELIVERED'
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY event_timestamp DESC NULLS LAST, event_id DESC) = 1
)
SELECT p.package_id, p.tracking_number, p.sender_customer_id, p.recipient_customer_id,
       p.origin_location_id, p.destination_location_id,
       o.city AS origin_city, o.state AS origin_state, o.region AS origin_region,
       t.city AS destination_city, t.state AS destination_state, t.region AS destination_region,
       p.weight_lbs, p.volume_cubic_in, p.service_type, p.status, p.is_on_time,
       p.created_at, p.created_date, p.estimated_delivery_date, p.actual_delivery_date,
       p.transit_days, p.shipping_cost, p.declared_value,
       p.signature_required, p.is_fragile, p.is_hazardous,
       coalesce(s.total_tracking_events, 0)::BIGINT AS total_tracking_events,
       coalesce(s.exception_count, 0)::BIGINT AS exception_count,
       s.first_event_at, s.last_event_at,
       d.delivered_at, d.delivery_driver_id, d.delivery_vehicle_id,
       date_diff('day', p.estimated_delivery_date, p.actual_delivery_date)::BIGINT AS days_late,
       trunc((epoch_us(coalesce(d.delivered_at, s.last_event_at)) - epoch_us(p.created_at)) / 3600000000.0)::BIGINT
         AS actual_transit_hours,
       CASE WHEN o.region = t.region THEN 'local'
            WHEN o.state = t.state THEN 'intrastate'
            ELSE 'interstate' END AS route_type
FROM p
LEFT JOIN s ON p.package_id = s.package_id
LEFT JOIN d ON p.package_id = d.package_id
LEFT JOIN l o ON p.origin_location_id = o.location_id
LEFT JOIN l t ON p.destination_location_id = t.location_id
"""

# ---------------------------------------------------------------- customers


def _since(days: int, as_of) -> Column:
    return F.col("created_at") >= days_before(ts_literal(as_of), days)


def customer_metrics(stg_customers: DataFrame, stg_packages: DataFrame,
                     as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per staged customer with sent and received volume, spend, mix, on-time rate,
    recency and cadence; customers who never shipped are zero-filled."""
    cost = F.col("shipping_cost")
    last30, last90 = _since(30, as_of), _since(90, as_of)
    sent = stg_packages.groupBy(F.col("sender_customer_id").alias("_sender")).agg(
        F.count(F.lit(1)).alias("lifetime_packages_sent"),
        F.sum(cost).alias("lifetime_spend"),
        F.avg(cost).alias("avg_order_value"),
        count_where(last30).alias("packages_sent_30d"),
        F.sum(F.when(last30, cost)).alias("spend_30d"),
        count_where(last90).alias("packages_sent_90d"),
        F.sum(F.when(last90, cost)).alias("spend_90d"),
        count_where(F.col("service_type") == "EXPRESS").alias("_express"),
        count_where(F.col("service_type") == "NEXT_DAY").alias("_next_day"),
        count_where(F.col("service_type") == "GROUND").alias("_ground"),
        count_where(F.col("is_on_time")).alias("_on_time"),
        F.count("is_on_time").alias("_rated"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
    )
    received = (
        stg_packages.filter(F.col("status") == "delivered")
        .groupBy(F.col("recipient_customer_id").alias("_recipient"))
        .agg(F.count(F.lit(1)).alias("lifetime_packages_received"),
             count_where(last30).alias("packages_received_30d"))
    )
    joined = (stg_customers.join(sent, F.col("customer_id") == F.col("_sender"), "left")
              .join(received, F.col("customer_id") == F.col("_recipient"), "left"))
    n = F.col("lifetime_packages_sent")
    as_of_date = utc_date(ts_literal(as_of))
    zero = F.lit(0)
    return joined.select(
        "customer_id", "customer_type", "name", "tier", "is_active",
        F.col("created_at").alias("customer_created_at"),
        F.coalesce(n, zero).cast("long").alias("lifetime_packages_sent"),
        F.coalesce("lifetime_spend", F.lit(0.0)).alias("lifetime_spend"),
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("packages_sent_30d", zero).cast("long").alias("packages_sent_30d"),
        F.coalesce("spend_30d", F.lit(0.0)).alias("spend_30d"),
        F.coalesce("packages_sent_90d", zero).cast("long").alias("packages_sent_90d"),
        F.coalesce("spend_90d", F.lit(0.0)).alias("spend_90d"),
        F.coalesce(ratio(F.col("_express"), n), F.lit(0.0)).alias("pct_express"),
        F.coalesce(ratio(F.col("_next_day"), n), F.lit(0.0)).alias("pct_next_day"),
        F.coalesce(ratio(F.col("_ground"), n), F.lit(0.0)).alias("pct_ground"),
        ratio(F.col("_on_time"), F.col("_rated")).alias("on_time_rate"),
        "first_order_at", "last_order_at",
        F.coalesce("lifetime_packages_received", zero).cast("long").alias("lifetime_packages_received"),
        F.coalesce("packages_received_30d", zero).cast("long").alias("packages_received_30d"),
        days_between(utc_date("last_order_at"), as_of_date).alias("days_since_last_order"),
        F.when(n >= 2, days_between(utc_date("first_order_at"), utc_date("last_order_at")) / (n - 1))
        .cast("double").alias("avg_days_between_orders"),
    )


CUSTOMER_METRICS_SQL = f"""
WITH c AS ({STG_CUSTOMERS_SQL}),
p AS ({STG_PACKAGES_SQL}),
s AS (
  SELECT sender_customer_id,
         count(*) AS n, sum(shipping_cost) AS spend, avg(shipping_cost) AS aov,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY) AS n30,
         sum(shipping_cost) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY) AS s30,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 90 DAY) AS n90,
         sum(shipping_cost) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 90 DAY) AS s90,
         count(*) FILTER (WHERE service_type = 'EXPRESS') AS ne,
         count(*) FILTER (WHERE service_type = 'NEXT_DAY') AS nn,
         count(*) FILTER (WHERE service_type = 'GROUND') AS ng,
         count(*) FILTER (WHERE is_on_time) AS ot,
         count(is_on_time) AS rated,
         min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM p GROUP BY sender_customer_id
),
r AS (
  SELECT recipient_customer_id, count(*) AS nr,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY) AS nr30
  FROM p WHERE status = 'delivered' GROUP BY recipient_customer_id
)
SELECT c.customer_id, c.customer_type, c.name, c.tier, c.is_active,
       c.created_at AS customer_created_at,
       coalesce(s.n, 0)::BIGINT AS lifetime_packages_sent,
       coalesce(s.spend, 0)::DOUBLE AS lifetime_spend,
       coalesce(s.aov, 0)::DOUBLE AS avg_order_value,
       coalesce(s.n30, 0)::BIGINT AS packages_sent_30d,
       coalesce(s.s30, 0)::DOUBLE AS spend_30d,
       coalesce(s.n90, 0)::BIGINT AS packages_sent_90d,
       coalesce(s.s90, 0)::DOUBLE AS spend_90d,
       coalesce(s.ne::DOUBLE / nullif(s.n, 0), 0) AS pct_express,
       coalesce(s.nn::DOUBLE / nullif(s.n, 0), 0) AS pct_next_day,
       coalesce(s.ng::DOUBLE / nullif(s.n, 0), 0) AS pct_ground,
       s.ot::DOUBLE / nullif(s.rated, 0) AS on_time_rate,
       s.first_order_at, s.last_order_at,
       coalesce(r.nr, 0)::BIGINT AS lifetime_packages_received,
       coalesce(r.nr30, 0)::BIGINT AS packages_received_30d,
       date_diff('day', (s.last_order_at AT TIME ZONE 'UTC')::DATE,
                 ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE)::BIGINT AS days_since_last_order,
       CASE WHEN s.n >= 2 THEN date_diff('day', (s.first_order_at AT TIME ZONE 'UTC')::DATE,
                                         (s.last_order_at AT TIME ZONE 'UTC')::DATE)::DOUBLE / (s.n - 1)
       END AS avg_days_between_orders
FROM c
LEFT JOIN s ON c.customer_id = s.sender_customer_id
LEFT JOIN r ON c.customer_id = r.recipient_customer_id
"""

# ---------------------------------------------------------------- dimensions

# End of validity for current dimension rows: 9999-12-31 00:00:00 UTC in epoch microseconds.
OPEN_END_MICROS = 253402214400000000


def dim_customers(metrics: DataFrame) -> DataFrame:
    """Customer dimension: hashed key, attributes, shipping metrics and validity stamps."""
    return metrics.select(
        surrogate_key("customer_id").alias("customer_key"),
        "customer_id", "customer_type", "name", "tier", "is_active",
        "lifetime_packages_sent", "lifetime_spend", "avg_order_value",
        "packages_sent_30d", "spend_30d", "packages_sent_90d", "spend_90d",
        "pct_express", "pct_next_day", "on_time_rate", "lifetime_packages_received",
        "days_since_last_order", "avg_days_between_orders",
        F.col("customer_created_at").alias("valid_from"),
        F.timestamp_micros(F.lit(OPEN_END_MICROS)).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_locations(stg_locations: DataFrame) -> DataFrame:
    """Location dimension with hashed key and a facility flag for hubs and distribution centres."""
    cols = [c for c in stg_locations.columns if c != "_loaded_at"]
    return stg_locations.select(
        surrogate_key("location_id").alias("location_key"),
        *cols,
        F.coalesce(F.col("location_type").isin("hub", "distribution_center"), F.lit(False)).alias("is_facility"),
    )


def dim_drivers(raw_drivers: DataFrame) -> DataFrame:
    """Driver dimension straight from raw loads: newest row per id (NULL id is one group),
    hashed key, full name, lower-cased status and an exact-match active flag."""
    latest = latest_per_key(raw_drivers, ["driver_id"])
    return latest.select(
        surrogate_key("driver_id").alias("driver_key"),
        "driver_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("full_name"),
        "first_name", "last_name", "license_number", "license_state", "hire_date",
        "home_facility_id",
        F.lower("status").alias("status"),
        "phone", "email", "years_experience", "certifications",
        F.coalesce(F.col("status") == "active", F.lit(False)).alias("is_active"),
    )


DIM_LOCATIONS_SQL = f"""
SELECT md5(location_id) AS location_key,
       location_id, location_type, name, address, city, state, zip_code, country,
       latitude, longitude, timezone, region, is_active,
       coalesce(location_type IN ('hub', 'distribution_center'), false) AS is_facility
FROM ({STG_LOCATIONS_SQL})
"""

# ---------------------------------------------------------------- calendar


def _in_calendar(d: Column, start: date, end: date) -> Column:
    return d.between(F.lit(start), F.lit(end))


def is_holiday(d: Column) -> Column:
    """1 January, 4 July, 25 December and the fourth Thursday of November."""
    m, day = F.month(d), F.dayofmonth(d)
    return (
        ((m == 1) & (day == 1))
        | ((m == 7) & (day == 4))
        | ((m == 12) & (day == 25))
        | ((m == 11) & (F.dayofweek(d) == 5) & day.between(22, 28))
    )


def date_key(d: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> Column:
    """yyyyMMdd key of a calendar date, NULL outside the calendar."""
    key = (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("long")
    return F.when(_in_calendar(d, start, end), key)


def calendar_features(d: Column, start: date = CALENDAR_START, end: date = CALENDAR_END) -> dict:
    """Calendar attributes of a date as columns, NULL when the date is outside the calendar."""
    inside = _in_calendar(d, start, end)
    dow = F.dayofweek(d)
    return {
        "day_of_week": F.when(inside, dow),
        "is_weekend": F.when(inside, dow.isin(1, 7)),
        "is_holiday": F.when(inside, is_holiday(d)),
        "month": F.when(inside, F.month(d)),
    }


def dim_date(spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END) -> DataFrame:
    """One row per day of the inclusive calendar with fiscal and prior-period columns."""
    n_days = (end - start).days + 1
    d = F.col("full_date")
    days = spark.range(0, n_days, numPartitions=1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    return days.select(
        date_key(d, start, end).alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        is_holiday(d).alias("is_holiday"),
        F.year(d).alias("fiscal_year"),
        F.quarter(d).alias("fiscal_quarter"),
        F.add_months(d, -12).alias("prior_year_date"),
        F.add_months(d, -1).alias("prior_month_date"),
        F.date_sub(d, 7).alias("prior_week_date"),
    )

# ---------------------------------------------------------------- facts


def _key_if_known(df: DataFrame, id_col: str, known_ids: DataFrame, out: str) -> DataFrame:
    """Add ``out`` = hash key of ``id_col`` when the id is present in ``known_ids``."""
    known = known_ids.select(F.col(known_ids.columns[0]).alias("_known_id")).distinct()
    return (df.join(known, df[id_col] == known["_known_id"], "left")
            .withColumn(out, F.when(F.col("_known_id").isNotNull(), surrogate_key("_known_id")))
            .drop("_known_id"))


FACT_DELIVERIES_COLUMNS = [
    "package_key", "package_id", "tracking_number", "sender_customer_id", "recipient_customer_id",
    "origin_location_id", "destination_location_id", "sender_customer_key", "recipient_customer_key",
    "origin_location_key", "destination_location_key", "driver_key", "ship_date_key",
    "delivery_date_key", "service_type", "status", "route_type", "origin_state",
    "destination_state", "origin_region", "destination_region", "weight_lbs", "volume_cubic_in",
    "transit_days", "actual_transit_hours", "shipping_cost", "declared_value",
    "total_tracking_events", "exception_count", "days_late", "is_on_time", "signature_required",
    "is_fragile", "is_hazardous", "created_at", "created_date", "estimated_delivery_date",
    "actual_delivery_date", "delivered_at", "_updated_at",
]


#: Keys of the facts that can be computed again from an id in the same row.
DELIVERY_KEYS = {"package_key": "package_id", "sender_customer_key": "sender_customer_id",
                 "recipient_customer_key": "recipient_customer_id", "origin_location_key": "origin_location_id",
                 "destination_location_key": "destination_location_id"}
SCAN_KEYS = {"event_key": "event_id", "location_key": "location_id", "driver_key": "driver_id"}


def fact_deliveries(enriched: DataFrame, customer_ids: DataFrame, location_ids: DataFrame,
                    driver_ids: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Package-grain fact: enriched deliveries with dimension and calendar keys.

    ``customer_ids``, ``location_ids`` and ``driver_ids`` hold the ids present
    in each dimension (first column); an id without a dimension row gets a
    NULL key.
    """
    df = _key_if_known(enriched, "sender_customer_id", customer_ids, "sender_customer_key")
    df = _key_if_known(df, "recipient_customer_id", customer_ids, "recipient_customer_key")
    df = _key_if_known(df, "origin_location_id", location_ids, "origin_location_key")
    df = _key_if_known(df, "destination_location_id", location_ids, "destination_location_key")
    df = _key_if_known(df, "delivery_driver_id", driver_ids, "driver_key")
    return df.select(
        surrogate_key("package_id").alias("package_key"),
        *FACT_DELIVERIES_COLUMNS[1:12],
        date_key(F.col("created_date")).alias("ship_date_key"),
        date_key(F.col("actual_delivery_date")).alias("delivery_date_key"),
        *FACT_DELIVERIES_COLUMNS[14:-1],
        ts_literal(as_of).alias("_updated_at"),
    )


FACT_TRACKING_EVENTS_COLUMNS = [
    "event_key", "event_id", "package_id", "location_id", "driver_id", "location_key",
    "driver_key", "event_date_key", "event_type", "event_timestamp", "event_date", "event_hour",
    "location_state", "location_region", "hours_since_last_event", "latitude", "longitude",
    "notes", "_updated_at",
]


def fact_tracking_events(stg_events: DataFrame, stg_locations: DataFrame, driver_ids: DataFrame,
                         as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Scan-grain fact with location, driver and date keys and the location's state and region."""
    locs = stg_locations.select(
        F.col("location_id").alias("_loc_id"),
        surrogate_key("location_id").alias("location_key"),
        F.col("state").alias("location_state"),
        F.col("region").alias("location_region"),
    )
    df = stg_events.join(locs, stg_events["location_id"] == locs["_loc_id"], "left").drop("_loc_id")
    df = _key_if_known(df, "driver_id", driver_ids, "driver_key")
    return df.select(
        surrogate_key("event_id").alias("event_key"),
        "event_id", "package_id", "location_id", "driver_id", "location_key", "driver_key",
        date_key(F.col("event_date")).alias("event_date_key"),
        "event_type", "event_timestamp", "event_date", "event_hour",
        "location_state", "location_region", "hours_since_last_event",
        "latitude", "longitude", "notes",
        ts_literal(as_of).alias("_updated_at"),
    )


def incremental_rows(candidates: DataFrame, existing: DataFrame | None, cursor: str) -> DataFrame:
    """Rows strictly after the target's greatest ``cursor``; all rows for an empty target."""
    if existing is None:
        return candidates
    high = existing.agg(F.max(cursor).alias("_high_water"))
    return (candidates.crossJoin(F.broadcast(high))
            .filter(F.col("_high_water").isNull() | (F.col(cursor) > F.col("_high_water")))
            .drop("_high_water"))


def upsert(existing: DataFrame | None, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key occurs in ``delta`` and insert the rest."""
    if existing is None:
        return delta
    keys = delta.select(key).distinct()
    return existing.join(keys, key, "left_anti").unionByName(delta)

# ---------------------------------------------------------------- late scans


def affected_packages(raw_events: DataFrame, cutoff) -> DataFrame:
    """Packages with any raw scan row loaded after ``cutoff``."""
    return (raw_events.filter(F.col("_loaded_at") > ts_literal(cutoff))
            .select("package_id").filter(F.col("package_id").isNotNull()).distinct())


def scans_of_packages(raw_events: DataFrame, packages: DataFrame) -> DataFrame:
    """Staged scans of the given packages (a frame of distinct ``package_id``), with hours since
    the previous scan computed exactly as a full staging rebuild would.

    Only the loads of events that ever belonged to such a package are
    deduplicated (plus NULL-id rows, which stage as one group), so the work
    follows the number of packages rather than the whole history.
    """
    from parcelkit.plans.staging import stg_tracking_events

    touched_events = (raw_events.join(packages, "package_id", "left_semi")
                      .select("event_id").filter(F.col("event_id").isNotNull()).distinct())
    candidates = raw_events.join(touched_events, "event_id", "left_semi").unionByName(
        raw_events.filter(F.col("event_id").isNull()))
    return stg_tracking_events(candidates).join(packages, "package_id", "left_semi")


# ---------------------------------------------------------------- SQL statements


def _date_key_sql(d: str) -> str:
    return (f"CASE WHEN {d} BETWEEN DATE '{CALENDAR_START}' AND DATE '{CALENDAR_END}' "
            f"THEN (year({d}) * 10000 + month({d}) * 100 + day({d}))::BIGINT END")


DIM_CUSTOMERS_SQL = f"""
SELECT md5(customer_id) AS customer_key, customer_id, customer_type, name, tier, is_active,
       lifetime_packages_sent, lifetime_spend, avg_order_value, packages_sent_30d, spend_30d,
       packages_sent_90d, spend_90d, pct_express, pct_next_day, on_time_rate, lifetime_packages_received,
       days_since_last_order, avg_days_between_orders,
       customer_created_at AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, true AS is_current
FROM ({CUSTOMER_METRICS_SQL})
"""

DIM_DRIVERS_SQL = """
SELECT md5(coalesce(driver_id, chr(0))) AS driver_key, driver_id, first_name || ' ' || last_name AS full_name,
       first_name, last_name, license_number, license_state, hire_date, home_facility_id, lower(status) AS status,
       phone, email, years_experience, certifications, coalesce(status = 'active', false) AS is_active
FROM drivers
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""

FACT_DELIVERIES_SQL = f"""
WITH d AS ({DELIVERIES_ENRICHED_SQL}),
c AS (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL),
l AS (SELECT DISTINCT location_id FROM locations WHERE location_id IS NOT NULL),
r AS (SELECT DISTINCT driver_id FROM drivers WHERE driver_id IS NOT NULL)
SELECT md5(d.package_id) AS package_key, d.package_id, d.tracking_number, d.sender_customer_id,
       d.recipient_customer_id, d.origin_location_id, d.destination_location_id,
       md5(cs.customer_id) AS sender_customer_key, md5(cr.customer_id) AS recipient_customer_key,
       md5(lo.location_id) AS origin_location_key, md5(ld.location_id) AS destination_location_key,
       md5(r.driver_id) AS driver_key,
       {_date_key_sql('d.created_date')} AS ship_date_key,
       {_date_key_sql('d.actual_delivery_date')} AS delivery_date_key,
       d.service_type, d.status, d.route_type, d.origin_state, d.destination_state, d.origin_region,
       d.destination_region, d.weight_lbs, d.volume_cubic_in, d.transit_days, d.actual_transit_hours,
       d.shipping_cost, d.declared_value, d.total_tracking_events, d.exception_count, d.days_late,
       d.is_on_time, d.signature_required, d.is_fragile, d.is_hazardous, d.created_at, d.created_date,
       d.estimated_delivery_date, d.actual_delivery_date, d.delivered_at, {AS_OF_SQL} AS _updated_at
FROM d
LEFT JOIN c cs ON d.sender_customer_id = cs.customer_id
LEFT JOIN c cr ON d.recipient_customer_id = cr.customer_id
LEFT JOIN l lo ON d.origin_location_id = lo.location_id
LEFT JOIN l ld ON d.destination_location_id = ld.location_id
LEFT JOIN r ON d.delivery_driver_id = r.driver_id
"""

FACT_TRACKING_EVENTS_SQL = f"""
WITH e AS ({STG_TRACKING_EVENTS_SQL}), l AS ({STG_LOCATIONS_SQL}),
r AS (SELECT DISTINCT driver_id FROM drivers WHERE driver_id IS NOT NULL)
SELECT md5(e.event_id) AS event_key, e.event_id, e.package_id, e.location_id, e.driver_id,
       md5(l.location_id) AS location_key, md5(r.driver_id) AS driver_key,
       {_date_key_sql('e.event_date')} AS event_date_key,
       e.event_type, e.event_timestamp, e.event_date, e.event_hour, l.state AS location_state,
       l.region AS location_region, e.hours_since_last_event, e.latitude, e.longitude, e.notes,
       {AS_OF_SQL} AS _updated_at
FROM e LEFT JOIN l ON e.location_id = l.location_id LEFT JOIN r ON e.driver_id = r.driver_id
"""
