"""Staging: clean, deduplicated projections of the raw load logs.

Raw tables keep every load of a record.  Staging keeps the newest load per
key (greatest ``_loaded_at``; a NULL load time ranks lowest), drops NULL
keys, folds case and padding, and fills defaults, so every later job reads
one clean row per entity.

Each ``*_SQL`` constant states the same result in plain SQL over the raw
tables (registered as views under their names); tests compare the two.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import lookups
from parcelkit.functions.columns import (
    days_between,
    digits_only,
    lower_trim,
    trim_ws,
    ts_literal,
    upper_trim,
    utc_date,
    utc_hour,
    whole_hours,
)
from parcelkit.operators.relational import latest_per_key, previous_timestamp_by_day
from parcelkit.settings import DEFAULT_AS_OF

# SQL spelling of the default clock and of the white-space set trimmed.
AS_OF_SQL = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"
WS_SQL = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"


def sql_trim(c: str) -> str:
    return f"trim({c}, {WS_SQL})"


def stg_packages(raw: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Newest version of each package with defaults, folded case, ``is_on_time`` and
    ``transit_days`` (days to delivery, or to the as_of date while undelivered)."""
    latest = latest_per_key(raw.filter(F.col("package_id").isNotNull()), ["package_id"])
    return _package_columns(latest, as_of)


def _package_columns(latest: DataFrame, as_of: datetime, batch: bool = False) -> DataFrame:
    created_date = utc_date("created_at")
    as_of_date = utc_date(ts_literal(as_of))
    if batch:
        volume = F.coalesce("volume_cubic_in", F.lit(0.0))
        status = F.col("status")
    else:
        volume = F.coalesce("volume_cubic_in", F.col("length_in") * F.col("width_in") * F.col("height_in"),
                            F.lit(0.0))
        status = lower_trim("status")
    return latest.select(
        "package_id",
        "tracking_number",
        "sender_customer_id",
        "recipient_customer_id",
        "origin_location_id",
        "destination_location_id",
        F.coalesce("weight_lbs", F.lit(0.0)).alias("weight_lbs"),
        F.coalesce("length_in", F.lit(0.0)).alias("length_in"),
        F.coalesce("width_in", F.lit(0.0)).alias("width_in"),
        F.coalesce("height_in", F.lit(0.0)).alias("height_in"),
        volume.alias("volume_cubic_in"),
        upper_trim("service_type").alias("service_type"),
        status.alias("status"),
        "created_at",
        created_date.alias("created_date"),
        "estimated_delivery_date",
        "actual_delivery_date",
        (F.col("actual_delivery_date") <= F.col("estimated_delivery_date")).alias("is_on_time"),
        days_between(created_date, F.coalesce("actual_delivery_date", as_of_date)).alias("transit_days"),
        F.coalesce("shipping_cost", F.lit(0.0)).alias("shipping_cost"),
        "declared_value",
        F.coalesce("signature_required", F.lit(False)).alias("signature_required"),
        F.coalesce("is_fragile", F.lit(False)).alias("is_fragile"),
        F.coalesce("is_hazardous", F.lit(False)).alias("is_hazardous"),
        "special_instructions",
        "_loaded_at",
    )


STG_PACKAGES_SQL = f"""
SELECT package_id, tracking_number, sender_customer_id, recipient_customer_id,
       origin_location_id, destination_location_id,
       coalesce(weight_lbs, 0)::DOUBLE AS weight_lbs,
       coalesce(length_in, 0)::DOUBLE AS length_in,
       coalesce(width_in, 0)::DOUBLE AS width_in,
       coalesce(height_in, 0)::DOUBLE AS height_in,
       coalesce(volume_cubic_in, length_in * width_in * height_in, 0)::DOUBLE AS volume_cubic_in,
       upper({sql_trim('service_type')}) AS service_type,
       lower({sql_trim('status')}) AS status,
       created_at,
       (created_at AT TIME ZONE 'UTC')::DATE AS created_date,
       estimated_delivery_date, actual_delivery_date,
       actual_delivery_date <= estimated_delivery_date AS is_on_time,
       date_diff('day', (created_at AT TIME ZONE 'UTC')::DATE,
                 coalesce(actual_delivery_date, ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE))::BIGINT AS transit_days,
       coalesce(shipping_cost, 0)::DOUBLE AS shipping_cost,
       declared_value,
       coalesce(signature_required, false) AS signature_required,
       coalesce(is_fragile, false) AS is_fragile,
       coalesce(is_hazardous, false) AS is_hazardous,
       special_instructions, _loaded_at
FROM packages
WHERE package_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""


def stg_tracking_events(raw: DataFrame) -> DataFrame:
    """Newest load of each scan, upper-cased type, UTC date and hour, and whole hours since
    the package's previous kept scan.

    The lag runs over the deduplicated scans before NULL event ids are
    dropped, so the one kept NULL-id row still counts as a predecessor.
    """
    latest = latest_per_key(raw, ["event_id"])
    with_prev = previous_timestamp_by_day(latest, "package_id", "event_timestamp", "_previous_scan_at", "event_id")
    return with_prev.filter(F.col("event_id").isNotNull()).select(
        "event_id",
        "package_id",
        "location_id",
        "driver_id",
        "vehicle_id",
        upper_trim("event_type").alias("event_type"),
        "event_timestamp",
        utc_date("event_timestamp").alias("event_date"),
        utc_hour("event_timestamp").alias("event_hour"),
        whole_hours("_previous_scan_at", "event_timestamp").alias("hours_since_last_event"),
        "latitude",
        "longitude",
        "notes",
        "_loaded_at",
    )


STG_TRACKING_EVENTS_SQL = f"""
WITH latest AS (
  SELECT * FROM tracking_events
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY _loaded_at DESC NULLS LAST) = 1
), lagged AS (
  SELECT *, lag(event_timestamp) OVER (PARTITION BY package_id
                                        ORDER BY event_timestamp ASC NULLS FIRST, event_id ASC NULLS FIRST) AS prev_ts
  FROM latest
)
SELECT event_id, package_id, location_id, driver_id, vehicle_id,
       upper({sql_trim('event_type')}) AS event_type,
       event_timestamp,
       (event_timestamp AT TIME ZONE 'UTC')::DATE AS event_date,
       hour(event_timestamp AT TIME ZONE 'UTC')::BIGINT AS event_hour,
       trunc((epoch_us(event_timestamp) - epoch_us(prev_ts)) / 3600000000.0)::BIGINT AS hours_since_last_event,
       latitude, longitude, notes, _loaded_at
FROM lagged
WHERE event_id IS NOT NULL
"""


def stg_customers(raw: DataFrame) -> DataFrame:
    """Newest load per customer: trimmed, case-folded fields, digits-only phone, US default."""
    latest = latest_per_key(raw.filter(F.col("customer_id").isNotNull()), ["customer_id"])
    return latest.select(
        "customer_id",
        lower_trim("customer_type").alias("customer_type"),
        trim_ws("name").alias("name"),
        lower_trim("email").alias("email"),
        digits_only("phone").alias("phone_normalized"),
        F.col("phone").alias("phone_original"),
        trim_ws("address_street").alias("address_street"),
        trim_ws("address_city").alias("address_city"),
        upper_trim("address_state").alias("address_state"),
        trim_ws("address_zip_code").alias("address_zip_code"),
        upper_trim(F.coalesce("address_country", F.lit("US"))).alias("address_country"),
        "created_at",
        utc_date("created_at").alias("created_date"),
        lower_trim("tier").alias("tier"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "_loaded_at",
    )


STG_CUSTOMERS_SQL = f"""
SELECT customer_id,
       lower({sql_trim('customer_type')}) AS customer_type,
       {sql_trim('name')} AS name,
       lower({sql_trim('email')}) AS email,
       regexp_replace(phone, '[^0-9]', '', 'g') AS phone_normalized,
       phone AS phone_original,
       {sql_trim('address_street')} AS address_street,
       {sql_trim('address_city')} AS address_city,
       upper({sql_trim('address_state')}) AS address_state,
       {sql_trim('address_zip_code')} AS address_zip_code,
       upper({sql_trim("coalesce(address_country, 'US')")}) AS address_country,
       created_at,
       (created_at AT TIME ZONE 'UTC')::DATE AS created_date,
       lower({sql_trim('tier')}) AS tier,
       coalesce(is_active, true) AS is_active,
       _loaded_at
FROM customers
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""


def stg_locations(raw: DataFrame) -> DataFrame:
    """Newest load per location with folded type, region, state and country."""
    latest = latest_per_key(raw.filter(F.col("location_id").isNotNull()), ["location_id"])
    return latest.select(
        "location_id",
        lower_trim("location_type").alias("location_type"),
        trim_ws("name").alias("name"),
        trim_ws("address").alias("address"),
        trim_ws("city").alias("city"),
        upper_trim("state").alias("state"),
        trim_ws("zip_code").alias("zip_code"),
        upper_trim(F.coalesce("country", F.lit("US"))).alias("country"),
        "latitude",
        "longitude",
        trim_ws("timezone").alias("timezone"),
        lower_trim("region").alias("region"),
        F.coalesce("is_active", F.lit(True)).alias("is_active"),
        "_loaded_at",
    )


STG_LOCATIONS_SQL = f"""
SELECT location_id,
       lower({sql_trim('location_type')}) AS location_type,
       {sql_trim('name')} AS name,
       {sql_trim('address')} AS address,
       {sql_trim('city')} AS city,
       upper({sql_trim('state')}) AS state,
       {sql_trim('zip_code')} AS zip_code,
       upper({sql_trim("coalesce(country, 'US')")}) AS country,
       latitude, longitude,
       {sql_trim('timezone')} AS timezone,
       lower({sql_trim('region')}) AS region,
       coalesce(is_active, true) AS is_active,
       _loaded_at
FROM locations
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""


def stg_drivers(raw: DataFrame) -> DataFrame:
    """Newest load per driver with a trimmed, lower-cased status."""
    latest = latest_per_key(raw.filter(F.col("driver_id").isNotNull()), ["driver_id"])
    return latest.withColumn("status", lower_trim("status")).select(*raw.columns)


STG_DRIVERS_SQL = f"""
SELECT * REPLACE (lower({sql_trim('status')}) AS status)
FROM drivers
WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""


def stg_vehicles(raw: DataFrame) -> DataFrame:
    """Newest load per vehicle with a trimmed, lower-cased status."""
    latest = latest_per_key(raw.filter(F.col("vehicle_id").isNotNull()), ["vehicle_id"])
    return latest.withColumn("status", lower_trim("status")).select(*raw.columns)


STG_VEHICLES_SQL = f"""
SELECT * REPLACE (lower({sql_trim('status')}) AS status)
FROM vehicles
WHERE vehicle_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY _loaded_at DESC NULLS LAST) = 1
"""


def stage_snapshot(raw_packages: DataFrame, raw_events: DataFrame, raw_customers: DataFrame,
                   raw_locations: DataFrame, as_of: datetime, transformed_at: datetime) -> dict[str, DataFrame]:
    """The stored (batch) staging refresh of packages, scans, customers and locations.

    It follows the staging rules with the differences the stored refresh has
    always had for packages: the status is kept exactly as loaded and a
    missing volume becomes 0 rather than the product of the dimensions.
    Every table carries ``_transformed_at``, the time of the refresh.
    """
    stamp = F.lit(transformed_at).alias("_transformed_at")
    latest = latest_per_key(raw_packages.filter(F.col("package_id").isNotNull()), ["package_id"])
    return {
        "stg_packages": _package_columns(latest, as_of, batch=True).select("*", stamp),
        "stg_tracking_events": stg_tracking_events(raw_events).select("*", stamp),
        "stg_customers": stg_customers(raw_customers).select("*", stamp),
        "stg_locations": stg_locations(raw_locations).select("*", stamp),
    }


def active_facilities(stg_locs: DataFrame) -> DataFrame:
    """Active hubs and distribution centres with coordinates: the sites weather is fetched for."""
    return stg_locs.filter(
        F.col("location_type").isin(lookups.FACILITY_TYPES)
        & F.col("is_active")
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
    ).select("location_id", "name", "city", "state", "latitude", "longitude")


ACTIVE_FACILITIES_SQL = f"""
SELECT location_id, name, city, state, latitude, longitude
FROM ({STG_LOCATIONS_SQL})
WHERE location_type IN ('hub', 'distribution_center') AND is_active
  AND latitude IS NOT NULL AND longitude IS NOT NULL
"""


def snapshot_as_of(raw: DataFrame, key: str, ts: datetime | str) -> DataFrame:
    """Each record as it stood at ``ts``: newest load at or before it, from the uncompacted log."""
    cutoff = ts_literal(ts)
    visible = raw.filter(F.col("_loaded_at").isNotNull() & (F.col("_loaded_at") <= cutoff)
                         & F.col(key).isNotNull())
    return latest_per_key(visible, [key])

PACKAGE_SNAPSHOT_AS_OF_SQL = """
SELECT package_id, tracking_number, sender_customer_id, recipient_customer_id, origin_location_id,
       destination_location_id, weight_lbs, service_type, created_at, estimated_delivery_date,
       actual_delivery_date, status, shipping_cost, _loaded_at
FROM packages
WHERE package_id IS NOT NULL AND _loaded_at IS NOT NULL AND _loaded_at <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY _loaded_at DESC) = 1
"""

LOAD_RAW_PACKAGES_SQL = f"""
SELECT * REPLACE (coalesce(_loaded_at, {AS_OF_SQL}) AS _loaded_at)
FROM packages
WHERE package_id IS NOT NULL AND tracking_number IS NOT NULL AND sender_customer_id IS NOT NULL
  AND recipient_customer_id IS NOT NULL AND origin_location_id IS NOT NULL
  AND destination_location_id IS NOT NULL AND weight_lbs IS NOT NULL AND service_type IS NOT NULL
  AND created_at IS NOT NULL AND estimated_delivery_date IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY coalesce(_loaded_at, {AS_OF_SQL}) DESC) = 1
"""

EXPORT_STAGED_PACKAGES_SQL = STG_PACKAGES_SQL

LATE_SCAN_LAG_REPAIR_SQL = f"""
SELECT event_id, package_id, event_timestamp, hours_since_last_event FROM ({STG_TRACKING_EVENTS_SQL})
WHERE package_id IN (SELECT package_id FROM tracking_events
                     WHERE _loaded_at > TIMESTAMPTZ '2024-12-31 00:00:00+00')
"""

STAGE_SNAPSHOT_SQL = f"""
SELECT 'stg_packages' AS table_name, count(*)::BIGINT AS row_count, {AS_OF_SQL} AS _transformed_at
FROM ({STG_PACKAGES_SQL})
UNION ALL SELECT 'stg_tracking_events', count(*)::BIGINT, {AS_OF_SQL} FROM ({STG_TRACKING_EVENTS_SQL})
UNION ALL SELECT 'stg_customers', count(*)::BIGINT, {AS_OF_SQL} FROM ({STG_CUSTOMERS_SQL})
UNION ALL SELECT 'stg_locations', count(*)::BIGINT, {AS_OF_SQL} FROM ({STG_LOCATIONS_SQL})
"""

LOAD_STATES_LOOKUP_SQL = "SELECT state_code, state_name, region, timezone FROM states"
