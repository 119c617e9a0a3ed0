"""Raw table schemas and readers.

Raw tables are appended load logs.  They are read with declared schemas (no
inference) so a drifting file fails loudly instead of silently changing
types.  ``REQUIRED`` lists the columns a load requires to be present;
Spark's file readers make every column nullable, so loads check them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelkit.functions.lookups import DELIVERY_STATUS_CODES

PACKAGES_DDL = (
    "package_id STRING, tracking_number STRING, sender_customer_id STRING, "
    "recipient_customer_id STRING, origin_location_id STRING, destination_location_id STRING, "
    "weight_lbs DOUBLE, length_in DOUBLE, width_in DOUBLE, height_in DOUBLE, volume_cubic_in DOUBLE, "
    "service_type STRING, created_at TIMESTAMP, estimated_delivery_date DATE, "
    "actual_delivery_date DATE, status STRING, shipping_cost DOUBLE, declared_value DOUBLE, "
    "signature_required BOOLEAN, is_fragile BOOLEAN, is_hazardous BOOLEAN, "
    "special_instructions STRING, _loaded_at TIMESTAMP"
)

TRACKING_EVENTS_DDL = (
    "event_id STRING, package_id STRING, location_id STRING, event_type STRING, "
    "event_timestamp TIMESTAMP, driver_id STRING, vehicle_id STRING, notes STRING, "
    "latitude DOUBLE, longitude DOUBLE, _loaded_at TIMESTAMP"
)

CUSTOMERS_DDL = (
    "customer_id STRING, customer_type STRING, name STRING, email STRING, phone STRING, "
    "address_street STRING, address_city STRING, address_state STRING, address_zip_code STRING, "
    "address_country STRING, created_at TIMESTAMP, tier STRING, is_active BOOLEAN, _loaded_at TIMESTAMP"
)

LOCATIONS_DDL = (
    "location_id STRING, location_type STRING, name STRING, address STRING, city STRING, "
    "state STRING, zip_code STRING, country STRING, latitude DOUBLE, longitude DOUBLE, "
    "timezone STRING, region STRING, is_active BOOLEAN, _loaded_at TIMESTAMP"
)

DRIVERS_DDL = (
    "driver_id STRING, first_name STRING, last_name STRING, license_number STRING, "
    "license_state STRING, hire_date DATE, home_facility_id STRING, status STRING, phone STRING, "
    "email STRING, years_experience BIGINT, certifications STRING, _loaded_at TIMESTAMP"
)

VEHICLES_DDL = (
    "vehicle_id STRING, vehicle_type STRING, make STRING, model STRING, year BIGINT, "
    "capacity_lbs DOUBLE, capacity_cubic_ft DOUBLE, assigned_facility_id STRING, "
    "license_plate STRING, vin STRING, fuel_type STRING, status STRING, "
    "last_maintenance_date DATE, mileage BIGINT, _loaded_at TIMESTAMP"
)

WEATHER_DDL = (
    "location_id STRING, date DATE, condition STRING, temperature_f DOUBLE, humidity_pct BIGINT, "
    "wind_speed_mph DOUBLE, precipitation_in DOUBLE, visibility_miles DOUBLE, "
    "delay_probability DOUBLE, expected_delay_hours DOUBLE, _loaded_at TIMESTAMP"
)

WEATHER_PAYLOADS_DDL = (
    "location_id STRING, requested_date DATE, fetched_at TIMESTAMP, payload STRING"
)

SCAN_MESSAGES_DDL = (
    "message_id BIGINT, publish_time TIMESTAMP, subscription_name STRING, "
    "attributes STRING, data STRING"
)

STATES_DDL = "state_code STRING, state_name STRING, region STRING, timezone STRING"

RAW_DDL = {
    "packages": PACKAGES_DDL,
    "tracking_events": TRACKING_EVENTS_DDL,
    "customers": CUSTOMERS_DDL,
    "locations": LOCATIONS_DDL,
    "drivers": DRIVERS_DDL,
    "vehicles": VEHICLES_DDL,
    "weather": WEATHER_DDL,
    "weather_payloads": WEATHER_PAYLOADS_DDL,
    "scan_messages": SCAN_MESSAGES_DDL,
    "states": STATES_DDL,
}

# Columns a load must find non-NULL (after stamping _loaded_at).
REQUIRED = {
    "packages": [
        "package_id", "tracking_number", "sender_customer_id", "recipient_customer_id",
        "origin_location_id", "destination_location_id", "weight_lbs", "service_type",
        "created_at", "estimated_delivery_date", "status", "_loaded_at",
    ],
    "tracking_events": ["event_id", "package_id", "event_type", "event_timestamp"],
}

# Business key of each raw table.
KEYS = {
    "packages": ["package_id"],
    "tracking_events": ["event_id"],
    "customers": ["customer_id"],
    "locations": ["location_id"],
    "drivers": ["driver_id"],
    "vehicles": ["vehicle_id"],
    "weather": ["location_id", "date"],
    "states": ["state_code"],
}


def column_names(table: str) -> list[str]:
    """Column names of a raw table, in schema order (no Spark session needed)."""
    return [part.split()[0] for part in RAW_DDL[table].split(", ")]


def schema(table: str) -> StructType:
    return StructType.fromDDL(RAW_DDL[table])


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read one raw table from ``source_dir`` under its declared schema."""
    return spark.read.schema(schema(table)).parquet(table_path(source_dir, table))


class RawTables:
    """Lazy accessor for the raw tables of one source folder, optionally as they were at
    ``loaded_by``: without rows that were loaded later or at an unknown time."""

    def __init__(self, spark: SparkSession, source_dir: str, loaded_by: datetime | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.loaded_by = loaded_by

    def __getattr__(self, table: str) -> DataFrame:
        if table not in RAW_DDL:
            raise AttributeError(table)
        rows = read_raw(self.spark, self.source_dir, table)
        return rows if self.loaded_by is None else rows.where(F.col("_loaded_at") <= F.lit(self.loaded_by))


STATUS_CODES_DDL = "status_code STRING, status_name STRING, status_category STRING, is_terminal BOOLEAN, display_order INT"


def status_codes(spark: SparkSession) -> DataFrame:
    """The delivery status code lookup (12 fixed rows)."""
    return spark.createDataFrame(DELIVERY_STATUS_CODES, STATUS_CODES_DDL)
