"""Work lists for customer service: overdue packages and doubtful addresses."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import days_between, ts_literal, utc_date
from parcelkit.functions.lookups import COUNTRY_CENTRE, STATE_ZIP_CODES
from parcelkit.plans.staging import AS_OF_SQL, STG_CUSTOMERS_SQL, STG_PACKAGES_SQL, STG_TRACKING_EVENTS_SQL

# A package in one of these states needs no more work.
CLOSED = ["delivered", "returned", "lost"]


def overdue_packages(stg_packages: DataFrame, stg_events: DataFrame, as_of: datetime) -> DataFrame:
    """Open packages past their promised date at ``as_of``, with the days since then and the last
    scan that has a time (ties go to the greatest event id)."""
    today = utc_date(ts_literal(as_of))
    overdue = stg_packages.where(~F.coalesce(F.col("status").isin(CLOSED), F.lit(False)) & (F.col("estimated_delivery_date") < today))
    last = stg_events.where("event_timestamp is not null").groupBy("package_id").agg(
        F.max(F.struct("event_timestamp", "event_id", "event_type", "location_id")).alias("last"))
    return overdue.join(last, "package_id", "left").select(
        "package_id", "tracking_number", "sender_customer_id", "status", "estimated_delivery_date",
        days_between("estimated_delivery_date", today).alias("days_overdue"),
        F.col("last.event_type").alias("last_event_type"), F.col("last.event_timestamp").alias("last_event_at"),
        F.col("last.location_id").alias("last_location_id"))


OVERDUE_PACKAGES_SQL = f"""
WITH last AS (
  SELECT * FROM ({STG_TRACKING_EVENTS_SQL}) WHERE event_timestamp IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY package_id ORDER BY event_timestamp DESC, event_id DESC) = 1
)
SELECT p.package_id, p.tracking_number, p.sender_customer_id, p.status, p.estimated_delivery_date,
       date_diff('day', p.estimated_delivery_date, ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE) AS days_overdue,
       l.event_type AS last_event_type, l.event_timestamp AS last_event_at, l.location_id AS last_location_id
FROM ({STG_PACKAGES_SQL}) p LEFT JOIN last l USING (package_id)
WHERE coalesce(p.status NOT IN ('delivered', 'returned', 'lost'), true)
  AND p.estimated_delivery_date < ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE
"""


def address_zip_check(stg_customers: DataFrame) -> DataFrame:
    """Whether each customer's ZIP code lies in the range of the address's state, and the state's centre.

    zip5 is the code before any hyphen with its leading zeros, null unless that
    part has one to five digits; nothing is said about unknown states.
    """
    states = stg_customers.sparkSession.createDataFrame(
        STATE_ZIP_CODES, "_state string, _from string, _to string, _latitude double, _longitude double")
    part = F.substring_index("address_zip_code", "-", 1)
    zip5 = F.when(part.rlike(r"\A[0-9]{1,5}\z"), F.lpad(part, 5, "0"))
    # the table of states has fifty rows
    placed = stg_customers.withColumn("zip5", zip5).join(F.broadcast(states), F.col("address_state") == F.col("_state"), "left")
    latitude, longitude = COUNTRY_CENTRE
    return placed.select(
        "customer_id", "address_state", "zip5", F.substring("zip5", 1, 3).between(F.col("_from"), F.col("_to")).alias("zip_in_state"),
        F.coalesce("_latitude", F.lit(latitude)).alias("state_latitude"),
        F.coalesce("_longitude", F.lit(longitude)).alias("state_longitude"))


ADDRESS_ZIP_CHECK_SQL = f"""
WITH s(state, low, high, latitude, longitude) AS (VALUES {", ".join(map(str, STATE_ZIP_CODES))}),
c AS (
  SELECT *, split_part(address_zip_code, '-', 1) AS part,
         CASE WHEN regexp_full_match(part, '[0-9]{{1,5}}') THEN lpad(part, 5, '0') END AS zip5
  FROM ({STG_CUSTOMERS_SQL})
)
SELECT customer_id, address_state, zip5, left(zip5, 3) BETWEEN low AND high AS zip_in_state,
       coalesce(latitude, {COUNTRY_CENTRE[0]})::DOUBLE AS state_latitude, coalesce(longitude, {COUNTRY_CENTRE[1]})::DOUBLE AS state_longitude
FROM c LEFT JOIN s ON c.address_state = s.state
"""
