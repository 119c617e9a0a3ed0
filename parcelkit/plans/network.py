"""The transport network as parcels used it: trips between successive scan locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import MICROS_PER_HOUR, utc_date
from parcelkit.operators.relational import latest_per_key
from parcelkit.plans.staging import STG_TRACKING_EVENTS_SQL


def trips(raw_events: DataFrame) -> DataFrame:
    """package_id, from_location_id, to_location_id and hours of every change of location.

    A package's scans are put in order day by day, and the first scan of a day
    follows the last one of the package's day before, so that a package with very many scans
    is not one task's work.
    """
    scans = latest_per_key(raw_events, ["event_id"]).where(
        "event_id is not null and package_id is not null and event_timestamp is not null and location_id is not null"
    ).select("package_id", utc_date("event_timestamp").alias("day"), F.struct("event_timestamp", "event_id", "location_id").alias("scan"))
    in_day = Window.partitionBy("package_id", "day").orderBy("scan")
    last = scans.groupBy("package_id", "day").agg(F.max("scan").alias("last"))
    before = last.select("package_id", "day", F.lag("last").over(Window.partitionBy("package_id").orderBy("day")).alias("day_before"))
    pairs = scans.withColumn("previous", F.lag("scan").over(in_day)).join(before, ["package_id", "day"]).select(
        "package_id", "scan", F.coalesce("previous", "day_before").alias("previous"))
    micros = F.unix_micros("scan.event_timestamp") - F.unix_micros("previous.event_timestamp")
    return pairs.where("scan.location_id != previous.location_id").select(
        "package_id", F.col("previous.location_id").alias("from_location_id"), F.col("scan.location_id").alias("to_location_id"),
        (micros / MICROS_PER_HOUR).alias("hours"))


def network_legs(raw_events: DataFrame) -> DataFrame:
    """Trips, distinct packages and travel time of every directed pair of locations with a trip."""
    # packages are counted by summing first within each, so a busy leg is not one task's work
    by_package = trips(raw_events).groupBy("from_location_id", "to_location_id", "package_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hours").alias("hours"), F.max("hours").alias("longest"))
    return by_package.groupBy("from_location_id", "to_location_id").agg(
        F.sum("n").alias("trips"), F.count(F.lit(1)).alias("packages"),
        (F.sum("hours") / F.sum("n")).alias("avg_hours"), F.max("longest").alias("max_hours"))


NETWORK_LEGS_SQL = f"""
WITH s AS (
  SELECT package_id, event_timestamp, location_id, lag(event_timestamp) OVER w AS left_at, lag(location_id) OVER w AS from_location_id
  FROM ({STG_TRACKING_EVENTS_SQL}) WHERE event_timestamp IS NOT NULL AND location_id IS NOT NULL
  WINDOW w AS (PARTITION BY package_id ORDER BY event_timestamp, event_id)
)
SELECT from_location_id, location_id AS to_location_id, count(*) AS trips, count(DISTINCT package_id) AS packages,
       avg((epoch_us(event_timestamp) - epoch_us(left_at)) / 3600000000.0) AS avg_hours,
       max((epoch_us(event_timestamp) - epoch_us(left_at)) / 3600000000.0) AS max_hours
FROM s WHERE from_location_id <> location_id
GROUP BY ALL
"""
