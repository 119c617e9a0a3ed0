"""Recurring load of landed scan files as a Structured Streaming job.

The file source's checkpoint records which files were processed, so each
landed file is loaded once across restarts.  Every micro-batch quarantines
rows missing a required value, stamps a NULL ``_loaded_at`` with the batch
time, appends the rest to the raw scan table and writes one audit row.  The
outputs are partitioned by batch id and written with dynamic partition
overwrite, so a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import count_where, ts_literal, utc_date
from parcelkit.sources.landing import split_required, stamp_loaded_at
from parcelkit.sources.raw import schema
from parcelkit.sources.store import read_file_stream

BATCH_COLUMN = "_batch"


def load_audit(events: DataFrame, as_of) -> DataFrame:
    """Exactly one row over scans dated (UTC) on the as_of day: count, distinct packages,
    earliest and latest scan time; repeated rows count each time."""
    today = events.filter(utc_date("event_timestamp") == utc_date(ts_literal(as_of)))
    return today.agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("package_id").alias("unique_packages"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
    )


def load_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str,
               audit_path: str) -> None:
    """Process one micro-batch of landed scan rows."""
    batch_time = datetime.now(timezone.utc)
    stamped = stamp_loaded_at(batch, batch_time).withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    stamped = stamped.persist()
    good, bad = split_required(stamped, "tracking_events")
    mode = {"partitionOverwriteMode": "dynamic"}
    good.write.mode("overwrite").options(**mode).partitionBy(BATCH_COLUMN).parquet(table_path)
    bad.write.mode("overwrite").options(**mode).partitionBy(BATCH_COLUMN).parquet(quarantine_path)
    audit = good.agg(
        F.count(F.lit(1)).alias("rows_appended"),
        F.count_distinct("package_id").alias("unique_packages"),
        F.min("event_timestamp").alias("earliest_event"),
        F.max("event_timestamp").alias("latest_event"),
    ).crossJoin(bad.agg(count_where(F.lit(True)).alias("rows_quarantined"))).select(
        "*", F.lit(batch_time).alias("batch_time"), F.lit(batch_id).cast("long").alias(BATCH_COLUMN))
    audit.write.mode("overwrite").options(**mode).partitionBy(BATCH_COLUMN).parquet(audit_path)
    stamped.unpersist()


def start_scan_file_load(spark: SparkSession, landing_path: str, table_path: str, quarantine_path: str,
                         audit_path: str, checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the available-now load of every landed scan file not yet processed."""
    files = read_file_stream(spark, landing_path, schema("tracking_events"), max_files_per_trigger)
    return (files.writeStream
            .foreachBatch(lambda df, batch_id: load_batch(df, batch_id, table_path, quarantine_path, audit_path))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_loaded(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*schema("tracking_events").fieldNames())


EVENT_LOAD_AUDIT_SQL = """
SELECT count(*)::BIGINT AS total_events, count(DISTINCT package_id)::BIGINT AS unique_packages,
       min(event_timestamp) AS earliest_event, max(event_timestamp) AS latest_event
FROM tracking_events
WHERE (event_timestamp AT TIME ZONE 'UTC')::DATE = DATE '2025-01-01'
"""
