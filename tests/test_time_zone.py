"""Results do not depend on the session time zone: days and hours are UTC by definition."""

from pyspark.sql import functions as F

from parcelkit import jobs


def _fingerprint(df):
    cols = [F.unix_micros(c.name).alias(c.name) if c.dataType.typeName() == "timestamp" else F.col(c.name)
            for c in df.schema.fields]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_session_time_zone_does_not_change_results(spark, sf_small):
    names = ["stg_tracking_events", "daily_package_volume", "daily_delivery_features", "event_load_audit",
             "package_snapshot_as_of", "late_scan_lag_repair"]
    utc = {n: _fingerprint(getattr(jobs, n)(spark, sf_small)) for n in names}
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for n in names:
            assert _fingerprint(getattr(jobs, n)(spark, sf_small)) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
