"""Upserts that must not lose rows, and messages that must not land."""

import uuid

import pytest
from pyspark.sql import functions as F

from parcelkit.plans.warehouse import _since
from parcelkit.sources import landing
from parcelkit.sources.raw import schema
from parcelkit.sources.store import TableStore


def test_upsert_keeps_stored_rows_when_the_delta_changes_between_reads(spark):
    store, name = TableStore(spark), f"t{uuid.uuid4().hex}"
    stored = spark.range(20).select("id", (F.col("id") % 4).cast("string").alias("day"))
    store.upsert_partitions(name, stored, "id", "day")
    moving = spark.range(20, 21).select("id", (F.rand() * 4).cast("int").cast("string").alias("day"))
    for _ in range(3):
        assert store.upsert_partitions(name, moving, "id", "day").count() == 21


def test_append_refuses_tables_kept_by_partition(spark):
    store, name = TableStore(spark), f"t{uuid.uuid4().hex}"
    rows = spark.range(3).withColumn("day", F.lit("a"))
    store.upsert_partitions(name, rows, "id", "day")
    with pytest.raises(ValueError):
        store.append(name, rows)


# Made-up message payloads, most of them broken on purpose.
GOOD = '{"event_id": "E1", "package_id": "P1", "event_type": "delivered", "event_timestamp": "2024-12-01T10:00:00Z"}'
PAYLOADS = {
    GOOD: None,
    GOOD + " tail": "malformed_json",
    GOOD + GOOD: "malformed_json",
    GOOD + "]": "malformed_json",
    GOOD + "] junk": "malformed_json",
    GOOD + ",null]": "malformed_json",
    GOOD + ',{"end":"x"}]': "malformed_json",
    GOOD.replace('"', "'"): "malformed_json",
    "[1]": "malformed_json",
    GOOD.replace("2024-12-01T10:00:00Z", "T12:30"): "missing_required",
    GOOD.replace("2024-12-01T10:00:00Z", "2024"): "missing_required",
}


def messages(spark, payloads):
    rows = [(i, text) for i, text in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id long, data string").withColumn(
        "publish_time", F.lit("2024-12-01 10:00:00").cast("timestamp"))


def test_day_windows_do_not_depend_on_the_session_zone(spark):
    from parcelkit.settings import DEFAULT_AS_OF

    edge = spark.createDataFrame([(1727740800,)], "at long").select(F.timestamp_seconds("at").alias("created_at"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        found = []
        for name in ("UTC", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", name)
            found.append(edge.select(_since(92, DEFAULT_AS_OF), _since(91, DEFAULT_AS_OF)).head())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == (True, False)


def batch(spark, notes, minute):
    payload = GOOD.replace("{", f'{{"notes": "{notes}", ', 1)
    return messages(spark, [payload]).withColumn("publish_time", F.lit(f"2024-12-01 10:{minute}:00").cast("timestamp"))


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_exports_keep_empty_texts_and_nulls_apart(spark, tmp_path, fmt):
    rows = [("a", 1.5, None), ("", None, "x"), (None, 2.0, ""), (' "quoted", ', 0.0, "two\nlines")]
    frame = spark.createDataFrame(rows, "s string, d double, t string")
    landing.export_table(frame, str(tmp_path), fmt)
    back = landing.read_export(spark, str(tmp_path), fmt, frame).collect()
    assert sorted(map(tuple, back), key=repr) == sorted(rows, key=repr)
