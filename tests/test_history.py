"""Customer versions, lane history, the transit model and releases on small made-up tables."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from parcelkit.plans import lane_history, publishing, transit_model
from parcelkit.plans.customer_history import customer_history

START = datetime(2024, 3, 1, tzinfo=timezone.utc)


def hours(n):
    return START + timedelta(hours=n)


def test_customers_get_a_version_for_every_change(spark):
    loads = [  # made-up loads: hours after the start, tier, activity
        (30, " GOLD", True), (10, "gold", True), (11, "Gold ", None), (40, "silver", True), (50, "gold", True), (50, "gold", True)]
    rows = [("C1", "business", "Ann Ltd", tier, active, hours(0), hours(at)) for at, tier, active in loads]
    rows.append((None, "business", "Nobody", "gold", True, hours(0), hours(1)))
    frame = spark.createDataFrame(rows, "customer_id string, customer_type string, name string, tier string, is_active boolean, "
                                        "created_at timestamp, _loaded_at timestamp")
    found = customer_history(frame).orderBy("valid_from").select(
        "tier", F.unix_seconds("valid_from").alias("start"), F.unix_seconds("valid_to").alias("end"), "is_current").collect()
    bounds = [int(hours(n).timestamp()) for n in (0, 40, 50)] + [253402214400]
    assert [tuple(row) for row in found] == [
        ("gold", bounds[0], bounds[1], False), ("silver", bounds[1], bounds[2], False), ("gold", bounds[2], bounds[3], True)]


DELIVERIES = ("package_id string, created_at timestamp, delivered_at timestamp, weight_lbs double, service_type string, "
              "origin_region string, destination_region string, actual_transit_hours long, is_on_time boolean, "
              "signature_required boolean, is_fragile boolean, is_hazardous boolean")


def deliveries(spark, later=0):
    """Hourly packages that take two days, or later longer if created after 20 days."""
    rows = []
    for i in range(24 * 40):
        took = 48 + i % 5 + (later if i >= 24 * 20 else 0)
        region = None if i % 11 == 0 else "south" if i % 3 else "west"
        rows.append((f"P{i:04}", hours(i), hours(i + took), float(i % 7), "GROUND", region, "west", took, i % 4 > 0,
                     False, None, False))
    return spark.createDataFrame(rows, DELIVERIES)


def test_later_deliveries_change_no_features(spark):
    split = hours(24 * 20)
    sets = [lane_history.point_in_time_training_set(deliveries(spark, later)).where(F.col("created_at") <= F.lit(split))
            .drop("actual_transit_hours").orderBy("package_id").collect() for later in (0, 500)]
    assert sets[0] == sets[1] and len(sets[0]) == 481
    assert {row["lane_deliveries_7d"] for row in sets[0] if row["origin_region"] is None} == {0}
    assert max(row["lane_deliveries_7d"] for row in sets[0]) == max(
        sum(1 for other in sets[0] if other["origin_region"] == "south"
            and row["created_at"] - timedelta(days=7) <= other["created_at"] + timedelta(hours=48 + int(other["package_id"][1:]) % 5) < row["created_at"])
        for row in sets[0][-12:])


def test_predictions_ignore_what_happens_to_the_packages(spark, tmp_path):
    split = F.lit(hours(24 * 20))
    past = deliveries(spark).where((F.col("created_at") < split) & (F.col("delivered_at") < split))
    transit_model.fit(past, f"{tmp_path}/model")
    found = [transit_model.compare(deliveries(spark, later).where(F.col("created_at") >= split), past, f"{tmp_path}/model")
             .orderBy("package_id").collect() for later in (0, 500)]
    assert [row["predicted_transit_hours"] for row in found[0]] == [row["predicted_transit_hours"] for row in found[1]]
    assert all(40 < row["predicted_transit_hours"] < 60 for row in found[0]) and len(found[0]) == 480


def test_predictions_without_past_deliveries(spark, tmp_path):
    rows = deliveries(spark)
    transit_model.fit(rows.limit(0), f"{tmp_path}/model")
    found = transit_model.compare(rows, rows.limit(0), f"{tmp_path}/model")
    assert {(row[2], row[3]) for row in found.collect()} == {(48.0, 48.0)}


@pytest.fixture
def dimension(monkeypatch):
    """Releases of one small table."""
    monkeypatch.setattr(publishing, "TESTS", {"dim_locations": publishing.TESTS["dim_locations"]})


def test_failing_releases_leave_the_published_tables(spark, tmp_path, dimension):
    def release(*keys):
        rows = spark.createDataFrame([(key, key) for key in keys], "location_key string, location_id string")
        return publishing.publish(spark, str(tmp_path), {"dim_locations": rows}).collect()

    def published():
        return sorted(row["location_id"] for row in publishing.read_published(spark, str(tmp_path), "dim_locations").collect())

    assert all(row["published"] and row["status"] == "pass" for row in release("a", "b"))
    failed = release("c", "c")
    assert not any(row["published"] for row in failed)
    assert {row["test"]: row["failed"] for row in failed} == {"unique": 2, "not_null": 0}
    assert published() == ["a", "b"]
    release("d")
    assert published() == ["d"]
