"""Stored facts that are updated, backfilled and repaired against full builds."""

import os
from datetime import date, datetime, timezone

import pytest

from parcelkit import jobs
from parcelkit.plans.warehouse import FACT_DELIVERIES_COLUMNS, FACT_TRACKING_EVENTS_COLUMNS
from tests.conftest import data_dir

FIRST = datetime(2024, 10, 1, tzinfo=timezone.utc)


def by_key(rows, key, columns):
    found = {row[key]: tuple(row[c] for c in columns) for row in rows.select(*columns).collect()}
    return found


@pytest.fixture(scope="module")
def source():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def deliveries(spark, source):
    """The fact as first built, and as a full build makes it now."""
    builds = (jobs.ShipmentModels(spark, source, FIRST, loaded_by=FIRST), jobs.ShipmentModels(spark, source))
    return [by_key(models.fact_deliveries, "package_id", FACT_DELIVERIES_COLUMNS) for models in builds]


def parquet_files(folder):
    return {os.path.join(at, name) for at, _, names in os.walk(f"{folder}/data") for name in names if name.endswith(".parquet")}


def test_update_adds_new_packages_and_keeps_the_others(spark, source, deliveries, tmp_path):
    stored, full = deliveries
    created = FACT_DELIVERIES_COLUMNS.index("created_at")
    cursor = max(row[created] for row in stored.values())
    expected = stored | {key: row for key, row in full.items() if row[created] > cursor}
    result = jobs.update_fact_deliveries(spark, source, folder=str(tmp_path))
    assert by_key(result, "package_id", FACT_DELIVERIES_COLUMNS) == expected
    assert len(stored) < len(expected) == result.count()
    files = parquet_files(tmp_path)
    again = jobs.update_fact_deliveries(spark, source, folder=str(tmp_path))
    assert by_key(again, "package_id", FACT_DELIVERIES_COLUMNS) == expected
    assert parquet_files(tmp_path) == files


@pytest.mark.parametrize("start, end", [(date(2024, 9, 1), date(2024, 9, 30)), (date(1970, 1, 1), date(2100, 1, 1))])
def test_backfill_replaces_the_packages_of_its_days(spark, source, deliveries, start, end):
    stored, full = deliveries
    day = FACT_DELIVERIES_COLUMNS.index("created_date")
    affected = {key for rows in deliveries for key, row in rows.items() if start <= row[day] <= end}
    expected = stored | {key: full[key] for key in affected}
    result = jobs.backfill_fact_deliveries(spark, source, start_date=start, end_date=end)
    assert by_key(result, "package_id", FACT_DELIVERIES_COLUMNS) == expected
    assert result.count() == len(expected)


def test_scan_update_counts_hours_from_stored_scans(spark, source, tmp_path):
    first = jobs.ShipmentModels(spark, source, FIRST, loaded_by=FIRST).fact_tracking_events
    stored = by_key(first, "event_id", FACT_TRACKING_EVENTS_COLUMNS)
    full = by_key(jobs.ShipmentModels(spark, source).fact_tracking_events, "event_id", FACT_TRACKING_EVENTS_COLUMNS)
    at = FACT_TRACKING_EVENTS_COLUMNS.index("event_timestamp")
    cursor = max(row[at] for row in stored.values() if row[at])
    expected = stored | {key: row for key, row in full.items() if row[at] and row[at] > cursor}
    for _ in range(2):
        result = jobs.update_fact_tracking_events(spark, source, folder=str(tmp_path))
        assert by_key(result, "event_id", FACT_TRACKING_EVENTS_COLUMNS) == expected


def test_nothing_stored_takes_everything(spark, source, deliveries):
    long_ago = datetime(1990, 1, 1, tzinfo=timezone.utc)
    result = jobs.update_fact_deliveries(spark, source, first_build=long_ago)
    assert by_key(result, "package_id", FACT_DELIVERIES_COLUMNS) == deliveries[1]


def day_rows(spark, *rows):
    return spark.createDataFrame([(k, d and date(2024, 1, d), v) for k, d, v in rows], "k string, d date, v long")
