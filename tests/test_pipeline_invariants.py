"""Invariants of the loads, streams and incremental builds, on files the tests write."""

import math
import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from parcelkit import jobs
from parcelkit.plans import features, staging, warehouse
from parcelkit.sources import landing
from parcelkit.sources.raw import column_names, read_raw
from parcelkit.sources.store import TableStore
from parcelkit.streaming import scan_files
from tests.conftest import data_dir

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def _split_into_files(df, folder, parts):
    """Write a table as several landed files (one folder per part, moved up as files)."""
    os.makedirs(folder, exist_ok=True)
    with_part = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        out = tempfile.mkdtemp(prefix="part-")
        with_part.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.rename(os.path.join(out, name), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_scan_file_load_exactly_once(spark, sf_small):
    events = read_raw(spark, sf_small, "tracking_events")
    landing_dir = tempfile.mkdtemp(prefix="scans-")
    _split_into_files(events, landing_dir, 3)
    work = tempfile.mkdtemp(prefix="work-")
    paths = [f"{work}/t", f"{work}/q", f"{work}/a", f"{work}/cp"]
    for _ in range(3):  # one file per run, then a run with nothing new
        scan_files.start_scan_file_load(spark, landing_dir, *paths, max_files_per_trigger=1).awaitTermination()
    scan_files.start_scan_file_load(spark, landing_dir, *paths).awaitTermination()
    loaded = scan_files.read_loaded(spark, f"{work}/t")
    required = ["event_id", "package_id", "event_type", "event_timestamp"]
    expected = events.dropna(subset=required)
    keep = [c for c in events.columns if c != "_loaded_at"]
    assert _rows(loaded, keep) == _rows(expected, keep)
    assert loaded.filter(F.col("_loaded_at").isNull()).count() == 0
    assert spark.read.parquet(f"{work}/a").agg(F.sum("rows_appended")).first()[0] == expected.count()


def test_package_load_is_idempotent(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    first = jobs.load_raw_packages(spark, sf_small, AS_OF, store=store)
    again = jobs.load_raw_packages(spark, sf_small, AS_OF, store=store)
    assert _rows(first) == _rows(again)
    raw = read_raw(spark, sf_small, "packages").fillna({"_loaded_at": AS_OF.isoformat()})
    complete = raw.dropna(subset=["package_id", "tracking_number", "sender_customer_id",
                                  "recipient_customer_id", "origin_location_id", "destination_location_id",
                                  "weight_lbs", "service_type", "created_at", "estimated_delivery_date",
                                  "status"])
    assert first.count() == complete.select("package_id").distinct().count()
    quarantine = spark.read.parquet(store.sidecar_path("packages", "quarantine"))
    assert quarantine.filter(F.size("missing_columns") == 0).count() == 0


def test_compaction_keeps_newest_and_is_stable(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.replace("packages", read_raw(spark, sf_small, "packages"))
    once = landing.compact_table(store, "packages", "package_id")
    twice = landing.compact_table(store, "packages", "package_id")
    assert once.count() == twice.count()
    assert _rows(once.select("package_id", "_loaded_at")) == _rows(twice.select("package_id", "_loaded_at"))
    raw = read_raw(spark, sf_small, "packages")
    assert once.count() == raw.select("package_id").distinct().count()
    newest = raw.groupBy("package_id").agg(F.max("_loaded_at").alias("m"))
    check = once.join(newest, once["package_id"].eqNullSafe(newest["package_id"]))
    assert check.filter(~F.col("_loaded_at").eqNullSafe(F.col("m"))).count() == 0


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, sf_small, fmt):
    staged = jobs.stg_packages(spark, sf_small)
    back = jobs.export_staged_packages(spark, sf_small, folder=tempfile.mkdtemp(prefix="export-") + "/out",
                                       fmt=fmt)
    assert _rows(back) == _rows(staged)


def test_export_rejects_unknown_format(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="export-") + "/out"
    with pytest.raises(ValueError):
        jobs.export_staged_packages(spark, sf_small, folder=folder, fmt="xml")
    assert not os.path.exists(folder)


def test_incremental_fact_equals_full_build(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    models = jobs.ShipmentModels(spark, sf_small, AS_OF)
    rows = models.fact_deliveries
    cutoff = datetime(2024, 7, 1, tzinfo=timezone.utc)
    first = warehouse.upsert(None, rows.filter(F.col("created_at") <= F.lit(cutoff)), "package_id")
    store.replace("fact", first)
    delta = warehouse.incremental_rows(rows, store.read("fact"), "created_at")
    final = store.replace("fact", warehouse.upsert(store.read("fact"), delta, "package_id"))
    cols = warehouse.FACT_DELIVERIES_COLUMNS
    assert _rows(final, cols) == _rows(rows, cols)
    # A rerun with nothing new changes nothing; an empty target takes everything.
    again = warehouse.upsert(final, warehouse.incremental_rows(rows, final, "created_at"), "package_id")
    assert again.count() == final.count()
    assert warehouse.incremental_rows(rows, final.limit(0), "created_at").count() == rows.count()


def test_lag_repair_matches_full_rebuild(spark, sf_small):
    cutoff = datetime(2024, 12, 20, tzinfo=timezone.utc)
    repaired = jobs.late_scan_lag_repair(spark, sf_small, cutoff=cutoff)
    raw = read_raw(spark, sf_small, "tracking_events")
    full = staging.stg_tracking_events(raw)
    affected = warehouse.affected_packages(raw, cutoff)
    expected = full.join(affected, "package_id", "left_semi")
    cols = ["event_id", "package_id", "event_timestamp", "hours_since_last_event"]
    assert repaired.count() > 0
    assert _rows(repaired, cols) == _rows(expected, cols)


def test_approximate_quantiles_within_rank_bound(spark, sf_small):
    fact = jobs.ShipmentModels(spark, sf_small, AS_OF).fact_deliveries
    approx = {tuple(r[:3]): r for r in features.lane_transit_quantiles_approx(fact).collect()}
    values = {}
    for r in fact.filter("actual_transit_hours IS NOT NULL").select(*features.LANE, "actual_transit_hours").collect():
        values.setdefault(tuple(r[:3]), []).append(r.actual_transit_hours)
    for lane, vals in values.items():
        n = len(vals)
        for q, col in [(0.5, "p50_transit_hours"), (0.9, "p90_transit_hours")]:
            v = approx[lane][col]
            # A value occupies the positions below+1 .. at_or_below (more than one when
            # tied); one of them must lie within 1% of n of the exact discrete rank.
            below = sum(1 for x in vals if x < v)
            at_or_below = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n - 1e-9)
            assert v in vals
            assert below + 1 - 0.01 * n <= target <= at_or_below + 0.01 * n


def test_exact_quantiles_brute_force(spark, sf_small):
    fact = jobs.ShipmentModels(spark, sf_small, AS_OF).fact_deliveries
    exact = {tuple(r[:3]): r for r in features.lane_transit_quantiles_exact(fact).collect()}
    values = {}
    for r in fact.filter("actual_transit_hours IS NOT NULL").select(*features.LANE, "actual_transit_hours").collect():
        values.setdefault(tuple(r[:3]), []).append(r.actual_transit_hours)
    for lane, vals in values.items():
        vals.sort()
        n = len(vals)
        p50 = next(v for v in vals if sum(1 for x in vals if x <= v) >= 0.5 * n)
        p90 = next(v for v in vals if sum(1 for x in vals if x <= v) >= 0.9 * n)
        assert (exact[lane].n, exact[lane].p50_transit_hours, exact[lane].p90_transit_hours) == (n, p50, p90)


def test_feature_refresh_replaces_atomically(spark, sf_small):
    first = jobs.refresh_customer_features(spark, sf_small)
    second = jobs.refresh_customer_features(spark, sf_small)
    assert _rows(first, ["customer_id", "customer_segment"]) == _rows(second, ["customer_id", "customer_segment"])
    assert TableStore(spark).read("customer_segments").count() == first.count()


def test_daily_build_restarts(spark):
    sf = data_dir("sf0.001")
    store = TableStore(spark, tempfile.mkdtemp(prefix="build-"))
    log = jobs.daily_warehouse_build(spark, sf, AS_OF, run_id="r1", store=store)
    steps = {r.step for r in log.collect()}
    assert steps == {"load", "stage", "dimensions", "facts", "model_tests", "quality", "features"}
    before = store.current_version("fact_deliveries")
    again = jobs.daily_warehouse_build(spark, sf, AS_OF, run_id="r1", store=store)
    assert store.current_version("fact_deliveries") == before
    assert again.count() == log.count()
    assert store.read("fact_deliveries").count() == store.read("stg_packages").count()


def test_raw_column_names_match_files(spark, sf_small):
    for table in ["packages", "tracking_events", "customers", "locations"]:
        assert spark.read.parquet(f"{sf_small}/{table}.parquet").columns == column_names(table)


def test_partition_upsert_rewrites_only_touched_days(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    schema = "k string, d date, v long"
    first = spark.createDataFrame([("a", datetime(2024, 1, 1).date(), 1), ("b", datetime(2024, 1, 2).date(), 1),
                                   ("c", datetime(2024, 1, 3).date(), 1), ("n", None, 1)], schema)
    store.upsert_partitions("t", first, "k", "d")
    v1 = store.current_version("t")
    # "a" moves from 1 Jan to 4 Jan, "b" changes in place, "e" is new; 1 Jan becomes empty.
    delta = spark.createDataFrame([("a", datetime(2024, 1, 4).date(), 2), ("b", datetime(2024, 1, 2).date(), 2),
                                   ("e", datetime(2024, 1, 2).date(), 2)], schema)
    after = store.upsert_partitions("t", delta, "k", "d")
    rows = sorted((r.k, str(r.d), r.v) for r in after.collect())
    assert rows == [("a", "2024-01-04", 2), ("b", "2024-01-02", 2), ("c", "2024-01-03", 1),
                    ("e", "2024-01-02", 2), ("n", "None", 1)]
    manifest = store._manifest("t", store.current_version("t"))
    assert manifest["partitions"]["d=2024-01-03"] == v1
    assert "d=2024-01-01" not in manifest["partitions"]
    full = store.upsert_partitions("t", delta, "k", "d", full_refresh=True)
    assert full.count() == 3


def test_store_upserts_match_a_full_build(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = jobs.ShipmentModels(spark, sf_small, AS_OF).fact_deliveries
    cutoff = datetime(2024, 7, 1, tzinfo=timezone.utc)
    store.upsert_partitions("fact", rows.filter(F.col("created_at") <= F.lit(cutoff)), "package_id", "created_date")
    delta = warehouse.incremental_rows(rows, store.read("fact"), "created_at")
    final = store.upsert_partitions("fact", delta, "package_id", "created_date")
    cols = warehouse.FACT_DELIVERIES_COLUMNS
    assert _rows(final, cols) == _rows(rows, cols)


def test_incremental_package_loads_equal_one_load(spark, sf_small):
    source = tempfile.mkdtemp(prefix="packages-")
    _split_into_files(read_raw(spark, sf_small, "packages"), source, 3)
    landing_dir = tempfile.mkdtemp(prefix="landing-")
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    for name in sorted(os.listdir(source)):
        os.link(os.path.join(source, name), os.path.join(landing_dir, name))
        landing.load_raw_packages(spark, landing_dir, store, AS_OF)
    stepwise = store.read("packages").select(*column_names("packages"))
    taken = spark.read.parquet(store.sidecar_path("packages", "loaded_files"))
    assert taken.count() == 3
    one_shot = jobs.load_raw_packages(spark, sf_small, AS_OF)
    assert _rows(stepwise, ["package_id", "_loaded_at"]) == _rows(one_shot, ["package_id", "_loaded_at"])
