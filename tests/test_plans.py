"""Physical plans: no Python in the hot path, partial top-1 before shuffles, pruned scans."""

import shutil
import tempfile

from pyspark.sql import functions as F

from parcelkit import jobs
from parcelkit.functions.columns import surrogate_key
from parcelkit.plans import serving
from parcelkit.sources import store
from parcelkit.sources.store import TableStore, write_parquet


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_no_python_udfs_or_unbounded_products(spark, sf_small):
    for name in ["stg_tracking_events", "deliveries_enriched", "customer_metrics", "delivery_predictions",
                 "audit_scan_sequences", "hub_daily_throughput", "weather_on_scan_days", "price_shipments"]:
        plan = _plan(getattr(jobs.ShipmentModels(spark, sf_small), name)
                     if hasattr(jobs.ShipmentModels, name) else getattr(jobs, name)(spark, sf_small))
        assert "EvalPython" not in plan and "CartesianProduct" not in plan, name


def test_newest_row_dedup_cuts_rows_before_the_shuffle(spark, sf_small):
    plan = _plan(jobs.stg_packages(spark, sf_small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_scans_read_only_needed_columns(spark, sf_small):
    df = jobs.daily_package_volume(spark, sf_small)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "special_instructions" not in text
    assert "tracking_number" not in text


def test_hub_report_aggregates_before_lookup(spark, sf_small):
    optimized = _optimized(jobs.hub_daily_throughput(spark, sf_small))
    assert optimized.index("Join") < optimized.rindex("Aggregate")


def test_lookups_scan_one_stored_table_by_key(spark, sf_small):
    """A lookup by key is one filtered scan, with neither a join nor a shuffle."""
    first = jobs.get_delivery(spark, sf_small).first()
    lookups = {
        "package_id": [jobs.get_delivery(spark, sf_small, package_id=first["package_id"]),
                       jobs.get_delivery_features(spark, sf_small, package_id=first["package_id"])],
        "customer_id": [jobs.get_customer_features(spark, sf_small, customer_id=first["sender_customer_id"])],
    }
    for key, frames in lookups.items():
        for df in frames:
            plan = _plan(df)
            assert plan.count("FileScan") == 1 and f"EqualTo({key}," in plan
            assert "Join" not in plan and "hashpartitioning" not in plan
            assert df.count() == 1
    history = jobs.tracking_history(spark, sf_small, [first["package_id"]])
    assert _plan(history).count("FileScan") == 1 and "Join" not in _plan(history)


def test_lookups_follow_the_raw_tables(spark, sf_small, tmp_path):
    """Stored lookup tables are reused until a raw table changes."""
    for table in jobs.ServingTables.SOURCES:
        shutil.copy(f"{sf_small}/{table}.parquet", tmp_path)
    before = jobs.delivery_summary(spark, str(tmp_path))
    assert jobs.delivery_summary(spark, str(tmp_path)).inputFiles() == before.inputFiles()
    packages = spark.read.parquet(f"{sf_small}/packages.parquet")
    packages.where("service_type = 'ground'").write.mode("overwrite").parquet(f"{tmp_path}/packages.parquet")
    after = jobs.delivery_summary(spark, str(tmp_path))
    assert 0 < after.first()["total_packages"] < before.first()["total_packages"]


def test_lane_statistics_are_broadcast(spark, sf_small):
    """Lane statistics go to the deliveries; the deliveries are not shuffled by lane."""
    plan = _plan(jobs.predict_transit_time(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_date_filter_prunes_fact_partitions(spark, sf_small):
    store = TableStore(spark, tempfile.mkdtemp(prefix="store-"))
    fact = store.replace("fact", jobs.ShipmentModels(spark, sf_small).fact_deliveries,
                         partition_by=["created_date"])
    page = serving.filter_deliveries(fact, start_date="2024-06-01", end_date="2024-06-30")
    page.collect()
    plan = _plan(page)
    assert "PartitionFilters: [isnotnull(created_date" in plan
    assert page.filter(~F.col("created_date").between("2024-06-01", "2024-06-30")).count() == 0


def test_deliveries_read_the_scans_once(spark, sf_small):
    plan = _optimized(jobs.deliveries_enriched(spark, sf_small))
    assert sum("Relation" in line and "event_id#" in line for line in plan.splitlines()) == 1


def test_lookup_tables_hold_no_surrogate_keys(spark, sf_small):
    deliveries = jobs.ServingTables(spark, sf_small).deliveries
    assert not [column for column in deliveries.columns if column.endswith("_key")]


def test_hashed_keys_are_written_as_they_are(spark, tmp_path):
    rows = spark.range(20).selectExpr("cast(id as string) as item_id", "id % 3 as part").withColumn(
        "item_key", F.when(F.col("part") > 0, surrogate_key("item_id")))
    write_parquet(rows, f"{tmp_path}/rows", ["part"], ["item_id"], hashed={"item_key": "item_id"})
    found = spark.read.parquet(f"{tmp_path}/rows").select("item_id", "part", "item_key")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, rows.collect()))


def test_first_upsert_writes_its_rows_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "scratch_dir", lambda *_: f"{tmp_path}/scratch")
    rows = spark.range(5).selectExpr("id", "id % 2 as part")
    assert TableStore(spark, f"{tmp_path}/tables").upsert_partitions("items", rows, "id", "part").count() == 5
    assert not (tmp_path / "scratch").exists()
