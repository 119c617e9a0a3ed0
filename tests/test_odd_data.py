"""Every job runs on the odd sample (NULLs, repeated rows, repeated keys) and keeps its grain."""

import os

import pytest

from parcelkit import jobs

# Job name -> key columns of its result (None: no key).
KEYED_JOBS = {
    "address_zip_check": ["customer_id"], "overdue_packages": ["package_id"],
    "customer_history": ["customer_id", "valid_from"], "network_legs": ["from_location_id", "to_location_id"],
    "point_in_time_training_set": ["package_id"], "train_transit_model": ["package_id"],
    "publish_tested_warehouse": ["model", "column_name", "test"], "update_fact_deliveries": ["package_id"],
    "backfill_fact_deliveries": ["package_id"], "update_fact_tracking_events": ["event_id"],
    "stg_packages": ["package_id"], "stg_tracking_events": ["event_id"], "stg_customers": ["customer_id"],
    "stg_locations": ["location_id"], "stg_drivers": ["driver_id"], "stg_vehicles": ["vehicle_id"],
    "active_facilities": ["location_id"], "package_snapshot_as_of": ["package_id"],
    "deliveries_enriched": ["package_id"], "customer_metrics": ["customer_id"],
    "dim_customers": ["customer_id"], "dim_locations": ["location_id"], "dim_drivers": ["driver_id"],
    "fact_deliveries": ["package_id"], "fact_tracking_events": ["event_id"],
    "customer_segments": ["customer_id"], "route_performance": ["origin_region", "destination_region", "service_type"],
    "delivery_predictions": ["package_id"], "daily_customer_features": ["customer_id"],
    "daily_route_features": ["origin_region", "destination_region", "service_type"],
    "daily_delivery_features": ["package_id"],
    "route_transit_quantiles_exact": ["origin_region", "destination_region", "service_type"],
    "route_transit_quantiles_approx": ["origin_region", "destination_region", "service_type"],
    "predict_transit_time": ["package_id"], "training_data_extract": ["package_id"],
    "batch_customer_features": ["customer_id"], "assemble_features": ["customer_id"],
    "packages_quality": None, "events_quality": None, "referential_integrity": None,
    "source_freshness": ["table_name"], "packages_expectation_suite": ["check", "column"],
    "events_expectation_suite": ["check", "column"], "warehouse_model_tests": None,
    "contact_field_checks": ["check"], "transit_and_sign_checks": ["check", "column"],
    "duplicate_package_keys": ["package_id"], "category_value_counts": ["table_name", "column_name", "value"],
    "weight_histogram": ["bin"], "scans_per_package_histogram": ["bin"], "describe_numeric": ["measure"],
    "daily_package_volume": ["created_date"], "null_profile": ["column_name"], "surplus_rows": ["table_name"],
    "dataset_summary": None, "top_customer_states": ["rank"], "last_load_times": ["table_name"],
    "unknown_customers": ["customer_id"], "get_delivery": ["package_id"], "list_deliveries": ["package_id"],
    "delivery_summary": None, "tracking_history": ["event_id"], "latest_tracking_event": ["package_id"],
    "get_customer_features": ["customer_id"], "get_delivery_features": ["package_id"],
    "get_route_features": ["origin_region", "destination_region", "service_type"],
    "busiest_routes": ["origin_region", "destination_region", "service_type"],
    "underperforming_routes": ["origin_region", "destination_region", "service_type"],
    "sample_null_keys": None, "weather_impact": ["location_id", "date"], "decode_weather_range": None,
    "ingest_weather_forecasts": None, "price_shipments": ["package_id"], "promise_window": ["package_id"],
    "demand_weights": ["day"], "enrich_geography": ["customer_id"], "load_states_lookup": ["state_code"],
    "locate_events": ["event_id"], "audit_scan_sequences": ["package_id"], "driver_scorecard": ["driver_id"],
    "hub_daily_throughput": ["location_id", "event_date"], "exception_hotspots": ["location_id", "event_type"],
    "weather_on_scan_days": ["condition"], "load_raw_packages": ["package_id"], "event_load_audit": None,
    "load_tracking_events_microbatch": None, "stream_land_scan_messages": ["message_id"],
    "scan_message_dead_letters": ["message_id"], "stream_merge_scan_events": None,
    "export_staged_packages": ["package_id"], "stage_snapshot": ["table_name"],
    "late_scan_lag_repair": ["event_id"], "vehicle_utilization": ["vehicle_id"],
    "status_summary": ["status"], "quality_report": None,
    "customer_lifetime_cohorts": ["cohort_month", "months_since_first"],
    "delay_attribution": ["origin_region", "destination_region", "service_type", "week_start", "cause_kind",
                          "cause"],
}

ONE_ROW = {"packages_quality", "events_quality", "referential_integrity", "dataset_summary", "delivery_summary",
           "event_load_audit", "quality_report"}


@pytest.fixture(scope="module")
def odd_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(KEYED_JOBS))
def test_job_runs_on_odd_rows(spark, odd_dir, name):
    df = getattr(jobs, name)(spark, odd_dir)
    rows = df.collect()
    keys = KEYED_JOBS[name]
    if keys:
        seen = [tuple(r[k] for k in keys) for r in rows]
        assert len(seen) == len(set(seen)), f"{name} repeats a key"
    if name in ONE_ROW:
        assert len(rows) == 1
