"""The daily warehouse run: load, stage, dimensions, facts, tests, quality, features.

Each step reads the tables earlier steps stored, writes its own tables to
the table store (cutting lineage at every step) and records its completion
in the run log.  Rerunning with the same ``run_id`` after a failure skips
the steps already completed, so the run restarts where it stopped.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans import features, quality, staging, warehouse
from parcelkit.sources import landing
from parcelkit.sources.raw import read_raw, table_path
from parcelkit.sources.store import TableStore, list_names, new_version, path_exists, scratch_dir

STEPS = ["load", "stage", "dimensions", "facts", "model_tests", "quality", "features"]


class DailyBuild:
    """One restartable daily run over a landing folder of raw files."""

    def __init__(self, spark: SparkSession, landing_dir: str, store: TableStore, run_id: str,
                 as_of: datetime):
        self.spark = spark
        self.landing_dir = landing_dir
        self.store = store
        self.run_id = run_id
        self.as_of = as_of
        self.log_dir = f"{store.root}/_runs/{run_id}"

    def _done(self, step: str) -> bool:
        return any(name.startswith(f"{step}.") and path_exists(self.spark, f"{self.log_dir}/{name}/_SUCCESS")
                   for name in list_names(self.spark, self.log_dir))

    def _record(self, step: str, tables: dict[str, DataFrame]) -> None:
        """Log a completed step in a folder of its own; an attempt that died before its
        log was committed leaves no _SUCCESS marker and is ignored."""
        rows = [(step, name, datetime.now(timezone.utc)) for name in tables]
        log = self.spark.createDataFrame(rows, "step STRING, table_name STRING, completed_at TIMESTAMP")
        log.coalesce(1).write.mode("errorifexists").parquet(f"{self.log_dir}/{step}.{new_version()}")

    def read(self, name: str) -> DataFrame:
        df = self.store.read(name)
        if df is None:
            raise RuntimeError(f"table {name!r} has not been built")
        return df

    def run(self) -> DataFrame:
        for step in STEPS:
            if not self._done(step):
                self._record(step, getattr(self, f"step_{step}")())
        done = [f"{self.log_dir}/{name}" for name in list_names(self.spark, self.log_dir)
                if path_exists(self.spark, f"{self.log_dir}/{name}/_SUCCESS")]
        return self.spark.read.parquet(*done).orderBy("completed_at", "step", "table_name")

    # Steps --------------------------------------------------------------

    def step_load(self) -> dict[str, DataFrame]:
        out = {"raw_packages": landing.load_raw_packages(
            self.spark, table_path(self.landing_dir, "packages"), self.store, self.as_of, "raw_packages")}
        for table in ["tracking_events", "customers", "locations", "drivers"]:
            raw = landing.stamp_loaded_at(read_raw(self.spark, self.landing_dir, table), self.as_of)
            out[f"raw_{table}"] = self.store.replace(f"raw_{table}", raw)
        return out

    def step_stage(self) -> dict[str, DataFrame]:
        staged = staging.stage_snapshot(self.read("raw_packages"), self.read("raw_tracking_events"),
                                        self.read("raw_customers"), self.read("raw_locations"),
                                        self.as_of, self.as_of)
        return {name: self.store.replace(name, df) for name, df in staged.items()}

    def _stg_packages(self) -> DataFrame:
        return staging.stg_packages(self.read("raw_packages"), self.as_of)

    def step_dimensions(self) -> dict[str, DataFrame]:
        metrics = warehouse.customer_metrics(self.read("stg_customers"), self._stg_packages(), self.as_of)
        return {
            "customer_metrics": self.store.replace("customer_metrics", metrics),
            "dim_customers": self.store.replace("dim_customers", warehouse.dim_customers(
                self.store.read("customer_metrics")), cluster_by=["customer_id"]),
            "dim_locations": self.store.replace("dim_locations", warehouse.dim_locations(self.read("stg_locations"))),
            "dim_drivers": self.store.replace("dim_drivers", warehouse.dim_drivers(self.read("raw_drivers"))),
            "dim_date": self.store.replace("dim_date", warehouse.dim_date(self.spark)),
        }

    def step_facts(self) -> dict[str, DataFrame]:
        enriched = warehouse.deliveries_enriched(self._stg_packages(), self.read("stg_tracking_events"),
                                                 self.read("stg_locations"))
        ids = {name: self.read(f"dim_{name}").select(f"{name[:-1]}_id")
               for name in ["customers", "locations", "drivers"]}
        deliveries = warehouse.fact_deliveries(enriched, ids["customers"], ids["locations"],
                                               ids["drivers"].filter(F.col("driver_id").isNotNull()), self.as_of)
        scans = warehouse.fact_tracking_events(self.read("stg_tracking_events"), self.read("stg_locations"),
                                               ids["drivers"].filter(F.col("driver_id").isNotNull()), self.as_of)
        out = {}
        for name, rows, cursor, key, part, cluster, hashed in [
            ("fact_deliveries", deliveries, "created_at", "package_id", "created_date", ["service_type", "status"],
             warehouse.DELIVERY_KEYS),
            ("fact_tracking_events", scans, "event_timestamp", "event_id", "event_date",
             ["event_type", "package_id"], warehouse.SCAN_KEYS),
        ]:
            delta = warehouse.incremental_rows(rows, self.store.read(name), cursor)
            out[name] = self.store.upsert_partitions(name, delta, key, part, cluster, hashed=hashed)
        return out

    def step_model_tests(self) -> dict[str, DataFrame]:
        names = ["stg_packages", "stg_tracking_events", "stg_customers", "stg_locations",
                 "dim_customers", "dim_locations", "dim_drivers", "dim_date", "fact_deliveries",
                 "fact_tracking_events"]
        results = quality.run_model_tests({n: self.read(n) for n in names})
        stamped = results.select("*", F.lit(self.run_id).alias("run_id"))
        return {"model_test_results": self.store.append("model_test_results", stamped)}

    def step_quality(self) -> dict[str, DataFrame]:
        stg_p, stg_e = self._stg_packages(), self.read("stg_tracking_events")
        pq = quality.packages_quality(stg_p, self.as_of)
        eq = quality.events_quality(stg_e)
        ri = quality.referential_integrity(stg_p, self.read("stg_customers"), stg_e)
        report = quality.quality_report(pq, eq, ri, self.as_of)
        stored = self.store.append("quality_reports", report.withColumn("run_id", F.lit(self.run_id)))
        quality.report_json(report).write.mode("errorifexists").text(
            f"{self.store.root}/_published/{self.run_id}/quality_report.{new_version()}")
        return {"quality_reports": stored}

    def step_features(self) -> dict[str, DataFrame]:
        fact = self.read("fact_deliveries")
        segments = features.customer_segments(self.read("customer_metrics"), self.as_of)
        # stored first: Spark knows the size of the small lane table and need not shuffle the fact by lane
        lanes = features.lane_transit_stats(fact, self.as_of)
        lanes_path = scratch_dir(self.spark, "lanes")
        lanes.write.parquet(lanes_path)
        lanes = self.spark.read.schema(lanes.schema).parquet(lanes_path)
        return {
            "customer_segments": self.store.replace("customer_segments", segments,
                                                    partition_by=["customer_segment"], cluster_by=["customer_id"]),
            "route_performance": self.store.replace("route_performance", features.route_performance(fact, self.as_of)),
            "delivery_predictions": self.store.replace(
                "delivery_predictions", features.delivery_predictions(fact, self.as_of, lanes),
                partition_by=["created_date"], cluster_by=["package_id"]),
        }
