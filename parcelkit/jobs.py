"""Runnable jobs: each takes ``(spark, source_dir)`` plus optional parameters.

``source_dir`` is a folder holding the raw tables as ``<table>.parquet``.
Jobs whose output is a stored table (feature tables, dimensions, facts) write it to the
versioned table store (see ``parcelkit.sources.store``) and return the stored
table read back; the others return a lazy DataFrame.

``ShipmentModels`` builds the shared intermediate models of one run lazily,
so a job only plans what it reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions import lookups
from parcelkit.functions.columns import ts_literal, utc_date, utc_midnight
from parcelkit.operators import checks
from parcelkit.plans import customer_history as customers_over_time
from parcelkit.plans import (
    customer_service,
    daily_build,
    features,
    lane_history,
    network,
    operations,
    profiling,
    publishing,
    quality,
    rules,
    serving,
    staging,
    transit_model,
    warehouse,
)
from parcelkit.sources import landing
from parcelkit.sources.raw import column_names, status_codes, table_path
from parcelkit.streaming import scan_files, scan_messages
from parcelkit.settings import (
    BACKFILL_END,
    BACKFILL_START,
    DEFAULT_AS_OF,
    FIRST_BUILD,
    LATE_SCAN_CUTOFF,
    MODEL_SPLIT,
    SNAPSHOT_TIME,
    TRAINING_END,
    TRAINING_START,
)
from parcelkit.sources.raw import RawTables
from parcelkit.sources.day_tables import DayTable
from parcelkit.sources.store import TableStore, files_state, warehouse_root


class ShipmentModels:
    """Lazily built staging and warehouse models over one raw source folder."""

    def __init__(self, spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 loaded_by: datetime | None = None):
        self.spark = spark
        self.as_of = as_of
        self.raw = RawTables(spark, source_dir, loaded_by)

    @cached_property
    def stg_packages(self) -> DataFrame:
        return staging.stg_packages(self.raw.packages, self.as_of)

    @cached_property
    def stg_tracking_events(self) -> DataFrame:
        return staging.stg_tracking_events(self.raw.tracking_events)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw.customers)

    @cached_property
    def stg_locations(self) -> DataFrame:
        return staging.stg_locations(self.raw.locations)

    @cached_property
    def deliveries_enriched(self) -> DataFrame:
        return warehouse.deliveries_enriched(self.stg_packages, self.stg_tracking_events,
                                             self.stg_locations)

    @cached_property
    def customer_metrics(self) -> DataFrame:
        return warehouse.customer_metrics(self.stg_customers, self.stg_packages, self.as_of)

    @cached_property
    def customer_segments(self) -> DataFrame:
        return features.customer_segments(self.customer_metrics, self.as_of)

    @cached_property
    def dim_locations(self) -> DataFrame:
        return warehouse.dim_locations(self.stg_locations)

    @cached_property
    def dim_drivers(self) -> DataFrame:
        return warehouse.dim_drivers(self.raw.drivers)

    def known_ids(self, table: str, key: str) -> DataFrame:
        """Ids that have a dimension row: the distinct non-null keys of the raw table."""
        raw = getattr(self.raw, table)
        return raw.select(key).filter(F.col(key).isNotNull()).distinct()

    def deliveries_of(self, packages: DataFrame) -> DataFrame:
        """Delivery fact rows of the given packages (a frame of distinct ``package_id``) alone:
        packages and scans are chosen before anything is staged or joined."""
        staged = staging.stg_packages(self.raw.packages.join(packages, "package_id", "left_semi"), self.as_of)
        scans = warehouse.scans_of_packages(self.raw.tracking_events, packages)
        return self._deliveries(warehouse.deliveries_enriched(staged, scans, self.stg_locations))

    def scans_of(self, packages: DataFrame) -> DataFrame:
        """Scan fact rows of the given packages alone."""
        return warehouse.fact_tracking_events(
            warehouse.scans_of_packages(self.raw.tracking_events, packages), self.stg_locations,
            self.known_ids("drivers", "driver_id"), self.as_of)

    @cached_property
    def fact_deliveries(self) -> DataFrame:
        return self._deliveries(self.deliveries_enriched)

    def _deliveries(self, enriched: DataFrame) -> DataFrame:
        return warehouse.fact_deliveries(
            enriched,
            self.known_ids("customers", "customer_id"),
            self.known_ids("locations", "location_id"),
            self.known_ids("drivers", "driver_id"),
            self.as_of,
        )

    @cached_property
    def fact_tracking_events(self) -> DataFrame:
        return warehouse.fact_tracking_events(
            self.stg_tracking_events, self.stg_locations,
            self.known_ids("drivers", "driver_id"), self.as_of)

    @cached_property
    def delivery_predictions(self) -> DataFrame:
        return features.delivery_predictions(self.fact_deliveries, self.as_of)

    @cached_property
    def route_performance(self) -> DataFrame:
        return features.route_performance(self.fact_deliveries, self.as_of)


class ServingTables:
    """The tables that lookups read.

    The first lookup after a change of the raw tables builds what it needs; later ones only
    read it. Each table is range-partitioned and sorted by its lookup key, so the minimum and
    maximum kept in every Parquet file let a lookup skip nearly all of them.
    """

    SOURCES = ["packages", "tracking_events", "customers", "locations", "drivers"]

    def __init__(self, spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF):
        self.models = ShipmentModels(spark, source_dir, as_of)
        state = files_state(spark, [table_path(source_dir, table) for table in self.SOURCES])
        self.store = TableStore(spark, f"{warehouse_root(spark)}/serving/{as_of:%Y%m%dT%H%M%S.%f%z}-{state}")

    def _stored(self, name: str, build: Callable[[], DataFrame], *keys: str, in_ranges: bool = False) -> DataFrame:
        """The table, built if need be; ``in_ranges`` tells that its rows come from files that
        each hold a range of the keys already."""
        stored = self.store.read(name)
        if stored is None:
            rows = build() if in_ranges else build().repartitionByRange(*keys)
            stored = self.store.replace(name, rows, cluster_by=list(keys))
        return stored

    @property
    def deliveries(self) -> DataFrame:
        """The delivery fact without its surrogate keys, which no lookup returns."""
        columns = [c for c in warehouse.FACT_DELIVERIES_COLUMNS if not c.endswith("_key")]
        return self._stored("deliveries", lambda: self.models.fact_deliveries.select(*columns), "package_id")

    @property
    def deliveries_by_date(self) -> DataFrame:
        """The same rows in order of creation, for pages and summaries of a period."""
        return self._stored("deliveries_by_date", lambda: self.deliveries, "created_date", "package_id")

    @property
    def scans(self) -> DataFrame:
        return self._stored(
            "scans", lambda: serving.located_scans(self.models.stg_tracking_events, self.models.stg_locations),
            "package_id", "event_timestamp")

    @property
    def customers(self) -> DataFrame:
        return self._stored("customers", lambda: self.models.customer_segments, "customer_id")

    @property
    def delivery_features(self) -> DataFrame:
        return self._stored("delivery_features", lambda: _with_lane_history(self.deliveries, self.models.as_of),
                            "package_id", in_ranges=True)

    @property
    def routes(self) -> DataFrame:
        return self._stored("routes", lambda: features.route_performance(self.deliveries, self.models.as_of),
                            *features.LANE)


# ------------------------------------------------------------------ staging


def stg_packages(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ShipmentModels(spark, source_dir, as_of).stg_packages


def stg_tracking_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShipmentModels(spark, source_dir).stg_tracking_events


def stg_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShipmentModels(spark, source_dir).stg_customers


def stg_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShipmentModels(spark, source_dir).stg_locations


def stg_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_drivers(RawTables(spark, source_dir).drivers)


def stg_vehicles(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stg_vehicles(RawTables(spark, source_dir).vehicles)


def active_facilities(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.active_facilities(ShipmentModels(spark, source_dir).stg_locations)


def package_snapshot_as_of(spark: SparkSession, source_dir: str,
                           ts: datetime = SNAPSHOT_TIME) -> DataFrame:
    """Packages as they stood at ``ts`` (default: mid-2024), from the uncompacted load log."""
    raw = RawTables(spark, source_dir).packages
    return staging.snapshot_as_of(raw, "package_id", ts).select(
        "package_id", "tracking_number", "sender_customer_id", "recipient_customer_id",
        "origin_location_id", "destination_location_id", "weight_lbs", "service_type",
        "created_at", "estimated_delivery_date", "actual_delivery_date", "status",
        "shipping_cost", "_loaded_at")

# ------------------------------------------------------------------ warehouse


def deliveries_enriched(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ShipmentModels(spark, source_dir, as_of).deliveries_enriched


def customer_metrics(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return ShipmentModels(spark, source_dir, as_of).customer_metrics


def dim_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Build and store the customer dimension, partitioned by the month from which a row is
    valid and clustered by customer id."""
    dim = warehouse.dim_customers(ShipmentModels(spark, source_dir, as_of).customer_metrics)
    by_month = dim.withColumn("valid_month", F.trunc(utc_date("valid_from"), "month"))
    return TableStore(spark).replace("dim_customers", by_month, partition_by=["valid_month"],
                                     cluster_by=["customer_id"]).select(*dim.columns)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and store the versions of every customer (clustered by customer id)."""
    history = customers_over_time.customer_history(RawTables(spark, source_dir).customers)
    return TableStore(spark).replace("customer_history", history, cluster_by=["customer_id"])


def publish_tested_warehouse(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             folder: str | None = None) -> DataFrame:
    """Build the star schema, test it and publish it in ``folder`` (by default a new one) if no
    error-level test fails; returns the test results."""
    models = ShipmentModels(spark, source_dir, as_of)
    return publishing.publish(spark, folder or _private_root(spark, "warehouse"), {
        "dim_customers": warehouse.dim_customers(models.customer_metrics),
        "dim_locations": models.dim_locations,
        "dim_drivers": models.dim_drivers,
        "fact_deliveries": models.fact_deliveries,
        "fact_tracking_events": models.fact_tracking_events,
    })


def dim_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShipmentModels(spark, source_dir).dim_locations


def dim_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    return ShipmentModels(spark, source_dir).dim_drivers


def dim_date(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    return warehouse.dim_date(spark)


def _deliveries_table(spark: SparkSession, source_dir: str, first_build: datetime, folder: str | None) -> DayTable:
    """The stored delivery fact in ``folder``, built from what was loaded by ``first_build`` if
    the folder holds none (by default a new folder)."""
    table = DayTable(spark, folder or _private_root(spark, "fact_deliveries"), "package_id", "created_date",
                     ["service_type", "status"], warehouse.DELIVERY_KEYS)
    if not table.exists():
        table.create(ShipmentModels(spark, source_dir, first_build, loaded_by=first_build).fact_deliveries)
    return table


def _scans_table(spark: SparkSession, source_dir: str, first_build: datetime, folder: str | None) -> DayTable:
    """The stored scan fact in ``folder``, built like the stored delivery fact."""
    table = DayTable(spark, folder or _private_root(spark, "fact_tracking_events"), "event_id", "event_date",
                     ["event_type", "package_id"], warehouse.SCAN_KEYS)
    if not table.exists():
        table.create(ShipmentModels(spark, source_dir, first_build, loaded_by=first_build).fact_tracking_events)
    return table


def update_fact_deliveries(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           first_build: datetime = FIRST_BUILD, folder: str | None = None) -> DataFrame:
    """Add the packages created since the last run to the stored delivery fact.

    The newest ``created_at`` of the stored fact is the cursor: packages created
    after it are chosen first, and only they and their scans are joined.  All other
    stored rows stay as they are, so a repeated run changes nothing.
    """
    table = _deliveries_table(spark, source_dir, first_build, folder)
    models = ShipmentModels(spark, source_dir, as_of)
    cursor = table.read().agg(F.unix_micros(F.max("created_at"))).head()[0]
    if cursor is None:
        table.upsert(models.fact_deliveries)
    else:
        new = F.col("created_at") > F.timestamp_micros(F.lit(cursor))
        table.upsert(models.deliveries_of(models.raw.packages.where(new).select("package_id").distinct()).where(new))
    return table.read().select(*warehouse.FACT_DELIVERIES_COLUMNS)


def backfill_fact_deliveries(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                             first_build: datetime = FIRST_BUILD, start_date: date = BACKFILL_START,
                             end_date: date = BACKFILL_END, folder: str | None = None) -> DataFrame:
    """Rebuild the packages of a range of days (both included) in the stored delivery fact.

    A package counts if its creation date lies in the range as stored or as
    loaded by now; it gets its present row even if that belongs to a day
    outside the range.  All other rows stay as they are.
    """
    table = _deliveries_table(spark, source_dir, first_build, folder)
    models = ShipmentModels(spark, source_dir, as_of)
    in_range = F.col("created_date").between(F.lit(start_date), F.lit(end_date))
    stored = table.read().where(in_range).select("package_id")
    created = F.col("created_at")
    loaded = models.raw.packages.where(
        (created >= utc_midnight(F.lit(start_date))) & (created < utc_midnight(F.date_add(F.lit(end_date), 1)))
    ).select("package_id").where("package_id is not null")
    rows = models.deliveries_of(stored.union(loaded).distinct())
    was_in_range = stored.withColumn("_stored", F.lit(True))
    table.upsert(rows.join(was_in_range, "package_id", "left").where(in_range | F.col("_stored")).drop("_stored"))
    return table.read().select(*warehouse.FACT_DELIVERIES_COLUMNS)


def fact_deliveries(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The delivery fact as built into an empty target."""
    store = TableStore(spark, _private_root(spark, "fact_deliveries"))
    rows = ShipmentModels(spark, source_dir, as_of).fact_deliveries
    return store.replace("fact_deliveries", rows, partition_by=["created_date"],
                         cluster_by=["service_type", "status"]).select(*warehouse.FACT_DELIVERIES_COLUMNS)


def update_fact_tracking_events(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                                first_build: datetime = FIRST_BUILD, folder: str | None = None) -> DataFrame:
    """Add the scans made since the last run to the stored scan fact.

    Only packages with a scan after the newest stored one are staged, with all
    their scans, so that the hours since the previous scan go on across runs.
    """
    table = _scans_table(spark, source_dir, first_build, folder)
    models = ShipmentModels(spark, source_dir, as_of)
    cursor = table.read().agg(F.unix_micros(F.max("event_timestamp"))).head()[0]
    if cursor is None:
        table.upsert(models.fact_tracking_events)
    else:
        new = F.col("event_timestamp") > F.timestamp_micros(F.lit(cursor))
        table.upsert(models.scans_of(models.raw.tracking_events.where(new).select("package_id").distinct()).where(new))
    return table.read().select(*warehouse.FACT_TRACKING_EVENTS_COLUMNS)


def fact_tracking_events(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The scan fact as built into an empty target."""
    store = TableStore(spark, _private_root(spark, "fact_tracking_events"))
    rows = ShipmentModels(spark, source_dir, as_of).fact_tracking_events
    return store.replace("fact_tracking_events", rows, partition_by=["event_date"],
                         cluster_by=["event_type", "package_id"]).select(*warehouse.FACT_TRACKING_EVENTS_COLUMNS)


def _private_root(spark: SparkSession, purpose: str) -> str:
    from parcelkit.sources.store import scratch_dir
    return scratch_dir(spark, purpose)

# ------------------------------------------------------------------ features


def customer_segments(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute and store the customer feature table (partitioned by segment, clustered by id)."""
    segments = ShipmentModels(spark, source_dir, as_of).customer_segments
    return TableStore(spark).replace("customer_segments", segments,
                                     partition_by=["customer_segment"], cluster_by=["customer_id"])


def refresh_customer_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recompute the customer feature table and replace the stored one atomically."""
    return customer_segments(spark, source_dir, as_of)


def route_performance(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute and store the lane scorecard."""
    routes = ShipmentModels(spark, source_dir, as_of).route_performance
    return TableStore(spark).replace("route_performance", routes, cluster_by=features.LANE)


def delivery_predictions(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Compute and store the delivery feature table, partitioned by creation date."""
    preds = _with_lane_history(_stored_deliveries(spark, source_dir, as_of), as_of)
    return TableStore(spark).replace("delivery_predictions", preds, partition_by=["created_date"],
                                     cluster_by=["package_id"])


def daily_customer_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    df = features.daily_customer_features(ShipmentModels(spark, source_dir, as_of).fact_deliveries, as_of)
    return TableStore(spark).replace("daily_customer_features", df)


def daily_route_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    df = features.daily_route_features(ShipmentModels(spark, source_dir, as_of).fact_deliveries, as_of)
    return TableStore(spark).replace("daily_route_features", df)


def daily_delivery_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    deliveries = _stored_deliveries(spark, source_dir, as_of)
    lanes = _write_and_read(features.daily_lane_stats(deliveries, as_of), "lanes")
    df = features.daily_delivery_features(deliveries, as_of, lanes)
    return TableStore(spark).replace("daily_delivery_features", df)


def customer_lifetime_cohorts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return features.customer_lifetime_cohorts(ShipmentModels(spark, source_dir, as_of).stg_packages)


def route_transit_quantiles_exact(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return features.lane_transit_quantiles_exact(ShipmentModels(spark, source_dir, as_of).fact_deliveries)


def route_transit_quantiles_approx(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return features.lane_transit_quantiles_approx(ShipmentModels(spark, source_dir, as_of).fact_deliveries)


def _stored_deliveries(spark: SparkSession, source_dir: str, as_of: datetime) -> DataFrame:
    """The delivery fact, written once for jobs that read it several times."""
    return _write_and_read(ShipmentModels(spark, source_dir, as_of).fact_deliveries, "deliveries")


def _write_and_read(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` as a stored table, whose size Spark knows when it plans joins."""
    path = f"{_private_root(rows.sparkSession, purpose)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_lane_history(deliveries: DataFrame, as_of: datetime) -> DataFrame:
    """Delivery features of a stored fact; only the small lane table moves."""
    lanes = _write_and_read(features.lane_transit_stats(deliveries, as_of), "lanes")
    return features.delivery_predictions(deliveries, as_of, lanes)


def point_in_time_training_set(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Delivered packages with their lane's history as it was known when each was created."""
    return lane_history.point_in_time_training_set(_stored_deliveries(spark, source_dir, as_of))


def train_transit_model(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                        split: datetime = MODEL_SPLIT, model_dir: str | None = None) -> DataFrame:
    """Fit a transit-time model to packages created and delivered before ``split``, store it in
    ``model_dir`` (by default a new folder) and predict every package created from ``split`` on."""
    deliveries = _stored_deliveries(spark, source_dir, as_of)
    known = (F.col("created_at") < F.lit(split)) & (F.col("delivered_at") < F.lit(split))
    past, upcoming = deliveries.where(known), deliveries.where(F.col("created_at") >= F.lit(split))
    model_dir = model_dir or f"{_private_root(spark, 'transit_model')}/model"
    transit_model.fit(past, model_dir)
    return transit_model.compare(upcoming, past, model_dir)


def predict_transit_time(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Predict transit hours for every delivery-feature row, treated as a shipment request."""
    deliveries = _stored_deliveries(spark, source_dir, as_of)
    means = _write_and_read(features.lane_means(deliveries), "lanes")
    return features.predict_transit_time(features.transit_requests(deliveries), means)


def training_data_extract(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          start_date: date = TRAINING_START, end_date: date = TRAINING_END,
                          limit: int | None = None) -> DataFrame:
    preds = ShipmentModels(spark, source_dir, as_of).delivery_predictions
    return features.training_data(preds, start_date, end_date, limit)


def batch_customer_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                            ids=None) -> DataFrame:
    """Serving features for many customers; by default every sender of a staged package."""
    models = ShipmentModels(spark, source_dir, as_of)
    if ids is None:
        ids = models.stg_packages.select("sender_customer_id")
    return features.batch_customer_features(models.customer_segments, ids)


def assemble_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      entity: str = "customer", names=None, tags=None, entities: DataFrame | None = None) -> DataFrame:
    """Registered features of an entity type joined to entity keys, defaults filled.

    By default the entities are every customer named as a sender or
    recipient of a staged package, so unknown customers show the defaults.
    """
    models = ShipmentModels(spark, source_dir, as_of)
    tables = {"customer_segments": models.customer_segments,
              "route_performance": models.route_performance,
              "delivery_predictions": models.delivery_predictions}
    if entities is None:
        p = models.stg_packages
        if entity == "customer":
            entities = (p.select(F.col("sender_customer_id").alias("customer_id"))
                        .union(p.select("recipient_customer_id")).distinct())
        elif entity == "route":
            entities = models.fact_deliveries.select(*features.LANE).distinct()
        else:
            entities = p.select("package_id")
    return features.assemble_features(entities, tables, entity, names, tags)

# ------------------------------------------------------------------ quality


def packages_quality(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     transformed_at: datetime | None = None) -> DataFrame:
    return quality.packages_quality(ShipmentModels(spark, source_dir, as_of).stg_packages, as_of, transformed_at)


def events_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.events_quality(ShipmentModels(spark, source_dir).stg_tracking_events)


def referential_integrity(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return quality.referential_integrity(m.stg_packages, m.stg_customers, m.stg_tracking_events)


def quality_report(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   transformed_at: datetime | None = None) -> DataFrame:
    """Combine the package, scan and referential checks into one status record and publish
    it as a JSON message in the ``quality_reports`` table."""
    m = ShipmentModels(spark, source_dir, as_of)
    report = quality.quality_report(
        quality.packages_quality(m.stg_packages, as_of, transformed_at),
        quality.events_quality(m.stg_tracking_events),
        quality.referential_integrity(m.stg_packages, m.stg_customers, m.stg_tracking_events),
        as_of,
    )
    store = TableStore(spark)
    run_id = uuid.uuid4().hex
    stored = store.append("quality_reports", report.withColumn("run_id", F.lit(run_id)))
    this_run = stored.filter(F.col("run_id") == run_id).select(*report.columns)
    quality.report_json(this_run).write.mode("append").text(f"{store.root}/_published/quality_reports")
    return this_run


def source_freshness(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.source_freshness({t: getattr(raw, t) for t in lookups.FRESHNESS_HOURS}, as_of)


def _store_validation(spark: SparkSession, results: DataFrame, suite: str, as_of: datetime) -> DataFrame:
    """Append suite results (stamped with suite and run time) to the validation results table
    and return this run's rows."""
    run_id = f"{suite}-{uuid.uuid4().hex}"
    stamped = results.select(*checks.RESULT_COLUMNS, F.lit(suite).alias("suite"),
                             F.lit(run_id).alias("run_id"), ts_literal(as_of).alias("run_at"))
    stored = TableStore(spark).append("validation_results", stamped)
    return stored.filter(F.col("run_id") == run_id).select(*checks.RESULT_COLUMNS)


def packages_expectation_suite(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    results = quality.packages_expectation_suite(RawTables(spark, source_dir).packages)
    return _store_validation(spark, results, "packages", as_of)


def events_expectation_suite(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    results = quality.events_expectation_suite(RawTables(spark, source_dir).tracking_events)
    return _store_validation(spark, results, "tracking_events", as_of)


def warehouse_model_tests(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Run the declared data tests on every staged, intermediate, star-schema and feature model."""
    m = ShipmentModels(spark, source_dir, as_of)
    raw = m.raw
    models = {
        "stg_packages": m.stg_packages,
        "stg_tracking_events": m.stg_tracking_events,
        "stg_customers": m.stg_customers,
        "stg_locations": m.stg_locations,
        "stg_drivers": staging.stg_drivers(raw.drivers),
        "stg_vehicles": staging.stg_vehicles(raw.vehicles),
        "int_deliveries_enriched": m.deliveries_enriched,
        "int_customer_metrics": m.customer_metrics,
        "dim_customers": warehouse.dim_customers(m.customer_metrics),
        "dim_locations": m.dim_locations,
        "dim_drivers": m.dim_drivers,
        "dim_date": warehouse.dim_date(spark),
        "fact_deliveries": m.fact_deliveries,
        "fact_tracking_events": m.fact_tracking_events,
        "ftr_delivery_predictions": m.delivery_predictions,
        "ftr_customer_segments": m.customer_segments,
        "ftr_route_performance": m.route_performance,
    }
    return quality.run_model_tests(models)


def contact_field_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return quality.contact_field_checks(raw.customers, raw.states)


def transit_and_sign_checks(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return quality.transit_and_sign_checks(ShipmentModels(spark, source_dir, as_of).fact_deliveries)


def duplicate_package_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.duplicate_keys(RawTables(spark, source_dir).packages, "package_id")

# ------------------------------------------------------------------ profiling


def category_value_counts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return profiling.category_value_counts([
        ("stg_packages", m.stg_packages, "service_type"),
        ("stg_packages", m.stg_packages, "status"),
        ("stg_customers", m.stg_customers, "customer_type"),
        ("stg_customers", m.stg_customers, "tier"),
        ("stg_tracking_events", m.stg_tracking_events, "event_type"),
        ("stg_locations", m.stg_locations, "location_type"),
    ])


def weight_histogram(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return profiling.histogram(spark, ShipmentModels(spark, source_dir, as_of).stg_packages, "weight_lbs", 50)


def scans_per_package_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    counts = profiling.scans_per_package(ShipmentModels(spark, source_dir).stg_tracking_events)
    return profiling.histogram(spark, counts, "scan_count", 30)


def describe_numeric(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    counts = profiling.scans_per_package(m.stg_tracking_events)
    return profiling.describe(m.stg_packages, "weight_lbs", "weight_lbs").unionByName(
        profiling.describe(counts, "scan_count", "scans_per_package"))


def daily_package_volume(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return profiling.daily_volume(ShipmentModels(spark, source_dir, as_of).stg_packages)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiling.null_profile(RawTables(spark, source_dir).packages)


def surplus_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    return profiling.surplus_rows([
        ("packages", raw.packages, "package_id"),
        ("tracking_events", raw.tracking_events, "event_id"),
        ("customers", raw.customers, "customer_id"),
        ("locations", raw.locations, "location_id"),
    ])


def dataset_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return profiling.dataset_summary(m.stg_packages, m.stg_customers, m.stg_locations, m.stg_tracking_events)


def top_customer_states(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    return profiling.top_values(ShipmentModels(spark, source_dir).stg_customers, "address_state", k,
                                "customer_count")


def status_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return profiling.status_summary(ShipmentModels(spark, source_dir, as_of).stg_packages, status_codes(spark))


def last_load_times(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = RawTables(spark, source_dir)
    names = ["packages", "tracking_events", "customers", "locations", "drivers", "vehicles", "weather"]
    return profiling.last_load_times([(n, getattr(raw, n)) for n in names])


def unknown_customers(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return profiling.unknown_customers(m.stg_packages, m.stg_customers)

# ------------------------------------------------------------------ serving


def _first_key(df: DataFrame, *columns: str) -> DataFrame:
    """A one-row frame holding the smallest key of ``df`` (a global aggregate)."""
    first = df.select(F.min(F.struct(*columns)).alias("_k"))
    return first.select(*[F.col(f"_k.{c}").alias(c) for c in columns])


def get_delivery(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                 package_id=None) -> DataFrame:
    """One delivery; by default the package with the smallest id."""
    fact = ServingTables(spark, source_dir, as_of).deliveries
    return serving.get_delivery(fact, package_id if package_id is not None else _first_key(fact, "package_id"))


def list_deliveries(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                    limit: int = 100, offset: int = 0, **filters) -> DataFrame:
    fact = ServingTables(spark, source_dir, as_of).deliveries_by_date
    return serving.list_deliveries(fact, limit, offset, **filters)


def delivery_summary(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                     start_date=None, end_date=None) -> DataFrame:
    fact = ServingTables(spark, source_dir, as_of).deliveries_by_date
    return serving.delivery_summary(fact, start_date, end_date)


def tracking_history(spark: SparkSession, source_dir: str, package_ids=None) -> DataFrame:
    """Scan history of the given packages; by default of every staged package."""
    tables = ServingTables(spark, source_dir)
    ids = package_ids if package_ids is not None else tables.models.stg_packages.select("package_id")
    return serving.tracking_history(tables.scans, ids)


def latest_tracking_event(spark: SparkSession, source_dir: str, package_ids=None) -> DataFrame:
    """Latest scan of the given packages; by default of every staged package."""
    tables = ServingTables(spark, source_dir)
    ids = package_ids if package_ids is not None else tables.models.stg_packages.select("package_id")
    return serving.latest_tracking_event(tables.scans, ids)


def get_customer_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          customer_id=None) -> DataFrame:
    """One customer's feature row; by default the customer with the smallest id."""
    segments = ServingTables(spark, source_dir, as_of).customers
    key = customer_id if customer_id is not None else _first_key(segments, "customer_id")
    return serving.get_customer_features(segments, key)


def get_delivery_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          package_id=None) -> DataFrame:
    preds = ServingTables(spark, source_dir, as_of).delivery_features
    key = package_id if package_id is not None else _first_key(preds, "package_id")
    return serving.get_delivery_features(preds, key)


def get_route_features(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                       origin_region=None, destination_region=None, service_type=None) -> DataFrame:
    """One lane's scorecard; by default the busiest lane (ties by lane)."""
    routes = ServingTables(spark, source_dir, as_of).routes
    if origin_region is None and destination_region is None and service_type is None:
        busiest = routes.select(F.max(F.struct("total_packages", *features.LANE)).alias("_b"))
        lane = busiest.select(*[F.col(f"_b.{c}").alias(c) for c in features.LANE])
        return serving.get_route_features(routes, lane=lane)
    return serving.get_route_features(routes, origin_region, destination_region, service_type)


def busiest_routes(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   min_packages: int = 100) -> DataFrame:
    return serving.busiest_routes(ServingTables(spark, source_dir, as_of).routes, min_packages)


def underperforming_routes(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           threshold: float = 0.8) -> DataFrame:
    return serving.underperforming_routes(ServingTables(spark, source_dir, as_of).routes, threshold)


def sample_null_keys(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return serving.sample_null_keys(RawTables(spark, source_dir).packages, "package_id", limit)

# ------------------------------------------------------------------ rules and operations


def weather_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.weather_impact(RawTables(spark, source_dir).weather)


def decode_weather_range(spark: SparkSession, source_dir: str) -> DataFrame:
    return rules.decode_weather_range(RawTables(spark, source_dir).weather_payloads)


def ingest_weather_forecasts(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Decode landed forecasts, append them to the stored raw weather table (partitioned by
    date), and return the decoded rows; nothing is written when no payload decodes."""
    decoded = rules.decode_weather(RawTables(spark, source_dir).weather_payloads, as_of)
    staged = TableStore(spark, _private_root(spark, "weather_batch")).replace("decoded", decoded)
    if not staged.isEmpty():
        TableStore(spark).append("weather", staged, partition_by=["date"])
    return staged


def price_shipments(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return rules.price_shipments(ShipmentModels(spark, source_dir, as_of).stg_packages)


def promise_window(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return rules.promise_window(ShipmentModels(spark, source_dir, as_of).stg_packages)


def demand_weights(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   holidays=lookups.US_HOLIDAYS_2024) -> DataFrame:
    return rules.demand_weights(ShipmentModels(spark, source_dir, as_of).stg_packages, holidays)


def enrich_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShipmentModels(spark, source_dir)
    return rules.enrich_geography(m.stg_customers, m.raw.states)


def address_zip_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_service.address_zip_check(ShipmentModels(spark, source_dir).stg_customers)


def overdue_packages(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return customer_service.overdue_packages(m.stg_packages, m.stg_tracking_events, as_of)


def load_states_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).states


def locate_events(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShipmentModels(spark, source_dir)
    return rules.locate_events(m.stg_tracking_events, m.stg_locations)


def audit_scan_sequences(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return rules.audit_scan_sequences(m.stg_packages, m.stg_tracking_events)


def driver_scorecard(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return operations.driver_scorecard(m.deliveries_enriched, m.dim_drivers)


def hub_daily_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShipmentModels(spark, source_dir)
    return operations.hub_daily_throughput(m.stg_tracking_events, m.stg_locations)


def network_legs(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.network_legs(RawTables(spark, source_dir).tracking_events)


def exception_hotspots(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShipmentModels(spark, source_dir)
    return operations.exception_hotspots(m.stg_tracking_events, m.stg_locations)


def vehicle_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    m = ShipmentModels(spark, source_dir)
    return operations.vehicle_utilization(m.stg_tracking_events, staging.stg_vehicles(m.raw.vehicles))


def delay_attribution(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return operations.delay_attribution(m.fact_deliveries, m.stg_tracking_events, rules.weather_impact(m.raw.weather))


def weather_on_scan_days(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    m = ShipmentModels(spark, source_dir, as_of)
    return operations.weather_on_scan_days(rules.weather_impact(m.raw.weather), m.stg_tracking_events,
                                           m.stg_packages)

# ------------------------------------------------------------------ loads and streams


def load_raw_packages(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      store: TableStore | None = None) -> DataFrame:
    """Load the landed package files of ``source_dir`` into the raw package table of
    ``store`` (a fresh, empty store by default) and compact it; returns the raw table."""
    store = store or TableStore(spark, _private_root(spark, "package_load"))
    loaded = landing.load_raw_packages(spark, table_path(source_dir, "packages"), store, as_of)
    return loaded.select(*column_names("packages"))


def event_load_audit(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return scan_files.load_audit(RawTables(spark, source_dir).tracking_events, as_of)


def load_tracking_events_microbatch(spark: SparkSession, source_dir: str, landing_path: str | None = None,
                                    work_dir: str | None = None) -> DataFrame:
    """Load every landed scan file (by default the scan table of ``source_dir``) with the
    restartable micro-batch loader and return the raw scan table it wrote."""
    work = work_dir or _private_root(spark, "scan_load")
    query = scan_files.start_scan_file_load(
        spark, landing_path or table_path(source_dir, "tracking_events"), f"{work}/tracking_events",
        f"{work}/quarantine", f"{work}/audit", f"{work}/checkpoint")
    query.awaitTermination()
    return scan_files.read_loaded(spark, f"{work}/tracking_events")


def _land_messages(spark: SparkSession, source_dir: str, work_dir: str | None) -> str:
    work = work_dir or _private_root(spark, "scan_messages")
    messages = scan_messages.read_messages_stream(spark, table_path(source_dir, "scan_messages"))
    scan_messages.start_landing(messages, f"{work}/landed", f"{work}/dead_letters",
                                f"{work}/checkpoint").awaitTermination()
    return work


def stream_land_scan_messages(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the scan message stream and return the good scans landed."""
    work = _land_messages(spark, source_dir, work_dir)
    return scan_messages.read_landed(spark, f"{work}/landed")


def scan_message_dead_letters(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Land the scan message stream and return its dead letters."""
    work = _land_messages(spark, source_dir, work_dir)
    return scan_messages.read_dead_letters(spark, f"{work}/dead_letters")


def stream_merge_scan_events(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Merge the scan message stream, batch by batch, into the raw scan table kept in
    ``work_dir`` (by default a new copy of the source's table) and return that table."""
    work = work_dir or _private_root(spark, "scan_merge")
    table = DayTable(spark, f"{work}/tracking_events", "event_id", "event_date", ["event_id"])
    if not table.exists():
        table.create(scan_messages.mergeable(RawTables(spark, source_dir).tracking_events, streamed=False))
    messages = scan_messages.read_messages_stream(spark, table_path(source_dir, "scan_messages"))
    scan_messages.start_merge(messages, table, f"{work}/checkpoint").awaitTermination()
    return table.read().select(*column_names("tracking_events"))


def export_staged_packages(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                           folder: str | None = None, fmt: str = "csv") -> DataFrame:
    """Export staged packages to ``folder`` in the given format and read them back."""
    staged = ShipmentModels(spark, source_dir, as_of).stg_packages
    folder = folder or _private_root(spark, "export")
    landing.export_table(staged, folder, fmt)
    return landing.read_export(spark, folder, fmt, staged)


def stage_snapshot(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                   transformed_at: datetime | None = None) -> DataFrame:
    """Store the batch staging refresh of the four staged tables; returns one row per table
    with its row count and refresh time."""
    raw = RawTables(spark, source_dir)
    transformed_at = transformed_at or as_of
    staged = staging.stage_snapshot(raw.packages, raw.tracking_events, raw.customers, raw.locations,
                                    as_of, transformed_at)
    store = TableStore(spark)
    frames = []
    for name, df in staged.items():
        stored = store.replace(name, df)
        frames.append(stored.agg(F.count(F.lit(1)).alias("row_count"),
                                 F.max("_transformed_at").alias("_transformed_at"))
                      .select(F.lit(name).alias("table_name"), "row_count", "_transformed_at"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def daily_warehouse_build(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                          run_id: str | None = None, store: TableStore | None = None) -> DataFrame:
    """Run (or resume, with the same ``run_id``) the daily build over the landed raw files;
    returns the run log, one row per stored table."""
    store = store or TableStore(spark, _private_root(spark, "daily_build"))
    run_id = run_id or as_of.strftime("%Y%m%d")
    return daily_build.DailyBuild(spark, source_dir, store, run_id, as_of).run()


def late_scan_lag_repair(spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF,
                         cutoff: datetime = LATE_SCAN_CUTOFF, folder: str | None = None) -> DataFrame:
    """Recompute the hours since the previous scan for every package with a scan loaded after
    ``cutoff`` and replace its rows in the stored scan fact; returns the new rows."""
    table = _scans_table(spark, source_dir, cutoff, folder)
    models = ShipmentModels(spark, source_dir, as_of)
    late = warehouse.affected_packages(models.raw.tracking_events, cutoff)
    table.upsert(models.scans_of(late))
    return table.read().join(late, "package_id", "left_semi").select(
        "event_id", "package_id", "event_timestamp", "hours_since_last_event")
