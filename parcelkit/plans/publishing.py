"""Publishing the star schema as a whole, and only after its tests.

A release is a new folder with all tables.  They are tested there, where no
reader looks; an empty marker file then makes the release the current one for
all tables at once.  Without the marker, readers stay with the release before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.plans import quality, warehouse
from parcelkit.sources.store import create_marker, list_names, new_version, write_parquet

# Surrogate keys of the large tables and the ids they are made from.
KEYS = {"fact_deliveries": warehouse.DELIVERY_KEYS, "fact_tracking_events": warehouse.SCAN_KEYS}
# Partition and clustering columns of the published tables.
LAYOUT = {
    "dim_customers": ([], ["customer_id"]),
    "dim_locations": ([], ["location_id"]),
    "dim_drivers": ([], ["driver_id"]),
    "fact_deliveries": (["created_date"], ["service_type", "status"]),
    "fact_tracking_events": (["event_date"], ["event_type", "package_id"]),
}
TESTS = {model: quality.MODEL_TESTS[model] for model in LAYOUT}


def publish(spark: SparkSession, folder: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Write the tables to a new release in ``folder``, test them and make the release current
    unless an error-level test fails.  Returns the stored test results."""
    release = new_version()
    path = f"{folder}/releases/{release}"
    written = {}
    for name, rows in tables.items():
        write_parquet(rows, f"{path}/{name}", *LAYOUT[name], mode="errorifexists", hashed=KEYS.get(name))
        written[name] = spark.read.schema(rows.schema).parquet(f"{path}/{name}")
    failed = F.col("failed") > 0
    results = quality.run_model_tests(written, TESTS).select(
        F.col("table_name").alias("model"), F.col("column").alias("column_name"), F.col("check").alias("test"), "severity", "failed",
        F.when(~failed, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail").alias("status"))
    results.write.parquet(f"{path}/test_results")
    results = spark.read.schema(results.schema).parquet(f"{path}/test_results")
    sound = results.where("status = 'fail'").isEmpty()
    if sound:
        create_marker(spark, f"{folder}/published/{release}")
    return results.withColumn("published", F.lit(sound))


def read_published(spark: SparkSession, folder: str, table: str) -> DataFrame | None:
    """A table of the current release; None before the first one."""
    published = list_names(spark, f"{folder}/published")
    return spark.read.parquet(f"{folder}/releases/{published[-1]}/{table}") if published else None


PUBLISH_TESTED_WAREHOUSE_SQL = f"""
WITH r AS (
  SELECT table_name AS model, "column" AS column_name, "check" AS test, severity, failed,
         CASE WHEN failed = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
  FROM ({quality.WAREHOUSE_MODEL_TESTS_SQL}) WHERE table_name IN ({", ".join(f"'{name}'" for name in LAYOUT)})
)
SELECT *, (SELECT count(*) FROM r WHERE status = 'fail') = 0 AS published FROM r
"""
