"""Customers with their history: one row per version and the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import lower_trim, trim_ws, utc_date
from parcelkit.plans.staging import sql_trim
from parcelkit.plans.warehouse import OPEN_END_MICROS

TRACKED = ["customer_type", "name", "tier", "is_active"]


def _changes(loads: DataFrame, *partition: str) -> DataFrame:
    """Loads whose tracked values differ from those of the load before in the same partition."""
    before = F.lag(F.struct(*TRACKED)).over(Window.partitionBy(*partition).orderBy("_loaded_at"))
    return loads.withColumn("_before", before).where(~F.col("_before").eqNullSafe(F.struct(*TRACKED))).drop("_before")


def customer_history(raw_customers: DataFrame) -> DataFrame:
    """One row per version of a customer from the load log.

    A version starts with a customer's first load and with every load whose
    type, name, tier or activity differs, once cleaned, from the load before.  Of loads at the
    same instant one counts.  The first version holds from the customer's creation
    if that was earlier than its load, the last one until the end of 9999.

    Loads that repeat the one before are dropped day by day first, which changes no
    comparison; so a customer loaded over and over is not one task's work.
    """
    cleaned = raw_customers.where("customer_id is not null").select(
        "customer_id", "_loaded_at", F.struct(
            lower_trim("customer_type").alias("customer_type"), trim_ws("name").alias("name"),
            lower_trim("tier").alias("tier"), F.coalesce("is_active", F.lit(True)).alias("is_active"), "created_at").alias("v"))
    loads = cleaned.groupBy("customer_id", "_loaded_at").agg(F.max("v").alias("v")).select(
        "customer_id", "_loaded_at", "v.*", utc_date("_loaded_at").alias("_day"))
    versions = _changes(_changes(loads, "customer_id", "_day"), "customer_id")
    in_order = Window.partitionBy("customer_id").orderBy("_loaded_at")
    next_from = F.lead("_loaded_at").over(in_order)
    is_first = F.row_number().over(in_order) == 1
    return versions.select(
        "customer_id", *TRACKED,
        F.when(is_first, F.least("_loaded_at", "created_at")).otherwise(F.col("_loaded_at")).alias("valid_from"),
        F.coalesce(next_from, F.timestamp_micros(F.lit(OPEN_END_MICROS))).alias("valid_to"),
        next_from.isNull().alias("is_current"))


CUSTOMER_HISTORY_SQL = f"""
WITH l AS (
  SELECT customer_id, _loaded_at, created_at, lower({sql_trim('customer_type')}) AS customer_type, {sql_trim('name')} AS name,
         lower({sql_trim('tier')}) AS tier, coalesce(is_active, true) AS is_active
  FROM customers WHERE customer_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY customer_type DESC NULLS LAST, name DESC NULLS LAST,
                             tier DESC NULLS LAST, is_active DESC, created_at DESC NULLS LAST) = 1
), v AS (
  SELECT *, row_number() OVER w AS place FROM l
  WINDOW w AS (PARTITION BY customer_id ORDER BY _loaded_at)
  QUALIFY place = 1 OR (customer_type, name, tier, is_active) IS DISTINCT FROM
          (lag(customer_type) OVER w, lag(name) OVER w, lag(tier) OVER w, lag(is_active) OVER w)
)
SELECT customer_id, customer_type, name, tier, is_active,
       CASE WHEN place = 1 THEN least(_loaded_at, created_at) ELSE _loaded_at END AS valid_from,
       coalesce(lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at), TIMESTAMPTZ '9999-12-31 00:00:00+00') AS valid_to,
       lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) IS NULL AS is_current
FROM v
"""
