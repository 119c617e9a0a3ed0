"""What was known of a lane when a package was created.

Features of past deliveries must not use what happened after the package was
created, or a model learns from the future.  Counting a lane's deliveries
before an instant is a running sum over time, and the deliveries of a period
are the difference of two such sums, so no package is ever joined with the
deliveries themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import MICROS_PER_DAY, MICROS_PER_HOUR, ratio
from parcelkit.plans.features import LANE
from parcelkit.plans.warehouse import FACT_DELIVERIES_SQL

DAYS = (7, 30)
NO_HISTORY_HOURS, NO_HISTORY_RATE = 48.0, 0.85

# What is added up over a lane's deliveries.
SUMS = ["deliveries", "hours", "rated", "on_time"]


def _running_sums(moments: DataFrame) -> DataFrame:
    """Replace SUMS by their totals over all moments of the lane up to each row.

    A busy lane is split by the hour: rows are summed within their hour, and a
    second sum over one row per lane and hour adds what came before it.
    """
    hour = [*LANE, "hour"]
    moments = moments.withColumn("hour", F.floor(F.col("at") / MICROS_PER_HOUR))
    # what a lane delivers at an instant comes after the packages created at that instant
    within = Window.partitionBy(*hour).orderBy("at", "deliveries").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*LANE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = moments.groupBy(*hour).agg(*[F.sum(c).alias(c) for c in SUMS]).select(
        *hour, *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"earlier_{c}") for c in SUMS])
    return moments.select("*", *[F.sum(c).over(within).alias(f"within_{c}") for c in SUMS]).join(hours, hour).select(
        "package_id", "weights", *[(F.col(f"within_{c}") + F.col(f"earlier_{c}")).alias(c) for c in SUMS])


def point_in_time_training_set(deliveries: DataFrame) -> DataFrame:
    """One row per delivered package with its attributes, its labels and its lane's history.

    ``deliveries`` is the delivery fact; it is read several times and should be
    stored.  For 7 and 30 days before the package was created: how many packages
    were delivered on its lane, their mean transit hours (48 without any) and their
    on-time rate (0.85 without any).  A package without a full lane has no history.
    """
    delivered = deliveries.where("delivered_at is not null")
    known = delivered.where(" and ".join(f"{c} is not null" for c in LANE))
    created, done = F.unix_micros("created_at"), F.unix_micros("delivered_at")
    counts = {"deliveries": F.lit(1), "hours": F.coalesce("actual_transit_hours", F.lit(0)),
              "rated": F.col("is_on_time").isNotNull().cast("long"),
              "on_time": F.coalesce(F.col("is_on_time").cast("long"), F.lit(0))}
    # how much the sums at each moment weigh in each period: plus its end, minus its start
    periods = F.array(
        F.struct(created.alias("at"), F.array(*[F.lit(1)] * len(DAYS)).alias("weights")),
        *[F.struct((created - days * MICROS_PER_DAY).alias("at"), F.array(*[F.lit(-1 if d == days else 0) for d in DAYS]).alias("weights"))
          for days in DAYS])
    asked = known.select("package_id", *LANE, F.inline(periods)).select(
        "package_id", *LANE, "at", "weights", *[F.lit(0).cast("long").alias(c) for c in SUMS])
    events = known.select(F.lit(None).cast("string").alias("package_id"), *LANE, done.alias("at"),
                          F.lit(None).cast("array<int>").alias("weights"),
                          *[counts[c].cast("long").alias(c) for c in SUMS])
    sums = _running_sums(asked.unionByName(events)).where("package_id is not null")
    history = sums.groupBy("package_id").agg(
        *[F.sum(F.col(c) * F.col("weights")[i]).alias(f"{c}_{days}d") for i, days in enumerate(DAYS) for c in SUMS])

    joined = delivered.join(history, "package_id", "left")
    columns = ["package_id", "created_at", "weight_lbs", "service_type", "origin_region", "destination_region"]
    for days in DAYS:
        # a package recorded as delivered before it was created is no history of its own
        own = (done < created) & (done >= created - days * MICROS_PER_DAY)
        total = {c: F.coalesce(F.col(f"{c}_{days}d") - F.when(own, counts[c]).otherwise(0), F.lit(0)).cast("long") for c in SUMS}
        columns += [
            total["deliveries"].alias(f"lane_deliveries_{days}d"),
            F.coalesce(ratio(total["hours"], total["deliveries"]), F.lit(NO_HISTORY_HOURS)).alias(f"lane_avg_transit_hours_{days}d"),
            F.coalesce(ratio(total["on_time"], total["rated"]), F.lit(NO_HISTORY_RATE)).alias(f"lane_on_time_rate_{days}d"),
        ]
    return joined.select(*columns, "actual_transit_hours", "is_on_time")


def _history_sql(days: int) -> str:
    return f"""
       count(h.package_id) FILTER (WHERE {{near}}) AS lane_deliveries_{days}d,
       coalesce(avg(h.actual_transit_hours) FILTER (WHERE {{near}}), {NO_HISTORY_HOURS})::DOUBLE AS lane_avg_transit_hours_{days}d,
       coalesce(avg(h.is_on_time::INT) FILTER (WHERE {{near}}), {NO_HISTORY_RATE})::DOUBLE AS lane_on_time_rate_{days}d
""".replace("{near}", f"h.delivered_at >= p.created_at - INTERVAL {days * 24} HOUR")


POINT_IN_TIME_TRAINING_SET_SQL = f"""
WITH d AS MATERIALIZED (SELECT * FROM ({FACT_DELIVERIES_SQL}) WHERE delivered_at IS NOT NULL)
SELECT p.package_id, any_value(p.created_at) AS created_at, any_value(p.weight_lbs) AS weight_lbs,
       any_value(p.service_type) AS service_type, any_value(p.origin_region) AS origin_region,
       any_value(p.destination_region) AS destination_region,
       {",".join(_history_sql(days) for days in DAYS)},
       any_value(p.actual_transit_hours) AS actual_transit_hours, any_value(p.is_on_time) AS is_on_time
FROM d p LEFT JOIN d h ON p.origin_region = h.origin_region AND p.destination_region = h.destination_region
  AND p.service_type = h.service_type AND h.delivered_at < p.created_at AND h.package_id <> p.package_id
GROUP BY p.package_id
"""
