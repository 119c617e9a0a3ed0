"""Profiles of the raw and staged data: value counts, histograms, summaries, NULL and
duplicate profiles, load times.

Everything is a distributed aggregation; the few global figures (a
histogram's range, a share's denominator) are one-row aggregates joined back
as broadcast scalars.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import count_where, ratio
from parcelkit.functions.lookups import DELIVERY_STATUS_CODES
from parcelkit.operators.relational import combine_scalars
from parcelkit.sources.raw import column_names
from parcelkit.plans.staging import (
    STG_CUSTOMERS_SQL,
    STG_LOCATIONS_SQL,
    STG_PACKAGES_SQL,
    STG_TRACKING_EVENTS_SQL,
)


def value_counts(df: DataFrame, table: str, column: str) -> DataFrame:
    """Count and share of each non-null value of one column."""
    counts = (df.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("value_count")))
    total = counts.agg(F.sum("value_count").alias("_total"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value", "value_count",
        ratio(F.col("value_count"), F.col("_total")).alias("share"))


def category_value_counts(profiled: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Value counts of several (table name, DataFrame, column) triples, stacked."""
    frames = [value_counts(df, table, column) for table, df, column in profiled]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


CATEGORY_VALUE_COUNTS_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}), c AS ({STG_CUSTOMERS_SQL}), e AS ({STG_TRACKING_EVENTS_SQL}),
l AS ({STG_LOCATIONS_SQL}),
v AS (
  SELECT 'stg_packages' AS table_name, 'service_type' AS column_name, service_type AS value FROM p
  UNION ALL SELECT 'stg_packages', 'status', status FROM p
  UNION ALL SELECT 'stg_customers', 'customer_type', customer_type FROM c
  UNION ALL SELECT 'stg_customers', 'tier', tier FROM c
  UNION ALL SELECT 'stg_tracking_events', 'event_type', event_type FROM e
  UNION ALL SELECT 'stg_locations', 'location_type', location_type FROM l
)
SELECT table_name, column_name, value, count(*)::BIGINT AS value_count,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS share
FROM v WHERE value IS NOT NULL
GROUP BY table_name, column_name, value
"""


def histogram(spark: SparkSession, values: DataFrame, column: str, bins: int) -> DataFrame:
    """Equal-width histogram of ``column`` between its minimum and maximum; every bin is
    present (empty bins count 0) and the maximum falls in the last bin."""
    x = F.col(column).cast("double")
    bounds = values.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    bin_of = F.when(width == 0, F.lit(1)).otherwise(
        F.least(F.floor((x - F.col("_lo")) / width) + 1, F.lit(bins))).cast("int")
    counts = (values.filter(x.isNotNull()).crossJoin(F.broadcast(bounds))
              .groupBy(bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("package_count")))
    all_bins = spark.range(1, bins + 1, numPartitions=1).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.crossJoin(F.broadcast(bounds))
            .join(counts, "bin", "left")
            .select("bin",
                    (F.col("_lo") + (F.col("bin") - 1) * width).alias("bin_lower"),
                    (F.col("_lo") + F.col("bin") * width).alias("bin_upper"),
                    F.coalesce("package_count", F.lit(0)).cast("long").alias("package_count")))


def _histogram_sql(values_sql: str, column: str, bins: int) -> str:
    return f"""
WITH v AS ({values_sql}),
b AS (SELECT min({column})::DOUBLE AS lo, max({column})::DOUBLE AS hi FROM v),
c AS (
  SELECT CASE WHEN b.hi = b.lo THEN 1
              ELSE least(floor((v.{column} - b.lo) / ((b.hi - b.lo) / {bins}.0)) + 1, {bins}) END::INT AS bin,
         count(*) AS n
  FROM v, b WHERE v.{column} IS NOT NULL GROUP BY 1
)
SELECT g.bin::INT AS bin,
       b.lo + (g.bin - 1) * ((b.hi - b.lo) / {bins}.0) AS bin_lower,
       b.lo + g.bin * ((b.hi - b.lo) / {bins}.0) AS bin_upper,
       coalesce(c.n, 0)::BIGINT AS package_count
FROM range(1, {bins} + 1) g(bin) CROSS JOIN b LEFT JOIN c ON c.bin = g.bin
"""


WEIGHT_HISTOGRAM_SQL = _histogram_sql(f"SELECT weight_lbs FROM ({STG_PACKAGES_SQL})", "weight_lbs", 50)


def scans_per_package(stg_events: DataFrame) -> DataFrame:
    """Number of staged scans of each package id (NULL as one group)."""
    return stg_events.groupBy("package_id").agg(F.count(F.lit(1)).alias("scan_count"))


SCANS_PER_PACKAGE_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT count(*) AS scan_count FROM ({STG_TRACKING_EVENTS_SQL}) GROUP BY package_id", "scan_count", 30)


# Ranges of values that are ranked apart from each other for exact percentiles.
VALUE_RANGES = 200


def exact_percentiles(values: DataFrame, column: str, fractions: dict[str, float]) -> DataFrame:
    """One row of linearly interpolated percentiles, named by the keys of ``fractions``.

    Equal values are counted first. The distinct ones are then ranked in ranges of about equal
    length, each starting at the number of rows in the ranges before it, so no task sees them all.
    """
    counted = (values.select(F.col(column).cast("double").alias("x")).where("x is not null")
               .groupBy("x").agg(F.count(F.lit(1)).alias("n")))
    steps = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    bounds = sorted(set(counted.agg(F.percentile_approx("x", steps, 10 * VALUE_RANGES)).first()[0] or []))
    part = F.size(F.filter(F.lit(bounds).cast("array<double>"), lambda bound: bound < F.col("x")))
    counted = counted.withColumn("part", part)
    rows_in = dict(counted.groupBy("part").agg(F.sum("n")).collect())  # at most VALUE_RANGES rows
    starts = [sum(n for other, n in rows_in.items() if other < i) for i in range(VALUE_RANGES)]
    last = max(sum(rows_in.values()) - 1, 0)
    upto = F.get(F.lit(starts), F.col("part")) + F.sum("n").over(Window.partitionBy("part").orderBy("x"))
    ranked = counted.select("x", upto.alias("upto"))

    def value_at(position: int) -> Column:
        return F.min(F.when(F.col("upto") > position, F.col("x")))

    picks = []
    for name, fraction in fractions.items():
        position = fraction * last
        low, high = value_at(math.floor(position)), value_at(math.ceil(position))
        picks.append((low + (high - low) * (position % 1)).alias(name))
    return ranked.agg(*picks)


def describe(values: DataFrame, column: str, measure: str) -> DataFrame:
    """Count, mean, sample deviation, min, linearly interpolated quartiles and max."""
    x = F.col(column).cast("double")
    moments = values.agg(F.count(x).alias("count"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("std"),
                         F.min(x).alias("min"), F.max(x).alias("max"))
    quartiles = exact_percentiles(values, column, {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    return combine_scalars(moments, quartiles).select(
        F.lit(measure).alias("measure"), "count", "mean", "std", "min", "p25", "p50", "p75", "max")


DESCRIBE_NUMERIC_SQL = f"""
WITH w AS (SELECT weight_lbs::DOUBLE AS x FROM ({STG_PACKAGES_SQL})),
s AS (SELECT count(*)::DOUBLE AS x FROM ({STG_TRACKING_EVENTS_SQL}) GROUP BY package_id)
SELECT 'weight_lbs' AS measure, count(x)::BIGINT AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM w
UNION ALL
SELECT 'scans_per_package', count(x)::BIGINT, avg(x), stddev_samp(x), min(x),
       quantile_cont(x, 0.25), quantile_cont(x, 0.5), quantile_cont(x, 0.75), max(x)
FROM s
"""


def daily_volume(stg_packages: DataFrame) -> DataFrame:
    """Packages created per day; days without packages are absent."""
    return stg_packages.groupBy("created_date").agg(F.count(F.lit(1)).alias("package_count"))


DAILY_PACKAGE_VOLUME_SQL = f"""
SELECT created_date, count(*)::BIGINT AS package_count FROM ({STG_PACKAGES_SQL}) GROUP BY created_date
"""


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share of every column, from one aggregation."""
    aggs = [count_where(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    one = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                        for i, c in enumerate(df.columns)])
    return one.select("_total", F.inline(entries)).select(
        "column_name", "null_count", F.col("_total").alias("total_rows"),
        ratio(F.col("null_count"), F.col("_total")).alias("null_share"))


def surplus_rows(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Rows beyond one per key for each (table name, DataFrame, key column); a NULL key
    counts as one key value."""
    frames = []
    for name, df, key in tables:
        k = F.col(key)
        frames.append(df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            (F.count_distinct(k) + F.max(F.when(k.isNull(), 1).otherwise(0))).cast("long").alias("distinct_keys"),
        ).select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "total_rows",
                 F.coalesce("distinct_keys", F.lit(0)).cast("long").alias("distinct_keys"),
                 (F.col("total_rows") - F.coalesce("distinct_keys", F.lit(0))).cast("long").alias("surplus_rows")))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def _surplus_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, count(*)::BIGINT AS total_rows, "
            f"(count(DISTINCT {key}) + max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END))::BIGINT AS distinct_keys, "
            f"(count(*) - count(DISTINCT {key}) - max(CASE WHEN {key} IS NULL THEN 1 ELSE 0 END))::BIGINT "
            f"AS surplus_rows FROM {table}")


SURPLUS_ROWS_SQL = " UNION ALL ".join([
    _surplus_sql("packages", "package_id"), _surplus_sql("tracking_events", "event_id"),
    _surplus_sql("customers", "customer_id"), _surplus_sql("locations", "location_id")])


def dataset_summary(stg_packages: DataFrame, stg_customers: DataFrame, stg_locations: DataFrame,
                    stg_events: DataFrame) -> DataFrame:
    """One-row overview of the staged data."""
    p = stg_packages.agg(F.count(F.lit(1)).alias("total_packages"),
                         count_where(F.col("status") == "delivered").alias("delivered_packages"))
    c = stg_customers.agg(F.count(F.lit(1)).alias("total_customers"),
                          count_where(F.col("customer_type") == "business").alias("business_customers"),
                          count_where(F.col("customer_type") == "residential").alias("residential_customers"))
    loc = stg_locations.agg(F.count(F.lit(1)).alias("total_locations"),
                            count_where(F.col("location_type").isin("hub", "distribution_center"))
                            .alias("facility_locations"))
    e = stg_events.agg(F.count(F.lit(1)).alias("total_events"),
                       F.count_distinct("package_id").alias("_packages_scanned"))
    row = p.crossJoin(c).crossJoin(loc).crossJoin(e)
    return row.select(
        "total_packages", "total_customers", "total_locations", "total_events", "delivered_packages",
        ratio(F.col("delivered_packages"), F.col("total_packages")).alias("delivered_share"),
        "business_customers", "residential_customers", "facility_locations",
        ratio(F.col("total_events"), F.col("_packages_scanned")).alias("avg_events_per_package"),
    )


DATASET_SUMMARY_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}), c AS ({STG_CUSTOMERS_SQL}), l AS ({STG_LOCATIONS_SQL}),
e AS ({STG_TRACKING_EVENTS_SQL}),
a AS (SELECT count(*)::BIGINT AS total_packages,
             count(*) FILTER (WHERE status = 'delivered')::BIGINT AS delivered_packages FROM p),
b AS (SELECT count(*)::BIGINT AS total_customers,
             count(*) FILTER (WHERE customer_type = 'business')::BIGINT AS business_customers,
             count(*) FILTER (WHERE customer_type = 'residential')::BIGINT AS residential_customers FROM c),
d AS (SELECT count(*)::BIGINT AS total_locations,
             count(*) FILTER (WHERE location_type IN ('hub', 'distribution_center'))::BIGINT AS facility_locations
      FROM l),
f AS (SELECT count(*)::BIGINT AS total_events, count(DISTINCT package_id) AS scanned FROM e)
SELECT total_packages, total_customers, total_locations, total_events, delivered_packages,
       delivered_packages::DOUBLE / nullif(total_packages, 0) AS delivered_share,
       business_customers, residential_customers, facility_locations,
       total_events::DOUBLE / nullif(scanned, 0) AS avg_events_per_package
FROM a, b, d, f
"""


def top_values(df: DataFrame, column: str, k: int = 20, count_name: str = "count") -> DataFrame:
    """The k most frequent non-null values, ties by value ascending, ranked from 1.

    The ordering is planned as a top-k (each task keeps k candidates), and the
    rank is numbered over those k rows only.
    """
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column)))
    return top.select(rank.alias("rank"), column, count_name)


TOP_CUSTOMER_STATES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, address_state))::INT AS rank,
       address_state, count(*)::BIGINT AS customer_count
FROM ({STG_CUSTOMERS_SQL}) WHERE address_state IS NOT NULL
GROUP BY address_state ORDER BY rank LIMIT 20
"""


def last_load_times(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Greatest non-null ``_loaded_at`` per table."""
    frames = [df.agg(F.max("_loaded_at").alias("last_load")).select(F.lit(name).alias("table_name"), "last_load")
              for name, df in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


LAST_LOAD_TIMES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, max(_loaded_at) AS last_load FROM {t}"
    for t in ["packages", "tracking_events", "customers", "locations", "drivers", "vehicles", "weather"])


def unknown_customers(stg_packages: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Sender or recipient ids of staged packages that no staged customer has."""
    referenced = (stg_packages.select(F.col("sender_customer_id").alias("customer_id"))
                  .union(stg_packages.select("recipient_customer_id"))
                  .filter(F.col("customer_id").isNotNull()).distinct())
    return referenced.join(stg_customers.select("customer_id"), "customer_id", "left_anti")


UNKNOWN_CUSTOMERS_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}), c AS ({STG_CUSTOMERS_SQL})
SELECT sender_customer_id AS customer_id FROM p WHERE sender_customer_id IS NOT NULL
UNION
SELECT recipient_customer_id FROM p WHERE recipient_customer_id IS NOT NULL
EXCEPT
SELECT customer_id FROM c
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS null_count, "
    f"count(*)::BIGINT AS total_rows, (count(*) FILTER (WHERE {c} IS NULL))::DOUBLE / count(*) AS null_share "
    f"FROM packages"
    for c in column_names("packages"))


def status_summary(stg_packages: DataFrame, codes: DataFrame) -> DataFrame:
    """Staged packages per status with the status's name, category and terminal flag from
    the status code lookup (NULL for statuses the lookup does not know).  Counts are
    aggregated first, then the 12-row lookup is broadcast onto the handful of statuses."""
    counts = stg_packages.groupBy("status").agg(F.count(F.lit(1)).alias("package_count"))
    return (counts.join(F.broadcast(codes), counts["status"] == codes["status_code"], "left")
            .select("status", "status_name", "status_category", "is_terminal", "package_count"))


STATUS_SUMMARY_SQL = f"""
WITH c AS (SELECT * FROM (VALUES {", ".join(
    f"('{c}', '{n}', '{k}', {str(t).lower()})" for c, n, k, t, _ in DELIVERY_STATUS_CODES)})
           AS t(status_code, status_name, status_category, is_terminal))
SELECT p.status, c.status_name, c.status_category, c.is_terminal, count(*)::BIGINT AS package_count
FROM ({STG_PACKAGES_SQL}) p LEFT JOIN c ON p.status = c.status_code
GROUP BY p.status, c.status_name, c.status_category, c.is_terminal
"""
