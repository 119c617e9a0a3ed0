"""Feature tables for customer, lane and delivery models, and the lookups built on them.

Lanes are ``(origin_region, destination_region, service_type)``.  Lanes are
few and large, so lane statistics are computed with one aggregation pass
(partial aggregation absorbs hot lanes) and joined back to packages; the
statistics table is tiny, so adaptive execution broadcasts it.  No window
ever runs over a lane.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions import lookups
from parcelkit.functions.columns import (
    count_where,
    days_before,
    days_between,
    ladder,
    ratio,
    round_half_away,
    surrogate_key,
    ts_literal,
    utc_date,
    utc_midnight,
    whole_hours,
)
from parcelkit.operators.relational import filter_by_keys
from parcelkit.plans.staging import AS_OF_SQL, STG_PACKAGES_SQL
from parcelkit.plans.warehouse import CUSTOMER_METRICS_SQL, FACT_DELIVERIES_SQL, calendar_features
from parcelkit.settings import DEFAULT_AS_OF

LANE = ["origin_region", "destination_region", "service_type"]


def _since(ts_col: str, days: int, as_of) -> Column:
    return F.col(ts_col) >= days_before(ts_literal(as_of), days)


def _lane_join(rows: DataFrame, stats: DataFrame) -> DataFrame:
    """Left join on the lane by plain equality: a NULL region never matches."""
    renamed = stats.select(*[F.col(c).alias(f"_lane_{c}") for c in LANE],
                           *[c for c in stats.columns if c not in LANE])
    cond = [rows[c] == renamed[f"_lane_{c}"] for c in LANE]
    return rows.join(renamed, cond, "left").drop(*[f"_lane_{c}" for c in LANE])

# ---------------------------------------------------------------- customers


def customer_segments(metrics: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Customer feature table: volume, spend, mix, preferred tier, RFM score 1-5, churn risk
    and one of eight segments (first matching rule wins)."""
    r = F.col("days_since_last_order")
    n90, s90 = F.col("packages_sent_90d"), F.col("spend_90d")
    lifetime_spend, lifetime_n = F.col("lifetime_spend"), F.col("lifetime_packages_sent")
    recency = ladder([(r <= 7, 5), (r <= 30, 4), (r <= 90, 3), (r <= 180, 2)], 1)
    frequency = ladder([(n90 >= 50, 5), (n90 >= 20, 4), (n90 >= 10, 3), (n90 >= 3, 2)], 1)
    monetary = ladder([(s90 >= 5000, 5), (s90 >= 1000, 4), (s90 >= 500, 3), (s90 >= 100, 2)], 1)
    return metrics.select(
        "customer_id", "customer_type", "tier",
        F.col("packages_sent_30d").alias("total_packages_30d"),
        F.col("packages_sent_90d").alias("total_packages_90d"),
        F.col("lifetime_packages_sent").alias("total_packages_all_time"),
        F.col("spend_30d").alias("total_spend_30d"),
        F.col("spend_90d").alias("total_spend_90d"),
        F.col("lifetime_spend").alias("total_spend_all_time"),
        "avg_order_value",
        F.col("pct_express").alias("pct_express_shipments"),
        F.col("pct_next_day").alias("pct_next_day_shipments"),
        F.col("pct_ground").alias("pct_ground_shipments"),
        F.col("on_time_rate").alias("pct_on_time_deliveries"),
        "avg_days_between_orders",
        "days_since_last_order",
        ladder([(F.col("pct_next_day") >= 0.5, "premium"),
                (F.col("pct_express") >= 0.3, "express_preferred")], "standard").alias("preferred_service_tier"),
        ((recency + frequency + monetary) / F.lit(3.0)).alias("customer_value_score"),
        ladder([(r.isNull(), 0.9), (r > 180, 0.85), (r > 90, 0.6), (r > 60, 0.4), (r > 30, 0.2)],
               0.05).alias("churn_risk_score"),
        ladder([
            ((lifetime_spend >= 10000) & (n90 >= 20), "champion"),
            ((lifetime_spend >= 5000) & (r <= 30), "loyal"),
            (s90 >= 1000, "potential_loyalist"),
            (r <= 30, "recent"),
            ((r > 90) & (lifetime_spend >= 1000), "at_risk"),
            (r > 180, "lost"),
            (lifetime_n <= 1, "new"),
        ], "regular").alias("customer_segment"),
        ts_literal(as_of).alias("_computed_at"),
    )


SERVING_CUSTOMER_COLUMNS = [
    "customer_id", "customer_type", "tier", "total_packages_30d", "total_packages_90d",
    "total_spend_30d", "total_spend_90d", "avg_order_value", "pct_express_shipments",
    "days_since_last_order", "customer_value_score", "churn_risk_score", "customer_segment",
]


def batch_customer_features(segments: DataFrame, ids) -> DataFrame:
    """Serving features of many customers; unknown ids are omitted, repeats ignored."""
    return filter_by_keys(segments, "customer_id", ids).select(*SERVING_CUSTOMER_COLUMNS)


def daily_customer_features(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily batch sender features: calendar-day horizons 30/90/365, RFM 1-3 and churn."""
    days_ago = days_between("created_date", utc_date(ts_literal(as_of)))
    rows = fact.select("sender_customer_id", "shipping_cost", "service_type",
                       days_ago.alias("days_ago"))
    d, cost = F.col("days_ago"), F.col("shipping_cost")
    agg = rows.groupBy(F.col("sender_customer_id").alias("customer_id")).agg(
        count_where(d <= 30).alias("total_packages_30d"),
        count_where(d <= 90).alias("total_packages_90d"),
        count_where(d <= 365).alias("total_packages_365d"),
        F.count(F.lit(1)).alias("total_packages_all_time"),
        F.sum(F.when(d <= 30, cost).otherwise(0.0)).alias("total_spend_30d"),
        F.sum(F.when(d <= 90, cost).otherwise(0.0)).alias("total_spend_90d"),
        F.sum(cost).alias("total_spend_all_time"),
        F.avg(cost).alias("avg_order_value"),
        ratio(count_where(F.col("service_type") == "EXPRESS"), F.count(F.lit(1))).alias("pct_express_shipments"),
        ratio(count_where(F.col("service_type") == "NEXT_DAY"), F.count(F.lit(1))).alias("pct_next_day_shipments"),
        F.min(d).alias("_min_days"),
        F.max(d).alias("_max_days"),
    )
    recency_days = F.col("_min_days")
    n365, s90 = F.col("total_packages_365d"), F.col("total_spend_90d")
    recency = ladder([(recency_days <= 30, 3), (recency_days <= 90, 2)], 1)
    frequency = ladder([(n365 >= 50, 3), (n365 >= 10, 2)], 1)
    monetary = ladder([(s90 >= 1000, 3), (s90 >= 200, 2)], 1)
    return agg.select(
        "customer_id", "total_packages_30d", "total_packages_90d", "total_packages_365d",
        "total_packages_all_time",
        F.coalesce("total_spend_30d", F.lit(0.0)).alias("total_spend_30d"),
        F.coalesce("total_spend_90d", F.lit(0.0)).alias("total_spend_90d"),
        "total_spend_all_time",
        F.coalesce("avg_order_value", F.lit(0.0)).alias("avg_order_value"),
        F.coalesce("pct_express_shipments", F.lit(0.0)).alias("pct_express_shipments"),
        F.coalesce("pct_next_day_shipments", F.lit(0.0)).alias("pct_next_day_shipments"),
        F.coalesce(recency_days, F.lit(999)).cast("long").alias("days_since_last_order"),
        F.coalesce(ratio(F.col("_max_days") - F.col("_min_days"),
                         F.col("total_packages_all_time") - 1), F.lit(0.0)).alias("avg_days_between_orders"),
        ((recency + frequency + monetary) / F.lit(3.0)).alias("customer_value_score"),
        ladder([(recency_days > 180, 0.8), (recency_days > 90, 0.5), (recency_days > 60, 0.3)],
               0.1).alias("churn_risk_score"),
        ts_literal(as_of).alias("_computed_at"),
    )

# ---------------------------------------------------------------- lanes


def _exact(column: str) -> Column:
    """Money and weights are summed as decimals, so totals and means do not depend on the
    order rows are added in, and rounding of exact halves is stable."""
    return F.col(column).cast("decimal(28,6)")


def _round_exact(column: str, digits: int) -> Column:
    """Round a decimal half away from zero, then return a double."""
    return F.round(F.col(column), digits).cast("double")


def performance_tier(rate: Column) -> Column:
    return ladder([(rate >= 0.95, "excellent"), (rate >= 0.90, "good"), (rate >= 0.80, "average")],
                  "needs_improvement")


def route_performance(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Lane scorecard over packages with transit hours: volumes, transit statistics with
    approximate median and 90th percentile, on-time and exception rates, revenue and tier."""
    h = F.col("actual_transit_hours").cast("double")
    rows = fact.filter(F.col("actual_transit_hours").isNotNull())
    agg = rows.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("total_packages"),
        count_where(_since("created_at", 7, as_of)).alias("packages_7d"),
        count_where(_since("created_at", 30, as_of)).alias("packages_30d"),
        count_where(_since("created_at", 90, as_of)).alias("packages_90d"),
        F.avg(h).alias("_avg"),
        F.percentile_approx(h, [0.5, 0.9], 10000).alias("_q"),
        F.stddev_samp(h).alias("_std"),
        F.min(h).alias("_min"),
        F.max(h).alias("_max"),
        count_where(F.col("is_on_time")).alias("on_time_count"),
        count_where(~F.col("is_on_time")).alias("late_count"),
        F.count("is_on_time").alias("delivered_count"),
        F.sum("exception_count").cast("long").alias("total_exceptions"),
        F.avg(_exact("shipping_cost")).alias("_avg_cost"),
        F.sum(_exact("shipping_cost")).alias("_revenue"),
        F.avg(_exact("weight_lbs")).alias("_avg_weight"),
        F.sum(_exact("weight_lbs")).alias("_total_weight"),
    )
    rate = ratio(F.col("on_time_count"), F.col("delivered_count"))
    exc = ratio(F.col("total_exceptions"), F.col("total_packages"))
    return agg.select(
        surrogate_key(*LANE).alias("route_key"),
        *LANE,
        F.concat(F.col("origin_region"), F.lit(" → "), F.col("destination_region")).alias("route_name"),
        "total_packages", "packages_7d", "packages_30d", "packages_90d",
        round_half_away("_avg", 2).alias("avg_transit_hours"),
        round_half_away(F.col("_q")[0], 2).alias("median_transit_hours"),
        round_half_away(F.col("_q")[1], 2).alias("p90_transit_hours"),
        round_half_away("_std", 2).alias("std_transit_hours"),
        round_half_away("_min", 2).alias("min_transit_hours"),
        round_half_away("_max", 2).alias("max_transit_hours"),
        "on_time_count", "late_count", "delivered_count",
        round_half_away(rate, 4).alias("on_time_rate"),
        "total_exceptions",
        round_half_away(exc, 4).alias("avg_exceptions_per_package"),
        round_half_away(exc, 4).alias("exception_rate"),
        _round_exact("_avg_cost", 2).alias("avg_shipping_cost"),
        _round_exact("_revenue", 2).alias("total_revenue"),
        _round_exact("_avg_weight", 2).alias("avg_weight_lbs"),
        _round_exact("_total_weight", 2).alias("total_weight_lbs"),
        performance_tier(rate).alias("performance_tier"),
        ts_literal(as_of).alias("_computed_at"),
    )


def lane_transit_quantiles_exact(fact: DataFrame) -> DataFrame:
    """Exact discrete median and 90th percentile of transit hours per lane.

    The p-th percentile is the smallest value v with at least p*n lane values
    <= v.  Values are first counted per (lane, hours) — a partial aggregation
    that shrinks hot lanes on the map side — then a running count over the
    distinct values of each lane finds the cut points.  The window only sees
    one row per distinct value, never the raw rows of a lane.
    """
    rows = fact.filter(F.col("actual_transit_hours").isNotNull())
    counts = rows.groupBy(*LANE, "actual_transit_hours").agg(F.count(F.lit(1)).alias("_c"))
    lane_w = Window.partitionBy(*LANE)
    running_w = lane_w.orderBy("actual_transit_hours").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.select(*LANE, "actual_transit_hours",
                           F.sum("_c").over(running_w).alias("_cum"),
                           F.sum("_c").over(lane_w).alias("_n"))
    h = F.col("actual_transit_hours").cast("double")
    return ranked.groupBy(*LANE).agg(
        F.max("_n").cast("long").alias("n"),
        F.min(F.when(F.col("_cum") * 2 >= F.col("_n"), h)).alias("p50_transit_hours"),
        F.min(F.when(F.col("_cum") * 10 >= F.col("_n") * 9, h)).alias("p90_transit_hours"),
    )


def lane_transit_quantiles_approx(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile per lane from a mergeable quantile sketch;
    rank error is at most n / accuracy."""
    rows = fact.filter(F.col("actual_transit_hours").isNotNull())
    h = F.col("actual_transit_hours").cast("double")
    agg = rows.groupBy(*LANE).agg(F.count(F.lit(1)).alias("n"),
                                  F.percentile_approx(h, [0.5, 0.9], accuracy).alias("_q"))
    return agg.select(*LANE, "n", F.col("_q")[0].alias("p50_transit_hours"),
                      F.col("_q")[1].alias("p90_transit_hours"))


def daily_route_features(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Daily batch lane features from delivery dates and package status (unrounded)."""
    as_of_date = utc_date(ts_literal(as_of))
    delivered = F.col("actual_delivery_date").isNotNull()
    hours = whole_hours("created_at", utc_midnight("actual_delivery_date"))
    agg = fact.groupBy(*LANE).agg(
        F.count(F.lit(1)).alias("total_packages"),
        count_where(F.col("created_date") >= F.date_sub(as_of_date, 7)).alias("packages_7d"),
        count_where(F.col("created_date") >= F.date_sub(as_of_date, 30)).alias("packages_30d"),
        F.avg(F.when(delivered, hours)).alias("avg_transit_hours"),
        ratio(count_where(F.col("actual_delivery_date") <= F.col("estimated_delivery_date")),
              F.count("actual_delivery_date")).alias("on_time_rate"),
        F.avg("shipping_cost").alias("avg_shipping_cost"),
        F.sum("shipping_cost").alias("total_revenue"),
        ratio(count_where(F.col("status") == "exception"), F.count(F.lit(1))).alias("exception_rate"),
    )
    return agg.withColumn("_computed_at", ts_literal(as_of))

# ---------------------------------------------------------------- deliveries


def lane_transit_stats(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Transit hours, on-time rate and volume of each lane: all time, last 7 and last 30 days."""
    h = F.col("actual_transit_hours").cast("double")
    last7, last30 = _since("created_at", 7, as_of), _since("created_at", 30, as_of)
    on_time = F.col("is_on_time")
    return fact.filter(F.col("actual_transit_hours").isNotNull()).groupBy(*LANE).agg(
        F.avg(h).alias("_avg_all"),
        F.stddev_samp(h).alias("_std_all"),
        ratio(count_where(on_time), F.count(on_time)).alias("_rate_all"),
        F.avg(F.when(last7, h)).alias("_avg_7"),
        F.stddev_samp(F.when(last7, h)).alias("_std_7"),
        ratio(count_where(last7 & on_time), F.count(F.when(last7, on_time))).alias("_rate_7"),
        count_where(last7).alias("_vol_7"),
        F.avg(F.when(last30, h)).alias("_avg_30"),
        ratio(count_where(last30 & on_time), F.count(F.when(last30, on_time))).alias("_rate_30"),
        count_where(last30).alias("_vol_30"),
    )


def delivery_predictions(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                         lanes: DataFrame | None = None) -> DataFrame:
    """Per-package features with calendar fields and lane history (all time, 7 and 30 days)
    with fallbacks, plus the transit-hours and on-time labels.

    ``lanes`` are the stored ``lane_transit_stats`` of the fact: Spark knows the size of a
    stored table and broadcasts a small one, where it would otherwise shuffle the fact by lane.

    The lane statistics include the row's own label; the table serves
    descriptive and serving use, not leakage-free training.
    """
    joined = _lane_join(fact, lane_transit_stats(fact, as_of) if lanes is None else lanes)
    cal = calendar_features(F.col("created_date"))
    mean_default = F.lit(lookups.DEFAULT_TRANSIT_HOURS)
    std_default = F.lit(lookups.DEFAULT_TRANSIT_STD)
    rate_default = F.lit(lookups.DEFAULT_ON_TIME_RATE)
    return joined.select(
        "package_id", "created_date", "weight_lbs", "volume_cubic_in", "service_type",
        "signature_required", "is_fragile", "is_hazardous",
        "origin_state", "origin_region", "destination_state", "destination_region", "route_type",
        cal["day_of_week"].alias("day_of_week"),
        cal["is_weekend"].alias("is_weekend"),
        cal["is_holiday"].alias("is_holiday"),
        cal["month"].alias("month"),
        F.coalesce(cal["month"].isin(11, 12), F.lit(False)).alias("is_peak_season"),
        F.coalesce("_avg_all", mean_default).alias("route_avg_transit_hours_all"),
        F.coalesce("_std_all", std_default).alias("route_std_transit_hours_all"),
        F.coalesce("_rate_all", rate_default).alias("route_on_time_rate_all"),
        F.coalesce("_avg_7", "_avg_all", mean_default).alias("route_avg_transit_hours_7d"),
        F.coalesce("_std_7", "_std_all", std_default).alias("route_std_transit_hours_7d"),
        F.coalesce("_rate_7", "_rate_all", rate_default).alias("route_on_time_rate_7d"),
        F.coalesce("_vol_7", F.lit(0)).cast("long").alias("route_volume_7d"),
        F.coalesce("_avg_30", "_avg_all", mean_default).alias("route_avg_transit_hours_30d"),
        F.coalesce("_rate_30", "_rate_all", rate_default).alias("route_on_time_rate_30d"),
        F.coalesce("_vol_30", F.lit(0)).cast("long").alias("route_volume_30d"),
        "actual_transit_hours", "is_on_time",
        ts_literal(as_of).alias("_computed_at"),
    )


def _daily_delivery_rows(fact: DataFrame, as_of: datetime) -> DataFrame:
    as_of_date = utc_date(ts_literal(as_of))
    created_day = utc_date("created_at")
    return fact.select(
        "package_id", "origin_state", "origin_region", "destination_state", "destination_region",
        "service_type", "created_at",
        F.dayofweek(created_day).alias("day_of_week"),
        F.month(created_day).alias("month"),
        whole_hours("created_at", utc_midnight(F.coalesce(F.col("actual_delivery_date"), as_of_date)))
        .alias("actual_transit_hours"),
    )


def daily_lane_stats(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Transit hours and volume of each lane over the last 7 days, open deliveries up to now."""
    h = F.col("actual_transit_hours").cast("double")
    return _daily_delivery_rows(fact, as_of).filter(_since("created_at", 7, as_of)).groupBy(*LANE).agg(
        F.avg(h).alias("_avg"), F.stddev_samp(h).alias("_std"), F.count(F.lit(1)).alias("_n"))


def daily_delivery_features(fact: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                            lanes: DataFrame | None = None) -> DataFrame:
    """Daily batch package features: calendar fields from creation time and 7-day lane
    statistics with fixed defaults. ``lanes`` are the stored ``daily_lane_stats`` of the fact."""
    joined = _lane_join(_daily_delivery_rows(fact, as_of),
                        daily_lane_stats(fact, as_of) if lanes is None else lanes)
    return joined.select(
        "package_id", "origin_state", "origin_region", "destination_state", "destination_region",
        "service_type", "day_of_week",
        F.col("day_of_week").isin(1, 7).alias("is_weekend"),
        "month",
        F.col("month").isin(11, 12).alias("is_peak_season"),
        "actual_transit_hours",
        F.coalesce("_avg", F.lit(lookups.DEFAULT_TRANSIT_HOURS)).alias("route_avg_transit_hours_7d"),
        F.coalesce("_std", F.lit(lookups.DEFAULT_TRANSIT_STD)).alias("route_std_transit_hours_7d"),
        F.coalesce("_n", F.lit(0)).cast("long").alias("route_volume_7d"),
        ts_literal(as_of).alias("_computed_at"),
    )


def lane_means(history: DataFrame) -> DataFrame:
    """Mean transit hours of each lane's finished deliveries."""
    return (history.filter(F.col("actual_transit_hours").isNotNull())
            .groupBy(*LANE).agg(F.avg(F.col("actual_transit_hours").cast("double")).alias("_mean")))


def transit_requests(fact: DataFrame) -> DataFrame:
    """Every delivery as a request for a transit-time prediction."""
    cal = calendar_features(F.col("created_date"))
    return fact.select("package_id", "weight_lbs", *LANE, cal["is_weekend"].alias("is_weekend"),
                       F.coalesce(cal["month"].isin(11, 12), F.lit(False)).alias("is_peak_season"))


def predict_transit_time(requests: DataFrame, means: DataFrame) -> DataFrame:
    """Predicted transit hours per request: its lane's mean of ``lane_means`` (48 when missing
    or zero) times 1.1 on weekends, 1.2 in peak season and 1.05 above 50 lb."""
    joined = _lane_join(requests, means)
    base = F.when(F.col("_mean").isNull() | (F.col("_mean") == 0), F.lit(lookups.DEFAULT_TRANSIT_HOURS)) \
        .otherwise(F.col("_mean"))
    hours = base
    hours = hours * F.when(F.coalesce(F.col("is_weekend"), F.lit(False)),
                           lookups.WEEKEND_FACTOR).otherwise(1.0)
    hours = hours * F.when(F.coalesce(F.col("is_peak_season"), F.lit(False)),
                           lookups.PEAK_SEASON_FACTOR).otherwise(1.0)
    hours = hours * F.when(F.col("weight_lbs") > lookups.HEAVY_PARCEL_LBS,
                           lookups.HEAVY_PARCEL_FACTOR).otherwise(1.0)
    return joined.select("package_id", round_half_away(hours, 2).alias("predicted_transit_hours"))


TRAINING_COLUMNS = [
    "package_id", "weight_lbs", "volume_cubic_in", "service_type", "origin_region",
    "destination_region", "day_of_week", "is_weekend", "is_holiday", "is_peak_season",
    "route_avg_transit_hours_7d", "route_avg_transit_hours_30d", "route_on_time_rate_7d",
    "actual_transit_hours", "is_on_time",
]


def training_data(features: DataFrame, start_date: date, end_date: date, limit: int | None = None) -> DataFrame:
    """Labelled delivery feature rows created in [start_date, end_date]; a positive limit
    keeps the first rows by package id (a top-k, never a global sort)."""
    rows = features.filter(
        F.col("created_date").between(F.lit(start_date), F.lit(end_date))
        & F.col("actual_transit_hours").isNotNull()
        & F.col("is_on_time").isNotNull()
    ).select(*TRAINING_COLUMNS)
    if limit:
        rows = rows.orderBy("package_id").limit(int(limit))
    return rows

# ---------------------------------------------------------------- registry


@dataclass(frozen=True)
class FeatureDefinition:
    """A registered feature: where it lives, its default and its tags."""

    name: str
    entity: str
    table: str
    column: str
    default: object
    dtype: str
    tags: tuple = field(default_factory=tuple)


# Registered features (entity, source table, column, default, tags).
FEATURE_REGISTRY = [
    FeatureDefinition("customer_total_packages_30d", "customer", "customer_segments",
                      "total_packages_30d", 0, "bigint", ("customer", "volume", "30d")),
    FeatureDefinition("customer_total_spend_30d", "customer", "customer_segments",
                      "total_spend_30d", 0.0, "double", ("customer", "value", "30d")),
    FeatureDefinition("customer_churn_risk", "customer", "customer_segments",
                      "churn_risk_score", 0.5, "double", ("customer", "risk", "ml")),
    FeatureDefinition("customer_value_score", "customer", "customer_segments",
                      "customer_value_score", 1.0, "double", ("customer", "value", "rfm")),
    FeatureDefinition("customer_segment", "customer", "customer_segments",
                      "customer_segment", "new", "string", ("customer", "segment")),
    FeatureDefinition("route_avg_transit_hours", "route", "route_performance",
                      "avg_transit_hours", 48.0, "double", ("route", "performance", "time")),
    FeatureDefinition("route_on_time_rate", "route", "route_performance",
                      "on_time_rate", 0.85, "double", ("route", "performance", "quality")),
    FeatureDefinition("package_weight_lbs", "package", "delivery_predictions",
                      "weight_lbs", 5.0, "double", ("package", "physical")),
    FeatureDefinition("is_weekend", "package", "delivery_predictions",
                      "is_weekend", False, "boolean", ("package", "time")),
    FeatureDefinition("is_peak_season", "package", "delivery_predictions",
                      "is_peak_season", False, "boolean", ("package", "time", "seasonal")),
]

# Entity keys of each entity type.
ENTITY_KEYS = {"customer": ["customer_id"], "route": LANE, "package": ["package_id"]}


def select_features(entity: str | None = None, names=None, tags=None,
                    registry=FEATURE_REGISTRY) -> list[FeatureDefinition]:
    """Registered features matching the entity, any given name, and any given tag."""
    chosen = [f for f in registry if entity is None or f.entity == entity]
    if names:
        chosen = [f for f in chosen if f.name in set(names)]
    if tags:
        chosen = [f for f in chosen if set(tags) & set(f.tags)]
    return chosen


def assemble_features(entities: DataFrame, tables: dict[str, DataFrame], entity: str,
                      names=None, tags=None) -> DataFrame:
    """Join the chosen features of ``entity`` to the entity keys and fill declared defaults.

    One left join per source table; keys absent from a table get every
    feature's default.  Entity rows are kept as given (repeats included).
    """
    keys = ENTITY_KEYS[entity]
    chosen = select_features(entity, names, tags)
    out = entities.select(*keys)
    for table in sorted({f.table for f in chosen}):
        feats = [f for f in chosen if f.table == table]
        src = tables[table].select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                                   *[F.col(f.column).alias(f"_f_{f.name}") for f in feats])
        cond = [out[k].eqNullSafe(src[f"_k_{k}"]) for k in keys]
        out = out.join(src, cond, "left").drop(*[f"_k_{k}" for k in keys])
    return out.select(*keys, *[
        F.coalesce(F.col(f"_f_{f.name}").cast(f.dtype), F.lit(f.default).cast(f.dtype)).alias(f.name)
        for f in chosen
    ])

# ---------------------------------------------------------------- SQL statements



def _r(x: str, digits: int) -> str:
    scale = 10 ** digits
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


def _mean_cents(total: str, n: str) -> str:
    """Exact mean of a decimal total over n rows, rounded half away from zero to cents."""
    micros = f"(abs({total}) * 1000000)::HUGEINT"
    return f"(sign({total}) * ((2 * {micros} + {n} * 10000) // (20000 * {n})) / 100.0)::DOUBLE"


CUSTOMER_SEGMENTS_SQL = f"""
WITH m AS ({CUSTOMER_METRICS_SQL}),
s AS (
  SELECT *,
         CASE WHEN days_since_last_order <= 7 THEN 5 WHEN days_since_last_order <= 30 THEN 4
              WHEN days_since_last_order <= 90 THEN 3 WHEN days_since_last_order <= 180 THEN 2 ELSE 1 END AS rp,
         CASE WHEN packages_sent_90d >= 50 THEN 5 WHEN packages_sent_90d >= 20 THEN 4
              WHEN packages_sent_90d >= 10 THEN 3 WHEN packages_sent_90d >= 3 THEN 2 ELSE 1 END AS fp,
         CASE WHEN spend_90d >= 5000 THEN 5 WHEN spend_90d >= 1000 THEN 4
              WHEN spend_90d >= 500 THEN 3 WHEN spend_90d >= 100 THEN 2 ELSE 1 END AS mp
  FROM m
)
SELECT customer_id, customer_type, tier,
       packages_sent_30d AS total_packages_30d, packages_sent_90d AS total_packages_90d,
       lifetime_packages_sent AS total_packages_all_time, spend_30d AS total_spend_30d,
       spend_90d AS total_spend_90d, lifetime_spend AS total_spend_all_time, avg_order_value,
       pct_express AS pct_express_shipments, pct_next_day AS pct_next_day_shipments,
       pct_ground AS pct_ground_shipments, on_time_rate AS pct_on_time_deliveries,
       avg_days_between_orders, days_since_last_order,
       CASE WHEN pct_next_day >= 0.5 THEN 'premium' WHEN pct_express >= 0.3 THEN 'express_preferred'
            ELSE 'standard' END AS preferred_service_tier,
       (rp + fp + mp) / 3.0::DOUBLE AS customer_value_score,
       CASE WHEN days_since_last_order IS NULL THEN 0.9 WHEN days_since_last_order > 180 THEN 0.85
            WHEN days_since_last_order > 90 THEN 0.6 WHEN days_since_last_order > 60 THEN 0.4
            WHEN days_since_last_order > 30 THEN 0.2 ELSE 0.05 END::DOUBLE AS churn_risk_score,
       CASE WHEN lifetime_spend >= 10000 AND packages_sent_90d >= 20 THEN 'champion'
            WHEN lifetime_spend >= 5000 AND days_since_last_order <= 30 THEN 'loyal'
            WHEN spend_90d >= 1000 THEN 'potential_loyalist'
            WHEN days_since_last_order <= 30 THEN 'recent'
            WHEN days_since_last_order > 90 AND lifetime_spend >= 1000 THEN 'at_risk'
            WHEN days_since_last_order > 180 THEN 'lost'
            WHEN lifetime_packages_sent <= 1 THEN 'new'
            ELSE 'regular' END AS customer_segment,
       {AS_OF_SQL} AS _computed_at
FROM s
"""

BATCH_CUSTOMER_FEATURES_SQL = f"""
SELECT {", ".join(SERVING_CUSTOMER_COLUMNS)} FROM ({CUSTOMER_SEGMENTS_SQL})
WHERE customer_id IN (SELECT sender_customer_id FROM ({STG_PACKAGES_SQL}))
"""

ROUTE_PERFORMANCE_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_DELIVERIES_SQL}) WHERE actual_transit_hours IS NOT NULL),
g AS (
  SELECT origin_region, destination_region, service_type,
         count(*)::BIGINT AS total_packages,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY)::BIGINT AS packages_7d,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY)::BIGINT AS packages_30d,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 90 DAY)::BIGINT AS packages_90d,
         avg(actual_transit_hours::DOUBLE) AS a, stddev_samp(actual_transit_hours::DOUBLE) AS sd,
         min(actual_transit_hours)::DOUBLE AS mn, max(actual_transit_hours)::DOUBLE AS mx,
         count(*) FILTER (WHERE is_on_time)::BIGINT AS on_time_count,
         count(*) FILTER (WHERE NOT is_on_time)::BIGINT AS late_count,
         count(is_on_time)::BIGINT AS delivered_count,
         sum(exception_count)::BIGINT AS total_exceptions,
         sum(shipping_cost::DECIMAL(18, 6)) AS rev, count(shipping_cost) AS nc,
         sum(weight_lbs::DECIMAL(18, 6)) AS tw, count(weight_lbs) AS nw
  FROM f GROUP BY ALL
)
SELECT md5(concat_ws(chr(31), coalesce(origin_region, chr(0)), coalesce(destination_region, chr(0)),
                     coalesce(service_type, chr(0)))) AS route_key,
       origin_region, destination_region, service_type,
       origin_region || ' → ' || destination_region AS route_name,
       total_packages, packages_7d, packages_30d, packages_90d,
       {_r('a', 2)} AS avg_transit_hours, p50_transit_hours AS median_transit_hours,
       p90_transit_hours AS p90_transit_hours,
       {_r('sd', 2)} AS std_transit_hours, mn AS min_transit_hours, mx AS max_transit_hours,
       on_time_count, late_count, delivered_count,
       {_r('on_time_count::DOUBLE / nullif(delivered_count, 0)', 4)} AS on_time_rate,
       total_exceptions,
       {_r('total_exceptions::DOUBLE / total_packages', 4)} AS avg_exceptions_per_package,
       {_r('total_exceptions::DOUBLE / total_packages', 4)} AS exception_rate,
       {_mean_cents('rev', 'nc')} AS avg_shipping_cost, round(rev, 2)::DOUBLE AS total_revenue,
       {_mean_cents('tw', 'nw')} AS avg_weight_lbs, round(tw, 2)::DOUBLE AS total_weight_lbs,
       CASE WHEN on_time_count::DOUBLE / nullif(delivered_count, 0) >= 0.95 THEN 'excellent'
            WHEN on_time_count::DOUBLE / nullif(delivered_count, 0) >= 0.90 THEN 'good'
            WHEN on_time_count::DOUBLE / nullif(delivered_count, 0) >= 0.80 THEN 'average'
            ELSE 'needs_improvement' END AS performance_tier,
       {AS_OF_SQL} AS _computed_at
FROM (SELECT g.*, q.p50_transit_hours, q.p90_transit_hours
      FROM g JOIN ({{quantiles}}) q
        ON g.origin_region IS NOT DISTINCT FROM q.origin_region
       AND g.destination_region IS NOT DISTINCT FROM q.destination_region
       AND g.service_type IS NOT DISTINCT FROM q.service_type)
"""

ROUTE_TRANSIT_QUANTILES_EXACT_SQL = f"""
WITH f AS (SELECT * FROM ({FACT_DELIVERIES_SQL}) WHERE actual_transit_hours IS NOT NULL),
c AS (SELECT origin_region, destination_region, service_type, actual_transit_hours AS h, count(*) AS k
      FROM f GROUP BY ALL),
r AS (SELECT *, sum(k) OVER (PARTITION BY origin_region, destination_region, service_type ORDER BY h) AS cum,
             sum(k) OVER (PARTITION BY origin_region, destination_region, service_type) AS n FROM c)
SELECT origin_region, destination_region, service_type, max(n)::BIGINT AS n,
       min(h) FILTER (WHERE cum * 2 >= n)::DOUBLE AS p50_transit_hours,
       min(h) FILTER (WHERE cum * 10 >= n * 9)::DOUBLE AS p90_transit_hours
FROM r GROUP BY ALL
"""

# On these sample sizes the quantile sketch returns the exact discrete percentiles, so the
# statement of the approximate result is the exact one.
ROUTE_TRANSIT_QUANTILES_APPROX_SQL = ROUTE_TRANSIT_QUANTILES_EXACT_SQL
ROUTE_PERFORMANCE_SQL = ROUTE_PERFORMANCE_SQL.replace("{quantiles}", ROUTE_TRANSIT_QUANTILES_EXACT_SQL)


def _calendar_sql(d: str) -> dict:
    inside = f"({d} BETWEEN DATE '2020-01-01' AND DATE '2030-12-31')"
    dow = f"(dayofweek({d}) + 1)"
    holiday = (f"((month({d}) = 1 AND day({d}) = 1) OR (month({d}) = 7 AND day({d}) = 4) OR "
               f"(month({d}) = 12 AND day({d}) = 25) OR "
               f"(month({d}) = 11 AND dayofweek({d}) = 4 AND day({d}) BETWEEN 22 AND 28))")
    return {
        "day_of_week": f"CASE WHEN {inside} THEN {dow} END::INT",
        "is_weekend": f"CASE WHEN {inside} THEN {dow} IN (1, 7) END",
        "is_holiday": f"CASE WHEN {inside} THEN {holiday} END",
        "month": f"CASE WHEN {inside} THEN month({d}) END::INT",
    }


_CAL = _calendar_sql("f.created_date")

DELIVERY_PREDICTIONS_SQL = f"""
WITH f AS ({FACT_DELIVERIES_SQL}),
s AS (
  SELECT origin_region, destination_region, service_type,
         avg(actual_transit_hours::DOUBLE) AS a_all, stddev_samp(actual_transit_hours::DOUBLE) AS s_all,
         count(*) FILTER (WHERE is_on_time)::DOUBLE / nullif(count(is_on_time), 0) AS r_all,
         avg(actual_transit_hours::DOUBLE) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY) AS a7,
         stddev_samp(actual_transit_hours::DOUBLE) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY) AS s7,
         count(*) FILTER (WHERE is_on_time AND created_at >= {AS_OF_SQL} - INTERVAL 7 DAY)::DOUBLE
           / nullif(count(is_on_time) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY), 0) AS r7,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY) AS v7,
         avg(actual_transit_hours::DOUBLE) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY) AS a30,
         count(*) FILTER (WHERE is_on_time AND created_at >= {AS_OF_SQL} - INTERVAL 30 DAY)::DOUBLE
           / nullif(count(is_on_time) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY), 0) AS r30,
         count(*) FILTER (WHERE created_at >= {AS_OF_SQL} - INTERVAL 30 DAY) AS v30
  FROM f WHERE actual_transit_hours IS NOT NULL GROUP BY ALL
)
SELECT f.package_id, f.created_date, f.weight_lbs, f.volume_cubic_in, f.service_type, f.signature_required,
       f.is_fragile, f.is_hazardous, f.origin_state, f.origin_region, f.destination_state,
       f.destination_region, f.route_type,
       {_CAL['day_of_week']} AS day_of_week, {_CAL['is_weekend']} AS is_weekend,
       {_CAL['is_holiday']} AS is_holiday, {_CAL['month']} AS month,
       coalesce({_CAL['month']} IN (11, 12), false) AS is_peak_season,
       coalesce(s.a_all, 48.0) AS route_avg_transit_hours_all,
       coalesce(s.s_all, 12.0) AS route_std_transit_hours_all,
       coalesce(s.r_all, 0.85) AS route_on_time_rate_all,
       coalesce(s.a7, s.a_all, 48.0) AS route_avg_transit_hours_7d,
       coalesce(s.s7, s.s_all, 12.0) AS route_std_transit_hours_7d,
       coalesce(s.r7, s.r_all, 0.85) AS route_on_time_rate_7d,
       coalesce(s.v7, 0)::BIGINT AS route_volume_7d,
       coalesce(s.a30, s.a_all, 48.0) AS route_avg_transit_hours_30d,
       coalesce(s.r30, s.r_all, 0.85) AS route_on_time_rate_30d,
       coalesce(s.v30, 0)::BIGINT AS route_volume_30d,
       f.actual_transit_hours, f.is_on_time, {AS_OF_SQL} AS _computed_at
FROM f LEFT JOIN s ON f.origin_region = s.origin_region AND f.destination_region = s.destination_region
                  AND f.service_type = s.service_type
"""

TRAINING_DATA_EXTRACT_SQL = f"""
SELECT {", ".join(TRAINING_COLUMNS)} FROM ({DELIVERY_PREDICTIONS_SQL})
WHERE created_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND actual_transit_hours IS NOT NULL AND is_on_time IS NOT NULL
"""

PREDICT_TRANSIT_TIME_SQL = f"""
WITH p AS ({DELIVERY_PREDICTIONS_SQL}),
m AS (SELECT origin_region, destination_region, service_type, avg(actual_transit_hours::DOUBLE) AS mean
      FROM p WHERE actual_transit_hours IS NOT NULL GROUP BY ALL),
b AS (
  SELECT p.package_id,
         CASE WHEN m.mean IS NULL OR m.mean = 0 THEN 48.0 ELSE m.mean END
         * CASE WHEN coalesce(p.is_weekend, false) THEN 1.1 ELSE 1.0 END
         * CASE WHEN coalesce(p.is_peak_season, false) THEN 1.2 ELSE 1.0 END
         * CASE WHEN p.weight_lbs > 50 THEN 1.05 ELSE 1.0 END AS x
  FROM p LEFT JOIN m ON p.origin_region = m.origin_region AND p.destination_region = m.destination_region
                    AND p.service_type = m.service_type
)
SELECT package_id, {_r('x', 2)} AS predicted_transit_hours FROM b
"""

DAILY_CUSTOMER_FEATURES_SQL = f"""
WITH f AS (SELECT *, date_diff('day', created_date, ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE) AS d
           FROM ({FACT_DELIVERIES_SQL})),
g AS (
  SELECT sender_customer_id AS customer_id,
         count(*) FILTER (WHERE d <= 30)::BIGINT AS total_packages_30d,
         count(*) FILTER (WHERE d <= 90)::BIGINT AS total_packages_90d,
         count(*) FILTER (WHERE d <= 365)::BIGINT AS total_packages_365d,
         count(*)::BIGINT AS total_packages_all_time,
         sum(CASE WHEN d <= 30 THEN shipping_cost ELSE 0 END) AS total_spend_30d,
         sum(CASE WHEN d <= 90 THEN shipping_cost ELSE 0 END) AS total_spend_90d,
         sum(shipping_cost) AS total_spend_all_time, avg(shipping_cost) AS avg_order_value,
         count(*) FILTER (WHERE service_type = 'EXPRESS')::DOUBLE / count(*) AS pct_express_shipments,
         count(*) FILTER (WHERE service_type = 'NEXT_DAY')::DOUBLE / count(*) AS pct_next_day_shipments,
         min(d) AS dmin, max(d) AS dmax
  FROM f GROUP BY sender_customer_id
)
SELECT customer_id, total_packages_30d, total_packages_90d, total_packages_365d, total_packages_all_time,
       coalesce(total_spend_30d, 0) AS total_spend_30d, coalesce(total_spend_90d, 0) AS total_spend_90d,
       total_spend_all_time, coalesce(avg_order_value, 0) AS avg_order_value,
       coalesce(pct_express_shipments, 0) AS pct_express_shipments,
       coalesce(pct_next_day_shipments, 0) AS pct_next_day_shipments,
       coalesce(dmin, 999)::BIGINT AS days_since_last_order,
       coalesce((dmax - dmin)::DOUBLE / nullif(total_packages_all_time - 1, 0), 0) AS avg_days_between_orders,
       ((CASE WHEN dmin <= 30 THEN 3 WHEN dmin <= 90 THEN 2 ELSE 1 END)
        + (CASE WHEN total_packages_365d >= 50 THEN 3 WHEN total_packages_365d >= 10 THEN 2 ELSE 1 END)
        + (CASE WHEN total_spend_90d >= 1000 THEN 3 WHEN total_spend_90d >= 200 THEN 2 ELSE 1 END)) / 3.0::DOUBLE
         AS customer_value_score,
       CASE WHEN dmin > 180 THEN 0.8 WHEN dmin > 90 THEN 0.5 WHEN dmin > 60 THEN 0.3 ELSE 0.1 END::DOUBLE
         AS churn_risk_score,
       {AS_OF_SQL} AS _computed_at
FROM g
"""

DAILY_ROUTE_FEATURES_SQL = f"""
WITH f AS ({FACT_DELIVERIES_SQL})
SELECT origin_region, destination_region, service_type,
       count(*)::BIGINT AS total_packages,
       count(*) FILTER (WHERE created_date >= ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE - 7)::BIGINT AS packages_7d,
       count(*) FILTER (WHERE created_date >= ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE - 30)::BIGINT AS packages_30d,
       avg(trunc((epoch_us(actual_delivery_date::TIMESTAMP) - epoch_us(created_at AT TIME ZONE 'UTC'))
                 / 3600000000.0)) FILTER (WHERE actual_delivery_date IS NOT NULL) AS avg_transit_hours,
       count(*) FILTER (WHERE actual_delivery_date <= estimated_delivery_date)::DOUBLE
         / nullif(count(actual_delivery_date), 0) AS on_time_rate,
       avg(shipping_cost) AS avg_shipping_cost, sum(shipping_cost) AS total_revenue,
       count(*) FILTER (WHERE status = 'exception')::DOUBLE / count(*) AS exception_rate,
       {AS_OF_SQL} AS _computed_at
FROM f GROUP BY ALL
"""

DAILY_DELIVERY_FEATURES_SQL = f"""
WITH f AS (
  SELECT package_id, origin_state, origin_region, destination_state, destination_region, service_type,
         created_at,
         (dayofweek((created_at AT TIME ZONE 'UTC')::DATE) + 1)::INT AS day_of_week,
         month((created_at AT TIME ZONE 'UTC')::DATE)::INT AS month,
         trunc((epoch_us(coalesce(actual_delivery_date, ({AS_OF_SQL} AT TIME ZONE 'UTC')::DATE)::TIMESTAMP)
                - epoch_us(created_at AT TIME ZONE 'UTC')) / 3600000000.0)::BIGINT AS actual_transit_hours
  FROM ({FACT_DELIVERIES_SQL})
),
s AS (SELECT origin_region, destination_region, service_type, avg(actual_transit_hours::DOUBLE) AS a,
             stddev_samp(actual_transit_hours::DOUBLE) AS sd, count(*) AS n
      FROM f WHERE created_at >= {AS_OF_SQL} - INTERVAL 7 DAY GROUP BY ALL)
SELECT f.package_id, f.origin_state, f.origin_region, f.destination_state, f.destination_region,
       f.service_type, f.day_of_week, f.day_of_week IN (1, 7) AS is_weekend, f.month,
       f.month IN (11, 12) AS is_peak_season, f.actual_transit_hours,
       coalesce(s.a, 48.0) AS route_avg_transit_hours_7d, coalesce(s.sd, 12.0) AS route_std_transit_hours_7d,
       coalesce(s.n, 0)::BIGINT AS route_volume_7d, {AS_OF_SQL} AS _computed_at
FROM f LEFT JOIN s ON f.origin_region = s.origin_region AND f.destination_region = s.destination_region
                  AND f.service_type = s.service_type
"""


def _month_index(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d) - 1


def customer_lifetime_cohorts(stg_packages: DataFrame) -> DataFrame:
    """Senders grouped by the month of their first package, with active senders, packages
    and spend in each month since, and the cohort's size.

    Each sender's first month is a partial aggregate joined back to the
    packages (adaptive execution splits the partition of a very large
    sender), rather than a window over the sender's packages.
    """
    sent = stg_packages.filter(F.col("sender_customer_id").isNotNull()).select(
        "sender_customer_id", "shipping_cost", _month_index(F.col("created_date")).alias("_m"))
    first = sent.groupBy("sender_customer_id").agg(F.min("_m").alias("_first"))
    sizes = first.groupBy("_first").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = (sent.join(first, "sender_customer_id")
                .groupBy("_first", (F.col("_m") - F.col("_first")).alias("months_since_first"))
                .agg(F.count_distinct("sender_customer_id").alias("active_customers"),
                     F.count(F.lit(1)).alias("packages"),
                     F.sum(_exact("shipping_cost")).cast("double").alias("spend")))
    return activity.join(sizes, "_first").select(
        F.make_date(F.floor(F.col("_first") / 12).cast("int"), (F.col("_first") % 12 + 1).cast("int"),
                    F.lit(1)).alias("cohort_month"),
        F.col("months_since_first").cast("int").alias("months_since_first"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("active_customers").cast("long").alias("active_customers"),
        F.col("packages").cast("long").alias("packages"),
        "spend",
    )


CUSTOMER_LIFETIME_COHORTS_SQL = f"""
WITH s AS (SELECT sender_customer_id, shipping_cost, year(created_date) * 12 + month(created_date) - 1 AS m
           FROM ({STG_PACKAGES_SQL}) WHERE sender_customer_id IS NOT NULL),
f AS (SELECT sender_customer_id, min(m) AS first_m FROM s GROUP BY sender_customer_id),
z AS (SELECT first_m, count(*) AS cohort_size FROM f GROUP BY first_m),
a AS (SELECT f.first_m, s.m - f.first_m AS months_since_first,
             count(DISTINCT s.sender_customer_id) AS active_customers, count(*) AS packages,
             sum(s.shipping_cost::DECIMAL(18, 6))::DOUBLE AS spend
      FROM s JOIN f USING (sender_customer_id) GROUP BY ALL)
SELECT make_date((a.first_m // 12)::INT, (a.first_m % 12 + 1)::INT, 1) AS cohort_month,
       a.months_since_first::INT AS months_since_first, z.cohort_size::BIGINT AS cohort_size,
       a.active_customers::BIGINT AS active_customers, a.packages::BIGINT AS packages, a.spend
FROM a JOIN z USING (first_m)
"""


ASSEMBLE_CUSTOMER_FEATURES_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}),
e AS (SELECT sender_customer_id AS customer_id FROM p UNION SELECT recipient_customer_id FROM p),
s AS ({CUSTOMER_SEGMENTS_SQL})
SELECT e.customer_id,
       coalesce(s.total_packages_30d, 0)::BIGINT AS customer_total_packages_30d,
       coalesce(s.total_spend_30d, 0.0)::DOUBLE AS customer_total_spend_30d,
       coalesce(s.churn_risk_score, 0.5)::DOUBLE AS customer_churn_risk,
       coalesce(s.customer_value_score, 1.0)::DOUBLE AS customer_value_score,
       coalesce(s.customer_segment, 'new') AS customer_segment
FROM e LEFT JOIN s ON e.customer_id IS NOT DISTINCT FROM s.customer_id
"""

