"""A model of transit hours that is fitted to past deliveries, stored and used on new packages.

Features are only what is known when a package is created: its lane, weight,
handling and the time of creation.  The lane enters as the mean hours of its
past deliveries; the other features correct that mean.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.pipeline import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import utc_date, utc_hour
from parcelkit.plans.features import LANE, _lane_join
from parcelkit.sources.store import path_exists

DEFAULT_HOURS = 48.0

# Heavier parcels count as this heavy, so that a wrong weight cannot carry a prediction away.
GREATEST_WEIGHT = 2000.0
FLAGS = ["signature_required", "is_fragile", "is_hazardous"]


def known_at_creation(packages: DataFrame) -> DataFrame:
    """package_id and the model's features, none of them null; a lane with a missing part has no name."""
    day = F.dayofweek(utc_date("created_at"))
    weight = F.nanvl(F.coalesce("weight_lbs", F.lit(0.0)), F.lit(0.0))
    return packages.select(
        "package_id", "actual_transit_hours",
        F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LANE]), F.to_json(F.struct(*LANE))).alias("lane"),
        F.log1p(F.least(F.greatest(weight, F.lit(0.0)), F.lit(GREATEST_WEIGHT))).alias("log_weight"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in FLAGS],
        *[(day == d).cast("double").alias(f"day_{d}") for d in range(2, 8)],
        (F.month(utc_date("created_at")).isin(11, 12)).cast("double").alias("peak_season"),
        utc_hour("created_at").cast("double").alias("hour"),
    )


def fit(deliveries: DataFrame, path: str) -> None:
    """Fit the model to past deliveries and store it at ``path``; without any, nothing is stored."""
    rows = known_at_creation(deliveries).where("actual_transit_hours is not null").withColumn(
        "hours", F.col("actual_transit_hours").cast("double"))
    if rows.isEmpty():
        return
    others = ["log_weight", *FLAGS, *[f"day_{d}" for d in range(2, 8)], "peak_season", "hour"]
    model = Pipeline(stages=[
        StringIndexer(inputCol="lane", outputCol="lane_index", handleInvalid="keep"),
        TargetEncoder(inputCols=["lane_index"], outputCols=["lane_hours"], labelCol="hours", targetType="continuous",
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["lane_hours", *others], outputCol="features"),
        LinearRegression(labelCol="hours", predictionCol="predicted", regParam=0.01),
    ]).fit(rows)
    model.write().save(path)


def predict(packages: DataFrame, path: str) -> DataFrame:
    """package_id and predicted_transit_hours of every package by the model stored at ``path``;
    48 hours if none is stored."""
    known = known_at_creation(packages).drop("actual_transit_hours")
    if not path_exists(packages.sparkSession, path):
        return known.select("package_id", F.lit(DEFAULT_HOURS).alias("predicted_transit_hours"))
    scored = PipelineModel.load(path).transform(known)
    return scored.select("package_id", F.greatest("predicted", F.lit(0.0)).alias("predicted_transit_hours"))


def compare(upcoming: DataFrame, past: DataFrame, path: str) -> DataFrame:
    """Predictions beside the mean hours of the lane's past deliveries (48 without any) and,
    where a package has arrived, its actual hours."""
    lanes = past.groupBy(*LANE).agg(F.avg("actual_transit_hours").alias("_lane_hours"))
    arrived = F.when(F.col("delivered_at").isNotNull(), F.col("actual_transit_hours"))
    return _lane_join(upcoming, lanes).join(predict(upcoming, path), "package_id").select(
        "package_id", arrived.alias("actual_transit_hours"),
        F.coalesce("_lane_hours", F.lit(DEFAULT_HOURS)).alias("baseline_transit_hours"), "predicted_transit_hours")
