"""Boundary tests of the business ladders and formulas on small rows built here."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from parcelkit.functions.columns import round_half_away, whole_hours
from parcelkit.plans import features, staging, warehouse

AS_OF = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _metrics(spark, rows):
    schema = ("customer_id string, customer_type string, tier string, packages_sent_30d long, "
              "packages_sent_90d long, lifetime_packages_sent long, spend_30d double, spend_90d double, "
              "lifetime_spend double, avg_order_value double, pct_express double, pct_next_day double, "
              "pct_ground double, on_time_rate double, avg_days_between_orders double, "
              "days_since_last_order long")
    return spark.createDataFrame(rows, schema)


def _row(cid, n90=0, s90=0.0, life_n=0, life_s=0.0, r=None, express=0.0, next_day=0.0):
    return (cid, "business", "gold", 0, n90, life_n, 0.0, s90, life_s, 0.0, express, next_day, 0.0, None,
            None, r)


def test_segment_ladder_reaches_every_segment(spark):
    rows = [
        _row("champion", n90=20, life_s=10000.0, life_n=30, r=5),
        _row("loyal", life_s=5000.0, life_n=10, r=30),
        _row("potential", s90=1000.0, life_n=5, r=60),
        _row("recent", life_n=2, r=30),
        _row("at_risk", life_s=1000.0, life_n=5, r=91),
        _row("lost", life_n=5, r=181),
        _row("new", life_n=1, r=100),
        _row("regular", life_n=3, r=100),
        _row("never", life_n=0, r=None),
    ]
    out = {r.customer_id: r for r in features.customer_segments(_metrics(spark, rows), AS_OF).collect()}
    assert out["champion"].customer_segment == "champion"
    assert out["loyal"].customer_segment == "loyal"
    assert out["potential"].customer_segment == "potential_loyalist"
    assert out["recent"].customer_segment == "recent"
    assert out["at_risk"].customer_segment == "at_risk"
    assert out["lost"].customer_segment == "lost"
    assert out["new"].customer_segment == "new"
    assert out["regular"].customer_segment == "regular"
    # NULL recency fails every comparison and falls to the volume rule.
    assert out["never"].customer_segment == "new"
    assert out["never"].churn_risk_score == pytest.approx(0.9)


@pytest.mark.parametrize("recency,churn", [(None, 0.9), (200, 0.85), (100, 0.6), (70, 0.4), (45, 0.2),
                                           (15, 0.05), (30, 0.05), (31, 0.2), (180, 0.6), (181, 0.85)])
def test_churn_ladder(spark, recency, churn):
    out = features.customer_segments(_metrics(spark, [_row("c", life_n=2, r=recency)]), AS_OF).first()
    assert out.churn_risk_score == pytest.approx(churn)


@pytest.mark.parametrize("r,n90,s90,score", [(7, 50, 5000.0, 5.0), (8, 49, 4999.0, 4.0),
                                             (181, 0, 0.0, 1.0), (90, 10, 500.0, 3.0), (180, 3, 100.0, 2.0)])
def test_value_score_points(spark, r, n90, s90, score):
    out = features.customer_segments(_metrics(spark, [_row("c", n90=n90, s90=s90, life_n=n90, r=r)]), AS_OF).first()
    assert out.customer_value_score == pytest.approx(score)


def test_preferred_tier(spark):
    rows = [_row("a", next_day=0.5, express=0.9), _row("b", express=0.3), _row("c", express=0.29)]
    out = {r.customer_id: r.preferred_service_tier
           for r in features.customer_segments(_metrics(spark, rows), AS_OF).collect()}
    assert out == {"a": "premium", "b": "express_preferred", "c": "standard"}


def test_daily_rfm_known_vectors(spark):
    # (days since last order, 365-day packages, 90-day spend) -> score on the 1-3 scale.
    vectors = [(10, 60, 2000.0, 3.0), (45, 20, 500.0, 2.0), (100, 5, 50.0, 1.0)]
    rows = []
    for i, (days, n, spend, _) in enumerate(vectors):
        created = date(2025, 1, 1).toordinal() - days
        for k in range(n):
            rows.append((f"c{i}", date.fromordinal(created), spend / n if k < n else 0.0, "GROUND"))
    fact = spark.createDataFrame(rows, "sender_customer_id string, created_date date, shipping_cost double, "
                                       "service_type string")
    out = {r.customer_id: r for r in features.daily_customer_features(fact, AS_OF).collect()}
    for i, (days, _, _, score) in enumerate(vectors):
        assert out[f"c{i}"].customer_value_score == pytest.approx(score)
        assert out[f"c{i}"].days_since_last_order == days


def test_whole_hours_truncate_toward_zero(spark):
    df = spark.createDataFrame([
        (datetime(2024, 6, 15, 10, 59, tzinfo=timezone.utc), datetime(2024, 6, 15, 11, 1, tzinfo=timezone.utc)),
        (datetime(2024, 6, 15, 10, 0, tzinfo=timezone.utc), datetime(2024, 6, 18, 14, 0, tzinfo=timezone.utc)),
        (datetime(2024, 6, 15, 12, 0, tzinfo=timezone.utc), datetime(2024, 6, 15, 10, 30, tzinfo=timezone.utc)),
        (None, datetime(2024, 6, 15, 10, 30, tzinfo=timezone.utc)),
    ], "a timestamp, b timestamp")
    assert [r.h for r in df.select(whole_hours("a", "b").alias("h")).collect()] == [0, 76, -1, None]


def test_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.5,), (-2.5,), (1.25,), (None,)], "x double")
    assert [r.y for r in df.select(round_half_away("x", 0).alias("y")).collect()] == [3.0, -3.0, 1.0, None]


def test_calendar_dimension(spark):
    cal = warehouse.dim_date(spark)
    assert cal.count() == 4018
    days = {r.full_date: r for r in cal.filter(F.year("full_date") == 2024).collect()}
    assert days[date(2024, 11, 28)].is_holiday and not days[date(2024, 11, 21)].is_holiday
    assert days[date(2024, 7, 4)].is_holiday and days[date(2024, 12, 25)].is_holiday
    assert days[date(2024, 6, 16)].day_of_week == 1 and days[date(2024, 6, 16)].is_weekend
    assert days[date(2024, 6, 17)].date_key == 20240617


def test_staging_folds_case_and_dedups(spark):
    t0 = datetime(2024, 6, 15, 10, 30, tzinfo=timezone.utc)
    later = datetime(2024, 6, 16, tzinfo=timezone.utc)
    cols = ("package_id string, tracking_number string, sender_customer_id string, recipient_customer_id string, "
            "origin_location_id string, destination_location_id string, weight_lbs double, length_in double, "
            "width_in double, height_in double, volume_cubic_in double, service_type string, "
            "created_at timestamp, estimated_delivery_date date, actual_delivery_date date, status string, "
            "shipping_cost double, declared_value double, signature_required boolean, is_fragile boolean, "
            "is_hazardous boolean, special_instructions string, _loaded_at timestamp")
    base = ["T", "C1", "C2", "L1", "L2", 5.5, 10.0, 8.0, 6.0, None, " Ground ", t0, date(2024, 6, 20),
            date(2024, 6, 19), " DELIVERED", 12.5, None, None, None, None, None]
    raw = spark.createDataFrame([
        tuple(["P1"] + base + [later]),
        tuple(["P1"] + base[:14] + ["in_transit"] + base[15:] + [None]),
        tuple([None] + base + [later]),
        tuple(["P2"] + base[:5] + [None, None, None, None, None, "express", t0, date(2024, 6, 20), None,
                                   "in_transit", None, None, None, None, None, None] + [None]),
    ], cols)
    out = {r.package_id: r for r in staging.stg_packages(raw, AS_OF).collect()}
    assert set(out) == {"P1", "P2"}
    p1, p2 = out["P1"], out["P2"]
    assert (p1.service_type, p1.status, p1.volume_cubic_in, p1.is_on_time, p1.transit_days) == \
        ("GROUND", "delivered", 480.0, True, 4)
    assert (p2.service_type, p2.weight_lbs, p2.volume_cubic_in, p2.shipping_cost, p2.is_on_time) == \
        ("EXPRESS", 0.0, 0.0, 0.0, None)
    assert p2.transit_days == (date(2025, 1, 1) - date(2024, 6, 15)).days


def test_day_split_lag_equals_plain_lag(spark):
    from pyspark.sql import Window

    from parcelkit.operators.relational import previous_timestamp_by_day

    def ts(d, h, m=0):
        return datetime(2024, 6, d, h, m, tzinfo=timezone.utc)

    rows = [("e1", "p1", ts(1, 23, 59)), ("e2", "p1", ts(2, 0, 1)), ("e3", "p1", ts(2, 0, 1)),
            ("e4", "p1", None), ("e5", "p1", ts(5, 12)), ("e0", "p1", ts(5, 12)), (None, "p1", ts(5, 13)),
            ("e6", None, ts(3, 1)), ("e7", None, ts(4, 1)), ("e8", None, None), ("e9", "p2", ts(9, 9))]
    df = spark.createDataFrame(rows, "event_id string, package_id string, event_timestamp timestamp")
    split = previous_timestamp_by_day(df, "package_id", "event_timestamp", "prev", "event_id")
    w = Window.partitionBy("package_id").orderBy(F.col("event_timestamp").asc_nulls_first(),
                                                 F.col("event_id").asc_nulls_first())
    plain = df.withColumn("prev", F.lag("event_timestamp").over(w))
    key = ["event_id", "package_id", "event_timestamp", "prev"]
    assert sorted(map(tuple, split.select(*key).collect()), key=repr) == \
        sorted(map(tuple, plain.select(*key).collect()), key=repr)
