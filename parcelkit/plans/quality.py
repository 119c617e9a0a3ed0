"""Data-quality jobs: graded health checks, expectation suites, freshness and model tests."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelkit.functions import lookups
from parcelkit.functions.columns import count_where, ts_literal, whole_hours
from parcelkit.operators import checks
from parcelkit.operators.relational import combine_scalars, orphans
from parcelkit.plans.features import CUSTOMER_SEGMENTS_SQL, DELIVERY_PREDICTIONS_SQL, ROUTE_PERFORMANCE_SQL
from parcelkit.plans.staging import (
    AS_OF_SQL,
    STG_CUSTOMERS_SQL,
    STG_DRIVERS_SQL,
    STG_LOCATIONS_SQL,
    STG_PACKAGES_SQL,
    STG_TRACKING_EVENTS_SQL,
    STG_VEHICLES_SQL,
)
from parcelkit.plans.warehouse import (
    CUSTOMER_METRICS_SQL,
    DELIVERIES_ENRICHED_SQL,
    DIM_CUSTOMERS_SQL,
    DIM_DRIVERS_SQL,
    DIM_LOCATIONS_SQL,
    FACT_DELIVERIES_SQL,
    FACT_TRACKING_EVENTS_SQL,
)
from parcelkit.settings import DEFAULT_AS_OF


def _grade(failing: F.Column, grade: str = "FAIL") -> F.Column:
    return F.when(failing, grade).otherwise("PASS")


def packages_quality(stg_packages: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                     transformed_at: datetime | None = None) -> DataFrame:
    """One graded row of package health: emptiness, NULL and repeated keys, negative
    weights, unknown services and staleness of the staging run."""
    transformed_at = as_of if transformed_at is None else transformed_at
    stats = stg_packages.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("sender_customer_id").isNull()).alias("null_sender"),
        count_where(F.col("recipient_customer_id").isNull()).alias("null_recipient"),
        count_where(F.col("shipping_cost") < 0).alias("negative_cost"),
        count_where(F.col("package_id").isNull()).alias("_null_pk"),
        F.count_distinct("package_id").alias("_distinct"),
        count_where(F.col("weight_lbs") < 0).alias("_negative_weight"),
        count_where(F.col("service_type").isNotNull()
                    & ~F.col("service_type").isin(lookups.SERVICE_TYPES)).alias("_bad_service"),
    )
    stale = whole_hours(ts_literal(transformed_at), ts_literal(as_of)) > 24
    return stats.select(
        F.lit("stg_packages").alias("table_name"),
        "total_rows", "null_sender", "null_recipient", "negative_cost",
        _grade(F.col("total_rows") == 0).alias("row_count_check"),
        _grade(F.col("_null_pk") > 0).alias("null_pk_check"),
        _grade(F.col("total_rows") != F.col("_distinct")).alias("uniqueness_check"),
        _grade(F.col("_negative_weight") > 0).alias("weight_check"),
        _grade(F.col("_bad_service") > 0, "WARN").alias("service_type_check"),
        _grade(stale, "WARN").alias("freshness_check"),
    )


PACKAGES_QUALITY_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL})
SELECT 'stg_packages' AS table_name,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE sender_customer_id IS NULL)::BIGINT AS null_sender,
       count(*) FILTER (WHERE recipient_customer_id IS NULL)::BIGINT AS null_recipient,
       count(*) FILTER (WHERE shipping_cost < 0)::BIGINT AS negative_cost,
       CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS row_count_check,
       CASE WHEN count(*) FILTER (WHERE package_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_pk_check,
       CASE WHEN count(*) != count(DISTINCT package_id) THEN 'FAIL' ELSE 'PASS' END AS uniqueness_check,
       CASE WHEN count(*) FILTER (WHERE weight_lbs < 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS weight_check,
       CASE WHEN count(*) FILTER (WHERE service_type NOT IN ('GROUND', 'EXPRESS', 'NEXT_DAY', 'FREIGHT')) > 0
            THEN 'WARN' ELSE 'PASS' END AS service_type_check,
       'PASS' AS freshness_check
FROM p
"""


def events_quality(stg_events: DataFrame) -> DataFrame:
    """One graded row of scan health: emptiness, NULL and repeated keys, NULL timestamps."""
    stats = stg_events.agg(
        F.count(F.lit(1)).alias("total_rows"),
        count_where(F.col("package_id").isNull()).alias("null_package_id"),
        count_where(F.col("event_timestamp").isNull()).alias("null_timestamp"),
        count_where(F.col("event_id").isNull()).alias("_null_pk"),
        F.count_distinct("event_id").alias("_distinct"),
    )
    return stats.select(
        F.lit("stg_tracking_events").alias("table_name"),
        "total_rows", "null_package_id", "null_timestamp",
        _grade(F.col("total_rows") == 0).alias("row_count_check"),
        _grade(F.col("_null_pk") > 0).alias("null_pk_check"),
        _grade(F.col("total_rows") != F.col("_distinct")).alias("uniqueness_check"),
        _grade(F.col("null_timestamp") > 0).alias("timestamp_check"),
    )


EVENTS_QUALITY_SQL = f"""
WITH e AS ({STG_TRACKING_EVENTS_SQL})
SELECT 'stg_tracking_events' AS table_name,
       count(*)::BIGINT AS total_rows,
       count(*) FILTER (WHERE package_id IS NULL)::BIGINT AS null_package_id,
       count(*) FILTER (WHERE event_timestamp IS NULL)::BIGINT AS null_timestamp,
       CASE WHEN count(*) = 0 THEN 'FAIL' ELSE 'PASS' END AS row_count_check,
       CASE WHEN count(*) FILTER (WHERE event_id IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS null_pk_check,
       CASE WHEN count(*) != count(DISTINCT event_id) THEN 'FAIL' ELSE 'PASS' END AS uniqueness_check,
       CASE WHEN count(*) FILTER (WHERE event_timestamp IS NULL) > 0 THEN 'FAIL' ELSE 'PASS' END AS timestamp_check
FROM e
"""


def referential_integrity(stg_packages: DataFrame, stg_customers: DataFrame,
                          stg_events: DataFrame) -> DataFrame:
    """Staged packages with an unknown (or NULL) sender and staged scans of unknown (or NULL)
    packages, with an overall warning flag."""
    orphan_packages = orphans(stg_packages, "sender_customer_id", stg_customers, "customer_id") \
        .agg(F.count(F.lit(1)).alias("orphan_packages"))
    orphan_events = orphans(stg_events, "package_id", stg_packages, "package_id") \
        .agg(F.count(F.lit(1)).alias("orphan_events"))
    both = combine_scalars(orphan_packages, orphan_events)
    return both.select(
        F.lit("referential_integrity").alias("check_type"),
        "orphan_packages", "orphan_events",
        F.when((F.col("orphan_packages") > 0) | (F.col("orphan_events") > 0), "WARN")
        .otherwise("PASS").alias("overall_status"),
    )


REFERENTIAL_INTEGRITY_SQL = f"""
WITH p AS ({STG_PACKAGES_SQL}), c AS ({STG_CUSTOMERS_SQL}), e AS ({STG_TRACKING_EVENTS_SQL}),
op AS (SELECT count(*)::BIGINT AS n FROM p WHERE NOT EXISTS
         (SELECT 1 FROM c WHERE c.customer_id = p.sender_customer_id)),
oe AS (SELECT count(*)::BIGINT AS n FROM e WHERE NOT EXISTS
         (SELECT 1 FROM p WHERE p.package_id = e.package_id))
SELECT 'referential_integrity' AS check_type, op.n AS orphan_packages, oe.n AS orphan_events,
       CASE WHEN op.n > 0 OR oe.n > 0 THEN 'WARN' ELSE 'PASS' END AS overall_status
FROM op, oe
"""

PACKAGE_GRADES = ["row_count_check", "null_pk_check", "uniqueness_check", "weight_check",
                  "service_type_check", "freshness_check"]
EVENT_GRADES = ["row_count_check", "null_pk_check", "uniqueness_check", "timestamp_check"]


def quality_report(packages_result: DataFrame, events_result: DataFrame, integrity_result: DataFrame,
                   as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One overall status record from the eleven grades of a run."""
    grades = combine_scalars(
        packages_result.select(*[F.col(g).alias(f"p_{g}") for g in PACKAGE_GRADES]),
        events_result.select(*[F.col(g).alias(f"e_{g}") for g in EVENT_GRADES]),
        integrity_result.select(F.col("overall_status").alias("r_overall_status")),
    )
    cols = [f"p_{g}" for g in PACKAGE_GRADES] + [f"e_{g}" for g in EVENT_GRADES] + ["r_overall_status"]
    failed = sum((F.when(F.col(c) == "FAIL", 1).otherwise(0) for c in cols), F.lit(0))
    warned = sum((F.when(F.col(c) == "WARN", 1).otherwise(0) for c in cols), F.lit(0))
    return grades.select(
        ts_literal(as_of).alias("reported_at"),
        F.lit(len(cols)).cast("long").alias("checks_total"),
        failed.cast("long").alias("checks_failed"),
        warned.cast("long").alias("checks_warned"),
        (failed == 0).alias("checks_passed"),
        F.lit("completed").alias("status"),
    )


def report_json(report: DataFrame) -> DataFrame:
    """The report as one JSON text record, ready to publish."""
    return report.select(F.to_json(F.struct(*report.columns)).alias("message"))


def source_freshness(raw_tables: dict[str, DataFrame], as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Age of the newest load per raw table, graded against its warn and error hours."""
    parts = []
    for name, (warn, error) in lookups.FRESHNESS_HOURS.items():
        parts.append(raw_tables[name].agg(F.max("_loaded_at").alias("last_loaded_at")).select(
            F.lit(name).alias("table_name"), "last_loaded_at",
            F.lit(warn).cast("long").alias("warn_after_hours"),
            F.lit(error).cast("long").alias("error_after_hours")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    age = whole_hours(F.col("last_loaded_at"), ts_literal(as_of))
    return out.select(
        "table_name", "last_loaded_at", age.alias("age_hours"), "warn_after_hours", "error_after_hours",
        F.when(age.isNull() | (age > F.col("error_after_hours")), "error")
        .when(age > F.col("warn_after_hours"), "warn").otherwise("pass").alias("status"),
    )


SOURCE_FRESHNESS_SQL = f"""
WITH t AS (
  SELECT 'packages' AS table_name, max(_loaded_at) AS last_loaded_at, 12 AS w, 24 AS e FROM packages
  UNION ALL SELECT 'tracking_events', max(_loaded_at), 2, 6 FROM tracking_events
  UNION ALL SELECT 'customers', max(_loaded_at), 24, 48 FROM customers
  UNION ALL SELECT 'locations', max(_loaded_at), 24, 48 FROM locations
)
SELECT table_name, last_loaded_at,
       trunc((epoch_us({AS_OF_SQL}) - epoch_us(last_loaded_at)) / 3600000000.0)::BIGINT AS age_hours,
       w::BIGINT AS warn_after_hours, e::BIGINT AS error_after_hours,
       CASE WHEN last_loaded_at IS NULL THEN 'error'
            WHEN trunc((epoch_us({AS_OF_SQL}) - epoch_us(last_loaded_at)) / 3600000000.0) > e THEN 'error'
            WHEN trunc((epoch_us({AS_OF_SQL}) - epoch_us(last_loaded_at)) / 3600000000.0) > w THEN 'warn'
            ELSE 'pass' END AS status
FROM t
"""


def packages_expectation_suite(raw_packages: DataFrame) -> DataFrame:
    """The 12 declared expectations of the raw package table, one result row each."""
    row_checks = [
        checks.row_count_between(1, 10_000_000),
        checks.column_exists(raw_packages, "package_id"),
        checks.not_null("package_id"),
        checks.not_null("tracking_number"),
        checks.not_null("sender_customer_id"),
        checks.not_null("recipient_customer_id"),
        checks.not_null("service_type"),
        checks.in_set("service_type", lookups.SERVICE_TYPES),
        checks.in_set("status", lookups.PACKAGE_STATUSES),
        checks.between("weight_lbs", 0, 10_000),
        checks.between("shipping_cost", 0, 100_000),
    ]
    return checks.union_results([
        checks.run_row_checks(raw_packages, "packages", row_checks, "error"),
        checks.unique(raw_packages, "packages", "package_id", "error"),
    ])


def events_expectation_suite(raw_events: DataFrame) -> DataFrame:
    """The 8 declared expectations of the raw scan table, one result row each."""
    row_checks = [
        checks.row_count_between(1, 100_000_000),
        checks.column_exists(raw_events, "event_id"),
        checks.not_null("event_id"),
        checks.not_null("package_id"),
        checks.not_null("event_type"),
        checks.not_null("event_timestamp"),
        checks.in_set("event_type", lookups.KNOWN_SCAN_TYPES),
    ]
    return checks.union_results([
        checks.run_row_checks(raw_events, "tracking_events", row_checks, "error"),
        checks.unique(raw_events, "tracking_events", "event_id", "error"),
    ])


def _suite_sql(table: str, severity: str, parts: list[tuple[str, str | None, str, str]]) -> str:
    selects = [
        f"SELECT '{table}' AS table_name, '{chk}' AS \"check\", {('NULL' if col is None else repr(col))} AS \"column\", "
        f"({failed})::BIGINT AS failed, ({total})::BIGINT AS total, '{severity}' AS severity"
        for chk, col, failed, total in parts
    ]
    body = "\nUNION ALL ".join(selects)
    return (f"SELECT *, CASE WHEN failed = 0 THEN 'pass' ELSE 'fail' END AS status FROM (\n{body}\n)")


def _sql_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _unique_sql(table: str, column: str) -> tuple[str, str]:
    failed = (f"SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM {table} "
              f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1)")
    total = f"SELECT count({column}) FROM {table}"
    return failed, total


PACKAGES_EXPECTATION_SUITE_SQL = _suite_sql("packages", "error", [
    ("row_count", None, "SELECT CASE WHEN count(*) BETWEEN 1 AND 10000000 THEN 0 ELSE 1 END FROM packages", "1"),
    ("column_exists", "package_id", "0", "1"),
    ("unique", "package_id", *_unique_sql("packages", "package_id")),
    *[("not_null", c, f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM packages", "SELECT count(*) FROM packages")
      for c in ["package_id", "tracking_number", "sender_customer_id", "recipient_customer_id", "service_type"]],
    ("in_set", "service_type",
     f"SELECT count(*) FILTER (WHERE service_type NOT IN ({_sql_list(lookups.SERVICE_TYPES)})) FROM packages",
     "SELECT count(service_type) FROM packages"),
    ("in_set", "status",
     f"SELECT count(*) FILTER (WHERE status NOT IN ({_sql_list(lookups.PACKAGE_STATUSES)})) FROM packages",
     "SELECT count(status) FROM packages"),
    ("between", "weight_lbs", "SELECT count(*) FILTER (WHERE weight_lbs NOT BETWEEN 0 AND 10000) FROM packages",
     "SELECT count(weight_lbs) FROM packages"),
    ("between", "shipping_cost",
     "SELECT count(*) FILTER (WHERE shipping_cost NOT BETWEEN 0 AND 100000) FROM packages",
     "SELECT count(shipping_cost) FROM packages"),
])

EVENTS_EXPECTATION_SUITE_SQL = _suite_sql("tracking_events", "error", [
    ("row_count", None,
     "SELECT CASE WHEN count(*) BETWEEN 1 AND 100000000 THEN 0 ELSE 1 END FROM tracking_events", "1"),
    ("column_exists", "event_id", "0", "1"),
    ("unique", "event_id", *_unique_sql("tracking_events", "event_id")),
    *[("not_null", c, f"SELECT count(*) FILTER (WHERE {c} IS NULL) FROM tracking_events",
       "SELECT count(*) FROM tracking_events")
      for c in ["event_id", "package_id", "event_type", "event_timestamp"]],
    ("in_set", "event_type",
     f"SELECT count(*) FILTER (WHERE event_type NOT IN ({_sql_list(lookups.KNOWN_SCAN_TYPES)})) FROM tracking_events",
     "SELECT count(event_type) FROM tracking_events"),
])


def contact_field_checks(raw_customers: DataFrame, states: DataFrame) -> DataFrame:
    """E-mail format and US state code checks of raw customers (severity warn)."""
    codes = F.broadcast(states.select(F.col("state_code").alias("_state_code")).distinct())
    rows = raw_customers.select("email", "address_state").join(
        codes, F.col("address_state") == F.col("_state_code"), "left")
    state = F.col("address_state")
    return checks.run_row_checks(rows, "customers", [
        checks.matches("email_format", "email", lookups.EMAIL_PATTERN),
        checks.RowCheck("us_state", "address_state",
                        count_where(state.isNotNull() & F.col("_state_code").isNull()), F.count(state)),
    ], "warn")


CONTACT_FIELD_CHECKS_SQL = _suite_sql("customers", "warn", [
    ("email_format", "email",
     "SELECT count(*) FILTER (WHERE email IS NOT NULL AND NOT regexp_full_match(email, "
     "'[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\\.[a-zA-Z]{2,}')) FROM customers",
     "SELECT count(email) FROM customers"),
    ("us_state", "address_state",
     "SELECT count(*) FILTER (WHERE address_state IS NOT NULL AND address_state NOT IN "
     "(SELECT state_code FROM states)) FROM customers",
     "SELECT count(address_state) FROM customers"),
])


def transit_and_sign_checks(fact: DataFrame) -> DataFrame:
    """Transit hours within 0-720 and non-negative weights and costs (severity warn)."""
    return checks.run_row_checks(fact, "fact_deliveries", [
        checks.RowCheck("transit_time", "actual_transit_hours",
                        count_where(~F.col("actual_transit_hours").between(0, 720)),
                        F.count("actual_transit_hours")),
        checks.non_negative("weight_lbs"),
        checks.non_negative("shipping_cost"),
    ], "warn")


def duplicate_keys(raw: DataFrame, key: str) -> DataFrame:
    """Keys (NULL as one group) that occur more than once, with their row counts."""
    return (raw.groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
            .filter(F.col("row_count") > 1))


DUPLICATE_PACKAGE_KEYS_SQL = """
SELECT package_id, count(*)::BIGINT AS row_count FROM packages GROUP BY package_id HAVING count(*) > 1
"""

# Declared model tests: model -> list of (kind, column, argument).
MODEL_TESTS = {
    "stg_packages": [
        ("unique", "package_id", None), ("not_null", "package_id", None),
        ("not_null", "tracking_number", None), ("not_null", "sender_customer_id", None),
        ("not_null", "recipient_customer_id", None),
        ("accepted_values", "service_type", ["GROUND", "EXPRESS", "NEXT_DAY", "FREIGHT"]),
        ("accepted_values", "status", ["delivered", "in_transit", "out_for_delivery", "exception",
                                       "returned", "lost"]),
        ("range", "weight_lbs", (0, 10000)),
    ],
    "stg_tracking_events": [
        ("unique", "event_id", None), ("not_null", "event_id", None), ("not_null", "package_id", None),
        ("not_null", "event_type", None), ("not_null", "event_timestamp", None),
    ],
    "stg_customers": [
        ("unique", "customer_id", None), ("not_null", "customer_id", None),
        ("accepted_values", "customer_type", ["business", "residential"]),
        ("accepted_values", "tier", ["bronze", "silver", "gold", "platinum"]),
    ],
    "stg_locations": [
        ("unique", "location_id", None), ("not_null", "location_id", None),
        ("accepted_values", "location_type", ["hub", "distribution_center", "pickup_point",
                                              "customer_address", "airport", "ground_hub"]),
    ],
    "stg_drivers": [
        ("unique", "driver_id", None), ("not_null", "driver_id", None),
        ("accepted_values", "status", ["active", "inactive", "on_leave"]),
    ],
    "stg_vehicles": [
        ("unique", "vehicle_id", None), ("not_null", "vehicle_id", None),
        ("accepted_values", "status", ["active", "maintenance", "retired"]),
    ],
    "int_deliveries_enriched": [("unique", "package_id", None), ("not_null", "package_id", None)],
    "int_customer_metrics": [("unique", "customer_id", None), ("not_null", "customer_id", None)],
    "dim_customers": [
        ("unique", "customer_key", None), ("not_null", "customer_key", None),
        ("not_null", "customer_id", None),
        ("accepted_values", "customer_type", ["business", "residential"]),
        ("accepted_values", "tier", ["bronze", "silver", "gold", "platinum"]),
    ],
    "dim_locations": [
        ("unique", "location_key", None), ("not_null", "location_key", None),
        ("unique", "location_id", None), ("not_null", "location_id", None),
    ],
    "dim_drivers": [
        ("unique", "driver_key", None), ("not_null", "driver_key", None),
        ("unique", "driver_id", None), ("not_null", "driver_id", None),
    ],
    "dim_date": [
        ("unique", "date_key", None), ("not_null", "date_key", None),
        ("unique", "full_date", None), ("not_null", "full_date", None),
    ],
    "fact_deliveries": [
        ("unique", "package_key", None), ("not_null", "package_key", None),
        ("unique", "package_id", None), ("not_null", "package_id", None),
        ("relationships", "sender_customer_key", ("dim_customers", "customer_key")),
    ],
    "fact_tracking_events": [
        ("unique", "event_key", None), ("not_null", "event_key", None), ("not_null", "package_id", None),
    ],
    "ftr_delivery_predictions": [("unique", "package_id", None), ("not_null", "package_id", None)],
    "ftr_customer_segments": [("unique", "customer_id", None), ("not_null", "customer_id", None)],
    "ftr_route_performance": [("unique", "route_key", None), ("not_null", "route_key", None)],
}


def run_model_tests(models: dict[str, DataFrame], tests: dict = MODEL_TESTS) -> DataFrame:
    """Run the declared tests on each model present in ``models``; relationship tests warn,
    all others are errors.  One fused aggregation per model plus one job per unique or
    relationship test."""
    frames = []
    for model, declared in tests.items():
        if model not in models:
            continue
        df = models[model]
        row_checks = []
        for kind, column, arg in declared:
            if kind == "not_null":
                row_checks.append(checks.not_null(column))
            elif kind == "accepted_values":
                row_checks.append(checks.RowCheck("accepted_values", column,
                                                  checks.in_set(column, arg).failed, F.count(column)))
            elif kind == "range":
                row_checks.append(checks.between(column, *arg))
            elif kind == "unique":
                frames.append(checks.unique(df, model, column))
            elif kind == "relationships":
                parent, parent_col = arg
                frames.append(checks.relationship(df, model, column, models[parent], parent_col, "warn"))
        if row_checks:
            frames.append(checks.run_row_checks(df, model, row_checks))
    return checks.union_results(frames)

TRANSIT_AND_SIGN_CHECKS_SQL = _suite_sql("fact_deliveries", "warn", [
    ("transit_time", "actual_transit_hours",
     f"SELECT count(*) FILTER (WHERE actual_transit_hours NOT BETWEEN 0 AND 720) FROM ({FACT_DELIVERIES_SQL})",
     f"SELECT count(actual_transit_hours) FROM ({FACT_DELIVERIES_SQL})"),
    ("non_negative", "weight_lbs", f"SELECT count(*) FILTER (WHERE weight_lbs < 0) FROM ({FACT_DELIVERIES_SQL})",
     f"SELECT count(weight_lbs) FROM ({FACT_DELIVERIES_SQL})"),
    ("non_negative", "shipping_cost",
     f"SELECT count(*) FILTER (WHERE shipping_cost < 0) FROM ({FACT_DELIVERIES_SQL})",
     f"SELECT count(shipping_cost) FROM ({FACT_DELIVERIES_SQL})"),
])

QUALITY_REPORT_SQL = f"""
WITH pq AS ({PACKAGES_QUALITY_SQL}), eq AS ({EVENTS_QUALITY_SQL}), ri AS ({REFERENTIAL_INTEGRITY_SQL}),
g AS (
  SELECT unnest([pq.row_count_check, pq.null_pk_check, pq.uniqueness_check, pq.weight_check,
                 pq.service_type_check, pq.freshness_check, eq.row_count_check, eq.null_pk_check,
                 eq.uniqueness_check, eq.timestamp_check, ri.overall_status]) AS grade
  FROM pq, eq, ri
)
SELECT {AS_OF_SQL} AS reported_at, 11::BIGINT AS checks_total,
       count(*) FILTER (WHERE grade = 'FAIL')::BIGINT AS checks_failed,
       count(*) FILTER (WHERE grade = 'WARN')::BIGINT AS checks_warned,
       count(*) FILTER (WHERE grade = 'FAIL') = 0 AS checks_passed, 'completed' AS status
FROM g
"""


def model_tests_sql(model_sql: dict[str, str], tests: dict = MODEL_TESTS) -> str:
    """The declared model tests as one SQL statement over the models' own statements."""
    ctes = ", ".join(f"{name} AS ({sql})" for name, sql in model_sql.items())
    rows = []
    for model, declared in tests.items():
        if model not in model_sql:
            continue
        for kind, column, arg in declared:
            severity = "warn" if kind == "relationships" else "error"
            if kind == "not_null":
                failed = f"SELECT count(*) FILTER (WHERE {column} IS NULL) FROM {model}"
                total = f"SELECT count(*) FROM {model}"
                check = "not_null"
            elif kind == "accepted_values":
                failed = (f"SELECT count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN "
                          f"({_sql_list(arg)})) FROM {model}")
                total = f"SELECT count({column}) FROM {model}"
                check = "accepted_values"
            elif kind == "range":
                failed = (f"SELECT count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT BETWEEN "
                          f"{arg[0]} AND {arg[1]}) FROM {model}")
                total = f"SELECT count({column}) FROM {model}"
                check = "between"
            elif kind == "unique":
                failed, total = _unique_sql(model, column)
                check = "unique"
            else:
                parent, parent_col = arg
                failed = (f"SELECT count(*) FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN "
                          f"(SELECT {parent_col} FROM {parent} WHERE {parent_col} IS NOT NULL)")
                total = f"SELECT count({column}) FROM {model}"
                check = "relationships"
            rows.append(f"SELECT '{model}' AS table_name, '{check}' AS \"check\", '{column}' AS \"column\", "
                        f"({failed})::BIGINT AS failed, ({total})::BIGINT AS total, '{severity}' AS severity")
    body = "\nUNION ALL ".join(rows)
    return (f"WITH {ctes}\nSELECT *, CASE WHEN failed = 0 THEN 'pass' ELSE 'fail' END AS status "
            f"FROM (\n{body}\n)")


DIM_DATE_KEYS_SQL = """
SELECT (year(d) * 10000 + month(d) * 100 + day(d))::BIGINT AS date_key, d AS full_date
FROM (SELECT unnest(generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY))::DATE AS d)
"""

WAREHOUSE_MODEL_TESTS_SQL = model_tests_sql({
    "stg_packages": STG_PACKAGES_SQL,
    "stg_tracking_events": STG_TRACKING_EVENTS_SQL,
    "stg_customers": STG_CUSTOMERS_SQL,
    "stg_locations": STG_LOCATIONS_SQL,
    "stg_drivers": STG_DRIVERS_SQL,
    "stg_vehicles": STG_VEHICLES_SQL,
    "int_deliveries_enriched": DELIVERIES_ENRICHED_SQL,
    "int_customer_metrics": CUSTOMER_METRICS_SQL,
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_locations": DIM_LOCATIONS_SQL,
    "dim_drivers": DIM_DRIVERS_SQL,
    "dim_date": DIM_DATE_KEYS_SQL,
    "fact_deliveries": FACT_DELIVERIES_SQL,
    "fact_tracking_events": FACT_TRACKING_EVENTS_SQL,
    "ftr_delivery_predictions": DELIVERY_PREDICTIONS_SQL,
    "ftr_customer_segments": CUSTOMER_SEGMENTS_SQL,
    "ftr_route_performance": ROUTE_PERFORMANCE_SQL,
})
