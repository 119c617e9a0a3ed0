"""Declarative data checks evaluated in one pass.

Every check yields one result row of the shared form
``(table_name, check, column, failed, total, severity, status)``.  Row-level
checks of one table are fused into a single global aggregation (one scan,
partial aggregation on every executor) and unpivoted; uniqueness needs a
grouping by the checked column and relationships an anti join, so those run
as their own small jobs and are unioned in.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.functions.columns import count_where

RESULT_COLUMNS = ["table_name", "check", "column", "failed", "total", "severity", "status"]


@dataclass(frozen=True)
class RowCheck:
    """A check computed by aggregate expressions over the table's rows."""

    check: str
    column: str | None
    failed: Column
    total: Column


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, count_where(F.col(column).isNull()), F.count(F.lit(1)))


def in_set(column: str, values: Sequence) -> RowCheck:
    c = F.col(column)
    return RowCheck("in_set", column, count_where(c.isNotNull() & ~c.isin(list(values))), F.count(c))


def between(column: str, low, high) -> RowCheck:
    c = F.col(column)
    return RowCheck("between", column, count_where(c.isNotNull() & ~c.between(low, high)), F.count(c))


def non_negative(column: str) -> RowCheck:
    c = F.col(column)
    return RowCheck("non_negative", column, count_where(c < 0), F.count(c))


def matches(check: str, column: str, pattern: str) -> RowCheck:
    c = F.col(column)
    return RowCheck(check, column, count_where(c.isNotNull() & ~c.rlike(pattern)), F.count(c))


def row_count_between(low: int, high: int) -> RowCheck:
    n = F.count(F.lit(1))
    return RowCheck("row_count", None, F.when(n.between(low, high), 0).otherwise(1), F.lit(1))


def column_exists(df: DataFrame, column: str) -> RowCheck:
    return RowCheck("column_exists", column, F.lit(0 if column in df.columns else 1), F.lit(1))


def _finish(df: DataFrame, table: str, severity: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.col("check"),
        F.col("column"),
        F.col("failed").cast("long").alias("failed"),
        F.col("total").cast("long").alias("total"),
        F.lit(severity).alias("severity"),
        F.when(F.col("failed") == 0, "pass").otherwise("fail").alias("status"),
    )


def run_row_checks(df: DataFrame, table: str, checks: Sequence[RowCheck], severity: str = "error") -> DataFrame:
    """Evaluate all row checks with one aggregation and return one result row per check."""
    aggs = []
    for i, chk in enumerate(checks):
        aggs += [chk.failed.alias(f"_failed_{i}"), chk.total.alias(f"_total_{i}")]
    one_row = df.agg(*aggs)
    entries = F.array(*[
        F.struct(F.lit(chk.check).alias("check"),
                 F.lit(chk.column).cast("string").alias("column"),
                 F.col(f"_failed_{i}").cast("long").alias("failed"),
                 F.col(f"_total_{i}").cast("long").alias("total"))
        for i, chk in enumerate(checks)
    ])
    return _finish(one_row.select(F.inline(entries)), table, severity)


def unique(df: DataFrame, table: str, column: str, severity: str = "error") -> DataFrame:
    """Non-null rows whose value occurs more than once (total: non-null rows)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    one_row = counts.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("failed"),
        F.coalesce(F.sum("_n"), F.lit(0)).alias("total"),
    )
    return _finish(one_row.select(F.lit("unique").alias("check"), F.lit(column).alias("column"),
                                  "failed", "total"), table, severity)


def relationship(child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str,
                 severity: str = "warn") -> DataFrame:
    """Non-null child keys with no parent row (total: non-null child keys)."""
    keys = parent.select(F.col(parent_column).alias("_parent")).distinct()
    present = child.filter(F.col(column).isNotNull()).select(column)
    missing = present.join(keys, present[column] == keys["_parent"], "left_anti")
    one_row = missing.agg(F.count(F.lit(1)).alias("failed")).crossJoin(
        present.agg(F.count(F.lit(1)).alias("total")))
    return _finish(one_row.select(F.lit("relationships").alias("check"), F.lit(column).alias("column"),
                                  "failed", "total"), table, severity)


def union_results(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
