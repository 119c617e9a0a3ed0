"""Relational building blocks shared by the jobs.

``latest_per_key`` is written as ``row_number() == 1`` so that Spark plans a
partial ``WindowGroupLimit`` before the shuffle: each map task keeps only its
newest row per key, so a key that holds a large share of the rows does not
pile its rows into one reducer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.functions.columns import utc_date


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str = "_loaded_at",
    tie_breaks: Sequence[Column] = (),
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` per key (NULL ranks lowest).

    NULL keys form one group, as in SQL ``PARTITION BY``; callers that drop
    NULL keys filter first, which is safe because the filter is on the key.
    """
    order = [F.col(order_by).desc_nulls_last(), *tie_breaks]
    window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_row_in_key", F.row_number().over(window))
        .filter(F.col("_row_in_key") == 1)
        .drop("_row_in_key")
    )


def lookup(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left-join selected dimension columns (renamed ``dim_col -> out_col``).

    Unmatched rows keep NULLs.  The dimension is projected to the needed
    columns first; the join strategy is left to adaptive execution, which
    broadcasts the dimension when its measured size is under the broadcast
    threshold and otherwise splits skewed fact keys.
    """
    projected = dim.select(F.col(dim_key).alias("_lookup_key"),
                           *[F.col(src).alias(dst) for src, dst in columns.items()])
    return (fact.join(projected, fact[fact_key] == projected["_lookup_key"], "left")
            .drop("_lookup_key"))


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose foreign key matches no parent key; NULL keys count as orphans."""
    keys = parent.select(F.col(pk).alias("_parent_key")).distinct()
    return child.join(keys, child[fk] == keys["_parent_key"], "left_anti")


def filter_by_keys(df: DataFrame, key: str, ids) -> DataFrame:
    """Keep rows whose key is in ``ids`` (a list, or a DataFrame whose first column holds ids)."""
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("_wanted")).distinct()
        return df.join(wanted, df[key] == wanted["_wanted"], "left_semi")
    values = sorted({v for v in ids if v is not None})
    if not values:
        return df.limit(0)
    return df.filter(F.col(key).isin(values))


def combine_scalars(*one_row_frames: DataFrame) -> DataFrame:
    """Place one-row results side by side (each input is a global aggregate)."""
    out = one_row_frames[0]
    for frame in one_row_frames[1:]:
        out = out.crossJoin(F.broadcast(frame))
    return out


def paginate(df: DataFrame, order_by: Sequence[Column], limit: int = 100, offset: int = 0) -> DataFrame:
    """Ordered page of rows; planned as a top-k, never a full global sort."""
    if not 1 <= limit <= 1000:
        raise ValueError("limit must be between 1 and 1000")
    if offset < 0:
        raise ValueError("offset must be >= 0")
    return df.orderBy(*order_by).offset(offset).limit(limit)


def previous_timestamp_by_day(df: DataFrame, key: str, ts: str, out: str, tie_break: str) -> DataFrame:
    """Add ``out`` = ``ts`` of the previous row of the same (string) key, ordered by ``ts``
    (NULL first) then ``tie_break`` (NULL first): the same result as one lag over the key.

    A key can hold a large share of the rows, so the order is split by UTC day:
    rows get their predecessor within (key, day), and the first row of each day
    takes the latest time of the key's previous day, found by a lag over one
    row per (key, day).  NULL keys and days get non-null stand-ins that keep
    their place in the order, so the join back is a plain equi-join on the
    window's own partitioning: only the small per-day table is shuffled again.
    """
    part_key, day = "_order_key", "_order_day"
    rows = (df.withColumn(part_key, F.coalesce(F.col(key), F.lit("\u0000")))
            .withColumn(day, F.coalesce(utc_date(ts), F.lit("0001-01-01").cast("date"))))
    in_day = Window.partitionBy(part_key, day).orderBy(F.col(ts).asc_nulls_first(),
                                                       F.col(tie_break).asc_nulls_first())
    rows = (rows.withColumn("_prev_in_day", F.lag(ts).over(in_day))
            .withColumn("_first_in_day", F.row_number().over(in_day) == 1))
    days = rows.groupBy(part_key, day).agg(F.max(ts).alias("_day_last"))
    by_day = Window.partitionBy(part_key).orderBy(day)
    days = days.select(part_key, day, F.lag("_day_last").over(by_day).alias("_prev_day_last"))
    joined = rows.join(days, [part_key, day], "left")
    return (joined.withColumn(out, F.when(F.col("_first_in_day"), F.col("_prev_day_last"))
                              .otherwise(F.col("_prev_in_day")))
            .drop(part_key, day, "_prev_in_day", "_first_in_day", "_prev_day_last"))
