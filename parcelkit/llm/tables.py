"""Storing intermediate tables and joining small ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.sources.store import checkpoint_root

#: A side of a join is sent to every executor only up to this many rows.
BROADCAST_ROWS = 200_000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write df once to the shared checkpoint folder and read it back.

    Later uses read the files, so a lost executor costs no recomputation of
    what came before, and Spark knows the table's size.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcasting if it is small enough.

    Beyond max_rows the table comes back as it is and Spark joins by shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def free_name(name: str, taken: list[str]) -> str:
    """The name, lengthened by underscores until no taken one equals it in any case."""
    while name.lower() in {other.lower() for other in taken}:
        name += "_"
    return name


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
