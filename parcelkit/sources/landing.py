"""Landed-file loads, compaction and exports of raw tables.

Loads read landed Parquet files under the declared raw schema, quarantine
rows that miss a required value (naming the columns), stamp missing load
times, and write the raw table as a new version of the table store.  The
list of files a version has taken is committed with it, so a rerun never
appends a file twice, and a job that stops midway leaves the previous
version untouched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.functions.columns import ts_literal, utc_date
from parcelkit.operators.relational import latest_per_key
from parcelkit.sources.raw import REQUIRED, schema
from parcelkit.sources.store import TableStore, list_names, new_version

EXPORT_FORMATS = ("parquet", "csv", "json")

# Text form of timestamps in CSV and JSON exports, keeping microseconds and the offset.
TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_landed(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read landed Parquet files of a raw table under its declared schema, with each row's
    source file in ``_source_file``."""
    return (spark.read.schema(schema(table)).parquet(path)
            .withColumn("_source_file", F.col("_metadata.file_path")))


def missing_required(table: str) -> F.Column:
    """Array of the required columns that are NULL in a row (empty when complete)."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in REQUIRED[table]]))


def split_required(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """(complete rows, quarantined rows with ``missing_columns``)."""
    tagged = df.withColumn("missing_columns", missing_required(table))
    good = tagged.filter(F.size("missing_columns") == 0).drop("missing_columns")
    bad = tagged.filter(F.size("missing_columns") > 0)
    return good, bad


def stamp_loaded_at(df: DataFrame, load_time: datetime | F.Column) -> DataFrame:
    """Fill a NULL ``_loaded_at`` with the load time."""
    return df.withColumn("_loaded_at", F.coalesce(F.col("_loaded_at"), ts_literal(load_time)))


def load_raw(spark: SparkSession, landing_path: str, store: TableStore, table: str, as_of: datetime,
             target: str | None = None, compact_key: str | None = None,
             partition: tuple[str, F.Column] | None = None) -> DataFrame:
    """Load landed files of a raw table: take files not loaded before, stamp missing load
    times, quarantine rows missing a required value, append, and (with ``compact_key``)
    keep only the newest load per key.

    With ``partition`` (a column name and its expression) the raw table is
    stored partitioned and a load rewrites only the partitions of the keys it
    brings: the newest row of each such key is chosen among its stored rows
    and the new ones.  The new rows, the list of files taken and the
    quarantined rows commit together as one new version of ``target``
    (default: the table's name).  Returns the raw table after the job.
    """
    target = target or table
    columns = schema(table).fieldNames()
    landed = read_landed(spark, landing_path, table)
    current = store.read(target)
    files_path = store.sidecar_path(target, "loaded_files")
    if files_path is not None:
        landed = landed.join(spark.read.parquet(files_path), "_source_file", "left_anti")
    good, bad = split_required(stamp_loaded_at(landed, as_of), table)
    taken = landed.select("_source_file").distinct()
    if files_path is not None:
        taken = taken.unionByName(spark.read.parquet(files_path))
    sidecars = {"loaded_files": taken,
                "quarantine": bad.select(*columns, "missing_columns", "_source_file")}
    new_rows = good.select(*columns)
    if partition is not None and compact_key:
        part_col, part_expr = partition
        new_rows = new_rows.withColumn(part_col, part_expr)
        if current is not None:
            stored = current.join(new_rows.select(compact_key).distinct(), compact_key, "left_semi")
            new_rows = stored.select(*new_rows.columns).unionByName(new_rows)
        winners = latest_per_key(new_rows, [compact_key])
        return store.upsert_partitions(target, winners, compact_key, part_col, sidecars=sidecars)
    rows = new_rows if current is None else current.select(*columns).unionByName(new_rows)
    if compact_key:
        rows = latest_per_key(rows, [compact_key])
    return store.replace(target, rows, sidecars=sidecars)


def load_raw_packages(spark: SparkSession, landing_path: str, store: TableStore, as_of: datetime,
                      table: str = "packages") -> DataFrame:
    """Daily package load: the raw load, kept to the newest load per package and stored by
    creation day, so a load rewrites only the days of the packages it brings."""
    return load_raw(spark, landing_path, store, "packages", as_of, target=table, compact_key="package_id",
                    partition=("_created_day", utc_date("created_at"))).select(*schema("packages").fieldNames())


def compact_table(store: TableStore, table: str, key: str) -> DataFrame:
    """Rewrite a raw table keeping the newest load per key (NULL keys as one group).

    The compacted rows go to a new version; the version being read is never
    overwritten, so a stop midway leaves the table as it was.
    """
    current = store.read(table)
    if current is None:
        raise ValueError(f"table {table!r} does not exist")
    return store.replace(table, latest_per_key(current, [key]))


def export_table(df: DataFrame, folder: str, fmt: str) -> str:
    """Write ``df`` into ``folder`` as Parquet, CSV with a header, or JSON Lines, as a new
    export that replaces the previous one for readers; any other format is an error and
    writes nothing.

    Each export goes to its own version folder and becomes current when its
    commit marker appears, so nothing already in ``folder`` is deleted and a
    reader never sees a half-written export.  Returns the version folder.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    store = TableStore(df.sparkSession, folder)
    version = new_version()
    path = f"{folder.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        (writer.option("header", True).option("timestampFormat", TIMESTAMP_TEXT_FORMAT)
         .option("escape", '"').option("emptyValue", '""')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    else:
        writer.option("timestampFormat", TIMESTAMP_TEXT_FORMAT).option("ignoreNullFields", False).json(path)
    store.commit_marker(f"{folder.rstrip('/')}/_exports/{version}")
    return path


def current_export(spark: SparkSession, folder: str) -> str | None:
    """The newest committed export folder inside ``folder`` (None when there is none)."""
    names = list_names(spark, f"{folder.rstrip('/')}/_exports")
    return f"{folder.rstrip('/')}/{max(names)}" if names else None


def read_export(spark: SparkSession, folder: str, fmt: str, schema_of: DataFrame | str) -> DataFrame:
    """Read the current export in ``folder`` back under the given schema (a DataFrame's or
    a DDL string)."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; use one of {EXPORT_FORMATS}")
    path = current_export(spark, folder)
    if path is None:
        raise ValueError(f"no export in {folder!r}")
    struct = schema_of.schema if isinstance(schema_of, DataFrame) else schema_of
    reader = spark.read.schema(struct)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        return (reader.option("header", True).option("multiLine", True).option("escape", '"')
                .option("timestampFormat", TIMESTAMP_TEXT_FORMAT).option("emptyValue", "")
                .option("nullValue", "\u0000")  # a field without quotes is null, a quoted empty one is a text
                .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                .csv(path))
    return reader.option("timestampFormat", TIMESTAMP_TEXT_FORMAT).json(path)
