"""Versioned Parquet tables with atomic replacement and partition-granular upserts.

Plain Parquet has no transactions, and Delta or Iceberg may not be on the
classpath.  Each write of a table goes to a fresh version folder; when the
write has finished, an empty commit marker is created.  Readers resolve the
newest marker, so they see either the old or the new table, never a half
written one, and a job that dies midway leaves the current version intact.
A job never overwrites the version it is reading.

A partitioned table may instead be committed with a manifest naming, for
every partition folder, the version that holds it.  An upsert then rewrites
only the partitions a changed key enters or leaves and keeps referring to
the others, so a daily merge into a large fact costs the touched days, not
the table.  A partition that ends up empty simply leaves the manifest.

Old versions are kept; removing them is left to the operator.

The store lives in a shared folder: ``parcelkit.warehouse.dir`` when set,
else a ``parcelkit`` folder under the cluster's ``spark.checkpoint.dir``.
On a local master with neither set, a private temporary folder is created
and registered as the checkpoint folder.
"""

from __future__ import annotations

import json
import tempfile
import time
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelkit.functions.columns import surrogate_key

_COMMITS = "_commits"
_MANIFESTS = "_manifests"
_VERSION_DIR = "version="
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _hadoop(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_file_stream(spark: SparkSession, path: str, schema_ddl, max_files_per_trigger: int | None = None):
    """A streaming Parquet source over a landing folder, or over one landed file.

    The file source lists a folder or a glob; one file is watched through a
    glob that matches exactly that file.
    """
    reader = spark.readStream.schema(schema_ddl)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not is_directory(spark, path):
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating one only on a local master."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or parcelkit.warehouse.dir) to a folder every executor shares"
        )
    local = tempfile.mkdtemp(prefix="parcelkit-")
    sc.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    explicit = spark.conf.get("parcelkit.warehouse.dir", None)
    if explicit:
        return explicit.rstrip("/")
    return checkpoint_root(spark) + "/parcelkit"


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{warehouse_root(spark)}/runs/{purpose}-{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    cluster_by: list[str] | None = None,
    mode: str = "overwrite",
    only_partitions: bool = False,
    hashed: dict[str, str] | None = None,
    compression: str | None = None,
) -> None:
    """Write Parquet, partitioned and clustered; with ``only_partitions`` overwriting leaves
    partitions without new rows as they are.

    Partitioned writes ask adaptive execution to rebalance on the partition
    columns, so each partition value is written by few tasks while a hot
    value is split instead of landing in one giant task.  Rows are sorted on
    the clustering columns inside each file, so Parquet min/max statistics
    let readers skip row groups.

    ``hashed`` names surrogate keys and the id column each is made from.  Such
    texts hardly compress, so only whether a row has the key is moved between
    tasks, and the key is computed again where the row is written.
    """
    partition_by = list(partition_by or [])
    cluster_by = list(cluster_by or [])
    hashed = hashed or {}
    if partition_by:
        df = (df.select(*[F.col(c).isNotNull().alias(c) if c in hashed else c for c in df.columns])
              .hint("rebalance", *partition_by)
              .select(*[F.when(F.col(c), surrogate_key(hashed[c])).alias(c) if c in hashed else c for c in df.columns]))
    if partition_by or cluster_by:
        df = df.sortWithinPartitions(*(partition_by + cluster_by))
    writer = df.write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if only_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def new_version() -> str:
    """A version name that sorts after every earlier one."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, jpath = _hadoop(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def files_state(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes when a file under one of the paths is added, removed or rewritten.

    Spark lists the files; their contents are not read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    mark = F.xxhash64("path", "modificationTime", "length")
    count, marks = files.agg(F.count(F.lit(1)), F.bit_xor(mark)).first()
    return f"{count}-{(marks or 0) & (2**64 - 1):016x}"


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; fails if it already exists."""
    fs, marker = _hadoop(spark, path)
    fs.create(marker, False).close()


class TableStore:
    """Named, versioned Parquet tables under one shared root."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark) + "/tables").rstrip("/")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def current_version(self, name: str) -> str | None:
        fs, commits = _hadoop(self.spark, f"{self.table_dir(name)}/{_COMMITS}")
        if not fs.exists(commits):
            return None
        markers = sorted(status.getPath().getName() for status in fs.listStatus(commits))
        return markers[-1] if markers else None

    def _version_dir(self, name: str, version: str) -> str:
        return f"{self.table_dir(name)}/{_VERSION_DIR}{version}"

    def _manifest(self, name: str, version: str) -> dict | None:
        fs, path = _hadoop(self.spark, f"{self.table_dir(name)}/{_MANIFESTS}/{version}.json")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def _commit(self, name: str, version: str, manifest: dict | None = None) -> None:
        if manifest is not None:
            fs, path = _hadoop(self.spark, f"{self.table_dir(name)}/{_MANIFESTS}/{version}.json")
            out = fs.create(path, False)
            out.write(bytearray(json.dumps(manifest).encode("utf-8")))
            out.close()
        fs, marker = _hadoop(self.spark, f"{self.table_dir(name)}/{_COMMITS}/{version}")
        fs.create(marker, False).close()

    def commit_marker(self, path: str) -> None:
        """Create an empty marker file (creation fails if it already exists)."""
        create_marker(self.spark, path)

    def path(self, name: str) -> str | None:
        """Folder of the current version (for whole-table versions)."""
        version = self.current_version(name)
        return None if version is None else self._version_dir(name, version)

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame | None:
        version = self.current_version(name)
        if version is None:
            return None
        manifest = self._manifest(name, version)
        if manifest is None:
            return self.spark.read.parquet(self._version_dir(name, version))
        struct = StructType.fromJson(json.loads(manifest["schema"]))
        paths = [f"{self._version_dir(name, v)}/{folder}" for folder, v in sorted(manifest["partitions"].items())]
        if not paths:
            return self.spark.createDataFrame([], struct)
        return (self.spark.read.schema(struct).option("basePath", self.table_dir(name))
                .parquet(*paths).select(*struct.names))

    def sidecar_path(self, name: str, sidecar: str) -> str | None:
        """Path of a side table committed with the current version (None when absent)."""
        path = self.path(name)
        if path is None:
            return None
        fs, jpath = _hadoop(self.spark, f"{path}/_{sidecar}")
        return f"{path}/_{sidecar}" if fs.exists(jpath) else None

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: list[str] | None = None,
        cluster_by: list[str] | None = None,
        sidecars: dict[str, DataFrame] | None = None,
    ) -> DataFrame:
        """Write ``df`` as the new current version of ``name`` and return it read back.

        ``sidecars`` are side tables (such as the files a load has taken) written
        inside the version folder under ``_<name>``; Spark's readers skip such
        folders, and they commit together with the data.
        """
        version = new_version()
        path = self._version_dir(name, version)
        write_parquet(df, path, partition_by, cluster_by, mode="errorifexists")
        for sidecar, side_df in (sidecars or {}).items():
            side_df.write.mode("errorifexists").parquet(f"{path}/_{sidecar}")
        self._commit(name, version)
        return self.spark.read.schema(df.schema).parquet(path).select(*df.columns)

    def _partition_folders(self, name: str, version: str) -> list[str]:
        fs, jpath = _hadoop(self.spark, self._version_dir(name, version))
        return sorted(st.getPath().getName() for st in fs.listStatus(jpath)
                      if st.isDirectory() and "=" in st.getPath().getName())

    def upsert_partitions(self, name: str, delta: DataFrame, key: str, partition_col: str,
                          cluster_by: list[str] | None = None, full_refresh: bool = False,
                          sidecars: dict[str, DataFrame] | None = None,
                          hashed: dict[str, str] | None = None) -> DataFrame:
        """Replace rows whose ``key`` occurs in ``delta`` and insert the rest, rewriting only
        the partitions of ``partition_col`` that a delta row enters or an old row of a
        changed key leaves.  With ``full_refresh`` the table becomes exactly ``delta``.
        Returns the table after the upsert.

        The touched partition values are gathered on the driver; their number is
        bounded by the partition count of the table (days), not by its rows.
        """
        version = None if full_refresh else self.current_version(name)
        manifest = None if version is None else self._manifest(name, version)
        if version is not None and manifest is None:
            raise ValueError(f"table {name!r} was not written with partition manifests")
        created = new_version()
        path = self._version_dir(name, created)
        if version is None:
            rows, kept_folders = delta, {}
        else:
            # the delta is computed once: the partitions it touches and the rows written must agree
            delta_path = scratch_dir(self.spark, "delta")
            delta.write.parquet(delta_path)
            delta = self.spark.read.schema(delta.schema).parquet(delta_path)
            current = self.read(name)
            changed = delta.select(key).distinct()
            leaving = current.select(key, partition_col).join(changed, key, "left_semi").select(partition_col)
            touched = [r[0] for r in delta.select(partition_col).union(leaving).distinct().collect()]
            touched_text = {_NULL_PARTITION if v is None else str(v) for v in touched}
            in_touched = F.col(partition_col).isin([v for v in touched if v is not None])
            if None in touched:
                in_touched = in_touched | F.col(partition_col).isNull()
            survivors = current.filter(in_touched).join(changed, key, "left_anti")
            rows = survivors.unionByName(delta.select(*current.columns))
            kept_folders = {folder: v for folder, v in manifest["partitions"].items()
                            if unquote(folder.split("=", 1)[1]) not in touched_text}
        write_parquet(rows, path, [partition_col], cluster_by, mode="errorifexists", hashed=hashed)
        for sidecar, side_df in (sidecars or {}).items():
            side_df.write.mode("errorifexists").parquet(f"{path}/_{sidecar}")
        written = self._partition_folders(name, created)
        if lost := sorted(set(written) & set(kept_folders)):
            raise RuntimeError(f"table {name!r}: the upsert would drop stored rows of {lost[:5]}")
        folders = kept_folders | {folder: created for folder in written}
        self._commit(name, created, {"schema": rows.schema.json(), "partition_column": partition_col,
                                         "partitions": folders})
        return self.read(name)

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Append rows to the current version (creating the table if absent)."""
        path = self.path(name)
        if path is None:
            return self.replace(name, df, partition_by)
        if self._manifest(name, self.current_version(name)) is not None:
            raise ValueError(f"table {name!r} is kept by partition: add rows with upsert_partitions")
        write_parquet(df, path, partition_by, mode="append")
        return self.spark.read.parquet(path)
