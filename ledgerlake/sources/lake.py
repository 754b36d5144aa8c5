"""The lake's Parquet layers: where each table lives and how it is written.

Plain Parquet has no transactions, so every table change is a DataFrame
written to a location:

* per-batch layers (bronze, quarantine) are partitioned by date and written
  with dynamic partition overwrite, so re-running a batch replaces its
  partitions and leaves the others alone;
* rebuilt tables (silver, gold) are overwritten as a whole;
* tables that must never be changed in place (the customer dimension, an
  upserted silver table) are written to a new version folder and then made
  current by creating a small marker file, so readers switch from one
  complete version to the next and never see a partly written one.
"""

from __future__ import annotations

import json
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.session import new_run_dir

POINTER_FILE = "_CURRENT"
SCHEMA_FILE = "_schema.json"


def cluster_for_partitioned_write(df: DataFrame, partition_cols) -> DataFrame:
    """Shuffle rows by the output partition columns before a partitioned write.

    The rebalance hint hash-partitions on the partition columns, so each output
    folder gets one file per task range instead of one per input split, and
    adaptive execution then splits a partition value holding a large share of
    the rows over several tasks and merges small ones toward the advisory size.
    """
    return df.hint("rebalance", *partition_cols)


def observed_metrics(observation: Observation) -> dict:
    """The metrics of a finished write; none if Spark planned it without the observing step, as for local rows."""
    try:
        return dict(observation.get)
    except Py4JJavaError:
        return {}


def observed_rows(observation: Observation, df: DataFrame) -> int:
    """The rows that a finished write of ``df`` has written."""
    metrics = observed_metrics(observation)
    return int(metrics["rows"]) if metrics else df.count()


def _writer(df: DataFrame, fmt: str = "parquet") -> DataFrameWriter:
    """A writer of lake tables. Parquet is packed with zstd: smaller than Spark's default, and every reader knows it."""
    writer = df.write.format(fmt)
    return writer.option("compression", "zstd") if fmt == "parquet" else writer


class Lake:
    """Table locations under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._made_here = False

    @classmethod
    def fresh(cls, spark: SparkSession, name: str = "lake") -> "Lake":
        """A lake in a new folder under the session's shared work root."""
        lake = cls(spark, new_run_dir(spark, name))
        lake._made_here = True
        return lake

    def discard(self) -> None:
        """Remove the lake's folder with all tables and versions; refused unless ``fresh`` made it for this object."""
        if not self._made_here:
            raise PermissionError(f"{self.root} was not made in this run; its owner has to remove it")
        path, fs = self._fs(self.root)
        fs.delete(path, True)

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # -- writing -------------------------------------------------------------------------------

    def write_partitioned(
        self, df: DataFrame, table: str, partition_cols, fmt: str = "parquet", clustered: bool = False
    ) -> int:
        """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

        Rows that come from a table partitioned alike are ``clustered``: they lie together
        already, so they aren't shuffled again. Returns the number of rows written, observed
        during the write itself.
        """
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        placed = df if clustered else cluster_for_partitioned_write(df, partition_cols)
        counted = placed.observe(obs, F.count(F.lit(1)).alias("rows"))
        writer = _writer(counted, fmt).partitionBy(*partition_cols)
        if self.exists(table):
            # Replace only the partitions present in df; the others stay as they are.
            writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        else:
            writer = writer.mode("errorifexists")
        writer.save(self.path(table))
        self._store_schema(self.path(table), df.schema)
        return observed_rows(obs, df)

    def clear_partition(self, table: str, **partition) -> None:
        """Overwrite one partition with no rows, if the table has it."""
        folder = "/".join([self.path(table), *(f"{name}={value}" for name, value in partition.items())])
        path, fs = self._fs(folder)
        if fs.exists(path):
            schema = T.StructType([f for f in self.read(table).schema if f.name not in partition])
            self.spark.createDataFrame([], schema).write.mode("overwrite").parquet(folder)

    def _store_schema(self, location: str, schema: T.StructType) -> None:
        """Keep the schema beside the data, so that a table without rows can be read."""
        path, fs = self._fs(f"{location}/{SCHEMA_FILE}")
        stream = fs.create(path, True)
        stream.write(bytearray(schema.json(), "utf-8"))
        stream.close()

    def _stored_schema(self, location: str) -> T.StructType | None:
        path, fs = self._fs(f"{location}/{SCHEMA_FILE}")
        if not fs.exists(path):
            return None
        stream = fs.open(path)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return T.StructType.fromJson(json.loads(text))

    def exists(self, table: str) -> bool:
        path, fs = self._fs(self.path(table))
        return bool(fs.exists(path))

    def replace(self, df: DataFrame, table: str, partition_cols=(), fmt: str = "parquet") -> int:
        """Replace the whole table with ``df``; returns the rows written."""
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        if partition_cols:
            df = cluster_for_partitioned_write(df, partition_cols)
        writer = _writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), fmt).mode("overwrite")
        if partition_cols:
            writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_cols)
        writer.save(self.path(table))
        self._store_schema(self.path(table), df.schema)
        return observed_rows(obs, df)

    def append(self, df: DataFrame, table: str, fmt: str = "parquet", partition_cols=()) -> int:
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        if partition_cols:
            df = cluster_for_partitioned_write(df, partition_cols)
        writer = _writer(df.observe(obs, F.count(F.lit(1)).alias("rows")), fmt).mode("append")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.save(self.path(table))
        return observed_rows(obs, df)

    def stage_version(
        self, df: DataFrame, table: str, partition_cols=(), metrics=(), clustered: bool = False
    ) -> tuple[str, dict]:
        """Write a complete new version of ``table`` without publishing it.

        ``clustered`` rows aren't shuffled again, as in ``write_partitioned``.
        Returns the version name and the observed metrics of the write: ``rows``
        plus any aggregate Columns given in ``metrics``, computed in the same pass.
        """
        version = f"v-{uuid.uuid4().hex[:12]}"
        target = f"{self.path(table)}/{version}"
        obs = Observation(f"rows_{table}_{uuid.uuid4().hex[:6]}")
        if partition_cols and not clustered:
            df = cluster_for_partitioned_write(df, partition_cols)
        writer = _writer(df.observe(obs, F.count(F.lit(1)).alias("rows"), *metrics)).mode("errorifexists")
        if partition_cols:
            writer = writer.partitionBy(*partition_cols)
        writer.save(target)
        self._store_schema(target, df.schema)
        observed = observed_metrics(obs)
        if not observed:
            counts = self.read_version(table, version).agg(F.count(F.lit(1)).alias("rows"), *metrics)
            observed = counts.first().asDict()
        return version, observed

    def read_version(self, table: str, version: str) -> DataFrame:
        return self._load(f"{self.path(table)}/{version}")

    def publish_version(self, table: str, version: str) -> None:
        """Make a staged version current for readers."""
        self._set_pointer(table, version)

    def write_version(self, df: DataFrame, table: str, partition_cols=()) -> tuple[str, int]:
        """Write a complete new version of ``table`` and make it current.

        The version folder is written first; only after the write succeeded is
        the pointer rewritten (write to a temporary name, then rename), so a
        failed write leaves readers on the previous version.
        """
        version, observed = self.stage_version(df, table, partition_cols)
        self.publish_version(table, version)
        return f"{self.path(table)}/{version}", int(observed["rows"])

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _set_pointer(self, table: str, version: str) -> None:
        """Publish ``version`` by creating an empty marker ``_CURRENT.<millis>.<version>``.

        Markers are only ever created, never renamed over each other, which is
        atomic on HDFS and object stores alike; readers take the newest marker.
        """
        import time

        marker = f"{self.path(table)}/{POINTER_FILE}.{int(time.time() * 1000):015d}.{version}"
        path, fs = self._fs(marker)
        fs.create(path, False).close()

    def current_version_path(self, table: str) -> str | None:
        folder, fs = self._fs(self.path(table))
        if not fs.exists(folder):
            return None
        markers = sorted(
            st.getPath().getName() for st in fs.listStatus(folder) if st.getPath().getName().startswith(POINTER_FILE + ".")
        )
        if not markers:
            return None
        return f"{self.path(table)}/{markers[-1].split('.', 2)[2]}"

    def register(self, name: str, table: str) -> None:
        """Make ``table`` readable by ``name`` (``database.table``) in the session catalog.

        The catalog entry is an external table over the lake folder. An external
        entry of the same name that points elsewhere is replaced (its data is
        untouched); a managed table, whose data would go with it, is refused.
        """
        database = name.split(".")[0] if "." in name else None
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_catalog/{database}.db'")
        location = self.current_version_path(table) or self.path(table)
        if self.spark.catalog.tableExists(name):
            current = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").first()
            if current is not None and current["data_type"].rstrip("/").endswith(location.rstrip("/")):
                self.spark.catalog.refreshTable(name)
                return
            if self.spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} is a managed table outside this lake; register under another name")
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=location, source="parquet")

    # -- reading -------------------------------------------------------------------------------

    def read(self, table: str, fmt: str = "parquet") -> DataFrame:
        """Read a table: its current version when versioned, else its folder."""
        location = self.current_version_path(table) or self.path(table)
        return self._load(location, fmt)

    def _load(self, location: str, fmt: str = "parquet") -> DataFrame:
        schema = self._stored_schema(location)
        reader = self.spark.read.format(fmt)
        return (reader.schema(schema) if schema else reader).load(location)

    def read_partitioned(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))
