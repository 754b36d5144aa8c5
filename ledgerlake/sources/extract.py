"""Config-driven extraction: source routing, full and incremental loads, high-water marks.

A relational source is any DataFrame (``spark.read.jdbc`` with partition
bounds on a real database, or a table of extracts); the window filter
``low < column <= high`` is an ordinary ``filter`` that Spark pushes into the
JDBC query or the Parquet scan. The upper bound is fixed before extracting
and stored as the new mark, so rows stamped while a copy runs are picked up by
the next window instead of being skipped.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.bronze import as_timestamp

log = logging.getLogger(__name__)

# High-water mark used when a source has no usable history.
INITIAL_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)

# source_type values (blanks removed, case ignored) handled by each reader.
SQL_SOURCE_TYPES = ("sqlserver", "jdbc")
FILE_SOURCE_TYPES = ("blob_csv", "csv")


def _norm(c: str) -> Column:
    return F.lower(F.regexp_replace(F.col(c), r"\s", ""))


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int = 1,
    properties: dict | None = None,
) -> DataFrame:
    """A relational table read in ``num_partitions`` parallel range queries.

    Filters applied to the result (such as an incremental window) are pushed
    into each range query by Spark's JDBC source.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None and num_partitions > 1:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def route_sources(config: DataFrame) -> DataFrame:
    """Decide per config row: reader ('sql', 'file', 'none'), status and load mode."""
    kind = _norm("source_type")
    reader = F.when(kind.isin(*SQL_SOURCE_TYPES), "sql").when(kind.isin(*FILE_SOURCE_TYPES), "file").otherwise("none")
    active = F.coalesce(F.col("is_active"), F.lit(1)) != 0
    return (
        config.withColumn("reader", reader)
        .withColumn("status", F.when((F.col("reader") == "none") | ~active, "skipped").otherwise("run"))
        .withColumn(
            "load_mode",
            F.when(F.col("status") == "skipped", F.lit(None).cast("string"))
            .when(
                (F.col("reader") == "sql")
                & (_norm("load_type") == "incremental")
                & F.col("watermark_column").isNotNull(),
                "incremental",
            )
            .otherwise("full"),
        )
    )


def watermark_lookup(config: DataFrame, marks: DataFrame) -> DataFrame:
    """Current mark of every source with a watermark column: greatest active, non-NULL mark."""
    current = (
        marks.filter((F.col("is_active") == 1) & F.col("last_watermark").isNotNull())
        .groupBy("source_table")
        .agg(F.max("last_watermark").alias("_mark"))
    )
    sources = config.filter(F.col("watermark_column").isNotNull()).select(
        "source_name", F.col("source_table_or_file").alias("source_table")
    )
    return sources.join(current, "source_table", "left").select(
        "source_name",
        "source_table",
        F.coalesce(F.col("_mark"), F.lit(INITIAL_WATERMARK).cast("timestamp")).alias("last_watermark"),
    )


def mark_for(marks: DataFrame, source_table: str) -> DataFrame:
    """One row with ``low``: the source's greatest active non-NULL mark, else the initial mark."""
    return (
        marks.filter(
            (F.col("source_table") == source_table) & (F.col("is_active") == 1) & F.col("last_watermark").isNotNull()
        )
        .agg(F.max("last_watermark").alias("_m"))
        .select(F.coalesce("_m", F.lit(INITIAL_WATERMARK).cast("timestamp")).alias("low"))
    )


def with_load_audit(df: DataFrame, batch_date, load_type: str, now=None) -> DataFrame:
    return df.withColumns({
        "batch_date": F.lit(batch_date).cast("date"),
        "ingestion_ts": as_timestamp(now),
        "load_type": F.lit(load_type),
    })


def full_load(source: DataFrame, batch_date, now=None) -> DataFrame:
    """Every source row plus batch date, ingestion time and load type 'full'."""
    return with_load_audit(source, batch_date, "full", now)


def incremental_load(source: DataFrame, column: str, low, high, batch_date, now=None) -> DataFrame:
    """Rows with ``low < column <= high`` (a NULL column never loads), with load audit columns.

    ``low`` and ``high`` may be Python values or Columns.
    """
    lo = low if isinstance(low, Column) else F.lit(low).cast("timestamp")
    hi = high if isinstance(high, Column) else F.lit(high).cast("timestamp")
    rows = source.filter((F.col(column) > lo) & (F.col(column) <= hi))
    return with_load_audit(rows, batch_date, "incremental", now)


def stored_mark(marks: DataFrame, source_table: str):
    """The source's current mark as a value, read once before extracting.

    A single aggregate row; fixing it (and ``high``) as literals lets Spark
    push the whole window into the source scan.
    """
    return mark_for(marks, source_table).first()["low"]


def incremental_window(source: DataFrame, marks: DataFrame, source_table: str, column: str, high, batch_date, now=None) -> DataFrame:
    """Incremental load from the stored mark of ``source_table`` up to the fixed ``high``."""
    return incremental_load(source, column, stored_mark(marks, source_table), high, batch_date, now)


def new_mark(spark: SparkSession, loaded_rows: int, source_table: str, high, run_id: str, now=None) -> DataFrame:
    """The history row that records ``high`` after a successful copy."""
    return spark.range(1).select(
        F.lit(source_table).alias("source_table"),
        F.lit(high).cast("timestamp").alias("last_watermark"),
        F.lit(1).cast("int").alias("is_active"),
        F.lit(run_id).alias("run_id"),
        F.lit(int(loaded_rows)).cast("long").alias("rows_copied"),
        as_timestamp(now).alias("updated_ts"),
    )


def watermark_advance(marks: DataFrame, loaded_rows: int, source_table: str, high, run_id: str, now=None) -> DataFrame:
    """The mark history plus one row recording ``high`` after a successful copy."""
    row = new_mark(marks.sparkSession, loaded_rows, source_table, high, run_id, now)
    return marks.select(*row.columns).unionByName(row)


def csv_quoted_sink(df: DataFrame, path: str) -> int:
    """Write headered CSV with every field quoted and quotes doubled, as ``csv_scan`` reads it; returns the rows written."""
    import uuid

    from pyspark.sql import Observation

    obs = Observation(f"csv_rows_{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").option("header", "true").option(
        "quoteAll", "true"
    ).option("escape", '"').csv(path)
    return int(obs.get["rows"])


def dimension_ingest(named_sources: dict[str, DataFrame], write, now=None) -> DataFrame:
    """Append each source unchanged, plus ``bronze_ingestion_ts``; return rows written per table.

    ``write(df, table_name) -> rows`` performs the append (for example
    ``Lake.append`` followed by ``Lake.register``); rows are counted during the write.
    """
    spark: SparkSession | None = None
    results = []
    for name, df in named_sources.items():
        spark = df.sparkSession
        rows = write(df.withColumn("bronze_ingestion_ts", as_timestamp(now)), name)
        results.append((name, int(rows)))
    return spark.createDataFrame(results, "table_name string, rows_written long")
