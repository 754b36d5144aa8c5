"""Table maintenance: idempotent upserts and clustered compaction rewrites."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.operators.joins import split_by_keys
from ledgerlake.sources.lake import Lake, cluster_for_partitioned_write

# Target bytes per compacted file.
TARGET_FILE_BYTES = 128 * 1024 * 1024


def merge_upsert(target: DataFrame, updates: DataFrame, keys: list[str], partition_cols=()) -> DataFrame:
    """Update rows replace target rows with the same keys; new keys are added.

    ``updates`` must hold one row per key (deduplicate it first). Applying the
    same updates again gives the same table. They are read several times, so pass
    written rows. ``partition_cols`` are those of ``replace_keys``.
    """
    return replace_keys(target, updates, updates, keys, partition_cols)


def replace_keys(target: DataFrame, gone: DataFrame, rows: DataFrame, keys: list[str], partition_cols=()) -> DataFrame:
    """``target`` without the rows whose keys stand in ``gone``, and with ``rows``.

    Rows with other keys aren't shuffled. Name the ``partition_cols`` of a stored target,
    and the new rows are clustered by them, so that the result can be written as clustered.
    """
    others, near = split_by_keys(target, gone, keys)
    changed = near.join(gone.select(*keys), keys, "left_anti").select(*target.columns).unionByName(rows.select(*target.columns))
    return others.unionByName(cluster_for_partitioned_write(changed, partition_cols) if partition_cols else changed)


def _input_stats(spark: SparkSession, path: str) -> tuple[int, int]:
    """(data files, bytes) under ``path``, from the file system listing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    files, size = 0, 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if not name.startswith(("_", ".")):
            files += 1
            size += st.getLen()
    return files, size


def compact_cluster(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    sort_by: tuple[str, ...] = ("customer_id", "transaction_date"),
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Rewrite a Parquet table into fewer files clustered by customer and date.

    Rows are range-partitioned and sorted by ``sort_by`` (customer, then date), so
    files hold contiguous ranges and their min/max statistics prune well. All rows
    of a customer are in one file, unless there are more than fit into one: such a
    customer is split by date over consecutive files.
    The file count comes from the input size and is always below the input's.
    The rewritten table holds exactly the input rows.
    """
    files, size = _input_stats(spark, source_path)
    n = max(1, min(max(files - 1, 1), math.ceil(size / target_file_bytes)))
    source = spark.read.parquet(source_path)
    owner, then = sort_by[0], sort_by[1:]
    sizes = source.groupBy(owner).agg(F.count(F.lit(1)).alias("_rows"))
    large = sizes.filter(F.col("_rows") > source.count() / n).select(F.col(owner).alias("_owner"), F.lit(True).alias("_large"))
    # Only large customers have a second range key, so no border can fall inside another one.
    marked = source.join(large, F.col(owner) == F.col("_owner"), "left")
    within = [F.when(F.col("_large"), F.col(c)) for c in then]
    (
        marked.repartitionByRange(n, owner, *within)
        .drop("_owner", "_large")
        .sortWithinPartitions(*sort_by)
        .write.mode("errorifexists")
        .parquet(target_path)
    )
    return spark.read.parquet(target_path)


def cluster_two_ways(
    lake: Lake, table: str, first: str, second: str, tie: str, least_files: int = 16, target_file_bytes: int = TARGET_FILE_BYTES
) -> str:
    """Rewrite a table so that a lookup by ``first`` alone and one by ``second`` alone each read few files; publish it.

    The range of ``first`` is cut into as many slices as each slice has files, and each
    slice is sorted by ``second``. So a value of either column lies in about the square
    root of all files. Every other slice is sorted backwards: a file that holds the end of
    one slice and the start of the next then has neighbouring values of ``second``.
    ``second`` is a date or a number, and ``tie`` spreads rows that are equal in it.
    Returns the published version's name.
    """
    source = lake.read(table)
    _, size = _input_stats(lake.spark, lake.current_version_path(table) or lake.path(table))
    files = max(least_files, math.ceil(size / target_file_bytes))
    slices = round(math.sqrt(files))
    # Written, since the number of a range must not change when a task is repeated.
    sliced = source.repartitionByRange(files, first).withColumn("_slice", F.floor(F.spark_partition_id() * slices / files))
    lake.replace(sliced, f"{table}_sliced")
    rows = lake.read(f"{table}_sliced")
    order = F.unix_date(second) if dict(source.dtypes)[second] == "date" else F.col(second)
    walked = F.when(F.col("_slice") % 2 == 0, order).otherwise(-order)
    placed = rows.repartitionByRange(files, "_slice", walked, F.xxhash64(tie)).drop("_slice").sortWithinPartitions(first, second)
    version, _ = lake.stage_version(placed, table)
    lake.publish_version(table, version)
    return version


def lookup_cost(lake: Lake, table: str, columns: tuple[str, ...]) -> DataFrame:
    """How many files of ``table`` a lookup of one value reads, averaged over each column's distinct values.

    A file is read if the value lies between its least and greatest one. Distinct values
    are numbered in order, so a file's share is the distance of two numbers.
    """
    rows = lake.read(table)
    found = []
    for column in columns:
        dealt = rows.select(F.col(column).alias("value")).filter("value IS NOT NULL").distinct().repartitionByRange("value")
        lake.replace(dealt.withColumn("range", F.spark_partition_id()), f"{table}_values_{column}")
        values = lake.read(f"{table}_values_{column}")
        # One row per range.
        before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        starts = values.groupBy("range").agg(F.count(F.lit(1)).alias("n")).select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
        inside = F.row_number().over(Window.partitionBy("range").orderBy("value"))
        places = values.withColumn("inside", inside).join(starts, "range").select("value", (F.col("start") + F.col("inside")).alias("place"))
        files = rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.min(column).alias("low"), F.max(column).alias("high"), F.count(F.lit(1)).alias("rows")
        )
        low, high = (places.select(F.col("value").alias(name), F.col("place").alias(f"{name}_place")) for name in ("low", "high"))
        read = files.join(low, "low", "left").join(high, "high", "left").agg(
            F.sum("rows").alias("table_rows"),
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum(F.col("high_place") - F.col("low_place") + 1), F.lit(0)).alias("reads"),
        )
        distinct = values.count()
        found.append(read.select(
            F.lit(column).alias("lookup_column"), "table_rows", F.lit(distinct).cast("long").alias("distinct_values"), "files",
            (F.col("reads") / F.lit(max(1, distinct))).alias("mean_files_read"),
        ))
    together = found[0]
    for one in found[1:]:
        together = together.unionByName(one)
    return together
