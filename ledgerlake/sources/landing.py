"""Raw landing CSV: line parsing, recursive copies into bronze, file lineage.

``parse_landing_lines`` turns raw CSV text lines into the 21 transaction
fields with Spark SQL string functions only: one regular expression decides
whether a line is exactly 21 well-formed fields (quoted fields may hold commas,
a doubled quote stands for one), a quote-aware split cuts it, and corrupt lines
keep their text for quarantine. It never fails on a malformed line.
"""

from __future__ import annotations

import datetime as dt
import urllib.parse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.schemas import TXN_FILE_COLUMNS

HEADER_LINE = ",".join(TXN_FILE_COLUMNS)

# One CSV field: a quoted field (doubled quotes inside) or unquoted text without commas or quotes.
# Possessive repeats never go back, so long fields need no stack.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'


def well_formed(n_fields: int) -> str:
    """A regular expression matching a line of exactly ``n_fields`` well-formed CSV fields."""
    return rf"^{_FIELD}(?:,{_FIELD}){{{n_fields - 1}}}$"


WELL_FORMED_21 = well_formed(len(TXN_FILE_COLUMNS))
# Empty or only whitespace, Unicode spaces such as U+00A0 included.
BLANK_LINE = r"(?U)^\s*$"


def is_data_line(line_col="line", header: str = HEADER_LINE):
    """Not a header line and not empty or blank."""
    line = F.col(line_col) if isinstance(line_col, str) else line_col
    return (line != F.lit(header)) & ~line.rlike(BLANK_LINE)


def split_fields(line):
    """The fields of a well-formed line, quotes included; each character is read once."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), 1)


def corrupt_lines(parsed: DataFrame) -> DataFrame:
    """The malformed lines of ``parse_landing_lines`` with their text, for quarantine."""
    return parsed.filter(F.col("corrupt_record").isNotNull()).drop(*TXN_FILE_COLUMNS)


def _unquote(field):
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(field.startswith('"'), inner).otherwise(field)
    return F.when(field == "", F.lit(None).cast("string")).otherwise(value)


def parse_landing_lines(lines: DataFrame, line_col: str = "line", columns=TXN_FILE_COLUMNS) -> DataFrame:
    """Parse data lines into ``columns`` (the 21 transaction fields) plus ``corrupt_record``.

    Other columns of ``lines`` pass through.

    Header and blank lines give no row; every other line gives exactly one.
    Good lines hold the unquoted field texts (blanks kept, empty as NULL);
    corrupt lines (a different field count, or an unbalanced quote) hold NULL
    fields and their text in ``corrupt_record``.
    """
    keep = [c for c in lines.columns if c != line_col]
    header = ",".join(columns)
    data = lines.filter(is_data_line(line_col, header)).withColumn("_ok", F.col(line_col).rlike(well_formed(len(columns))))
    data = data.withColumn("_fields", F.when(F.col("_ok"), split_fields(F.col(line_col))))
    fields = [_unquote(F.get(F.col("_fields"), i)).alias(name) for i, name in enumerate(columns)]
    return data.select(
        *keep,
        *fields,
        F.when(~F.col("_ok"), F.col(line_col)).alias("corrupt_record"),
    )


def read_landing_text(spark: SparkSession, landing_root: str) -> DataFrame:
    """Every line of every file under ``landing_root`` at any depth, with its file path.

    Folders are not read as partition columns.
    """
    return (
        spark.read.option("recursiveFileLookup", "true")
        .text(landing_root)
        .select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file_path"))
    )


def _relative(path_col, root: str):
    root_uri = root.rstrip("/")
    stripped = F.regexp_replace(path_col, r"^file:(//)?", "")
    plain_root = root_uri[len("file:"):] if root_uri.startswith("file:") else root_uri
    return F.when(
        stripped.startswith(plain_root + "/"), F.substring(stripped, F.lit(len(plain_root) + 2), F.lit(1 << 30))
    ).otherwise(stripped)


def csv_scan(
    spark: SparkSession, path: str, columns=TXN_FILE_COLUMNS, recursive: bool = True, multi_line: bool = True
) -> DataFrame:
    """Headered CSV as text columns (comma delimiter, double-quote quoting), never inferred.

    Quoted fields may hold line breaks. Such a file is read by one task; if no field
    holds any, ``multi_line=False`` lets Spark split large files.
    Spark's CSV reader pads short lines and cuts long ones; use
    ``csv_permissive_scan`` to keep malformed lines.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    reader = spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multi_line)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.csv(path)


def csv_permissive_scan(spark: SparkSession, path: str, columns=TXN_FILE_COLUMNS) -> DataFrame:
    """Headered CSV that never fails: malformed lines keep their text in ``corrupt_record``.

    Unlike the CSV reader's permissive mode, a line with too few or too many
    fields counts as malformed. Each row also carries the file it came from.
    """
    lines = read_landing_text(spark, path)
    return parse_landing_lines(lines, "line", columns)


def file_lineage(spark: SparkSession, landing_root: str) -> DataFrame:
    """Per landed file name: the number of data lines (repeats and corrupt lines included)."""
    lines = read_landing_text(spark, landing_root)
    return (
        lines.filter(is_data_line("line"))
        .groupBy(F.element_at(F.split(F.col("file_path"), "/"), -1).alias("source_file_name"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def tag_source_file(df: DataFrame) -> DataFrame:
    """Add the name of the file each row was read from (file-based sources only)."""
    return df.withColumn("source_file_name", F.col("_metadata.file_name"))


_ANY_FIELDS = rf"^{_FIELD}(?:,{_FIELD})*$"


def quote_all_fields(line):
    """The line with every field enclosed in double quotes (inner quotes doubled).

    Fields are cut with the same quote-aware rule as the parser, so a line's
    field count is kept whatever it is. A line with an unbalanced quote becomes
    one quoted field holding the whole line; a blank line stays empty.
    """
    fields = split_fields(line)
    requoted = F.transform(
        fields,
        lambda f: F.concat(
            F.lit('"'),
            F.regexp_replace(
                F.when(f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
                       F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')).otherwise(f),
                '"', '""',
            ),
            F.lit('"'),
        ),
    )
    whole = F.concat(F.lit('"'), F.regexp_replace(line, '"', '""'), F.lit('"'))
    return (
        F.when(line.rlike(BLANK_LINE), line)
        .when(line.rlike(_ANY_FIELDS), F.array_join(requoted, ","))
        .otherwise(whole)
    )


def copy_landing_tree(
    spark: SparkSession, landing_root: str, bronze_root: str, batch_date: dt.date
) -> DataFrame:
    """Copy every file under ``landing_root`` to the same relative folder and name under ``bronze_root``.

    Each file is copied line for line, in order, with every field quoted; lines
    are neither validated nor deduplicated and no field is dropped. A file is
    written by one task, which sorts its lines by their place and spills as
    needed, so short and long files have the same layout. Files are written
    into a staging area, and each is then moved to its final name (a metadata
    rename, as in a job commit). Run each copy into a new bronze root or batch
    folder; files already there are left as they are.
    Returns one row per source file; ``data_lines`` doesn't count the header.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(landing_root).select(
        F.col("value").alias("line"),
        _relative(F.col("_metadata.file_path"), landing_root).alias("_source"),
        F.col("_metadata.file_name").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    ).withColumn("_rel_folder", F.regexp_replace("_source", "/?[^/]*$", ""))
    staging = f"{bronze_root.rstrip('/')}/_staging_{dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    (
        lines.withColumn("value", quote_all_fields(F.col("line")))
        .repartition("_rel_folder", "_file")
        .sortWithinPartitions("_rel_folder", "_file", "_block", "_id")
        .select("value", "_rel_folder", "_file")
        .write.partitionBy("_rel_folder", "_file")
        .mode("errorifexists")
        .text(staging)
    )
    promote_staged_files(spark, staging, bronze_root)
    return lines.groupBy(F.col("_source").alias("source_file")).agg((F.count(F.lit(1)) - 1).alias("data_lines")).select(
        "source_file",
        F.regexp_replace("source_file", "/[^/]*$", "").alias("target_folder"),
        "data_lines",
        F.lit(batch_date).cast("date").alias("batch_date"),
    )


def promote_staged_files(spark: SparkSession, staging: str, target_root: str) -> None:
    """Move ``_rel_folder=f/_file=n/part-*`` to ``target_root/f/n``.

    Runs on the driver through Hadoop's FileSystem API: listings and one rename
    per copied file, the same kind of metadata work as a job commit.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    root = Path(staging)
    fs = root.getFileSystem(conf)

    def children(path, prefix):
        for st in fs.listStatus(path):
            name = st.getPath().getName()
            if name.startswith(prefix):
                yield st.getPath(), urllib.parse.unquote(name[len(prefix):])

    for folder_path, folder in children(root, "_rel_folder="):
        folder = "" if folder == "__HIVE_DEFAULT_PARTITION__" else folder
        for file_path, file_name in children(folder_path, "_file="):
            dest_dir = Path(f"{target_root.rstrip('/')}/{folder}" if folder else target_root.rstrip("/"))
            fs.mkdirs(dest_dir)
            for written, _ in children(file_path, "part-"):
                fs.rename(written, Path(dest_dir, file_name))
    fs.delete(root, True)
