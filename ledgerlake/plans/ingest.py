"""Config-driven ingestion runs over the source control table.

The control table lists a handful of sources; it is read on the driver to
launch one distributed load per source, the same way an orchestrator walks its
configuration. Each load is a Spark read, an optional window filter and a
quoted CSV write under the source's target folder for the batch date.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources import extract
from ledgerlake.sources.lake import Lake

log = logging.getLogger(__name__)

WATERMARK_TABLE = "load_watermarks"


def stored_marks(lake: Lake, marks: DataFrame) -> DataFrame:
    """The given mark history and the marks that earlier runs into this lake recorded."""
    if not lake.exists(WATERMARK_TABLE):
        return marks
    recorded = lake.read(WATERMARK_TABLE)
    return marks.select(*recorded.columns).unionByName(recorded)


def target_path(lake: Lake, container: str, folder: str, batch_date) -> str:
    return lake.path(f"{container}/{folder}/batch_date={batch_date}")


def load_source(
    lake: Lake,
    source: DataFrame,
    *,
    container: str,
    folder: str,
    batch_date,
    mode: str,
    marks: DataFrame | None = None,
    source_table: str | None = None,
    watermark_column: str | None = None,
    high=None,
    run_id: str = "ingest-run",
    now=None,
) -> tuple[DataFrame, int, DataFrame | None]:
    """Load one source in full or incrementally; write it as quoted CSV.

    Returns (loaded rows, rows written, new watermark history or None). For an
    incremental load the new mark row is appended to the lake's marks only after
    the write succeeded, and the next run into the same lake starts from it.
    """
    if marks is not None:
        marks = stored_marks(lake, marks)
    if mode == "incremental":
        loaded = extract.incremental_window(source, marks, source_table, watermark_column, high, batch_date, now)
    else:
        loaded = extract.full_load(source, batch_date, now)
    rows = extract.csv_quoted_sink(loaded, target_path(lake, container, folder, batch_date))
    history = None
    if marks is not None and source_table is not None and high is not None:
        history = extract.watermark_advance(marks, rows, source_table, high, run_id, now)
        lake.append(extract.new_mark(lake.spark, rows, source_table, high, run_id, now), WATERMARK_TABLE)
    return loaded, rows, history


def run_configured_sources(
    lake: Lake,
    config: DataFrame,
    resolve: Callable[[str], DataFrame | None],
    marks: DataFrame,
    batch_date,
    high,
    now=None,
    run_id: str = "ingest-run",
) -> DataFrame:
    """Route every config row and load each running source that ``resolve`` can open.

    Unsupported, inactive and unavailable sources are skipped without failing
    the run. Returns the routing decisions.
    """
    routing = extract.route_sources(config)
    for row in routing.filter(F.col("status") == "run").collect():
        source = resolve(row["source_table_or_file"])
        if source is None:
            log.warning("source %s (%s) is not reachable; skipped", row["source_name"], row["source_table_or_file"])
            continue
        incremental = row["load_mode"] == "incremental"
        _, rows, _ = load_source(
            lake,
            source,
            container=row["target_container"],
            folder=row["target_folder"],
            batch_date=batch_date,
            mode=row["load_mode"],
            marks=marks if incremental else None,
            source_table=row["source_table_or_file"] if incremental else None,
            watermark_column=row["watermark_column"] if incremental else None,
            high=high if incremental else None,
            run_id=run_id,
            now=now,
        )
        log.info("loaded %s: %s rows (%s)", row["source_name"], rows, row["load_mode"])
    return routing.select("source_name", "reader", "load_mode", "status")


def incremental_cycle(
    lake: Lake, extracts: DataFrame, source_table: str, column: str, target: str, now=None
) -> DataFrame:
    """Run the scheduled incremental loads of one source in date order; returns a row per run.

    ``extracts`` holds the source as it stood on each snapshot_date. Each run
    copies the rows stamped after the mark that the run before stored, up to its
    own date, and stores its mark only then. A run that is repeated after a
    failure replaces what it wrote. The runs are few: one per extract.
    """
    runs = []
    for number, row in enumerate(extracts.select("snapshot_date").distinct().orderBy("snapshot_date").collect(), 1):
        day, high = row[0], as_of_midnight(row[0])
        low = extract.INITIAL_WATERMARK
        if lake.exists(WATERMARK_TABLE):
            low = extract.stored_mark(lake.read(WATERMARK_TABLE), source_table)
        source = extracts.filter(F.col("snapshot_date") == F.lit(day))
        copied = lake.write_partitioned(
            extract.incremental_load(source, column, low, high, day, now), target, ("batch_date",)
        )
        lake.append(extract.new_mark(lake.spark, copied, source_table, high, f"incremental-{day}", now), WATERMARK_TABLE)
        runs.append((number, day, low, high, copied))
    return lake.spark.createDataFrame(
        runs, "run_no int, extract_date date, low_watermark timestamp, high_watermark timestamp, rows_copied long"
    )


def as_of_midnight(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)
