"""Late landing files, loaded through every layer of a lake that already stands.

Each layer is written before the next one reads it. Bronze and the quarantine of
bad lines take each file once, and the later layers replace rows by key, so
loading the same files again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators import bronze, fx
from ledgerlake.operators import transactions as tx
from ledgerlake.operators.bronze import as_timestamp
from ledgerlake.operators.latest import keep_latest
from ledgerlake.operators.maintenance import merge_upsert
from ledgerlake.plans import flows
from ledgerlake.sources.lake import Lake
from ledgerlake.sources.landing import parse_landing_lines

log = logging.getLogger(__name__)

RULE_MALFORMED = "malformed_line"


def _append_new_files(lake: Lake, rows: DataFrame, table: str, file_col: str, partition_cols=()) -> int:
    """Append the rows of files that the table doesn't hold yet; landed files never change."""
    if lake.exists(table):
        rows = rows.join(lake.read(table).select(file_col).distinct(), file_col, "left_anti").select(*rows.columns)
    return lake.append(rows, table, partition_cols=partition_cols)


def backfill_landing_lines(
    lake: Lake, lines: DataFrame, products: DataFrame, fx_rates: DataFrame, load_date: dt.date, now=None
) -> None:
    """Load the lines of late files (file_name, line_no, line) and bring silver, fact and gold up to date.

    Malformed lines and lines that break a required-field rule go to quarantine
    with their text. Of passing lines with the same transaction_id the last one
    counts (by file name, then line number). It replaces the stored silver row,
    unless its USD amount is negative: then it is held back. A row that was held back
    before leaves that quarantine once a late line has corrected it.
    """
    lake.replace(parse_landing_lines(lines.select("file_name", "line_no", "line", F.col("line").alias("text"))), "late_lines")
    parsed = lake.read("late_lines")
    passes = bronze.passes_required()
    rules = F.when(F.col("corrupt_record").isNotNull(), F.array(F.lit(RULE_MALFORMED))).otherwise(bronze.failed_rules())
    rejected = parsed.filter(~passes).select("file_name", "line_no", F.col("text").alias("line"), rules.alias("failed_rules"))
    bad = _append_new_files(lake, rejected, "quarantine_late_lines", "file_name")

    landed = parsed.filter(passes).withColumns({
        "source_file": F.col("file_name"), "load_date": F.lit(load_date), "landed_ts": as_timestamp(now),
    })
    good = _append_new_files(
        lake, bronze.bronze_rows(landed, now), "bronze_transactions", "source_file", flows.BRONZE_PARTITIONS
    )
    log.info("late files: %s new bronze rows, %s new rejects", good, bad)

    last = keep_latest(landed, ["transaction_id"], [F.col("file_name").desc(), F.col("line_no").desc()])
    lake.replace(tx.cast_transactions(bronze.bronze_rows(last, now)), "late_transactions")
    typed = lake.read("late_transactions")
    held = lake.read("quarantine_silver_transactions")
    untouched = held.join(typed.select("transaction_id"), "transaction_id", "left_anti")
    rejects = tx.negative_amount_rejects(typed, now).select(*untouched.columns)
    lake.write_version(untouched.unionByName(rejects), "quarantine_silver_transactions")

    lake.replace(tx.silver_from_typed(typed, fx.fx_latest_rate(fx_rates), now), "silver_updates")
    merged = merge_upsert(flows.read_silver(lake), lake.read("silver_updates"), ["transaction_id"], ("batch_date",))
    version, observed = lake.stage_version(merged, "silver_transactions", ("batch_date",), tx.assertion_metrics(), clustered=True)
    tx.check_assertions(observed)
    lake.publish_version("silver_transactions", version)

    flows.write_fact(lake, flows.read_silver(lake), flows.read_customers(lake), products, now)
    for name in flows.GOLD_AGGREGATES:
        flows.write_gold(lake, name)
