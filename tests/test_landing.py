"""Raw landing CSV parsing, recursive copies and file lineage."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from ledgerlake.schemas import TXN_FILE_COLUMNS
from ledgerlake.sources.landing import HEADER_LINE, copy_landing_tree, file_lineage, parse_landing_lines
from ledgerlake.session import new_run_dir

# A transaction line made up for the test.
GOOD = "T1,C1,P1,Cards,2024-01-01,10:00:00,2024-01-01 10:00:00,1.00,USD,1.00,0.00,1.00,ATM,Completed,USA,0,0,R1,2024-01-01,CORE,2024-01-01 11:00:00"


def _lines(spark, lines):
    return spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(lines)], "file_name string, line_no int, line string")


def test_parse_good_quoted_and_corrupt_lines(spark):
    quoted = GOOD.replace(",Cards,", ',"Cards, Retail",').replace(",R1,", ',"AB""X",')
    lines = [HEADER_LINE, GOOD, quoted, "", "   ", "#trailer", GOOD.rsplit(",", 3)[0], GOOD + ",extra",
             GOOD.replace(",Cards,", ',"Cards,'), GOOD.replace(",ATM,", ",,"), GOOD.replace(",ATM,", ", ATM ,")]
    out = {r.line_no: r for r in parse_landing_lines(_lines(spark, lines)).collect()}
    assert sorted(out) == [2, 3, 6, 7, 8, 9, 10, 11]
    assert out[2].corrupt_record is None and out[2].transaction_id == "T1" and out[2].ingestion_ts == "2024-01-01 11:00:00"
    assert out[3].product_category == "Cards, Retail" and out[3].reference_number == 'AB"X'
    for bad in (6, 7, 8, 9):
        assert out[bad].corrupt_record == lines[bad - 1] and all(out[bad][c] is None for c in TXN_FILE_COLUMNS)
    assert out[10].channel is None and out[10].corrupt_record is None
    assert out[11].channel == " ATM "


def _write_tree(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")


def test_copy_keeps_folders_and_quotes_every_field(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir=new_run_dir(spark, "t"))
    _write_tree(landing, {"a/2024/01/x.csv": [HEADER_LINE, GOOD, GOOD], "b/y.csv": [HEADER_LINE, GOOD, ""]})
    bronze = new_run_dir(spark, "bronze")
    report = {r.source_file: r for r in copy_landing_tree(spark, landing, bronze, dt.date(2024, 1, 2)).collect()}
    assert report["a/2024/01/x.csv"].data_lines == 2 and report["a/2024/01/x.csv"].target_folder == "a/2024/01"
    assert report["b/y.csv"].data_lines == 2 and report["b/y.csv"].batch_date == dt.date(2024, 1, 2)
    written = [f for f in os.listdir(os.path.join(bronze, "a/2024/01")) if f.endswith(".csv")]
    assert written
    with open(os.path.join(bronze, "a/2024/01", written[0]), encoding="utf-8") as fh:
        first, second = fh.readline().strip(), fh.readline().strip()
    assert first.startswith('"transaction_id","customer_id"') and second.startswith('"T1","C1"')


def test_file_lineage_counts_data_lines(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir=new_run_dir(spark, "t"))
    _write_tree(landing, {"d/one.csv": [HEADER_LINE, GOOD, GOOD, "#trailer", "  "], "e/f/two.csv": [HEADER_LINE, GOOD]})
    got = {r.source_file_name: r.records for r in file_lineage(spark, landing).collect()}
    assert got == {"one.csv": 3, "two.csv": 1}


def test_permissive_scan_keeps_malformed_lines(spark):
    from ledgerlake.sources.landing import csv_permissive_scan, csv_scan

    landing = tempfile.mkdtemp(prefix="landing-", dir=new_run_dir(spark, "t"))
    _write_tree(landing, {"x/a.csv": [HEADER_LINE, GOOD, GOOD + ",extra", "T9,short"]})
    rows = csv_permissive_scan(spark, landing).collect()
    assert sorted(r.corrupt_record is None for r in rows) == [False, False, True]
    assert csv_scan(spark, landing).count() == 3


def test_dimension_tables_readable_by_name(spark, sf0001):
    from ledgerlake.plans import jobs

    counts = {r.table_name: r.rows_written for r in jobs.dimension_ingest(spark, sf0001).collect()}
    assert spark.table("bronze.products").count() == counts["products"]
    assert "bronze_ingestion_ts" in spark.table("bronze.fx_rates").columns
    jobs.dimension_ingest(spark, sf0001)
    assert spark.table("bronze.products").count() == counts["products"]


def test_unicode_blank_lines_give_no_row(spark):
    lines = [HEADER_LINE, GOOD, " ", " \t ", "\u00a0", "\u00a0 "]
    assert parse_landing_lines(_lines(spark, lines)).count() == 1


def test_copy_keeps_every_field_of_malformed_lines(spark):
    landing = tempfile.mkdtemp(prefix="landing-", dir=new_run_dir(spark, "t"))
    long_line = GOOD + ",extra"
    _write_tree(landing, {"z/q.csv": [HEADER_LINE, long_line, 'T2,"open quote', "", GOOD]})
    bronze = new_run_dir(spark, "bronze")
    copy_landing_tree(spark, landing, bronze, dt.date(2024, 1, 2)).collect()
    with open(os.path.join(bronze, "z", "q.csv"), encoding="utf-8") as fh:
        out = fh.read().split("\n")
    assert out[1].count('","') == 21 and out[1].endswith('"extra"')
    assert out[2] == '"T2,""open quote"' and out[3] == "" and out[4].startswith('"T1","C1"')


def test_files_of_any_length_are_copied_alike(spark):
    src = tempfile.mkdtemp(prefix="landing-", dir=new_run_dir(spark, "t"))
    body = [GOOD.replace("T1,", f"T{i},", 1) for i in range(20_000)]
    _write_tree(src, {"p/long.csv": [HEADER_LINE, *body], "p/short.csv": [HEADER_LINE, body[0]], "top.csv": [HEADER_LINE]})
    bronze = new_run_dir(spark, "bronze")
    report = {r.source_file: r.data_lines for r in copy_landing_tree(spark, src, bronze, dt.date(2024, 1, 2)).collect()}
    assert report == {"p/long.csv": 20_000, "p/short.csv": 1, "top.csv": 0}
    assert sorted(f for f in os.listdir(os.path.join(bronze, "p")) if not f.startswith(".")) == ["long.csv", "short.csv"]
    assert os.path.exists(os.path.join(bronze, "top.csv"))
    with open(os.path.join(bronze, "p", "long.csv"), encoding="utf-8") as fh:
        rows = fh.read().splitlines()
    assert [r.split(",")[0] for r in rows] == ['"transaction_id"', *(f'"T{i}"' for i in range(20_000))]


def test_very_long_fields_parse(spark):
    rest = "," * 20
    fields = ["x" * 200_000, '""' * 5_000, "," * 5_000]
    lines = [f'"{field}"{rest}' for field in fields] + ['"open' + "," * 5_000]
    rows = parse_landing_lines(_lines(spark, lines)).collect()
    assert {r.transaction_id for r in rows} == {fields[0], '"' * 5_000, fields[2], None}
    assert [r.corrupt_record for r in rows if r.corrupt_record] == [lines[-1]]
