"""Property tests over generated landed records (ties, NULLs, repeats, dirty amounts)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlake.operators import bronze
from ledgerlake.operators import transactions as tx
from ledgerlake.schemas import TXN_FILE_COLUMNS

UTC = dt.timezone.utc
SCHEMA = ", ".join(f"{c} string" for c in TXN_FILE_COLUMNS) + ", source_file string, load_date date, landed_ts timestamp"

record = st.fixed_dictionaries({
    "transaction_id": st.sampled_from(["T1", "T2", "T3", None]),
    "customer_id": st.sampled_from(["C1", "C2", None]),
    "amount_usd": st.sampled_from(["10.00", "-5.50", " 7 ", "abc", "", "1.2.3", None, "100000"]),
    "status": st.sampled_from(["Completed", "completed", "COMPLETED ", "On Hold", None]),
    "channel": st.sampled_from(["ATM", "API", None]),
    "hour": st.integers(min_value=0, max_value=2),
    "day": st.integers(min_value=1, max_value=2),
})


def _frame(spark, recs):
    rows = []
    for r in recs:
        values = {c: None for c in TXN_FILE_COLUMNS}
        values.update({k: r[k] for k in ("transaction_id", "customer_id", "amount_usd", "status", "channel")})
        rows.append(tuple(values[c] for c in TXN_FILE_COLUMNS)
                    + (f"f{r['day']}.csv", dt.date(2024, 1, r["day"]), dt.datetime(2024, 1, r["day"], r["hour"], tzinfo=UTC)))
    return spark.createDataFrame(rows, SCHEMA)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=0, max_size=12))
def test_split_is_exact_and_dedup_is_stable(spark, recs):
    landed = _frame(spark, recs)
    good = bronze.bronze_rows(landed)
    bad = bronze.quarantine_rows(landed)
    assert good.count() + bad.count() == len(recs)

    once = tx.dedup_latest(good)
    again = tx.dedup_latest(once.withColumn("bronze_ingestion_ts", F.lit(None)))
    reordered = tx.dedup_latest(good.orderBy(F.rand()))
    rows = sorted(once.collect())
    assert rows == sorted(again.select(*once.columns).collect()) == sorted(reordered.collect())
    ids = [r.transaction_id for r in rows]
    assert len(ids) == len(set(ids)) == good.select("transaction_id").distinct().count()
    for r in rows:
        latest = max(x.landed_ts for x in good.filter(F.col("transaction_id") == r.transaction_id).collect())
        assert r.landed_ts == latest


customer_row = st.fixed_dictionaries({
    "customer_id": st.sampled_from(["C1", "C2", "C3"]),
    "snapshot": st.integers(min_value=0, max_value=2),
    "segment": st.sampled_from(["Retail", " RETAIL ", "SME", None]),
    "credit_score": st.sampled_from(["700", "N/A", None]),
    "is_active": st.sampled_from(["1", "true", "0", None]),
    "updated_hour": st.sampled_from([1, 2, None]),
})

CUSTOMER_SCHEMA = (
    "customer_id string, full_name string, email string, phone string, date_of_birth string, country string,"
    " country_code string, city string, segment string, risk_rating string, kyc_status string,"
    " kyc_verified_date string, kyc_expiry_date string, onboarding_date string, credit_score string,"
    " annual_income_usd string, is_active string, created_at timestamp, updated_at timestamp,"
    " source_system string, snapshot_date date"
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(customer_row, min_size=1, max_size=10))
def test_history_equals_applying_extracts_one_by_one(spark, recs):
    from ledgerlake.operators import customers

    dates = [dt.date(2024, 1, 1), dt.date(2024, 4, 1), dt.date(2024, 7, 1)]
    # Customer records below are made up for the test.
    rows = [
        (r["customer_id"], "Name", "a@b.c", "+100", "1990-01-01", "USA", "US", "X", r["segment"], "Low", "Verified",
         None, None, None, r["credit_score"], "1000.00", r["is_active"], None,
         None if r["updated_hour"] is None else dt.datetime(2024, 1, 1, r["updated_hour"], tzinfo=UTC),
         "CRM", dates[r["snapshot"]])
        for r in recs
    ]
    extracts = customers.prepare_extracts(spark.createDataFrame(rows, CUSTOMER_SCHEMA))
    bulk = customers.scd2_history(extracts)
    present = sorted({d for d in (r.snapshot_date for r in extracts.select("snapshot_date").distinct().collect())})
    dim = None
    for d in present:
        incoming = extracts.filter(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")
        dim = customers._incoming_versions(incoming, d, F.lit(1)) if dim is None else customers.scd2_apply(dim, incoming, d)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    assert sorted(map(repr, bulk.collect())) == sorted(map(repr, dim.select(*customers.DIM_COLUMNS).collect()))
    last = present[-1]
    replay = customers.scd2_apply(bulk, extracts.filter(F.col("snapshot_date") == F.lit(last)).drop("snapshot_date"), last)
    assert sorted(map(repr, replay.select(*customers.DIM_COLUMNS).collect())) == sorted(map(repr, bulk.collect()))


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    st.dictionaries(st.sampled_from([f"T{i}" for i in range(8)]), st.integers(0, 9), max_size=8),
    st.dictionaries(st.sampled_from([f"T{i}" for i in range(8)]), st.integers(10, 19), max_size=8),
)
def test_upsert_matches_brute_force_and_is_idempotent(spark, target, updates):
    from ledgerlake.operators.maintenance import merge_upsert

    schema = "transaction_id string, v int"
    t = spark.createDataFrame(list(target.items()), schema)
    u = spark.createDataFrame(list(updates.items()), schema)
    once = merge_upsert(t, u, ["transaction_id"])
    expected = {**target, **updates}
    assert sorted((r.transaction_id, r.v) for r in once.collect()) == sorted(expected.items())
    twice = merge_upsert(spark.createDataFrame(once.collect(), schema), u, ["transaction_id"])
    assert sorted(twice.collect()) == sorted(once.collect())


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(record, min_size=0, max_size=12))
def test_expectations_match_brute_force(spark, recs):
    import re

    from ledgerlake.operators.quality import expectations, landed_transaction_expectations

    kept, report = expectations(_frame(spark, recs), landed_transaction_expectations())
    number = re.compile(r"-?[0-9]+(\.[0-9]+)?")

    def valid_amount(a):
        return a is not None and number.fullmatch(a.strip(" ")) is not None and float(a) >= 0

    fails = {
        "valid_id": sum(r["transaction_id"] is None for r in recs),
        "valid_amount": sum(not valid_amount(r["amount_usd"]) for r in recs),
        "valid_currency": len(recs),
        "valid_status": sum((r["status"] or "").upper() not in ("COMPLETED", "FAILED", "PENDING", "REVERSED") for r in recs),
        "valid_date": len(recs),
    }
    got = {r.rule: (r.failed_rows, r.total_rows) for r in report.collect()}
    assert got == {k: (v, len(recs)) for k, v in fails.items()}
    assert kept.count() == sum(r["transaction_id"] is not None and valid_amount(r["amount_usd"]) for r in recs)


field_text = st.text(alphabet=st.sampled_from(list('ab ,"é1')), max_size=6)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.lists(field_text, min_size=19, max_size=23), min_size=1, max_size=6))
def test_landing_parser_agrees_with_python_csv(spark, lines):
    import csv
    import io

    from ledgerlake.sources.landing import parse_landing_lines

    texts = []
    for fields in lines:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([("f", i + 1, t) for i, t in enumerate(texts)], "file_name string, line_no int, line string")
    out = {r.line_no: r for r in parse_landing_lines(df).collect()}
    for i, (fields, text) in enumerate(zip(lines, texts), start=1):
        if not text.strip():
            assert i not in out
            continue
        row = out[i]
        if len(fields) == len(TXN_FILE_COLUMNS):
            assert row.corrupt_record is None
            assert [row[c] for c in TXN_FILE_COLUMNS] == [f if f != "" else None for f in fields]
        else:
            assert row.corrupt_record == text and row.transaction_id is None
