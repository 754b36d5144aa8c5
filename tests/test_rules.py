"""Column rules and parsers on small hand-built rows, including odd values."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from ledgerlake.functions import parsing, privacy, rules


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_decimal_parsing(spark):
    rows = spark.createDataFrame([("1.005",), ("-0.015",), ("1.2.3",), ("abc",), ("",), ("N/A",), (None,), ("12",)], "v string")
    got = [r["r"] for r in rows.select(parsing.parse_decimal("v").alias("r")).collect()]
    D = decimal.Decimal
    assert got == [D("1.01"), D("-0.02"), None, None, None, None, None, D("12.00")]


def test_date_and_timestamp_parsing(spark):
    rows = spark.createDataFrame(
        [("2024-02-29", "2024-02-29 23:59:59"), ("2023-02-30", "2023-02-30 10:00:00"), ("2024/07/29", "2024/07/29 09:01:56"),
         ("00/00/0000", None)],
        "d string, t string",
    )
    out = rows.select(parsing.parse_date("d").alias("d"), parsing.utc_hour(parsing.parse_utc_timestamp("t")).alias("h")).collect()
    assert [str(r["d"]) if r["d"] else None for r in out] == ["2024-02-29", None, None, None]
    assert [r["h"] for r in out] == [23, None, None, None]


def test_event_time_forms(spark):
    rows = spark.createDataFrame([("2023-01-03T15:06:19",), ("2023-01-03T15:06:19.910734Z",), ("2023-01-03 15:06:19",)], "v string")
    out = [r["s"] for r in rows.select(F.unix_micros(parsing.parse_event_time("v")).alias("s")).collect()]
    assert out[0] == 1672758379000000
    assert out[1] == 1672758379910734
    assert out[2] is None


def test_flag_parsing(spark):
    rows = spark.createDataFrame([("1",), ("true",), ("FALSE",), ("0",), ("yes",), (None,)], "v string")
    assert [r["r"] for r in rows.select(parsing.parse_flag("v").alias("r")).collect()] == [1, 1, 0, 0, None, None]


def test_round_half_up_percentage(spark):
    rows = spark.createDataFrame([(1, 20), (1, 10), (1, 9), (2, 3), (1, 8), (0, 0), (5, 5)], "n long, d long")
    got = [r["p"] for r in rows.select(parsing.round_half_up_pct("n", "d").alias("p")).collect()]
    assert got == [5.0, 10.0, 11.11, 66.67, 12.5, None, 100.0]


def test_status_whitelist(spark):
    rows = spark.createDataFrame([("completed",), ("COMPLETED ",), ("On Hold",), ("Settled",), (None,), ("Reversed",)], "v string")
    batch = [r["r"] for r in rows.select(rules.normalize_status("v").alias("r")).collect()]
    assert batch == ["COMPLETED", "UNKNOWN", "UNKNOWN", "UNKNOWN", "UNKNOWN", "REVERSED"]
    stream = [r["r"] for r in rows.select(rules.normalize_status("v", rules.STREAM_STATUSES).alias("r")).collect()]
    assert stream[-1] == "UNKNOWN"


def test_amount_band_boundaries_and_scores(spark):
    rows = spark.createDataFrame(
        [(decimal.Decimal("999.99"), 0), (decimal.Decimal("1000"), 1), (decimal.Decimal("100000"), 0),
         (decimal.Decimal("100000.01"), None), (None, 1)],
        "usd decimal(18,2), flag int",
    )
    out = rows.select(
        rules.amount_band("usd").alias("band"),
        rules.batch_anomaly_score("flag", rules.amount_band("usd")).alias("score"),
        rules.suspicious_gold("flag", "usd").alias("susp"),
    ).collect()
    assert [r["band"] for r in out] == ["micro", "small", "large", "large", None]
    assert [r["score"] for r in out] == [0.0, 0.5, 0.4, None, 0.5]
    assert [r["susp"] for r in out] == [0, 1, 0, 1, 1]


def test_stream_score_and_severity(spark):
    rows = spark.createDataFrame(
        [(None, 50000.01, 1), (0, 50000.01, 0), (1, 100.0, 0), (0, 70000.01, 0), (0, 10.0, 1)],
        "flag int, usd double, intl int",
    )
    t = rules.stream_score_tenths("flag", "usd", "intl")
    out = rows.select(t.alias("t"), rules.alert_severity("usd", t).alias("sev")).collect()
    assert [r["t"] for r in out] == [5, 4, 5, 4, 1]
    # 0.4 + 0.1 reaches the 0.5 alert threshold exactly; HIGH without suspicion is possible.
    assert [r["sev"] for r in out] == ["HIGH", "HIGH", "MEDIUM", "CRITICAL", "LOW"]


def test_masking(spark):
    # Contact details below are made up for the test.
    emails = spark.createDataFrame([("pat@example.org",), ("@x.io",), ("noat",), (None,), ("ñu@ü.de",)], "v string")
    assert [r["r"] for r in emails.select(privacy.mask_email("v").alias("r")).collect()] == [
        "p***@e***.com", "***@x***.com", None, None, "ñ***@ü***.com"
    ]
    phones = spark.createDataFrame([("+14847959860",), ("12",), (None,)], "v string")
    assert [r["r"] for r in phones.select(privacy.mask_phone("v").alias("r")).collect()] == ["****9860", "****12", None]


def test_change_hash_encodes_nulls(spark):
    rows = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    hashes = [r["h"] for r in rows.select(privacy.change_hash("x", "y", "z").alias("h")).collect()]
    assert hashes[0] != hashes[1]
    import hashlib

    assert hashes[0] == hashlib.sha256("a|\\N|b".encode()).hexdigest()


def test_dob_token(spark):
    rows = spark.createDataFrame([("1990-01-01", "CUST1"), (None, "CUST2")], "dob string, id string")
    import hashlib

    got = [r["t"] for r in rows.select(privacy.dob_token("dob", "id").alias("t")).collect()]
    assert got == [hashlib.sha256(b"1990-01-01|CUST1").hexdigest(), hashlib.sha256(b"CUST2").hexdigest()]
