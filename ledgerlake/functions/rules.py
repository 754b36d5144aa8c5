"""Business rules over transactions and events, as Column expressions.

The same rule functions serve the batch silver layer, the gold fact and the
streaming path. Scores are built from whole tenths so that thresholds such as
"at least 0.5" are decided exactly, not by floating-point sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import _col

# Transaction statuses accepted in the batch layer, and in the event feed.
BATCH_STATUSES = ("COMPLETED", "FAILED", "PENDING", "REVERSED")
STREAM_STATUSES = ("COMPLETED", "FAILED", "PENDING")
UNKNOWN_STATUS = "UNKNOWN"

# Currencies the bank settles in (expectations rule valid_currency).
KNOWN_CURRENCIES = ("USD", "INR", "GBP", "EUR", "SGD", "AED", "AUD")

# Amount band upper bounds in USD: micro < 1,000 <= small < 10,000 <= medium < 100,000 <= large.
BAND_MICRO_BELOW = 1000
BAND_SMALL_BELOW = 10000
BAND_MEDIUM_BELOW = 100000

# Gold suspicious rule: flagged by the source, or above this USD amount.
SUSPICIOUS_USD_ABOVE = 100000

# Event feed thresholds (USD).
STREAM_SCORE_AMOUNT_ABOVE = 50000
SEVERITY_CRITICAL_ABOVE = 70000
SEVERITY_HIGH_ABOVE = 50000


def normalize_currency(c) -> Column:
    """Outer blanks removed and upper-cased; NULL stays NULL."""
    return F.upper(F.trim(_col(c)))


def normalize_status(c, allowed=BATCH_STATUSES) -> Column:
    """Upper-cased status when in the allowed list, else 'UNKNOWN' (also for NULL).

    Blanks are not trimmed, so 'COMPLETED ' is unknown. ``allowed=None`` passes
    the upper-cased text through unchanged.
    """
    up = F.upper(_col(c))
    if allowed is None:
        return up
    return F.when(up.isin(*allowed), up).otherwise(F.lit(UNKNOWN_STATUS))


def amount_band(usd) -> Column:
    """micro / small / medium / large by USD amount; NULL amount gives NULL."""
    usd = _col(usd)
    return (
        F.when(usd.isNull(), F.lit(None).cast("string"))
        .when(usd < BAND_MICRO_BELOW, "micro")
        .when(usd < BAND_SMALL_BELOW, "small")
        .when(usd < BAND_MEDIUM_BELOW, "medium")
        .otherwise("large")
    )


def batch_anomaly_tenths(risk_flag, band) -> Column:
    """Batch anomaly score in tenths: 5 x risk_flag, plus 4 for a large band."""
    return F.lit(5) * _col(risk_flag) + F.when(_col(band) == "large", 4).otherwise(0)


def tenths_to_score(tenths) -> Column:
    return (_col(tenths) / F.lit(10.0)).cast("double")


def batch_anomaly_score(risk_flag, band) -> Column:
    """0.5 x risk_flag + 0.4 when the band is large; NULL when risk_flag is NULL."""
    return tenths_to_score(batch_anomaly_tenths(risk_flag, band))


def outcome_flag(status_clean, value: str) -> Column:
    return F.when(_col(status_clean) == value, 1).otherwise(0).cast("int")


def suspicious_gold(risk_flag, usd) -> Column:
    """1 when flagged by the source or above 100,000 USD; NULL tests count as false."""
    hit = (_col(risk_flag) == 1) | (_col(usd) > SUSPICIOUS_USD_ABOVE)
    return F.when(hit, 1).otherwise(0).cast("int")


def suspicious_flag_only(risk_flag_text) -> Column:
    """Lightweight rule: 1 when the source flag text is '1'."""
    return F.when(_col(risk_flag_text) == "1", 1).otherwise(0).cast("int")


def stream_score_tenths(risk_flag, usd, is_international) -> Column:
    """Event anomaly score in tenths: 5 x flag (NULL as 0), +4 above 50,000 USD, +1 international."""
    return (
        F.lit(5) * F.coalesce(_col(risk_flag), F.lit(0))
        + F.when(_col(usd) > STREAM_SCORE_AMOUNT_ABOVE, 4).otherwise(0)
        + F.when(_col(is_international) == 1, 1).otherwise(0)
    )


def alert_severity(usd, score_tenths) -> Column:
    """First match: >70,000 CRITICAL; >50,000 HIGH; score >= 0.5 MEDIUM; else LOW."""
    usd = _col(usd)
    return (
        F.when(usd > SEVERITY_CRITICAL_ABOVE, "CRITICAL")
        .when(usd > SEVERITY_HIGH_ABOVE, "HIGH")
        .when(_col(score_tenths) >= 5, "MEDIUM")
        .otherwise("LOW")
    )


def calendar_parts(date_col, ts_col) -> dict[str, Column]:
    """txn_year/month/day/quarter of the date, txn_hour (UTC) of the timestamp, is_weekend."""
    from ledgerlake.functions.parsing import utc_hour

    d = _col(date_col)
    return {
        "txn_year": F.year(d),
        "txn_month": F.month(d),
        "txn_day": F.dayofmonth(d),
        "txn_quarter": F.quarter(d),
        "txn_hour": utc_hour(ts_col),
        # weekday(): Monday = 0 ... Sunday = 6
        "is_weekend": F.when(d.isNull(), F.lit(None)).when(F.weekday(d) >= 5, 1).otherwise(0).cast("int"),
    }
