"""Lenient parsing of landed text fields.

Landing files carry every field as text. These parsers never raise: text
that does not have the expected shape becomes NULL, which downstream
quality rules can count and quarantine. Timestamps are parsed with an
explicit UTC offset so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional minus sign, digits, optional decimal point followed by digits.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?$"
INTEGER_TEXT = r"^-?[0-9]+$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TS_SECONDS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"
EVENT_TS_MICROS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z$"

MONEY = "decimal(18,2)"
RATE = "decimal(18,6)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c) -> Column:
    """True when the text is a plain decimal number; NULL text gives False."""
    return F.coalesce(_col(c).rlike(DECIMAL_TEXT), F.lit(False))


def parse_decimal(c, type_name: str = MONEY) -> Column:
    """Decimal from plain number text, rounded half up to the type's scale, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(type_name))


def parse_int(c) -> Column:
    """Integer from integer text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("int"))


def parse_date(c) -> Column:
    """Date from 'yyyy-MM-dd' text naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def parse_utc_timestamp(c) -> Column:
    """Timestamp from 'yyyy-MM-dd HH:mm:ss' text read as UTC, else NULL."""
    c = _col(c)
    return F.when(
        c.rlike(TIMESTAMP_TEXT),
        F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")),
    )


def parse_event_time(c) -> Column:
    """Event time from ISO text with or without six fraction digits and 'Z', as UTC."""
    c = _col(c)
    return (
        F.when(
            c.rlike(EVENT_TS_SECONDS),
            F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        )
        .when(
            c.rlike(EVENT_TS_MICROS),
            F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSX")),
        )
    )


def parse_flag(c) -> Column:
    """1/0 from '1'/'0'/'true'/'false' (case ignored), else NULL."""
    v = F.lower(_col(c))
    return F.when(v.isin("1", "true"), F.lit(1)).when(v.isin("0", "false"), F.lit(0)).cast("int")


def utc_hour(ts) -> Column:
    """Hour of day (0-23) of a timestamp in UTC, whatever the session zone."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session zone."""
    days = F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def round_half_up_pct(numerator, denominator) -> Column:
    """numerator / denominator x 100, rounded half up to 2 places, as a double.

    For non-negative counts this is (20000 n + d) div (2 d) / 100, computed in
    exact integer arithmetic so the value never depends on floating-point
    rounding; NULL when the denominator is 0 or NULL.
    """
    n = _col(numerator).cast("long")
    d = _col(denominator).cast("long")
    a = F.lit(20000) * n + d
    b = F.lit(2) * d
    quotient = ((a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")).cast("long")
    return F.when(d > 0, quotient / F.lit(100.0))
