"""Masking, tokenising and change hashing of customer attributes.

This is masking, not anonymisation: the birth-date token is an unsalted
SHA-256 unless a secret is supplied, so it can be guessed from the customer id
and a plausible birth date.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.parsing import _col

# Text written for a NULL value inside the change hash, so that
# (a, NULL, b) and (a, b, NULL) hash differently.
NULL_TOKEN = "\\N"

# Tracked customer attributes: a change to any of them opens a new version.
TRACKED_COLUMNS = ("segment", "risk_rating", "kyc_status", "credit_score", "annual_income_usd", "is_active")


def mask_email(c) -> Column:
    """'pat@example.org' -> 'p***@e***.com'; NULL or no '@' gives NULL."""
    c = _col(c)
    parts = F.split(c, "@", 2)
    local, domain = F.element_at(parts, 1), F.element_at(parts, 2)
    return F.when(
        F.instr(c, "@") > 0,
        F.concat(F.substring(local, 1, 1), F.lit("***@"), F.substring(domain, 1, 1), F.lit("***.com")),
    )


def mask_phone(c) -> Column:
    """'****' plus the last four characters (all of them if shorter); NULL stays NULL."""
    c = _col(c)
    last4 = F.when(F.length(c) <= 4, c).otherwise(F.substring(c, -4, 4))
    return F.when(c.isNotNull(), F.concat(F.lit("****"), last4))


def dob_token(dob, customer_id, secret: str | None = None) -> Column:
    """Hex SHA-256 of 'dob|customer_id' (customer_id alone when dob is NULL)."""
    text = F.concat_ws("|", _col(dob), _col(customer_id))
    if secret:
        text = F.concat(text, F.lit("|"), F.lit(secret))
    return F.sha2(text, 256)


def change_hash(*cols) -> Column:
    """Hex SHA-256 of the given columns as text joined by '|', NULL written as \\N."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_TOKEN)) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)


def of_other_customers(customer_ids: Collection[str]) -> Column:
    """True for rows of any customer but these, compared exactly as written, and for rows that name none."""
    return ~F.coalesce(F.col("customer_id").isin(list(customer_ids)), F.lit(False))
