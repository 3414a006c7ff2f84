"""Column rules for ledger rows: kind normalisation, validity, month, sign."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.text import col_of, ustrip, utc_month
from caudal.schemas import MONEY

KINDS = ("income", "expense")


def norm_kind(c="kind") -> Column:
    """Kind trimmed of white space and lower-cased."""
    return F.lower(ustrip(c))


def kind_ok(c="kind") -> Column:
    return F.coalesce(norm_kind(c).isin(*KINDS), F.lit(False))


def amount_ok(c="amount") -> Column:
    return F.coalesce(col_of(c) > 0, F.lit(False))


def is_valid(kind="kind", amount="amount") -> Column:
    """Filter condition: kind is income or expense and amount is above 0 (null fails).

    The amount test is a plain comparison so Parquet receives it as a
    pushed filter; use ``kind_ok`` / ``amount_ok`` where a null must read
    as false rather than unknown.
    """
    return (col_of(amount) > 0) & norm_kind(kind).isin(*KINDS)


def month_of(ts="ts") -> Column:
    return utc_month(ts)


def month_bounds(month: str) -> tuple[datetime, datetime]:
    """Half-open UTC range of a 'yyyy-MM' month, as instants Parquet can push down."""
    year, mon = (int(x) for x in month.split("-"))
    lo = datetime(year, mon, 1, tzinfo=timezone.utc)
    hi = datetime(year + (mon == 12), mon % 12 + 1, 1, tzinfo=timezone.utc)
    return lo, hi


def in_month(month: str, ts="ts") -> Column:
    lo, hi = month_bounds(month)
    ts = col_of(ts)
    return (ts >= F.lit(lo)) & (ts < F.lit(hi))


def money(c) -> Column:
    return col_of(c).cast(MONEY)


def sign_of(balance) -> Column:
    b = col_of(balance)
    return F.when(b > 0, "positive").when(b < 0, "negative").otherwise("zero")
