"""Plan shapes that matter at scale: one read of the ledger, filters and column pruning at the
Parquet scan, partial limits for top-k, and no cartesian or nested-loop joins."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from caudal.operators import credit
from caudal.operators import ledger as ledger_ops
from caudal.sources.tables import Tables


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def _scans(plan: str, table: str) -> int:
    details = re.findall(r"^\(\d+\) Scan parquet.*?(?=^\(\d+\)|\Z)", plan, flags=re.M | re.S)
    return sum(1 for d in details if f"/{table}.parquet" in d)


@pytest.mark.parametrize("build", [
    lambda t: ledger_ops.monthly_report(t.ledger),
    lambda t: ledger_ops.ledger_quality_report(t.ledger),
    lambda t: ledger_ops.category_spend(t.ledger),
    lambda t: credit.financial_context(t.ledger, t.profiles, "2026-06"),
])
def test_ledger_is_read_once(spark, sf001, build):
    assert _scans(_plan(build(Tables(spark, sf001))), "ledger") == 1
