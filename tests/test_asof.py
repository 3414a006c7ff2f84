"""Prompts and audits see only what the ledger held at the moment of a request."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from caudal.operators import asof, numbering
from caudal.operators.credit import request_contexts
from caudal.schemas import CHAT_REQUESTS, LEDGER, PROFILES


def _at(day: int, month: int = 6) -> datetime:
    return datetime(2026, month, day)


@pytest.mark.parametrize("split", [False, True])
def test_later_transactions_do_not_show(spark, monkeypatch, split):
    """Made-up rows: one written late for the month, one copy, one written at the moment of a request, other months."""
    if split:
        monkeypatch.setattr(numbering, "MAX_GROUP_ROWS", 2)
    entries = [("i1", "income", 900, "💼 Nómina", 1, 1), ("e1", "expense", 50, "🎬 Ocio", 2, 2),
               ("e1", "expense", 50, "🎬 Ocio", 2, 2), ("e2", "expense", 70, "🏠 Vivienda", 3, 9),
               ("e3", "expense", 30, "🎬 Ocio", 5, 5), ("e4", "expense", 99, None, 20, 20),
               ("e5", "gift", 10, None, 1, 1)]
    ledger = [(tx, "u", kind, Decimal(n), None, c, None, _at(day), _at(written)) for tx, kind, n, c, day, written in entries]
    ledger.append(("old", "u", "income", Decimal(5), None, None, None, _at(1, 5), _at(1, 5)))
    requests = [(name, "c", "u", "¿Cómo voy?", None, "x", _at(day)) for name, day in (("a", 5), ("b", 10), ("c", 30))]
    requests += [("early", "c", "u", "hola", None, "x", _at(30, 5)),
                 ("none", "c", "other", "hola", None, "x", _at(5))]
    ledger = spark.createDataFrame(ledger, LEDGER)
    requests = spark.createDataFrame(requests, CHAT_REQUESTS)

    def sums(*by):
        return asof.known_sums(asof.ledger_moments(ledger, requests, by), by)

    got = {r.request_id: (int(r.income), int(r.expenses)) for r in sums().collect()}
    assert got == {"a": (900, 80), "b": (900, 150), "c": (900, 249), "early": (5, 0)}
    profiles = spark.createDataFrame([("u", None, None, None, None, None, None, None, [], [], [])], PROFILES)
    contexts = {r.request_id: r for r in request_contexts(sums("category"), profiles, requests).collect()}
    assert contexts["a"].top_categories == ["🎬 Ocio"]
    assert contexts["b"].top_categories == ["🎬 Ocio", "🏠 Vivienda"]
    assert contexts["early"].income == 5 and "none" not in contexts
    assert "Gastos 2026-06: $80.00" in contexts["a"].context


def test_stated_figures(spark):
    """Made-up contexts: thousands and decimals, a second line, and lines without a number right after '$'."""
    cases = {"Ingresos del mes: $1,234.50\nIngresos del mes: $9": Decimal("1234.50"), "x\nIngresos del mes: $7": Decimal(7),
             "Ingresos del mes: 12": None, "Ingresos del mes: $-5 $8": None, "Mis Ingresos del mes: $5": None}
    rows = spark.createDataFrame([(c,) for c in cases], "context string")
    got = rows.select("context", asof.stated_figure(asof.STATED_INCOME).alias("n")).collect()
    assert {r.context: r.n for r in got} == cases
