"""Credit and planning views against their reference SQL, plus worked examples."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from caudal.functions import finance
from caudal.plans import planning

VIEWS = ["credit_score", "band_credit_scores", "credit_factors", "budget_split", "emergency_fund",
         "recurring_expenses", "trailing_spend", "cashflow_streaks", "rank_debts",
         "project_investments", "savings_goals", "rate_metrics", "compare_instruments",
         "retirement_contributions", "goal_feasibility", "find_subscriptions"]


def test_worked_examples(spark):
    df = spark.createDataFrame(
        [(Decimal("10000.00"), Decimal("0.00"), 10.0, 10), (Decimal("0.00"), Decimal("1000.00"), 10.0, 20)],
        "principal decimal(18,2), payment decimal(18,2), annual_pct double, years int")
    got = [round(r[0], 2) for r in df.select(
        finance.future_value("principal", "payment", "annual_pct", "years")).collect()]
    assert got == [27070.41, 759368.84]
    g = spark.createDataFrame([(Decimal("100000.00"), 12, 10.5)], "target decimal(18,2), months int, annual_pct double")
    assert round(g.select(finance.goal_payment("target", "months", "annual_pct")).first()[0], 2) == 7939.86


def test_score_examples(spark):
    # Made-up profiles (history, utilization, age, types, applications), scored by hand.
    rows = [("full", (100.0, 0.0, 20.0, 5.0, 0.0)), ("beyond", (120.0, -10.0, 30.0, 7.0, -1.0)),
            ("middle", (80.0, 50.0, 10.0, 2.0, 3.0)), ("low", (40.0, 90.0, 2.0, 1.0, 6.0)),
            ("half", (60.0, 60.0, 8.0, 3.0, 3.0)), ("none", None), ("part", (80.0, None, 10.0, 2.0, 3.0))]
    df = spark.createDataFrame(rows, "user_id string, credit struct<payment_history:double, utilization:double,"
                                     " age_years:double, types:double, applications:double>")
    out = {r.user_id: (r.score, r.band) for r in df.select(
        "user_id", finance.credit_score("credit").alias("score")).withColumn(
        "band", finance.credit_band("score")).collect()}
    assert out == {"full": (850, "750-850"), "beyond": (850, "750-850"), "middle": (668, "650-699"),
                   "low": (492, "400-579"), "half": (625, "580-649"), "none": (None, None), "part": (None, None)}


def test_financial_context_covers_every_profile(spark, sf001):
    t = planning.financial_context(spark, sf001)
    from caudal.sources.tables import Tables
    assert t.count() == Tables(spark, sf001).profiles.count()
    assert t.filter(F.col("context").isNull()).count() == 0
    assert t.filter(F.size(F.split("context", "\n")) != 7).count() == 0


def test_financial_context_matches_monthly_report(spark, odd):
    """The month's figures equal the monthly report's row for that month (zeros when absent)."""
    month = "2026-06"
    ctx = planning.financial_context(spark, odd, month)
    from caudal.operators import ledger as ledger_ops
    from caudal.sources.tables import Tables
    report = ledger_ops.monthly_report(Tables(spark, odd).ledger).filter(F.col("month") == month)
    got = {r.user_id: (r.income, r.expenses, r.balance, list(r.top_categories)) for r in ctx.collect()}
    want = {r.user_id: (r.income, r.expenses, r.balance, list(r.top_categories)) for r in report.collect()}
    assert want, "the odd tables hold rows in the month"
    for user, figures in got.items():
        if user in want:
            assert figures == want[user]
        else:
            assert figures[:3] == (0, 0, 0) and figures[3] == []


def _simulated(principal, payment, pct, years, per_year, due):
    balance, r = principal, pct / 100 / per_year
    for _ in range(years * per_year):
        balance = (balance + payment) * (1 + r) if due else balance * (1 + r) + payment
    return balance


@pytest.mark.parametrize("per_year,due", [(12, False), (12, True), (1, False), (1, True), (4, True)])
def test_future_value_against_period_by_period_growth(spark, per_year, due):
    rows = [(10000.0, 0.0, 10.0, 10), (0.0, 1000.0, 10.0, 20), (2500.0, 150.0, 7.5, 3), (500.0, 50.0, 0.0, 4)]
    df = spark.createDataFrame(rows, "principal double, payment double, annual_pct double, years int")
    got = [r[0] for r in df.select(finance.future_value("principal", "payment", "annual_pct", "years",
                                                        per_year, due)).collect()]
    want = [_simulated(*row, per_year, due) for row in rows]
    assert got == pytest.approx(want, rel=1e-9)


def test_rank_debts_extra_goes_to_first_of_method(spark):
    from caudal.operators import planning as pl
    # Made-up debts: a costly small one, a cheap large one, and one without a minimum.
    debts = [("d1", "a", Decimal("500.00"), 30.0, Decimal("50.00")),
             ("d2", "b", Decimal("9000.00"), 8.0, Decimal("200.00")),
             ("d3", "c", Decimal("100.00"), 12.0, None)]
    profiles = spark.createDataFrame(
        [("u1", debts)],
        "user_id string, debts array<struct<debt_id:string, lender:string, balance:decimal(18,2), "
        "annual_pct:double, minimum:decimal(18,2)>>")
    avalanche = {r.debt_id: r.payment for r in pl.rank_debts(profiles, 100).collect()}
    snowball = {r.debt_id: r.payment for r in pl.rank_debts(profiles, 100, "snowball").collect()}
    assert avalanche == {"d1": Decimal("150.00"), "d2": Decimal("200.00"), "d3": None}
    assert snowball == {"d1": Decimal("50.00"), "d2": Decimal("200.00"), "d3": None}
    with pytest.raises(ValueError):
        pl.rank_debts(profiles, 100, "biggest")


def test_score_weights_and_retirement_parameters(spark):
    from datetime import date

    from caudal.operators import credit
    from caudal.operators import planning as pl
    # Made-up profile: perfect history only, everything else at its worst.
    profiles = spark.createDataFrame(
        [("u1", (100.0, 100.0, 0.0, 0.0, 6.0), Decimal("1000.00"), date(1990, 6, 1))],
        "user_id string, credit struct<payment_history:double, utilization:double, age_years:double, "
        "types:double, applications:double>, salary decimal(18,2), birth_date date")
    assert credit.credit_score(profiles).first().score == round(400 + 450 * 0.35)
    only_history = {"payment_history": 1.0, "utilization": 0.0, "age_years": 0.0, "types": 0.0,
                    "applications": 0.0}
    assert credit.credit_score(profiles, only_history).first().score == 850
    r = pl.retirement_contributions(profiles, "2026-12-31", {"employer": "0.1", "worker": "0.05"},
                                    [(40, "young"), (None, "old")]).first()
    assert (r.fund, r.employer, r.worker, r.total) == ("young", Decimal("100.00"), Decimal("50.00"),
                                                       Decimal("150.00"))


def test_subscriptions_with_price_rises(spark):
    """Made-up payments: weekly, monthly and yearly charges that grow dearer, against irregular shopping."""
    from datetime import datetime, timedelta

    from caudal.operators.planning import find_subscriptions
    from caudal.schemas import LEDGER

    start = datetime(2025, 1, 31, 23, 30)
    paid = {"Vídeo  Plus": [(0, 10), (28, 10), (59, 12), (89, 15)], "gimnasio": [(0, 8), (7, 8), (13, 9)],
            "Seguro": [(3, 300), (368, 350)], "dear": [(0, 10), (30, 13), (60, 13)], "twice": [(0, 5), (30, 5), (30, 5), (60, 5)],
            "once": [(0, 5)], "shop": [(0, 5), (9, 7), (40, 6)], "two": [(0, 5), (30, 5)], None: [(0, 5), (30, 5), (60, 5)]}
    rows = [(f"{name}{i}", "u", "expense", Decimal(n), name.upper() if name and i % 2 else name, None, None,
             start + timedelta(days=d), start) for name, steps in paid.items() for i, (d, n) in enumerate(steps)]
    got = {r.merchant: (r.period, r.n_payments, r.first_amount, r.last_amount, r.yearly_cost)
           for r in find_subscriptions(spark.createDataFrame(rows, LEDGER)).collect()}
    assert got == {"video plus": ("monthly", 4, 10, 15, 180), "gimnasio": ("weekly", 3, 8, 9, 468),
                   "seguro": ("yearly", 2, 300, 350, 350)}
