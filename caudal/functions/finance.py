"""Finance formulas as column expressions: compound growth, goal payments, credit score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caudal.functions.text import col_of

# Credit score weights of the five factors, and the score range.
SCORE_WEIGHTS = {"payment_history": 0.35, "utilization": 0.30, "age_years": 0.15,
                 "types": 0.10, "applications": 0.10}
SCORE_MIN, SCORE_SPAN = 400, 450

# Inclusive score bands, lowest first.
CREDIT_BANDS = [(400, 579, "400-579"), (580, 649, "580-649"), (650, 699, "650-699"),
                (700, 749, "700-749"), (750, 850, "750-850")]


def _unit(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def credit_score(credit="credit", weights: dict[str, float] | None = None) -> Column:
    """Score on 400-850 from five factors each clamped to [0, 1]; null if any is missing.

    Factors: payment history / 100, 1 - utilization / 100, age in years / 20,
    credit types / 5 and 1 - new applications / 6, weighted by ``weights``
    (default ``SCORE_WEIGHTS``, keyed by factor).
    """
    weights = weights or SCORE_WEIGHTS
    c = col_of(credit)
    h, u, a, t, p = (c[f] for f in SCORE_WEIGHTS)
    factors = {"payment_history": _unit(h / 100), "utilization": _unit(1 - u / 100),
               "age_years": _unit(a / 20), "types": _unit(t / 5), "applications": _unit(1 - p / 6)}
    total = None
    for name in SCORE_WEIGHTS:
        term = F.lit(weights[name]) * factors[name]
        total = term if total is None else total + term
    complete = c.isNotNull() & h.isNotNull() & u.isNotNull() & a.isNotNull() & t.isNotNull() & p.isNotNull()
    return F.when(complete, F.round(F.lit(SCORE_MIN) + F.lit(SCORE_SPAN) * total).cast("int"))


def credit_band(score, bands=CREDIT_BANDS) -> Column:
    """Inclusive band label of a score; null outside every band."""
    s = col_of(score)
    expr = None
    for lo, hi, label in bands:
        cond = s.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def future_value(principal, payment, annual_pct, years, periods_per_year: int = 12,
                 due: bool = False) -> Column:
    """Compound growth with a payment every period: P(1+r)^n + PMT((1+r)^n - 1)/r.

    r is the annual percent over 100 * ``periods_per_year`` and n is
    ``periods_per_year`` times the years; at r = 0 the value is P + PMT * n.
    Payments fall at the end of each period, or at its start when ``due``
    (an annuity due, one more period of growth per payment).
    """
    p = col_of(principal).cast("double")
    pmt = col_of(payment).cast("double")
    r = col_of(annual_pct).cast("double") / (100 * periods_per_year)
    n = col_of(years).cast("double") * periods_per_year
    growth = F.pow(1 + r, n)
    annuity = pmt * (growth - 1) / r
    if due:
        annuity = annuity * (1 + r)
    return F.when(r == 0, p + pmt * n).otherwise(p * growth + annuity)


def goal_payment(target, months, annual_pct) -> Column:
    """Monthly saving that reaches target after n months: target*r/((1+r)^n - 1), target/n at r = 0."""
    tgt = col_of(target).cast("double")
    n = col_of(months).cast("double")
    r = col_of(annual_pct).cast("double") / 1200
    ok = n.isNotNull() & (n != 0)
    return F.when(ok, F.when(r == 0, tgt / n).otherwise(tgt * r / (F.pow(1 + r, n) - 1)))


def whole_years_between(birth, as_of: str) -> Column:
    """Completed years from a birth date to a fixed 'yyyy-MM-dd' date."""
    b = col_of(birth)
    d = F.to_date(F.lit(as_of))
    before_birthday = (F.date_format(d, "MMdd") < F.date_format(b, "MMdd")).cast("int")
    return F.year(d) - F.year(b) - before_birthday
