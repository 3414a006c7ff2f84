"""Planning views: budgets, emergency fund, recurring charges, trends, streaks,
debts, projections and retirement shares.

Ledger-based views start from ``valid_transactions`` and aggregate to
(user, month[, category]) first; the windows that follow run over those
small aggregates, never over raw rows.  Profile-based views explode the
per-user lists (debts, goals, plans), which are short per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions import finance
from caudal.functions.ledger import money, sign_of
from caudal.functions.text import ustrip
from caudal.operators.ledger import _signed_sums, merchant_key, valid_transactions

# Budget buckets by the word a category ends with, and each bucket's share of income (50/30/20).
BUCKET_WORDS = {
    "needs": ["Vivienda", "Comida", "Transporte", "Servicios", "Salud", "Educación"],
    "wants": ["Ocio", "Ropa"],
    "savings": ["Inversiones", "Deudas"],
}
BUCKET_TARGETS = {"needs": 0.50, "wants": 0.30, "savings": 0.20}

# Categories counted as fixed monthly spending.
FIXED_WORDS = ["Vivienda", "Servicios", "Deudas", "Educación"]

# Months of fixed spending for the minimum and recommended fund, employed and self-employed.
FUND_MONTHS = {False: (3, 6), True: (6, 12)}

# Reference instruments (annual percent) to compare plans against.
INSTRUMENTS = [("a", 10.5), ("b", 12.0), ("c", 9.0), ("d", 10.0), ("e", 7.0), ("f", 3.0), ("g", 0.0)]

# Retirement contribution shares of salary, and funds by age (inclusive upper bounds).
RETIREMENT_SHARES = {"employer": "0.065", "worker": "0.01125", "state": "0.00225"}
RETIREMENT_FUNDS = [(36, "fund_1"), (45, "fund_2"), (59, "fund_3"), (None, "fund_4")]

# Periods of subscriptions: days between payments, least number of payments, and payments a year.
SUBSCRIPTION_PERIODS = {"weekly": (6, 8, 3, 52), "monthly": (26, 35, 3, 12), "yearly": (351, 379, 2, 1)}
# The most by which a subscription's price may change from one payment to the next.
PRICE_CHANGE_PCT = 25

INFLATION_PCT = 5.0


def _ends_with_any(c: Column, words: list[str]) -> Column:
    trimmed = ustrip(c)
    cond = F.lit(False)
    for w in words:
        cond = cond | trimmed.endswith(w)
    return F.coalesce(cond, F.lit(False))


def bucket_of(category="category", buckets=None) -> Column:
    buckets = buckets or BUCKET_WORDS
    expr = None
    for name, words in buckets.items():
        cond = _ends_with_any(F.col(category), words)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def month_index(month="month") -> Column:
    """Months since year 0 of a 'yyyy-MM' string, so calendar gaps are arithmetic."""
    m = F.col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int") - 1


def budget_split(ledger: DataFrame, buckets=None, targets=None) -> DataFrame:
    """Needs, wants and savings spending per user-month against 50/30/20 of income."""
    return split_budget(valid_transactions(ledger), buckets, targets)


def split_budget(tx: DataFrame, buckets=None, targets=None) -> DataFrame:
    """``budget_split`` of valid transactions (user_id, month, kind, amount, category)."""
    buckets = buckets or BUCKET_WORDS
    targets = targets or BUCKET_TARGETS
    tx = tx.withColumn("bucket", bucket_of("category", buckets))
    zero = F.lit(0)
    aggs = [money(F.sum(F.when(F.col("kind") == "income", F.col("amount")).otherwise(zero))).alias("income")]
    for b in targets:
        aggs.append(money(F.sum(F.when((F.col("kind") == "expense") & (F.col("bucket") == b),
                                       F.col("amount")).otherwise(zero))).alias(b))
    monthly = tx.groupBy("user_id", "month").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(b).alias("actual"),
                              F.lit(str(p)).cast("decimal(4,2)").alias("pct"))
                     for b, p in targets.items()])
    out = monthly.select("user_id", "month", "income", F.inline(rows))
    target = money(F.round(F.col("income") * F.col("pct"), 2))
    return (out.select("user_id", "month", "bucket", "actual", target.alias("target"))
            .withColumn("gap", money(F.col("target") - F.col("actual"))))


def emergency_fund(ledger: DataFrame, profiles: DataFrame, fixed_words=None, fund_months=None) -> DataFrame:
    """Average monthly fixed spending over a user's active months, times 3/6 (6/12 self-employed).

    ``fund_months`` maps self-employed (True/False) to the (minimum,
    recommended) number of months; default ``FUND_MONTHS``.
    """
    fixed_words = fixed_words or FIXED_WORDS
    fund_months = fund_months or FUND_MONTHS
    tx = valid_transactions(ledger)
    is_fixed = (F.col("kind") == "expense") & _ends_with_any(F.col("category"), fixed_words)
    per_month = tx.groupBy("user_id", "month").agg(
        F.sum(F.when(is_fixed, F.col("amount")).otherwise(F.lit(0))).alias("fixed"))
    per_user = per_month.groupBy("user_id").agg(
        (F.sum("fixed").cast("double") / F.count(F.lit(1))).alias("monthly_fixed"))
    se = F.coalesce(F.col("self_employed"), F.lit(False))
    lo_e, hi_e = fund_months[False]
    lo_s, hi_s = fund_months[True]
    return (per_user.join(profiles.select("user_id", "self_employed"), "user_id", "left")
            .select("user_id", "monthly_fixed",
                    (F.when(se, lo_s).otherwise(lo_e) * F.col("monthly_fixed")).alias("minimum"),
                    (F.when(se, hi_s).otherwise(hi_e) * F.col("monthly_fixed")).alias("recommended"),
                    se.alias("self_employed")))


def recurring_expenses(ledger: DataFrame, min_months: int = 2) -> DataFrame:
    """Same user, category and amount charged in at least ``min_months`` distinct months."""
    tx = valid_transactions(ledger).filter((F.col("kind") == "expense") & F.col("category").isNotNull())
    return (tx.select("user_id", "category", "amount", "month").distinct()
            .groupBy("user_id", "category", "amount").agg(F.count(F.lit(1)).alias("n_months"))
            .filter(F.col("n_months") >= min_months))


def find_subscriptions(ledger: DataFrame, periods=None, price_change_pct: int = PRICE_CHANGE_PCT) -> DataFrame:
    """Regular charges per user and merchant, even if their price changes, with what they cost a year.

    All gaps between payments must fit one period, and no price may change by more than ``price_change_pct``.
    Payments are first counted per day, so what is collected per merchant is bounded by the calendar, however
    often somebody shops there; two payments on one day rule a merchant out.
    """
    day = F.to_date(F.to_utc_timestamp("ts", F.current_timezone()))
    tx = (valid_transactions(ledger.withColumns({"merchant": merchant_key(), "day": day}),
                             ("user_id", "kind", "amount", "merchant", "day"))
          .filter((F.col("kind") == "expense") & F.col("merchant").isNotNull()))
    days = tx.groupBy("user_id", "merchant", "day").agg(F.count("*").alias("n"), F.max("amount").alias("amount"))
    paid = (days.groupBy("user_id", "merchant")
            .agg(F.max("n").alias("_most"), F.count("*").alias("n_payments"),
                 F.array_sort(F.collect_list(F.struct("day", "amount"))).alias("_p"))
            .filter((F.col("_most") == 1) & (F.col("n_payments") > 1)))
    steps = F.transform(F.sequence(F.lit(1), F.size("_p") - 1), lambda i: F.struct(
        F.date_diff(F.get("_p", i)["day"], F.get("_p", i - 1)["day"]).alias("days"),
        (F.abs(F.get("_p", i)["amount"] - F.get("_p", i - 1)["amount"]) * 100
         <= F.get("_p", i - 1)["amount"] * price_change_pct).alias("steady")))
    period, per_year = F.lit(None).cast("string"), F.lit(None).cast("int")
    for name, (low, high, least, times) in (periods or SUBSCRIPTION_PERIODS).items():
        fits = ((F.col("n_payments") >= least) & (F.array_min("_s.days") >= low) & (F.array_max("_s.days") <= high)
                & F.forall("_s.steady", lambda steady: steady))
        period, per_year = F.when(fits, name).otherwise(period), F.when(fits, times).otherwise(per_year)
    last = F.element_at("_p", -1)
    return (paid.withColumn("_s", steps).withColumn("period", period).filter(F.col("period").isNotNull())
            .select("user_id", "merchant", "period", "n_payments", F.get("_p", F.lit(0))["amount"].alias("first_amount"),
                    last["amount"].alias("last_amount"), last["day"].alias("last_paid"),
                    money(last["amount"] * per_year).alias("yearly_cost")))


def trailing_spend(ledger: DataFrame, months: int = 3) -> DataFrame:
    """Each month's category spending with the mean of the previous ``months`` calendar months."""
    tx = valid_transactions(ledger).filter((F.col("kind") == "expense") & F.col("category").isNotNull())
    monthly = (tx.groupBy("user_id", "month", "category")
               .agg(money(F.sum("amount")).alias("actual"))
               .withColumn("_mi", month_index()))
    w = Window.partitionBy("user_id", "category").orderBy("_mi").rangeBetween(-months, -1)
    prev = F.coalesce(F.sum("actual").over(w), F.lit(0)).cast("double")
    return monthly.select("user_id", "month", "category", "actual", (prev / months).alias("estimate"))


def monthly_balances(ledger: DataFrame) -> DataFrame:
    tx = valid_transactions(ledger, ("user_id", "kind", "amount"))
    sums = _signed_sums(tx, ["user_id", "month"])
    return sums.withColumn("balance", money(F.col("income") - F.col("expenses")))


def cashflow_streaks(ledger: DataFrame) -> DataFrame:
    """Consecutive calendar months, ending at each month, with the same balance sign."""
    m = (monthly_balances(ledger)
         .withColumn("sign", sign_of("balance"))
         .withColumn("_mi", month_index()))
    w = Window.partitionBy("user_id").orderBy("_mi")
    starts = ((F.lag("_mi").over(w) != F.col("_mi") - 1) | (F.lag("sign").over(w) != F.col("sign"))
              | F.lag("_mi").over(w).isNull())
    island = F.sum(starts.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    m = m.withColumn("_start", starts).withColumn("_island", island)
    streak = F.row_number().over(Window.partitionBy("user_id", "_island").orderBy("_mi"))
    return m.select("user_id", "month", "sign", streak.cast("int").alias("streak"))


def rank_debts(profiles: DataFrame, extra: float = 1000, method: str = "avalanche") -> DataFrame:
    """Avalanche (rate first) and snowball (balance first) order of each user's debts.

    Every debt gets its minimum payment; the first debt of ``method``
    ('avalanche' or 'snowball') also gets ``extra``.
    """
    if method not in ("avalanche", "snowball"):
        raise ValueError(f"unknown method {method!r}: use 'avalanche' or 'snowball'")
    d = profiles.select("user_id", F.explode("debts").alias("d")).select("user_id", "d.*")
    by_user = Window.partitionBy("user_id")
    avalanche = F.row_number().over(by_user.orderBy(
        F.col("annual_pct").desc_nulls_last(), F.col("balance").asc_nulls_last(),
        F.col("debt_id").asc_nulls_last()))
    snowball = F.row_number().over(by_user.orderBy(
        F.col("balance").asc_nulls_last(), F.col("annual_pct").desc_nulls_last(),
        F.col("debt_id").asc_nulls_last()))
    d = d.withColumn("avalanche", avalanche.cast("int")).withColumn("snowball", snowball.cast("int"))
    bonus = F.when(F.col(method) == 1, F.lit(extra)).otherwise(F.lit(0)).cast("decimal(18,2)")
    return d.select("user_id", "debt_id", "avalanche", "snowball",
                    money(F.col("minimum") + bonus).alias("payment"),
                    F.coalesce(F.col("annual_pct") > 15, F.lit(False)).alias("high_rate"))


def project_investments(profiles: DataFrame, periods_per_year: int = 12, due: bool = False) -> DataFrame:
    """Final value, contributions, gain and return of every saved plan.

    Defaults: monthly compounding with payments at period end.  Yearly
    compounding (``periods_per_year=1``) and payments at period start
    (``due=True``) give the conventions some worked examples use.
    """
    p = profiles.select("user_id", F.explode("plans").alias("p")).select("user_id", "p.*")
    fv = finance.future_value("principal", "payment", "annual_pct", "years", periods_per_year, due)
    contributed = (F.col("principal").cast("double")
                   + F.col("payment").cast("double") * F.col("years").cast("double") * periods_per_year)
    out = p.select("user_id", "plan_id", fv.alias("final_value"), contributed.alias("contributed"))
    out = out.withColumn("gain", F.col("final_value") - F.col("contributed"))
    return out.withColumn("roi", F.when(F.col("contributed") != 0,
                                        100 * F.col("gain") / F.col("contributed")))


def savings_goals(profiles: DataFrame) -> DataFrame:
    """Monthly saving for each goal, with and without interest, and its horizon."""
    g = profiles.select("user_id", F.explode("goals").alias("g")).select("user_id", "g.*")
    months = F.col("months")
    plain = F.when(months.isNotNull() & (months != 0), F.col("target").cast("double") / months)
    horizon = (F.when(months < 12, "short").when(months < 60, "medium").when(months >= 60, "long"))
    return g.select("user_id", "goal_id",
                    finance.goal_payment("target", "months", "annual_pct").alias("payment"),
                    plain.alias("plain_payment"), horizon.alias("horizon"))


def goal_feasibility(profiles: DataFrame, ledger: DataFrame) -> DataFrame:
    """Whether what a user has left each month covers the payments for all their goals together.

    Goals without a target, term or rate, or with a term of no months, are left out, and so are users
    without any other.  ``capacity`` is the mean monthly balance over months with transactions; without
    any it is null, and so is ``achievable``.
    """
    usable = F.filter("goals", lambda g: g["target"].isNotNull() & (g["months"] > 0) & g["annual_pct"].isNotNull())
    payments = F.transform("usable", lambda g: finance.goal_payment(g["target"], g["months"], g["annual_pct"]))
    goals = (profiles.select("user_id", usable.alias("usable")).filter(F.size("usable") > 0)
             .select("user_id", F.size("usable").alias("n_goals"),
                     F.aggregate(payments, F.lit(0.0), lambda total, p: total + p).alias("needed")))
    months = _signed_sums(valid_transactions(ledger, ("user_id", "kind", "amount")), ["user_id", "month"])
    left = months.groupBy("user_id").agg(
        (F.sum(F.col("income") - F.col("expenses")).cast("double") / F.count("*")).alias("capacity"))
    return (goals.join(left, "user_id", "left")
            .withColumn("achievable", F.col("needed") <= F.col("capacity")))


def rate_metrics(profiles: DataFrame, inflation_pct: float = INFLATION_PCT) -> DataFrame:
    """Real rate and rule-of-72 doubling time of every distinct plan and goal rate."""
    none = F.array().cast("array<double>")
    both = F.concat(F.coalesce(F.col("plans.annual_pct"), none), F.coalesce(F.col("goals.annual_pct"), none))
    rates = (profiles.select(F.explode(both).alias("annual_pct"))
             .filter(F.col("annual_pct").isNotNull()).distinct())
    return rates.select("annual_pct", (F.col("annual_pct") - inflation_pct).alias("real_rate"),
                        F.when(F.col("annual_pct") > 0, 72 / F.col("annual_pct")).alias("doubling_years"))


def compare_instruments(profiles: DataFrame, instruments=None) -> DataFrame:
    """Every plan projected at each instrument's rate, ranked within the plan.

    The instruments are a short parameter list, so they are attached to each
    plan as a literal array instead of a join.
    """
    instruments = instruments or INSTRUMENTS
    inst = F.array(*[F.struct(F.lit(n).alias("instrument"), F.lit(float(r)).alias("rate"))
                     for n, r in instruments])
    p = (profiles.select("user_id", F.explode("plans").alias("p"))
         .select("user_id", "p.*")
         .select("user_id", "plan_id", "principal", "payment", "years", F.inline(inst)))
    fv = finance.future_value("principal", "payment", "rate", "years")
    w = Window.partitionBy("user_id", "plan_id").orderBy(F.col("final_value").desc())
    return (p.select("user_id", "plan_id", "instrument", fv.alias("final_value"))
            .withColumn("rank", F.rank().over(w).cast("int")))


def retirement_contributions(profiles: DataFrame, as_of: str = "2026-12-31", shares=None,
                             funds=None) -> DataFrame:
    """Employer, worker and state shares of salary, and the fund for the worker's age.

    ``shares`` maps employer, worker and state to a decimal fraction of
    salary (text, default ``RETIREMENT_SHARES``); ``funds`` lists
    (inclusive upper age or None, fund) from the youngest up (default
    ``RETIREMENT_FUNDS``).
    """
    shares = shares or RETIREMENT_SHARES
    funds = funds or RETIREMENT_FUNDS
    age = finance.whole_years_between(F.col("birth_date"), as_of)
    fund = None
    for upper, name in funds:
        cond = F.col("birth_date").isNotNull() if upper is None else age <= upper
        fund = F.when(cond, name) if fund is None else fund.when(cond, name)
    amounts = {k: money(F.round(F.col("salary") * F.lit(v).cast("decimal(10,6)"), 2))
               for k, v in shares.items()}
    out = profiles.filter(F.col("salary").isNotNull()).select(
        "user_id", fund.alias("fund"), *[c.alias(k) for k, c in amounts.items()])
    total = None
    for k in amounts:
        total = F.col(k) if total is None else total + F.col(k)
    return out.withColumn("total", money(total))
