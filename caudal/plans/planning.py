"""Credit and planning jobs over the ledger and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.operators import credit as cr
from caudal.operators import planning as pl
from caudal.sources.tables import Tables


def credit_factors(spark: SparkSession, base: str) -> DataFrame:
    return cr.credit_factors(Tables(spark, base).profiles)


def credit_score(spark: SparkSession, base: str) -> DataFrame:
    return cr.credit_score(Tables(spark, base).profiles)


def band_credit_scores(spark: SparkSession, base: str) -> DataFrame:
    return cr.band_credit_scores(Tables(spark, base).profiles)


def financial_context(spark: SparkSession, base: str, month: str = "2026-06") -> DataFrame:
    t = Tables(spark, base)
    return cr.financial_context(t.ledger, t.profiles, month)


def budget_split(spark: SparkSession, base: str) -> DataFrame:
    return pl.budget_split(Tables(spark, base).ledger)


def emergency_fund(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pl.emergency_fund(t.ledger, t.profiles)


def recurring_expenses(spark: SparkSession, base: str) -> DataFrame:
    return pl.recurring_expenses(Tables(spark, base).ledger)


def find_subscriptions(spark: SparkSession, base: str) -> DataFrame:
    """Each user's regular charges, so that forgotten subscriptions and their yearly cost show."""
    return pl.find_subscriptions(Tables(spark, base).ledger)


def trailing_spend(spark: SparkSession, base: str) -> DataFrame:
    return pl.trailing_spend(Tables(spark, base).ledger)


def cashflow_streaks(spark: SparkSession, base: str) -> DataFrame:
    return pl.cashflow_streaks(Tables(spark, base).ledger)


def rank_debts(spark: SparkSession, base: str, extra: float = 1000, method: str = "avalanche") -> DataFrame:
    return pl.rank_debts(Tables(spark, base).profiles, extra, method)


def project_investments(spark: SparkSession, base: str) -> DataFrame:
    return pl.project_investments(Tables(spark, base).profiles)


def savings_goals(spark: SparkSession, base: str) -> DataFrame:
    return pl.savings_goals(Tables(spark, base).profiles)


def goal_feasibility(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return pl.goal_feasibility(t.profiles, t.ledger)


def rate_metrics(spark: SparkSession, base: str) -> DataFrame:
    return pl.rate_metrics(Tables(spark, base).profiles)


def compare_instruments(spark: SparkSession, base: str) -> DataFrame:
    return pl.compare_instruments(Tables(spark, base).profiles)


def retirement_contributions(spark: SparkSession, base: str, as_of: str = "2026-12-31") -> DataFrame:
    return pl.retirement_contributions(Tables(spark, base).profiles, as_of)
