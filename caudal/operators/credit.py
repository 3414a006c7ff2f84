"""Credit views over user profiles: factor rows, score, band, and the prompt context."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions import finance
from caudal.functions.ledger import in_month, is_valid, money, month_of, norm_kind
from caudal.operators.ledger import _signed_sums, totals_and_top_categories

FACTORS = list(finance.SCORE_WEIGHTS)

# Utilization above this percent gets a warning.
UTILIZATION_WARNING_PCT = 30


def credit_factors(profiles: DataFrame) -> DataFrame:
    """One row per (user, factor) of every non-null credit profile, warning on high utilization."""
    rows = F.array(*[F.struct(F.lit(f).alias("factor"), F.col("credit")[f].alias("value"))
                     for f in FACTORS])
    return (profiles.filter(F.col("credit").isNotNull())
            .select("user_id", F.inline(rows))
            .withColumn("warning", F.coalesce((F.col("factor") == "utilization")
                                              & (F.col("value") > UTILIZATION_WARNING_PCT), F.lit(False))))


def credit_score(profiles: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Score of every profile; ``weights`` overrides the factor weights."""
    return profiles.select("user_id", finance.credit_score("credit", weights).alias("score"))


def band_credit_scores(profiles: DataFrame, bands=finance.CREDIT_BANDS) -> DataFrame:
    """Score and inclusive band; the bands are a short parameter list, so no join is needed."""
    return (credit_score(profiles)
            .withColumn("band", finance.credit_band("score", bands)))


def financial_context(ledger: DataFrame, profiles: DataFrame, month: str, k: int = 3) -> DataFrame:
    """Per profile, the month's figures for a chat prompt and a readable text of them."""
    tx = (ledger.filter(in_month(month)).filter(is_valid())
          .select("tx_id", "user_id", norm_kind().alias("kind"), "amount", "category")
          .distinct()
          .withColumn("month", F.lit(month)))
    cat = _signed_sums(tx, ["user_id", "month", "category"])
    figures = totals_and_top_categories(cat, ["user_id"], k)
    return _described(profiles.select("user_id", "credit").join(figures, "user_id", "left")
                      .withColumn("month", F.lit(month))).drop("month")


def request_contexts(sums: DataFrame, profiles: DataFrame, requests: DataFrame, k: int = 3) -> DataFrame:
    """The same figures and text per request of a user with a profile, as of the request.

    ``sums`` has the income and expenses known then per request_id and category.
    """
    figures = totals_and_top_categories(sums, ["request_id"], k)
    return _described(requests.select("request_id", "user_id", month_of("ts").alias("month"))
                      .join(profiles.select("user_id", "credit"), "user_id")
                      .join(figures, "request_id", "left"), "request_id")


def _described(figures: DataFrame, *also: str) -> DataFrame:
    """Figures of a user and month, completed with the credit profile and a readable text."""
    zero = F.lit(0).cast("decimal(18,2)")
    base = (figures
            .select(*also, "user_id", "month",
                    F.coalesce("income", zero).alias("income"),
                    F.coalesce("expenses", zero).alias("expenses"),
                    F.coalesce("top_categories", F.array().cast("array<string>")).alias("top_categories"),
                    finance.credit_score("credit").alias("score"),
                    F.col("credit.utilization").alias("utilization"),
                    F.col("credit.payment_history").alias("payment_history"))
            .withColumn("balance", money(F.col("income") - F.col("expenses"))))

    def fmt(c):
        return F.coalesce(F.format_number(c, 2), F.lit("n/d"))

    context = F.concat_ws(
        "\n",
        F.concat(F.lit("Ingresos "), F.col("month"), F.lit(": $"), fmt("income")),
        F.concat(F.lit("Gastos "), F.col("month"), F.lit(": $"), fmt("expenses")),
        F.concat(F.lit("Balance: $"), fmt("balance")),
        F.concat(F.lit("Categorías principales: "),
                 F.when(F.size("top_categories") > 0, F.array_join("top_categories", ", "))
                 .otherwise(F.lit("ninguna"))),
        F.concat(F.lit("Score crediticio: "), F.coalesce(F.col("score").cast("string"), F.lit("n/d"))),
        F.concat(F.lit("Utilización de crédito: "),
                 F.coalesce(F.concat(F.format_number("utilization", 1), F.lit("%")), F.lit("n/d"))),
        F.concat(F.lit("Historial de pagos: "),
                 F.coalesce(F.concat(F.format_number("payment_history", 1), F.lit("%")), F.lit("n/d"))))
    return base.select(*also, "user_id", "month", "income", "expenses", "balance", "top_categories", "score",
                       "utilization", "payment_history", context.alias("context"))
