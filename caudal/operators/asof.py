"""What the ledger held when a question was asked.

A request sees the transactions of its own month that had been written by then.  Requests and transactions of a
user's month are put in one order of time, and a running sum up to each request gives its figures, so many
requests in a month cost one pass, not one join with all transactions each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.functions.ledger import money, month_of
from caudal.functions.text import is_blank
from caudal.operators.ledger import valid_transactions
from caudal.operators.numbering import sum_before

# Labels of the lines that state a month's figures in a request's context.
STATED_INCOME = "Ingresos del mes:"
STATED_EXPENSES = "Gastos del mes:"


def ledger_moments(ledger: DataFrame, requests: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The sums written at each moment, and the requests, of all user-months with a request: user_id, month, kind,
    the columns ``by``, at, request_id (null for the ledger) and amount.

    A request has one row per kind and ``by`` that its user-month holds.  Write the result before summing it up.
    """
    asked = requests.select("request_id", "user_id", month_of("ts").alias("month"), F.col("ts").alias("at"))
    months = asked.select("user_id", F.col("month").alias("_month")).distinct()
    wanted = ledger.withColumn("_month", month_of("ts")).join(months, ["user_id", "_month"], "left_semi")
    keys = ["user_id", "month", "kind", *by]
    written = (valid_transactions(wanted, ("user_id", "kind", "amount", "written_at", *by))
               .groupBy(*keys, F.col("written_at").alias("at")).agg(F.sum("amount").alias("amount")))
    groups = written.select(*keys).distinct()
    questions = groups.join(asked, ["user_id", "month"]).withColumn("amount", F.lit(0).cast("decimal(28,2)"))
    return written.unionByName(questions, allowMissingColumns=True)


def known_sums(moments: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Income and expenses per request_id (and ``by``) as of the request; none for a month without transactions."""
    # Null request ids sort last here: what was written at the very moment of a request still counts.
    order = ["at", F.col("request_id").isNotNull(), "request_id"]
    known = (sum_before(moments, ["user_id", "month", "kind", *by], order, "amount", "known")
             .where(F.col("request_id").isNotNull()))

    def total(kind: str) -> Column:
        return money(F.sum(F.when(F.col("kind") == kind, F.col("known")).otherwise(F.lit(0))))
    return known.groupBy("request_id", *by).agg(total("income").alias("income"), total("expense").alias("expenses"))


def stated_figure(label: str, context="context") -> Column:
    """The number after the first '$' on the first line that starts with ``label``; null without one."""
    line = F.regexp_extract(context, f"(?:^|\\n){label}([^\\n]*)", 1)
    number = F.regexp_replace(F.regexp_extract(line, "^[^$]*\\$([0-9][0-9,]*(\\.[0-9]+)?)", 1), ",", "")
    return number.try_cast("decimal(18,2)")


def audit_chat_figures(requests: DataFrame, sums: DataFrame) -> DataFrame:
    """Figures that each request with a context stated, against those in ``sums`` (see ``known_sums``)."""
    zero = F.lit(0).cast("decimal(18,2)")
    stated = requests.where(~is_blank("context")).select(
        "request_id", stated_figure(STATED_INCOME).alias("stated_income"),
        stated_figure(STATED_EXPENSES).alias("stated_expenses"))
    right = (F.col("stated_income") == F.col("known_income")) & (F.col("stated_expenses") == F.col("known_expenses"))
    return (stated.join(sums, "request_id", "left")
            .select("request_id", "stated_income", F.coalesce("income", zero).alias("known_income"),
                    "stated_expenses", F.coalesce("expenses", zero).alias("known_expenses"))
            .withColumn("right", F.coalesce(right, F.lit(False))))
