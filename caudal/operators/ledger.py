"""Ledger analytics over the raw ledger table.

Raw rows carry re-sent copies (same ``tx_id``, same row), badly cased or
unknown kinds and non-positive amounts.  ``valid_transactions`` is the one
place those rules live; every view below starts from it.

Plan shape: the raw ledger is filtered and projected at the Parquet scan,
deduplicated with a hash ``distinct`` keyed on the tx_id and the projected
columns (a uniform shuffle, so a user holding a large share of rows does not
make a hot task), and then aggregated by
``(user_id, month)`` with map-side partial aggregation, which shrinks the
second shuffle to a few rows per user-month and partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.ledger import (amount_ok, in_month, is_valid, kind_ok, money, month_of,
                                     norm_kind, sign_of)
from caudal.functions.text import WS, fold_text, is_blank, ustrip
from caudal.schemas import MONEY


ANALYTIC_COLUMNS = ("user_id", "kind", "amount", "category")

# The categories that the app offers: an emoji, a space and a word.
KNOWN_CATEGORIES = ["💼 Nómina", "💻 Honorarios", "🎁 Regalo", "🏠 Vivienda", "🍽️ Comida", "🚌 Transporte",
                    "💡 Servicios", "🎬 Ocio", "👕 Ropa", "🩺 Salud", "📚 Educación", "📈 Inversiones", "💳 Deudas"]


def valid_transactions(ledger: DataFrame, columns=ANALYTIC_COLUMNS) -> DataFrame:
    """Valid ledger rows, one per ``tx_id``: tx_id, month and ``columns`` (kind normalised).

    Re-sent copies of a tx_id are identical rows, so removing them is a
    ``distinct`` over the projected columns: a hash aggregation with a
    map-side pre-aggregation, hashed on the whole row, with no sort.
    """
    cols = [norm_kind().alias("kind") if c == "kind" else F.col(c) for c in columns]
    return (ledger.filter(is_valid())
            .select("tx_id", month_of("ts").alias("month"), *cols)
            .distinct())


def _signed_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    income = F.sum(F.when(F.col("kind") == "income", F.col("amount")).otherwise(F.lit(0)))
    expense = F.sum(F.when(F.col("kind") == "expense", F.col("amount")).otherwise(F.lit(0)))
    return df.groupBy(*keys).agg(money(income).alias("income"), money(expense).alias("expenses"))


def category_month_totals(tx: DataFrame) -> DataFrame:
    """Income and expense sums per (user_id, month, category); null category kept as a group.

    This is the one aggregation over the full ledger; monthly totals and
    category rankings are both derived from its (much smaller) output.
    """
    return _signed_sums(tx.select("user_id", "month", "category", "kind", "amount"),
                        ["user_id", "month", "category"])


def monthly_summary(ledger: DataFrame) -> DataFrame:
    """Income, expenses, balance and sign per user and UTC calendar month."""
    tx = valid_transactions(ledger, ("user_id", "kind", "amount"))
    sums = _signed_sums(tx, ["user_id", "month"])
    return (sums.withColumn("balance", money(F.col("income") - F.col("expenses")))
            .withColumn("sign", sign_of("balance")))


def _ranked_expense_categories(cat: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id", "month").orderBy(F.col("total").desc(), F.col("category").asc())
    return (cat.filter(F.col("category").isNotNull() & (F.col("expenses") > 0))
            .select("user_id", "month", "category", F.col("expenses").alias("total"))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def top_categories(ledger: DataFrame, k: int = 3) -> DataFrame:
    """The k largest expense categories per user and month (ties by category text)."""
    cat = category_month_totals(valid_transactions(ledger))
    return (_ranked_expense_categories(cat, k)
            .select("user_id", "month", F.col("rank").cast("int"), "category", money("total").alias("total")))


def totals_and_top_categories(cat: DataFrame, keys: list[str], k: int = 3) -> DataFrame:
    """Income and expense totals plus the k largest expense categories per ``keys``, in one pass.

    ``cat`` holds per-category sums (``category_month_totals``).  One window
    over ``keys`` ranks the eligible categories (not null, expenses above 0)
    ahead of the rest, and the aggregation that follows reuses the window's
    partitioning, so the category sums cross the network once and the
    ledger is read once.  Only the top k of each group are collected.
    """
    eligible = F.col("category").isNotNull() & (F.col("expenses") > 0)
    w = Window.partitionBy(*keys).orderBy(eligible.desc(), F.col("expenses").desc(), F.col("category").asc())
    top = F.when(eligible & (F.col("rank") <= k), F.struct("rank", "category"))
    return (cat.withColumn("rank", F.row_number().over(w))
            .groupBy(*keys)
            .agg(money(F.sum("income")).alias("income"), money(F.sum("expenses")).alias("expenses"),
                 F.sort_array(F.collect_list(top)).alias("_tops"))
            .select(*keys, "income", "expenses", F.col("_tops.category").alias("top_categories")))


def monthly_report(ledger: DataFrame, k: int = 3) -> DataFrame:
    """Monthly summary plus the k largest expense categories, largest first."""
    cat = category_month_totals(valid_transactions(ledger))
    report = totals_and_top_categories(cat, ["user_id", "month"], k)
    balance = money(F.col("income") - F.col("expenses"))
    return (report.withColumn("balance", balance)
            .select("user_id", "month", "income", "expenses", "balance", sign_of("balance").alias("sign"),
                    "top_categories"))


def category_spend(ledger: DataFrame) -> DataFrame:
    """Each expense category's total and share of the month's expenses; dominant above half."""
    cat = category_month_totals(valid_transactions(ledger)).filter(F.col("expenses") > 0)
    month_total = F.sum("expenses").over(Window.partitionBy("user_id", "month"))
    share = F.col("expenses").cast("double") / month_total.cast("double")
    return (cat.select("user_id", "month", "category", F.col("expenses").alias("total"),
                       share.alias("share"))
            .withColumn("dominant", F.col("share") > 0.5))


def filter_transactions(ledger: DataFrame, user_id: str | None = None, month: str | None = None,
                        category: str | None = None) -> DataFrame:
    """Raw ledger rows matching any of user, UTC month and exact category; no validation."""
    cond = F.lit(True)
    if user_id is not None:
        cond = cond & (F.col("user_id") == user_id)
    if month is not None:
        cond = cond & in_month(month)
    if category is not None:
        cond = cond & (F.col("category") == category)
    return ledger.filter(cond).select("tx_id", "user_id", "kind", "amount", "ts")


def recent_transactions(ledger: DataFrame, month: str, k: int = 5) -> DataFrame:
    """Each user's k latest valid transactions in a month, newest first.

    The month filter reaches the Parquet scan; the per-user ``row_number <= k``
    is planned with a partial group limit before the shuffle, so a heavy user
    sends at most k rows per map task.
    """
    tx = (ledger.filter(in_month(month)).filter(is_valid())
          .select("tx_id", "user_id", "ts", norm_kind().alias("kind"), "amount")
          .distinct())
    w = Window.partitionBy("user_id").orderBy(F.col("ts").desc(), F.col("tx_id").asc())
    return (tx.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "tx_id", "ts", "kind", "amount"))


def merchant_key(description="description") -> Column:
    """Who was paid: the description without accents, emoji, case and extra space; null if nothing is left."""
    folded = fold_text(F.regexp_replace(description, WS, " "))
    return F.nullif(F.trim(F.regexp_replace(folded, " +", " ")), F.lit(""))


def merchant_spend(ledger: DataFrame) -> DataFrame:
    """Expenses per merchant and month, with each merchant's months and overall sum.

    Expenses without a usable description form one group, under null.  Sums per user come first, so
    a merchant that everybody pays is spread over many tasks; the window sees one row per month.
    """
    tx = (valid_transactions(ledger.withColumn("merchant", merchant_key()),
                             ("user_id", "kind", "amount", "merchant"))
          .filter(F.col("kind") == "expense"))
    by_user = tx.groupBy("merchant", "month", "user_id").agg(F.sum("amount").alias("total"),
                                                             F.count("*").alias("n_payments"))
    by_month = by_user.groupBy("merchant", "month").agg(
        money(F.sum("total")).alias("total"), F.sum("n_payments").alias("n_payments"),
        F.count("*").alias("n_users"))
    merchant = Window.partitionBy("merchant")
    return (by_month.withColumn("n_months", F.count("*").over(merchant))
            .withColumn("merchant_total", money(F.sum("total").over(merchant))))


def repaired_category(known: list[str] | None = None) -> Column:
    """(category, repair) of a ledger row: the known category that was meant, and what told so.

    ``repair`` is 'none' for a known category, 'text' where case, outer space or a missing emoji was
    wrong, 'emoji' where only the row's emoji is left, and 'unknown' where the category stays as it is.
    """
    known = known or KNOWN_CATEGORIES
    texts = {t.lower(): c for c in known for t in (c, c.split(" ", 1)[1])}
    emojis = {c.split(" ", 1)[0]: c for c in known}

    def lookup(table: dict[str, str], key: Column) -> Column:
        return F.try_element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), key)

    category = F.col("category")
    by_text = lookup(texts, F.lower(ustrip(category)))
    by_emoji = F.when(is_blank(category), lookup(emojis, ustrip("emoji")))

    def outcome(value: Column, repair: str) -> Column:
        return F.struct(value.alias("category"), F.lit(repair).alias("repair"))

    return (F.when(category.isin(*known), outcome(category, "none"))
            .when(by_text.isNotNull(), outcome(by_text, "text"))
            .when(by_emoji.isNotNull(), outcome(by_emoji, "emoji"))
            .otherwise(outcome(category, "unknown")))


def quarantine_reason():
    return (F.when(~kind_ok(), F.lit("bad_kind"))
            .when(~amount_ok(), F.lit("bad_amount")))


def split_ledger(ledger: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows ready to load, quarantined raw rows with a reason)."""
    reason = quarantine_reason()
    clean = (valid_transactions(ledger, ("user_id", "kind", "amount", "category", "description", "emoji",
                                         "ts"))
             .select("tx_id", "user_id", "kind", "amount", "category", "description", "emoji",
                     "ts", "month"))
    quarantined = ledger.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return clean, quarantined


def ledger_quality_report(ledger: DataFrame) -> DataFrame:
    """Raw rows per UTC month and outcome (bad_kind, bad_amount, duplicate, ok), with late counts.

    One read and two aggregations.  The first collapses valid rows per
    ``tx_id`` (its row count is the number of copies) and bad rows per
    (month, reason, late), so its map-side pre-aggregation already shrinks
    the bad rows to a few per task.  The second counts per (month, reason);
    a valid id gives one 'ok' row and ``copies - 1`` 'duplicate' rows (copies
    are identical, so all of them are late or none).
    """
    reason = quarantine_reason()
    rows = ledger.select(
        month_of("ts").alias("month"),
        reason.alias("reason"),
        (F.col("written_at") > F.col("ts") + F.expr("INTERVAL 1 DAY")).alias("late"),
        F.when(reason.isNull(), F.col("tx_id")).alias("tx_key"))
    per_key = rows.groupBy("month", "reason", "late", "tx_key").agg(F.count(F.lit(1)).alias("copies"))
    per_reason = per_key.groupBy("month", "reason").agg(
        F.sum("copies").alias("n_all"),
        F.sum(F.when(F.col("late"), F.col("copies")).otherwise(0)).alias("n_all_late"),
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if("late").alias("n_keys_late"))

    def outcome(name, n_rows, n_late):
        return F.struct(name.alias("outcome"), n_rows.cast("bigint").alias("n_rows"),
                        n_late.cast("bigint").alias("n_late"))

    all_rows = outcome(F.col("reason"), F.col("n_all"), F.col("n_all_late"))
    ok = outcome(F.lit("ok"), F.col("n_keys"), F.col("n_keys_late"))
    dup = outcome(F.lit("duplicate"), F.col("n_all") - F.col("n_keys"),
                  F.col("n_all_late") - F.col("n_keys_late"))
    outcomes = F.when(F.col("reason").isNull(), F.array(ok, dup)).otherwise(F.array(all_rows))
    return (per_reason.select("month", F.inline(outcomes))
            .filter(F.col("n_rows") > 0)
            .select("month", "outcome", "n_rows", "n_late"))


# Hour of day given to seed rows that name only a date.
SEED_DEFAULT_HOUR = 10


def seed_transactions(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed ledger rows, rejected rows with a reason) from loosely typed seed rows.

    ``rows``: seed_key (unique per seed row), user_id, kind, amount (number
    or numeric text), description, category, emoji, and the UTC date as
    year, month, day with an optional hour (10 when null) and optional
    minute and (fractional) second columns (0 when absent or null).  Each
    typed row gets ``tx_id``, the first 32 hex digits of a SHA-256 of user
    and seed key, so a rerun writes the same ids.  Kind and text are kept as
    given and nothing is de-duplicated: loading a seed twice writes every
    row twice, like a client that re-sends.  Rows whose amount is not a
    number or whose date does not exist are rejected.
    """
    amount = F.col("amount").cast("string").try_cast(MONEY)
    hour = F.coalesce(F.col("hour").cast("int"), F.lit(SEED_DEFAULT_HOUR))
    minute, second = (F.coalesce(F.col(c).cast(t), F.lit(0).cast(t)) if c in rows.columns else F.lit(0).cast(t)
                      for c, t in (("minute", "int"), ("second", "decimal(8,6)")))
    ts = F.try_make_timestamp(F.col("year").cast("int"), F.col("month").cast("int"), F.col("day").cast("int"),
                              hour, minute, second, F.lit("UTC"))
    typed = rows.select(
        F.sha2(F.concat_ws(":", F.lit("seed"), "user_id", "seed_key"), 256).substr(1, 32).alias("tx_id"),
        "user_id", "kind", amount.alias("amount"), "category", "description", "emoji", ts.alias("ts"),
        "seed_key")
    reason = (F.when(F.col("amount").isNull(), F.lit("bad_amount"))
              .when(F.col("ts").isNull(), F.lit("bad_date")))
    checked = typed.withColumn("reason", reason)
    good = checked.filter(F.col("reason").isNull()).drop("reason", "seed_key")
    bad = checked.filter(F.col("reason").isNotNull()).select("seed_key", "user_id", "reason")
    return good, bad
