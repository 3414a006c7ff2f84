"""Monthly balances and budget alerts kept current from the ledger read as a stream in arrival order.

Each micro-batch stores its valid rows by month, and computes the user-months that it touched again from all
their stored rows, each tx_id once.  An alert that no longer holds is withdrawn with that.  However late a row
arrives, it corrects its month; a copy changes nothing.  A batch reads back only its own months and, of these,
the slots of its own users.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.functions.ledger import is_valid, money, month_of, norm_kind
from caudal.operators.planning import split_budget
from caudal.schemas import LEDGER
from caudal.streaming.store import BATCH, SLOT, RunTable, kept_on_disk

KEYS = ["user_id", "month"]
# The columns of the stored rows: only what the results are made of.
BALANCE_ROWS = {"tx_id": "string", "user_id": "string", "month": "string", "kind": "string", "amount": "decimal(18,2)"}
ALERT_ROWS = BALANCE_ROWS | {"category": "string"}
RESULT_SCHEMA = "user_id string, month string, income decimal(18,2), expenses decimal(18,2), balance decimal(18,2)"
ALERT_SCHEMA = ("user_id string, month string, "
                "alerts array<struct<bucket:string,actual:decimal(18,2),target:decimal(18,2),excess:decimal(18,2)>>")


def balances(rows: DataFrame) -> DataFrame:
    """Income, expenses and balance per user and month of rows (tx_id, user_id, month, kind, amount)."""
    income = F.sum(F.when(F.col("kind") == "income", F.col("amount")).otherwise(F.lit(0)))
    expense = F.sum(F.when(F.col("kind") == "expense", F.col("amount")).otherwise(F.lit(0)))
    return (rows.distinct().groupBy(*KEYS)
            .agg(money(income).alias("income"), money(expense).alias("expenses"))
            .withColumn("balance", money(F.col("income") - F.col("expenses"))))


def budget_alerts(rows: DataFrame) -> DataFrame:
    """The budget buckets above their target per user and month, none included, so that alerts can end."""
    excess = F.when(F.col("actual") > F.col("target"),
                    F.struct("bucket", "actual", "target", money(F.col("actual") - F.col("target")).alias("excess")))
    return split_budget(rows.distinct()).groupBy(*KEYS).agg(F.array_sort(F.collect_list(excess)).alias("alerts"))


def _apply_batch(results: RunTable, columns: dict[str, str], view: Callable[[DataFrame], DataFrame]):
    stored = RunTable(f"{results.path.rstrip('/')}-rows", ", ".join(f"{name} {kind}" for name, kind in columns.items()),
                      list(columns), "user_id", ("month",))

    def run(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(is_valid()).withColumns({"month": month_of("ts"), "kind": norm_kind()}).select(*columns)
        # Copies are stored as they come: others arrive in later batches anyway, and the view counts each row once.
        new = stored.write(valid, batch_id)
        if not stored.runs_before(batch.sparkSession, batch_id):
            results.write(view(new.drop(BATCH, SLOT).dropna(subset=KEYS)), batch_id)
            return
        # All rows of a user lie in one slot.
        with kept_on_disk(new.groupBy(*KEYS).agg(F.max(SLOT).alias(SLOT))) as touched:
            rows = new.unionByName(stored.earlier(touched, batch_id)).drop(BATCH, SLOT)
            results.write(view(rows.join(touched, KEYS, "left_semi")), batch_id)
    return run


def _start(spark: SparkSession, source: str, results: RunTable, checkpoint: str, columns: dict[str, str],
           view: Callable[[DataFrame], DataFrame], files_per_batch: int, available_now: bool) -> StreamingQuery:
    stream = (spark.readStream.schema(LEDGER).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (stream.writeStream.foreachBatch(_apply_batch(results, columns, view))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _balance_table(path: str) -> RunTable:
    return RunTable(path, RESULT_SCHEMA, KEYS, "user_id")


def _alert_table(path: str) -> RunTable:
    return RunTable(path, ALERT_SCHEMA, KEYS, "user_id")


def start_monthly_balances(spark: SparkSession, source: str, results: str, checkpoint: str,
                           files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files arriving in ``source``.

    The valid rows are stored beside the results, in ``<results>-rows``.
    """
    return _start(spark, source, _balance_table(results), checkpoint, BALANCE_ROWS, balances, files_per_batch,
                  available_now)


def start_budget_alerts(spark: SparkSession, source: str, results: str, checkpoint: str,
                        files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream of alerts, likewise."""
    return _start(spark, source, _alert_table(results), checkpoint, ALERT_ROWS, budget_alerts, files_per_batch,
                  available_now)


def read_monthly_balances(spark: SparkSession, results: str) -> DataFrame:
    return _balance_table(results).current(spark)


def read_budget_alerts(spark: SparkSession, results: str) -> DataFrame:
    """One row per budget bucket that is above its target now."""
    return _alert_table(results).current(spark).select("user_id", "month", F.inline("alerts"))
