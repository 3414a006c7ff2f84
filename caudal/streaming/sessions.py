"""When, how long and how much users talk with the assistant, kept current as messages arrive.

A session is a run of a user's messages, from all conversations, without a pause of ``PAUSE_SECONDS``.  Each
micro-batch merges its new messages with the sessions that their users already have, by Spark's session windows:
a late message may extend a session, open one in the past or join two.  Sessions that were joined leave a row without
messages, so that their old form is withdrawn.  Message keys are kept by month, which tells copies from new ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.functions.text import utc_month
from caudal.schemas import CHAT_MESSAGES
from caudal.streaming.history import HISTORY_ROLES
from caudal.streaming.store import BATCH, SLOT, RunTable

PAUSE_SECONDS = 30 * 60
COLUMNS = ["user_id", "started_at", "ended_at", "n_messages", "conversations"]


def _table(path: str) -> RunTable:
    return RunTable(path, "user_id string, started_at timestamp, ended_at timestamp, n_messages bigint, "
                          "conversations array<string>", ["user_id", "started_at"], "user_id")


def merge_sessions(parts: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Sessions (``COLUMNS``) made of ``parts``, which are sessions or single messages of the same columns."""
    # Windows that touch are merged, but a whole pause ends a session: hence the microsecond less.
    lasts = F.unix_micros("ended_at") - F.unix_micros("started_at") + (pause_seconds * 1_000_000 - 1)
    seconds = lasts.cast("decimal(20,0)") * F.lit("0.000001").cast("decimal(7,6)")
    window = F.session_window("started_at", F.make_interval(secs=seconds.cast("decimal(18,6)")))
    return (parts.groupBy("user_id", window)
            .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                 F.sum("n_messages").alias("n_messages"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("conversations")))).alias("conversations"))
            .select(*COLUMNS))


def as_parts(messages: DataFrame) -> DataFrame:
    """Messages (user_id, conv_id, ts) as sessions of one message each."""
    return messages.select("user_id", F.col("ts").alias("started_at"), F.col("ts").alias("ended_at"),
                           F.lit(1).cast("bigint").alias("n_messages"), F.array("conv_id").alias("conversations"))


def _apply_batch(threads: DataFrame, results: str, pause_seconds: int):
    sessions = _table(results)
    keys = RunTable(f"{results.rstrip('/')}-messages", "conv_id string, turn bigint, user_id string, ts timestamp, month string",
                    ["conv_id", "turn", "month"], "conv_id", ("month",))
    owners = threads.select("conv_id", "user_id")

    def run(batch: DataFrame, batch_id: int) -> None:
        talk = (batch.filter(F.col("role").isin(*HISTORY_ROLES)).select("conv_id", "turn", "ts").distinct()
                .join(owners, "conv_id").withColumn("month", utc_month("ts")))
        arrived = keys.write(talk, batch_id)
        new = arrived.join(keys.earlier(arrived, batch_id).select("conv_id", "turn"), ["conv_id", "turn"], "left_anti")
        new = new.drop(BATCH, SLOT)
        users = new.select("user_id").distinct()
        known = (sessions.newest(sessions.earlier(sessions.slotted(users), batch_id).join(users, "user_id", "left_semi"))
                 .where("n_messages > 0").select(*COLUMNS))
        merged = merge_sessions(known.unionByName(as_parts(new)), pause_seconds)
        changed = merged.join(known, ["user_id", "started_at", "ended_at", "n_messages"], "left_anti")
        joined = known.join(merged, ["user_id", "started_at"], "left_anti").withColumn("n_messages", F.lit(0).cast("bigint"))
        sessions.write(changed.select(*COLUMNS).unionByName(joined.select(*COLUMNS)), batch_id)
    return run


def start_chat_sessions(spark: SparkSession, source: str, threads: DataFrame, results: str, checkpoint: str,
                        pause_seconds: int = PAUSE_SECONDS, files_per_batch: int = 1,
                        available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files of messages arriving in ``source``; ``threads`` names their users."""
    stream = (spark.readStream.schema(CHAT_MESSAGES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    writer = (stream.writeStream.foreachBatch(_apply_batch(threads, results, pause_seconds))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_chat_sessions(spark: SparkSession, results: str) -> DataFrame:
    """One row per session: user_id, started_at, ended_at, n_messages and n_conversations."""
    return (_table(results).current(spark).where("n_messages > 0")
            .select("user_id", "started_at", "ended_at", "n_messages", F.size("conversations").cast("bigint").alias("n_conversations")))
