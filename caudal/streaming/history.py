"""Each conversation's last user and assistant messages, kept current as messages arrive.

The state per conversation is at most n messages keyed by turn, so a
message that arrives late slots into place and a re-sent copy of a turn is
ignored.  Each arriving chunk is cut to its n highest turns before merging,
so a conversation that receives many messages at once still holds only
about n of them in memory.  A row with the role ``reset`` clears its
conversation up to its turn, also of messages that arrive later.  The
per-conversation merge runs in ``applyInPandasWithState``; everything before it (role filter, projection) stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from caudal.schemas import CHAT_MESSAGES
from caudal.streaming.store import RunTable

HISTORY_ROLES = ["user", "assistant"]
RESET_ROLE = "reset"
OUTPUT_SCHEMA = "conv_id string, messages array<struct<turn:bigint,role:string,text:string>>"
STATE_SCHEMA = "turns array<bigint>, roles array<string>, texts array<string>, cleared bigint"


def _merger(n: int):
    def merge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held: dict[int, tuple] = {}
        cleared = -1
        if state.exists:
            turns, roles, texts, cleared = state.get
            held = {int(t): (r, x) for t, r, x in zip(turns, roles, texts)}
        for pdf in batches:
            resets = pdf["role"] == RESET_ROLE
            if resets.any():
                cleared = max(cleared, int(pdf.loc[resets, "turn"].max()))
                pdf = pdf[~resets]
            # Only a chunk's n highest turns can matter (first copy of a turn wins), and a turn
            # that falls out of the n highest never returns, so memory stays at about n rows.
            top = pdf.drop_duplicates("turn", keep="first").nlargest(n, "turn", keep="first")
            for t, r, x in zip(top["turn"], top["role"], top["text"]):
                held.setdefault(int(t), (r, None if pd.isna(x) else x))
            if len(held) > n:
                held = {t: held[t] for t in sorted(held)[-n:]}
        keep = [t for t in sorted(held)[-n:] if t > cleared]
        state.update(([int(t) for t in keep], [held[t][0] for t in keep], [held[t][1] for t in keep], cleared))
        msgs = [{"turn": t, "role": held[t][0], "text": held[t][1]} for t in keep]
        yield pd.DataFrame({"conv_id": [key[0]], "messages": [msgs]})
    return merge


def history_updates(stream: DataFrame, n: int = 8) -> DataFrame:
    msgs = stream.filter(F.col("role").isin(*HISTORY_ROLES, RESET_ROLE)).select("conv_id", "turn", "role", "text")
    return msgs.groupBy("conv_id").applyInPandasWithState(
        _merger(n), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout)


def _table(path: str) -> RunTable:
    return RunTable(path, OUTPUT_SCHEMA, ["conv_id"], "conv_id")


def start_chat_history(spark: SparkSession, source: str, results: str, checkpoint: str, n: int = 8,
                       files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    stream = (spark.readStream.schema(CHAT_MESSAGES).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source))
    table = _table(results)

    def keep(histories: DataFrame, batch_id: int) -> None:
        table.write(histories, batch_id)

    writer = (history_updates(stream, n).writeStream.outputMode("update").foreachBatch(keep)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_chat_history(spark: SparkSession, results: str) -> DataFrame:
    return _table(results).current(spark)
