"""Sequences of tool calls that many agent runs share, and how often they end without an answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.toolcalls import inline_call
from caudal.operators.conversations import MAX_TURNS, distinct_steps, recovery_status

MIN_SHARE_PCT = 1
ARROW = " > "


def run_sequences(steps: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """(tools, n_runs, n_unanswered): the calls that runs made in order, equal sequences counted together.

    A run ends at its first answer, at an error that holds no call, or after ``max_turns`` steps.
    """
    s = distinct_steps(steps)
    failed = F.col("error").isNotNull()
    tool = (F.when(failed, recovery_status()["tool"]).when(F.col("tool").isNotNull(), F.col("tool"))
            .otherwise(inline_call("content")["tool"]))
    turn = F.row_number().over(Window.partitionBy("run_id").orderBy("step"))
    first = s.withColumn("_n", turn).filter(F.col("_n") <= max_turns).select("run_id", "_n", tool.alias("tool"), failed.alias("failed"))
    runs = (first.groupBy("run_id").agg(
        F.min(F.when(F.col("tool").isNull(), F.struct("_n", "failed"))).alias("_end"),
        F.array_sort(F.collect_list(F.when(F.col("tool").isNotNull(), F.struct("_n", "tool")))).alias("_calls")))
    made = F.filter("_calls", lambda c: F.col("_end").isNull() | (c["_n"] < F.col("_end._n")))
    answered = F.coalesce(~F.col("_end.failed"), F.lit(False))
    return (runs.select(F.transform(made, lambda c: c["tool"]).alias("tools"), answered.alias("answered"))
            .groupBy("tools").agg(F.count("*").alias("n_runs"), F.count_if(~F.col("answered")).alias("n_unanswered")))


def frequent_paths(sequences: DataFrame, min_share_pct: float = MIN_SHARE_PCT) -> DataFrame:
    """Paths (tools called in this order, others may come between) of at least that share of all runs.

    ``sequences`` is read three times, so write it before.  A path can't be more frequent than its rarest tool:
    rare tools are dropped first, which leaves few different sequences.  Each of these is expanded once into its
    paths, at most two to the power of its length.
    """
    least = (sequences.agg(F.sum("n_runs")).first()[0] or 0) * min_share_pct / 100
    # A run has few calls, so few tools reach a given share of all runs.
    tools = [r.tool for r in sequences.select("n_runs", F.explode(F.array_distinct("tools")).alias("tool"))
             .groupBy("tool").agg(F.sum("n_runs").alias("n")).where(F.col("n") >= least).collect()]
    frequent = F.filter("tools", lambda t: t.isin(tools))
    counted = (sequences.groupBy(frequent.alias("tools"))
               .agg(F.sum("n_runs").alias("n_runs"), F.sum("n_unanswered").alias("n_unanswered")))
    paths = F.aggregate("tools", F.array(F.lit("")), lambda found, tool: F.array_distinct(F.concat(
        found, F.transform(found, lambda p: F.when(p == "", tool).otherwise(F.concat(p, F.lit(ARROW), tool))))))
    return (counted.select(F.explode(paths).alias("path"), "n_runs", "n_unanswered").where("path <> ''")
            .groupBy("path").agg(F.sum("n_runs").alias("n_runs"), F.sum("n_unanswered").alias("n_unanswered"))
            .where(F.col("n_runs") >= least))
