"""Chat and agent-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.functions.text import is_blank
from caudal.operators import asof
from caudal.operators import conversations as ops
from caudal.operators import paths
from caudal.operators.citations import cite
from caudal.operators.credit import request_contexts
from caudal.operators.ingest import assemble_document_text, chunk_text
from caudal.session import new_run_folder
from caudal.sources.sinks import write_parquet
from caudal.sources.tables import Tables


def prepare_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accept non-blank requests with their prompt; quarantine the blank ones."""
    out = out or new_run_folder(spark, "prepare_messages")
    ok, rejected = ops.prepare_messages(Tables(spark, base).chat_requests)
    write_parquet(rejected, f"{out}/quarantine")
    return ok.select("request_id", "message", "prefix_kind")


def trim_history(spark: SparkSession, base: str, n: int = ops.HISTORY_MESSAGES) -> DataFrame:
    return ops.trim_history(Tables(spark, base).chat_messages, n)


def list_chats(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.list_chats(t.chat_threads, t.chat_messages)


def audit_responses(spark: SparkSession, base: str) -> DataFrame:
    return ops.audit_responses(Tables(spark, base).chat_messages)


def response_time_report(spark: SparkSession, base: str, timeout_seconds: float = ops.ANSWER_TIMEOUT) -> DataFrame:
    """Waits are written once, as the day's figures and its percentile both read them."""
    out = new_run_folder(spark, "response_time_report")
    write_parquet(ops.answer_waits(Tables(spark, base).chat_messages), out)
    return ops.response_times(spark.read.parquet(out), timeout_seconds)


def build_prompts_routes(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.build_prompt_routes(t.chat_requests, t.chat_messages)


def build_chat_prompts(spark: SparkSession, base: str) -> DataFrame:
    """Prompts with history and the user's financial context as of the request."""
    t = Tables(spark, base)
    sums = _known_sums(spark, t.ledger, ops.personal_requests(t.chat_requests), ("category",))
    return ops.build_chat_prompts(t.chat_requests, t.chat_messages, request_contexts(sums, t.profiles, t.chat_requests))


def _known_sums(spark: SparkSession, ledger: DataFrame, requests: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Moments are written once, as groups are counted before they are summed up."""
    out = new_run_folder(spark, "ledger_moments")
    write_parquet(asof.ledger_moments(ledger, requests, by), out)
    return asof.known_sums(spark.read.parquet(out), by)


def audit_chat_figures(spark: SparkSession, base: str) -> DataFrame:
    """Figures that chat requests told the assistant against what the ledger held at that moment."""
    t = Tables(spark, base)
    requests = t.chat_requests.where(~is_blank("context"))
    return asof.audit_chat_figures(requests, _known_sums(spark, t.ledger, requests))


def cite_passages(spark: SparkSession, base: str) -> DataFrame:
    """The three document passages that best answer each question asked without personal figures."""
    t = Tables(spark, base)
    asked = t.chat_requests.where(~is_blank("message") & is_blank("context"))
    passages = chunk_text(assemble_document_text(t.file_pages))
    return cite(passages, asked.select("request_id", F.col("message").alias("text")))


def parse_tool_calls(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.parse_tool_calls(t.agent_steps, t.chat_messages)


def recover_failed_calls(spark: SparkSession, base: str) -> DataFrame:
    return ops.recover_failed_calls(Tables(spark, base).agent_steps)


def validate_tool_calls(spark: SparkSession, base: str) -> DataFrame:
    return ops.validate_tool_calls(Tables(spark, base).agent_steps)


def resolve_runs(spark: SparkSession, base: str) -> DataFrame:
    return ops.resolve_runs(Tables(spark, base).agent_steps)


def agent_log_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the per-run report table and return it."""
    out = out or new_run_folder(spark, "agent_log_report")
    write_parquet(ops.agent_log_report(Tables(spark, base).agent_steps), out)
    return spark.read.parquet(out)


def tool_call_paths(spark: SparkSession, base: str) -> DataFrame:
    """Sequences of tool calls that agent runs often share, and how many of those runs end without an answer."""
    out = new_run_folder(spark, "tool_call_paths")
    write_parquet(paths.run_sequences(Tables(spark, base).agent_steps), out)
    return paths.frequent_paths(spark.read.parquet(out))


def append_exchanges(messages: DataFrame, exchanges: DataFrame, out: str | None = None) -> DataFrame:
    """Write a new snapshot of the chat history that ends with the exchanges, and return it."""
    out = out or new_run_folder(messages.sparkSession, "append_exchanges")
    write_parquet(ops.extended_history(messages, exchanges), out)
    return messages.sparkSession.read.parquet(out)
