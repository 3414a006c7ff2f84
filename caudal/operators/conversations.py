"""Chat and agent logs: request checks, memory windows, prompts, tool calls and runs.

Logs repeat rows (a (conv_id, turn) or (run_id, step) seen twice is one
message or step), so every view removes copies first; that shuffle is on
the full key and spreads evenly.  Per-conversation and per-run windows keep
only a bounded number of rows (the last n messages, the first ten steps),
which Spark plans as a partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caudal.functions.text import fold_literal, fold_text, is_blank, ustrip, word_count
from caudal.functions.toolcalls import compact_json, inline_call, json_object, string_field
from caudal.operators.numbering import number_rows, sum_before
from caudal.session import use_json_semantics

HISTORY_MESSAGES = 8
MAX_TURNS = 10
HISTORY_ROLES = ["user", "assistant"]

# Answer-style prefixes put before the user's message, by request mode.
MODE_PREFIXES = {
    "detailed": "Responde de forma detallada, paso a paso y con ejemplos.\n\n",
    "data_only": "Quiero una lista breve de importes y fechas; omite todo comentario.\n\n",
}

# Tools the agent may call, with their required arguments (which are also the only allowed ones).
TOOL_REGISTRY = {
    "search_pages": ["query"],
    "read_page": ["page_id"],
    "create_page": ["title", "content"],
    "update_page": ["page_id", "content"],
    "delete_page": ["page_id"],
    "append_to_page": ["page_id", "content"],
    "list_tables": [],
    "insert_row": ["table_id", "properties"],
}

# Seconds after which the app stops waiting for an answer.
ANSWER_TIMEOUT = 15.0

# Words per answer before it counts as too long, and terms an answer must not mention.
WORD_LIMIT = 100
AUDIT_TERMS = ["function", "herramienta", "json", "api"]

# System texts of the two routes: personal figures without tools, or the tool-using assistant.
SYSTEM_TEXTS = {
    "personal": "Eres un asistente de finanzas personales. Usa solo los datos del usuario que siguen.",
    "tools": "Eres un asistente de finanzas personales con acceso a la base de conocimiento.",
}
ROUTE_MODELS = {"personal": "large", "tools": "small"}


MESSAGE_COLUMNS = ("conv_id", "turn", "role", "text")
STEP_COLUMNS = ("run_id", "step", "content", "tool", "args", "error")


def distinct_messages(messages: DataFrame, columns=MESSAGE_COLUMNS) -> DataFrame:
    """One row per (conv_id, turn): copies are identical, so a hash ``distinct`` of the
    needed columns removes them without sorting."""
    use_json_semantics(messages.sparkSession)
    return messages.select(*columns).distinct()


def distinct_steps(steps: DataFrame, columns=STEP_COLUMNS) -> DataFrame:
    """One row per (run_id, step), likewise."""
    use_json_semantics(steps.sparkSession)
    return steps.select(*columns).distinct()


# --- requests -------------------------------------------------------------------------------

def prefix_kind(mode="mode") -> Column:
    m = F.col(mode)
    return (F.when(m == "detailed", "detailed").when(m == "data_only", "data_only").otherwise("none"))


def prepare_messages(requests: DataFrame, prefixes: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted requests with stripped message, prefix kind and prompt; blank requests quarantined)."""
    prefixes = prefixes or MODE_PREFIXES
    blank = is_blank("message")
    kind = prefix_kind()
    prefix = F.lit("")
    for k, text in prefixes.items():
        prefix = F.when(kind == k, F.lit(text)).otherwise(prefix)
    ok = (requests.filter(~blank)
          .select("request_id", "conv_id", "user_id", ustrip("message").alias("message"), "mode",
                  "context", "ts", kind.alias("prefix_kind"))
          .withColumn("prompt", F.concat(prefix, F.col("message"))))
    rejected = requests.filter(blank).withColumn("reason", F.lit("blank_message"))
    return ok, rejected


# --- history ---------------------------------------------------------------------------------

def last_messages(messages: DataFrame, n: int = HISTORY_MESSAGES, roles: list[str] | None = None,
                  columns=MESSAGE_COLUMNS) -> DataFrame:
    """Each conversation's last n distinct messages (optionally of some roles only)."""
    m = distinct_messages(messages, columns)
    if roles:
        m = m.filter(F.col("role").isin(*roles))
    w = Window.partitionBy("conv_id").orderBy(F.col("turn").desc())
    return m.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= n).drop("_rn")


def trim_history(messages: DataFrame, n: int = HISTORY_MESSAGES) -> DataFrame:
    return last_messages(messages, n).select("conv_id", "turn", "role", "text")


def history_windows(messages: DataFrame, n: int = HISTORY_MESSAGES) -> DataFrame:
    """(conv_id, messages) with the last n user and assistant messages in turn order."""
    last = last_messages(messages, n, HISTORY_ROLES)
    return (last.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("messages")))


def answer_waits(messages: DataFrame) -> DataFrame:
    """(day, wait) per user message: its UTC day and the microseconds until the answer, null without one.

    The answer is the next user or assistant message, if that is the assistant's.  Numbered messages
    meet their successor in one aggregation, which spreads even a very long conversation.
    """
    talk = (distinct_messages(messages, ("conv_id", "turn", "role", "ts"))
            .filter(F.col("role").isin(*HISTORY_ROLES)))
    asked = F.col("role") == "user"
    pairs = (number_rows(talk, ["conv_id"], ["turn"], "_n")
             .groupBy("conv_id", F.when(asked, F.col("_n")).otherwise(F.col("_n") - 1).alias("_n"))
             .agg(F.max(F.when(asked, F.col("ts"))).alias("asked"), F.max(F.when(~asked, F.col("ts"))).alias("answered"))
             .filter(F.col("asked").isNotNull()))
    return pairs.select(F.to_date(F.to_utc_timestamp("asked", F.current_timezone())).alias("day"),
                        (F.unix_micros("answered") - F.unix_micros("asked")).alias("wait"))


def response_times(waits: DataFrame, timeout_seconds: float = ANSWER_TIMEOUT) -> DataFrame:
    """Per day: questions, those unanswered or answered too late, and the mean and 95th percentile wait."""
    late = F.col("wait") > int(timeout_seconds * 1_000_000)
    days = waits.groupBy("day").agg(
        F.count("*").alias("n_questions"), F.count_if(F.col("wait").isNull()).alias("n_unanswered"),
        F.count_if(late).alias("n_timeouts"), (F.avg("wait") / 1_000_000).alias("mean_seconds"))
    # Equal waits are counted first, and running sums split a day with very many different ones.
    counted = waits.filter(F.col("wait").isNotNull()).groupBy("day", "wait").agg(F.count("*").alias("n"))
    totals = counted.groupBy(F.col("day").alias("_day")).agg(F.sum("n").alias("_all"))
    reached = (sum_before(counted, ["day"], ["wait"], "n", "_before").join(totals, F.col("day") == F.col("_day"))
               .filter(100 * (F.col("_before") + F.col("n")) >= 95 * F.col("_all"))
               .groupBy("_day").agg((F.min("wait") / 1_000_000).alias("p95_seconds")))
    return days.join(reached, F.col("day") == F.col("_day"), "left").drop("_day")


def list_chats(threads: DataFrame, messages: DataFrame, preview_chars: int = 80) -> DataFrame:
    """Each user's chats newest first, with message count and a preview of the last message."""
    m = distinct_messages(messages)
    stats = m.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max_by("text", F.when(F.col("text").isNotNull(), F.col("turn"))).alias("_last"))
    ranked = number_rows(threads.select("user_id", "conv_id", "title", "ts"), ["user_id"],
                         [F.col("ts").desc(), F.col("conv_id")], "rank")
    return (ranked.join(stats, "conv_id", "left")
            .select("user_id", F.col("rank").cast("int").alias("rank"), "conv_id", "title", "ts",
                    F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                    F.substring("_last", 1, preview_chars).alias("preview")))


def audit_responses(messages: DataFrame, terms: list[str] | None = None, limit: int = WORD_LIMIT,
                    limits: DataFrame | None = None) -> DataFrame:
    """Word count, length flag and forbidden terms (in list order) of every assistant answer.

    ``limit`` is the word limit of every conversation; ``limits`` (conv_id,
    limit), when given, overrides it per conversation, e.g. the shorter limit
    of answers written with the user's context.
    """
    terms = [fold_literal(t) for t in (terms or AUDIT_TERMS)]
    m = distinct_messages(messages).filter((F.col("role") == "assistant") & F.col("text").isNotNull())
    key = fold_text("text")
    found = F.filter(F.array(*[F.lit(t) for t in terms]), lambda t: F.instr(F.col("_key"), t) > 0)
    counted = m.select("conv_id", "turn", word_count("text").cast("int").alias("n_words"), key.alias("_key"))
    cap = F.lit(limit)
    if limits is not None:
        per_conv = limits.groupBy("conv_id").agg(F.min("limit").alias("_limit"))
        counted = counted.join(per_conv, "conv_id", "left")
        cap = F.coalesce(F.col("_limit"), cap)
    return counted.select("conv_id", "turn", "n_words", (F.col("n_words") > cap).alias("too_long"),
                          found.alias("terms_found"))


# --- prompts ---------------------------------------------------------------------------------

def route_of(context="context") -> Column:
    return F.when(is_blank(context), "tools").otherwise("personal")


def build_prompt_routes(requests: DataFrame, messages: DataFrame, n: int = HISTORY_MESSAGES) -> DataFrame:
    """Route of each non-blank request and the turns of the history that goes with it."""
    ok, _ = prepare_messages(requests)
    hist = (last_messages(messages, n, HISTORY_ROLES, ("conv_id", "turn", "role"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("history_turns")))
    route = route_of()
    return (ok.join(hist, "conv_id", "left")
            .select("request_id", route.alias("route"), (route == "tools").alias("tools_enabled"),
                    F.coalesce("history_turns", F.array().cast("array<bigint>")).alias("history_turns"),
                    "message"))


def personal_requests(requests: DataFrame) -> DataFrame:
    """The requests whose prompts carry personal figures."""
    return requests.filter(~is_blank("message") & (route_of() == "personal"))


def build_chat_prompts(requests: DataFrame, messages: DataFrame, contexts: DataFrame,
                       n: int = HISTORY_MESSAGES) -> DataFrame:
    """Model-ready message lists: system text, history, then the prefixed user message.

    The personal route appends the user's financial context as of the request
    (from ``contexts``: request_id, context), computed from the ledger rather
    than taken from the client, to the system text once; the tool route gets
    the tool-using system text and no figures.
    """
    ok, _ = prepare_messages(requests)
    hist = history_windows(messages, n)
    route = route_of()
    system = F.when(route == "personal",
                    F.concat(F.lit(SYSTEM_TEXTS["personal"]), F.lit("\n\nResumen de sus cuentas:\n"),
                             F.coalesce(F.col("_ctx"), ustrip("context"))))\
        .otherwise(F.lit(SYSTEM_TEXTS["tools"]))
    history = F.transform(F.coalesce("messages", F.array().cast("array<struct<turn:bigint,role:string,text:string>>")),
                          lambda x: F.struct(x["role"].alias("role"), F.coalesce(x["text"], F.lit("")).alias("content")))
    full = F.concat(
        F.array(F.struct(F.lit("system").alias("role"), system.alias("content"))),
        history,
        F.array(F.struct(F.lit("user").alias("role"), F.col("prompt").alias("content"))))
    return (ok.join(hist, "conv_id", "left")
            .join(contexts.select("request_id", F.col("context").alias("_ctx")), "request_id", "left")
            .select("request_id", "conv_id", "user_id", route.alias("route"),
                    F.when(route == "personal", ROUTE_MODELS["personal"]).otherwise(ROUTE_MODELS["tools"]).alias("model"),
                    (route == "tools").alias("tools_enabled"), full.alias("messages")))


# --- tool calls ------------------------------------------------------------------------------

def parse_tool_calls(steps: DataFrame, messages: DataFrame) -> DataFrame:
    """Inline calls found in step contents and assistant messages: id, source, tool, args."""
    s = (distinct_steps(steps, ("run_id", "step", "content"))
         .filter(F.col("content").contains("<function="))
         .select(F.concat_ws(":", "run_id", F.col("step").cast("string")).alias("id"),
                 F.lit("step").alias("source"), F.col("content").alias("text")))
    m = (distinct_messages(messages)
         .filter((F.col("role") == "assistant") & F.col("text").contains("<function="))
         .select(F.concat_ws(":", "conv_id", F.col("turn").cast("string")).alias("id"),
                 F.lit("message").alias("source"), "text"))
    call = inline_call("text")
    return (s.unionByName(m).withColumn("_c", call)
            .select("id", "source", F.col("_c.tool").alias("tool"), compact_json(F.col("_c.args")).alias("args")))


# The quoted text ends at the first quote before ',' or '}', so apostrophes inside it don't cut it short.
FAILED_GENERATION = "(?s)'failed_generation':\\s*'(.*?)'[,}]"


def recovery_status(error="error") -> Column:
    """Struct (status, tool, args) of a provider error that may hold a failed inline call."""
    e = F.col(error)
    gen = F.regexp_extract(e, FAILED_GENERATION, 1)
    has_gen = e.rlike(FAILED_GENERATION)
    call = inline_call(gen)
    status = (F.when(~e.contains("tool_use_failed"), "not_recoverable")
              .when(~has_gen, "no_generation")
              .when(call["tool"].isNotNull(), "recovered")
              .otherwise("unparsable"))
    rec = status == "recovered"
    return F.struct(status.alias("status"), F.when(rec, call["tool"]).alias("tool"),
                    F.when(rec, compact_json(call["args"])).alias("args"))


def recover_failed_calls(steps: DataFrame) -> DataFrame:
    s = distinct_steps(steps, ("run_id", "step", "error")).filter(F.col("error").isNotNull())
    return s.select("run_id", "step", recovery_status().alias("r")).select("run_id", "step", "r.*")


def _registry_map(registry: dict[str, list[str]]) -> Column:
    pairs = []
    for tool, req in registry.items():
        pairs += [F.lit(tool), F.array(*[F.lit(a) for a in req]).cast("array<string>")]
    return F.create_map(*pairs)


def call_status(tool="tool", args="args", registry: dict[str, list[str]] | None = None) -> Column:
    """ok, unknown_tool, bad_json, missing_args or unexpected_args, first that applies."""
    required = _registry_map(registry or TOOL_REGISTRY)[F.col(tool)]
    keys = F.json_object_keys(F.col(args))
    is_obj = json_object(args).isNotNull()
    return (F.when(required.isNull(), "unknown_tool")
            .when(~F.coalesce(is_obj, F.lit(False)), "bad_json")
            .when(F.size(F.array_except(required, keys)) > 0, "missing_args")
            .when(F.size(F.array_except(keys, required)) > 0, "unexpected_args")
            .otherwise("ok"))


def validate_tool_calls(steps: DataFrame, registry: dict[str, list[str]] | None = None) -> DataFrame:
    s = distinct_steps(steps, ("run_id", "step", "tool", "args")).filter(F.col("tool").isNotNull())
    return s.select("run_id", "step", "tool", call_status(registry=registry).alias("status"))


def step_calls(steps: DataFrame) -> DataFrame:
    """(run_id, step, tool, args) of every step with a call: structured, in its content, or recovered from its
    error, the first that there is.  ``args`` is a variant, null when structured arguments are no JSON object."""
    inline, recovered = inline_call("content"), recovery_status()

    def first(structured: Column, written: Column, failed: Column) -> Column:
        return (F.when(F.col("tool").isNotNull(), structured).when(inline["tool"].isNotNull(), written)
                .otherwise(failed))
    calls = distinct_steps(steps).select(
        "run_id", "step", first(F.col("tool"), inline["tool"], recovered["tool"]).alias("tool"),
        first(json_object("args"), inline["args"], json_object(recovered["args"])).alias("args"))
    return calls.where(F.col("tool").isNotNull())


def searched_texts(steps: DataFrame) -> DataFrame:
    """(query, n_searches): the folded texts that runs searched the pages for."""
    return (step_calls(steps).where(F.col("tool") == "search_pages")
            .select(ustrip(fold_text(string_field("args", "query"))).alias("query")).where("query <> ''")
            .groupBy("query").agg(F.count("*").alias("n_searches")))


# --- runs ------------------------------------------------------------------------------------

def resolve_runs(steps: DataFrame, max_turns: int = MAX_TURNS) -> DataFrame:
    """Per run: turns used, calls made, and whether it answered within ``max_turns`` steps.

    A step is a call when it has a structured tool or a parsable inline
    call; otherwise it is a final answer.  Only each run's first
    ``max_turns`` steps matter, so at most that many rows per run reach the
    per-run aggregation.
    """
    s = distinct_steps(steps, ("run_id", "step", "tool", "content")).select("run_id", "step", "tool", F.coalesce("content", F.lit("")).alias("content"))
    is_call = F.col("tool").isNotNull() | inline_call("content")["tool"].isNotNull()
    w = Window.partitionBy("run_id").orderBy("step")
    first = (s.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= max_turns)
             .select("run_id", "_rn", is_call.alias("is_call"), "content"))
    agg = first.groupBy("run_id").agg(
        F.min(F.when(~F.col("is_call"), F.col("_rn"))).alias("_final"),
        F.count(F.lit(1)).alias("_n"),
        F.collect_list(F.struct("_rn", "is_call")).alias("_steps"),
        F.min_by("content", F.when(~F.col("is_call"), F.col("_rn"))).alias("_answer"))
    n_turns = F.coalesce("_final", "_n")
    calls = F.size(F.filter("_steps", lambda x: x["is_call"] & (x["_rn"] <= n_turns)))
    return agg.select("run_id", n_turns.cast("int").alias("n_turns"), calls.cast("int").alias("n_calls"),
                      F.when(F.col("_final").isNotNull(), "answered").otherwise("exhausted").alias("outcome"),
                      F.when(F.col("_final").isNotNull(), F.col("_answer")).alias("answer"))


def agent_log_report(steps: DataFrame, registry: dict[str, list[str]] | None = None,
                     max_turns: int = MAX_TURNS) -> DataFrame:
    """Per run: outcome and turns, plus valid, invalid and recovered calls and error steps."""
    s = distinct_steps(steps)
    status = call_status(registry=registry)
    recovered = recovery_status()["status"] == "recovered"
    counts = s.groupBy("run_id").agg(
        F.count_if(F.col("tool").isNotNull() & (status == "ok")).alias("n_valid"),
        F.count_if(F.col("tool").isNotNull() & (status != "ok")).alias("n_invalid"),
        F.count_if(F.col("error").isNotNull() & recovered).alias("n_recovered"),
        F.count_if(F.col("error").isNotNull()).alias("n_errors"))
    runs = resolve_runs(steps, max_turns)
    return (runs.join(counts, "run_id")
            .select("run_id", "outcome", "n_turns", *[F.col(c).cast("bigint") for c in
                                                      ["n_valid", "n_invalid", "n_recovered", "n_errors"]]))


def append_exchanges(messages: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Append resolved exchanges to their conversations' histories.

    ``exchanges`` holds conv_id, ts, message, outcome and answer.  Each
    exchange adds the stripped user message and, when the run answered, the
    answer, at the turns after the conversation's last one, exchanges in
    (ts, message) order.  An exhausted run adds the user message only.
    Returns only the appended rows (conv_id, turn, role, text).
    """
    last = messages.groupBy("conv_id").agg(F.max("turn").alias("_last"))
    ex = exchanges.select("conv_id", "ts", ustrip("message").alias("message"), "outcome", "answer")
    rows = F.when(F.col("outcome") == "answered",
                  F.array(F.struct(F.lit("user").alias("role"), F.col("message").alias("text")),
                          F.struct(F.lit("assistant").alias("role"), F.col("answer").alias("text"))))\
        .otherwise(F.array(F.struct(F.lit("user").alias("role"), F.col("message").alias("text"))))
    sized = sum_before(ex.withColumn("_rows", rows).withColumn("_n", F.size("_rows")),
                       ["conv_id"], ["ts", "message"], "_n", "_before")
    out = (sized.join(last, "conv_id", "left")
           .select("conv_id", "_before", F.coalesce("_last", F.lit(-1)).alias("_last"),
                   F.posexplode("_rows").alias("_i", "_r")))
    return out.select("conv_id", (F.col("_last") + F.col("_before") + F.col("_i") + 1).cast("bigint").alias("turn"),
                      F.col("_r.role").alias("role"), F.col("_r.text").alias("text"))


def extended_history(messages: DataFrame, exchanges: DataFrame) -> DataFrame:
    """Every conversation's messages, each once, followed by its exchanges (see ``append_exchanges``)."""
    return distinct_messages(messages).unionByName(append_exchanges(messages, exchanges))
