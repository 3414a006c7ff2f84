"""Declared schemas of the raw tables.

Reading with a declared schema keeps the jobs independent of whatever a
writer inferred, and lets Parquet prune columns and push filters before any
row reaches Spark.  ``money`` is ``decimal(18,2)`` throughout.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

CREDIT = T.StructType([
    T.StructField("payment_history", T.DoubleType()),
    T.StructField("utilization", T.DoubleType()),
    T.StructField("age_years", T.DoubleType()),
    T.StructField("types", T.DoubleType()),
    T.StructField("applications", T.DoubleType()),
])

SPAN = T.StructType([
    T.StructField("text", T.StringType()),
    T.StructField("bold", T.BooleanType()),
    T.StructField("code", T.BooleanType()),
    T.StructField("color", T.StringType()),
])

LEDGER = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("amount", MONEY),
    T.StructField("description", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("emoji", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

PROFILES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("credit", CREDIT),
    T.StructField("birth_date", T.DateType()),
    T.StructField("salary", MONEY),
    T.StructField("self_employed", T.BooleanType()),
    T.StructField("debts", T.ArrayType(T.StructType([
        T.StructField("debt_id", T.StringType()),
        T.StructField("lender", T.StringType()),
        T.StructField("balance", MONEY),
        T.StructField("annual_pct", T.DoubleType()),
        T.StructField("minimum", MONEY),
    ]))),
    T.StructField("goals", T.ArrayType(T.StructType([
        T.StructField("goal_id", T.StringType()),
        T.StructField("target", MONEY),
        T.StructField("months", T.IntegerType()),
        T.StructField("annual_pct", T.DoubleType()),
    ]))),
    T.StructField("plans", T.ArrayType(T.StructType([
        T.StructField("plan_id", T.StringType()),
        T.StructField("principal", MONEY),
        T.StructField("payment", MONEY),
        T.StructField("annual_pct", T.DoubleType()),
        T.StructField("years", T.IntegerType()),
    ]))),
])

# Top-level profile fields a patch may set.
PATCHABLE_FIELDS = ["display_name", "email", "created_at", "credit", "salary", "self_employed"]

PROFILE_PATCHES = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("mask", T.ArrayType(T.StringType())),
    T.StructField("display_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("credit", CREDIT),
    T.StructField("salary", MONEY),
    T.StructField("self_employed", T.BooleanType()),
])

IDENTITY_MOVES = T.StructType([
    T.StructField("old_email", T.StringType()),
    T.StructField("new_email", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("new_user_id", T.StringType()),
])

KB_PAGES = T.StructType([
    T.StructField("page_id", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("archived", T.BooleanType()),
])

KB_BLOCKS = T.StructType([
    T.StructField("block_id", T.StringType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("parent_block_id", T.StringType()),
    T.StructField("root_block_id", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("spans", T.ArrayType(SPAN)),
    T.StructField("attrs", T.MapType(T.StringType(), T.StringType())),
])

FILE_PAGES = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("text", T.StringType()),
])

CHAT_THREADS = T.StructType([
    T.StructField("conv_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

CHAT_MESSAGES = T.StructType([
    T.StructField("conv_id", T.StringType()),
    T.StructField("turn", T.LongType()),
    T.StructField("role", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

CHAT_REQUESTS = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("conv_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("context", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

AGENT_STEPS = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("step", T.IntegerType()),
    T.StructField("content", T.StringType()),
    T.StructField("tool", T.StringType()),
    T.StructField("args", T.StringType()),
    T.StructField("error", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

ROW_INSERTS = T.StructType([
    T.StructField("row_id", T.StringType()),
    T.StructField("table_id", T.StringType()),
    T.StructField("properties", T.StringType()),
    T.StructField("ts", T.TimestampType()),
])

TABLES = {
    "ledger": LEDGER,
    "profiles": PROFILES,
    "profile_patches": PROFILE_PATCHES,
    "identity_moves": IDENTITY_MOVES,
    "kb_pages": KB_PAGES,
    "kb_blocks": KB_BLOCKS,
    "file_pages": FILE_PAGES,
    "chat_threads": CHAT_THREADS,
    "chat_messages": CHAT_MESSAGES,
    "chat_requests": CHAT_REQUESTS,
    "agent_steps": AGENT_STEPS,
    "row_inserts": ROW_INSERTS,
}
