"""Typed-record and bulk-maintenance jobs over profiles, ledger, chats and row inserts.

Each job writes new snapshots into its output folder; the input tables are
never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import records as ops
from caudal.schemas import PATCHABLE_FIELDS
from caudal.session import new_run_folder, use_json_semantics
from caudal.sources.sinks import write_parquet, write_text_lines
from caudal.sources.tables import Tables

STORE_FIELDS = ["display_name", "email", "created_at", "salary"]


def patch_profiles(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply profile patches and write the new profiles snapshot."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "patch_profiles")
    write_parquet(ops.patch_profiles(t.profiles, t.profile_patches), out)
    return spark.read.parquet(out).select("user_id", *PATCHABLE_FIELDS)


def update_identities(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Update e-mail and name by old e-mail; write failures and the new profiles snapshot."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "update_identities")
    updated, failures = ops.update_identities(t.profiles, t.identity_moves)
    write_parquet(failures, f"{out}/failures")
    write_parquet(updated, f"{out}/profiles")
    return spark.read.parquet(f"{out}/profiles").select("user_id", "email", "display_name")


def count_user_records(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.count_user_records(t.profiles, t.ledger, t.chat_threads)


def run_migration(spark: SparkSession, profiles: DataFrame, ledger: DataFrame, threads: DataFrame,
                  moves: DataFrame, out: str) -> DataFrame:
    """Re-key moved accounts in all three tables, write the snapshots, outcomes and a reconciliation.

    Per-user counts before the move are written once and serve both the
    outcomes and the reconciliation; counts after the move are taken only
    for the moved ids.  The moved mapping is broadcast against the large
    tables only after its size has been measured.
    """
    write_parquet(ops.count_user_records(profiles, ledger, threads), f"{out}/counts_before")
    before = spark.read.parquet(f"{out}/counts_before")
    write_parquet(ops.migration_outcomes(moves, profiles, before), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    moved = ops.broadcast_if_small(outcomes.filter(F.col("status") == "moved")
                                   .select("old_user_id", "new_user_id", "new_email", "display_name"))
    write_parquet(ops.rekey_profiles(profiles, moved), f"{out}/profiles")
    write_parquet(ops.rekey(ledger, moved), f"{out}/ledger")
    write_parquet(ops.rekey(threads, moved), f"{out}/chat_threads")
    new_ids = moved.select(F.col("new_user_id").alias("user_id"))

    def moved_rows(name):
        return spark.read.parquet(f"{out}/{name}").select("user_id").join(new_ids, "user_id", "left_semi")

    after = ops.count_user_records(moved_rows("profiles"), moved_rows("ledger"), moved_rows("chat_threads"))
    write_parquet(ops.reconcile_moves(before, after, moved), f"{out}/reconciliation")
    return outcomes


def migrate_accounts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "migrate_accounts")
    outcomes = run_migration(spark, t.profiles, t.ledger, t.chat_threads, t.identity_moves, out)
    return outcomes.select("old_email", "new_user_id", "status", "old_user_id", "n_transactions", "n_chats")


def export_tagged_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Encode every profile as a tagged document and write one JSON document per line."""
    out = out or new_run_folder(spark, "export_tagged_documents")
    docs = ops.profile_documents(Tables(spark, base).profiles)
    write_parquet(docs, f"{out}/store")
    written = spark.read.parquet(f"{out}/store")
    write_text_lines(written, "doc", f"{out}/jsonl")
    return written.select("user_id", "doc")


def _profile_store(profiles: DataFrame) -> DataFrame:
    return profiles.select(F.concat(F.lit("users/"), F.col("user_id")).alias("path"), "user_id", "email")


def get_documents(spark: SparkSession, base: str) -> DataFrame:
    """Look up the profile document of every user with ledger rows."""
    t = Tables(spark, base)
    keys = t.ledger.select("user_id").distinct().select(
        F.concat(F.lit("users/"), F.col("user_id")).alias("path"), F.col("user_id").alias("key_user"))
    found = ops.get_documents(_profile_store(t.profiles).drop("user_id"), keys)
    return found.select(F.col("key_user").alias("user_id"), "found", "email")


def upsert_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Replace profile documents with each user's latest patch, inserting absent users."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "upsert_documents")
    store = t.profiles.select("user_id", *STORE_FIELDS)
    docs = ops.latest_rows(t.profile_patches.select("user_id", "seq", *STORE_FIELDS), "user_id", "seq")
    write_parquet(ops.upsert_documents(store, docs.select("user_id", *STORE_FIELDS)), out)
    return spark.read.parquet(out).select("user_id", *STORE_FIELDS, "from_patch")


def insert_typed_rows(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Coerce row inserts into typed columns; write accepted and rejected rows apart."""
    use_json_semantics(spark)
    out = out or new_run_folder(spark, "insert_typed_rows")
    coerced = ops.coerce_typed_rows(Tables(spark, base).row_inserts)
    write_parquet(coerced, f"{out}/all")
    written = spark.read.parquet(f"{out}/all")
    write_parquet(written.filter(F.col("status") == "accepted").drop("reason"), f"{out}/accepted")
    write_parquet(written.filter(F.col("status") == "rejected")
                  .select("row_id", "table_id", "reason"), f"{out}/rejected")
    return written.select("row_id", "status", *ops.OUTPUT_NAMES.values())


def list_tables(spark: SparkSession, base: str) -> DataFrame:
    """The typed tables rows are written to, with their first column names and column count."""
    rows = Tables(spark, base).row_inserts
    tables = rows.select("table_id").distinct().select(
        "table_id", F.lit(None).cast("string").alias("title"),
        F.concat(F.lit("kb://table/"), F.col("table_id")).alias("url"))
    # Every typed table has the same declared columns: a literal list attached to each table.
    cols = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name).alias("name"), F.lit(ctype).alias("type"))
                     for i, (name, ctype) in enumerate(ops.TABLE_COLUMNS)])
    table_columns = tables.select("table_id", F.inline(cols))
    return ops.list_tables(tables, table_columns)
