"""Typed records and bulk maintenance: patches, identity moves, account re-keying,
document stores, ownership counts, run tallies and typed row inserts.

Every operator returns new snapshots and leaves its inputs untouched.
Mapping tables (patches, identity moves) can grow with the data, so they are
joined normally and adaptive execution turns a join into a broadcast only
when the runtime size allows it; ``broadcast_if_small`` makes that choice
explicit where a mapping is reused against several large tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from caudal.functions.tagged import decode_document, encode_row
from caudal.functions.toolcalls import json_object
from caudal.schemas import PATCHABLE_FIELDS

# Columns of the typed tables rows are inserted into: (name, column type), in table order.
TABLE_COLUMNS = [("Name", "title"), ("Amount", "number"), ("Categoría", "select"), ("Tags", "multi_select"),
                 ("Paid", "checkbox"), ("Date", "date"), ("Notes", "rich_text"), ("Link", "url"),
                 ("Mail", "email"), ("Phone", "phone_number"), ("Calc", "formula")]
# Output column for each supported column, in table order; other types are skipped.
OUTPUT_NAMES = {"Name": "name", "Amount": "amount", "Categoría": "categoria", "Tags": "tags", "Paid": "paid",
                "Date": "date", "Notes": "notes", "Link": "link", "Mail": "mail", "Phone": "phone"}
SUPPORTED_TYPES = {"title", "rich_text", "select", "number", "multi_select", "date", "checkbox", "url",
                   "email", "phone_number"}
TEXT_TYPES = {"title", "rich_text", "select", "date", "url", "email", "phone_number"}
PLAIN_DECIMAL = "^[\\t\\n\\x{0B}\\x{0C}\\r ]*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)[\\t\\n\\x{0B}\\x{0C}\\r ]*$"


def broadcast_if_small(df: DataFrame, max_bytes: int = 64 << 20) -> DataFrame:
    """Mark a table for broadcast when its measured size is at most ``max_bytes``.

    The size is measured, not guessed: one aggregation sums the length of
    every row written as JSON (an upper estimate of its in-memory size).
    Larger tables are left to a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    return F.broadcast(df) if size <= max_bytes else df


def broadcast_parts(df: DataFrame, key: str, max_bytes: int = 64 << 20) -> list[DataFrame]:
    """A table in parts of about ``max_bytes`` (measured as above), each marked for broadcast; a key is in one part."""
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct(*df.columns))))).first()[0] or 0
    parts = size // max_bytes + 1
    return [F.broadcast(df.where(F.pmod(F.xxhash64(key), F.lit(parts)) == part)) for part in range(parts)]


# --- profiles ----------------------------------------------------------------------------------

def patch_profiles(profiles: DataFrame, patches: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Upsert masked top-level fields; per field the highest-seq patch naming it wins, nulls included."""
    fields = fields or PATCHABLE_FIELDS
    named = {f: F.array_contains("mask", f) for f in fields}
    per_user = patches.groupBy("user_id").agg(*[
        F.max_by(F.struct(F.col(f).alias("v")), F.when(named[f], F.col("seq"))).alias(f"_p_{f}")
        for f in fields])
    base = profiles.select("user_id", *fields)
    joined = base.join(per_user, "user_id", "full_outer")
    return joined.select("user_id", *[
        F.when(F.col(f"_p_{f}").isNotNull(), F.col(f"_p_{f}.v")).otherwise(F.col(f)).alias(f)
        for f in fields])


def update_identities(profiles: DataFrame, moves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(profiles with e-mail and name updated by old e-mail, mapping rows that matched no one).

    Of several rows for one old e-mail, the greatest new e-mail applies.
    """
    best = moves.groupBy("old_email").agg(
        F.max_by(F.struct("new_email", "display_name"), F.col("new_email")).alias("_m"))
    joined = profiles.join(best, profiles["email"] == best["old_email"], "left")
    hit = F.col("_m").isNotNull()
    updated = joined.select(
        profiles["user_id"],
        F.when(hit, F.col("_m.new_email")).otherwise(profiles["email"]).alias("email"),
        F.when(hit & F.col("_m.display_name").isNotNull(), F.col("_m.display_name"))
        .otherwise(profiles["display_name"]).alias("display_name"),
        *[profiles[c] for c in profiles.columns if c not in ("user_id", "email", "display_name")])
    failures = (moves.join(profiles.select(F.col("email").alias("old_email")), "old_email", "left_anti")
                .withColumn("error", F.lit("no profile with this e-mail")))
    return updated, failures


def count_user_records(profiles: DataFrame, ledger: DataFrame, threads: DataFrame) -> DataFrame:
    """What each user owns: a profile, ledger rows (repeats included) and chats."""
    p = profiles.select("user_id").distinct().withColumn("has_profile", F.lit(True))
    t = ledger.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_transactions"))
    c = threads.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_chats"))
    return (p.join(t, "user_id", "full_outer").join(c, "user_id", "full_outer")
            .select("user_id", F.coalesce("has_profile", F.lit(False)).alias("has_profile"),
                    F.coalesce("n_transactions", F.lit(0)).cast("bigint").alias("n_transactions"),
                    F.coalesce("n_chats", F.lit(0)).cast("bigint").alias("n_chats")))


def migration_outcomes(moves: DataFrame, profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Status of every identity move (repeats kept): moved, no_match or rejected.

    A move is rejected when its old e-mail or new user id appears in more
    than one move, when its new e-mail is some move's old e-mail (a chain),
    or when its old e-mail matches more than one profile.
    """
    old_n = moves.groupBy("old_email").agg(F.count(F.lit(1)).alias("_old_n"))
    new_n = moves.groupBy("new_user_id").agg(F.count(F.lit(1)).alias("_new_n"))
    chained = moves.select(F.col("old_email").alias("new_email")).distinct().withColumn("_chain", F.lit(True))
    matches = (profiles.filter(F.col("email").isNotNull()).groupBy(F.col("email").alias("old_email"))
               .agg(F.count(F.lit(1)).alias("_p_n"), F.min("user_id").alias("_uid")))
    j = (moves.join(old_n, "old_email", "left").join(new_n, "new_user_id", "left")
         .join(chained, "new_email", "left").join(matches, "old_email", "left"))
    status = (F.when((F.col("_old_n") > 1) | (F.col("_new_n") > 1) | F.coalesce("_chain", F.lit(False))
                     | (F.coalesce("_p_n", F.lit(0)) > 1), "rejected")
              .when(F.col("_p_n").isNull(), "no_match")
              .otherwise("moved"))
    out = j.select("old_email", "new_email", "display_name", "new_user_id", status.alias("status"),
                   F.when(status == "moved", F.col("_uid")).alias("old_user_id"))
    return (out.join(counts.select(F.col("user_id").alias("old_user_id"), "n_transactions", "n_chats"),
                     "old_user_id", "left")
            .select("old_email", "new_email", "display_name", "new_user_id", "status", "old_user_id",
                    F.when(F.col("status") == "moved", F.coalesce("n_transactions", F.lit(0))).cast("bigint")
                    .alias("n_transactions"),
                    F.when(F.col("status") == "moved", F.coalesce("n_chats", F.lit(0))).cast("bigint")
                    .alias("n_chats")))


def rekey(df: DataFrame, moved: DataFrame) -> DataFrame:
    """Replace user_id by the new id of moved users; other rows pass through."""
    m = moved.select(F.col("old_user_id").alias("user_id"), F.col("new_user_id").alias("_new"))
    return (df.join(m, "user_id", "left")
            .withColumn("user_id", F.coalesce("_new", "user_id")).select(*df.columns))


def rekey_profiles(profiles: DataFrame, moved: DataFrame) -> DataFrame:
    m = moved.select(F.col("old_user_id").alias("user_id"), F.col("new_user_id").alias("_new"),
                     F.col("new_email").alias("_email"), F.col("display_name").alias("_name"))
    j = profiles.join(m, "user_id", "left")
    hit = F.col("_new").isNotNull()
    return j.select(*[
        F.when(hit, F.col("_new")).otherwise(F.col("user_id")).alias("user_id") if c == "user_id" else
        F.when(hit, F.col("_email")).otherwise(F.col("email")).alias("email") if c == "email" else
        F.when(hit & F.col("_name").isNotNull(), F.col("_name")).otherwise(F.col("display_name")).alias(c)
        if c == "display_name" else F.col(c)
        for c in profiles.columns])


def reconcile_moves(before: DataFrame, after: DataFrame, moved: DataFrame) -> DataFrame:
    """Per moved account: counts under the old id before and under the new id after."""
    b = before.select(F.col("user_id").alias("old_user_id"), F.col("n_transactions").alias("tx_before"),
                      F.col("n_chats").alias("chats_before"))
    a = after.select(F.col("user_id").alias("new_user_id"), F.col("n_transactions").alias("tx_after"),
                     F.col("n_chats").alias("chats_after"), F.col("has_profile").alias("profile_after"))
    r = moved.select("old_user_id", "new_user_id").join(b, "old_user_id", "left").join(a, "new_user_id", "left")
    return r.withColumn("balanced", (F.col("tx_before") == F.col("tx_after"))
                        & (F.col("chats_before") == F.col("chats_after")))


def replace_ledgers(ledger: DataFrame, listed: DataFrame, fresh: DataFrame) -> DataFrame:
    """Drop every row of the listed users and append their fresh rows."""
    kept = ledger.join(listed.select("user_id").distinct(), "user_id", "left_anti")
    return kept.select(*fresh.columns).unionByName(fresh)


def patch_credit(profiles: DataFrame, credit_patches: DataFrame) -> DataFrame:
    """Set each patched user's credit to the credit of its highest-seq patch, a null included."""
    best = credit_patches.groupBy("user_id").agg(F.max_by(F.struct(F.col("credit").alias("v")), "seq").alias("_c"))
    j = profiles.join(best, "user_id", "left")
    return j.select(*[F.when(F.col("_c").isNotNull(), F.col("_c.v")).otherwise(F.col("credit")).alias("credit")
                      if c == "credit" else F.col(c) for c in profiles.columns])


# --- document stores ---------------------------------------------------------------------------

def profile_documents(profiles: DataFrame, collection: str = "users") -> DataFrame:
    """(path, user_id, doc) with every column but user_id encoded as a tagged document."""
    cols = [c for c in profiles.columns if c != "user_id"]
    return profiles.select(F.concat(F.lit(f"{collection}/"), F.col("user_id")).alias("path"), "user_id",
                           encode_row(profiles.schema, cols).alias("doc"))


def read_typed_documents(docs: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode (path, doc) entries; entries without a document are dropped; doc_id is the last path segment."""
    decoded = decode_document(F.col("doc"), schema)
    return (docs.filter(F.col("doc").isNotNull())
            .select(F.substring_index("path", "/", -1).alias("doc_id"), decoded.alias("_d"))
            .select("doc_id", "_d.*"))


def get_documents(store: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up keys (path) in a store (path, fields...): found flag plus the stored fields."""
    present = store.withColumn("found", F.lit(True))
    j = keys.join(present, "path", "left")
    return j.withColumn("found", F.coalesce("found", F.lit(False)))


def upsert_documents(store: DataFrame, docs: DataFrame, key: str = "user_id") -> DataFrame:
    """Replace whole documents by key, inserting absent ones; ``from_patch`` tells which."""
    kept = store.join(docs.select(key), key, "left_anti").withColumn("from_patch", F.lit(False))
    return kept.unionByName(docs.select(*store.columns).withColumn("from_patch", F.lit(True)))


def delete_documents(store: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Delete by key; keys that match nothing are not an error."""
    return store.join(keys.select(key).distinct(), key, "left_anti")


def latest_rows(df: DataFrame, key: str, order: str) -> DataFrame:
    """The row with the highest ``order`` per key (identical copies count once)."""
    cols = [c for c in df.columns if c != key]
    return (df.groupBy(key).agg(F.max_by(F.struct(*cols), F.col(order)).alias("_r"))
            .select(key, "_r.*"))


def summarize_run(outcomes: DataFrame, error_chars: int = 80) -> DataFrame:
    """Successes, failures and the smallest failure message (cut) per job."""
    return outcomes.groupBy("job").agg(
        F.count_if("ok").cast("bigint").alias("n_ok"),
        F.count_if(~F.col("ok")).cast("bigint").alias("n_failed"),
        F.min(F.when(~F.col("ok"), F.substring("error", 1, error_chars))).alias("sample_error"))


# --- typed rows ----------------------------------------------------------------------------------

def _vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_number(v: Column) -> Column:
    t = _vtype(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(t == "BOOLEAN", F.try_variant_get(v, "$", "boolean").cast("double"))
            .when(t == "STRING", F.when(s.rlike(PLAIN_DECIMAL), F.trim(s).cast("double")))
            .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                  | t.startswith("DECIMAL"), F.try_variant_get(v, "$", "double")))


def _as_checkbox(v: Column) -> Column:
    t = _vtype(v)
    empty = ((t == "VOID") | ((t == "BOOLEAN") & ~F.try_variant_get(v, "$", "boolean"))
             | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
             | ((t != "STRING") & (t != "BOOLEAN") & (F.try_variant_get(v, "$", "double") == 0))
             | (t.startswith("ARRAY") & (F.to_json(v) == "[]"))
             | (t.startswith("OBJECT") & (F.to_json(v) == "{}")))
    return F.when(v.isNull(), F.lit(False)).otherwise(~F.coalesce(empty, F.lit(False)))


def _as_text(v: Column) -> Column:
    t = _vtype(v)
    return (F.when(t == "VOID", F.lit(None).cast("string"))
            .when(t == "STRING", F.try_variant_get(v, "$", "string"))
            .otherwise(F.to_json(v)))


def _as_list(v: Column) -> Column:
    t = _vtype(v)
    items = F.try_variant_get(v, "$", "array<variant>")
    return (F.when(t == "VOID", F.lit(None).cast("array<string>"))
            .when(t.startswith("ARRAY"), F.transform(items, _as_text))
            .otherwise(F.array(_as_text(v))))


def coerce_typed_rows(rows: DataFrame, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Coerce loosely keyed JSON objects into typed columns, accepting or rejecting each row.

    Keys match columns by lower-casing both (accents matter); of several keys
    for one column the later in the text wins.  Keys come in text order from
    ``json_object_keys``; values are read from the parsed object by key.
    """
    columns = columns or TABLE_COLUMNS
    v = json_object("properties")
    prepared = rows.select("row_id", "table_id", "properties",
                           F.json_object_keys("properties").alias("_keys"),
                           F.try_variant_get(v, "$", "map<string,variant>").alias("_m"),
                           v.isNotNull().alias("_obj"))
    outs, matched = [], []
    for name, ctype in columns:
        if ctype not in SUPPORTED_TYPES:
            continue
        key = F.try_element_at(F.filter("_keys", lambda k: F.lower(k) == F.lit(name.lower())), F.lit(-1))
        val = F.try_element_at(F.col("_m"), key)
        matched.append(key.isNotNull())
        if ctype == "number":
            out = _as_number(val)
        elif ctype == "checkbox":
            out = _as_checkbox(val)
        elif ctype == "multi_select":
            out = _as_list(val)
        else:
            out = _as_text(val)
        outs.append((OUTPUT_NAMES.get(name, name.lower()), F.when(key.isNotNull(), out)))
    any_match = F.lit(False)
    for mcol in matched:
        any_match = any_match | F.coalesce(mcol, F.lit(False))
    accepted = F.col("_obj") & any_match
    reason = F.when(~F.col("_obj"), "not_a_json_object").when(~any_match, "no_matching_column")
    return prepared.select(
        "row_id", "table_id",
        F.when(accepted, "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        *[F.when(accepted, c).alias(n) for n, c in outs])


def list_tables(tables: DataFrame, table_columns: DataFrame, shown: int = 10) -> DataFrame:
    """All tables with their first ``shown`` column names and full column count."""
    cols = (table_columns.groupBy("table_id")
            .agg(F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("_c")))
    title = F.when(F.col("title").isNull() | (F.col("title") == ""), F.lit("Sin título")).otherwise(F.col("title"))
    return (tables.join(cols, "table_id", "left")
            .select("table_id", title.alias("title"), "url",
                    F.slice(F.coalesce(F.col("_c.name"), F.array().cast("array<string>")), 1, shown).alias("columns"),
                    F.coalesce(F.size("_c"), F.lit(0)).cast("int").alias("n_columns"))
            .orderBy("table_id"))

