"""Page edits requested by logged tool calls, applied in bulk.

A logged call is an agent step with a structured tool name and JSON
arguments.  Copies of a (run_id, step) count once, and calls take effect in
(ts, run_id, step) order.  Each edit returns new snapshots; the inputs are
never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.functions.toolcalls import json_object, string_field
from caudal.operators.numbering import number_rows
from caudal.operators.pages import span_text

ROOT_PARENT = "kb-root"
CALL_ORDER = ["ts", "run_id", "step"]


def logged_calls(steps: DataFrame, tool: str, fields: list[str]) -> DataFrame:
    """Calls of one tool whose arguments are a JSON object with the given string fields."""
    calls = (steps.filter(F.col("tool") == tool)
             .select("run_id", "step", "ts", "args")
             .distinct()
             .withColumn("_v", json_object("args")))
    cols = {f: string_field(F.col("_v"), f) for f in fields}
    ok = F.col("_v").isNotNull()
    for c in cols.values():
        ok = ok & c.isNotNull()
    return calls.select("run_id", "step", "ts", *[c.alias(f) for f, c in cols.items()]).filter(ok)


def new_page_id(*keys: str):
    """Stable 32-hex id hashed from the call's key, so reruns give the same ids."""
    return F.sha2(F.concat_ws(":", F.lit("page"), *[F.col(k).cast("string") for k in keys]), 256).substr(1, 32)


def _block_id(prefix: str, *keys: str):
    return F.sha2(F.concat_ws(":", F.lit(prefix), *[F.col(k).cast("string") for k in keys]), 256).substr(1, 32)


def _spans(text_col):
    return F.array(F.struct(F.col(text_col).alias("text"), F.lit(False).alias("bold"),
                            F.lit(False).alias("code"), F.lit(None).cast("string").alias("color")))


def created_pages(steps: DataFrame, parent_id: str = ROOT_PARENT) -> DataFrame:
    """Create calls with the ids of their new pages."""
    return (logged_calls(steps, "create_page", ["title", "content"])
            .select("run_id", "step", new_page_id("run_id", "step").alias("page_id"),
                    F.lit(parent_id).alias("parent_id"), "title", "content"))


def created_rows(calls: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new kb_pages rows, one paragraph block per page) of create calls."""
    pages = calls.select("page_id", "parent_id", F.lit(0).cast("bigint").alias("pos"), "title",
                         F.concat(F.lit("kb://page/"), F.col("page_id")).alias("url"),
                         F.lit(False).alias("archived"))
    blocks = calls.select(_block_id("block", "page_id").alias("block_id"), "page_id",
                          F.lit(None).cast("string").alias("parent_block_id"),
                          _block_id("block", "page_id").alias("root_block_id"),
                          F.lit(0).cast("bigint").alias("pos"), F.lit("paragraph").alias("kind"),
                          _spans("content").alias("spans"),
                          F.create_map().cast("map<string,string>").alias("attrs"))
    return pages, blocks


def append_calls(steps: DataFrame, pages: DataFrame) -> DataFrame:
    """Append calls that name an existing page."""
    return (logged_calls(steps, "append_to_page", ["page_id", "content"])
            .join(pages.select("page_id"), "page_id", "left_semi"))


def placed_bullets(calls: DataFrame, blocks: DataFrame) -> DataFrame:
    """Append calls with the position of their new bullet; ``blocks`` has all blocks of their pages."""
    last = (blocks.filter(F.col("parent_block_id").isNull())
            .groupBy("page_id").agg(F.max("pos").alias("_last")))
    placed = (number_rows(calls.join(last, "page_id", "left"), ["page_id"], CALL_ORDER, "_rank")
              .withColumn("pos", (F.coalesce("_last", F.lit(-1)) + F.col("_rank")).cast("bigint")))
    return placed.select("run_id", "step", "page_id", "pos", F.lit("bulleted_list_item").alias("kind"),
                         F.col("content").alias("text"))


def bullet_blocks(bullets: DataFrame) -> DataFrame:
    """The kb_blocks rows of placed bullets."""
    return bullets.select(_block_id("append", "run_id", "step").alias("block_id"), "page_id",
                          F.lit(None).cast("string").alias("parent_block_id"),
                          _block_id("append", "run_id", "step").alias("root_block_id"), "pos", "kind",
                          _spans("text").alias("spans"), F.create_map().cast("map<string,string>").alias("attrs"))


def latest_updates(steps: DataFrame, pages: DataFrame) -> DataFrame:
    """The last update call of every existing page: page_id, run_id, step, content."""
    calls = (logged_calls(steps, "update_page", ["page_id", "content"])
             .join(pages.select("page_id"), "page_id", "left_semi"))
    return (calls.groupBy("page_id")
            .agg(F.max_by(F.struct("run_id", "step", "content"), F.struct(*CALL_ORDER)).alias("c"))
            .select("page_id", "c.*"))


def replace_with_updates(last: DataFrame, blocks: DataFrame) -> DataFrame:
    """New kb_blocks: updated pages lose their top-level paragraphs (and what hangs below
    them) and gain the update's text as one paragraph at the end."""
    removed_roots = (blocks.filter(F.col("parent_block_id").isNull() & (F.col("kind") == "paragraph"))
                     .join(last.select("page_id"), "page_id", "left_semi")
                     .select(F.col("block_id").alias("root_block_id")))
    # Top-level blocks go by their own kind; nested blocks go with their top-level ancestor.
    top_kept = blocks.filter(F.col("parent_block_id").isNull()).join(
        removed_roots.withColumnRenamed("root_block_id", "block_id"), "block_id", "left_anti")
    nested_kept = blocks.filter(F.col("parent_block_id").isNotNull()).join(
        removed_roots, "root_block_id", "left_anti")
    kept = top_kept.select(*blocks.columns).unionByName(nested_kept.select(*blocks.columns))
    tail = (blocks.filter(F.col("parent_block_id").isNull()).groupBy("page_id").agg(F.max("pos").alias("_m")))
    added = (last.join(tail, "page_id", "left")
             .select(_block_id("update", "run_id", "step").alias("block_id"), "page_id",
                     F.lit(None).cast("string").alias("parent_block_id"),
                     _block_id("update", "run_id", "step").alias("root_block_id"),
                     (F.coalesce("_m", F.lit(-1)) + 1).cast("bigint").alias("pos"),
                     F.lit("paragraph").alias("kind"), _spans("content").alias("spans"),
                     F.create_map().cast("map<string,string>").alias("attrs")))
    return kept.select(*blocks.columns).unionByName(added)


def updated_top_blocks(snapshot: DataFrame, last: DataFrame) -> DataFrame:
    """Top-level blocks of the updated pages in final order: page_id, ord, kind, text."""
    touched = (snapshot.filter(F.col("parent_block_id").isNull())
               .join(last.select("page_id"), "page_id", "left_semi"))
    return (number_rows(touched.select("page_id", "pos", "block_id", "kind", "spans"), ["page_id"],
                        ["pos", "block_id"], "_ord")
            .select("page_id", F.col("_ord").cast("int").alias("ord"), "kind", span_text().alias("text")))


def replace_paragraphs(steps: DataFrame, pages: DataFrame, blocks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply update calls: (top-level blocks of updated pages in final order, new kb_blocks snapshot)."""
    last = latest_updates(steps, pages)
    snapshot = replace_with_updates(last, blocks)
    return updated_top_blocks(snapshot, last), snapshot


def deleted_pages(steps: DataFrame) -> DataFrame:
    """The page ids that delete calls name."""
    return logged_calls(steps, "delete_page", ["page_id"]).select("page_id").distinct()


def archive_pages(named: DataFrame, pages: DataFrame) -> DataFrame:
    """kb_pages with every named page archived; unknown ids change nothing."""
    return (pages.join(named.withColumn("_hit", F.lit(True)), "page_id", "left")
            .withColumn("archived", F.col("archived") | F.coalesce("_hit", F.lit(False)))
            .drop("_hit"))


# Page-editing tools and the string arguments each needs.
COMMAND_TOOLS = {"create_page": ["title", "content"], "append_to_page": ["page_id", "content"],
                 "update_page": ["page_id", "content"], "delete_page": ["page_id"]}


def command_outcomes(steps: DataFrame, pages: DataFrame) -> DataFrame:
    """Every page-editing call with its status, in call order.

    A call fails with 'bad_arguments' when its arguments are not a JSON
    object with the tool's string fields, 'page_not_found' when it names no
    page, and 'page_archived' when the page was archived before it (already,
    or by an earlier successful delete).  Creates always succeed.
    """
    calls = (steps.filter(F.col("tool").isin(*COMMAND_TOOLS))
             .select("run_id", "step", "ts", "tool", "args").distinct()
             .withColumn("_v", json_object("args")))
    fields = {f: string_field(F.col("_v"), f) for f in ["page_id", "title", "content"]}
    args_ok = F.lit(False)
    for tool, needed in COMMAND_TOOLS.items():
        ok = F.col("_v").isNotNull()
        for f in needed:
            ok = ok & fields[f].isNotNull()
        args_ok = F.when(F.col("tool") == tool, ok).otherwise(args_ok)
    calls = calls.select("run_id", "step", "ts", "tool", args_ok.alias("args_ok"),
                         *[c.alias(f) for f, c in fields.items()])
    # Calls without a page id (creates, malformed calls) skip the page joins: their null key
    # would otherwise put all of them into one task.
    known = pages.select("page_id", F.col("archived").alias("_was_archived"), F.lit(True).alias("_known"))
    keyed = calls.filter(F.col("page_id").isNotNull()).join(known, "page_id", "left")
    order = F.struct(*CALL_ORDER)
    is_delete = (F.col("tool") == "delete_page") & F.col("args_ok") & F.coalesce("_known", F.lit(False)) \
        & ~F.coalesce("_was_archived", F.lit(False))
    first_delete = (keyed.filter(is_delete).groupBy("page_id")
                    .agg(F.min(order).alias("_first_delete")))
    keyed = keyed.join(first_delete, "page_id", "left")
    unkeyed = (calls.filter(F.col("page_id").isNull())
               .withColumn("_known", F.lit(None).cast("boolean"))
               .withColumn("_was_archived", F.lit(None).cast("boolean"))
               .withColumn("_first_delete", F.lit(None).cast(keyed.schema["_first_delete"].dataType)))
    j = keyed.unionByName(unkeyed)
    status = (F.when(~F.col("args_ok"), "bad_arguments")
              .when(F.col("tool") == "create_page", "ok")
              .when(~F.coalesce("_known", F.lit(False)), "page_not_found")
              .when(F.col("_was_archived") | (F.col("_first_delete") < order), "page_archived")
              .otherwise("ok"))
    return j.select("run_id", "step", "ts", "tool", "page_id", "title", "content", status.alias("status"))


def apply_commands(steps: DataFrame, pages: DataFrame, blocks: DataFrame,
                   parent_id: str = ROOT_PARENT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(outcomes, new kb_pages, new kb_blocks) after applying every successful command in order."""
    outcomes = command_outcomes(steps, pages)
    new_pages, new_blocks = apply_outcomes(outcomes, pages, blocks, parent_id)
    return outcomes.select("run_id", "step", "tool", "page_id", "status"), new_pages, new_blocks


def apply_outcomes(outcomes: DataFrame, pages: DataFrame, blocks: DataFrame,
                   parent_id: str = ROOT_PARENT) -> tuple[DataFrame, DataFrame]:
    """(new kb_pages, new kb_blocks) from ``command_outcomes`` rows: the successful ones apply.

    Per page: appends add bullets and updates replace the top-level
    paragraphs, so after all commands a page keeps its non-paragraph
    blocks, every appended bullet and only the last update's paragraph, the
    new blocks ordered by call.  A successful delete archives the page.
    Jobs write the outcomes first and pass the written table here, so the
    calls are parsed once.
    """
    ok = outcomes.filter(F.col("status") == "ok")
    created = (ok.filter(F.col("tool") == "create_page")
               .withColumn("page_id", new_page_id("run_id", "step")))
    new_pages = created.select("page_id", F.lit(parent_id).alias("parent_id"), F.lit(0).cast("bigint").alias("pos"),
                               "title", F.concat(F.lit("kb://page/"), F.col("page_id")).alias("url"),
                               F.lit(False).alias("archived"))
    created_blocks = created.select(
        _block_id("block", "page_id").alias("block_id"), "page_id",
        F.lit(None).cast("string").alias("parent_block_id"), _block_id("block", "page_id").alias("root_block_id"),
        F.lit(0).cast("bigint").alias("pos"), F.lit("paragraph").alias("kind"), _spans("content").alias("spans"),
        F.create_map().cast("map<string,string>").alias("attrs"))
    deleted = ok.filter(F.col("tool") == "delete_page").select("page_id").distinct().withColumn("_del", F.lit(True))
    pages_out = (pages.join(deleted, "page_id", "left")
                 .withColumn("archived", F.col("archived") | F.coalesce("_del", F.lit(False))).drop("_del")
                 .unionByName(new_pages))

    edits = ok.filter(F.col("tool").isin("append_to_page", "update_page"))
    last_update = (edits.filter(F.col("tool") == "update_page").groupBy("page_id")
                   .agg(F.max(F.struct(*CALL_ORDER)).alias("_last_update")))
    edits = (edits.join(last_update, "page_id", "left")
             .filter((F.col("tool") == "append_to_page") | (F.struct(*CALL_ORDER) == F.col("_last_update"))))
    removed_roots = (blocks.filter(F.col("parent_block_id").isNull() & (F.col("kind") == "paragraph"))
                     .join(last_update.select("page_id"), "page_id", "left_semi")
                     .select(F.col("block_id").alias("root_block_id")))
    top_kept = blocks.filter(F.col("parent_block_id").isNull()).join(
        removed_roots.withColumnRenamed("root_block_id", "block_id"), "block_id", "left_anti")
    nested_kept = blocks.filter(F.col("parent_block_id").isNotNull()).join(removed_roots, "root_block_id", "left_anti")
    tail = blocks.filter(F.col("parent_block_id").isNull()).groupBy("page_id").agg(F.max("pos").alias("_m"))
    new_blocks = (number_rows(edits.join(tail, "page_id", "left"), ["page_id"], CALL_ORDER, "_rank")
                  .withColumn("_pos", F.coalesce("_m", F.lit(-1)) + F.col("_rank"))
                  .select(_block_id("edit", "run_id", "step").alias("block_id"), "page_id",
                          F.lit(None).cast("string").alias("parent_block_id"),
                          _block_id("edit", "run_id", "step").alias("root_block_id"),
                          F.col("_pos").cast("bigint").alias("pos"),
                          F.when(F.col("tool") == "append_to_page", "bulleted_list_item").otherwise("paragraph")
                          .alias("kind"), _spans("content").alias("spans"),
                          F.create_map().cast("map<string,string>").alias("attrs")))
    blocks_out = (top_kept.select(*blocks.columns).unionByName(nested_kept.select(*blocks.columns))
                  .unionByName(new_blocks).unionByName(created_blocks))
    return pages_out, blocks_out
