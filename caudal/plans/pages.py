"""Knowledge-base jobs: render, search, breadcrumbs, indexes, tables and logged edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import commands as cmd
from caudal.operators import pages as ops
from caudal.operators.conversations import searched_texts
from caudal.operators.publishing import page_requests
from caudal.session import new_run_folder
from caudal.sources.sinks import write_json_lines, write_parquet
from caudal.sources.snapshots import open_snapshots
from caudal.sources.tables import Tables

# Search queries of a scheduled relevance check: (query_id, query text).
SEARCH_QUERIES = [("q1", "ción"), ("q2", "AHORRO"), ("q3", "mar"), ("q4", "ÑO"), ("q5", "¿¡"), ("q6", "la")]


def fold_text(spark: SparkSession, base: str) -> DataFrame:
    return ops.title_keys(Tables(spark, base).kb_pages)


def render_pages(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.render_pages(t.kb_pages, t.kb_blocks)


def search_pages(spark: SparkSession, base: str, queries=None) -> DataFrame:
    t = Tables(spark, base)
    return ops.search_pages(t.kb_pages, t.kb_blocks, queries or SEARCH_QUERIES)


def search_pages_dual(spark: SparkSession, base: str, queries=None) -> DataFrame:
    t = Tables(spark, base)
    return ops.search_pages_dual(t.kb_pages, t.kb_blocks, queries or SEARCH_QUERIES)


def knowledge_gaps(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """How often each text was searched for, and how many live pages have it in their title or else in their text."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "knowledge_gaps")
    write_parquet(searched_texts(t.agent_steps), f"{out}/searches")
    searches = spark.read.parquet(f"{out}/searches")
    found = (ops.find_pages(t.kb_pages, t.kb_blocks, searches).groupBy("query")
             .agg(F.count_if(F.col("matched_on") == "title").alias("n_title_pages"),
                  F.count_if(F.col("matched_on") == "content").alias("n_text_pages")))
    return searches.join(found, "query", "left").fillna(0)


def page_paths(spark: SparkSession, base: str) -> DataFrame:
    return ops.page_paths(Tables(spark, base).kb_pages)


def audit_knowledge_base(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return ops.audit_pages(t.kb_pages, t.kb_blocks)


def publish_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the requests that recreate the live pages as JSON lines, in order within each page."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "publish_pages")
    requests = page_requests(t.kb_pages, t.kb_blocks)
    order = ["page_id", "request_no"]
    write_json_lines(requests.repartitionByRange(*order).sortWithinPartitions(*order), out)
    return spark.read.schema(requests.schema).json(out)


def build_index_pages(spark: SparkSession, base: str) -> DataFrame:
    return ops.index_entries(Tables(spark, base).kb_pages)


def expand_table_blocks(spark: SparkSession, base: str) -> DataFrame:
    return ops.expand_table_blocks(Tables(spark, base).kb_blocks)


def archive_children(spark: SparkSession, base: str) -> DataFrame:
    """Archive the direct children of every top page (a page with no parent)."""
    pages = Tables(spark, base).kb_pages
    parents = pages.filter(F.col("parent_id").isNull()).select("page_id")
    return ops.archive_children(pages, parents)


def archive_pages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Archive the pages that logged delete calls name, in a new version of kb_pages."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "archive_pages")
    store = open_snapshots(f"{out}/kb_pages", t.kb_pages, "page_id")
    write_parquet(cmd.deleted_pages(t.agent_steps), f"{out}/deleted")
    named = spark.read.parquet(f"{out}/deleted")
    store.change(named, lambda pages: cmd.archive_pages(named, pages))
    return store.read(spark).select("page_id", "archived")


def create_pages(spark: SparkSession, base: str, parent_id: str = cmd.ROOT_PARENT,
                 out: str | None = None) -> DataFrame:
    """Create the pages of logged create calls; writes the calls and new kb_pages and kb_blocks snapshots."""
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "create_pages")
    write_parquet(cmd.created_pages(t.agent_steps, parent_id), f"{out}/calls")
    calls = spark.read.parquet(f"{out}/calls")
    pages, blocks = cmd.created_rows(calls)
    write_parquet(t.kb_pages.unionByName(pages), f"{out}/kb_pages")
    write_parquet(t.kb_blocks.unionByName(blocks), f"{out}/kb_blocks")
    return calls


def append_bullets(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Append the bullets of logged append calls; writes the calls and a new version of kb_blocks.

    If ``out`` already keeps kb_blocks, its latest version is edited, and only the buckets of the edited pages are
    read and written.
    """
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "append_bullets")
    store = open_snapshots(f"{out}/kb_blocks", t.kb_blocks, "page_id")
    write_parquet(cmd.append_calls(t.agent_steps, t.kb_pages), f"{out}/accepted")
    accepted = spark.read.parquet(f"{out}/accepted")
    write_parquet(cmd.placed_bullets(accepted, store.read(spark, keys=accepted)), f"{out}/calls")
    calls = spark.read.parquet(f"{out}/calls")
    store.change(calls, lambda blocks: blocks.unionByName(cmd.bullet_blocks(calls)))
    return calls


def replace_paragraphs(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Apply logged page updates; writes the applied updates and a new version of kb_blocks.

    The updates are written first and the result is read from the written
    version, so the calls are parsed and the blocks rewritten once.  Of a
    kb_blocks already kept in ``out``, only the updated pages' buckets change.
    """
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "replace_paragraphs")
    store = open_snapshots(f"{out}/kb_blocks", t.kb_blocks, "page_id")
    write_parquet(cmd.latest_updates(t.agent_steps, t.kb_pages), f"{out}/updates")
    last = spark.read.parquet(f"{out}/updates")
    store.change(last, lambda blocks: cmd.replace_with_updates(last, blocks))
    return cmd.updated_top_blocks(store.read(spark, keys=last), last)


def apply_page_commands(spark: SparkSession, base: str, parent_id: str = cmd.ROOT_PARENT,
                        out: str | None = None) -> DataFrame:
    """Apply every logged page edit in call order; write outcomes, pages and blocks.

    Outcomes (with the parsed arguments) are written first; pages and blocks
    are built from the written outcomes, so the calls are parsed once.
    """
    t = Tables(spark, base)
    out = out or new_run_folder(spark, "apply_page_commands")
    write_parquet(cmd.command_outcomes(t.agent_steps, t.kb_pages), f"{out}/outcomes")
    outcomes = spark.read.parquet(f"{out}/outcomes")
    new_pages, new_blocks = cmd.apply_outcomes(outcomes, t.kb_pages, t.kb_blocks, parent_id)
    write_parquet(new_pages, f"{out}/kb_pages")
    write_parquet(new_blocks, f"{out}/kb_blocks")
    return outcomes.select("run_id", "step", "tool", "page_id", "status")
