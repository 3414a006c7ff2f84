"""Block listings and page specifications: the page store's shapes, in and out.

``read_page_blocks`` turns listings fetched from a page store (one JSON
document per parent, the payload of each block under a key named after its
kind) into flat, ordered block rows.  ``build_rich_pages`` expands page
specifications (a title plus a list of blocks) into pages and blocks, with
default icons and code languages.  ``page_titles`` reads the title of raw
page records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.numbering import number_rows
from caudal.operators.pages import UNTITLED, archive_children
from caudal.session import checkpoint_root, new_run_folder, use_json_semantics

# Defaults filled into blocks whose specification leaves them out.
DEFAULT_CODE_LANGUAGE = "plain text"
DEFAULT_CALLOUT_ICON = "💡"

RICH_TEXT = ("array<struct<plain_text:string,text:struct<content:string>,"
             "annotations:struct<bold:boolean,code:boolean,color:string>>>")
SPANS = "array<struct<text:string,bold:boolean,code:boolean,color:string>>"


def resolve_roots(blocks: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(block_id, root_block_id): each block's top-level ancestor, by pointer jumping."""
    checkpoint_root(blocks.sparkSession)
    state = blocks.select("block_id", F.coalesce("parent_block_id", "block_id").alias("top"),
                          F.col("parent_block_id").isNull().alias("done")).checkpoint()
    for _ in range(max_rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            return state.select("block_id", F.col("top").alias("root_block_id"))
        other = state.select(F.col("block_id").alias("top"), F.col("top").alias("next"),
                             F.col("done").alias("next_done"))
        # Only unfinished blocks look up their ancestor; finished ones pass through, so the
        # blocks of one large tree, which share their root, never meet in one join task.
        advanced = (state.filter(~F.col("done")).join(other, "top", "left")
                    .select("block_id",
                            F.when(F.col("next").isNull(), F.col("top")).otherwise(F.col("next")).alias("top"),
                            (F.col("next").isNull() | F.col("next_done")).alias("done")))
        state = state.filter(F.col("done")).unionByName(advanced).checkpoint()
    raise ValueError("block parent chains did not end; they may contain a cycle")


def _span_text(span: Column) -> Column:
    """A span's text: listings give ``plain_text``, blocks as they are sent only ``text.content``."""
    return F.coalesce(span["plain_text"], span["text"]["content"])


def _quoted(text: Column) -> Column:
    listed = F.to_json(F.array(text))
    return listed.substr(F.lit(2), F.length(listed) - 2)


def _payload_attrs(payload: str) -> Column:
    """Attributes of a block from its payload.

    An icon becomes its emoji or address and a table row's cells a JSON list
    of their texts; every other field but the texts and nested blocks stays
    under its name.
    """
    fields = F.coalesce(F.try_variant_get(payload, "$", "map<string,variant>"),
                        F.create_map().cast("map<string,variant>"))
    plain = F.transform_values(
        F.map_filter(fields, lambda k, v: ~k.isin("rich_text", "children", "icon", "cells")),
        lambda k, v: F.try_variant_get(v, "$", "string"))
    cells = F.transform(F.try_variant_get(payload, "$.cells", f"array<{RICH_TEXT}>"),
                        lambda cell: _quoted(F.array_join(F.transform(cell, _span_text), "")))
    shaped = F.create_map(
        F.lit("icon"), F.coalesce(F.try_variant_get(payload, "$.icon.emoji", "string"),
                                  F.try_variant_get(payload, "$.icon.external.url", "string")),
        F.lit("cells"), F.concat(F.lit("["), F.array_join(cells, ", "), F.lit("]")))
    return F.map_filter(F.map_concat(plain, shaped), lambda k, v: v.isNotNull())


def read_page_blocks(listings: DataFrame) -> DataFrame:
    """Flatten listings (page_id, parent_block_id, cursor, body JSON) into ordered block rows.

    A parent's children may come in several listings (cursor order); the
    position of a block is its place across them.  Code languages, icons,
    table cells and child-page titles become attributes.
    """
    use_json_semantics(listings.sparkSession)
    body = F.try_parse_json("body")
    items = F.try_variant_get(body, "$.results", "array<variant>")
    exploded = (listings.select("page_id", "parent_block_id", "cursor", F.posexplode(items).alias("i", "e"))
                .withColumn("kind", F.try_variant_get("e", "$.type", "string"))
                .withColumn("payload", F.try_element_at(F.try_variant_get("e", "$", "map<string,variant>"), "kind")))
    spans = F.transform(
        F.coalesce(F.try_variant_get("payload", "$.rich_text", RICH_TEXT), F.array().cast(RICH_TEXT)),
        lambda s: F.struct(_span_text(s).alias("text"), s["annotations"]["bold"].alias("bold"),
                           s["annotations"]["code"].alias("code"), s["annotations"]["color"].alias("color")))
    rows = exploded.select(
        F.try_variant_get("e", "$.id", "string").alias("block_id"), "page_id", "parent_block_id",
        "cursor", "i", "kind", spans.alias("spans"), _payload_attrs("payload").alias("attrs"))
    # Written once: the blocks are read twice, and a list's length, unlike a file's, is not known when joins are planned.
    folder = new_run_folder(listings.sparkSession, "page_blocks")
    (number_rows(rows, ["page_id", "parent_block_id"], ["cursor", "i"], "_n")
     .withColumn("pos", (F.col("_n") - 1).cast("bigint")).drop("cursor", "i", "_n").write.parquet(folder))
    flat = listings.sparkSession.read.parquet(folder)
    roots = resolve_roots(flat.select("block_id", "parent_block_id"))
    return (flat.join(roots, "block_id")
            .select("block_id", "page_id", "parent_block_id", "root_block_id", "pos", "kind", "spans", "attrs"))


def block_listings(blocks: DataFrame, page_size: int = 100) -> DataFrame:
    """The listing documents a page store returns for these blocks, ``page_size`` per cursor.

    Attributes that the store's payloads have no field for are left out.
    """
    rich = F.transform("spans", lambda s: F.struct(
        s["text"].alias("plain_text"),
        F.struct(s["bold"].alias("bold"), s["code"].alias("code"), s["color"].alias("color")).alias("annotations")))
    attrs = F.col("attrs")
    icon = F.when(attrs["icon"].isNotNull(), F.struct(F.lit("emoji").alias("type"), attrs["icon"].alias("emoji")))
    cells = F.transform(F.from_json(attrs["cells"], "array<string>"),
                        lambda c: F.array(F.struct(c.alias("plain_text"))))
    # Fields without a value are not written.
    payload = F.struct(
        rich.alias("rich_text"), attrs["language"].alias("language"), icon.alias("icon"),
        attrs["title"].alias("title"), cells.alias("cells"), attrs["table_width"].cast("int").alias("table_width"),
        attrs["has_column_header"].cast("boolean").alias("has_column_header"),
        attrs["has_row_header"].cast("boolean").alias("has_row_header"))
    head = F.to_json(F.struct(F.col("block_id").alias("id"), F.col("kind").alias("type")))
    body = F.to_json(F.create_map(F.col("kind"), payload))
    entry = F.concat(F.regexp_replace(head, "}$", ""), F.lit(","), F.substring(body, 2, 1 << 30))
    numbered = (number_rows(blocks, ["page_id", "parent_block_id"], ["pos", "block_id"], "_n")
                .withColumn("_n", F.col("_n") - 1).withColumn("_e", entry))
    return (numbered.groupBy("page_id", "parent_block_id", F.floor(F.col("_n") / page_size).alias("cursor"))
            .agg(F.array_sort(F.collect_list(F.struct("_n", "_e"))).alias("_l"))
            .select("page_id", "parent_block_id", F.col("cursor").cast("int"),
                    F.concat(F.lit('{"results":['), F.array_join(F.col("_l._e"), ","), F.lit("]}")).alias("body")))


def page_titles(raw_pages: DataFrame) -> DataFrame:
    """Title of each raw page: first span of its first title-typed property, else 'Sin título'."""
    title_props = F.filter("properties", lambda p: p["type"] == "title")
    first = F.try_element_at(title_props, F.lit(1))
    span = F.try_element_at(first["spans"], F.lit(1))
    return raw_pages.select("page_id", F.coalesce(span, F.lit(UNTITLED)).alias("title"))


def _overlay(base: Column, top: Column) -> Column:
    """Map union where ``top`` wins on shared keys (map_concat rejects duplicate keys)."""
    return F.map_concat(F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(top), k)), top)


def _id(*parts) -> Column:
    return F.sha2(F.concat_ws(":", *parts), 256).substr(1, 32)


def build_rich_pages(specs: DataFrame, parent_id: str) -> tuple[DataFrame, DataFrame]:
    """Pages and blocks from specifications (spec_id, pos, title, blocks).

    A block has a kind, formatted spans, attributes and, for tables, rows.
    Ids are hashed from the specification id and block position, so a
    rebuild gives the same ids.  Table blocks get one ``table_row`` child per
    row, their width taken from the first row.
    """
    pages = specs.select(
        _id(F.lit("spec"), "spec_id").alias("page_id"), F.lit(parent_id).alias("parent_id"),
        F.col("pos").cast("bigint").alias("pos"), "title",
        F.concat(F.lit("kb://page/"), _id(F.lit("spec"), "spec_id")).alias("url"), F.lit(False).alias("archived"))
    b = specs.select(_id(F.lit("spec"), "spec_id").alias("page_id"), F.posexplode("blocks").alias("bpos", "b"))
    kind = F.col("b.kind")
    defaults = (F.when(kind == "code", F.create_map(F.lit("language"), F.lit(DEFAULT_CODE_LANGUAGE)))
                .when(kind == "callout", F.create_map(F.lit("icon"), F.lit(DEFAULT_CALLOUT_ICON)))
                .otherwise(F.create_map().cast("map<string,string>")))
    given = F.coalesce(F.col("b.attrs"), F.create_map().cast("map<string,string>"))
    attrs = _overlay(defaults, given)
    width = F.create_map(F.lit("table_width"),
                         F.coalesce(F.size(F.try_element_at("b.rows", F.lit(1))), F.lit(0)).cast("string"))
    table_attrs = F.when(kind == "table", _overlay(attrs, width))
    spans = F.coalesce("b.spans", F.array().cast(SPANS))
    block_id = _id(F.col("page_id"), F.col("bpos").cast("string"))
    top = b.select(block_id.alias("block_id"), "page_id", F.lit(None).cast("string").alias("parent_block_id"),
                   block_id.alias("root_block_id"), F.col("bpos").cast("bigint").alias("pos"), kind.alias("kind"),
                   spans.alias("spans"), F.coalesce(table_attrs, attrs).alias("attrs"))
    rows = (b.filter(kind == "table")
            .select("page_id", block_id.alias("table_id"), F.posexplode("b.rows").alias("rpos", "cells"))
            .select(_id(F.col("table_id"), F.lit("row"), F.col("rpos").cast("string")).alias("block_id"), "page_id",
                    F.col("table_id").alias("parent_block_id"), F.col("table_id").alias("root_block_id"),
                    F.col("rpos").cast("bigint").alias("pos"), F.lit("table_row").alias("kind"),
                    F.array().cast(SPANS).alias("spans"),
                    F.create_map(F.lit("cells"), F.to_json("cells")).alias("attrs")))
    return pages, top.unionByName(rows)


def reset_pages(pages: DataFrame, blocks: DataFrame, specs: DataFrame, parent_id: str) -> tuple[DataFrame, DataFrame]:
    """Archive the parent's current children, then add pages and blocks built from specs."""
    parents = pages.sparkSession.createDataFrame([(parent_id,)], "page_id string")
    archived = archive_children(pages, parents)
    kept = pages.drop("archived").join(archived, "page_id").select(*pages.columns)
    new_pages, new_blocks = build_rich_pages(specs, parent_id)
    return kept.unionByName(new_pages), blocks.unionByName(new_blocks)
