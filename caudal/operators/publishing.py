"""Requests that recreate live pages in a page store: each page first, then its blocks in batches.

A block's JSON holds that of its children, so blocks are written level by level from the top and put
together from the lowest level up.  Every join moves the blocks of two levels only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caudal.operators.blocks import DEFAULT_CALLOUT_ICON, DEFAULT_CODE_LANGUAGE
from caudal.operators.numbering import number_rows
from caudal.operators.pages import UNTITLED
from caudal.session import new_run_folder
from caudal.sources.sinks import write_parquet

ROOT_PAGE = "kb-root"
BATCH_BLOCKS = 90


def _text_span(text: Column, annotations: Column | None = None) -> Column:
    fields = [F.lit("text").alias("type"), F.struct(F.coalesce(text, F.lit("")).alias("content")).alias("text")]
    return F.struct(*fields, *([annotations.alias("annotations")] if annotations is not None else []))


def _rich_span(span: Column) -> Column:
    """A span with those of its formats that are set; fields without a value are not written."""
    bold, code = (F.when(span[name], F.lit(True)) for name in ("bold", "code"))
    formats = F.struct(bold.alias("bold"), code.alias("code"), span["color"].alias("color"))
    return _text_span(span["text"], F.when(F.coalesce(bold, code).isNotNull() | span["color"].isNotNull(), formats))


def _quoted(text: Column) -> Column:
    """A text as a JSON string."""
    listed = F.to_json(F.array(text))
    return listed.substr(F.lit(2), F.length(listed) - 2)


def _fields(**values: Column) -> Column:
    """A JSON object of fields whose values are JSON already; null ones are left out."""
    return F.concat(F.lit("{"), F.concat_ws(",", *[F.concat(F.lit(f'"{k}":'), v) for k, v in values.items()]), F.lit("}"))


def _cells() -> Column:
    return F.coalesce(F.from_json(F.col("attrs")["cells"], "array<string>"), F.array().cast("array<string>"))


def _block_json(children: Column, width: Column) -> Column:
    """The JSON of a block, given that of its children (null: none) and the width of a table."""
    kind, attrs = F.col("kind"), F.col("attrs")

    def only(which: str, value: Column) -> Column:
        return F.when(kind == which, value)

    icon = F.struct(F.lit("emoji").alias("type"), F.coalesce(attrs["icon"], F.lit(DEFAULT_CALLOUT_ICON)).alias("emoji"))
    header = F.coalesce(attrs["has_column_header"] != "false", F.lit(True))
    payload = _fields(
        rich_text=F.when(~kind.isin("divider", "table"), F.to_json(F.transform("spans", _rich_span))),
        language=only("code", _quoted(F.coalesce(attrs["language"], F.lit(DEFAULT_CODE_LANGUAGE)))),
        icon=only("callout", F.to_json(icon)),
        table_width=only("table", F.coalesce(width, F.lit(0)).cast("string")),
        has_column_header=only("table", header.cast("string")),
        has_row_header=only("table", F.lit("false")),
        children=children)
    row = _fields(cells=F.to_json(F.transform(_cells(), lambda cell: F.array(_text_span(cell)))))
    name = _quoted(kind)
    return (F.when(kind == "table_row", F.concat(F.lit('{"type":"table_row","table_row":'), row, F.lit("}")))
            .otherwise(F.concat(F.lit('{"object":"block","type":'), name, F.lit(","), name, F.lit(":"), payload, F.lit("}"))))


def _block_levels(top: DataFrame, blocks: DataFrame) -> list[DataFrame]:
    """Blocks by depth, each level written once: ``top``, their children, and so on."""
    folder = new_run_folder(blocks.sparkSession, "block_levels")
    nested = blocks.filter(F.col("parent_block_id").isNotNull())
    levels, level = [], top
    while True:
        write_parquet(level, f"{folder}/{len(levels)}")
        level = blocks.sparkSession.read.schema(top.schema).parquet(f"{folder}/{len(levels)}")
        if level.isEmpty():
            return levels
        levels.append(level)
        level = nested.join(level.select(F.col("block_id").alias("parent_block_id")), "parent_block_id",
                            "left_semi").select(*top.columns)


def _joined_json(bodies: str) -> Column:
    """A JSON list of collected (pos, block_id, body)."""
    return F.concat(F.lit("["), F.array_join(F.array_sort(bodies)["body"], ","), F.lit("]"))


def page_requests(pages: DataFrame, blocks: DataFrame, batch: int = BATCH_BLOCKS) -> DataFrame:
    """(page_id, request_no, body): request 0 creates a live page, the next ones append its blocks.

    A page without a parent goes under ``ROOT_PAGE``.  Child pages have requests of their own, so
    their blocks are left out, at every level.
    """
    live = pages.filter(~F.col("archived"))
    title = F.when(F.col("title") != "", F.col("title")).otherwise(F.lit(UNTITLED))
    parent = F.struct(F.lit("page_id").alias("type"), F.coalesce("parent_id", F.lit(ROOT_PAGE)).alias("page_id"))
    created = live.select("page_id", F.lit(0).alias("request_no"), F.to_json(F.struct(
        parent.alias("parent"), F.struct(F.array(_text_span(title)).alias("title")).alias("properties"))).alias("body"))

    blocks = blocks.filter(F.col("kind") != "child_page").select(
        "block_id", "page_id", "parent_block_id", "pos", "kind", "spans", "attrs")
    top = blocks.filter(F.col("parent_block_id").isNull()).join(live.select("page_id"), "page_id", "left_semi")
    below = None
    for level in reversed(_block_levels(top.select(*blocks.columns), blocks)):
        if below is None:
            level = level.withColumn("_children", F.lit(None).cast("string")).withColumn("_width", F.lit(None).cast("int"))
        else:
            level = level.join(below, F.col("block_id") == F.col("_parent"), "left")
        built = level.select("page_id", "parent_block_id", "pos", "block_id",
                             _block_json(F.col("_children"), F.col("_width")).alias("body"),
                             F.when(F.col("kind") == "table_row", F.size(_cells())).alias("_cells"))
        place = F.struct("pos", "block_id")
        below = built.groupBy(F.col("parent_block_id").alias("_parent")).agg(
            _joined_json(F.collect_list(F.struct("pos", "block_id", "body"))).alias("_children"),
            F.min_by("_cells", F.when(F.col("_cells").isNotNull(), place)).alias("_width"))
    if below is None:
        return created
    numbered = number_rows(built, ["page_id"], ["pos", "block_id"], "_n")
    appended = (numbered.groupBy("page_id", F.ceil(F.col("_n") / batch).cast("int").alias("request_no"))
                .agg(_joined_json(F.collect_list(F.struct("pos", "block_id", "body"))).alias("_children"))
                .select("page_id", "request_no", _fields(children=F.col("_children")).alias("body")))
    return created.unionByName(appended)
