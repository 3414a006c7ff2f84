"""Page text kept current as block edits arrive, re-rendering only the pages touched.

Each micro-batch (1) stores the latest version of its blocks, (2) renders the touched pages from the latest
version of each of their blocks, and (3) upserts their text.

A block may move to another page.  A second table tells where each block was before; the page that it left gets
a row that marks it as gone, and is rendered again.  A batch reads only the slots of its own pages and blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caudal.operators.pages import render_lines
from caudal.schemas import KB_BLOCKS
from caudal.streaming.store import BATCH, SLOT, RunTable, kept_on_disk

# Where a row stands in the order of arrival: the time and name of its file, and its place there.
ARRIVAL = ["_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"]
# What the text of a block depends on, besides its page and id.
RENDERED = ["parent_block_id", "pos", "kind", "spans"]


def _text_table(path: str) -> RunTable:
    return RunTable(path, "page_id string, text string", ["page_id"], "page_id")


def _apply_batch(blocks_table: str, texts: str):
    home_table = RunTable(f"{blocks_table.rstrip('/')}-homes", "block_id string, page_id string", ["block_id"], "block_id")
    columns = [f.name for f in KB_BLOCKS.fields]
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in KB_BLOCKS.fields)
    block_table = RunTable(blocks_table, f"{fields}, _gone boolean", ["page_id", "block_id"], "page_id")
    text_table = _text_table(texts)

    def run(batch: DataFrame, batch_id: int) -> None:
        placed = batch.groupBy("block_id").agg(F.max_by("page_id", "_arrival").alias("page_id"))
        homes = home_table.write(placed, batch_id)
        earlier = (home_table.earlier(homes, batch_id).groupBy("block_id")
                   .agg(F.max_by("page_id", BATCH).alias("_left")))
        left = homes.join(earlier, "block_id").filter("page_id <> _left").select("block_id", F.col("_left").alias("page_id"))
        latest = (batch.groupBy("block_id").agg(F.max_by(F.struct(*columns), "_arrival").alias("_r")).select("_r.*"))
        rows = latest.withColumn("_gone", F.lit(False)).unionByName(left.withColumn("_gone", F.lit(True)), True)
        new = block_table.write(rows, batch_id)

        # All blocks of a page lie in one slot.
        with kept_on_disk(new.groupBy("page_id").agg(F.max(SLOT).alias(SLOT))) as touched:
            pages = touched.select("page_id")
            versions = new.unionByName(block_table.earlier(touched, batch_id).join(pages, "page_id", "left_semi"))
            current = (versions.groupBy("page_id", "block_id").agg(F.max_by(F.struct(*RENDERED, "_gone"), BATCH).alias("_r"))
                       .select("page_id", "block_id", "_r.*").filter("not _gone"))
            # Rendering goes through the blocks several times: for lines, for their children, and to match the two.
            with kept_on_disk(current):
                rendered = pages.join(render_lines(current), "page_id", "left").select(
                    "page_id", F.coalesce("text", F.lit("")).alias("text"))
                text_table.write(rendered, batch_id)
    return run


def start_page_text(spark: SparkSession, source: str, blocks_table: str, texts: str, checkpoint: str,
                    files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over the Parquet files of block rows arriving in ``source``; later rows replace earlier ones."""
    stream = (spark.readStream.schema(KB_BLOCKS).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source).select("*", F.struct(*ARRIVAL).alias("_arrival")))
    writer = (stream.writeStream.foreachBatch(_apply_batch(blocks_table, texts))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_page_text(spark: SparkSession, pages: DataFrame, texts: str) -> DataFrame:
    """Text of every live page: its latest render, or '' when no block has arrived."""
    latest = _text_table(texts).current(spark)
    return (pages.filter(~F.col("archived")).select("page_id")
            .join(latest, "page_id", "left")
            .select("page_id", F.coalesce("text", F.lit("")).alias("text")))
