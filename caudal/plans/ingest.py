"""Document ingest jobs over extracted page texts, and block export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.operators import ingest as ops
from caudal.session import new_run_folder
from caudal.sources.sinks import write_json_lines, write_parquet
from caudal.sources.tables import Tables


def title_from_path(spark: SparkSession, base: str) -> DataFrame:
    return ops.path_titles(Tables(spark, base).file_pages)


def assemble_document_text(spark: SparkSession, base: str) -> DataFrame:
    return ops.assemble_document_text(Tables(spark, base).file_pages)


def chunk_text(spark: SparkSession, base: str, size: int = ops.CHUNK_SIZE) -> DataFrame:
    return ops.chunk_text(ops.assemble_document_text(Tables(spark, base).file_pages), size)


def preview_documents(spark: SparkSession, base: str) -> DataFrame:
    return ops.preview_documents(Tables(spark, base).file_pages)


def ingest_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.ingest_stats(Tables(spark, base).file_pages)


def run_ingest(spark: SparkSession, file_pages: DataFrame, out: str, parent_id: str = "kb-root",
               size: int = ops.CHUNK_SIZE, batch: int = ops.BATCH_SIZE) -> DataFrame:
    """Chunk .pdf documents and write kb_pages, kb_blocks and the block upload batches.

    The chunk table is written first and everything else is derived from
    that written copy, so the text is chunked once.
    """
    write_parquet(ops.document_chunks(file_pages, size), f"{out}/chunks")
    chunks = spark.read.parquet(f"{out}/chunks")
    pages, blocks = ops.chunk_pages_and_blocks(chunks, parent_id)
    write_parquet(pages, f"{out}/kb_pages")
    write_parquet(blocks, f"{out}/kb_blocks")
    written = spark.read.parquet(f"{out}/kb_blocks")
    write_json_lines(ops.upload_batches(written, batch), f"{out}/block_batches")
    return chunks


def ingest_documents(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    out = out or new_run_folder(spark, "ingest_documents")
    chunks = run_ingest(spark, Tables(spark, base).file_pages, out)
    return chunks.select("doc_id", "title", "chunk_no", "n_chunks", "text")


def export_block_batches(spark: SparkSession, base: str, out: str | None = None,
                         size: int = ops.BATCH_SIZE) -> DataFrame:
    """Write each page's block batches as JSON lines and return them."""
    out = out or new_run_folder(spark, "export_block_batches")
    write_json_lines(ops.export_block_batches(Tables(spark, base).kb_blocks, size), out)
    return (spark.read.schema("page_id string, batch_no int, block_ids array<string>, n_blocks int").json(out))
