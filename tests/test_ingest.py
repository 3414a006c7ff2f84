"""Document ingest: reference SQL, worked examples and chunking laws."""

from __future__ import annotations

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from caudal.functions.text import title_from_path
from caudal.plans import ingest

VIEWS = ["assemble_document_text", "title_from_path", "preview_documents", "chunk_text", "ingest_stats",
         "ingest_documents", "export_block_batches"]


def test_title_example(spark):
    df = spark.createDataFrame([("/x/guía_2024v2-d'or.pdf",)], "path string")
    assert df.select(title_from_path("path")).first()[0] == "Guía 2024V2 D'Or"


words = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Zs", "Zl", "Zp", "Cc")), min_size=1, max_size=14)


def test_ingest_writes_pages_blocks_and_batches(spark, sf001, scratch):
    from caudal.sources.tables import Tables
    chunks = ingest.run_ingest(spark, Tables(spark, sf001).file_pages, scratch, batch=5)
    pages = spark.read.parquet(f"{scratch}/kb_pages")
    blocks = spark.read.parquet(f"{scratch}/kb_blocks")
    batches = spark.read.json(f"{scratch}/block_batches")
    n_docs = chunks.select("doc_id").distinct().count()
    assert pages.count() == n_docs
    assert blocks.count() == chunks.count() + n_docs
    assert blocks.filter("kind = 'callout' AND pos = 0").count() == n_docs
    assert batches.agg(F.sum("n_blocks")).first()[0] == blocks.count()
    assert batches.agg(F.max("n_blocks")).first()[0] <= 5
    # The batches hold whole blocks in document order.
    sent = batches.select("page_id", "batch_no", F.posexplode("blocks").alias("i", "b")).select(
        "page_id", (F.col("batch_no") * 5 + F.col("i")).alias("pos"), "b.block_id", "b.kind", "b.spans.text")
    stored = blocks.select("page_id", "pos", "block_id", "kind", "spans.text")
    assert sent.exceptAll(stored).count() == 0 and stored.exceptAll(sent).count() == 0
