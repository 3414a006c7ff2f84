"""Knowledge-base views against reference SQL, plus worked rendering and edit examples."""

from __future__ import annotations

import pytest

from caudal.functions.text import fold_text

VIEWS = ["render_pages", "fold_text", "search_pages", "search_pages_dual", "page_paths", "build_index_pages",
         "expand_table_blocks", "archive_children", "archive_pages", "create_pages", "append_bullets",
         "replace_paragraphs", "audit_knowledge_base", "knowledge_gaps"]


BLOCKS = "block_id string, page_id string, parent_block_id string, root_block_id string, pos bigint, " \
         "kind string, spans array<struct<text:string,bold:boolean,code:boolean,color:string>>, attrs map<string,string>"


def _page(spark):
    def b(bid, parent, root, pos, kind, *texts):
        return (bid, "p", parent, root, pos, kind, [(t, False, False, None) for t in texts], {})
    rows = [b("1", None, "1", 0, "heading_1", "T"), b("2", None, "2", 1, "callout", "x"),
            b("3", None, "3", 2, "paragraph", "a", "b"), b("4", None, "4", 3, "numbered_list_item", "n"),
            b("4a", "4", "4", 0, "paragraph", "c"), b("4b", "4", "4", 1, "heading_2", "h"),
            b("4c", "4a", "4", 0, "paragraph", "g"), b("5", None, "5", 4, "bulleted_list_item"),
            b("5a", "5", "5", 0, "bulleted_list_item", "k")]
    blocks = spark.createDataFrame(rows, BLOCKS)
    pages_df = spark.createDataFrame([("p", None, 0, "P", "u", False)],
                                     "page_id string, parent_id string, pos bigint, title string, url string, archived boolean")
    return pages_df, blocks


def test_fold_example_and_laws(spark):
    df = spark.createDataFrame([("🏠 Año Straße ¿Planeación?",)], "t string")
    once = df.select(fold_text("t").alias("k"))
    assert once.first().k == " ano strae planeacion?"
    assert once.select(fold_text("k")).first()[0] == once.first().k
