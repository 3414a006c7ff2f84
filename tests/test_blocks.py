"""Block listings in the shape of a page store."""

from __future__ import annotations

import json

from caudal.operators import blocks as ops


def test_listing_keeps_payload_fields(spark):
    # A made-up listing: formatted text, a code block, a callout, a table row and a child page.
    def text(content, **annotations):
        return {"type": "text", "text": {"content": content}, "plain_text": content, "annotations": annotations}

    body = {"object": "list", "results": [
        {"id": "b1", "type": "paragraph", "paragraph": {"rich_text": [text("uno "), text("dos", bold=True, color="red")]}},
        {"id": "b2", "type": "code", "code": {"rich_text": [text("x = 1")], "language": "python", "caption": None}},
        {"id": "b3", "type": "callout", "callout": {"rich_text": [{"text": {"content": "ojo"}}],
                                                    "icon": {"type": "emoji", "emoji": "🎯"}}},
        {"id": "b4", "type": "table_row", "table_row": {"cells": [[text("a"), text("\"b\"")], [], [text("c")]]}},
        {"id": "b5", "type": "child_page", "child_page": {"title": "Ahorro"}},
        {"id": "b6", "type": "divider", "divider": {}}]}
    listings = spark.createDataFrame([("p", None, 0, json.dumps(body))],
                                     "page_id string, parent_block_id string, cursor int, body string")
    rows = {r.block_id: r for r in ops.read_page_blocks(listings).collect()}
    assert [rows[f"b{k}"].pos for k in range(1, 7)] == list(range(6))
    assert [(s.text, s.bold, s.color) for s in rows["b1"].spans] == [("uno ", None, None), ("dos", True, "red")]
    assert rows["b2"].attrs == {"language": "python"}
    assert rows["b3"].attrs == {"icon": "🎯"} and rows["b3"].spans[0].text == "ojo"
    assert json.loads(rows["b4"].attrs["cells"]) == ['a"b"', "", "c"]
    assert rows["b5"].attrs == {"title": "Ahorro"}
    assert rows["b6"].attrs == {} and rows["b6"].spans == []


def test_listings_are_flattened_once(spark):
    listings = spark.createDataFrame([("p", None, 0, '{"results": [{"id": "b1", "type": "divider", "divider": {}}]}')],
                                     "page_id string, parent_block_id string, cursor int, body string")
    # The joins read written blocks, whose size is known, so that no large table is broadcast for want of one.
    rows = ops.read_page_blocks(listings)
    assert [r.root_block_id for r in rows.collect()] == ["b1"]
    assert "Generate" not in rows._jdf.queryExecution().toString()
