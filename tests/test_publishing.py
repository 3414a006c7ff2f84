"""Requests that publish pages, against JSON put together in plain Python."""

from __future__ import annotations

import json

import pytest

from caudal.plans import pages
from caudal.sources.tables import Tables


def _span(text, span=None):
    found = {"type": "text", "text": {"content": text or ""}}
    formats = {} if span is None else {k: span[k] for k in ("bold", "code", "color")
                                       if span[k] is not None and span[k] is not False}
    return found | ({"annotations": formats} if formats else {})


def _block(row, children):
    attrs, below = row["attrs"], children.get(row["block_id"], [])
    if row["kind"] == "table_row":
        cells = json.loads(attrs.get("cells") or "[]")
        return {"type": "table_row", "table_row": {"cells": [[_span(c)] for c in cells]}}
    value = {}
    if row["kind"] not in ("divider", "table"):
        value["rich_text"] = [_span(s["text"], s) for s in row["spans"]]
    if row["kind"] == "code":
        value["language"] = attrs.get("language") or "plain text"
    if row["kind"] == "callout":
        value["icon"] = {"type": "emoji", "emoji": attrs.get("icon") or "💡"}
    if row["kind"] == "table":
        widths = [len(json.loads(r["attrs"].get("cells") or "[]")) for r in below if r["kind"] == "table_row"]
        value |= {"table_width": widths[0] if widths else 0, "has_row_header": False,
                  "has_column_header": attrs.get("has_column_header") != "false"}
    if below:
        value["children"] = [_block(r, children) for r in below]
    return {"object": "block", "type": row["kind"], row["kind"]: value}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_requests_match_plain_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    tables = Tables(spark, base)
    blocks = sorted((r.asDict(recursive=True) for r in tables.kb_blocks.collect()), key=lambda r: (r["pos"], r["block_id"]))
    children, top = {}, {}
    for row in blocks:
        if row["kind"] != "child_page":
            groups, key = (top, row["page_id"]) if row["parent_block_id"] is None else (children, row["parent_block_id"])
            groups.setdefault(key, []).append(row)
    want = {}
    for page in tables.kb_pages.filter("not archived").collect():
        want[page.page_id, 0] = {"parent": {"type": "page_id", "page_id": page.parent_id or "kb-root"},
                                 "properties": {"title": [_span(page.title or "Sin título")]}}
        rows = top.get(page.page_id, [])
        for start in range(0, len(rows), 90):
            want[page.page_id, start // 90 + 1] = {"children": [_block(r, children) for r in rows[start:start + 90]]}
    rows = pages.publish_pages(spark, base).collect()
    assert len(rows) == len(want)
    assert {(r.page_id, r.request_no): json.loads(r.body) for r in rows} == want
