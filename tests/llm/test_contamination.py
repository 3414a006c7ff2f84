"""Benchmark passages in documents against comparing every window, and odd rows."""

from __future__ import annotations

import random
import re

from caudal.llm.contamination import contaminated_documents, find_passages, positional_index

DOCS = "doc_id bigint, text string, shard int"
ITEMS = "item_id bigint, text string, places int"


def _words(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(text: str | None, items: list[tuple], window: int) -> tuple:
    words, hit, found = _words(text), set(), set()
    for item_id, item in items:
        asked = _words(item)
        width = min(window, len(asked))
        for i in range(len(asked) - width + 1) if width else ():
            for j in range(len(words) - width + 1):
                if words[j:j + width] == asked[i:i + width]:
                    hit.update(range(j, j + width))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def _rows(spark, docs, items):
    return (spark.createDataFrame([(i, t, 7) for i, t in docs], DOCS).repartition(3),
            spark.createDataFrame([(i, t, 7) for i, t in items], ITEMS))


def test_passages_match_comparing_all_windows(spark):
    """Texts of few words, so that windows overlap, repeat and meet at the ends of documents."""
    rng = random.Random(3)
    pieces = ["Uno", "dos", "ñu", "4x", "é", "B", "c"]

    def text(n: int) -> str:
        return "".join(rng.choice(pieces) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, text(rng.randint(1, 9))) for i in range(12)]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)] + [(100, items[0][1]), (101, items[0][1])]
    found = contaminated_documents(*_rows(spark, docs, items), window=5, shard_terms=200)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == {i: _expected(t, items, 5) for i, t in docs}
    assert any(hits for _, hits, _ in got.values())


def test_odd_rows(spark):
    """Null and empty texts and ids, repeated rows, and an item that no document holds."""
    docs = [(1, None), (2, ""), (3, "¡A b!"), (3, "¡A b!"), (None, "a B c"), (4, "... --")]
    items = [(10, "a b"), (10, "a b"), (9, "¡"), (8, None), (None, "c"), (7, "zz"), (11, "A-B")]
    found = contaminated_documents(*_rows(spark, docs, items)).collect()
    got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in found))
    assert got == [(0, 3, 2, ["10", "11"]), (1, 0, 0, []), (2, 0, 0, []), (3, 2, 0, []), (3, 2, 0, []), (4, 0, 0, [])]


def test_empty_tables(spark):
    docs, items = _rows(spark, [(1, "a b")], [(1, "a")])
    assert contaminated_documents(docs.limit(0), items).collect() == []
    assert [tuple(r) for r in contaminated_documents(docs, items.limit(0)).collect()] == [(1, 2, 0, [])]


def test_words_between_those_of_a_window(spark):
    docs, items = _rows(spark, [(1, "x red big x green blue x"), (2, "red x x x green blue"), (3, "green red blue")],
                        [(5, "red green blue")])
    index = positional_index(docs)
    near = {r.doc: (r.first, r.last) for r in find_passages(index, items, slack=2).collect()}
    assert list(near.values()) == [(1, 5)]
    assert find_passages(index, items).count() == 0


def test_long_text_in_small_blocks(spark):
    """A text of several megabytes with one passage near its end."""
    text = "palabra suelta " * 200_000 + "una frase rara aquí " + "fin " * 10
    docs, items = _rows(spark, [(1, text)], [(1, "Una frase rara")])
    row = contaminated_documents(docs, items).first()
    assert (row.n_words, row.n_hit, row["items"]) == (400_014, 3, ["1"])
