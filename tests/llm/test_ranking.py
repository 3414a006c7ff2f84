"""Ranked documents against scoring every document, packed integers, and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from caudal.llm.ranking import pack, rank_documents, unpack

SCHEMA = "{} bigint, text string, score int"


def _words(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]


def _expected(docs: list[tuple], items: dict[int, str], k: int) -> list[tuple]:
    counted = [(i, Counter(_words(t))) for i, t in docs]
    held = Counter(term for _, terms in counted for term in terms)
    n, total = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    out = []
    for item, text in items.items():
        scored = []
        for doc, terms in counted:
            score = 0
            for term in _words(text):
                if tf := terms[term]:
                    size = 100 - 25 + 25 * terms.total() * n // total
                    score += math.floor(1000 * math.log((2 * n + 2) / (2 * held[term] + 1))) * (10 ** 9 * tf // (1000 * tf + 12 * size))
            scored.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1) if score]
    return sorted(out)


def _ranked(spark, docs, items, **options) -> list[tuple]:
    docs = spark.createDataFrame([(*d, 1) for d in docs], SCHEMA.format("doc_id")).repartition(2)
    items = spark.createDataFrame([(*i, 1) for i in items], SCHEMA.format("item_id"))
    return sorted(map(tuple, rank_documents(docs, items, **options).collect()))


def test_ranking_matches_scoring_every_document(spark):
    """Frequent and rare words, lengths from one word to thousands, copies that tie, and several shards."""
    rng = random.Random(11)
    vocabulary = ["El", "la", "ñandú", "x9"] + [f"w{i}" for i in range(400)]
    odds = [1 / (i + 1) for i in range(len(vocabulary))]

    def text(n: int) -> str:
        return ", ".join(rng.choices(vocabulary, odds, k=n))

    docs = [(i, text(rng.choice([1, 5, 20, 60, 3000 if i % 90 == 0 else 9]))) for i in range(900)]
    docs += [(2000 - i, docs[7][1]) for i in range(40)]
    items = {i: text(rng.randint(1, 30)) for i in range(15)} | {50: docs[7][1], 51: "la la LA ñandú", 52: "missing"}
    want = _expected(docs, items, 6)
    assert _ranked(spark, docs, items.items(), k=6) == want
    assert _ranked(spark, docs, items.items(), k=6, shard_terms=4000) == want


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "uno dos"), (3, "uno dos"), (None, "uno"), (4, "tres")]
    items = [(1, "Uno"), (1, "Uno"), (2, None), (None, "dos"), (3, "...")]
    got = _ranked(spark, docs, items)
    assert [r[:3] for r in got] == [(1, 1, 3), (1, 2, 3)] and got[0][3] == got[1][3] > 0
    assert _ranked(spark, docs, []) == [] and _ranked(spark, [], items) == []
    assert _ranked(spark, [(1, None)], items) == []


def test_packed_integers():
    values = np.array([0, 1, 127, 128, 16_383, 16_384, 2 ** 31, 2 ** 40, 5])
    data, ends = pack(values)
    assert unpack(data).tolist() == values.tolist() and ends[-1] == len(data)
    assert not len(unpack(pack(values[:0])[0]))
