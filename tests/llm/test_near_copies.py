"""Groups of similar documents against comparing every pair."""

import random

import numpy as np
import pytest

from caudal.llm.graphs import components
from caudal.llm.near_copies import Similarity, drop_copies, group_copies, signatures


def _brute(rows: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    root = {i: i for i in sets}

    def find(i: int) -> int:
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def _rows() -> list[tuple[int, str | None]]:
    """Made-up texts of all lengths with copies that differ in a few words."""
    dice = random.Random(11)
    rows: list[tuple[int, str | None]] = [(1, None), (2, ""), (3, " \t"), (4, "one"), (5, "One"), (6, "one two")]
    for _ in range(40):
        base = dice.choices([f"w{k}" for k in range(300)], k=int(2 ** dice.uniform(1, 9)))
        for _ in range(dice.randint(1, 12)):
            copy = list(base)
            for _ in range(int(len(base) * dice.choice([0, 0, 0.01, 0.03, 0.1])) + dice.randint(0, 1)):
                copy[dice.randrange(len(copy))] = f"n{dice.randrange(10_000)}"
            rows.append((len(rows) + 1, " ".join(copy)))
    return rows


@pytest.mark.parametrize(("like", "block"), [(Similarity(4, 85), 2048), (Similarity(), 5)])
def test_groups_match_comparing_all_pairs(spark, like, block):
    rows = _rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in group_copies(docs, like, block).collect()}
    expected = _brute(rows, like.width, like.percent)
    assert found == expected and len({c for _, c in expected.values()}) < len(rows) - 50


def test_null_ids_repeated_rows_and_no_rows(spark):
    text = " ".join(map(str, range(40)))
    docs = spark.createDataFrame([(None, text), (9, text), (9, text), (9, text + " x"), (3, text + " y"), (None, None)],
                                 "doc_id long, text string")
    found = sorted((r.component_id or 0, r.n_shingles) for r in group_copies(docs).collect())
    assert found == [(0, 0), (3, 36), (3, 36), (3, 36), (3, 37), (3, 37)]
    assert not group_copies(docs.limit(0)).collect()
    kept = sorted(drop_copies(docs).collect(), key=str)
    assert {r.text for r in kept} == {None, text}


def test_similar_sets_share_a_signature():
    dice, like = np.random.default_rng(2), Similarity(4, 85)
    for size in (7, 9, 13, 20, 33, 60, 100, 400):
        for _ in range(150):
            elements = np.unique(dice.integers(0, 1 << 63, size).astype(np.uint64))
            fewer = elements[int(0.15 * len(elements)):]
            marks = [set(signatures(x, like.bands(), 85).tolist()) for x in (elements, fewer)]
            assert marks[0] & marks[1]


def test_components_of_long_paths(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 90), (90, 90), (95, 100)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{k: 0 for k in range(1, 61)}, 95: 90, 100: 90}
