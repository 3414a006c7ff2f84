"""Nearest neighbours against brute force, with copies and vectors that have no direction."""

import numpy as np

from caudal.llm.neighbours import build_graph, nearest, search_graph

KIND = "vec_id long, embedding array<double>, query_id long"


def _rows() -> list[tuple[int, list[float] | None, int]]:
    dice = np.random.default_rng(3)
    rows = [(i, dice.normal(size=6).tolist(), 0) for i in range(300)]
    rows += [(i, rows[5][1], 1) for i in range(300, 900)]
    return rows + [(900, None, 0), (901, [0.0] * 6, 0), (902, [float("nan")] * 6, 0), (903, [None] * 6, 0),
                   (904, [float("inf")] + [0.0] * 5, 0), (0, rows[0][1], 0), (905, [1e200] * 6, 0)]


def test_neighbours_match_brute_force(spark):
    rows = _rows()
    table = spark.createDataFrame(rows, KIND)
    found = {}
    for r in nearest(table, table.where("vec_id % 7 = 0 or vec_id > 890"), shard_nodes=100).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    usable = {i: np.array(v, float) for i, v, _ in rows if i < 900 or i == 905}
    unit = {i: v / abs(v).max() for i, v in usable.items()}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    assert set(found) == {i for i in unit if i % 7 == 0 or i > 890}
    hits = 0
    for query, answer in found.items():
        best = sorted((-round(float(unit[query] @ v), 9), i) for i, v in unit.items() if i != query)[:5]
        answer.sort()
        assert [r for r, _, _ in answer] == [1, 2, 3, 4, 5]
        hits += len({i for _, i in best} & {i for _, i, _ in answer})
    assert hits >= 0.95 * 5 * len(found)
    assert sorted(found[7 * 43])[0][1:] == (5, sorted(found[7 * 43])[0][2])


def test_few_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 1.0], 0)], KIND)
    assert [(r.query_id, r.vec_id) for r in nearest(table, table.where("vec_id = 1")).collect()] == [(1, 2)]
    assert not nearest(table.limit(0), table).collect()
    assert not nearest(table, table.limit(0)).collect()


def test_graph_finds_most_neighbours_of_many_vectors():
    vectors = np.random.default_rng(0).normal(size=(6000, 24)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes, _ = search_graph(build_graph(vectors), vectors[:200])
    best = np.argsort(-(vectors[:200] @ vectors.T), 1)[:, :5]
    assert np.mean([len(set(a) & set(b)) / 5 for a, b in zip(nodes, best, strict=True)]) > 0.9


def test_queries_are_not_copied_to_every_shard(spark):
    """Copies would grow with the number of queries times that of shards; only the hits are shuffled."""
    dice = np.random.default_rng(1)
    table = spark.createDataFrame([(i, dice.normal(size=4).tolist(), 0) for i in range(400)], KIND)
    found = nearest(table, table.where("vec_id % 2 = 0"), shard_nodes=20)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if " hashpartitioning(" in line and "query_id" not in line] == []
    assert found.count() == 5 * 200
