"""Approximate nearest neighbours by cosine, with a navigable small-world graph per shard.

Equal vectors are one node, which remembers its smallest ids, so thousands of copies neither fill the
lists of neighbours nor cut the graph apart.  Nodes fall by a hash into shards of bounded size.  A
shard's graph has layers, each with a random ``1 / SHRINK`` of the nodes below.  As a shard is bounded, a
layer's nearest neighbours come from blocked matrix products rather than from one insertion after the
other.  Of those a node keeps the ones that are nearer to it than to a neighbour kept before, which
leaves long links between dense regions, and gets links back.  A layer is stored as one flat array with
``LINKS`` neighbours per node.

Queries are searched in blocks: all of a block walk down the layers together, then keep their best
``width`` nodes on the lowest one.  Every block meets every shard, but neither is copied for it: tasks read
both from the written tables.  The nearest of all shards are measured again in double precision on the
original vectors and merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.texts import written

SHARD_NODES = 32_768
QUERY_BLOCK = 1_024
LINKS = 32
SHRINK = 16
WIDTH = 224


@dataclass(frozen=True)
class Graph:
    """``layers``: from the top, the nodes of a layer and their neighbours as rows of node numbers."""

    vectors: np.ndarray
    layers: list[tuple[np.ndarray, np.ndarray]]


def _link(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of every vector as a table of row numbers; a row's own number fills free places."""
    count = len(vectors)
    table = np.repeat(np.arange(count, dtype=np.int32)[:, None], links, 1)
    near = min(count - 1, 2 * links)
    if near < 1:
        return table
    backward: list[np.ndarray] = []
    for start in range(0, count, 256):
        rows = np.arange(start, min(start + 256, count))
        close = vectors[rows] @ vectors.T
        close[np.arange(len(rows)), rows] = -np.inf
        found = np.argpartition(close, count - near, 1)[:, count - near:]
        score = np.take_along_axis(close, found, 1)
        order = np.argsort(-score, 1, kind="stable")
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        between = vectors[found] @ vectors[found].transpose(0, 2, 1)
        kept = np.zeros(found.shape, bool)
        for j in range(near):
            hidden = (kept & (between[:, j] > score[:, j, None])).any(1)
            kept[:, j] = ~hidden & (kept.sum(1) < links // 2)
        # The nearest ones that were passed over fill up the first half of the links.
        order = np.argsort(~kept, 1, kind="stable")[:, :links // 2]
        chosen = np.take_along_axis(found, order, 1)
        table[rows, :chosen.shape[1]] = chosen
        backward.append(np.stack([chosen.ravel(), np.repeat(rows, chosen.shape[1])]))
    # Links back take the second half, as far as they fit.
    to, back = np.concatenate(backward, 1)
    order = np.argsort(to, kind="stable")
    to, back = to[order], back[order]
    place = np.arange(len(to)) - np.searchsorted(to, to)
    fits = place < links - links // 2
    table[to[fits], links // 2 + place[fits]] = back[fits]
    return table


def build_graph(vectors: np.ndarray, links: int = LINKS, seed: int = 0) -> Graph:
    """The layered graph of unit vectors."""
    order = np.random.default_rng(seed).permutation(len(vectors))
    layers, size = [], len(vectors)
    while size:
        nodes = np.sort(order[:size])
        layers.append((nodes, nodes[_link(vectors[nodes], links)].astype(np.int32)))
        size = size // SHRINK if size > 2 * SHRINK else 0
    return Graph(vectors, layers[::-1])


def _products(graph: Graph, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Each query's products with its row of nodes; -inf for free places, numbered after the last node."""
    last = len(graph.vectors) - 1
    near = np.einsum("qd,qkd->qk", queries, graph.vectors[np.minimum(nodes, last)])
    near[nodes > last] = -np.inf
    return near


def search_graph(graph: Graph, queries: np.ndarray, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The best ``width`` nodes found for each query, and their products with it; -1 where there are none."""
    count, nodes = len(queries), len(graph.vectors)
    every = np.arange(count)[:, None]
    best = np.repeat(graph.layers[0][0][None, :width], count, 0)
    for depth, (layer, links) in enumerate(graph.layers):
        keep = width if depth == len(graph.layers) - 1 else 8
        place = np.full(nodes, -1, np.int32)
        place[layer] = np.arange(len(layer))
        seen = np.zeros((count, nodes + 1), bool)
        seen[every, best] = True
        score = _products(graph, queries, best)
        opened = np.zeros(best.shape, bool)
        while True:
            # Each query opens its four best nodes that were not opened yet.
            waiting = np.where(opened | (best == nodes), -np.inf, score)
            step = np.argsort(-waiting, 1, kind="stable")[:, :4]
            live = np.take_along_axis(waiting, step, 1) > -np.inf
            active = np.flatnonzero(live.any(1))
            if not len(active):
                break
            opened[every, step] = True
            rows = every[:len(active)]
            fresh = links[place[np.where(live, best[every, step], layer[0])[active]]].reshape(len(active), -1)
            fresh = np.sort(np.where(np.repeat(live[active], links.shape[1], 1), fresh, nodes), 1)
            known = seen[active[:, None], fresh]
            known[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
            fresh = np.where(known, nodes, fresh)
            seen[active[:, None], fresh] = True
            near = _products(graph, queries[active], fresh)
            merged = np.concatenate([best[active], fresh], 1), np.concatenate([score[active], near], 1)
            marks = np.concatenate([opened[active], np.zeros(fresh.shape, bool)], 1)
            order = np.argsort(-merged[1], 1, kind="stable")[:, :keep]
            size = order.shape[1]
            if size > best.shape[1]:
                grow = ((0, 0), (0, size - best.shape[1]))
                best = np.pad(best, grow, constant_values=nodes)
                score = np.pad(score, grow, constant_values=-np.inf)
                opened = np.pad(opened, grow, constant_values=True)
            best[active], score[active] = nodes, -np.inf
            best[active[:, None], np.arange(size)] = merged[0][rows, order]
            score[active[:, None], np.arange(size)] = merged[1][rows, order]
            opened[active[:, None], np.arange(size)] = marks[rows, order]
        best = np.where(np.isfinite(score), best, nodes)
    return np.where(best == nodes, -1, best), score


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return (vector.isNotNull() & F.forall(vector, finite)
            & F.exists(vector, lambda x: x != 0))


def _scaled(table: np.ndarray) -> np.ndarray:
    """Doubles with a largest component of 1 or -1, so that squares stay finite."""
    table = table.astype(np.float64)
    return table / np.abs(table).max(-1, keepdims=True)


def _matrix(vectors: Iterable[np.ndarray]) -> np.ndarray:
    """Unit rows."""
    table = _scaled(np.stack(list(vectors)))
    return (table / np.linalg.norm(table, axis=1, keepdims=True)).astype(np.float32)


def _cosines(queries: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The cosine of each query with each of its row of vectors, in double precision."""
    queries, others = _scaled(queries), _scaled(others)
    return (np.einsum("qd,qkd->qk", queries, others)
            / np.sqrt(np.einsum("qd,qd->q", queries, queries)[:, None] * np.einsum("qkd,qkd->qk", others, others)))


def index_vectors(nodes: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """One row per shard: shard, ids and vectors of its nodes, and the layers' nodes and flat neighbour arrays.

    ``nodes`` has ids (an array), vector and size (its length); a graph holds vectors of one length.
    """

    def built(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.iloc[np.lexsort((rows["first"],))]
        graph = build_graph(_matrix(rows["vector"]), seed=seed)
        return pd.DataFrame({"shard": [key[0]], "size": [key[1]], "ids": [rows["ids"].to_list()],
                             "vectors": [rows["vector"].to_list()],
                             "layers": [[n.tolist() for n, _ in graph.layers]],
                             "neighbours": [[x.ravel().tolist() for _, x in graph.layers]]})

    kind = nodes.schema["vector"].dataType.simpleString()
    placed = nodes.select("ids", "vector", "size", F.col("ids")[0].alias("first"),
                          F.pmod(F.xxhash64("vector", F.lit(seed)), F.lit(shards)).alias("shard"))
    # Building a graph is much work for few bytes, so every shard is a task of its own.
    return placed.repartitionByRange(shards, "shard").groupBy("shard", "size").applyInPandas(
        built, f"shard bigint, size int, ids array<array<bigint>>, vectors array<{kind}>, "
               "layers array<array<int>>, neighbours array<array<int>>")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, width: int = WIDTH,
            shard_nodes: int = SHARD_NODES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for each row of ``queries``: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding.  A query's own id is no candidate; ties go to the smaller id.
    Vectors that are null, zero or hold a null or non-finite component take no part, and only vectors of
    one length are compared.  Repeated rows count once.
    """
    vectors, queries = (t.select("vec_id", F.col("embedding").alias("vector"), F.size("embedding").alias("size"))
                        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).distinct()
                        for t in (vectors, queries))
    # Of equal vectors, at most k + 1 can be in an answer, as one may be the query itself.
    same = F.row_number().over(Window.partitionBy("vector", "size").orderBy("vec_id"))
    nodes = written(vectors.withColumn("_same", same).where(F.col("_same") <= k + 1)
                    .groupBy("vector", "size").agg(F.array_sort(F.collect_list("vec_id")).alias("ids")), "ann-nodes")
    shards = -(-nodes.count() // shard_nodes) or 1
    index = written(index_vectors(nodes, shards), "ann-index")

    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    asked = written(queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                    .groupBy("block", F.col("size").alias("query_size"))
                    .agg(F.collect_list("vec_id").alias("query_ids"), F.collect_list("vector").alias("query_vectors")),
                    "ann-queries")

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, graph, originals = None, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.size != row.query_size:
                    continue
                if at != (row.shard, row.size):
                    at, originals = (row.shard, row.size), np.stack(list(row.vectors))
                    graph = Graph(_matrix(row.vectors),
                                  [(np.asarray(n), np.asarray(x, np.int32).reshape(len(n), -1))
                                   for n, x in zip(row.layers, row.neighbours, strict=True)])
                best, score = search_graph(graph, _matrix(row.query_vectors), width)
                # Rounding may swap near ties, so a few more than k are measured exactly.
                order = np.argsort(-score, 1, kind="stable")[:, :2 * k + 6]
                best = np.take_along_axis(best, order, 1)
                cosines = _cosines(np.stack(list(row.query_vectors)), originals[best])
                rows = []
                for own, nodes, near in zip(row.query_ids, best.tolist(), cosines.tolist(), strict=True):
                    hits = sorted((-c, int(i)) for node, c in zip(nodes, near, strict=True) if node >= 0
                                  for i in row.ids[node] if i != own)
                    rows += [(own, i, -c) for c, i in hits[:k]]
                yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    # A join on the size would copy every block to every shard through a shuffle.
    hits = index.crossJoin(asked).mapInPandas(found, "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"))
