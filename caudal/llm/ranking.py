"""The best documents for queries of words, in whole numbers, by Block-Max MaxScore.

A document's score adds up, over the query's terms, the term's weight (rare terms weigh more) times an impact that
grows with the term's occurrences ``tf`` and shrinks with the document's length.  Impacts are integers, so every
machine ranks alike.

The index holds each term's documents and occurrences as variable-length bytes in blocks of ``BLOCK``.  Next to a
block stand its last document, its most occurrences and its shortest document, which bound its impacts whatever
the corpus grows to.  In a shard, a query reads its lists from the highest bound down.  Once the bounds of the
remaining lists together stay below the score of the k-th document, these can't bring up new documents: they only
add to known ones, and a block is decoded only if its bound could lift one of those into the result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.postings import SHARD_TERMS, Shard, build_index, query_terms, search_index
from caudal.llm.texts import written

BLOCK = 128
RESULTS = 20
POSTINGS = "docs bigint, last array<int>, most array<int>, least array<int>, ends array<int>, body binary"


def pack(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-negative integers as bytes with seven bits each, lowest first, and where each one ends."""
    size = np.ones(len(values), np.int64)
    for bits in range(7, 63, 7):
        size += values >> bits > 0
    ends = np.cumsum(size)
    out = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(size.max(initial=0)):
        longer = size > k
        out[(ends - size)[longer] + k] = values[longer] >> 7 * k & 127 | (size[longer] > k + 1) * 128
    return out, ends


def unpack(data: np.ndarray) -> np.ndarray:
    """The integers that ``pack`` wrote."""
    ends = np.flatnonzero(data < 128) + 1
    starts = np.concatenate([[0], ends[:-1]])
    size = ends - starts
    values = np.zeros(len(ends), np.int64)
    for k in range(size.max(initial=0)):
        longer = size > k
        values[longer] |= (data[starts[longer] + k] & 127).astype(np.int64) << 7 * k
    return values


def _encode(shard: Shard) -> list[pa.Array]:
    """The postings of each term of a shard, in the columns of ``POSTINGS``."""
    count = len(shard.terms)
    docs = np.repeat(np.arange(len(shard.lengths)), shard.lengths)[shard.places]
    terms = np.repeat(np.arange(count), np.diff(shard.bounds))
    first = np.flatnonzero(np.concatenate([[True], (docs[1:] != docs[:-1]) | (terms[1:] != terms[:-1])])[:len(docs)])
    uses = np.diff(first, append=len(docs))
    docs, terms = docs[first], terms[first]
    bounds = np.searchsorted(terms, np.arange(count + 1))
    blocks = np.flatnonzero((np.arange(len(docs)) - bounds[terms]) % BLOCK == 0)
    gaps = np.diff(docs, prepend=0)
    gaps[blocks] = docs[blocks]
    data, ends = pack(np.column_stack([gaps, uses]).ravel())
    ends = ends[1::2]
    stops = np.append(blocks[1:], len(docs)) - 1 if len(blocks) else blocks
    bytes_before = np.concatenate([[0], ends])[bounds].astype(np.int32)
    per_term = pa.array(np.searchsorted(blocks, bounds).astype(np.int32))

    def lists(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(per_term, pa.array(values.astype(np.int32)))

    reduced = [how.reduceat(values, blocks) if len(blocks) else blocks
               for how, values in ((np.maximum, uses), (np.minimum, shard.lengths[docs]))]
    return [pa.array(np.diff(bounds)), lists(docs[stops]), *map(lists, reduced),
            lists(ends[stops] - bytes_before[terms[stops]]),
            pa.Array.from_buffers(pa.binary(), count, [None, pa.py_buffer(bytes_before), pa.py_buffer(data)])]


def lexical_index(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The documents and occurrences of every term of ``docs`` (doc_id, text), written once."""
    return written(build_index(docs.where("doc_id is not null"), _encode, POSTINGS, shard_terms), "lexical-index")


@dataclass(frozen=True)
class Corpus:
    documents: int
    terms: int

    def impacts(self, uses: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term's weight is multiplied with in documents with so many uses of it and terms in all."""
        size = 75 + 25 * lengths * self.documents // self.terms
        return 1_000_000_000 * uses // (1000 * uses + 12 * size)


class Postings:
    """One term's postings in a shard, of which only the blocks asked for are decoded."""

    def __init__(self, row: dict, lengths: np.ndarray, corpus: Corpus):
        self.last, self.ends = np.array(row["last"]), np.array(row["ends"])
        self.tops = corpus.impacts(np.array(row["most"], np.int64), np.array(row["least"], np.int64))
        self.top = int(self.tops.max())
        self._body, self._lengths, self._corpus = np.frombuffer(row["body"], np.uint8), lengths, corpus
        self._whole: tuple[np.ndarray, np.ndarray] | None = None

    def read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of the blocks with these numbers, which rise."""
        starts = np.concatenate([[0], self.ends[:-1]])
        parts = [unpack(self._body[starts[b]:self.ends[b]]).reshape(-1, 2) for b in blocks]
        docs = np.concatenate([part[:, 0].cumsum() for part in parts])
        return docs, self._corpus.impacts(np.concatenate([part[:, 1] for part in parts]), self._lengths[docs])

    def read_all(self) -> tuple[np.ndarray, np.ndarray]:
        if self._whole is None:
            values = unpack(self._body).reshape(-1, 2)
            docs = values[:, 0].cumsum()
            # Every block starts from zero again.
            before = np.concatenate([[0], docs[BLOCK - 1:-1:BLOCK]])
            docs -= np.repeat(before, BLOCK)[:len(docs)]
            self._whole = docs, self._corpus.impacts(values[:, 1], self._lengths[docs])
        return self._whole


def _kth(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def search_lists(lists: list[tuple[int, Postings]], documents: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents and scores of a shard for terms (weight, postings): the k best, and all that tie with the last."""
    lists = sorted(lists, key=lambda x: -x[0] * x[1].top)
    bounds = [weight * postings.top for weight, postings in lists]
    rest = np.append(np.cumsum(bounds[::-1])[::-1], 0).astype(np.int64).tolist()
    scores = np.zeros(documents, np.int64)
    least, at = 1, 0
    while at < len(lists) and rest[at] >= least:
        docs, impacts = lists[at][1].read_all()
        scores[docs] += lists[at][0] * impacts
        at += 1
        # Scores so far only grow, so the k-th of them is a safe threshold.
        least = max(least, _kth(scores, k))
    found = np.flatnonzero(scores + rest[at] >= least)
    scores = scores[found]
    for (weight, postings), left in zip(lists[at:], rest[at + 1:]):
        blocks = np.searchsorted(postings.last, found)
        bound = np.append(weight * postings.tops, 0)[blocks]
        kept = scores + bound + left >= least
        found, scores, blocks = found[kept], scores[kept], blocks[kept]
        blocks = np.unique(blocks[blocks < len(postings.last)])
        if len(blocks):
            docs, impacts = postings.read(blocks)
            place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
            scores = scores + np.where(docs[place] == found, weight * impacts[place], 0)
            least = max(least, _kth(scores, k))
    return found[scores >= least], scores[scores >= least]


def rank_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The ``k`` best rows of ``docs`` (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Only scores above 0 count; equal ones are ranked by doc_id.  Documents without an id take no part, null and
    empty texts are never found.  Repeated documents are ranked apart.  Repeated items count once, and different
    texts under one item_id are one query with the terms of all.
    """
    index = lexical_index(docs, shard_terms)
    count, total = (index.where("term is null").select(F.explode("lengths").alias("n"))
                    .agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first())
    corpus = Corpus(count, total)
    asked = (query_terms(items).select("item_id", F.explode("terms").alias("term"))
             .groupBy("item_id", "term").agg(F.count("*").alias("uses")))
    held = index.join(asked.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("docs").alias("df"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * count + 2) / (2 * F.col("df") + 1)))
    queries = written(asked.join(held, "term").withColumn("weight", weight * F.col("uses")).where("weight > 0")
                      .groupBy("item_id").agg(F.collect_list(F.struct("term", "weight")).alias("_t"))
                      .select("item_id", F.col("_t.term").alias("terms"), F.col("_t.weight").alias("weights")),
                      "lexical-queries")

    def search(key: tuple, postings: pa.Table, shard: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        names: list[str] = []
        for row in shard.to_pylist():
            ids, lengths = np.array(row["doc_ids"]), np.array(row["lengths"])
            held = {p["term"]: Postings(p, lengths, corpus) for p in postings.to_pylist()}
            for query in row["queries"]:
                lists = [(w, held[t]) for t, w in zip(query["terms"], query["weights"]) if t in held]
                found, scores = search_lists(lists, len(ids), k)
                order = np.lexsort((ids[found], -scores))[:k]
                out.append((ids[found][order], scores[order]))
                names += [query["item_id"]] * len(order)
        found, scores = (np.concatenate(column) for column in zip(*out))
        return pa.table({"item_id": pa.array(names, pa.string()), "doc_id": found, "score": scores})

    hits = search_index(index, queries, search, "item_id string, doc_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return (hits.withColumn("rank", rank).where(F.col("rank") <= k)
            .select(F.col("item_id").cast(items.schema["item_id"].dataType).alias("item_id"), "rank", "doc_id", "score"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents nearest to every benchmark item by their words."""
    return rank_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                          spark.read.parquet(f"{folder}/benchmark.parquet"))
