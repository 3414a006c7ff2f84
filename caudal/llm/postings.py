"""Inverted indexes over documents, sharded so that a list never outgrows a task, and their pairing with queries.

A term is a maximal run of letters A-Z (lower-cased), digits and characters outside ASCII; terms are told apart
by 64-bit hashes.  A shard holds neighbouring documents with about ``SHARD_TERMS`` terms; a longer document is a
shard of its own.  An index has one row per shard and term with its postings, and one per shard without a term
that describes the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caudal.llm.texts import hash_words, text_slices
from caudal.operators.records import broadcast_if_small

SHARD_TERMS = 4 << 20
# Bytes of query terms that meet a shard at once.
QUERY_BYTES = 4 << 20
# Shards are searched in as many tasks as there are pairs, up to this number; their few bytes hide much work.
SEARCH_TASKS = 10_000
# Terms of a long text are made in pieces of about this many bytes.
PIECE_BYTES = 1 << 20

_FOLDED = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


@dataclass(frozen=True)
class Shard:
    """Term ``terms[i]`` stands at ``places[bounds[i]:bounds[i + 1]]``, counted on through all documents."""

    ids: pa.Array
    lengths: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    places: np.ndarray


def term_hashes(text: bytes | None) -> np.ndarray:
    """The hashed terms of a UTF-8 text in order; none for null."""
    cleaned = (text or b"").translate(_FOLDED)
    parts, start = [np.empty(0, np.uint64)], 0
    while start < len(cleaned):
        stop = cleaned.find(b" ", start + PIECE_BYTES)
        stop = stop if stop >= 0 else len(cleaned)
        parts.append(hash_words(cleaned[start:stop].split()))
        start = stop
    return np.concatenate(parts).view(np.int64)


def _shard(ids: list[pa.Array], texts: list[np.ndarray]) -> Shard:
    codes, terms = pd.factorize(np.concatenate(texts))
    # Sorting (term, place) pairs as one number leaves every term's places in order.
    ordered = np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes)))
    bounds = np.concatenate([[0], np.bincount(codes, minlength=len(terms)).cumsum()])
    return Shard(pa.concat_arrays(ids), np.array([len(t) for t in texts], np.int64), terms,
                 bounds.astype(np.int32), (ordered & 0xFFFFFFFF).astype(np.int32))


def read_shards(batches: Iterator[pa.RecordBatch], shard_terms: int = SHARD_TERMS) -> Iterator[Shard]:
    """The shards of batches with doc_id and text (binary)."""
    ids, texts, size = [], [], 0
    for batch in batches:
        row = 0
        for part in text_slices(batch.column("text")):
            for text in part:
                terms = term_hashes(text)
                if texts and size + len(terms) > shard_terms:
                    yield _shard(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(batch.column("doc_id").slice(row, 1))
                texts.append(terms)
                size += len(terms)
                row += 1
    if texts:
        yield _shard(ids, texts)


def build_index(docs: DataFrame, encode: Callable[[Shard], list[pa.Array]], postings: str,
                shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Index rows (shard, term, the columns ``postings`` made by ``encode``, doc_ids, lengths).

    A shard's row without a term has its documents' ids and numbers of terms.  The result depends on how the
    table is read, so write it before using it twice.
    """
    names = [column.split()[0] for column in postings.split(", ")]

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, shard in enumerate(read_shards(batches, shard_terms)):
            columns = encode(shard)
            count = len(shard.terms)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(count, first + number)), pa.array(shard.terms), *columns,
                 pa.nulls(count, pa.list_(pa.int64())), pa.nulls(count, pa.list_(pa.int64()))],
                ["shard", "term", *names, "doc_ids", "lengths"])
            whole = pa.array([0, len(shard.ids)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([first + number]), pa.nulls(1, pa.int64()), *[pa.nulls(1, c.type) for c in columns],
                 pa.ListArray.from_arrays(whole, shard.ids), pa.ListArray.from_arrays(whole, pa.array(shard.lengths))],
                ["shard", "term", *names, "doc_ids", "lengths"])

    return (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(indexed, f"shard bigint, term bigint, {postings}, doc_ids array<bigint>, lengths array<bigint>"))


def query_terms(items: DataFrame) -> DataFrame:
    """(item_id as string, terms) of distinct rows of ``items`` (item_id, text) that have an id and a term."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = [term_hashes(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("item_id"), pa.array(terms, pa.list_(pa.int64()))],
                                             ["item_id", "terms"])

    return (items.where("item_id is not null")
            .select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("binary").alias("text")).distinct()
            .mapInArrow(split, "item_id string, terms array<bigint>").where(F.size("terms") > 0))


def search_index(index: DataFrame, queries: DataFrame, search: Callable[[tuple, pa.Table, pa.Table], pa.Table],
                 schema: str, query_bytes: int = QUERY_BYTES) -> DataFrame:
    """``search`` called for every shard of ``index`` with every block of ``queries`` (a column terms and others).

    It gets the key (shard, block), the postings of the queries' terms in that shard, and one row with the shard's
    documents and the block's queries.  Blocks are bounded in bytes, so any number of queries can be searched.
    """
    size = queries.agg(F.sum(8 * F.size("terms"))).first()[0] or 0
    blocks = size // query_bytes + 1
    block = F.pmod(F.xxhash64(*queries.columns), F.lit(blocks)).alias("block")
    asked = queries.groupBy(block).agg(F.collect_list(F.struct(*queries.columns)).alias("queries"))
    terms = queries.select(F.explode("terms").alias("term")).distinct()
    every = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(blocks - 1).cast("bigint"))).alias("block")
    # The new name of shard keeps the two sides of the same table apart.
    shards = (index.where("term is null").select(F.col("shard").alias("shard"), "doc_ids", "lengths", every)
              .join(broadcast_if_small(asked), "block"))
    lists = (index.join(broadcast_if_small(terms), "term", "left_semi").drop("doc_ids", "lengths").select("*", every))
    tasks = min(index.where("term is null").count() * blocks, SEARCH_TASKS) or 1
    sides = (side.repartition(tasks, "shard", "block").groupBy("shard", "block") for side in (lists, shards))
    return next(sides).cogroup(next(sides)).applyInArrow(search, schema)
