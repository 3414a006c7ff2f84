"""Groups of documents whose sets of word n-grams are similar, found exactly through shared signatures.

1. Sizes are cut into bands.  Two sets of a band with the wanted Jaccard similarity differ in at most k
   elements.  A hash deals the elements into more than k parts, so at least one part holds the same
   elements in both; the hash of a part's elements is a signature.  The number of parts is chosen so
   that the equal parts are not all empty, but for a chance below one in a billion; small sets are
   dealt three times for that.  A set near the end of a band has signatures of the next one, too.
2. Equal sets are one node.  Nodes that share a signature could be similar.  Each carries the counts
   of its elements by hash range; the counts of two sets differ by no more than the sets do, which
   rules out most pairs without their elements.
3. What is left falls into families, within which sets are compared element by element.

Steps 2 and 3 link each node of a group to its component's first node instead of listing pairs, and a
node that is linked is not compared again.  Groups of any size are dealt into pairs of blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caudal.llm.graphs import components
from caudal.llm.texts import (hash_windows, hash_words, join_texts, list_array, lower_words, mix,
                              text_slices, written)
from caudal.operators.records import broadcast_if_small

# Nodes of a group that one task compares with each other.
BLOCK_NODES = 2_048


@dataclass(frozen=True)
class Similarity:
    """A Jaccard similarity of at least ``percent`` / 100 between sets of ``width``-word shingles."""

    width: int = 5
    percent: int = 80

    def differing(self, sizes: np.ndarray | int) -> np.ndarray | int:
        """The most elements in which two similar sets with this sum of sizes differ."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def bands(self) -> list[tuple[int, int, int]]:
        """(least size, parts, times dealt) of every band of sizes."""
        bands, least = [], 1
        while least < 1 << 40:
            most = least
            while self.differing(2 * (most + 1)) == 0:
                most += 1
            most = max(most, int(1.5 * least))
            differ, smallest = int(self.differing(2 * most)), least * self.percent / 100
            if differ == 0:
                bands.append((least, 1, 1))
            elif smallest < 50:
                bands.append((least, 2 * differ + 2, 3))
            else:
                bands.append((least, math.ceil((differ + 1) / (1 - 21 / smallest)), 1))
            least = most + 1
        return bands


def signatures(elements: np.ndarray, bands: list[tuple[int, int, int]], percent: int) -> np.ndarray:
    """The signatures of a set of hashes."""
    if not len(elements):
        return np.empty(0, np.int64)
    own = next((k for k, band in enumerate(bands) if band[0] > len(elements)), len(bands)) - 1
    found = []
    for band in (own, own + 1):
        # The next band matters only to sets that can be similar to its smallest ones.
        if band > own and (band == len(bands) or 100 * len(elements) < percent * bands[band][0]):
            break
        for turn in range(bands[band][2]):
            hashes = mix(elements + np.uint64(3 * band + turn + 1))
            part = (hashes >> np.uint64(32)) * np.uint64(bands[band][1]) >> np.uint64(32)
            order = np.argsort(part)
            part = part[order]
            starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
            sums = np.add.reduceat(hashes[order], starts)
            found.append(mix(sums + mix(part[starts] + np.uint64((3 * band + turn) << 40))))
    return np.concatenate(found).view(np.int64)


def range_counts(elements: np.ndarray) -> bytes:
    """Elements by hash range, at most 255 each; the number of ranges is a power of two near size / 4."""
    bits = max(5, (len(elements) // 4).bit_length())
    counts = np.bincount((elements >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _shingles(text: bytes | None, width: int) -> np.ndarray:
    return np.unique(hash_windows(hash_words(lower_words(text)), width))


def _node(elements: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    total = mix(elements).sum() + np.uint64(len(elements))
    return int(mix(np.array([total])).view(np.int64)[0])


def describe(docs: DataFrame, like: Similarity) -> DataFrame:
    """doc_id, n_shingles, node (a hash of the set; null if empty), counts and signatures of ``docs``.

    A task gives the counts and signatures of equal sets once, so a large group of copies stays small.
    """
    bands = like.bands()

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[int | None] = {None}
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(1)):
                sets = [_shingles(text, like.width) for text in texts]
                nodes = [_node(x) if len(x) else None for x in sets]
                counts, marks = [], []
                for node, elements in zip(nodes, sets, strict=True):
                    new = node not in known
                    known.add(node)
                    counts.append(range_counts(elements) if new else None)
                    marks.append(signatures(elements, bands, like.percent) if new else elements[:0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), pa.array(map(len, sets), pa.int64()),
                     pa.array(nodes, pa.int64()), pa.array(counts, pa.binary()), list_array(marks, np.int64)],
                    ["doc_id", "n_shingles", "node", "counts", "signatures"])
                at += len(texts)

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        described, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_shingles bigint, node bigint, "
                   "counts binary, signatures array<bigint>")


def could_link(sizes: np.ndarray, counts: list[bytes], like: Similarity) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test of one set against others by their range counts."""
    ranges = min(map(len, counts))
    table = np.stack([np.frombuffer(c, np.uint8).reshape(ranges, -1).sum(1, np.int32) for c in counts])

    def test(one: int, others: np.ndarray) -> np.ndarray:
        return np.abs(table[others] - table[one]).sum(1) <= like.differing(sizes[others] + sizes[one])

    return test


def are_similar(sizes: np.ndarray, sets: list[bytes], like: Similarity) -> Callable[[int, np.ndarray], np.ndarray]:
    """A test of one set against others by their elements.

    Only elements of several sets can be common; they become bits.
    """
    elements = [np.frombuffer(s, np.uint64) for s in sets]
    values, inverse, times = np.unique(np.concatenate(elements), return_inverse=True, return_counts=True)
    place = np.cumsum(times > 1) - 1
    shared, owner = times[inverse] > 1, np.repeat(np.arange(len(sets)), sizes)
    column = place[inverse[shared]]
    words = int((times > 1).sum()) // 64 + 1
    bits = np.zeros((len(sets), words), np.uint64)
    np.bitwise_or.at(bits, (owner[shared], column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))

    def test(one: int, others: np.ndarray) -> np.ndarray:
        common = np.concatenate([np.bitwise_count(bits[part] & bits[one]).sum(1, np.int64)
                                 for part in np.array_split(others, 1 + len(others) * words // 4_000_000)])
        return 100 * common >= like.percent * (sizes[others] + sizes[one] - common)

    return test


def spanning_links(count: int, test: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links (node, first node of its component) of the graph that ``test`` describes."""
    rest, links = np.arange(count), []
    while len(rest) > 1:
        first, rest, waiting = int(rest[0]), rest[1:], [int(rest[0])]
        while waiting and len(rest):
            near = test(waiting.pop(), rest)
            found = rest[near].tolist()
            links += [(node, first) for node in found]
            waiting += found
            rest = rest[~near]
    return links


def link_groups(rows: DataFrame, like: Similarity, exact: bool, block: int = BLOCK_NODES) -> DataFrame:
    """Links (a, b) within groups: ``rows`` has key, node, size and data (range counts or elements)."""
    groups = rows.groupBy("key").agg(F.count("*").alias("_n")).where("_n > 1").select(F.col("key").alias("_key"), "_n")
    blocks = F.ceil(F.col("_n") / block).cast("int")
    own, other = F.pmod(F.hash("node"), F.col("_blocks")), F.col("_other")
    # With several blocks, each pair of them is a group; one block is a pair with itself.
    dealt = (rows.join(groups, F.col("key") == F.col("_key")).withColumn("_blocks", blocks)
             .withColumn("_own", own)
             .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
             .groupBy("key", F.least("_own", other).alias("_low"), F.greatest("_own", other).alias("_high"))
             .agg(F.collect_list(F.struct("node", "size", "data")).alias("members")))
    make = are_similar if exact else could_link

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends: list[tuple[int, int]] = []
            for members in batch.column(0):
                rows = members.values
                nodes = rows.field("node").to_numpy()
                if len(nodes) > 1:
                    test = make(rows.field("size").to_numpy(), rows.field("data").to_pylist(), like)
                    ends += [(int(nodes[a]), int(nodes[b])) for a, b in spanning_links(len(nodes), test)]
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in ends], pa.int64()),
                                              pa.array([b for _, b in ends], pa.int64())], ["a", "b"])

    return dealt.select("members").mapInArrow(linked, "a bigint, b bigint")


def group_copies(docs: DataFrame, like: Similarity = Similarity(), block: int = BLOCK_NODES) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    ``component_id`` is the smallest doc_id that links lead to.  A text with fewer words than a shingle
    is one shingle; null and empty texts have none and stand alone, as does a text whose group has only
    null ids.  Rows with one doc_id and different texts are different documents with the same id.
    """
    described = written(describe(docs, like), "copies-sets")
    nodes = described.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("size"),
        F.first("counts", ignorenulls=True).alias("data"))
    group = Window.partitionBy("key")
    shared = written(described.select("node", F.explode("signatures").alias("key"))
                     .withColumn("_several", F.min("node").over(group) < F.max("node").over(group))
                     .where("_several").select("key", F.col("node").alias("_node")).distinct(), "copies-shared")
    marked = shared.join(nodes, F.col("_node") == F.col("node")).select("key", "node", "size", "data")
    links = components(link_groups(marked, like, False, block))
    families = links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())

    # The elements of one document per node of a family.  Documents that share an id are told apart by
    # their sets.
    chosen = written(nodes.select("node", "first_id").join(families.withColumnRenamed("node", "_node"),
                                                           F.col("node") == F.col("_node"))
                     .select("node", "first_id", "root"), "copies-families")

    @arrow_udf("struct<node:bigint,elements:binary>")
    def elements_of(texts: pa.Array) -> pa.Array:
        sets = [_shingles(t, like.width) for part in text_slices(texts) for t in part]
        return pa.StructArray.from_arrays(
            [pa.array([_node(x) if len(x) else None for x in sets], pa.int64()),
             pa.array([x.tobytes() for x in sets], pa.binary())], ["node", "elements"])

    sets = (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(broadcast_if_small(chosen), F.col("doc_id").eqNullSafe(F.col("first_id")))
            .select("root", F.col("node").alias("_node"), elements_of.asNondeterministic()("text").alias("set"))
            .where(F.col("_node") == F.col("set.node"))
            .groupBy(F.col("root").alias("key"), F.col("_node").alias("node"))
            .agg(F.first("set.elements").alias("data"))
            .withColumn("size", (F.octet_length("data") / 8).cast("bigint")))
    roots = components(link_groups(sets, like, True, block))
    named = (nodes.select("node", "first_id").join(roots.withColumnRenamed("node", "_node"),
                                                   F.col("node") == F.col("_node"), "left")
             .withColumn("root", F.coalesce("root", "node")))
    first = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    lookup = named.join(first, "root").select(F.col("node").alias("_node"), "component_id")
    return (described.select("doc_id", "n_shingles", "node").join(lookup, F.col("node") == F.col("_node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_copies(docs: DataFrame, like: Similarity = Similarity()) -> DataFrame:
    """``docs`` with one document of each group, that with the smallest doc_id, and all columns.

    Repeated rows are copies.  Documents without words stay.
    """
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text"))
    groups = group_copies(docs.select(key.alias("doc_id"), "text"), like)
    first = (groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias("key"))
             .agg(F.count("*").alias("rows")))
    return join_texts(docs, key, written(first, "copies-kept")).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 85% of their four-word shingles in common."""
    return group_copies(spark.read.parquet(f"{folder}/documents.parquet"), Similarity(4, 85))
