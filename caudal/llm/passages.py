"""Passages that several documents share, word for word or with small changes.

1. Every few neighbouring words are a seed, short enough that a passage with the allowed changes shares
   several.  A seed links each of its documents to the first one that has it, which makes one link per place
   instead of all pairs.
2. The parts of a passage may occur earlier in different documents.  So runs of neighbouring seeds are linked
   as well, each to the first document that has the whole run.  Seeds that only one document has are left out
   of the runs, so a run goes on behind a changed word.
3. The links between two documents are chained in order: a chain may skip words at a cost, and a Fenwick
   tree finds the best chain that each link can continue.
4. The words around every chain are fetched from both documents and aligned: between two links of one
   diagonal word by word, between diagonals with one gap at the best place.  The longest stretches in which
   enough words agree are the passages.
5. A text that repeats itself agrees with another one at many distances.  Chains whose words overlap in both
   documents are therefore aligned together, and as few passages are kept as hold all the words found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caudal.llm.texts import hash_windows, hash_words, lower_words, mix, text_slices, written
from caudal.operators.records import broadcast_if_small

SEED_WORDS = 5
# Seeds in a run, besides runs as long as the shortest passage.
RUNS = (4, 16)
# Seeds are compared within buckets, of which each must fit in memory.
BUCKETS = 4096
# Word ranges that are cut from a text at once.
CUTS = 4096
# A link is worth as much as skipping 40 words in both documents costs.
SEED_WORTH = 16.0
SKIP_COST = 0.2
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
PACKED = {"low": np.uint32, "high": np.uint8, "step": np.uint8, "steps": np.int64, "at": np.uint16, "ats": np.uint16,
          "span": np.uint16}


def seed_words(min_words: int, min_equal: float) -> int:
    """The longest seed of which any passage shares two, however its changed words are placed."""
    changed = int(min_words * (1 - min_equal) + 1e-9)
    return max(1, min(SEED_WORDS, (min_words - 1) // (changed + 1)))


def least_seeds(min_words: int, min_equal: float) -> int:
    """The fewest seeds that any passage shares: each changed word costs the seeds across it."""
    changed = int(min_words * (1 - min_equal) + 1e-9)
    return max(2, min_words - changed - (changed + 1) * (seed_words(min_words, min_equal) - 1))


def pack(hashes: np.ndarray, ranks: np.ndarray, ats: np.ndarray, spans: np.ndarray) -> pa.RecordBatch:
    """One row per bucket with the hashes in it, their documents, places and lengths as bytes."""
    buckets = (hashes >> np.uint64(52)).astype(np.int32)
    order = np.argsort(buckets, kind="stable")
    buckets, hashes, ranks, ats, spans = (x[order] for x in (buckets, hashes, ranks, ats, spans))
    starts = np.flatnonzero(np.diff(buckets, prepend=-1))
    # Steps between documents are small numbers, and bytes that are mostly zero compress well.
    steps = np.diff(ranks, prepend=0)
    steps[starts] = ranks[starts]
    parts = (hashes, hashes >> np.uint64(32), steps & 255, steps >> 8, ats, ats >> 16, spans)
    ends = np.append(starts, len(buckets))
    columns = [pa.array(buckets[starts])]
    for part, kind in zip(parts, PACKED.values(), strict=True):
        columns.append(pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer((ends * np.dtype(kind).itemsize).astype(np.int64)),
            pa.py_buffer(part.astype(kind))]).cast(pa.binary()))
    return pa.RecordBatch.from_arrays(columns, ["bucket", *PACKED])


def unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, documents, places and lengths of the rows of one bucket."""
    low, high, step, steps, at, ats, span = (
        np.frombuffer(b"".join(table.column(name).to_pylist()), kind).astype(np.int64) for name, kind in PACKED.items())
    sizes = np.array([len(x) for x in table.column("high").to_pylist()])
    ranks = np.cumsum(steps * 256 + step)
    before = np.concatenate([[0], ranks[np.cumsum(sizes)[:-1] - 1]])
    return high << 32 | low, ranks - np.repeat(before, sizes), ats << 16 | at, span


def first_places(packed: DataFrame) -> DataFrame:
    """Every place of a hash that several documents have, with the first document's place.

    Columns: rank, at, span, other, other_at and other_span.  A hash has one first place, so that names it.
    """

    def matched(table: pa.Table) -> pa.Table:
        hashes, ranks, ats, spans = unpack(table)
        order = np.lexsort((ats, ranks, hashes))
        hashes, ranks, ats, spans = (x[order] for x in (hashes, ranks, ats, spans))
        starts = np.flatnonzero(np.diff(hashes, prepend=-1))
        sizes = np.diff(np.append(starts, len(hashes)))
        several = np.repeat(ranks[starts] != ranks[starts + sizes - 1], sizes)
        first = np.repeat(starts, sizes)[several]
        return pa.table({"rank": ranks[several], "at": ats[several].astype(np.int32), "span": spans[several].astype(np.int32),
                         "other": ranks[first],
                         "other_at": ats[first].astype(np.int32), "other_span": spans[first].astype(np.int32)})

    return packed.groupBy("bucket").applyInArrow(
        matched, "rank bigint, at int, span int, other bigint, other_at int, other_span int")


def chain_rising(links: Sequence[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """The chains of links that all rise in both places: the best link to continue is always the one before."""
    chains: list[list[tuple[int, int]]] = []
    path: list[tuple[int, int]] = []
    reached, top, kept = -np.inf, 0.0, 0
    for link in links:
        cost = SKIP_COST * (link[0] + link[1])
        gain = reached - cost
        if gain <= 0:
            if path:
                chains.append(path[:kept])
            path, top, gain = [], 0.0, 0.0
        path.append(link)
        worth = SEED_WORTH + gain
        if worth > top:
            top, kept = worth, len(path)
        reached = worth + cost
    return [*chains, path[:kept]] if path else chains


def chain(links: Sequence[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of (place, place in the other document), each rising in both; links are used once at most.

    A link continues the best earlier one when that is worth more than the words skipped.  With costs in
    proportion to distance, the best is the highest of worth plus place, so a prefix maximum finds it.
    """
    links = sorted(set(links), key=lambda link: (link[0], -link[1]))
    if all(y < next_y for (_, y), (_, next_y) in pairwise(links)):
        return chain_rising(links)
    rank = {y: k + 1 for k, y in enumerate(sorted({y for _, y in links}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    worth, before, root = [], [], []
    for k, (x, y) in enumerate(links):
        best, at = (-np.inf, -1), rank[y] - 1
        while at:
            best = max(best, tree[at])
            at &= at - 1
        gain = best[0] - SKIP_COST * (x + y)
        follows = gain > 0
        worth.append(SEED_WORTH + (gain if follows else 0.0))
        before.append(best[1] if follows else -1)
        root.append(root[best[1]] if follows else k)
        entry, at = (worth[k] + SKIP_COST * (x + y), k), rank[y]
        while at < len(tree):
            if tree[at] < entry:
                tree[at] = entry
            at += at & -at
    ends: dict[int, int] = {}
    for k, first in enumerate(root):
        if first not in ends or worth[k] > worth[ends[first]]:
            ends[first] = k
    chains = []
    for k in ends.values():
        path = []
        while k >= 0:
            path.append(links[k])
            k = before[k]
        chains.append(path[::-1])
    return chains


def overlapping(chains: list[list[tuple[int, int]]], reach: int) -> list[list[list[tuple[int, int]]]]:
    """Groups of chains that come within ``reach`` words of each other in both documents."""
    groups: list[list[list[tuple[int, int]]]] = []
    near: list[tuple[int, int, int, int]] = []
    for path in sorted(chains):
        (x, y), (to_x, to_y) = path[0], path[-1]
        near = [g for g in near if x <= g[1] + reach]
        for k, (number, end, low, high) in enumerate(near):
            if y <= high + reach and low <= to_y + reach:
                groups[number].append(path)
                near[k] = number, max(end, to_x), min(low, y), max(high, to_y)
                break
        else:
            near.append((len(groups), to_x, y, to_y))
            groups.append([path])
    return groups


def fewest_passages(found: Sequence[tuple[int, int, int, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """As few of the passages (start, stop, other start, other stop, equal words) as hold the words of all."""
    found = sorted(set(found), key=lambda p: (p[0], -p[1], -p[4], p[2]))
    kept, reach, k = [], -1, 0
    while k < len(found):
        best, begin = found[k], max(reach, found[k][0])
        while k < len(found) and found[k][0] <= begin:
            best = max(best, found[k], key=lambda p: p[1])
            k += 1
        if best[1] > reach:
            kept.append(best)
            reach = best[1]
    return kept


def stretches(equal: np.ndarray, min_words: int, min_equal: float) -> list[tuple[int, int]]:
    """The stretches of at least ``min_words`` of which ``min_equal`` are equal, without overlaps.

    Each is the longest in its part, less the ends in which others outweigh equal words one to two.
    """
    count = np.concatenate([[0], np.cumsum(equal)])
    if count[-1] < min_words * min_equal - 1e-6:
        return []
    over = count - min_equal * np.arange(len(count)) + 1e-9 * np.arange(len(count))
    gains = 3 * count - 2 * np.arange(len(count))
    found, parts = [], [(0, len(equal))]
    while parts:
        low, high = parts.pop()
        if high - low < min_words:
            continue
        # A stretch has enough equal words if ``over`` does not fall from its start to its end.
        here = over[low:high + 1]
        begins = np.searchsorted(-np.minimum.accumulate(here), -here)
        size = np.arange(len(here)) - begins
        stop = int(size.argmax())
        if size[stop] < min_words:
            continue
        start, stop = low + int(begins[stop]), low + stop
        inner = gains[start:stop + 1]
        last = int((inner - np.minimum.accumulate(inner)).argmax())
        first = int(inner[:last + 1].argmin())
        tight = start + first, start + last
        if last - first < min_words:
            at = np.arange(max(start, tight[1] - min_words), min(tight[0], stop - min_words) + 1)
            best = int(at[(count[at + min_words] - count[at]).argmax()])
            tight = best, best + min_words
        if over[tight[1]] >= over[tight[0]]:
            start, stop = tight
        found.append((start, stop))
        parts += [(low, start), (stop, high)]
    return sorted(found)


def align(one: np.ndarray, other: np.ndarray, links: Sequence[tuple[int, int]], min_words: int = 50,
          min_equal: float = 0.8) -> list[tuple[int, int, int, int, int]]:
    """(start, stop, other start, other stop, equal words) of the passages along a chain of links."""
    x, y = links[0]
    back = min(x, y)
    begin = x - back
    places, equal = [np.arange(y - back, y)], [one[begin:x] == other[y - back:y]]
    # Of neighbouring links at one distance, the first and the last bound the words to compare.
    apart = [other_at - at for at, other_at in links]
    turns = [links[k] for k in range(1, len(links))
             if k == len(links) - 1 or not apart[k - 1] == apart[k] == apart[k + 1]]
    for next_x, next_y in turns:
        width, height = next_x - x, next_y - y
        if width == height:
            places.append(np.arange(y, next_y))
            equal.append(one[x:next_x] == other[y:next_y])
            x, y = next_x, next_y
            continue
        size = min(width, height)
        first = one[x:x + size] == other[y:y + size]
        last = one[next_x - size:next_x] == other[next_y - size:next_y]
        # Words before the gap follow the first link, words after it the next one.
        before = np.concatenate([[0], np.cumsum(first)])
        after = np.concatenate([np.cumsum(last[::-1])[::-1], [0]])
        gap = int((before + after).argmax())
        places += [np.arange(y, y + gap), np.full(width - size, y + gap), np.arange(next_y - size + gap, next_y)]
        equal += [first[:gap], np.zeros(width - size, bool), last[gap:]]
        x, y = next_x, next_y
    ahead = min(len(one) - x, len(other) - y)
    path = np.concatenate([*places, np.arange(y, y + ahead)])
    same = np.concatenate([*equal, one[x:x + ahead] == other[y:y + ahead]])
    return [(begin + start, begin + stop, int(path[start]), int(path[stop - 1]) + 1, int(same[start:stop].sum()))
            for start, stop in stretches(same, min_words, min_equal)]


def _key(docs: DataFrame) -> Column:
    """Repeated rows are one document; documents that share an id are told apart by their texts."""
    return F.xxhash64(docs["doc_id"], docs["text"])


def _chained(docs: DataFrame, min_words: int, min_equal: float) -> DataFrame:
    """Groups of overlapping chains of links to earlier documents: id, key, doc_id, other_key, other_id and chains."""
    size = seed_words(min_words, min_equal)
    fewest = least_seeds(min_words, min_equal)
    whole = min_words - size + 1
    runs = [*(n for n in RUNS if n < whole), whole]
    packed = "bucket int, " + ", ".join(f"{name} binary" for name in PACKED)
    ranks = written(docs.select("doc_id", _key(docs).alias("key")).distinct()
                    .orderBy(F.col("doc_id").asc_nulls_first(), "key")
                    .withColumn("rank", F.monotonically_increasing_id()), "passage-ranks")

    def seeded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, at = batch.column(0).to_numpy(), 0
            for texts in text_slices(batch.column(1)):
                found = [hash_windows(hash_words(w), size) if len(w) >= size else np.empty(0, np.uint64)
                         for w in map(lower_words, texts)]
                counts = np.array([len(f) for f in found])
                if counts.any():
                    places = np.concatenate([np.arange(n) for n in counts])
                    yield pack(np.concatenate(found), np.repeat(owners[at:at + len(texts)], counts), places,
                               np.zeros_like(places))
                at += len(texts)

    def collapsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each document's stretches of seeds that one earlier document has at one distance, and its runs."""
        for batch in batches:
            seeds = batch.column(1)
            counts = np.diff(seeds.offsets.to_numpy())
            owners = np.repeat(batch.column(0).to_numpy(), counts)
            ats, others, places = (seeds.flatten().field(k).to_numpy().astype(np.int64) for k in range(3))
            order = np.lexsort((ats, owners))
            owners, ats, others, places = (x[order] for x in (owners, ats, others, places))
            moved = np.ones(len(ats), bool)
            moved[1:] = (np.diff(owners) != 0) | (np.diff(others) != 0) | (np.diff(places - ats) != 0)
            part = np.cumsum(moved)
            begins = np.flatnonzero(moved | (np.diff(ats, prepend=-2) != 1))
            sizes = np.diff(np.append(begins, len(ats)))
            # Earlier documents with fewer seeds in common than any passage has are chance matches.
            _, pair = np.unique(np.column_stack([owners[begins], others[begins]]), axis=0, return_inverse=True)
            far = (others[begins] != owners[begins]) & (np.bincount(pair, sizes)[pair] >= fewest)
            begins, sizes = begins[far], sizes[far]
            columns = [(owners[begins], others[begins], ats[begins], places[begins], sizes, np.zeros(len(begins), np.int64))]
            names = mix((others << 32 | places).astype(np.uint64))
            for n in runs:
                if len(ats) >= n:
                    stop = len(ats) - n + 1
                    spans = ats[n - 1:] - ats[:stop]
                    # The first document with all seeds of one part has that whole run, and is linked already.
                    kept = ((owners[:stop] == owners[n - 1:]) & (spans <= min_words - size) & (part[:stop] != part[n - 1:]))
                    zero = np.zeros(kept.sum(), np.int64)
                    columns.append((owners[:stop][kept], zero - 1, ats[:stop][kept], zero, spans[kept],
                                    hash_windows(names, n)[kept].view(np.int64)))
            rank, other, at, place, span, run = map(np.concatenate, zip(*columns, strict=True))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rank), pa.array(other), *(pa.array(x.astype(np.int32)) for x in (at, place, span)), pa.array(run)],
                ["rank", "other", "at", "other_at", "span", "run"])

    def packed_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                rank, at, span, run = (column.to_numpy() for column in batch.columns)
                yield pack(run.view(np.uint64), rank, at.astype(np.int64), span.astype(np.int64))

    @arrow_udf("array<array<array<struct<at:int,other:int>>>>")
    def chains(stretches: pa.Array) -> pa.Array:
        columns = [stretches.flatten().field(c).to_pylist() for c in range(4)]
        stops = np.cumsum(np.diff(stretches.offsets.to_numpy())).tolist()
        # Where rows, groups and chains end, and the links of all.
        rows, in_groups, in_chains, found = [0], [0], [0], []
        for start, stop in pairwise([0, *stops]):
            # Of a stretch, the ends and some places between carry a chain as far as all would.
            ends = set()
            for at, other, to, other_to in zip(*(column[start:stop] for column in columns), strict=True):
                ends |= {(at, other), (to, other_to)}
                if to - at == other_to - other:
                    ends.update((x, x - at + other) for x in range(at + -at % 16, to, 16))
            for group in overlapping([path for path in chain(ends) if len(path) > 1], 2 * min_words):
                for path in group:
                    found += path
                    in_chains.append(len(found))
                in_groups.append(len(in_chains) - 1)
            rows.append(len(in_groups) - 1)
        places = [pa.array([link[k] for link in found], pa.int32()) for k in range(2)]
        nested = pa.StructArray.from_arrays(places, ["at", "other"])
        for stops in (in_chains, in_groups, rows):
            nested = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), nested)
        return nested

    texts = (docs.select(_key(docs).alias("_key"), F.col("text").cast("binary").alias("text"))
             .join(broadcast_if_small(ranks.select("key", "rank")), F.col("_key") == F.col("key")).select("rank", "text"))
    seeds = (first_places(texts.mapInArrow(seeded, packed)).groupBy("rank")
             .agg(F.collect_list(F.struct("at", "other", "other_at")).alias("seeds")))
    parts = written(seeds.mapInArrow(collapsed, "rank bigint, other bigint, at int, other_at int, span int, run bigint"),
                    "passage-parts")
    longer = (first_places(parts.where("other = -1").select("rank", "at", "span", "run").mapInArrow(packed_runs, packed))
              .where("rank != other"))
    ends = F.struct("at", F.col("other_at").alias("other"), (F.col("at") + F.col("span")).alias("to"),
                    (F.col("other_at") + F.col("other_span")).alias("other_to"))
    links = (parts.where("other != -1").withColumn("span", F.col("span") - 1).withColumn("other_span", F.col("span"))
             .select("rank", "other", ends.alias("link")).unionByName(longer.select("rank", "other", ends.alias("link"))))
    seen = F.aggregate("links", F.lit(0), lambda total, x: total + x["to"] - x["at"] + 1)
    found = (links.groupBy("rank", "other").agg(F.collect_list("link").alias("links")).where(seen >= fewest)
             .select("rank", "other", F.posexplode(chains.asNondeterministic()("links")).alias("number", "chains")))
    others = ranks.select(F.col("rank").alias("other"), F.col("key").alias("other_key"), F.col("doc_id").alias("other_id"))
    return (found.join(ranks, "rank").join(others, "other").drop("rank", "other")
            .withColumn("id", F.xxhash64("key", "other_key", "number")))


def shared_passages(docs: DataFrame, min_words: int = 50, min_equal: float = 0.8) -> DataFrame:
    """Passages that a document shares with an earlier one (by doc_id, null first), one row each.

    Columns: doc_id, start, stop, other_id, other_start, other_stop (words from 0, stop excluded),
    equal_words and key, which names the document's row.  A passage has at least ``min_words`` words, of
    which ``min_equal`` agree; A-Z count as a-z.  Null, empty and shorter texts have none.  Repeated rows
    are one document.  Words that agree with several places close together are given with one of them.
    """
    chains = written(_chained(docs, min_words, min_equal), "passage-chains")

    def wanted(key: str, place: str, side: int) -> DataFrame:
        first = F.array_min(F.transform("chains", lambda path: path[0][place]))
        last = F.array_max(F.transform("chains", lambda path: F.element_at(path, -1)[place]))
        return chains.select(F.col(key).alias("_key"), F.struct(
            "id", F.lit(side).alias("side"), F.greatest(F.lit(0), first - min_words).alias("start"),
            (last + SEED_WORDS + min_words).alias("stop")).alias("wish"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in text_slices(batch.column(0)):
                for k, text in enumerate(texts, at):
                    hashes = hash_words(lower_words(text)).astype(np.uint32)
                    wishes = pa.RecordBatch.from_struct_array(batch.column(1).slice(k, 1).flatten())
                    # Many documents may want the same words, so they are copied in slices.
                    for begin in range(0, len(wishes), CUTS):
                        part = wishes.slice(begin, CUTS)
                        words = [hashes[start:stop].tobytes() for start, stop in
                                 zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)]
                        yield pa.RecordBatch.from_arrays([*part.columns[:3], pa.array(words, pa.binary())],
                                                         ["id", "side", "start", "words"])
                at += len(texts)

    texts = docs.select(_key(docs).alias("key"), F.col("text").cast("binary").alias("text"))
    wishes = (wanted("key", "at", 0).unionByName(wanted("other_key", "other", 1))
              .groupBy("_key").agg(F.collect_list("wish").alias("wishes")))
    cuts = (texts.join(broadcast_if_small(wishes), F.col("_key") == F.col("key")).select("text", "wishes")
            .mapInArrow(cut, "id bigint, side int, start int, words binary")
            .groupBy(F.col("id").alias("_id")).agg(*[F.max(F.when(F.col("side") == s, F.struct("start", "words"))).alias(n)
                                                     for s, n in enumerate(("one", "other"))]))

    @arrow_udf("array<struct<start:int,stop:int,other_start:int,other_stop:int,equal_words:int>>")
    def aligned(ones: pa.Array, others: pa.Array, chains: pa.Array) -> pa.Array:
        names, rows = ("start", "stop", "other_start", "other_stop", "equal_words"), []
        for one, other, paths in zip(ones, others, chains, strict=True):
            sides = [(side["start"].as_py(), np.frombuffer(side["words"].as_py(), np.uint32)) for side in (one, other)]
            found = []
            for path in paths.values:
                places = [path.values.field(name).to_pylist() for name in ("at", "other")]
                starts = [max(0, at[0] - min_words) for at in places]
                parts = [words[start - begin:at[-1] + SEED_WORDS + min_words - begin]
                         for (begin, words), start, at in zip(sides, starts, places, strict=True)]
                a, b = starts
                links = [(x - a, y - b) for x, y in zip(*places, strict=True)]
                found += [(p[0] + a, p[1] + a, p[2] + b, p[3] + b, p[4]) for p in align(*parts, links, min_words, min_equal)]
            rows.append([dict(zip(names, p, strict=True)) for p in fewest_passages(found)])
        return pa.array(rows, pa.list_(pa.struct([(name, pa.int32()) for name in names])))

    return (chains.join(cuts, F.col("id") == F.col("_id"))
            .select("doc_id", "other_id", "key", F.explode(aligned.asNondeterministic()("one", "other", "chains")).alias("p"))
            .select("doc_id", "p.start", "p.stop", "other_id", "p.other_start", "p.other_stop", "p.equal_words", "key")
            .distinct())


def cut_words(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """``text`` without the words of some spans and the white space after them."""
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    kept, at = [], 0
    for start, stop in sorted(spans):
        kept.append(text[at:max(at, starts[start])])
        at = max(at, starts[stop])
    return b"".join([*kept, text[at:]])


def drop_passages(docs: DataFrame, min_words: int = 50, min_equal: float = 0.8) -> DataFrame:
    """``docs`` with every shared passage left only where it comes first.

    All columns stay.  Documents without shared passages are unchanged; those of which no word is left go.
    """
    spans = (shared_passages(docs, min_words, min_equal).groupBy(F.col("key").alias("_key"))
             .agg(F.collect_set(F.struct("start", "stop")).alias("_spans")))

    @arrow_udf("string")
    def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([cut_words(t.as_py(), [(s["start"], s["stop"]) for s in part.as_py()]).decode()
                         for t, part in zip(texts, spans, strict=True)], pa.string())

    packed = docs.select(F.struct(*docs.columns).alias("doc"), _key(docs).alias("key"))
    joined = packed.join(broadcast_if_small(written(spans, "passage-spans")), F.col("key") == F.col("_key"), "left")
    left = without.asNondeterministic()(F.col("doc.text").cast("binary"), "_spans")
    same = joined.where("_spans is null").select("doc.*")
    cut = (joined.where("_spans is not null").select("doc", left.alias("_left"))
           .where(F.col("_left").rlike(r"[^\x20\x09-\x0D]"))
           .select(F.col("doc").withField("text", F.col("_left")).alias("doc")).select("doc.*"))
    return same.unionByName(cut)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words and more that documents share with earlier ones."""
    return shared_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("key")
