"""Benchmark texts inside training documents, found with a positional index.

The index stores where every term stands in every document.  A window of a benchmark item is looked up from its
rarest term in the shard: its places, less the term's offset, are possible starts, and the next rarest terms'
places strike out the others.  With ``slack``, other words may stand between those of a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caudal.llm.postings import SHARD_TERMS, Shard, build_index, query_terms, search_index
from caudal.llm.texts import written

WINDOW = 10


def positional_index(docs: DataFrame, shard_terms: int = SHARD_TERMS) -> DataFrame:
    """The places of every term of ``docs`` (doc_id, text), written once."""

    def encode(shard: Shard) -> list[pa.Array]:
        return [pa.ListArray.from_arrays(pa.array(shard.bounds), pa.array(shard.places))]

    return written(build_index(docs, encode, "places array<int>", shard_terms), "positional-index")


def exact_starts(lists: list[np.ndarray]) -> np.ndarray:
    """Where the terms with these places stand one after the other: the places of the first."""
    order = np.argsort([len(places) for places in lists], kind="stable").tolist()
    starts = lists[order[0]] - order[0]
    for offset in order[1:]:
        if not len(starts):
            break
        places = lists[offset]
        found = np.searchsorted(places, starts + offset)
        found[found == len(places)] = 0
        starts = starts[places[found] == starts + offset]
    return starts


def near_spans(lists: list[np.ndarray], slack: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last places of stretches that hold the terms in order with at most ``slack`` other words between.

    From every place of the rarest term, the nearest place of each next term outwards gives the shortest stretch.
    """
    rarest = int(np.argmin([len(places) for places in lists]))
    low = high = lists[rarest]
    for places in lists[rarest + 1:]:
        found = np.searchsorted(places, high, "right")
        kept = found < len(places)
        low, high = low[kept], places[found[kept]]
    for places in lists[:rarest][::-1]:
        found = np.searchsorted(places, low) - 1
        kept = found >= 0
        low, high = places[found[kept]], high[kept]
    kept = high - low < len(lists) + slack
    return low[kept], high[kept]


def _joined(low: np.ndarray, high: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans with those that touch or overlap in one document made one."""
    order = np.argsort(low, kind="stable")
    low, high, docs = low[order], np.maximum.accumulate(high[order]), docs[order]
    new = np.concatenate([[True], (low[1:] > high[:-1] + 1) | (docs[1:] != docs[:-1])])
    last = np.concatenate([new[1:], [True]])
    return low[new], high[last], docs[new]


def find_passages(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where windows of ``items`` (item_id, text) occur: shard, doc, item_id, first, last.

    ``doc`` numbers the documents of a shard, ``first`` and ``last`` the terms of a document, both from 0.  A
    window is ``window`` consecutive terms; an item with fewer is one window.  Overlapping occurrences are one row.
    """

    def search(key: tuple, postings: pa.Table, shard: pa.Table) -> pa.Table:
        places = postings["places"].combine_chunks()
        bounds, values = places.offsets.to_numpy(), places.values.to_numpy()
        listed = {term: values[bounds[i]:bounds[i + 1]] for i, term in enumerate(postings["term"].to_pylist())}
        out = {"item_id": [], "first": [], "last": [], "doc": []}
        for queries, lengths in zip(shard["queries"].to_pylist(), shard["lengths"].to_pylist(), strict=True):
            starts = np.concatenate([[0], np.cumsum(lengths)])
            for query in queries:
                lists = [listed.get(term) for term in query["terms"]]
                width = min(window, len(lists))
                spans = []
                for at in range(len(lists) - width + 1):
                    part = lists[at:at + width]
                    if all(places is not None for places in part):
                        if slack:
                            spans.append(near_spans(part, slack))
                        else:
                            first = exact_starts(part)
                            spans.append((first, first + width - 1))
                if not spans:
                    continue
                low, high = (np.concatenate(ends) for ends in zip(*spans))
                docs = np.searchsorted(starts, low, "right") - 1
                inside = (low >= 0) & (high < starts[docs + 1])
                if inside.any():
                    low, high, docs = _joined(low[inside], high[inside], docs[inside])
                    out["item_id"] += [query["item_id"]] * len(low)
                    out["first"].append(low - starts[docs])
                    out["last"].append(high - starts[docs])
                    out["doc"].append(docs)
        count = len(out["item_id"])
        columns = [pa.array(np.concatenate([np.empty(0, np.int64), *out[name]]).astype(np.int64))
                   for name in ("doc", "first", "last")]
        return pa.table([pa.array([key[0].as_py()] * count, pa.int64()), columns[0],
                         pa.array(out["item_id"], pa.string()), *columns[1:]],
                        names=["shard", "doc", "item_id", "first", "last"])

    found = search_index(index, query_terms(items), search,
                         "shard bigint, doc bigint, item_id string, first bigint, last bigint")
    return found.withColumn("item_id", F.col("item_id").cast(items.schema["item_id"].dataType))


def contaminated_documents(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = 0,
                           shard_terms: int = SHARD_TERMS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_words, n_hit (words inside any passage of an item) and items
    (the ids of those items, in the order of strings).

    Null and empty texts have no words and hold nothing; items without words or id are found nowhere.  Repeated
    documents are a row each, also without an id; repeated items count once.
    """
    index = positional_index(docs, shard_terms)
    passages = written(find_passages(index, items, window, slack), "contaminated-passages")
    # Of a passage only the words after all earlier ones are new.
    before = Window.partitionBy("shard", "doc").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("last").over(before), F.lit(-1))
    hits = (passages.withColumn("new", F.greatest(F.lit(0), F.col("last") - F.greatest("first", reached + 1) + 1))
            .groupBy("shard", "doc").agg(F.sum("new").alias("n_hit"),
                                         F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")))
    every = (index.where("term is null").select("shard", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("doc", "row"))
             .select("shard", F.col("doc").cast("bigint").alias("doc"), "row.*"))
    return (every.join(hits, ["shard", "doc"], "left")
            .select(F.col("doc_ids").alias("doc_id"), F.col("lengths").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that stand in benchmark items, and a digest of those items."""
    found = contaminated_documents(spark.read.parquet(f"{folder}/documents.parquet"),
                                   spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
