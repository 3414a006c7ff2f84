"""Shared text helpers: words, word hashes, Arrow slices and written intermediate tables.

A word is a maximal run of characters other than space and the control characters 0x09-0x0D.
``bytes.split`` uses exactly that white space and ``bytes.lower`` changes only A-Z, so texts are
handled as UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from caudal.operators.records import broadcast_if_small
from caudal.session import new_run_folder

# Python objects made from one slice of texts take about ten times its bytes.
SLICE_BYTES = 4 << 20
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def lower_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text with A-Z lower-cased; none for null."""
    return text.lower().split() if text else []


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words; shorter texts give one for all their words."""
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    count = len(hashes) - width + 1
    total = hashes[:count].copy()
    for k in range(1, width):
        total *= _STEP
        total += hashes[k:k + count]
    return mix(total + np.uint64(width))


def text_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[list]:
    """The values of a text or binary array as lists of about ``limit`` bytes at most."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(values), 0).to_numpy(zero_copy_only=False),
                     dtype=np.int64)
    start = 0
    while start < len(values):
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield values.slice(start, stop - start).to_pylist()
        start = stop


def list_array(parts: list[np.ndarray], kind: np.dtype) -> pa.Array:
    """An Arrow list array with one list per numpy array."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    values = np.concatenate(parts).astype(kind, copy=False) if parts else np.empty(0, kind)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps neither recompute it nor depend on the executors that made it, so its shuffle files are removed.
    """
    folder = new_run_folder(df.sparkSession, job)
    before = df.sparkSession.conf.get(CLEAN_UP)
    df.sparkSession.conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(folder)
    finally:
        df.sparkSession.conf.set(CLEAN_UP, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def join_texts(docs: DataFrame, key: Column, chosen: DataFrame) -> DataFrame:
    """Rows (doc, key and the columns of ``chosen``) for the documents whose key is in ``chosen``.

    ``chosen`` has a column key, unique, and rows, the number of documents with it; of these one is taken.
    While ``chosen`` is small, texts stay where they are read; only repeated rows move to find one of them.
    """
    packed = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key"))
    joined = packed.join(broadcast_if_small(chosen.withColumnRenamed("key", "_key")), F.col("key") == F.col("_key"))
    copy = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    repeated = joined.where("rows > 1").withColumn("_copy", copy).where("_copy = 1").drop("_copy")
    return joined.where("rows = 1").unionByName(repeated).drop("_key", "rows")
