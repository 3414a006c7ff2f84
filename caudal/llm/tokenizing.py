"""Token counts, encoding and decoding with files of the tokenizers library, for texts of any length.

Both jobs rest on one fact about tokenizers that split a text before they merge: a piece's tokens
depend on nothing outside it.  ``Encoder`` keeps the tokens of *units*, a word with the white space
before it, so a word that comes again is not merged again.  Units are used only where a split is
certain between a word and the white space after it; other texts are encoded whole.

``count_tokens`` cuts huge documents into overlapping chunks.  Two neighbours are spliced at a split
that both encodings have inside the overlap.  The library splits from left to right, so from such a
place on, the left chunk's encoding equals the right one's and that of the whole text; the right
chunk had everything after it.  If an overlap has no such place, it is doubled.

``encode_documents`` cuts texts where a rolling hash of the last characters says so.  Copies and
shared passages are therefore cut alike, and each distinct chunk is encoded once per Python worker.
A cut may fall inside a word, so the text around every join is encoded again, from the last white
space before it to the first one after it, where both sides agree with the whole.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer, processors
from xxhash import xxh3_128_digest

from caudal.llm.texts import list_array, text_slices

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512
# Kept units and chunks per Python worker; beyond that the memory starts anew.
MAX_UNITS = 1_000_000
MAX_CHUNK_BYTES = 48 << 20
# Characters that the rolling hash sees, and the mean distance between its cuts.
HASH_CHARS = 8
MEAN_CHUNK = 512
UNIT = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")
RARE_WHITE = re.compile(r"[\x0b\x0c\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
PROBE = "it's  a test,\n\nof 12 units\t\t (x) \n y"


def load_tokenizer(path: str) -> Tokenizer:
    """A tokenizer without truncation or padding whose offsets cover white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


class Encoder:
    """Encodes texts as the library does, with the units it has seen kept in memory."""

    def __init__(self, path: str) -> None:
        self.tokenizer = load_tokenizer(path)
        self.tokens = {k: token for token, k in self.tokenizer.get_vocab(with_added_tokens=True).items()}
        self.units: dict[str, bytes] = {}
        self.chunks: dict[bytes, tuple[str, bytes, str]] = {}
        self.chunk_bytes = 0
        self.by_unit = self._library(PROBE) == b"".join(map(self._library, UNIT.findall(PROBE)))

    def _library(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32).tobytes()

    def splits_at_white_space(self, text: str) -> bool:
        """Whether units are safe: only common white space, which the split patterns treat alike."""
        return self.by_unit and (text.isascii() and text.isprintable() or not RARE_WHITE.search(text))

    def parts(self, text: str) -> list[bytes]:
        """The tokens of a text as parts that hold int32 ids."""
        if not text:
            return []
        if not self.splits_at_white_space(text):
            return [self._library(text)]
        return self._of_units(UNIT.findall(text))

    def _of_units(self, units: list[str]) -> list[bytes]:
        try:
            return list(map(self.units.__getitem__, units))
        except KeyError:
            pass
        if len(self.units) > MAX_UNITS:
            self.units.clear()
        new = list({u for u in units if u not in self.units})
        for unit, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False),
                               strict=True):
            self.units[unit] = np.array(found.ids, np.int32).tobytes()
        return list(map(self.units.__getitem__, units))

    # Huge documents -----------------------------------------------------------------------------

    def _chunk(self, text: str, start: int, stop: int) -> tuple[np.ndarray, dict[int, int]]:
        """The ids of a chunk, and each place where the library split it with the tokens before it."""
        found = self.tokenizer.encode(text[start:stop], add_special_tokens=False)
        splits, last = {}, object()
        for k, (word, (at, _)) in enumerate(zip(found.word_ids, found.offsets, strict=True)):
            if word is None or word != last:
                splits.setdefault(start + at, k)
            last = word
        return np.array(found.ids, np.int32), splits

    def huge(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
        """The ids of a text that is encoded in overlapping chunks."""
        parts: list[np.ndarray] = []
        stop = min(chunk, len(text))
        ids, splits = self._chunk(text, 0, stop)
        begin = 0
        while stop < len(text):
            width = min(overlap, stop)
            while True:
                start = stop - width
                end = min(stop + chunk, len(text))
                after, after_splits = self._chunk(text, start, end)
                # The outer quarters may still feel the cuts through the text.
                margin = width // 4
                common = [p for p in after_splits
                          if start + margin <= p <= stop - margin and splits.get(p, -1) >= begin]
                if common or start == 0:
                    break
                width = min(2 * width, stop)
            if common:
                at = min(common, key=lambda p: abs(2 * p - start - stop))
                parts.append(ids[begin:splits[at]])
                begin = after_splits[at]
            else:
                # The overlap is all the text so far: nothing before it is needed.
                parts, begin = [], 0
            ids, splits, stop = after, after_splits, end
        return np.concatenate([*parts, ids[begin:]])

    def count(self, text: str | None, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> int:
        if not text:
            return 0
        if len(text) > chunk:
            return len(self.huge(text, chunk, overlap))
        return sum(map(len, self.parts(text))) // 4

    # Shared chunks ------------------------------------------------------------------------------

    def _content_chunk(self, text: str) -> tuple[str, bytes, str]:
        """A chunk's open start, the ids of its inner units, and its open end."""
        key = xxh3_128_digest(text.encode())
        if (found := self.chunks.get(key)) is None:
            units = UNIT.findall(text)
            # White space at the end belongs to a word of the next chunk.
            found = (text, b"", "") if len(units) < 3 else (
                units[0], b"".join(self._of_units(units[1:-1])), units[-1])
            if self.chunk_bytes > MAX_CHUNK_BYTES:
                self.chunks.clear()
                self.chunk_bytes = 0
            self.chunks[key] = found
            self.chunk_bytes += 250 + len(found[1])
        return found

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text, as the library gives them for the whole."""
        if not text:
            return np.empty(0, np.int32)
        if not self.splits_at_white_space(text):
            return np.frombuffer(self._library(text), np.int32)
        parts: list[bytes] = []
        join, start = "", 0
        for cut in [*content_cuts(text), len(text)]:
            head, inner, tail = self._content_chunk(text[start:cut])
            join += head
            if tail:
                parts += self._of_units(UNIT.findall(join))
                parts.append(inner)
                join = tail
            start = cut
        return np.frombuffer(b"".join(parts + self._of_units(UNIT.findall(join))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, special tokens included, as the library gives it."""
        if self.tokenizer.decoder is None:
            # Without a decoder the library puts spaces between the tokens.
            return " ".join(map(self.tokens.__getitem__, ids.tolist()))
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)


def content_cuts(text: str) -> list[int]:
    """Places to cut, each decided by the ``HASH_CHARS`` characters before it."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    count = len(codes) - HASH_CHARS + 1
    if count < 2:
        return []
    rolled = np.zeros(count, np.uint32)
    for k in range(HASH_CHARS):
        rolled = rolled * np.uint32(0x01000193) + codes[k:k + count]
    rolled = (rolled ^ (rolled >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    cuts = np.flatnonzero(rolled >> np.uint32(8) < np.uint32((1 << 24) // MEAN_CHUNK)) + HASH_CHARS
    return cuts[cuts < len(codes)].tolist()


_encoders: dict[str, Encoder] = {}


def _encoder(name: str) -> Encoder:
    """This Python worker's encoder for a file that was sent to the executors."""
    if name not in _encoders:
        _encoders[name] = Encoder(SparkFiles.get(name))
    return _encoders[name]


def send_tokenizer(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file to all executors; gives the name to load it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 512, chunk: int = CHUNK_CHARS,
                 overlap: int = OVERLAP_CHARS) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens and over_limit.

    Null and empty texts have no tokens.  Special tokens inside a text count as the library's
    default has it: one token each.
    """
    name = send_tokenizer(docs.sparkSession, path)

    @arrow_udf("bigint")
    def counted(texts: pa.Array) -> pa.Array:
        encoder = _encoder(name)
        return pa.array([encoder.count(t, chunk, overlap) for part in text_slices(texts) for t in part],
                        pa.int64())

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                        counted.asNondeterministic()("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))


def encoded(docs: DataFrame, text: Column, path: str) -> Column:
    """The struct (ids, decoded) of a text column; both are empty for null."""
    name = send_tokenizer(docs.sparkSession, path)

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def codes(texts: pa.Array) -> pa.Array:
        encoder = _encoder(name)
        ids = [encoder.encode(t) for part in text_slices(texts) for t in part]
        decoded = [encoder.decode(x) for x in ids]
        return pa.StructArray.from_arrays([list_array(ids, np.int32), pa.array(decoded, pa.string())],
                                          ["ids", "decoded"])

    return codes.asNondeterministic()(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` plus input_ids and decoded_text, the library's encoding and its decoding.

    Null and empty texts give no ids.  Columns of these names are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("input_ids", "decoded_text")]
    packed = docs.select(F.struct(*[docs[c] for c in kept]).alias("doc"),
                         encoded(docs, docs["text"], path).alias("code"))
    return packed.select("doc.*", F.col("code.ids").alias("input_ids"),
                         F.col("code.decoded").alias("decoded_text"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, by the byte-level vocabulary in TOKENIZER_DIR."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's ids and decoded text, by the word-end vocabulary in TOKENIZER_DIR."""
    docs = encode_documents(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = F.concat_ws(" ", F.col("input_ids").cast("array<string>"))
    return docs.select("doc_id", F.size("input_ids").cast("bigint").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded_text", 256).alias("decoded_sha256"))
