"""Language-model scores of documents.

Words are scored in two steps.  A log-bilinear model gives the probability of the next *class* from
the two classes before it.  Each of the most frequent words is a class of its own; all others belong to
groups of words that occur in like company.  Within a group, a word's share of the corpus counts decides.
Both are normalised, so every word has a proper probability, new ones included.

Spark sums up the company of a word as a vector: every neighbour adds the fixed random vector of its class
(random indexing).  Words with near vectors form a group.  Words too rare to be held in memory, and new
ones, join the group whose words are spelled most like them.

The model holds a vector for each class and, for either place in the context, weights for the
dimensions.  Their products give two class-by-class matrices, so that the score of class w after u, v is
``first[u, w] + second[v, w] + bias[w]``.  The normalisers of all contexts then are one matrix product,
and scoring a text is looking up its class triples.

All training documents count: Spark counts their words and their class triples.  The table of triples is
bounded by the number of classes, not by the corpus, and the model is fitted to it on Spark's driver by
noise-contrastive estimation, where noise follows the class frequencies.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.texts import lower_words, text_slices, written

# The end of a text is a word of its own, which no text can contain.
END = b""
SMOOTHING = 0.1
# Words that every task holds in memory; the counts of the others are joined.
FREQUENT = 200_000
CLASSES = 96
GROUPS = 24
DIMENSIONS = 24
# Company of a word: so many words to either side, summed up in so many numbers.
REACH = 4
COMPANY = 16
# Spelling: hashed runs of three bytes, from so many bytes of a word.
SPELLINGS = 1 << 15
SPELLED_BYTES = 12
NOISE = 10.0


def class_counts_table(triples: np.ndarray, counts: np.ndarray, classes: int) -> np.ndarray:
    """Counts by (class two before, class before, class)."""
    return np.bincount(triples, counts, classes ** 3).reshape(classes, classes, classes)


@dataclass(frozen=True)
class LogBilinear:
    """log p(w | u, v) = first[u, w] + second[v, w] + bias[w] - norm[u, v], in natural logarithms."""

    first: np.ndarray
    second: np.ndarray
    bias: np.ndarray
    norm: np.ndarray

    @classmethod
    def of(cls, first: np.ndarray, second: np.ndarray, bias: np.ndarray) -> LogBilinear:
        tops = first.max(1, keepdims=True), second.max(1, keepdims=True)
        sums = np.exp(first - tops[0]) @ (np.exp(second - tops[1]) * np.exp(bias)).T
        return cls(first, second, bias, np.log(sums) + tops[0] + tops[1].T)

    def log_probability(self, before2: np.ndarray, before: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (self.first[before2, word] + self.second[before, word] + self.bias[word]
                - self.norm[before2, before])


def fit_log_bilinear(counts: np.ndarray, dimensions: int = DIMENSIONS, noise: float = NOISE,
                     steps: int = 150, rate: float = 0.05, seed: int = 0) -> LogBilinear:
    """Fit to ``counts[u, v, w]`` by noise-contrastive estimation.

    The model learns to tell each counted triple from ``noise`` classes drawn by frequency for the same
    context.  As counts are given, the expected gradient over all noise is taken, not a sample of it.
    """
    classes = len(counts)
    total = max(counts.sum(), 1.0)
    data = counts / total
    prior = (data.sum((0, 1)) + 1e-6) / (data.sum() + classes * 1e-6)
    drawn = noise * data.sum(2, keepdims=True) * prior
    dice = np.random.default_rng(seed)
    vectors = dice.normal(0, 0.3, (classes, dimensions))
    outputs = dice.normal(0, 0.1, (classes, dimensions))
    weights = dice.normal(0.3, 0.1, (2, dimensions))
    bias = np.log(prior)
    state = [vectors, outputs, weights, bias]
    moments = [(np.zeros_like(x), np.zeros_like(x)) for x in state]
    offset = np.log(noise * prior)
    for step in range(1, steps + 1):
        first, second = (vectors * weights[0]) @ outputs.T, (vectors * weights[1]) @ outputs.T
        is_data = 1 / (1 + np.exp(offset - bias - first[:, None] - second[None]))
        error = data - (data + drawn) * is_data
        by_first, by_second = error.sum(1), error.sum(0)
        pulled = by_first @ outputs, by_second @ outputs
        slopes = [pulled[0] * weights[0] + pulled[1] * weights[1],
                  by_first.T @ (vectors * weights[0]) + by_second.T @ (vectors * weights[1]),
                  np.stack([(vectors * pulled[0]).sum(0), (vectors * pulled[1]).sum(0)]),
                  error.sum((0, 1))]
        for x, slope, (mean, square) in zip(state, slopes, moments, strict=True):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            x += (rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9 ** step))
                  / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9))
    return LogBilinear.of((vectors * weights[0]) @ outputs.T, (vectors * weights[1]) @ outputs.T, bias)


def _documents(batches: Iterator[pa.RecordBatch], column: int
               ) -> Iterator[tuple[pa.RecordBatch, list[list[bytes]]]]:
    """Parts of record batches, each with the words and the end of its texts."""
    for batch in batches:
        at = 0
        for texts in text_slices(batch.column(column)):
            yield batch.slice(at, len(texts)), [[*lower_words(t), END] for t in texts]
            at += len(texts)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over a table with one binary text column; the empty word counts the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for _, documents in _documents(batches, 0):
            for words in documents:
                counts.update(words)
            if len(counts) > FREQUENT:
                yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()),
                                                  pa.array(counts.values(), pa.int64())], ["word", "n"])
                counts.clear()
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()),
                                          pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, limit: int) -> tuple[list[bytes], np.ndarray]:
    """At most ``limit`` of the most frequent words with their counts, highest first.

    Words that share the count at the limit stay out together.
    """
    allowed, least = limit, 1
    # One row per distinct count: their number grows at most as the root of the corpus.
    for row in counts.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        allowed -= row["count"]
        if allowed < 0:
            least = row["n"] + 1
            break
    table = counts.where(F.col("n") >= least).toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    return table.column("word").to_pylist(), table.column("n").to_numpy()


def ranks_of(words: list[bytes], rank: dict[bytes, int]) -> np.ndarray:
    return np.fromiter(map(rank.get, words, repeat(len(rank))), np.int64, len(words))


class Spelling:
    """Places words in groups by their runs of three bytes (naive Bayes)."""

    def __init__(self, words: list[bytes], groups: np.ndarray, count: int) -> None:
        self.prior = np.log(np.bincount(groups, minlength=count) + SMOOTHING).astype(np.float32)
        seen = np.zeros(SPELLINGS * count)
        for at in range(0, len(words), 10_000):
            for runs in self._runs(words[at:at + 10_000]):
                seen += np.bincount(runs * count + groups[at:at + 10_000], minlength=len(seen))
        seen = seen.reshape(SPELLINGS, count) + SMOOTHING
        self.table = np.log(seen / seen.sum(0)).astype(np.float32)
        self.table[0] = 0

    @staticmethod
    def _runs(words: list[bytes]) -> np.ndarray:
        """The hashed runs around each byte, one row per place in the words; 0 stands behind their ends."""
        text = np.zeros((SPELLED_BYTES + 2, len(words)), np.int32)
        text[1:-1] = np.array(words, f"S{SPELLED_BYTES}").view(np.uint8).reshape(len(words), SPELLED_BYTES).T
        runs = (text[:-2] * 4_099 + text[1:-1] * 257 + text[2:] * 8_191) % (SPELLINGS - 1) + 1
        return np.where(text[1:-1] > 0, runs, 0)

    def groups(self, words: list[bytes]) -> np.ndarray:
        found = [np.empty(0, np.int64)]
        for at in range(0, len(words), 5_000):
            part = words[at:at + 5_000]
            total = np.tile(self.prior, (len(part), 1))
            for runs in self._runs(part):
                total += self.table.take(runs, 0)
            found.append(total.argmax(1))
        return np.concatenate(found)


class Codes:
    """Numbers for frequent words (their rank) and the classes of all words.

    The first classes are the groups; then follow the words that are classes of their own, by rank.
    """

    def __init__(self, words: list[bytes], classes: int, groups: np.ndarray, count: int) -> None:
        self.rank = {w: k for k, w in enumerate(words)}
        self.own = min(classes - 1, len(words))
        self.groups, self.classes = count, count + self.own
        self.by_rank = np.concatenate([np.arange(count, self.classes), groups, [0]])
        self.spelling = Spelling(words[self.own:], groups, count)
        self.end = int(self.classes_of([END], self.ranks([END]))[0])

    def ranks(self, words: list[bytes]) -> np.ndarray:
        """The ranks of some words; that of words not held is len(rank)."""
        return ranks_of(words, self.rank)

    def classes_of(self, words: list[bytes], ranks: np.ndarray) -> np.ndarray:
        found = self.by_rank[ranks]
        rare = np.flatnonzero(ranks == len(self.rank))
        found[rare] = self.spelling.groups([words[k] for k in rare.tolist()])
        return found

    def triples(self, words: list[bytes], ranks: np.ndarray, starts: np.ndarray
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The classes two before, before and at each word; an end stands before each text."""
        word = self.classes_of(words, ranks)
        before, before2 = np.roll(word, 1), np.roll(word, 2)
        before[starts] = before2[starts] = self.end
        seconds = starts + 1
        before2[seconds[seconds < len(word)]] = self.end
        return before2, before, word


def _starts(documents: list[list[bytes]]) -> np.ndarray:
    return np.cumsum([0, *map(len, documents[:-1])])


def company_vectors(texts: DataFrame, words: list[bytes], sizes: np.ndarray, own: int) -> np.ndarray:
    """One vector for each of ``words``: the mean over its neighbours among the ``own`` most frequent words.

    Those ``own`` words themselves need none; theirs are zero.
    """
    shared = texts.sparkSession.sparkContext.broadcast(words)
    # Rare neighbours tell more than frequent ones.
    signs = np.random.default_rng(0).choice([-1.0, 1.0], (own, COMPANY))
    marks = np.vstack([signs / np.sqrt(sizes[:own, None] / max(sizes.sum(), 1)), np.zeros(COMPANY)]).copy("F")
    names = [f"x{k}" for k in range(COMPANY)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank = {w: k for k, w in enumerate(shared.value)}
        other = len(rank)
        total = np.zeros((COMPANY, other))
        for _, documents in _documents(batches, 0):
            ranks = ranks_of(list(chain.from_iterable(documents)), rank)
            starts, lengths = _starts(documents), [len(d) for d in documents]
            places = np.flatnonzero((ranks >= own) & (ranks < other))
            left = np.maximum(places - REACH, np.repeat(starts, lengths)[places])
            right = np.minimum(places + REACH + 1, np.repeat(starts + lengths, lengths)[places])
            near, grouped = np.minimum(ranks, own), ranks[places]
            sums = np.zeros(len(ranks) + 1)
            for mark, company in zip(marks.T, total, strict=True):
                np.cumsum(mark.take(near), out=sums[1:])
                company += np.bincount(grouped, sums.take(right) - sums.take(left), other)
        found = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)),
                                          *(pa.array(x[found].astype(np.float32)) for x in total)], ["rank", *names])

    table = (texts.mapInArrow(summed, "rank int, " + ", ".join(f"{x} float" for x in names))
             .groupBy("rank").agg(*(F.sum(x).cast("float").alias(x) for x in names)).toArrow())
    vectors = np.zeros((len(words), COMPANY))
    vectors[table.column("rank").to_numpy()] = np.stack([table.column(x).to_numpy() for x in names], 1)
    return vectors / sizes[:, None]


def group_words(vectors: np.ndarray, sizes: np.ndarray, count: int, rounds: int = 20) -> np.ndarray:
    """The group of each word: k-means over the vectors, where a word weighs as much as it occurs."""
    if not len(vectors):
        return np.empty(0, np.int64)
    # Sums from different tasks arrive in any order; rounding keeps their last bits from deciding.
    vectors = np.round(vectors, 3)
    dice, far = np.random.default_rng(0), np.full(len(vectors), np.inf)
    centres = vectors[:1]
    while len(centres) < count:
        far = np.minimum(far, ((vectors - centres[-1]) ** 2).sum(1))
        if not far.any():
            break
        centres = np.vstack([centres, vectors[dice.choice(len(vectors), p=far * sizes / (far * sizes).sum())]])
    for _ in range(rounds):
        groups = ((centres ** 2).sum(1) - 2 * vectors @ centres.T).argmin(1)
        mass = np.bincount(groups, sizes, len(centres))
        sums = np.stack([np.bincount(groups, sizes * x, len(centres)) for x in vectors.T], 1)
        centres = np.where(mass[:, None] > 0, sums / np.maximum(mass, 1)[:, None], centres)
    return groups


def count_triples(texts: DataFrame, shared: Broadcast[Codes]) -> np.ndarray:
    """How often each class follows each two others, over a table with one binary text column."""
    classes = shared.value.classes

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = shared.value, np.zeros(classes ** 3, np.int64)
        for _, documents in _documents(batches, 0):
            words = list(chain.from_iterable(documents))
            u, v, w = codes.triples(words, codes.ranks(words), _starts(documents))
            total += np.bincount((u * classes + v) * classes + w, minlength=classes ** 3)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array(total[found])],
                                         ["triple", "n"])

    table = (texts.mapInArrow(counted, "triple int, n bigint").groupBy("triple").agg(F.sum("n").alias("n"))
             .toArrow())
    return class_counts_table(table.column("triple").to_numpy(), table.column("n").to_numpy(), classes)


def group_masses(rare: DataFrame, sizes: np.ndarray, shared: Broadcast[Codes]) -> np.ndarray:
    """The smoothed number of words in each group, one new word included; ``rare`` has those not held."""
    codes = shared.value
    held = codes.by_rank[codes.own:-1]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, total = shared.value, np.zeros((2, shared.value.groups))
        for batch in batches:
            groups = codes.spelling.groups(batch.column(0).to_pylist())
            total += [np.bincount(groups, batch.column(1).to_numpy(), codes.groups),
                      np.bincount(groups, minlength=codes.groups)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(codes.groups)), *map(pa.array, total.astype(np.int64))],
                                         ["group", "n", "words"])

    total = np.stack([np.bincount(held, sizes[codes.own:], codes.groups), np.bincount(held, minlength=codes.groups)])
    for r in (rare.mapInArrow(counted, "group bigint, n bigint, words bigint")
              .groupBy("group").agg(F.sum("n"), F.sum("words")).collect()):
        total[:, r[0]] += r[1:]
    return total[0] + SMOOTHING * (total[1] + 1)


def score_documents(docs: DataFrame, held_out: Column, classes: int = CLASSES,
                    frequent: int = FREQUENT, groups: int = GROUPS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the base-10 logarithms of its probability.

    Columns: doc_id, held_out, n_tokens (words and one end), n_known (found in training texts),
    train_tokens, base_score (smoothed word frequencies) and score (the model).  Rows that are
    ``held_out`` are scored but not learned from.  A null or empty text is just its end.  With nothing
    to learn from, every word is equally new.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col("text").cast("binary").alias("text"))
    training = texts.where(~F.col("held_out")).select("text")
    counts = written(count_words(training), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, sizes = frequent_words(counts, frequent)
    rare = (counts.where(F.col("n") < int(sizes[-1])) if len(sizes) else counts).select("word", "n")
    own = min(classes - 1, len(words))
    vectors = company_vectors(training, words, sizes, own)[own:]
    shared_codes = spark.sparkContext.broadcast(
        Codes(words, classes, group_words(vectors, sizes[own:], groups), groups))
    model = fit_log_bilinear(count_triples(training, shared_codes))

    all_mass = tokens + SMOOTHING * (distinct + 1)
    # A word that is a class of its own has no share to take.
    share = np.append(np.log10(group_masses(rare, sizes, shared_codes)), np.zeros(own))
    shared = spark.sparkContext.broadcast((np.log10(np.append(sizes, 1) + SMOOTHING), share, model))
    schema = ("doc_id " + docs.schema["doc_id"].dataType.simpleString() + ", held_out boolean, row bigint, word binary, "
              "times bigint, n_tokens bigint, n_known bigint, base double, score double")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, (logs, share, model) = shared_codes.value, shared.value
        other = len(codes.rank)
        for batch, documents in _documents(batches, 3):
            flat = list(chain.from_iterable(documents))
            ranks, starts = codes.ranks(flat), _starts(documents)
            u, v, w = codes.triples(flat, ranks, starts)
            rare = ranks == other
            logs_here = np.where(rare, 0.0, logs[ranks])
            base = np.add.reduceat(logs_here - math.log10(all_mass), starts)
            score = np.add.reduceat(model.log_probability(u, v, w) / math.log(10)
                                    + np.where(w < codes.groups, logs_here - share[w], 0.0), starts)
            lengths = np.diff(np.append(starts, len(ranks)))
            known = lengths - np.add.reduceat(rare.astype(np.int64), starts)
            # A document's own row has a word that no text can contain, so that these rows spread.
            rows = [(k, b" %d" % row, 0) for k, row in enumerate(batch.column(2).to_pylist())]
            places = np.flatnonzero(rare)
            owners = np.searchsorted(starts, places, "right") - 1
            rows += [(k, word, n) for (k, word), n in
                     Counter(zip(owners.tolist(), map(flat.__getitem__, places.tolist()), strict=True)).items()]
            of = pa.array([r[0] for r in rows], pa.int64())
            own = np.arange(len(rows)) < len(documents)
            figures = [pa.array(np.where(own, x[of.to_numpy()], 0)) for x in (lengths, known, base, score)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(of), batch.column(1).take(of), batch.column(2).take(of),
                 pa.array([r[1] for r in rows], pa.binary()), pa.array([r[2] for r in rows], pa.int64()), *figures],
                ["doc_id", "held_out", "row", "word", "times", "n_tokens", "n_known", "base", "score"])

    numbered = texts.select("doc_id", "held_out", F.monotonically_increasing_id().alias("row"), "text")
    rows = numbered.mapInArrow(scored, schema)
    rare = rare.select(F.col("word").alias("_word"), F.col("n").alias("_n"))
    log = F.col("times") * F.log10(F.coalesce(F.col("_n"), F.lit(0)) + SMOOTHING)
    return (rows.join(rare, F.col("word") == F.col("_word"), "left")
            .groupBy("row").agg(
                F.first("doc_id").alias("doc_id"), F.first("held_out").alias("held_out"),
                F.sum("n_tokens").alias("n_tokens"),
                F.sum(F.col("n_known") + F.when(F.col("_n").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
                F.lit(tokens).cast("bigint").alias("train_tokens"),
                F.sum(F.col("base") + log).alias("base_score"),
                F.sum(F.col("score") + log).alias("score"))
            .drop("row"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0)
