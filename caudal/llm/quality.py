"""Quality rules whose cutoffs keep good documents with a stated guarantee.

Each rule is a measure that is high for bad text, such as symbols per word.  One strictness cuts
all rules of a stratum (the language), and labelled documents decide it: levels are tried from the
loosest to the strictest, and each must pass an exact binomial test that a good document exceeds
any rule with a probability below ``false_rejection``.  Trying stops at the first failure, so the
order itself protects against trying many levels; the tests of all strata share ``error_rate`` by
Bonferroni's correction.  The rules then reject at most ``false_rejection`` of the good documents
of every stratum, except with probability ``error_rate``.

In a stratum whose labels certify no level, only the base rules reject.  Null is a stratum of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caudal.llm.texts import text_slices, written

SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"
WINDOW = 5
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
            "n_capital_words", "n_exclamations")
# The rules: a count and what it is divided by.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeats": ("n_repeat_words", "n_words"),
    "same_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capital_words", "n_words"),
    "exclamations": ("n_exclamations", "n_words"),
}
# Levels to try, loosest first, down to no bad share at all: the labels decide where to stop.
LEVELS = (*(round(float(x), 4) for x in np.geomspace(2.0, 0.005, 120)), 0.0)


def _repeated(words: list[bytes]) -> int:
    """Words that lie in a window of five words found at least twice in the text."""
    count = len(words) - WINDOW + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(count, np.uint64)
    for k in range(WINDOW):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + (hashes[k:k + count] >> np.uint64(1))
        windows ^= windows >> np.uint64(31)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    steps = np.zeros(len(words) + 1, np.int64)
    found = np.zeros(count, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    steps[:count] += found
    steps[WINDOW:] -= found
    return int((np.cumsum(steps[:-1]) > 0).sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; zeros for null."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode()
    words = raw.split()
    lines = [x for x in raw.split(b"\n") if x.strip()]
    return (len(words), len(text) - sum(map(text.count, WHITE)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), _repeated(words), len(lines),
            sum(map(str.isupper, text.split())), text.count("!"))


def measures(text: Column) -> Column:
    """The ``MEASURES`` of a text column, as a struct."""
    kind = "struct<" + ",".join(f"{m}:bigint" for m in MEASURES) + ">"

    @arrow_udf(kind)
    def measured(texts: pa.Array) -> pa.Array:
        rows = [measure(t) for part in text_slices(texts) for t in part]
        table = np.array(rows, np.int64).reshape(len(rows), len(MEASURES))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], list(MEASURES))

    # Otherwise a filter on the measures would compute them again.
    return measured.asNondeterministic()(text)


def binomial_cdf(k: int, n: int, p: float) -> float:
    """The probability of at most ``k`` hits in ``n`` draws that hit with probability ``p``."""
    if k >= n:
        return 1.0
    j = np.arange(1, k + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - j + 1) / j))])
    logs += np.arange(k + 1) * math.log(p) + (n - np.arange(k + 1)) * math.log1p(-p)
    top = logs.max()
    return min(1.0, math.exp(top) * float(np.exp(logs - top).sum()))


def badness(measured: str) -> Column:
    """The highest of a document's rules."""
    return F.greatest(*[F.coalesce(F.try_divide(F.col(f"{measured}.{top}"), F.col(f"{measured}.{base}")),
                                   F.lit(0.0)) for top, base in RULES.values()])


def certify_cutoffs(good: DataFrame, false_rejection: float = 0.02,
                    error_rate: float = 0.05) -> dict[str | None, float]:
    """The largest badness that each stratum of ``good`` keeps; infinite where no level is certified.

    ``good`` has one row (stratum, badness) per document labelled as good.

    Only counts per stratum and level reach the driver.
    """
    levels = F.array(*map(F.lit, LEVELS))
    exceeded = F.size(F.filter(levels, lambda level: F.col("badness") > level))
    over: dict[str | None, np.ndarray] = {}
    for row in good.groupBy("stratum", exceeded.alias("exceeded")).count().collect():
        # A document that exceeds the strictest m levels adds to the counts of those.
        counts = over.setdefault(row["stratum"], np.zeros(len(LEVELS) + 1, np.int64))
        counts[len(LEVELS) - row["exceeded"]:] += row["count"]
    tests = error_rate / max(1, len(over))

    def certified(counts: np.ndarray) -> float:
        found = math.inf
        for level, hits in zip(LEVELS, counts, strict=False):
            if binomial_cdf(int(hits), int(counts[-1]), false_rejection) > tests:
                break
            found = level
        return found

    return {stratum: certified(counts) for stratum, counts in over.items()}


def base_failed(measured: str) -> Column:
    """Under ten words, or more than a fifth of them in repeated windows."""
    words = F.col(f"{measured}.n_words")
    return (words < 10) | (100 * F.col(f"{measured}.n_repeat_words") > 20 * words)


def passes(measured: str, stratum: Column, cutoffs: dict[str | None, float]) -> Column:
    """Whether a document fails no base rule and no rule of its stratum."""
    limit = F.lit(math.inf)
    named = [F.lit(x) for name, cutoff in cutoffs.items() if name is not None for x in (name, cutoff)]
    if named:
        limit = F.coalesce(F.try_element_at(F.create_map(*named), F.coalesce(stratum, F.lit(""))), limit)
    limit = F.when(stratum.isNull(), F.lit(cutoffs.get(None, math.inf))).otherwise(limit)
    return ~base_failed(measured) & (badness(measured) <= limit)


def _labelled_good(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Good documents that the base rules leave, with their badness."""
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    return (measured.join(good, F.col("doc_id") == F.col("_good")).where(~base_failed("measured"))
            .select("stratum", badness("measured").alias("badness")))


def judge_documents(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.02,
                    error_rate: float = 0.05) -> DataFrame:
    """One row per document: doc_id, its measures, base_failed and kept.

    ``docs`` needs doc_id, text and lang; ``labels`` doc_id and quality (1: good).  Null and empty
    texts have no words and fail.  Repeated rows are judged each; a null id is judged but matches
    no label.  Without labels only the base rules decide.
    """
    measured = written(docs.select("doc_id", F.col("lang").alias("stratum"),
                                   measures(F.col("text")).alias("measured")), "quality")
    cutoffs = certify_cutoffs(_labelled_good(measured, labels), false_rejection, error_rate)
    return measured.select("doc_id", "measured.*", base_failed("measured").alias("base_failed"),
                           passes("measured", F.col("stratum"), cutoffs).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, false_rejection: float = 0.02,
              error_rate: float = 0.05) -> DataFrame:
    """The documents that pass, with all their columns.

    Texts are measured twice, once for the cutoffs and once to filter, so they never move.
    """
    measured = docs.select("doc_id", F.col("lang").alias("stratum"),
                           measures(F.col("text")).alias("measured"))
    cutoffs = certify_cutoffs(_labelled_good(measured, labels), false_rejection, error_rate)
    packed = docs.select(F.struct(*docs.columns).alias("doc"), measures(F.col("text")).alias("measured"))
    return packed.where(passes("measured", F.col("doc.lang"), cutoffs)).select("doc.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measures and verdict, from the tables documents and labels of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return judge_documents(docs, labels)
