"""Mixing documents of many sources to target weights, in blocks of equal length.

1. Each source's target is its share of the mix by weight, at most ``max_repeats`` times its own
   words; what a source cannot give is shared again among the others by weight.
2. The words of the mix go to the sources by Sainte-Lague's rule: a source with v votes (its target)
   claims seats (words) with the quotients v, v/3, v/5, ..., and the highest quotients win.
3. The documents of each source fall by a hash into shards of bounded size, as few as its words need.
   Shards get the source's words in proportion, and each passes its rounding on to the next.
4. In a shard, the source's words lie on a line that is cut into equal blocks.  Its quota takes every
   block once or more, then the rest by a seeded order of blocks, of which the last is taken in part.

So every source reaches its target to the word.  A seed fixes the mix: neither partitions nor the order
of rows matter.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from caudal.llm.texts import join_texts, written

BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    """Words of a text column; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, total_share: float, max_repeats: float) -> DataFrame:
    """``sizes`` (source, weight, size) plus the target of each source.

    A source is full when its limit divided by its weight is at most the level that the remaining
    words give the remaining weights.  In order of that ratio, the full ones come first, so running
    sums over the sources, one row each, find the level.
    """
    limit = max_repeats * F.col("size")
    earlier = Window.orderBy("_ratio", "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = (sizes.withColumn("_ratio", limit / F.col("weight"))
              .withColumn("_left", total_share * F.sum("size").over(everything)
                          - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)))
              .withColumn("_weights", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0)))
              .withColumn("_open", F.col("_ratio") * F.col("_weights") > F.col("_left")))
    first_open = F.min(F.when(F.col("_open"), F.struct(
        "_ratio", "source", (F.col("_left") / F.col("_weights")).alias("level")))).over(everything)
    return (levels.withColumn("_level", first_open["level"])
            .select("source", "weight", "size",
                    F.least(limit, F.coalesce(F.col("_level") * F.col("weight"), limit)).alias("target")))


def shard_quotas(cells: DataFrame, block: int) -> DataFrame:
    """``cells`` (shard, source, votes) plus the seats each source wins in its shard.

    The highest quotients are those above a common bar, which lies near one half seat's votes.  So
    the seats surely won are counted, and only quotients near the bar are ranked.
    """
    shard = Window.partitionBy("shard")
    cells = (cells.withColumn("_votes", F.sum("votes").over(shard))
             .withColumn("_parties", F.count("*").over(shard))
             .withColumn("_seats", F.round(F.col("_votes") / block).cast("bigint"))
             .withColumn("_fair", F.try_divide(F.col("votes") * F.col("_seats"), F.col("_votes"))))
    # Rounding moves the bar by at most half a seat per source, so with f the fair number of seats
    # of a source and S those of the shard, its seats lie within f * parties / 2S + 1 of f.
    slack = F.ceil(F.try_divide(F.col("_fair") * F.col("_parties"), F.col("_seats"))) + 1
    sure = F.greatest(F.lit(0), F.floor(F.col("_fair")) - slack)
    claims = (cells.withColumn("_sure", sure)
              .withColumn("_seat", F.explode(F.sequence(F.col("_sure"), F.ceil(F.col("_fair")) + slack)))
              .withColumn("_open", F.col("_seats") - F.sum(F.when(F.col("_seat") == F.col("_sure"),
                                                                  F.col("_sure"))).over(shard))
              .withColumn("_rank", F.row_number().over(shard.orderBy(
                  F.desc(F.col("votes") / (2 * F.col("_seat") + 1)), "source"))))
    won = F.count_if((F.col("_rank") <= F.col("_open")) & (F.col("votes") > 0))
    return claims.groupBy("shard", "source").agg((F.first("_sure") + won).alias("seats"))


def mix_sources(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_repeats: int = 2,
                block: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 0) -> DataFrame:
    """The parts of each document that the mix takes.

    ``docs`` has key (unique), source and size (words); ``weights`` has source and weight (above 0),
    one row per source of ``docs``.  Returns key, source, size, source_size, target and spans: an
    array of (start, stop, copies) in words of the document, in order and without overlaps.  A
    document without words has no spans.  Null is a source of its own.
    """
    docs = docs.withColumn("source", F.struct(F.col("source").alias("name")))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("size"))
    weights = weights.select(F.struct(F.col("source").alias("name")).alias("source"),
                             F.col("weight").cast("double").alias("weight"))
    targets = written(source_targets(sizes.join(weights, "source"), total_share, max_repeats)
                      .withColumnRenamed("size", "source_size"), "mix-targets")
    small = F.broadcast if targets.count() < 100_000 else lambda table: table
    seats = shard_quotas(targets.select(F.lit(0).alias("shard"), "source", F.col("target").alias("votes")), 1)
    granted = (targets.join(seats, "source", "left")
               .select("source", "source_size", F.least(F.coalesce("seats", F.lit(0)),
                                                        max_repeats * F.col("source_size")).alias("granted")))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    placed = (docs.join(small(targets.select("source", "source_size")), "source")
              .withColumn("shard", F.pmod(F.xxhash64("key", F.lit(seed)), shards)).drop("source_size"))

    # The words granted up to the end of a shard, less those up to its start.
    upto = Window.partitionBy("source").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)
    share = "cast(granted as decimal(19, 0)) * cast({} as decimal(19, 0)) div source_size"
    quotas = (placed.groupBy("shard", "source").agg(F.sum("size").alias("cell")).where("cell > 0")
              .join(small(granted), "source").withColumn("_upto", F.sum("cell").over(upto))
              .select("shard", "source", "cell", F.ceil(F.col("cell") / block).alias("blocks"),
                      (F.expr(share.format("_upto")) - F.expr(share.format("(_upto - cell)"))).alias("words")))

    line = Window.partitionBy("shard", "source").orderBy(F.xxhash64("key", F.lit(seed + 1)), "key")
    lined = (placed.withColumn("_stop", F.sum("size").over(line))
             .withColumn("_start", F.col("_stop") - F.col("size")))
    last = F.greatest(F.floor((F.col("_stop") - 1) / block), F.floor(F.col("_start") / block))
    pieces = lined.withColumn("block", F.explode(F.sequence(F.floor(F.col("_start") / block), last)))

    # The seeded order of a cell's blocks needs only their numbers.
    order = Window.partitionBy("shard", "source").orderBy(F.xxhash64("shard", "source.name", "block",
                                                                     F.lit(seed + 2)), "block")
    length = F.least(F.lit(block), F.col("cell") - F.col("block") * block)
    # A few quotas become all blocks of the corpus, so they are dealt to many tasks first and never broadcast.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taken = (quotas.repartition(tasks, "shard", "source")
             .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .withColumn("_before", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, 0)) - length)
             .select("shard", "source", "block", F.floor(F.col("words") / F.col("cell")).alias("copies"),
                     # So many words of the block are taken once more.
                     F.greatest(F.lit(0), F.least(length, F.col("words") % F.col("cell") - F.col("_before"))).alias("more")))
    start = F.greatest(F.col("block") * block, F.col("_start")) - F.col("_start")
    stop = F.least((F.col("block") + 1) * block, F.col("_stop")) - F.col("_start")
    middle = F.greatest(start, F.least(stop, F.col("block") * block + F.col("more") - F.col("_start")))
    spans = F.filter(F.array(F.struct(start.alias("start"), middle.alias("stop"), (F.col("copies") + 1).alias("copies")),
                             F.struct(middle.alias("start"), stop.alias("stop"), F.col("copies").alias("copies"))),
                     lambda s: (s["copies"] > 0) & (s["stop"] > s["start"]))
    found = (pieces.join(taken.hint("merge"), ["shard", "source", "block"], "left")
             .groupBy("key", "source", "size").agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("spans")))
    return (found.join(small(targets), "source")
            .select("key", F.col("source.name").alias("source"), "size", "source_size", "target", "spans"))


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights for the sources of ``docs`` by code point, null last, from a repeating cycle."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (docs.select("source").distinct()
            .withColumn("weight", F.get(F.array(*map(F.lit, cycle)), (place % len(cycle)).cast("int"))))


def take_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The words of some rising spans, with the white space of the text between them."""
    starts = [m.start() for m in re.finditer(WORD, text)]
    ends = [*starts, len(text)]
    return "".join(text[ends[start] if start else 0:ends[stop]] for start, stop in spans)


def mix_documents(docs: DataFrame, weights: DataFrame, total_share: float = 1.5, max_repeats: int = 2,
                  seed: int = 0) -> DataFrame:
    """The mixed documents, with all columns of ``docs`` (doc_id, source, text and others).

    A document that the mix takes twice gives two rows, and a row's text holds only the words taken.
    Repeated rows count once.  Documents without words are never taken.
    """
    key = F.struct(docs["doc_id"], docs["source"], F.xxhash64(docs["text"]).alias("text"))
    sized = written(docs.select(key.alias("key"), "source", count_words(docs["text"]).alias("size"))
                    .groupBy("key", "source", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    mixed = mix_sources(sized.drop("rows"), weights, total_share, max_repeats, seed=seed)
    taken = (mixed.select(F.col("key").alias("_mixed"), "spans").where(F.size("spans") > 0)
             .join(sized.select("key", "rows"), F.col("_mixed") == F.col("key")).drop("_mixed"))

    @arrow_udf("array<string>")
    def parts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = []
        for text, cuts in zip(texts, spans.to_pylist(), strict=True):
            rows.append([take_words(text.as_py(), [(s["start"], s["stop"]) for s in cuts if s["copies"] >= turn])
                         for turn in range(1, 1 + max(s["copies"] for s in cuts))])
        return pa.array(rows, pa.list_(pa.string()))

    return (join_texts(docs, key, written(taken, "mix-taken"))
            .select("doc", F.explode(parts.asNondeterministic()("doc.text", "spans")).alias("_text"))
            .select(F.col("doc").withField("text", F.col("_text")).alias("doc")).select("doc.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the documents takes from each, with weights 5, 2, 1 by source."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = written(docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                                F.monotonically_increasing_id().alias("row")), "mix-sizes")
    # Repeated rows are documents of their own; which of two equal rows comes first changes nothing.
    copy = F.row_number().over(Window.partitionBy("doc_id", "source", "size").orderBy("row"))
    keyed = sized.withColumn("key", F.struct("doc_id", "source", "size", copy.alias("copy")))
    mixed = mix_sources(keyed.select("key", "source", "size"), cycled_weights(sized))
    words = F.aggregate("spans", F.lit(0).cast("bigint"),
                        lambda total, s: total + (s["stop"] - s["start"]) * s["copies"])
    return mixed.select("key.doc_id", "source", "size", "source_size", "target", words.alias("taken"))
