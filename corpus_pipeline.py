"""From raw documents to token ids for training, in five stages.

Every stage takes the documents that the one before kept and is written as Parquet, so a lost executor
costs no more than a part of a stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.llm.mixing import cycled_weights, mix_documents
from caudal.llm.near_copies import drop_copies
from caudal.llm.passages import drop_passages
from caudal.llm.quality import keep_good
from caudal.llm.texts import written
from caudal.llm.tokenizing import encode_documents


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules certified on the labels table."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_copies(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages of earlier ones."""
    return _recounted(drop_passages(docs))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or cut so that sources reach their weights."""
    return _recounted(mix_documents(docs, cycled_weights(docs)))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids, by the vocabulary in TOKENIZER_DIR."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("decoded_text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
