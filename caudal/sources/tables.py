"""Readers for the raw tables, one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caudal.schemas import TABLES
from caudal.session import use_json_semantics


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base`` with its declared schema.

    Nothing is selected here: callers project what they need, so Parquet
    reads only those columns and receives their filters.
    """
    reader = spark.read
    if name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(base, name))


class Tables:
    """Lazy access to the raw tables of one folder: ``Tables(spark, base).ledger``."""

    def __init__(self, spark: SparkSession, base: str):
        use_json_semantics(spark)
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
