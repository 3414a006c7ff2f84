"""Tables in versions that share what did not change between them.

Rows lie in buckets by a hash of the table's key.  A change reads and writes only the buckets of the keys that it
touches; a new version then lists, for every bucket, the folder that holds it.  Versions count once Spark has
marked their list complete, so a change happens as a whole or not at all, and earlier versions stay readable.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from caudal.sources.sinks import completed_folders

BUCKETS = 64
BUCKET, PART = "_bucket", "part"


@dataclass(frozen=True)
class SnapshotTable:
    """``key`` is the column by which rows are changed together, such as the page of a block."""

    path: str
    schema: StructType
    key: str

    def versions(self, spark: SparkSession) -> list[int]:
        """The numbers of all versions, from 0."""
        return sorted(int(name.split("=")[1]) for name in completed_folders(spark, self.path, "version=*"))

    def _parts(self, spark: SparkSession, version: int) -> list[str | None]:
        """For each bucket the folder with its rows, null for an empty one."""
        return list(spark.read.schema("parts array<string>").parquet(f"{self.path}/version={version}").first()[0])

    def _save(self, rows: DataFrame, parts: list[str | None], touched: list[int], version: int) -> None:
        name = uuid.uuid4().hex
        folder = f"{self.path}/data/{PART}={name}"
        bucketed = self._bucketed(rows, len(parts))
        bucketed.hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(folder)
        filled = {r[0] for r in rows.sparkSession.read.schema(bucketed.schema).parquet(folder).select(BUCKET).distinct().collect()}
        if filled - set(touched):
            raise ValueError(f"the change gave rows with other values of {self.key} than it was called for")
        parts = [(name if b in filled else None) if b in set(touched) else part for b, part in enumerate(parts)]
        # Fails if someone else has made this version in the meantime.
        (rows.sparkSession.createDataFrame([(parts,)], "parts array<string>").coalesce(1)
         .write.mode("error").parquet(f"{self.path}/version={version}"))

    def _bucketed(self, rows: DataFrame, buckets: int) -> DataFrame:
        return rows.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int"))

    def create(self, rows: DataFrame, buckets: int = BUCKETS) -> None:
        """Write version 0.  Choose ``buckets`` so that one has some hundred megabytes at most."""
        self._save(rows.select(*self.schema.names), [None] * buckets, list(range(buckets)), 0)

    def read(self, spark: SparkSession, version: int | None = None, keys: DataFrame | None = None) -> DataFrame:
        """The rows of a version, by default the latest; with ``keys``, only the buckets that these fall into."""
        parts = self._parts(spark, self.versions(spark)[-1] if version is None else version)
        return self._read(spark, parts, range(len(parts)) if keys is None else self._touched(keys, len(parts)))

    def _touched(self, keys: DataFrame, buckets: int) -> list[int]:
        return [row[0] for row in self._bucketed(keys.select(self.key), buckets).select(BUCKET).distinct().collect()]

    def _read(self, spark: SparkSession, parts: list[str | None], wanted) -> DataFrame:
        held = defaultdict(list)
        for bucket in wanted:
            if parts[bucket]:
                held[parts[bucket]].append(str(bucket))
        if not held:
            return spark.createDataFrame([], self.schema)
        paths = [f"{self.path}/data/{PART}={part}/{BUCKET}={{{','.join(buckets)}}}" for part, buckets in held.items()]
        schema = StructType([*self.schema.fields]).add(PART, StringType()).add(BUCKET, IntegerType())
        return (spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*paths)
                .select(*self.schema.names))

    def change(self, keys: DataFrame, edit: Callable[[DataFrame], DataFrame]) -> None:
        """Make a new version in which ``edit`` has replaced the buckets of ``keys``.

        ``edit`` gets all rows of those buckets and returns their new rows; it may add rows of ``keys`` only.
        """
        spark = keys.sparkSession
        version = self.versions(spark)[-1]
        parts = self._parts(spark, version)
        touched = self._touched(keys, len(parts))
        if touched:
            self._save(edit(self._read(spark, parts, touched)).select(*self.schema.names), parts, touched, version + 1)


def open_snapshots(path: str, raw: DataFrame, key: str) -> SnapshotTable:
    """The table kept in ``path``, made from ``raw`` when there is none yet."""
    table = SnapshotTable(path, raw.schema, key)
    if not table.versions(raw.sparkSession):
        table.create(raw)
    return table
