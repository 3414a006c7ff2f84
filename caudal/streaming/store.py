"""Tables kept current by micro-batches, in runs that are merged as they age.

Each micro-batch writes its rows into a run of its own, ``<path>/run=<id>-<id>``.  After every ``MERGED`` batches
these become one run, after ``MERGED`` squared all of that span, and so on.  A table has therefore few runs however
many batches it has seen, and a row is rewritten only a logarithmic number of times.  Merging keeps the newest
row per key.

A run counts once Spark has marked it complete, and then replaces the runs inside its span, for readers and for
the next merge.  That mark is the switch: a crash before it leaves the old runs in force.  A batch that is replayed
after a failure writes its run again and only committed batches are merged, so every row counts once.

Rows lie in folders by the columns ``by`` (such as a month) and, inside, in the order of a hash of ``slot_by``.  A
batch that reads back the rows of its keys opens only their folders, and skips the parts of files between them.
"""

from __future__ import annotations

import contextlib
import functools
import operator
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caudal.sources.sinks import completed_folders

MERGED = 8
SLOTS = 64
BATCH, SLOT, RUN = "_batch", "_slot", "run"


@contextlib.contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, computed once for several uses within a batch; they take the executors' disks, not their memory."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass
class RunTable:
    """``schema`` lists the columns, ``keys`` those that identify a row, ``by`` the string columns with a folder each."""

    path: str
    schema: str
    keys: list[str]
    slot_by: str
    by: tuple[str, ...] = ()
    merged: int = MERGED
    _made: set[str] = field(default_factory=set)
    _replaced: list[str] = field(default_factory=list)

    def _folder(self, run: tuple[int, int]) -> str:
        return f"{self.path.rstrip('/')}/{RUN}={run[0]}-{run[1]}"

    def runs(self, spark: SparkSession) -> list[tuple[int, int]]:
        """First and last batch of each complete run that no other one replaces, oldest first."""
        names = [name.removeprefix(f"{RUN}=") for name in completed_folders(spark, self.path, f"{RUN}=*")]
        live: list[tuple[int, int]] = []
        for first, last in sorted((tuple(map(int, name.split("-"))) for name in names), key=lambda r: (r[0], -r[1])):
            if not live or last > live[-1][1]:
                live.append((first, last))
        return live

    def runs_before(self, spark: SparkSession, batch_id: int) -> list[tuple[int, int]]:
        """The runs that hold rows of earlier batches; none for the first batch."""
        return [run for run in self.runs(spark) if run[0] < batch_id]

    def _read(self, spark: SparkSession, runs: list[tuple[int, int]]) -> DataFrame:
        schema = f"{self.schema}, {BATCH} bigint, {SLOT} int, {RUN} string"
        if not runs:
            return spark.createDataFrame([], schema).drop(RUN)
        return (spark.read.schema(schema).option("basePath", self.path).parquet(*map(self._folder, runs)).drop(RUN))

    def slotted(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the slot in which the table keeps them."""
        return rows.withColumn(SLOT, F.pmod(F.xxhash64(self.slot_by), F.lit(SLOTS)).cast("int"))

    def _write(self, rows: DataFrame, run: tuple[int, int]) -> None:
        # Folders of little data get one file each, those of much data several.
        spread = self.slotted(rows).hint("rebalance", *self.by).sortWithinPartitions(*self.by, SLOT)
        spread.write.mode("overwrite").partitionBy(*self.by).parquet(self._folder(run))
        self._made.add(self._folder(run))

    def newest(self, rows: DataFrame) -> DataFrame:
        """The newest version of each row read from the table."""
        values = [c for c in rows.columns if c not in (*self.keys, BATCH, SLOT)]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(F.lit(0).alias("_"), *values), BATCH).alias("_r"),
                                              F.max(BATCH).alias(BATCH))
        return newest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in values], BATCH)

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's rows, after merging runs when it is time, and read them back."""
        self.merge(rows.sparkSession, batch_id)
        self._write(rows.withColumn(BATCH, F.lit(batch_id).cast("bigint")), (batch_id, batch_id))
        return self._read(rows.sparkSession, [(batch_id, batch_id)])

    def merge(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the runs of the largest span of batches that ends before ``batch_id``."""
        span = 1
        while batch_id and batch_id % (span * self.merged) == 0:
            span *= self.merged
        whole = (batch_id - span, batch_id - 1)
        inside = [run for run in self.runs(spark) if whole[0] <= run[0] and run[1] <= whole[1]]
        if span == 1 or len(inside) < 2:
            return
        self._write(self.newest(self._read(spark, inside)), whole)
        # Someone may still read the replaced runs, so they stay until the next merge.  Runs that an
        # earlier process left are not deleted.
        for folder in self._replaced:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self._replaced = [folder for folder in map(self._folder, inside) if folder in self._made]
        self._made.difference_update(self._replaced)

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest row of every key."""
        return self.newest(self._read(spark, self.runs(spark))).drop(BATCH)

    def earlier(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The rows that earlier batches stored in the folders and slots of ``batch`` (see ``slotted``)."""
        runs = self.runs_before(batch.sparkSession, batch_id)
        rows = self._read(batch.sparkSession, runs).where(F.col(BATCH) < batch_id)
        if not runs:
            return rows.where(F.lit(False))
        # At most SLOTS numbers for each folder that the batch touches.
        touched = batch.groupBy(*self.by).agg(F.collect_set(SLOT).alias(SLOT)).collect()

        def inside(row) -> Column:
            slots = functools.reduce(operator.or_, [F.col(SLOT) == slot for slot in sorted(row[SLOT])])
            return functools.reduce(operator.and_, [F.col(c).eqNullSafe(row[c]) for c in self.by], slots)

        wanted = [inside(row) for row in touched if row[SLOT]]
        return rows.where(functools.reduce(operator.or_, wanted) if wanted else F.lit(False))
