"""Stored runs: merged as they age, few in number, right after crashes and replays, and read in part."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from caudal.streaming.store import RunTable

SCHEMA = "id bigint, month string, value bigint"


def _table(scratch: str) -> RunTable:
    return RunTable(f"{scratch}/table", SCHEMA, ["id", "month"], "id", ("month",), merged=3)


def _batch(spark, number: int):
    """Made-up rows: three of thirty keys get the batch's number as value."""
    return spark.range(3).select(((F.col("id") * 7 + number) % 30).alias("id"),
                                 F.format_string("2026-%02d", F.col("id") % 2 + 1).alias("month"),
                                 F.lit(number).cast("bigint").alias("value"))


def _expected(batches: int) -> set[tuple]:
    newest = {}
    for number in range(batches):
        newest.update({((i * 7 + number) % 30, f"2026-0{i % 2 + 1}"): number for i in range(3)})
    return {(*key, value) for key, value in newest.items()}


def test_runs_stay_few_and_hold_the_newest_rows(spark, scratch):
    table = _table(scratch)
    most = 0
    for number in range(13):
        table.write(_batch(spark, number), number)
        most = max(most, len([n for n in os.listdir(table.path) if n.startswith("run=")]))
    assert set(map(tuple, table.current(spark).select("id", "month", "value").collect())) == _expected(13)
    assert table.runs(spark) == [(0, 8), (9, 11), (12, 12)] and most <= 9


def test_a_crash_while_merging_and_a_replay_lose_nothing(spark, scratch):
    table = _table(scratch)
    for number in range(3):
        table.write(_batch(spark, number), number)
    # A merge that stopped before its run was complete: files, but no mark.
    _batch(spark, 99).write.partitionBy("month").parquet(f"{table.path}/run=0-2")
    os.remove(f"{table.path}/run=0-2/_SUCCESS")
    table = _table(scratch)  # a new process
    assert table.runs(spark) == [(0, 0), (1, 1), (2, 2)]
    for _ in range(2):  # the batch is replayed
        new = table.write(_batch(spark, 3), 3)
        assert table.earlier(new, 3).where("_batch >= 3").isEmpty()
    assert table.runs(spark) == [(0, 2), (3, 3)]
    assert set(map(tuple, table.current(spark).select("id", "month", "value").collect())) == _expected(4)


def test_a_batch_reads_only_its_months_and_slots(spark, scratch):
    table = _table(scratch)
    first = spark.range(500).select("id", F.when(F.col("id") < 400, "2026-01").otherwise("2026-02").alias("month"),
                                    F.col("id").alias("value"))
    table.write(first, 0)
    new = table.write(first.where("id = 401"), 1)
    earlier = table.earlier(new, 1)
    assert {r.month for r in earlier.collect()} == {"2026-02"} and earlier.where("id = 401").count() == 1
    assert earlier.select("_slot").distinct().count() == 1
    assert all("month=2026-02" in name for name in earlier.select(F.input_file_name()).distinct().toPandas().iloc[:, 0])
    assert table.earlier(table.write(first.limit(0), 2), 2).isEmpty()


def test_the_first_batch_looks_for_no_earlier_rows(spark, scratch):
    unread = spark.range(1).select(F.lit("2026-01").alias("month"), F.raise_error(F.lit("was read")).cast("int").alias("_slot"))
    assert _table(scratch).earlier(unread, 0).isEmpty()
