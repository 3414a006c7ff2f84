"""Row numbers within groups: the split path for large groups equals the plain window."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caudal.operators.numbering import number_rows


def _rows():
    # Made-up rows: one key with most rows, a null key, small keys, and exact repeats.
    rnd = random.Random(7)
    rows = [("big", rnd.randint(0, 50), f"id{i:04d}") for i in range(600)]
    rows += [(None, rnd.randint(0, 5), f"n{i}") for i in range(40)]
    rows += [(f"k{i % 7}", rnd.randint(0, 3), f"s{i}") for i in range(30)]
    rows += [("big", 3, "dup"), ("big", 3, "dup"), ("k1", 0, "dup"), ("k1", 0, "dup")]
    return rows


def _sorted(df):
    return sorted((tuple(r), ) for r in df.select("key", "pos", "id", "rn").fillna("~null", ["key"]).collect())


def test_split_path_equals_plain_window(spark):
    df = spark.createDataFrame(_rows(), "key string, pos int, id string")
    order = [F.col("pos").desc(), "id"]
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("key").orderBy(*order)))
    for limit in (10, 50, 1000):
        got = number_rows(df, ["key"], order, max_group_rows=limit)
        assert got.count() == df.count()
        assert _sorted(got) == _sorted(want), limit


def test_two_keys_and_numbers_are_dense(spark):
    rows = [(a, b, i, f"x{i}") for a in ("p", "q") for b in (1, 2) for i in range(100 if a == "p" else 5)]
    df = spark.createDataFrame(rows, "a string, b int, pos int, id string")
    got = number_rows(df, ["a", "b"], ["pos", "id"], max_group_rows=7)
    per_group = got.groupBy("a", "b").agg(F.count("*").alias("n"), F.min("rn").alias("lo"),
                                          F.max("rn").alias("hi"), F.countDistinct("rn").alias("d"))
    for r in per_group.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)
    assert got.filter("rn != pos + 1").count() == 0


def test_sum_before_split_equals_plain_window(spark):
    # Made-up rows: one large group, small groups, a null key and repeated rows.
    rnd = random.Random(11)
    rows = [("big", i, rnd.randint(1, 3)) for i in range(300)]
    rows += [(f"k{i % 4}", i, rnd.randint(1, 3)) for i in range(20)] + [(None, 1, 2), (None, 2, 5)]
    rows += [("k1", 3, 2), ("k1", 3, 2)]
    df = spark.createDataFrame(rows, "key string, pos int, n int")
    from caudal.operators.numbering import sum_before
    w = Window.partitionBy("key").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("before", F.coalesce(F.sum("n").over(w), F.lit(0)))

    def key(d):
        return sorted(tuple(r) for r in d.select("key", "pos", "n", "before").fillna("~", ["key"]).collect())
    for limit in (7, 1000):
        assert key(sum_before(df, ["key"], ["pos"], "n", "before", max_group_rows=limit)) == key(want)
