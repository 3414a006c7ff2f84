"""Versioned tables: a change writes only its buckets, earlier versions stay, and failures change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from caudal.plans import pages as page_jobs
from caudal.sources.snapshots import open_snapshots
from caudal.sources.tables import Tables


def test_a_change_writes_one_bucket_and_keeps_the_old_version(spark, scratch):
    raw = spark.range(1000).select(F.col("id").cast("string").alias("page"), F.col("id").alias("n"))
    table = open_snapshots(f"{scratch}/t", raw, "page")
    first = set(os.listdir(f"{scratch}/t/data"))
    one = raw.where("n = 7")
    table.change(one, lambda rows: rows.where("n <> 7").unionByName(one.withColumn("n", F.lit(-7).cast("bigint"))))
    (new,) = set(os.listdir(f"{scratch}/t/data")) - first
    assert len([f for f in os.listdir(f"{scratch}/t/data/{new}") if f.startswith("_bucket=")]) == 1
    total = 999 * 500
    assert table.versions(spark) == [0, 1]
    assert table.read(spark, 0).agg(F.sum("n"), F.count("*")).first() == (total, 1000)
    assert table.read(spark).agg(F.sum("n"), F.count("*")).first() == (total - 14, 1000)
    assert 0 < table.read(spark, keys=one).count() < 60

    # Rows of other keys are refused, a change that stops half-way is not seen, and a bucket may become empty.
    with pytest.raises(ValueError):
        table.change(one, lambda rows: raw)
    assert open_snapshots(f"{scratch}/t", raw, "page").versions(spark) == [0, 1]
    table.change(one, lambda rows: rows.limit(0))
    assert table.read(spark, keys=one).isEmpty() and 940 < table.read(spark).count() < 1000


def test_edits_build_on_the_kept_table(spark, odd, scratch):
    """Updates after bullets: the second job edits what the first one left."""
    page_jobs.append_bullets(spark, odd, scratch)
    page_jobs.replace_paragraphs(spark, odd, scratch)
    kept = open_snapshots(f"{scratch}/kb_blocks", Tables(spark, odd).kb_blocks, "page_id")
    assert kept.versions(spark) == [0, 1, 2]
    bullets = spark.read.parquet(f"{scratch}/calls").count()
    raw = Tables(spark, odd).kb_blocks
    assert bullets and kept.read(spark, 0).count() == raw.count() and kept.read(spark, 1).count() == raw.count() + bullets
    assert kept.read(spark).where("kind = 'bulleted_list_item'").count() >= bullets
