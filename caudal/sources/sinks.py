"""Writers for job outputs.

Every job writes a new snapshot folder and never overwrites the input it
reads; callers pass the output folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One JSON object per line, one file per task."""
    df.write.mode(mode).json(path)


def write_text_lines(df: DataFrame, column: str, path: str, mode: str = "overwrite") -> None:
    """Write a string column as text lines (for values already encoded as JSON)."""
    df.select(column).write.mode(mode).text(path)


def completed_folders(spark: SparkSession, path: str, pattern: str) -> list[str]:
    """Names of the folders in ``path`` that match ``pattern`` and that Spark has marked complete."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    marks = files.globStatus(folder.suffix(f"/{pattern}/_SUCCESS")) or []
    return [mark.getPath().getParent().getName() for mark in marks]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
