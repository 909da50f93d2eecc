"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.sources.tables import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return the written table.

    Later steps and retries after a lost executor start from the files instead
    of recomputing the plan, and their size is known to the optimizer.
    """
    path = f"{run_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file to ``path`` in the shared folder, which may be remote."""
    if "://" not in path:
        with open(path, "wb") as file:
            file.write(data)
        return
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
