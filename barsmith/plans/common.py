"""Shared building blocks of the query plans: inputs and written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators.indicators import feature_table
from barsmith.sources.tables import read_table, run_dir
from barsmith.sources.vendor_feed import clean_bars
from barsmith.sources.versions import Version, table_version

# Bar columns that lead the feature table.
FEATURE_BAR_COLUMNS = (
    "instrument_id",
    "symbol",
    "trade_date",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "turnover",
)


def bar_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean bar store derived from the vendor feed."""
    return clean_bars(read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "instruments"))


def features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table of every instrument in the vendor feed.

    If ``spark.barsmith.features.dir`` names a folder, the version written there for
    this input is read, and only new input builds another one.
    """
    folder = spark.conf.get("spark.barsmith.features.dir", None)
    if folder:
        return feature_version(read_table(spark, data_dir, "daily_bars"), read_table(spark, data_dir, "instruments"), folder).table
    return feature_table(bar_store(spark, data_dir).select(*FEATURE_BAR_COLUMNS))


def feature_version(feed: DataFrame, instruments: DataFrame, folder: str) -> Version:
    """The written feature table that fits this vendor feed, built only if there is none yet."""
    master = instruments.select("instrument_id", "symbol")
    return table_version(folder, [feed, master], lambda: feature_table(clean_bars(feed, instruments).select(*FEATURE_BAR_COLUMNS)))


def shared_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table computed once and written to the shared folder.

    Jobs that read the feature table along several branches (latest row,
    model fit, history profile, forecast) use this so that the window
    pipeline runs once instead of once per branch, and a lost executor
    re-reads the table instead of recomputing the windows.
    """
    return write_table(features(spark, data_dir), f"{run_dir(spark, 'features')}/features")


def write_table(df: DataFrame, path: str, *, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table.

    Reading the written files back cuts the lineage, so later steps and
    retries start from the table rather than recomputing the plan.
    """
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def output_dir(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)
