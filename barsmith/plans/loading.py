"""Jobs that load daily-bar CSV files and merge them with the vendor store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators.indicators import feature_table
from barsmith.operators.quality import merge_sources
from barsmith.plans.common import FEATURE_BAR_COLUMNS, bar_store, output_dir, write_table
from barsmith.sources.bar_files import classify_lines, clean_table, load_profile, quarantine, read_folder
from barsmith.sources.tables import read_table


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classified lines; the parsed lines are written once to the shared folder."""
    parsed = f"{output_dir(spark, 'bar_file_parse')}/parsed"
    return classify_lines(read_table(spark, data_dir, "bar_file_lines"), stage=lambda df: write_table(df, parsed))


def load_bar_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse, validate and deduplicate the bar files; write the clean table,
    the quarantine and the load profile; return the clean table.

    The classified lines are written first, so the three outputs are cut
    from one parse instead of re-parsing the files three times.
    """
    out = output_dir(spark, "bar_files")
    lines = write_table(_classified(spark, data_dir), f"{out}/classified")
    write_table(quarantine(lines), f"{out}/quarantine")
    write_table(load_profile(lines), f"{out}/profile")
    return write_table(clean_table(lines), f"{out}/bars")


def bar_file_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine(_classified(spark, data_dir))


def bar_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_profile(_classified(spark, data_dir))


def combined_bar_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vendor store and the file bars by (symbol, date), the feed winning."""
    norm = F.upper(F.trim(F.col("symbol")))
    feed = bar_store(spark, data_dir).select(*FEATURE_BAR_COLUMNS).drop("instrument_id").withColumn("symbol", norm)
    files = clean_table(_classified(spark, data_dir)).drop("rn").withColumn("symbol", norm)
    merged = merge_sources([("feed", feed), ("file", files)], ties=("file_id",))
    return merged.select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "turnover", "source", "rn"
    )


def csv_folder_features(spark: SparkSession, folder: str) -> DataFrame:
    """From a folder of daily-bar CSV files to the feature table of every symbol in it.

    Writes the quarantined lines and the feature table.  Bars from files without a
    turnover column shape the indicators of later rows but have no row of their own.
    """
    out = output_dir(spark, "csv_folder")
    lines = read_folder(spark, folder, stage=lambda df, name: write_table(df, f"{out}/{name}"))
    lines = write_table(classify_lines(lines, stage=lambda df: write_table(df, f"{out}/parsed")), f"{out}/classified")
    write_table(quarantine(lines), f"{out}/quarantine")
    bars = clean_table(lines).drop("file_id", "rn")
    return write_table(feature_table(bars, keys=("symbol",)), f"{out}/features")
