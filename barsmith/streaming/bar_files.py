"""Incremental loading of bar files as their lines arrive.

Each micro-batch carries newly arrived lines.  Lines that an earlier batch
logged are skipped, so nothing is loaded twice after a restart, while late
lines of a known file still count.  The new lines are logged under the batch id
and a hash bucket of their symbol, so a batch reads only the buckets it touches.
The touched symbols are re-resolved from all their logged lines with the rules of
the batch loader, so an earlier file id still wins a duplicate date even when it
arrives later.  Outputs of a batch are written under its batch id with
overwrite; the current tables are, per symbol, those of the latest batch
that touched it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barsmith.sources.bar_files import classify_lines, clean_table, load_profile, quarantine
from barsmith.sources.tables import path_exists

# Parts of the line log; a symbol's lines are all in one.
BUCKETS = 64


def file_symbol():
    """The symbol of a line: its file name up to the last underscore."""
    return F.regexp_extract("file_name", r"^(.*)_[^_]*$", 1)


def load_stream(lines: DataFrame, out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.withColumn("bucket", F.pmod(F.xxhash64(file_symbol()), F.lit(BUCKETS)).cast("int"))
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]
        schema = fresh.withColumn("batch_id", F.lit(batch_id)).schema

        def logged() -> DataFrame:
            return spark.read.schema(schema).parquet(f"{out}/lines").where(F.col("bucket").isin(buckets))

        if path_exists(spark, f"{out}/lines"):
            fresh = fresh.join(logged().where(F.col("batch_id") < batch_id).select("line_id"), "line_id", "left_anti")
        fresh.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/lines/batch_id={batch_id}")
        symbols = logged().where(F.col("batch_id") == batch_id).select(file_symbol().alias("symbol")).distinct()
        symbols.write.mode("overwrite").parquet(f"{out}/touched/batch_id={batch_id}")
        touched = spark.read.parquet(f"{out}/touched/batch_id={batch_id}")
        history = logged().drop("batch_id", "bucket").withColumn("symbol", file_symbol()).join(touched, "symbol", "left_semi").drop("symbol")
        classified = classify_lines(history)
        classified.write.mode("overwrite").parquet(f"{out}/classified/batch_id={batch_id}")
        done = spark.read.parquet(f"{out}/classified/batch_id={batch_id}")
        clean_table(done).write.mode("overwrite").parquet(f"{out}/bars/batch_id={batch_id}")
        quarantine(done).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch_id={batch_id}"
        )
        load_profile(done).write.mode("overwrite").parquet(f"{out}/profile/batch_id={batch_id}")

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def _current(spark: SparkSession, out: str, table: str) -> DataFrame:
    touched = spark.read.parquet(f"{out}/touched").groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    rows = spark.read.parquet(f"{out}/{table}")
    return rows.join(touched, ["symbol", "batch_id"], "left_semi").drop("batch_id")


def current_bars(spark: SparkSession, out: str) -> DataFrame:
    return _current(spark, out, "bars").select(
        "symbol", "trade_date", "open", "high", "low", "close", "volume", "turnover", "file_id", "rn"
    )


def current_profile(spark: SparkSession, out: str) -> DataFrame:
    return _current(spark, out, "profile")


def current_quarantine(spark: SparkSession, out: str) -> DataFrame:
    """Quarantined lines; symbols come from the classified lines of the same batch."""
    touched = spark.read.parquet(f"{out}/touched").groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    classified = spark.read.parquet(f"{out}/classified").join(touched, ["symbol", "batch_id"], "left_semi")
    return quarantine(classified)
