"""Publishing bars only from files that arrived whole.

Two streams meet here: the lines of bar files, and the sender's notices that say how
many lines a file has.  They come in any order and in several pieces.  Each
micro-batch is logged once, by a hash bucket of the file's symbol.  The standing of
the files it touches then follows from the line numbers and notices logged for them.
Lines are parsed only for symbols with a file that is complete now or was so before,
so a corrected notice can publish a file's bars or withdraw them.

All outputs are written under the batch id with overwrite, so a batch that is
repeated after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from barsmith.sources.bar_files import CLEAN_COLUMNS, classify_lines, clean_table
from barsmith.streaming.bar_files import BUCKETS, file_symbol

LINES = "line_id long, file_id long, file_name string, line_no int, line string"
NOTICES = "notice_id long, file_id long, file_name string, line_count int, sent_at timestamp_ntz"
ARRIVALS = f"{LINES}, notice_id long, line_count int, sent_at timestamp_ntz, symbol string, batch_id long, bucket int"
STANDINGS = "file_id long, symbol string, expected_lines int, received_lines long, status string, batch_id long"


def _typed(table: DataFrame, schema: str) -> DataFrame:
    return table.select(*[F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(schema)])


def _status(first: Column, last: Column) -> Column:
    expected, received = F.col("expected_lines"), F.col("received_lines")
    return (
        F.when(received == 0, "missing")
        .when(expected.isNull(), "unannounced")
        .when((received == expected) & (first == 1) & (last == expected), "complete")
        .otherwise("mismatch")
    )


def file_standings(arrivals: DataFrame) -> DataFrame:
    """``file_id, symbol, expected_lines, received_lines, status`` of every file in ``arrivals``.

    ``arrivals`` holds lines and notices, each with the columns of the other kind null.
    The notice sent last counts, and of several the one with the highest id.  Repeated
    lines count once.  A file is complete if its line numbers are 1 to the announced count.
    """
    latest = F.max_by("line_count", F.when(F.col("notice_id").isNotNull(), F.struct("sent_at", "notice_id")))
    return (
        arrivals.groupBy("file_id")
        .agg(F.min("symbol").alias("symbol"), latest.alias("expected_lines"),
             F.countDistinct("line_no").alias("received_lines"), F.min("line_no").alias("_first"), F.max("line_no").alias("_last"))
        .withColumn("status", _status(F.col("_first"), F.col("_last")))
        .drop("_first", "_last")
    )


def _latest(table: DataFrame, key: str) -> DataFrame:
    """Rows of the latest batch that wrote each ``key``."""
    last = table.groupBy(key).agg(F.max("batch_id").alias("batch_id"))
    return table.join(last, [key, "batch_id"], "left_semi")


def delivery_stream(lines: DataFrame, notices: DataFrame, out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Start publishing complete files of the streams ``lines`` and ``notices`` below ``out``."""
    arrivals = _typed(lines, LINES).unionByName(_typed(notices, NOTICES), allowMissingColumns=True)
    bucket = F.pmod(F.xxhash64("symbol"), F.lit(BUCKETS)).cast("int")
    arrivals = arrivals.withColumn("symbol", file_symbol()).withColumn("bucket", bucket)

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/arrivals/batch_id={batch_id}")
        log = spark.read.schema(ARRIVALS).parquet(f"{out}/arrivals")
        own = log.where(F.col("batch_id") == batch_id)

        touched = log.where(F.col("bucket").isin(_buckets(own))).join(own.select("file_id").distinct(), "file_id", "left_semi")
        file_standings(touched).write.mode("overwrite").parquet(f"{out}/files/batch_id={batch_id}")
        files = spark.read.schema(STANDINGS).parquet(f"{out}/files")
        new, before = files.where(F.col("batch_id") == batch_id), _latest(files.where(F.col("batch_id") < batch_id), "file_id")
        was_complete = before.where("status = 'complete'").join(new, "file_id", "left_semi")
        changed = new.where("status = 'complete'").unionByName(was_complete).select("symbol").distinct()
        changed.write.mode("overwrite").parquet(f"{out}/resolved/batch_id={batch_id}")

        changed = spark.read.schema("symbol string").parquet(f"{out}/resolved/batch_id={batch_id}")
        whole = _latest(files, "file_id").where("status = 'complete'").join(changed, "symbol", "left_semi").select("file_id")
        buckets = _buckets(changed.withColumn("bucket", bucket))
        kept = log.where(F.col("bucket").isin(buckets) & F.col("line_id").isNotNull()).join(whole, "file_id", "left_semi")
        # A line that was delivered again is the same line.
        kept = kept.dropDuplicates(["line_id"])
        clean_table(classify_lines(kept)).write.mode("overwrite").parquet(f"{out}/bars/batch_id={batch_id}")

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _buckets(rows: DataFrame) -> list[int]:
    """The buckets in ``rows``, at most ``BUCKETS`` numbers, to prune the log's folders."""
    return [r["bucket"] for r in rows.select("bucket").distinct().collect()]


def published_bars(spark: SparkSession, out: str) -> DataFrame:
    """The clean bars of all files that are complete now."""
    last = spark.read.parquet(f"{out}/resolved").groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{out}/bars").join(last, ["symbol", "batch_id"], "left_semi").select(*CLEAN_COLUMNS)


def file_deliveries(spark: SparkSession, out: str) -> DataFrame:
    """Where every announced or arrived file stands, and how many of its bars are published."""
    files = _latest(spark.read.schema(STANDINGS).parquet(f"{out}/files"), "file_id")
    bars = published_bars(spark, out).groupBy("file_id").agg(F.count(F.lit(1)).alias("published_bars"))
    return files.join(bars, "file_id", "left").select(
        "file_id", "expected_lines", "received_lines", "status", F.coalesce("published_bars", F.lit(0)).alias("published_bars")
    )
