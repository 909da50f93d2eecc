"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import saved
from barsmith.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 100_000


def source_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``, one row for each source.

    Sources share the sum of all sizes by weight; ``weights`` repeat over the
    sources by code point, null last.  No target exceeds ``most`` times its source's
    size: the excess goes to the others by weight.  Sources reach that limit in the
    order of limit to weight.  What is left for each unit of weight rises with every
    source at its limit and falls after the first one below it, so the final share is
    the highest.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    share = F.get(F.array(*[F.lit(float(x)) for x in weights]), F.pmod(turn, F.lit(len(weights))))
    limits = sources.withColumn("weight", share).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    waiting = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    level = limits.withColumn("level", left / waiting)
    return level.select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mixed_sources(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    kind_column: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """``<id_column>, size, source_size, target, copies``: how often the mix takes each row.

    A text's size is its number of words.  Every text of a source has the same
    expected number of copies, target over source size.  Within a source, ordered by
    size, the running sum of expected copies starts at a random offset; a text is
    taken once for each whole number that its part of the sum crosses.  Ordered this
    way, the words taken miss the target by little more than one text.

    With ``kind_column``, such as the language, texts are ordered by that first.  So each
    kind keeps its share of its source, and the mix loses none of them by chance.

    The running sum is put together from blocks of rows, so a source of any size is
    spread over many tasks.  ``seed`` fixes the offsets, and reruns agree.

    A null text has size 0.  Null is a source of its own.  Each of several equal rows
    counts for itself.  The columns ``carried`` are returned too, and order rows that
    share an id.
    """
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    kind = F.col(kind_column).cast("string") if kind_column else F.lit(None).cast("string")
    sized = saved(
        docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), kind.alias("kind"), size.alias("size"), *carried), "sizes"
    )
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    sources = sources.withColumns({"rate": rate, "offset": offset})

    spread = sized.count() // BLOCK_ROWS + 1
    deal = F.when(F.col("id").isNotNull(), F.xxhash64("id", F.lit("block"))).otherwise(F.xxhash64(F.lit("block"), *carried))
    blocked = sized.withColumns(
        {"band": F.floor(F.log2(F.col("size") + 1.0) * 8), "part": F.pmod(deal, F.lit(spread))}
    )
    block = ["source", "kind", "band", "part"]
    earlier = Window.partitionBy("source").orderBy("kind", "band", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocked.groupBy(*block).agg(F.count("*").alias("rows")).withColumn("start", F.coalesce(F.sum("rows").over(earlier), F.lit(0)))
    starts = starts.join(sources, starts["source"].eqNullSafe(sources["source"])).select(
        starts["source"].alias("source_"), F.col("kind").alias("kind_"), F.col("band").alias("band_"), F.col("part").alias("part_"), "start", "source_size", "target", "rate", "offset"
    )
    place = F.row_number().over(Window.partitionBy(*block).orderBy("size", F.xxhash64("id"), "id", *carried))
    placed = blocked.withColumn("place", place)
    same = placed["source"].eqNullSafe(F.col("source_")) & placed["kind"].eqNullSafe(F.col("kind_")) & (F.col("band") == F.col("band_")) & (F.col("part") == F.col("part_"))
    reached = F.floor(F.col("rate") * (F.col("start") + F.col("place")) + F.col("offset"))
    passed = F.floor(F.col("rate") * (F.col("start") + F.col("place") - 1) + F.col("offset"))
    return placed.join(starts, same).select(
        F.col("id").alias(id_column), "size", "source_size", "target", F.least(reached - passed, F.lit(most)).cast("int").alias("copies"), *carried
    )


def mixed_documents(docs: DataFrame, *, kind_column: str | None = None) -> DataFrame:
    """The rows of the mix, with all columns: a row stands as often as it is taken.

    Each value of ``kind_column`` keeps its share of its source.  Rows without an id, and
    rows that repeat one, count for themselves.

    Rows are known by digests of their content, so only digests and sizes are sorted for
    the mix, and the texts move once.  Equal rows are put together on the way, and stand
    as often as all of them are taken.
    """
    # A digest passes over nulls, so it also gets which columns hold them.
    missing = F.array(*[F.col(x).isNull() for x in docs.columns])
    keyed = docs.withColumns({"_text": F.xxhash64("text"), "_row": F.xxhash64(missing, *docs.columns)})
    key = ["_text", "_row"]
    taken = mixed_sources(keyed, kind_column=kind_column, carried=key).groupBy(*key).agg(F.sum("copies").cast("int").alias("_copies"))
    rows = keyed.groupBy(*key).agg(F.first(F.struct(*docs.columns)).alias("_columns")).join(taken.where("_copies > 0"), key)
    return rows.select("_columns", F.explode(F.sequence(F.lit(1), "_copies"))).select("_columns.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mix = mixed_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
