"""URL filters that apply each list as it stood when a page was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]+)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``list_name, domain, valid_from, valid_to`` from dated list changes.

    ``changes`` has ``list_name, domain, changed_on, listed``.  An entry holds from
    the day it is listed to the day before its next change; ``valid_to`` is
    exclusive, and null while the entry still stands.  Of several changes on one day,
    listing wins.  Rows with a null in any of these columns say nothing.
    """
    days = (
        changes.select("list_name", F.lower(F.trim(F.trim("domain"), F.lit("."))).alias("domain"), F.col("changed_on").cast("date").alias("valid_from"), "listed")
        .dropna().groupBy("list_name", "domain", "valid_from").agg(F.max("listed").alias("listed"))
    )
    following = F.lead("valid_from").over(Window.partitionBy("list_name", "domain").orderBy("valid_from"))
    return days.withColumn("valid_to", following).where("listed").drop("listed")


def filter_urls(captures: DataFrame, changes: DataFrame, *, allow_list: str = "allow") -> DataFrame:
    """All ``captures`` with ``host, blocked, list_name, domain, listed_since``.

    ``captures`` has ``capture_id, url, fetched_at``.  An entry covers its domain and
    all subdomains.  Among entries that held on the day of the fetch, the one for the
    longest domain decides; for the same domain, ``allow_list`` wins over other lists,
    then the list that comes first by name.  Without any, a capture passes.

    Captures of one host and day share one decision, so a host with a third of all
    captures costs one lookup a day.  A null url, one without a host, or a null time
    passes, with nulls in the new columns.  Repeated captures are all returned, and
    further columns of ``captures`` are left out.
    """
    host = F.lower(F.regexp_extract("url", HOST, 1))
    pages = captures.select("capture_id", "url", "fetched_at").withColumns(
        {"host": F.when(host != "", F.rtrim(host, F.lit("."))), "day": F.col("fetched_at").cast("date")}
    )
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda i: F.array_join(F.slice("labels", i, F.size("labels")), "."))
    asked = pages.select("host", "day").dropna().distinct().withColumn("labels", labels)
    asked = asked.select("host", "day", F.explode(parents).alias("domain"))
    entries = validity_intervals(changes)
    active = (F.col("valid_from") <= F.col("day")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    rank = F.struct(-F.length("domain"), F.col("list_name") != allow_list, "list_name")
    verdicts = asked.join(entries, "domain").where(active).groupBy("host", "day").agg(
        F.min_by(F.struct("list_name", "domain", F.col("valid_from").alias("listed_since")), rank).alias("entry")
    )
    return pages.join(verdicts, ["host", "day"], "left").select(
        "capture_id", "url", "fetched_at", "host",
        F.coalesce(F.col("entry.list_name") != allow_list, F.lit(False)).alias("blocked"), "entry.*",
    )
