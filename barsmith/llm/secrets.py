"""Secret scans with a ledger of texts that were scanned before."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.tables import saved
from barsmith.llm.words import text_slices
from barsmith.sources.tables import path_exists, read_table, shared_dir, ship_package


class Rule(NamedTuple):
    """A pattern and the least length of what its last group (or the whole match) holds."""

    kind: str
    version: int
    pattern: re.Pattern
    least: int
    base: bool = True


RULES = (
    Rule("assign", 1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 12),
    Rule("access", 1, re.compile(r"AKIA[A-Z0-9]+"), 18),
    Rule("hex", 1, re.compile(r"[0-9a-f]+"), 16),
    Rule("pem", 1, re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"), 64, base=False),
)
BASE_KINDS = tuple(x.kind for x in RULES if x.base)
LEDGER = ("blob", "rule", "version", "found")
FINDINGS = "array<struct<start: int, stop: int, kind: string>>"
# A run of 16 or more of these characters is all that can hold a long enough match of the hex rule.
_LONG_HEX = re.compile(r"[0-9a-f]{16,}")


def find_secrets(text: str, kinds: tuple[str, ...]) -> list[dict]:
    """Findings of the rules for ``kinds``, by start and then in the order of the rules."""
    found = []
    for order, rule in enumerate(RULES):
        if rule.kind in kinds:
            pattern = _LONG_HEX if rule.kind == "hex" else rule.pattern
            for match in pattern.finditer(text):
                if len(match[match.re.groups]) >= rule.least:
                    found.append((match.start(), order, match.end(), rule.kind))
    return [{"start": start, "stop": stop, "kind": kind} for start, _, stop, kind in sorted(found)]


def _scanned(batches: Iterator[pa.RecordBatch], rules: tuple[tuple[str, int], ...]) -> Iterator[pa.RecordBatch]:
    """A ledger row for each blob and rule version, with or without findings."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        for part in text_slices(batch, "text"):
            blobs, rows = part.column("blob").to_pylist(), ([], [], [], [])
            for blob, text, due in zip(blobs, part.column("text").to_pylist(), part.column("due").to_pylist()):
                found = find_secrets(text, tuple(due))
                for name, version in rules:
                    if name in due:
                        for column, value in zip(rows, (blob, name, version, [x for x in found if x["kind"] == name])):
                            column.append(value)
            arrays = [pa.array(x, t) for x, t in zip(rows, (pa.binary(), pa.string(), pa.int32(), kind))]
            yield pa.RecordBatch.from_arrays(arrays, list(LEDGER))


def _digest(text_column: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256))


def scan_texts(docs: DataFrame, ledger: DataFrame | None = None, text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """``blob, findings`` of each text with secrets, and the new ledger entries.

    ``ledger`` holds entries (``blob, rule, version, found``) of earlier runs.  A
    text is known by the digest of its content.  Each version of each rule sees it
    once, however many documents or earlier states of the corpus hold it.  Append the
    returned entries to the ledger after a run.
    """
    spark = docs.sparkSession
    current = tuple((x.kind, x.version) for x in RULES)
    rules = spark.createDataFrame(current, "rule string, version int")
    every = F.array(*[F.lit(name) for name, _ in current])
    blobs = docs.select(_digest(text_column).alias("blob"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    if ledger is None:
        unseen = blobs.groupBy("blob").agg(F.first("text").alias("text")).withColumn("due", every)
    else:
        ledger = ledger.select(*LEDGER).join(F.broadcast(rules), ["rule", "version"]).select(*LEDGER)
        done = ledger.groupBy("blob").agg(F.collect_set("rule").alias("done"))
        due = F.array_except(every, F.coalesce("done", F.array().cast("array<string>")))
        unseen = blobs.join(done, "blob", "left").withColumn("due", due).where("size(due) > 0")
        unseen = unseen.groupBy("blob").agg(F.first("text").alias("text"), F.first("due").alias("due"))
    new = saved(unseen.mapInArrow(partial(_scanned, rules=current), f"blob binary, rule string, version int, found {FINDINGS}"), "ledger")
    order = F.array(*[F.lit(x.kind) for x in RULES])

    def by_start(a: Column, b: Column) -> Column:
        rank = F.array_position(order, a["kind"]) - F.array_position(order, b["kind"])
        return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(rank.cast("int"))

    hits = (new if ledger is None else ledger.union(new)).where("size(found) > 0")
    hits = hits.groupBy("blob").agg(F.flatten(F.collect_set("found")).alias("found"))
    return saved(hits.select("blob", F.array_sort("found", by_start).alias("findings")), "findings"), new


def ledger_path(spark: SparkSession, data_dir: str) -> str:
    """The folder of the ledger for the corpus in ``data_dir``, in the shared folder."""
    return f"{shared_dir(spark)}/secret_ledger/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:32]}"


def _findings(docs: DataFrame, ledger: str | None, text_column: str = "text") -> DataFrame:
    """``blob, findings`` of each text with secrets; new entries are appended to the ledger at ``ledger``."""
    spark = docs.sparkSession
    known = None
    if ledger and path_exists(spark, ledger):
        known = spark.read.schema(f"blob binary, rule string, version int, found {FINDINGS}").parquet(ledger)
    hits, new = scan_texts(docs, known, text_column)
    if ledger and not new.isEmpty():
        new.write.mode("append").parquet(ledger)
    return hits


def scan_secrets(docs: DataFrame, *, ledger: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, findings`` for each row, by start and then in the order of the rules.

    Positions count characters; ``stop`` is exclusive.  A null text counts as empty.
    Every row is returned, repeated ones too.  Texts in the ledger in the folder
    ``ledger`` are not scanned again, and new ones are added to it.
    """
    hits = _findings(docs, ledger, text_column)
    found = docs.select(F.col(id_column).alias("id"), _digest(text_column).alias("blob")).join(hits, "blob", "left")
    return found.select(F.col("id").alias(id_column), F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def redacted(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """The documents with every secret replaced by ``[kind]``; all rows and columns stay.

    Overlapping findings become one mark, named for the first.  ``n_chars`` follows
    the new text; a null text stays null.  ``ledger`` is as in ``scan_secrets``.
    """
    hits = _findings(docs, ledger)
    hits = hits.select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))

    def mark(done: Column, x: Column) -> Column:
        gap = F.substring(F.col("text"), done["at"] + 1, F.greatest(x["start"] - done["at"], F.lit(0)))
        new = F.when(x["start"] >= done["at"], F.concat(done["text"], gap, F.lit("["), x["kind"], F.lit("]"))).otherwise(done["text"])
        return F.struct(new.alias("text"), F.greatest(done["at"], x["stop"]).alias("at"))

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    clean = F.aggregate("_findings", start, mark, lambda x: F.concat(x["text"], F.substring(F.col("text"), x["at"] + 1, F.length("text"))))
    marked = docs.join(hits, _digest("text") == F.col("_blob"), "left").withColumn("text", F.when(F.col("_findings").isNull(), F.col("text")).otherwise(clean))
    size = F.when(F.col("_findings").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)
    return marked.withColumn("n_chars", size).select(docs.columns)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the base findings, and all spans.

    A later run on the same corpus scans only texts that are new to it.
    """
    ship_package(spark)
    found = scan_secrets(read_table(spark, data_dir, "documents"), ledger=ledger_path(spark, data_dir))

    def spans(findings: Column) -> Column:
        return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")

    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    kinds = F.transform("findings", lambda x: x["kind"])
    counts = [(F.size("findings") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("findings")).alias("spans"))
