"""Written versions of a derived table, kept by the content of its input.

A folder holds the versions and a list of them.  A version enters the list only once
it is written, and is never changed afterwards.  One job at a time may add versions to
a folder; any number may read them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.sources.tables import path_exists


class Version(NamedTuple):
    number: int
    built: bool
    table: DataFrame


def fingerprint(table: DataFrame) -> str:
    """A text that is the same for tables with the same columns and the same distinct rows.

    Only two hashes of each row are shuffled, and copies of a row collapse before.
    """
    names = sorted(table.columns)
    # Hashes skip nulls, so which values are null is hashed too.
    values = [*[F.col(f"`{x}`") for x in names], *[F.col(f"`{x}`").isNull() for x in names]]
    rows = table.select(F.xxhash64(F.lit(1), *values).alias("a"), F.xxhash64(F.lit(2), *values).alias("b")).distinct()
    total = [F.coalesce(F.sum(F.col(x).cast("decimal(38,0)")), F.lit(0)).cast("string") for x in ("a", "b")]
    found = rows.agg(F.concat_ws(":", F.count(F.lit(1)).cast("string"), *total)).first()[0]
    kinds = dict(table.dtypes)
    return f"{found}:{','.join(f'{x} {kinds[x]}' for x in names)}"


def table_version(folder: str, inputs: Sequence[DataFrame], build: Callable[[], DataFrame]) -> Version:
    """The version in ``folder`` that was built from ``inputs``; without one, ``build`` makes the next."""
    spark = inputs[0].sparkSession
    known, listed = "\n".join(fingerprint(x) for x in inputs), f"{folder}/versions"
    versions = {}
    if path_exists(spark, listed):
        versions = {r["inputs"]: r for r in spark.read.parquet(listed).collect()}
    if known in versions:
        return Version(versions[known]["version"], False, spark.read.parquet(f"{folder}/{versions[known]['name']}"))
    number = 1 + max((r["version"] for r in versions.values()), default=0)
    name = f"tables/{number}-{uuid.uuid4().hex}"
    build().write.parquet(f"{folder}/{name}")
    row = spark.createDataFrame([(number, known, name)], "version int, inputs string, name string")
    row.coalesce(1).write.mode("append").parquet(listed)
    return Version(number, True, spark.read.parquet(f"{folder}/{name}"))
