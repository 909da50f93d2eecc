"""Merkle tree over a dataset: one digest for all rows, and a short proof for each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.llm.tables import saved

FAN_OUT = 16


def row_digest(columns: Sequence[str | Column]) -> Column:
    """SHA-256 of a row as lowercase hex.

    Each value goes in as its number of UTF-8 bytes, a colon and itself, so no two rows
    read alike; null is a dash.
    """
    texts = [(F.col(x) if isinstance(x, str) else x).cast("string") for x in columns]
    parts = [F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, each leaf's number in its tree by ``order``, and ``n``, the tree's size.

    Leaves are sorted over the whole cluster, and only the counts of each tree in each
    partition are summed up, so a tree of any size is spread over many tasks.
    """
    placed = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = saved(placed.withColumn("_at", F.monotonically_increasing_id()), "ordered").withColumn("_part", F.shiftright("_at", 33))
    counts = placed.groupBy("tree", "_part").agg(F.min("_at").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select("tree", "_part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("_shift"), F.sum("rows").over(tree).alias("n"))
    return placed.join(counts, ["tree", "_part"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_part", "_shift")


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level: ``tree, place, n, digest`` and ``run``, the digests below each node.

    The first node of each run computes the places of its siblings and finds them by an
    equijoin of the level with itself; then it emits the parent.
    """
    first = nodes.where((F.col("n") > 1) & (F.col("place") % FAN_OUT == 0))
    last = F.least(F.col("place") + FAN_OUT, F.col("n")) - 1
    wanted = first.select("tree", F.col("place").alias("head"), "n", F.explode(F.sequence("place", last)).alias("place"))
    runs = wanted.join(nodes.select("tree", "place", "digest"), ["tree", "place"]).groupBy("tree", "head", "n").agg(
        F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("run")
    )
    return runs.select(
        "tree",
        F.expr(f"head div {FAN_OUT}").alias("place"),
        F.expr(f"(n - 1) div {FAN_OUT} + 1").alias("n"),
        F.sha2(F.array_join("run", "").cast("binary"), 256).alias("digest"),
        "run",
    )


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees, leaves first; a tree ends at the level where it has one node."""
    levels = [leaves]
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(saved(_parents(levels[-1]), "level"))
        most = -(-most // FAN_OUT)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``tree, digest`` of the last node of each tree."""
    tops = levels[0].where("n = 1").select("tree", "digest")
    for level in levels[1:]:
        tops = tops.union(level.where("n = 1").select("tree", "digest"))
    return tops


def _with_steps(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of ``tops`` (one row a tree); ``steps`` grow from the top down.

    A step holds the digests ``before`` and ``after`` a node in its run.
    """
    above = None
    for level in reversed(levels):
        rows = level.where("n = 1").join(tops, "tree")
        if above is not None:
            slot = (F.col("place") % FAN_OUT).cast("int")
            step = F.struct(
                F.array_join(F.slice("_run", F.lit(1), slot), "").alias("before"),
                F.array_join(F.slice("_run", slot + 2, F.lit(FAN_OUT)), "").alias("after"),
            )
            parents = above.select("tree", F.col("place").alias("_parent"), F.col("run").alias("_run"), *[x for x in tops.columns if x != "tree"])
            inner = level.where("n > 1").withColumn("_parent", F.expr(f"place div {FAN_OUT}")).join(parents, ["tree", "_parent"])
            rows = inner.withColumn("steps", F.concat(F.array(step), "steps")).select(rows.columns).union(rows)
        above = rows if level is levels[0] else saved(rows, "steps")
    return above


def merkle_manifest(
    docs: DataFrame,
    columns: Sequence[str],
    *,
    id_column: str = "doc_id",
    source_column: str = "source",
    carried: Sequence[str] = (),
) -> DataFrame:
    """``<id_column>, leaf, subroot, root, steps`` for each row, and the columns ``carried``.

    ``leaf`` is the digest of the row's ``columns``.  The leaves of a source are ordered by
    id, and every 16 neighbours (fewer at the end) become the digest of their joined
    digests, level by level, until one is left: the source's ``subroot``.  The subroots,
    ordered by source, make the ``root`` in the same way.  ``steps`` is the row's proof:
    for each level, its siblings' digests ``before`` and ``after`` it; see ``folded``.

    Sources are compared as UTF-8 text; null is a source of its own and comes first, as
    does a null id.  Rows that share an id are ordered by their digests, and each of
    several equal rows is a leaf.  An empty table gives no rows.
    """
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("-")).alias("tree"),
        F.col(id_column).alias("id"),
        row_digest(columns).alias("digest"),
        F.struct(F.col(id_column), *carried).alias("row"),
        F.monotonically_increasing_id().alias("turn"),
    )
    levels = _levels(_numbered(saved(leaves, "leaves"), ["id", "digest", "turn"]))
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    upper = _levels(saved(_numbered(subroots, ["source"]), "subroots"))
    no_steps = F.expr("cast(array() as array<struct<before:string,after:string>>)")
    sources = _with_steps(upper, _tops(upper).select("tree", F.col("digest").alias("root"), no_steps.alias("steps")))
    sources = saved(sources.select(F.col("source").alias("tree"), F.col("digest").alias("subroot"), "root", "steps"), "sources")
    found = _with_steps(levels, sources)
    return found.select(F.col("row")[id_column].alias(id_column), F.col("digest").alias("leaf"), "subroot", "root", "steps", *[F.col("row")[x].alias(x) for x in carried])


def folded(leaf: Column | str, steps: Column | str = "steps") -> Column:
    """The root that a leaf leads to with the siblings of its proof."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def verified(manifest: DataFrame, presented: str) -> DataFrame:
    """Check row digests that someone presents against a manifest.

    ``presented`` names the column of digests that the manifest carries.  Adds
    ``proof_sha256``, one digest of all siblings, ``folded_root``, and ``verified``,
    which is false for a row that was changed.
    """
    siblings = F.array_join(F.transform("steps", lambda x: F.concat(x["before"], x["after"])), "")
    return manifest.withColumns({"proof_sha256": F.sha2(siblings.cast("binary"), 256), "folded_root": folded(presented)}).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
