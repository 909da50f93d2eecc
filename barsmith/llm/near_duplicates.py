"""Near-duplicate documents by ProbMinHash signatures, banding and verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.blocks import block_cells, by_cell, roots, whole_cells
from barsmith.llm.components import connected_components
from barsmith.llm.tables import saved
from barsmith.llm.words import mixed, text_slices, word_hashes, words_of
from barsmith.sources.tables import read_table, ship_package

BANDS, BAND_SIZE = 20, 6
SLOTS = 240
# How far below the threshold a signature's estimate may lie: over three standard deviations.
SLACK = 0.08
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _keys(row: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mixed(value ^ mixed(row.astype(np.uint64) + np.uint64(1)))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words: text number, hash and count, by text.

    A text of fewer words has one shingle, all its words.
    """
    words = words_of(texts)
    hashes = np.concatenate((word_hashes(words), np.zeros(size, np.uint64)))
    count = np.bincount(words.row, minlength=words.rows)
    place = np.arange(len(words.row)) - np.repeat(np.cumsum(count) - count, count)
    total = count[words.row]
    first = np.flatnonzero(place <= np.maximum(total - size, 0))
    value = np.zeros(len(first), np.uint64)
    for i in range(size):
        value = value * _STEP + np.where(place[first] + i < total[first], hashes[first + i], np.uint64(0))
    row = words.row[first]
    key = _keys(row, value)
    order = np.argsort(key)
    new = np.flatnonzero(np.diff(key[order], prepend=~key[order[:1]]))
    times = np.diff(new, append=len(key))
    picked = order[new]
    by_row = np.argsort(row[picked], kind="stable")
    return row[picked][by_row], value[picked][by_row], times[by_row]


def prob_minhash(row: np.ndarray, value: np.ndarray, weight: np.ndarray, rows: int, size: int) -> np.ndarray:
    """ProbMinHash signatures: ``rows`` by ``size`` element hashes.

    Each element is a Poisson process whose rate is its weight; each arrival
    goes to a random signature slot, and a slot keeps its earliest arrival.  An
    element stops once its clock has passed the latest arrival that its text
    still keeps.  Two texts agree in a slot with the probability Jaccard
    similarity of their weights.
    """
    earliest, kept = np.full(rows * size, np.inf), np.zeros(rows * size, np.uint64)
    limit, clock, turn = np.full(rows, np.inf), np.zeros(len(row)), np.zeros(1, np.uint64)
    while len(row):
        turn += _STEP
        draw = mixed(value + turn)
        clock = clock - np.log(((draw >> np.uint64(11)) + 0.5) * 2.0**-53) / weight
        on = clock < limit[row]
        row, value, weight, clock, draw = row[on], value[on], weight[on], clock[on], draw[on]
        slot = row * size + (mixed(draw) % np.uint64(size)).astype(np.int64)
        np.minimum.at(earliest, slot, clock)
        won = earliest[slot] == clock
        kept[slot[won]] = value[won]
        limit = earliest.reshape(rows, size).max(axis=1)
    return kept.reshape(rows, size)


def _sketches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            n = part.num_rows
            row, value, times = shingles(part.column("text"), size)
            # Equal weights, so signatures estimate the similarity that links are held to.
            signature = prob_minhash(row, value, np.ones(len(row)), n, SLOTS)
            banded = signature[:, : BANDS * BAND_SIZE].reshape(n, BANDS, BAND_SIZE)
            bands = np.zeros((n, BANDS), np.uint64)
            for i in range(BAND_SIZE):
                bands = bands * _STEP + banded[:, :, i]
            bands = mixed(bands + np.arange(BANDS, dtype=np.uint64))
            some, at = np.unique(row, return_index=True)
            content = np.zeros((2, n), np.uint64)
            if len(some):
                for i in range(2):
                    content[i, some] = np.add.reduceat(mixed(value + np.uint64(i)) * times.astype(np.uint64), at)
            empty = np.ones(n, bool)
            empty[some] = False
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id"),
                    pa.array(content[0].view(np.int64), mask=empty),
                    pa.array(content[1].view(np.int64), mask=empty),
                    pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * BANDS, bands.reshape(-1).view(np.int64)),
                    pa.array([x.tobytes() for x in signature.astype(np.uint8)], pa.binary()),
                ],
                ["id", "content_a", "content_b", "bands", "signature"],
            )


def _sliced_shingles(batch: pa.RecordBatch, column: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row number and hash of the distinct shingles of a batch, taken slice by slice.

    Only the hashes of all rows are held at once, not what it takes to find them.
    """
    rows, values, first = [np.empty(0, np.int32)], [np.empty(0, np.uint64)], 0
    for part in text_slices(batch, column):
        row, value, _ = shingles(part.column(column), size)
        rows.append((row + first).astype(np.int32))
        values.append(value)
        first += part.num_rows
    return np.concatenate(rows), np.concatenate(values)


def similarity(left: pa.Array, right: pa.Array, size: int) -> np.ndarray:
    """Jaccard similarity of the distinct shingles of each pair of texts."""
    (row_a, value_a, _), (row_b, value_b, _) = shingles(left, size), shingles(right, size)
    _, a, _ = np.intersect1d(_keys(row_a, value_a), _keys(row_b, value_b), assume_unique=True, return_indices=True)
    both = np.bincount(row_a[a], minlength=len(left))
    either = np.bincount(row_a, minlength=len(left)) + np.bincount(row_b, minlength=len(left)) - both
    return both / np.maximum(either, 1)


def _similar(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (inner for outer in text_slices(batch, "text_b") for inner in text_slices(outer, "text_a")):
            close = similarity(part.column("text_a"), part.column("text_b"), size) >= threshold - 1e-12
            yield part.select(["a", "b"]).filter(pa.array(close))


def _signatures(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(column).to_pylist()), np.uint8).reshape(-1, SLOTS)


def _likely_pairs(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree in a share of ``least`` slots."""
    for batch in batches:
        agree = (_signatures(batch, "signature_a") == _signatures(batch, "signature_b")).mean(axis=1)
        yield batch.select(["a", "b"]).filter(pa.array(agree >= least))


def _groups(batch: pa.RecordBatch) -> np.ndarray:
    return np.unique(np.asarray(batch.column("own")), return_inverse=True)[1]


def _likely_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Rows of a cell with a likely partner in another group."""
    for batch, cells in whole_cells(batches):
        signature, own, likely = _signatures(batch, "signature"), _groups(batch), np.zeros(batch.num_rows, bool)
        for left, right in cells:
            for a in np.array_split(left, 1 + len(left) * len(right) // 50_000):
                i, j = np.nonzero(own[a][:, None] != own[right][None, :])
                close = (signature[a[i]] == signature[right[j]]).mean(axis=1) >= least
                likely[a[i[close]]] = likely[right[j[close]]] = True
        yield batch.select(["id"]).filter(pa.array(likely))


def _linked_rows(batches: Iterator[pa.RecordBatch], size: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """Links that join the groups of a cell, as few as it takes.

    Shared shingles of all pairs are counted at once, as a product of matrices that
    say which text has which shingle.
    """
    for batch, cells in whole_cells(batches):
        row, value = _sliced_shingles(batch, "text", size)
        own, count = _groups(batch), np.bincount(row, minlength=batch.num_rows)
        begin = np.cumsum(count) - count
        found = [np.empty((2, 0), np.int64)]

        def owned(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            place = np.arange(count[rows].sum()) - np.repeat(np.cumsum(count[rows]) - count[rows], count[rows])
            return np.repeat(np.arange(len(rows)), count[rows]), value[np.repeat(begin[rows], count[rows]) + place]

        for left, right in cells:
            (row_a, value_a), (row_b, value_b) = owned(left), owned(right)
            shared = np.intersect1d(value_a, value_b)
            both = np.zeros((len(left), len(right)), np.float32)
            for at in range(0, len(shared), 4096):
                sides = []
                for rows, values, n in ((row_a, value_a, len(left)), (row_b, value_b, len(right))):
                    part = shared[at : at + 4096]
                    column = np.minimum(np.searchsorted(part, values), len(part) - 1)
                    inside = part[column] == values
                    side = np.zeros((n, 4096), np.float32)
                    side[rows[inside], column[inside]] = 1
                    sides.append(side)
                both += sides[0] @ sides[1].T
            either = count[left][:, None] + count[right][None, :] - both
            i, j = np.nonzero((both >= threshold * either - 1e-3) & (own[left][:, None] != own[right][None, :]))
            found.append(np.stack((left[i], right[j])))
        root = roots(batch.num_rows, *np.concatenate(found, axis=1))
        moved = np.flatnonzero(root != np.arange(batch.num_rows))
        ids = batch.column("id")
        yield pa.RecordBatch.from_arrays([ids.take(pa.array(moved)), ids.take(pa.array(root[moved]))], ["a", "b"])


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """``<id_column>, group_id`` for each distinct id: the smallest id of its group.

    Groups are the connected components of links between texts whose word
    shingles have a similarity of ``threshold`` or more.  Case and the amount of
    white space do not count.

    * Texts with equal shingles collapse to one before anything is compared.
    * The rest meet in the buckets of their signature bands.  First every text is
      compared with one text only, the leader of most of its buckets, so a large group
      costs one comparison a text.
    * Buckets that still hold several groups then compare the texts outside their
      largest group with all others, in blocks, so no link between groups is lost.
      Signatures tell first which texts can have a partner at all.
    * A null, empty or blank text is a group of its own.  Rows that repeat an id
      count once.  Rows without an id are left out.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    kind = docs.schema["id"].dataType.simpleString()
    columns = f"id {kind}, content_a long, content_b long, bands array<long>, signature binary"
    sketches = saved(docs.mapInArrow(partial(_sketches, size=shingle_words), columns), "sketches")
    texts = sketches.where("content_a is not null").groupBy("content_a", "content_b").agg(
        F.min(F.struct("id", "bands", "signature")).alias("first")
    )
    texts = saved(texts.select("content_a", "content_b", "first.*"), "distinct")
    signatures = texts.select("id", "signature")
    entries = texts.select("id", F.explode("bands").alias("bucket"))
    leaders = entries.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("n")).where("n > 1")
    entries = saved(entries.join(leaders, "bucket").select("bucket", "id", "leader"), "entries")

    def texts_of(ids: DataFrame) -> DataFrame:
        return docs.join(saved(ids.toDF("id").distinct(), "ids"), "id").groupBy("id").agg(F.min("text").alias("text"))

    votes = entries.where("id <> leader").groupBy("id", "leader").count()
    pairs = votes.groupBy(F.col("id").alias("b")).agg(F.max_by("leader", F.struct("count", "leader")).alias("a"))
    pairs = pairs.join(signatures.toDF("a", "signature_a"), "a").join(signatures.toDF("b", "signature_b"), "b")
    pairs = saved(pairs.mapInArrow(partial(_likely_pairs, least=threshold - SLACK), f"a {kind}, b {kind}"), "pairs")
    found = saved(texts_of(pairs.select("a").union(pairs.select("b"))), "texts")
    pairs = pairs.join(found.toDF("a", "text_a"), "a").join(found.toDF("b", "text_b"), "b")
    links = pairs.mapInArrow(partial(_similar, size=shingle_words, threshold=threshold), f"a {kind}, b {kind}")
    # All links go from a text to one leader, mostly in stars; chains settle at the end.
    links = saved(links, "links")
    own = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("own"))

    member = entries.join(own, "id", "left").select("bucket", "id", F.coalesce("own", "id").alias("own"))
    main = member.groupBy("bucket", "own").count().groupBy("bucket").agg(
        F.max_by("own", F.struct("count", "own")).alias("main"), F.count("*").alias("groups")
    )
    member = member.join(main.where("groups > 1"), "bucket").select("bucket", "id", "own", (F.col("own") == F.col("main")).alias("settled"))
    member = saved(member, "open")
    cells = by_cell(block_cells(member).join(signatures, "id").select("cell", "side", "id", "own", "signature"))
    likely = saved(cells.mapInArrow(partial(_likely_rows, least=threshold - SLACK), f"id {kind}").distinct(), "likely")
    member = member.join(likely, "id")
    cells = by_cell(block_cells(member).join(saved(texts_of(likely), "texts"), "id").select("cell", "side", "id", "own", "text"))
    rest = cells.mapInArrow(partial(_linked_rows, size=shingle_words, threshold=threshold), f"a {kind}, b {kind}")
    groups = connected_components(links.select("a", "b").union(rest))
    copies = sketches.select("id", "content_a", "content_b").join(
        texts.select("content_a", "content_b", F.col("id").alias("node")), ["content_a", "content_b"], "left"
    )
    found = copies.join(groups, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node", "id")).alias("group_id"))
    return found.withColumnRenamed("id", id_column)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it is the one to keep."""
    ship_package(spark)
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "group_id", (F.col("doc_id") == F.col("group_id")).alias("kept"))
