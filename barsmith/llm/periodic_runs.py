"""Stretches of text that repeat one passage over and over."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.llm.words import mixed, text_slices

# Lags that are scanned directly; window minima find the longer periods.
SHORT = 8
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _over_windows(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The minimum or maximum of every window of ``width``, a power of two."""
    step = 1
    while step < width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return values


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries agree before the first difference."""
    size, done, end = 64, 0, min(len(a), len(b))
    while done < end:
        stop = min(done + size, end)
        differ = a[done:stop] != b[done:stop]
        if differ.any():
            return done + int(differ.argmax())
        done, size = stop, size * 2
    return end


def _short_periods(words: np.ndarray, repeats: int) -> Iterator[tuple[int, int, int]]:
    for period in range(1, SHORT + 1):
        same = np.concatenate(([False], words[period:] == words[:-period], [False]))
        edges = np.flatnonzero(same[1:] != same[:-1])
        start, end = edges[::2], edges[1::2]
        for i in np.flatnonzero(end - start >= (repeats - 1) * period).tolist():
            yield int(start[i]), int(end[i] - start[i]) + period, period


def _seeds(words: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances of equal minimizers, scale by scale.

    At scale g, every g consecutive words are one gram, and a gram is a minimizer if it
    is the smallest of some g / 2 neighbours.  In a run with a period of g / 2 to g
    words, equal grams lie whole periods apart and windows repeat with the period, so
    some minimizer is followed by its copy one period later.
    """
    grams, size = mixed(words.view(np.uint64)), 1
    while True:
        if len(grams) <= size:
            return
        grams = mixed(grams[:-size] * _STEP + grams[size:])
        size *= 2
        width = size // 2
        if width < SHORT:
            continue
        if width >= longest or len(grams) <= width:
            return
        least = np.pad(_over_windows(grams, width, np.minimum), width - 1)
        place = np.flatnonzero(_over_windows(least, width, np.maximum) == grams)
        order = np.argsort(grams[place], kind="stable")
        place = place[order]
        lag = np.diff(place)
        near = np.flatnonzero((grams[place[1:]] == grams[place[:-1]]) & (lag > width) & (lag <= size))
        near = near[np.lexsort((place[near], lag[near]))]
        yield place[near], lag[near]


def find_runs(words: np.ndarray, longest: int, least: int = 6, repeats: int = 4) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in an array of word numbers, in order.

    A run is a stretch with smallest period ``period`` that cannot be extended, of at
    least ``least`` words and ``repeats`` periods; no period exceeds ``longest``.
    """
    if repeats < 4:
        raise ValueError("runs of fewer than four periods may have no repeated minimizer")
    found = list(_short_periods(words, repeats)) if len(words) > SHORT else []
    for places, lags in _seeds(words, longest):
        reached = (0, 0)
        for place, lag in zip(places.tolist(), lags.tolist()):
            if (lag, place) < reached:
                continue
            end = place + _agree(words[place:], words[place + lag :])
            start = place - _agree(words[:place][::-1], words[: place + lag][::-1])
            reached = (lag, end)
            if end - start >= (repeats - 1) * lag:
                found.append((start, end - start + lag, lag))
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in found:
        if length >= least:
            smallest[start, length] = min(period, smallest.get((start, length), period))
    return sorted((start, length, period) for (start, length), period in smallest.items())


def _runs(batches: Iterator[pa.RecordBatch], least: int, repeats: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = [(x or "").encode().split() for x in part.column("text").to_pylist()]
            size = np.array([len(x) for x in texts])
            first = np.cumsum(size + 1) - size - 1
            number: dict[bytes, int] = defaultdict(count().__next__)
            # Each text ends with a number of its own, which no run can contain.
            words = -1 - np.arange(size.sum() + len(texts))
            inside = np.ones(len(words), bool)
            inside[first + size] = False
            words[inside] = np.fromiter(map(number.__getitem__, chain.from_iterable(texts)), np.int64, size.sum())
            own: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
            for start, length, period in find_runs(words, int(size.max()) // repeats + 1, least, repeats):
                row = int(np.searchsorted(first, start, "right")) - 1
                own[row].append((start - int(first[row]), length, period))
            for row, runs in own.items():
                kept = np.ones(size[row], bool)
                for start, length, period in runs:
                    kept[start + period : start + length] = False
                texts[row] = [texts[row][i] for i in np.flatnonzero(kept).tolist()]
            runs = [[dict(zip(("start", "length", "period"), x)) for x in own.get(row, ())] for row in range(len(texts))]
            kind = pa.list_(pa.struct([(x, pa.int64()) for x in ("start", "length", "period")]))
            collapsed = pa.array([b" ".join(x) for x in texts], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(runs, kind), collapsed], ["id", "runs", "collapsed"])


def periodic_runs(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", least: int = 6, repeats: int = 4
) -> DataFrame:
    """``<id_column>, runs, collapsed`` for each row.

    A run is a stretch of consecutive words with smallest period q, at least ``least``
    words and ``repeats`` (four or more) times q long, that no neighbouring word extends.
    ``runs`` lists ``start`` (a word number from 0), ``length`` and ``period`` in words, by
    start, then period.  ``collapsed`` is the text with one space between words and only
    the first period of every run.

    Words end at ASCII white space and are compared as they are.  A null, empty or blank
    text has no runs and collapses to an empty one.  Every row is returned, repeated ones
    too; other columns are ignored.  Tasks hold about 2 MB of texts, or one longer text,
    at once, and some 20 times that size while they search.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    columns = f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.mapInArrow(partial(_runs, least=least, repeats=repeats), columns).withColumnRenamed("id", id_column)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs)
    best = F.array_max(F.transform("runs", lambda x: F.struct(x["length"].alias("length"), (-x["start"]).alias("start"), (-x["period"]).alias("period"))))
    lines = F.transform("runs", lambda x: F.concat(F.concat_ws(",", x["start"], x["length"], x["period"]), F.lit("\n")))
    start, length, period = -best["start"], best["length"], -best["period"]
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
