"""Language of code-switched text by a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.words import LETTERS, Words, mixed, text_slices, word_hashes, words_of
from barsmith.sources.tables import read_table, ship_package

UNKNOWN = "und"
WINDOW = 64
FEATURES = 1 << 17


@dataclass
class LanguageModel:
    """Feature weights (one row more for no feature) and transitions between languages."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _hashed(kind: int, value: np.ndarray) -> np.ndarray:
    return (mixed(value.astype(np.uint64) + np.uint64(kind << 40)) % np.uint64(FEATURES)).astype(np.int32)


def word_features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Seven features for each word, and one for each byte of the texts.

    A word has itself (the lexicon) and its first and last one to three bytes (the
    affixes).  A byte inside a word has the n-gram of itself and its neighbours;
    other bytes have the number that stands for no feature.
    """
    letters = np.where(LETTERS[words.data], words.data, 0).astype(np.uint32)
    padded = np.concatenate((np.zeros(3, np.uint32), letters, np.zeros(3, np.uint32)))
    own = [(word_hashes(words) % np.uint64(FEATURES)).astype(np.int32)]
    length, first, last = words.end - words.start, np.zeros(len(words.start), np.uint32), np.zeros(len(words.start), np.uint32)
    for i in range(3):
        inside = length > i
        first = first * 256 + np.where(inside, padded[words.start + 3 + i], 0)
        last = last * 256 + np.where(inside, padded[words.end + 2 - i], 0)
        own += [_hashed(1 + i, first), _hashed(4 + i, last)]
    grams = padded[2:-4] * 65536 + padded[3:-3] * 256 + padded[4:-2]
    table = np.where(letters > 0, _hashed(7, grams), FEATURES).astype(np.int32)
    return np.stack(own, axis=1), table


def emissions(words: Words, features: np.ndarray, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The score of each word for each language."""
    scores = np.add.reduceat(weights[grams], words.start, axis=0)
    for i in range(features.shape[1]):
        scores += weights[features[:, i]]
    return scores


def _messages(whole: np.ndarray, move: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each window of words hears from the words before and after it in its text.

    ``whole`` holds the product of steps through each window, and ``first`` says which
    windows begin a text.  All texts take their nth window at the same time.
    """
    count, size = len(whole), len(move)
    before, after = np.ones((count, size)), np.ones((count, size))
    start = np.flatnonzero(first)
    length = np.diff(start, append=count)
    for i in range(1, length.max()):
        at = start[length > i] + i
        told = np.einsum("ni,nij->nj", before[at - 1], whole[at - 1]) @ move
        before[at] = told / told.sum(axis=1, keepdims=True)
    for i in range(length.max() - 1, 0, -1):
        at = start[length > i] + i
        told = np.einsum("nij,nj->ni", whole[at], after[at]) @ move.T
        after[at - 1] = told / told.sum(axis=1, keepdims=True)
    return before, after


def marginals(scores: np.ndarray, place: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's probability for each language, and the expected transitions.

    Exact forward-backward over texts of any length.  Windows of ``WINDOW`` words are
    first summed up, all at once, and pass messages along their text; then all windows
    are gone through again with the messages they got.  ``place`` counts the words of
    each text from 0.
    """
    size = scores.shape[1]
    chain, at = np.cumsum(place % WINDOW == 0) - 1, place % WINDOW
    local = np.ones((WINDOW, chain[-1] + 1, size))
    there = np.zeros((WINDOW, chain[-1] + 1, 1), bool)
    local[at, chain] = np.exp(scores - scores.max(axis=1, keepdims=True))
    there[at, chain] = True
    move, first = np.exp(transitions), place[place % WINDOW == 0] == 0
    whole = local[0][:, :, None] * np.eye(size)
    if not first.all():
        for t in range(1, WINDOW):
            step = whole @ move * local[t][:, None, :]
            whole = np.where(there[t][:, :, None], step / step.sum(axis=(1, 2), keepdims=True), whole)
    before, after = _messages(whole, move, first)
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[0] = before * local[0]
    forward[0] /= forward[0].sum(axis=1, keepdims=True)
    for t in range(1, WINDOW):
        step = forward[t - 1] @ move * local[t]
        forward[t] = step / step.sum(axis=1, keepdims=True)
    expected, backward[-1] = np.zeros((size, size)), after
    for t in range(WINDOW - 1, 0, -1):
        ahead = local[t] * backward[t]
        total = ((forward[t - 1] @ move) * ahead).sum(axis=1, keepdims=True)
        expected += (forward[t - 1] * there[t] / total).T @ ahead * move
        step = ahead @ move.T
        backward[t - 1] = np.where(there[t], step / step.sum(axis=1, keepdims=True), after)
    border = np.flatnonzero(~first)
    if len(border):
        ahead = local[0, border] * backward[0, border]
        total = ((forward[-1, border - 1] @ move) * ahead).sum(axis=1, keepdims=True)
        expected += (forward[-1, border - 1] / total).T @ ahead * move
    both = (forward * backward)[at, chain]
    return both / both.sum(axis=1, keepdims=True), expected


def fit(texts: list[str], labels: list[str], *, turns: int = 40, rate: float = 0.3, decay: float = 1e-4) -> LanguageModel:
    """Learn weights and transitions from texts in one language each.

    Runs of 5 to 40 words are dealt anew into one long text that keeps switching its
    language, so transitions are learned together with the features.
    """
    languages = sorted(set(labels))
    words = words_of(pa.array(texts, pa.large_string()), LETTERS)
    weights, transitions = np.zeros((FEATURES + 1, len(languages)), np.float32), np.zeros((len(languages),) * 2)
    if len(languages) < 2 or not len(words.start):
        return LanguageModel(languages, weights, transitions)
    label = np.searchsorted(languages, labels)[words.row]
    features, grams = word_features(words)
    random = np.random.default_rng(0)
    cuts = np.cumsum(random.integers(5, 41, len(label) // 5 + 1))
    runs = np.split(np.arange(len(label)), cuts[cuts < len(label)])
    order = np.concatenate([runs[i] for i in random.permutation(len(runs))])
    place, truth = np.arange(len(order)), np.eye(len(languages))[label]
    switches = np.zeros_like(transitions)
    np.add.at(switches, (label[order][:-1], label[order][1:]), 1)
    word_at = np.repeat(np.arange(len(label)), np.diff(words.start, append=len(grams)))
    grams_in = grams[words.start[0] :]
    seen, moved = np.full_like(weights, 1e-8), np.full_like(transitions, 1e-8)
    for _ in range(turns):
        found, expected = marginals(emissions(words, features, grams, weights)[order], place, transitions)
        gap = truth.copy()
        gap[order] -= found
        slope = np.empty_like(weights)
        for k in range(len(languages)):
            slope[:, k] = np.bincount(grams_in, gap[word_at, k], FEATURES + 1)
            for i in range(features.shape[1]):
                slope[:, k] += np.bincount(features[:, i], gap[:, k], FEATURES + 1)
        slope = slope / len(label) - decay * weights / len(languages)
        slope[FEATURES] = 0
        turn = (switches - expected) / len(label)
        seen += slope**2
        moved += turn**2
        weights += rate * slope / np.sqrt(seen)
        transitions += rate * turn / np.sqrt(moved)
    return LanguageModel(languages, weights, transitions)


def text_languages(texts: pa.Array, model: LanguageModel) -> tuple[pa.Array, pa.Array]:
    """The language of each text and its score."""
    words = words_of(texts, LETTERS)
    sums = np.zeros((words.rows, max(1, len(model.languages))))
    count = np.bincount(words.row, minlength=words.rows)
    if len(words.start) and model.languages:
        place = np.arange(len(words.row)) - np.repeat(np.cumsum(count) - count, count)
        found, _ = marginals(emissions(words, *word_features(words), model.weights), place, model.transitions)
        for k in range(found.shape[1]):
            sums[:, k] = np.bincount(words.row, found[:, k], words.rows)
    best = sums.argmax(axis=1)
    score = sums[np.arange(words.rows), best] / np.maximum(count, 1)
    known = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False) & bool(model.languages)
    names = np.array([*model.languages, UNKNOWN], object)
    return pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, np.minimum(score, 1.0), 0.0))


def _predicted(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found = text_languages(part.column("text"), model.value)
            yield pa.RecordBatch.from_arrays([part.column("id"), *found], ["id", "lang_pred", "score"])


def _filled(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, "text"):
            found, _ = text_languages(part.column("text"), model.value)
            found = pc.if_else(pc.equal(found, UNKNOWN), pa.scalar(None, pa.string()), found)
            yield part.set_column(part.schema.get_field_index("lang"), "lang", pc.coalesce(part.column("lang"), found))


def train(labelled: DataFrame, *, rows_per_language: int = 200) -> LanguageModel:
    """A model from ``text, lang`` of a bounded sample: about ``rows_per_language`` rows
    of each language, with their whole texts.

    Rows with a null in either column are left out, and reruns draw the same sample.
    """
    labelled = labelled.select("text", "lang").dropna()
    counts = labelled.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) * F.col("count") < F.lit(rows_per_language * 1_000_003)
    rows = labelled.join(F.broadcast(counts), "lang").where(draw)
    rows = sorted((x.lang, x.text) for x in rows.collect())
    return fit([text for _, text in rows], [lang for lang, _ in rows])


def predict(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, lang_pred, score`` for each row.

    Every word of the whole text gets a probability for each language from its
    letters and its neighbours' languages.  The language with the highest mean
    is the text's, and this mean its score.  A text that is null or has no letter is
    ``und`` with score 0.  Every row is returned, repeated ones too.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return docs.mapInArrow(partial(_predicted, model=shared), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_column)


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows with the language found where ``lang`` is null; all rows and columns stay.

    Where no language is found, ``lang`` stays null.  Only the rows without one go
    through Python.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    unknown = docs.where("lang is null").mapInArrow(partial(_filled, model=shared), docs.schema)
    return docs.where("lang is not null").union(unknown)


def held_out(id_column: str = "doc_id") -> Column:
    """Whether a row is kept from training: a third of all ids."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    ship_package(spark)
    docs = read_table(spark, data_dir, "documents")
    found = predict(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
