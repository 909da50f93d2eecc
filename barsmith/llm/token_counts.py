"""Exact token counts, with huge texts encoded in overlapping chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from barsmith.llm import tokenizer_file
from barsmith.llm.words import text_slices
from barsmith.sources.tables import read_table, ship_package

CHUNK, OVERLAP = 1 << 15, 1 << 8


def _word_starts(found: Encoding, offset: int) -> dict[int, int]:
    """Where in the text each word begins, and the number of its first token."""
    words, spans = found.word_ids, found.offsets
    return {offset + spans[i][0]: i for i in range(len(words)) if not i or words[i] is None or words[i] != words[i - 1]}


def spliced_ids(tokenizer: Tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[list[int]]:
    """The ids of ``text`` in pieces, each from one chunk.

    Neighbouring chunks overlap.  Words are split from left to right without
    looking back, so from a place where both chunks begin a word, they agree to
    the end; there they are spliced.  The last word of a chunk may be cut, so the
    place must lie before its end.  Without a common place the overlap doubles,
    and then the chunk.
    """

    def encoded(start: int, length: int) -> tuple[Encoding, dict[int, int], int]:
        found = tokenizer.encode(text[start : start + length], add_special_tokens=False)
        return found, _word_starts(found, start), start + length

    start, first = 0, 0
    found, begins, end = encoded(0, chunk)
    while end < len(text):
        shared, length = overlap, end - start
        while True:
            low = max(start + 1, end - shared)
            following, following_begins, following_end = encoded(low, max(chunk, 2 * shared))
            common = [x for x in begins if x >= low and x in following_begins and begins[x] >= first]
            if common or low == start + 1:
                break
            shared *= 2
        if not common:
            found, begins, end = encoded(start, 2 * length)
            continue
        place = max(common)
        yield found.ids[first : begins[place]]
        start, found, begins, end, first = low, following, following_begins, following_end, following_begins[place]
    yield found.ids[first:]


def _counts(batches: Iterator[pa.RecordBatch], source: Broadcast, chunk: int) -> Iterator[pa.RecordBatch]:
    file = tokenizer_file.load(source.value)
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = [x or "" for x in part.column("text").to_pylist()]
            counts = np.zeros(len(texts), np.int64)
            short = [i for i, x in enumerate(texts) if len(x) <= chunk]
            counts[short] = [len(x.ids) for x in file.encodings([texts[i] for i in short])]
            for i in {*range(len(texts))} - {*short}:
                counts[i] = sum(map(len, spliced_ids(*file.prepared(texts[i]), chunk)))
            yield pa.RecordBatch.from_arrays([part.column("id"), part.column("bytes"), pa.array(counts)], ["id", "bytes", "tokens"])


def token_counts(
    docs: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text", chunk: int = CHUNK
) -> DataFrame:
    """``<id_column>, n_bytes, n_tokens`` for each row, as the tokenizer file's library counts.

    No begin or end tokens are added, and nothing is cut or padded.  Texts of over
    ``chunk`` characters are encoded chunk by chunk, so memory does not grow with
    them.  A null text counts as empty; every row is returned, repeated ones too.
    """
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_file.read(tokenizer_path))
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("bytes"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(partial(_counts, source=source, chunk=chunk), f"id {kind}, bytes long, tokens long")
    return counted.toDF(id_column, "n_bytes", "n_tokens")


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Size and token count of every document, and whether it exceeds a context of ``limit`` tokens."""
    ship_package(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return token_counts(read_table(spark, data_dir, "documents"), path).withColumn("over_limit", F.col("n_tokens") > limit)
