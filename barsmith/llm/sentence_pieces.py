"""SentencePiece encoding and decoding by a table of each prefix's last token."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from barsmith.llm.words import text_slices
from barsmith.sources.tables import read_table, ship_package

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
# Words or pairs of tokens that a task remembers before it starts afresh.
HELD = 400_000


class PieceEncoder:
    """Encodes and decodes words with the pieces of a merge-type SentencePiece model.

    Merging leaves exactly one last token for every prefix of a word.  It is the
    piece that ends there and gets along with the last token of the prefix before
    it: merging the two pieces' characters gives the two pieces again.  An automaton
    finds the pieces that end at each character, so a word of any length takes linear
    time, and its ids are read off the table from the end.
    """

    def __init__(self, model: bytes) -> None:
        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        self.pieces = [source.id_to_piece(i) for i in range(size)]
        self.bytes = {int(self.pieces[i].strip("<>"), 16): i for i in range(size) if source.is_byte(i)}
        self.byte_of = {i: byte for byte, i in self.bytes.items()}
        plain = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i) or source.is_unused(i))]
        self.scores = {self.pieces[i]: source.get_score(i) for i in plain}
        if len(self.bytes) < 256 or source.normalize("ﬁ  Ａ") != "▁ﬁ▁▁Ａ" or any(re.search("[^▁]▁", x) for x in self.scores):
            raise ValueError("only models that keep texts as they are, fall back to bytes and have no space inside a piece are supported")
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            if self.merged(self.pieces[i]) == [self.pieces[i]]:
                self.automaton.add_word(self.pieces[i], (len(self.pieces[i]), i))
        self.automaton.make_automaton()
        joined = re.compile(f"[{LATIN}][^{LATIN}]|[^{LATIN}{SPACE}][{LATIN}]|\n")
        # Most vocabularies have no piece that goes beyond a run of Latin letters or a line end.
        whole = any(joined.search(x) for x in self.scores)
        self.words = re.compile(" *[^ ]+| +" if whole else f" *[{LATIN}]+| *[^ \n{LATIN}]+| +|\n")
        self.fitting: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        if len(self.fitting) > HELD:
            self.fitting = {}

    def merged(self, text: str) -> list[str]:
        """Merge characters by score, the leftmost first among equals."""
        parts, none = list(text), float("-inf")
        while len(parts) > 1:
            scores = [self.scores.get(a + b, none) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == none:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves a border between two neighbouring tokens."""
        a, b = self.pieces[left], self.pieces[right]
        found = self.fitting[left << 32 | right] = self.merged(a + b) == [a, b]
        return found

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, whose spaces are written as in the pieces."""
        last, known = [-1] * (len(word) + 1), self.fitting.get
        for end, (size, piece) in self.automaton.iter(word):
            end += 1
            if last[end] < 0:
                before = last[end - size]
                # Characters without a piece have no last token and merge with nothing.
                if before >= 0:
                    fits = known(before << 32 | piece)
                    if not (self.fits(before, piece) if fits is None else fits):
                        continue
                last[end] = piece
        ids, end = [], len(word)
        while end:
            piece = last[end]
            if piece < 0:
                ids += [self.bytes[x] for x in reversed(word[end - 1].encode())]
                end -= 1
            else:
                ids.append(piece)
                end -= len(self.pieces[piece])
        ids.reverse()
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, with the space that encoding puts first."""
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.pieces[i] for i in ids]).replace(SPACE, " ")
        found = b"".join([bytes([self.byte_of[i]]) if i in self.byte_of else self.pieces[i].encode() for i in ids])
        return found.decode(errors="replace").replace(SPACE, " ")

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids of each text as 32-bit numbers, and the text they decode to."""
        if len(self.ids) > HELD:
            self.forget()
        parts = [self.words.findall(" " + x.replace(SPACE, " ")) if x else [] for x in texts]
        for word in set(chain.from_iterable(parts)) - self.ids.keys():
            ids = self.encode_word(word.replace(" ", SPACE))
            self.ids[word] = array("i", ids).tobytes()
            self.decoded[word] = self.decode(ids)
        ids, decoded = self.ids.__getitem__, self.decoded.__getitem__
        return [b"".join(map(ids, own)) for own in parts], ["".join(map(decoded, own))[1:] for own in parts]


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encoded(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    own = encoder(model.value)
    for batch in batches:
        for part in text_slices(batch, "text"):
            packed, decoded = own.encode([x or "" for x in part.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(ends.astype(np.int32), np.frombuffer(b"".join(packed), np.int32))
            yield pa.RecordBatch.from_arrays([part.column("id"), ids, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])


def encoded_texts(docs: DataFrame, model_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``<id_column>, ids, decoded`` for each row, as the SentencePiece library gives them.

    There are no begin or end ids.  ``decoded`` is the text that the ids stand for.

    A null text counts as empty and has no ids.  Every row is returned, repeated ones
    too, and other columns are ignored.  A text without spaces is one word and takes
    linear time; tasks hold about 2 MB of texts, or one longer text, at once.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(partial(_encoded, model=model), f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", id_column)


def piece_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    ship_package(spark)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encoded_texts(read_table(spark, data_dir, "documents"), path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
