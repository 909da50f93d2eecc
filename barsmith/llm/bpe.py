"""Byte-pair encoding and decoding with a transducer lexicon of frequent words."""

from __future__ import annotations

import io
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm import tokenizer_file
from barsmith.llm.lexicon import MAX_BYTES, Lexicon, compile_lexicon
from barsmith.llm.tables import saved, write_bytes
from barsmith.llm.tokenizer_file import TokenizerFile, normalized, pieces
from barsmith.llm.words import text_slices
from barsmith.sources.tables import read_table, run_dir, ship_package

LEXICON_WORDS = 50_000
# Words that a task counts, or pieces it remembers, before it thins them out.
HELD = 200_000


@lru_cache(maxsize=1)
def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class Encoder:
    """Encodes and decodes normalized pieces between white space."""

    def __init__(self, file: TokenizerFile, lexicon: Lexicon | None) -> None:
        if not file.simple or file.settings["decoder"]:
            raise ValueError("only tokenizers that lower-case, drop white space and have no decoder are supported")
        self.file, self.lexicon = file, lexicon
        self.words = regex.compile(file.settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.tokens = {i: t for t, i in file.full.get_vocab(with_added_tokens=True).items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.tokens}
        self.forget()

    def forget(self) -> None:
        self.ids: dict[str, bytes] = {}
        self.decoded: dict[str, str] = {}
        for content, i in self.file.special.items():
            self._keep("\n" + content, [i])

    def _keep(self, piece: str, ids: list[int]) -> None:
        self.ids[piece] = b"".join([self.packed[i] for i in ids])
        self.decoded[piece] = " ".join([self.tokens[i] for i in ids])

    def merged(self, word: bytes) -> list[int]:
        """The ids of one word by the vocabulary's merges."""
        letters = byte_letters()
        return [x.id for x in self.file.full.model.tokenize("".join([letters[b] for b in word]))]

    def learn(self, new: set[str]) -> None:
        """Find the ids of pieces: words of the lexicon there, others by merging."""
        split = {piece: [x.encode() for x in self.words.findall(piece)] for piece in new}
        words = list({x for own in split.values() for x in own})
        found = self.lexicon.find(words) if self.lexicon else [None] * len(words)
        ids = {word: own if own is not None else self.merged(word) for word, own in zip(words, found)}
        for piece, own in split.items():
            self._keep(piece, [i for word in own for i in ids[word]])

    def split(self, text: str) -> list[str]:
        """Pieces of a raw text; a special token is a piece marked by a line feed."""
        if not self.file.has_special.search(text):
            return pieces(normalized(text))
        parts = self.file.has_special.split(text)
        return [x for i, part in enumerate(parts) for x in (["\n" + part] if i % 2 else pieces(normalized(part)))]

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[str]]:
        """The ids of each text as little-endian 32-bit numbers, and the text they decode to."""
        if len(self.ids) > HELD:
            self.forget()
        parts = [self.split(x) for x in texts]
        self.learn({x for own in parts for x in own if x not in self.ids})
        ids, decoded = self.ids.__getitem__, self.decoded.__getitem__
        return [b"".join(map(ids, own)) for own in parts], [" ".join(map(decoded, own)) for own in parts]


# Only the latest, as an encoder remembers many pieces and workers outlive a job.
@lru_cache(maxsize=1)
def _encoder(source: str, lexicon: str) -> Encoder:
    return Encoder(tokenizer_file.load(source), Lexicon(np.load(SparkFiles.get(lexicon), mmap_mode="r")))


def _frequent(batches: Iterator[pa.RecordBatch], source: Broadcast, words: int) -> Iterator[pa.RecordBatch]:
    """A task's most frequent words.

    When too many are held, each count falls by the median, and words at zero go;
    a word that is frequent in the whole task always stays.
    """
    encoder, counts = Encoder(tokenizer_file.load(source.value), None), Counter()

    def thinned() -> Counter:
        middle = sorted(counts.values())[len(counts) // 2]
        return Counter({x: n - middle for x, n in counts.items() if n > middle})

    for batch in batches:
        for part in text_slices(batch, "text"):
            for text in part.column("text").to_pylist():
                counts.update(encoder.split(text or ""))
            while len(counts) > HELD:
                counts = thinned()
    found: Counter = Counter()
    for piece, n in counts.items():
        for word in encoder.words.findall(piece) if piece[0] != "\n" else ():
            found[word] += n
    top = [(x, n) for x, n in found.most_common(words) if len(x.encode()) <= MAX_BYTES]
    yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def _encoded(batches: Iterator[pa.RecordBatch], source: Broadcast, lexicon: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(source.value, lexicon)
    for batch in batches:
        for part in text_slices(batch, "text"):
            ids, decoded = encoder.encode([x or "" for x in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], ["id", "ids", "decoded"])


def most_frequent(counts: DataFrame, words: int) -> DataFrame:
    """The ``words`` words with the greatest sums of ``n``, ties in order of the words.

    A small histogram of the sums tells which of them can be among these, so one task
    sorts little more than the result, however many tasks counted.
    """
    sums = saved(counts.groupBy("word").agg(F.sum("n").alias("n")), "words")
    grade = F.floor(F.log2("n") * 8)
    least, reached = None, 0
    for least, held in sorted(sums.groupBy(grade).count().collect(), reverse=True):
        reached += held
        if reached >= words:
            break
    return sums.where(grade >= F.lit(least)).orderBy(F.desc("n"), "word").limit(words)


def encoded_texts(
    docs: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text", lexicon_words: int = LEXICON_WORDS
) -> DataFrame:
    """``<id_column>, ids, decoded`` for each row.

    ``ids`` are the token ids as packed little-endian 32-bit numbers, as training
    loaders map them; ``decoded`` is the text that the vocabulary gives back for
    them.  Both equal the tokenizer library's results.

    The corpus's most frequent words are compiled into an automaton with shared
    suffixes that tasks map into memory.  Words outside it are merged exactly, so
    the choice of words changes the speed only.

    A null text counts as empty and has no ids.  Every row is returned, repeated
    ones too.
    """
    context = docs.sparkSession.sparkContext
    source = context.broadcast(tokenizer_file.read(tokenizer_path))
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counts = docs.select("text").mapInArrow(partial(_frequent, source=source, words=lexicon_words), "word string, n long")
    top = most_frequent(counts, lexicon_words).toArrow()
    encoder = Encoder(tokenizer_file.load(source.value), None)
    words = [x.encode() for x in top["word"].to_pylist()]
    path = f"{run_dir(docs.sparkSession, 'lexicon')}/{uuid.uuid4().hex}.npy"
    packed = io.BytesIO()
    np.save(packed, compile_lexicon({x: encoder.merged(x) for x in words}))
    write_bytes(docs.sparkSession, path, packed.getvalue())
    context.addFile(path)
    kind = docs.schema["id"].dataType.simpleString()
    encode = partial(_encoded, source=source, lexicon=os.path.basename(path))
    return docs.mapInArrow(encode, f"id {kind}, ids binary, decoded string").withColumnRenamed("id", id_column)


def encoding_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    ship_package(spark)
    return digests(read_table(spark, data_dir, "documents"), tokenizer_dir)


def digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What a second tokenizer run must reproduce: counts and SHA-256 digests per document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_texts(docs, path).select(
        "doc_id",
        F.expr("length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
