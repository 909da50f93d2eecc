"""SentencePiece ids and decoded text against the library itself."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from barsmith.llm import sentence_pieces

# Made up to reach odd paths: runs of spaces, the space sign itself, bytes without a piece, control words.
ODD = [
    None, "", " ", "   ", "a  b ", " lead", "a▁b", "é é ﬁ ½ Ａ", "\x00a\x1f", "<s> </s> <unk> <0x41>", "日本語 😀👍🏽", "\t\n a\xa0b　c\r\n\n",
    "x" * 5000, "日本語abc" * 3000, "the end.The END,the", "12,345.67", "same", "same",
]


@pytest.fixture(scope="module")
def model_path(tokenizer_path) -> str:
    return os.path.join(os.path.dirname(tokenizer_path), "piece_bpe_32k.model")


def test_ids_and_decoded_text_equal_the_library(cluster, model_path):
    library = SentencePieceProcessor(model_file=model_path)
    docs = cluster.createDataFrame([(i, x, "clash") for i, x in enumerate(ODD)], "doc_id long, text string, ids string").repartition(3)
    found = {x.doc_id: x for x in sentence_pieces.encoded_texts(docs, model_path).collect()}
    for i, text in enumerate(ODD):
        want = library.encode(text or "")
        assert found[i].ids == want
        assert found[i].decoded == library.decode(want)


def test_random_texts_of_pieces_equal_the_library(model_path):
    library, draw = SentencePieceProcessor(model_file=model_path), random.Random(5)
    with open(model_path, "rb") as file:
        own = sentence_pieces.encoder(file.read())
    pieces = [x.replace("▁", " ") for x in own.scores]
    letters = ["a", "b", " ", "an", "é", "\n", "ß"]
    texts = ["".join(draw.choices(pieces if i % 2 else letters, k=draw.randint(1, 12))) for i in range(600)]
    packed, decoded = own.encode(texts)
    for text, ids, back in zip(texts, packed, decoded):
        want = library.encode(text)
        assert memoryview(ids).cast("i").tolist() == want
        assert back == library.decode(want)


def test_digests_of_a_table(cluster, model_path, tmp_path):
    library = SentencePieceProcessor(model_file=model_path)
    texts = [None, "", "one text", "one text"]
    cluster.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {x.doc_id: x[1:] for x in sentence_pieces.piece_digests(cluster, str(tmp_path), os.path.dirname(model_path)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), library.decode(ids))]
        assert found[i] == (len(ids), *digests)
    cluster.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/none/documents.parquet")
    assert sentence_pieces.piece_digests(cluster, f"{tmp_path}/none", os.path.dirname(model_path)).count() == 0
