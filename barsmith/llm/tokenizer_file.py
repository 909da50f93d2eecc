"""A ``tokenizers`` JSON file, prepared for fast and exact use in tasks.

Workers get the file's text with the task, so executors need no copy of it.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import cached_property, lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Encoding, Tokenizer

# White space as the split patterns of tokenizer files know it.
SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_ODD_SPACES = re.compile("[\x1c-\x1f]")
_KNOWN = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]


class TokenizerFile:
    def __init__(self, source: str) -> None:
        self.source = source
        settings = json.loads(source) | {"truncation": None, "padding": None}
        self.full = Tokenizer.from_str(json.dumps(settings))
        self.special = {x["content"]: x["id"] for x in settings["added_tokens"]}
        self.has_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if self.special else r"(?!)")
        self.normalizer = settings["normalizer"]
        self.simple = (self.normalizer or {}).get("normalizers") == _KNOWN
        self.settings = settings

    @cached_property
    def bare(self) -> Tokenizer:
        """The tokenizer without its normalizer, for texts that are normalized already."""
        return Tokenizer.from_str(json.dumps(self.settings | {"normalizer": None}))

    def prepared(self, text: str) -> tuple[Tokenizer, str]:
        """A tokenizer and a text that together give the tokens of ``text``.

        Composition and lower case are much faster here than inside the library,
        and white space never reaches a token.
        """
        if not self.simple or self.has_special.search(text):
            return self.full, text
        text = normalized(text)
        return (self.full, text) if self.has_special.search(text) else (self.bare, text)

    def encodings(self, texts: list[str]) -> list[Encoding]:
        """Encodings, without begin or end tokens, of texts in the order given."""
        ready = [self.prepared(x) for x in texts]
        out: list[Encoding | None] = [None] * len(texts)
        for tokenizer in {id(t): t for t, _ in ready}.values():
            at = [i for i, (t, _) in enumerate(ready) if t is tokenizer]
            for i, found in zip(at, tokenizer.encode_batch_fast([ready[i][1] for i in at], add_special_tokens=False)):
                out[i] = found
        return out


def normalized(text: str) -> str:
    """Composed, lower-case text; each capital sigma becomes a medial one."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def pieces(text: str) -> list[str]:
    """Runs of characters between white space."""
    return [x for x in SPACES.split(text) if x] if _ODD_SPACES.search(text) else text.split()


@lru_cache(maxsize=2)
def load(source: str) -> TokenizerFile:
    return TokenizerFile(source)


def read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()
