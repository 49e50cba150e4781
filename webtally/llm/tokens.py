"""Token ids of whole texts, encoded word by word with a cache.

Byte-pair encoding never merges across the pieces that a tokenizer's split
pattern cuts, so a text's ids are its pieces' ids in order.  Most pieces repeat,
and looking one up is far cheaper than merging it again.  The patterns below
equal the tokenizers' own on the characters listed; a text with any other
character is encoded whole by the tokenizers library.  The name of a special token
inside a text is ordinary text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"

_LETTER = "A-Za-zªµºÀ-ÖØ-öø-įı-ſ"
_DIGIT = "0-9²³¹¼-¾"
_SPACE = " \t\n\r\f\v"
_UNLISTED = re.compile("[^\u0000-\u001b -\u0084\u0086-\u009f¡-įı-ſ"
                       "‐-‧€]")
_SUFFIXES = "'s|'t|'re|'ve|'m|'ll|'d"
_SPLITS = {
    "ByteLevel": re.compile(f"{_SUFFIXES}| ?[{_LETTER}]+| ?[{_DIGIT}]+| ?[^{_SPACE}{_LETTER}{_DIGIT}]+"
                            f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"),
    "Sequence": re.compile(f"{_SUFFIXES}|[{_LETTER}]+|[{_DIGIT}]|[^{_SPACE}{_LETTER}{_DIGIT}]+"),
}

# Pieces kept per Python worker (about 200 bytes each), and the longest one kept.
MAX_CACHED = 400_000
MAX_CACHED_LENGTH = 64


def tokenizer_path(file: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file)


def _byte_letters() -> dict[int, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return dict(zip(printable, printable)) | {b: 256 + i for i, b in enumerate(rest)}


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids; maps seen pieces to theirs."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self.lower = bool(config["normalizer"])
        self.split = _SPLITS[config["pre_tokenizer"]["type"]]
        self.letters = _byte_letters()

    def __missing__(self, piece: str) -> bytes:
        letters = piece.encode().decode("latin-1").translate(self.letters)
        ids = np.array([t.id for t in self.tokenizer.model.tokenize(letters)], "<u4").tobytes()
        if len(piece) <= MAX_CACHED_LENGTH:
            if len(self) >= MAX_CACHED:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _UNLISTED.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        pieces = self.split.findall(text.lower() if self.lower else text)
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, loaded once per Python worker."""
    return TextEncoder(path)
