"""Token ids of whole texts, with a per-worker cache of text pieces.

A byte-level BPE tokenizer never merges across the start of a word, so a text
can be cut before every space or newline that a visible character follows,
and each piece encoded alone. Words repeat, so most pieces come from a cache.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator

from tokenizers import Tokenizer

TOKENIZER_FILE = "byte_bpe_50k.json"
# Text is encoded in slices of about this many characters, so that the pieces
# of one very long document are never all in memory at once.
SLICE_CHARS = 1 << 20
# Cached pieces per worker, and the longest piece that is cached.
CACHE_PIECES = 300_000
CACHE_PIECE_CHARS = 64

_CUT = re.compile(r"(?=[ \n]\S)")
# A space or newline that stands between white space does not start a piece.
_INNER_SPACE = re.compile(r"\s[ \n](?:\s|\Z)")
# A Latin word with an optional space before it and ASCII marks after it.
_LATIN_WORD = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def _byte_letters() -> dict[int, str]:
    """The visible character that byte-level BPE vocabularies write for each byte."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


_BYTE_LETTERS = _byte_letters()


def tokenizer_json(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where a piece starts."""
    start = 0
    while len(text) - start > size:
        cut = _CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def pieces(text: str) -> list[str]:
    """The parts of ``text`` that can be encoded alone; joined, they give it back."""
    if "\0" in text or _INNER_SPACE.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")


class PieceIds(dict):
    """Ids of text pieces as little-endian unsigned 32-bit bytes, filled on demand."""

    def __init__(self, source: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(source)
        config = json.loads(source)
        split = config.get("pre_tokenizer") or {}
        self.by_piece = (config.get("normalizer") is None and split.get("type") == "ByteLevel"
                         and split.get("use_regex", True) and not split.get("add_prefix_space")
                         and config["model"]["type"] == "BPE")
        self.special = [t["content"] for t in config.get("added_tokens", ())]

    def __missing__(self, piece: str) -> bytes:
        ids = self._encode(piece)
        if len(self) < CACHE_PIECES and len(piece) <= CACHE_PIECE_CHARS:
            self[piece] = ids
        return ids

    def _encode(self, piece: str) -> bytes:
        if piece[:1] == "\n" and len(piece) > 1 and not piece[1].isspace():
            return self["\n"] + self[piece[1:]]
        word = _LATIN_WORD.fullmatch(piece)
        if word is None:
            return self.whole(piece)
        letters = word[1].encode().decode("latin-1").translate(_BYTE_LETTERS)
        tokens = [t.id for t in self.tokenizer.model.tokenize(letters)]
        return struct.pack(f"<{len(tokens)}I", *tokens) + (self[word[2]] if word[2] else b"")

    def whole(self, text: str) -> bytes:
        """Ids of ``text`` straight from the tokenizer."""
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of(self, text: str | None) -> bytes:
        """Ids of a whole text, as the tokenizer gives them; null counts as empty."""
        if not text:
            return b""
        if not self.by_piece or any(s in text for s in self.special):
            return self.whole(text)
        return b"".join(b"".join(map(self.__getitem__, pieces(part))) for part in slices(text))


_workers: dict[int, PieceIds] = {}


def piece_ids(source: str) -> PieceIds:
    """This worker's cache for the tokenizer ``source``; it lives as long as the worker."""
    key = hash(source)
    if key not in _workers:
        _workers.clear()
        _workers[key] = PieceIds(source)
    return _workers[key]
