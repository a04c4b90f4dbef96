"""Split text into the pieces that byte-level BPE merges within."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

import regex

#: The public split pattern of this family of vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces whose ids are remembered in each of two generations, and their longest length.
MAX_PIECES = 150_000
MAX_PIECE = 64

#: Characters below this one can be listed in a plain character class.
LATIN_END = 0x250


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it is visible, else the next one from U+0100."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(0x100 + i): byte for i, byte in enumerate(hidden)}


def _latin_pattern() -> str:
    """``SPLIT_PATTERN`` for texts of characters below ``LATIN_END``, in the syntax of the faster module ``re``."""
    kinds: dict[str, str] = {"L": "", "N": ""}
    for code in range(LATIN_END):
        kind = unicodedata.category(chr(code))[0]
        if kind in kinds:
            kinds[kind] += re.escape(chr(code))
    space = r"\t-\r \x85\xa0"
    pattern = SPLIT_PATTERN.replace(r"[^\s\p{L}\p{N}]", rf"[^{space}{kinds['L']}{kinds['N']}]")
    for name, listed in ((r"\p{L}", kinds["L"]), (r"\p{N}", kinds["N"]), (r"\S", f"^{space}"), (r"\s", space)):
        pattern = pattern.replace(name, f"[{listed}]")
    return pattern


class Splitter:
    """``splitter(text)`` lists the pieces of a text; joined, they are the text."""

    def __init__(self, pattern: str = SPLIT_PATTERN):
        self._any = regex.compile(pattern).findall
        self._latin = re.compile(_latin_pattern()).findall if pattern == SPLIT_PATTERN else self._any
        self._other = re.compile(rf"[^\x00-{chr(LATIN_END - 1)}]").search

    def __call__(self, text: str) -> list[str]:
        return (self._any if self._other(text) else self._latin)(text)


class PieceEncoder(dict):
    """Packed token ids of texts.

    BPE merges within pieces only, and most pieces are frequent words, so the ids
    of each piece are kept and joined.  Once ``most`` pieces are held they become
    the older generation, from which pieces still in use return.
    """

    def __init__(self, encode_piece: Callable[[str], bytes], pattern: str = SPLIT_PATTERN, most: int = MAX_PIECES):
        super().__init__()
        self._most = most
        self._encode_piece, self._split = encode_piece, Splitter(pattern)
        self._older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is None:
            ids = self._encode_piece(piece)
        if len(piece) <= MAX_PIECE:
            if len(self) >= self._most:
                self._older = dict(self)
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._split(text)))
