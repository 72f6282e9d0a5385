"""Splits texts into the words that byte-level BPE encodes one by one."""

from __future__ import annotations

import re

#: What a byte-level BPE library splits a text by, before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BREAKS = re.compile(r"(?<=\S)(?= )|(?= \S)")
_SPACE_AT_END = re.compile(r" (?:\s|\Z)")


def pretokens(text: str) -> list[str]:
    """Pieces of ``text`` that can be encoded alone; joined, they give it back.

    ``SPLIT`` never matches across the place before a space that has something
    other than white space on either side. Texts are cut at these places only, so a
    piece may hold a few matches (a word and its comma), which the library tells
    apart by its own tables of letters and digits.
    """
    if "\0" in text or _SPACE_AT_END.search(text):
        return _BREAKS.split(text)
    return text.replace(" ", "\0 ").split("\0")
