"""Splitting the bytes of texts into words, in blocks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

BLOCK = 1 << 20


def word_blocks(text: bytes, size: int = BLOCK) -> Iterator[list[bytes]]:
    """The words of ``text``, separated by white space, in lists from about ``size``
    bytes each. Blocks end at spaces, so no word is cut."""
    at = 0
    while at < len(text):
        end = text.find(b" ", at + size)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end
