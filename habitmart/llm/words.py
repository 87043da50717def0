"""Words of UTF-8 texts, a bounded piece at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text that are split at a time.
PIECE_BYTES = 1 << 20


def word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The text's words (runs without ASCII white space) in order, as lists of bounded size.

    A long text is cut at spaces, never inside a word.
    """
    at = 0
    while len(text) - at > PIECE_BYTES:
        end = text.find(b" ", at + PIECE_BYTES)
        if end < 0:
            break
        yield text[at:end].split()
        at = end
    yield (text[at:] if at else text).split()
