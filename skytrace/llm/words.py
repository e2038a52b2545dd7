"""Words of a text, a bounded stretch at a time."""

from __future__ import annotations

from collections.abc import Iterator

#: Bytes of a text whose words are held at a time.
TEXT_BLOCK = 1 << 20


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """The text's words, which ASCII white space separates, ``TEXT_BLOCK`` bytes or one word more at a time.

    A text without words gives one empty list.
    """
    at = 0
    while True:
        end = at + TEXT_BLOCK
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        yield text[at:end].split()
        if end >= len(text):
            return
        at = end
