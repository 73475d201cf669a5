"""Words of texts and of the short texts that they are searched for."""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame

BLOCK_WORDS = 2_000_000
BLOCK_ITEMS = 2_000

# A-Z are lower-cased; ASCII characters that are no letters or digits separate words; all others are part of them.
_LOWER_CASED = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text, A-Z lower-cased; a null text has none."""
    return text.translate(_LOWER_CASED).split() if text else []


def item_blocks(items: DataFrame) -> Iterator[list[tuple[Any, list[bytes]]]]:
    """The (item_id, words) of ``items`` in blocks of bounded size, those without words left out.

    Each block is searched for in a pass of its own, so memory does not grow with the items.
    """
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = words_of((row.text or "").encode())
        if not words:
            continue
        if block and (size + len(words) > BLOCK_WORDS or len(block) >= BLOCK_ITEMS):
            yield block
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    if block:
        yield block
