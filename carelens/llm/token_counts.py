"""Token counts that follow edits without encoding a whole text again.

A text is cut into segments at places no token crosses. Their lengths and token counts
are the leaves of a segment tree whose inner nodes hold sums. An edit finds the leaves
it touches from the root down, encodes those with their neighbouring characters again,
and renews the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelens.llm.text_tokens import text_encoder

SEGMENT_CHARS = 256
BATCH_ROWS = 500

# A segment starts with white space after a visible character: tokens begin there.
SEGMENT = re.compile(r"(?s).{%d,}?\S(?=[ \n])|.+" % SEGMENT_CHARS)


class CountTree:
    """Segment tree over (characters, tokens) of a text's segments.

    ``sums`` has the root at 1 and the children of node i at 2i and 2i + 1. A leaf may
    cover several segments' text after edits; it is then just a longer leaf.
    """

    def __init__(self, leaves: np.ndarray):
        self.width = 1 << max(0, len(leaves) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width:self.width + len(leaves)] = leaves
        level = self.width
        while level > 1:
            self.sums[level // 2:level] = self.sums[level:2 * level].reshape(-1, 2, 2).sum(axis=1)
            level //= 2

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaves(self) -> np.ndarray:
        return self.sums[self.width:]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        node, before = 1, 0
        while node < self.width:
            node *= 2
            if char >= before + self.sums[node, 0]:
                before += int(self.sums[node, 0])
                node += 1
        return node - self.width, before

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2


def apply_edit(text: str, tree: CountTree, start: int, length: int, replacement: str, count) -> tuple[str, int]:
    """Replace ``length`` characters from ``start`` and renew ``tree``.

    Returns the new text and how many characters were encoded. The region holds the
    edit and a character on both sides, widened to whole leaves: both its ends are then
    places no token crosses, in the old text and in the new one.
    """
    start, length = min(max(start, 0), len(text)), max(0, min(length, len(text) - start))
    new = text[:start] + replacement + text[start + length:]
    if not text:
        tree.put(0, len(new), count(new))
        return new, len(new)
    first, begin = tree.leaf_at(max(0, start - 1))
    last, last_begin = tree.leaf_at(min(len(text) - 1, start + length))
    end = last_begin + int(tree.leaves()[last, 0])
    region = new[begin:end + len(new) - len(text)]
    for leaf in range(first + 1, last + 1):
        tree.put(leaf, 0, 0)
    tree.put(first, len(region), count(region))
    return new, len(region)


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of few rows, as each text is held several times while it is worked on."""
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """doc_id, text, n_tokens and the segments' characters and tokens (arrays).

    Null and empty texts have no segments and no tokens.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in _small(batches):
            parts = [SEGMENT.findall(t or "") for t in batch.column("text").to_pylist()]
            counts = np.fromiter(map(len, encoder.encode(pa.array([p for text in parts for p in text], pa.string()))), np.int32)
            chars = np.array([len(p) for text in parts for p in text], np.int32)
            ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
            totals = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[ends]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(totals)), *(pa.ListArray.from_arrays(pa.array(ends), pa.array(v)) for v in (chars, counts))],
                names=["doc_id", "text", "n_tokens", "segment_chars", "segment_tokens"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, text string, n_tokens long, segment_chars array<int>, segment_tokens array<int>")


def recount_edited(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply ``edits``, an array of (start, length, replacement) in order, to counted texts.

    Gives the texts counted anew, in the columns of ``count_tokens``, so that further edits
    can follow; and old_tokens, the count before, and encoded_chars, the characters that
    had to be encoded. Positions outside the text are moved to its ends; null texts are
    empty, null edits and fields change nothing. Rows that repeat are edited each for
    itself, an empty table gives an empty result, and other columns are left out.
    """
    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The regions are short: they go to the tokenizer as they are, without a second store of known pieces.
        plain = text_encoder(tokenizer).tokenizer
        count = lambda text: len(plain.encode(text, add_special_tokens=False))
        for batch in _small(batches):
            rows = []
            for row in batch.to_pylist():
                text, encoded = row["text"] or "", 0
                tree = CountTree(np.array([row["segment_chars"], row["segment_tokens"]], np.int64).reshape(2, -1).T)
                for edit in row["edits"] or []:
                    if edit:
                        text, more = apply_edit(text, tree, edit["start"] or 0, edit["length"] or 0, edit["replacement"] or "", count)
                        encoded += more
                leaves = tree.leaves()
                chars, tokens = leaves[leaves[:, 0] > 0].T
                rows.append({"doc_id": row["doc_id"], "text": text, "n_tokens": tree.tokens, "segment_chars": chars,
                             "segment_tokens": tokens, "old_tokens": row["n_tokens"], "encoded_chars": encoded})
            yield pa.RecordBatch.from_pylist(rows, schema=result)

    result = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_tokens", pa.int64()), ("segment_chars", pa.list_(pa.int32())),
                        ("segment_tokens", pa.list_(pa.int32())), ("old_tokens", pa.int64()), ("encoded_chars", pa.int64())])
    return counted.select("doc_id", "text", "n_tokens", "segment_chars", "segment_tokens", "edits").mapInArrow(
        recount, "doc_id long, text string, n_tokens long, segment_chars array<int>, segment_tokens array<int>, "
                 "old_tokens long, encoded_chars long")
