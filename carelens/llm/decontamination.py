"""Finding benchmark texts in documents by Wu-Manber search for many word runs at once.

The runs searched for are all windows of ten words of the items. Words take the place of
characters. The last two words of the place under test tell how far the search can jump:
most pairs of words are in no window, and the search goes on nine words further. Where a
window may end, those that end in the same two words are compared in full.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.item_texts import item_blocks, words_of
from carelens.llm.tables import read_table, stored

WINDOW_WORDS = 10
BLOCK = 2
Word = bytes


class WindowSearch:
    """Search for windows of one length, each with the numbers of the items that hold it."""

    def __init__(self, length: int, windows: dict[tuple[Word, ...], set[int]]):
        self.length, self.block = length, min(BLOCK, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[Word, ...], int] = {}
        self.ending: dict[tuple[Word, ...], dict[tuple[Word, ...], set[int]]] = defaultdict(dict)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                part = window[end - self.block:end]
                self.shift[part] = min(self.shift.get(part, self.jump), length - end)
            self.ending[window[-self.block:]][window] = items

    def find(self, words: list[Word]) -> Iterator[tuple[int, set[int]]]:
        """(start, items) of every window in ``words``."""
        shift, jump, block, length = self.shift, self.jump, self.block, self.length
        end = length
        while end <= len(words):
            last = tuple(words[end - block:end])
            step = shift.get(last, jump)
            if step:
                end += step
                continue
            items = self.ending[last].get(tuple(words[end - length:end]))
            if items:
                yield end - length, items
            end += 1


def window_searches(items: list[list[Word]], window_words: int = WINDOW_WORDS) -> list[WindowSearch]:
    """A search for each length of window: ``window_words``, and those of shorter items."""
    windows: dict[int, dict[tuple[Word, ...], set[int]]] = defaultdict(lambda: defaultdict(set))
    for number, words in enumerate(items):
        length = min(window_words, len(words))
        for start in range(len(words) - length + 1):
            windows[length][tuple(words[start:start + length])].add(number)
    return [WindowSearch(length, dict(found)) for length, found in windows.items()]


def joined(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans (start, end) in order, those that overlap or touch made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


RESULT = "n_words long, spans array<struct<start:long,end:long>>, items array<string>"
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _add_block(docs: DataFrame, block: list, window_words: int) -> DataFrame:
    """``docs`` (doc_id, text as binary, and the columns of RESULT) with what the items of ``block`` add."""
    searches = docs.sparkSession.sparkContext.broadcast(window_searches([words for _, words in block], window_words))
    names = [None if item is None else str(item) for item, _ in block]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, items = [], [], []
            for text, old_spans, old_items in zip(batch.column("text"), batch.column("spans"), batch.column("items")):
                words = words_of(text.as_py())
                found, held = [(s["start"], s["end"]) for s in old_spans.as_py()], set()
                for one in searches.value:
                    for start, there in one.find(words):
                        held |= there
                        if found and found[-1][0] <= start <= found[-1][1]:
                            found[-1] = (found[-1][0], max(found[-1][1], start + one.length))
                        else:
                            found.append((start, start + one.length))
                sizes.append(len(words))
                spans.append([{"start": s, "end": e} for s, e in joined(found)])
                items.append(sorted({*old_items.as_py(), *(names[i] for i in held if names[i] is not None)}))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(sizes, pa.int64()), pa.array(spans, SPANS), pa.array(items, pa.list_(pa.string()))],
                names=["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(search, f"doc_id long, text binary, {RESULT}")


def find_items(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document, where it repeats ``window_words`` words in a row of an item: doc_id,
    n_words, spans (start and end in words, apart from each other), items (sorted ids as text).

    An item of fewer words is searched for as a whole; case, marks and spacing do not
    matter. Null and empty texts have no words, rows that repeat are judged alike, and an
    item without an id marks spans only. Without items nothing is found.
    """
    found = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.array().cast("array<struct<start:long,end:long>>").alias("spans"), F.array().cast("array<string>").alias("items"))
    blocks = item_blocks(items)
    block = next(blocks, [])
    while True:
        found = _add_block(found, block, window_words)
        block = next(blocks, None)
        if block is None:
            return found.drop("text")
        found = stored(found, "searched")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    found = find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "spans")
