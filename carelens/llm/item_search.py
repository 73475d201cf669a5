"""Ranked lexical search the other way round: documents stream past the queries.

The queries (items) are few and the documents many. So the index holds the items'
terms and is broadcast, each document's counts of these terms pass through it, and every
task keeps a heap of the best documents for each item. The heaps are merged at the end.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.item_texts import item_blocks, words_of
from carelens.llm.tables import read_table, stored

BEST = 20
CELLS_AT_ONCE = 1 << 21
NO_ID = -1 << 63


class ItemIndex:
    """Inverted index of items: for each term, the items that hold it and how often."""

    def __init__(self, items: list[list[bytes]]):
        held = [Counter(words) for words in items]
        self.items = len(items)
        self.terms = {t: i for i, t in enumerate(sorted({t for h in held for t in h}))}
        pairs = sorted((self.terms[t], item, n) for item, h in enumerate(held) for t, n in h.items())
        term, self.item, self.times = np.array(pairs, np.int64).reshape(-1, 3).T
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))

    def scores(self, row: np.ndarray, term: np.ndarray, value: np.ndarray, rows: int) -> np.ndarray:
        """(rows x items) sums of ``value`` over the terms of each row that an item holds."""
        size = np.diff(self.starts)[term]
        at = np.repeat(self.starts[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        out = np.zeros(rows * self.items, np.int64)
        np.add.at(out, np.repeat(row, size) * self.items + self.item[at], np.repeat(value, size) * self.times[at])
        return out.reshape(rows, self.items)


def _term_counts(docs: DataFrame, index) -> DataFrame:
    """doc_id, n (terms in the document), terms and counts (those that some item holds)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = index.value.terms
        for batch in batches:
            sizes, ends, terms, counts = [], [0], [], []
            for text in batch.column(1):
                words = words_of(text.as_py())
                found = Counter(filter(known.__contains__, words))
                sizes.append(len(words))
                terms.extend(map(known.__getitem__, found))
                counts.extend(found.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, kind))
                     for v, kind in ((terms, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _block_matches(docs: DataFrame, block: list, best: int) -> DataFrame:
    spark = docs.sparkSession
    index = spark.sparkContext.broadcast(ItemIndex([words for _, words in block]))
    counted = stored(_term_counts(docs, index), "term-counts")
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    holders = {r.term: r.n for r in counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).collect()}
    weight = np.array([math.floor(1000 * math.log((2 * total.documents + 2) / (2 * holders.get(t, 0) + 1)))
                       for t in range(len(index.value.terms))], np.int64)
    ids = [item for item, _ in block]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps = [[] for _ in ids]
        floor = np.ones(len(ids), np.int64)  # the least score that can still enter each heap
        rows_at_once = max(1, CELLS_AT_ONCE // len(ids))
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                doc, n, terms, counts = batch.columns
                lengths = np.diff(terms.offsets.to_numpy())
                row = np.repeat(np.arange(batch.num_rows), lengths)
                term, times = terms.flatten().to_numpy(), counts.flatten().to_numpy()
                middle = 75 + 25 * n.to_numpy() * total.documents // total.terms
                scores = index.value.scores(row, term, weight[term] * (10 ** 9 * times // (1000 * times + 12 * middle[row])), batch.num_rows)
                doc = doc.fill_null(NO_ID).to_pylist()
                for at, item in zip(*np.nonzero(scores >= floor)):
                    entry = (int(scores[at, item]), -doc[at] if doc[at] != NO_ID else NO_ID)
                    if len(heaps[item]) < best:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == best:
                        floor[item] = max(1, heaps[item][0][0])
        found = [(item, None if doc == NO_ID else -doc, score) for item, heap in enumerate(heaps) for score, doc in heap]
        item, doc, score = zip(*found) if found else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int64()), pa.array(doc, pa.int64()), pa.array(score, pa.int64())],
                                         names=["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    merged = (counted.where("size(terms) > 0").mapInArrow(rank, "item long, doc_id long, score long")
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best))
    names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return stored(merged.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "matches")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents for each item: item_id, rank, doc_id, score.

    A document scores for each term it shares with the item: more for rare terms and for
    frequent use, less in long documents. Whole texts count. Only scores above 0 are given;
    equal ones rank by doc_id, null last. Repeated documents each have a rank, repeated
    items each a list. Null and empty texts match nothing, and empty tables give no rows.
    """
    blocks = [_block_matches(docs, block, best) for block in item_blocks(items)]
    return reduce(DataFrame.unionByName, blocks, docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents most like each benchmark item."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
