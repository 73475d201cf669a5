"""How the sources of a language differ in their words, and which words set each apart.

A word's frequency in a source is compared with that in the whole language. The more a
source uses a word and the less the language does, the further apart they are. So a word
can only be among the first k of a source if fewer than k others are used as much there,
as little in the language, and come first by name. Each task drops all words but these, its
skyband, and only the skybands meet to be ranked.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.tables import read_table, stored

LEAST_DOCUMENTS = 30
TOP_TERMS = 50
TERMS_HELD = 1 << 19
CELLS_AT_ONCE = 1 << 21
BLOCK_ROWS = 1 << 16
ROWS_TOGETHER = 1024

# A-Z are lower-cased; other ASCII characters than letters separate terms.
_LETTERS = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalpha() else 32 for c in range(256))


def _term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, count (occurrences), docs (documents with the term), summed in the tasks first."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, holders = defaultdict(Counter), defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), counts in total.items():
                terms = list(counts)
                size = len(terms)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()), pa.array(terms, pa.binary()),
                     pa.array(counts.values(), pa.int64()), pa.array(map(holders[lang, source].__getitem__, terms), pa.int64())],
                    names=["lang", "source", "term", "count", "docs"])
            total.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                terms = text.as_py().translate(_LETTERS).split()
                total[lang, source].update(terms)
                holders[lang, source].update(set(terms))
            if sum(map(len, total.values())) > TERMS_HELD:
                yield from flush()
        yield from flush()

    counted = docs.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return (counted.groupBy("lang", "source", F.col("term").cast("string").alias("term"))
            .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def skyband(count: np.ndarray, elsewhere: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Rows that fewer than ``k`` others dominate: by a count as high, one elsewhere as
    low, and an earlier term (terms are numbers here, no two alike)."""
    order = np.lexsort((term, elsewhere, -count))  # all that dominate a row come before it
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), ROWS_TOGETHER):
        part = order[start:start + ROWS_TOGETHER]
        above = lambda rows, by: (elsewhere[by] <= elsewhere[rows, None]) & (term[by] < term[rows, None])
        part = part[above(part, kept).sum(axis=1) < k]
        earlier = np.tri(len(part), k=-1, dtype=bool)
        part = part[above(part, kept).sum(axis=1) + (above(part, part) & earlier).sum(axis=1) < k]
        kept = np.concatenate([kept, part])
    return kept


def _skybands(rows: DataFrame, k: int) -> DataFrame:
    """The rows (lang, source, term, count, lang_count, value) of each source that its skyband in their task holds."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            group = list(zip(table["lang"].to_pylist(), table["source"].to_pylist()))
            starts = [i for i, pair in enumerate(group) if i == 0 or pair != group[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(group)]):
                part = table.slice(start, end - start)
                place = np.argsort(np.argsort(np.array([t.encode() for t in part["term"].to_pylist()], object)))
                held = part.take(pa.array(skyband(part["count"].to_numpy(), part["lang_count"].to_numpy(), place, k)))
                if end < len(group):
                    yield from held.combine_chunks().to_batches()
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return rows.sortWithinPartitions("lang", "source").mapInArrow(keep, rows.schema)


def _distances(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, source, item, value: the summed differences of every two sources of a language.

    ``cells`` has the share of each term that a source uses, ``groups`` the share of those
    it does not. Terms are dealt over blocks; a block's task holds a table of its terms by
    sources for a while and adds up all pairs, of which the result has a row each.
    """
    blocks = max(1, cells.count() // BLOCK_ROWS)
    by_block = cells.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    everywhere = groups.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>")))

    def add_up(used: pa.Table, sources: pa.Table) -> pa.Table:
        names, base = sources["source"].to_pylist(), sources["unused"].to_numpy()
        number = {name: i for i, name in enumerate(names)}
        row = np.array([number[s] for s in used["source"].to_pylist()], np.int64)
        terms, column = np.unique(np.array(used["term"].to_pylist(), object), return_inverse=True)
        order = np.argsort(column, kind="stable")
        row, column, share = row[order], column[order], used["share"].to_numpy()[order]
        total = np.zeros((len(names), len(names)), np.int64)
        width = max(1, CELLS_AT_ONCE // max(1, len(names)))
        for start in range(0, len(terms), width):
            low, high = np.searchsorted(column, [start, start + width])
            table = np.repeat(base[:, None], min(width, len(terms) - start), axis=1)
            table[row[low:high], column[low:high] - start] = share[low:high]
            for i in range(len(names)):
                total[i] += np.abs(table - table[i]).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = sources["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(one), pa.string()), "source": pa.array([names[i] for i in one], pa.string()),
                         "item": pa.array([names[i] for i in other], pa.string()), "value": pa.array(total[one, other], pa.int64())})

    return (by_block.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
            .applyInArrow(add_up, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value, rank: for every source of each language, how far
    it is from each other source (part ``pair``), and its ``top_terms`` most typical terms
    with their distance from the language (part ``term``).

    Terms in fewer than ``least_documents`` documents of a language are left out. Shares are
    in parts per billion, with 5 added to every count. Null lang, source and text are empty
    texts. Repeated rows count each time; a language with one source has no pairs, and an
    empty table gives no rows. Equal values rank by the UTF-8 order of the items.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(_term_counts(filled.withColumn("text", F.col("text").cast("binary"))), "source-terms")
    kept = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= least_documents).drop("docs"))
    kept = stored(kept, "kept-terms")
    used = counts.drop("docs").join(kept, ["lang", "term"])
    share = lambda count, total: F.expr(f"1 + (1000000000BD * ({count} + 5)) div cast({total} + 5 * n_terms as decimal(20, 0))")
    # One row per language, and one per source of it.
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("lang_count").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    groups = stored(filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
                    .select("lang", "source", F.coalesce("total", F.lit(0)).alias("total"), F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
                            F.coalesce("lang_total", F.lit(0)).alias("lang_total")), "sources")
    cells = stored(used.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "count", "lang_count", share("count", "total").alias("share"),
        (share("count", "total") - share("lang_count", "lang_total")).alias("value")), "source-shares")

    unused = F.when(F.col("n_terms") > 0, share("0", "total")).otherwise(F.lit(0))
    pairs = _distances(cells.select("lang", "source", "term", "share"), groups.select("lang", "source", unused.alias("unused")))
    terms = _skybands(cells.where("value > 0").select("lang", "source", "term", "count", "lang_count", "value"), top_terms)
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return ranked(pairs, "pair").unionByName(
        ranked(terms.withColumnRenamed("term", "item"), "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents table diverge, by language."""
    return divergence(read_table(spark, data_dir, "documents"))
