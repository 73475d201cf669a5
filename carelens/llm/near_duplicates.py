"""Near-duplicate documents by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most three bits differ in at most one bit of
one of their halves. Each half is therefore indexed under 32 keys, one for every
bit left out; fingerprints that agree in a key are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelens.llm.components import connected_components
from carelens.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 16
RUN_ROWS = 4096
FREE_HALVES = np.array([0xFFFFFFFF << 32, 0xFFFFFFFF], np.uint64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    A-Z are lower-cased, words are runs without ASCII white space, shingles are
    hashed with XXH64. A bit is set if more than half the shingles have it. A text
    with fewer words is one shingle; one without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle_words - 1]
        n = min(SHINGLES_AT_ONCE, count - start)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(part[i:i + shingle_words]), HASH_SEED)
                              for i in range(n)), "<u8", n)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, name: str = "fingerprint") -> DataFrame:
    """``docs`` with the SimHash of ``text`` as long column ``name``."""
    @F.pandas_udf("long")
    def fingerprint(texts):
        return texts.map(lambda t: simhash(t, shingle_words)).astype("int64")

    return docs.withColumn(name, fingerprint("text"))


def _index(prints: DataFrame) -> DataFrame:
    """64 keys for each fingerprint: a half of it with one bit left out."""
    half = F.expr("shiftrightunsigned(fingerprint, 32 * (bit div 32)) & 4294967295L")
    one = F.expr("shiftleft(1L, bit % 32)")
    return (prints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
            .select(F.shiftleft(F.col("bit").cast("long"), 32).bitwiseOR(half.bitwiseAND(F.bitwise_not(one))).alias("key"),
                    F.expr("if(bit < 32, -4294967296L, 4294967295L)").alias("free"), "fingerprint"))


def _stars(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all prints within reach of each other, one for each print at most."""
    links = []
    while len(prints) > 1:
        first, prints = prints[0], prints[1:]
        edge = [first]
        while edge and len(prints):
            near = np.bitwise_count(prints ^ edge.pop()) <= max_bits
            edge.extend(prints[near])
            links.extend((int(first), int(p)) for p in prints[near])
            prints = prints[~near]
    return links


def _narrower(rows: np.ndarray, max_bits: int) -> np.ndarray:
    """The (key, free bits, print) rows of one key under narrower keys.

    The bits that the key leaves free are cut into one part more than bits may
    differ, so that two prints within reach agree in a part at least.
    """
    key, free = (int(x) for x in rows[0, :2])
    prints = rows[:, 2]
    out = []
    for part in np.array_split([b for b in range(64) if free >> b & 1], max_bits + 1):
        fixed = sum(1 << int(b) for b in part)
        salt = xxhash.xxh64_intdigest(np.array([key, fixed], np.uint64).tobytes())
        keys = prints & np.uint64(fixed) ^ np.uint64(salt)
        out.append(np.column_stack([keys, np.full_like(prints, free & ~fixed), prints]))
    return np.concatenate(out)


def _linker(max_bits: int, run_rows: int):
    """Task code over (key, free bits, print) rows sorted by key.

    Prints of a key within reach are linked: rows (print, print, null). A key with
    more than ``run_rows`` prints is not held in memory: its rows are given back
    under narrower keys, (key, free bits, print), for another pass.
    """
    def as_batch(a, b, c) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([a, b, c], names=["a", "b", "fingerprint"])

    def again(rows) -> pa.RecordBatch:
        return as_batch(*(pa.array(c.view(np.int64)) for c in _narrower(rows, max_bits).T.copy()))

    def linked(rows, starts) -> Iterator[pa.RecordBatch]:
        sizes = np.diff(starts, append=len(rows))
        # Prints with an equal half meet under its first key. Its other keys serve pairs that differ in the bit left out.
        bit = rows[:, 0] >> np.uint64(32) & np.uint64(63)
        value = rows[:, 2] >> bit & np.uint64(1)
        differ = np.minimum.reduceat(value, starts) != np.maximum.reduceat(value, starts)
        first = ~np.isin(rows[starts, 1], FREE_HALVES) | (bit[starts] % np.uint64(32) == 0)
        links = []
        for s, n in zip(*(x[(sizes > 1) & (differ | first)] for x in (starts, sizes))):
            if n > run_rows:
                yield again(rows[s:s + n])
            else:
                links.extend(_stars(rows[s:s + n, 2], max_bits))
        if links:
            a, b = np.array(links, np.uint64).T.copy().view(np.int64)
            yield as_batch(pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((0, 3), np.uint64)
        wide = None  # a key of which rows were given back: so are the rest
        for batch in batches:
            held = np.concatenate([held, np.column_stack([c.to_numpy().view(np.uint64) for c in batch.columns])])
            if wide is not None:
                more = held[:, 0] == wide
                if more.any():
                    yield again(held[more])
                wide = wide if more.all() else None
                held = held[~more]
            if not len(held):
                continue
            starts = np.flatnonzero(np.concatenate([[True], held[1:, 0] != held[:-1, 0]]))
            if len(starts) > 1:
                yield from linked(held[:starts[-1]], starts[:-1])
            held = held[starts[-1]:]
            if len(held) > run_rows:
                wide = held[0, 0]
                yield again(held)
                held = held[:0]
        if len(held):
            yield from linked(held, np.zeros(1, np.int64))

    return link


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, run_rows: int = RUN_ROWS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    Not every pair is given: within a key, each group of prints in reach becomes a
    star, so a group of thousands costs thousands of links and not their square.
    """
    if max_bits > 3:
        raise ValueError("two halves with one bit left out find at most 3 differing bits")
    rows, links = _index(prints.select("fingerprint").distinct()), None
    while True:
        found = stored(rows.repartition("key").sortWithinPartitions("key")
                       .mapInArrow(_linker(max_bits, run_rows), "a long, b long, fingerprint long"), "links")
        pairs = found.where("fingerprint is null").select("a", "b")
        links = pairs if links is None else links.unionByName(pairs)
        rows = found.where("fingerprint is not null").select(F.col("a").alias("key"), F.col("b").alias("free"), "fingerprint")
        if rows.isEmpty():
            return links


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, text_hash, fingerprint (long), group (long) and
    component_id, the smallest doc_id of its group.

    Fingerprints that differ in ``max_bits`` bits or fewer are linked, and linked
    documents form a group, over any number of steps. Null and empty texts have
    fingerprint 0 and are linked like others. Null doc_ids count only where a group
    has no other. Repeated rows stay; an empty table gives an empty result.
    """
    prints = stored(with_fingerprint(docs.select("doc_id", "text"), shingle_words)
                    .select("doc_id", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    found = connected_components(fingerprint_links(prints, max_bits))
    grouped = (distinct.join(found, F.col("fingerprint") == F.col("node"), "left")
               .select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    return prints.join(grouped.select("fingerprint", "group").join(smallest, "group"), "fingerprint")


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, that with the smallest
    doc_id (null last); of rows equal in doc_id and text, one stays. Columns are unchanged."""
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    best = groups.groupBy("group").agg(F.min(order).alias("best")).select("best.doc_id", "best.text_hash")
    id_, hash_ = F.coalesce(F.col("doc_id"), F.lit(0)), F.xxhash64("text")
    keys = best.select(F.col("doc_id").isNull().alias("_no_id"), F.coalesce("doc_id", F.lit(0)).alias("_id"),
                       F.col("text_hash").alias("_hash"))
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").isNull().alias("_no_id"), id_.alias("_id"), hash_.alias("_hash"))
    first = F.row_number().over(Window.partitionBy("_no_id", "_id", "_hash").orderBy("_hash"))
    return (keyed.join(keys, ["_no_id", "_id", "_hash"], "left_semi").withColumn("_copy", first)
            .where("_copy = 1").select("row.*"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
