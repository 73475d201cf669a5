"""Mixing sources to target weights with a low-discrepancy schedule.

The mix is a row of slots of equally many words. Slot i goes to the source in whose
share of the unit interval the i-th golden-ratio point falls, so that every stretch
of the mix is close to the weights. The k-th slot of a source takes the k-th block of
its shuffled words, starting over when all are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from carelens.llm.tables import read_table, stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
BLOCK_WORDS = 1024
SEED = 42
GOLDEN = 0.6180339887498949
CELLS = 4096
SLOTS_COUNTED_TOGETHER = 1 << 16
ROWS_SUMMED_TOGETHER = 1_000
GROUPS_SUMMED_TOGETHER = 4_096


def _earlier(keys: list[str], *order: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Per source: number (from 0 by name, null last), source_size, target, quota.

    Targets share the sum of all sizes by weight; a source gets ``most_passes`` times
    its size at most, and the excess is shared again among the others. ``quota`` is
    the target in whole words. The table has one row per source, so windows over all
    of it are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("number", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                  (F.col("number") % len(weights) + 1).cast("int")))
               .withColumn("most", F.col("source_size") * most_passes))
    # Sources reach their limit in the order of limit by weight: one does if an equal share of what is left fills it.
    order = Window.orderBy(F.col("most") / F.col("weight"), "number")
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    share = left / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    full = sources.withColumn("full", share * F.col("weight") >= F.col("most"))
    rest = F.sum("source_size").over(every) - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(every), F.lit(0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(rest * F.col("weight") / open_weight)
    return (full.withColumn("target", target)
            .select("source", "number", "source_size", "target", F.round("target").cast("long").alias("quota")))


def _schedule(sources: DataFrame, block_words: int) -> DataFrame:
    """Slots (slot, number, rank): the rank-th slot of source ``number``.

    Points are dealt until each source has about as many slots as its quota needs;
    the few that a source is short of follow at the end, and those beyond its need
    are left out.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    passes, rest = F.expr("quota div source_size"), F.expr("quota % source_size")
    need = sources.where("quota > 0").select("number", (passes * blocks + F.ceil(rest / block_words)).alias("slots"))
    total = F.sum("slots").over(Window.partitionBy())
    upto = F.sum("slots").over(Window.orderBy("number"))
    shares = need.select("number", "slots", ((upto - F.col("slots")) / total).alias("low"), (upto / total).alias("high"))
    cells = shares.select("number", "low", "high", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1)))).alias("cell"))

    count = need.agg(F.sum("slots")).first()[0] or 0
    points = sources.sparkSession.range(count).select(F.col("id").alias("slot"), (F.col("id") * GOLDEN % 1).alias("point"))
    dealt = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= low and point < high")
             .select("slot", "number", F.expr(f"slot div {SLOTS_COUNTED_TOGETHER}").alias("part")))
    parts = dealt.groupBy("number", "part").agg(F.count(F.lit(1)).alias("in_part"))
    before = parts.withColumn("before", F.coalesce(F.sum("in_part").over(_earlier(["number"], "part")), F.lit(0)))
    place = F.row_number().over(Window.partitionBy("number", "part").orderBy("slot")) - 1
    ranked = (dealt.withColumn("place", place).join(before, ["number", "part"])
              .select("slot", "number", (F.col("before") + F.col("place")).alias("rank")))
    given = parts.groupBy("number").agg(F.sum("in_part").alias("given"))
    short = (need.join(given, "number", "left").withColumn("given", F.coalesce("given", F.lit(0))).where("given < slots")
             .select(F.explode(F.sequence("given", F.col("slots") - 1)).alias("rank"), "number", "given")
             .select((F.lit(count) + F.col("rank") - F.col("given")).alias("slot"), "number", "rank"))
    return ranked.join(need, "number").where("rank < slots").select("slot", "number", "rank").unionByName(short)


def _sums_before(sums: DataFrame) -> DataFrame:
    """(number, group, before): what all earlier groups of a source hold. Groups are summed
    together first, so that no task has all groups of a large source."""
    sums = sums.withColumn("part", F.floor(F.col("group") / GROUPS_SUMMED_TOGETHER))
    parts = sums.groupBy("number", "part").agg(F.sum("in_group").alias("in_part"))
    earlier = lambda column, keys, order: F.coalesce(F.sum(column).over(_earlier(keys, order)), F.lit(0))
    return (sums.withColumn("near", earlier("in_group", ["number", "part"], "group"))
            .join(parts.withColumn("far", earlier("in_part", ["number"], "part")), ["number", "part"])
            .select("number", "group", (F.col("far") + F.col("near")).alias("before")))


def _blocks(sized: DataFrame, block_words: int, seed: int) -> DataFrame:
    """The shuffled words of each source in blocks: number, block, row, first (the
    document's word the part starts with), at (its place in the block), words."""
    groups = max(1, sized.count() // ROWS_SUMMED_TOGETHER)
    mixed = (sized.where("size > 0").withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
             .withColumn("group", F.floor((F.col("order") / 2.0 ** 64 + 0.5) * groups)))
    sums = mixed.groupBy("number", "group").agg(F.sum("size").alias("in_group"))
    before = _sums_before(sums)
    within = F.coalesce(F.sum("size").over(_earlier(["number", "group"], "order", "size", "row")), F.lit(0))
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    from_, upto = F.greatest(begin, F.col("block") * block_words), F.least(end, (F.col("block") + 1) * block_words)
    return (mixed.withColumn("within", within).join(before, ["number", "group"])
            .withColumn("begin", F.col("before") + F.col("within"))
            .withColumn("block", F.explode(F.expr(f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})")))
            .select("number", "block", "row", (from_ - begin).alias("first"),
                    (from_ - F.col("block") * block_words).alias("at"), (upto - from_).alias("words")))


def with_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source, size (words; null text: 0), text_hash and a row number, stored."""
    return stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                              F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row")), "sizes")


def mixture(sized: DataFrame, sources: DataFrame, block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """The mix in order of slot and at: slot, at (words of the slot before these), pass
    (how often the source was used up before), row (of ``sized``), first, words: the
    words ``first`` to ``first + words`` of a document, as the slot takes them.

    ``sized`` comes from ``with_sizes``, ``sources`` from ``source_targets``. Each
    source gives exactly its quota, and no document is used again before all of its
    source were. Documents without words are in no slot. The same rows and seed give
    the same mix.
    """
    numbered = sized.join(sources, sized["source"].eqNullSafe(sources["source"])).select(
        "number", "doc_id", "size", "text_hash", "row")
    slots = (_schedule(sources, block_words).join(sources, "number")
             .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
             .withColumn("block", F.col("rank") % F.col("blocks"))
             .withColumn("room", F.col("quota") - F.expr("rank div blocks") * F.col("source_size") - F.col("block") * block_words)
             .select("slot", "number", "block", "room", F.expr("rank div blocks").alias("pass")))
    return (slots.join(_blocks(numbered, block_words, seed), ["number", "block"]).where("at < room")
            .select("slot", "at", "pass", "row", "first", F.least("words", F.col("room") - F.col("at")).alias("words")))


def words_taken(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES,
                block_words: int = BLOCK_WORDS, seed: int = SEED) -> DataFrame:
    """How much of each document the mix takes, and where: doc_id, size, source_size,
    target, taken (words, repeats counted), first_slot, places (words of the mix before
    the document, for each pass), text_hash. One row per row of ``docs``; first_slot and
    places are null for documents that the mix does not take."""
    sized = with_sizes(docs)
    sources = stored(source_targets(sized, weights, most_passes), "sources")
    place = F.col("slot") * block_words + F.col("at")
    taken = mixture(sized, sources, block_words, seed).groupBy("row").agg(
        F.sum("words").alias("taken"), F.min("slot").alias("first_slot"),
        F.array(*[F.min(F.when(F.col("pass") == p, place)) for p in range(math.ceil(most_passes))]).alias("places"))
    return (sized.join(taken, "row", "left").join(sources, sized["source"].eqNullSafe(sources["source"]))
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"),
                    "first_slot", "places", "text_hash"))


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most_passes: int = MOST_PASSES) -> DataFrame:
    """``docs`` as often as the mix takes them, up to ``most_passes`` times; documents
    that it takes less than half of, and those without words, are left out. Rows are in
    the order of the mix, each copy at its own place. Columns are unchanged."""
    taken = words_taken(docs, weights, most_passes)
    times = (taken.where("taken > 0").groupBy("doc_id", "text_hash")
             .agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("_times"),
                  F.array(*[F.min(F.get("places", F.lit(p))) for p in range(math.ceil(most_passes))]).alias("_places"))
             .where("_times > 0"))
    times = times.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.slice("_places", 1, F.col("_times")).alias("_places"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    joined = rows.join(times, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_hash")))
    return joined.select("row", F.explode("_places").alias("_place")).orderBy("_place").select("row.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes from every document, and the slot it starts with."""
    return words_taken(read_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "first_slot")
