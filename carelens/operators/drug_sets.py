"""Questions about whole sets of drugs: near-identical formularies, the fewest plans
that cover a list, and what the exclusion lists of any groups of plans share.

Sets are bitmaps over numbered items where results are exact, and sketches where an
estimate will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import contract_plan
from carelens.functions.ranking import sorted_ordinal


def bitmaps(members: DataFrame, owner: str, item: str) -> DataFrame:
    """(owner, bucket, bits): each owner's set of items, 32,768 numbered items to a bucket."""
    numbered = members.join(sorted_ordinal(members, item), item).withColumn("_n", F.col("ordinal") + 1)
    return (numbered.groupBy(owner, F.bitmap_bucket_number("_n").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_n")).alias("bits")))


# ------------------------------------------------------- similar formularies

BANDS = 32
BAND_HASHES = 8


def similar_formularies(listings: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Pairs of formularies (formulary_a < formulary_b) that share at least
    ``min_similarity`` of their drugs at the same tier: shared by listed in either.

    Candidates come from MinHash signatures: two formularies meet if all eight hashes of
    one of 32 bands agree, which at a similarity of 0.8 fails for 3 pairs in 1,000 and at
    0.5 happens to 1 pair in 8. Each is then counted exactly, so no other pair appears.
    """
    item = F.concat_ws("|", "rxcui", F.coalesce(F.col("tier").cast("string"), F.lit("")))
    sets = listings.select("formulary_id", item.alias("item")).distinct().checkpoint()
    hashes = [F.min(F.xxhash64("item", F.col("band") * BAND_HASHES + i)) for i in range(BAND_HASHES)]
    marks = (sets.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))))
             .groupBy("formulary_id", "band").agg(F.xxhash64(*hashes).alias("mark")))
    signatures = marks.groupBy("formulary_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("band", "mark"))),
                                                               lambda x: x["mark"]).alias("marks"))
    rows = signatures.select("formulary_id", "marks", F.posexplode("marks").alias("band", "mark"))
    a, b = (rows.select(F.col("formulary_id").alias(f"formulary_{side}"), F.col("marks").alias(f"marks_{side}"), "band", "mark")
            for side in "ab")
    # Pairs that meet in several bands are taken from the first of them.
    first = F.array_position(F.zip_with("marks_a", "marks_b", lambda x, y: x == y), True) - 1
    pairs = (a.join(b, ["band", "mark"]).where(F.col("formulary_a") < F.col("formulary_b")).where(first == F.col("band"))
             .select("formulary_a", "formulary_b"))

    bits = bitmaps(sets, "formulary_id", "item").checkpoint()
    side = lambda s: bits.select(F.col("formulary_id").alias(f"formulary_{s}"), "bucket", F.col("bits").alias(f"bits_{s}"))
    both = (pairs.join(side("a"), "formulary_a").join(side("b"), ["formulary_b", "bucket"])
            .select("formulary_a", "formulary_b", "bucket", F.explode(F.array("bits_a", "bits_b")).alias("bits"))
            .groupBy("formulary_a", "formulary_b", "bucket").agg(F.bitmap_count(F.bitmap_and_agg("bits")).alias("n"))
            .groupBy("formulary_a", "formulary_b").agg(F.sum("n").alias("both")))
    sizes = sets.groupBy("formulary_id").agg(F.count(F.lit(1)).alias("size"))
    size = lambda s: sizes.select(F.col("formulary_id").alias(f"formulary_{s}"), F.col("size").alias(f"size_{s}"))
    return (both.join(size("a"), "formulary_a").join(size("b"), "formulary_b")
            .select("formulary_a", "formulary_b", (F.col("both") / (F.col("size_a") + F.col("size_b") - F.col("both"))).alias("similarity"))
            .where(F.col("similarity") >= min_similarity))


# ------------------------------------------------------------- fewest plans


def greedy_cover(sets: np.ndarray) -> Iterator[tuple[int, int]]:
    """(row, new items) of ``sets`` (rows of bits as bytes), always the row that adds most
    to those before it, the first of equals, until none adds any."""
    open_ = np.bitwise_or.reduce(sets, axis=0)
    while (left := open_ != 0).any():
        if 2 * left.sum() < left.size:  # bytes without open items need no more counting
            sets, open_ = sets[:, left], open_[left]
        gains = np.bitwise_count(sets & open_).sum(axis=1, dtype=np.int64)
        best = int(gains.argmax())
        yield best, int(gains[best])
        open_ = open_ & ~sets[best]


def fewest_plans(listings: DataFrame, pdim: DataFrame, pairs: DataFrame, drugs: DataFrame | None = None) -> DataFrame:
    """Per county, a short list of plans that together cover all drugs of a list which
    any plan there covers: fips, step, plan_key, n_new, n_covered.

    ``drugs`` (rxcui) is the list, by default all listed drugs. Plans are picked greedily,
    by drugs added, then lower premium (null last), then plan key. Plans of one formulary
    cover the same, so only the first of them takes part; a county's task holds one
    bitmap for each formulary offered there.
    """
    wanted = listings.select("formulary_id", "rxcui")
    if drugs is not None:
        wanted = wanted.join(drugs.select("rxcui").distinct(), "rxcui", "left_semi")
    # Every county gets the sets of its formularies: bytes beyond the last drug stay behind.
    used = (wanted.select(F.count_distinct("rxcui")).scalar() / 8).cast("int") + 1
    sets = bitmaps(wanted, "formulary_id", "rxcui").withColumn("bits", F.substring("bits", F.lit(1), used))
    order = F.struct(F.col("premium").isNull().alias("none"), "premium", "plan_key")
    offers = (pairs.join(pdim.select("plan_key", "formulary_id", "premium"), "plan_key")
              .groupBy("fips", "formulary_id").agg(F.min(order).alias("plan")))

    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["none", "premium", "plan_key"])
        plans = rows.drop_duplicates("plan_key")["plan_key"].tolist()
        place, buckets = {key: i for i, key in enumerate(plans)}, sorted(rows["bucket"].unique())
        width = len(rows["bits"].iloc[0])
        bits = np.zeros((len(plans), len(buckets) * width), np.uint8)
        for key, bucket, held in zip(rows["plan_key"], rows["bucket"], rows["bits"]):
            at = buckets.index(bucket) * width
            bits[place[key], at:at + width] = np.frombuffer(held, np.uint8)
        chosen = pd.DataFrame(list(greedy_cover(bits)), columns=["plan", "n_new"])
        return pd.DataFrame({"fips": rows["fips"].iloc[0], "step": range(1, len(chosen) + 1),
                             "plan_key": [plans[i] for i in chosen["plan"]], "n_new": chosen["n_new"],
                             "n_covered": chosen["n_new"].cumsum()})

    return (offers.join(sets, "formulary_id").select("fips", "plan.*", "bucket", "bits").groupBy("fips")
            .applyInPandas(pick, "fips string, step int, plan_key string, n_new bigint, n_covered bigint"))


# -------------------------------------------------------- exclusion overlap

# Sketches are exact up to 2**14 drugs; beyond, counts are off by about 1% and hardly ever by 5%.
SKETCH_LOG_SIZE = 14


def exclusion_sketches(excluded: DataFrame) -> DataFrame:
    """(contract_plan, drugs): a mergeable summary of each contract and plan's excluded drugs."""
    return (excluded.where(F.col("RXCUI").isNotNull()).groupBy(contract_plan().alias("contract_plan"))
            .agg(F.theta_sketch_agg("RXCUI", SKETCH_LOG_SIZE).alias("drugs")))


def exclusion_overlap(sketches: DataFrame, groups: DataFrame) -> DataFrame:
    """For every two groups of plans, the drugs excluded in either and in both:
    group_a, group_b, n_either, n_shared.

    ``groups`` has rows (group, contract_plan) and few distinct groups, as each two are
    compared; a plan may be in several. Groups without excluded drugs are left out.
    """
    merged = (groups.distinct().join(sketches, "contract_plan").groupBy("group")
              .agg(F.theta_union_agg("drugs", SKETCH_LOG_SIZE).alias("drugs"))).checkpoint()
    a, b = (merged.select(F.col("group").alias(f"group_{s}"), F.col("drugs").alias(f"drugs_{s}")) for s in "ab")
    either = F.theta_sketch_estimate(F.theta_union("drugs_a", "drugs_b", SKETCH_LOG_SIZE))
    shared = F.theta_sketch_estimate(F.theta_intersection("drugs_a", "drugs_b"))
    return (a.join(b, F.col("group_a") < F.col("group_b"))
            .select("group_a", "group_b", either.alias("n_either"), F.least(shared, either).alias("n_shared")))
