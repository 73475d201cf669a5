"""Whole-table ordinals and percentile ranks that never funnel a table into one task.

A window with no partition key sorts the whole input in a single task. These
helpers instead range-partition the distinct values, number them inside each
range partition, and add an offset per partition taken from a tiny table of
partition sizes (one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import round_even
from carelens.session import shared_dir


def _num_ranges(df: DataFrame) -> int:
    spark = df.sparkSession
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def _ranged(values: DataFrame, *keys: str) -> DataFrame:
    """Range-partition ``values`` on ``keys`` and tag each row with its range id.

    Range limits are sampled anew each time a plan runs, so the tagged rows are
    kept in the checkpoint folder: all that refers to them sees the same ranges.
    """
    shared_dir(values.sparkSession)
    return (values.repartitionByRange(_num_ranges(values), *keys)
            .withColumn("_range", F.spark_partition_id()).checkpoint())


def _with_offsets(ranged: DataFrame, weight: str | None) -> DataFrame:
    """Per range, the total weight of all earlier ranges."""
    w = F.lit(1) if weight is None else F.col(weight)
    sizes = ranged.groupBy("_range").agg(F.sum(w).alias("_size"))
    # One row per range partition: windows over it are tiny by construction.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
            .withColumn("_n", F.sum("_size").over(Window.partitionBy())))


def sorted_ordinal(df: DataFrame, key: str, name: str = "ordinal") -> DataFrame:
    """Distinct ``key`` values with their zero-based position in ascending order.

    Ties cannot occur (values are distinct); ordinals are 0..n-1 without gaps.
    """
    distinct = df.select(key).where(F.col(key).isNotNull()).distinct()
    ranged = _ranged(distinct, key)
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(key)) - 1)
    offsets = _with_offsets(ranged, None)
    return (local.join(F.broadcast(offsets.select("_range", "_offset")), "_range")
            .select(key, (F.col("_offset") + F.col("_local")).cast("int").alias(name)))


def average_ranks(df: DataFrame, values: list[str]) -> DataFrame:
    """Average-tie percentile ranks of several columns in one range-partitioned pass.

    Returns (metric, value, pct) for every distinct non-null value of each
    column, pct = (rows below + (ties + 1) / 2) / non-null rows of that column.
    Values are compared as doubles.
    """
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(v).alias("metric"), F.col(v).cast("double").alias("value")) for v in values])).alias("x"))
    counts = (long.select("x.metric", "x.value").where(F.col("value").isNotNull())
              .groupBy("metric", "value").agg(F.count(F.lit(1)).alias("_ties")))
    ranged = _ranged(counts, "metric", "value")
    below_in_range = Window.partitionBy("_range", "metric").orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_below", F.coalesce(F.sum("_ties").over(below_in_range), F.lit(0)))
    # One row per (range, metric): windows over it are tiny by construction.
    sizes = ranged.groupBy("_range", "metric").agg(F.sum("_ties").alias("_size"))
    before = Window.partitionBy("metric").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0)))
               .withColumn("_n", F.sum("_size").over(Window.partitionBy("metric"))))
    return (local.join(F.broadcast(offsets.select("_range", "metric", "_offset", "_n")), ["_range", "metric"])
            .select("metric", "value", ((F.col("_offset") + F.col("_below")
                                         + (F.col("_ties") + F.lit(1)) / F.lit(2.0)) / F.col("_n")).alias("pct")))


def average_rank(df: DataFrame, value: str) -> DataFrame:
    """(value, _pct): average-tie percentile rank of one column over the whole table."""
    r = average_ranks(df, [value])
    return r.select(F.col("value").alias(value), F.col("pct").alias("_pct"))


def with_pct_ranks(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Add, for each ``value -> out`` pair, the whole-table average-tie
    percentile rank of ``value`` as column ``out`` (null for null values)."""
    ranks = average_ranks(df, list(outputs))
    out = df
    for value, name in outputs.items():
        r = ranks.where(F.col("metric") == value).select(F.col("value").alias("_v"), F.col("pct").alias(name))
        out = out.join(r, out[value].cast("double") == r["_v"], "left").drop("_v")
    return out


def with_pct_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = average-tie percentile rank of ``value`` over the whole table."""
    return with_pct_ranks(df, {value: out})


def pool_pct_rank(value: str, pool: list[str]) -> "F.Column":
    """Average-tie percentile rank of ``value`` within a bounded pool (a window)."""
    w = Window.partitionBy(*pool) if pool else Window.partitionBy()
    ordered = w.orderBy(F.col(value).asc_nulls_last())
    v = F.col(value)
    n = F.count(v).over(w)
    ties = F.count(F.lit(1)).over(Window.partitionBy(*pool, value))
    rank = F.rank().over(ordered)
    return F.when(v.isNotNull(), (rank + (ties - F.lit(1)) / F.lit(2.0)) / n)


def pool_percentile(value: str, pool: list[str]) -> "F.Column":
    """``round_even(100 * rank, 1)``, or 50 for every row when the pool has at most
    one distinct non-null value."""
    w = Window.partitionBy(*pool) if pool else Window.partitionBy()
    lo, hi = F.min(value).over(w), F.max(value).over(w)
    single = lo.isNull() | (lo == hi)
    return F.when(single, F.lit(50.0)).otherwise(round_even(F.lit(100.0) * pool_pct_rank(value, pool), 1))
