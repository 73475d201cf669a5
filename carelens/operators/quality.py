"""Data-quality gates.

Each gate returns a small DataFrame of measures or violations so it can be
stored and inspected; ``enforce`` raises when a gate fails, collecting only
the gate's own summary rows (never the checked table).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.operators.coverage import listed_formularies


class GateFailed(RuntimeError):
    """A data-quality gate stopped the build."""


def enforce(report: DataFrame, failed: F.Column, what: str, show: int = 20) -> DataFrame:
    """Raise ``GateFailed`` when any report row satisfies ``failed``; else return the report."""
    bad = report.where(failed).limit(show).collect()
    if bad:
        raise GateFailed(f"{what}: {[r.asDict() for r in bad]}")
    return report


# Real-data defaults for the listed formulary and drug counts.
DEFAULT_LISTING_BOUNDS = {"formularies": (200, 500), "drugs": (2_000, 50_000)}


def check_bounds(tables: dict[str, DataFrame], formulary_ndc: DataFrame,
                 bounds: dict[str, tuple[int, int]]) -> DataFrame:
    """Row counts per table plus listed formulary and drug counts, against inclusive bounds."""
    spark = formulary_ndc.sparkSession
    measures = [(f"rows:{name}", df.select(F.count(F.lit(1))).scalar()) for name, df in tables.items()]
    measures.append(("formularies", formulary_ndc.select(F.count_distinct("FORMULARY_ID")).scalar()))
    measures.append(("drugs", formulary_ndc.select(F.count_distinct("RXCUI")).scalar()))
    rows = []
    for measure, value in measures:
        lo, hi = bounds.get(measure, (0, 2**62))
        rows.append(F.struct(F.lit(measure).alias("measure"), value.cast("bigint").alias("value"),
                             F.lit(lo).cast("bigint").alias("lo"), F.lit(hi).cast("bigint").alias("hi")))
    out = spark.range(1).select(F.inline(F.array(*rows)))
    return out.withColumn("ok", (F.col("lo") <= F.col("value")) & (F.col("value") <= F.col("hi")))


def check_dependency(plan_info: DataFrame) -> DataFrame:
    """Plan segments that carry more than one formulary."""
    return (plan_info.groupBy(F.col("CONTRACT_ID").alias("contract_id"), F.col("PLAN_ID").alias("plan_id"),
                              F.col("SEGMENT_ID").alias("segment_id"))
            .agg(F.count_distinct("FORMULARY_ID").alias("n_formularies"))
            .where(F.col("n_formularies") > 1))


def match_rate(ids: DataFrame, id_col: str, matched: F.Column, lookup: str, min_rate: float,
               show: int = 20) -> DataFrame:
    """One row: total, matched, rate (1.0 when empty), pass flag and the first misses."""
    flags = ids.select(F.col(id_col).alias("id"), matched.alias("m"))
    misses = (flags.where(~F.col("m")).select("id").distinct().orderBy("id").limit(show)
              .agg(F.array_join(F.array_sort(F.collect_list("id")), ",").alias("first_misses")))
    summary = flags.agg(F.count(F.lit(1)).alias("total"), F.sum(F.col("m").cast("bigint")).alias("matched"))
    rate = F.when(F.col("total") == 0, F.lit(1.0)).otherwise(F.col("matched") / F.col("total"))
    return summary.select(
        F.lit(lookup).alias("lookup"), F.col("total").cast("bigint").alias("total"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"), rate.alias("rate"),
        F.lit(float(min_rate)).alias("min_rate"), (rate >= F.lit(float(min_rate))).alias("passed"),
        F.coalesce(misses.select("first_misses").scalar(), F.lit("")).alias("first_misses"))


NAME_MIN_RATE = 0.99
COUNTY_MIN_RATE = 0.98


def check_match_rate(names: DataFrame, matched: DataFrame, name_min: float = NAME_MIN_RATE,
                     county_min: float = COUNTY_MIN_RATE) -> DataFrame:
    """Drug-name and county-code match rates with their first unmatched ids."""
    n = match_rate(names, "rxcui", F.col("name") != "(unknown)", "names", name_min)
    codes = matched.groupBy("county_code").agg(F.max(F.col("fips").isNotNull()).alias("ok"))
    c = match_rate(codes, "county_code", F.col("ok"), "counties", county_min)
    return n.unionByName(c)


def orphan_formularies(pdim: DataFrame, formulary_ndc: DataFrame) -> DataFrame:
    """Formulary ids used by plans but never listed (null ids ignored)."""
    used = pdim.where(F.col("formulary_id").isNotNull())
    return (used.join(listed_formularies(formulary_ndc), "formulary_id", "left_anti")
            .groupBy("formulary_id").agg(F.count(F.lit(1)).alias("n_plans")))


def plans_without_counties(pdim: DataFrame, psa: DataFrame) -> DataFrame:
    """Plans with no service-area row, with plan and bridge totals on every row."""
    n_plans = pdim.select(F.count(F.lit(1))).scalar()
    n_bridge = psa.select(F.count(F.lit(1))).scalar()
    return (pdim.join(psa.select("plan_key").distinct(), "plan_key", "left_anti")
            .select("plan_key", "plan_type", n_plans.cast("bigint").alias("n_plans"),
                    n_bridge.cast("bigint").alias("n_bridge_rows")))


def check_unique_fips(county_records: DataFrame, matched: DataFrame) -> DataFrame:
    """FIPS codes repeated across county records ('merged') or shared by
    several locator codes ('unmerged', reporting only)."""
    merged = (county_records.groupBy("fips").agg(F.count(F.lit(1)).alias("n_records"))
              .where(F.col("n_records") > 1).select(F.lit("merged").alias("kind"), "fips", "n_records"))
    unmerged = (matched.where(F.col("fips").isNotNull()).select("county_code", "fips").distinct()
                .groupBy("fips").agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)
                .select(F.lit("unmerged").alias("kind"), "fips", "n_records"))
    return merged.unionByName(unmerged)


def check_join_coverage(metrics: DataFrame, units: DataFrame, excluded_states=("CT",),
                        min_counties: int = 3000, min_svi_share: float = 0.9) -> DataFrame:
    """County metric coverage gate plus what the state exclusion removes."""
    spark = metrics.sparkSession
    n = metrics.select(F.count(F.lit(1))).scalar()
    share = metrics.select(F.avg(F.col("svi").isNotNull().cast("double"))).scalar()
    ex = units.where(F.col("state").isin(*excluded_states)) if excluded_states else units.limit(0)
    small = n < 10
    return spark.range(1).select(
        n.cast("bigint").alias("n_counties"), share.alias("svi_share"),
        (((n > min_counties) | small) & ((share > min_svi_share) | small)).alias("passed"),
        ex.select(F.count_distinct("unit_id")).scalar().cast("bigint").alias("excluded_units"),
        ex.select(F.count(F.lit(1))).scalar().cast("bigint").alias("excluded_counties"))
