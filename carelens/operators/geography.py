"""County metrics, analysis units, unit roll-ups and the need-versus-supply screen."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import mac_for_state, round_even, safe_div
from carelens.functions.ranking import pool_pct_rank
from carelens.operators import proximity

METRO = "Metropolitan Statistical Area"


def providers_per_county(providers: DataFrame, dominant: DataFrame) -> DataFrame:
    """Providers counted per county through their ZIP's dominant county."""
    return (providers.join(dominant, providers["zip5"] == dominant["zcta"])
            .groupBy("fips").agg(F.count_distinct("npi").alias("retina_providers")))


def assign_units(counties: DataFrame, xwalk: DataFrame) -> DataFrame:
    """Each county's analysis unit: its metro area when metropolitan, else itself."""
    j = counties.join(xwalk, "fips", "left")
    metro = F.col("metro_micro") == METRO
    return j.select(
        "fips", "state",
        F.when(metro, F.concat(F.lit("cbsa:"), "cbsa_code")).otherwise(F.concat(F.lit("county:"), "fips")).alias("unit_id"),
        F.when(metro, F.lit("cbsa")).otherwise(F.lit("county")).alias("unit_type"),
        F.when(metro, F.col("cbsa_title")).otherwise(F.concat("county_name", F.lit(", "), "state")).alias("unit_name"),
        mac_for_state("state").alias("mac"))


def county_metrics(pop: DataFrame, svi: DataFrame, rucc: DataFrame, enrollment: DataFrame,
                   providers: DataFrame) -> DataFrame:
    """One row per populated county with need and supply measures."""
    return (pop.join(svi, "fips", "left").join(rucc, "fips", "left")
            .join(enrollment, "fips", "left").join(providers, "fips", "left")
            .select("fips", "pop_total", "pop65", "svi", "rucc", "medicare_benes", "ma_benes", "ma_pct",
                    F.coalesce("retina_providers", F.lit(0)).cast("bigint").alias("retina_providers")))


def _not_excluded(units: DataFrame, excluded_states) -> DataFrame:
    return units.where(~F.coalesce(F.col("state").isin(*excluded_states), F.lit(False))) if excluded_states else units


def _weighted(col: str) -> F.Column:
    # Exact decimal sums: the weighted average cannot depend on row order.
    return F.sum(F.when(F.col("_complete"), F.col(col).cast("decimal(24,10)")
                        * F.col("pop65").cast("decimal(20,0)")))


def rollup_units(units: DataFrame, metrics: DataFrame, excluded_states=("CT",)) -> DataFrame:
    """Complete county metrics aggregated to units; pop65-weighted svi and ma_pct.

    Max RUCC also counts the unit's incomplete counties; a unit needs at least
    one complete county to appear.
    """
    u = _not_excluded(units, excluded_states)
    j = u.join(metrics, "fips").withColumn(
        "_complete", F.col("pop65").isNotNull() & F.col("svi").isNotNull() & F.col("ma_pct").isNotNull())
    c = F.col("_complete")
    g = j.groupBy("unit_id").agg(
        F.min(F.when(c, F.col("unit_type"))).alias("unit_type"),
        F.min(F.when(c, F.col("unit_name"))).alias("unit_name"),
        F.min(F.when(c, F.col("mac"))).alias("mac"),
        F.array_join(F.array_sort(F.collect_set(F.when(c, F.col("state")))), ",").alias("state"),
        F.sum(F.when(c, F.col("pop65"))).alias("pop65"),
        F.sum(F.when(c, F.col("medicare_benes"))).alias("medicare_benes"),
        F.sum(F.when(c, F.col("retina_providers"))).alias("retina_providers"),
        _weighted("svi").alias("_wsvi"), _weighted("ma_pct").alias("_wma"),
        F.max("rucc").alias("rucc"),
        F.count(F.when(c, F.lit(1))).alias("_n"))
    pop = F.col("pop65")
    return g.where(F.col("_n") > 0).select(
        "unit_id", "unit_type", "unit_name", "mac", "state", pop.cast("bigint").alias("pop65"),
        F.col("medicare_benes").cast("bigint").alias("medicare_benes"),
        F.col("retina_providers").cast("bigint").alias("retina_providers"),
        round_even(F.when(pop != 0, F.col("_wsvi").cast("double") / pop), 4).alias("svi"),
        round_even(F.when(pop != 0, F.col("_wma").cast("double") / pop), 4).alias("ma_pct"),
        "rucc")


SCREEN_PARTS = (("pop65", "_p_pop65"), ("svi", "_p_svi"), ("ma_pct", "_p_ma"), ("retina_per_10k_65", "_p_supply"))


def national_ranks(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Average-tie percentile ranks over a county- or unit-level table.

    Such tables hold at most one row per US county (about 3,300), a bound set
    by geography rather than by data volume, so a window over the whole table
    is cheap; tables that grow with the data use ``with_pct_ranks`` instead.
    """
    for value, out in outputs.items():
        df = df.withColumn(out, pool_pct_rank(value, []))
    return df


def screen_parts(units: DataFrame) -> DataFrame:
    """``units`` with retina_per_10k_65 and the national percentile ranks that the screening score adds up."""
    df = units.withColumn(
        "retina_per_10k_65",
        round_even(safe_div(F.lit(10000.0) * F.col("retina_providers"), F.col("pop65")), 3))
    return national_ranks(df, dict(SCREEN_PARTS))


def weighted_screen(weights=(1, 1, 1, 1)) -> F.Column:
    """Score 0-100 from ``screen_parts``: high older population, vulnerability and
    Advantage share, low provider supply, with the given weights (numbers or columns)."""
    w = [x if isinstance(x, F.Column) else F.lit(x) for x in weights]
    parts = [F.col("_p_pop65"), F.col("_p_svi"), F.col("_p_ma"), F.lit(1.0) - F.col("_p_supply")]
    total = w[0] * parts[0] + w[1] * parts[1] + w[2] * parts[2] + w[3] * parts[3]
    return round_even(F.lit(100.0) * total / (w[0] + w[1] + w[2] + w[3]), 1)


def screen_score(units: DataFrame) -> DataFrame:
    """Score units 0-100: high older population, vulnerability and Advantage share,
    low provider supply, each as a national average-tie percentile rank."""
    return screen_parts(units).select(
        "unit_id", "unit_type", "unit_name", "mac", "state", "pop65", "medicare_benes", "retina_providers",
        "svi", "ma_pct", "rucc", "retina_per_10k_65", weighted_screen().alias("screen_score"))


def county_screen(units: DataFrame, metrics: DataFrame, scores: DataFrame) -> DataFrame:
    """Every county with its unit, its metrics and its unit's screen score."""
    return (units.join(metrics, "fips", "left")
            .join(scores.select("unit_id", "screen_score"), "unit_id", "left")
            .select("fips", "state", "unit_id", "unit_type", "unit_name", "mac", "pop65", "svi", "ma_pct",
                    "rucc", "medicare_benes", "retina_providers", "screen_score"))


def zip_units(dominant: DataFrame, units: DataFrame) -> DataFrame:
    """ZIP area -> unit through the ZIP's dominant county."""
    return dominant.join(units.select("fips", "unit_id"), "fips").select("zcta", "unit_id")


def attach_by_zip(rows: DataFrame, zips: DataFrame) -> DataFrame:
    """Rows carrying ``zip5`` joined to their unit; unmatched ZIPs drop out.

    The ZIP table is bounded by the national list of ZIP areas (about 33,000).
    """
    return rows.join(F.broadcast(zips), rows["zip5"] == zips["zcta"]).drop("zcta")


def nearest_specialists(counties: DataFrame, supply: DataFrame, k: int = 3) -> DataFrame:
    """Per county, the ``k`` nearest counties with ophthalmologists, itself included:
    fips, rank, target_fips, distance_km, retina_providers."""
    placed = proximity.on_globe(counties.select(F.col("fips").alias("id"), "lat", "lon")).checkpoint()
    targets = placed.join(supply, F.col("id") == F.col("fips")).drop("fips")
    return proximity.nearest(placed, targets, k).select(
        F.col("a.id").alias("fips"), F.col("rank").cast("int").alias("rank"), F.col("b.id").alias("target_fips"),
        F.col("km").alias("distance_km"), F.col("b.retina_providers").alias("retina_providers"))


def catchment_access(counties: DataFrame, supply: DataFrame, population: DataFrame, reach_km: float = 80.0) -> DataFrame:
    """Per county, the ophthalmologists within ``reach_km`` and how many there are for
    10,000 older people, when each county's are shared by all older people within their
    reach: fips, n_providers, access_per_10k_65.
    """
    people = F.greatest(F.coalesce("pop65", F.lit(0)), F.lit(0)).cast("bigint")
    placed = proximity.on_globe(
        counties.select("fips", "lat", "lon").join(supply, "fips", "left").join(population.select("fips", "pop65"), "fips", "left")
        .select(F.col("fips").alias("id"), "lat", "lon", F.coalesce("retina_providers", F.lit(0)).cast("bigint").alias("supply"),
                people.alias("people"))).checkpoint()
    near = proximity.pairs_within(placed.where("supply > 0"), placed, reach_km).checkpoint()
    ratios = (near.groupBy(F.col("a.id").alias("id"), F.col("a.supply").alias("supply")).agg(F.sum("b.people").alias("sharing"))
              .select("id", safe_div("supply", "sharing").alias("ratio")))
    reached = (near.join(ratios, F.col("a.id") == ratios["id"]).groupBy(F.col("b.id").alias("fips"))
               .agg(F.sum("a.supply").alias("n_providers"), F.sum("ratio").alias("ratio")))
    return placed.join(reached, F.col("id") == F.col("fips"), "left").select(
        F.col("id").alias("fips"), F.coalesce("n_providers", F.lit(0)).cast("bigint").alias("n_providers"),
        (10000 * F.coalesce("ratio", F.lit(0.0))).alias("access_per_10k_65"))
