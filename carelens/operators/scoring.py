"""Per-unit facts and dimension scores for the selected focus units.

Services, trial sites and other sources reach a unit through ZIP area ->
dominant county -> unit. Every fact is an aggregate per unit; the dimension
scores are percentiles within the selected pool (a bounded window).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import lookup, round_even, safe_div
from carelens.functions.ranking import pool_pct_rank, pool_percentile
from carelens.operators.cleaning import (BIOSIMILAR_CODES, DRUG_CODES, DRUG_LABELS, INJECTION_CODE,
                                         OCT_CODE)


def exact_sum(col) -> F.Column:
    """Sum of service counts as an exact decimal, so the result cannot depend
    on how rows are split across partitions; returned as a double."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast("decimal(38,6)")).cast("double")


def _per_unit(units: DataFrame, facts: DataFrame) -> DataFrame:
    return units.select("unit_id").join(facts, "unit_id", "left")


def unit_utilization(units: DataFrame, unit_services: DataFrame) -> DataFrame:
    """Injection and scan totals, injecting providers and injections per 1,000 beneficiaries.

    ``units`` needs unit_id and medicare_benes.
    """
    s = unit_services
    inj = s["hcpcs"] == INJECTION_CODE
    facts = s.groupBy("unit_id").agg(
        exact_sum(F.when(inj, s["services"])).alias("inj"),
        exact_sum(F.when(s["hcpcs"] == OCT_CODE, s["services"])).alias("oct"),
        F.count_distinct(F.when(inj, s["npi"])).alias("injectors"))
    j = units.select("unit_id", "medicare_benes").join(facts, "unit_id", "left")
    inj_services = F.coalesce("inj", F.lit(0.0))
    benes = F.col("medicare_benes")
    return j.select(
        "unit_id", inj_services.alias("inj_services"), F.coalesce("oct", F.lit(0.0)).alias("oct_services"),
        F.coalesce("injectors", F.lit(0)).cast("bigint").alias("injectors"),
        round_even(F.when(benes != 0, F.lit(1000.0) * inj_services / benes), 1).alias("inj_per_1k_benes"))


def biosimilar_share(units: DataFrame, unit_services: DataFrame) -> DataFrame:
    """Percentage of retina drug services billed under biosimilar codes (0 without drug services)."""
    s = unit_services.where(F.col("hcpcs").isin(*DRUG_CODES))
    facts = s.groupBy("unit_id").agg(
        exact_sum(F.when(F.col("hcpcs").isin(*BIOSIMILAR_CODES), F.col("services"))).alias("bio"),
        exact_sum("services").alias("drug"))
    j = _per_unit(units, facts)
    share = F.when(F.coalesce("drug", F.lit(0.0)) != 0,
                   F.lit(100.0) * F.coalesce("bio", F.lit(0.0)) / F.col("drug"))
    return j.select("unit_id", F.coalesce(round_even(share, 1), F.lit(0.0)).alias("biosimilar_share_pct"))


def unit_trial_count(units: DataFrame, unit_trials: DataFrame) -> DataFrame:
    """Distinct studies with at least one site in each unit."""
    facts = unit_trials.groupBy("unit_id").agg(F.count_distinct("nct_id").alias("trial_count"))
    return _per_unit(units, facts).select(
        "unit_id", F.coalesce("trial_count", F.lit(0)).cast("bigint").alias("trial_count"))


def top_providers(unit_services: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` providers with the most services per unit (ties: npi, then last name).

    Services are summed per (unit, provider) first; the ranking window keeps
    only ``k`` rows per unit, which Spark applies before the shuffle.
    """
    per = unit_services.groupBy("unit_id", "npi", "last_name").agg(exact_sum("services").alias("services"))
    w = Window.partitionBy("unit_id").orderBy(F.col("services").desc_nulls_last(), "npi", "last_name")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("unit_id", F.col("rank").cast("int").alias("rank"), "npi", "last_name", "services"))


def unit_drug_mix(unit_services: DataFrame) -> DataFrame:
    """Drug services per unit and code, with a display label."""
    s = unit_services.where(F.col("hcpcs").isin(*DRUG_CODES))
    return (s.groupBy("unit_id", "hcpcs").agg(exact_sum("services").alias("services"))
            .select("unit_id", "hcpcs", F.coalesce(lookup(DRUG_LABELS, "hcpcs"), F.col("hcpcs")).alias("label"),
                    "services"))


def site_of_care_facts(units: DataFrame, unit_entities: DataFrame, unit_services: DataFrame,
                       affiliations: DataFrame) -> DataFrame:
    """Per unit: 340B covered-entity rows and the share (0-1) of injecting
    providers affiliated with a facility whose type mentions 'hospital'."""
    ce = unit_entities.groupBy("unit_id").agg(F.count(F.lit(1)).alias("ce_340b"))
    hospital_npis = (affiliations.where(F.lower("facility_type").contains("hospital"))
                     .select("npi").distinct().withColumn("_hosp", F.lit(1)))
    injectors = (unit_services.where(F.col("hcpcs") == INJECTION_CODE).select("unit_id", "npi").distinct()
                 .join(hospital_npis, "npi", "left"))
    share = injectors.groupBy("unit_id").agg(F.avg(F.coalesce("_hosp", F.lit(0)).cast("double")).alias("h"))
    return (units.select("unit_id").join(ce, "unit_id", "left").join(share, "unit_id", "left")
            .select("unit_id", F.coalesce("ce_340b", F.lit(0)).cast("bigint").alias("ce_340b"),
                    F.coalesce("h", F.lit(0.0)).alias("hosp_affil_share")))


# The anchor billing-and-coding article of the retina drug family (bare number).
POLICY_ANCHOR_ARTICLE = "52451"


def policy_facts(articles: DataFrame) -> DataFrame:
    """Pool-wide policy facts from retina billing articles: count, anchor present,
    newest parseable update date, and the policy score (75 with any article, else 50)."""
    ids = F.regexp_replace(F.col("article_id").cast("string"), "^A", "")
    return articles.agg(
        F.count(F.lit(1)).alias("policy_articles"),
        F.coalesce(F.max((ids == POLICY_ANCHOR_ARTICLE).cast("int")) == 1, F.lit(False)).alias("policy_anchor_present"),
        F.max(F.coalesce(F.try_to_date(F.col("last_updated")),
                         F.try_to_date(F.col("last_updated"), "MM/dd/yyyy"))).alias("policy_last_update"),
    ).withColumn("policy", F.when(F.col("policy_articles") > 0, F.lit(75.0)).otherwise(F.lit(50.0)))


DIMENSIONS = ("supply", "utilization", "drug_mix", "site_of_care", "policy", "trials_kol", "access_risk")
EQUAL_WEIGHTS = {d: 1.0 / len(DIMENSIONS) for d in DIMENSIONS}


def dimension_scores(facts: DataFrame, pool: list[str] | None = None,
                     weights: dict[str, float] | None = None) -> DataFrame:
    """Seven 0-100 dimension scores as percentiles within the pool, plus the composite.

    ``facts`` holds one row per selected unit with pop65, svi, ma_pct, rucc,
    injectors, inj_per_1k_benes, biosimilar_share_pct, ce_340b,
    hosp_affil_share, trial_count and policy. The pool is the selected list
    (a few units), so window functions over it are tiny.
    """
    pool = pool or []
    weights = weights or EQUAL_WEIGHTS
    df = facts.withColumn("_supply_raw", safe_div(F.col("injectors"), F.col("pop65")) * F.lit(10000.0))
    df = df.withColumn("_site_raw", F.col("ce_340b").cast("double") + F.col("hosp_affil_share"))
    for c in ("svi", "ma_pct", "rucc"):
        df = df.withColumn(f"_r_{c}", pool_pct_rank(c, pool))
    df = df.withColumn("_access_raw", F.col("_r_svi") + F.col("_r_ma_pct") + F.col("_r_rucc"))
    df = (df.withColumn("supply", pool_percentile("_supply_raw", pool))
          .withColumn("utilization", pool_percentile("inj_per_1k_benes", pool))
          .withColumn("drug_mix", pool_percentile("biosimilar_share_pct", pool))
          .withColumn("site_of_care", pool_percentile("_site_raw", pool))
          .withColumn("trials_kol", pool_percentile("trial_count", pool))
          .withColumn("access_risk", pool_percentile("_access_raw", pool)))
    total = None
    for d in DIMENSIONS:
        part = F.col(d).cast("decimal(20,10)") * F.lit(weights[d]).cast("decimal(20,18)")
        total = part if total is None else total + part
    df = df.withColumn("composite", round_even(total.cast("double"), 1))
    return df.drop("_supply_raw", "_site_raw", "_r_svi", "_r_ma_pct", "_r_rucc", "_access_raw")
