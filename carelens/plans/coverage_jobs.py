"""Coverage queries over a folder of landed extracts.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame that
answers one question about drug-plan coverage; parameters have the defaults a
dashboard would use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exprs import contract_plan
from carelens.operators import cleaning, coverage, drug_sets, explore, matching, name_search, prices, quality
from carelens.plans.model import CoverageModel
from carelens.session import job_dir
from carelens.sources import staging
from carelens.sources.extracts import scan_concepts as _scan_concepts


def _m(spark: SparkSession, data_dir: str) -> CoverageModel:
    return CoverageModel(spark, data_dir)


def plan_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).plan_dim


def plan_service_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).service_area


def formulary_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).formulary_drug


def drug_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).drug_dim


def formulary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).formulary_stats


def plan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).plan_stats


def status_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).status_vectors


def formulary_order(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return coverage.formulary_order(m.formulary_ndc, m.plan_dim)


def drug_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).universe


def excluded_only_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return coverage.excluded_only_drugs(m.formulary_ndc, m.excluded)


def drug_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).drug_index


def plan_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).plan_index


def named_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).named_exclusions


def formulary_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).formulary_listing


def county_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).county_plans


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and unrestricted-coverage shares for every listed drug in every county."""
    m = _m(spark, data_dir)
    plans, members = m.service_areas
    return coverage.county_coverage(coverage.listing_flags(m.formulary_ndc), m.plan_dim, plans, members=members)


def tier_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.tier_mix(_m(spark, data_dir).formulary_drug)


def restriction_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.restriction_prevalence(_m(spark, data_dir).formulary_drug)


def exclusion_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.exclusion_summary(_m(spark, data_dir).excluded)


def plan_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.plan_mix(_m(spark, data_dir).plan_dim)


def market_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return coverage.market_counts(m.plan_dim, m.formulary_ndc, m.drug_index)


def selected_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.selected_drugs(_m(spark, data_dir).drug_index)


def cost_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).cost_sharing


def clean_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).clean_exclusions


def plan_cost_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return explore.plan_cost_schedule(m.cost_sharing, m.plan_dim)


def search_drugs(spark: SparkSession, data_dir: str, q: str = " Ol ", bg: str | None = "generic",
                 only_excluded: bool = False, only_selected: bool = False) -> DataFrame:
    return explore.search_drugs(_m(spark, data_dir).drug_index, q, bg, only_excluded, only_selected)


def search_plans(spark: SparkSession, data_dir: str, q: str = "PLUS", type_: str | None = "MA",
                 snp: str | None = None, state: str | None = "TX") -> DataFrame:
    return explore.search_plans(_m(spark, data_dir).plan_index, q, type_, snp, state)


def browse_formulary(spark: SparkSession, data_dir: str, q: str = "zel") -> DataFrame:
    """Every plan's formulary listings whose drug name contains ``q`` (or id starts with it)."""
    m = _m(spark, data_dir)
    return explore.browse_formulary(m.plan_dim, m.formulary_listing, None, q)


def drug_formularies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return explore.drug_formularies(m.formulary_drug, m.plan_dim)


def drug_tier_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.drug_tier_histogram(_m(spark, data_dir).formulary_drug)


def sort_page(spark: SparkSession, data_dir: str, column: str = "name", ascending: bool = True,
              page: int = 3, page_size: int = 50) -> DataFrame:
    return explore.sort_page(_m(spark, data_dir).drug_index, column, ascending, page, page_size)


def county_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return matching.county_name_keys(m.geo, m.census)


def resolve_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).names


def match_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).matched_counties


def scan_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _scan_concepts(_m(spark, data_dir).concepts)


def check_dependency(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_dependency(_m(spark, data_dir).plan_info)


def check_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match rates of drug names and county codes; raises ``GateFailed`` when one is below its minimum."""
    m = _m(spark, data_dir)
    return quality.enforce(quality.check_match_rate(m.names, m.matched_counties), ~F.col("passed"), "match rate below minimum")


def orphan_formularies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return quality.orphan_formularies(m.plan_dim, m.formulary_ndc)


def plans_without_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return quality.plans_without_counties(m.plan_dim, m.service_area)


def check_unique_fips(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return quality.check_unique_fips(m.county_plans, m.matched_counties)


COVERAGE_TABLES = ("plan_info", "formulary_ndc", "excluded_drugs", "bene_cost", "geo_locator")


def check_bounds(spark: SparkSession, data_dir: str, bounds: dict | None = None) -> DataFrame:
    """Extract sizes and listed formulary and drug counts against inclusive
    bounds; raises ``GateFailed`` after building the report when any is out."""
    m = _m(spark, data_dir)
    tables = {t: m.table(t) for t in COVERAGE_TABLES}
    report = quality.check_bounds(tables, m.formulary_ndc, bounds if bounds is not None else quality.DEFAULT_LISTING_BOUNDS)
    return quality.enforce(report, ~F.col("ok"), "extract or listing counts out of bounds")


def plan_type_restrictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug and plan type, the share of listing plans that restrict it."""
    m = _m(spark, data_dir)
    return coverage.plan_type_restrictions(m.formulary_drug, m.plan_dim)


def county_plan_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and plan type, the plans serving it and their sponsors."""
    m = _m(spark, data_dir)
    return coverage.county_plan_choice(m.county_plan_pairs, m.plan_dim)


def insulin_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled insulin cost cells per plan, tier, days supply and channel."""
    m = _m(spark, data_dir)
    return prices.insulin_costs(m.table("insulin_cost"), m.plan_dim)


def named_indications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs that a contract and plan cover only for certain diseases."""
    return _m(spark, data_dir).named_indications


def drug_restriction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug, how many formularies leave it out, list it freely or restrict it, by kind."""
    return coverage.restriction_mix(_m(spark, data_dir).status_vectors)


def drug_cost_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug and plan type, what members pay for a 30-day retail fill."""
    m = _m(spark, data_dir)
    return prices.drug_cost_sharing(m.formulary_drug, m.plan_dim, m.bene_cost)


def plan_finder(spark: SparkSession, data_dir: str, drugs: list[str] | None = None, k: int = 5) -> DataFrame:
    """Per county, the best plans for a list of drugs (default: those selected for price negotiation)."""
    m = _m(spark, data_dir)
    wanted = (m.drug_dim.where("selected") if drugs is None
              else spark.createDataFrame([(d,) for d in drugs], "rxcui string"))
    return explore.plan_finder(m.formulary_drug, m.plan_dim, m.county_plan_pairs, wanted, k)


def population_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug, the older people living where some plan covers it, with and without restrictions."""
    m = _m(spark, data_dir)
    population = cleaning.population_latest(m.table("county_indicators"))
    plans, members = m.service_areas
    return coverage.population_reach(coverage.listing_flags(m.formulary_ndc), m.plan_dim, plans, population, members=members)


def bulk_drug_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs found by every ingredient and brand name of the concept table, searched for all at once."""
    m = _m(spark, data_dir)
    names = m.concepts.where(F.col("TTY").isin("IN", "BN")).select(F.lower(F.trim("STR")).alias("q"))
    return name_search.search_many_drugs(m.drug_index, names)


def fewest_plans(spark: SparkSession, data_dir: str, drugs: list[str] | None = None) -> DataFrame:
    """Per county, a short list of plans that together cover a list of drugs (default: all)."""
    m = _m(spark, data_dir)
    wanted = None if drugs is None else spark.createDataFrame([(d,) for d in drugs], "rxcui string")
    return drug_sets.fewest_plans(coverage.listing_flags(m.formulary_ndc), m.plan_dim, m.county_plan_pairs, wanted)


def exclusion_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Excluded drugs that the plans of any two states share, from one stored summary per contract and plan."""
    m = _m(spark, data_dir)
    path = os.path.join(job_dir(spark, "exclusion_overlap"), "sketches")
    staging.write_table(drug_sets.exclusion_sketches(m.excluded), path)
    states = (coverage.plan_states(m.service_area, m.geo).join(m.plan_dim, "plan_key")
              .select(F.explode("states").alias("group"), contract_plan("contract_id", "plan_id").alias("contract_plan")))
    overlap = drug_sets.exclusion_overlap(staging.read_table(spark, path), states)
    return overlap.select(F.col("group_a").alias("state_a"), F.col("group_b").alias("state_b"), "n_either", "n_shared")
