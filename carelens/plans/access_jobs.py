"""Access queries over a folder of landed extracts: county sources, units, the
national screen, the focus-unit selection and per-unit facts.

Every function takes ``(spark, data_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import cleaning, deepdive, geography, quality, regions, scoring, selection
from carelens.plans.model import AccessModel
from carelens.session import job_dir
from carelens.sources import staging

SELECTION_DEFAULTS = {"n": 10, "min_cbsa": 4, "min_rural": 3, "min_macs": 4}


def _m(spark: SparkSession, data_dir: str) -> AccessModel:
    return AccessModel(spark, data_dir)


def clean_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).counties


def clean_metro_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).metro_crosswalk


def population_from_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).population


def population_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.population_latest(_m(spark, data_dir).indicators)


def clean_vulnerability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).vulnerability


def clean_rurality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).rurality


def enrollment_penetration(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).enrollment


def clean_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).providers


def clean_services(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).services


def trial_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).trial_sites


def dominant_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).dominant_county


def providers_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).providers_per_county


def assign_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).units


def county_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).county_metrics


def rollup_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).unit_metrics


def pct_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """National average-tie percentile ranks of county pop65, svi and ma_pct."""
    metrics = _m(spark, data_dir).county_metrics.select("fips", "pop65", "svi", "ma_pct")
    ranked = geography.national_ranks(metrics, {"pop65": "pr_pop65", "svi": "pr_svi", "ma_pct": "pr_ma_pct"})
    return ranked.select("fips", "pr_pop65", "pr_svi", "pr_ma_pct")


def screen_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).screen


def county_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return _m(spark, data_dir).county_screen


def check_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return quality.check_join_coverage(m.county_metrics, m.units, m.excluded_states)


def focus_units(m: AccessModel, n: int = 10, min_cbsa: int = 4, min_rural: int = 3,
                min_macs: int = 4) -> DataFrame:
    """The greedy focus-unit picks; raises ``GateFailed`` when short or a quota is unmet."""
    # The pick list holds at most n rows per pool; keep it so the gate and
    # every consumer share one evaluation of the screen.
    picks = selection.select_focus_units(m.screen, n, min_cbsa, min_rural, min_macs).cache()
    quality.enforce(selection.selection_failures(picks, n), F.lit(True),
                    "focus-unit selection (short list or unmet quota)")
    return picks.drop("_ok")


def select_focus_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the focus units, store the list and return what was stored."""
    path = os.path.join(job_dir(spark, "select_focus_units"), "selected.parquet")
    staging.write_table(focus_units(_m(spark, data_dir), **SELECTION_DEFAULTS), path)
    return staging.read_table(spark, path)


def _selected_zip_units(m: AccessModel, picks: DataFrame) -> DataFrame:
    zips = m.dominant_county.join(m.county_screen.select("fips", "unit_id"), "fips").select("zcta", "unit_id")
    return zips.join(picks.select("unit_id"), "unit_id", "left_semi")


def attach_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service rows and trial sites of the selected focus units, via ZIP area -> county -> unit."""
    m = _m(spark, data_dir)
    zips = _selected_zip_units(m, focus_units(m, **SELECTION_DEFAULTS))
    services = geography.attach_by_zip(m.services, zips).select(
        "unit_id", F.lit("service").alias("kind"), F.col("npi").alias("id"), F.col("hcpcs").alias("code"),
        "zip5", F.col("services").alias("value"))
    trials = geography.attach_by_zip(m.trial_sites, zips).select(
        "unit_id", F.lit("trial").alias("kind"), F.col("nct_id").alias("id"), F.lit("").alias("code"),
        "zip5", F.lit(None).cast("double").alias("value"))
    return services.unionByName(trials)


def site_of_care_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per unit of the national roll-up: covered entities and hospital-affiliated injector share."""
    m = _m(spark, data_dir)
    entities = deepdive.clean_covered_entities(m.deep_dive_sources["covered_entities"], spark)
    return scoring.site_of_care_facts(m.unit_metrics, geography.attach_by_zip(entities, m.zip_units), m.unit_services,
                                      m.deep_dive_sources["affiliations"])


def policy_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    sources = _m(spark, data_dir).deep_dive_sources
    return scoring.policy_facts(deepdive.policy_articles(sources["articles"], sources["article_codes"], spark))


def latest_drug_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return deepdive.latest_drug_spending(_m(spark, data_dir).deep_dive_sources["drug_spending"])


def _focus_payments(m: AccessModel, picks: DataFrame) -> DataFrame:
    """Payments to recipients of the specialty in the focus units' states."""
    states = m.screen.join(picks.select("unit_id"), "unit_id", "left_semi").select("state")
    return deepdive.clean_payments(m.deep_dive_sources["payments"], states, m.spark)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return _focus_payments(m, focus_units(m, **SELECTION_DEFAULTS))


def unit_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per focus unit, industry payments to the ophthalmologists who bill retina services there."""
    m = _m(spark, data_dir)
    picks = focus_units(m, **SELECTION_DEFAULTS)
    services = geography.attach_by_zip(m.services, _selected_zip_units(m, picks))
    return deepdive.unit_payment_totals(picks, _focus_payments(m, picks), services)


def injector_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone who gives eye injections in a focus unit, to find local opinion leaders."""
    m = _m(spark, data_dir)
    picks = focus_units(m, **SELECTION_DEFAULTS)
    services = geography.attach_by_zip(m.services, _selected_zip_units(m, picks))
    return deepdive.injector_profiles(services, _focus_payments(m, picks), m.deep_dive_sources["affiliations"])


def deepdive_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the deep-dive sources, cut them to the focus units, store each and
    return all kept records as (kind, unit_id, id, detail, value)."""
    m = _m(spark, data_dir)
    raw = m.deep_dive_sources
    picks = focus_units(m, **SELECTION_DEFAULTS)
    zips = _selected_zip_units(m, picks)
    billing = geography.attach_by_zip(m.services, zips).select("npi").distinct()
    entities = geography.attach_by_zip(deepdive.clean_covered_entities(raw["covered_entities"], spark), zips)
    spending = deepdive.latest_drug_spending(
        raw["drug_spending"], codes=[c for c in cleaning.RETINA_CODES if c.startswith(("J", "Q"))])
    cleaned = {
        "covered_entity": (entities, "unit_id", "ce_id", "entity_name", None),
        "payment": (_focus_payments(m, picks).join(billing, "npi", "left_semi"), None, "npi", "specialty", "amount"),
        "affiliation": (deepdive.cut_affiliations(raw["affiliations"], billing, spark), None, "npi", "facility_type", None),
        "article": (deepdive.policy_articles(raw["articles"], raw["article_codes"], spark), None, "article_id", "title", None),
        "spending": (spending, None, "hcpcs", "year", "spending"),
    }
    out, parts = job_dir(spark, "deepdive_sources"), []
    for kind, (rows, *columns) in cleaned.items():
        path = os.path.join(out, f"{kind}.parquet")
        staging.write_table(rows, path)
        unit_id, id_, detail, value = (F.col(c) if c else F.lit(None) for c in columns)
        parts.append(staging.read_table(spark, path).select(
            F.lit(kind).alias("kind"), unit_id.cast("string").alias("unit_id"), id_.alias("id"),
            detail.cast("string").alias("detail"), value.cast("double").alias("value")))
    return reduce(DataFrame.unionByName, parts)


def unit_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return scoring.unit_utilization(m.unit_metrics, m.unit_services)


def biosimilar_share(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return scoring.biosimilar_share(m.unit_metrics, m.unit_services)


def unit_trial_count(spark: SparkSession, data_dir: str) -> DataFrame:
    m = _m(spark, data_dir)
    return scoring.unit_trial_count(m.unit_metrics, m.unit_trials)


def top_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fifteen providers with the most retina services in every unit services reach."""
    return scoring.top_providers(_m(spark, data_dir).unit_services)


def unit_drug_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retina drug services per unit and drug code, labelled."""
    return scoring.unit_drug_mix(_m(spark, data_dir).unit_services)


def export_score_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map document: per county, its unit's screen score and whether that unit is a focus unit."""
    m = _m(spark, data_dir)
    picks = focus_units(m, **SELECTION_DEFAULTS).select("unit_id", F.lit(True).alias("_sel"))
    score_map = (m.county_screen.where(F.col("unit_id").isNotNull() & F.col("screen_score").isNotNull())
                 .join(picks, "unit_id", "left")
                 .select("fips", F.col("screen_score").alias("score"),
                         F.coalesce("_sel", F.lit(False)).alias("selected")))
    return staging.stored_documents(spark, score_map, os.path.join(job_dir(spark, "export_score_map"), "map"))


def nearest_specialists(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Per county, the nearest counties with ophthalmologists and their distance."""
    m = _m(spark, data_dir)
    return geography.nearest_specialists(m.counties, m.providers_per_county, k)


def catchment_access(spark: SparkSession, data_dir: str, reach_km: float = 80.0) -> DataFrame:
    """Per county, access to ophthalmologists across county borders."""
    m = _m(spark, data_dir)
    return geography.catchment_access(m.counties, m.providers_per_county, cleaning.population_latest(m.indicators), reach_km)


def underserved_regions(spark: SparkSession, data_dir: str, min_score: float = 60.0) -> DataFrame:
    """Connected regions of underserved counties with their older population."""
    m = _m(spark, data_dir)
    return regions.underserved_regions(m.county_screen, m.table("zcta_county"), min_score)


def best_focus_units(spark: SparkSession, data_dir: str, n: int = 10, min_cbsa: int = 4, min_rural: int = 3,
                     min_macs: int = 4) -> DataFrame:
    """The focus units with the highest total score that the quotas allow; raises
    ``GateFailed`` when no set of units meets them."""
    picks = selection.best_focus_units(_m(spark, data_dir).screen, n, min_cbsa, min_rural, min_macs).checkpoint()
    if picks.isEmpty():
        raise quality.GateFailed("no set of focus units meets the quotas")
    return picks


def focus_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each unit is picked under 81 weightings of the screening score."""
    return selection.focus_stability(_m(spark, data_dir).unit_metrics, **SELECTION_DEFAULTS)
