"""The coverage model: plans, service areas, formulary listings, drugs and the
market-wide figures built on them.

Inputs are the raw all-text extracts; every function is a lazy
``DataFrame -> DataFrame`` transformation.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import (contract_plan, flag, nonblank, pct_half_up, plan_key,
                                      restriction_label, round_even, state_code, status_char, status_flags,
                                      to_int, to_number, trimmed_nonblank)
from carelens.functions.ranking import sorted_ordinal
from carelens.session import shared_dir

DEFAULT_PLAN_TYPES = ("MA", "MA_REGIONAL", "PDP")


def plan_type(contract_id) -> F.Column:
    c = F.col(contract_id) if isinstance(contract_id, str) else contract_id
    return (F.when(c.startswith("H"), F.lit("MA")).when(c.startswith("R"), F.lit("MA_REGIONAL"))
            .when(c.startswith("S"), F.lit("PDP")).otherwise(F.lit("OTHER")))


# --------------------------------------------------------------------- plans


def plan_dim(plan_info: DataFrame) -> DataFrame:
    """One row per plan segment: names, formulary, type, suppression, premium, deductible."""
    g = plan_info.groupBy("CONTRACT_ID", "PLAN_ID", "SEGMENT_ID").agg(
        F.min(nonblank("CONTRACT_NAME")).alias("contract_name"),
        F.min(nonblank("PLAN_NAME")).alias("plan_name"),
        F.min(nonblank("FORMULARY_ID")).alias("formulary_id"),
        F.min(nonblank("SNP")).alias("snp"),
        F.max("PLAN_SUPPRESSED_YN").alias("suppressed_yn"),
        F.min(to_number("PREMIUM")).alias("premium"),
        F.min(to_number("DEDUCTIBLE")).alias("deductible"),
    )
    return g.select(
        plan_key().alias("plan_key"), F.col("CONTRACT_ID").alias("contract_id"),
        F.col("PLAN_ID").alias("plan_id"), F.col("SEGMENT_ID").alias("segment_id"),
        "contract_name", "plan_name", "formulary_id", plan_type("CONTRACT_ID").alias("plan_type"),
        "snp", "suppressed_yn", "premium", "deductible")


def _plan_places(plan_info: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(plan_key, county_code) of local plans, (plan_key, kind, region) of regional and
    stand-alone drug plans."""
    c = F.col("CONTRACT_ID")
    kind = F.when(c.startswith("R"), F.lit("MA")).when(c.startswith("S"), F.lit("PDP"))
    region = (F.when(c.startswith("R"), trimmed_nonblank("MA_REGION_CODE"))
              .when(c.startswith("S"), trimmed_nonblank("PDP_REGION_CODE")))
    own = F.when(c.startswith("H") & (F.trim("COUNTY_CODE") != ""), F.col("COUNTY_CODE"))
    rows = plan_info.select(plan_key().alias("plan_key"), own.alias("own"), kind.alias("kind"),
                            region.alias("region"))
    return (rows.where(F.col("own").isNotNull()).select("plan_key", F.col("own").alias("county_code")),
            rows.where(F.col("region").isNotNull()).select("plan_key", "kind", "region").distinct())


def _region_counties(geo: DataFrame) -> DataFrame:
    """(kind, region, county_code) of the locator, a fixed national county list."""
    return (geo.select(F.lit("MA").alias("kind"), trimmed_nonblank("MA_REGION_CODE").alias("region"),
                       F.col("COUNTY_CODE").alias("county_code"))
            .unionByName(geo.select(F.lit("PDP").alias("kind"), trimmed_nonblank("PDP_REGION_CODE").alias("region"),
                                    F.col("COUNTY_CODE").alias("county_code")))
            .where(F.col("region").isNotNull()))


def plan_service_area(plan_info: DataFrame, geo: DataFrame) -> DataFrame:
    """Distinct (plan_key, county_code): local plans by their own county, regional
    and stand-alone drug plans by every locator county of their region."""
    local, regional = _plan_places(plan_info)
    expanded = regional.join(F.broadcast(_region_counties(geo)), ["kind", "region"]).select("plan_key", "county_code")
    return local.unionByName(expanded).distinct()


def service_areas(plan_info: DataFrame, geo: DataFrame, matched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (area, plan_key) and (fips, area): what ``county_plan_pairs`` says, without a
    row for every regional plan in every county.

    A county is an area for its local plans; counties in the same regions share one for
    regional and one for stand-alone drug plans. A plan serves a county through one area only.
    """
    local, regional = _plan_places(plan_info)
    codes = matched.where(F.col("fips").isNotNull())
    own = local.join(codes, "county_code").select(F.col("fips").alias("area"), "plan_key")
    regions = (_region_counties(geo).join(codes, "county_code").groupBy("fips", "kind")
               .agg(F.array_sort(F.collect_set("region")).alias("regions"))
               .withColumn("area", F.concat_ws("|", "kind", "regions")))
    shared = (regions.select("area", "kind", F.explode("regions").alias("region")).distinct()
              .join(regional, ["kind", "region"]).select("area", "plan_key"))
    members = codes.select("fips", F.col("fips").alias("area")).distinct().unionByName(regions.select("fips", "area"))
    return own.unionByName(shared).distinct(), members


def _as_areas(pairs: DataFrame, members: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Pairs of counties and plans in the form of ``service_areas``, unless they have it."""
    if members is not None:
        return pairs, members
    return (pairs.select(F.col("fips").alias("area"), "plan_key"),
            pairs.select("fips", F.col("fips").alias("area")).distinct())


# --------------------------------------------------------------- formularies


def formulary_drug(formulary_ndc: DataFrame) -> DataFrame:
    """One listing per (formulary, drug) from package rows.

    Three narrow aggregations over column-pruned scans, joined on the listing
    key: flags and tier counts, quantity-limit text maxima (over limit rows
    only) and distinct packages. Each keeps fixed-width buffers where it can,
    so Spark uses hash aggregation with map-side combining; a drug with
    hundreds of packages in every formulary is reduced before any shuffle.
    The modal tier is picked from the per-tier counts (at most a handful of
    rows per listing): the largest (count, -tier), i.e. most rows, then the
    smallest tier.
    """
    keys = ["FORMULARY_ID", "RXCUI"]
    per_tier = formulary_ndc.groupBy(*keys, to_int("TIER_LEVEL_VALUE").alias("tier")).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(flag("PRIOR_AUTHORIZATION_YN")).alias("pa"),
        F.bool_or(flag("STEP_THERAPY_YN")).alias("st"),
        F.bool_or(flag("QUANTITY_LIMIT_YN")).alias("ql"),
        F.bool_or(flag("SELECTED_DRUG_YN")).alias("selected"))
    listing = _across_tiers(per_tier)
    limits = (formulary_ndc.where(F.col("QUANTITY_LIMIT_YN") == "Y").groupBy(*keys)
              .agg(F.max(trimmed_nonblank("QUANTITY_LIMIT_AMOUNT")).alias("ql_amount"),
                   F.max(trimmed_nonblank("QUANTITY_LIMIT_DAYS")).alias("ql_days")))
    packages = (formulary_ndc.select(*keys, "NDC").where(F.col("NDC").isNotNull()).distinct()
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("ndc_count")))
    return _as_listings(listing.join(limits, keys, "left").join(packages, keys, "left"))


def _across_tiers(per_tier: DataFrame, *more: F.Column) -> DataFrame:
    """Listings from their rows per tier (with row count ``n``); ``_mode`` holds the tier of most rows."""
    ranked = F.when(F.col("tier").isNotNull(), F.struct(F.col("n"), (-F.col("tier").cast("bigint")).alias("neg")))
    return per_tier.groupBy("FORMULARY_ID", "RXCUI").agg(
        F.max(ranked).alias("_mode"), F.min("tier").alias("tier_min"), F.max("tier").alias("tier_max"),
        *[F.bool_or(c).alias(c) for c in ("pa", "st", "ql", "selected")], *more)


def _as_listings(rows: DataFrame) -> DataFrame:
    mode = (-F.col("_mode.neg")).cast("int")
    return rows.select(F.col("FORMULARY_ID").alias("formulary_id"), F.col("RXCUI").alias("rxcui"),
                       mode.alias("tier"), "tier_min", "tier_max", "pa", "st", "ql", "ql_amount", "ql_days",
                       "selected", F.coalesce("ndc_count", F.lit(0)).cast("bigint").alias("ndc_count"))


PACKAGE_KEYS = ("FORMULARY_ID", "RXCUI", "tier", "NDC")


def package_rows(formulary_ndc: DataFrame) -> DataFrame:
    """Each row's formulary, drug, tier, package, restrictions and limits, with a row count
    of one: all that listings need, in a form that can be added up."""
    limited = F.col("QUANTITY_LIMIT_YN") == "Y"
    return formulary_ndc.select(
        "FORMULARY_ID", "RXCUI", to_int("TIER_LEVEL_VALUE").alias("tier"), "NDC", F.lit(1).cast("bigint").alias("n"),
        flag("PRIOR_AUTHORIZATION_YN").alias("pa"), flag("STEP_THERAPY_YN").alias("st"),
        flag("QUANTITY_LIMIT_YN").alias("ql"), flag("SELECTED_DRUG_YN").alias("selected"),
        F.when(limited, trimmed_nonblank("QUANTITY_LIMIT_AMOUNT")).alias("ql_amount"),
        F.when(limited, trimmed_nonblank("QUANTITY_LIMIT_DAYS")).alias("ql_days"))


def _merged(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), *[F.bool_or(c).alias(c) for c in ("pa", "st", "ql", "selected")],
        *[F.max(c).alias(c) for c in ("ql_amount", "ql_days")])


def merged_counts(counts: DataFrame, *more_keys: str) -> DataFrame:
    """``package_rows`` added up per formulary, drug, tier and package; sums can be added up again."""
    return _merged(counts, *PACKAGE_KEYS, *more_keys)


def listings_of_counts(counts: DataFrame) -> DataFrame:
    """The ``formulary_drug`` listings of all rows that ``counts`` stands for."""
    keys = ["FORMULARY_ID", "RXCUI"]
    per_tier = _merged(counts, *keys, "tier")
    packages = counts.groupBy(*keys).agg(F.count_distinct("NDC").alias("ndc_count"))
    listing = _across_tiers(per_tier, *[F.max(c).alias(c) for c in ("ql_amount", "ql_days")])
    return _as_listings(listing.join(packages, keys))


def drug_dim(fd: DataFrame) -> DataFrame:
    """Per drug: listing and restricting formularies, selection, package total."""
    def n(c):
        return F.sum(F.col(c).cast("bigint"))
    return fd.groupBy("rxcui").agg(
        F.count(F.lit(1)).alias("n_formularies"), n("pa").alias("n_pa"), n("st").alias("n_st"),
        n("ql").alias("n_ql"), F.bool_or("selected").alias("selected"),
        F.sum("ndc_count").alias("ndc_total"))


def _pct_of(flag_col: str) -> F.Column:
    return round_even(F.lit(100.0) * F.avg(F.col(flag_col).cast("double")), 1)


def formulary_stats(fd: DataFrame) -> DataFrame:
    """Per formulary: listed drugs and restriction percentages."""
    return fd.groupBy("formulary_id").agg(
        F.count(F.lit(1)).alias("n_drugs"), _pct_of("pa").alias("pa_pct"),
        _pct_of("st").alias("st_pct"), _pct_of("ql").alias("ql_pct"))


def exclusion_counts(excluded: DataFrame) -> DataFrame:
    """Exclusion rows per contract-plan (repeats counted)."""
    return excluded.groupBy(F.col("CONTRACT_ID").alias("contract_id"),
                            F.col("PLAN_ID").alias("plan_id")).agg(F.count(F.lit(1)).alias("n_excluded"))


def plan_stats(pdim: DataFrame, fstats: DataFrame, excluded: DataFrame) -> DataFrame:
    """Per plan segment: its formulary's statistics and its contract-plan's exclusion rows.

    Statistics are computed per formulary and per contract-plan first, then
    joined to the (much more numerous) plan segments.
    """
    p = pdim.select("plan_key", "contract_id", "plan_id", "formulary_id", "plan_type")
    return (p.join(fstats, "formulary_id", "left")
            .join(exclusion_counts(excluded), ["contract_id", "plan_id"], "left")
            .select("plan_key", "formulary_id", "plan_type", "n_drugs", "pa_pct", "st_pct", "ql_pct",
                    F.coalesce("n_excluded", F.lit(0)).cast("bigint").alias("n_excluded")))


def listed_formularies(formulary_ndc: DataFrame) -> DataFrame:
    return formulary_ndc.select(F.col("FORMULARY_ID").alias("formulary_id")).where(
        F.col("formulary_id").isNotNull()).distinct()


def formulary_ordinals(formulary_ndc: DataFrame) -> DataFrame:
    """(formulary_id, ordinal): position among the sorted distinct listed formularies."""
    return sorted_ordinal(listed_formularies(formulary_ndc), "formulary_id")


def plan_ordinals(pdim: DataFrame) -> DataFrame:
    return sorted_ordinal(pdim.select("plan_key"), "plan_key")


def formulary_order(formulary_ndc: DataFrame, pdim: DataFrame) -> DataFrame:
    """Zero-based ordinals of formularies and plans in sorted order."""
    f = formulary_ordinals(formulary_ndc).select(F.lit("formulary").alias("kind"),
                                                 F.col("formulary_id").alias("id"), "ordinal")
    p = plan_ordinals(pdim).select(F.lit("plan").alias("kind"), F.col("plan_key").alias("id"), "ordinal")
    return f.unionByName(p)


def status_vectors(fd: DataFrame, formulary_ndc: DataFrame, excluded: DataFrame,
                   ords: DataFrame | None = None) -> DataFrame:
    """Per drug, one status character per formulary in sorted formulary order.

    Each drug's listings are gathered as (ordinal, char) pairs (at most one per
    formulary), sorted, and the gaps between positions filled with '-'.
    """
    ords = formulary_ordinals(formulary_ndc) if ords is None else ords
    n_form = ords.select(F.count(F.lit(1))).scalar()
    cells = (fd.join(ords, "formulary_id")
             .select("rxcui", F.struct(F.col("ordinal").alias("o"),
                                       status_char("pa", "st", "ql").alias("c")).alias("cell")))
    per_drug = cells.groupBy("rxcui").agg(F.array_sort(F.collect_list("cell")).alias("cells"))
    gap = lambda x, i: x["o"] - F.coalesce(F.get("cells", i - 1)["o"] + 1, F.lit(0))
    pieces = F.transform("cells", lambda x, i: F.concat(F.repeat(F.lit("-"), gap(x, i)), x["c"]))
    rest = F.repeat(F.lit("-"), n_form - F.element_at("cells", -1)["o"] - 1)
    listed = per_drug.select("rxcui", F.concat(F.array_join(pieces, ""), rest).alias("vector"))
    others = (excluded.select(F.col("RXCUI").alias("rxcui")).where(F.col("rxcui").isNotNull())
              .distinct().join(formulary_ndc.select(F.col("RXCUI").alias("rxcui")).distinct(), "rxcui", "left_anti")
              .select("rxcui", F.repeat(F.lit("-"), n_form).alias("vector")))
    return listed.unionByName(others)


def restriction_mix(vectors: DataFrame) -> DataFrame:
    """Per drug and restriction label, the formularies whose status character decodes to it.

    Characters are counted inside each vector, so nothing is exploded per formulary.
    """
    null = F.lit(None).cast("boolean")
    kinds = [F.struct(F.lit("not listed").alias("label"), null.alias("pa"), null.alias("st"), null.alias("ql"),
                      F.regexp_count("vector", F.lit("-")).cast("bigint").alias("n_formularies"))]
    for digit in range(0, 16, 2):
        pa, st, ql = (F.lit(x) for x in status_flags(digit))
        kinds.append(F.struct(
            restriction_label(pa, st, ql).alias("label"), pa.alias("pa"), st.alias("st"), ql.alias("ql"),
            F.regexp_count("vector", F.lit(f"[{digit:x}{digit + 1:x}]")).cast("bigint").alias("n_formularies")))
    return vectors.select("rxcui", F.inline(F.array(*kinds))).where(F.col("n_formularies") > 0)


def excluded_only_drugs(formulary_ndc: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drugs excluded by some plan but listed by no formulary, with excluding plan counts."""
    listed = formulary_ndc.select(F.col("RXCUI").alias("_listed")).where(F.col("_listed").isNotNull())
    ex = excluded.where(F.col("RXCUI").isNotNull())
    return (ex.join(listed.distinct(), ex["RXCUI"] == F.col("_listed"), "left_anti")
            .groupBy(F.col("RXCUI").alias("rxcui"))
            .agg(F.count_distinct("CONTRACT_ID", "PLAN_ID").alias("n_plans")))


# ---------------------------------------------------------------- exclusions


def clean_exclusions(excluded: DataFrame) -> DataFrame:
    """Decoded exclusion rows: contract-plan key, numeric tier, boolean flags, limits."""
    yes = ("Y", "1")
    return excluded.select(
        contract_plan().alias("contract_plan"), F.col("RXCUI").alias("rxcui"),
        to_number("TIER").alias("tier"),
        flag("PRIOR_AUTH_YN", *yes).alias("pa"), flag("STEP_THERAPY_YN", *yes).alias("st"),
        flag("QUANTITY_LIMIT_YN", *yes).alias("ql"), flag("CAPPED_BENEFIT_YN", *yes).alias("capped"),
        trimmed_nonblank("QUANTITY_LIMIT_AMOUNT").alias("ql_amount"),
        trimmed_nonblank("QUANTITY_LIMIT_DAYS").alias("ql_days"))


def named_exclusions(cleaned: DataFrame, names: DataFrame, pdim: DataFrame) -> DataFrame:
    """Exclusion rows with the drug's name and a plan name of the contract-plan
    (the one of its smallest plan key)."""
    plan_names = pdim.groupBy(contract_plan("contract_id", "plan_id").alias("contract_plan")).agg(
        F.min_by("plan_name", "plan_key").alias("plan_name"))
    n = names.select("rxcui", F.col("name").alias("drug_name"))
    return (cleaned.join(n, "rxcui", "left").join(plan_names, "contract_plan", "left")
            .select("contract_plan", "rxcui", "drug_name", "plan_name", "tier", "pa", "st", "ql",
                    "capped", "ql_amount", "ql_days"))


def named_indications(indications: DataFrame, names: DataFrame, pdim: DataFrame) -> DataFrame:
    """Indication rows with the drug's name and the plan segments they apply to."""
    segments = pdim.groupBy(contract_plan("contract_id", "plan_id").alias("contract_plan")).agg(
        F.count(F.lit(1)).alias("n_segments"))
    rows = indications.select(contract_plan().alias("contract_plan"), F.col("RXCUI").alias("rxcui"),
                              F.col("DISEASE").alias("disease"))
    return (rows.join(names.select("rxcui", F.col("name").alias("drug_name")), "rxcui", "left")
            .join(segments, "contract_plan", "left")
            .select("contract_plan", "rxcui", "drug_name", "disease",
                    F.coalesce("n_segments", F.lit(0)).alias("n_segments")))


# --------------------------------------------------------------- cost sharing

CHANNELS = (("pref", "PREF"), ("nonpref", "NONPREF"), ("mail_pref", "MAIL_PREF"),
            ("mail_nonpref", "MAIL_NONPREF"))


def cost_sharing(bene_cost: DataFrame) -> DataFrame:
    """One row per cost row and pharmacy channel (four per input row)."""
    channels = F.array(*[
        F.struct(F.lit(name).alias("channel"), to_int(f"COST_TYPE_{sfx}").alias("cost_type"),
                 to_number(f"COST_AMT_{sfx}").alias("amt"),
                 to_number(f"COST_MIN_AMT_{sfx}").alias("min_amt"),
                 to_number(f"COST_MAX_AMT_{sfx}").alias("max_amt"))
        for name, sfx in CHANNELS])
    return bene_cost.select(
        plan_key().alias("plan_key"), to_int("COVERAGE_LEVEL").alias("level"), to_int("TIER").alias("tier"),
        to_int("DAYS_SUPPLY").alias("days"), F.inline(channels),
        flag("TIER_SPECIALTY_YN").alias("specialty"), flag("DED_APPLIES_YN").alias("ded_applies"),
    ).select("plan_key", "level", "tier", "days", "channel", "cost_type", "amt", "min_amt", "max_amt",
             "specialty", "ded_applies")


# ----------------------------------------------------------- drug and plan index


def drug_index(ddim: DataFrame, names: DataFrame, formulary_ndc: DataFrame,
               excluded: DataFrame) -> DataFrame:
    """One row per listed or excluded-only drug with name, reach and restriction rates."""
    n_form_total = listed_formularies(formulary_ndc).select(F.count(F.lit(1))).scalar()

    def rate(c):
        return round_even(F.lit(100.0) * F.col(c) / F.col("n_formularies"), 1)
    listed = ddim.select(
        "rxcui", F.col("ndc_total").alias("ndc_count"), F.col("n_formularies").alias("n_form"),
        round_even(F.lit(100.0) * F.col("n_formularies") / n_form_total, 1).alias("cov_pct"),
        rate("n_pa").alias("pa_pct"), rate("n_st").alias("st_pct"), rate("n_ql").alias("ql_pct"),
        "selected")
    only = excluded_only_drugs(formulary_ndc, excluded).select(
        "rxcui", F.lit(0).cast("bigint").alias("ndc_count"), F.lit(0).cast("bigint").alias("n_form"),
        F.lit(0.0).alias("cov_pct"), F.lit(None).cast("double").alias("pa_pct"),
        F.lit(None).cast("double").alias("st_pct"), F.lit(None).cast("double").alias("ql_pct"),
        F.lit(False).alias("selected"))
    excl = (excluded.where(F.col("RXCUI").isNotNull()).groupBy(F.col("RXCUI").alias("rxcui"))
            .agg(F.count_distinct("CONTRACT_ID", "PLAN_ID").alias("excl_plans")))
    return (listed.unionByName(only)
            .join(names.select("rxcui", "name", F.col("brand_generic").alias("bg")), "rxcui", "left")
            .join(excl, "rxcui", "left")
            .select("rxcui",
                    F.coalesce("name", F.concat(F.lit("(unnamed) "), "rxcui")).alias("name"),
                    F.coalesce("bg", F.lit("")).alias("bg"), "ndc_count", "n_form", "cov_pct",
                    "pa_pct", "st_pct", "ql_pct",
                    F.coalesce("excl_plans", F.lit(0)).cast("bigint").alias("excl_plans"), "selected"))


def plan_states(psa: DataFrame, geo: DataFrame) -> DataFrame:
    """Per plan key, the sorted distinct USPS codes of the counties it serves."""
    codes = F.broadcast(geo.select(F.col("COUNTY_CODE").alias("county_code"),
                                   state_code("STATENAME").alias("st")).where(F.col("st").isNotNull()))
    return (psa.join(codes, "county_code").groupBy("plan_key")
            .agg(F.array_sort(F.collect_set("st")).alias("states")))


def plan_index(pdim: DataFrame, pstats: DataFrame, formulary_ndc: DataFrame, psa: DataFrame,
               geo: DataFrame, ords: DataFrame | None = None) -> DataFrame:
    """One browsing row per plan segment."""
    ords = formulary_ordinals(formulary_ndc) if ords is None else ords
    return (pstats.select("plan_key", "n_drugs", "pa_pct", "st_pct", "ql_pct", "n_excluded")
            .join(pdim, "plan_key")
            .join(ords, "formulary_id", "left")
            .join(plan_states(psa, geo), "plan_key", "left")
            .select("plan_key", "contract_name", "plan_name", F.col("plan_type").alias("type"), "snp",
                    "premium", "deductible",
                    F.coalesce("ordinal", F.lit(-1)).cast("int").alias("formulary_idx"),
                    F.col("suppressed_yn").alias("suppressed"), "n_drugs", "pa_pct", "st_pct", "ql_pct",
                    "n_excluded",
                    F.coalesce("states", F.array().cast("array<string>")).alias("states")))


def formulary_listing(fd: DataFrame, names: DataFrame) -> DataFrame:
    """Formulary listings with the drug's display name and brand/generic class."""
    return (fd.join(names.select("rxcui", "name", F.col("brand_generic").alias("bg")), "rxcui", "left")
            .select("formulary_id", "rxcui",
                    F.coalesce("name", F.concat(F.lit("(unnamed) "), "rxcui")).alias("name"),
                    F.coalesce("bg", F.lit("")).alias("bg"), "tier", "tier_min", "tier_max", "pa", "st",
                    "ql", "ql_amount", "ql_days", "selected", "ndc_count"))


# -------------------------------------------------------------- geography


def county_plan_pairs(matched: DataFrame, psa: DataFrame) -> DataFrame:
    """Distinct (fips, plan_key): locator codes sharing a FIPS are merged."""
    codes = matched.where(F.col("fips").isNotNull())
    return psa.join(codes, "county_code").select("fips", "plan_key").distinct()


def county_plans(matched: DataFrame, geo: DataFrame, psa: DataFrame, pdim: DataFrame,
                 ords: DataFrame | None = None) -> DataFrame:
    """Per FIPS: name and state of its first locator code, and the sorted plan ordinals."""
    codes = matched.where(F.col("fips").isNotNull())
    first = (codes.join(geo.select(F.col("COUNTY_CODE").alias("county_code"), "COUNTY", "STATENAME"),
                        "county_code")
             .groupBy("fips").agg(F.min(F.struct("county_code", "COUNTY", "STATENAME")).alias("f"))
             .select("fips", F.col("f.COUNTY").alias("name"), state_code("f.STATENAME").alias("state")))
    ords = plan_ordinals(pdim) if ords is None else ords
    plans = (county_plan_pairs(matched, psa).join(ords, "plan_key")
             .groupBy("fips").agg(F.array_sort(F.collect_set("ordinal")).alias("plans")))
    return (first.join(plans, "fips", "left")
            .select("fips", "name", "state", F.coalesce("plans", F.array().cast("array<int>")).alias("plans")))


def listing_flags(formulary_ndc: DataFrame) -> DataFrame:
    """The restrictions of each (formulary, drug) listing alone, for questions that need nothing else."""
    return (formulary_ndc.where(F.col("RXCUI").isNotNull())
            .groupBy(F.col("FORMULARY_ID").alias("formulary_id"), F.col("RXCUI").alias("rxcui"))
            .agg(F.bool_or(flag("PRIOR_AUTHORIZATION_YN")).alias("pa"), F.bool_or(flag("STEP_THERAPY_YN")).alias("st"),
                 F.bool_or(flag("QUANTITY_LIMIT_YN")).alias("ql")))


def eligible_plan_counts(fd: DataFrame, pdim: DataFrame, pairs: DataFrame, plan_types=DEFAULT_PLAN_TYPES) -> DataFrame:
    """(area, formulary_id, k): an area's plans of the given types by their formulary, which must have listings."""
    eligible = (pdim.where(F.col("plan_type").isin(*plan_types)).select("plan_key", "formulary_id")
                .join(fd.select("formulary_id").distinct(), "formulary_id", "left_semi"))
    shared_dir(pairs.sparkSession)
    return pairs.join(eligible, "plan_key").groupBy("area", "formulary_id").agg(F.count(F.lit(1)).alias("k")).checkpoint()


# So many drugs and counties make one block of cells; formularies are added up so many at a time.
DRUG_BLOCK, COUNTY_BLOCK, FORMULARY_BLOCK = 512, 2048, 4096
CELLS = "rxcui string, fips string, n_plans bigint, covered bigint, free bigint"


def _block(key: str, blocks: int) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _block_cells(drugs: pa.Table, areas: pa.Table) -> pa.Table:
    """The cells of a block: listing bits (drug by formulary) times plan counts (formulary by
    area), added up over the areas of each county."""
    offers, members = areas["offers"].combine_chunks(), areas["counties"].combine_chunks()
    area = np.repeat(np.arange(len(areas)), offers.value_lengths())
    formulary, k = (offers.flatten().field(name).to_numpy() for name in ("ordinal", "k"))
    counties = members.flatten().dictionary_encode()
    within = np.zeros((len(areas), len(counties.dictionary)))
    within[np.repeat(np.arange(len(areas)), members.value_lengths()), counties.indices.to_numpy()] = 1
    n_plans = np.bincount(area, k, len(areas)) @ within
    names = drugs["rxcui"].combine_chunks().dictionary_encode()
    row, part = names.indices.to_numpy(), drugs["part"].to_numpy()
    # Sums of whole numbers are exact up to these limits.
    number = np.float32 if n_plans.max(initial=0) < 2**24 else np.float64
    sums = {name: np.zeros((len(names.dictionary), len(areas)), number) for name in ("covered", "free")}
    for at in np.unique(part[part >= 0]):
        of_drug, of_area = part == at, formulary // FORMULARY_BLOCK == at
        plans = np.zeros((FORMULARY_BLOCK, len(areas)), number)
        plans[formulary[of_area] % FORMULARY_BLOCK, area[of_area]] = k[of_area]
        for name, total in sums.items():
            bits = np.frombuffer(b"".join(drugs[name].filter(pa.array(of_drug)).to_pylist()), np.uint8)
            listed = np.unpackbits(bits.reshape(-1, FORMULARY_BLOCK // 8), axis=1, bitorder="little")
            total[row[of_drug]] += listed.astype(number) @ plans
    drug, county = (x.ravel() for x in np.indices((len(names.dictionary), len(n_plans))))
    return pa.table({"rxcui": names.dictionary.take(pa.array(drug)), "fips": counties.dictionary.take(pa.array(county)),
                     "n_plans": n_plans.astype(np.int64)[county],
                     **{name: (total @ within.astype(number)).ravel().astype(np.int64) for name, total in sums.items()}})


def coverage_cells(fd: DataFrame, per_form: DataFrame, members: DataFrame, drugs: DataFrame) -> DataFrame:
    """(rxcui, fips, n_plans, covered, free) for each of the distinct ``drugs`` in every county: its
    eligible plans, those whose formulary lists the drug, and those that list it without restrictions.

    ``per_form`` comes from ``eligible_plan_counts``, ``members`` are the counties of its areas.
    Joining listings to them would make a row for every drug, county and formulary. So each drug
    carries one bit per formulary and each area its plan counts, and every task multiplies blocks of the two.
    """
    numbers = sorted_ordinal(per_form, "formulary_id")
    place = (F.col("ordinal") % FORMULARY_BLOCK).cast("bigint")

    def bits(kept: F.Column) -> F.Column:
        return F.substring(F.bitmap_construct_agg(F.when(kept, place)), 1, FORMULARY_BLOCK // 8)

    listed = fd.join(numbers, "formulary_id").groupBy("rxcui", F.floor(F.col("ordinal") / FORMULARY_BLOCK).alias("part")).agg(
        bits(F.lit(True)).alias("covered"), bits(~(F.col("pa") | F.col("st") | F.col("ql"))).alias("free"))
    rows = drugs.join(listed, "rxcui", "left").withColumn("part", F.coalesce("part", F.lit(-1))).checkpoint()
    offers = per_form.join(numbers, "formulary_id").groupBy("area").agg(F.collect_list(F.struct("ordinal", "k")).alias("offers"))
    served = members.join(per_form.select("area").distinct(), "area", "left_semi")
    across = -(-rows.select(F.count_distinct("rxcui")).first()[0] // DRUG_BLOCK) or 1
    down = -(-served.select(F.count_distinct("fips")).first()[0] // COUNTY_BLOCK) or 1
    areas = (served.groupBy(_block("fips", down).alias("_counties"), "area").agg(F.collect_list("fips").alias("counties"))
             .join(offers, "area").checkpoint())
    tasks = int(fd.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def dealt(side: DataFrame, other: str, copies: int):
        """Rows by block, with a copy for every block that they meet. Few bytes go in but many
        rows come out: a given number of partitions keeps Spark from merging them."""
        return (side.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
                .repartition(tasks, "_drugs", "_counties").groupBy("_drugs", "_counties"))

    return dealt(rows.withColumn("_drugs", _block("rxcui", across)), "_counties", down).cogroup(
        dealt(areas, "_drugs", across)).applyInArrow(_block_cells, CELLS)


def county_coverage(fd: DataFrame, pdim: DataFrame, pairs: DataFrame, drugs: DataFrame | None = None,
                    plan_types=DEFAULT_PLAN_TYPES, members: DataFrame | None = None) -> DataFrame:
    """Per drug and county: eligible plans and the share whose formulary lists the
    drug (covered) or lists it with no PA, ST or QL (unrestricted).

    Counties with no eligible plan are omitted; (drug, county) pairs without a hit get 0.
    ``pairs`` are (fips, plan_key), or with ``members`` the two tables of ``service_areas``.
    """
    wanted = (fd if drugs is None else drugs).select("rxcui").where(F.col("rxcui").isNotNull()).distinct()
    pairs, members = _as_areas(pairs, members)
    cells = coverage_cells(fd, eligible_plan_counts(fd, pdim, pairs, plan_types), members, wanted)
    return cells.select("rxcui", "fips", "n_plans", pct_half_up("covered", "n_plans").alias("covered_pct"),
                        pct_half_up("free", "n_plans").alias("unrestricted_pct"))


def population_reach(fd: DataFrame, pdim: DataFrame, pairs: DataFrame, population: DataFrame,
                     plan_types=DEFAULT_PLAN_TYPES, members: DataFrame | None = None) -> DataFrame:
    """Per drug, the people of 65 and over in counties where an eligible plan lists it,
    and where one lists it without restrictions, and the share of a county's eligible
    plans that list it, averaged over counties with their older people as weight.

    Counties without eligible plans or older people play no part. ``pairs`` and ``members``
    are those of ``county_coverage``.
    """
    people = population.where(F.col("pop65") > 0).select("fips", "pop65")
    pairs, members = _as_areas(pairs, members)
    members = members.join(people.select("fips"), "fips", "left_semi")
    drugs = fd.select("rxcui").where(F.col("rxcui").isNotNull()).distinct()
    # One row per county.
    cells = coverage_cells(fd, eligible_plan_counts(fd, pdim, pairs, plan_types), members, drugs).join(F.broadcast(people), "fips")
    reach = cells.groupBy("rxcui").agg(
        F.sum(F.when(F.col("covered") > 0, F.col("pop65"))).alias("covered"),
        F.sum(F.when(F.col("free") > 0, F.col("pop65"))).alias("free"),
        (F.sum(F.col("pop65") * F.col("covered") / F.col("n_plans")) / F.sum("pop65")).alias("mean_share"))
    return drugs.join(reach, "rxcui", "left").select(
        "rxcui", F.coalesce("covered", F.lit(0)).cast("bigint").alias("pop65_covered"),
        F.coalesce("free", F.lit(0)).cast("bigint").alias("pop65_unrestricted"), "mean_share")


# ---------------------------------------------------------- market summaries


def tier_mix(fd: DataFrame) -> DataFrame:
    return fd.where(F.col("tier").isNotNull()).groupBy("tier").agg(F.count(F.lit(1)).alias("n"))


def restriction_prevalence(fd: DataFrame) -> DataFrame:
    return fd.agg(F.count(F.lit(1)).alias("n_listings"), _pct_of("pa").alias("pa_pct"),
                  _pct_of("st").alias("st_pct"), _pct_of("ql").alias("ql_pct"))


def exclusion_summary(excluded: DataFrame) -> DataFrame:
    both = F.when(F.col("CONTRACT_ID").isNotNull() & F.col("PLAN_ID").isNotNull(),
                  F.struct("CONTRACT_ID", "PLAN_ID"))
    return excluded.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_distinct("RXCUI").alias("distinct_rxcuis"),
                        F.count_distinct(both).alias("n_contract_plans"))


def plan_mix(pdim: DataFrame) -> DataFrame:
    by_type = pdim.groupBy(F.lit("type").alias("dimension"), F.col("plan_type").alias("value"))
    by_snp = pdim.groupBy(F.lit("snp").alias("dimension"), F.col("snp").alias("value"))
    agg = F.count(F.lit(1)).alias("n_plans")
    return by_type.agg(agg).unionByName(by_snp.agg(agg)).where(F.col("value").isNotNull())


def market_counts(pdim: DataFrame, formulary_ndc: DataFrame, dindex: DataFrame) -> DataFrame:
    """Headline counts as one row of scalar subqueries."""
    spark = pdim.sparkSession
    return spark.range(1).select(
        pdim.select(F.count(F.lit(1))).scalar().alias("plans"),
        pdim.select(F.count_distinct("contract_id")).scalar().alias("contracts"),
        formulary_ndc.select(F.count_distinct("FORMULARY_ID")).scalar().alias("formularies"),
        dindex.select(F.count(F.lit(1))).scalar().alias("drugs"))


def selected_drugs(dindex: DataFrame) -> DataFrame:
    return dindex.where(F.col("selected")).select("rxcui", "name", F.col("n_form").alias("n_formularies"))


def plan_type_restrictions(fd: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per drug and plan type: plans whose formulary lists the drug and the
    percentage of them applying PA, ST or QL.

    Plans are counted per (formulary, plan type) first, so each listing is
    joined once per plan type rather than once per plan.
    """
    per_form = (pdim.where(F.col("formulary_id").isNotNull()).groupBy("formulary_id", "plan_type")
                .agg(F.count(F.lit(1)).alias("k")))
    j = fd.select("formulary_id", "rxcui", "pa", "st", "ql").join(per_form, "formulary_id")

    def share(flag_col):
        hits = F.sum(F.when(F.col(flag_col), F.col("k")).otherwise(F.lit(0)))
        return round_even(F.lit(100.0) * hits / F.sum("k"), 1)

    return j.groupBy("rxcui", "plan_type").agg(
        F.sum("k").cast("bigint").alias("n_plans"), share("pa").alias("pa_pct"), share("st").alias("st_pct"),
        share("ql").alias("ql_pct"))


def county_plan_choice(pairs: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per county and plan type: plans serving it and their distinct sponsoring contracts."""
    return (pairs.join(pdim.select("plan_key", "contract_id", "plan_type"), "plan_key")
            .groupBy("fips", "plan_type")
            .agg(F.count_distinct("plan_key").alias("n_plans"), F.count_distinct("contract_id").alias("n_contracts")))
