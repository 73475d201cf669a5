"""Dashboard documents built as nested records.

Each child table is aggregated to its parent key *before* it is joined, so a
parent never multiplies with its children; every document is one record per
entity (drug, plan, formulary, unit), written as JSON lines by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import plan_key, round_even, to_int, to_number, trimmed_nonblank

DRUG_INDEX_COLS = ("rxcui", "name", "bg", "ndc_count", "n_form", "cov_pct", "pa_pct", "st_pct", "ql_pct",
                   "excl_plans", "selected")
PLAN_INDEX_COLS = ("plan_key", "contract_name", "plan_name", "type", "snp", "premium", "deductible",
                   "formulary_idx", "suppressed", "n_drugs", "pa_pct", "st_pct", "ql_pct", "n_excluded", "states")


def with_lists(rows: DataFrame, lists: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join gathered lists by sorting both sides. Spark judges a table by the size of its
    compressed files, takes such lists for small and would copy them through its driver to every task."""
    return rows.join(lists.hint("merge"), key, how)


def index_rows(index: DataFrame, cols, order) -> DataFrame:
    """One JSON array per row, values in ``cols`` order (null stays null)."""
    values = F.to_json(F.array(*[F.col(c).cast("variant") for c in cols]))
    return index.orderBy(*order).select(values.alias("value"))


def drug_docs(dindex: DataFrame, vectors: DataFrame, fd: DataFrame, named_excl: DataFrame) -> DataFrame:
    """Per drug: name, class, selection, status vector, terms per listing
    formulary, and the exclusion rows naming it."""
    terms = fd.groupBy("rxcui").agg(F.map_from_entries(F.collect_list(F.struct(
        "formulary_id", F.struct("tier", "ql_amount", "ql_days")))).alias("formularies"))
    excl = named_excl.groupBy("rxcui").agg(F.collect_list(F.struct(
        "contract_plan", "tier", "pa", "st", "ql", "ql_amount", "ql_days", "capped")).alias("excluded_by"))
    empty_map = F.create_map().cast("map<string,struct<tier:int,ql_amount:string,ql_days:string>>")
    empty_excl = F.array().cast("array<struct<contract_plan:string,tier:double,pa:boolean,st:boolean,ql:boolean,"
                                "ql_amount:string,ql_days:string,capped:boolean>>")
    docs = dindex.select("rxcui", "name", "bg", "selected")
    for lists in (vectors, terms, excl):
        docs = with_lists(docs, lists, "rxcui")
    return docs.select("rxcui", "name", "bg", "selected", "vector",
                       F.coalesce("formularies", empty_map).alias("formularies"),
                       F.coalesce("excluded_by", empty_excl).alias("excluded_by"))


CHANNELS = (("pref", "PREF"), ("nonpref", "NONPREF"), ("mail_pref", "MAIL_PREF"), ("mail_nonpref", "MAIL_NONPREF"))


def plan_docs(pdim: DataFrame, bene_cost: DataFrame, named_excl: DataFrame) -> DataFrame:
    """Per plan segment: its cost rows by channel and its contract-plan's exclusions."""
    def four(sfx):
        return F.array(to_int(f"COST_TYPE_{sfx}").cast("double"), to_number(f"COST_AMT_{sfx}"),
                       to_number(f"COST_MIN_AMT_{sfx}"), to_number(f"COST_MAX_AMT_{sfx}"))

    cost = F.struct(to_int("COVERAGE_LEVEL").alias("level"), to_int("TIER").alias("tier"),
                    to_int("DAYS_SUPPLY").alias("days"),
                    trimmed_nonblank("TIER_SPECIALTY_YN").alias("specialty"),
                    trimmed_nonblank("DED_APPLIES_YN").alias("ded_applies"),
                    *[four(sfx).alias(name) for name, sfx in CHANNELS])
    costs = bene_cost.groupBy(plan_key().alias("plan_key")).agg(F.collect_list(cost).alias("costs"))
    excl = named_excl.groupBy("contract_plan").agg(F.collect_list(F.struct(
        "rxcui", "drug_name", "tier", "pa", "st", "ql", "ql_amount", "ql_days", "capped")).alias("excluded"))
    cost_type = ("array<struct<level:int,tier:int,days:int,specialty:string,ded_applies:string,"
                 "pref:array<double>,nonpref:array<double>,mail_pref:array<double>,mail_nonpref:array<double>>>")
    excl_type = ("array<struct<rxcui:string,drug_name:string,tier:double,pa:boolean,st:boolean,ql:boolean,"
                 "ql_amount:string,ql_days:string,capped:boolean>>")
    plans = pdim.select("plan_key", F.concat("contract_id", F.lit("_"), "plan_id").alias("contract_plan"))
    return (with_lists(with_lists(plans, excl, "contract_plan"), costs, "plan_key")
            .select("plan_key", F.coalesce("costs", F.array().cast(cost_type)).alias("costs"),
                    F.coalesce("excluded", F.array().cast(excl_type)).alias("excluded")))


INDICATIONS = "array<struct<contract_plan:string,rxcui:string,drug_name:string,disease:string>>"
INSULIN = "array<struct<tier:int,days:int,copay:array<double>,coin:array<double>>>"


def _or_empty(column: str, kind: str) -> F.Column:
    return F.coalesce(column, F.array().cast(kind)).alias(column)


def _indications_by(named_indications: DataFrame, key: str) -> DataFrame:
    row = F.struct("contract_plan", "rxcui", "drug_name", "disease")
    return named_indications.groupBy(key).agg(F.collect_list(row).alias("indications"))


def drug_benefits(dindex: DataFrame, named_indications: DataFrame) -> DataFrame:
    """Per drug (rxcui), ``indications``: the diseases that some plans bind its coverage to."""
    return (with_lists(dindex.select("rxcui"), _indications_by(named_indications, "rxcui"), "rxcui")
            .select("rxcui", _or_empty("indications", INDICATIONS)))


def plan_benefits(pdim: DataFrame, insulin_cost: DataFrame, named_indications: DataFrame) -> DataFrame:
    """Per plan segment (plan_key), ``insulin``: its cost rows with copays and shares of
    the four channels, and ``indications``: those of its contract and plan."""
    cost = F.struct(to_int("TIER").alias("tier"), to_int("DAYS_SUPPLY").alias("days"),
                    *[F.array(*[to_number(f"{kind}_AMT_{sfx}_INSLN") for _, sfx in CHANNELS]).alias(name)
                      for name, kind in (("copay", "COPAY"), ("coin", "COIN"))])
    insulin = insulin_cost.groupBy(plan_key().alias("plan_key")).agg(F.collect_list(cost).alias("insulin"))
    plans = pdim.select("plan_key", F.concat("contract_id", F.lit("_"), "plan_id").alias("contract_plan"))
    return (with_lists(with_lists(plans, _indications_by(named_indications, "contract_plan"), "contract_plan"), insulin, "plan_key")
            .select("plan_key", _or_empty("insulin", INSULIN), _or_empty("indications", INDICATIONS)))


def benefit_docs(pdim: DataFrame, dindex: DataFrame, insulin_cost: DataFrame, named_indications: DataFrame) -> DataFrame:
    """The benefits of every plan and every drug as one table of documents (kind, id, insulin, indications)."""
    plans = plan_benefits(pdim, insulin_cost, named_indications).select(
        F.lit("plan").alias("kind"), F.col("plan_key").alias("id"), "insulin", "indications")
    drugs = drug_benefits(dindex, named_indications).select(
        F.lit("drug").alias("kind"), F.col("rxcui").alias("id"), F.array().cast(INSULIN).alias("insulin"), "indications")
    return plans.unionByName(drugs)


def formulary_docs(listing: DataFrame) -> DataFrame:
    """Per formulary: its listings sorted by drug name, then id."""
    rows = listing.groupBy("formulary_id").agg(F.sort_array(F.collect_list(F.struct(
        "name", "rxcui", "bg", "tier", "pa", "st", "ql", "ql_amount", "ql_days", "selected"))).alias("r"))
    return rows.select("formulary_id", F.transform("r", lambda x: F.struct(
        x["rxcui"].alias("rxcui"), x["name"].alias("name"), x["bg"].alias("bg"), x["tier"].alias("tier"),
        x["pa"].alias("pa"), x["st"].alias("st"), x["ql"].alias("ql"), x["ql_amount"].alias("ql_amount"),
        x["ql_days"].alias("ql_days"), x["selected"].alias("selected"))).alias("rows"))


def summary_doc(pdim: DataFrame, formulary_ndc: DataFrame, dindex: DataFrame, fd: DataFrame,
                excluded: DataFrame) -> DataFrame:
    """One overview record of market-wide figures.

    Each figure is a scalar subquery over one small aggregate of a base
    table, so the record is one row without joining anything.
    """
    spark = pdim.sparkSession

    def scalar(df, *cols):
        return df.select(*cols).scalar()

    def flag_pct(c):
        return round_even(F.lit(100.0) * F.avg(F.col(c).cast("double")), 1)

    def count_map(df, key, value_type):
        agg = df.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col(key).isNotNull())
        return scalar(agg, F.coalesce(F.map_from_entries(F.collect_list(F.struct(key, "n"))),
                                      F.create_map().cast(f"map<{value_type},bigint>")))

    pair = F.when(F.col("CONTRACT_ID").isNotNull() & F.col("PLAN_ID").isNotNull(), F.struct("CONTRACT_ID", "PLAN_ID"))
    return spark.range(1).select(
        scalar(pdim, F.count(F.lit(1))).alias("plans"),
        scalar(pdim, F.count_distinct("contract_id")).alias("contracts"),
        scalar(formulary_ndc, F.count_distinct("FORMULARY_ID")).alias("formularies"),
        scalar(dindex, F.count(F.lit(1))).alias("drugs"),
        scalar(fd, flag_pct("pa")).alias("pa_pct"), scalar(fd, flag_pct("st")).alias("st_pct"),
        scalar(fd, flag_pct("ql")).alias("ql_pct"),
        scalar(excluded, F.count(F.lit(1))).alias("n_excluded_rows"),
        scalar(excluded, F.count_distinct("RXCUI")).alias("distinct_excluded_rxcuis"),
        scalar(excluded, F.count_distinct(pair)).alias("n_excluded_contract_plans"),
        count_map(fd, "tier", "int").alias("tier_mix"),
        count_map(pdim, "plan_type", "string").alias("type_mix"),
        count_map(pdim, "snp", "string").alias("snp_mix"),
        scalar(dindex.where(F.col("selected")), F.count(F.lit(1))).alias("n_selected"),
        scalar(formulary_ndc.where(F.col("FORMULARY_ID").isNotNull()),
               F.sort_array(F.collect_set("FORMULARY_ID"))).alias("formulary_order"))


SNP_LABELS = {"0": "Not a SNP", "1": "Chronic or disabling condition SNP", "2": "Dual-eligible SNP",
              "3": "Institutional SNP"}
COVERAGE_LEVEL_LABELS = {"0": "Pre-deductible", "1": "Initial coverage", "3": "Catastrophic"}
DAYS_SUPPLY_LABELS = {"1": "30-day", "2": "90-day", "3": "Other", "4": "60-day"}
PLAN_TYPE_LABELS = {"MA": "Medicare Advantage (local)", "MA_REGIONAL": "Medicare Advantage (regional)",
                    "PDP": "Stand-alone PDP", "OTHER": "Other"}


def _labels(labels: dict[str, str]) -> F.Column:
    return F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])


def metadata_doc(pdim: DataFrame, formulary_ndc: DataFrame, universe: DataFrame, vintage: str,
                 contract_year: str) -> DataFrame:
    """One record about the whole build: data vintage, formulary order, headline
    counts and the label of every code."""
    order = F.array_sort(F.collect_set("FORMULARY_ID"))
    counts = pdim.agg(F.count(F.lit(1)).alias("plans"), F.count_distinct("contract_id").alias("contracts"))
    return counts.select(
        F.lit(vintage).alias("vintage"), F.lit(contract_year).alias("contract_year"),
        formulary_ndc.select(order).scalar().alias("formulary_order"), "plans", "contracts",
        formulary_ndc.select(F.count_distinct("FORMULARY_ID")).scalar().alias("formularies"),
        universe.select(F.count(F.lit(1))).scalar().alias("drugs"),
        _labels(SNP_LABELS).alias("snp_labels"), _labels(COVERAGE_LEVEL_LABELS).alias("coverage_level_labels"),
        _labels(DAYS_SUPPLY_LABELS).alias("days_supply_labels"), _labels(PLAN_TYPE_LABELS).alias("plan_type_labels"))
