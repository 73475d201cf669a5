"""Interactive questions over the coverage model: search, browse, compare, page.

Each function answers a whole batch of questions at once (every plan, every
comparison) so the work is a set of joins and aggregates instead of a loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.functions.exprs import (cost_label, fold_accents, lpad_keep, plan_key, restriction_label,
                                      to_int, to_number)


def _query_text(q: str | None) -> str:
    return (q or "").strip().lower()


# ------------------------------------------------------------------ schedules


def plan_cost_schedule(costs: DataFrame, pdim: DataFrame) -> DataFrame:
    """Labelled cost cells per plan, hiding plans whose costs are suppressed."""
    suppressed = pdim.where(F.col("suppressed_yn") == "Y").select("plan_key")
    return (costs.join(suppressed, "plan_key", "left_anti")
            .select("plan_key", "level", "tier", "days", "channel",
                    cost_label("cost_type", "amt", "min_amt", "max_amt").alias("label")))


# -------------------------------------------------------------------- search


def search_drugs(dindex: DataFrame, q: str | None = "", bg: str | None = None,
                 only_excluded: bool = False, only_selected: bool = False) -> DataFrame:
    """Drug index rows whose name contains ``q`` or whose id starts with it."""
    text = _query_text(q)
    cond = F.lit(True)
    if text:
        cond = F.lower("name").contains(text) | F.col("rxcui").startswith(text)
    if bg:
        cond = cond & (F.col("bg") == bg)
    if only_excluded:
        cond = cond & (F.col("excl_plans") > 0)
    if only_selected:
        cond = cond & F.col("selected")
    return dindex.where(cond).select("rxcui", "name", "bg", "n_form", "cov_pct", "excl_plans")


def search_plans(pindex: DataFrame, q: str | None = "", type_: str | None = None,
                 snp: str | None = None, state: str | None = None) -> DataFrame:
    """Plan index rows matching a text query, plan type, special-needs code and state."""
    text = _query_text(q)
    cond = F.lit(True)
    if text:
        cond = (F.coalesce(F.lower("plan_name").contains(text), F.lit(False))
                | F.coalesce(F.lower("contract_name").contains(text), F.lit(False))
                | F.lower("plan_key").startswith(text))
    if type_:
        cond = cond & (F.col("type") == type_)
    if snp is not None:
        cond = cond & (F.col("snp") == snp)
    if state:
        cond = cond & F.array_contains("states", state)
    return pindex.where(cond).select("plan_key", "type", "snp")


def browse_formulary(pdim: DataFrame, listing: DataFrame, plan_keys: DataFrame | None = None,
                     q: str | None = "") -> DataFrame:
    """For each chosen plan, its formulary's listings matching ``q``."""
    plans = pdim.select("plan_key", "formulary_id").where(F.col("formulary_id").isNotNull())
    if plan_keys is not None:
        plans = plans.join(plan_keys.select("plan_key").distinct(), "plan_key", "left_semi")
    text = _query_text(q)
    rows = listing
    if text:
        rows = rows.where(F.lower("name").contains(text) | F.col("rxcui").startswith(text))
    return (plans.join(rows, "formulary_id")
            .select("plan_key", "rxcui", "name", "tier", "pa", "st", "ql", "ql_amount", "ql_days"))


def suggest_plans(pdim: DataFrame, q: str | None, picked: DataFrame | None = None, k: int = 10) -> DataFrame:
    """Type-ahead: the first ``k`` plans by key whose name contains ``q``, minus picked plans."""
    text = _query_text(q)
    if len(text) < 2:
        return pdim.sparkSession.createDataFrame([], "rank int, plan_key string")
    cand = pdim.where(F.lower("plan_name").contains(text)).select("plan_key")
    if picked is not None:
        cand = cand.join(picked.select("plan_key"), "plan_key", "left_anti")
    top = cand.orderBy("plan_key").limit(k)
    return top.select(F.row_number().over(Window.orderBy("plan_key")).cast("int").alias("rank"), "plan_key")


# -------------------------------------------------------------- drug detail


def formulary_plans(pdim: DataFrame) -> DataFrame:
    """Per formulary: plan keys using it and sorted distinct sponsor names."""
    name = F.when(F.trim("contract_name") != "", F.col("contract_name"))
    return (pdim.where(F.col("formulary_id").isNotNull()).groupBy("formulary_id")
            .agg(F.count(F.lit(1)).alias("n_plans"), F.array_sort(F.collect_set(name)).alias("orgs")))


def drug_formularies(fd: DataFrame, pdim: DataFrame) -> DataFrame:
    """Every listing with its restriction label, plan count and sponsoring organizations."""
    return (fd.join(formulary_plans(pdim), "formulary_id", "left")
            .select("rxcui", "formulary_id", "tier", "ql_amount", "ql_days",
                    restriction_label("pa", "st", "ql").alias("restriction"),
                    F.coalesce("n_plans", F.lit(0)).cast("bigint").alias("n_plans"),
                    F.coalesce("orgs", F.array().cast("array<string>")).alias("orgs")))


def drug_tier_histogram(fd: DataFrame) -> DataFrame:
    return (fd.where(F.col("tier").isNotNull() & (F.col("tier") != 0))
            .groupBy("rxcui", "tier").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------- compare

COMPARE_METRICS = ("type", "snp", "premium", "deductible", "n_drugs", "pa_pct", "st_pct", "ql_pct",
                   "n_excluded")


def _metric_text(name: str) -> F.Column:
    c = F.col(name)
    if name in ("premium", "deductible"):
        text = F.format_string("%.2f", c)
    elif name.endswith("_pct"):
        text = F.format_string("%.1f", c)
    elif name in ("n_drugs", "n_excluded"):
        text = c.cast("bigint").cast("string")
    else:
        text = c.cast("string")
    return F.when(c.isNull(), F.lit("n/a")).otherwise(text)


def compare_plans(pindex: DataFrame, comparisons: DataFrame) -> DataFrame:
    """One row per (comparison, metric, plan) with the metric as display text."""
    cells = F.array(*[F.struct(F.lit(m).alias("metric"), _metric_text(m).alias("value"))
                      for m in COMPARE_METRICS])
    return (comparisons.join(pindex, "plan_key")
            .select(F.col("comparison_id").cast("int").alias("comparison_id"), "plan_key", F.inline(cells))
            .select("comparison_id", "metric", "plan_key", "value"))


def retail_month_labels(bene_cost: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per (plan_key, tier): the 30-day retail initial-coverage label.

    Preferred retail when its cost type is non-zero, else standard retail
    marked '(std)', else 'n/a'; suppressed plans show 'n/a'; the smallest label
    wins when several rows exist.
    """
    def cell(sfx):
        return cost_label(to_int(f"COST_TYPE_{sfx}"), to_number(f"COST_AMT_{sfx}"),
                          to_number(f"COST_MIN_AMT_{sfx}"), to_number(f"COST_MAX_AMT_{sfx}"))

    pref, std = to_int("COST_TYPE_PREF"), to_int("COST_TYPE_NONPREF")
    label = (F.when(F.coalesce(pref, F.lit(0)) != 0, cell("PREF"))
             .when(F.coalesce(std, F.lit(0)) != 0, F.concat(cell("NONPREF"), F.lit(" (std)")))
             .otherwise(F.lit("n/a")))
    rows = (bene_cost.where((to_int("COVERAGE_LEVEL") == 1) & (to_int("DAYS_SUPPLY") == 1))
            .select(plan_key().alias("plan_key"), to_int("TIER").alias("tier"), label.alias("label"))
            .where(F.col("tier").isNotNull()))
    suppressed = pdim.where(F.col("suppressed_yn") == "Y").select("plan_key", F.lit(True).alias("_sup"))
    return (rows.groupBy("plan_key", "tier").agg(F.min("label").alias("label"))
            .join(suppressed, "plan_key", "left")
            .select("plan_key", "tier",
                    F.when(F.col("_sup"), F.lit("n/a")).otherwise(F.col("label")).alias("label")))


def compare_tier_costs(comparisons: DataFrame, bene_cost: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per comparison, tier and plan: the 30-day retail initial-coverage label."""
    labels = retail_month_labels(bene_cost, pdim)
    comp = comparisons.select(F.col("comparison_id").cast("int").alias("comparison_id"), "plan_key")
    tiers = comp.join(labels.select("plan_key", "tier"), "plan_key").select("comparison_id", "tier").distinct()
    # A comparison holds at most four plans, so tiers x plans stays tiny per comparison.
    grid = tiers.join(comp, "comparison_id")
    return (grid.join(labels, ["plan_key", "tier"], "left")
            .select("comparison_id", "tier", "plan_key", F.coalesce("label", F.lit("n/a")).alias("label")))


def shared_exclusions(comparisons: DataFrame, excluded: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per comparison: its plan count and the number of drugs every plan excludes."""
    comp = (comparisons.select(F.col("comparison_id").cast("int").alias("comparison_id"), "plan_key")
            .join(pdim.select("plan_key", "contract_id", "plan_id"), "plan_key"))
    sizes = comp.groupBy("comparison_id").agg(F.count_distinct("plan_key").cast("int").alias("n_plans"))
    ex = (excluded.where(F.col("RXCUI").isNotNull())
          .select(F.col("CONTRACT_ID").alias("contract_id"), F.col("PLAN_ID").alias("plan_id"),
                  F.col("RXCUI").alias("rxcui")).distinct())
    per_drug = (comp.join(ex, ["contract_id", "plan_id"])
                .groupBy("comparison_id", "rxcui").agg(F.count_distinct("plan_key").alias("k")))
    shared = (per_drug.join(sizes, "comparison_id").where(F.col("k") == F.col("n_plans"))
              .groupBy("comparison_id").agg(F.count(F.lit(1)).alias("n_shared")))
    return (sizes.join(shared, "comparison_id", "left")
            .select("comparison_id", "n_plans", F.coalesce("n_shared", F.lit(0)).cast("bigint").alias("n_shared")))


def formulary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Listings that two snapshots of ``formulary_drug`` do not share: added,
    dropped, or changed in tier, restrictions or quantity limits."""
    keys = ["formulary_id", "rxcui"]
    terms = ["tier", "pa", "st", "ql", "ql_amount", "ql_days"]

    def side(fd, name):
        return fd.select(*keys, F.struct(*terms, restriction_label("pa", "st", "ql").alias("restriction")).alias(name))

    both = side(old, "old").join(side(new, "new"), keys, "full")
    change = (F.when(F.col("old").isNull(), F.lit("added")).when(F.col("new").isNull(), F.lit("dropped"))
              .when(~F.col("old").eqNullSafe(F.col("new")), F.lit("changed")))
    return both.select(*keys, change.alias("change"),
                       *[F.col(f"{s}.{c}").alias(f"{s}_{c}") for c in ("tier", "restriction", "ql_amount", "ql_days")
                         for s in ("old", "new")]).where(F.col("change").isNotNull())


def plan_finder(fd: DataFrame, pdim: DataFrame, pairs: DataFrame, drugs: DataFrame, k: int = 5) -> DataFrame:
    """Per county, the ``k`` plans that cover most of the listed drugs, then with
    the fewest restrictions, the lowest premium and the first key.

    Drugs are counted once per formulary; plans only carry those two counts to
    their counties.
    """
    wanted = drugs.select("rxcui").distinct().withColumn("_wanted", F.lit(True))
    free = ~(F.col("pa") | F.col("st") | F.col("ql"))
    per_form = (fd.join(wanted, "rxcui", "left").groupBy("formulary_id")
                .agg(F.count("_wanted").alias("n_covered"),
                     F.count(F.when(F.col("_wanted") & free, F.lit(1))).alias("n_unrestricted")))
    plans = pdim.select("plan_key", "formulary_id", "premium").join(per_form, "formulary_id")
    best = Window.partitionBy("fips").orderBy(F.desc("n_covered"), F.desc("n_unrestricted"),
                                              F.asc_nulls_last("premium"), "plan_key")
    return (pairs.join(plans, "plan_key").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("fips", "rank", "plan_key", "n_covered", "n_unrestricted", "premium"))


# --------------------------------------------------------------- sorting


def natural_key(col) -> F.Column:
    """Sort key ignoring case and accents, with digit runs compared as numbers."""
    c = F.lower(fold_accents(col))
    tokens = F.regexp_extract_all(c, F.lit("([0-9]+|[^0-9]+)"), 1)
    # A number sorts by its count of digits, then by the digits.
    digits = lambda t: F.regexp_replace(t, "^0+(?=[0-9])", "")
    padded = F.transform(tokens, lambda t: F.when(
        t.rlike("^[0-9]+$"), F.concat(F.lpad(F.length(digits(t)).cast("string"), 6, "0"), digits(t))).otherwise(t))
    return F.array_join(padded, "")


def sort_page(dindex: DataFrame, column: str = "name", ascending: bool = True, page: int = 1,
              page_size: int = 50, id_col: str = "rxcui") -> DataFrame:
    """One page of ``dindex`` sorted on ``column`` (blanks last), with 1-based positions.

    Only ``offset + page_size`` rows per partition survive the top-k step, so
    the full table is never sorted in one task.
    """
    dtype = dict(dindex.dtypes)[column]
    v = F.col(column)
    is_text = dtype == "string"
    blank = v.isNull() | (v == "") if is_text else v.isNull()
    key = F.when(~blank, natural_key(v) if is_text else v)
    n = dindex.select(F.count(F.lit(1))).collect()[0][0]
    last = max(1, -(-n // page_size))
    p = min(max(int(page), 1), last)
    offset = (p - 1) * page_size
    ordered = dindex.select(id_col, column, blank.alias("_blank"), key.alias("_key"))
    order = [F.col("_blank").asc(), F.col("_key").asc() if ascending else F.col("_key").desc(),
             F.col(id_col).asc()]
    rows = ordered.orderBy(*order).offset(offset).limit(page_size)
    w = Window.orderBy(*order)
    return rows.select((F.lit(offset) + F.row_number().over(w)).cast("int").alias("position"), id_col, column)

