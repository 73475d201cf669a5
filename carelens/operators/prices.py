"""What members pay: insulin cost sharing per plan and the price of each drug
across the plans that cover it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import insulin_label, plan_key, to_int, to_number
from carelens.operators.coverage import CHANNELS

COPAY, COINSURANCE = 1, 2


def insulin_costs(insulin: DataFrame, pdim: DataFrame) -> DataFrame:
    """One row per insulin cost row and pharmacy channel, with its display label.

    Plans whose costs are suppressed are left out; plans missing from ``pdim`` stay.
    """
    channels = F.array(*[
        F.struct(F.lit(name).alias("channel"), to_number(f"COPAY_AMT_{sfx}_INSLN").alias("copay"),
                 to_number(f"COIN_AMT_{sfx}_INSLN").alias("coinsurance"))
        for name, sfx in CHANNELS])
    rows = insulin.select(plan_key().alias("plan_key"), to_int("TIER").alias("tier"),
                          to_int("DAYS_SUPPLY").alias("days"), F.inline(channels))
    suppressed = pdim.where(F.col("suppressed_yn") == "Y").select("plan_key")
    return (rows.join(suppressed, "plan_key", "left_anti")
            .select("plan_key", "tier", "days", "channel", "copay", "coinsurance",
                    insulin_label("copay", "coinsurance").alias("label")))


def retail_month_prices(bene_cost: DataFrame, pdim: DataFrame) -> DataFrame:
    """Per (plan_key, tier): the 30-day retail price in initial coverage as
    (cost_type, amt), a copay in dollars or a coinsurance fraction.

    The preferred channel counts where it has a cost type, else the standard
    one. Suppressed plans have no price; of several rows the smallest counts.
    """
    pref = F.coalesce(to_int("COST_TYPE_PREF"), F.lit(0)) != 0
    cost_type = F.when(pref, to_int("COST_TYPE_PREF")).otherwise(to_int("COST_TYPE_NONPREF"))
    amt = F.when(pref, to_number("COST_AMT_PREF")).otherwise(to_number("COST_AMT_NONPREF"))
    rows = (bene_cost.where((to_int("COVERAGE_LEVEL") == 1) & (to_int("DAYS_SUPPLY") == 1))
            .select(plan_key().alias("plan_key"), to_int("TIER").alias("tier"), cost_type.alias("cost_type"),
                    amt.alias("amt"))
            .where(F.col("tier").isNotNull() & F.col("cost_type").isin(COPAY, COINSURANCE)
                   & F.col("amt").isNotNull()))
    suppressed = pdim.where(F.col("suppressed_yn") == "Y").select("plan_key")
    return (rows.join(suppressed, "plan_key", "left_anti").groupBy("plan_key", "tier")
            .agg(F.min(F.struct("cost_type", "amt")).alias("price")).select("plan_key", "tier", "price.*"))


def drug_cost_sharing(fd: DataFrame, pdim: DataFrame, bene_cost: DataFrame) -> DataFrame:
    """Per drug and plan type: covering plans, the range and median of their
    copays and their mean coinsurance for a 30-day retail fill.

    Plans are counted per formulary, tier and price first, so a listing meets
    each distinct price once instead of every plan; medians weigh those counts.
    """
    plans = pdim.where(F.col("formulary_id").isNotNull()).select("plan_key", "formulary_id", "plan_type")
    listings = fd.select("formulary_id", "rxcui", "tier")
    covering = (listings.join(plans.groupBy("formulary_id", "plan_type").agg(F.count(F.lit(1)).alias("k")),
                              "formulary_id")
                .groupBy("rxcui", "plan_type").agg(F.sum("k").alias("n_plans")))
    price_counts = (plans.join(retail_month_prices(bene_cost, pdim), "plan_key")
                    .groupBy("formulary_id", "tier", "plan_type", "cost_type", "amt")
                    .agg(F.count(F.lit(1)).alias("k")))
    copay, coins = F.col("cost_type") == COPAY, F.col("cost_type") == COINSURANCE
    n_copay = F.coalesce(F.sum(F.when(copay, F.col("k"))), F.lit(0))
    n_coins = F.coalesce(F.sum(F.when(coins, F.col("k"))), F.lit(0))
    prices = (listings.join(price_counts, ["formulary_id", "tier"])
              .groupBy("rxcui", "plan_type", "cost_type", "amt").agg(F.sum("k").alias("k"))
              .groupBy("rxcui", "plan_type").agg(
                  n_copay.alias("n_copay"), F.min(F.when(copay, F.col("amt"))).alias("min_copay"),
                  F.percentile(F.when(copay, F.col("amt")), F.lit(0.5), F.col("k")).alias("median_copay"),
                  F.max(F.when(copay, F.col("amt"))).alias("max_copay"), n_coins.alias("n_coinsurance"),
                  (F.sum(F.when(coins, F.col("amt") * F.col("k"))) / F.sum(F.when(coins, F.col("k"))))
                  .alias("mean_coinsurance")))
    return (covering.join(prices, ["rxcui", "plan_type"], "left")
            .select("rxcui", "plan_type", "n_plans", F.coalesce("n_copay", F.lit(0)).alias("n_copay"),
                    "min_copay", "median_copay", "max_copay",
                    F.coalesce("n_coinsurance", F.lit(0)).alias("n_coinsurance"), "mean_coinsurance"))
