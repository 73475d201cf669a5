"""Greedy selection of focus units under quotas.

The walk is sequential, but its input can be cut exactly: a unit is only ever
judged through its (unit_type, mac) group, and once a skip rule turns true it
stays true, so the picks from each group are a prefix of that group in score
order, never longer than ``n``. Keeping the top ``n`` of every group therefore
loses nothing and bounds the candidates per pool to
``n x (types x (jurisdictions + 1))`` rows, which one ``aggregate`` folds.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelens.operators import geography

PICK = "struct<unit_id:string,unit_type:string,mac:string,screen_score:double>"


def candidates(scored: DataFrame, n: int, pool: list[str] | None = None) -> DataFrame:
    """The top ``n`` units of every (pool, unit_type, mac) group by score (ties: unit_id)."""
    keys = (pool or []) + ["unit_type", "mac"]
    w = Window.partitionBy(*keys).orderBy(F.col("screen_score").desc(), F.col("unit_id").asc())
    return (scored.where(F.col("screen_score").isNotNull())
            .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank"))


def select_focus_units(scored: DataFrame, n: int = 10, min_cbsa: int = 4, min_rural: int = 3,
                       min_macs: int = 4, pool: list[str] | None = None) -> DataFrame:
    """Walk units by descending score and pick ``n`` under the quotas.

    Returns one row per pick (pool columns, pick_order, unit_id, unit_type, mac,
    screen_score) plus ``_short``/``_quota_met`` flags repeated on each row
    for the gate in ``selection_failures``.
    """
    pool = pool or []
    cand = candidates(scored, n, pool)
    grouped = cand.groupBy(*pool) if pool else cand.groupBy(F.lit(0).alias("_pool"))
    ordered = grouped.agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("screen_score")).alias("neg"), "unit_id", "unit_type", "mac", "screen_score")))
        .alias("cands"))
    start = F.struct(F.array().cast(f"array<{PICK}>").alias("picked"), F.lit(0).alias("n_cbsa"),
                     F.lit(0).alias("n_county"), F.array().cast("array<string>").alias("macs"))

    def step(acc, x):
        picked = F.size(acc["picked"])
        remaining = F.lit(n) - picked
        need_c = F.greatest(F.lit(0), F.lit(min_cbsa) - acc["n_cbsa"])
        need_r = F.greatest(F.lit(0), F.lit(min_rural) - acc["n_county"])
        need_m = F.greatest(F.lit(0), F.lit(min_macs) - F.size(acc["macs"]))
        used_mac = x["mac"].isNotNull() & F.array_contains(acc["macs"], x["mac"])
        skip = ((picked >= F.lit(n))
                | ((x["unit_type"] == "cbsa") & (remaining - need_r <= 0))
                | ((x["unit_type"] == "county") & (remaining - need_c <= 0))
                | (F.coalesce(used_mac, F.lit(False)) & (need_m >= remaining)))
        pick = F.struct(x["unit_id"].alias("unit_id"), x["unit_type"].alias("unit_type"),
                        x["mac"].alias("mac"), x["screen_score"].alias("screen_score"))
        new_macs = F.when(x["mac"].isNotNull() & ~F.coalesce(used_mac, F.lit(False)),
                          F.concat(acc["macs"], F.array(x["mac"]))).otherwise(acc["macs"])
        taken = F.struct(
            F.concat(acc["picked"], F.array(pick)).alias("picked"),
            (acc["n_cbsa"] + F.when(x["unit_type"] == "cbsa", 1).otherwise(0)).alias("n_cbsa"),
            (acc["n_county"] + F.when(x["unit_type"] == "county", 1).otherwise(0)).alias("n_county"),
            new_macs.alias("macs"))
        return F.when(skip, acc).otherwise(taken)

    folded = ordered.select(*pool, F.aggregate("cands", start, step).alias("s"))
    ok = ((F.size("s.picked") == n) & (F.col("s.n_cbsa") >= min_cbsa) & (F.col("s.n_county") >= min_rural)
          & (F.size("s.macs") >= min_macs))
    return (folded.select(*pool, ok.alias("_ok"), F.posexplode("s.picked").alias("_pos", "p"))
            .select(*pool, (F.col("_pos") + 1).cast("int").alias("pick_order"), "p.unit_id", "p.unit_type",
                    "p.mac", "p.screen_score", "_ok"))


def selection_failures(picks: DataFrame, n: int) -> DataFrame:
    """Rows describing a failed selection (short list or unmet quota); empty when fine."""
    return picks.agg(F.count(F.lit(1)).alias("picked"), F.min(F.col("_ok").cast("int")).alias("ok")).where(
        (F.col("picked") < n) | (F.coalesce(F.col("ok"), F.lit(0)) == 0))


WEIGHTS = (1, 2, 3)


def focus_stability(units: DataFrame, n: int = 10, min_cbsa: int = 4, min_rural: int = 3, min_macs: int = 4) -> DataFrame:
    """How often each unit is picked when the parts of the screening score get weights of
    1, 2 or 3 in all 81 combinations: unit_id, n_picked, n_weightings.

    All weightings are scored and picked side by side, one pool each; those under which
    the quotas cannot be met are left out of both counts.
    """
    names = [f"w{i}" for i in range(4)]
    scored = geography.screen_parts(units)
    for name in names:
        scored = scored.withColumn(name, F.explode(F.array(*[F.lit(w) for w in WEIGHTS])))
    scored = scored.withColumn("screen_score", geography.weighted_screen([F.col(name) for name in names]))
    picks = select_focus_units(scored, n, min_cbsa, min_rural, min_macs, pool=names).where("_ok").checkpoint()
    return picks.groupBy("unit_id").agg(F.count(F.lit(1)).alias("n_picked")).withColumn(
        "n_weightings", picks.select(F.count_distinct(*names)).scalar())


def best_focus_units(scored: DataFrame, n: int = 10, min_cbsa: int = 4, min_rural: int = 3,
                     min_macs: int = 4) -> DataFrame:
    """The ``n`` units with the largest total score that the quotas allow; no rows when
    no set of units meets them. Ties go to the set whose sorted unit_ids come first.

    Only the top ``n`` units of each (unit_type, mac) group can be in the best set, as any
    other could be swapped for one of them. Units are then taken or left one by one,
    jurisdiction after jurisdiction, and of all choices that have used the quotas alike the
    best is kept: a few thousand states over a few hundred units, whatever the scores.
    """
    kind = "pick_order int, unit_id string, unit_type string, mac string, screen_score double"

    def choose(units: pd.DataFrame) -> pd.DataFrame:
        units = units.astype(object).where(units.notna(), None).sort_values("mac", key=lambda m: m.map(lambda v: v or ""))
        # State: picked, metro areas, counties and jurisdictions so far (up to their quotas), whether this one has a pick.
        best, here = {(0, 0, 0, 0, False): (0, ())}, None
        for unit in units.itertuples():
            if unit.mac != here:
                here, fresh = unit.mac, {}
                for state, choice in best.items():
                    _keep(fresh, (*state[:4], False), choice)
                best = fresh
            tenths = round(unit.screen_score * 10)
            for (picked, cbsa, rural, macs, used), (total, ids) in list(best.items()):
                if picked < n:
                    new_mac = unit.mac is not None and not used
                    state = (picked + 1, min(min_cbsa, cbsa + (unit.unit_type == "cbsa")),
                             min(min_rural, rural + (unit.unit_type == "county")), min(min_macs, macs + new_mac), unit.mac is not None)
                    _keep(best, state, (total - tenths, tuple(sorted((*ids, unit.unit_id)))))
        full = [choice for state, choice in best.items() if state[:4] == (n, min_cbsa, min_rural, min_macs)]
        chosen = units[units["unit_id"].isin(min(full)[1] if full else ())].sort_values(
            ["screen_score", "unit_id"], ascending=[False, True])
        return chosen[["unit_id", "unit_type", "mac", "screen_score"]].assign(pick_order=range(1, len(chosen) + 1))

    return candidates(scored, n).select("unit_id", "unit_type", "mac", "screen_score").groupBy().applyInPandas(choose, kind)


def _keep(best: dict, state: tuple, choice: tuple) -> None:
    """Keep the smaller (negative total, sorted ids) of a state."""
    if state not in best or choice < best[state]:
        best[state] = choice
