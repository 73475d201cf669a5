"""Property checks: ranks against pandas, the selection walk against a plain
loop, and results that do not depend on how the input is partitioned."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelens.functions.ranking import pool_pct_rank, with_pct_ranks
from carelens.operators import coverage, selection
from carelens.plans.model import CoverageModel
from test_operators import plain_greedy

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(-3, 6).map(float)), min_size=1, max_size=40))
def test_ranks_match_pandas(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    want = pd.Series(values, dtype="float64").rank(pct=True)
    ranged = {r.id: r.p for r in with_pct_ranks(df, {"v": "p"}).collect()}
    window = {r.id: r.p for r in df.select("id", pool_pct_rank("v", []).alias("p")).collect()}
    for i, w in enumerate(want):
        for got in (ranged, window):
            assert (got[i] is None) if pd.isna(w) else abs(got[i] - w) < 1e-12


unit = st.tuples(st.sampled_from(["cbsa", "county"]), st.sampled_from([None, "J5", "J6", "JE", "JF", "JH"]),
                 st.integers(0, 9).map(float))


@SETTINGS
@given(st.lists(unit, min_size=1, max_size=45))
def test_selection_matches_plain_loop(spark, units):
    rows = [(f"u{i:03d}", t, m, s) for i, (t, m, s) in enumerate(units)]
    df = spark.createDataFrame(rows, "unit_id string, unit_type string, mac string, screen_score double")
    got = [r.unit_id for r in sorted(selection.select_focus_units(df, 10, 4, 3, 4).collect(),
                                     key=lambda r: r.pick_order)]
    assert got == plain_greedy(rows, 10, 4, 3, 4)


def test_results_do_not_depend_on_partitioning(spark, sf001):
    m = CoverageModel(spark, sf001)
    shuffled = m.formulary_ndc.repartition(7)
    a = coverage.formulary_drug(m.formulary_ndc)
    b = coverage.formulary_drug(shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    pairs = coverage.county_plan_pairs(m.matched_counties, m.service_area)
    c1 = coverage.county_coverage(a, m.plan_dim, pairs)
    c2 = coverage.county_coverage(b, m.plan_dim, pairs.repartition(5))
    assert c1.exceptAll(c2).count() == 0 and c2.exceptAll(c1).count() == 0


def test_ordinals_hold_without_shuffle_reuse(spark):
    """Range limits are sampled at random; ordinals must not depend on sampling twice alike."""
    from carelens.functions.ranking import sorted_ordinal

    keys = spark.range(1_000_000).selectExpr("lpad(cast(id as string), 9, '0') as key")
    try:
        for reuse in ("false", "true"):
            spark.conf.set("spark.sql.exchange.reuse", reuse)
            assert sorted_ordinal(keys, "key").where("cast(key as int) <> ordinal").isEmpty()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
