"""Operators on small rows built here, checked against known answers,
brute-force versions and plain Python equivalents."""

from __future__ import annotations

import random

import pandas as pd

import pytest

from carelens.functions.ranking import average_ranks, pool_pct_rank, sorted_ordinal, with_pct_ranks
from carelens.operators import coverage, matching, rules, selection

FND_COLS = ["FORMULARY_ID", "FORMULARY_VERSION", "CONTRACT_YEAR", "RXCUI", "NDC", "TIER_LEVEL_VALUE",
            "QUANTITY_LIMIT_YN", "QUANTITY_LIMIT_AMOUNT", "QUANTITY_LIMIT_DAYS", "PRIOR_AUTHORIZATION_YN",
            "STEP_THERAPY_YN", "SELECTED_DRUG_YN"]


def fnd(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FND_COLS))


def test_formulary_drug_collapses_packages(spark):
    rows = [
        ("F1", "1", "2026", "100", "N1", "3", "Y", "9", "30", "N", "N", "N"),
        ("F1", "1", "2026", "100", "N2", "3", "Y", "30", "9", "Y", "N", "N"),
        ("F1", "1", "2026", "100", "N3", "2", "N", " ", " ", "N", "Y", "Y"),
        ("F1", "0", "2026", "100", "N3", "2", "N", " ", " ", "N", "N", "N"),  # stale version, same package
        ("F2", "1", "2026", "100", "N1", "x", "N", " ", " ", "N", "N", "N"),  # junk tier
        ("F2", "1", "2026", "200", "N4", "4", "N", " ", " ", "N", "N", "N"),
        ("F2", "1", "2026", "200", "N5", "5", "N", " ", " ", "N", "N", "N"),  # tie: smallest tier wins
    ]
    out = {(r.formulary_id, r.rxcui): r for r in coverage.formulary_drug(fnd(spark, rows)).collect()}
    a = out[("F1", "100")]
    assert (a.tier, a.tier_min, a.tier_max) == (2, 2, 3)  # tier 2 appears on two rows (stale row counts)
    assert (a.pa, a.st, a.ql, a.selected) == (True, True, True, True)
    assert (a.ql_amount, a.ql_days) == ("9", "9")  # text maxima, each on its own
    assert a.ndc_count == 3
    b = out[("F2", "100")]
    assert (b.tier, b.tier_min, b.tier_max, b.ql_amount) == (None, None, None, None)
    assert out[("F2", "200")].tier == 4


def test_status_vectors_fill_gaps(spark):
    rows = [
        ("F1", "1", "2026", "A", "N1", "1", "Y", "1", "1", "Y", "N", "N"),
        ("F2", "1", "2026", "A", "N1", "1", "N", " ", " ", "N", "N", "N"),
        ("F2", "1", "2026", "B", "N2", "1", "N", " ", " ", "N", "Y", "N"),
        ("F3", "1", "2026", "C", "N3", "1", "N", " ", " ", "N", "N", "N"),
    ]
    f = fnd(spark, rows)
    excluded = spark.createDataFrame([("H0001", "001", "D")], "CONTRACT_ID string, PLAN_ID string, RXCUI string")
    vec = coverage.status_vectors(coverage.formulary_drug(f), f, excluded)
    got = {r.rxcui: r.vector for r in vec.collect()}
    assert got == {"A": "b1-", "B": "-5-", "C": "--1", "D": "---"}


def test_sorted_ordinal_matches_python(spark):
    keys = [f"k{random.Random(7).randint(0, 10**6) + i * 37:08d}" for i in range(500)] + ["b", "a", "a", None]
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    got = {r.key: r.ordinal for r in sorted_ordinal(df, "key").collect()}
    want = {k: i for i, k in enumerate(sorted({k for k in keys if k is not None}))}
    assert got == want


def test_average_rank_matches_pandas(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 1.0, 2.0, 2.0, 3.5, 10.0, rng.random()]) for _ in range(400)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v double")
    want = pd.Series(values, dtype="float64").rank(pct=True)
    got_range = {r.id: r.p for r in with_pct_ranks(df, {"v": "p"}).collect()}
    got_window = {r.id: r.p for r in df.select("id", pool_pct_rank("v", []).alias("p")).collect()}
    for i, w in enumerate(want):
        for got in (got_range, got_window):
            if pd.isna(w):
                assert got[i] is None
            else:
                assert abs(got[i] - w) < 1e-12


def test_average_rank_example(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (20.0,), (30.0,)], "v double")
    got = sorted((r.value, r.pct) for r in average_ranks(df, ["v"]).collect())
    assert got == [(10.0, 0.25), (20.0, 0.625), (30.0, 1.0)]


def plain_greedy(units, n, min_cbsa, min_rural, min_macs):
    """The selection walk as a plain loop, for comparison."""
    picked, macs, n_cbsa, n_county = [], set(), 0, 0
    for u in sorted(units, key=lambda u: (-u[3], u[0])):
        if len(picked) >= n:
            break
        remaining = n - len(picked)
        need_c = max(0, min_cbsa - n_cbsa)
        need_r = max(0, min_rural - n_county)
        need_m = max(0, min_macs - len(macs))
        if u[1] == "cbsa" and remaining - need_r <= 0:
            continue
        if u[1] == "county" and remaining - need_c <= 0:
            continue
        if u[2] is not None and u[2] in macs and need_m >= remaining:
            continue
        picked.append(u[0])
        macs |= {u[2]} - {None}
        n_cbsa += u[1] == "cbsa"
        n_county += u[1] == "county"
    return picked


def test_selection_matches_plain_greedy(spark):
    rng = random.Random(11)
    pools = []
    for pool in range(40):
        size = rng.randint(5, 60)
        for i in range(size):
            mac = rng.choice([None, "J5", "J6", "JE", "JF", "JH", "JK", "JL"])
            pools.append((pool, f"u{pool}_{i:03d}", rng.choice(["cbsa", "county"]), mac,
                          float(rng.randint(0, 30))))
    df = spark.createDataFrame(pools, "pool int, unit_id string, unit_type string, mac string, screen_score double")
    got = {}
    for r in selection.select_focus_units(df, 10, 4, 3, 4, pool=["pool"]).collect():
        got.setdefault(r.pool, []).append((r.pick_order, r.unit_id))
    for pool in range(40):
        units = [(u, t, m, s) for p, u, t, m, s in pools if p == pool]
        want = plain_greedy(units, 10, 4, 3, 4)
        assert [u for _, u in sorted(got.get(pool, []))] == want


def test_rules_fire_with_evidence(spark):
    metrics = spark.createDataFrame([("u1", 10.0, 50.0, 0, None), ("u2", 50.0, 50.0, 2, 80.0)],
                                    "unit_id string, supply double, ma_pct double, trial_count int, utilization double")
    two = (rules.DEFAULT_RULES[0], rules.DEFAULT_RULES[4])
    got = rules.rule_actions(metrics, two).collect()
    assert [(r.unit_id, r.rule_id) for r in got] == [("u1", "ma_low_supply_high_ma")]
    assert [(e.metric, e.value) for e in got[0].evidence] == [("supply", 10.0), ("ma_pct", 50.0)]
    assert got[0].role == "market_access"
    empty = rules.Rule("always", "msl", "act")
    assert rules.rule_actions(metrics, (empty,)).count() == 2


def test_resolve_names_priority(spark):
    cols = ", ".join(f"{c} string" for c in ["RXCUI", "SAB", "TTY", "STR", "SUPPRESS"])
    concepts = spark.createDataFrame([
        ("1", "RXNORM", "IN", "ingredient", "N"), ("1", "RXNORM", "SCD", "clinical drug", "N"),
        ("2", "RXNORM", "IN", "plain", "N"), ("2", "RXNORM", "SCD", "suppressed", "O"),
        ("2", "OTHER", "SCD", "foreign", "N"), ("3", "RXNORM", "BN", '"Quoted"', "N"),
        ("3", "RXNORM", "BN", "NA", "N")], cols)
    universe = spark.createDataFrame([("1",), ("2",), ("3",), ("4",)], "rxcui string")
    got = {r.rxcui: (r.name, r.tty, r.brand_generic) for r in matching.resolve_names(universe, concepts).collect()}
    assert got == {"1": ("clinical drug", "SCD", "generic"), "2": ("plain", "IN", "generic"),
                   "3": ('"Quoted"', "BN", "brand"), "4": ("(unknown)", "", "")}


COUNTY_LIST = [("MO", "29", "189", "St. Louis County"), ("MO", "29", "510", "St. Louis city"),
               ("LA", "22", "059", "LaSalle Parish"), ("NM", "35", "013", "Doña Ana County")]


@pytest.mark.parametrize("state, name, fips", [
    ("Missouri", "ST LOUIS CITY", "29510"), ("Missouri", "St Louis", "29189"), ("Louisiana", " La Salle ", "22059"),
    ("New Mexico", "Dona Ana", "35013"), ("Missouri", "Dona Ana", None)])
def test_match_counties_despite_spelling(spark, state, name, fips):
    located = spark.createDataFrame([("9", state, name)], "COUNTY_CODE string, STATENAME string, COUNTY string")
    census = spark.createDataFrame(COUNTY_LIST, "STATE string, STATEFP string, COUNTYFP string, COUNTYNAME string")
    assert [r.fips for r in matching.match_counties(located, census).collect()] == [fips]


def test_county_coverage_counts_each_plan_once(spark):
    fd = spark.createDataFrame([
        ("F1", "A", True, False, False), ("F2", "A", False, False, False), ("F2", "B", False, False, False)],
        "formulary_id string, rxcui string, pa boolean, st boolean, ql boolean")
    pdim = spark.createDataFrame([
        ("P1", "F1", "MA"), ("P2", "F2", "PDP"), ("P3", "F2", "MA_REGIONAL"), ("P4", "F9", "MA"),
        ("P5", "F1", "OTHER")], "plan_key string, formulary_id string, plan_type string")
    pairs = spark.createDataFrame([("X", "P1"), ("X", "P2"), ("X", "P3"), ("X", "P4"), ("X", "P5"),
                                   ("Y", "P1"), ("Z", "P4")], "fips string, plan_key string")
    got = {(r.rxcui, r.fips): (r.n_plans, r.covered_pct, r.unrestricted_pct)
           for r in coverage.county_coverage(fd, pdim, pairs).collect()}
    assert got == {("A", "X"): (3, 100.0, 66.7), ("B", "X"): (3, 66.7, 66.7),
                   ("A", "Y"): (1, 100.0, 0.0), ("B", "Y"): (1, 0.0, 0.0)}


def test_plan_service_area_expands_regions(spark):
    cols = ["CONTRACT_ID", "PLAN_ID", "SEGMENT_ID", "MA_REGION_CODE", "PDP_REGION_CODE", "COUNTY_CODE"]
    plans = spark.createDataFrame([
        ("H0001", "001", "000", " ", " ", "10001"), ("H0001", "001", "000", " ", " ", " "),
        ("R0001", "001", "000", "07 ", " ", " "), ("S0001", "001", "000", " ", "03", " "),
        ("E0001", "001", "000", "07", "03", "10001")], ", ".join(f"{c} string" for c in cols))
    geo = spark.createDataFrame([("10001", "07", "03"), ("10002", "07", "04")],
                                "COUNTY_CODE string, MA_REGION_CODE string, PDP_REGION_CODE string")
    got = sorted(tuple(r) for r in coverage.plan_service_area(plans, geo).collect())
    assert got == [("H0001_001_000", "10001"), ("R0001_001_000", "10001"), ("R0001_001_000", "10002"),
                   ("S0001_001_000", "10001")]


def test_plan_stats_keep_plans_without_listing_or_exclusions(spark):
    """An exclusion names a contract and plan; the same plan number of another contract has none."""
    plans = spark.createDataFrame([("S7_020_3", "S7", "020", "north", "PDP"), ("R4_020_0", "R4", "020", "gone", "MA_REGIONAL")],
                                  "plan_key string, contract_id string, plan_id string, formulary_id string, plan_type string")
    rates = spark.createDataFrame([("north", 640, 12.5, 0.0, 31.2)],
                                  "formulary_id string, n_drugs long, pa_pct double, st_pct double, ql_pct double")
    exclusions = spark.createDataFrame([("S7", "020", d) for d in "xyz"], "CONTRACT_ID string, PLAN_ID string, RXCUI string")
    rows = coverage.plan_stats(plans, rates, exclusions).select("plan_key", "n_drugs", "ql_pct", "n_excluded").collect()
    assert sorted(map(tuple, rows)) == [("R4_020_0", None, None, 0), ("S7_020_3", 640, 31.2, 3)]


def test_coverage_counts_agree_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(coverage, "DRUG_BLOCK", 1)
    monkeypatch.setattr(coverage, "COUNTY_BLOCK", 1)
    listings = spark.createDataFrame([("F1", "A", False), ("F2", "A", True), ("F2", "B", False), ("F9", "C", False)],
                                     "formulary_id string, rxcui string, pa boolean").selectExpr("*", "false AS st", "false AS ql")
    plans = spark.createDataFrame([("P1", "F1", "MA"), ("P2", "F2", "MA"), ("P3", "F2", "PDP"), ("P4", "F1", "OTHER")],
                                  "plan_key string, formulary_id string, plan_type string")
    pairs = spark.createDataFrame([("01", "P1"), ("01", "P2"), ("01", "P3"), ("02", "P2"), ("03", "P4")], "fips string, plan_key string")
    got = {tuple(r) for r in coverage.county_coverage(listings, plans, pairs).collect()}
    assert got == {("A", "01", 3, 100.0, 33.3), ("B", "01", 3, 66.7, 66.7), ("C", "01", 3, 0.0, 0.0),
                   ("A", "02", 1, 100.0, 0.0), ("B", "02", 1, 100.0, 100.0), ("C", "02", 1, 0.0, 0.0)}
    people = spark.createDataFrame([("01", 30), ("02", 10), ("03", 5)], "fips string, pop65 bigint")
    reach = {r[0]: tuple(r)[1:] for r in coverage.population_reach(listings, plans, pairs, people).collect()}
    assert reach == {"A": (40, 30, 1.0), "B": (40, 40, pytest.approx(0.75)), "C": (0, 0, 0.0)}


def test_counties_in_the_same_regions_share_their_plans(spark):
    cols = ("CONTRACT_ID", "PLAN_ID", "SEGMENT_ID", "MA_REGION_CODE", "PDP_REGION_CODE", "COUNTY_CODE")
    plans = spark.createDataFrame([("H1", "1", "0", "", "", "c1"), ("H1", "1", "0", "", "", "c2"), *[
        (c, "1", "0", r, r, "") for c in ("R1", "S1", "S2") for r in ("07", "08")]], ", ".join(f"{c} string" for c in cols))
    geo = spark.createDataFrame([(f"c{i}", "07", "08" if i == 9 else "07") for i in range(1, 10)],
                                "COUNTY_CODE string, MA_REGION_CODE string, PDP_REGION_CODE string")
    matched = spark.createDataFrame([(f"c{i}", f"f{min(i, 8)}") for i in range(1, 10)], "county_code string, fips string")
    served, members = coverage.service_areas(plans, geo, matched)
    got = sorted(tuple(r) for r in members.join(served, "area").select("fips", "plan_key").collect())
    want = coverage.county_plan_pairs(matched, coverage.plan_service_area(plans, geo)).select("fips", "plan_key")
    assert got == sorted(map(tuple, want.collect()))
    assert served.count() == 2 + 1 + 2 * 2
