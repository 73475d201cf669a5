"""Searches, sets, distances and selections that use an index, sketch or recursion,
each compared with the plain way to the same answer."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from carelens.operators import coverage, drug_sets, geography, matching, name_search, proximity, regions, selection
from carelens.operators.quality import GateFailed
from carelens.plans import access_jobs, coverage_jobs
from carelens.plans.model import AccessModel, CoverageModel


def rows(df):
    return sorted(tuple(r) for r in df.collect())


# ------------------------------------------------------------------ searches


def test_bulk_search_finds_what_single_searches_find(spark):
    names = {"12": "Zelolol 5 MG", "123": "AB", "7": "éa%b_c", "99": None, "100": "olol ol"}
    index = spark.createDataFrame(list(names.items()), "rxcui string, name string")
    asked = ["ol", "olol", "a", "ab", "%b", "_", "12", "1", "zelolol 5 mg", "zelolol 5 mg!", "éa", "ea", " 5", "", None, "ol"]
    got = rows(name_search.search_many_drugs(index, spark.createDataFrame([(q,) for q in asked], "q string")))
    want = sorted((q, id_, name) for q in set(asked) - {"", None} for id_, name in names.items()
                  if id_.startswith(q) or (name and q in name.lower()))
    assert [g for g in got if g[2]] == [w for w in want if w[2]] and len(got) == len(want)


def test_bulk_search_on_the_tables(spark, sf001):
    model = CoverageModel(spark, sf001)
    drugs = [(r.rxcui, r.name) for r in model.drug_index.select("rxcui", "name").collect()]
    asked = {r.STR.strip(" ").lower() for r in model.concepts.where("TTY in ('IN', 'BN')").collect()} - {""}
    want = sorted((q, i, n) for q in asked for i, n in drugs if i.startswith(q) or q in n.lower())
    assert want and rows(coverage_jobs.bulk_drug_search(spark, sf001)) == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_repaired_counties_are_the_nearest_names(spark, sf001):
    model = CoverageModel(spark, sf001)
    # Typing errors made up for the test.
    wrong = F.translate(F.concat(F.substring("COUNTY", 1, 1), F.substring("COUNTY", 3, 40)), "en", "x")
    geo = model.geo.withColumn("COUNTY", F.when(F.col("COUNTY_CODE") % 3 > 0, wrong).otherwise(F.col("COUNTY"))).cache()
    got = {r.county_code: (r.fips, r.distance) for r in matching.repair_counties(geo, model.census).collect()}
    exact = {r.county_code: r.fips for r in matching.match_counties(geo, model.census).collect()}
    keys = matching.county_name_keys(geo, model.census)
    key = {(r.source, r.code): r.stripped.replace(" ", "") for r in keys.collect()}
    state = {r.fips: r.s for r in model.census.select(F.concat("STATEFP", "COUNTYFP").alias("fips"), F.trim("STATE").alias("s")).collect()}
    home = {r.c: r.s for r in geo.select(F.col("COUNTY_CODE").alias("c"), matching.state_code("STATENAME").alias("s")).collect()}
    assert len(got) == geo.count() and {d for _, d in got.values()} >= {0, 1, 2, None}
    for code, found in got.items():
        near = min(((edits(key["locator", code], key["census", f]), f) for f, s in state.items() if s == home[code]), default=(9, None))
        want = (exact[code], 0) if exact[code] else (near[1], near[0]) if near[0] <= 2 else (None, None)
        assert found == want, code


# ---------------------------------------------------------------------- sets


def listing_sets(fd, *columns):
    out = defaultdict(set)
    for r in fd.select("formulary_id", *columns).collect():
        out[r[0]].add(tuple(r[1:]))
    return out


def test_similar_formularies(spark):
    chance = random.Random(5)
    base = {f"F{i}": {(str(d), chance.choice([1, 2, None])) for d in chance.sample(range(900), 300)} for i in range(4)}
    for i in range(4):
        for j, keep in enumerate((1.0, 0.95, 0.85, 0.6)):
            base[f"F{i}-{j}"] = {x for x in base[f"F{i}"] if chance.random() < keep}
    found = drug_sets.similar_formularies(spark.createDataFrame(
        [(f, d, t) for f, s in base.items() for d, t in s] * 2, "formulary_id string, rxcui string, tier int"))
    got = {(r.formulary_a, r.formulary_b): r.similarity for r in found.collect()}
    want = {(a, b): s for a, b in itertools.combinations(sorted(base), 2)
            if (s := len(base[a] & base[b]) / len(base[a] | base[b])) >= 0.8}
    assert all(got[p] == want[p] for p in got) and len(got) >= 0.9 * len(want) and len(found.collect()) == len(got)


def test_fewest_plans_cover_every_county(spark, sf001):
    model = CoverageModel(spark, sf001)
    plans = {r.plan_key: r for r in model.plan_dim.collect()}
    sets = listing_sets(model.formulary_drug, "rxcui")
    offers = defaultdict(list)
    for r in model.county_plan_pairs.collect():
        if sets.get(plans[r.plan_key].formulary_id):
            offers[r.fips].append(plans[r.plan_key])
    want = []
    for fips, there in offers.items():
        covered = set()
        for step in itertools.count(1):
            gain = lambda p: len(sets[p.formulary_id] - covered)
            best = min(there, key=lambda p: (-gain(p), p.premium is None, p.premium or 0, p.plan_key))
            if not gain(best):
                break
            new = gain(best)
            covered |= sets[best.formulary_id]
            want.append((fips, step, best.plan_key, new, len(covered)))
        if len(there) <= 12:  # at most one plan more than the fewest possible for such short lists
            all_ = frozenset().union(*(sets[p.formulary_id] for p in there))
            fewest = next(n for n in itertools.count(1) for c in itertools.combinations(there, n)
                          if len(frozenset().union(*(sets[p.formulary_id] for p in c))) == len(all_))
            assert step - 1 <= fewest + 1
    assert want and rows(coverage_jobs.fewest_plans(spark, sf001)) == sorted(want)


def test_cover_skips_what_is_covered(monkeypatch):
    sets = np.packbits(np.random.default_rng(5).random((300, 800)) < np.linspace(0.02, 0.3, 300)[:, None], axis=1)
    sets = np.pad(sets, ((0, 0), (0, 300)))
    want, open_ = [], np.bitwise_or.reduce(sets, axis=0)
    while open_.any():
        gains = np.bitwise_count(sets & open_).sum(axis=1)
        want.append((int(gains.argmax()), int(gains.max())))
        open_ = open_ & ~sets[gains.argmax()]
    counted, count = [], np.bitwise_count
    monkeypatch.setattr(np, "bitwise_count", lambda bits: counted.append(bits.size) or count(bits))
    assert list(drug_sets.greedy_cover(sets)) == want
    assert sum(counted) < 0.3 * len(want) * sets.size


def test_fewest_plans_for_a_drug_list(spark):
    listings = spark.createDataFrame([("A", "1"), ("A", "2"), ("B", "2"), ("B", "3"), ("C", "9")], "formulary_id string, rxcui string")
    plans = spark.createDataFrame([("p1", "A", None), ("p2", "A", 5.0), ("p3", "B", 1.0), ("p4", "C", 0.0), ("p5", None, 0.0)],
                                  "plan_key string, formulary_id string, premium double")
    pairs = spark.createDataFrame([("x", f"p{i}") for i in range(1, 6)] + [("y", "p4"), ("z", "p1")], "fips string, plan_key string")
    wanted = spark.createDataFrame([(d,) for d in ("1", "2", "3", "3")], "rxcui string")
    assert rows(drug_sets.fewest_plans(listings, plans, pairs, wanted)) == [
        ("x", 1, "p3", 2, 2), ("x", 2, "p2", 1, 3), ("z", 1, "p1", 2, 2)]


def test_exclusion_overlap_within_its_error(spark, sf001):
    sizes = {"A": range(0, 60_000), "B": range(30_000, 90_000), "C": range(5), "D": range(3, 9), "E": range(0)}
    excluded = spark.range(90_000).select(F.explode(F.array(*[
        F.when(F.col("id").between(s.start, s.stop - 1), F.lit(name)) for name, s in sizes.items()])).alias("CONTRACT_ID"),
        F.lit("1").alias("PLAN_ID"), F.col("id").cast("string").alias("RXCUI")).where("CONTRACT_ID is not null")
    sketches = drug_sets.exclusion_sketches(excluded.unionByName(excluded))
    groups = spark.createDataFrame([(g.lower(), f"{g}_1") for g in sizes] + [("all", f"{g}_1") for g in sizes], "group string, contract_plan string")
    held = {g.lower(): set(s) for g, s in sizes.items() if s} | {"all": set(range(90_000))}
    got = {(r.group_a, r.group_b): (r.n_either, r.n_shared) for r in drug_sets.exclusion_overlap(sketches, groups).collect()}
    assert set(got) == set(itertools.combinations(sorted(held), 2))
    for (a, b), (either, shared) in got.items():
        true = len(held[a] | held[b])
        slack = 0.05 * true if true >= 20 else 0
        assert abs(either - true) <= slack and abs(shared - len(held[a] & held[b])) <= slack and 0 <= shared <= either
    model = CoverageModel(spark, sf001)
    states = {s for r in model.plan_index.where("n_excluded > 0").select("states").collect() for s in r.states}
    found = coverage_jobs.exclusion_overlap(spark, sf001).collect()
    assert {(r.state_a, r.state_b) for r in found} == set(itertools.combinations(sorted(states), 2))


def test_drug_dim_sums_up_listings(spark):
    listings = spark.createDataFrame(
        [("F1", "A", True, False, False, False, 3), ("F2", "A", True, True, False, True, 2), ("F2", "B", False, False, True, False, 0)],
        "formulary_id string, rxcui string, pa boolean, st boolean, ql boolean, selected boolean, ndc_count bigint")
    assert rows(coverage.drug_dim(listings)) == [("A", 2, 2, 1, 0, True, 5), ("B", 1, 0, 0, 1, False, 0)]


def test_population_reach(spark, sf001):
    got = {r.rxcui: tuple(r)[1:] for r in coverage_jobs.population_reach(spark, sf001).collect()}
    people = {r.fips: r.pop65 for r in access_jobs.population_latest(spark, sf001).where("pop65 > 0").collect()}
    model = CoverageModel(spark, sf001)
    type_of = {r.plan_key: (r.plan_type, r.formulary_id) for r in model.plan_dim.collect()}
    free = {(r.formulary_id, r.rxcui): not (r.pa or r.st or r.ql) for r in model.formulary_drug.collect()}
    listed = {f for f, _ in free}
    there = defaultdict(list)
    for r in model.county_plan_pairs.collect():
        kind, formulary = type_of[r.plan_key]
        if kind in coverage.DEFAULT_PLAN_TYPES and formulary in listed and r.fips in people:
            there[r.fips].append(formulary)
    total = sum(people[f] for f in there)
    assert set(got) == {d for _, d in free}
    for drug, (covered, unrestricted, share) in got.items():
        hits = {f: [x for x in forms if (x, drug) in free] for f, forms in there.items()}
        assert covered == sum(people[f] for f, h in hits.items() if h)
        assert unrestricted == sum(people[f] for f, h in hits.items() if any(free[x, drug] for x in h))
        assert math.isclose(share, sum(people[f] * len(h) / len(there[f]) for f, h in hits.items()) / total, abs_tol=1e-12)


# ------------------------------------------------------------------ distance


def km(a, b):
    (la, oa), (lb, ob) = ((math.radians(x) for x in p) for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((ob - oa) / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(1.0, h)))


def test_nearest_across_poles_and_date_line(spark):
    chance = random.Random(3)
    places = {f"{i:03}": (math.degrees(math.asin(chance.uniform(-1, 1))), chance.uniform(-180, 180)) for i in range(120)}
    places |= {"pole": (90.0, 0.0), "west": (10.0, -179.99), "east": (10.0, 179.99), "twin": (10.0, 179.99), "off": (91.0, 0.0)}
    points = proximity.on_globe(spark.createDataFrame([(i, *p) for i, p in places.items()], "id string, lat double, lon double"))
    places.pop("off")
    targets = sorted(places)[::3] + ["west", "east", "twin"]
    for k in (1, 4, len(targets) + 5):
        found = defaultdict(dict)
        for r in proximity.nearest(points, points.where(F.col("id").isin(targets)), k).collect():
            found[r.a.id][r.rank] = (r.km, r.b.id)
        assert set(found) == set(places)
        for id_, ranks in found.items():
            want = sorted((km(places[id_], places[t]), t) for t in set(targets))[:k]
            assert sorted(ranks) == list(range(1, len(want) + 1))
            assert [ranks[i + 1][1] for i in range(len(want))] == [t for _, t in want]
            assert all(math.isclose(ranks[i + 1][0], d, abs_tol=1e-3) for i, (d, _) in enumerate(want))


def test_county_distances_and_catchments(spark, sf001):
    model = AccessModel(spark, sf001)
    at = {r.fips: (r.lat, r.lon) for r in model.counties.collect() if r.lat is not None and r.lon is not None}
    supply = {r.fips: r.retina_providers for r in model.providers_per_county.collect() if r.fips in at}
    people = {r.fips: max(r.pop65, 0) for r in access_jobs.population_latest(spark, sf001).collect()}
    got = defaultdict(list)
    for r in access_jobs.nearest_specialists(spark, sf001).orderBy("fips", "rank").collect():
        got[r.fips].append((r.target_fips, r.retina_providers))
    assert got == {f: [(t, supply[t]) for _, t in sorted((km(p, at[t]), t) for t in supply)[:3]] for f, p in at.items()}

    ratio = {}
    for s, n in supply.items():
        sharing = sum(people.get(f, 0) for f, p in at.items() if km(p, at[s]) <= 80)
        if sharing:
            ratio[s] = n / sharing
    access = {r.fips: (r.n_providers, r.access_per_10k_65) for r in access_jobs.catchment_access(spark, sf001).collect()}
    assert set(access) == set(at)
    for f, p in at.items():
        near = [s for s in supply if km(p, at[s]) <= 80]
        assert access[f][0] == sum(supply[s] for s in near)
        assert math.isclose(access[f][1], 10_000 * sum(ratio.get(s, 0) for s in near), rel_tol=1e-9)
    assert math.isclose(sum(people.get(f, 0) * a / 10_000 for f, (_, a) in access.items()), sum(supply[s] for s in ratio), rel_tol=1e-9)


def components(nodes, links):
    root = {n: n for n in nodes}
    find = lambda n: n if root[n] == n else find(root[n])
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("shape", ["chain", "random", "star", "none"])
def test_connected(spark, shape):
    chance = random.Random(8)
    nodes = [f"{i:04}" for i in range(300)]
    links = {"chain": list(zip(nodes, nodes[1:])), "random": [tuple(chance.sample(nodes, 2)) for _ in range(200)],
             "star": [(nodes[-1], n) for n in nodes[:-1:2]], "none": []}[shape]
    found = regions.connected(spark.createDataFrame([(n,) for n in nodes], "node string"), spark.createDataFrame(links, "a string, b string"))
    assert {r.node: r.root for r in found.collect()} == components(nodes, links) and found.count() == len(nodes)


def test_underserved_regions(spark, sf001):
    model = AccessModel(spark, sf001)
    low = {r.fips: r.pop65 for r in model.county_screen.where("screen_score >= 45").collect()}
    areas = defaultdict(set)
    for r in model.table("zcta_county").where("trim(GEOID_ZCTA5_20) <> ''").collect():
        areas[r.GEOID_ZCTA5_20].add(r.GEOID_COUNTY_20)
    home = components(low, [p for there in areas.values() for p in itertools.combinations(sorted(there & set(low)), 2)])
    want = sorted((root, len(c), c, sum(low[f] for f in c)) for root in set(home.values())
                  for c in [sorted(f for f in low if home[f] == root)])
    assert rows(access_jobs.underserved_regions(spark, sf001, min_score=45)) == want and any(n > 1 for _, n, *_ in want)


# ----------------------------------------------------------------- selection


def test_best_units_equal_the_best_of_all_sets(spark):
    for seed in range(4):
        chance = random.Random(seed)
        units = [(f"u{i:02}", chance.choice(["cbsa", "county"]), chance.choice(["A", "B", "C", None]), chance.choice([70.1, 70.2, 55.5, 90.0]))
                 for i in range(11)] + [("none", "cbsa", "D", None)]
        n, cbsa, rural, macs = 5, 2, 2, 3

        def allowed(s):
            return (sum(u[1] == "cbsa" for u in s) >= cbsa and sum(u[1] == "county" for u in s) >= rural
                    and len({u[2] for u in s} - {None}) >= macs)

        sets = [s for s in itertools.combinations([u for u in units if u[3]], n) if allowed(s)]
        want = min(sets, key=lambda s: (-sum(round(u[3] * 10) for u in s), sorted(u[0] for u in s)), default=())
        table = spark.createDataFrame(units, "unit_id string, unit_type string, mac string, screen_score double")
        got = selection.best_focus_units(table, n, cbsa, rural, macs).orderBy("pick_order").collect()
        assert [r.unit_id for r in got] == [u[0] for u in sorted(want, key=lambda u: (-u[3], u[0]))]


def test_best_units_are_never_below_the_greedy_ones(spark, sf001):
    best, greedy = access_jobs.best_focus_units(spark, sf001), access_jobs.select_focus_units(spark, sf001)
    total = lambda df: sum(round(r.screen_score * 10) for r in df.collect())
    assert best.count() == 10 and total(best) >= total(greedy)
    with pytest.raises(GateFailed):
        access_jobs.best_focus_units(spark, sf001, min_macs=11)


def test_focus_stability_repeats_the_selection(spark, sf001):
    units = AccessModel(spark, sf001).unit_metrics
    parts = geography.screen_parts(units).cache()
    picked, kept = defaultdict(int), 0
    for weights in [(1, 1, 1, 1), (3, 1, 2, 1), (1, 3, 3, 2)]:
        scored = parts.withColumn("screen_score", geography.weighted_screen(weights))
        for r in selection.select_focus_units(scored).where("_ok").collect():
            picked[r.unit_id] += 1
    found = {r.unit_id: (r.n_picked, r.n_weightings) for r in access_jobs.focus_stability(spark, sf001).collect()}
    kept = {n for _, n in found.values()}
    assert len(kept) == 1 and sum(n for n, _ in found.values()) == 10 * kept.pop()
    assert all(found[u][0] >= n for u, n in picked.items())
