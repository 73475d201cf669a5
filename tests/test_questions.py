"""Deep-dive, price and paging questions on small rows built here, with answers
worked out by hand."""

from __future__ import annotations

import os
import tempfile
from datetime import date

import pytest

from carelens.operators import deepdive, explore, prices, rules, scoring
from carelens.plans.access_pipeline import scorecard_records
from carelens.plans.coverage_pipeline import load_text_extracts
from carelens.sources import extracts

BENE = ("CONTRACT_ID string, PLAN_ID string, SEGMENT_ID string, COVERAGE_LEVEL string, TIER string, DAYS_SUPPLY string, "
        + ", ".join(f"COST_{kind}_{ch} string" for ch in ("PREF", "NONPREF") for kind in ("TYPE", "AMT", "MIN_AMT", "MAX_AMT")))
PLANS = "plan_key string, formulary_id string, plan_type string, suppressed_yn string"


def bene(plan, tier, pref, nonpref, level="1", days="1"):
    return ("H1", plan, "0", level, tier, days, *pref, "0", "0", *nonpref, "0", "0")


@pytest.fixture(scope="module")
def costs(spark):
    return spark.createDataFrame([
        bene("1", "1", ("1", "4"), ("1", "9")), bene("1", "1", ("1", "3"), ("1", "9")),  # repeated cell: the smaller
        bene("2", "1", ("0", "0"), ("1", "10")),  # no preferred channel
        bene("3", "1", ("2", "0.25"), ("1", "1")), bene("4", "1", ("2", "0.5"), ("1", "1")),
        bene("5", "1", ("1", "99"), ("1", "99")),  # suppressed below
        bene("6", "1", ("1", "7"), ("1", "7"), days="2"),  # another days supply
        bene("1", "2", ("1", "50"), ("1", "50"))], BENE)


@pytest.fixture(scope="module")
def plans(spark):
    rows = [(f"H1_{i}_0", "F1", "MA", "Y" if i == 5 else "N") for i in range(1, 7)]
    return spark.createDataFrame(rows + [("S9_1_0", "F2", "PDP", None), ("S9_2_0", None, "PDP", None)], PLANS)


def test_drug_cost_sharing(spark, costs, plans):
    listings = spark.createDataFrame([("F1", "A", 1), ("F2", "A", 1), ("F1", "B", None)],
                                     "formulary_id string, rxcui string, tier int")
    got = {(r[0], r[1]): tuple(r[2:]) for r in prices.drug_cost_sharing(listings, plans, costs).collect()}
    assert got == {("A", "MA"): (6, 2, 3.0, 6.5, 10.0, 2, 0.375), ("A", "PDP"): (1, 0, None, None, None, 0, None),
                   ("B", "MA"): (6, 0, None, None, None, 0, None)}


def test_compare_tier_costs(spark, costs, plans):
    comparisons = spark.createDataFrame([(0, "H1_1_0"), (0, "H1_2_0"), (0, "H1_5_0"), (1, "H1_3_0")],
                                        "comparison_id int, plan_key string")
    got = {tuple(r)[:3]: r.label for r in explore.compare_tier_costs(comparisons, costs, plans).collect()}
    assert got == {(0, 1, "H1_1_0"): "$3.00", (0, 1, "H1_2_0"): "$10.00 (std)", (0, 1, "H1_5_0"): "n/a",
                   (0, 2, "H1_1_0"): "$50.00", (0, 2, "H1_2_0"): "n/a", (0, 2, "H1_5_0"): "n/a", (1, 1, "H1_3_0"): "25%"}


def test_sort_page_orders_naturally_with_blanks_last(spark):
    names = ["item 10", "Item 9", "éclair", "", None, "Zinc", "item 9"]
    rows = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "rxcui string, name string")
    first = explore.sort_page(rows, page=1, page_size=4).collect()
    assert [(r.position, r.rxcui) for r in first] == [(1, "2"), (2, "1"), (3, "6"), (4, "0")]
    beyond = explore.sort_page(rows, page=9, page_size=4).collect()  # the last page instead
    assert [(r.position, r.rxcui) for r in beyond] == [(5, "5"), (6, "3"), (7, "4")]


SERVICES = "unit_id string, npi string, hcpcs string, services double"


@pytest.fixture(scope="module")
def services(spark):
    return spark.createDataFrame([
        ("u1", "1", "67028", 30.0), ("u1", "1", "67028", 10.0), ("u1", "1", "J0178", 5.0), ("u1", "2", "67028", 60.0),
        ("u2", "1", "67028", None), ("u2", "3", "Q5124", 8.0)], SERVICES)


@pytest.fixture(scope="module")
def payments(spark):
    """Made-up payments in the published layout."""
    raw = spark.createDataFrame([
        ("1", "Physicians|Ophthalmology", "TX", "10.5"), ("1", "Physicians|Ophthalmology", "TX", "junk"),
        ("3", "Physicians|Ophthalmology", "OK", "4"), ("2", "Physicians|ophthalmology", "TX", "99"),
        ("2", "Physicians|Ophthalmology", "NY", "99"), (None, "Physicians|Ophthalmology", "TX", "99"), ("2", None, "TX", "99")],
        "covered_recipient_npi string, covered_recipient_specialty_1 string, recipient_state string, "
        "total_amount_of_payment_usdollars string")
    return deepdive.clean_payments(raw, spark.createDataFrame([("TX,OK",)], "state string"), spark)


def test_clean_payments_keeps_specialty_and_states(payments):
    assert sorted((r.npi or "", r.amount or 0.0) for r in payments.collect()) == [("", 99.0), ("1", 0.0), ("1", 10.5), ("3", 4.0)]


def test_unit_payment_totals(spark, services, payments):
    units = spark.createDataFrame([("u1",), ("u2",), ("u3",)], "unit_id string")
    got = {r[0]: tuple(r[1:]) for r in deepdive.unit_payment_totals(units, payments, services).collect()}
    assert got == {"u1": (2, 1, 10.5), "u2": (3, 2, 14.5), "u3": (0, 0, 0.0)}


AFFILIATIONS = [("1", "Hospital"), ("1", "Nursing home"), ("2", "Nursing home"), ("3", "Children's HOSPITAL")]


def test_injector_profiles(spark, services, payments):
    affiliations = spark.createDataFrame(AFFILIATIONS, "npi string, facility_type string")
    got = {(r[0], r[1]): tuple(r[2:]) for r in deepdive.injector_profiles(services, payments, affiliations).collect()}
    assert got == {("u1", "1"): (40.0, 5.0, 0.4, 2, 10.5, True), ("u1", "2"): (60.0, 0.0, 0.6, 0, 0.0, False),
                   ("u2", "1"): (0.0, 0.0, None, 2, 10.5, True)}


def test_site_of_care_facts(spark, services):
    units = spark.createDataFrame([("u1",), ("u3",)], "unit_id string")
    entities = spark.createDataFrame([("u1", "a"), ("u1", "b")], "unit_id string, ce_id string")
    affiliations = spark.createDataFrame(AFFILIATIONS, "npi string, facility_type string")
    got = scoring.site_of_care_facts(units, entities, services, affiliations).collect()
    assert sorted(map(tuple, got)) == [("u1", 2, 0.5), ("u3", 0, 0.0)]


def test_policy_facts_from_linked_articles(spark):
    articles = spark.createDataFrame([("52451", "a", "2024-03-01"), ("7", "b", "05/02/2025"), ("8", "c", "2026-01-01")],
                                     "article_id string, title string, last_updated string")
    codes = spark.createDataFrame([("52451", " J0178 "), ("7", "67028"), ("8", "99213")], "article_id string, hcpc_code_id string")
    kept = deepdive.policy_articles(articles, codes, spark)
    assert tuple(scoring.policy_facts(kept).collect()[0]) == (2, True, date(2025, 5, 2), 75.0)
    assert tuple(scoring.policy_facts(kept.limit(0)).collect()[0]) == (0, False, None, 50.0)


def test_latest_drug_spending(spark):
    raw = spark.createDataFrame([("J0178", "1", "2", "3.5", "x"), ("J9999", "1", "2", "3", "4")],
                                "HCPCS_Cd string, Tot_Spndng_2022 string, Tot_Clms_2022 string, Tot_Spndng_2023 string, "
                                "Tot_Clms_2023 string")
    assert [tuple(r) for r in deepdive.latest_drug_spending(raw).collect()] == [("J0178", 2023, 3.5, None)]
    with pytest.raises(ValueError):
        deepdive.latest_drug_spending(raw.drop("Tot_Clms_2023"))


def write_text_files(folder, skip=(), rename=None):
    """One made-up row per extract: its column numbers, the first column holding a quote."""
    for name, columns in extracts.EXTRACT_LAYOUTS.items():
        if name not in skip:
            header = "|".join(columns if name != rename else columns[::-1])
            row = "|".join(['"é'] + [str(i) for i in range(1, len(columns) - 1)] + [" "])
            path = os.path.join(folder, extracts.TEXT_FILE_PREFIXES[name].title() + "  2026.txt")
            with open(path, "w", encoding="latin-1" if name in extracts.LATIN_1_EXTRACTS else "utf-8") as out:
                out.write(f"{header}\n{row}\n{row}\n")


def test_text_extracts_are_found_checked_and_profiled(spark):
    folder, out = tempfile.mkdtemp(prefix="carelens-text-"), tempfile.mkdtemp(prefix="carelens-load-")
    write_text_files(folder)
    open(os.path.join(folder, "Plan Information sample.txt"), "w").close()
    got = {(r.source, r.column_name): tuple(r[2:]) for r in load_text_extracts(spark, folder, out).collect()}
    want = {(name, c): (2, 0, 0) if c == columns[-1] else (2, 2, 1)
            for name, columns in extracts.EXTRACT_LAYOUTS.items() for c in columns}
    assert got == want
    assert spark.read.parquet(os.path.join(out, "plan_info.parquet")).first()[0] == '"é'


@pytest.mark.parametrize("fault", ["missing", "twice", "header"])
def test_text_extracts_fail_on_faulty_deliveries(spark, fault):
    folder = tempfile.mkdtemp(prefix="carelens-text-")
    write_text_files(folder, skip=["plan_info"] if fault == "missing" else [], rename="plan_info" if fault == "header" else None)
    if fault == "twice":
        open(os.path.join(folder, "PLAN INFORMATION again.TXT"), "w").close()
    with pytest.raises(ValueError):
        load_text_extracts(spark, folder, tempfile.mkdtemp(prefix="carelens-load-"))


def test_default_rules_at_their_limits(spark):
    columns = "unit_id string, supply double, ma_pct double, trial_count long, utilization double, biosimilar_share_pct double, injectors long"
    units = spark.createDataFrame([
        ("at", 45.0, 45.0, 0, 60.0, 10.0, 3), ("past", 45.1, 45.0, 1, 59.9, 10.1, 2),
        ("none", None, 90.0, None, 99.0, None, None), ("nan", float("nan"), 90.0, None, 99.0, 5.0, 0)], columns)
    got = {(r.unit_id, r.rule_id): (r.role, [tuple(e) for e in r.evidence]) for r in rules.rule_actions(units).collect()}
    assert got == {
        ("at", "ma_low_supply_high_ma"): ("market_access", [("supply", 45.0), ("ma_pct", 45.0)]),
        ("at", "msl_no_trials_high_volume"): ("msl", [("trial_count", 0.0), ("utilization", 60.0)]),
        ("at", "medaff_low_biosimilar"): ("medical_affairs", [("biosimilar_share_pct", 10.0), ("injectors", 3.0)]),
        ("past", "msl_trial_sites"): ("msl", [("trial_count", 1.0)]),
        ("past", "medaff_supply_desert"): ("medical_affairs", [("injectors", 2.0)]),
        ("nan", "medaff_supply_desert"): ("medical_affairs", [("injectors", 0.0)])}


def test_scorecards_nest_their_dimensions(spark):
    scores = {name: 10.0 * i for i, name in enumerate(scoring.DIMENSIONS)}
    card = {"unit_id": "U1", "unit_name": "Unit one", "mac": "JX", "composite": 41.5, "pop65": 9.0, **scores}
    rows = scorecard_records(spark.createDataFrame([tuple(card.values())], list(card))).collect()
    assert [r.asDict(recursive=True) for r in rows] == [
        {"unit_id": "U1", "name": "Unit one", "mac": "JX", "composite": 41.5, "dims": scores}]
