"""Physical plans: no Python in the hot path, pruned scans, pushed filters,
and no cartesian products or whole-table single-task windows over extracts."""

from __future__ import annotations

import contextlib
import io

import pytest

from carelens.operators import documents
from carelens.plans import access_jobs, coverage_jobs
from carelens.plans.model import CoverageModel
from carelens.sources import staging


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


QUERIES = [
    (coverage_jobs, "formulary_drug"), (coverage_jobs, "drug_index"), (coverage_jobs, "plan_index"),
    (coverage_jobs, "county_coverage"), (coverage_jobs, "status_vectors"), (coverage_jobs, "county_plans"),
    (access_jobs, "screen_score"), (access_jobs, "unit_utilization"), (access_jobs, "top_providers"),
]


@pytest.mark.parametrize("jobs,name", QUERIES, ids=[q[1] for q in QUERIES])
def test_no_python_and_no_cartesian(spark, sf001, jobs, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct"):
        assert bad not in text, bad


def test_formulary_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(coverage_jobs.formulary_drug(spark, sf001))
    scans = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert scans
    for line in scans:
        assert "FORMULARY_VERSION" not in line and "CONTRACT_YEAR" not in line


def test_service_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(access_jobs.clean_services(spark, sf001))
    assert "PushedFilters: [In(HCPCS_Cd" in text or "PushedFilters: [IsNotNull(HCPCS_Cd), In(HCPCS_Cd" in text


def test_top_providers_limits_rows_per_unit_before_the_shuffle(spark, sf001):
    text = plan_text(access_jobs.top_providers(spark, sf001))
    assert "WindowGroupLimit" in text


def test_gathered_lists_are_not_broadcast(spark, sf001):
    m = CoverageModel(spark, sf001)
    exclusions = spark.createDataFrame([], m.named_exclusions.schema)
    plans = spark.createDataFrame([], m.plan_dim.schema)
    docs = documents.plan_docs(plans, m.bene_cost, exclusions)
    benefits = documents.plan_benefits(plans, m.table("insulin_cost"), spark.createDataFrame([], m.named_indications.schema))
    for df in (docs, benefits, documents.with_lists(docs, benefits, "plan_key", "inner")):
        assert "Broadcast" not in plan_text(df)


def test_large_tables_are_compared_in_many_tasks(spark):
    a = spark.range(6).selectExpr("id % 3 AS x", "nullif(id % 2, 0) AS y")
    b = a.where("x > 0").unionByName(spark.range(1).selectExpr("9L AS x", "CAST(null AS bigint) AS y"))
    found = staging.rows_that_differ(a, b, 2 * staging.COMPARED_ROWS + 1)
    assert sorted(map(repr, map(tuple, found.collect()))) == ["(0, 1)", "(0, None)", "(9, None)"]
    assert found.rdd.getNumPartitions() == 3
