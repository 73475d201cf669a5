"""Staged runs: a stopped run resumes to the same outputs as a clean run, and
gates stop a run before later stages."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from carelens.operators.quality import GateFailed
from carelens.plans.access_pipeline import AccessRun
from carelens.plans.coverage_pipeline import STAGES, CoverageBuild
from carelens.sources import staging


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def folder():
    return tempfile.mkdtemp(prefix="carelens-run-")


def small_build(*args, listing_bounds={"formularies": (1, 500), "drugs": (1, 50_000)}, **options):
    return CoverageBuild(*args, listing_bounds=listing_bounds, **options)


def test_coverage_build_resumes_to_clean_result(spark, sf001):
    clean = small_build(spark, sf001, folder())
    clean_head = clean.run_all().collect()

    out = folder()
    stopped = small_build(spark, sf001, out)
    stopped.run_stages(stop_after="transform")
    assert staging.is_complete(spark, stopped.dir("transform"))
    assert not staging.is_complete(spark, stopped.dir("aggregate"))
    # A stage attempt that died before completing is simply run again.
    staging.begin_stage(spark, stopped.dir("transform"))
    assert not staging.is_complete(spark, stopped.dir("transform"))
    resumed = small_build(spark, sf001, out)
    assert resumed.run_all().collect() == clean_head
    assert all(staging.is_complete(spark, resumed.dir(s)) for s in STAGES)
    for stage, name in (("transform", "plan_dim"), ("transform", "formulary_drug"), ("aggregate", "plan_stats"),
                        ("aggregate", "status_vectors"), ("export", "drug_index")):
        assert same_rows(resumed.stored(stage, name), clean.stored(stage, name)), (stage, name)
    a = spark.read.json(os.path.join(resumed.dir("export"), "drugs"))
    b = spark.read.json(os.path.join(clean.dir("export"), "drugs"))
    assert same_rows(a.select("rxcui", "vector"), b.select("rxcui", "vector"))


def test_match_rate_gate_stops_the_build(spark, sf001):
    build = small_build(spark, sf001, folder(), name_min=1.01)
    with pytest.raises(GateFailed):
        build.run_all()
    assert staging.is_complete(spark, build.dir("load"))
    assert not staging.is_complete(spark, build.dir("resolve"))
    assert not staging.path_exists(spark, build.dir("transform"))


def test_load_gate_reports_then_fails(spark, sf001):
    build = small_build(spark, sf001, folder(), bounds={"plan_info": (1, 2)})
    with pytest.raises(GateFailed):
        build.load()
    report = build.stored("load", "_report")
    assert report.where(~F.col("ok")).select("source").collect()[0][0] == "plan_info"


def test_access_run_resumes(spark, sf001):
    out = folder()
    run = AccessRun(spark, sf001, out, min_counties=10)
    run.run_stages(stop_after="select")
    picks = run.stored("select", "selected").collect()
    assert len(picks) == 10
    status = AccessRun(spark, sf001, out, min_counties=10).run_all().collect()
    assert all(r.complete for r in status)
    cards = run.stored("score", "scorecards")
    assert cards.count() == 10
    assert cards.where(F.col("composite").isNull()).count() == 0


def test_join_coverage_gate_stops_access_run(spark, sf001):
    run = AccessRun(spark, sf001, folder())
    with pytest.raises(GateFailed):
        run.run_all()
    assert not staging.is_complete(spark, run.dir("screen"))


def test_later_stages_follow_changed_inputs_and_settings(spark, sf001):
    """A repeated load or another setting reruns what was built on the old one."""
    ran = []
    out = folder()

    def run(digest):
        ran.clear()

        def stage(name):
            ran.append(name)
            staging.mark_complete(spark, f"{out}/{name}", staging.begin_stage(spark, f"{out}/{name}", digest))
        staging.run_outdated(spark, ("a", "b", "c"), lambda name: f"{out}/{name}", stage, digest)
        return list(ran)

    assert run("x") == ["a", "b", "c"]
    assert run("x") == []
    staging.mark_complete(spark, f"{out}/b", staging.begin_stage(spark, f"{out}/b", "x"))
    assert run("x") == ["c"]
    assert run("y") == ["a", "b", "c"]
