"""The coverage build as five stages handing over stored tables:
load -> resolve -> transform -> aggregate -> export.

Each stage reads only the previous stages' stored outputs (the load stage
reads the landed extracts), writes its tables and reports, and records a
completion marker last. ``run_all`` runs the stages in order and, on a
rerun, resumes at the first stage without a marker, or whose settings or
input stage changed, so a stopped run leaves the same outputs as a clean one. Every gate raises ``GateFailed`` and stops
the run before later stages start.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import coverage, documents, matching, quality
from carelens.operators.quality import GateFailed, enforce
from carelens.plans.model import CoverageModel
from carelens.session import job_dir
from carelens.sources import staging
from carelens.sources.extracts import (COVERAGE_LAYOUTS, EXTRACT_LAYOUTS, column_profile, read_text_extract,
                                       read_with_layout)

STAGES = ("load", "resolve", "transform", "aggregate", "export")
EXTRA_SOURCES = ("census_counties", "concepts")
BENEFIT_SOURCES = ("insulin_cost", "indication_coverage")
# Row-count bounds per extract; wide by default, set them to suit the scale.
DEFAULT_LOAD_BOUNDS = {name: (1, 10**12) for name in COVERAGE_LAYOUTS}


class CoverageBuild:
    """One coverage build from ``data_dir`` into ``out_dir``.

    With ``text_dir`` the extracts are read from their delivered text files there.
    ``listing_bounds`` are inclusive limits of the listed formularies and drugs; the
    defaults suit the whole country's extracts.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, bounds: dict | None = None,
                 name_min: float = quality.NAME_MIN_RATE, county_min: float = quality.COUNTY_MIN_RATE,
                 text_dir: str | None = None, vintage: str = "2026-05-31", contract_year: str = "2026",
                 listing_bounds: dict[str, tuple[int, int]] = quality.DEFAULT_LISTING_BOUNDS):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.bounds = bounds or DEFAULT_LOAD_BOUNDS
        self.name_min = name_min
        self.county_min = county_min
        self.text_dir = text_dir
        self.vintage, self.contract_year = vintage, contract_year
        self.listing_bounds = listing_bounds
        self.digest = staging.settings_digest(data_dir, sorted(self.bounds.items()), name_min, county_min, text_dir,
                                              vintage, contract_year, sorted(listing_bounds.items()))

    # ------------------------------------------------------------ helpers

    def dir(self, stage: str) -> str:
        return os.path.join(self.out_dir, stage)

    def path(self, stage: str, name: str) -> str:
        return os.path.join(self.dir(stage), f"{name}.parquet")

    def stored(self, stage: str, name: str) -> DataFrame:
        return staging.read_table(self.spark, self.path(stage, name))

    def _write(self, stage: str, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Store the tables; returns the rows written per table."""
        return {name: staging.write_table(df, self.path(stage, name)) for name, df in tables.items()}

    def _report(self, stage: str, rows: list[tuple], schema: str) -> DataFrame:
        staging.write_table(self.spark.createDataFrame(rows, schema), self.path(stage, "_report"))
        return self.stored(stage, "_report")

    def _begin(self, stage: str) -> None:
        self._generation = staging.begin_stage(self.spark, self.dir(stage), self.digest)

    def _complete(self, stage: str) -> None:
        staging.mark_complete(self.spark, self.dir(stage), self._generation)

    def _model(self) -> CoverageModel:
        """The model over the stored raw extracts, with stored stage tables swapped in."""
        m = CoverageModel(self.spark, self.dir("load"), immutable=False)
        if staging.is_complete(self.spark, self.dir("resolve")):
            m.names = self.stored("resolve", "names")
            m.matched_counties = self.stored("resolve", "county_map")
        if staging.is_complete(self.spark, self.dir("transform")):
            for attr, name in (("plan_dim", "plan_dim"), ("service_area", "plan_county"),
                               ("formulary_drug", "formulary_drug"), ("drug_dim", "drug_dim")):
                setattr(m, attr, self.stored("transform", name))
        if staging.is_complete(self.spark, self.dir("aggregate")):
            m.formulary_stats = self.stored("aggregate", "formulary_stats")
            m.plan_stats = self.stored("aggregate", "plan_stats")
            order = self.stored("aggregate", "formulary_order")
            m.formulary_ords = order.where(F.col("kind") == "formulary").select(
                F.col("id").alias("formulary_id"), "ordinal")
            m.plan_ords = order.where(F.col("kind") == "plan").select(F.col("id").alias("plan_key"), "ordinal")
        return m

    # ------------------------------------------------------------- stages

    def load(self) -> DataFrame:
        """Check layouts, store every extract as all-text tables, gate row counts."""
        self._begin("load")
        tables = {name: read_text_extract(self.spark, self.text_dir, name) if self.text_dir
                  else read_with_layout(self.spark, self.data_dir, name, cols)
                  for name, cols in COVERAGE_LAYOUTS.items()}
        for name in EXTRA_SOURCES:
            tables[name] = staging.read_table(self.spark, os.path.join(self.data_dir, f"{name}.parquet"))
        for name in BENEFIT_SOURCES:
            tables[name] = (read_text_extract(self.spark, self.text_dir, name) if self.text_dir
                            else read_with_layout(self.spark, self.data_dir, name, EXTRACT_LAYOUTS[name]))
        counts = self._write("load", tables)
        rows = []
        for name in COVERAGE_LAYOUTS:
            lo, hi = self.bounds.get(name, (0, 2**62))
            rows.append((name, counts[name], lo <= counts[name] <= hi))
        report = self._report("load", rows, "source string, n_rows bigint, ok boolean")
        enforce(report, ~F.col("ok"), "extract row counts out of bounds")
        self._complete("load")
        return report

    def resolve(self) -> DataFrame:
        """Resolve drug names and county FIPS codes, store both lookups, gate match rates."""
        self._begin("resolve")
        m = CoverageModel(self.spark, self.dir("load"), immutable=False)
        self._write("resolve", {"names": m.names, "county_map": m.matched_counties})
        names = self.stored("resolve", "names")
        cmap = self.stored("resolve", "county_map")
        codes = cmap.groupBy("county_code").agg(F.max(F.col("fips").isNotNull()).alias("ok"))
        n_rep = quality.match_rate(names, "rxcui", F.col("name") != matching.UNKNOWN_NAME, "names", self.name_min)
        c_rep = quality.match_rate(codes, "county_code", F.col("ok"), "counties", self.county_min)
        full = n_rep.unionByName(c_rep)
        staging.write_table(full, self.path("resolve", "_misses"))
        report = self.stored("resolve", "_misses").select(
            "lookup", F.col("total").alias("n"), "matched", "rate", "min_rate", "passed")
        staging.write_table(report, self.path("resolve", "_report"))
        report = self.stored("resolve", "_report")
        enforce(report, ~F.col("passed"), "match rate below minimum")
        self._complete("resolve")
        return report

    def transform(self) -> DataFrame:
        """Plan dimension, plan-county bridge, formulary listings and drug dimension."""
        self._begin("transform")
        m = self._model()
        enforce(quality.check_dependency(m.plan_info), F.lit(True), "plan segment with two formularies")
        enforce(quality.check_bounds({}, m.formulary_ndc, self.listing_bounds), ~F.col("ok"), "listed formularies or drugs out of bounds")
        n = self._write("transform", {"plan_dim": m.plan_dim, "plan_county": m.service_area,
                                      "formulary_drug": m.formulary_drug})
        fd = self.stored("transform", "formulary_drug")
        n.update(self._write("transform", {"drug_dim": coverage.drug_dim(fd)}))
        pdim, bridge = self.stored("transform", "plan_dim"), self.stored("transform", "plan_county")
        n.update(self._write("transform", {
            "_orphan_formularies": quality.orphan_formularies(pdim, m.formulary_ndc),
            "_plans_without_counties": quality.plans_without_counties(pdim, bridge)}))
        n_formularies = m.formulary_ndc.select(F.count_distinct("FORMULARY_ID")).collect()[0][0]
        report = self._report("transform", [(
            n["plan_dim"], n["plan_county"], n["_plans_without_counties"], n["formulary_drug"], n_formularies,
            n["drug_dim"], n["_orphan_formularies"])],
            "n_plans bigint, n_bridge_rows bigint, n_plans_without_counties bigint, n_formulary_drug bigint, "
            "n_formularies bigint, n_drugs bigint, n_orphan_formularies bigint")
        self._complete("transform")
        return report

    def aggregate(self) -> DataFrame:
        """Formulary order, formulary statistics, plan statistics and status vectors."""
        self._begin("aggregate")
        m = self._model()
        fd = m.formulary_drug
        order = coverage.formulary_order(m.formulary_ndc, m.plan_dim)
        n = self._write("aggregate", {"formulary_order": order, "formulary_stats": coverage.formulary_stats(fd)})
        fstats = self.stored("aggregate", "formulary_stats")
        ords = self.stored("aggregate", "formulary_order").where(F.col("kind") == "formulary").select(
            F.col("id").alias("formulary_id"), "ordinal")
        n.update(self._write("aggregate", {
            "plan_stats": coverage.plan_stats(m.plan_dim, fstats, m.excluded),
            "status_vectors": coverage.status_vectors(fd, m.formulary_ndc, m.excluded, ords)}))
        # Drugs that some plan excludes and no formulary lists have a stored vector too, but are not counted.
        n_vectors = m.drug_dim.count()
        restricted = fd.where(F.col("pa") | F.col("st") | F.col("ql")).count()
        report = self._report("aggregate", [(
            n["formulary_stats"], n["formulary_stats"], n["plan_stats"], n_vectors, restricted)],
            "n_formularies bigint, n_formulary_stats bigint, n_plan_stats bigint, n_vectors bigint, "
            "n_restricted_listings bigint")
        self._complete("aggregate")
        return report

    def export(self) -> DataFrame:
        """Dashboard documents: indexes, per-drug, per-plan and per-formulary
        records, the county record set and the overview."""
        self._begin("export")
        m = self._model()
        out = self.dir("export")
        vectors = self.stored("aggregate", "status_vectors")
        counties = m.county_plans
        enforce(quality.check_unique_fips(counties, m.matched_counties).where(F.col("kind") == "merged"),
                F.lit(True), "county records repeat a FIPS")
        dindex, pindex = m.drug_index, m.plan_index
        self._write("export", {"drug_index": dindex, "plan_index": pindex})
        dindex, pindex = self.stored("export", "drug_index"), self.stored("export", "plan_index")
        n = {
            "drugs_index": staging.write_text_lines(
                documents.index_rows(dindex, documents.DRUG_INDEX_COLS, ["name", "rxcui"]), "value",
                os.path.join(out, "drugs_index", "rows")),
            "plans_index": staging.write_text_lines(
                documents.index_rows(pindex, documents.PLAN_INDEX_COLS, ["plan_key"]), "value",
                os.path.join(out, "plans_index", "rows")),
        }
        for name, cols in (("drugs_index", documents.DRUG_INDEX_COLS), ("plans_index", documents.PLAN_INDEX_COLS)):
            self.spark.createDataFrame([(",".join(cols),)], "cols string").coalesce(1).write.mode(
                "overwrite").text(os.path.join(out, name, "cols"))
        named, indications = m.named_exclusions, m.named_indications
        drug_docs = documents.with_lists(documents.drug_docs(dindex, vectors, m.formulary_drug, named),
                                         documents.drug_benefits(dindex, indications), "rxcui", "inner")
        plan_docs = documents.with_lists(documents.plan_docs(m.plan_dim, m.bene_cost, named),
                                         documents.plan_benefits(m.plan_dim, m.table("insulin_cost"), indications), "plan_key", "inner")
        n["drug_docs"] = staging.write_json(drug_docs, os.path.join(out, "drugs"))
        n["plan_docs"] = staging.write_json(plan_docs, os.path.join(out, "plans"))
        n["formulary_docs"] = staging.write_json(documents.formulary_docs(m.formulary_listing),
                                                 os.path.join(out, "formularies"))
        n["counties"] = staging.write_json(counties, os.path.join(out, "counties"))
        n["unmapped_codes"] = (m.matched_counties.where(F.col("fips").isNull())
                               .select(F.count_distinct("county_code")).collect()[0][0])
        n["summary"] = staging.write_json(self.summary(m, dindex), os.path.join(out, "summary"))
        staging.write_json(documents.metadata_doc(m.plan_dim, m.formulary_ndc, m.universe, self.vintage, self.contract_year),
                           os.path.join(out, "metadata"))
        kinds = ("drugs_index", "plans_index", "drug_docs", "plan_docs", "formulary_docs", "counties",
                 "unmapped_codes", "summary")
        report = self._report("export", [(k, n[k]) for k in kinds], "kind string, n_records bigint")
        self._complete("export")
        return report

    def summary(self, m: CoverageModel, dindex: DataFrame) -> DataFrame:
        return documents.summary_doc(m.plan_dim, m.formulary_ndc, dindex, m.formulary_drug, m.excluded)

    # ----------------------------------------------------------- whole run

    def run_stages(self, stop_after: str | None = None) -> None:
        """Run every stage that is missing or outdated, in order, up to ``stop_after``."""
        staging.run_outdated(self.spark, STAGES, self.dir, lambda stage: getattr(self, stage)(), self.digest, stop_after)

    def run_all(self) -> DataFrame:
        """Run (or resume) the whole build and return the headline counts."""
        self.run_stages()
        return self.headline()

    def headline(self) -> DataFrame:
        raw = CoverageModel(self.spark, self.dir("load"), immutable=False)
        pdim = self.stored("transform", "plan_dim")
        drugs = matching.drug_universe(raw.formulary_ndc, raw.excluded)
        return self.spark.range(1).select(
            pdim.select(F.count_distinct("plan_key")).scalar().alias("plans"),
            raw.plan_info.select(F.count_distinct("CONTRACT_ID")).scalar().alias("contracts"),
            raw.formulary_ndc.select(F.count_distinct("FORMULARY_ID")).scalar().alias("formularies"),
            drugs.select(F.count(F.lit(1))).scalar().alias("drugs"))


def load_text_extracts(spark: SparkSession, text_dir: str, out_dir: str) -> DataFrame:
    """Store all seven extracts from their text files as tables in ``out_dir``
    and profile every loaded column."""
    profiles = []
    for name in EXTRACT_LAYOUTS:
        path = os.path.join(out_dir, f"{name}.parquet")
        staging.write_table(read_text_extract(spark, text_dir, name), path)
        profiles.append(column_profile(staging.read_table(spark, path), name))
    return reduce(DataFrame.unionByName, profiles)


# ------------------------------------------------------------ query entry points


def _build(spark: SparkSession, data_dir: str, job: str, run_id: str | None = None, **options) -> CoverageBuild:
    """``options`` are those of ``CoverageBuild``."""
    return CoverageBuild(spark, data_dir, job_dir(spark, job, run_id), **options)


def coverage_load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load stage: layout check, stored all-text extracts, row-count report."""
    return _build(spark, data_dir, "coverage_load").load()


def coverage_resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load then resolve: drug names and county FIPS with match-rate report."""
    b = _build(spark, data_dir, "coverage_resolve")
    b.load()
    return b.resolve()


def coverage_transform(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    b = _build(spark, data_dir, "coverage_transform", **options)
    b.run_stages(stop_after="resolve")
    return b.transform()


def coverage_aggregate(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    b = _build(spark, data_dir, "coverage_aggregate", **options)
    b.run_stages(stop_after="transform")
    return b.aggregate()


def coverage_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    b = _build(spark, data_dir, "coverage_export", **options)
    b.run_stages(stop_after="aggregate")
    return b.export()


def coverage_build_all(spark: SparkSession, data_dir: str, run_id: str | None = None, **options) -> DataFrame:
    """The whole build; the ``run_id`` of a stopped run resumes it."""
    return _build(spark, data_dir, "coverage_build", run_id, **options).run_all()


__all__ = ["CoverageBuild", "GateFailed", "STAGES", "coverage_load_raw", "coverage_resolve_ids",
           "coverage_transform", "coverage_aggregate", "coverage_export", "coverage_build_all"]
