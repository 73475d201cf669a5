"""The access analysis as six stages handing over stored tables:
screen -> select -> deepdive -> score -> actions -> export.

Like the coverage build, each stage writes its outputs and then a completion
marker; ``run_all`` resumes at the first stage without one. Optional
deep-dive sources (covered entities, payments, affiliations, billing
articles with their code crosswalk, drug spending) are passed as DataFrames;
an absent source is an empty table and is noted in the unit documents.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import deepdive, geography, quality, rules, scoring, selection
from carelens.operators.cleaning import DRUG_CODES, DRUG_LABELS, PROCEDURE_CODES
from carelens.operators.quality import enforce
from carelens.plans.model import AccessModel
from carelens.session import job_dir
from carelens.sources import staging

STAGES = ("screen", "select", "deepdive", "score", "actions", "export")
OPTIONAL_SOURCES = ("covered_entities", "payments", "affiliations", "articles", "article_codes",
                    "drug_spending")
# Standing notes shown on every unit document about what the data cannot say.
DATA_GAP_NOTES = (
    "Commercial and Medicaid volumes are not in the public claims extracts.",
    "Billing articles carry no jurisdiction, so policy is scored for the whole pool.",
    "Provider counts cover clinicians billing Medicare Part B only.",
)


class AccessRun:
    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str, extras: dict | None = None,
                 excluded_states=("CT",), min_counties: int = 3000, min_svi_share: float = 0.9,
                 n: int = 10, min_cbsa: int = 4, min_rural: int = 3, min_macs: int = 4,
                 weights: dict | None = None, rule_set=rules.DEFAULT_RULES):
        self.spark = spark
        self.data_dir = data_dir
        self.out_dir = out_dir
        self.extras = extras or {}
        self.excluded_states = tuple(excluded_states)
        self.min_counties, self.min_svi_share = min_counties, min_svi_share
        self.selection = dict(n=n, min_cbsa=min_cbsa, min_rural=min_rural, min_macs=min_macs)
        self.weights = weights or scoring.EQUAL_WEIGHTS
        self.rule_set = rule_set
        self.digest = staging.settings_digest(data_dir, sorted(self.extras), self.excluded_states, min_counties, min_svi_share,
                                              self.selection, sorted(self.weights.items()), rule_set)
        self.model = AccessModel(spark, data_dir, self.excluded_states)

    def dir(self, stage: str) -> str:
        return os.path.join(self.out_dir, stage)

    def path(self, stage: str, name: str) -> str:
        return os.path.join(self.dir(stage), f"{name}.parquet")

    def stored(self, stage: str, name: str) -> DataFrame:
        return staging.read_table(self.spark, self.path(stage, name))

    def _write(self, stage: str, tables: dict[str, DataFrame]) -> None:
        for name, df in tables.items():
            staging.write_table(df, self.path(stage, name))

    def _begin(self, stage: str) -> None:
        self._generation = staging.begin_stage(self.spark, self.dir(stage), self.digest)

    def _complete(self, stage: str) -> None:
        staging.mark_complete(self.spark, self.dir(stage), self._generation)

    # ------------------------------------------------------------- stages

    def screen(self) -> DataFrame:
        """County metrics, units and screen scores; the join-coverage gate."""
        self._begin("screen")
        m = self.model
        self._write("screen", {"unit_screen": m.screen, "county_screen": m.county_screen,
                               "county_metrics": m.county_metrics, "units": m.units})
        metrics, units = self.stored("screen", "county_metrics"), self.stored("screen", "units")
        gate = quality.check_join_coverage(metrics, units, self.excluded_states, self.min_counties,
                                           self.min_svi_share)
        staging.write_table(gate, self.path("screen", "_join_coverage"))
        gate = self.stored("screen", "_join_coverage")
        summary = self.spark.range(1).select(
            gate.select("n_counties").scalar().alias("n_counties"),
            gate.select("svi_share").scalar().alias("svi_share"),
            units.select(F.count_distinct("unit_id")).scalar().alias("n_units"),
            gate.select("excluded_counties").scalar().alias("excluded_counties"),
            gate.select("excluded_units").scalar().alias("excluded_units"),
            self.stored("screen", "unit_screen").where(F.col("screen_score").isNotNull())
            .select(F.count(F.lit(1))).scalar().alias("n_scored_units"))
        staging.write_table(summary, self.path("screen", "_report"))
        enforce(gate, ~F.col("passed"), "county metric join coverage")
        self._complete("screen")
        return self.stored("screen", "_report")

    def select(self) -> DataFrame:
        """Greedy focus-unit selection under quotas; fails when short or a quota is unmet."""
        self._begin("select")
        n = self.selection["n"]
        picks = selection.select_focus_units(self.stored("screen", "unit_screen"), **self.selection)
        staging.write_table(picks, self.path("select", "_picks"))
        picks = self.stored("select", "_picks")
        enforce(selection.selection_failures(picks, n), F.lit(True), "focus-unit selection")
        self._write("select", {"selected": picks.drop("_ok")})
        self._complete("select")
        return self.stored("select", "selected")

    def _extra(self, name: str) -> DataFrame | None:
        return self.extras.get(name)

    def deepdive(self) -> DataFrame:
        """Clean the deep-dive sources and cut them to the selected units."""
        self._begin("deepdive")
        m = self.model
        selected = self.stored("select", "selected")
        county_units = self.stored("screen", "county_screen").select("fips", "unit_id")
        zips = (m.dominant_county.join(county_units, "fips").select("zcta", "unit_id")
                .join(selected.select("unit_id"), "unit_id", "left_semi"))
        services = geography.attach_by_zip(m.services, zips)
        trials = geography.attach_by_zip(m.trial_sites, zips)
        self._write("deepdive", {"services": services, "trials": trials, "zip_units": zips})
        services = self.stored("deepdive", "services")
        billing = services.select("npi").distinct()
        unit_states = self.stored("screen", "unit_screen").join(selected.select("unit_id"), "unit_id", "left_semi")
        entities = deepdive.clean_covered_entities(self._extra("covered_entities"), self.spark)
        spending = self._extra("drug_spending")
        self._write("deepdive", {
            "covered_entities": geography.attach_by_zip(entities, self.stored("deepdive", "zip_units")),
            "payments": deepdive.clean_payments(self._extra("payments"), unit_states.select("state"), self.spark)
            .join(billing, "npi", "left_semi"),
            "affiliations": deepdive.cut_affiliations(self._extra("affiliations"), billing, self.spark),
            "articles": deepdive.policy_articles(self._extra("articles"), self._extra("article_codes"), self.spark),
            "drug_spending": deepdive.latest_drug_spending(spending) if spending is not None
            else deepdive.empty(self.spark, "hcpcs string, year int, spending double, claims double"),
        })
        rows = (self.stored("deepdive", "services").select("unit_id", F.lit("service").alias("kind"),
                                                           F.col("npi").alias("id"))
                .unionByName(self.stored("deepdive", "trials").select("unit_id", F.lit("trial").alias("kind"),
                                                                      F.col("nct_id").alias("id"))))
        report = rows.groupBy("kind").agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("id").alias("n_ids"),
                                          F.count_distinct("unit_id").alias("n_units"))
        staging.write_table(report, self.path("deepdive", "_report"))
        self._complete("deepdive")
        return self.stored("deepdive", "_report")

    def score(self) -> DataFrame:
        """Per selected unit: facts, seven pool percentiles and the composite."""
        self._begin("score")
        selected = self.stored("select", "selected").select("unit_id")
        units = self.stored("screen", "unit_screen").join(selected, "unit_id", "left_semi")
        services, trials = self.stored("deepdive", "services"), self.stored("deepdive", "trials")
        policy = scoring.policy_facts(self.stored("deepdive", "articles"))
        facts = (units.join(scoring.unit_utilization(units, services), "unit_id", "left")
                 .join(scoring.biosimilar_share(units, services), "unit_id", "left")
                 .join(scoring.unit_trial_count(units, trials), "unit_id", "left")
                 .join(scoring.site_of_care_facts(units, self.stored("deepdive", "covered_entities"), services,
                                                  self.stored("deepdive", "affiliations")), "unit_id", "left"))
        for c in ("policy_articles", "policy_anchor_present", "policy_last_update", "policy"):
            facts = facts.withColumn(c, policy.select(c).scalar())
        cards = scoring.dimension_scores(facts, weights=self.weights)
        self._write("score", {"scorecards": cards})
        self._complete("score")
        return self.stored("score", "scorecards")

    def actions(self) -> DataFrame:
        self._begin("actions")
        cards = self.stored("score", "scorecards")
        self._write("actions", {"actions": rules.rule_actions(cards, self.rule_set)})
        self._complete("actions")
        return self.stored("actions", "actions")

    def export(self) -> DataFrame:
        """Map, scorecards, per-unit documents and metadata of the access dashboard."""
        self._begin("export")
        out = self.dir("export")
        cards = self.stored("score", "scorecards")
        selected = self.stored("select", "selected").select("unit_id", F.lit(True).alias("_sel"))
        score_map = (self.stored("screen", "county_screen")
                     .where(F.col("unit_id").isNotNull() & F.col("screen_score").isNotNull())
                     .join(selected, "unit_id", "left")
                     .select("fips", F.col("screen_score").alias("score"),
                             F.coalesce("_sel", F.lit(False)).alias("selected")))
        n = {"map": staging.write_json(score_map, os.path.join(out, "map")),
             "scorecards": staging.write_json(scorecard_records(cards), os.path.join(out, "scorecards"))}
        docs = unit_documents(cards, self.stored("deepdive", "services"), self.stored("deepdive", "trials"),
                              self.stored("actions", "actions"),
                              [s for s in OPTIONAL_SOURCES if self._extra(s) is None])
        n["units"] = staging.write_json(docs, os.path.join(out, "units"))
        meta = {"weights": self.weights, "procedure_codes": list(PROCEDURE_CODES), "drug_codes": list(DRUG_CODES),
                "drug_labels": DRUG_LABELS, "excluded_states": list(self.excluded_states),
                "selection": self.selection}
        n["meta"] = staging.write_text_lines(
            self.spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1),
            "value", os.path.join(out, "meta"))
        report = self.spark.createDataFrame([(k, v) for k, v in n.items()], "document string, n_records bigint")
        staging.write_table(report, self.path("export", "_report"))
        self._complete("export")
        return self.stored("export", "_report")

    def run_stages(self, stop_after: str | None = None) -> None:
        """Run every stage that is missing or outdated, in order, up to ``stop_after``."""
        staging.run_outdated(self.spark, STAGES, self.dir, lambda stage: getattr(self, stage)(), self.digest, stop_after)

    def run_all(self) -> DataFrame:
        """Run (or resume) every stage; return one completion row per stage."""
        self.run_stages()
        rows = [(s, staging.is_complete(self.spark, self.dir(s))) for s in STAGES]
        return self.spark.createDataFrame(rows, "stage string, complete boolean")


def scorecard_records(cards: DataFrame) -> DataFrame:
    """Per selected unit: name, jurisdiction, composite and the dimensions nested."""
    return cards.select("unit_id", F.col("unit_name").alias("name"), "mac", "composite",
                        F.struct(*[F.col(d) for d in scoring.DIMENSIONS]).alias("dims"))


def unit_documents(cards: DataFrame, services: DataFrame, trials: DataFrame, actions: DataFrame,
                   missing_sources: list[str], top_k: int = 15) -> DataFrame:
    """One document per selected unit: facts, top providers, drug mix, trial
    sites, fired actions (text trimmed) and standing data-gap notes."""
    top = (scoring.top_providers(services, top_k).groupBy("unit_id")
           .agg(F.sort_array(F.collect_list(F.struct("rank", "npi", "last_name", "services"))).alias("top_providers")))
    mix = (scoring.unit_drug_mix(services).groupBy("unit_id")
           .agg(F.map_from_entries(F.collect_list(F.struct("label", "services"))).alias("drug_mix")))
    sites = trials.groupBy("unit_id").agg(F.collect_list(F.struct(
        "nct_id", "title", "facility", "city", "state", "zip5")).alias("trial_sites"))
    acts = actions.groupBy("unit_id").agg(F.collect_list(F.struct(
        "rule_id", "role", F.trim("action").alias("action"), "evidence")).alias("actions"))
    notes = list(DATA_GAP_NOTES) + [f"Source not loaded: {s}." for s in missing_sources]
    facts = F.struct("pop65", "medicare_benes", "svi", "ma_pct", "rucc", "inj_services", "injectors",
                     "biosimilar_share_pct", "trial_count", "ce_340b")
    return (cards.select("unit_id", F.col("unit_name").alias("name"), "mac", "composite", facts.alias("facts"))
            .join(top, "unit_id", "left").join(mix, "unit_id", "left").join(sites, "unit_id", "left")
            .join(acts, "unit_id", "left")
            .withColumn("notes", F.array(*[F.lit(x) for x in notes])))


# ------------------------------------------------------------ query entry points

def _run(spark: SparkSession, data_dir: str, job: str, run_id: str | None = None, **kw) -> AccessRun:
    return AccessRun(spark, data_dir, job_dir(spark, job, run_id), **kw)


def access_screen(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return _run(spark, data_dir, "access_screen", **options).screen()


def access_deepdive(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    r = _run(spark, data_dir, "access_deepdive", **options)
    r.run_stages(stop_after="select")
    return r.deepdive()


def access_score(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    r = _run(spark, data_dir, "access_score", **options)
    r.run_stages(stop_after="deepdive")
    return r.score()


def access_export(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    r = _run(spark, data_dir, "access_export", **options)
    r.run_stages(stop_after="actions")
    return r.export()


def access_run_all(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    return _run(spark, data_dir, "access_run_all", **options).run_all()
