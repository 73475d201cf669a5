"""Lazily built tables of the coverage model and the access screen for one data folder.

``CoverageModel`` and ``AccessModel`` read the landed extracts once and
derive each intermediate table on first use, so a job that needs several of
them shares one logical plan per table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import cleaning, coverage, geography, matching
from carelens.sources.extracts import read_table, table_path


class Extracts:
    """Tables named ``<name>.parquet`` inside ``data_dir``.

    Landed extracts never change, so their reads are shared; staged folders
    that a rerun overwrites are read afresh (``immutable=False``).
    """

    def __init__(self, spark: SparkSession, data_dir: str, immutable: bool = True):
        self.spark = spark
        self.data_dir = data_dir
        self.immutable = immutable
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.immutable:
                self._tables[name] = read_table(self.spark, self.data_dir, name)
            else:
                self._tables[name] = self.spark.read.parquet(table_path(self.data_dir, name))
        return self._tables[name]


class CoverageModel(Extracts):
    """The coverage model over the extracts in ``data_dir``."""

    @property
    def plan_info(self) -> DataFrame:
        return self.table("plan_info")

    @property
    def formulary_ndc(self) -> DataFrame:
        return self.table("formulary_ndc")

    @property
    def excluded(self) -> DataFrame:
        return self.table("excluded_drugs")

    @property
    def bene_cost(self) -> DataFrame:
        return self.table("bene_cost")

    @property
    def geo(self) -> DataFrame:
        return self.table("geo_locator")

    @property
    def census(self) -> DataFrame:
        return self.table("census_counties")

    @property
    def concepts(self) -> DataFrame:
        return self.table("concepts")

    @cached_property
    def plan_dim(self) -> DataFrame:
        return coverage.plan_dim(self.plan_info)

    @cached_property
    def service_area(self) -> DataFrame:
        return coverage.plan_service_area(self.plan_info, self.geo)

    @cached_property
    def formulary_drug(self) -> DataFrame:
        return coverage.formulary_drug(self.formulary_ndc)

    @cached_property
    def drug_dim(self) -> DataFrame:
        return coverage.drug_dim(self.formulary_drug)

    @cached_property
    def formulary_stats(self) -> DataFrame:
        return coverage.formulary_stats(self.formulary_drug)

    @cached_property
    def plan_stats(self) -> DataFrame:
        return coverage.plan_stats(self.plan_dim, self.formulary_stats, self.excluded)

    @cached_property
    def universe(self) -> DataFrame:
        return matching.drug_universe(self.formulary_ndc, self.excluded)

    @cached_property
    def names(self) -> DataFrame:
        return matching.resolve_names(self.universe, self.concepts)

    @cached_property
    def matched_counties(self) -> DataFrame:
        return matching.match_counties(self.geo, self.census)

    @cached_property
    def drug_index(self) -> DataFrame:
        return coverage.drug_index(self.drug_dim, self.names, self.formulary_ndc, self.excluded)

    @cached_property
    def formulary_ords(self) -> DataFrame:
        """(formulary_id, ordinal) in sorted order."""
        return coverage.formulary_ordinals(self.formulary_ndc)

    @cached_property
    def plan_ords(self) -> DataFrame:
        """(plan_key, ordinal) in sorted order."""
        return coverage.plan_ordinals(self.plan_dim)

    @cached_property
    def plan_index(self) -> DataFrame:
        return coverage.plan_index(self.plan_dim, self.plan_stats, self.formulary_ndc,
                                   self.service_area, self.geo, self.formulary_ords)

    @cached_property
    def clean_exclusions(self) -> DataFrame:
        return coverage.clean_exclusions(self.excluded)

    @cached_property
    def named_exclusions(self) -> DataFrame:
        return coverage.named_exclusions(self.clean_exclusions, self.names, self.plan_dim)

    @cached_property
    def named_indications(self) -> DataFrame:
        indications = self.table("indication_coverage")
        names = matching.resolve_names(indications.select(F.col("RXCUI").alias("rxcui")).distinct(), self.concepts)
        return coverage.named_indications(indications, names, self.plan_dim)

    @cached_property
    def formulary_listing(self) -> DataFrame:
        return coverage.formulary_listing(self.formulary_drug, self.names)

    @cached_property
    def county_plans(self) -> DataFrame:
        return coverage.county_plans(self.matched_counties, self.geo, self.service_area, self.plan_dim,
                                     self.plan_ords)

    @cached_property
    def county_plan_pairs(self) -> DataFrame:
        """Distinct (fips, plan_key)."""
        return coverage.county_plan_pairs(self.matched_counties, self.service_area)

    @cached_property
    def service_areas(self) -> tuple[DataFrame, DataFrame]:
        """(area, plan_key) and (fips, area)."""
        return coverage.service_areas(self.plan_info, self.geo, self.matched_counties)

    @cached_property
    def cost_sharing(self) -> DataFrame:
        return coverage.cost_sharing(self.bene_cost)

    @cached_property
    def status_vectors(self) -> DataFrame:
        return coverage.status_vectors(self.formulary_drug, self.formulary_ndc, self.excluded,
                                       self.formulary_ords)


class AccessModel(Extracts):
    """County sources, county metrics, analysis units and their screen scores."""

    def __init__(self, spark: SparkSession, data_dir: str, excluded_states=("CT",), immutable: bool = True):
        super().__init__(spark, data_dir, immutable)
        self.excluded_states = tuple(excluded_states)

    @property
    def indicators(self) -> DataFrame:
        return self.table("county_indicators")

    @cached_property
    def counties(self) -> DataFrame:
        return cleaning.clean_counties(self.table("census_counties"))

    @cached_property
    def metro_crosswalk(self) -> DataFrame:
        return cleaning.clean_metro_crosswalk(self.indicators)

    @cached_property
    def population(self) -> DataFrame:
        return cleaning.population_from_bands(self.indicators)

    @cached_property
    def vulnerability(self) -> DataFrame:
        return cleaning.clean_vulnerability(self.indicators)

    @cached_property
    def rurality(self) -> DataFrame:
        return cleaning.clean_rurality(self.indicators)

    @cached_property
    def enrollment(self) -> DataFrame:
        return cleaning.enrollment_penetration(self.indicators)

    @cached_property
    def providers(self) -> DataFrame:
        return cleaning.clean_providers(self.table("providers"))

    @cached_property
    def dominant_county(self) -> DataFrame:
        return cleaning.dominant_county(self.table("zcta_county"))

    @cached_property
    def services(self) -> DataFrame:
        return cleaning.clean_services(self.table("physician_services"))

    @cached_property
    def trial_sites(self) -> DataFrame:
        return cleaning.trial_sites(self.table("trial_studies"))

    @cached_property
    def providers_per_county(self) -> DataFrame:
        return geography.providers_per_county(self.providers, self.dominant_county)

    @cached_property
    def units(self) -> DataFrame:
        return geography.assign_units(self.counties, self.metro_crosswalk)

    @cached_property
    def county_metrics(self) -> DataFrame:
        # At most one row per US county; kept in memory because the roll-up,
        # the screen and the county table all read it.
        return geography.county_metrics(self.population, self.vulnerability, self.rurality,
                                        self.enrollment, self.providers_per_county).cache()

    @cached_property
    def unit_metrics(self) -> DataFrame:
        return geography.rollup_units(self.units, self.county_metrics, self.excluded_states)

    @cached_property
    def screen(self) -> DataFrame:
        # At most one row per unit (bounded by the county count); the
        # selection, the county table and the map all read it.
        return geography.screen_score(self.unit_metrics).cache()

    @cached_property
    def county_screen(self) -> DataFrame:
        return geography.county_screen(self.units, self.county_metrics, self.screen)

    @cached_property
    def zip_units(self) -> DataFrame:
        """ZIP area -> unit for every unit (through the dominant county)."""
        return geography.zip_units(self.dominant_county, self.units)

    @cached_property
    def unit_services(self) -> DataFrame:
        return geography.attach_by_zip(self.services, self.zip_units)

    @cached_property
    def unit_trials(self) -> DataFrame:
        return geography.attach_by_zip(self.trial_sites, self.zip_units)

    @cached_property
    def deep_dive_sources(self) -> dict[str, DataFrame]:
        """The optional sources by name; all but payments share one table, each in its own struct column."""
        records = self.table("deepdive_records")

        def of(source: str) -> DataFrame:
            return records.where(F.col("source") == source).select(f"{source}.*")

        return {"covered_entities": of("covered_entity"), "payments": self.table("industry_payments"),
                "affiliations": of("affiliation"), "articles": of("article"), "article_codes": of("article_code"),
                "drug_spending": of("spending")}
