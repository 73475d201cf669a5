"""Cleaners for the deep-dive sources: covered entities, industry payments,
provider affiliations, billing articles and drug spending.

These sources are optional; an absent one is an empty table of its declared
schema, so every later join and aggregate still runs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.functions.exprs import to_number
from carelens.operators.cleaning import DRUG_CODES, RETINA_CODES
from carelens.operators.scoring import INJECTION_CODE

COVERED_ENTITY_SCHEMA = "ce_id string, entity_name string, state string, zip5 string"
PAYMENT_SCHEMA = "npi string, specialty string, state string, amount double"
AFFILIATION_SCHEMA = "npi string, facility_type string"
ARTICLE_SCHEMA = "article_id string, title string, last_updated string"
SPENDING_SCHEMA = "hcpcs string, year int, spending double, claims double"


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _named(columns, *names: str) -> str:
    """The column under the first of ``names`` that ``columns`` has."""
    found = next(n for n in names if n in columns)
    return columns[found] if isinstance(columns, dict) else found


def clean_covered_entities(raw: DataFrame | None, spark: SparkSession) -> DataFrame:
    """Participating covered entities: id, name, state and five-digit ZIP."""
    if raw is None:
        return empty(spark, COVERED_ENTITY_SCHEMA)
    cols = {c.strip().lower().replace(" ", "_"): c for c in raw.columns}
    id_, zip_ = _named(cols, "340b_id", "id_340b", "ce_id"), _named(cols, "zip_code", "zip")
    part = F.upper(F.trim(F.col(cols["participating"]).cast("string"))) == "TRUE"
    return raw.where(part).select(
        F.col(id_).cast("string").alias("ce_id"), F.col(cols["entity_name"]).alias("entity_name"),
        F.col(cols["state"]).alias("state"), F.substring(F.col(zip_).cast("string"), 1, 5).alias("zip5"))


def clean_payments(raw: DataFrame | None, states: DataFrame, spark: SparkSession,
                   specialty: str = "Ophthalmology") -> DataFrame:
    """Payments to recipients of the specialty in the given states.

    ``states`` holds the selected units' comma-joined ``state`` column; it is
    split and de-duplicated, then used as a semi-join filter.
    """
    if raw is None:
        return empty(spark, PAYMENT_SCHEMA)
    wanted = states.select(F.explode(F.split("state", ",")).alias("state")).distinct()
    npi, spec, state, amount = (_named(raw.columns, *names) for names in (
        ("covered_recipient_npi", "npi"), ("covered_recipient_specialty_1", "specialty"), ("recipient_state", "state"),
        ("total_amount_of_payment_usdollars", "amount")))
    rows = raw.where(F.col(spec).contains(specialty)).select(
        F.col(npi).cast("string").alias("npi"), F.col(spec).alias("specialty"), F.col(state).alias("state"),
        to_number(amount).alias("amount"))
    return rows.join(F.broadcast(wanted), "state", "left_semi").select("npi", "specialty", "state", "amount")


def cut_affiliations(raw: DataFrame | None, billing_npis: DataFrame, spark: SparkSession) -> DataFrame:
    """Affiliations of providers who bill in a selected unit, cut to npi and facility type."""
    if raw is None:
        return empty(spark, AFFILIATION_SCHEMA)
    return (raw.select(F.col("npi").cast("string").alias("npi"), "facility_type")
            .join(billing_npis.select("npi").distinct(), "npi", "left_semi"))


def policy_articles(articles: DataFrame | None, code_xwalk: DataFrame | None, spark: SparkSession,
                    codes=RETINA_CODES) -> DataFrame:
    """Billing articles linked to at least one (trimmed) procedure or drug code of the set."""
    if articles is None or code_xwalk is None:
        return empty(spark, ARTICLE_SCHEMA)
    code = "hcpc_code_id" if "hcpc_code_id" in code_xwalk.columns else "hcpc_code"
    linked = code_xwalk.where(F.trim(code).isin(*codes)).select("article_id").distinct()
    return articles.join(linked, "article_id", "left_semi").select(
        F.col("article_id").cast("string").alias("article_id"), "title", "last_updated")


_YEAR_COL = re.compile(r"^(?P<measure>.+?)_(?P<year>(19|20)\d\d)$")


def latest_columns(columns: list[str], measures: dict[str, str]) -> tuple[dict[str, str], int | None]:
    """For each measure, the column with the highest year suffix (else the bare
    name). Returns ({output name: column}, year); differing years are an error."""
    chosen, years = {}, set()
    for out, measure in measures.items():
        best = None
        for c in columns:
            m = _YEAR_COL.match(c)
            if m and m.group("measure") == measure:
                y = int(m.group("year"))
                if best is None or y > best[0]:
                    best = (y, c)
        if best:
            chosen[out] = best[1]
            years.add(best[0])
        elif measure in columns:
            chosen[out] = measure
        else:
            raise ValueError(f"no column for measure {measure}")
    if len(years) > 1:
        raise ValueError(f"newest columns come from different years: {sorted(years)}")
    return chosen, (years.pop() if years else None)


def latest_drug_spending(raw: DataFrame, code_col: str = "HCPCS_Cd", codes=DRUG_CODES,
                         measures: dict[str, str] | None = None) -> DataFrame:
    """Per drug code of the set: spending and claims from the newest year's columns."""
    measures = measures or {"spending": "Tot_Spndng", "claims": "Tot_Clms"}
    chosen, year = latest_columns(raw.columns, measures)
    return raw.where(F.col(code_col).isin(*codes)).select(
        F.col(code_col).alias("hcpcs"), F.lit(year).cast("int").alias("year"),
        *[to_number(F.col(c).cast("string")).alias(out) for out, c in chosen.items()])


def _payments_per_recipient(payments: DataFrame) -> DataFrame:
    return payments.groupBy("npi").agg(F.count(F.lit(1)).alias("n_payments"),
                                       F.coalesce(F.sum("amount"), F.lit(0.0)).alias("payments"))


def unit_payment_totals(units: DataFrame, payments: DataFrame, unit_services: DataFrame) -> DataFrame:
    """Per unit: payments to the providers who bill there, their recipients and amount.

    Payments are summed per recipient first; a provider who bills in two units
    counts in both.
    """
    billing = unit_services.select("unit_id", "npi").distinct()
    totals = billing.join(_payments_per_recipient(payments), "npi").groupBy("unit_id").agg(
        F.sum("n_payments").alias("n_payments"), F.count(F.lit(1)).alias("n_recipients"),
        F.sum("payments").alias("total_amount"))
    return (units.select("unit_id").join(totals, "unit_id", "left")
            .na.fill(0, ["n_payments", "n_recipients", "total_amount"]))


def injector_profiles(unit_services: DataFrame, payments: DataFrame, affiliations: DataFrame) -> DataFrame:
    """Per unit and provider giving injections there: volumes, share of the
    unit's injections, industry payments and whether a hospital employs them."""
    injection = F.col("hcpcs") == INJECTION_CODE

    def volume(rows):
        return F.coalesce(F.sum(F.when(rows, F.col("services"))), F.lit(0.0))

    injectors = (unit_services.where(F.col("npi").isNotNull()).groupBy("unit_id", "npi")
                 .agg(F.bool_or(injection).alias("_injects"), volume(injection).alias("injections"),
                      volume(F.col("hcpcs").rlike("^[JQ]")).alias("drug_services"))
                 .where(F.col("_injects")).drop("_injects"))
    totals = injectors.groupBy("unit_id").agg(F.sum("injections").alias("_total"))
    hospital = (affiliations.where(F.lower("facility_type").contains("hospital")).select("npi").distinct()
                .withColumn("_hospital", F.lit(True)))
    return (injectors.join(totals, "unit_id").join(_payments_per_recipient(payments), "npi", "left")
            .join(hospital, "npi", "left")
            .select("unit_id", "npi", "injections", "drug_services",
                    F.try_divide("injections", "_total").alias("injection_share"),
                    F.coalesce("n_payments", F.lit(0)).alias("n_payments"),
                    F.coalesce("payments", F.lit(0.0)).alias("payments"),
                    F.coalesce("_hospital", F.lit(False)).alias("hospital_affiliated")))
