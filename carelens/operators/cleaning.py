"""Cleaners for the access sources: counties, metro areas, population,
vulnerability, rurality, enrollment, providers, services and trial sites.

``county_indicators`` arrives as long (source, attribute, value) rows; each
cleaner filters its source and pivots only the attributes it needs, using
conditional aggregation per FIPS (one shuffle, combined map-side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.functions.exprs import lpad_keep, round_even, safe_div, to_number, to_whole

# Twelve age-by-sex survey bands that together make up the population aged 65+.
AGE65_BANDS = tuple(f"B01001_{n:03d}E" for n in (*range(20, 26), *range(44, 50)))
TOTAL_POP = "B01001_001E"

# Retina procedure codes (injection, imaging, angiography, photography).
PROCEDURE_CODES = ("67028", "92134", "92133", "92235", "92250")
INJECTION_CODE = "67028"
OCT_CODE = "92134"
# Anti-VEGF originator, anti-VEGF biosimilar and complement-inhibitor drug codes.
ORIGINATOR_CODES = ("J0178", "J0177", "J2778", "J2777", "J0179")
BIOSIMILAR_CODES = ("Q5124", "Q5128", "Q5147", "Q5149")
COMPLEMENT_CODES = ("J2781", "J2782")
DRUG_CODES = ORIGINATOR_CODES + BIOSIMILAR_CODES + COMPLEMENT_CODES
RETINA_CODES = PROCEDURE_CODES + DRUG_CODES

# Display labels of the retina drug codes.
DRUG_LABELS = {
    "J0178": "aflibercept",
    "J0177": "aflibercept high dose",
    "J2778": "ranibizumab",
    "J2777": "faricimab",
    "J0179": "brolucizumab",
    "Q5124": "ranibizumab biosimilar (nuna)",
    "Q5128": "ranibizumab biosimilar (eqrn)",
    "Q5147": "aflibercept biosimilar (ayyh)",
    "Q5149": "aflibercept biosimilar (abzv)",
    "J2781": "pegcetacoplan",
    "J2782": "avacincaptad pegol",
}

ACTIVE_TRIAL_STATUSES = ("RECRUITING", "ACTIVE_NOT_RECRUITING", "ENROLLING_BY_INVITATION")


def _source(ind: DataFrame, source: str, level: str = "County") -> DataFrame:
    return ind.where((F.col("SOURCE") == source) & (F.col("GEO_LEVEL") == level))


def clean_counties(census: DataFrame) -> DataFrame:
    """Five-digit FIPS, state, trimmed name and numeric coordinates per census county."""
    return census.select(
        F.concat(lpad_keep("STATEFP", 2), lpad_keep("COUNTYFP", 3)).alias("fips"),
        F.trim("STATE").alias("state"), F.trim("COUNTYNAME").alias("county_name"),
        to_number("INTPTLAT").alias("lat"), to_number("INTPTLONG").alias("lon"))


def clean_metro_crosswalk(ind: DataFrame) -> DataFrame:
    """Per FIPS: metro or micro area code, title and status (smallest value when
    repeated rows disagree)."""
    rows = _source(ind, "cbsa").where(F.trim("FIPS") != "")

    def attr(name):
        return F.min(F.when(F.col("ATTRIBUTE") == name, F.trim("VALUE")))

    g = rows.groupBy("FIPS").agg(attr("CBSA_CODE").alias("cbsa_code"), attr("CBSA_TITLE").alias("cbsa_title"),
                                 attr("METRO_MICRO").alias("metro_micro"))
    return (g.where(F.col("cbsa_code").isNotNull() & (F.col("cbsa_code") != ""))
            .select(F.col("FIPS").alias("fips"), "cbsa_code", "cbsa_title", "metro_micro"))


def population_from_bands(ind: DataFrame) -> DataFrame:
    """Total and 65+ population per county from the survey's age bands."""
    # Repeated rows are copies: keep one of each before summing.
    rows = _source(ind, "acs").select("FIPS", "YEAR", "PERIOD", "ATTRIBUTE", "VALUE").distinct()
    v = F.coalesce(to_number("VALUE"), F.lit(0.0))
    g = rows.groupBy("FIPS").agg(
        F.sum(F.when(F.col("ATTRIBUTE") == TOTAL_POP, v).otherwise(0.0)).alias("t"),
        F.sum(F.when(F.col("ATTRIBUTE").isin(*AGE65_BANDS), v).otherwise(0.0)).alias("o"))
    return g.select(F.col("FIPS").alias("fips"), F.col("t").cast("bigint").alias("pop_total"),
                    F.col("o").cast("bigint").alias("pop65"))


def population_latest(ind: DataFrame) -> DataFrame:
    """Population and 65+ population from the newest estimate year of the whole table."""
    rows = _source(ind, "popest")
    newest = rows.select(F.max(to_whole("YEAR"))).scalar()
    latest = rows.where(to_whole("YEAR") == newest)

    def attr(name):
        return F.max(F.when(F.col("ATTRIBUTE") == name, to_whole("VALUE")))

    g = latest.groupBy("FIPS").agg(attr("POPESTIMATE").alias("pop_total"), attr("AGE65PLUS_TOT").alias("pop65"))
    return (g.where(F.col("pop_total").isNotNull() & F.col("pop65").isNotNull())
            .select(F.col("FIPS").alias("fips"), "pop_total", "pop65"))


def clean_vulnerability(ind: DataFrame) -> DataFrame:
    """Vulnerability percentile per county; sentinel, junk and NaN dropped."""
    rows = _source(ind, "svi").where(F.col("ATTRIBUTE") == "RPL_THEMES")
    v = to_number("VALUE")
    return (rows.select(F.col("FIPS").alias("fips"), v.alias("svi"))
            .where(F.col("svi").isNotNull() & (F.col("svi") >= 0))
            .groupBy("fips").agg(F.max("svi").alias("svi")))


def clean_rurality(ind: DataFrame) -> DataFrame:
    """Rural-urban continuum code per county."""
    rows = _source(ind, "rucc").where(F.col("ATTRIBUTE").startswith("RUCC"))
    return (rows.select(F.col("FIPS").alias("fips"), to_whole("VALUE", "int").alias("rucc"))
            .where(F.col("rucc").isNotNull()).groupBy("fips").agg(F.max("rucc").alias("rucc")))


def enrollment_penetration(ind: DataFrame) -> DataFrame:
    """Medicare beneficiaries and Advantage share per county for the newest annual figures."""
    rows = _source(ind, "enrollment").where(F.col("PERIOD") == "Year")
    newest = rows.select(F.max(to_whole("YEAR"))).scalar()
    rows = rows.where(to_whole("YEAR") == newest).withColumn("fips", F.trim("FIPS")).where(
        F.length("fips") == 5)

    def attr(name):
        return F.max(F.when(F.col("ATTRIBUTE") == name, to_whole("VALUE")))

    g = rows.groupBy("fips").agg(attr("TOT_BENES").alias("medicare_benes"),
                                 attr("MA_AND_OTH_BENES").alias("ma_benes"))
    g = g.where(F.col("medicare_benes").isNotNull() & (F.col("medicare_benes") != 0))
    return g.select("fips", "medicare_benes", "ma_benes",
                    round_even(F.lit(100.0) * F.col("ma_benes") / F.col("medicare_benes"), 1).alias("ma_pct"))


def clean_providers(providers: DataFrame, specialty: str = "OPHTHALMOLOGY") -> DataFrame:
    """One row per provider of the specialty: the location with the smallest (zip5, state)."""
    rows = providers.where(F.col("pri_spec") == specialty).select(
        "npi", F.substring("zip_code", 1, 5).alias("zip5"), "state")
    best = rows.groupBy("npi").agg(F.min(F.struct("zip5", "state")).alias("b"))
    return best.select("npi", F.col("b.state").alias("state"), F.col("b.zip5").alias("zip5"))


def clean_services(services: DataFrame, codes=RETINA_CODES) -> DataFrame:
    """Service rows for the retina procedure and drug codes, renamed and typed."""
    return services.where(F.col("HCPCS_Cd").isin(*codes)).select(
        F.col("Rndrng_NPI").alias("npi"), F.col("Rndrng_Prvdr_Last_Org_Name").alias("last_name"),
        F.col("Rndrng_Prvdr_State_Abrvtn").alias("state"), F.col("Rndrng_Prvdr_Zip5").alias("zip5"),
        F.col("HCPCS_Cd").alias("hcpcs"), to_number("Tot_Srvcs").alias("services"),
        to_number("Tot_Benes").alias("benes"), to_number("Avg_Mdcr_Pymt_Amt").alias("avg_payment"),
        F.col("Place_Of_Srvc").alias("place_of_service"))


def trial_sites(studies: DataFrame, statuses=ACTIVE_TRIAL_STATUSES) -> DataFrame:
    """US sites of active trials, one row per study and location.

    Copies of a study found under several search conditions are collapsed to
    one per study id before the locations are exploded.
    """
    ps = F.col("protocolSection")
    flat = studies.select(
        ps["identificationModule"]["nctId"].alias("nct_id"),
        ps["identificationModule"]["briefTitle"].alias("title"),
        ps["statusModule"]["overallStatus"].alias("status"),
        ps["contactsLocationsModule"]["locations"].alias("locations"))
    one = flat.where(F.col("status").isin(*statuses)).distinct()
    sites = one.select("nct_id", "title", F.explode("locations").alias("loc"))
    blank = F.lit("")
    return (sites.where(F.col("loc.country") == "United States")
            .select(F.coalesce("nct_id", blank).alias("nct_id"), F.coalesce("title", blank).alias("title"),
                    F.coalesce("loc.facility", blank).alias("facility"),
                    F.coalesce("loc.city", blank).alias("city"), F.coalesce("loc.state", blank).alias("state"),
                    F.coalesce(F.substring("loc.zip", 1, 5), blank).alias("zip5")))


def dominant_county(zcta: DataFrame) -> DataFrame:
    """Per ZIP area, the county holding the most of its land (ties: largest FIPS)."""
    rows = zcta.where(F.col("GEOID_ZCTA5_20").isNotNull() & (F.trim("GEOID_ZCTA5_20") != "")
                      & F.col("GEOID_COUNTY_20").isNotNull() & (F.trim("GEOID_COUNTY_20") != ""))
    land = F.coalesce(to_number("AREALAND_PART"), F.lit(0.0))
    best = rows.groupBy("GEOID_ZCTA5_20").agg(F.max(F.struct(land.alias("a"), F.col("GEOID_COUNTY_20").alias("f"))).alias("b"))
    return best.select(F.col("GEOID_ZCTA5_20").alias("zcta"), F.col("b.f").alias("fips"))


def ratio_pct(num, den, digits: int = 1) -> F.Column:
    return round_even(safe_div(F.lit(100.0) * num, den), digits)
