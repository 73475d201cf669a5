"""Reference SQL for the access queries, run by the test suite on DuckDB over
the same extracts (each registered as a view under its table name)."""

from __future__ import annotations

from carelens.functions.exprs import MAC_JURISDICTIONS
from carelens.operators.cleaning import (AGE65_BANDS, BIOSIMILAR_CODES, DRUG_CODES, RETINA_CODES,
                                         TOTAL_POP)
from carelens.plans.coverage_sql import num, r, whole


def _list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


MAC_CTE = "mac_map(mstate, mac) AS (VALUES " + ", ".join(
    f"('{s}', '{m}')" for m, states in MAC_JURISDICTIONS.items() for s in states) + ")"

# Average-tie percentile rank over a whole table, as SQL window arithmetic.


def avg_rank(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL THEN NULL ELSE (rank() OVER (ORDER BY {col} NULLS LAST) "
            f"+ (count(*) OVER (PARTITION BY {col}) - 1) / 2.0) / count({col}) OVER () END")


ACCESS_CORE = f"""
{MAC_CTE},
counties AS (
  SELECT CASE WHEN length(STATEFP) >= 2 THEN STATEFP ELSE lpad(STATEFP, 2, '0') END
         || CASE WHEN length(COUNTYFP) >= 3 THEN COUNTYFP ELSE lpad(COUNTYFP, 3, '0') END AS fips,
         trim(STATE) AS state, trim(COUNTYNAME) AS county_name,
         {num('INTPTLAT')} AS lat, {num('INTPTLONG')} AS lon
  FROM census_counties),
cbsa_rows AS (SELECT * FROM county_indicators WHERE SOURCE = 'cbsa' AND GEO_LEVEL = 'County' AND trim(FIPS) <> ''),
xwalk AS (
  SELECT * FROM (
    SELECT FIPS AS fips, min(trim(VALUE)) FILTER (WHERE ATTRIBUTE = 'CBSA_CODE') AS cbsa_code,
           min(trim(VALUE)) FILTER (WHERE ATTRIBUTE = 'CBSA_TITLE') AS cbsa_title,
           min(trim(VALUE)) FILTER (WHERE ATTRIBUTE = 'METRO_MICRO') AS metro_micro
    FROM cbsa_rows GROUP BY FIPS) WHERE cbsa_code IS NOT NULL AND cbsa_code <> ''),
acs AS (SELECT DISTINCT FIPS, YEAR, PERIOD, ATTRIBUTE, VALUE FROM county_indicators
        WHERE SOURCE = 'acs' AND GEO_LEVEL = 'County'),
population AS (
  SELECT FIPS AS fips,
         CAST(sum(CASE WHEN ATTRIBUTE = '{TOTAL_POP}' THEN coalesce({num('VALUE')}, 0) ELSE 0 END) AS BIGINT) AS pop_total,
         CAST(sum(CASE WHEN ATTRIBUTE IN ({_list(AGE65_BANDS)}) THEN coalesce({num('VALUE')}, 0) ELSE 0 END)
              AS BIGINT) AS pop65
  FROM acs GROUP BY FIPS),
svi AS (
  SELECT FIPS AS fips, max({num('VALUE')}) AS svi FROM county_indicators
  WHERE SOURCE = 'svi' AND GEO_LEVEL = 'County' AND ATTRIBUTE = 'RPL_THEMES'
    AND {num('VALUE')} IS NOT NULL AND {num('VALUE')} >= 0 GROUP BY FIPS),
rucc AS (
  SELECT FIPS AS fips, max({whole('VALUE')}) AS rucc FROM county_indicators
  WHERE SOURCE = 'rucc' AND GEO_LEVEL = 'County' AND starts_with(ATTRIBUTE, 'RUCC')
    AND {whole('VALUE')} IS NOT NULL GROUP BY FIPS),
enr_rows AS (
  SELECT * FROM county_indicators WHERE SOURCE = 'enrollment' AND GEO_LEVEL = 'County' AND PERIOD = 'Year'),
enr_latest AS (
  SELECT trim(FIPS) AS fips, ATTRIBUTE, VALUE FROM enr_rows
  WHERE {whole('YEAR')} = (SELECT max({whole('YEAR')}) FROM enr_rows) AND length(trim(FIPS)) = 5),
enrollment AS (
  SELECT fips, medicare_benes, ma_benes, {r('100.0 * ma_benes / medicare_benes', 1)} AS ma_pct FROM (
    SELECT fips, max({whole('VALUE', 'BIGINT')}) FILTER (WHERE ATTRIBUTE = 'TOT_BENES') AS medicare_benes,
           max({whole('VALUE', 'BIGINT')}) FILTER (WHERE ATTRIBUTE = 'MA_AND_OTH_BENES') AS ma_benes
    FROM enr_latest GROUP BY fips)
  WHERE medicare_benes IS NOT NULL AND medicare_benes <> 0),
providers_clean AS (
  SELECT npi, arg_min(state, (substr(zip_code, 1, 5), state)) AS state, min(substr(zip_code, 1, 5)) AS zip5
  FROM providers WHERE pri_spec = 'OPHTHALMOLOGY' GROUP BY npi),
dominant AS (
  SELECT GEOID_ZCTA5_20 AS zcta,
         arg_max(GEOID_COUNTY_20, (coalesce({num('AREALAND_PART')}, 0), GEOID_COUNTY_20)) AS fips
  FROM zcta_county
  WHERE GEOID_ZCTA5_20 IS NOT NULL AND trim(GEOID_ZCTA5_20) <> ''
    AND GEOID_COUNTY_20 IS NOT NULL AND trim(GEOID_COUNTY_20) <> ''
  GROUP BY GEOID_ZCTA5_20),
provider_counts AS (
  SELECT d.fips, count(DISTINCT p.npi) AS retina_providers FROM providers_clean p JOIN dominant d ON d.zcta = p.zip5
  GROUP BY d.fips),
units AS (
  SELECT c.fips, c.state,
         CASE WHEN x.metro_micro = 'Metropolitan Statistical Area' THEN 'cbsa:' || x.cbsa_code ELSE 'county:' || c.fips END AS unit_id,
         CASE WHEN x.metro_micro = 'Metropolitan Statistical Area' THEN 'cbsa' ELSE 'county' END AS unit_type,
         CASE WHEN x.metro_micro = 'Metropolitan Statistical Area' THEN x.cbsa_title
              ELSE c.county_name || ', ' || c.state END AS unit_name,
         m.mac
  FROM counties c LEFT JOIN xwalk x ON x.fips = c.fips LEFT JOIN mac_map m ON m.mstate = c.state),
metrics AS (
  SELECT p.fips, p.pop_total, p.pop65, s.svi, ru.rucc, e.medicare_benes, e.ma_benes, e.ma_pct,
         coalesce(pc.retina_providers, 0) AS retina_providers
  FROM population p LEFT JOIN svi s ON s.fips = p.fips LEFT JOIN rucc ru ON ru.fips = p.fips
  LEFT JOIN enrollment e ON e.fips = p.fips LEFT JOIN provider_counts pc ON pc.fips = p.fips),
unit_rows AS (
  SELECT u.*, m.pop65, m.svi, m.ma_pct, m.rucc, m.medicare_benes, m.retina_providers,
         (m.pop65 IS NOT NULL AND m.svi IS NOT NULL AND m.ma_pct IS NOT NULL) AS complete
  FROM units u JOIN metrics m ON m.fips = u.fips WHERE coalesce(u.state, '') <> 'CT'),
rollup AS (
  SELECT unit_id, min(unit_type) FILTER (WHERE complete) AS unit_type,
         min(unit_name) FILTER (WHERE complete) AS unit_name, min(mac) FILTER (WHERE complete) AS mac,
         array_to_string(list_sort(list(DISTINCT state) FILTER (WHERE complete)), ',') AS state,
         sum(pop65) FILTER (WHERE complete) AS pop65,
         sum(medicare_benes) FILTER (WHERE complete) AS medicare_benes,
         sum(retina_providers) FILTER (WHERE complete) AS retina_providers,
         sum(CAST(svi AS DECIMAL(24, 10)) * pop65) FILTER (WHERE complete) AS wsvi,
         sum(CAST(ma_pct AS DECIMAL(24, 10)) * pop65) FILTER (WHERE complete) AS wma,
         max(rucc) AS rucc, count(*) FILTER (WHERE complete) AS n_complete
  FROM unit_rows GROUP BY unit_id),
unit_metrics AS (
  SELECT unit_id, unit_type, unit_name, mac, state, CAST(pop65 AS BIGINT) AS pop65,
         CAST(medicare_benes AS BIGINT) AS medicare_benes, CAST(retina_providers AS BIGINT) AS retina_providers,
         CASE WHEN pop65 <> 0 THEN {r("CAST(wsvi AS DOUBLE) / pop65", 4)} END AS svi,
         CASE WHEN pop65 <> 0 THEN {r("CAST(wma AS DOUBLE) / pop65", 4)} END AS ma_pct, rucc
  FROM rollup WHERE n_complete > 0),
screen_base AS (
  SELECT *, CASE WHEN pop65 <> 0 THEN {r('10000.0 * retina_providers / pop65', 3)} END AS retina_per_10k_65
  FROM unit_metrics),
screen_ranks AS (
  SELECT *, {avg_rank('pop65')} AS p1, {avg_rank('svi')} AS p2, {avg_rank('ma_pct')} AS p3,
         {avg_rank('retina_per_10k_65')} AS p4
  FROM screen_base),
screen AS (
  SELECT unit_id, unit_type, unit_name, mac, state, pop65, medicare_benes, retina_providers, svi, ma_pct, rucc,
         retina_per_10k_65, {r('100.0 * (p1 + p2 + p3 + (1.0 - p4)) / 4.0', 1)} AS screen_score
  FROM screen_ranks),
services_clean AS (
  SELECT Rndrng_NPI AS npi, Rndrng_Prvdr_Last_Org_Name AS last_name, Rndrng_Prvdr_State_Abrvtn AS state,
         Rndrng_Prvdr_Zip5 AS zip5, HCPCS_Cd AS hcpcs, {num('Tot_Srvcs')} AS services, {num('Tot_Benes')} AS benes,
         {num('Avg_Mdcr_Pymt_Amt')} AS avg_payment, Place_Of_Srvc AS place_of_service
  FROM physician_services WHERE HCPCS_Cd IN ({_list(RETINA_CODES)})),
zip_unit AS (SELECT d.zcta, u.unit_id FROM dominant d JOIN units u ON u.fips = d.fips),
unit_services AS (SELECT s.*, z.unit_id FROM services_clean s JOIN zip_unit z ON z.zcta = s.zip5)"""


def _q(body: str) -> str:
    return f"WITH {ACCESS_CORE}\n{body}"


CLEAN_COUNTIES_SQL = _q("SELECT * FROM counties")
CLEAN_METRO_CROSSWALK_SQL = _q("SELECT * FROM xwalk")
POPULATION_FROM_BANDS_SQL = _q("SELECT * FROM population")
POPULATION_LATEST_SQL = f"""
WITH pe AS (SELECT * FROM county_indicators WHERE SOURCE = 'popest' AND GEO_LEVEL = 'County'),
latest AS (SELECT * FROM pe WHERE {whole('YEAR')} = (SELECT max({whole('YEAR')}) FROM pe)),
g AS (SELECT FIPS AS fips, max({whole('VALUE', 'BIGINT')}) FILTER (WHERE ATTRIBUTE = 'POPESTIMATE') AS pop_total,
             max({whole('VALUE', 'BIGINT')}) FILTER (WHERE ATTRIBUTE = 'AGE65PLUS_TOT') AS pop65
      FROM latest GROUP BY FIPS)
SELECT * FROM g WHERE pop_total IS NOT NULL AND pop65 IS NOT NULL"""
CLEAN_VULNERABILITY_SQL = _q("SELECT * FROM svi")
CLEAN_RURALITY_SQL = _q("SELECT * FROM rucc")
ENROLLMENT_PENETRATION_SQL = _q("SELECT * FROM enrollment")
CLEAN_PROVIDERS_SQL = _q("SELECT npi, state, zip5 FROM providers_clean")
CLEAN_SERVICES_SQL = _q("SELECT * FROM services_clean")
DOMINANT_COUNTY_SQL = _q("SELECT * FROM dominant")
PROVIDERS_PER_COUNTY_SQL = _q("SELECT * FROM provider_counts")
ASSIGN_UNITS_SQL = _q("SELECT * FROM units")
COUNTY_METRICS_SQL = _q("SELECT * FROM metrics")
ROLLUP_UNITS_SQL = _q("SELECT * FROM unit_metrics")
PCT_RANK_SQL = _q(f"""
SELECT fips, {avg_rank('pop65')} AS pr_pop65, {avg_rank('svi')} AS pr_svi, {avg_rank('ma_pct')} AS pr_ma_pct
FROM metrics""")
SCREEN_SCORE_SQL = _q("SELECT * FROM screen")
COUNTY_SCREEN_SQL = _q("""
SELECT u.fips, u.state, u.unit_id, u.unit_type, u.unit_name, u.mac, m.pop65, m.svi, m.ma_pct, m.rucc,
       m.medicare_benes, m.retina_providers, s.screen_score
FROM units u LEFT JOIN metrics m ON m.fips = u.fips LEFT JOIN screen s ON s.unit_id = u.unit_id""")
CHECK_JOIN_COVERAGE_SQL = _q("""
SELECT (SELECT count(*) FROM metrics) AS n_counties,
       (SELECT avg(CASE WHEN svi IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM metrics) AS svi_share,
       (((SELECT count(*) FROM metrics) > 3000 OR (SELECT count(*) FROM metrics) < 10)
        AND ((SELECT avg(CASE WHEN svi IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM metrics) > 0.9
             OR (SELECT count(*) FROM metrics) < 10)) AS passed,
       (SELECT count(DISTINCT unit_id) FROM units WHERE state = 'CT') AS excluded_units,
       (SELECT count(*) FROM units WHERE state = 'CT') AS excluded_counties""")
UNIT_UTILIZATION_SQL = _q(f"""
, f AS (SELECT unit_id, CAST(sum(CAST(services AS DECIMAL(38, 6))) FILTER (WHERE hcpcs = '67028') AS DOUBLE) AS inj,
               CAST(sum(CAST(services AS DECIMAL(38, 6))) FILTER (WHERE hcpcs = '92134') AS DOUBLE) AS oct,
               count(DISTINCT npi) FILTER (WHERE hcpcs = '67028') AS injectors
        FROM unit_services GROUP BY unit_id)
SELECT u.unit_id, coalesce(f.inj, 0.0) AS inj_services, coalesce(f.oct, 0.0) AS oct_services,
       coalesce(f.injectors, 0) AS injectors,
       CASE WHEN u.medicare_benes <> 0 THEN {r('1000.0 * coalesce(f.inj, 0.0) / u.medicare_benes', 1)} END
         AS inj_per_1k_benes
FROM unit_metrics u LEFT JOIN f ON f.unit_id = u.unit_id""")
BIOSIMILAR_SHARE_SQL = _q(f"""
, f AS (SELECT unit_id,
               CAST(sum(CAST(services AS DECIMAL(38, 6))) FILTER (WHERE hcpcs IN ({_list(BIOSIMILAR_CODES)}))
                    AS DOUBLE) AS bio,
               CAST(sum(CAST(services AS DECIMAL(38, 6))) AS DOUBLE) AS drug
        FROM unit_services WHERE hcpcs IN ({_list(DRUG_CODES)}) GROUP BY unit_id)
SELECT u.unit_id,
       coalesce(CASE WHEN coalesce(f.drug, 0) <> 0 THEN {r('100.0 * coalesce(f.bio, 0.0) / f.drug', 1)} END, 0.0)
         AS biosimilar_share_pct
FROM unit_metrics u LEFT JOIN f ON f.unit_id = u.unit_id""")
TOP_PROVIDERS_SQL = _q("""
, per AS (SELECT us.unit_id, npi, last_name, CAST(sum(CAST(services AS DECIMAL(38, 6))) AS DOUBLE) AS services
          FROM unit_services us GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY services DESC NULLS LAST, npi, last_name) AS rank
           FROM per)
SELECT unit_id, CAST(rank AS INTEGER) AS rank, npi, last_name, services FROM ranked WHERE rank <= 15""")
UNIT_DRUG_MIX_SQL = _q(f"""
SELECT us.unit_id, hcpcs, CAST(sum(CAST(services AS DECIMAL(38, 6))) AS DOUBLE) AS services FROM unit_services us
WHERE hcpcs IN ({_list(DRUG_CODES)}) GROUP BY ALL""")

# Query name -> reference SQL (unit_drug_mix compares its key and sum columns only).
ACCESS_REFERENCE_SQL = {
    "clean_counties": CLEAN_COUNTIES_SQL,
    "clean_metro_crosswalk": CLEAN_METRO_CROSSWALK_SQL,
    "population_from_bands": POPULATION_FROM_BANDS_SQL,
    "population_latest": POPULATION_LATEST_SQL,
    "clean_vulnerability": CLEAN_VULNERABILITY_SQL,
    "clean_rurality": CLEAN_RURALITY_SQL,
    "enrollment_penetration": ENROLLMENT_PENETRATION_SQL,
    "clean_providers": CLEAN_PROVIDERS_SQL,
    "clean_services": CLEAN_SERVICES_SQL,
    "dominant_county": DOMINANT_COUNTY_SQL,
    "providers_per_county": PROVIDERS_PER_COUNTY_SQL,
    "assign_units": ASSIGN_UNITS_SQL,
    "county_metrics": COUNTY_METRICS_SQL,
    "rollup_units": ROLLUP_UNITS_SQL,
    "pct_rank": PCT_RANK_SQL,
    "screen_score": SCREEN_SCORE_SQL,
    "county_screen": COUNTY_SCREEN_SQL,
    "check_join_coverage": CHECK_JOIN_COVERAGE_SQL,
    "unit_utilization": UNIT_UTILIZATION_SQL,
    "biosimilar_share": BIOSIMILAR_SHARE_SQL,
    "top_providers": TOP_PROVIDERS_SQL,
    "unit_drug_mix": UNIT_DRUG_MIX_SQL,
}
