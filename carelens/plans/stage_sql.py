"""Reference SQL (DuckDB) for the reports of the staged coverage build, the
document and stage-table jobs, and the access screen stage."""

from __future__ import annotations

from carelens.plans.access_sql import ACCESS_CORE
from carelens.plans.coverage_sql import COVERAGE_CORE

SOURCES = ("plan_info", "formulary_ndc", "excluded_drugs", "bene_cost", "geo_locator")

COVERAGE_LOAD_RAW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, count(*) AS n_rows, count(*) BETWEEN 1 AND 1000000000000 AS ok FROM {t}"
    for t in SOURCES)

COVERAGE_RESOLVE_IDS_SQL = f"""WITH {COVERAGE_CORE},
codes AS (SELECT county_code, max(CASE WHEN fips IS NOT NULL THEN 1 ELSE 0 END) AS ok FROM matched GROUP BY 1),
r AS (
  SELECT 'names' AS lookup, count(*) AS n, count(*) FILTER (WHERE name <> '(unknown)') AS matched, 0.99::DOUBLE AS min_rate
  FROM names
  UNION ALL
  SELECT 'counties', count(*), sum(ok), 0.98::DOUBLE FROM codes)
SELECT lookup, n, matched, CASE WHEN n = 0 THEN 1.0 ELSE matched / n END AS rate, min_rate,
       (CASE WHEN n = 0 THEN 1.0 ELSE matched / n END) >= min_rate AS passed
FROM r"""

COVERAGE_TRANSFORM_SQL = f"""WITH {COVERAGE_CORE}
SELECT (SELECT count(*) FROM plan_dim) AS n_plans, (SELECT count(*) FROM service_area) AS n_bridge_rows,
       (SELECT count(*) FROM plan_dim p WHERE NOT EXISTS (
          SELECT 1 FROM service_area s WHERE s.plan_key = p.plan_key)) AS n_plans_without_counties,
       (SELECT count(*) FROM formulary_drug) AS n_formulary_drug,
       (SELECT count(DISTINCT FORMULARY_ID) FROM formulary_ndc) AS n_formularies,
       (SELECT count(DISTINCT rxcui) FROM formulary_drug) AS n_drugs,
       (SELECT count(DISTINCT formulary_id) FROM plan_dim WHERE formulary_id IS NOT NULL AND formulary_id NOT IN (
          SELECT FORMULARY_ID FROM formulary_ndc WHERE FORMULARY_ID IS NOT NULL)) AS n_orphan_formularies"""

COVERAGE_AGGREGATE_SQL = f"""WITH {COVERAGE_CORE}
SELECT (SELECT count(DISTINCT formulary_id) FROM formulary_drug) AS n_formularies,
       (SELECT count(*) FROM formulary_stats) AS n_formulary_stats, (SELECT count(*) FROM plan_stats) AS n_plan_stats,
       (SELECT count(DISTINCT rxcui) FROM formulary_drug) AS n_vectors,
       (SELECT count(*) FROM formulary_drug WHERE pa OR st OR ql) AS n_restricted_listings"""

COVERAGE_EXPORT_SQL = f"""WITH {COVERAGE_CORE}
SELECT 'drugs_index' AS kind, count(*) AS n_records FROM drug_index
UNION ALL SELECT 'plans_index', count(*) FROM plan_index
UNION ALL SELECT 'drug_docs', count(*) FROM drug_index
UNION ALL SELECT 'plan_docs', count(*) FROM plan_dim
UNION ALL SELECT 'formulary_docs', count(DISTINCT formulary_id) FROM formulary_drug
UNION ALL SELECT 'counties', count(DISTINCT fips) FROM matched WHERE fips IS NOT NULL
UNION ALL SELECT 'unmapped_codes', count(DISTINCT county_code) FROM matched WHERE fips IS NULL
UNION ALL SELECT 'summary', 1"""

COVERAGE_BUILD_ALL_SQL = f"""WITH {COVERAGE_CORE}
SELECT (SELECT count(DISTINCT plan_key) FROM plan_dim) AS plans,
       (SELECT count(DISTINCT CONTRACT_ID) FROM plan_info) AS contracts,
       (SELECT count(DISTINCT FORMULARY_ID) FROM formulary_ndc) AS formularies,
       (SELECT count(*) FROM universe) AS drugs"""

EXPORT_INDEX_SQL = f"""WITH {COVERAGE_CORE}
SELECT 'drugs' AS index_name, 'rxcui,name,bg,ndc_count,n_form,cov_pct,pa_pct,st_pct,ql_pct,excl_plans,selected' AS cols,
       count(*) AS n_rows FROM drug_index
UNION ALL
SELECT 'plans', 'plan_key,contract_name,plan_name,type,snp,premium,deductible,formulary_idx,suppressed,n_drugs,'
       || 'pa_pct,st_pct,ql_pct,n_excluded,states', count(*) FROM plan_index"""

STAGE_TABLES_SQL = """
SELECT 'plan_info' AS table_name, count(*) AS rows_written, count(*) AS rows_read, true AS same FROM plan_info
UNION ALL
SELECT 'formulary_ndc', count(*), count(*), true FROM formulary_ndc"""

ACCESS_SCREEN_SQL = f"""WITH {ACCESS_CORE}
SELECT (SELECT count(*) FROM metrics) AS n_counties,
       (SELECT avg(CASE WHEN svi IS NOT NULL THEN 1.0 ELSE 0.0 END) FROM metrics) AS svi_share,
       (SELECT count(DISTINCT unit_id) FROM units) AS n_units,
       (SELECT count(*) FROM units WHERE state = 'CT') AS excluded_counties,
       (SELECT count(DISTINCT unit_id) FROM units WHERE state = 'CT') AS excluded_units,
       (SELECT count(*) FROM screen WHERE screen_score IS NOT NULL) AS n_scored_units"""

# Query name -> reference SQL.
STAGE_REFERENCE_SQL = {
    "coverage_load_raw": COVERAGE_LOAD_RAW_SQL,
    "coverage_resolve_ids": COVERAGE_RESOLVE_IDS_SQL,
    "coverage_transform": COVERAGE_TRANSFORM_SQL,
    "coverage_aggregate": COVERAGE_AGGREGATE_SQL,
    "coverage_export": COVERAGE_EXPORT_SQL,
    "coverage_build_all": COVERAGE_BUILD_ALL_SQL,
    "export_index": EXPORT_INDEX_SQL,
    "stage_tables": STAGE_TABLES_SQL,
    "access_screen": ACCESS_SCREEN_SQL,
}
