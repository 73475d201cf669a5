"""Coverage dashboard documents as standalone jobs.

Each job builds its records from the extracts in ``data_dir``, writes them
as JSON lines into its own folder under the shared job folder, and returns
what was written, read back with the records' schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.operators import documents
from carelens.plans.model import CoverageModel
from carelens.session import job_dir
from carelens.sources import staging


def export_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug and plan indexes as a column list plus one value array per row."""
    m = CoverageModel(spark, data_dir)
    out = job_dir(spark, "export_index")
    specs = (("drugs", m.drug_index, documents.DRUG_INDEX_COLS, ["name", "rxcui"]),
             ("plans", m.plan_index, documents.PLAN_INDEX_COLS, ["plan_key"]))
    parts = []
    for name, index, cols, order in specs:
        rows_path = os.path.join(out, name, "rows")
        staging.write_text_lines(documents.index_rows(index, cols, order), "value", rows_path)
        spark.createDataFrame([(",".join(cols),)], "cols string").coalesce(1).write.mode("overwrite").text(
            os.path.join(out, name, "cols"))
        n = spark.read.text(rows_path).select(F.count(F.lit(1))).scalar()
        stored_cols = spark.read.text(os.path.join(out, name, "cols")).select(F.first("value")).scalar()
        parts.append(spark.range(1).select(F.lit(name).alias("index_name"), stored_cols.alias("cols"),
                                           n.alias("n_rows")))
    return parts[0].unionByName(parts[1])


def export_drug_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CoverageModel(spark, data_dir)
    docs = documents.drug_docs(m.drug_index, m.status_vectors, m.formulary_drug, m.named_exclusions)
    return staging.stored_documents(spark, docs, os.path.join(job_dir(spark, "export_drug_docs"), "drugs"))


def export_plan_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CoverageModel(spark, data_dir)
    docs = documents.plan_docs(m.plan_dim, m.bene_cost, m.named_exclusions)
    return staging.stored_documents(spark, docs, os.path.join(job_dir(spark, "export_plan_docs"), "plans"))


def export_formulary_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    m = CoverageModel(spark, data_dir)
    docs = documents.formulary_docs(m.formulary_listing)
    return staging.stored_documents(spark, docs, os.path.join(job_dir(spark, "export_formulary_docs"), "formularies"))


def _metadata(m: CoverageModel, vintage: str, contract_year: str) -> DataFrame:
    return documents.metadata_doc(m.plan_dim, m.formulary_ndc, m.universe, vintage, contract_year)


def export_summary(spark: SparkSession, data_dir: str, vintage: str = "2026-05-31",
                   contract_year: str = "2026") -> DataFrame:
    """Write the overview and, beside it, the metadata document; returns the overview."""
    m = CoverageModel(spark, data_dir)
    out = job_dir(spark, "export_summary")
    staging.write_json(_metadata(m, vintage, contract_year), os.path.join(out, "metadata"))
    doc = documents.summary_doc(m.plan_dim, m.formulary_ndc, m.drug_index, m.formulary_drug, m.excluded)
    return staging.stored_documents(spark, doc, os.path.join(out, "summary"))


def export_metadata(spark: SparkSession, data_dir: str, vintage: str = "2026-05-31",
                    contract_year: str = "2026") -> DataFrame:
    doc = _metadata(CoverageModel(spark, data_dir), vintage, contract_year)
    return staging.stored_documents(spark, doc, os.path.join(job_dir(spark, "export_metadata"), "metadata"))


def export_benefit_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insulin costs and disease-bound coverage, one document per plan and per drug."""
    m = CoverageModel(spark, data_dir)
    docs = documents.benefit_docs(m.plan_dim, m.drug_index, m.table("insulin_cost"), m.named_indications)
    return staging.stored_documents(spark, docs, os.path.join(job_dir(spark, "export_benefit_docs"), "benefits"))


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store plan_info and formulary_ndc as stage tables, reload them and compare."""
    m = CoverageModel(spark, data_dir)
    return staging.stage_and_reload(spark, {"plan_info": m.plan_info, "formulary_ndc": m.formulary_ndc},
                                    job_dir(spark, "stage_tables", "latest"))
