"""Readers for the landed extracts.

Every extract is stored as one Parquet table per source inside a data folder;
all columns arrive as text. Layouts declare the expected column order so a
changed upstream file is caught before anything is built on it.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.sources.staging import names_in

# Declared column layouts of the coverage extracts, in file order.
COVERAGE_LAYOUTS: dict[str, list[str]] = {
    "plan_info": [
        "CONTRACT_ID", "PLAN_ID", "SEGMENT_ID", "CONTRACT_NAME", "PLAN_NAME", "FORMULARY_ID",
        "PREMIUM", "DEDUCTIBLE", "MA_REGION_CODE", "PDP_REGION_CODE", "STATE", "COUNTY_CODE",
        "SNP", "PLAN_SUPPRESSED_YN",
    ],
    "formulary_ndc": [
        "FORMULARY_ID", "FORMULARY_VERSION", "CONTRACT_YEAR", "RXCUI", "NDC", "TIER_LEVEL_VALUE",
        "QUANTITY_LIMIT_YN", "QUANTITY_LIMIT_AMOUNT", "QUANTITY_LIMIT_DAYS",
        "PRIOR_AUTHORIZATION_YN", "STEP_THERAPY_YN", "SELECTED_DRUG_YN",
    ],
    "excluded_drugs": [
        "CONTRACT_ID", "PLAN_ID", "RXCUI", "TIER", "QUANTITY_LIMIT_YN", "QUANTITY_LIMIT_AMOUNT",
        "QUANTITY_LIMIT_DAYS", "PRIOR_AUTH_YN", "STEP_THERAPY_YN", "CAPPED_BENEFIT_YN",
    ],
    "bene_cost": [
        "CONTRACT_ID", "PLAN_ID", "SEGMENT_ID", "COVERAGE_LEVEL", "TIER", "DAYS_SUPPLY",
        *[f"{kind}_{ch}" for ch in ("PREF", "NONPREF", "MAIL_PREF", "MAIL_NONPREF")
          for kind in ("COST_TYPE", "COST_AMT", "COST_MIN_AMT", "COST_MAX_AMT")],
        "TIER_SPECIALTY_YN", "DED_APPLIES_YN",
    ],
    "geo_locator": [
        "COUNTY_CODE", "STATENAME", "COUNTY", "MA_REGION_CODE", "MA_REGION", "PDP_REGION_CODE",
        "PDP_REGION",
    ],
}

EXTRACT_LAYOUTS: dict[str, list[str]] = {
    **COVERAGE_LAYOUTS,
    "insulin_cost": [
        "CONTRACT_ID", "PLAN_ID", "SEGMENT_ID", "TIER", "DAYS_SUPPLY",
        *[f"{kind}_AMT_{ch}_INSLN" for kind in ("COPAY", "COIN")
          for ch in ("PREF", "NONPREF", "MAIL_PREF", "MAIL_NONPREF")],
    ],
    "indication_coverage": ["CONTRACT_ID", "PLAN_ID", "RXCUI", "DISEASE"],
}

# How the delivered text file of each extract starts; its spacing and dates vary.
TEXT_FILE_PREFIXES = {
    "plan_info": "plan information",
    "formulary_ndc": "basic drugs formulary file",
    "excluded_drugs": "excluded drugs formulary file",
    "bene_cost": "beneficiary cost file",
    "insulin_cost": "insulin beneficiary cost file",
    "indication_coverage": "indication based coverage formulary file",
    "geo_locator": "geographic locator file",
}
LATIN_1_EXTRACTS = ("plan_info",)

# The drug concept extract: 18 named fields.
CONCEPT_FIELDS = [
    "RXCUI", "LAT", "TS", "LUI", "STT", "SUI", "ISPREF", "RXAUI", "SAUI", "SCUI", "SDUI",
    "SAB", "TTY", "CODE", "STR", "SRL", "SUPPRESS", "CVF",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def layout_mismatch(actual: list[str], declared: list[str]) -> str | None:
    """Describe how ``actual`` column names differ from ``declared`` (case and
    surrounding spaces ignored), or None when they agree in order and name."""
    a = [c.strip().lower() for c in actual]
    d = [c.strip().lower() for c in declared]
    if a == d:
        return None
    missing = [c for c in d if c not in a]
    extra = [c for c in a if c not in d]
    if missing or extra:
        return f"missing {missing}, extra {extra}"
    return f"columns out of order: {actual}"


def read_with_layout(spark: SparkSession, data_dir: str, name: str,
                     declared: list[str]) -> DataFrame:
    """Read a table, fail when its columns differ from the declared layout, and
    return it with the declared names, every column as text."""
    df = read_table(spark, data_dir, name)
    problem = layout_mismatch(df.columns, declared)
    if problem:
        raise ValueError(f"{name}: layout differs from the declared one: {problem}")
    return df.select([F.col(f"`{a}`").cast("string").alias(d) for a, d in zip(df.columns, declared)])


def read_delimited_text(spark: SparkSession, path: str, columns: list[str], sep: str = "|",
                        header: bool = True, encoding: str = "UTF-8") -> DataFrame:
    """Read pipe (or other) delimited text with every column as text and quotes literal.

    The header line, when present, is checked against ``columns`` first.
    """
    if header:
        first = spark.read.text(path).limit(1).collect()
        if not first:
            raise ValueError(f"{path}: empty file")
        names = first[0][0].split(sep)
        problem = layout_mismatch(names, columns)
        if problem:
            raise ValueError(f"{path}: header differs from the declared layout: {problem}")
    enc = "ISO-8859-1" if encoding.lower().replace("-", "") in ("latin1", "iso88591") else encoding
    return (spark.read.schema(text_schema(columns))
            .option("sep", sep).option("header", header).option("quote", "")
            .option("encoding", enc).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))


def find_text_extract(spark: SparkSession, folder: str, prefix: str) -> str:
    """The one ``.txt`` file (or folder of part files) whose name starts with
    ``prefix`` in any case and is no sample; none or several are an error."""
    found = [n for n in names_in(spark, folder) if n.lower().startswith(prefix.lower())
             and n.lower().endswith(".txt") and "sample" not in n.lower()]
    if len(found) != 1:
        raise ValueError(f"{folder}: expected one text file starting with {prefix!r}, found {sorted(found)}")
    return os.path.join(folder, found[0])


def read_text_extract(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One extract from its delivered text file, found by prefix and checked by header."""
    return read_delimited_text(spark, find_text_extract(spark, folder, TEXT_FILE_PREFIXES[name]), EXTRACT_LAYOUTS[name],
                               encoding="latin-1" if name in LATIN_1_EXTRACTS else "UTF-8")


def column_profile(df: DataFrame, source: str) -> DataFrame:
    """Per column of an all-text table: rows, filled values and distinct filled values.

    Values are counted per (column, value) before columns are summed, so a
    column that holds one value throughout reaches its task as a few rows.
    """
    cells = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                                         for c in df.columns])))
    counts = (cells.where(F.trim("value") != "").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
              .groupBy("column_name").agg(F.sum("n").alias("n_filled"), F.count(F.lit(1)).alias("n_distinct")))
    columns = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.explode(F.array(*[F.lit(c) for c in df.columns])).alias("column_name"))
    return columns.join(counts, "column_name", "left").select(
        F.lit(source).alias("source"), "column_name", "n_rows", F.coalesce("n_filled", F.lit(0)).alias("n_filled"),
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"))


def scan_concepts(concepts: DataFrame) -> DataFrame:
    """The five concept fields the name resolver needs, as unchanged text."""
    return concepts.select(
        F.col("RXCUI").alias("rxcui"), F.col("SAB").alias("sab"), F.col("TTY").alias("tty"),
        F.col("STR").alias("str"), F.col("SUPPRESS").alias("suppress"))


def read_concept_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless concept file: 18 pipe-separated fields plus a trailing
    delimiter; quotes and the text ``NA`` stay literal, empty fields stay empty."""
    cols = CONCEPT_FIELDS + ["_trailing"]
    raw = (spark.read.schema(text_schema(cols)).option("sep", "|").option("header", False)
           .option("quote", "").option("nullValue", "\u0000").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in CONCEPT_FIELDS])


def snake_case(name: str) -> str:
    """'Tot Benes ' -> 'tot_benes': trimmed, lower-case, non-alphanumerics to '_'."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def read_csv_table(spark: SparkSession, path: str, sep: str = ",", snake: bool = False,
                   encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited file with a header, every column as text; header names
    are trimmed and, with ``snake``, lower-cased and snake-cased."""
    raw = (spark.read.option("header", True).option("sep", sep).option("escape", '"')
           .option("encoding", encoding).option("inferSchema", False).csv(path))
    names = [snake_case(c) if snake else c.strip() for c in raw.columns]
    return raw.toDF(*names)


def stack_extracts(frames: list[DataFrame], schema: str | T.StructType, spark: SparkSession) -> DataFrame:
    """Union per-source extracts by column name, keeping repeated rows; columns
    missing from a frame are null, and no frames give an empty typed table."""
    empty = spark.createDataFrame([], schema)
    out = empty
    for df in frames:
        out = out.unionByName(df, allowMissingColumns=True)
    return out.select(*empty.columns)
