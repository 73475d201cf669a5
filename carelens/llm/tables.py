"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.session import job_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Later steps start from the files, so a lost executor costs no more than the
    step that was running.
    """
    spark = df.sparkSession
    path = job_dir(spark, f"llm/{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new ``text``; ``n_chars``, where there is one, follows it."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else changed


def spread(listed: DataFrame) -> DataFrame:
    """A list of files, or parts of files, dealt over as many tasks as the cluster's shuffles have.

    The rows are few and small but stand for much work, so their size must not decide
    how many tasks there are; nor must their number, which grows with the data.
    """
    tasks = int(listed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return listed.repartition(max(1, min(listed.count(), tasks)))
